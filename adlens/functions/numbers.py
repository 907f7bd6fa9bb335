"""Strict number parsing for log text, with zero for anything invalid.

Spark's ``try_cast`` is lenient: it trims spaces and accepts ``inf``. The log
format is stricter, so each parser first checks the text with a regular
expression and only then casts.

* Integers: an optional sign and decimal digits, where any Unicode decimal
  digit counts (full-width digits included), within the 32-bit range; no
  spaces and no point.
* Doubles: surrounding spaces and control characters are dropped; then a
  decimal number with optional sign, point, exponent and a trailing ``d`` or
  ``f``, or exactly ``NaN`` or ``Infinity`` with an optional sign.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?\p{Nd}+\z"
# Surrounding spaces and control characters are allowed around the number.
_DOUBLE_TEXT = (r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
                r"[\x00-\x20]*\z")


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII digit, derived from
    the Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c: Column | str) -> Column:
    """True when the text is a valid 32-bit integer; never null."""
    src, dst = _digit_translation()
    ascii_text = F.translate(_col(c), src, dst)
    return F.coalesce(
        _col(c).rlike(_INT_TEXT) & ascii_text.try_cast("int").isNotNull(), F.lit(False)
    )


def parse_int_text(c: Column | str) -> Column:
    """The 32-bit integer the text spells, or 0 when it is not valid."""
    src, dst = _digit_translation()
    ascii_text = F.translate(_col(c), src, dst)
    return F.when(_col(c).rlike(_INT_TEXT), F.coalesce(ascii_text.try_cast("int"), F.lit(0)))\
        .otherwise(F.lit(0))


def is_double_text(c: Column | str) -> Column:
    """True when the text is a valid double; never null."""
    return F.coalesce(_col(c).rlike(_DOUBLE_TEXT), F.lit(False))


def parse_double_text(c: Column | str) -> Column:
    """The double the text spells, or 0.0 when it is not valid.

    Once the pattern has accepted the text, Spark's cast reads it exactly as
    written: it drops the surrounding control characters and spaces and
    accepts the ``d``/``f`` suffixes, signed ``NaN`` and ``Infinity``.
    """
    return F.when(_col(c).rlike(_DOUBLE_TEXT), F.coalesce(_col(c).try_cast("double"), F.lit(0.0)))\
        .otherwise(F.lit(0.0))
