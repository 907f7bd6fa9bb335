"""Text predicates and splitting that follow the log's conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is null, empty, or made only of whitespace in the
# Java sense (space, tab, line breaks, U+3000 and the other Unicode spaces).
_HAS_NON_SPACE = r"\P{javaWhitespace}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(c: Column | str) -> Column:
    """True when the value holds at least one non-whitespace character; never null."""
    return F.coalesce(_col(c).rlike(_HAS_NON_SPACE), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only values; never null."""
    return ~not_blank(c)


def split_keep_empty(c: Column | str, pattern: str, drop_trailing_empty: bool = False) -> Column:
    """Split on a regex, keeping empty fields.

    With ``drop_trailing_empty`` the empty fields at the end are removed, as
    a one-argument Java ``String.split`` does: a value made only of separators
    yields no field at all, and the empty string yields one empty field.
    """
    parts = F.split(_col(c), pattern, -1)
    if not drop_trailing_empty:
        return parts
    stripped = F.regexp_replace(_col(c), f"(?:{pattern})+\\z", "")
    return F.when(_col(c) == "", F.array(F.lit("")))\
        .when(stripped == "", F.array().cast("array<string>"))\
        .otherwise(F.split(stripped, pattern, -1))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts as 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")
