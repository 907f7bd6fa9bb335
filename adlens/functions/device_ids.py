"""Device identifiers of a log row.

A row may carry up to fifteen device IDs (five kinds, each raw, md5-hashed
and sha1-hashed). An ID is the column's prefix followed by the value exactly
as stored; blank values do not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank
from adlens.sources.schema import DEVICE_ID_COLUMNS, NO_ID_USER


def _prefixed(column: str, prefix: str) -> Column:
    return F.when(not_blank(column), F.concat(F.lit(prefix), F.col(column)))


def _prefixed_ids() -> list[Column]:
    return [_prefixed(c, p) for c, p in DEVICE_ID_COLUMNS]


def all_user_ids() -> Column:
    """Every non-blank ID of the row, in priority order (possibly empty)."""
    return F.array_compact(F.array(*_prefixed_ids()))


def primary_user_id(fallback: str | None = NO_ID_USER) -> Column:
    """The first non-blank ID in priority order, or ``fallback`` when there is none."""
    ids = _prefixed_ids()
    if fallback is not None:
        ids.append(F.lit(fallback))
    return F.coalesce(*ids)


def device_id_columns() -> list[str]:
    """Names of the fifteen device ID columns, in priority order."""
    return [c for c, _ in DEVICE_ID_COLUMNS]
