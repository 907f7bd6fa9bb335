"""Geohash cells computed with integer column arithmetic, no UDF.

A geohash of ``precision`` characters holds ``5 * precision`` bits that
alternate between longitude and latitude, longitude first. Each coordinate's
bits are its position on a ``2**bits`` grid over [-180, 180] or [-90, 90];
interleaving them gives a Morton code, read five bits at a time through the
geohash alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 32-character geohash alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Bounding box applied before geohashing log coordinates: longitude 73..136,
# latitude 3..53, both inclusive.
CHINA_BOUNDS = (73.0, 136.0, 3.0, 53.0)


def _grid(value: Column, lower: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    pos = F.floor((value - F.lit(lower)) * F.lit(float(cells)) / F.lit(span))
    return F.least(F.greatest(pos, F.lit(0)), F.lit(cells - 1)).cast("long")


def _spread_bits(v: Column) -> Column:
    """Move bit i of a value below 2**16 to bit 2*i (Morton spreading)."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        v = (v.bitwiseOR(F.shiftleft(v, shift))).bitwiseAND(F.lit(mask).cast("long"))
    return v


def with_geohash(df: DataFrame, lon: str, lat: str, out: str = "cell",
                 precision: int = 6, assume_valid: bool = False) -> DataFrame:
    """Add column ``out``: the geohash cell of the (``lon``, ``lat``) double columns.

    The grid positions and the interleaved code are added as intermediate
    columns, so each is computed once per row; the result is null when either
    coordinate is null or NaN. With ``assume_valid`` the caller guarantees
    finite coordinates and the cell is a non-nullable column, which keeps the
    optimizer from inferring a not-null filter on it and pushing the whole
    cell expression down into the scan's filter.
    """
    if not 1 <= precision <= 6:
        raise ValueError("precision must be between 1 and 6")
    total_bits = 5 * precision
    lon_bits = (total_bits + 1) // 2
    lat_bits = total_bits // 2
    valid = (F.col(lon).isNotNull() & F.col(lat).isNotNull()
             & ~F.isnan(F.col(lon)) & ~F.isnan(F.col(lat)))
    gx = _grid(F.col(lon), -180.0, 360.0, lon_bits)
    gy = _grid(F.col(lat), -90.0, 180.0, lat_bits)
    if not assume_valid:
        gx, gy = F.when(valid, gx), F.when(valid, gy)
    staged = df.withColumns({"_gh_x": gx, "_gh_y": gy})
    x, y = F.col("_gh_x"), F.col("_gh_y")
    if lon_bits == lat_bits:
        code = F.shiftleft(_spread_bits(x), 1).bitwiseOR(_spread_bits(y))
    else:
        code = _spread_bits(x).bitwiseOR(F.shiftleft(_spread_bits(y), 1))
    staged = staged.withColumn("_gh_code", code)
    chars = [
        F.substring(
            F.lit(GEOHASH_ALPHABET),
            F.shiftright(F.col("_gh_code"), total_bits - 5 * (k + 1))
            .bitwiseAND(F.lit(31).cast("long")).cast("int") + 1,
            1,
        )
        for k in range(precision)
    ]
    return staged.withColumn(out, F.concat(*chars)).drop("_gh_x", "_gh_y", "_gh_code")


def in_china_bounds(lon: Column | str, lat: Column | str, bounds=CHINA_BOUNDS) -> Column:
    """True when the point lies inside the bounding box, edges included; never null."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    lo_lon, hi_lon, lo_lat, hi_lat = bounds
    inside = lon.between(lo_lon, hi_lon) & lat.between(lo_lat, hi_lat)
    return F.coalesce(inside, F.lit(False))
