"""Reference data loaded from text files: the app dictionary and stop words.

Both arrive as lines. A line table has ``value`` (the text) and ``line_no``
(the position in the file); :func:`read_lines` builds one from text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import split_keep_empty

# Fields of a dictionary line are separated by any single space, tab, CR, LF,
# form feed or vertical tab (U+3000 is not a separator).
DICT_SEPARATOR = r"[ \t\r\n\f\x0B]"
# Field positions in a dictionary line: the app name and the app id.
DICT_NAME_FIELD = 1
DICT_APPID_FIELD = 4
DICT_MIN_FIELDS = 5


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_no, value)``.

    ``line_no`` orders lines as they stand in the files: by file, then by the
    byte offset of the file split, then by position within the split. It is
    increasing but not dense.
    """
    df = spark.read.text(path)
    order = F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    return df.select(order.alias("line_no"), "value")


def app_dictionary(lines: DataFrame, keep_trailing_empty: bool = True) -> DataFrame:
    """Map app IDs to app names from dictionary lines.

    Each line is split on single whitespace characters, keeping empty fields.
    With ``keep_trailing_empty=False`` empty fields at the end of the line are
    dropped before the length test. Lines with at least five fields map field
    4 (the app ID) to field 1 (the name); for an ID on several lines the line
    with the largest ``line_no`` wins.
    """
    fields = split_keep_empty("value", DICT_SEPARATOR, drop_trailing_empty=not keep_trailing_empty)
    parsed = lines.select(fields.alias("f"), "line_no").where(F.size("f") >= DICT_MIN_FIELDS)
    return (
        parsed.select(
            F.col("f")[DICT_APPID_FIELD].alias("appid"),
            F.col("f")[DICT_NAME_FIELD].alias("appname"),
            "line_no",
        )
        .groupBy("appid")
        .agg(F.max_by("appname", "line_no").alias("appname"))
    )


def stopword_set(lines: DataFrame) -> DataFrame:
    """One row per distinct stop word, exactly as stored (no trimming or case folding)."""
    return lines.select(F.col("value").alias("word")).distinct()
