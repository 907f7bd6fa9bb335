"""Tables that are replaced part by part, without a moment in which readers miss something.

Each part of a table (a day, a delivery) lies in numbered versions, each in a folder of its own.
A version counts once the file that marks it finished is there, and readers take the newest
finished one. So a write that fails half-way changes nothing, and the next attempt starts afresh.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from adlens.session import discard, own_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reaches."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class Versions:
    """The versions under ``path``; ``last`` names what is written last within each.

    ``folder`` and ``number`` begin the names of parts and versions.
    """

    def __init__(self, spark: SparkSession, path: str, last: str = "", folder: str = "_versions/", number: str = ""):
        self.spark, self._last, self._folder, self._number = spark, last, f"/{folder}", number
        self.root = path.rstrip("/") + self._folder

    def _numbers(self, pattern: str) -> list[tuple[str, int]]:
        """Part and number of the versions that hold files matching ``pattern``."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}*/{pattern}")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [s.getPath().toString().rpartition(self._folder)[2].split("/") for s in fs.globStatus(hpath) or []]
        return [(unquote(parts[0]), int(parts[1].removeprefix(self._number))) for parts in found]

    def _path(self, part: str, number: int) -> str:
        return f"{self.root}{quote(part, safe='')}/{self._number}{number}"

    def _finished(self) -> list[tuple[str, int]]:
        return sorted(self._numbers("/".join(filter(None, ["*", self._last, "_SUCCESS"]))))

    def newest(self) -> dict[str, str]:
        """The folder of each part's newest finished version."""
        return {part: self._path(part, number) for part, number in self._finished()}

    def start(self, part: str) -> str:
        """A new folder for the next version of a part."""
        number = 1 + max((n for p, n in self._numbers("*") if p == part), default=0)
        return own_path(self._path(part, number))

    def outdated(self, keep: int) -> list[str]:
        """Finished versions older than the newest ``keep`` (at least one) of their part."""
        by_part: dict[str, list[int]] = {}
        for part, number in self._finished():
            by_part.setdefault(part, []).append(number)
        return [self._path(part, n) for part, numbers in by_part.items() for n in numbers[:-max(keep, 1)]]

    def prune(self, keep: int) -> list[str]:
        """Delete the outdated versions that this process wrote, and return those of earlier runs.

        These are for the store's owner to remove.
        """
        for path in self.outdated(keep):
            discard(self.spark, path)
        return self.outdated(keep)


def write_part(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write Parquet files, and the file that marks them finished."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy(*partition_by).parquet(path)
