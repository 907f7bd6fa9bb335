"""Removing lines that several documents share, reversibly.

A line's key is the line without white space at its ends, A-Z in lower case. Keys of at
least ten code points that two or more documents hold are repeated: such lines stay in
the document with the smallest id and go from all others.

``LineIndex`` keeps what this takes for documents that come and go:

* ``holders``: which document holds which key, the exact record;
* ``counts``: how many documents hold each key and the smallest of them;
* a cuckoo filter per shard of keys, holding the repeated ones. Most lines are unique,
  and the filter tells so without a look at the exact counts.

Adding or removing documents recounts only the keys that they hold and inserts into the
filters, or deletes from them, the keys that became or ceased to be repeated. Each change
writes a new generation beside the old one, so a failed job leaves the old one whole, and
removing documents gives back the lines that they alone had taken from others.

A null or empty text is one empty line. Rows that repeat a ``doc_id`` are parts of one document.
Rows with a null ``doc_id`` keep all lines and count nowhere. Empty tables are fine.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.cuckoo import CuckooFilter, FilterFull
from adlens.llm.files import committed, locate
from adlens.session import scratch_path, stored

MIN_CODE_POINTS = 10
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Repeated keys per filter when an index is built; with twice as many, filters are added.
SHARD_KEYS = 250_000


def line_key(line: bytes) -> bytes | None:
    """The 128-bit key of a line, so that different lines don't meet by chance, or None if it is too short to count."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < MIN_CODE_POINTS or not line.isascii() and len(line.decode()) < MIN_CODE_POINTS:
        return None
    return xxhash.xxh3_128_digest(line)


def _held(docs: DataFrame) -> DataFrame:
    """``key`` and ``doc_id`` for each distinct countable line of a document."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = text.as_buffer() if text.is_valid else None
                found = {line_key(x) for x in data.to_pybytes().split(b"\n")} - {None} if data is not None else ()
                keys += found
                owners += [doc] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(owners, pa.int64())], ["key", "doc_id"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(lines, "key binary, doc_id long").distinct()


def _counted(held: DataFrame) -> DataFrame:
    return held.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"))


@functools.lru_cache(maxsize=4)
def _filter(path: str) -> CuckooFilter:
    store, file = locate(path)
    with store.open_input_stream(file) as f:
        return CuckooFilter(0, np.frombuffer(f.read(), np.uint16))


class LineIndex:
    """One generation of the index; ``add`` and ``remove`` return the next."""

    def __init__(self, spark: SparkSession, folder: str, shards: int = 0):
        self.spark, self.folder, self.shards = spark, folder, shards

    @classmethod
    def build(cls, docs: DataFrame) -> LineIndex:
        """Index the lines of ``docs`` (``doc_id``, ``text``)."""
        index = cls(docs.sparkSession, scratch_path(docs.sparkSession, "line-index"))
        held = stored(_held(docs), f"{index.folder}/holders")
        counts = stored(_counted(held), f"{index.folder}/counts")
        repeated = counts.where("documents > 1").select("key")
        index.shards = max(1, -(-repeated.count() // SHARD_KEYS))
        index._write_filters(repeated.withColumn("change", F.lit(1)), None)
        return index

    @property
    def holders(self) -> DataFrame:
        return self.spark.read.schema("key binary, doc_id long").parquet(f"{self.folder}/holders")

    @property
    def counts(self) -> DataFrame:
        return self.spark.read.schema("key binary, documents long, first long").parquet(f"{self.folder}/counts")

    def _place(self) -> list[F.Column]:
        """``mark``, by which the filters know a key, and the ``shard`` that it belongs to."""
        mark = F.xxhash64("key")
        return [mark.alias("mark"), F.pmod(mark, F.lit(self.shards)).alias("shard")]

    def _write_filters(self, changes: DataFrame, before: str | None) -> None:
        """Write each shard's filter: that of the folder ``before``, if any, with the keys
        of ``changes`` inserted (``change`` 1) or deleted (-1)."""
        folder = self.folder

        def write(rows: pd.DataFrame) -> pd.DataFrame:
            shard = int(rows["shard"].iloc[0])
            keys, change = rows["mark"].to_numpy(), rows["change"].to_numpy()
            if before:
                table = CuckooFilter(0, _filter(f"{before}/filters/{shard}").table.copy())
                table.delete(keys[change < 0])
                try:
                    table.insert(keys[change > 0])
                except FilterFull:
                    return pd.DataFrame({"shard": [shard]})
            else:
                table = CuckooFilter.of(keys[change > 0])
            with committed(f"{folder}/filters/{shard}") as out:
                out.write(table.table.tobytes())
            return pd.DataFrame({"shard": pd.Series([], dtype="int64")})

        # Every shard gets a row of its own, so shards without changes are written too.
        every = self.spark.range(self.shards).select(
            F.lit(0).alias("change"), F.lit(0).cast("long").alias("mark"), F.col("id").alias("shard"))
        rows = changes.select("change", *self._place()).unionByName(every)
        full = [r["shard"] for r in rows.groupBy("shard").applyInPandas(write, "shard long").collect()]
        if full:  # these are laid out anew, with room for all their keys
            everything = self.counts.where("documents > 1").select(F.lit(1).alias("change"), *self._place())
            before = None
            everything.where(F.col("shard").isin(full)).groupBy("shard").applyInPandas(write, "shard long").count()

    def _changed(self, held: DataFrame, touched: DataFrame) -> LineIndex:
        """The next generation, with ``held`` as its record, recounting the ``touched`` keys."""
        new = LineIndex(self.spark, scratch_path(self.spark, "line-index"), self.shards)
        held = stored(held, f"{new.folder}/holders")
        recounted = stored(_counted(held.join(touched, "key", "left_semi")), f"{new.folder}/recounted")
        stored(self.counts.join(touched, "key", "left_anti").unionByName(recounted), f"{new.folder}/counts")
        repeated = new.counts.where("documents > 1").select("key")
        if (n := repeated.count()) > 2 * SHARD_KEYS * self.shards:  # lay out more filters, not larger ones
            new.shards = -(-n // SHARD_KEYS)
            new._write_filters(repeated.withColumn("change", F.lit(1)), None)
            return new
        was = self.counts.join(touched, "key", "left_semi").where("documents > 1").select("key", F.lit(1).alias("was"))
        now = recounted.where("documents > 1").select("key", F.lit(1).alias("now"))
        changes = was.join(now, "key", "full").where("was is null or now is null").select(
            "key", F.when(F.col("was").isNull(), 1).otherwise(-1).alias("change"))
        new._write_filters(changes, self.folder)
        return new

    def add(self, docs: DataFrame) -> LineIndex:
        """Index more documents; those whose ``doc_id`` is known gain lines."""
        fresh = stored(_held(docs), scratch_path(self.spark, "added-lines"))
        return self._changed(self.holders.unionByName(fresh).distinct(), fresh.select("key").distinct())

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """Forget the documents named in the column ``doc_id``."""
        gone = doc_ids.select(F.col("doc_id").cast("long")).distinct()
        touched = stored(self.holders.join(gone, "doc_id", "left_semi").select("key").distinct(),
                         scratch_path(self.spark, "removed-lines"))
        return self._changed(self.holders.join(gone, "doc_id", "left_anti").select("key", "doc_id"), touched)

    def surplus(self) -> DataFrame:
        """Per document, the ``keys`` of lines that an earlier document holds."""
        folder = self.folder

        def maybe_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard, marks = (batch.column(c).to_numpy() for c in ("shard", "mark"))
                found = np.zeros(len(marks), bool)
                for s in np.unique(shard).tolist():
                    own = np.flatnonzero(shard == s)
                    found[own] = _filter(f"{folder}/filters/{s}").contains(marks[own])
                yield batch.filter(pa.array(found)).select(["key", "doc_id"])

        # Ranges of shard and key keep a task to one or two filters, and split no more than a key's rows.
        held = self.holders.select("key", "doc_id", *self._place())
        if self.shards > 1:
            held = held.repartitionByRange("shard", "key", "doc_id")
        repeated = held.mapInArrow(maybe_repeated, "key binary, doc_id long")
        return repeated.join(self.counts, "key").where("documents > 1 and doc_id > first").groupBy("doc_id").agg(
            F.collect_list("key").alias("keys"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without surplus lines, plus ``n_lines`` (before) and ``n_dropped``."""

        @F.pandas_udf("text string, n_dropped long")
        def without(texts: pd.Series, surplus: pd.Series) -> pd.DataFrame:
            kept, dropped = [], []
            for text, keys in zip(texts, surplus):
                if text is None:
                    kept.append(None)
                    dropped.append(0)
                    continue
                lines, keys = text.split("\n"), set(keys)
                stay = [x for x in lines if line_key(x.encode()) not in keys]
                kept.append("\n".join(stay))
                dropped.append(len(lines) - len(stay))
            return pd.DataFrame({"text": kept, "n_dropped": dropped})

        surplus = self.surplus().select(F.col("doc_id").alias("_doc"), F.col("keys").alias("_keys"))
        joined = docs.join(surplus, docs["doc_id"] == surplus["_doc"], "left")
        # Documents that lose nothing don't pass through Python.
        hit = F.col("_keys").isNotNull() & F.col("text").isNotNull()
        joined = joined.withColumn("_clean", without(F.when(hit, F.col("text")), F.when(hit, F.col("_keys"))))
        lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
        return joined.withColumns({
            "n_lines": F.coalesce(lines.cast("long"), F.lit(1).cast("long")),
            "n_dropped": F.col("_clean.n_dropped"),
            "text": F.when(hit, F.col("_clean.text")).otherwise(F.col("text")),
        }).drop("_doc", "_keys", "_clean")
