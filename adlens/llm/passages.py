"""Passages that several documents share, wherever they stand in the text.

Line breaks don't show where a copied passage begins, so paragraphs are cut by content: a
new one starts where the hash of a word and the next is the smallest among its neighbours.
Copies of a passage are then cut alike, whatever surrounds them. Where a few words repeat
over and over, all hashes tie, so such a stretch is a paragraph of its own. A paragraph gets MinHash
keys over its five-word shingles, one a band, with bands enough for the recall wanted.
Paragraphs of different documents that share a key are joined. Equal sets of shingles need
no check; others are verified by their exact Jaccard similarity. Components of what is alike
keep their first paragraph, and the others are surplus. Neighbouring repeated paragraphs of
a document form a passage; those under ``MIN_WORDS`` are left alone.

Null and empty texts have no paragraphs, nor have rows with a null ``doc_id``. Rows that
repeat a ``doc_id`` are parts of one document. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.batches import pieces
from adlens.llm.set_join import deal, shingle_profiles, similar_pairs
from adlens.llm.shingles import mixed, run_hashes, shingles, words
from adlens.operators.graph import connected_components
from adlens.session import scratch_path, stored

SHINGLE = 5
#: A paragraph starts at the smallest hash among this many words on either side.
REACH = 4
MIN_WORDS = 20


def bands_for(similarity: float, recall: float = 0.95) -> int:
    """Bands of one MinHash each that find a pair of this similarity with the recall wanted."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def paragraph_starts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes of the words that begin a paragraph."""
    owner = np.repeat(np.arange(len(counts)), counts)
    lengths = np.full(len(hashes), 2)
    lengths[np.cumsum(counts)[counts > 0] - 1] = 1  # the last word has no next one; what follows is another text
    local = run_hashes(hashes, np.arange(len(hashes)), lengths)
    least = np.ones(len(hashes), bool)
    again = np.zeros(len(hashes), bool)
    for k in range(1, REACH + 1):
        together = owner[k:] == owner[:-k]
        again[k:] |= together & (local[k:] == local[:-k])
        least[k:] &= ~together | (local[k:] < local[:-k])
        least[:-k] &= ~together | (local[:-k] <= local[k:])
    least[1:] |= again[1:] != again[:-1]
    least[(np.cumsum(counts) - counts)[counts > 0]] = True
    return np.flatnonzero(least)


def _paragraph_keys(docs: DataFrame, bands: int) -> DataFrame:
    """A row per paragraph and band: ``key``, ``doc_id``, ``start`` and ``end`` (in words), and
    ``mark``, equal for paragraphs of equal shingles."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"))
                starts = paragraph_starts(found.hashes, found.counts)
                if not len(starts):
                    continue
                ends = np.append(starts[1:], len(found.hashes))
                values, runs = shingles(found.hashes, ends - starts, SHINGLE)
                first = np.cumsum(runs) - runs
                owner = np.repeat(np.arange(len(found.counts)), found.counts)[starts]
                origin = (np.cumsum(found.counts) - found.counts)[owner]
                mark = np.add.reduceat(mixed(values), first).view(np.int64)
                doc = piece.column("doc_id").take(pa.array(owner))
                for band in range(bands):
                    least = np.minimum.reduceat(mixed(values + np.uint64(band + 1)), first).view(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(least), doc, pa.array((starts - origin).astype(np.int32)), pa.array((ends - origin).astype(np.int32)),
                        pa.array(mark)], ["key", "doc_id", "start", "end", "mark"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(keys, "key long, doc_id long, start int, end int, mark long")


def _variant_links(docs: DataFrame, colliding: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Pairs of marks ``src``, ``dst`` whose paragraphs share a key and are similar though not equal."""
    mixed_keys = colliding.groupBy("key").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low < high")
    variants = stored(colliding.join(stored(mixed_keys.select("key"), f"{folder}/mixed"), "key").groupBy("mark", "key").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("at")), f"{folder}/variants")

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for row, wanted in zip(range(len(texts)), spans.to_pylist()):
            text = texts.slice(row, 1)
            found, raw = words(text), (text[0].as_py() or "").encode()
            out.append([raw[found.starts[s["start"]]:found.ends[s["end"] - 1]].decode() if s["end"] <= found.counts[0] else "" for s in wanted])
        return pa.array(out, pa.list_(pa.string()))

    wanted = variants.groupBy("mark").agg(F.min("at").alias("at")).groupBy("at.doc_id").agg(
        F.collect_list("mark").alias("marks"), F.collect_list(F.struct("at.start", "at.end")).alias("spans"))
    read = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("marks", cut("text", "spans").alias("texts"))
    texts = stored(read.select(F.explode(F.arrays_zip("marks", "texts")).alias("x")).select(
        F.col("x.marks").alias("doc_id"), F.col("x.texts").alias("text")), f"{folder}/texts")
    percent = round(100 * similarity)
    profiles = stored(shingle_profiles(texts, percent, SHINGLE).select("doc_id", "set_key", F.col("n_shingles").alias("n")), f"{folder}/profiles")
    clustered = profiles.where("set_key is not null").join(variants.select(F.col("mark").alias("doc_id"), F.col("key").alias("cluster")), "doc_id")
    links = similar_pairs(texts, deal(stored(clustered, f"{folder}/clustered"), None, percent), percent, SHINGLE)
    by = profiles.groupBy("set_key").agg(F.min("doc_id").alias("mark"))
    named = links.join(by.select(F.col("set_key").alias("src"), F.col("mark").alias("a")), "src").join(
        by.select(F.col("set_key").alias("dst"), F.col("mark").alias("b")), "dst")
    # Paragraphs that repeat a shingle more or less often have equal sets but other marks.
    equal = profiles.join(by, "set_key").where("doc_id != mark").select(F.col("mark").alias("src"), F.col("doc_id").alias("dst"))
    return named.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(equal)


def repeated_passages(docs: DataFrame, similarity: float = 0.8, min_words: int = MIN_WORDS) -> DataFrame:
    """A row per passage of ``docs`` (``doc_id``, ``text``) that another document repeats:
    ``doc_id``, ``start`` and ``end`` (in words), ``n_words``, ``n_surplus`` (words to remove,
    as an earlier document holds them) and ``first_doc_ids`` (the first holders of its paragraphs)."""
    folder = scratch_path(docs.sparkSession, "passages")
    keys = _paragraph_keys(docs, bands_for(similarity))
    spread = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = stored(spread.where("low < high").select("key"), f"{folder}/shared")
    colliding = stored(keys.join(shared, "key"), f"{folder}/colliding")
    links = stored(_variant_links(docs, colliding, similarity, folder), f"{folder}/links")
    parts = stored(connected_components(links).select(F.col("id").alias("mark"), "component"), f"{folder}/parts")
    found = colliding.groupBy("doc_id", "start", "end", "mark").agg(F.lit(1)).drop("1").join(parts, "mark", "left").withColumn(
        "component", F.coalesce("component", "mark"))
    place = F.struct("doc_id", "start")
    groups = stored(found.groupBy("component").agg(F.min(place).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last"), f"{folder}/groups")
    repeated = found.join(groups, "component").withColumn("surplus", F.col("doc_id") > F.col("first.doc_id"))
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    opens = F.coalesce(F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    runs = repeated.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(order))
    size = F.col("end") - F.col("start")
    return runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum(F.when(F.col("surplus"), size).otherwise(0)).alias("n_surplus"),
        F.sort_array(F.collect_set("first.doc_id")).alias("first_doc_ids")).withColumn("n_words", F.col("end") - F.col("start")).where(
        F.col("n_words") >= min_words).select("doc_id", "start", "end", "n_words", "n_surplus", "first_doc_ids")
