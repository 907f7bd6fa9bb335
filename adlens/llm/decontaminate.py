"""Finding benchmark passages inside documents.

A window is ``WINDOW`` consecutive words of a benchmark item, or all words of a shorter
one. A document is contaminated where it contains a window whole. The search is a
prefix-filtered join: containment takes every shingle of a window, so one of them, the
rarest in the corpus, suffices to find all places to look at. There the window must fit
between the document's first and last word and, last, its words must be the document's.

Words are runs of letters and digits, A-Z in lower case; any character beyond ASCII
counts as a letter. The windows are held in blocks of bounded size, which each task loads
one after the other, so a benchmark of any size works.

A null text has no words, and an item without words no windows. Items with equal ids
count as one; an item with a null id marks the documents that hold it but isn't listed.
Rows of documents are independent of each other, so repeated ids are fine.
"""

from __future__ import annotations

import functools
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import pieces, within
from adlens.llm.files import committed, locate
from adlens.llm.shingles import ALPHANUMERIC, run_hashes, words
from adlens.session import scratch_path, stored

WINDOW = 10
#: Words of a shingle that finds windows; shorter windows are found by all their words.
SHINGLE = 3
#: Windows in a block, some 50 bytes each.
BLOCK_WINDOWS = 500_000


class Lookup:
    """Positions of values in a sorted array with repeats, quick to tell that there are none."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.present = np.zeros(1 << 20, bool)
        self.present[values >> np.uint64(44)] = True

    def matches(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an index into ``asked`` and one into the array, wherever they are equal."""
        maybe = np.flatnonzero(self.present[asked >> np.uint64(44)])
        low = np.searchsorted(self.values, asked[maybe], "left")
        count = np.searchsorted(self.values, asked[maybe], "right") - low
        return np.repeat(maybe, count), np.repeat(low, count) + within(count)


def _item_windows(items: DataFrame) -> DataFrame:
    """Each window's shingles: the window's hash and length, its item, a shingle and its place."""
    columns = {"window": pa.int64(), "size": pa.int64(), "item": pa.string(), "token": pa.int64(), "place": pa.int64()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"), ALPHANUMERIC)
                size = np.minimum(found.counts, WINDOW)
                runs = np.where(size, found.counts - size + 1, 0)
                item, size = np.repeat(np.arange(len(runs)), runs), np.repeat(size, runs)
                start = np.repeat(np.cumsum(found.counts) - found.counts, runs) + within(runs)
                window = run_hashes(found.hashes, start, size)
                each = np.maximum(size - SHINGLE + 1, 1)
                own, place = np.repeat(np.arange(len(each)), each), within(each)
                token = run_hashes(found.hashes, start[own] + place, np.minimum(size, SHINGLE)[own])
                yield pa.RecordBatch.from_arrays([
                    pa.array(window[own].view(np.int64)), pa.array(size[own]), piece.column("item_id").take(pa.array(item[own])),
                    pa.array(token.view(np.int64)), pa.array(place)], list(columns))

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "window long, size long, item string, token long, place long")


def _document_tokens(hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of one to ``SHINGLE`` words, and the index of each one's first word."""
    for size in range(1, SHINGLE + 1):
        runs = np.maximum(counts - size + 1, 0)
        at = np.repeat(np.cumsum(counts) - counts, runs) + within(runs)
        yield run_hashes(hashes, at, np.full(len(at), size)), at


@functools.lru_cache(maxsize=2)
def _block(path: str) -> dict:
    store, file = locate(path)
    with store.open_input_stream(file) as f:
        block = dict(np.load(io.BytesIO(f.read()), allow_pickle=False))
    return block | {"lookup": Lookup(block["token"])}


def _write_blocks(rows: DataFrame, folder: str) -> list[str]:
    """Write ``rows`` as files of about ``BLOCK_WINDOWS`` rows each, sorted by ``token``; returns their paths."""
    blocks = max(1, -(-rows.count() // BLOCK_WINDOWS))

    def write(part: pd.DataFrame) -> pd.DataFrame:
        path = f"{folder}/{part['block'].iloc[0]}.npz"
        part = part.assign(token=part["token"].to_numpy().view(np.uint64)).sort_values("token", kind="stable")
        columns = {c: part[c].to_numpy() for c in part.columns if c not in ("block", "items")}
        if "items" in part:
            lists = part["items"].tolist()
            columns |= {"listed": np.array([len(x) for x in lists]), "items": np.array([i for x in lists for i in x], str)}
        data = io.BytesIO()
        np.savez(data, **columns)
        with committed(path) as out:
            out.write(data.getvalue())
        return pd.DataFrame({"path": [path]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64(*rows.columns[:1]), F.lit(blocks)))
    return [r["path"] for r in dealt.groupBy("block").applyInPandas(write, "path string").collect()]


def _rarest_shingles(docs: DataFrame, windows: DataFrame, folder: str) -> DataFrame:
    """One row per distinct window: the shingle that the corpus holds least often, and the window's items."""
    paths = _write_blocks(windows.select("token").distinct(), f"{folder}/shingles")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for piece in pieces(batch):
                found = words(piece.column("text"), ALPHANUMERIC)
                for tokens, _ in _document_tokens(found.hashes, found.counts):
                    for path in paths:
                        lookup = _block(path)["lookup"]
                        _, at = lookup.matches(tokens)
                        totals[path] = totals.get(path, 0) + np.bincount(at, minlength=len(lookup.values))
            for path, total in totals.items():
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(_block(path)["token"][seen].view(np.int64)), pa.array(total[seen])], ["token", "times"])

    times = docs.select("text").mapInArrow(count, "token long, times long").groupBy("token").agg(F.sum("times").alias("times"))
    rarity = F.struct(F.coalesce("times", F.lit(0)).alias("times"), "place", "token")
    return windows.join(times, "token", "left").groupBy("window", "size").agg(
        F.min(rarity).alias("rarest"), F.collect_set("item").alias("items")).select(
        "window", "size", "rarest.token", "rarest.place", "items")


class Passages:
    """An index of benchmark windows that tasks search texts for."""

    def __init__(self, docs: DataFrame, items: DataFrame):
        """Index ``items`` (``item_id``, ``text``), with rarity counted over all of ``docs``."""
        folder = scratch_path(docs.sparkSession, "benchmark-windows")
        windows = stored(_item_windows(items), f"{folder}/windows")
        self.paths = _write_blocks(stored(_rarest_shingles(docs, windows, folder), f"{folder}/rarest"), f"{folder}/blocks")

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Words per text, whether each word lies in a window, and the items found in each text."""
        found = words(texts, ALPHANUMERIC)
        ends = np.cumsum(found.counts)
        owner = np.repeat(np.arange(len(texts)), found.counts)
        cover = np.zeros(len(found.hashes) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for tokens, at in _document_tokens(found.hashes, found.counts) if self.paths else ():
            for path in self.paths:
                block = _block(path)
                asked, row = block["lookup"].matches(tokens)
                doc, start = owner[at[asked]], at[asked] - block["place"][row]
                fits = (start >= ends[doc] - found.counts[doc]) & (start + block["size"][row] <= ends[doc])
                doc, start, row = doc[fits], start[fits], row[fits]
                same = run_hashes(found.hashes, start, block["size"][row]).view(np.int64) == block["window"][row]
                doc, start, row = doc[same], start[same], row[same]
                np.add.at(cover, start, 1)
                np.add.at(cover, start + block["size"][row], -1)
                first = np.cumsum(block["listed"]) - block["listed"]
                for d, r in np.unique(np.stack([doc, row]), axis=1).T.tolist():
                    items.setdefault(d, set()).update(block["items"][first[r]:first[r] + block["listed"][r]].tolist())
        return found.counts, np.cumsum(cover[:-1]) > 0, [sorted(items.get(d, ())) for d in range(len(texts))]


def _per_document(hit: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(hit)])[np.concatenate([[0], np.cumsum(counts)])])


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a window found),
    ``spans`` (from which word up to which such words run) and ``items`` (found, as sorted strings)."""
    index = Passages(docs, items)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                counts, hit, found = index.search(piece.column("text"))
                spans = [[] for _ in counts]
                starts = np.cumsum(counts) - counts
                n_hit = _per_document(hit, counts)
                for d in np.flatnonzero(n_hit).tolist():
                    own = np.concatenate([[0], hit[starts[d]:starts[d] + counts[d]], [0]]).astype(np.int8)
                    edges = np.flatnonzero(np.diff(own)).reshape(-1, 2)
                    spans[d] = [{"start": a, "end": b} for a, b in edges.tolist()]
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array(counts), pa.array(n_hit), pa.array(spans, pa.list_(span)),
                    pa.array(found, pa.list_(pa.string()))], ["doc_id", "n_words", "n_hit", "spans", "items"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>")


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, with all their columns."""
    index = Passages(docs, items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                counts, hit, _ = index.search(piece.column("text"))
                yield piece.filter(pa.array(_per_document(hit, counts) == 0))

    return docs.mapInArrow(search, docs.schema)
