"""Corpora as files of token ids, in document order.

``write_token_files`` sorts the documents by id over many tasks; each task encodes
its range and writes one file. ``read_token_files`` gives the ids back per document,
with the number of ids before it in the corpus.

A file is a row of sections. A section holds the ids of some documents in Simple-8b
words (see ``simple8b``): four 64-bit numbers (documents, ids, words, blocks), then
document ids, null flags (a byte each), ids per document, block offsets, words.

Null or empty texts have the end id alone. Documents of equal id stand side by side,
ordered by text; a null id sorts first. An empty table gives no files and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import simple8b
from adlens.llm.batches import pieces
from adlens.llm.files import committed, locate, read_manifest, write_manifest
from adlens.llm.tokens import tokenizer

END_ID = 1


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the end id to each document."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into files under ``folder``, which must be new and shared."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}.ids"
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        documents = total = 0
        with committed(f"{folder}/{name}") as out:
            batch: pa.RecordBatch | None = first
            while batch is not None:
                for piece in pieces(batch):
                    ids, lengths = with_end(*tokenizer(tokenizer_path).encode(piece.column("text")), end_id)
                    words, blocks = simple8b.encode(ids)
                    key = piece.column("doc_id")
                    numbers = key.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                    for part in (np.array([len(lengths), len(ids), len(words), len(blocks)], np.int64), numbers,
                                 key.is_null().to_numpy(zero_copy_only=False).astype(np.uint8), lengths, blocks, words):
                        out.write(part.tobytes())
                    documents, total = documents + len(lengths), total + len(ids)
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"name": [name], "documents": [documents], "ids": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "name string, documents long, ids long").collect()  # a row per file
    write_manifest(folder, sorted((r.asDict() for r in files), key=lambda r: r["name"]))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers, end id included)."""
    entries, before = [], 0
    for entry in read_manifest(folder):
        entries.append((entry["name"], before))
        before += entry["ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = locate(f"{folder}/{row['name']}")
                start = row["before"]
                with store.open_input_stream(path) as f:
                    while head := f.read(32):
                        documents, n, words, blocks = np.frombuffer(head, np.int64).tolist()
                        part = lambda kind, k: np.frombuffer(f.read(k * np.dtype(kind).itemsize), kind)
                        numbers, missing, lengths = part(np.int64, documents), part(np.uint8, documents), part(np.int64, documents)
                        offsets = part(np.int64, blocks)
                        ids = simple8b.decode(part(np.uint64, words), offsets, n).astype("<u4")
                        ends = np.cumsum(lengths)
                        bounds = np.concatenate([[0], ends * 4]).astype(np.int32)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(numbers, mask=missing.astype(bool)),
                            pa.array(start + ends - lengths),
                            pa.Array.from_buffers(pa.binary(), documents, [None, pa.py_buffer(bounds), pa.py_buffer(ids)]),
                        ], ["doc_id", "start", "ids"])
                        start += n

    listed = spark.createDataFrame(entries, "name string, before long").repartition(max(1, len(entries)))
    return listed.mapInArrow(read, "doc_id long, start long, ids binary")
