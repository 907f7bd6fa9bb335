"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces of its length; nothing else is
cut. The pieces are then dealt at random into shards that one task packs each, by
bin completion (Korf 2002): the largest piece left opens a sequence, and the filling
around it that wastes least, of any number of pieces, completes it. Best-fit decreasing
gives the incumbent; if it wastes anything, pairs are tried, then all sums that the pieces
left can reach. A completed sequence is final, but a shard's last pieces, where fillings
run short, are packed by branch and bound.

Null or empty texts are one piece with the end id alone. Rows with the same
``doc_id`` are documents of their own. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import pieces
from adlens.llm.token_store import with_end
from adlens.llm.tokens import tokenizer
from adlens.session import scratch_path, stored

CAPACITY = 2048
END_ID = 0
#: Pieces that a task packs together.
SHARD_PIECES = 50_000
#: The last pieces of a shard, packed by branch and bound over this many nodes at most;
#: the best packing found counts when they run out.
TAIL_PIECES, TAIL_NODES = 40, 5_000


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and cut them: ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids_crc32`` per piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                ids, lengths = with_end(*tokenizer(tokenizer_path).encode(part.column("text")), end_id)
                counts = -(-lengths // capacity)
                owner = np.repeat(np.arange(len(lengths)), counts)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = number * capacity
                size = np.minimum(lengths[owner] - start, capacity)
                data, ends = memoryview(ids.astype("<u4").view(np.uint8)), np.cumsum(size) * 4
                crc = [zlib.crc32(data[a:b]) for a, b in zip((ends - size * 4).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(start),
                    pa.array(size), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _fullest(sizes: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The sizes with the greatest sum within ``room``; of several such fillings, that of the
    largest pieces, which no other dominates."""
    sizes = sizes[:bisect_right(sizes, room)]
    reached, within = [1], (1 << room + 1) - 1  # bit n: pieces of the sizes so far can fill n
    for size in sizes:
        sums, left, step = reached[-1], min(counts[size], room // size), 1
        while left:
            step = min(step, left)
            sums |= sums << step * size & within
            left, step = left - step, 2 * step
        reached.append(sums)
    left, chosen = reached.pop().bit_length() - 1, []
    while sizes:
        size, before = sizes.pop(), reached.pop()
        number = min(counts[size], left // size)
        while not before >> left - number * size & 1:
            number -= 1
        chosen += [size] * number
        left -= number * size
    return chosen


def _filling(sizes: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The sizes that fill ``room`` best next to the largest piece.

    The best-fit filling comes first, then those of two pieces, then all others; the first
    that wastes nothing is taken.
    """
    k = bisect_right(sizes, room)
    if not k:
        return []
    best, waste = [], room
    left, chosen = room, []  # best fit decreasing: the incumbent
    taken: dict[int, int] = {}
    while left and (j := bisect_right(sizes, left)):
        while j and counts[sizes[j - 1]] <= taken.get(sizes[j - 1], 0):
            j -= 1
        if not j:
            break
        size = sizes[j - 1]
        taken[size] = taken.get(size, 0) + 1
        chosen.append(size)
        left -= size
    best, waste = chosen, left
    for i in range(k - 1, -1, -1):
        if not waste:
            break
        first = sizes[i]
        rest = room - first
        if rest > 2 * first:  # what is left could only be filled by ever more small pieces
            break
        j = bisect_right(sizes, min(rest, first))
        while j and sizes[j - 1] == first and counts[first] < 2:
            j -= 1
        if j and rest - sizes[j - 1] < waste:
            best, waste = [first, sizes[j - 1]], rest - sizes[j - 1]
    if waste and sum(fullest := _fullest(sizes, counts, room)) > room - waste:
        return fullest
    return best


def _take_next(sizes: list[int], counts: dict[int, int], capacity: int) -> list[int]:
    """Take the largest piece and those that fill its sequence out of ``sizes`` and ``counts``."""
    largest = sizes[-1]
    counts[largest] -= 1  # it is in the sequence already
    filling = [largest, *_filling(sizes if counts[largest] else sizes[:-1], counts, capacity - largest)]
    counts[largest] += 1
    for size in filling:
        counts[size] -= 1
        if not counts[size]:
            sizes.remove(size)
    return filling


def _tail(completed: list[list[int]], capacity: int) -> list[list[int]]:
    """Branch and bound over the few pieces of ``completed``, sequences to improve on: each piece
    opens a sequence or joins an open one."""
    order = sorted((s for b in completed for s in b), reverse=True)
    best: list[list[int]] = []
    for size in order:  # best fit decreasing
        fits = [b for b in best if sum(b) + size <= capacity]
        if fits:
            max(fits, key=sum).append(size)
        else:
            best.append([size])
    best = min(completed, best, key=len)
    least, nodes = -(-sum(order) // capacity), 0
    stack: list[tuple[int, list[list[int]]]] = [(0, [])]
    after = [sum(order[k:]) for k in range(len(order) + 1)]
    while stack and len(best) > least and nodes < TAIL_NODES:
        k, bins = stack.pop()
        nodes += 1
        free = sum(capacity - sum(b) for b in bins)
        if len(bins) + max(0, -(-(after[k] - free) // capacity)) >= len(best):
            continue
        if k == len(order):
            best = bins
            continue
        stack.append((k + 1, [*bins, [order[k]]]))
        fills = {sum(b): i for i, b in enumerate(bins) if sum(b) + order[k] <= capacity}
        for _, i in sorted(fills.items()):  # the fullest is tried first
            stack.append((k + 1, [b + [order[k]] if i == j else b for j, b in enumerate(bins)]))
    return best


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece may exceed ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    sizes, starts = np.unique(lengths[order], return_index=True)
    waiting = {int(s): list(part) for s, part in zip(sizes, np.split(order, starts[1:]))}
    counts = {s: len(w) for s, w in waiting.items()}
    distinct = sizes.tolist()
    left = len(lengths)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    fillings, last = [], []
    while distinct:
        own = fillings if left > TAIL_PIECES else last
        own.append(_take_next(distinct, counts, capacity))
        left -= len(own[-1])
    for made, filling in enumerate(fillings + _tail(last, capacity)):
        at = 0
        for size in filling:
            piece = waiting[size].pop()
            sequence[piece], offset[piece] = made, at
            at += size
    return sequence, offset


def pack_pieces(cut: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``."""
    # Encoding is the costly part; the packing tasks start from its result.
    cut = stored(cut, scratch_path(cut.sparkSession, "token-pieces"))
    shards = max(1, -(-cut.count() // shard_pieces))

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="shard").assign(sequence_id=sequence * shards + rows["shard"].to_numpy(), offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema) + ", sequence_id long, offset long"
    mixed = F.xxhash64(*(F.col(c) for c in cut.columns))
    return cut.withColumn("shard", F.pmod(mixed, F.lit(shards))).groupBy("shard").applyInPandas(pack_shard, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Encode, cut and pack ``docs``: a row per piece with its place in a sequence."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity), capacity)
