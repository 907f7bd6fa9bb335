"""Finding stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period p (words p apart are equal) that
no neighbouring word extends, at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words long.
Collapsing a text keeps the first period of each run.

Runs are found in a suffix array of the words with the lengths of common prefixes (LCP). In an
interval of suffixes that share just the first d words, a word sequence of length d stands twice
in a row where suffix i and suffix i + d or i - d fall into different children (the branching
tandem repeats of Gusfield and Stoye). The inverse suffix array tells this, and only the smaller
children need a look. The end of such a square is the end of its run; rotated to the left as far
as words agree, it gives the start. No tree is built: intervals are found for whole batches by
numpy. Only texts with four words that stand in a row three times go this way, as all texts
with runs have such.

Words are parted by ASCII white space and compared as they are, by 64-bit hashes. Null and empty
texts have no words. Rows don't depend on each other, so repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import pieces, within
from adlens.llm.shingles import SPACED, mixed, shingles, words

MIN_REPEATS, MIN_WORDS = 4, 6


def _apart(text: np.ndarray) -> np.ndarray:
    """Values that make equal hashes of different texts differ."""
    return mixed(text.astype(np.uint64) + np.uint64(1))


def _prefix_classes(keys: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For lengths 1, 2, 4, ...: numbers that are equal where as many words are, and order the suffixes.

    ``keys`` are equal for equal words of one text, ``ends`` where each word's text ends. The last
    numbers are all different: the inverse suffix array. Each array has an item more, for the end.
    """
    n = len(keys)
    order = np.argsort(keys)
    new = np.ones(n, bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    rank = np.empty(n + 1, np.int32)
    rank[order], rank[n] = np.maximum.accumulate(np.where(new, np.arange(n), 0)), -1
    classes, length = [rank], 1
    active = order[~(new & np.append(new[1:], True))]
    while len(active):
        after = active + length
        follows = np.where(after < ends[active], rank[np.minimum(after, n)], -1)
        by = np.lexsort((follows, rank[active]))
        active, follows = active[by], follows[by]
        group = rank[active]
        first = np.ones(len(active), bool)
        first[1:] = group[1:] != group[:-1]
        new = first.copy()
        new[1:] |= follows[1:] != follows[:-1]
        at = np.arange(len(active))
        rank = rank.copy()
        rank[active] = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(first, at, 0))
        classes.append(rank)
        active = active[~(new & np.append(new[1:], True))]
        length *= 2
    return classes


def _next_below(values: np.ndarray, at: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each place, the next one behind it whose value is less than ``limit``."""
    least = [np.append(values, np.iinfo(values.dtype).min)]  # of 1, 2, 4, ... values
    while len(least[-1]) > 1 << len(least) - 1:
        step = 1 << len(least) - 1
        least.append(np.minimum(least[-1][:-step], least[-1][step:]))
    at = at + 1
    for k in range(len(least) - 1, -1, -1):
        inside = at < len(least[k])
        skip = inside & (least[k][np.where(inside, at, 0)] >= limit)
        at = at + (skip << k)
    return at


def _squares(classes: list[np.ndarray], starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares whose last word can't be followed by one more of the period."""
    n = len(starts)
    place = classes[-1][:n]  # the inverse suffix array
    suffixes = np.empty(n, np.int64)
    suffixes[place] = np.arange(n)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for k in range(len(classes) - 2, -1, -1):
        same = classes[k][a] == classes[k][b]
        a += same << k
        b += same << k
    common = np.concatenate([[-1], a - suffixes[:-1]])  # with the suffix before, in words
    inner = np.flatnonzero(common > 0)
    depth = common[inner]
    # Children of an interval part where neighbours share just its depth.
    left = n - 1 - _next_below(common[::-1], n - 1 - inner, depth)
    right = _next_below(common, inner, depth) - 1
    child_end = _next_below(common, inner, depth + 1) - 1
    before = n - 1 - _next_below(common[::-1], n - 1 - inner, depth + 1)
    leading = before == left  # the interval's first child has no such place of its own
    low, high = np.concatenate([inner, left[leading]]), np.concatenate([child_end, inner[leading] - 1])
    left, right, depth = (np.concatenate([x, x[leading]]) for x in (left, right, depth))
    size = high - low + 1
    order = np.lexsort((size, right, left))
    largest = np.ones(len(order), bool)
    largest[:-1] = (left[order][1:] != left[order][:-1]) | (right[order][1:] != right[order][:-1])
    # A run's periods all start alike, so its interval holds as many suffixes.
    small = order[~largest]
    small = small[right[small] - left[small] + 1 >= MIN_REPEATS]
    size = size[small]
    low, high, left, right, depth = (np.repeat(x[small], size) for x in (low, high, left, right, depth))
    one = suffixes[low + within(size)]
    found = []
    for other in one - depth, one + depth:
        inside = (other >= starts[one]) & (other < ends[one])
        where = place[np.where(inside, other, 0)]
        square = inside & (where >= left) & (where <= right) & ((where < low) | (where > high))
        found.append(np.column_stack([np.minimum(one, other), depth])[square])
    return tuple(np.unique(np.concatenate(found), axis=0).T)


def find_runs(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of all runs, in order of text, start and period.

    ``hashes`` are those of the words of several texts back to back, ``counts`` their numbers.
    """
    grams, per_text = shingles(hashes, counts, 4)
    owner = np.repeat(np.arange(len(counts)), per_text)
    keys, first, times = np.unique(grams ^ _apart(owner), return_index=True, return_counts=True)
    texts = np.unique(owner[first[times >= 3]])
    counts_there = counts[texts]
    if not len(texts):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    ends = np.cumsum(counts_there)
    own = np.repeat((np.cumsum(counts) - counts)[texts], counts_there) + within(counts_there)
    text = np.repeat(np.arange(len(texts)), counts_there)
    starts = (ends - counts_there)[text]
    classes = _prefix_classes(hashes[own] ^ _apart(text), ends[text])
    square, period = _squares(classes, starts, ends[text])
    start = square.copy()
    for k in range(len(classes) - 2, -1, -1):
        back = start - (1 << k)
        inside = back >= starts[square]
        back = np.where(inside, back, 0)
        start -= (inside & (classes[k][back] == classes[k][back + period])) << k
    length = square + 2 * period - start
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    start, length, period = start[long], length[long], period[long]
    # A multiple of a run's period is found as well; the smallest counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return texts[text[start]], start - starts[start], length, period


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_words``, the ``runs`` by start and period, and
    the ``collapsed`` text, its remaining words parted by single spaces."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"), SPACED, fold=False)
                text, start, length, period = find_runs(found.hashes, found.counts)
                first = np.searchsorted(text, np.arange(len(found.counts) + 1))
                collapsed = []
                for k, row in enumerate(piece.column("text")):
                    own = row.as_buffer().to_pybytes().split() if row.is_valid else []
                    if first[k] < first[k + 1]:
                        change = np.zeros(len(own) + 1, np.int64)
                        runs = slice(first[k], first[k + 1])
                        np.add.at(change, start[runs] + period[runs], 1)
                        np.add.at(change, start[runs] + length[runs], -1)
                        own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                    collapsed.append(b" ".join(own))
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array(found.counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string()),
                ], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period; without runs it is null.
    """
    found = periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("period")))
    best = F.array_max(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
