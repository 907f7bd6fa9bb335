"""Hashing the words and shingles of whole Arrow columns with numpy.

Words are maximal runs of a set of bytes, compared with A-Z in lower case if wanted. A word's
hash chains its bytes, eight at a time, through a mixing function; a shingle's hash
combines those of its words in order. Sets of such hashes stand for sets of shingles:
two different shingles share one of the 2^64 values with negligible chance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from adlens.llm.batches import text_bytes, within

#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
#: Longer words are hashed one by one.
_LONG_WORD = 256


def word_bytes(separators: bytes) -> np.ndarray:
    """A table of which bytes belong to words: all but the separators."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words parted by white space, and words of letters and digits (any byte beyond ASCII counts as a letter).
SPACED = word_bytes(bytes([32, *range(9, 14)]))
ALPHANUMERIC = word_bytes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings of ``data`` from each of ``starts`` to its end; none may be empty."""
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    lengths = ends - starts
    # The number of bytes comes first, so that zero bytes at the end count.
    hashes = mixed(lengths.astype(np.uint64) * np.uint64(_BASE) ^ _first_bytes(eights[starts], lengths))
    more = np.flatnonzero(lengths > 8)
    for k in more[lengths[more] > _LONG_WORD].tolist():
        hashes[k] = xxhash.xxh3_64_intdigest(data[starts[k]:ends[k]])
    more = more[lengths[more] <= _LONG_WORD]
    done = 8
    while len(more):
        part = _first_bytes(eights[starts[more] + done], lengths[more] - done)
        hashes[more] = mixed(hashes[more] * np.uint64(_BASE) + part)
        done += 8
        more = more[lengths[more] > done]
    return hashes


def _first_bytes(eights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Values of eight bytes with all but the first ``lengths`` set to zero."""
    unused = np.uint64(8) * (np.uint64(8) - np.minimum(lengths, 8).astype(np.uint64))
    return eights << unused


class Words(NamedTuple):
    """Hashes of all words of a column back to back, words per row, and where each
    word starts and ends in its row's bytes."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def spans(inside: np.ndarray, bounds: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and words per text.

    ``inside`` tells which bytes belong to words and ``bounds`` where texts start; a word
    also starts at each of ``cuts``.
    """
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[firsts] = inside[firsts]  # a text's first word may touch the text before it
    if cuts is not None:
        opens[cuts] = True
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.diff(np.searchsorted(starts, bounds))


def words(texts: pa.Array, table: np.ndarray = SPACED, fold: bool = True) -> Words:
    """Hash the words of each text; a null text has none. ``fold`` takes A-Z in lower case."""
    data, bounds = text_bytes(texts)
    if fold:
        data = LOWER[data]
    starts, ends, counts = spans(table[data], bounds)
    origin = np.repeat(bounds[:-1], counts)
    return Words(hash_spans(data, starts, ends), counts, starts - origin, ends - origin)


def run_hashes(hashes: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``lengths`` words that begin at the indexes ``at``."""
    total = np.zeros(len(at), np.uint64)
    least, most = (int(f(lengths, initial=1)) for f in (np.min, np.max))
    padded = np.concatenate([hashes, np.zeros(most, np.uint64)])
    for k in range(most):
        # Turning the sum between words keeps their order. A run that has ended keeps its sum.
        longer = ((total << np.uint64(7)) | (total >> np.uint64(57))) * np.uint64(_BASE) + padded[at + k]
        total = longer if k < least else np.where(lengths > k, longer, total)
    return mixed(total)


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each row, and runs per row.

    A row with fewer words, but not none, has its whole sequence as its one run.
    """
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    at = np.repeat(np.cumsum(counts) - counts, runs) + within(runs)
    short = (counts > 0) & (counts < size)
    lengths = np.repeat(np.where(short, counts, size), runs) if short.any() else np.full(len(at), size)
    return run_hashes(hashes, at, lengths), runs


def distinct_sets(values: np.ndarray, runs: np.ndarray) -> list[np.ndarray]:
    """Each row's distinct values, sorted."""
    out = []
    ends = np.cumsum(runs)
    for a, b in zip((ends - runs).tolist(), ends.tolist()):
        part = np.sort(values[a:b])
        out.append(part[np.concatenate([[True], part[1:] != part[:-1]])] if b > a else part)
    return out
