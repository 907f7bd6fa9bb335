"""Encoding texts with a word-level BPE tokenizer, one distinct word at a time.

A tokenizer that splits texts at white space before it merges characters gives a
word the same ids wherever it stands. So each worker encodes a word once and keeps
its ids, which is several times faster than encoding whole texts.

The words to remember are told apart by 64-bit hashes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from adlens.llm.batches import text_bytes, within
from adlens.llm.shingles import LOWER, hash_spans, spans

#: Words that a worker remembers, at some 40 bytes each; at the limit it keeps those that
#: came more than once, and of these at most half the limit.
REMEMBERED_WORDS = 600_000
#: New words encoded as one text.
TOGETHER = 256


#: Some of a list of new words by number, their ids back to back, and ids per word.
Encoded = Iterator[tuple[list[int], np.ndarray, np.ndarray]]


class RememberedIds:
    """The token ids of words; ``encode`` gives those of words that are new."""

    def __init__(self, encode: Callable[[list[bytes]], Encoded]):
        self._encode = encode
        # By hash of a word, in order: where its ids start, how many they are, and how often it came.
        self._hashes = np.empty(0, np.uint64)
        self._starts, self._lengths, self._seen = (np.empty(0, np.int64) for _ in range(3))
        self._ids = np.empty(0, np.uint32)

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words of ``data`` back to back, and ids per text; ``counts`` are words per text."""
        if len(self._hashes) > REMEMBERED_WORDS:
            self._forget()
        hashes, first, place = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inner = at < len(self._hashes)
        new[inner] = self._hashes[at[inner]] != hashes[inner]
        if new.any():
            whole, own = data.tobytes(), first[new]
            self._learn([whole[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())], hashes[new], at[new])
            at += np.cumsum(new) - new
        self._seen[at] += np.bincount(place, minlength=len(at))
        codes = at[place]
        lengths = self._lengths[codes]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._starts[codes] - totals[:-1], lengths) + np.arange(totals[-1])]
        return ids, np.diff(totals[np.concatenate([[0], np.cumsum(counts)])])

    def _forget(self) -> None:
        kept = np.flatnonzero(self._seen > 1)
        if len(kept) > REMEMBERED_WORDS // 2:
            kept = np.sort(kept[np.argsort(-self._seen[kept], kind="stable")[:REMEMBERED_WORDS // 2]])
        lengths = self._lengths[kept]
        self._ids = self._ids[np.repeat(self._starts[kept], lengths) + within(lengths)]
        self._hashes, self._starts, self._lengths = self._hashes[kept], np.cumsum(lengths) - lengths, lengths
        self._seen = np.zeros(len(kept), np.int64)

    def _learn(self, new: list[bytes], hashes: np.ndarray, at: np.ndarray) -> None:
        """Store the ids of new words at their places among the known ones."""
        starts, lengths = np.empty(len(new), np.int64), np.empty(len(new), np.int64)
        pool, size = [self._ids], len(self._ids)
        for chosen, ids, counts in self._encode(new):
            starts[chosen], lengths[chosen] = size + np.cumsum(counts) - counts, counts
            pool.append(ids)
            size += len(ids)
        self._starts = np.insert(self._starts, at, starts)
        self._lengths = np.insert(self._lengths, at, lengths)
        self._seen = np.insert(self._seen, at, 0)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._ids = np.concatenate(pool)


class WordTokenizer:
    """Encodes batches of texts exactly as the tokenizer file says, without special tokens.

    ``path`` names a tokenizer of the ``tokenizers`` library that lower-cases, whose
    pre-tokenizer drops white space and whose BPE marks word ends with a suffix.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = self._tokenizer.model.end_of_word_suffix
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # For words of lower-case ASCII letters, which need neither changing nor parting.
        self._plain = Tokenizer.from_file(path)
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._known = RememberedIds(self._encoded)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and each text's number of ids. Null is empty."""
        data, bounds = text_bytes(texts)
        # Lower-casing A-Z first changes nothing unless a combining mark (lead bytes CC, CD) may join a capital.
        if not ((data == 0xCC) | (data == 0xCD)).any():
            data = LOWER[data]
        # Both are white space to the tokenizer; any other kind stays inside a word and is dropped there.
        blank = (data == 32) | (data == 10)
        # The tokenizer parts a full stop or comma from the letter before it. Done here where either
        # ends a word, this leaves fewer different words to learn.
        stops = np.flatnonzero((data == 44) | (data == 46))
        before, after = np.r_[np.uint8(0), data][stops], np.r_[blank, True][stops + 1]
        after |= np.isin(stops + 1, bounds)
        letter = ((before | 32) >= 97) & ((before | 32) <= 122) & ~np.isin(stops, bounds)
        return self._known.of(data, *spans(~blank, bounds, stops[letter & after]))

    def _encoded(self, new: list[bytes]) -> Encoded:
        words = b" ".join(new).decode().split(" ")
        plain, letters, rest = [], [], []
        for k, word in enumerate(words):
            (rest if not word.isalpha() else plain if word.isascii() and word.islower() else letters).append(k)
        for tokenizer, kind in (self._plain, plain), (self._tokenizer, letters):
            for k in range(0, len(kind), TOGETHER):
                chosen = kind[k:k + TOGETHER]
                # Several words of letters make one text, whose ids are parted at the word-end marks.
                ids = np.array(tokenizer.encode_batch_fast([" ".join([words[k] for k in chosen])], add_special_tokens=False)[0].ids, np.uint32)
                ends = np.flatnonzero(self._ends_word[ids]) + 1
                if len(ends) == len(chosen):
                    yield chosen, ids, np.diff(ends, prepend=0)
                else:  # A letter whose lower case holds a mark is parted further. Then each word is encoded alone.
                    rest += chosen
        for k in range(0, len(rest), TOGETHER):
            chosen = rest[k:k + TOGETHER]
            found = [e.ids for e in self._tokenizer.encode_batch_fast([words[k] for k in chosen], add_special_tokens=False)]
            yield chosen, np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str | None = None) -> WordTokenizer:
    """The worker's tokenizer for a file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    path = path or tokenizer_file("word_bpe_49k.json")
    if path not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
