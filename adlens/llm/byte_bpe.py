"""Byte-level BPE token ids for texts, and the bytes of token ids.

Ranks come from a local file, a line per token: its bytes in base64, then its id. The
``tiktoken`` library splits a text by a pattern and merges the bytes of each match by rank.
It holds all matches of a text at once, so long texts are cut before it sees them, at places
where a match ends whatever stands around it: ahead of white space that follows anything else. Long white space is merged without the
pattern, whose look-ahead runs out of stack there.

Ids turn back into raw bytes, not into text: a single id may hold part of a character.
Null and empty texts have no ids, and no ids are no bytes. Rows don't depend on each other.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import pieces, text_bytes
from adlens.llm.tokens import TOGETHER, Encoded, RememberedIds, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
#: What the rank file's tokens were made of: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLANK = np.isin(np.arange(256), [9, 10, 13, 32])
#: White space as the pattern means it, where it is long.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


@lru_cache(maxsize=4)
def encoding(ranks: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The worker's encoder for a rank file."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def encode_text(ranks: str, text: str, pattern: str = SPLIT_PATTERN) -> list[int]:
    """The ids of a text, which may hold white space of any length."""
    encoder = encoding(ranks, pattern)
    ids, start = [], 0
    for blank in _LONG_BLANK.finditer(text):
        ids += encoder.encode_ordinary(text[start:blank.start()])
        # The last blank belongs to what follows, if anything does.
        start = blank.end() - (blank.end() < len(text))
        ids += encoding(ranks, r"\s+").encode_ordinary(text[blank.start():start])
    return ids + encoder.encode_ordinary(text[start:])


def parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts can be cut without a change of their ids: starts, ends and parts per text.

    The pattern may match white space only by itself or ahead of other signs.
    """
    blank = np.flatnonzero(_BLANK[data])
    blank = blank[blank > 2]
    third, second, before = (data[blank - k] for k in (3, 2, 1))
    # Beyond ASCII, white space begins with one of these bytes; so does much else, which is not cut off.
    signs = (before > 32) & (before < 127) | (before > 127) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))
    opens = np.zeros(len(data), bool)
    opens[blank[signs]] = opens[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(opens)
    return starts, np.append(starts[1:], len(data)), np.diff(np.searchsorted(starts, bounds))


class ByteEncoder:
    """Encodes batches of texts, new parts only."""

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN):
        self._ranks, self._pattern = ranks, pattern
        self._encoder = encoding(ranks, pattern)
        self._sizes = np.zeros(self._encoder.max_token_value + 1, np.int64)
        for token in self._encoder.token_byte_values():
            self._sizes[self._encoder.encode_single_token(token)] = len(token)
        self._known = RememberedIds(self._encoded)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and each text's number of ids. Null is empty."""
        data, bounds = text_bytes(texts)
        return self._known.of(data, *parts(data, bounds))

    def _encoded(self, new: list[bytes]) -> Encoded:
        joined = [k for k, part in enumerate(new) if part[0] < 33 and 32 < part[-1] < 127 and len(part) < 1000 and _BLANK[part[0]]]
        # These can stand side by side in one text, whose ids are parted by the bytes they stand for.
        for k in range(0, len(joined), TOGETHER):
            chosen = joined[k:k + TOGETHER]
            own = [new[k] for k in chosen]
            ids = np.array(self._encoder.encode_ordinary(b"".join(own).decode()), np.uint32)
            ends = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum(list(map(len, own)))) + 1
            yield chosen, ids, np.diff(ends, prepend=0)
        for k in set(range(len(new))) - set(joined):
            ids = np.array(encode_text(self._ranks, new[k].decode(), self._pattern), np.uint32)
            yield [k], ids, np.array([len(ids)])


@lru_cache(maxsize=2)
def byte_encoder(ranks: str, pattern: str) -> ByteEncoder:
    """The worker's encoder, with what it remembers."""
    return ByteEncoder(ranks, pattern)


def with_byte_ids(docs: DataFrame, ranks: str | None = None, pattern: str = SPLIT_PATTERN,
                  text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of a text column in the column ``ids``, which is replaced if there.

    ``ranks`` is a path that all workers can open; by default ``byte_bpe_multi_50k.tiktoken``
    in ``TOKENIZER_DIR``. Strings that other encoders treat as special tokens are plain text.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = byte_encoder(ranks or tokenizer_file(RANKS), pattern)
        found = [encoder.encode(piece.column("text")) for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]))]
        offsets = np.cumsum(np.concatenate([[0], *(counts for _, counts in found)])).astype(np.int32)
        every = np.concatenate([np.empty(0, np.uint32), *(own for own, _ in found)])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(every.view(np.int32)))

    return docs.withColumn(ids, encode(text))


def with_decoded_bytes(docs: DataFrame, ranks: str | None = None,
                       ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that a column of token ids stands for in the column ``decoded``."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        encoder = encoding(ranks or tokenizer_file(RANKS))
        return pa.array([encoder.decode_bytes(row.values.to_pylist() if row.is_valid else []) for row in rows], pa.binary())

    return docs.withColumn(decoded, decode(ids))
