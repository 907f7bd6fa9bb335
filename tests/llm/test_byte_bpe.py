"""Byte-level BPE: ids as the library gives them for whole texts, and an exact round trip."""

import random

import pyarrow as pa
import pytest

from adlens.llm.byte_bpe import RANKS, SPLIT_PATTERN, ByteEncoder, encode_text, encoding, with_byte_ids, with_decoded_bytes
from adlens.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def encoder():
    return encoding(tokenizer_file(RANKS))


def test_ids_are_those_of_the_library(encoder):
    rng = random.Random(3)
    signs = ["a", "Re", "'", "s", "'ll", "7", "½", " ", " ", "  ", "\n", "\t", "\r", "　", "\xa0", "\u2003", "\x1c", "\x85", "!", "é", "à", "猫",
             "’", "🙂", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000)] + [None, "", " ", "a", "\n\na"]
    remembering = ByteEncoder(tokenizer_file(RANKS), SPLIT_PATTERN)
    for k in range(0, len(texts), 500):
        own = texts[k:k + 500]
        ids, counts = remembering.encode(pa.array(own, pa.string()))
        ids = iter(ids.tolist())
        for text, n in zip(own, counts, strict=True):
            assert [next(ids) for _ in range(n)] == encoder.encode_ordinary(text or ""), repr(text)


def test_long_white_space(encoder):
    for text in (" " * 9000 + "x", "x" + "\n " * 3000, "a" + " " * 5000 + "\t7" + "　" * 4100 + "\x1c b"):
        assert encode_text(tokenizer_file(RANKS), text) == encoder.encode_ordinary(text)
    assert encoder.decode_bytes(encode_text(tokenizer_file(RANKS), "x" + " " * 3_000_000 + "x")) == b"x" + b" " * 3_000_000 + b"x"


def test_ids_turn_back_into_the_same_bytes(spark, encoder):
    texts = ["It's 12 cats.", None, "", " \n ", "猫 🙂 é", "word " * 60_000, "x" * 100_000, "It's 12 cats.", "<|endoftext|>"]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = with_decoded_bytes(with_byte_ids(docs)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row["ids"] == encoder.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()


def test_an_empty_table_and_null_ids(spark):
    assert with_byte_ids(spark.createDataFrame([], "text string")).collect() == []
    assert bytes(with_decoded_bytes(spark.createDataFrame([(None,)], "ids array<int>")).first()["decoded"]) == b""
