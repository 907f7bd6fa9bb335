"""Archives, conversations and embeddings: round trips and brute force on small made-up tables."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from adlens.llm.cap_filters import caps, near_duplicate_vectors
from adlens.llm.chat import PART, chat_digests, format_chats, loss_text, read_turns
from adlens.llm.warc import read_archives, write_archives
from adlens.session import scratch_path

PAGES = "page_id long, url string, html string"


def test_archives_read_back_with_revisits(spark):
    long = "é" * 600
    rows = [(1, "http://a.example/x y", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", "no id")]
    folder = scratch_path(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    got = {r.page_id: r for r in read_archives(spark, folder).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[page].payload == (None if page in (1, 2) else payload)
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: 3, 2: 3}
    path = folder.removeprefix("file:")
    files = sorted(f for f in os.listdir(path) if f.endswith(".warc.gz"))
    assert gzip.open(f"{path}/{files[0]}").read().startswith(b"WARC/1.1\r\n")
    again = scratch_path(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, PAGES).repartition(5), again)
    other = again.removeprefix("file:")
    assert [open(f"{path}/{f}", "rb").read() for f in files] == [open(f"{other}/{f}", "rb").read() for f in files]
    none = scratch_path(spark, "test-archives")
    write_archives(spark.createDataFrame([], PAGES), none)
    assert read_archives(spark, none).count() == 0


def test_chats_keep_control_strings_apart_from_marks(spark):
    # Made-up turns whose texts hold control strings, escaped ones among them.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|text|>no", "<␛/s> [␛␛INST]", "<|", None, ""]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, None, None, "a"), (2, 0, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_digests(turns).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:6]))
    assert got[1].loss_sha256 == digest(texts[1] + texts[3] + texts[5])
    assert got[2].turns_sha256 == digest("\na\nassistant\nb\n") and got[2].loss_chars == 1
    assert chat_digests(turns.where("conv_id = 9")).count() == 0


def test_attachments_become_numbered_placeholders(spark):
    content = [("text", "Look: ", None, None), ("image", None, "a.png", 256), ("text", " and ", None, None), ("audio", None, "b.wav", 40)]
    rows = [(1, 0, "user", content), (1, 1, "assistant", [("text", "A cat.", None, None), ("image", None, "c.png", None)]), (1, 2, "user", [])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content {PART}")
    chat = format_chats(turns).withColumns({"turns": read_turns(), "loss": loss_text()}).first()
    assert chat.formatted == ("<|turn|>user<|text|>Look: <|image_1|> and <|audio_2|><|end|>"
                              "<|turn|>assistant<|text|>A cat.<|image_3|><|end|><|turn|>user<|text|><|end|>")
    assert [(a.placeholder, a.ref) for a in chat.attachments] == [("<|image_1|>", "a.png"), ("<|audio_2|>", "b.wav"), ("<|image_3|>", "c.png")]
    assert chat.attachment_tokens == 296 and chat.loss == "A cat."


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 32))
    near = np.repeat(centres, 12, 0) + rng.normal(size=(240, 32)) * 0.12
    vectors = [*near.tolist(), *near[:30].tolist()]
    labels = [k % 2 for k in range(240)] + [k % 2 for k in range(30)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [], vectors[0]]
    rows = [(k, v, lab) for k, (v, lab) in enumerate(zip(vectors + odd, labels + [0] * 5 + [None]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, 0.98).collect()}
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(links, False)
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        root = np.minimum(root, np.where(links, root, len(unit)).min(1))
    assert links.sum() > 300
    assert got == dict(enumerate(zip(links.sum(1).tolist(), root.tolist()))) | {k: (0, k) for k in range(270, 276)}
    assert near_duplicate_vectors(table.where(F.lit(False))).count() == 0


def test_near_vectors_pass_a_filter_in_common():
    rng = np.random.default_rng(8)
    for size, entries in ((1, 64), (2, 64), (5, 512), (12, 64), (32, 64), (64, 256), (64, 1024), (64, 8192)):
        unit = rng.normal(size=(1280, size))
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        aside = rng.normal(size=unit.shape)
        aside -= (aside * unit).sum(1, keepdims=True) * unit
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        other = 0.98 * unit + np.sqrt(1 - 0.98 ** 2) * aside if size > 1 else unit
        for k in range(0, 1280, 128):
            first, second = ({*zip(*(x.tolist() for x in caps(v[k:k + 128], np.zeros(128, int), entries, 0.98)))} for v in (unit, other))
            assert len({row for row, _ in first & second}) == 128, (size, entries)


def test_one_large_label_loses_no_link(spark):
    # Made-up vectors of one label: 20,000 in all, most of them in pairs close to the threshold.
    rng = np.random.default_rng(9)
    first = rng.normal(size=(10_000, 32))
    vectors = np.concatenate([first, first + rng.normal(size=first.shape) * 0.2])
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = np.zeros(len(vectors), int)
    for row in near_duplicate_vectors(table.withColumn("label", F.lit(1)), 0.98).collect():
        got[row.vec_id] = row.n_links
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = np.concatenate([(unit[k:k + 2000] @ unit.T >= 0.98).sum(1) - 1 for k in range(0, len(unit), 2000)])
    assert links.sum() > 5000 and (got == links).all()
