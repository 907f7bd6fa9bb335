"""Language identification by a small convolutional network over bytes.

Bytes fall into 64 classes. Filters two, three and four bytes wide slide over windows of
``WINDOW`` bytes; each filter's largest response in a window goes to a softmax over the
languages. A text's windows cover it from end to end, and their mean probabilities decide.

The network is trained with numpy on the driver, on a sample of labelled texts of bounded
size (``SAMPLE_TEXTS`` a language, ``SAMPLE_BYTES`` from anywhere in each). Prediction reads whole texts.
A text that is null or holds no letter is ``und`` with score 0; so is every text if no
label was given to learn from. Rows are predicted independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import pieces, text_bytes, within

UNDETERMINED = "und"
WINDOW = 256
#: Filters of each width.
FILTERS = 8
WIDTHS = (2, 3, 4)
SAMPLE_TEXTS, SAMPLE_BYTES = 600, 2048
STEPS, BATCH, RATE = 500, 128, 0.02


def _byte_classes() -> np.ndarray:
    """Class 0: no text; 1-26: letters; then white space, digits, other ASCII; 30-32: lead
    bytes of two, three and four; 33-63: what follows them, two bytes a class."""
    table = np.full(256, 29, np.uint8)
    table[[*range(9, 14), 32]] = 27
    table[48:58] = 28
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[0x80:0xC0] = np.minimum(33 + np.arange(64) // 2, 63)
    table[0xC0:0xE0], table[0xE0:0xF0], table[0xF0:] = 30, 31, 32
    return table


_CLASSES = _byte_classes()


def windows(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of the windows that cover each text, a column each, and windows per text."""
    sizes = np.diff(bounds)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    out[np.repeat((np.cumsum(counts) - counts) * WINDOW, sizes) + within(sizes)] = _CLASSES[raw]
    return out.reshape(-1, WINDOW).T, counts


@dataclass
class LanguageModel:
    """``tables``: by place in a filter, class of the byte there, and filter."""

    languages: list[str]
    tables: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def __post_init__(self):
        # Two neighbouring bytes at a time: one look-up instead of two.
        self._pairs = [(self.tables[k][:, None] + self.tables[k + 1][None]).reshape(64 * 64, -1).astype(np.float32) for k in (0, 2)]

    def responses(self, columns: np.ndarray) -> np.ndarray:
        """Each filter's response at each place of each window."""
        pairs = columns[:-1].astype(np.int32) * 64 + columns[1:]
        out = self._pairs[0].take(pairs[:-2], 0)
        out += self._pairs[1].take(pairs[2:], 0)
        return out

    def probabilities(self, columns: np.ndarray, together: int = 128) -> np.ndarray:
        """Per window the probability of each language."""
        pooled = np.concatenate([self.responses(columns[:, k:k + together]).max(0) for k in range(0, columns.shape[1], together)])
        return _softmax(np.maximum(pooled + self.bias, 0) @ self.weights + self.offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(texts: list[bytes], labels: list[str]) -> LanguageModel:
    """Fit the network to labelled texts by Adam on random windows, short ones included."""
    rng = np.random.default_rng(7)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    width = np.repeat(WIDTHS, FILTERS)
    inside = (np.arange(4)[:, None] < width)[:, None, :]
    model = [rng.normal(0, 0.3, (4, 64, len(width))) * inside, np.zeros(len(width)),
             rng.normal(0, 0.3, (len(width), len(languages))), np.zeros(len(languages))]
    mean, square = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model]
    by_language = [np.flatnonzero(target == k) for k in range(len(languages))]
    for step in range(1, STEPS + 1):
        wanted = rng.integers(0, len(languages), BATCH)  # rare languages count as much as common ones
        chosen = [texts[rng.choice(by_language[k])] for k in wanted]
        cuts = [int(rng.integers(0, max(1, len(t) - 40))) for t in chosen]
        crops = [t[c:c + int(rng.integers(20, WINDOW + 1))] for t, c in zip(chosen, cuts)]
        columns, _ = windows(np.frombuffer(b"".join(crops), np.uint8), np.cumsum([0, *map(len, crops)]))
        net = LanguageModel(languages, *model)
        found = net.responses(columns)
        at = found.argmax(0)
        pooled = np.take_along_axis(found, at[None], 0)[0] + net.bias
        active = np.maximum(pooled, 0)
        error = _softmax(active @ net.weights + net.offset)
        error[np.arange(BATCH), wanted] -= 1
        error /= BATCH
        back = (error @ net.weights.T) * (pooled > 0)
        slopes = np.zeros_like(model[0])
        rows, filters = np.indices(at.shape)
        for k in range(4):
            np.add.at(slopes[k], (columns[at + k, rows], filters), back)
        for i, slope in enumerate([slopes * inside, back.sum(0), active.T @ error, error.sum(0)]):
            mean[i] += 0.1 * (slope - mean[i])
            square[i] += 0.01 * (slope**2 - square[i])
            model[i] = model[i] - RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, *model)


def fit(labelled: DataFrame) -> LanguageModel | None:
    """Train on ``labelled`` (``doc_id``, ``text``, ``lang``; null languages are left out)."""
    known = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    # A text is in the sample if its hash lies in a share of all hashes fit for its language.
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_TEXTS / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    data = F.col("text").cast("binary")
    # A stretch from anywhere in the text; the same on every run.
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.octet_length("text") - SAMPLE_BYTES, F.lit(0)) + 1).cast("int")
    sample = known.where(place < share[F.col("lang")]).select("lang", F.substring(data, start, F.lit(SAMPLE_BYTES)).alias("text"))
    rows = sorted((r["lang"], bytes(r["text"])) for r in sample.limit(2 * SAMPLE_TEXTS * len(counts)).collect() if r["text"])
    return train([t for _, t in rows], [k for k, _ in rows]) if rows else None


def has_letter(text: str = "text") -> Column:
    """Whether the column holds a letter of any script."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identified(docs: DataFrame, model: LanguageModel | None, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of each ``text`` and its probability in two more columns.

    Columns of these names are replaced.
    """
    docs = docs.drop(lang, score)
    if model is None:
        return docs.withColumns({lang: F.lit(UNDETERMINED), score: F.lit(0.0)})

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, sure = [], []
        for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"])):
            columns, counts = windows(*text_bytes(piece.column("text")))
            each = np.add.reduceat(model.probabilities(columns), np.cumsum(counts) - counts) / counts[:, None]
            best.append(each.argmax(1))
            sure.append(each.max(1))
        names = pa.array(model.languages).take(pa.array(np.concatenate(best))) if best else pa.array([], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(sure) if sure else [], pa.float64())], ["language", "score"])

    letters = has_letter()
    return docs.withColumn("_found", predict("text")).withColumns({
        lang: F.when(letters, F.col("_found.language")).otherwise(UNDETERMINED),
        score: F.when(letters, F.col("_found.score")).otherwise(0.0)}).drop("_found")
