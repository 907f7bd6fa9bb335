"""Near-duplicate embeddings by spherical-cap filters.

After Becker et al., "New directions in nearest neighbor searching" (2016). A filter is a
direction; vectors close to it pass. The directions form a product code: a vector is
turned at random and halved, each half has a book of random unit vectors, and any pair of
entries is a direction, scored by the sum of its halves. A vector passes every filter that
scores within a margin of its best one. It finds them among millions by combining the
entries of either half that come that close. Vectors with a filter in common are compared.

Only vectors with equal, non-null labels compare. Vectors that are null, zero or hold null
or non-finite components link with nothing, nor do those of different length. Equal vectors
count as one in the search, and with all their copies in the result. A crowded filter is
dealt out in blocks that meet pairwise. Rows that repeat a ``vec_id`` are vectors of their
own and may link. An empty table gives no rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.shingles import mixed
from adlens.operators.graph import connected_components
from adlens.session import scratch_path, stored

#: Standard deviations by which the scores of a filter may differ between vectors at the threshold.
SPREAD = 2.4
#: Vectors of the largest label for each direction, so that dozens pass a filter and are compared at
#: once, and most entries of a half's book.
DIRECTION_VECTORS = 4
MOST_ENTRIES = 1 << 13
TASK_VECTORS = 512
ROWS_AT_ONCE = 128


@functools.lru_cache(maxsize=8)
def _code(size: int, entries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random turn and the books of both halves. Few dimensions need few entries."""
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    books = [rng.normal(size=(n, min(entries, 1 << min(n, 30)))) for n in (-(-size // 2), size // 2)]
    return turn, *(b / np.maximum(np.linalg.norm(b, axis=0), 1e-9) for b in books)


def margin(size: int, threshold: float) -> float:
    """How far below a vector's best filter others may score and still be passed.

    Vectors at a cosine of ``threshold`` differ by at most ``furthest`` in any score, and mostly by less
    the more dimensions there are. With up to seven, they are sure to have a filter in common.
    """
    furthest = 2 * np.sqrt(max(0.0, 1 - threshold))
    return float(furthest * min(1.0, SPREAD / np.sqrt(size))) + 1e-9


def caps(unit: np.ndarray, labels: np.ndarray, entries: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All filters that unit vectors pass: row numbers, and filters as numbers that differ between labels."""
    turn, left, right = _code(unit.shape[1], entries)
    turned, within = unit @ turn, margin(unit.shape[1], threshold)
    near = []
    for half, book in ((turned[:, :len(left)], left), (turned[:, len(left):], right)):
        scores = half @ book
        short = scores.max(1, keepdims=True) - scores
        most = int((short <= within).sum(1).max())
        top = np.argpartition(short, most - 1, axis=1)[:, :most]
        near.append((top, np.take_along_axis(short, top, 1)))
    (a, short_a), (b, short_b) = near
    rows, i, j = np.nonzero(short_a[:, :, None] + short_b[:, None, :] <= within)
    number = (a[rows, i] * right.shape[1] + b[rows, j]).astype(np.uint64)
    kind = mixed(labels.astype(np.int64).view(np.uint64) * np.uint64(4096) + np.uint64(unit.shape[1]))
    return rows, mixed(number ^ kind[rows]).view(np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles, scaled to length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    sizes = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        own = batch.filter(pa.array(sizes == size))
        for k in range(0, own.num_rows, ROWS_AT_ONCE):
            yield own.slice(k, ROWS_AT_ONCE)


def _keyed(vectors: DataFrame) -> DataFrame:
    """Add ``vec_key``, equal for equal vectors of one label and null for those that link with nothing."""

    @F.arrow_udf("long")
    def key(labels: pa.Array, rows: pa.Array) -> pa.Array:
        out = []
        for label, row in zip(labels.to_pylist(), rows):
            values = row.values.to_numpy(zero_copy_only=False).astype(np.float64) if row.is_valid and label is not None else np.empty(0)
            good = len(values) and np.isfinite(values).all() and values.any()
            out.append(xxhash.xxh3_64_intdigest((values + 0.0).tobytes(), seed=label % (1 << 64)) - (1 << 63) if good else None)
        return pa.array(out, pa.int64())

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).withColumn(
        "vec_key", key("label", "embedding"))


def _tasks(classes: DataFrame, threshold: float, entries: int, folder: str) -> DataFrame:
    """``vec_key`` and ``cap`` for filters that several vectors pass, with the ``task`` to compare them in."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch, "embedding"):
                rows, found = caps(_matrix(part.column("embedding")), part.column("label").to_numpy(), entries, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(part.column("vec_key").to_numpy()[rows]), pa.array(found)], ["vec_key", "cap"])

    passed = stored(classes.select("vec_key", "label", "embedding").mapInArrow(decode, "vec_key long, cap long"), f"{folder}/passed")
    crowds = stored(passed.groupBy("cap").agg(F.count(F.lit(1)).alias("vectors")).where("vectors > 1"), f"{folder}/crowds")
    blocks = F.ceil(2 * F.col("vectors") / TASK_VECTORS).cast("int")
    split = F.when(F.col("vectors") > TASK_VECTORS, blocks).otherwise(1)
    dealt = passed.join(crowds, "cap").withColumn("blocks", split).withColumn("own", F.pmod(F.xxhash64("vec_key"), "blocks").cast("int"))
    return dealt.select("vec_key", "cap", "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
        "vec_key", "cap", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _met_before(unit: np.ndarray, labels: np.ndarray, entries: int, threshold: float, cap: int) -> np.ndarray:
    """Which of the vectors have a filter in common whose number is below ``cap``."""
    met = np.zeros((len(unit), len(unit)), np.float32)
    parts = [caps(unit[k:k + ROWS_AT_ONCE], labels[k:k + ROWS_AT_ONCE], entries, threshold) for k in range(0, len(unit), ROWS_AT_ONCE)]
    rows = np.concatenate([r + k * ROWS_AT_ONCE for k, (r, _) in enumerate(parts)])
    found = np.concatenate([f for _, f in parts])
    rows, found = rows[found < cap], found[found < cap]
    _, number, times = np.unique(found, return_inverse=True, return_counts=True)
    rows, number = rows[times[number] > 1], number[times[number] > 1]
    _, number = np.unique(number, return_inverse=True)
    filters = int(number.max(initial=-1)) + 1
    for low in range(0, filters, 4096):
        own = (number >= low) & (number < low + 4096)
        passes = np.zeros((len(unit), min(4096, filters - low)), np.float32)
        passes[rows[own], number[own] - low] = 1
        met += passes @ passes.T
    return met > 0


def _links(classes: DataFrame, threshold: float, entries: int, folder: str) -> DataFrame:
    """Per vector and task: ``links`` found, and a ``peer`` that stands for all linked there."""

    def compare(group: dict[str, np.ndarray], cap: int, apart: bool) -> pa.RecordBatch:
        unit, keys, own = group["unit"], group["vec_key"], group["own"]
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, False)
        if apart:  # two blocks meet; each is compared with itself elsewhere
            near &= own[:, None] != own
        some = np.flatnonzero(near.any(1))
        if len(some):  # a pair with several filters in common counts at the first of them
            near[np.ix_(some, some)] &= ~_met_before(unit[some], group["label"][some], entries, threshold, cap)
        rows, cols = np.nonzero(np.triu(near))
        links = np.bincount(rows, group["copies"][cols], len(keys)) + np.bincount(cols, group["copies"][rows], len(keys))
        root = np.arange(len(keys))
        while True:
            before = root.copy()
            np.minimum.at(root, rows, root[cols])
            np.minimum.at(root, cols, root[rows])
            root = root[root]
            if (root == before).all():
                break
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(links[linked].astype(np.int64)), pa.array(keys[root[linked]])],
                                          ["vec_key", "links", "peer"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, parts = None, []

        def finished() -> Iterator[pa.RecordBatch]:
            if parts:
                table = pa.Table.from_batches(parts).combine_chunks()
                if table.num_rows > 1:
                    group = {c: table[c].to_numpy() for c in ("vec_key", "label", "copies", "own")}
                    yield compare(group | {"unit": _matrix(table["embedding"].chunk(0))}, task[0], task[1] != task[2])

        for batch in batches:
            ids = np.stack([batch.column(c).to_numpy() for c in ("cap", "low", "high")], 1)
            starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]).any(1)]) if len(ids) else []
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                if tuple(ids[a]) != task:
                    yield from finished()
                    task, parts = tuple(ids[a]), []
                parts.append(batch.slice(a, b - a))
        yield from finished()

    tasks = _tasks(classes, threshold, entries, folder)
    rows = tasks.join(classes, "vec_key").repartition("cap", "low", "high").sortWithinPartitions("cap", "low", "high")
    return rows.mapInArrow(run, "vec_key long, links long, peer long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``n_links`` (other vectors
    within the cosine), ``component_id`` (smallest ``vec_id`` that links lead to) and ``kept``."""
    folder = scratch_path(vectors.sparkSession, "vectors")
    keyed = stored(_keyed(vectors), f"{folder}/keyed")
    classes = stored(keyed.where("vec_key is not null").groupBy("vec_key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")), f"{folder}/classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    entries = min(MOST_ENTRIES, max(64, 1 << int(np.ceil(np.log2(max(1, largest / DIRECTION_VECTORS)) / 2))))
    found = stored(_links(classes, threshold, entries, folder), f"{folder}/links")
    parts = connected_components(found.where("vec_key != peer"), src="vec_key", dst="peer").select(
        F.col("id").alias("vec_key"), F.col("component").alias("part"))
    per_class = stored(classes.select("vec_key", "copies").join(found.groupBy("vec_key").agg(F.sum("links").alias("links")), "vec_key", "left")
                       .join(parts, "vec_key", "left")
                       .select("vec_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("part", "vec_key").alias("part")),
                       f"{folder}/per-class")
    labelled = keyed.select("vec_id", "vec_key").join(per_class, "vec_key", "left")
    firsts = stored(labelled.where("part is not null").groupBy("part").agg(F.min("vec_id").alias("first")), f"{folder}/firsts")
    component = F.coalesce("first", "vec_id")
    return labelled.join(firsts, "part", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
