"""Groups of texts whose word shingles overlap, found exactly.

Two texts link when the intersection of their shingle sets is at least ``percent`` of
the union. The join runs in three steps, none of which compares all texts:

* Each text yields the part of its set that must hold a shingle common with any
  partner: of n shingles, the first n - ceil(percent * n) + 1 in an order that all texts
  share. The order puts a fixed slice of all hashes first, and within it shingles that
  few texts hold. Texts joined by such a shingle form candidate clusters.
* A task compares the texts of a cluster by an R-tree over their group counts
  (``count_tree``) and verifies surviving pairs on the whole sets. A large cluster is
  dealt out by set size and then in blocks that meet pairwise, so no task grows with it.
  Where texts are merely chained together, as by stock phrases, the texts that share one
  shingle meet instead of the whole cluster: whichever way sends fewer texts is taken.
* Tasks return just enough links to connect what is alike; components follow from them.

Texts with equal sets count as one up to the end. A null text, or one without words,
has an empty set and links with nothing. Rows that repeat a ``doc_id`` count as one document
with the links of all of them and the size of the largest set. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import pieces
from adlens.llm.count_tree import linking_pairs
from adlens.llm.shingles import distinct_sets, shingles, words
from adlens.operators.absence import may_match
from adlens.operators.graph import connected_components
from adlens.session import scratch_path, stored

#: Hashes have 63 bits; their top five cut them into slices. The first slices share a rank,
#: so rarity orders the shingles there, and the rest follow one by one.
SLICE_BITS, FIRST_SLICES = 58, 10
#: To find those in common, shingles go by tokens of 44 bits: the top 32 of the hash, and the last 12,
#: which name the bucket where equal tokens meet. Two shingles with one token only add candidates.
BUCKET_BITS, TOKEN_BITS = 12, 44
FIRST_TOKENS = FIRST_SLICES << TOKEN_BITS - 5
#: Tokens that more texts than this hold within a piece of a batch are frequent: they rank last, and their
#: holders spread over several buckets. Which ones are so never changes the result, so a list may end early.
OFTEN, MOST_FREQUENT, SPREAD = 64, 100_000, 15
#: Tokens that a task gathers before it sorts them into buckets.
GATHERED = 1 << 19
#: What a task compares at most: texts, and shingles in all.
TASK_TEXTS, TASK_SHINGLES = 512, 1 << 20


def _sets(piece: pa.RecordBatch, size: int) -> list[np.ndarray]:
    found = words(piece.column("text"))
    hashes, runs = shingles(found.hashes, found.counts, size)
    return distinct_sets(hashes >> np.uint64(1), runs)


def _key(members: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(members.tobytes()) - (1 << 63) if len(members) else None


def _prefix(members: np.ndarray, percent: int) -> np.ndarray:
    """Tokens of all members in the slices that hold the first ones any partner must share."""
    needed = len(members) - -(-percent * len(members) // 100) + 1
    if not len(members):
        return members
    last = max(FIRST_SLICES - 1, int(members[needed - 1] >> np.uint64(SLICE_BITS)))
    given = members[:np.searchsorted(members, np.uint64((last + 1) << SLICE_BITS))]
    return np.unique(given >> np.uint64(63 - 32) << np.uint64(BUCKET_BITS) | given & np.uint64((1 << BUCKET_BITS) - 1))


def _profiler(percent: int, size: int, with_tokens: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What turns batches of ``doc_id`` and ``text`` into those of ``shingle_profiles``."""
    often = OFTEN

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = _sets(piece, size)
                parts = [_prefix(s, percent) for s in sets]
                firsts = [int(np.searchsorted(p, np.uint64(FIRST_TOKENS))) for p in parts]
                keys = [_key(s) for s in sets]
                different = dict(zip(keys, parts))
                found, holders = np.unique(np.concatenate(list(different.values())).astype(np.int64), return_counts=True)
                frequent = [found[holders > often].tolist()] + [None] * (len(sets) - 1)
                columns = {
                    "doc_id": piece.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array(keys, pa.int64()), "n_first": pa.array(firsts, pa.int64()),
                    "frequent": pa.array(frequent, pa.list_(pa.int64()))}
                if with_tokens:
                    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
                    columns["tokens"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return profile


def shingle_profiles(docs: DataFrame, percent: int, size: int, with_tokens: bool = True) -> DataFrame:
    """Per document its set's size and key, and the tokens that may join it to others, with how many are in the first slices.

    The first document of a piece also names the tokens that are ``frequent`` there.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _profiler(percent, size, with_tokens),
        "doc_id long, n_shingles long, set_key long, n_first long, frequent array<long>" + ", tokens array<long>" * with_tokens)


def frequent_tokens(profiles: DataFrame) -> np.ndarray:
    """Tokens that are frequent in some piece, sorted; of too many, those frequent in the most pieces."""
    counted = profiles.select(F.explode("frequent").alias("token")).groupBy("token").count()
    return np.sort(np.array([r.token for r in counted.orderBy(F.desc("count"), "token").limit(MOST_FREQUENT).collect()], np.int64))


def _gathered(profiles: Iterator[pa.RecordBatch]) -> Iterator[dict[int, np.ndarray]]:
    """The tokens of each different set by its key, about ``GATHERED`` of them at a time."""
    given, total = {}, 0
    for batch in profiles:
        lists = batch.column("tokens")
        ends, tokens = lists.offsets.to_numpy().tolist(), lists.values.to_numpy()
        for key, start, end in zip(batch.column("set_key").to_pylist(), ends, ends[1:]):
            if key is not None and key not in given:
                given[key] = tokens[start:end].copy()  # a view would keep the tokens of the whole batch
                total += end - start
        if total >= GATHERED:
            yield given
            given, total = {}, 0
    if given:
        yield given


def shared_tokens(rows: DataFrame, frequent: np.ndarray, profile: Callable | None = None) -> DataFrame:
    """``set_key`` and ``held`` for each token of a set that another set holds too, or that is ``frequent``.

    ``held`` is the token below its rank and rarity, so that its order is the order of need.
    Tokens travel once, in arrays per bucket: a row for each would take several times the space.
    ``rows`` are profiles, or what ``profile`` makes them from in the same Python worker: as a
    step of its own it would keep a second worker, and all tokens would pass through the JVM in between.
    """
    bucket_mask = (1 << BUCKET_BITS) - 1

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in _gathered(profile(batches) if profile else batches):
            tokens = np.concatenate(list(given.values()))
            owners = np.repeat(np.fromiter(given, np.int64, len(given)), [len(t) for t in given.values()])
            places = (tokens & bucket_mask).astype(np.uint16)
            often = np.isin(tokens, frequent)
            places[often] |= (1 + owners[often] % SPREAD << BUCKET_BITS).astype(np.uint16)
            order = np.argsort(places, kind="stable")
            tokens, owners = tokens[order], owners[order]
            buckets, starts = np.unique(places[order], return_index=True)
            bounds = pa.array(np.append(starts, len(tokens)).astype(np.int32))
            tops = (tokens >> BUCKET_BITS).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(buckets.astype(np.int32)), pa.ListArray.from_arrays(bounds, pa.array(tops)),
                pa.ListArray.from_arrays(bounds, pa.array(owners))], ["bucket", "tops", "owners"])

    def shared(group: pa.Table) -> pa.Table:
        tops, owners = (np.concatenate([c.flatten().to_numpy() for c in group.column(name).chunks]) for name in ("tops", "owners"))
        order = np.lexsort((owners, tops))
        tops, owners = tops[order], owners[order]
        new = np.append(True, (tops[1:] != tops[:-1]) | (owners[1:] != owners[:-1]))  # copies of a text count once
        tops, owners = tops[new], owners[new]
        _, place, counts = np.unique(tops, return_inverse=True, return_counts=True)
        bucket = group.column("bucket")[0].as_py()
        often = bucket > bucket_mask
        common = (counts[place] > 1) | often
        tokens = tops[common].view(np.uint32).astype(np.int64) << BUCKET_BITS | bucket & bucket_mask
        rank = np.maximum(0, (tokens >> TOKEN_BITS - 5) - (FIRST_SLICES - 1))
        rarity = np.where(often, 255, np.minimum(254, 8 * np.log2(counts[place][common]))).astype(np.int64)
        return pa.table({"set_key": owners[common], "held": (rank << 8 | rarity) << TOKEN_BITS | tokens})

    packed = rows.mapInArrow(bucketed, "bucket int, tops array<int>, owners array<long>")
    return packed.groupBy("bucket").applyInArrow(shared, "set_key long, held long")


def candidate_clusters(profiles: DataFrame, percent: int, docs: DataFrame | None = None, size: int = 5) -> tuple[DataFrame, DataFrame]:
    """``set_key`` and ``cluster`` of the sets that share a necessary shingle with another, and
    these shingles: ``set_key`` and ``token``. If the profiles are stored without tokens, those of ``docs`` are made again."""
    folder = scratch_path(profiles.sparkSession, "shared-shingles")
    frequent = frequent_tokens(profiles)
    if docs is None:
        shared = shared_tokens(profiles.select("set_key", "tokens"), frequent)
    else:
        shared = shared_tokens(docs.select(F.col("doc_id").cast("long"), "text"), frequent, _profiler(percent, size))
    held = shared.groupBy("set_key").agg(F.sort_array(F.collect_list("held")).alias("held"))
    # Every text gives its first slices whole, so what is not shared there is in no other text. In
    # a later slice a partner may hold it without having given it, so there nothing is left out.
    sizes = profiles.where("set_key is not null").groupBy("set_key").agg(
        F.first("n_shingles").alias("n"), F.first("n_first").alias("given"))
    needed = F.expr(f"n - ceil({percent} * n / 100d) + 1 - (given - size(filter(held, h -> h < {1 << TOKEN_BITS + 8}L)))").cast("int")
    token = F.col("held").bitwiseAND(F.lit((1 << TOKEN_BITS) - 1)).alias("token")
    keys = stored(held.join(sizes, "set_key").withColumn("needed", needed).where("needed > 0")
                  .select("set_key", F.explode(F.expr("slice(held, 1, needed)")).alias("held")).select("set_key", token), f"{folder}/keys")
    firsts = stored(keys.groupBy("token").agg(F.min("set_key").alias("first")), f"{folder}/firsts")
    links = keys.join(firsts, "token").where("set_key > first").select("set_key", "first").distinct()
    clusters = connected_components(links, src="set_key", dst="first")
    return clusters.select(F.col("id").alias("set_key"), F.col("component").alias("cluster")), keys


def deal(texts: DataFrame, keys: DataFrame | None, percent: int) -> DataFrame:
    """Deal clustered texts (``doc_id``, ``set_key``, ``cluster``, ``n``), which may share ``keys``, to tasks:
    rows of ``doc_id``, ``set_key`` and an array of ``tasks`` that the text takes part in."""
    large = f"(texts > {TASK_TEXTS} or shingles > {TASK_SHINGLES})"
    folder = scratch_path(texts.sparkSession, "similar-text-tasks")
    whole = texts.groupBy("cluster").agg(F.count("*").alias("texts"), F.sum("n").alias("shingles"))
    if keys is None:
        whole = whole.withColumn("by_key", F.lit(False))
    else:
        # All texts with a key are in one cluster. n texts that meet are sent about n / TASK_TEXTS times each.
        sent = lambda n: F.col(n) * F.ceil(2 * F.col(n) / TASK_TEXTS)
        holders = keys.groupBy("token").agg(F.count("*").alias("holders"), F.min("set_key").alias("set_key")).where("holders > 1")
        by_key = holders.join(texts, "set_key").groupBy("cluster").agg(F.sum(sent("holders")).alias("sent"))
        whole = whole.join(by_key, "cluster", "left").withColumn("by_key", F.coalesce(F.col("sent") < sent("texts"), F.lit(False))).drop("sent")
    sized = texts.join(stored(whole, f"{folder}/clusters"), "cluster")
    small = sized.where(f"not {large}").select("doc_id", "set_key", F.array(F.xxhash64("cluster")).alias("tasks"))
    # Those who meet: all texts of a cluster, or those with a common key.
    meeting = sized.where(f"{large} and not by_key").withColumn("meet", F.lit(0).cast("long"))
    if keys is not None:
        meeting = meeting.unionByName(sized.where(f"{large} and by_key").join(keys.withColumnRenamed("token", "meet"), "set_key"))
    # Partners differ in size by the factor percent / 100 at most, so they lie in one step or the next.
    step = F.floor(F.log(F.col("n").cast("double")) / -math.log(percent / 100 - 0.005))
    meeting = stored(meeting.select("doc_id", "set_key", "cluster", "meet", "n", F.explode(F.array(step, step - 1)).alias("step")), f"{folder}/meeting")
    own = ["cluster", "meet", "step"]
    blocks = F.ceil(F.greatest(2 * F.count("*") / TASK_TEXTS, 2 * F.sum("n") / TASK_SHINGLES)).cast("int")
    meetings = stored(meeting.groupBy(*own).agg(F.count("*").alias("texts"), blocks.alias("blocks")).where("texts > 1"), f"{folder}/meetings")
    dealt = meeting.join(meetings, own)
    # A block meets each block of its meeting; a lone one meets itself.
    block = F.pmod(F.xxhash64("set_key"), "blocks").cast("int")
    tasks = F.expr("transform(sequence(0, blocks - 1), k -> xxhash64(cluster, meet, step, least(block, k), greatest(block, k)))")
    return small.unionByName(dealt.withColumn("block", block).select("doc_id", "set_key", tasks.alias("tasks")))


def similar_pairs(docs: DataFrame, dealt: DataFrame, percent: int, size: int) -> DataFrame:
    """Links ``src``, ``dst`` between set keys that connect all similar texts of each task."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            pairs = linking_pairs([s for _, s in group.items()], percent) if len(group) > 1 else []
            keys = list(group)
            return pa.RecordBatch.from_pydict({"src": [keys[a] for a, _ in pairs], "dst": [keys[b] for _, b in pairs]},
                                              schema=pa.schema([("src", pa.int64()), ("dst", pa.int64())]))

        task, group = None, {}
        for batch in batches:
            for piece in pieces(batch):
                for own, key, members in zip(piece.column("task").to_pylist(), piece.column("set_key").to_pylist(), _sets(piece, size)):
                    if own != task:
                        yield links()
                        task, group = own, {}
                    if _key(members) == key:  # rows that repeat a doc_id may hold another text
                        group[key] = members
        yield links()

    dealt = stored(dealt, scratch_path(docs.sparkSession, "dealt-texts"))
    texts = may_match(docs.select(F.col("doc_id").cast("long"), "text"), dealt, "doc_id")
    rows = texts.join(dealt, "doc_id").select(F.explode("tasks").alias("task"), "set_key", "text")
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "src long, dst long")


def similar_text_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Per document of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` that links lead to, its own included."""
    folder = scratch_path(docs.sparkSession, "similar-texts")
    # Tokens take as much space as the texts, so they are hashed again and not stored.
    profiles = stored(shingle_profiles(docs, percent, size, with_tokens=False), f"{folder}/profiles")
    clusters, keys = candidate_clusters(profiles, percent, docs, size)
    clusters = stored(clusters, f"{folder}/clusters")
    # Copies are counted as one before the join, so a large group of them costs a row per task.
    distinct = profiles.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    texts = stored(stored(distinct, f"{folder}/distinct").join(clusters, "set_key"), f"{folder}/texts")
    links = similar_pairs(docs, deal(texts, keys, percent), percent, size)
    parts = connected_components(stored(links, f"{folder}/links"))
    labels = stored(parts.select(F.col("id").alias("set_key"), F.col("component").alias("label")), f"{folder}/labels")
    labelled = profiles.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left").withColumn(
        "label", F.coalesce("label", "set_key"))
    firsts = stored(labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("first")), f"{folder}/firsts")
    return labelled.join(firsts, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
