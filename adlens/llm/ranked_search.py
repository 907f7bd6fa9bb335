"""Ranked search in texts with bit-sliced Bloom signatures.

``index_texts`` packs documents of like vocabulary into blocks. A block holds a matrix of
bits, a column per document: each term sets three rows of its document's column, and again
three other rows for each of ``LEVELS`` that its number of occurrences reaches. So a few rows
combined tell at once which documents of the block may hold a term, and how often at most;
some may wrongly seem to, none that holds it is missed.

``search`` adds up the terms' weights over these rows, which bounds the score of each document
from above. It scores exactly the documents with the best bounds, then all others whose bound
reaches the lowest of the best ``k`` scores so far. Only documents that cannot be among the
best ``k`` are left out.

Scores follow BM25 in whole numbers. N documents hold any term, L terms in all. A term held by
``df`` documents weighs floor(1000 ln((2N+2)/(2df+1))). Where it occurs ``tf`` times, in a
document of n terms, it adds weight * (10^9 tf div (1000 tf + 12 m)), m = 75 + 25nN div L.

Terms are runs of ASCII letters and digits or any characters beyond ASCII, A-Z in lower case,
compared by 64-bit hashes. Null and empty texts hold none and are never found. Rows that repeat
a ``doc_id`` are documents of their own; query rows of one ``item_id`` are one query, of which
exact repeats count once. Empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import pieces, within
from adlens.llm.shingles import ALPHANUMERIC, mixed, words
from adlens.operators.explore import top_k_per_group
from adlens.session import scratch_path, stored

#: Numbers of occurrences that have rows of their own.
LEVELS = (1, 2, 4)
#: Bytes of text whose documents are sorted into blocks together.
BLOCK_BYTES = 4 << 20
#: Rows per distinct term that a document of the block may hold, and at most in all.
ROWS_PER_TERM, MOST_ROWS = 16, 1 << 21
#: Terms of queries that are looked up together.
PACKET_TERMS = 20_000

_INDEX = ("documents long, total_terms long, doc_ids array<long>, lengths array<long>, "
          "held array<int>, terms array<long>, occurrences array<int>, n_rows int, bits binary")


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text with repeats, then for each distinct term of a text: text, term, occurrences."""
    found = words(texts, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), found.counts)
    order = np.lexsort((found.hashes, owner))
    owner, terms = owner[order], found.hashes[order]
    first = np.ones(len(terms), bool)
    first[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    return found.counts, owner[at], terms[at], np.diff(at, append=len(terms))


def _rows(terms: np.ndarray, level: int, n_rows: int) -> Iterator[np.ndarray]:
    """The three rows of each term at a level; ``n_rows`` is a power of two."""
    spread = mixed(terms + np.uint64(level))
    for k in range(3):
        yield (spread >> np.uint64(21 * k)).astype(np.int64) & (n_rows - 1)


def _blocks(batch: pa.RecordBatch, rows_per_term: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The blocks of a batch of documents, one row each."""
    for piece in pieces(batch, limit=block_bytes):
        lengths, owner, terms, occurrences = _term_counts(piece.column("text"))
        held = np.bincount(owner, minlength=len(lengths))
        size = np.ceil(np.log2(np.maximum(held, 1)) / 2).astype(int)  # within a factor of four
        for kind in np.unique(size[held > 0]).tolist():
            own = np.flatnonzero((size == kind) & (held > 0))
            column = np.full(len(lengths), -1)
            column[own] = np.arange(len(own))
            inside = column[owner] >= 0
            at, own_terms, times = column[owner[inside]], terms[inside], occurrences[inside]
            n_rows = min(rows_per_term << 2 * kind, MOST_ROWS)
            bits = np.zeros((n_rows, len(own)), bool)
            for level in LEVELS:
                often = times >= level
                for rows in _rows(own_terms[often], level, n_rows):
                    bits[rows, at[often]] = True
            lists = [piece.column("doc_id").take(pa.array(own)), pa.array(lengths[own]), pa.array(held[own], pa.int32()),
                     pa.array(own_terms.view(np.int64)), pa.array(times, pa.int32())]
            yield pa.RecordBatch.from_arrays([
                pa.array([len(own)], pa.int64()), pa.array([int(lengths[own].sum())], pa.int64()),
                *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists),
                pa.array([n_rows], pa.int32()), pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
            ], ["documents", "total_terms", "doc_ids", "lengths", "held", "terms", "occurrences", "n_rows", "bits"])


def index_texts(docs: DataFrame, rows_per_term: int = ROWS_PER_TERM, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of ``docs`` (``doc_id``, ``text``) for ``search``; store them to search more than once.

    ``rows_per_term``, a power of two, trades the size of the index for the number of documents to score.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _blocks(batch, rows_per_term, block_bytes)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, _INDEX)


def _share(times: np.ndarray | int, norm: np.ndarray) -> np.ndarray:
    return 10**9 * times // (1000 * times + 12 * norm)


class _Queries:
    """A packet of queries and the best ``k`` documents of each that a task has found."""

    def __init__(self, items: list, terms: np.ndarray, weights: np.ndarray, k: int):
        self.k = k
        names = {item: n for n, item in enumerate(dict.fromkeys(items))}
        self.names = list(names)
        query = np.array([names[item] for item in items])
        self.terms, term = np.unique(terms, return_inverse=True)
        by_term, by_query = np.argsort(term, kind="stable"), np.argsort(query, kind="stable")
        # The same entries twice: by term, to add up bounds, and by query, to score documents.
        self.users, self.user_weights = query[by_term], weights[by_term]
        self.n_users = np.bincount(term)
        self.own, self.own_weights = term[by_query], weights[by_query]
        self.n_own = np.bincount(query)
        self.best = np.empty((0, 4), np.int64)  # query, score from above, whether the document has an id, the id
        self.least = np.zeros(len(names), np.int64)  # scores that others must reach

    def _bounds(self, bits: np.ndarray, n_rows: int, norm: np.ndarray) -> np.ndarray:
        """For each query and document, a score that the document cannot exceed."""
        n, total = len(norm), np.zeros(len(self.names) * len(norm))
        terms, known = np.arange(len(self.terms)), None
        reached = np.zeros(n, np.int64)
        for level, above in zip(LEVELS, [*LEVELS[1:], None]):
            a, b, c = _rows(self.terms[terms], level, n_rows)
            seem = bits[a] & bits[b] & bits[c]
            if known is not None:
                seem &= known
            some = seem.any(axis=1)
            terms, known = terms[some], seem[some]
            row, doc = np.nonzero(np.unpackbits(known, axis=1, count=n))
            most = _share(above - 1, norm) if above else np.full(n, 10**6)
            users = self.n_users[terms[row]]
            at = np.repeat((np.cumsum(self.n_users) - self.n_users)[terms[row]], users) + within(users)
            doc = np.repeat(doc, users)
            total += np.bincount(self.users[at] * n + doc, self.user_weights[at] * (most - reached)[doc], len(total))
            reached = most
        return total.reshape(-1, n)

    def _score(self, query: np.ndarray, doc: np.ndarray, places: np.ndarray, shares: np.ndarray, n: int) -> np.ndarray:
        """Exact scores of pairs; ``shares`` are what terms add in documents, at the sorted ``places``."""
        own = self.n_own[query]
        at = np.repeat((np.cumsum(self.n_own) - self.n_own)[query], own) + within(own)
        wanted = self.own[at] * n + np.repeat(doc, own)
        found = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
        adds = np.where(places[found] == wanted, shares[found] * self.own_weights[at], 0)
        return np.add.reduceat(adds, np.cumsum(own) - own)

    def _keep(self, query: np.ndarray, score: np.ndarray, known: np.ndarray, ids: np.ndarray) -> None:
        found = np.column_stack([query, -score, known, ids])[score > 0]
        best = np.concatenate([self.best, found])
        best = best[np.lexsort(best.T[::-1])]
        sizes = np.bincount(best[:, 0], minlength=len(self.names))
        self.best = best[within(sizes) < self.k]
        full = sizes >= self.k
        ends = np.cumsum(np.minimum(sizes, self.k))
        self.least[full] = -self.best[ends[full] - 1, 1]

    def look_into(self, block: dict, n_documents: int, n_terms: int) -> None:
        """Score the documents of a block that may be among the best."""
        ids = block["doc_ids"].values
        known, ids = ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64), ids.fill_null(0).to_numpy(zero_copy_only=False)
        lengths, held, terms, times = (block[c].values.to_numpy(zero_copy_only=False) for c in ("lengths", "held", "terms", "occurrences"))
        n, n_rows = len(ids), block["n_rows"].as_py()
        norm = 75 + 25 * lengths * n_documents // n_terms
        bounds = self._bounds(np.frombuffer(block["bits"].as_buffer(), np.uint8).reshape(n_rows, -1), n_rows, norm)
        term = np.searchsorted(self.terms, terms.view(np.uint64))
        asked = self.terms[np.minimum(term, len(self.terms) - 1)] == terms.view(np.uint64)
        if not asked.any():
            return
        doc = np.repeat(np.arange(n), held)[asked]
        places = term[asked] * n + doc
        order = np.argsort(places)
        places, shares = places[order], _share(times[asked].astype(np.int64), norm[doc])[order]
        # The most promising first: their scores show which others can't be among the best.
        first = np.argpartition(-bounds, self.k - 1, axis=1)[:, :self.k] if n > self.k else np.tile(np.arange(n), (len(bounds), 1))
        early = np.zeros(bounds.shape, bool)
        np.put_along_axis(early, first, True, axis=1)
        for chosen in early, ~early:
            query, doc = np.nonzero(chosen & (bounds > 0) & (bounds >= self.least[:, None]))
            for k in range(0, len(query), 1 << 14):  # bounds the memory, and the least scores rise on the way
                q, d = query[k:k + (1 << 14)], doc[k:k + (1 << 14)]
                still = bounds[q, d] >= self.least[q]
                q, d = q[still], d[still]
                if len(q):
                    self._keep(q, self._score(q, d, places, shares, n), known[d], ids[d])


def search(index: DataFrame, queries: DataFrame, k: int = 20, packet_terms: int = PACKET_TERMS) -> DataFrame:
    """The ``k`` best documents of an index for each of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by ``doc_id``.
    """
    spark = index.sparkSession
    item_type = queries.schema["item_id"].dataType
    totals = index.agg(F.sum("documents").alias("n"), F.sum("total_terms").alias("l")).first()
    n_documents, n_terms = totals["n"] or 0, totals["l"] or 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, owner, terms, times = _term_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(terms.view(np.int64)),
                                              pa.array(times, pa.int64())], ["item_id", "term", "times"])

    asked = queries.select("item_id", "text").distinct().mapInArrow(parse, f"item_id {item_type.simpleString()}, term long, times long")
    asked = stored(asked.groupBy("item_id", "term").agg(F.sum("times").alias("times")), scratch_path(spark, "query-terms"))
    frequency = index.select(F.explode("terms").alias("term")).join(asked.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("df") + 1)))
    entries = F.struct("item_id", "term", (weight * F.col("times")).cast("long").alias("weight"))
    packets = max(1, -(-asked.count() // packet_terms))
    packed = asked.join(frequency, "term").groupBy(F.pmod(F.xxhash64("item_id"), F.lit(packets)).alias("packet")).agg(F.collect_list(entries).alias("entries"))
    packed = stored(packed, scratch_path(spark, "query-packets"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task: dict[int, _Queries] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                packet = block["packet"].as_py()
                if packet not in task:
                    own = block["entries"].values
                    task[packet] = _Queries(own.field("item_id").to_pylist(), own.field("term").to_numpy().view(np.uint64),
                                            own.field("weight").to_numpy(), k)
                task[packet].look_into(block, n_documents, n_terms)
        for own in task.values():
            query, score, known, ids = own.best.T
            yield pa.RecordBatch.from_arrays([
                pa.array([own.names[q] for q in query], batch.schema.field("entries").type.value_type.field("item_id").type),
                pa.array(ids, mask=known == 0), pa.array(-score)], ["item_id", "doc_id", "score"])

    # Every packet of queries meets every block of documents; both are bounded in size.
    found = index.drop("documents", "total_terms").crossJoin(packed).mapInArrow(find, f"item_id {item_type.simpleString()}, doc_id long, score long")
    best = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k, spread_by="doc_id")
    return best.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
