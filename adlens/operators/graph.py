"""Connected components on DataFrames (large-star / small-star).

The algorithm follows Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). Edges are kept as ``(a, b)`` pairs with ``a > b``. Two
steps alternate:

* large-star: every edge ``(a, b)`` becomes ``(a, m(b))``, where ``m(x)`` is
  the smallest of ``x`` and the ``b`` values of the edges leaving ``x``;
* small-star: for each ``a`` with smallest neighbour ``m(a)``, every edge
  ``(a, b)`` becomes ``(b, m(a))`` (unless ``b = m(a)``) and ``(a, m(a))`` is
  kept.

Both steps are one aggregation and one join, and both preserve the
components. The edges converge to stars in O(log^2 n) rounds: every node
points straight at the smallest node of its component. The loop stops when
the edges form such a star forest, checked exactly. Each step is stored in the
shared checkpoint folder, so a lost executor costs a step and not the whole
graph; a round's files are deleted once the next round is stored.

Hubs (an ID shared by many devices) make one key hot in those joins. The
minima, one row per node, are stored before they are joined: then both sides
of the join are plain shuffles, whose skewed partitions adaptive execution
splits. The aggregations combine map-side before shuffling.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import discard, scratch_path, stored

MAX_ROUNDS = 60

logger = logging.getLogger(__name__)


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the edges are not stars after the round limit."""


def _oriented(edges: DataFrame, src: str, dst: str, keep_loops: bool = False) -> DataFrame:
    """Distinct ``(a, b)`` pairs with ``a >= b``; self links only with ``keep_loops``."""
    e = edges.select(F.col(src).alias("x"), F.col(dst).alias("y"))
    e = e.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    if not keep_loops:
        e = e.where(F.col("x") != F.col("y"))
    return e.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def _minima(e: DataFrame) -> DataFrame:
    return e.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))


def _large_star(e: DataFrame, mins: DataFrame) -> DataFrame:
    # Repeated pairs are left for the small-star step, which removes them.
    return e.join(mins, e["b"] == mins["n"], "left").select("a", F.coalesce("m", "b").alias("b"))


def _small_star(e: DataFrame, mins: DataFrame) -> DataFrame:
    joined = e.join(mins, e["a"] == mins["n"], "inner")
    moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))
    kept = mins.select(F.col("n").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(kept).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every ``a`` has one edge and no ``b`` is itself an ``a``.

    Both ends of each edge are counted per node, within each task first, so that a hub
    costs one row per task.
    """
    ends = e.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def _stars(oriented: DataFrame, max_rounds: int) -> DataFrame:
    spark, e, before = oriented.sparkSession, oriented, ""
    for round_no in range(1, max_rounds + 1):
        folder = scratch_path(spark, "components")
        large = stored(_large_star(e, stored(_minima(e), f"{folder}/large-minima")), f"{folder}/large")
        e = stored(_small_star(large, stored(_minima(large), f"{folder}/small-minima")), f"{folder}/edges")
        if before:
            discard(spark, before)
        before = folder
        if _is_star_forest(e):
            logger.info("connected components: stars after %d rounds", round_no)
            return e
        logger.debug("connected components: round %d done", round_no)
    raise ComponentsDidNotConverge(f"no star forest after {max_rounds} rounds")


def star_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
               max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Edges ``(a, b)`` pointing every non-root node ``a`` at its component's
    smallest node ``b``."""
    pairs = stored(_oriented(edges, src, dst), scratch_path(edges.sparkSession, "component-edges"))
    return _stars(pairs, max_rounds)


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", vertex: str = "id",
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label each vertex with the smallest vertex of its undirected component.

    ``edges`` holds ``(src, dst)`` links (direction, repeats and self links do
    not matter). Vertices are every edge endpoint plus the optional
    ``vertices`` table; an isolated vertex labels itself. Works for any
    orderable ID type (strings compare in binary order). Returns
    ``(id, component)``.

    The input edges are read once: their distinct oriented pairs, self links
    included, are stored and yield both the vertex set and the links.
    """
    pairs = stored(_oriented(edges, src, dst, keep_loops=True), scratch_path(edges.sparkSession, "component-edges"))
    stars = _stars(pairs.where(F.col("a") != F.col("b")), max_rounds)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    if vertices is not None:
        ids = ids.unionByName(vertices.select(F.col(vertex).alias("id")).where(F.col("id").isNotNull()))
    ids = ids.distinct()
    return ids.join(stars, ids["id"] == stars["a"], "left")\
        .select("id", F.coalesce("b", "id").alias("component"))


def component_members(components: DataFrame, attributes: DataFrame, key: str = "id") -> DataFrame:
    """Per component, its members' attribute structs sorted by ``key``.

    Only vertices present in ``attributes`` are listed; components without
    any such member are left out.
    """
    cols = [c for c in attributes.columns]
    joined = attributes.join(components.select(F.col("id").alias(key), "component"), key, "inner")
    return joined.groupBy("component").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.sort_array(F.collect_list(F.struct(*cols))).alias("members"),
    )
