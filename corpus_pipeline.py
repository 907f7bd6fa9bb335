"""From raw documents to packed training sequences, in stages that can restart.

``STAGES`` names the stages in order. Each function takes a session, the documents kept so
far and the data folder, and returns those it keeps; the last returns a row per piece of a
sequence. ``run`` stores the result of each stage, so a failure costs one stage at most.
All columns of the documents pass through unchanged but for ``text``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.decontaminate import without_passages
from adlens.llm.language import UNDETERMINED, fit, has_letter, identified
from adlens.llm.line_dedup import LineIndex
from adlens.llm.packing import pack_documents
from adlens.llm.set_join import similar_text_groups
from adlens.operators.absence import without
from adlens.session import scratch_path, stored
from adlens.sources.tables import read_table

#: Texts whose likeliest language is less probable than this are in none that the labels know.
MIN_LANGUAGE_SCORE = 0.4


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns folded into one, safe from clashing names."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *others).alias("_others"))


def _whole(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``_apart``: the columns of ``docs`` in their order."""
    return rows.select(*(c if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labels teach; without labels, all with letters."""
    model = fit(docs)
    if model is None:
        return docs.where(has_letter())
    told = identified(_apart(docs), model)
    return _whole(told.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)), docs)


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that an earlier document holds; every document stays."""
    return _whole(LineIndex.build(docs).clean(_apart(docs)), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of similar ones."""
    groups = similar_text_groups(docs)
    others = stored(groups.where("doc_id != component_id").select("doc_id"), scratch_path(spark, "similar-others"))
    return without(docs, others, "doc_id")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_passages(docs, read_table(spark, data_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and place them in sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("lines", unique_lines),
    ("similar", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("sequences", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), scratch_path(spark, f"stage-{name}"))
    return docs
