"""The corpus operators applied to the tables of a data folder.

Each function takes a session and a data folder with the tables ``documents``,
``benchmark``, ``pages``, ``embeddings`` or ``conversations`` and returns one result
row per document, page, vector, conversation or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.byte_bpe import with_byte_ids, with_decoded_bytes
from adlens.llm.cap_filters import near_duplicate_vectors
from adlens.llm.decontaminate import benchmark_overlap
from adlens.llm.language import fit, identified
from adlens.llm.line_dedup import LineIndex
from adlens.llm.packing import pack_documents
from adlens.llm.passages import repeated_passages
from adlens.llm.ranked_search import index_texts, search
from adlens.llm.set_join import similar_text_groups
from adlens.llm.token_store import read_token_files, write_token_files
from adlens.llm.warc import read_archives, write_archives
from adlens.session import scratch_path, stored
from adlens.sources.tables import read_table


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into token files and read back its place, length and checksum."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles."""
    return similar_text_groups(read_table(spark, data_dir, "documents"), percent=85, size=4)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and digest what stays of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return LineIndex.build(docs).clean(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten words of benchmark items in the documents."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network that never saw a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs.where(~held_out))
    return identified(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that read back."""
    folder = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of equal label at a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages that documents have in common."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def byte_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document byte by byte, decode the ids again, and digest both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
    return with_decoded_bytes(with_byte_ids(docs)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty documents that match each benchmark item best."""
    index = stored(index_texts(read_table(spark, data_dir, "documents")), scratch_path(spark, "search-index"))
    return search(index, read_table(spark, data_dir, "benchmark"), k=20)
