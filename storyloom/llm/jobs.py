"""Corpus preparation jobs over the tables of a folder.

Each takes the session and a folder with the tables as ``<name>.parquet`` and
returns one row for each row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.llm.decontaminate import covered_words, match_items
from storyloom.llm.language import fit_languages, predicted_language
from storyloom.llm.lexical_search import rank_documents
from storyloom.llm.packing import pack
from storyloom.llm.quality import base_failed, fit_rules, measure_texts, verdict
from storyloom.llm.sharding import shard_documents
from storyloom.llm.simhash import near_duplicates
from storyloom.llm.suffix_dedup import cut_passages, repeated_passages
from storyloom.llm.texts import map_texts
from storyloom.llm.token_files import ids_checksum, read_token_files, write_token_files
from storyloom.llm.tokens import read_tokenizer, word_ids
from storyloom.llm.vector_search import nearest_vectors
from storyloom.llm.warc import read_archive, resolve_revisits, write_archive
from storyloom.session import scratch_path
from storyloom.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
N_SHARDS = 16
N_BUCKETS = 16
BATCH_TOKENS = 65_536


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_json() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def token_lengths(documents: DataFrame) -> DataFrame:
    """doc_id and n_tokens of every document, the end id included."""
    tokenizer = tokenizer_json()

    def setup():
        ids = word_ids(tokenizer)
        return lambda text: (len(ids.encode(text)) // 4 + 1,)

    return map_texts(documents, "doc_id", "text", setup, "n_tokens long")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length bucket, padded width, batch and place in the batch."""
    path = scratch_path(spark, "token-lengths")
    token_lengths(read(spark, folder, "documents")).write.parquet(path)
    return pack(spark.read.parquet(path), "doc_id", "n_tokens", N_BUCKETS, BATCH_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(read(spark, folder, "documents"), "doc_id", "text")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files; return what the files hold of each."""
    path = scratch_path(spark, "token-files")
    write_token_files(
        read(spark, folder, "documents"), "doc_id", "text", tokenizer_json(), END_ID, path
    )
    return ids_checksum(read_token_files(spark, path), "doc_id")


def shard_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard along the Hilbert curve, and its place there."""
    return shard_documents(read(spark, folder, "documents"), N_SHARDS)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what repeated passages take away, and a digest of the rest."""
    return cut_passages(repeated_passages(read(spark, folder, "documents"), "doc_id", "text"), "doc_id")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives; return what reading these gives for each page."""
    path = scratch_path(spark, "archive")
    write_archive(read(spark, folder, "pages"), "page_id", "url", "html", path)

    def page(column: str):
        return F.regexp_extract(column, r"(-?\d+)>$", 1).cast("long")

    return resolve_revisits(read_archive(spark, path)).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def is_held_out(doc_id: str):
    """A fixed quarter of the documents, on which language predictions can be measured."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; held-out documents take no part in learning."""
    documents = read(spark, folder, "documents")
    model = fit_languages(documents.filter(~is_held_out("doc_id")), "doc_id", "text", "lang")
    return documents.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        predicted_language("text", model).alias("language"),
    ).select("doc_id", "held_out", "language.*")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics, and whether basic limits and learned rules keep it."""
    path = scratch_path(spark, "text-statistics")
    measure_texts(read(spark, folder, "documents"), "doc_id", "text").write.parquet(path)
    statistics = spark.read.parquet(path)
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    rules = fit_rules(statistics.join(labels, "doc_id"), "doc_id", "quality")
    return statistics.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules)
    )


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside benchmark items, and a digest of the items' ids."""
    matches = match_items(
        read(spark, folder, "documents"), "doc_id", "text",
        read(spark, folder, "benchmark"), "item_id", "text",
    )
    return matches.select(
        "doc_id",
        "n_words",
        covered_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(
        read(spark, folder, "documents"), "doc_id", "text", read(spark, folder, "benchmark"), "item_id", "text"
    )


def neighbours_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)
