"""Corpus jobs over a folder of tables: each applies one operator to a whole table and returns its digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.llm import (
    decontamination,
    fill_in_middle,
    host_quality,
    importance_sampling,
    license_scan,
    main_text,
    near_duplicates,
    packing,
    repeated_bytes,
    repeated_windows,
    url_rules,
    web_archives,
)
from syncweave.session import new_run_dir
from syncweave.sources.tables import read_table


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and the digest of what is left."""
    kept = repeated_windows.remove_repeated_windows(read_table(spark, folder, "documents"))
    return kept.select(
        "doc_id", "n_words",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["length"]).alias("n_removed"),
        F.sha2(F.col("text"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URL; pages whose document is labelled poor or toxic teach the mined rules."""
    pages = read_table(spark, folder, "pages")
    labels = read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    return url_rules.judge_urls(pages, pages.join(labels, pages.page_id == labels.doc_id).select("url", "blocked"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line facts of every document, and whether the rules and its host's record keep it."""
    judged = host_quality.judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host", "fault_rate")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), with_ids=False)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its licence and the words that differ from the usual notice."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to; its first document is kept."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat an earlier document, and the digest of what is left."""
    kept = repeated_bytes.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["length"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, and where."""
    return decontamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def importance_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document looks like the benchmark, and the tenth of them drawn by it."""
    ranked = importance_sampling.rank_by_importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle example of every document as a digest, and that of the text restored from it."""
    examples = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    return fill_in_middle.restore_documents(examples).select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in the written archives tells it."""
    pages = read_table(spark, folder, "pages")
    path = new_run_dir(spark, "archives")
    web_archives.write_archives(pages, path)
    page_id = pages.schema["page_id"].dataType
    return web_archives.read_archives(spark, path, with_payload=False).select(
        F.col("page_id").cast(page_id).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(page_id).alias("refers_to"), "url", "problem")
