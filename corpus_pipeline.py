"""Prepare the documents table for training: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so a stage can be repeated on its own.

Rows without an id or with a repeated one are judged each by their own text: where
there are any, all rows get a key of their own.  Keys follow the order of the ids, so the document with the smallest id counts as the first, and one
without an id comes last.  Of equal rows one is kept.  A table without rows gives
one without rows; columns that the stages don't know are kept as they are, whatever
their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from syncweave.llm.decontamination import benchmark_leaks
from syncweave.llm.host_quality import judge_documents
from syncweave.llm.near_duplicates import near_duplicates
from syncweave.llm.packing import pack_documents
from syncweave.llm.repeated_bytes import remove_repeated_bytes
from syncweave.llm.saved import saved
from syncweave.sources.tables import read_table


ROW_KEY = "row_key"


def key_of(docs: DataFrame) -> str | None:
    """The column that :func:`with_keys` added, which is marked as such, whatever other columns are named."""
    return next((f.name for f in docs.schema if f.metadata.get(ROW_KEY)), None)


def has_unique_ids(docs: DataFrame) -> bool:
    whole = isinstance(docs.schema["doc_id"].dataType, (ByteType, ShortType, IntegerType, LongType))
    return whole and docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()


def with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that tells all rows apart, and its name.

    That is ``doc_id`` where it can; else a key is added and the documents are
    written once, so that it stays the same.
    """
    if name := key_of(docs):
        return docs, name
    if has_unique_ids(docs):
        return docs, "doc_id"
    name = ROW_KEY
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    place = F.monotonically_increasing_id()
    ordered = docs.withColumn(name, place).orderBy(F.col("doc_id").asc_nulls_last(), name)  # many rows may share an id
    return saved(ordered.withColumn(name, place.alias(name, metadata={ROW_KEY: True})), "documents"), name


def without(docs: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected ones, which operators return as ``doc_id``."""
    return docs.join(rejected.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and don't share the faults of a bad source."""
    docs, key = with_keys(docs)
    return without(docs, key, judge_documents(docs, key).where("NOT kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    docs, key = with_keys(docs)
    return without(docs, key, near_duplicates(docs, key).where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go.

    A cut inside a character removes the whole character.
    """
    docs, key = with_keys(docs)
    others = [c for c in docs.columns if c != "text"]
    cut = remove_repeated_bytes(docs, key, carry=others, cut_characters=False).where("octet_length(kept) > 0")
    text = F.col("kept").cast("string")
    values = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return cut.select(*(values.get(c, F.col("carried")[c]).alias(c, metadata=docs.schema[c].metadata) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs, key = with_keys(docs)
    return without(docs, key, benchmark_leaks(docs, read_table(spark, folder, "benchmark"), key))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of the remaining documents, by their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
