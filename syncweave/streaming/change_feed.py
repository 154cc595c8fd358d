"""The raw change feed as a stream upserted into the outbox table.

Every row id has one winning version over the whole stream: the latest change,
then the latest arrival.  The outbox has no column for the arrival, so winners
are also kept in a version table, dealt into buckets by row id.  A micro-batch
reads only the buckets of its own row ids and replaces only the change dates
whose rows it changes.  All that it will write is staged in a folder named by
the batch id before the first table changes, so a replayed batch writes the
same rows again, and one that was finished writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.columns import utc_date
from syncweave.operators import ingest as ig
from syncweave.plans.cycles import finished, once
from syncweave.session import new_run_dir
from syncweave.sources.streams import table_stream
from syncweave.sources.tables import (
    OUTBOX_COLUMNS, OUTBOX_SCHEMA, Tables, place_holders, read_outbox, replace_partitions, write_outbox,
)

BUCKETS = 256
VERSION_SCHEMA = ("row_id string, object_type string, remote_id string, business_key string, business_key_property string, "
                  "properties string, last_changed_at timestamp, received_at timestamp, sync_status string, retry_count bigint, "
                  "known boolean, bucket int")


def bucket(row_id: Column) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(BUCKETS)).cast("int")


def start_tables(spark: SparkSession, known_ids: DataFrame, outbox_path: str, versions_path: str) -> None:
    """Create both tables once; rows of ``known_ids`` are never written by the stream."""
    once(spark, outbox_path, lambda: spark.createDataFrame([], OUTBOX_SCHEMA))
    if not finished(spark, versions_path):
        known = known_ids.select("row_id").distinct().withColumns({"known": F.lit(True), "bucket": bucket(F.col("row_id"))})
        rows = spark.createDataFrame([], VERSION_SCHEMA).unionByName(known, allowMissingColumns=True)
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(versions_path)


def winning_versions(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """The arrived versions that are new or later than the stored one, with the date that the stored one lies in."""
    order = ["last_changed_at", "received_at", "properties"]
    old = stored.select("row_id", F.coalesce("known", F.lit(False)).alias("_known"), F.struct(*order).alias("_old"))
    wins = F.col("_old").isNull() | (~F.col("_known") & (F.struct(*order) > F.col("_old")))
    return (arrived.join(old, "row_id", "left").where(wins)
            .withColumn("old_date", utc_date(F.col("_old.last_changed_at"))).drop("_known", "_old"))


def upsert(spark: SparkSession, batch: DataFrame, folder: str, outbox_path: str, versions_path: str, quarantine_path: str) -> None:
    """Bring one micro-batch into the outbox, by way of the batch's own folder."""
    if finished(spark, folder + "/done"):
        return
    ig.quarantined(batch).write.mode("overwrite").parquet(quarantine_path)
    stored = spark.read.schema(VERSION_SCHEMA).parquet(versions_path)
    arrived = once(spark, folder + "/arrived", lambda: ig.latest_versions(batch).withColumn("bucket", bucket(F.col("row_id"))))
    buckets = [r.bucket for r in arrived.select("bucket").distinct().collect()]
    stored = stored.where(F.col("bucket").isin(buckets))
    won = once(spark, folder + "/won", lambda: winning_versions(arrived, stored))
    if not won.isEmpty():
        dates = once(spark, folder + "/dates", lambda: won.select(utc_date(F.col("last_changed_at")).alias("change_date")).union(
            won.select("old_date")).where("change_date IS NOT NULL").distinct())
        once(spark, folder + "/versions", lambda: stored.join(won.select("row_id"), "row_id", "left_anti").unionByName(
            won.drop("old_date"), allowMissingColumns=True).repartition("bucket"))
        if not finished(spark, folder + "/outbox"):
            touched = read_outbox(spark, outbox_path).join(dates, "change_date", "left_semi")
            rows = touched.join(won.select("row_id"), "row_id", "left_anti").unionByName(ig.as_outbox_rows(won))
            write_outbox(rows.unionByName(place_holders(dates)), folder + "/outbox", mode="overwrite")
        replace_partitions(spark, folder + "/outbox", outbox_path)
        replace_partitions(spark, folder + "/versions", versions_path, "bucket")
    once(spark, folder + "/done", lambda: spark.range(0))


def run_change_feed_stream(spark: SparkSession, feed: DataFrame, known_ids: DataFrame, base: str,
                           available_now: bool = True):
    """Start the stream into ``<base>/outbox``; ``known_ids`` are the row ids that it leaves alone."""
    start_tables(spark, known_ids, base + "/outbox", base + "/versions")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        upsert(spark, batch, f"{base}/batches/{batch_id}", base + "/outbox", base + "/versions",
               f"{base}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", base + "/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def change_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's change feed into an outbox table of its own; returns that table."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "change-feed-stream")
    run_change_feed_stream(spark, table_stream(spark, folder, "change_feed"), t.change_rows, run).awaitTermination()
    return read_outbox(spark, run + "/outbox").select(*OUTBOX_COLUMNS, "change_date")
