"""Per-minute call and rate-limit counts over the delivery log read as a stream.

Calls are deduplicated on (request_id, attempt) and counted per UTC minute.
There is no watermark: a call counts however late it arrives, so the state
keeps every minute and every call key seen.  In update mode each micro-batch
emits the windows it changed, with their full counts; the sink writes them
under the batch id, and the table view keeps the newest count per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.columns import utc_minute
from syncweave.session import new_run_dir
from syncweave.sources.streams import table_stream


def minute_counts(log: DataFrame) -> DataFrame:
    calls = log.dropDuplicates(["request_id", "attempt"]).select(
        utc_minute(F.col("sent_at")).alias("minute_start"), "http_status")
    return calls.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("http_status") == 429).alias("rate_limited"))


def run_request_rate_stream(log: DataFrame, windows_path: str, checkpoint_path: str, available_now: bool = True):
    def write(updated: DataFrame, batch_id: int) -> None:
        updated.write.mode("overwrite").parquet(f"{windows_path}/batch_id={batch_id}")

    writer = (minute_counts(log).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_minute_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    """The newest counts of every minute written so far, with the rate-limited share."""
    updates = spark.read.parquet(windows_path)
    latest = updates.groupBy("minute_start").agg(
        F.max_by(F.struct("calls", "rate_limited"), F.col("batch_id")).alias("_w"))
    return latest.select("minute_start", F.col("_w.calls").cast("bigint").alias("calls"),
                         F.col("_w.rate_limited").cast("bigint").alias("rate_limited"),
                         (F.col("_w.rate_limited") / F.col("_w.calls")).alias("share_limited"))


def request_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "request-rate-stream")
    query = run_request_rate_stream(table_stream(spark, folder, "send_attempts"), run + "/windows", run + "/checkpoint")
    query.awaitTermination()
    return read_minute_windows(spark, run + "/windows")


# ---- Reference SQL (DuckDB) -------------------------------------------------

MINUTE_WINDOWS_SQL = """
WITH calls AS (SELECT DISTINCT ON (request_id, attempt) * FROM send_attempts ORDER BY request_id, attempt)
SELECT to_timestamp(floor(epoch_us(sent_at) / 60000000) * 60) AS minute_start, count(*) AS calls,
       count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       count(*) FILTER (WHERE http_status = 429) / count(*) AS share_limited
FROM calls GROUP BY 1
"""
