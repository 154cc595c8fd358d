"""Read the sync tables from a folder and write the tables a run produces.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).  The
outbox and dead-letter tables a job writes are partitioned by date and sorted
within files by object type and status, so that date predicates prune
partitions and type or status predicates skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.columns import utc_date

OUTBOX_COLUMNS = [
    "row_id", "object_type", "remote_id", "business_key", "business_key_property",
    "properties", "last_changed_at", "sync_attempted_at", "sync_succeeded_at",
    "sync_status", "sync_error", "retry_count",
]
DEAD_LETTER_COLUMNS = [
    "row_id", "object_type", "remote_id", "business_key", "business_key_property",
    "properties", "last_changed_at", "sync_attempted_at", "sync_error", "retry_count",
    "dlq_inserted_at",
]
#: Written tables are read with their schemas, as a table without rows has no file to tell it.
OUTBOX_SCHEMA = ("row_id string, object_type string, remote_id string, business_key string, business_key_property string, "
                 "properties string, last_changed_at timestamp, sync_attempted_at timestamp, sync_succeeded_at timestamp, "
                 "sync_status string, sync_error string, retry_count bigint, change_date date")
DEAD_LETTER_SCHEMA = ("row_id string, object_type string, remote_id string, business_key string, business_key_property string, "
                      "properties string, last_changed_at timestamp, sync_attempted_at timestamp, sync_error string, "
                      "retry_count bigint, dlq_inserted_at timestamp, dlq_date date")
STATE_SCHEMA = ("id string, last_known_status string, first_seen_at timestamp, last_updated_at timestamp, target_id string, "
                "last_sync_status string, last_sync_error string, audit_note string")
STATE_COLUMNS = [
    "id", "last_known_status", "first_seen_at", "last_updated_at", "target_id",
    "last_sync_status", "last_sync_error", "audit_note",
]
RECORD_COLUMNS = ["target_id", "object_type", "properties", "updated_at"]

TABLE_NAMES = (
    "change_rows", "change_feed", "dead_letters", "crm_records", "property_maps",
    "pipeline_stages", "invoice_snapshot", "sync_state", "status_observations",
    "send_attempts", "transition_log",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).change_rows``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def with_change_date(outbox: DataFrame) -> DataFrame:
    """Add the UTC date of ``last_changed_at``, the partition column of the outbox."""
    return outbox.withColumn("change_date", utc_date(F.col("last_changed_at")))


def write_outbox(outbox: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an outbox table partitioned by change date, clustered by type and status.

    Range partitioning on (date, type, status, row_id) gives every task a
    contiguous, sorted slice, so a busy day is split over many tasks and files
    while each file covers few types and statuses (row-group skipping).
    """
    frame = outbox if "change_date" in outbox.columns else with_change_date(outbox)
    (frame.repartitionByRange("change_date", "object_type", "sync_status", "row_id")
     .sortWithinPartitions("change_date", "object_type", "sync_status", "row_id")
     .write.mode(mode).partitionBy("change_date").parquet(path))


def write_dead_letters(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Append dead letters partitioned by the UTC date they were inserted."""
    frame = rows.withColumn("dlq_date", utc_date(F.col("dlq_inserted_at")))
    (frame.repartitionByRange("dlq_date", "object_type", "row_id")
     .sortWithinPartitions("dlq_date", "object_type", "row_id")
     .write.mode(mode).partitionBy("dlq_date").parquet(path))


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """Read an outbox written by :func:`write_outbox`, columns in table order, without its place holders."""
    return spark.read.schema(OUTBOX_SCHEMA).parquet(path).select(*OUTBOX_COLUMNS, "change_date").where("row_id IS NOT NULL")


def place_holders(dates: DataFrame) -> DataFrame:
    """One row without a row id per change date.

    A partition swap replaces only dates that it has rows for; with these, a
    date whose rows have all moved away is replaced as well.
    """
    nothing = dates.sparkSession.createDataFrame([], OUTBOX_SCHEMA)
    return nothing.unionByName(dates.select("change_date").distinct(), allowMissingColumns=True)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read a dead-letter table written by :func:`write_dead_letters`, columns in table order."""
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path).select(*DEAD_LETTER_COLUMNS)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a written state table of tracked invoices."""
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def write_table(frame: DataFrame, path: str, mode: str = "errorifexists") -> None:
    frame.write.mode(mode).parquet(path)


def replace_partitions(spark: SparkSession, staged_path: str, live_path: str,
                       partition_col: str = "change_date") -> None:
    """Overwrite, in the table at ``live_path``, exactly the partitions present in ``staged_path``.

    The rows come from a staged copy, never from the live table itself, so the
    write does not read what it overwrites; repeating it after a stop gives the
    same table.  ``live_path`` must be a working table the calling job created;
    the replaced partition folders are removed.
    """
    (spark.read.parquet(staged_path).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(live_path))
