"""Jobs that admit the raw change feed into the outbox."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from syncweave.operators import ingest as ig
from syncweave.plans.cycles import finished, once
from syncweave.session import new_run_dir
from syncweave.sources.tables import Tables, read_outbox, write_outbox, write_table

LOG = logging.getLogger(__name__)


def append_changes(feed: DataFrame, outbox: DataFrame, outbox_path: str, quarantine_path: str) -> DataFrame:
    """Quarantine rejected feed rows, then append accepted ones to the outbox at ``outbox_path``.

    The append is partitioned by change_date and clustered by object type and
    status.  Returns the appended rows as written.  A rerun quarantines only what
    the quarantine doesn't hold yet.
    """
    spark, rejected = feed.sparkSession, ig.quarantined(feed)
    if finished(spark, quarantine_path):
        rejected = rejected.exceptAll(spark.read.schema(rejected.schema).parquet(quarantine_path))
    write_table(rejected, quarantine_path, mode="append")
    rows = ig.change_ingest(feed, outbox)
    write_outbox(rows, outbox_path, mode="append")
    return rows


def change_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Admit the change feed into a new outbox partition set; returns the appended rows."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "change-ingest")
    append_changes(t.change_feed, t.change_rows, run + "/outbox", run + "/quarantine")
    counts = once(spark, run + "/counts", lambda: ig.ingest_counts(t.change_feed)).first()
    LOG.info("change feed: %s", counts.asDict())
    return read_outbox(spark, run + "/outbox")


# ---- Reference SQL (DuckDB) -------------------------------------------------

INGESTED_ROWS_SQL = """
WITH f AS (SELECT DISTINCT * FROM change_feed),
ok AS (
  SELECT * FROM f
  WHERE row_id IS NOT NULL AND object_type IS NOT NULL AND properties IS NOT NULL AND last_changed_at IS NOT NULL
    AND CASE WHEN json_valid(properties) THEN
          json_type(properties::JSON) <> 'OBJECT'
          OR len(json_keys(properties::JSON)) = len(list_distinct(json_keys(properties::JSON)))
        ELSE false END),
win AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY last_changed_at DESC, received_at DESC, properties DESC) = 1)
SELECT row_id, object_type, remote_id, business_key, business_key_property, properties, last_changed_at,
       CAST(NULL AS TIMESTAMPTZ) AS sync_attempted_at, CAST(NULL AS TIMESTAMPTZ) AS sync_succeeded_at,
       coalesce(sync_status, 'PENDING') AS sync_status, CAST(NULL AS VARCHAR) AS sync_error,
       coalesce(retry_count, 0) AS retry_count, CAST(last_changed_at AT TIME ZONE 'UTC' AS DATE) AS change_date
FROM win WHERE row_id NOT IN (SELECT row_id FROM change_rows)
"""
