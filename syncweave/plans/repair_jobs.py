"""Jobs that repair outbox rows and record values: missing record ids, drifted records, bad loads.

New changes are appended to an outbox table; the jobs over a folder, whose tables
are only read, append them to a table of their own.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import ts
from syncweave.operators import record_values as rv
from syncweave.operators.compaction import compacted, folded_changes
from syncweave.operators.outbox import distinct_rows
from syncweave.plans.cycles import once
from syncweave.session import new_run_dir
from syncweave.sources.tables import OUTBOX_COLUMNS, Tables, read_outbox, write_outbox, write_table

LOG = logging.getLogger(__name__)
AS_OF = settings.DEFAULT_AS_OF


def backfill_remote_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Name records by id wherever an alternate key matches just one; returns the written outbox."""
    t = Tables(spark, folder)
    path = new_run_dir(spark, "remote-ids") + "/outbox"
    write_outbox(rv.with_record_ids(t.change_rows, t.crm_records), path)
    return read_outbox(spark, path).select(*OUTBOX_COLUMNS)


def queue_drift_repairs(outbox: DataFrame, maps: DataFrame, records: DataFrame, outbox_path: str,
                        as_of: datetime = AS_OF) -> None:
    """Append one change per record that no longer holds what was last delivered to it."""
    values = rv.drifted_values(rv.latest_writes(outbox, maps, records, as_of), records)
    write_outbox(rv.queued_changes(values, maps, "drift", as_of), outbox_path, mode="append")


def resend_drifted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Queue a change for every drifted record of a folder; returns the appended rows."""
    t = Tables(spark, folder)
    path = new_run_dir(spark, "drift-repairs") + "/outbox"
    queue_drift_repairs(t.change_rows, t.property_maps, t.crm_records, path)
    return read_outbox(spark, path).select(*OUTBOX_COLUMNS)


def queue_rollback(outbox: DataFrame, maps: DataFrame, records: DataFrame, run: str, start: datetime, end: datetime,
                   as_of: datetime = AS_OF) -> None:
    """Append to ``<run>/outbox`` the changes that undo what was delivered from ``start`` until before ``end``.

    Values that no earlier delivery can restore are listed in ``<run>/lost_values``.
    """
    during = (F.col("sync_succeeded_at") >= ts(start)) & (F.col("sync_succeeded_at") < ts(end))
    back, lost = rv.undone_values(rv.latest_writes(outbox, maps, records, as_of, bad=during))
    write_table(lost, run + "/lost_values", mode="overwrite")
    write_outbox(rv.queued_changes(back, maps, "rollback", as_of), run + "/outbox", mode="append")


def delivery_rollback(spark: SparkSession, folder: str, day: datetime = settings.ROLLBACK_DAY) -> DataFrame:
    """Queue the earlier values of everything last delivered on one day; returns the appended rows."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "rollback")
    queue_rollback(t.change_rows, t.property_maps, t.crm_records, run, day, day + timedelta(days=1))
    LOG.info("%d values can't be restored", spark.read.parquet(run + "/lost_values").count())
    return read_outbox(spark, run + "/outbox").select(*OUTBOX_COLUMNS)


def compact_outbox(spark: SparkSession, outbox: DataFrame, maps: DataFrame, run: str, as_of: datetime = AS_OF) -> None:
    """Write ``<run>/history``, the waiting rows as they were, and then ``<run>/outbox`` with one such row per record.

    The history names the row that took over each change, so a stop between both
    writes loses nothing and the job can be repeated.
    """
    folded = once(spark, run + "/folded", lambda: folded_changes(outbox, maps, as_of))
    once(spark, run + "/history", lambda: distinct_rows(outbox).select(*OUTBOX_COLUMNS).join(
        folded.select("row_id", "kept_row_id"), "row_id"))
    write_outbox(compacted(outbox, folded), run + "/outbox", mode="overwrite")


def outbox_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the waiting changes of every record of a folder's outbox into one; returns the written outbox."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "outbox-compaction")
    compact_outbox(spark, t.change_rows, t.property_maps, run)
    LOG.info("%d rows folded", spark.read.parquet(run + "/history").where("NOT row_id <=> kept_row_id").count())
    return read_outbox(spark, run + "/outbox").select(*OUTBOX_COLUMNS)
