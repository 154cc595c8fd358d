"""Jobs that deliver requests to the records table and drain the backlog."""

from __future__ import annotations

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.operators import batching as bt
from syncweave.operators import delivery as dv
from syncweave.operators import mapping as mp
from syncweave.operators import outbox as ob
from syncweave.operators import transitions as tr
from syncweave.plans.cycles import OutboxRun, TableDestination, outbox_cycle
from syncweave.session import new_run_dir
from syncweave.sources.tables import OUTBOX_COLUMNS, Tables, read_outbox, write_outbox

AS_OF = settings.DEFAULT_AS_OF


def deliver_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the eligible rows' batch requests to the records table; returns the attempt log."""
    t = Tables(spark, folder)
    payloads = mp.payload_frame(ob.pending_filter(t.change_rows, AS_OF), t.property_maps)
    requests = bt.assemble_requests(bt.assign_batches(payloads))
    path = new_run_dir(spark, "deliver-batches") + "/attempts"
    dv.table_delivery(requests, t.crm_records, "deliver-batches", AS_OF).write.parquet(path)
    return spark.read.parquet(path).select(*dv.LOG_COLUMNS)


def deliver_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver each planned transition update to its deal record; returns the attempt log."""
    t = Tables(spark, folder)
    plan = tr.plan_transition_actions(tr.staged_transitions(
        t.invoice_snapshot, t.sync_state, t.crm_records, t.pipeline_stages), AS_OF)
    requests = dv.record_requests(plan.where(F.col("action") == "send"), "deliver-records")
    path = new_run_dir(spark, "deliver-records") + "/attempts"
    (dv.table_record_delivery(requests.withColumn("run_id", F.lit("deliver-records")), t.crm_records, AS_OF)
     .write.parquet(path))
    return spark.read.parquet(path).select(*dv.LOG_COLUMNS)


def drain_backlog(spark: SparkSession, outbox: DataFrame, maps: DataFrame, destination, base: str,
                  max_rows: int | None = None, as_of: datetime = AS_OF, **run_options) -> DataFrame:
    """Repeat outbox cycles, window off, until no row is eligible; returns the outbox written to ``<base>/outbox``.

    By default a cycle takes the whole backlog (no per-run row limit), so the
    number of cycles is bounded by the retry limit, not by the backlog size.
    Every cycle moves each fetched row out of eligibility (claimed, delivered,
    or one retry closer to exhaustion), so the loop ends.  A cycle is given only
    the rows that are still eligible; all others are written once, at the end.
    """
    waits = F.coalesce(ob.eligible(as_of, None), F.lit(False))
    closed, waiting = ob.distinct_rows(outbox.where(~waits)).select(*OUTBOX_COLUMNS), outbox.where(waits)
    for n in count():
        run = OutboxRun(run_dir=f"{base}/cycle-{n:04d}", window_minutes=None, run_id=f"backfill-{n:04d}",
                        max_rows=max_rows, as_of=as_of, **run_options)
        after = outbox_cycle(spark, waiting, maps, destination, run)
        if after is None:
            write_outbox(closed, base + "/outbox", mode="overwrite")
            return read_outbox(spark, base + "/outbox").select(*OUTBOX_COLUMNS)
        closed, waiting = closed.unionByName(after.where(~waits)), after.where(waits)


def outbox_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Drain a folder's whole outbox backlog into its records table; returns the final outbox, a table of its own."""
    t = Tables(spark, folder)
    return drain_backlog(spark, t.change_rows, t.property_maps, TableDestination(t.crm_records), new_run_dir(spark, "outbox-backfill"))
