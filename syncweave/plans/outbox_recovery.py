"""Finish delivery runs that stopped midway, from what the delivery log tells."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import ts
from syncweave.operators import batching as bt
from syncweave.operators import mapping as mp
from syncweave.operators import record_values as rv
from syncweave.operators import responses as rs
from syncweave.operators.outbox import distinct_rows
from syncweave.operators.targets import record_index
from syncweave.plans.cycles import OutboxRun, TableDestination, deliver_in_waves, once
from syncweave.session import new_run_dir
from syncweave.sources.tables import OUTBOX_COLUMNS, Tables, read_outbox, write_outbox

LOG = logging.getLogger(__name__)
UNANSWERED = "no answer"


def settled_claims(claims: DataFrame, log: DataFrame) -> DataFrame:
    """(row_id, _failed, _error) of claimed rows that the log shows as answered since they were claimed."""
    outcomes = rs.row_outcomes(rs.request_results(log), shared=True)
    since = (outcomes.join(claims.select("row_id", "sync_attempted_at"), "row_id")
             .where("sync_attempted_at IS NULL OR terminal_sent_at >= sync_attempted_at"))
    return rs.one_outcome_per_row(since)


def without_later_values(payloads: DataFrame, outbox: DataFrame, maps: DataFrame, records: DataFrame) -> DataFrame:
    """The payloads without the values that a later change of the same record has already delivered."""
    newest = rv.latest_writes(outbox.where("sync_status = 'SUCCESS'"), maps, records, settings.END_OF_TIME, also_shared=True)
    named = payloads.withColumn("_idp", F.coalesce("id_property", F.lit("")))
    later = (named.join(record_index(records, payloads), rv.PROPERTY[:3])
             .select("row_id", "last_changed_at", "object_type", "record_id", F.explode(F.map_keys("delivered")).alias("dest_key"))
             .join(newest, ["object_type", "record_id", "dest_key"])
             .where(F.struct("latest.last_changed_at", "latest.row_id") > F.struct("last_changed_at", "row_id"))
             .groupBy("row_id").agg(F.collect_set("dest_key").alias("_later")))
    left = F.map_filter("delivered", lambda k, v: ~F.coalesce(F.array_contains("_later", k), F.lit(False)))
    return payloads.join(later, "row_id", "left").withColumn("delivered", left).withColumn("payload", mp.payload_body())


def recover_claims(spark: SparkSession, outbox: DataFrame, log: DataFrame, maps: DataFrame, records: DataFrame,
                   destination, run: OutboxRun) -> DataFrame:
    """Close every open claim and write the new outbox to the run folder; no other run may be live.

    A claimed row takes its outcome from the log if it was answered since it was
    claimed.  Any other row fails if nothing can be sent for it, else it is sent
    again.  Every step is written once, so a stopped recovery goes on where it
    stopped.
    """
    run.run_id = run.run_id or run.run_dir.rstrip("/").rsplit("/", 1)[-1]
    claims = distinct_rows(outbox.where("sync_status = 'IN_PROGRESS'"))
    settled = once(spark, run.path("settled"), lambda: settled_claims(claims, log))
    payloads = mp.payload_frame(claims.join(settled, "row_id", "left_anti"), maps)
    skipped = payloads.where("skip_reason IS NOT NULL").select(
        "row_id", F.lit(True).alias("_failed"), F.col("skip_reason").alias("_error"))
    again = payloads.where("skip_reason IS NULL").select(
        "row_id", "object_type", "last_changed_at", "target_key", "id_property", "delivered", "skip_reason")
    answers = deliver_in_waves(spark, lambda: bt.assemble_requests(bt.assign_batches(
        without_later_values(again, outbox, maps, records).drop("delivered", "_later"), run.batch_size)), destination, run)
    answered = rs.one_outcome_per_row(rs.row_outcomes(rs.request_results(answers), shared=True))
    sent = again.select("row_id").join(answered, "row_id", "left").select(
        "row_id", F.coalesce("_failed", F.lit(True)).alias("_failed"),
        F.when(F.col("_failed").isNull(), F.lit(UNANSWERED)).otherwise(F.col("_error")).alias("_error"))
    how = lambda frame, name: frame.select("row_id", "_failed", "_error", F.lit(name).alias("_how"))
    decided = once(spark, run.path("decided"), lambda: (
        how(settled, "settled").unionByName(how(skipped, "skipped")).unionByName(how(sent, "sent"))))
    base = distinct_rows(outbox).join(decided.where("_how = 'sent'").select("row_id", F.lit(True).alias("_sent")), "row_id", "left")
    attempted = F.when(F.col("_sent"), ts(run.as_of)).otherwise(F.col("sync_attempted_at"))
    write_outbox(rs.with_outcomes(base.withColumn("sync_attempted_at", attempted), decided.drop("_how"), run.as_of),
                 run.path("outbox"), mode="overwrite")
    return read_outbox(spark, run.path("outbox")).select(*OUTBOX_COLUMNS)


def outbox_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Close all open claims of a folder's outbox by its delivery log; returns the written outbox."""
    t = Tables(spark, folder)
    run = OutboxRun(new_run_dir(spark, "outbox-recovery"))
    after = recover_claims(spark, t.change_rows, t.send_attempts, t.property_maps, t.crm_records,
                           TableDestination(t.crm_records), run)
    counts = {r["_how"]: r["count"] for r in spark.read.parquet(run.path("decided")).groupBy("_how").count().collect()}
    LOG.info("claims closed: %s", counts)
    return after
