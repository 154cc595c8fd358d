"""Whole runs of both flows, written so that a stopped run can be restarted.

Each run works in its own folder.  Every step writes its result there before
the next step reads it, so lineage is cut at each step and a restarted run
(same folder) reuses what earlier steps finished:

* the claim is written before anything is delivered;
* deliveries are written wave by wave, and a restart skips waves already
  written, so no acknowledged request is sent again;
* the new outbox or state table is written last, only when there was work.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.operators import batching as bt
from syncweave.operators import delivery as dv
from syncweave.operators import mapping as mp
from syncweave.operators import outbox as ob
from syncweave.operators import responses as rs
from syncweave.operators import targets as tg
from syncweave.operators import transitions as tr
from syncweave.session import new_run_dir
from syncweave.functions.columns import utc_date
from syncweave.sources.tables import (
    OUTBOX_COLUMNS, STATE_COLUMNS, Tables, read_outbox, replace_partitions, write_outbox,
)


def finished(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def once(spark: SparkSession, path: str, build) -> DataFrame:
    """Write ``build()`` to ``path`` unless a finished write is already there; read it back."""
    if not finished(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def instant(spark: SparkSession, path: str, as_of: datetime | Callable[[], datetime]) -> datetime:
    """``as_of``, or what it returns when it is a clock: asked once and kept at ``path`` for a restart."""
    if isinstance(as_of, datetime):
        return as_of
    told = once(spark, path, lambda: spark.createDataFrame([(as_of().isoformat(),)], "as_of string"))
    return datetime.fromisoformat(told.first()["as_of"])


def _since(started: float) -> Column:
    """Milliseconds that a run has taken so far; one that was restarted counts from its restart."""
    return F.lit(round(1000 * (time.monotonic() - started))).cast("bigint")


@dataclass
class TableDestination:
    """Deliver to a records table: outcomes by lookup.  It has no quota, so one wave suffices."""
    records: DataFrame
    wave_size: int | None = None

    def deliver(self, spark, requests: DataFrame, run_id: str, as_of: datetime,
                earlier: DataFrame | None = None, answers: str | None = None) -> DataFrame:
        return dv.table_delivery(requests, self.records, run_id, as_of)

    def deliver_records(self, spark, sends: DataFrame, run_id: str, as_of: datetime, log_path: str,
                        applied: DataFrame | None = None) -> DataFrame:
        """A send succeeds when its deal record exists."""
        exists = self.records.select("target_id").distinct().withColumn("_found", F.lit(True))
        judged = sends.join(exists, "target_id", "left")
        ok = F.col("_found").isNotNull()
        return judged.select("entity_id", "transition", ok.alias("succeeded"),
                             F.when(~ok, F.lit(settings.NOT_FOUND_MESSAGE)).alias("message"))


@dataclass
class SenderDestination:
    """Deliver through a ``send(object_type, body)`` function called from Spark tasks."""
    send: dv.Sender
    senders: int = 4
    calls_per_minute: int = settings.CALLS_PER_MINUTE
    sleep: object = None
    options: dict = field(default_factory=dict)
    wave_size: int | None = 10

    def deliver(self, spark, requests: DataFrame, run_id: str, as_of: datetime,
                earlier: DataFrame | None = None, answers: str | None = None) -> DataFrame:
        kwargs = dict(senders=self.senders, calls_per_minute=self.calls_per_minute, earlier=earlier, answers=answers,
                      **self.options)
        if self.sleep is not None:
            kwargs["sleep"] = self.sleep
        return dv.deliver_requests(requests, self.send, run_id, **kwargs)

    def deliver_records(self, spark, sends: DataFrame, run_id: str, as_of: datetime, log_path: str,
                        applied: DataFrame | None = None) -> DataFrame:
        """One request per send, in waves of about a minute's calls.

        Each wave's attempts are written under ``log_path`` before the next one
        starts and before outcomes are read, so judging them never calls the
        destination again.  Every answer is kept as it arrives, so a restart
        sends only what was never answered; updates in ``applied``, which the
        records already show, are not sent again either and count as successes.
        """
        requests = once(spark, log_path + "/requests", lambda: dv.record_requests(sends, run_id))
        waves = -(-requests.count() // self.calls_per_minute)
        open_requests = requests if applied is None else requests.join(applied, ["entity_id", "transition"], "left_anti")
        log = spark.createDataFrame([], dv.LOG_SCHEMA)
        for n in range(waves):
            wave = open_requests.where(F.pmod(F.xxhash64("request_id"), F.lit(waves)) == n).drop("entity_id", "transition")
            once(spark, f"{log_path}/attempts/wave={n}",
                  lambda w=wave, e=log: self.deliver(spark, w, run_id, as_of, e, log_path + "/answers"))
            log = spark.read.schema(dv.LOG_SCHEMA).parquet(log_path + "/attempts")
        keys = requests.select("request_id", "transition")
        outcomes = dv.record_outcomes(log).join(keys, "request_id").select("entity_id", "transition", "succeeded", "message")
        if applied is None:
            return outcomes
        return outcomes.join(applied, ["entity_id", "transition"], "left_anti").unionByName(
            applied.select("entity_id", "transition", F.lit(True).alias("succeeded"), F.lit(None).cast("string").alias("message")))


@dataclass
class OutboxRun:
    """Where and how one outbox run works."""
    run_dir: str
    as_of: datetime = settings.DEFAULT_AS_OF
    window_minutes: int | None = settings.LOOKBACK_MINUTES
    max_rows: int | None = settings.MAX_ROWS_PER_RUN
    batch_size: int = settings.BATCH_SIZE
    run_id: str = ""

    def path(self, name: str) -> str:
        return os.path.join(self.run_dir, name)


def deliver_in_waves(spark: SparkSession, build, destination, run: OutboxRun) -> DataFrame:
    """Deliver the requests that ``build()`` gives, in waves of the destination's ``wave_size`` batches per type.

    Each wave's attempt log is written before the next wave starts.  Inside a
    wave every answer is kept as it arrives, so a restart sends only what was
    never answered.
    """
    size = getattr(destination, "wave_size", None)
    wave = F.floor(F.col("batch_no") / size).cast("bigint") if size else F.lit(0).cast("bigint")
    requests = once(spark, run.path("requests"), lambda: build().withColumn("wave", wave))
    waves = ([r["wave"] for r in requests.select("wave").distinct().orderBy("wave").collect()] if size
             else [0])
    so_far = None
    for wave in waves:
        once(spark, run.path(f"attempts/wave={wave}"),
              lambda w=wave, e=so_far: destination.deliver(
                  spark, requests.where(F.col("wave") == w), run.run_id, run.as_of, e, run.path("answers")))
        so_far = spark.read.schema(dv.LOG_SCHEMA).parquet(run.path("attempts"))
    return spark.createDataFrame([], dv.LOG_SCHEMA) if so_far is None else so_far


def outbox_cycle(spark: SparkSession, outbox: DataFrame, maps: DataFrame, destination, run: OutboxRun,
                 live_path: str | None = None, visible_claim: bool = False) -> DataFrame | None:
    """One outbox run; returns the new outbox, or None when no row was eligible.

    Steps: fetch the oldest eligible rows and write them as the run's claim;
    map, batch and assemble the fetched rows and write the requests; deliver
    wave by wave; match responses; write the new outbox and the run statistics.
    The claim lives in the run folder until the outbox is written, which is
    enough where one job owns the outbox; with ``visible_claim`` the live table
    shows the claimed rows as in progress before anything is delivered.

    With ``live_path`` (a table written by :func:`write_outbox`, read as
    ``outbox``) only the change-date partitions holding fetched rows are
    rewritten: staged in the run folder, then swapped into the live table.
    The live table must be the calling job's own working copy (as in the
    backfill and the outbox stream, which create it in their run folder),
    since the swap replaces its partition folders.
    Without it a whole new outbox is written in the run folder.
    """
    started = time.monotonic()
    run.run_id = run.run_id or os.path.basename(run.run_dir.rstrip("/"))
    fetched = once(spark, run.path("fetched"),
                    lambda: ob.pending_oldest_first(outbox, run.as_of, run.window_minutes, run.max_rows)
                    .withColumn("change_date", utc_date(F.col("last_changed_at"))))
    if fetched.isEmpty():
        return None
    if live_path and visible_claim:
        once(spark, run.path("claimed"), lambda: _claim(spark, outbox, fetched, live_path, run))
        outbox = read_outbox(spark, live_path)
    # Semi-join first, then dedupe: only the fetched rows are shuffled, and on a
    # date-partitioned outbox the change_date key lets the scan skip other days.
    keys = ["change_date", "row_id"] if "change_date" in outbox.columns else ["row_id"]
    rows = ob.distinct_rows(outbox.join(fetched.select(*keys), keys, "left_semi"))
    payloads = mp.payload_frame(rows, maps).drop("bag", "mapped", "delivered", "texts")
    batched = bt.assign_batches(payloads, run.batch_size, bounded=run.max_rows is not None)
    log = deliver_in_waves(spark, lambda: bt.assemble_requests(batched), destination, run)
    # Bounded by the rows sent; written once, it feeds the outbox write and the stats.
    results = once(spark, run.path("results"), lambda: rs.request_results(log))
    outcomes = rs.row_outcomes(results)
    if live_path is None:
        new_path = run.path("outbox")
        if not finished(spark, new_path):
            write_outbox(rs.apply_run(outbox, fetched, outcomes, run.as_of), new_path, mode="overwrite")
        result = read_outbox(spark, new_path).select(*OUTBOX_COLUMNS)
    else:
        staged = run.path("outbox_touched")
        if not finished(spark, staged):
            dates = fetched.select("change_date").distinct()
            touched = outbox.join(dates, "change_date", "left_semi")
            write_outbox(rs.apply_run(touched, fetched, outcomes, run.as_of, unique=True),
                         staged, mode="overwrite")
        once(spark, run.path("swapped"), lambda: _swap(spark, staged, live_path))
        result = read_outbox(spark, live_path).select(*OUTBOX_COLUMNS)
    once(spark, run.path("stats"), lambda: outbox_cycle_stats(
        fetched, spark.read.parquet(run.path("requests")), results).withColumn("duration_ms", _since(started)))
    return result


def _claim(spark: SparkSession, outbox: DataFrame, fetched: DataFrame, live_path: str, run: OutboxRun) -> DataFrame:
    """Mark the fetched rows as in progress in the live table, by way of a staged copy of their dates."""
    staged = run.path("outbox_claimed")
    if not finished(spark, staged):
        touched = outbox.join(fetched.select("change_date").distinct(), "change_date", "left_semi")
        write_outbox(ob.claim_rows(touched, fetched, run.as_of), staged, mode="overwrite")
    return _swap(spark, staged, live_path)


def _swap(spark: SparkSession, staged: str, live_path: str) -> DataFrame:
    replace_partitions(spark, staged, live_path)
    return spark.range(0)


def outbox_cycle_stats(fetched: DataFrame, requests: DataFrame, results: DataFrame) -> DataFrame:
    """One row of run counters; fetched = skipped + rows_sent, and rows_sent splits by outcome.

    The three inputs are stacked and summed in one aggregation, so the row is
    one job over the run's own small tables.
    """
    counters = ("requests", "rows_sent", "successes", "failures", "unresolved", "shadowed", "unfinished")
    zero = F.lit(0).cast("bigint")
    sent = rs.outbox_run_stats(results).select(F.lit(0).cast("bigint").alias("_f"), zero.alias("_b"),
                                          *[F.col(c).cast("bigint").alias(c) for c in counters])
    stacked = (fetched.select(F.lit(1).cast("bigint").alias("_f"), zero.alias("_b"), *[zero.alias(c) for c in counters])
               .unionByName(requests.select(zero.alias("_f"), F.col("n_inputs").cast("bigint").alias("_b"),
                                            *[zero.alias(c) for c in counters]))
               .unionByName(sent))
    sums = stacked.agg(F.sum("_f").alias("fetched"), F.sum("_b").alias("_batched"),
                       *[F.sum(c).alias(c) for c in counters])
    return sums.select(F.coalesce("fetched", zero).alias("fetched"),
                       (F.coalesce("fetched", zero) - F.coalesce("_batched", zero)).alias("skipped"),
                       *[F.coalesce(c, zero).alias(c) for c in counters])


def outbox_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """One outbox run over a folder's outbox, delivering to its records table.

    The folder's tables are read-only inputs, so the run writes its new outbox
    whole into its own run folder (one pass); jobs that own a live outbox pass
    ``live_path`` to :func:`outbox_cycle` and rewrite only touched partitions.
    """
    t = Tables(spark, folder)
    run = OutboxRun(run_dir=new_run_dir(spark, "outbox-cycle"))
    out = outbox_cycle(spark, t.change_rows, t.property_maps, TableDestination(t.crm_records), run)
    return out if out is not None else ob.distinct_rows(t.change_rows).select(*OUTBOX_COLUMNS)


@dataclass
class TransitionRun:
    """Where and how one transition run works."""
    run_dir: str
    as_of: datetime = settings.DEFAULT_AS_OF
    install_property: str = settings.INSTALL_PROPERTY
    key_property: str = settings.INVOICE_KEY_PROPERTY
    run_id: str = ""

    def path(self, name: str) -> str:
        return os.path.join(self.run_dir, name)


def transition_cycle(spark: SparkSession, snapshot: DataFrame, state: DataFrame, records: DataFrame,
                     stages: DataFrame, destination, run: TransitionRun) -> DataFrame:
    """One transition run; returns the state table it leaves.

    Finds untracked invoices first, plans every detected transition, delivers
    the sends once (the plan and the send outcomes are written before the
    merge), then writes the merged state and the run statistics.  With neither
    a new invoice nor a transition no state table is written.
    """
    started = time.monotonic()
    run.run_id = run.run_id or os.path.basename(run.run_dir.rstrip("/"))
    seeds = once(spark, run.path("seeds"), lambda: tr.seed_state(snapshot, state, run.as_of))
    seeded_state = state.select(*STATE_COLUMNS).unionByName(seeds)
    stopped = finished(spark, run.path("plan")) and not finished(spark, run.path("send_outcomes"))
    plan = once(spark, run.path("plan"), lambda: tr.plan_transition_actions(
        tr.staged_transitions(snapshot, seeded_state, records, stages, run.install_property, run.key_property),
        run.as_of, run.install_property))
    if plan.isEmpty():
        return state.select(*STATE_COLUMNS) if seeds.isEmpty() else once(
            spark, run.path("state"), lambda: seeded_state).select(*STATE_COLUMNS)
    sends = plan.where(F.col("action") == "send")
    # A stopped run may have changed records without keeping the answer; those that hold the value are done.
    applied = tr.already_applied(sends, records) if stopped else None
    delivered = once(spark, run.path("send_outcomes"), lambda: destination.deliver_records(
        spark, sends, run.run_id, run.as_of, run.path("sends"), applied))
    others = plan.where(F.col("action") != "send").select(
        "entity_id", "transition", (F.col("action") == "noop").alias("succeeded"),
        F.when(F.col("action") == "fail", F.col("reason")).alias("message"))
    results = others.unionByName(delivered.select("entity_id", "transition", "succeeded", "message"))
    outcomes = plan.join(results, ["entity_id", "transition"])
    state_path = run.path("state")
    if not finished(spark, state_path):
        tr.merge_state(seeded_state, outcomes, run.as_of).write.mode("overwrite").parquet(state_path)
    once(spark, run.path("stats"), lambda: tr.transition_run_stats(outcomes).withColumn("duration_ms", _since(started)))
    return spark.read.parquet(state_path).select(*STATE_COLUMNS)


def transition_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """One transition run over a folder's tables, delivering to its records table."""
    t = Tables(spark, folder)
    run = TransitionRun(run_dir=new_run_dir(spark, "transition-cycle"))
    return transition_cycle(spark, t.invoice_snapshot, t.sync_state, t.crm_records, t.pipeline_stages,
                            TableDestination(t.crm_records), run)


# ---- Reference SQL (DuckDB) -------------------------------------------------

def _outbox_cycle_sql() -> str:
    from syncweave.plans.mapping_jobs import _MATCH_COUNT, _payload_ctes
    from syncweave.plans.outbox_jobs import AS_OF_SQL, OLDEST_ELIGIBLE_ROWS_SQL

    fetched_rows = f"(SELECT DISTINCT * FROM change_rows WHERE row_id IN (SELECT row_id FROM ({OLDEST_ELIGIBLE_ROWS_SQL})))"
    return "WITH " + _payload_ctes(fetched_rows) + f""",
numbered AS (
  SELECT b.*, row_number() OVER (PARTITION BY object_type ORDER BY last_changed_at, row_id) - 1 AS n
  FROM built b WHERE skip_reason IS NULL),
owned AS (
  SELECT *, row_number() OVER (PARTITION BY object_type, n // 100, target_key ORDER BY n DESC) AS owner_rank
  FROM numbered),
judged AS (
  SELECT o.row_id, {_MATCH_COUNT.replace('b.', 'o.')} = 1 AS ok FROM owned o WHERE owner_rank = 1)
SELECT c.row_id, c.object_type, c.remote_id, c.business_key, c.business_key_property, c.properties,
       c.last_changed_at,
       CASE WHEN f.row_id IS NOT NULL THEN {AS_OF_SQL} ELSE c.sync_attempted_at END AS sync_attempted_at,
       CASE WHEN j.ok THEN {AS_OF_SQL} ELSE c.sync_succeeded_at END AS sync_succeeded_at,
       CASE WHEN j.ok THEN 'SUCCESS' WHEN j.row_id IS NOT NULL THEN 'FAILED'
            WHEN f.row_id IS NOT NULL THEN 'IN_PROGRESS' ELSE c.sync_status END AS sync_status,
       CASE WHEN j.ok THEN NULL WHEN j.row_id IS NOT NULL THEN 'not found' ELSE c.sync_error END AS sync_error,
       CASE WHEN j.row_id IS NOT NULL AND NOT j.ok THEN c.retry_count + 1 ELSE c.retry_count END AS retry_count
FROM (SELECT DISTINCT * FROM change_rows) c
LEFT JOIN {fetched_rows} f USING (row_id)
LEFT JOIN judged j USING (row_id)
"""


OUTBOX_CYCLE_SQL = _outbox_cycle_sql()
