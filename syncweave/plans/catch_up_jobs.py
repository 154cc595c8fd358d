"""Deal updates that the regular transition run never sends, because no poll saw the change.

Both jobs take an invoice through the two regular updates in order, the second
only where the first succeeded.  Each step is a transition run of its own over
just these invoices, so it can be restarted like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.columns import blank_to_null, ts
from syncweave.plans.cycles import TableDestination, TransitionRun, transition_cycle
from syncweave.session import new_run_dir
from syncweave.sources.tables import STATE_COLUMNS, Tables, read_state, write_table

QUOTED, ORDERED, INSTALLED = "QO", "WO", "IN"


def snapshot_statuses(snapshot: DataFrame) -> DataFrame:
    """(id, statuses): all statuses that the snapshot holds for an invoice, null as an empty text."""
    return (snapshot.groupBy(F.col("id").cast("string").alias("id"))
            .agg(F.collect_set(F.coalesce("status", F.lit(""))).alias("statuses")))


def only(*allowed: str) -> Column:
    return F.size(F.array_except("statuses", F.array(*map(F.lit, allowed)))) == 0


def step(spark: SparkSession, state: DataFrame, status: str, t: Tables, destination, run: TransitionRun, name: str) -> DataFrame:
    """A transition run over the invoices of ``state`` as if the snapshot showed them at ``status``."""
    part = TransitionRun(os.path.join(run.run_dir, name), run.as_of, run.install_property, run.key_property)
    snapshot = state.select("id", F.lit(status).alias("status")).distinct()
    return transition_cycle(spark, snapshot, state, t.crm_records, t.pipeline_stages, destination, part)


def succeeded(state: DataFrame) -> Column:
    return F.coalesce(F.col("last_sync_status") == "SUCCESS", F.lit(False))


def catch_up_missed(spark: SparkSession, t: Tables, destination, run: TransitionRun) -> DataFrame:
    """Write the state after both updates of invoices tracked as quoted that are installed by now."""
    installed = snapshot_statuses(t.invoice_snapshot).where(only(INSTALLED)).select("id")
    missed = t.sync_state.where(F.col("last_known_status") == QUOTED).select("id").join(installed, "id", "left_semi").distinct()
    rows = t.sync_state.select(*STATE_COLUMNS).join(missed, "id", "left_semi")
    ordered = step(spark, rows, ORDERED, t, destination, run, "ordered")
    done = step(spark, ordered.where(succeeded(ordered)), INSTALLED, t, destination, run, "installed")
    after = (t.sync_state.select(*STATE_COLUMNS).join(missed, "id", "left_anti")
             .unionByName(ordered.where(~succeeded(ordered))).unionByName(done))
    write_table(after, run.path("state"), mode="overwrite")
    return read_state(spark, run.path("state")).select(*STATE_COLUMNS)


def missed_transition_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Update the deals of invoices that went from quoted to installed between two polls; returns the new state."""
    t = Tables(spark, folder)
    return catch_up_missed(spark, t, TableDestination(t.crm_records), TransitionRun(new_run_dir(spark, "missed")))


def seeded_ids(state: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(id, tracked) of invoices that were never updated and were ordered or installed when tracking began."""
    tracked = state.groupBy("id").agg(
        F.max("last_known_status").alias("tracked"), F.min("last_known_status").alias("least"),
        F.count("last_known_status").alias("known"), F.count("last_sync_status").alias("synced"), F.count(F.lit(1)).alias("copies"))
    fits = (((F.col("tracked") == ORDERED) & only(ORDERED, INSTALLED)) | ((F.col("tracked") == INSTALLED) & only(INSTALLED)))
    return (tracked.where("synced = 0 AND known = copies AND tracked = least")
            .join(snapshot_statuses(snapshot), "id").where(fits).select("id", "tracked"))


def catch_up_seeded(spark: SparkSession, t: Tables, destination, run: TransitionRun) -> DataFrame:
    """Write the state after the updates that seeding left out; failed ones stay open for the next run."""
    state = t.sync_state.select(*STATE_COLUMNS)
    seeded = seeded_ids(state, t.invoice_snapshot)
    quoted = state.join(seeded.select("id"), "id", "left_semi").withColumn("last_known_status", F.lit(QUOTED))
    ordered = step(spark, quoted, ORDERED, t, destination, run, "ordered")
    further = seeded.where(F.col("tracked") == INSTALLED).select("id")
    done = step(spark, ordered.where(succeeded(ordered)).join(further, "id", "left_semi"), INSTALLED, t, destination, run, "installed")
    last = ordered.join(done.select("id"), "id", "left_anti").unionByName(done)
    ok = succeeded(last)
    result = last.groupBy("id").agg(F.max(F.struct(
        blank_to_null(F.col("target_id")).alias("deal"), F.when(ok, F.lit("SUCCESS")).alias("outcome"),
        F.col("last_sync_error").alias("error"), F.col("audit_note").alias("note"))).alias("r"))
    joined = state.join(result, "id", "left")
    changed = {"last_updated_at": ts(run.as_of), "target_id": F.coalesce("r.deal", "target_id"),
               "last_sync_status": F.col("r.outcome"), "last_sync_error": F.col("r.error"), "audit_note": F.col("r.note")}
    after = joined.select(*(F.when(F.col("r").isNotNull(), changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
                            for c in STATE_COLUMNS))
    write_table(after, run.path("state"), mode="overwrite")
    return read_state(spark, run.path("state")).select(*STATE_COLUMNS)


def seeded_deal_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Update the deals of invoices that were past the quote when tracking began; returns the new state."""
    t = Tables(spark, folder)
    return catch_up_seeded(spark, t, TableDestination(t.crm_records), TransitionRun(new_run_dir(spark, "seeded")))
