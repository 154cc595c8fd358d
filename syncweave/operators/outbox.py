"""Outbox selection, claiming and triage.

The outbox holds one row per change to a destination record.  Repeated copies
of a row share its ``row_id`` and all values, so every operator works on one
row per ``row_id``; filters run before that collapse so the shuffle only moves
rows that survive them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import (
    MICROS_PER_MINUTE, error_key, minutes_between, seconds_between, ts, utc_date,
    with_identity,
)
from syncweave.sources.tables import OUTBOX_COLUMNS

ELIGIBLE_STATUSES = ("PENDING", "FAILED")


def distinct_rows(outbox: DataFrame) -> DataFrame:
    """One row per row_id; copies are identical, so any copy represents the row."""
    return outbox.dropDuplicates(["row_id"])


def cutoff(as_of: datetime, window_minutes: int | None) -> datetime | None:
    return None if window_minutes is None else as_of - timedelta(minutes=window_minutes)


def eligible(as_of: datetime, window_minutes: int | None = settings.LOOKBACK_MINUTES,
             max_retries: int = settings.MAX_RETRIES, has_change_date: bool = False):
    """Predicate of rows a run may deliver: pending or failed, retries left, recent enough.

    There is no upper time bound.  When the outbox carries its ``change_date``
    partition column the date bound is added too, so partitions are pruned.
    """
    pred = F.col("sync_status").isin(*ELIGIBLE_STATUSES) & (F.col("retry_count") < max_retries)
    start = cutoff(as_of, window_minutes)
    if start is not None:
        pred = pred & (F.col("last_changed_at") >= ts(start))
        if has_change_date:
            pred = pred & (F.col("change_date") >= F.lit(start.date()))
    return pred


def pending_filter(outbox: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                   window_minutes: int | None = settings.LOOKBACK_MINUTES,
                   max_retries: int = settings.MAX_RETRIES) -> DataFrame:
    """Rows eligible for delivery, one per row_id, with the outbox's own columns."""
    pred = eligible(as_of, window_minutes, max_retries, "change_date" in outbox.columns)
    return distinct_rows(outbox.where(pred)).select(*OUTBOX_COLUMNS)


def pending_oldest_first(outbox: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                         window_minutes: int | None = settings.LOOKBACK_MINUTES,
                         max_rows: int | None = settings.MAX_ROWS_PER_RUN,
                         max_retries: int = settings.MAX_RETRIES) -> DataFrame:
    """The ``max_rows`` oldest eligible rows across all types, ranked from 1.

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its n best rows, so only n rows per task reach the final merge.
    The rank is numbered over those n rows alone.
    """
    rows = pending_filter(outbox, as_of, window_minutes, max_retries)
    order = [F.col("last_changed_at").asc(), F.col("row_id").asc()]
    picked = rows.orderBy(*order)
    if max_rows is not None:
        picked = picked.limit(max_rows)
        ranked = picked.withColumn("fetch_rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    else:
        from syncweave.functions.ordinals import ordinal_within
        ranked = ordinal_within(rows, [], ["last_changed_at", "row_id"], "fetch_rank", start=1)
    return ranked.select("row_id", "object_type", "last_changed_at", "fetch_rank")


def claim_rows(outbox: DataFrame, fetched: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """The outbox after a claim: fetched rows become IN_PROGRESS stamped at ``as_of``."""
    claimed = fetched.select("row_id").distinct().withColumn("_claimed", F.lit(True))
    joined = distinct_rows(outbox).join(claimed, "row_id", "left")
    is_claimed = F.col("_claimed").isNotNull()
    return joined.select(*[
        F.when(is_claimed, F.lit("IN_PROGRESS")).otherwise(F.col(c)).alias(c) if c == "sync_status"
        else F.when(is_claimed, ts(as_of)).otherwise(F.col(c)).alias(c) if c == "sync_attempted_at"
        else F.col(c)
        for c in OUTBOX_COLUMNS
    ])


def resolve_identity(outbox: DataFrame) -> DataFrame:
    """How each row names its record: remote id, else alternate key and its property."""
    return (with_identity(distinct_rows(outbox.select(
        "row_id", "remote_id", "business_key", "business_key_property")))
        .select("row_id", "target_key", "id_property",
                F.col("target_key").isNotNull().alias("has_identity")))


def aged_out_rows(outbox: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                  window_minutes: int = settings.LOOKBACK_MINUTES,
                  max_retries: int = settings.MAX_RETRIES) -> DataFrame:
    """Rows with retries left that fell behind the lookback window and will never be picked."""
    pred = (F.col("sync_status").isin(*ELIGIBLE_STATUSES) & (F.col("retry_count") < max_retries)
            & (F.col("last_changed_at") < ts(cutoff(as_of, window_minutes))))
    rows = distinct_rows(outbox.where(pred).select(
        "row_id", "object_type", "sync_status", "retry_count", "last_changed_at"))
    return rows.withColumn("age_minutes", minutes_between(F.col("last_changed_at"), ts(as_of)))


def stale_claim(as_of: datetime, stale_minutes: int = settings.STALE_CLAIM_MINUTES):
    """Predicate of rows that were claimed too long ago, or at an unknown time, and have no outcome."""
    attempted = F.col("sync_attempted_at")
    return (F.col("sync_status") == "IN_PROGRESS") & (
        attempted.isNull() | (attempted < ts(as_of - timedelta(minutes=stale_minutes))))


def stuck_claims(outbox: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                 stale_minutes: int = settings.STALE_CLAIM_MINUTES) -> DataFrame:
    """IN_PROGRESS rows claimed long ago (or never stamped) that have no outcome."""
    rows = distinct_rows(outbox.where(stale_claim(as_of, stale_minutes)).select(
        "row_id", "object_type", "remote_id", "sync_attempted_at", "retry_count"))
    return rows.withColumn("stuck_minutes", minutes_between(F.col("sync_attempted_at"), ts(as_of)))


def pending_backlog(outbox: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                    window_minutes: int | None = settings.LOOKBACK_MINUTES,
                    max_retries: int = settings.MAX_RETRIES) -> DataFrame:
    """Size, eligible and exhausted rows, age span and top retry per type and status."""
    rows = distinct_rows(outbox.select("row_id", "object_type", "sync_status", "retry_count", "last_changed_at"))
    return (rows.groupBy("object_type", "sync_status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(eligible(as_of, window_minutes, max_retries)).alias("n_eligible"),
        F.count_if(F.col("retry_count") >= max_retries).alias("n_exhausted"),
        F.min("last_changed_at").alias("oldest_change"),
        F.max("last_changed_at").alias("newest_change"),
        F.max("retry_count").alias("max_retry")))


def duplicate_change_rows(outbox: DataFrame) -> DataFrame:
    """Row ids stored more than once, with how many distinct versions their copies form.

    Grouping on every column treats nulls as equal, so each group is one version;
    the second grouping folds the versions of a row id.
    """
    per_version = (outbox.select(*OUTBOX_COLUMNS)
                   .groupBy(*OUTBOX_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    return (per_version.groupBy("row_id").agg(
        F.sum("_n").cast("bigint").alias("n_copies"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("last_changed_at").alias("first_changed_at"),
        F.max("last_changed_at").alias("last_changed_at"))
        .where(F.col("n_copies") > 1))


def error_summary(outbox: DataFrame, max_retries: int = settings.MAX_RETRIES,
                  key_length: int = settings.ERROR_KEY_LENGTH) -> DataFrame:
    """Failed rows per type and normalised error text: count, exhausted, last attempt."""
    rows = distinct_rows(outbox.where(F.col("sync_status") == "FAILED")
                         .select("row_id", "object_type", "sync_error", "retry_count", "sync_attempted_at"))
    return (rows.withColumn("error_key", error_key(F.col("sync_error"), key_length))
            .groupBy("object_type", "error_key").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("retry_count") >= max_retries).alias("n_exhausted"),
                F.max("sync_attempted_at").alias("last_attempt")))


def sync_latency_quantiles(outbox: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of change-to-delivery seconds per object type.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so skewed types cost no more than others; an accuracy of 10,000
    bounds the rank error at 0.01% of the group.
    """
    rows = distinct_rows(outbox.where((F.col("sync_status") == "SUCCESS") & F.col("sync_succeeded_at").isNotNull())
                         .select("row_id", "object_type", "last_changed_at", "sync_succeeded_at"))
    lat = rows.withColumn("latency_s", seconds_between(F.col("last_changed_at"), F.col("sync_succeeded_at")))
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy("object_type").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("object_type", "n_rows", F.col("_q")[0].alias("p50_s"),
                    F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s")))


def approx_distinct_targets(outbox: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog estimate of distinct targets per UTC day and type."""
    rows = with_identity(distinct_rows(outbox.select(
        "row_id", "object_type", "remote_id", "business_key", "business_key_property", "last_changed_at")))
    rows = rows.where(F.col("target_key").isNotNull())
    return (rows.withColumn("change_date", utc_date(F.col("last_changed_at")))
            .groupBy("change_date", "object_type").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.approx_count_distinct(F.struct("target_key", "id_property"), rsd).cast("double").alias("approx_targets")))


def heavy_hitter_targets(outbox: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Targets holding at least ``min_share`` of all outbox rows (copies included).

    Counts are exact: a grouped count combines map-side, so a target holding a
    third of the rows costs one partial count per task.  The total is a scalar
    subquery, not a join.
    """
    rows = with_identity(outbox.select("object_type", "remote_id", "business_key", "business_key_property"))
    total = outbox.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = (rows.where(F.col("target_key").isNotNull())
              .groupBy("object_type", "target_key").agg(F.count(F.lit(1)).cast("double").alias("approx_rows")))
    return (counts.where(F.col("approx_rows") >= total * min_share)
            .select("object_type", "target_key", "approx_rows", (F.col("approx_rows") / total).alias("share")))
