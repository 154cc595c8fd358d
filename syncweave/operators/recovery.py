"""Bring stranded work back: stale claims, dead letters whose cause is fixed, transitions that keep failing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import error_key
from syncweave.operators.dead_letters import exhausted
from syncweave.operators.outbox import distinct_rows, stale_claim
from syncweave.sources.tables import OUTBOX_COLUMNS

STALE_CLAIM_ERROR = "stale claim"


def release_stale_claims(outbox: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                         stale_minutes: int = settings.STALE_CLAIM_MINUTES,
                         release_as: str = "PENDING") -> DataFrame:
    """The outbox with stale claims open again.

    ``release_as="FAILED"`` counts the lost attempt instead: the row gets an
    error and one more retry, so a row that crashes every run ends as a dead
    letter.
    """
    stale = F.coalesce(stale_claim(as_of, stale_minutes), F.lit(False))
    changes = {"sync_status": F.lit(release_as)}
    if release_as == "FAILED":
        changes |= {"sync_error": F.lit(STALE_CLAIM_ERROR), "retry_count": F.col("retry_count") + 1}
    return distinct_rows(outbox).select(*(
        F.when(stale, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in OUTBOX_COLUMNS))


def requeued_rows(dead_letters: DataFrame, error: str, key_length: int = settings.ERROR_KEY_LENGTH) -> DataFrame:
    """New outbox rows for the dead letters whose latest failure has the given normalised error."""
    content = ["object_type", "remote_id", "business_key", "business_key_property", "properties"]
    latest = F.max(F.struct("dlq_inserted_at", "last_changed_at", "sync_error", *content))
    rows = (dead_letters.where("row_id IS NOT NULL").groupBy("row_id").agg(latest.alias("latest"))
            .select("row_id", "latest.*").where(error_key(F.col("sync_error"), key_length) == error))
    return rows.select(
        "row_id", *content, "last_changed_at",
        F.lit(None).cast("timestamp").alias("sync_attempted_at"), F.lit(None).cast("timestamp").alias("sync_succeeded_at"),
        F.lit("PENDING").alias("sync_status"), F.lit(None).cast("string").alias("sync_error"),
        F.lit(0).cast("bigint").alias("retry_count"))


def outbox_with_requeued(outbox: DataFrame, requeued: DataFrame, max_retries: int = settings.MAX_RETRIES) -> DataFrame:
    """The outbox with the requeued rows; a row that is still live there is left as it is."""
    side = lambda rows, name: rows.select("row_id", F.struct(*OUTBOX_COLUMNS).alias(name))
    current = distinct_rows(outbox).withColumn("spent", F.coalesce(exhausted(max_retries), F.lit(False)))
    both = (current.select("row_id", "spent", F.struct(*OUTBOX_COLUMNS).alias("old"))
            .join(side(requeued, "new"), "row_id", "full"))
    replaced = F.col("old").isNull() | (F.col("spent") & F.col("new").isNotNull())
    return both.select(F.when(replaced, F.col("new")).otherwise(F.col("old")).alias("row")).select("row.*")


def failing_transitions(log: DataFrame) -> DataFrame:
    """Transitions whose last cycle failed: retries since the last success, their time span and latest error.

    The last success is found by an aggregation that combines before the
    exchange, so an invoice with very many cycles doesn't fill one task.
    """
    keys = ["id", "transition"]
    cycles = (log.where(F.col("outcome").isin("SUCCESS", "FAILED")).distinct()
              .select(*keys, F.struct("run_at", "run_id").alias("cycle"), "outcome", "error"))
    success = (cycles.where("outcome = 'SUCCESS'").groupBy(*keys).agg(F.max("cycle").alias("success"))
               .withColumnsRenamed({k: f"success_{k}" for k in keys}))
    same = [F.col(k).eqNullSafe(F.col(f"success_{k}")) for k in keys]
    still_open = (cycles.where("outcome = 'FAILED'").join(success, same, "left")
                  .where(F.col("success").isNull() | (F.col("cycle") > F.col("success"))))
    return still_open.groupBy(*keys).agg(
        (F.count(F.lit(1)) - 1).alias("retries"),
        F.min("cycle")["run_at"].alias("first_failed_at"),
        F.max("cycle")["run_at"].alias("last_failed_at"),
        F.max_by("error", "cycle").alias("last_error"))
