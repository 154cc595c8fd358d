"""Jobs that bring stranded work back after a crash or once an error's cause is fixed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from syncweave import settings
from syncweave.operators import outbox as ob
from syncweave.operators import recovery as rec
from syncweave.plans.outbox_jobs import AS_OF, AS_OF_SQL
from syncweave.session import new_run_dir
from syncweave.sources.tables import (
    DEAD_LETTER_COLUMNS, OUTBOX_COLUMNS, Tables, read_outbox, write_dead_letters, write_outbox,
)

LOG = logging.getLogger(__name__)
#: The outage that dead letters are requeued for by default.
FIXED_ERROR = "Server error # Bad Gateway from upstream"


def stuck_claim_release(spark: SparkSession, folder: str, release_as: str = "PENDING") -> DataFrame:
    """Give back rows that a crashed run claimed and never finished; returns the written outbox."""
    outbox = Tables(spark, folder).change_rows
    path = new_run_dir(spark, "claim-release") + "/outbox"
    write_outbox(rec.release_stale_claims(outbox, AS_OF, release_as=release_as), path)
    LOG.info("%d stale claims released", ob.stuck_claims(outbox, AS_OF).count())
    return read_outbox(spark, path).select(*OUTBOX_COLUMNS)


def requeue_dead_letters(outbox: DataFrame, dead_letters: DataFrame, run: str, error: str = FIXED_ERROR) -> None:
    """Write the outbox with the requeued rows to a run folder, then the dead letters without them.

    A stop between both writes leaves the rows in both tables, and a rerun
    keeps what the outbox already holds.
    """
    requeued = rec.requeued_rows(dead_letters, error)
    write_outbox(rec.outbox_with_requeued(outbox, requeued), run + "/outbox")
    left = dead_letters.join(requeued.select("row_id"), "row_id", "left_anti")
    write_dead_letters(left.select(*DEAD_LETTER_COLUMNS), run + "/dead_letters")


def dead_letter_requeue(spark: SparkSession, folder: str) -> DataFrame:
    """Move dead letters with a fixed error back into the outbox; returns the written outbox."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "dead-letter-requeue")
    requeue_dead_letters(t.change_rows, t.dead_letters, run)
    return read_outbox(spark, run + "/outbox").select(*OUTBOX_COLUMNS)


def transition_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice transitions that still fail, how often they were retried, and why."""
    return rec.failing_transitions(Tables(spark, folder).transition_log)


# ---- Reference SQL (DuckDB) -------------------------------------------------

_COLS = ", ".join(OUTBOX_COLUMNS)

RELEASED_OUTBOX_SQL = f"""
SELECT DISTINCT * REPLACE (
    CASE WHEN sync_status = 'IN_PROGRESS'
              AND (sync_attempted_at IS NULL
                   OR sync_attempted_at < {AS_OF_SQL} - INTERVAL {settings.STALE_CLAIM_MINUTES} MINUTE)
         THEN 'PENDING' ELSE sync_status END AS sync_status)
FROM change_rows
"""

REQUEUED_OUTBOX_SQL = f"""
WITH latest AS (
    SELECT * FROM dead_letters WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY dlq_inserted_at DESC NULLS LAST,
                               last_changed_at DESC NULLS LAST) = 1),
requeued AS (
    SELECT row_id, object_type, remote_id, business_key, business_key_property, properties, last_changed_at,
           NULL::TIMESTAMPTZ AS sync_attempted_at, NULL::TIMESTAMPTZ AS sync_succeeded_at,
           'PENDING' AS sync_status, NULL::VARCHAR AS sync_error, 0 AS retry_count
    FROM latest
    WHERE substr(regexp_replace(sync_error, '[0-9]+', '#', 'g'), 1, {settings.ERROR_KEY_LENGTH}) = '{FIXED_ERROR}'),
kept AS (
    SELECT DISTINCT {_COLS} FROM change_rows c
    WHERE NOT (coalesce(sync_status = 'FAILED' AND retry_count >= {settings.MAX_RETRIES}, false)
               AND EXISTS (SELECT 1 FROM requeued r WHERE r.row_id = c.row_id)))
SELECT * FROM kept
UNION ALL
SELECT * FROM requeued r WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.row_id = r.row_id)
"""

FAILING_TRANSITIONS_SQL = """
WITH cycles AS (
    SELECT *, row_number() OVER (PARTITION BY id, transition ORDER BY run_at NULLS FIRST, run_id NULLS FIRST) AS n
    FROM (SELECT DISTINCT * FROM transition_log WHERE outcome IN ('SUCCESS', 'FAILED'))),
marked AS (
    SELECT *, coalesce(max(n) FILTER (WHERE outcome = 'SUCCESS') OVER (PARTITION BY id, transition), 0) AS success
    FROM cycles)
SELECT id, transition, count(*) - 1 AS retries, arg_min(run_at, n) AS first_failed_at, arg_max(run_at, n) AS last_failed_at,
       any_value(last_error) AS last_error
FROM (SELECT *, last_value(error) OVER (PARTITION BY id, transition ORDER BY n
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_error FROM marked)
WHERE n > success GROUP BY id, transition
"""
