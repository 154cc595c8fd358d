"""Jobs of the outbox flow that select, inspect and maintain the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.operators import dead_letters as dl
from syncweave.operators import outbox as ob
from syncweave.session import new_run_dir
from syncweave.sources.tables import (
    DEAD_LETTER_COLUMNS, OUTBOX_COLUMNS, Tables, read_dead_letters, read_outbox, write_dead_letters, write_outbox,
)

AS_OF = settings.DEFAULT_AS_OF
AS_OF_SQL = "TIMESTAMPTZ '2026-04-15 00:00:00+00'"
CUTOFF_SQL = f"({AS_OF_SQL} - INTERVAL 10 MINUTE)"


def pending_filter(spark: SparkSession, folder: str) -> DataFrame:
    return ob.pending_filter(Tables(spark, folder).change_rows, AS_OF)


def pending_oldest_first(spark: SparkSession, folder: str) -> DataFrame:
    return ob.pending_oldest_first(Tables(spark, folder).change_rows, AS_OF)


def claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Claim the fetched rows and write the new outbox; returns the written table."""
    outbox = Tables(spark, folder).change_rows
    fetched = ob.pending_oldest_first(outbox, AS_OF)
    path = new_run_dir(spark, "claim") + "/outbox"
    write_outbox(ob.claim_rows(outbox, fetched, AS_OF), path)
    return read_outbox(spark, path).select(*OUTBOX_COLUMNS)


def resolve_identity(spark: SparkSession, folder: str) -> DataFrame:
    return ob.resolve_identity(Tables(spark, folder).change_rows)


def aged_out_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ob.aged_out_rows(Tables(spark, folder).change_rows, AS_OF)


def stuck_claims(spark: SparkSession, folder: str) -> DataFrame:
    return ob.stuck_claims(Tables(spark, folder).change_rows, AS_OF)


def pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return ob.pending_backlog(Tables(spark, folder).change_rows, AS_OF)


def duplicate_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ob.duplicate_change_rows(Tables(spark, folder).change_rows)


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ob.error_summary(Tables(spark, folder).change_rows)


def sync_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ob.sync_latency_quantiles(Tables(spark, folder).change_rows)


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    return ob.approx_distinct_targets(Tables(spark, folder).change_rows)


def heavy_hitter_targets(spark: SparkSession, folder: str) -> DataFrame:
    return ob.heavy_hitter_targets(Tables(spark, folder).change_rows)


def dead_letter_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append exhausted rows to a dead-letter table and return the appended rows."""
    t = Tables(spark, folder)
    rows = dl.dead_letter_append(t.change_rows, t.dead_letters, AS_OF)
    path = new_run_dir(spark, "dead-letter-append") + "/dead_letters"
    write_dead_letters(rows, path)
    return read_dead_letters(spark, path)


def dead_letter_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Append dead letters first, then write the outbox without the rows they hold."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "dead-letter-purge")
    write_dead_letters(dl.dead_letter_table_after(t.dead_letters, dl.dead_letter_append(t.change_rows, t.dead_letters, AS_OF)),
                       run + "/dead_letters")
    write_outbox(dl.dead_letter_purge(t.change_rows), run + "/outbox")
    return read_outbox(spark, run + "/outbox").select(*OUTBOX_COLUMNS)


def dead_letter_move(spark: SparkSession, folder: str) -> DataFrame:
    """Move exhausted rows: write the new dead-letter table, then the purged outbox."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "dead-letter-move")
    appended = dl.dead_letter_append(t.change_rows, t.dead_letters, AS_OF)
    write_dead_letters(dl.dead_letter_table_after(t.dead_letters, appended), run + "/dead_letters")
    write_outbox(dl.dead_letter_purge(t.change_rows), run + "/outbox")
    return read_dead_letters(spark, run + "/dead_letters")


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dl.dead_letter_summary(Tables(spark, folder).dead_letters)


# ---- Reference SQL (DuckDB) -------------------------------------------------

_ROWS = "(SELECT DISTINCT * FROM change_rows)"
_COLS = ", ".join(OUTBOX_COLUMNS)

ELIGIBLE_ROWS_SQL = f"""
SELECT {_COLS} FROM {_ROWS}
WHERE sync_status IN ('PENDING', 'FAILED') AND retry_count < 5 AND last_changed_at >= {CUTOFF_SQL}
"""

OLDEST_ELIGIBLE_ROWS_SQL = f"""
SELECT row_id, object_type, last_changed_at,
       row_number() OVER (ORDER BY last_changed_at, row_id) AS fetch_rank
FROM ({ELIGIBLE_ROWS_SQL}) e
QUALIFY fetch_rank <= 5000
"""

CLAIMED_OUTBOX_SQL = f"""
WITH fetched AS ({OLDEST_ELIGIBLE_ROWS_SQL})
SELECT r.row_id, r.object_type, r.remote_id, r.business_key, r.business_key_property, r.properties,
       r.last_changed_at,
       CASE WHEN f.row_id IS NOT NULL THEN {AS_OF_SQL} ELSE r.sync_attempted_at END AS sync_attempted_at,
       r.sync_succeeded_at,
       CASE WHEN f.row_id IS NOT NULL THEN 'IN_PROGRESS' ELSE r.sync_status END AS sync_status,
       r.sync_error, r.retry_count
FROM {_ROWS} r LEFT JOIN fetched f USING (row_id)
"""

_IDENTITY = """
CASE WHEN remote_id IS NOT NULL AND remote_id <> '' THEN remote_id
     WHEN business_key IS NOT NULL AND business_key <> '' AND business_key_property IS NOT NULL
          AND business_key_property <> '' THEN business_key END AS target_key,
CASE WHEN remote_id IS NOT NULL AND remote_id <> '' THEN NULL
     WHEN business_key IS NOT NULL AND business_key <> '' AND business_key_property IS NOT NULL
          AND business_key_property <> '' THEN business_key_property END AS id_property
"""

ROW_IDENTITY_SQL = f"""
SELECT row_id, target_key, id_property, target_key IS NOT NULL AS has_identity
FROM (SELECT row_id, {_IDENTITY} FROM {_ROWS})
"""

AGED_OUT_ROWS_SQL = f"""
SELECT row_id, object_type, sync_status, retry_count, last_changed_at,
       (epoch_us({AS_OF_SQL}) - epoch_us(last_changed_at)) / 60000000.0 AS age_minutes
FROM {_ROWS}
WHERE sync_status IN ('PENDING', 'FAILED') AND retry_count < 5 AND last_changed_at < {CUTOFF_SQL}
"""

STUCK_CLAIMS_SQL = f"""
SELECT row_id, object_type, remote_id, sync_attempted_at, retry_count,
       (epoch_us({AS_OF_SQL}) - epoch_us(sync_attempted_at)) / 60000000.0 AS stuck_minutes
FROM {_ROWS}
WHERE sync_status = 'IN_PROGRESS'
  AND (sync_attempted_at IS NULL OR sync_attempted_at < {AS_OF_SQL} - INTERVAL 60 MINUTE)
"""

PENDING_BACKLOG_SQL = f"""
SELECT object_type, sync_status, count(*) AS n_rows,
       count(*) FILTER (WHERE sync_status IN ('PENDING', 'FAILED') AND retry_count < 5
                        AND last_changed_at >= {CUTOFF_SQL}) AS n_eligible,
       count(*) FILTER (WHERE retry_count >= 5) AS n_exhausted,
       min(last_changed_at) AS oldest_change, max(last_changed_at) AS newest_change,
       max(retry_count) AS max_retry
FROM {_ROWS} GROUP BY object_type, sync_status
"""

DUPLICATE_ROW_IDS_SQL = """
SELECT row_id, count(*) AS n_copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM change_rows c2 WHERE c2.row_id = c.row_id)) AS n_versions,
       min(last_changed_at) AS first_changed_at, max(last_changed_at) AS last_changed_at
FROM change_rows c GROUP BY row_id HAVING count(*) > 1
"""

ERROR_SUMMARY_SQL = f"""
SELECT object_type, substr(regexp_replace(sync_error, '[0-9]+', '#', 'g'), 1, 120) AS error_key,
       count(*) AS n_rows, count(*) FILTER (WHERE retry_count >= 5) AS n_exhausted,
       max(sync_attempted_at) AS last_attempt
FROM {_ROWS} WHERE sync_status = 'FAILED' GROUP BY 1, 2
"""

DEAD_LETTER_APPEND_SQL = f"""
SELECT row_id, object_type, remote_id, business_key, business_key_property, properties, last_changed_at,
       sync_attempted_at, sync_error, retry_count, {AS_OF_SQL} AS dlq_inserted_at
FROM {_ROWS}
WHERE sync_status = 'FAILED' AND retry_count >= 5 AND row_id NOT IN (SELECT row_id FROM dead_letters)
"""

PURGED_OUTBOX_SQL = f"""
SELECT {_COLS} FROM {_ROWS} WHERE NOT (sync_status = 'FAILED' AND retry_count >= 5)
"""

MOVED_DEAD_LETTERS_SQL = f"""
SELECT {", ".join(DEAD_LETTER_COLUMNS)} FROM dead_letters
UNION ALL
{DEAD_LETTER_APPEND_SQL}
"""

DEAD_LETTER_SUMMARY_SQL = """
SELECT object_type, substr(regexp_replace(sync_error, '[0-9]+', '#', 'g'), 1, 120) AS error_key,
       count(*) AS n_rows, count(DISTINCT row_id) AS n_row_ids,
       min(dlq_inserted_at) AS first_inserted_at, max(dlq_inserted_at) AS last_inserted_at,
       max(retry_count) AS max_retry
FROM dead_letters GROUP BY 1, 2
"""

HEAVY_HITTER_TARGETS_SQL = f"""
WITH t AS (SELECT object_type, {_IDENTITY} FROM change_rows),
n AS (SELECT count(*)::DOUBLE AS total FROM change_rows)
SELECT object_type, target_key, count(*)::DOUBLE AS approx_rows, count(*) / any_value(n.total) AS share
FROM t, n WHERE target_key IS NOT NULL
GROUP BY object_type, target_key HAVING count(*) >= 0.01 * any_value(n.total)
"""
