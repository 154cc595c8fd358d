"""Jobs over the invoice status observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncweave.operators import observations as ov
from syncweave.sources.tables import Tables


def late_observations(spark: SparkSession, folder: str) -> DataFrame:
    return ov.late_observations(Tables(spark, folder).status_observations)


def state_rebuild_from_observations(spark: SparkSession, folder: str) -> DataFrame:
    return ov.state_rebuild_from_observations(Tables(spark, folder).status_observations)


def emitted_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return ov.emitted_transitions(Tables(spark, folder).status_observations)


# ---- Reference SQL (DuckDB) -------------------------------------------------

_TAKEN = """
marked AS (
  SELECT *, max(CASE WHEN status IS NOT NULL THEN observed_at END) OVER (
      PARTITION BY id ORDER BY received_at, observed_at, status NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_at
  FROM status_observations),
taken AS (
  SELECT id, status, observed_at, received_at,
         row_number() OVER (PARTITION BY id ORDER BY received_at, observed_at, status) AS k
  FROM marked WHERE status IS NOT NULL AND NOT coalesce(observed_at < ahead_at, false)),
first AS (SELECT id, status AS first_status, observed_at AS first_seen_at, k FROM taken WHERE k = 1),
step1 AS (
  SELECT t.id, min(t.k) AS k FROM taken t JOIN first f USING (id)
  WHERE f.first_status = 'QO' AND t.status = 'WO' AND t.k > f.k GROUP BY t.id),
from_wo AS (
  SELECT id, k FROM first WHERE first_status = 'WO' UNION ALL SELECT id, k FROM step1),
step2 AS (
  SELECT t.id, min(t.k) AS k FROM taken t JOIN from_wo w USING (id)
  WHERE t.status = 'IN' AND t.k > w.k GROUP BY t.id),
fired AS (
  SELECT t.id, 'QO' AS previous_status, t.status AS current_status, 'QO_TO_WO' AS transition, t.observed_at, 1 AS step
  FROM taken t JOIN step1 s USING (id, k)
  UNION ALL
  SELECT t.id, 'WO', t.status, 'WO_TO_IN', t.observed_at, 2 FROM taken t JOIN step2 s USING (id, k))
"""

LATE_OBSERVATIONS_SQL = """
WITH """ + _TAKEN + """
SELECT id, status, observed_at, received_at, (epoch_us(ahead_at) - epoch_us(observed_at)) / 1e6 AS behind_s
FROM marked WHERE status IS NOT NULL AND observed_at < ahead_at
"""

REBUILT_STATE_SQL = """
WITH """ + _TAKEN + """
SELECT CAST(f.id AS VARCHAR) AS id, coalesce(l.current_status, f.first_status) AS last_known_status, f.first_seen_at,
       coalesce(l.observed_at, f.first_seen_at) AS last_updated_at, coalesce(l.n, 0) AS transitions
FROM first f LEFT JOIN (
  SELECT id, arg_max(current_status, step) AS current_status, arg_max(observed_at, step) AS observed_at, count(*) AS n
  FROM fired GROUP BY id) l USING (id)
"""

EMITTED_TRANSITIONS_SQL = """
WITH """ + _TAKEN + """
SELECT id, previous_status, current_status, transition, observed_at FROM fired
"""
