"""Jobs that decode, map, batch and match outbox payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.operators import batching as bt
from syncweave.operators import mapping as mp
from syncweave.operators import targets as tg
from syncweave.operators.outbox import pending_filter as eligible_rows
from syncweave.session import new_run_dir
from syncweave.sources.tables import RECORD_COLUMNS, Tables
from syncweave.plans.outbox_jobs import AS_OF_SQL, ELIGIBLE_ROWS_SQL

AS_OF = settings.DEFAULT_AS_OF


def outbox_scan(spark: SparkSession, folder: str) -> DataFrame:
    return mp.outbox_scan(Tables(spark, folder).change_rows)


def map_properties(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mp.map_properties(t.change_rows, t.property_maps)


def coerce_values(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mp.coerce_values(t.change_rows, t.property_maps)


def mapping_validation(spark: SparkSession, folder: str) -> DataFrame:
    return mp.mapping_validation(Tables(spark, folder).property_maps)


def unmapped_property_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mp.unmapped_property_keys(t.change_rows, t.property_maps)


def _payloads(t) -> DataFrame:
    return mp.payload_frame(eligible_rows(t.change_rows, AS_OF), t.property_maps)


def build_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return _payloads(Tables(spark, folder)).select(*mp.PAYLOAD_COLUMNS)


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    rows = _payloads(Tables(spark, folder)).select("row_id", "object_type", "last_changed_at", "skip_reason")
    batched = bt.assign_batches(rows)
    return batched.select("row_id", "object_type", "batch_no", "seq")


def assemble_requests(spark: SparkSession, folder: str) -> DataFrame:
    requests = bt.assemble_requests(bt.assign_batches(_payloads(Tables(spark, folder))))
    return requests.select("object_type", "batch_no", "n_inputs", "first_row_id", "last_row_id", "body")


def latest_change_per_target(spark: SparkSession, folder: str) -> DataFrame:
    return tg.latest_change_per_target(_payloads(Tables(spark, folder)))


def expected_target_state(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tg.expected_target_state(t.change_rows, t.property_maps)


def unmatched_targets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tg.unmatched_targets(_payloads(t), t.crm_records)


def patch_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Apply eligible payloads to the records table and write the new table."""
    t = Tables(spark, folder)
    path = new_run_dir(spark, "patch-targets") + "/crm_records"
    tg.patch_targets(_payloads(t), t.crm_records, AS_OF).write.parquet(path)
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def target_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return tg.target_key_conflicts(Tables(spark, folder).crm_records)


# ---- Reference SQL (DuckDB) -------------------------------------------------

def _usable(source: str) -> str:
    """Rows of ``source`` whose properties are a JSON object without repeated keys."""
    return f"""(SELECT * FROM {source} WHERE CASE WHEN json_valid(properties) THEN
        json_type(properties::JSON) = 'OBJECT'
        AND len(json_keys(properties::JSON)) = len(list_distinct(json_keys(properties::JSON))) ELSE false END)"""


def _pairs(source: str) -> str:
    return f"""(SELECT u.row_id, u.object_type, u.last_changed_at, e.key, e.value, e.type
        FROM {_usable(source)} u, json_each(u.properties) e)"""


_DISTINCT = "(SELECT DISTINCT * FROM change_rows)"
_ENABLED = "(SELECT * FROM property_maps WHERE enabled)"
_KIND = "CASE WHEN p.type = 'BOOLEAN' THEN 'boolean' WHEN p.type IN ('VARCHAR', 'ARRAY', 'OBJECT') THEN 'string' ELSE 'number' END"
_TEXT = "CASE WHEN p.type = 'VARCHAR' THEN p.value ->> '$' ELSE p.value::VARCHAR END"
_DELIVERED = "CASE WHEN p.type IN ('VARCHAR', 'ARRAY', 'OBJECT') THEN to_json(" + _TEXT + ") ELSE p.value END"

DECODED_PROPERTIES_SQL = f"""
SELECT row_id, object_type, last_changed_at, key AS prop_key, value::VARCHAR AS prop_value FROM {_pairs(_DISTINCT)}
"""

MAPPED_PROPERTIES_SQL = f"""
SELECT p.row_id, p.object_type, m.dest_key, p.value::VARCHAR AS value
FROM {_pairs(_DISTINCT)} p JOIN {_ENABLED} m ON m.object_type = p.object_type AND m.source_key = p.key
WHERE p.type <> 'NULL'
"""

COERCED_VALUES_SQL = f"""
SELECT p.row_id, m.dest_key, {_KIND} AS value_kind, {_TEXT} AS value_text
FROM {_pairs(_DISTINCT)} p JOIN {_ENABLED} m ON m.object_type = p.object_type AND m.source_key = p.key
WHERE p.type <> 'NULL'
"""

MAPPING_PROBLEMS_SQL = f"""
SELECT object_type, 'shared_destination' AS kind, dest_key AS name, count(*) AS n_rows,
       list_sort(list_distinct(list(source_key))) AS keys
FROM {_ENABLED} GROUP BY object_type, dest_key HAVING count(DISTINCT source_key) >= 2
UNION ALL
SELECT object_type, 'repeated_source', source_key, count(*), list_sort(list_distinct(list(dest_key)))
FROM {_ENABLED} GROUP BY object_type, source_key HAVING count(*) >= 2
"""

UNMAPPED_KEYS_SQL = f"""
SELECT p.object_type, p.key AS prop_key, count(*) AS n_rows, count(*) FILTER (WHERE p.type = 'NULL') AS n_null,
       min(p.row_id) AS example_row_id
FROM {_pairs(_DISTINCT)} p
WHERE NOT EXISTS (SELECT 1 FROM {_ENABLED} m WHERE m.object_type = p.object_type AND m.source_key = p.key)
GROUP BY 1, 2
"""

_IDENTITY = """
CASE WHEN remote_id IS NOT NULL AND remote_id <> '' THEN remote_id
     WHEN business_key IS NOT NULL AND business_key <> '' AND business_key_property IS NOT NULL
          AND business_key_property <> '' THEN business_key END AS target_key,
CASE WHEN remote_id IS NOT NULL AND remote_id <> '' THEN NULL
     WHEN business_key IS NOT NULL AND business_key <> '' AND business_key_property IS NOT NULL
          AND business_key_property <> '' THEN business_key_property END AS id_property"""


def _payload_ctes(source: str) -> str:
    return f"""
src AS (SELECT *, {_IDENTITY} FROM {source}),
usable AS (SELECT row_id FROM {_usable('src')}),
vals AS (
  SELECT p.row_id, m.dest_key, p.last_changed_at, {_TEXT} AS value_text, ({_DELIVERED})::JSON AS delivered
  FROM {_pairs('src')} p JOIN {_ENABLED} m ON m.object_type = p.object_type AND m.source_key = p.key
  WHERE p.type <> 'NULL'),
agg AS (SELECT row_id, count(*) AS n, json_group_object(dest_key, delivered) AS props FROM vals GROUP BY row_id),
payloads AS (
  SELECT s.row_id, s.object_type, s.last_changed_at, s.target_key, s.id_property,
         CASE WHEN u.row_id IS NULL THEN 'bad_json' WHEN coalesce(a.n, 0) = 0 THEN 'empty_properties'
              WHEN s.target_key IS NULL THEN 'no_identity' END AS skip_reason,
         CAST(coalesce(a.n, 0) AS INTEGER) AS n_properties, a.props
  FROM src s LEFT JOIN usable u USING (row_id) LEFT JOIN agg a USING (row_id)),
built AS (
  SELECT row_id, object_type, last_changed_at, target_key, id_property,
         CASE WHEN skip_reason IS NULL THEN
           CASE WHEN id_property IS NULL THEN json_object('id', target_key, 'properties', props)
                ELSE json_object('id', target_key, 'idProperty', id_property, 'properties', props) END::VARCHAR
         END AS payload, skip_reason, n_properties
  FROM payloads)"""


_ELIGIBLE = f"({ELIGIBLE_ROWS_SQL})"

PAYLOADS_SQL = "WITH " + _payload_ctes(_ELIGIBLE) + "\nSELECT * FROM built"

BATCHES_SQL = "WITH " + _payload_ctes(_ELIGIBLE) + """,
numbered AS (
  SELECT row_id, object_type, payload,
         row_number() OVER (PARTITION BY object_type ORDER BY last_changed_at, row_id) - 1 AS n
  FROM built WHERE skip_reason IS NULL)
SELECT row_id, object_type, CAST(n // 100 AS BIGINT) AS batch_no, CAST(n % 100 AS INTEGER) AS seq FROM numbered
"""

REQUEST_BODIES_SQL = "WITH " + _payload_ctes(_ELIGIBLE) + """,
numbered AS (
  SELECT row_id, object_type, payload,
         row_number() OVER (PARTITION BY object_type ORDER BY last_changed_at, row_id) - 1 AS n
  FROM built WHERE skip_reason IS NULL)
SELECT object_type, CAST(n // 100 AS BIGINT) AS batch_no, CAST(count(*) AS INTEGER) AS n_inputs,
       arg_min(row_id, n) AS first_row_id, arg_max(row_id, n) AS last_row_id,
       '{"inputs":[' || string_agg(payload, ',' ORDER BY n) || ']}' AS body
FROM numbered GROUP BY 1, 2
"""

LATEST_CHANGE_PER_TARGET_SQL = "WITH " + _payload_ctes(_ELIGIBLE) + """,
ok AS (SELECT * FROM built WHERE skip_reason IS NULL),
per_target AS (
  SELECT object_type, target_key, id_property, count(*) AS n_changes,
         arg_max(row_id, (last_changed_at, row_id)) AS latest_row_id, max(last_changed_at) AS latest_changed_at
  FROM ok GROUP BY 1, 2, 3),
claims AS (
  SELECT o.object_type, o.target_key, o.id_property, v.dest_key, v.delivered,
         row_number() OVER (PARTITION BY o.object_type, o.target_key, o.id_property, v.dest_key
                            ORDER BY o.last_changed_at DESC, o.row_id DESC) AS rk
  FROM ok o JOIN vals v USING (row_id)),
merged AS (
  SELECT object_type, target_key, id_property, json_group_object(dest_key, delivered)::VARCHAR AS merged_properties
  FROM claims WHERE rk = 1 GROUP BY 1, 2, 3)
SELECT t.object_type, t.target_key, t.id_property, t.n_changes, t.latest_row_id, t.latest_changed_at,
       m.merged_properties
FROM per_target t JOIN merged m
  ON m.object_type = t.object_type AND m.target_key = t.target_key AND m.id_property IS NOT DISTINCT FROM t.id_property
"""

EXPECTED_TARGET_STATE_SQL = "WITH " + _payload_ctes("(SELECT DISTINCT * FROM change_rows WHERE sync_status = 'SUCCESS')") + """,
claims AS (
  SELECT b.object_type, b.target_key, b.id_property, v.dest_key, v.value_text, b.row_id,
         row_number() OVER (PARTITION BY b.object_type, b.target_key, b.id_property, v.dest_key
                            ORDER BY b.last_changed_at DESC, b.row_id DESC) AS rk,
         count(*) OVER (PARTITION BY b.object_type, b.target_key, b.id_property, v.dest_key) AS n_claims
  FROM built b JOIN vals v USING (row_id) WHERE b.skip_reason IS NULL)
SELECT object_type, target_key, id_property, dest_key, value_text, row_id, n_claims FROM claims WHERE rk = 1
"""

_MATCH_COUNT = """(SELECT count(*) FROM crm_records r WHERE r.object_type = b.object_type AND
    CASE WHEN b.id_property IS NULL THEN r.target_id = b.target_key
         ELSE r.properties[b.id_property] = b.target_key END)"""

UNMATCHED_TARGETS_SQL = "WITH " + _payload_ctes(_ELIGIBLE) + f"""
SELECT row_id, object_type, target_key, id_property, n_matches FROM (
  SELECT b.*, {_MATCH_COUNT} AS n_matches FROM built b WHERE b.skip_reason IS NULL)
WHERE n_matches <> 1
"""

PATCHED_RECORDS_SQL = "WITH " + _payload_ctes(_ELIGIBLE) + f""",
matched AS (
  SELECT b.*, (SELECT max(r.target_id) FROM crm_records r WHERE r.object_type = b.object_type AND
    CASE WHEN b.id_property IS NULL THEN r.target_id = b.target_key
         ELSE r.properties[b.id_property] = b.target_key END) AS record_id,
    {_MATCH_COUNT} AS n_matches
  FROM built b WHERE b.skip_reason IS NULL),
claims AS (
  SELECT m.record_id, v.dest_key, v.value_text,
         row_number() OVER (PARTITION BY m.record_id, v.dest_key ORDER BY m.last_changed_at DESC, m.row_id DESC) AS rk
  FROM matched m JOIN vals v USING (row_id) WHERE m.n_matches = 1),
patch AS (SELECT record_id, map_from_entries(list((dest_key, value_text))) AS p FROM claims WHERE rk = 1 GROUP BY 1)
SELECT r.target_id, r.object_type,
       CASE WHEN p.p IS NULL THEN r.properties ELSE map_concat(r.properties, p.p) END AS properties,
       CASE WHEN p.p IS NULL THEN r.updated_at ELSE {AS_OF_SQL} END AS updated_at
FROM crm_records r LEFT JOIN patch p ON p.record_id = r.target_id
"""

TARGET_KEY_CONFLICTS_SQL = """
WITH k AS (
  SELECT object_type, target_id,
         CASE object_type WHEN 'contacts' THEN 'email' WHEN 'companies' THEN 'domain' WHEN 'deals' THEN 'job_ref' END AS key_property,
         properties FROM crm_records),
v AS (SELECT object_type, target_id, key_property, properties[key_property] AS key_value FROM k WHERE key_property IS NOT NULL)
SELECT object_type, key_property, key_value, count(*) AS n_records, list_sort(list(target_id)) AS target_ids,
       max(target_id) AS chosen_target_id
FROM v WHERE key_value IS NOT NULL AND key_value <> '' GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""
