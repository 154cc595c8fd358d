"""Streams over tables that are stored as a folder of several files, or as one file beside such folders."""

import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

from syncweave.sources.tables import OUTBOX_SCHEMA
from syncweave.streaming import outbox, request_rate, transitions

START = datetime(2026, 4, 14, 23, 55, tzinfo=timezone.utc)


def store(spark, folder, name, rows, schema, files=3):
    spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{folder}/{name}.parquet")


def store_as_file(spark, folder, name, rows, schema):
    """One file, in a folder that also holds a table partitioned by day."""
    store(spark, f"{folder}/{name}-written", name, rows, schema, 1)
    (Path(folder) / "tables").mkdir()
    part, = Path(f"{folder}/{name}-written/{name}.parquet").glob("part-*")
    shutil.copy(part, f"{folder}/tables/{name}.parquet")
    spark.range(4).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(f"{folder}/tables/events.parquet")
    return f"{folder}/tables"


def test_an_outbox_in_several_files_is_delivered(spark, scratch):
    # Changes and records are made up for the test.
    rows = [(f"r{i}", "contacts", str(i), None, None, '{"wh_email": "a@b.example"}', START, None, None, "PENDING", None, 0, None) for i in range(6)]
    store(spark, scratch, "change_rows", rows, OUTBOX_SCHEMA)
    store(spark, scratch, "property_maps", [("contacts", "wh_email", "email", True)],
          "object_type string, source_key string, dest_key string, enabled boolean", 1)
    store(spark, scratch, "crm_records", [(str(i), "contacts", {"email": "old"}, START) for i in range(5)],
          "target_id string, object_type string, properties map<string,string>, updated_at timestamp")
    got = {r.row_id: r.sync_status for r in outbox.outbox_stream(spark, scratch).collect()}
    assert got == {f"r{i}": "SUCCESS" if i < 5 else "FAILED" for i in range(6)}


def test_calls_of_a_log_in_several_files_are_counted(spark, scratch):
    calls = [(f"q{i}", 1, START + timedelta(seconds=20 * i), 429 if i == 0 else 200) for i in range(6)]
    store(spark, scratch, "send_attempts", calls + calls[:2], "request_id string, attempt int, sent_at timestamp, http_status int")
    got = sorted((r.calls, r.rate_limited) for r in request_rate.request_rate_stream(spark, scratch).collect())
    assert got == [(3, 0), (3, 1)]


def test_calls_of_a_log_in_one_file_beside_a_partitioned_table_are_counted(spark, scratch):
    calls = [(f"q{i}", 1, START + timedelta(seconds=20 * i), 429 if i == 0 else 200) for i in range(6)]
    folder = store_as_file(spark, scratch, "send_attempts", calls + calls[:2], "request_id string, attempt int, sent_at timestamp, http_status int")
    got = sorted((r.calls, r.rate_limited) for r in request_rate.request_rate_stream(spark, folder).collect())
    assert got == [(3, 0), (3, 1)]


def test_readings_in_several_files_emit_their_transitions(spark, scratch):
    readings = [(i, status, START + timedelta(minutes=m), START + timedelta(minutes=m)) for i in range(4) for m, status in enumerate(("QO", "WO", "IN"))]
    store(spark, scratch, "status_observations", readings, "id long, status string, observed_at timestamp, received_at timestamp")
    got = sorted((r.id, r.transition) for r in transitions.transition_stream(spark, scratch).collect())
    assert got == [(i, t) for i in range(4) for t in ("QO_TO_WO", "WO_TO_IN")]


def test_readings_in_one_file_beside_a_partitioned_table_emit_their_transitions(spark, scratch):
    readings = [(i, status, START + timedelta(minutes=m), START + timedelta(minutes=m)) for i in range(4) for m, status in enumerate(("QO", "WO", "IN"))]
    folder = store_as_file(spark, scratch, "status_observations", readings, "id long, status string, observed_at timestamp, received_at timestamp")
    got = sorted((r.id, r.transition) for r in transitions.transition_stream(spark, folder).collect())
    assert got == [(i, t) for i in range(4) for t in ("QO_TO_WO", "WO_TO_IN")]
