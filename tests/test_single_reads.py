"""Costly steps run once per row, and records with very many changes are reduced before they are exchanged."""

from datetime import datetime, timezone

from syncweave.operators import compaction, record_values
from syncweave.operators.delivery import LOG_SCHEMA
from syncweave.sources.tables import OUTBOX_SCHEMA

START = datetime(2026, 4, 12, 12, tzinfo=timezone.utc)


def tables(spark):
    """Changes of one record, its mapping and the record, made up for the test."""
    rows = [(f"r{i}", "contacts", "1", None, None, f'{{"wh_email": "{i}@b.example"}}', START, None, START, "SUCCESS" if i < 2 else "PENDING", None, 0, None)
            for i in range(4)]
    maps = spark.createDataFrame([("contacts", "wh_email", "email", True)], "object_type string, source_key string, dest_key string, enabled boolean")
    records = spark.createDataFrame([("1", "contacts", {"email": "old"}, START)],
                                    "target_id string, object_type string, properties map<string,string>, updated_at timestamp")
    return spark.createDataFrame(rows, OUTBOX_SCHEMA), maps, records


def plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_latest_writes_are_worked_out_once(spark):
    writes = record_values.latest_writes(*tables(spark))
    assert "parse_json" not in plan(writes)
    assert [(r.record_id, r.latest.row_id, r.good.row_id) for r in writes.collect()] == [("1", "r3", "r1")]


def test_changes_are_not_dealt_by_record_before_they_are_reduced(spark):
    outbox, maps, _ = tables(spark)
    folded = compaction.folded_changes(outbox, maps)
    assert "LeftSemi" not in plan(folded)
    assert {(r.row_id, r.kept_row_id, r.new_properties) for r in folded.collect()} == {
        ("r2", "r3", None), ("r3", "r3", '{"wh_email":"3@b.example"}')}
