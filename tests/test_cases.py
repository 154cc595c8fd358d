"""Small hand-built tables for the cases a sync run must get right, odd rows included.

All rows here are made up for the tests.
"""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from syncweave.operators import attempts as at
from syncweave.operators import batching as bt
from syncweave.operators import delivery as dv
from syncweave.operators import mapping as mp
from syncweave.operators import outbox as ob
from syncweave.operators import transitions as tr

AS_OF = datetime(2026, 4, 15, tzinfo=timezone.utc)
OUTBOX_DDL = ("row_id string, object_type string, remote_id string, business_key string, "
              "business_key_property string, properties string, last_changed_at timestamp, "
              "sync_attempted_at timestamp, sync_succeeded_at timestamp, sync_status string, "
              "sync_error string, retry_count bigint")
MAPS_DDL = "object_type string, source_key string, dest_key string, enabled boolean"
LOG_DDL = ("request_id string, run_id string, object_type string, attempt int, sent_at timestamp, "
           "http_status int, retry_after string, error string, row_ids array<string>, "
           "sent_ids array<string>, response_body string")
MAPS = [("contacts", "wh_email", "email", True), ("contacts", "wh_given_name", "firstname", True),
        ("contacts", "wh_score", "score", True), ("contacts", "wh_optin", "optin", True),
        ("contacts", "wh_tags", "tags", True), ("contacts", "wh_zip", "zip", True),
        ("companies", "wh_domain", "domain", True)]


def outbox_row(row_id, props, remote_id=None, key=None, key_prop=None, object_type="contacts",
               minutes_ago=1, status="PENDING", retries=0):
    return (row_id, object_type, remote_id, key, key_prop, props, AS_OF - timedelta(minutes=minutes_ago),
            None, None, status, None, retries)


def payloads_of(spark, rows):
    frame = mp.payload_frame(spark.createDataFrame(rows, OUTBOX_DDL), spark.createDataFrame(MAPS, MAPS_DDL))
    return {r.row_id: r for r in frame.collect()}


def test_mapping_renames_drops_unmapped_and_nulls_and_keeps_types(spark):
    props = json.dumps({"wh_email": "ann@mail.example", "wh_given_name": None, "wh_score": 5.5,
                        "wh_optin": True, "wh_tags": ["a", {"b": 1}], "wh_zip": "0123", "wh_unmapped": "x"})
    got = payloads_of(spark, [outbox_row("r1", props, key="ann@mail.example", key_prop="email")])["r1"]
    assert got.skip_reason is None
    assert json.loads(got.payload) == {
        "id": "ann@mail.example", "idProperty": "email",
        "properties": {"email": "ann@mail.example", "score": 5.5, "optin": True,
                       "tags": '["a",{"b":1}]', "zip": "0123"}}
    assert got.n_properties == 5


def test_identity_prefers_remote_id_and_reads_empty_text_as_absent(spark):
    props = json.dumps({"wh_email": "bo@mail.example"})
    got = payloads_of(spark, [
        outbox_row("by_id", props, remote_id="301", key="bo@mail.example", key_prop="email"),
        outbox_row("by_key", props, remote_id="", key="bo@mail.example", key_prop="email"),
        outbox_row("none", props, remote_id="", key="", key_prop="email"),
    ])
    assert json.loads(got["by_id"].payload)["id"] == "301"
    assert "idProperty" not in json.loads(got["by_id"].payload)
    assert json.loads(got["by_key"].payload)["idProperty"] == "email"
    assert got["none"].skip_reason == "no_identity" and got["none"].payload is None


@pytest.mark.parametrize("props,reason", [
    ("not json", "bad_json"),
    ("[1, 2]", "bad_json"),
    ('{"wh_email": "a", "wh_email": "b"}', "bad_json"),
    ('{"wh_unmapped": 1}', "empty_properties"),
    ('{"wh_email": null}', "empty_properties"),
    ("{}", "empty_properties"),
])
def test_unusable_rows_are_skipped_with_a_reason(spark, props, reason):
    got = payloads_of(spark, [outbox_row("r", props, remote_id="7")])["r"]
    assert got.skip_reason == reason and got.payload is None


def test_type_without_mapping_is_skipped(spark):
    got = payloads_of(spark, [outbox_row("r", '{"wh_amount": 3}', remote_id="9", object_type="deals")])["r"]
    assert got.skip_reason == "empty_properties"


@pytest.mark.parametrize("bounded", [True, False])
def test_batches_are_cut_per_type_in_change_order(spark, bounded):
    rows = [(f"c{i:03d}", "contacts", AS_OF - timedelta(seconds=1000 - i), '{"id":"x"}', None)
            for i in range(250)]
    rows += [("k1", "companies", AS_OF, '{"id":"y"}', None), ("k0", "companies", AS_OF, '{"id":"z"}', None),
             ("skip", "companies", AS_OF, None, "no_identity")]
    frame = spark.createDataFrame(rows, "row_id string, object_type string, last_changed_at timestamp, "
                                        "payload string, skip_reason string").repartition(5)
    batched = bt.assign_batches(frame.withColumn("target_key", F.col("row_id"))
                                .withColumn("id_property", F.lit(None).cast("string")), 100, bounded=bounded)
    requests = {(r.object_type, r.batch_no): r for r in bt.assemble_requests(batched).collect()}
    assert sorted(requests) == [("companies", 0), ("contacts", 0), ("contacts", 1), ("contacts", 2)]
    assert [requests[("contacts", b)].n_inputs for b in range(3)] == [100, 100, 50]
    assert requests[("contacts", 1)].row_ids == [f"c{i:03d}" for i in range(100, 200)]
    assert requests[("companies", 0)].row_ids == ["k0", "k1"]
    assert json.loads(requests[("companies", 0)].body) == {"inputs": [{"id": "z"}, {"id": "y"}]}


def test_sender_retries_rate_limits_and_server_errors_but_not_client_errors(spark):
    answers = {
        "limited": [(429, "1", None), (200, None, '{"results":[{"id":"a"}]}')],
        "broken": [(500, None, None)] * 5,
        "rejected": [(400, None, '{"message":"bad"}')],
        "silent": [],
    }

    def send(object_type, body):
        key = json.loads(body)["key"]
        calls = send.calls.setdefault(key, 0)
        send.calls[key] = calls + 1
        script = answers[key]
        if not script:
            raise TimeoutError("no answer")
        return script[min(calls, len(script) - 1)]
    send.calls = {}

    requests = spark.createDataFrame(
        [(f"req-{k}", "contacts", json.dumps({"key": k}), ["row-" + k], ["a"]) for k in answers],
        "request_id string, object_type string, body string, row_ids array<string>, sent_ids array<string>")
    log = dv.deliver_requests(requests, send, "run-1", senders=2, sleep=lambda s: None)
    tries = {r.request_id: r["n"] for r in log.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Timeouts and client errors are final; rate limits and server errors are retried.
    assert tries == {"req-limited": 2, "req-broken": 4, "req-rejected": 1, "req-silent": 1}
    final = {r.request_id: r for r in at.resolve_attempts(log).collect()}
    assert final["req-limited"].final_outcome == "delivered"
    assert final["req-broken"].final_outcome == "failed" and final["req-broken"].error == "HTTP 500"
    assert final["req-rejected"].final_outcome == "failed" and final["req-rejected"].attempts_used == 1
    assert final["req-silent"].final_outcome == "failed" and final["req-silent"].error == "no answer"


def test_oldest_first_ignores_partitioning_and_odd_rows(spark):
    rows = [outbox_row(f"r{i}", "{}", remote_id="1", minutes_ago=i % 9) for i in range(40)]
    rows += [outbox_row("old", "{}", minutes_ago=60), outbox_row("done", "{}", status="SUCCESS"),
             outbox_row("tired", "{}", status="FAILED", retries=5), outbox_row("r3", "{}", remote_id="1", minutes_ago=3)]
    frame = spark.createDataFrame(rows, OUTBOX_DDL)
    one = ob.pending_oldest_first(frame, AS_OF, 10, 7).collect()
    many = ob.pending_oldest_first(frame.repartition(7), AS_OF, 10, 7).collect()
    assert one == many
    assert [r.fetch_rank for r in one] == list(range(1, 8))
    assert {r.row_id for r in one}.isdisjoint({"old", "done", "tired"})


STATE_DDL = ("id string, last_known_status string, first_seen_at timestamp, last_updated_at timestamp, "
             "target_id string, last_sync_status string, last_sync_error string, audit_note string")


def test_only_listed_status_pairs_fire_and_seeding_twice_adds_nothing(spark):
    snapshot = spark.createDataFrame(
        [(1, "WO"), (2, "IN"), (3, "IN"), (4, "QO"), (5, None), (6, "WO"), (6, "IN")],
        "id bigint, status string").withColumn("customer_ref", F.lit("c")) \
        .withColumn("total_amount", F.lit(1.0)).withColumn("updated_at", F.lit(AS_OF))
    state = spark.createDataFrame([
        ("1", "QO", AS_OF, AS_OF, "", None, None, None),
        ("2", "WO", AS_OF, AS_OF, "900", None, None, None),
        ("3", "QO", AS_OF, AS_OF, None, None, None, None),
    ], STATE_DDL)
    found = {(r.entity_id, r.transition) for r in tr.detect_transitions(snapshot, state).collect()}
    assert found == {("1", "QO_TO_WO"), ("2", "WO_TO_IN")}
    missed = {r.entity_id for r in tr.missed_transitions(snapshot, state).collect()}
    assert missed == {"3"}
    seeded = tr.seed_state(snapshot, state, AS_OF)
    assert {r.id for r in seeded.collect()} == {"4"}
    assert tr.seed_state(snapshot, state.unionByName(seeded), AS_OF).count() == 0
