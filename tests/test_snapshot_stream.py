"""The snapshot stream: each micro-batch runs a cycle on the state the previous one left.

All rows here are made up for the tests.
"""

from datetime import datetime, timezone

from syncweave.plans.cycles import TableDestination
from syncweave.streaming import snapshots

AS_OF = datetime(2026, 4, 15, tzinfo=timezone.utc)
STATE_DDL = ("id string, last_known_status string, first_seen_at timestamp, last_updated_at timestamp, "
             "target_id string, last_sync_status string, last_sync_error string, audit_note string")
SNAPSHOT_DDL = "id bigint, status string, customer_ref string, total_amount double, updated_at timestamp"


def test_batches_chain_through_state_and_replays_change_nothing(spark, scratch):
    records = spark.createDataFrame(
        [("D1", "deals", {"job_ref": "101", "pipeline": "P1", "dealstage": "S0"}, AS_OF),
         ("D2", "deals", {"job_ref": "102", "pipeline": "P9", "dealstage": "S0"}, AS_OF)],
        "target_id string, object_type string, properties map<string,string>, updated_at timestamp")
    stages = spark.createDataFrame([("P1", "WON1", "P1 won")], "pipeline string, won_stage string, label string")
    state = spark.createDataFrame([("101", "QO", AS_OF, AS_OF, None, None, None, None),
                                   ("102", "QO", AS_OF, AS_OF, None, None, None, None)], STATE_DDL)
    feed = f"{scratch}/snapshots"
    for n, rows in enumerate([[(101, "WO"), (102, "WO"), (103, "QO")], [(101, "IN"), (102, "IN"), (103, "WO")]]):
        (spark.createDataFrame([(i, s, "c", 1.0, AS_OF) for i, s in rows], SNAPSHOT_DDL)
         .coalesce(1).write.parquet(f"{feed}/part={n}"))
    schema = spark.read.parquet(f"{feed}/part=0").schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{feed}/part=*")
        snapshots.run_snapshot_stream(spark, stream, state, records, stages, TableDestination(records),
                                      f"{scratch}/batches", f"{scratch}/checkpoint", AS_OF).awaitTermination()
        return {r.id: r for r in snapshots.read_current_state(spark, f"{scratch}/batches", state).collect()}

    final = run()
    # 101 moves QO -> WO -> IN over the two batches; 102's pipeline has no won stage, so it stays QO.
    assert (final["101"].last_known_status, final["101"].last_sync_status, final["101"].target_id) == \
        ("IN", "SUCCESS", "D1")
    assert (final["102"].last_known_status, final["102"].last_sync_status) == ("QO", "FAILED")
    # 103 is seeded at QO by the first batch and moves to WO in the second, but has no deal.
    assert (final["103"].last_known_status, final["103"].last_sync_status) == ("QO", "FAILED")
    assert len(final) == 3
    assert run() == final
