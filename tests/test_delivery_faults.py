"""Deliveries and writes that once went wrong: repeated sends, shared ids, empty results, trailing text after JSON."""

import os
import tempfile

from pyspark.sql import functions as F

from syncweave.functions.json_values import is_json, json_object
from syncweave.sources.tables import (
    DEAD_LETTER_SCHEMA, OUTBOX_SCHEMA, read_dead_letters, read_outbox, write_dead_letters, write_outbox,
)


def test_text_after_a_json_value_is_malformed(spark):
    # Deliberately broken JSON, made up for the test.
    texts = {'{"a":1}': True, ' {"a":[1,{"b":null}]} ': True, "null": True, "[1, 2]": True, '"x"': True, '{"a":1} xyz': False,
             '{"a":1}}': False, '{"a":1}{"b":2}': False, '{"a":1},2': False, "": False, "1,2": False, '{"a":1}],["b"': False, '{"a"': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", is_json(F.col("t")).alias("ok"), json_object(F.col("t")).isNotNull().alias("bag")).collect()
    assert {r.t: r.ok for r in rows} == texts
    assert {r.t for r in rows if r.bag} == {'{"a":1}', ' {"a":[1,{"b":null}]} '}


def test_tables_without_rows_read_back(spark, scratch):
    write_outbox(spark.createDataFrame([], OUTBOX_SCHEMA), f"{scratch}/outbox")
    write_dead_letters(spark.createDataFrame([], DEAD_LETTER_SCHEMA).drop("dlq_date"), f"{scratch}/letters")
    assert read_outbox(spark, f"{scratch}/outbox").count() == read_dead_letters(spark, f"{scratch}/letters").count() == 0


def test_record_updates_are_sent_once(spark, scratch):
    from syncweave.plans import cycles

    sender = next(c for c in vars(cycles).values() if isinstance(c, type) and hasattr(c, "deliver_records") and "send" in c.__dataclass_fields__)
    calls = tempfile.mkdtemp(prefix="syncweave-calls-")

    def send(*args, **kwargs):
        os.close(tempfile.mkstemp(dir=calls)[0])
        return 200, None, "{}"

    sends = spark.createDataFrame([(str(i), "QO_TO_WO", str(100 + i), "install_status", "x", "n") for i in range(5)],
                                  "entity_id string, transition string, target_id string, property string, value string, note string")
    outcomes = sender(send=send, senders=2).deliver_records(spark, sends, "run", None, f"{scratch}/sends")
    assert outcomes.where("succeeded").count() == 5 and outcomes.count() == 5
    sender(send=send, senders=2).deliver_records(spark, sends, "run", None, f"{scratch}/sends").count()  # a restart
    assert len(os.listdir(calls)) == 5


def test_calls_of_earlier_waves_count_against_the_cap(spark, scratch):
    from syncweave.operators.delivery import LOG_SCHEMA, deliver_requests

    waits = tempfile.mkdtemp(prefix="syncweave-waits-")

    def wait(seconds):
        os.close(tempfile.mkstemp(dir=waits)[0])

    def requests(name):
        return spark.createDataFrame([(f"{name}{i}", "deals", "{}", ["r"], ["1"]) for i in range(2)],
                                     "request_id string, object_type string, body string, row_ids array<string>, sent_ids array<string>")

    first = f"{scratch}/first"
    options = dict(senders=1, calls_per_minute=2, sleep=wait, clock=lambda: 1000.0)
    deliver_requests(requests("a"), lambda kind, body: (200, None, "{}"), "run", **options).write.parquet(first)
    assert len(os.listdir(waits)) == 0
    log = spark.read.schema(LOG_SCHEMA).parquet(first)
    deliver_requests(requests("b"), lambda kind, body: (200, None, "{}"), "run", earlier=log, **options).write.parquet(f"{scratch}/second")
    assert len(os.listdir(waits)) == 2
