"""Runs that stop midway and are started again: nothing that was answered is sent a second time."""

import os
import subprocess
import sys
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.plans.cycles import SenderDestination, TransitionRun, instant, transition_cycle
from syncweave.plans.live_outbox import create_live_outbox, run_live_cycle
from syncweave.sources.leases import InUse
from syncweave.sources.tables import Tables

AS_OF = settings.DEFAULT_AS_OF


class Counted:
    """A destination that notes every call in a file and ends its task once, at the given call."""

    def __init__(self, stop_at=None):
        self.calls, self.stop_at = tempfile.mkdtemp(prefix="syncweave-calls-"), stop_at

    def __call__(self, object_type, body):
        made = len(os.listdir(self.calls))
        if made == self.stop_at and not os.path.exists(f"{self.calls}.stopped"):
            open(f"{self.calls}.stopped", "w").close()
            os._exit(1)
        with tempfile.NamedTemporaryFile("w", dir=self.calls, delete=False) as note:
            note.write(f"{object_type}\n{body}")
        return 200, None, '{"results": []}'

    def bodies(self):
        return [open(f"{self.calls}/{name}").read() for name in os.listdir(self.calls)]


def sender(calls):
    return SenderDestination(send=calls, senders=1, calls_per_minute=10_000, sleep=lambda s: None, wave_size=3)


def test_a_second_run_finishes_a_stopped_one(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    live = create_live_outbox(spark, t.change_rows, f"{scratch}/live")
    options = dict(window_minutes=None, max_rows=300, batch_size=20)
    calls = Counted(stop_at=5)
    with pytest.raises(Exception):
        run_live_cycle(spark, live, t.property_maps, sender(calls), "first", AS_OF, **options)
    claimed = live.read(spark).where((F.col("sync_status") == "IN_PROGRESS") & (F.col("sync_attempted_at") == F.lit(AS_OF)))
    assert claimed.count() == 300  # everyone can see what the stopped run holds
    with pytest.raises(InUse):
        run_live_cycle(spark, live, t.property_maps, sender(calls), "second", AS_OF + timedelta(minutes=5), **options)
    later = AS_OF + timedelta(hours=2)
    run = run_live_cycle(spark, live, t.property_maps, sender(calls), "second", later, **options)
    assert run.run_id == "run-000001"
    assert len(calls.bodies()) == len(set(calls.bodies())) == spark.read.parquet(run.path("requests")).count()
    stats = spark.read.parquet(run.path("stats")).first()
    assert stats.fetched == 300 and stats.unfinished == 0
    assert run_live_cycle(spark, live, t.property_maps, sender(calls), "second", later, **options).run_id == "run-000002"
    assert live.read(spark).count() == t.change_rows.select("row_id").distinct().count()


def test_a_restarted_transition_run_sends_no_applied_update(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    calls = Counted(stop_at=2)
    run = TransitionRun(run_dir=f"{scratch}/run")
    go = lambda records: transition_cycle(spark, t.invoice_snapshot, t.sync_state, records, t.pipeline_stages, sender(calls), run)
    with pytest.raises(Exception):
        go(t.crm_records)
    sends = spark.read.parquet(run.path("plan")).where("action = 'send'")
    sent = {b.partition("\n")[2] for b in calls.bodies()}
    # One more update reached its record, but the run stopped before it kept the answer.
    requests = spark.read.parquet(run.path("sends/requests"))
    unknown = next(r for r in requests.collect() if r.body not in sent and len(r.sent_ids) == 1)
    update = sends.where((F.col("entity_id") == unknown.entity_id) & (F.col("transition") == unknown.transition)).first()
    patched = t.crm_records.withColumn("properties", F.when(
        F.col("target_id") == update.target_id,
        F.map_concat(F.map_filter("properties", lambda k, v: k != update.property), F.create_map(F.lit(update.property), F.lit(update.value)))
    ).otherwise(F.col("properties")))
    after = go(patched)
    bodies = [b.partition("\n")[2] for b in calls.bodies()]
    assert len(bodies) == len(set(bodies)) and unknown.body not in bodies
    assert len(bodies) == requests.count() - requests.where(F.col("sent_ids")[0] == update.target_id).where(F.col("body") == unknown.body).count()
    assert {r.last_sync_status for r in after.where(F.col("id") == unknown.entity_id).collect()} == {"SUCCESS"}


def test_a_local_session_needs_no_work_folder(data_dir):
    """In a process of its own, without Spark's default settings."""
    code = """
import sys
from syncweave.plans.cycles import outbox_cycle_job
from syncweave.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
assert not spark.conf.get("spark.checkpoint.dir", None)
print("rows", outbox_cycle_job(spark, sys.argv[1]).count())
"""
    settings_free = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="syncweave-conf-"), "PYTHONPATH": os.pathsep.join(sys.path)}
    told = subprocess.run([sys.executable, "-c", code, f"{data_dir}/sf0.001"], env=settings_free, capture_output=True, text=True, timeout=300)
    assert "rows" in told.stdout, told.stderr[-2000:]


def test_a_clock_is_asked_once_per_batch(spark, scratch):
    times = iter([AS_OF, AS_OF + timedelta(hours=1)])
    assert instant(spark, f"{scratch}/first", lambda: next(times)) == instant(spark, f"{scratch}/first", lambda: next(times)) == AS_OF
    assert instant(spark, f"{scratch}/second", lambda: next(times)) == AS_OF + timedelta(hours=1)
