"""The transition cycle driven by a stream of invoice snapshots, one cycle per micro-batch.

Each micro-batch is taken as the invoices' current statuses.  Its cycle seeds,
detects, delivers and merges against the state table the previous finished
batch left, and writes its own state table in the batch's folder.  Before the
cycle runs, the batch records which state table it starts from, and when it
ends, which one it leaves; a replayed batch therefore starts from the same
state, and the cycle's restartable steps send nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from syncweave import settings
from syncweave.plans.cycles import TableDestination, TransitionRun, finished, instant, once, transition_cycle
from syncweave.session import new_run_dir
from syncweave.sources.streams import table_stream
from syncweave.sources.tables import STATE_COLUMNS, Tables

_INITIAL = ""


def _finished_batches(spark: SparkSession, base: str) -> list[int]:
    """Batch ids under ``base`` whose cycle has recorded the state it leaves."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and finished(spark, f"{base}/{name}/end"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _pointer(spark: SparkSession, path: str) -> str:
    return spark.read.parquet(path).first()["state_path"]


def current_state_path(spark: SparkSession, base: str, before: int | None = None) -> str:
    """The state table left by the latest finished batch (before ``before``), or '' for the initial one.

    Micro-batch ids are consecutive and each finished batch leaves an end
    marker, so with ``before`` the search walks back from ``before - 1`` and
    normally stops at the first folder it checks.
    """
    if before is not None:
        for b in range(before - 1, -1, -1):
            if finished(spark, f"{base}/batch_id={b}/end"):
                return _pointer(spark, f"{base}/batch_id={b}/end")
        return _INITIAL
    done = _finished_batches(spark, base)
    return _pointer(spark, f"{base}/batch_id={done[-1]}/end") if done else _INITIAL


def read_current_state(spark: SparkSession, base: str, initial_state: DataFrame) -> DataFrame:
    path = current_state_path(spark, base)
    return (spark.read.parquet(path) if path else initial_state).select(*STATE_COLUMNS)


def run_snapshot_stream(spark: SparkSession, snapshots: DataFrame, initial_state: DataFrame, records: DataFrame,
                        stages: DataFrame, destination, base: str, checkpoint_path: str,
                        as_of: datetime | Callable[[], datetime] = settings.DEFAULT_AS_OF, available_now: bool = True):
    """Start the stream; every micro-batch runs one transition cycle on the state left before it.

    ``as_of`` may be a clock, which every micro-batch asks once.
    """

    def cycle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{base}/batch_id={batch_id}"
        if finished(spark, folder + "/end"):
            return
        start = once(spark, folder + "/start", lambda: spark.createDataFrame(
            [(current_state_path(spark, base, batch_id),)], "state_path string")).first()["state_path"]
        state = (spark.read.parquet(start) if start else initial_state).select(*STATE_COLUMNS)
        run = TransitionRun(run_dir=folder + "/cycle", as_of=instant(spark, folder + "/as_of", as_of), run_id=f"snapshot-{batch_id}")
        transition_cycle(spark, batch, state, records, stages, destination, run)
        left = run.path("state") if finished(spark, run.path("state")) else start
        once(spark, folder + "/end", lambda: spark.createDataFrame([(left,)], "state_path string"))

    writer = snapshots.writeStream.foreachBatch(cycle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def transition_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's invoice snapshot through transition cycles; returns the state they leave."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "snapshot-stream")
    query = run_snapshot_stream(spark, table_stream(spark, folder, "invoice_snapshot"), t.sync_state,
                                t.crm_records, t.pipeline_stages, TableDestination(t.crm_records),
                                run + "/batches", run + "/checkpoint")
    query.awaitTermination()
    return read_current_state(spark, run + "/batches", t.sync_state)
