"""The outbox cycle driven by a stream of change rows, one cycle per micro-batch.

Each micro-batch appends its new rows (row ids not yet in the outbox) to the
live outbox table and runs one outbox cycle in a folder named by the batch id;
the cycle rewrites only the change-date partitions it touches.  The cycle's
steps are restartable and a finished batch leaves a marker, so a replayed
batch neither appends, claims nor sends twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from syncweave import settings
from syncweave.operators import outbox as ob
from syncweave.plans.cycles import OutboxRun, TableDestination, finished, instant, once, outbox_cycle
from syncweave.session import new_run_dir
from syncweave.sources.streams import table_stream
from syncweave.sources.tables import OUTBOX_COLUMNS, Tables, read_outbox, write_outbox


def run_outbox_stream(spark: SparkSession, changes: DataFrame, maps: DataFrame, destination, live_path: str,
                      base: str, checkpoint_path: str, as_of: datetime | Callable[[], datetime] = settings.DEFAULT_AS_OF,
                      available_now: bool = True, **run_options):
    """Start the stream; every micro-batch grows the live outbox and runs one cycle on it.

    A long-running stream passes a clock as ``as_of``, so that the lookback window moves with each micro-batch.
    """

    def cycle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{base}/batch_id={batch_id}"
        if finished(spark, folder + "/done"):
            return
        arrived = ob.distinct_rows(batch.select(*OUTBOX_COLUMNS))
        if finished(spark, live_path):
            arrived = arrived.join(read_outbox(spark, live_path).select("row_id"), "row_id", "left_anti")
        if not finished(spark, folder + "/appended"):
            staged = folder + "/arrived"
            write_outbox(arrived, staged, mode="overwrite")
            write_outbox(read_outbox(spark, staged), live_path, mode="append")
            once(spark, folder + "/appended", lambda: spark.range(0))
        run = OutboxRun(run_dir=folder + "/cycle", as_of=instant(spark, folder + "/as_of", as_of), run_id=f"stream-{batch_id}", **run_options)
        outbox_cycle(spark, read_outbox(spark, live_path), maps, destination, run, live_path)
        once(spark, folder + "/done", lambda: spark.range(0))

    writer = changes.writeStream.foreachBatch(cycle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def outbox_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's outbox rows through outbox cycles; returns the outbox they leave."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "outbox-stream")
    query = run_outbox_stream(spark, table_stream(spark, folder, "change_rows"), t.property_maps,
                              TableDestination(t.crm_records), run + "/outbox", run + "/batches",
                              run + "/checkpoint")
    query.awaitTermination()
    return read_outbox(spark, run + "/outbox").select(*OUTBOX_COLUMNS)
