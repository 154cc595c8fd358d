"""Invoice status observations as a stream of emitted transitions.

Each invoice's last accepted status and the latest time observed are kept in a
state table, dealt into buckets by invoice id.  A micro-batch puts the states of
its invoices before their new readings and finds the transitions as the batch
job does, with sorts and grouped minima, so an invoice with a million readings
is spread over many tasks.  Results are staged in a folder named by the batch
id; a replayed batch emits the same transitions again into the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.operators import observations as ov
from syncweave.operators.transitions import DEFAULT_RULES
from syncweave.plans.cycles import finished, once
from syncweave.session import new_run_dir
from syncweave.sources.streams import table_stream
from syncweave.sources.tables import replace_partitions

BUCKETS = 256
EMITTED_SCHEMA = "id long, previous_status string, current_status string, transition string, observed_at timestamp"
STATE_SCHEMA = "id long, status string, ahead_at timestamp, bucket int"


def advance(spark: SparkSession, readings: DataFrame, batch_id: int, base: str, rules=DEFAULT_RULES) -> None:
    """Emit the transitions that one micro-batch fires, then store the states it leaves."""
    folder, states_path = f"{base}/batches/{batch_id}", base + "/states"
    if finished(spark, folder + "/done"):
        return
    # Readings without a status neither set nor move a state.
    readings = readings.select("id", "status", "observed_at", "received_at").where("status IS NOT NULL")
    ids = once(spark, folder + "/ids", lambda: readings.select("id").distinct().withColumn(
        "bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")))
    buckets = [r.bucket for r in ids.select("bucket").distinct().collect()]
    stored = spark.read.schema(STATE_SCHEMA).parquet(states_path).where(F.col("bucket").isin(buckets))
    taken = once(spark, folder + "/taken", lambda: ov.taken_observations(
        readings.unionByName(ov.carried_readings(stored.join(ids.select("id"), "id", "left_semi")))))
    fired = once(spark, folder + "/fired", lambda: ov.fired_transitions(taken, rules))
    once(spark, f"{base}/emitted/batch_id={batch_id}", lambda: fired.drop("step"))
    states = once(spark, folder + "/states", lambda: stored.join(ids.select("id"), "id", "left_anti").unionByName(
        ov.states_after(taken, fired).join(ids, "id")).repartition("bucket"))
    if not states.isEmpty():
        replace_partitions(spark, folder + "/states", states_path, "bucket")
    once(spark, folder + "/done", lambda: spark.range(0))


def run_transition_stream(observations: DataFrame, base: str, rules=DEFAULT_RULES, available_now: bool = True):
    """Start the stream, which keeps its transitions and states under ``base``; returns the query."""
    spark = observations.sparkSession
    once(spark, base + "/states", lambda: spark.createDataFrame([], STATE_SCHEMA))

    def write(batch: DataFrame, batch_id: int) -> None:
        advance(spark, batch, batch_id, base, rules)

    writer = observations.writeStream.foreachBatch(write).option("checkpointLocation", base + "/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_emitted(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(EMITTED_SCHEMA).option("recursiveFileLookup", "true").parquet(base + "/emitted")


def transition_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over a folder's observation table until caught up; returns the emitted rows."""
    run = new_run_dir(spark, "transition-stream")
    run_transition_stream(table_stream(spark, folder, "status_observations"), run).awaitTermination()
    return read_emitted(spark, run)
