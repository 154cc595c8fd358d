"""The observation stream in several micro-batches, and with one invoice that has most readings."""

from pyspark.sql import functions as F

from syncweave.operators import observations as ov
from syncweave.sources.streams import folder_stream
from syncweave.sources.tables import Tables
from syncweave.streaming import transitions


def test_batches_in_order_of_arrival_emit_what_one_batch_would(spark, data_dir, scratch):
    readings = Tables(spark, f"{data_dir}/odd").status_observations
    third = F.expr("CASE WHEN batch_no < 1500 THEN 0 WHEN batch_no < 3000 THEN 1 ELSE 2 END")
    for i in range(3):
        readings.where(third == i).coalesce(1).write.mode("append").parquet(f"{scratch}/readings")
        stream = folder_stream(spark, f"{scratch}/readings", readings.schema, max_files_per_trigger=1)
        transitions.run_transition_stream(stream, f"{scratch}/run").awaitTermination()
    # Readings count in the order of their batches, then of their arrival.
    ordered = readings.withColumn("received_at", F.col("received_at") + F.make_dt_interval(third * 3650))
    want = ov.emitted_transitions(ordered)
    got = transitions.read_emitted(spark, f"{scratch}/run")
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    transitions.advance(spark, readings, 1, f"{scratch}/run")  # a replayed batch
    assert transitions.read_emitted(spark, f"{scratch}/run").count() == want.count()


def test_an_invoice_with_a_million_readings_is_shared_among_tasks(spark, scratch):
    times = F.timestamp_seconds(F.lit(1_775_000_000) + F.col("n"))
    readings = spark.range(1_000_000).withColumnRenamed("id", "n").select(
        F.lit(7).cast("bigint").alias("id"), F.expr("CASE WHEN n < 600000 THEN 'QO' WHEN n < 900000 THEN 'WO' ELSE 'IN' END").alias("status"),
        times.alias("observed_at"), times.alias("received_at"))
    spark.createDataFrame([], transitions.STATE_SCHEMA).write.parquet(f"{scratch}/run/states")
    transitions.advance(spark, readings, 0, f"{scratch}/run")
    got = [(r.transition, round(r.observed_at.timestamp()) - 1_775_000_000) for r in transitions.read_emitted(spark, f"{scratch}/run").collect()]
    assert sorted(got) == [("QO_TO_WO", 600_000), ("WO_TO_IN", 900_000)]
