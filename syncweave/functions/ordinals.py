"""Gap-free ordinals over large ordered groups without a single-task window.

``row_number()`` over ``partitionBy(group)`` sends each group to one task, so one
object type holding a third of the rows would be numbered by a single task.
Here the frame is range-partitioned on (group, order) and sorted, so every task
holds a sorted slice; a small table of per-slice counts gives each slice's
offset within its group, and a row's ordinal is that offset plus its position
inside the slice.  The slice table has one row per (task, group), so it stays
small whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordinal_within(frame: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   name: str, start: int = 0, num_slices: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based (or ``start``-based) rank within its group.

    The frame is checkpointed after the slice ids are assigned, so the counts and
    the rows they are joined back to come from the same physical slices.
    """
    from syncweave.session import work_dir

    spark = frame.sparkSession
    work_dir(spark)
    keys = [*group_cols, *order_cols]
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = frame.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (ordered.withColumn("_slice", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    slices = tagged.groupBy("_slice", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(slices.select("_slice", *group_cols, "_offset", "_first"),
                         ["_slice", *group_cols])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + start).cast("bigint"))
            .drop("_slice", "_mono", "_offset", "_first"))


def prefix_max_before(frame: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      value: str, name: str, num_slices: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the group's earlier rows in (order) order.

    Works like :func:`ordinal_within`: each range slice reports its own maximum,
    earlier slices' maxima give the carry-in, and a window inside the slice adds
    the rows before the current one.  Rows with equal order keys count as
    earlier or later in storage order, which is harmless for identical rows.
    """
    from syncweave.session import work_dir

    spark = frame.sparkSession
    work_dir(spark)
    keys = [*group_cols, *order_cols]
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (frame.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    slices = tagged.groupBy("_slice", *group_cols).agg(F.max(value).alias("_smax"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.withColumn("_carry", F.max("_smax").over(before)).drop("_smax")
    inside = Window.partitionBy("_slice", *group_cols).orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    with_inside = tagged.withColumn("_inside", F.max(value).over(inside))
    return (with_inside.join(carry, ["_slice", *group_cols], "left")
            .withColumn(name, F.greatest("_carry", "_inside"))
            .drop("_slice", "_mono", "_carry", "_inside"))
