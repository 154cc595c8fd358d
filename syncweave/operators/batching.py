"""Cutting payloads into ordered batch requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.ordinals import ordinal_within


#: What numbering keeps of a payload row; parsed property bags are left behind.
NUMBERED_COLUMNS = ["row_id", "object_type", "last_changed_at", "target_key", "id_property", "payload"]


def assign_batches(payloads: DataFrame, batch_size: int = settings.BATCH_SIZE,
                   bounded: bool = False) -> DataFrame:
    """Number each type's unskipped payloads by (last_changed_at, row_id) and cut them.

    The ordinal is computed without a single-task window per type (see
    :func:`syncweave.functions.ordinals.ordinal_within`), so a type holding most
    rows is still numbered by many tasks.  ``bounded`` says the caller has
    capped the input (a run's row limit), so a plain window is cheaper.
    """
    sendable = payloads.where(F.col("skip_reason").isNull()).select(*(c for c in NUMBERED_COLUMNS if c in payloads.columns))
    if bounded:
        order = Window.partitionBy("object_type").orderBy("last_changed_at", "row_id")
        numbered = sendable.withColumn("_n", F.row_number().over(order) - 1)
    else:
        numbered = ordinal_within(sendable, ["object_type"], ["last_changed_at", "row_id"], "_n")
    return (numbered.withColumn("batch_no", F.floor(F.col("_n") / batch_size).cast("bigint"))
            .withColumn("seq", (F.col("_n") % batch_size).cast("int"))
            .drop("_n"))


def assemble_requests(batched: DataFrame) -> DataFrame:
    """One request body ``{"inputs": [...]}`` per (object_type, batch_no), payloads in seq order.

    A batch holds at most ``batch_size`` payloads, so collecting one is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct("seq", "row_id", "payload", "target_key", "id_property")))
    grouped = batched.groupBy("object_type", "batch_no").agg(entries.alias("_e"))
    return grouped.select(
        "object_type", "batch_no",
        F.size("_e").cast("int").alias("n_inputs"),
        F.col("_e")[0]["row_id"].alias("first_row_id"),
        F.element_at("_e", -1)["row_id"].alias("last_row_id"),
        F.concat(F.lit('{"inputs":['), F.array_join(F.transform("_e", lambda x: x["payload"]), ","),
                 F.lit("]}")).alias("body"),
        F.transform("_e", lambda x: x["row_id"]).alias("row_ids"),
        F.transform("_e", lambda x: x["target_key"]).alias("sent_ids"),
        F.transform("_e", lambda x: x["id_property"]).alias("id_properties"))
