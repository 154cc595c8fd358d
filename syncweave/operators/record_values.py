"""What outbox rows last said about each record property, and changes that put values back.

Rows that name one record and property are reduced to the latest before any
join, so a record that takes a large share of all changes costs one partial
result per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import ts
from syncweave.functions.json_values import json_text_kind, same_json
from syncweave.operators.mapping import payload_frame
from syncweave.operators.outbox import distinct_rows
from syncweave.operators.targets import record_index
from syncweave.session import saved

PROPERTY = ["object_type", "target_key", "_idp", "dest_key"]


def latest_writes(outbox: DataFrame, maps: DataFrame, records: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                  bad: Column | None = None, also_shared: bool = False) -> DataFrame:
    """For each record and property, the latest row that names it and the latest good delivery.

    Returns (object_type, record_id, dest_key, latest, good).  Rows changed after
    ``as_of``, rows that can't be sent, and rows whose identity matches no record
    or several are left out.  Of rows changed at one instant, one that is not yet
    delivered counts as the later.  ``good`` is the latest delivered row for
    which ``bad`` doesn't hold, null if there is none.  Deal properties that
    transition updates write too are left out unless ``also_shared``.
    """
    delivered = F.coalesce(F.col("sync_status") == "SUCCESS", F.lit(False))
    spoilt = delivered & F.coalesce(bad, F.lit(False)) if bad is not None else F.lit(False)
    rows = distinct_rows(outbox.where(F.col("last_changed_at") <= ts(as_of)))
    payloads = payload_frame(rows.withColumns({"was_delivered": delivered, "was_bad": spoilt}), maps)
    write = F.struct("last_changed_at", (~F.col("was_delivered")).alias("waiting"), "row_id", F.col("was_bad").alias("bad"),
                     F.element_at("texts", F.col("dest_key")).alias("text"), F.to_json("value").alias("original"))
    named = (payloads.where("skip_reason IS NULL")
             .withColumn("_idp", F.coalesce("id_property", F.lit("")))
             .select("*", F.explode("mapped").alias("dest_key", "value")).withColumn("write", write))
    if not also_shared:
        named = named.where(~((F.col("object_type") == "deals") & F.col("dest_key").isin(*settings.SHARED_DEAL_PROPERTIES)))
    good = F.when(~F.col("write.waiting") & ~F.col("write.bad"), F.col("write"))
    # Read several times below: by the record lookup, for the identities that it wants, and by its join.
    latest = saved(named.groupBy(*PROPERTY).agg(F.max("write").alias("latest"), F.max(good).alias("good")), "latest-writes")
    matches = record_index(records, latest.withColumn("id_property", F.when(F.col("_idp") != "", F.col("_idp"))))
    return (latest.join(matches.where("record_id IS NOT NULL"), PROPERTY[:3])
            .groupBy("object_type", "record_id", "dest_key").agg(F.max("latest").alias("latest"), F.max("good").alias("good")))


def drifted_values(writes: DataFrame, records: DataFrame) -> DataFrame:
    """(object_type, record_id, dest_key, original) of delivered values that their records no longer hold.

    Numbers, arrays and objects compare as JSON, other values as text.
    """
    held = F.try_element_at("properties", F.col("dest_key"))
    as_json = json_text_kind(F.col("latest.original")).isin("number", "array", "object")
    same = F.when(as_json, same_json(held, F.col("latest.text"))).otherwise(held == F.col("latest.text"))
    return (writes.where("NOT latest.waiting")
            .join(records.select(F.col("target_id").alias("record_id"), "properties"), "record_id")
            .where(~F.coalesce(same, F.lit(False)))
            .select("object_type", "record_id", "dest_key", "latest.original"))


def undone_values(writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Properties last written by a bad delivery: those to put back, with the good value, and those without one."""
    spoilt = saved(writes.where("latest.bad"), "spoilt-values")
    back = (spoilt.where("good IS NOT NULL").where(~same_json(F.col("good.original"), F.col("latest.original")))
            .select("object_type", "record_id", "dest_key", "good.original"))
    return back, spoilt.where("good IS NULL").select("object_type", "record_id", "dest_key", "latest.original")


def queued_changes(values: DataFrame, maps: DataFrame, reason: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """One new outbox row per record that sets the given properties, under their source keys.

    Row ids follow from the reason, the record and ``as_of``, so a repeated task
    gives the same rows.
    """
    keys = maps.where("enabled").select("object_type", "dest_key", "source_key")
    bags = (values.join(keys, ["object_type", "dest_key"]).groupBy("object_type", "record_id")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("source_key", "original")))).alias("bag")))
    digest = F.md5(F.concat_ws("|", F.lit(reason), "object_type", "record_id", F.lit(as_of.isoformat())))
    none = lambda kind: F.lit(None).cast(kind)
    return bags.select(
        F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-").alias("row_id"), "object_type",
        F.col("record_id").alias("remote_id"), none("string").alias("business_key"),
        none("string").alias("business_key_property"),
        F.to_json(F.transform_values("bag", lambda k, v: F.parse_json(v))).alias("properties"),
        ts(as_of).alias("last_changed_at"), none("timestamp").alias("sync_attempted_at"),
        none("timestamp").alias("sync_succeeded_at"), F.lit("PENDING").alias("sync_status"),
        none("string").alias("sync_error"), F.lit(0).cast("bigint").alias("retry_count"))


def with_record_ids(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """The outbox, with the record id filled in where an alternate key names exactly one record."""
    from syncweave.functions.columns import with_identity
    from syncweave.sources.tables import OUTBOX_COLUMNS

    rows = with_identity(distinct_rows(outbox)).withColumn("_idp", F.coalesce("id_property", F.lit("")))
    named = rows.where("id_property IS NOT NULL")
    matches = record_index(records, named).where("_idp <> '' AND record_id IS NOT NULL").drop("n_matches")
    filled = F.coalesce("record_id", "remote_id").alias("remote_id")
    return (rows.join(matches, PROPERTY[:3], "left")
            .select(*(filled if c == "remote_id" else F.col(c) for c in OUTBOX_COLUMNS)))
