"""Payloads against destination records: matching, patching and expected state.

A payload names its record either by id (``target_id``) or by an alternate key
property (``idProperty``).  Alternate keys are looked up in an index of the
records' key properties; a payload that matches no record or several changes
nothing.  Claims on one record are reduced before any join, so a record taking
a third of all changes costs one partial aggregate per task, not one hot join
key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import blank_to_null, ts
from syncweave.operators.mapping import payload_frame
from syncweave.operators.outbox import distinct_rows, pending_filter
from syncweave.sources.tables import RECORD_COLUMNS

_NO_PROPERTY = ""


def _idp_key(c):
    """Grouping key of an id property: null (named by id) becomes '' (never a real property)."""
    return F.coalesce(c, F.lit(_NO_PROPERTY))


def claims(payloads: DataFrame) -> DataFrame:
    """One row per payload and mapped property: (identity, dest_key, value_text, order)."""
    return (payloads.where(F.col("skip_reason").isNull())
            .select("row_id", "object_type", "target_key", "id_property", "last_changed_at", "texts",
                    F.explode("delivered").alias("dest_key", "_v"))
            .withColumn("value_text", F.element_at(F.col("texts"), F.col("dest_key")))
            .withColumn("delivered_json", F.to_json(F.col("_v")))
            .drop("_v", "texts"))


def record_index(records: DataFrame, identities: DataFrame) -> DataFrame:
    """Matches per identity: ``n_matches`` and the matched ``record_id`` when unique.

    ``identities`` has (object_type, target_key, id_property).  By-id identities
    match on (object_type, target_id); alternate keys match records whose
    property equals the key exactly.  Records are semi-joined to the wanted
    identities before grouping, so only matching records are shuffled, and of
    each record only the key properties that identities name are exploded (there
    are few such names, whatever the number of identities).
    """
    keys = ["object_type", "target_key", "_idp"]
    ids = identities.select("object_type", "target_key", _idp_key(F.col("id_property")).alias("_idp")).distinct()
    by_id = (records.select("object_type", F.col("target_id").alias("target_key"),
                            F.lit(_NO_PROPERTY).alias("_idp"), F.col("target_id").alias("record_id"))
             .join(ids, keys, "left_semi"))
    wanted = ids.where(F.col("_idp") != _NO_PROPERTY).select(F.collect_set("_idp")).scalar()
    named = F.map_filter("properties", lambda k, v: F.array_contains(F.col("_wanted"), k))
    by_key = (records.withColumn("_wanted", wanted).select("object_type", "target_id", F.explode(named).alias("_idp", "target_key"))
              .join(ids, keys, "left_semi")
              .select("object_type", "target_key", "_idp", F.col("target_id").alias("record_id")))
    index = (by_id.unionByName(by_key)
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("n_matches"), F.max("record_id").alias("record_id")))
    return (ids.join(index, keys, "left")
            .select("object_type", "target_key", "_idp",
                    F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches"),
                    F.when(F.col("n_matches") == 1, F.col("record_id")).alias("record_id")))


def unmatched_targets(payloads: DataFrame, records: DataFrame) -> DataFrame:
    """Unskipped payloads whose identity matches no record of their type, or several."""
    sendable = payloads.where(F.col("skip_reason").isNull())
    matches = record_index(records, sendable)
    return (sendable.withColumn("_idp", _idp_key(F.col("id_property")))
            .join(matches, ["object_type", "target_key", "_idp"])
            .where(F.col("n_matches") != 1)
            .select("row_id", "object_type", "target_key", "id_property", "n_matches"))


def patch_targets(payloads: DataFrame, records: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """The records table after applying payloads: named properties overwritten, no insert.

    For each record and property the latest (last_changed_at, row_id) claim wins.
    """
    latest = (claims(payloads)
              .withColumn("_idp", _idp_key(F.col("id_property")))
              .groupBy("object_type", "target_key", "_idp", "dest_key")
              .agg(F.max(F.struct("last_changed_at", "row_id", "value_text")).alias("_w")))
    matches = record_index(records, latest.withColumn("id_property", F.when(F.col("_idp") != _NO_PROPERTY, F.col("_idp"))))
    per_record = (latest.join(matches.where(F.col("record_id").isNotNull()), ["object_type", "target_key", "_idp"])
                  .groupBy("record_id", "dest_key").agg(F.max("_w").alias("_w")))
    resolved = (per_record.groupBy(F.col("record_id").alias("target_id"))
                .agg(F.map_from_entries(F.collect_list(F.struct("dest_key", F.col("_w.value_text")))).alias("_patch")))
    joined = records.join(resolved, "target_id", "left")
    hit = F.col("_patch").isNotNull()
    return joined.select(
        "target_id", "object_type",
        F.when(hit, F.map_concat(F.map_filter("properties", lambda k, v: ~F.map_contains_key(F.col("_patch"), k)),
                                 F.col("_patch"))).otherwise(F.col("properties")).alias("properties"),
        F.when(hit, ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at")).select(*RECORD_COLUMNS)


def latest_change_per_target(payloads: DataFrame) -> DataFrame:
    """Unskipped payloads collapsed per target: count, latest row and merged properties."""
    sendable = payloads.where(F.col("skip_reason").isNull()).withColumn("_idp", _idp_key(F.col("id_property")))
    order = F.struct("last_changed_at", "row_id")
    per_target = sendable.groupBy("object_type", "target_key", "_idp").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.max(order).alias("_latest"))
    per_prop = (claims(payloads).withColumn("_idp", _idp_key(F.col("id_property")))
                .groupBy("object_type", "target_key", "_idp", "dest_key")
                .agg(F.max_by("delivered_json", order).alias("_j")))
    merged = (per_prop.groupBy("object_type", "target_key", "_idp")
              .agg(F.map_from_entries(F.collect_list(F.struct("dest_key", F.parse_json("_j")))).alias("_m")))
    return (per_target.join(merged, ["object_type", "target_key", "_idp"])
            .select("object_type", "target_key",
                    F.when(F.col("_idp") != _NO_PROPERTY, F.col("_idp")).alias("id_property"),
                    "n_changes", F.col("_latest.row_id").alias("latest_row_id"),
                    F.col("_latest.last_changed_at").alias("latest_changed_at"),
                    F.to_json("_m").alias("merged_properties")))


def expected_target_state(outbox: DataFrame, maps: DataFrame) -> DataFrame:
    """Value each destination property should hold after all successful deliveries."""
    delivered = distinct_rows(outbox.where(F.col("sync_status") == "SUCCESS"))
    order = F.struct("last_changed_at", "row_id")
    return (claims(payload_frame(delivered, maps))
            .withColumn("_idp", _idp_key(F.col("id_property")))
            .groupBy("object_type", "target_key", "_idp", "dest_key")
            .agg(F.max_by(F.struct("value_text", "row_id"), order).alias("_w"),
                 F.count(F.lit(1)).alias("n_claims"))
            .select("object_type", "target_key",
                    F.when(F.col("_idp") != _NO_PROPERTY, F.col("_idp")).alias("id_property"),
                    "dest_key", F.col("_w.value_text").alias("value_text"), F.col("_w.row_id").alias("row_id"),
                    "n_claims"))


def target_key_conflicts(records: DataFrame, key_properties: dict[str, str] = settings.RECORD_KEY_PROPERTIES) -> DataFrame:
    """Alternate key values held by two or more records of a type, and the id a lookup picks."""
    kinds = F.create_map(*[x for k, v in key_properties.items() for x in (F.lit(k), F.lit(v))])
    keyed = records.select("object_type", "target_id", "properties",
                           F.try_element_at(kinds, F.col("object_type")).alias("key_property"))
    valued = (keyed.where(F.col("key_property").isNotNull())
              .withColumn("key_value", F.try_element_at(F.col("properties"), F.col("key_property")))
              .where(blank_to_null(F.col("key_value")).isNotNull()))
    return (valued.groupBy("object_type", "key_property", "key_value")
            .agg(F.count(F.lit(1)).alias("n_records"), F.array_sort(F.collect_list("target_id")).alias("target_ids"),
                 F.max("target_id").alias("chosen_target_id"))
            .where(F.col("n_records") >= 2))
