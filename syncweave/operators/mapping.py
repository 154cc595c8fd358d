"""Property mapping: warehouse JSON bags to destination update payloads.

The mapping table lists, per object type, which warehouse key feeds which
destination property.  It is folded to one ``map<source, dest>`` per object
type and joined to the outbox by type, so every row is renamed in place with
higher-order map functions: no explode and regroup, and no shuffle of the
outbox for the mapping itself.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import with_identity, with_value
from syncweave.functions.json_values import (
    delivery_value, is_json_null, json_object, raw_texts, value_kind, value_text,
)
from syncweave.operators.outbox import distinct_rows, pending_filter

# Upper bound on object types in a mapping; the folded mapping is broadcast only below it.
MAX_MAPPED_TYPES = 1000


class MappingError(ValueError):
    """The mapping feeds one destination from two keys or lists a source key twice."""


def mapping_validation(maps: DataFrame) -> DataFrame:
    """Problems of the enabled mapping rows; a usable mapping gives no rows."""
    enabled = maps.where(F.col("enabled"))
    shared = (enabled.groupBy("object_type", F.col("dest_key").alias("name"))
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.array_sort(F.collect_set("source_key")).alias("keys"))
              .where(F.size("keys") >= 2)
              .select("object_type", F.lit("shared_destination").alias("kind"), "name", "n_rows", "keys"))
    repeated = (enabled.groupBy("object_type", F.col("source_key").alias("name"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.array_sort(F.collect_set("dest_key")).alias("keys"))
                .where(F.col("n_rows") >= 2)
                .select("object_type", F.lit("repeated_source").alias("kind"), "name", "n_rows", "keys"))
    return shared.unionByName(repeated)


def mapping_by_type(maps: DataFrame, validate: bool = True) -> DataFrame:
    """One row per object type: ``mapping`` is its ``map<source_key, dest_key>``.

    Refuses a mapping that :func:`mapping_validation` reports problems for, and
    marks the result for broadcast only after checking it has at most
    :data:`MAX_MAPPED_TYPES` rows.
    """
    if validate and not mapping_validation(maps).isEmpty():
        raise MappingError("the property mapping feeds a destination from two keys or repeats a source key")
    folded = (maps.where(F.col("enabled")).groupBy("object_type")
              .agg(F.map_from_entries(F.collect_list(F.struct("source_key", "dest_key"))).alias("mapping")))
    n_types = folded.count()
    return F.broadcast(folded) if n_types <= MAX_MAPPED_TYPES else folded


def with_bag(rows: DataFrame) -> DataFrame:
    """Add ``bag``, the parsed ``map<string, variant>`` of ``properties`` (null if unusable)."""
    return with_value(rows, "bag", json_object(F.col("properties")))


def with_mapped(rows: DataFrame, folded: DataFrame) -> DataFrame:
    """Add the bag renamed to destination keys, unmapped keys and JSON nulls dropped.

    ``mapped`` holds the values as parsed, ``texts`` their delivery text and
    ``delivered`` their delivery form.  Rows of an object type without a
    mapping get empty maps; unusable bags stay null.
    """
    m = F.coalesce(F.col("mapping"), F.create_map().cast("map<string,string>"))
    joined = with_value(rows.join(folded, "object_type", "left"), "_raw", raw_texts(F.col("properties")))
    joined = with_value(joined, "_kept", F.map_filter("bag", lambda k, v: F.map_contains_key(m, k) & ~is_json_null(v)))
    kept = F.col("_kept")

    def rename(c):
        return F.transform_keys(c, lambda k, v: F.element_at(m, k))

    raw = F.col("_raw")
    texts = F.transform_values(kept, lambda k, v: value_text(v, F.try_element_at(raw, k)))
    delivered = F.transform_values(kept, lambda k, v: delivery_value(v, F.try_element_at(raw, k)))
    return (joined.withColumn("mapped", rename(kept))
            .withColumn("texts", rename(texts))
            .withColumn("delivered", rename(delivered))
            .drop("mapping", "_raw", "_kept"))


def outbox_scan(outbox: DataFrame) -> DataFrame:
    """One row per row and top-level key of a usable JSON object bag, value as JSON text."""
    rows = with_bag(distinct_rows(outbox.select("row_id", "object_type", "last_changed_at", "properties")))
    return rows.select("row_id", "object_type", "last_changed_at",
                       F.explode("bag").alias("prop_key", "_v")) \
        .select("row_id", "object_type", "last_changed_at", "prop_key", F.to_json("_v").alias("prop_value"))


def _mapped_rows(outbox: DataFrame, maps: DataFrame) -> DataFrame:
    rows = with_bag(distinct_rows(outbox.select("row_id", "object_type", "properties")))
    return with_mapped(rows, mapping_by_type(maps))


def map_properties(outbox: DataFrame, maps: DataFrame) -> DataFrame:
    """(row_id, object_type, dest_key, value JSON) for every mapped, non-null value."""
    return (_mapped_rows(outbox, maps)
            .select("row_id", "object_type", F.explode("mapped").alias("dest_key", "_v"))
            .select("row_id", "object_type", "dest_key", F.to_json("_v").alias("value")))


def coerce_values(outbox: DataFrame, maps: DataFrame) -> DataFrame:
    """Delivery form of each mapped value: its kind and its text."""
    rows = _mapped_rows(outbox, maps)
    return (rows.select("row_id", "texts", F.explode("mapped").alias("dest_key", "_v"))
            .select("row_id", "dest_key", value_kind(F.col("_v")).alias("value_kind"),
                    F.element_at(F.col("texts"), F.col("dest_key")).alias("value_text")))


def unmapped_property_keys(outbox: DataFrame, maps: DataFrame) -> DataFrame:
    """Keys the mapping drops, per object type: rows holding them, JSON nulls, an example row."""
    rows = with_bag(distinct_rows(outbox.select("row_id", "object_type", "properties")))
    joined = rows.join(mapping_by_type(maps, validate=False), "object_type", "left")
    m = F.coalesce(F.col("mapping"), F.create_map().cast("map<string,string>"))
    dropped = F.map_filter(F.col("bag"), lambda k, v: ~F.map_contains_key(m, k))
    return (joined.select("row_id", "object_type", F.explode(dropped).alias("prop_key", "_v"))
            .groupBy("object_type", "prop_key").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(is_json_null(F.col("_v"))).alias("n_null"),
                F.min("row_id").alias("example_row_id")))


def payload_body():
    """The update that a row sends: its record's id and the ``delivered`` values."""
    return F.to_json(F.struct(F.col("target_key").alias("id"), F.col("id_property").alias("idProperty"),
                              F.col("delivered").alias("properties")))


def payload_frame(rows: DataFrame, maps: DataFrame) -> DataFrame:
    """Payload, skip reason and identity of each outbox row (rows already one per row_id).

    Keeps ``mapped`` (the delivery-typed map) for later steps.  Skips, first match:
    'bad_json', 'empty_properties', 'no_identity'.
    """
    framed = with_mapped(with_identity(with_bag(rows)), mapping_by_type(maps))
    n_props = F.when(F.col("mapped").isNull(), F.lit(0)).otherwise(F.size(F.col("mapped")))
    skip = (F.when(F.col("bag").isNull(), F.lit("bad_json"))
            .when(n_props == 0, F.lit("empty_properties"))
            .when(F.col("target_key").isNull(), F.lit("no_identity")))
    return (framed.withColumn("skip_reason", skip)
            .withColumn("n_properties", n_props.cast("int"))
            .withColumn("payload", F.when(F.col("skip_reason").isNull(), payload_body())))


PAYLOAD_COLUMNS = ["row_id", "object_type", "last_changed_at", "target_key", "id_property",
                   "payload", "skip_reason", "n_properties"]


def build_payloads(outbox: DataFrame, maps: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF,
                   window_minutes: int | None = settings.LOOKBACK_MINUTES) -> DataFrame:
    """One payload or skip reason per eligible outbox row, with no row limit."""
    return payload_frame(pending_filter(outbox, as_of, window_minutes), maps).select(*PAYLOAD_COLUMNS)
