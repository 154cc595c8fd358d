"""Fold all waiting changes of a record into one, so that it is updated once and with its newest values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave import settings
from syncweave.functions.columns import with_identity
from syncweave.functions.json_values import is_json_null
from syncweave.operators.mapping import mapping_by_type, payload_frame
from syncweave.operators.outbox import distinct_rows, eligible
from syncweave.sources.tables import OUTBOX_COLUMNS

RECORD = ["object_type", "_key", "_idp"]
ORDER = ["last_changed_at", "row_id"]


def with_record_key(rows: DataFrame) -> DataFrame:
    """Add the columns that name a row's record, without nulls so that they can be joined on."""
    return with_identity(rows).withColumns({"_key": F.coalesce("target_key", F.lit("")), "_idp": F.coalesce("id_property", F.lit(""))})


def folded_changes(outbox: DataFrame, maps: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """(row_id, kept_row_id, properties) of every waiting row that can be sent.

    ``kept_row_id`` is the record's latest waiting row, which takes
    ``properties``: each key's latest waiting value, unless a later delivery has
    set that key.  Both are null where no mapped key is left.  Changes are reduced
    to one value per record and key before they are exchanged, so a record with
    very many changes fills no task.
    """
    waiting = F.coalesce(eligible(as_of, None), F.lit(False))
    rows = with_record_key(distinct_rows(outbox.where(waiting | (F.col("sync_status") == "SUCCESS")))).withColumn("waits", waiting)
    usable = payload_frame(rows, maps).where("skip_reason IS NULL")
    value = F.struct(*ORDER, F.to_json("value").alias("json"))
    keys = (usable.select(*RECORD, *ORDER, "waits", F.explode("bag").alias("key", "value")).where(~is_json_null(F.col("value")))
            .groupBy(*RECORD, "key").agg(F.max(F.when(F.col("waits"), value)).alias("new"),
                                         F.max(F.when(~F.col("waits"), F.struct(*ORDER))).alias("done"))
            .where("new IS NOT NULL AND (done IS NULL OR done < struct(new.last_changed_at, new.row_id))"))
    mapped = F.coalesce(F.map_contains_key("mapping", F.col("key")), F.lit(False))
    bags = (keys.join(mapping_by_type(maps, validate=False), "object_type", "left").groupBy(*RECORD)
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("key", "new.json")))).alias("bag"), F.bool_or(mapped).alias("sends"))
            .where("sends").select(*RECORD, F.to_json(F.transform_values("bag", lambda k, v: F.parse_json(v))).alias("new_properties")))
    open_rows = usable.where("waits").select("row_id", *RECORD, "last_changed_at")
    latest = open_rows.groupBy(*RECORD).agg(F.max(F.struct(*ORDER))["row_id"].alias("kept_row_id"))
    return (open_rows.join(latest.join(bags, RECORD), RECORD, "left")
            .select("row_id", "kept_row_id", F.when(F.col("row_id") == F.col("kept_row_id"), F.col("new_properties")).alias("new_properties")))


def compacted(outbox: DataFrame, folded: DataFrame) -> DataFrame:
    """The outbox with every record's waiting rows replaced by its latest one, which carries all their values."""
    rows = distinct_rows(outbox).join(folded.withColumn("_waits", F.lit(True)), "row_id", "left")
    kept = rows.where("_waits IS NULL OR row_id = kept_row_id")
    return kept.select(*(F.coalesce("new_properties", c).alias(c) if c == "properties" else F.col(c) for c in OUTBOX_COLUMNS))
