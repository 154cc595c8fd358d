"""Scalar column helpers: time arithmetic in UTC, text normalisation, identity.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; none depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def ts(value: datetime) -> Column:
    """A timestamp literal; aware datetimes keep their instant."""
    return F.lit(value).cast("timestamp")


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def utc_minute(c: Column) -> Column:
    """A timestamp truncated to its UTC minute."""
    return F.timestamp_micros(F.floor(F.unix_micros(c) / MICROS_PER_MINUTE) * MICROS_PER_MINUTE)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with fractions; negative when end is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / MICROS_PER_SECOND


def minutes_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / MICROS_PER_MINUTE


def blank_to_null(c: Column) -> Column:
    """Read '' as absent; every other value, blanks included, is kept as written."""
    return F.when(c != "", c)


def cut(c: Column, length: int) -> Column:
    """The first ``length`` characters of a text; null stays null."""
    return F.substring(c, 1, length)


def error_key(c: Column, length: int | None = None) -> Column:
    """Error text with every run of digits replaced by one '#', optionally cut."""
    normalised = F.regexp_replace(c, "[0-9]+", "#")
    return cut(normalised, length) if length else normalised


def target_key(remote_id: Column, business_key: Column, business_key_property: Column) -> Column:
    """How a change row names its record: remote id first, else the alternate key."""
    return (F.when(blank_to_null(remote_id).isNotNull(), remote_id)
            .when(blank_to_null(business_key).isNotNull()
                  & blank_to_null(business_key_property).isNotNull(), business_key))


def id_property(remote_id: Column, business_key: Column, business_key_property: Column) -> Column:
    """The alternate key's property name when the row is named by it, else null."""
    return (F.when(blank_to_null(remote_id).isNotNull(), F.lit(None).cast("string"))
            .when(blank_to_null(business_key).isNotNull()
                  & blank_to_null(business_key_property).isNotNull(), business_key_property))


def with_value(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once per row, however many steps read it.

    Spark copies the expression of a plain column into filters and into lambdas
    that use it, where costly ones such as JSON parsing run again and again; what
    a generator gives is never copied.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def with_identity(outbox):
    """Add ``target_key`` and ``id_property`` to an outbox frame."""
    args = (F.col("remote_id"), F.col("business_key"), F.col("business_key_property"))
    return (outbox.withColumn("target_key", target_key(*args))
            .withColumn("id_property", id_property(*args)))
