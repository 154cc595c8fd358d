"""JSON property bags as Spark variants.

A bag is stored as JSON text.  ``try_parse_json`` gives null for malformed text
(but ignores what follows a first complete value, hence :func:`is_json`) and for objects with a repeated key, and the cast to ``map<string, variant>``
gives null for anything that is not an object, so :func:`json_object` is null
exactly when a bag is unusable.  Variants keep ``12`` and ``"12"`` apart and
tell a JSON null from a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    The parser stops after the first complete value.  Put into an array before a
    marker that the text can't foresee, a value with anything after it no longer
    gives an array of just the two.
    """
    marker = F.xxhash64(text).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]'))).try_cast("array<variant>")
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)).try_cast("string") == marker), F.lit(False))


def json_object(text: Column) -> Column:
    """``map<string, variant>`` of a JSON object's top-level keys, or null."""
    return F.when(is_json(text), F.try_parse_json(text).try_cast("map<string,variant>"))


def value_kind(v: Column) -> Column:
    """'boolean', 'number' or 'string' (strings, arrays, objects) for a non-null variant."""
    schema = F.schema_of_variant(v)
    return (F.when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
                  | schema.startswith("DECIMAL"), F.lit("number"))
            .otherwise(F.lit("string")))


def json_text_kind(text: Column) -> Column:
    """'array' or 'object' for such JSON text, else the :func:`value_kind` of its value."""
    first = F.substring(F.ltrim(text), 1, 1)
    return F.when(first == "[", F.lit("array")).when(first == "{", F.lit("object")).otherwise(value_kind(F.try_parse_json(text)))


def is_scalar_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def raw_texts(text: Column) -> Column:
    """``map<string, string>`` of each top-level value's JSON text, key order kept.

    Variants store object keys sorted; this second reading keeps nested arrays
    and objects exactly as written, in compact form.
    """
    return F.from_json(text, "map<string,string>")


def value_text(v: Column, raw: Column | None = None) -> Column:
    """Delivery text of a value: a string as itself, anything else as compact JSON text.

    ``raw`` is the value's text from :func:`raw_texts`, used so that numbers and
    nested values read as written (key order kept); without it the variant's
    JSON is used.
    """
    written = F.to_json(v) if raw is None else F.coalesce(raw, F.to_json(v))
    return F.when(is_scalar_string(v), v.cast("string")).otherwise(written)


def delivery_value(v: Column, raw: Column | None = None) -> Column:
    """The value as delivered: booleans and numbers keep their type, the rest is a string."""
    return F.when(value_kind(v) != "string", v).otherwise(value_text(v, raw).cast("variant"))


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def same_json(a: Column, b: Column) -> Column:
    """Whether two texts are the same JSON value: key order, blanks and ways to write a number don't count.

    Text that isn't JSON equals nothing.  Inside arrays and objects, a number with
    an exponent equals only another number that is written with one.
    """
    left, right = F.try_parse_json(a), F.try_parse_json(b)
    numbers = (value_kind(left) == "number") & (value_kind(right) == "number")
    equal = F.when(numbers, left.try_cast("double") == right.try_cast("double")).otherwise(F.to_json(left) == F.to_json(right))
    return F.coalesce(equal & is_json(a) & is_json(b), F.lit(False))
