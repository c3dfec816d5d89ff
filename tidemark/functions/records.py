"""Staged-event fields from JSON text: object framing, exact-name fields and typing.

Records arrive as one JSON object per line, or as objects written back to
back on one line.  Everything here is a built-in column expression (regular
expressions, ``from_json``, casts), so no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.json_text import STRING, is_one_object, let, outermost_text, split_objects
from tidemark.functions.timestamps import parse_timestamp_utc

# Field names of a staged event, matched exactly (case-sensitive).
EVENT_FIELDS = [
    "bikeid",
    "activity_timestamp",
    "activity_type",
    "station_id",
    "station_latitude",
    "station_longitude",
    "station_name",
]

RAW_SCHEMA = StructType(
    [StructField(f, StringType()) for f in EVENT_FIELDS]
    + [StructField("_corrupt_record", StringType())]
)

TYPE_LIMIT = 6
NAME_LIMIT = 64
COORDINATE_TYPE = "decimal(10,8)"


def split_records(line: Column) -> Column:
    """Array of the records in one line; a blank line gives an empty array."""
    return split_objects(line)


def raw_fields(record: Column) -> Column:
    """Struct of the event fields as JSON text (numbers keep their digits), exact names.

    ``_corrupt_record`` is set when the text is not valid JSON.
    """
    return F.from_json(
        record, RAW_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    )


def is_single_object(record: Column, raw: Column) -> Column:
    """True when ``record`` is exactly one valid JSON object."""
    return F.coalesce(is_one_object(record), F.lit(False)) & raw.isNotNull() & raw["_corrupt_record"].isNull()


# A field of an object whose nested values are empty brackets.
_FIELD = "(" + STRING + r")\s*:\s*(" + STRING + r"|\{\}|\[\]|[^\s,{}\[\]]+)"


def field_types(record: Column) -> Column:
    """Array of (field, json_type) for the top-level fields of a valid JSON object.

    Escapes in names are resolved; of a repeated name the last value counts.
    """
    return let(outermost_text(record), _flat_field_types)


def _flat_field_types(record: Column) -> Column:
    names = F.transform(
        F.regexp_extract_all(record, F.lit(_FIELD), 1),
        lambda n: F.from_json(F.concat(F.lit("["), n, F.lit("]")), "array<string>")[0],
    )
    first = lambda value: F.substring(value, 1, 1)
    types = F.transform(
        F.regexp_extract_all(record, F.lit(_FIELD), 2),
        lambda v: F.when(first(v) == '"', "string")
        .when(first(v) == "{", "object")
        .when(first(v) == "[", "array")
        .when(first(v).isin("t", "f"), "boolean")
        .when(first(v) == "n", "null")
        .otherwise("number"),
    )
    pairs = F.zip_with(names, types, lambda n, t: F.struct(n.alias("field"), t.alias("json_type")))
    return F.filter(pairs, lambda p, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), p["field"]))


def has_string_field(record: Column, name: str) -> Column:
    """True when the valid object itself, not one inside it, holds ``name`` with a JSON string value."""
    return F.exists(field_types(record), lambda f: (f["field"] == name) & (f["json_type"] == "string"))


def key_value(text: Column) -> Column:
    """Integer key from a JSON integer or a string of digits; NULL otherwise or on overflow."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))


def coordinate(text: Column) -> Column:
    return text.try_cast(COORDINATE_TYPE)


def coordinate_overflows(text: Column) -> Column:
    """A numeric coordinate that does not fit decimal(10,8)."""
    return text.try_cast("double").isNotNull() & coordinate(text).isNull()


def event_time(raw: Column) -> Column:
    return parse_timestamp_utc(raw["activity_timestamp"])


def typed_fields(raw: Column, ok: Column, time: Column) -> list[Column]:
    """Typed staged-event columns from ``raw_fields`` and their ``event_time``; all NULL when ``ok`` is false."""

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return [
        keep(key_value(raw["bikeid"])).alias("bikeid"),
        keep(time).alias("activity_timestamp"),
        keep(raw["activity_type"]).alias("activity_type"),
        keep(raw["station_id"].try_cast("int")).alias("station_id"),
        keep(coordinate(raw["station_latitude"])).alias("station_latitude"),
        keep(coordinate(raw["station_longitude"])).alias("station_longitude"),
        keep(raw["station_name"]).alias("station_name"),
    ]


def reject_reason(raw: Column, ok: Column, time: Column) -> Column:
    """First applying reason: malformed, no_key, too_long, overflow; NULL when accepted."""
    bikeid = key_value(raw["bikeid"])
    too_long = (F.length(raw["activity_type"]) > TYPE_LIMIT) | (
        F.length(raw["station_name"]) > NAME_LIMIT
    )
    overflow = coordinate_overflows(raw["station_latitude"]) | coordinate_overflows(
        raw["station_longitude"]
    )
    return (
        F.when(~ok, F.lit("malformed"))
        .when(bikeid.isNull() | time.isNull(), F.lit("no_key"))
        .when(F.coalesce(too_long, F.lit(False)), F.lit("too_long"))
        .when(F.coalesce(overflow, F.lit(False)), F.lit("overflow"))
    )
