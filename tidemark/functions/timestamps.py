"""Event times written in several undeclared formats, normalised to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: 'yyyy-MM-dd HH:mm:ss', or 'yyyy-MM-ddTHH:mm:ss' with an optional
# fraction of up to 6 digits and an optional 'Z' or +HH:MM / -HH:MM offset.
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})$"
    r"|^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
)
# The same forms as two parts: the wall time, and the offset if there is one.
WALL_AND_ZONE = (
    r"^(\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}$|T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?))"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


def offset_minutes(text: Column) -> Column:
    """Written UTC offset in minutes: -300 for -05:00, 0 for 'Z', NULL when absent or unparsed."""
    zone = F.regexp_extract(text, TIMESTAMP_PATTERN, 6)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2).try_cast("int")
    minutes = F.substring(zone, 5, 2).try_cast("int")
    return (
        F.when(~text.rlike(TIMESTAMP_PATTERN), F.lit(None))
        .when(zone == "Z", F.lit(0))
        .when(zone == "", F.lit(None))
        .otherwise(sign * (hours * 60 + minutes))
        .cast("int")
    )


def parse_timestamp_utc(text: Column) -> Column:
    """The instant as UTC TIMESTAMP_NTZ, or NULL if ``text`` fits no accepted form.

    The wall time (with its fraction) is cast to TIMESTAMP_NTZ, which ignores the
    session time zone, and the written offset is subtracted.  Only written offsets
    are cast to numbers, since a cast that fails costs more than all the rest.
    """
    wall = F.regexp_extract(text, WALL_AND_ZONE, 1).try_cast("timestamp_ntz")
    zone = F.regexp_extract(text, WALL_AND_ZONE, 2)
    hours, minutes = (F.concat(F.left(zone, F.lit(1)), F.substring(zone, at, 2)).try_cast("int") for at in (2, 5))
    ahead = F.when(F.length(zone) > 1, hours * 60 + minutes).otherwise(0)
    return F.timestamp_add("MINUTE", -ahead, wall)


def hour_of(ts: Column) -> Column:
    """TIMESTAMP_NTZ truncated to the hour, without any time-zone conversion."""
    return F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (TIMESTAMP_NTZ), whatever the session's time zone.

    ``timestamp_diff`` reads such times in the session's zone, where an hour
    may be missing or come twice.
    """
    clock = (F.hour(end) - F.hour(start)) * 3600 + (F.minute(end) - F.minute(start)) * 60
    second = F.lit("SECOND")
    fine = (F.date_part(second, end) - F.date_part(second, start)) * 1_000_000
    return F.date_diff(end, start) * F.lit(86_400_000_000) + clock * F.lit(1_000_000).cast("long") + fine.cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microsecond precise."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = micros_between(start, end)
    return ((micros - micros % 1_000_000) / 1_000_000).cast("long")
