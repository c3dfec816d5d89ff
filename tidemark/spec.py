"""Column layout of staged events and of the history they build."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open (current) version.
SENTINEL_TEXT = "9999-12-31 23:59:59"

STAGED_SCHEMA = (
    "seq BIGINT, bikeid INT, activity_timestamp TIMESTAMP_NTZ, activity_type STRING, "
    "station_id INT, station_latitude DECIMAL(10,8), station_longitude DECIMAL(10,8), "
    "station_name STRING, processed BOOLEAN, source_file STRING, landed_at TIMESTAMP_NTZ"
)

HISTORY_SCHEMA = (
    "bikeid INT, eff_timestamp TIMESTAMP_NTZ, end_timestamp TIMESTAMP_NTZ, status STRING, "
    "station_id INT, station_latitude DECIMAL(10,8), station_longitude DECIMAL(10,8), "
    "station_name STRING"
)

STATION_COLUMNS = ["station_id", "station_latitude", "station_longitude", "station_name"]

HISTORY_COLUMNS = [
    "bikeid",
    "eff_timestamp",
    "end_timestamp",
    "status",
    *STATION_COLUMNS,
]

STAGED_COLUMNS = [
    "seq",
    "bikeid",
    "activity_timestamp",
    "activity_type",
    *STATION_COLUMNS,
    "processed",
    "source_file",
    "landed_at",
]


def sentinel() -> Column:
    """The open-version end as a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{SENTINEL_TEXT}'")


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd HH:mm:ss[.ffffff]' text."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


@dataclass(frozen=True)
class HistorySpec:
    """Names the columns an event table and its history use.

    key          -- entity key column (the bike)
    time         -- event time column in the staged events
    tiebreak     -- lowest value wins among events tied on (key, time)
    status_in    -- event column that becomes the version's status
    attributes   -- carried-over state columns, backfilled one step from the next event
    eff, end, status -- the history's interval and status column names
    flag         -- optional processed flag; NULL or false means pending
    """

    key: str = "bikeid"
    time: str = "activity_timestamp"
    tiebreak: str = "seq"
    status_in: str = "activity_type"
    attributes: tuple[str, ...] = tuple(STATION_COLUMNS)
    eff: str = "eff_timestamp"
    end: str = "end_timestamp"
    status: str = "status"
    flag: str = "processed"
    sentinel_text: str = SENTINEL_TEXT
    extra: dict = field(default_factory=dict)

    @property
    def history_columns(self) -> list[str]:
        return [self.key, self.eff, self.end, self.status, *self.attributes]

    def sentinel(self) -> Column:
        return F.expr(f"TIMESTAMP_NTZ '{self.sentinel_text}'")


BIKES = HistorySpec()
