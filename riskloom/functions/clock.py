"""UTC calendar arithmetic, strict timestamp parsing and half-open time ranges."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Raise ``ValueError`` if it has no time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt.isoformat()} has no time zone")
    return (dt - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def to_epoch_day(day: date | str) -> int:
    """Convert a date or date string to days since the Unix epoch. Unlike a ``date``, a string may have any year."""
    return int(np.datetime64(str(day).removeprefix("+"), "D").astype(int))


def format_epoch_day(epoch_day: int) -> str:
    """Format an epoch day as a Spark date string. Years outside 0 to 9999 are prefixed with a sign."""
    year, month, day = str(np.datetime64(epoch_day, "D")).rsplit("-", 2)
    return f"{int(year):{'04d' if 0 <= int(year) <= 9999 else '+05d'}}-{month}-{day}"


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_hour(timestamp: Column | str, *, with_minutes: bool = False) -> Column:
    """Return the UTC hour, optionally including whole minutes as a fraction of an hour."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    return (
        F.floor(second_of_day / 60) / 60
        if with_minutes
        else F.floor(second_of_day / 3600)
    )


def normalize_utc(wall_time: Column) -> Column:
    """Interpret a ``timestamp_ntz`` value as a UTC timestamp."""
    return F.concat(wall_time.cast("string"), F.lit("Z")).cast("timestamp")


def parse_iso_timestamp(text: Column, *, offset_required: bool) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]``, returning null for any other input.

    A missing offset means UTC. The offset is applied manually because Spark's cast limits offsets to 18 hours.
    """
    well_formed = text.rlike(
        rf"\A{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}{'' if offset_required else '?'}\z"
    )
    wall_time = F.concat(
        F.regexp_extract(text, r"\A.{19}[.\d]*", 0), F.lit("Z")
    ).try_cast("timestamp")
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    offset = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return F.when(
        well_formed,
        F.timestamp_micros(
            F.unix_micros(wall_time) - offset * (60 * MICROS_PER_SECOND)
        ),
    )


@dataclass(frozen=True)
class TimeRange:
    """A half-open time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.utcoffset() is None or self.end.utcoffset() is None:
            raise ValueError("Both bounds of a time range need a time zone")
        if to_epoch_micros(self.start) >= to_epoch_micros(self.end):
            raise ValueError("A time range must start before it ends")

    @classmethod
    def days_before(cls, end: datetime, days: int) -> "TimeRange":
        return cls(end - timedelta(days=days), end)

    def contains(self, column: str) -> Column:
        return (F.col(column) >= timestamp_literal(self.start)) & (
            F.col(column) < timestamp_literal(self.end)
        )

    def days(self) -> range:
        """Return the UTC epoch days that overlap the range."""
        micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
        return range(
            to_epoch_micros(self.start) // micros_per_day,
            (to_epoch_micros(self.end) - 1) // micros_per_day + 1,
        )
