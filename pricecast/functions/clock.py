"""Date and time arithmetic on timezone-naive timestamps.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc`` and ``timestamp_seconds`` convert through the
session time zone and shift values that fall in a daylight-saving gap; these expressions avoid that conversion.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    floor,
    get,
    hour,
    lit,
    minute,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    when,
    window,
)

# Reports and forecasts use one reporting time zone for all cities: UTC minus this many hours.
REPORT_OFFSET_HOURS = 7
HOURS_PER_WEEK = 168
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_MICROS_PER_SECOND = 1_000_000
# Supported timestamp range (years 1 to 9999) in epoch seconds.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

_CALENDAR_PARTS = {
    "date": lambda time: time.cast("date"),
    "day": dayofmonth,
    "hour": hour,
    "minute": minute,
    "dayofweek": weekday,
    "weekofyear": weekofyear,
}


def _from_epoch_micros(micros: Column) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + micros * expr(
        "INTERVAL '0.000001' SECOND"
    )


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp rounded to the nearest microsecond, or null if out of range."""
    whole_seconds = floor(seconds)
    micros = whole_seconds * _MICROS_PER_SECOND + floor(
        (seconds - whole_seconds) * _MICROS_PER_SECOND + 0.5
    )
    return _from_epoch_micros(when(seconds.between(*_EPOCH_RANGE), micros))


def truncate_time(unit: str, time: Column) -> Column:
    """Truncate to the ``hour`` or ``minute`` without time zone conversion. Spark drops rows with a null timestamp."""
    return window(time, f"1 {unit}")["start"]


def hour_number(time: Column) -> Column:
    """Return whole hours since the epoch, for computing time differences."""
    return unix_date(time.cast("date")).cast("long") * 24 + hour(time)


def minute_number(time: Column) -> Column:
    """Return whole minutes since the epoch."""
    return hour_number(time) * 60 + minute(time)


def hour_at(number: Column) -> Column:
    """Convert an :func:`hour_number` to the timestamp at the start of that hour."""
    return _from_epoch_micros(number * (3600 * _MICROS_PER_SECOND))


def minute_at(number: Column) -> Column:
    """Convert a :func:`minute_number` to the timestamp at the start of that minute."""
    return _from_epoch_micros(number * (60 * _MICROS_PER_SECOND))


def report_hour(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp in the reporting time zone, truncated to the hour."""
    return from_epoch(
        (floor(epoch_seconds / 3600).cast("double") - REPORT_OFFSET_HOURS) * 3600
    )


def week_start(time: Column) -> Column:
    """Return the Monday of the timestamp's week. Unlike a week number, it sorts correctly across years."""
    return trunc(time.cast("date"), "week")


def calendar_parts(time: Column, *names: str) -> list[Column]:
    """Extract any of ``date``, ``day``, ``hour``, ``minute``, ``dayofweek`` (Monday = 0) and ``weekofyear`` (ISO)."""
    return [_CALENDAR_PARTS[name](time).alias(name) for name in names]


def is_weekend(time: Column) -> Column:
    return weekday(time) >= WEEKDAYS.index("saturday")


def day_type(time: Column) -> Column:
    return when(is_weekend(time), "weekend").otherwise("weekday")


def weekday_name(time: Column) -> Column:
    return get(lit(list(WEEKDAYS)), weekday(time))


def within_dates(
    time: Column, start_date: date | None = None, end_date: date | None = None
) -> Column:
    """Check whether the timestamp falls in the inclusive date range. Either bound is optional.

    The timestamp column is compared without a cast to allow predicate pushdown.
    """
    in_range = time.isNotNull()
    if start_date is not None:
        in_range &= time >= lit(start_date).cast("timestamp_ntz")
    if end_date is not None:
        in_range &= time < lit(end_date + timedelta(days=1)).cast("timestamp_ntz")
    return in_range


def before_report_date(time: Column, cutoff_date: date) -> Column:
    """Check whether a UTC timestamp is before the start of ``cutoff_date`` in the reporting time zone."""
    return time < lit(cutoff_date).cast("timestamp_ntz") + expr(
        f"INTERVAL {REPORT_OFFSET_HOURS} HOURS"
    )


@dataclass(frozen=True)
class Period:
    """An inclusive interval between two midnights in the reporting time zone, usually Monday to Monday."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends ({self.end}) before it starts ({self.start})"
            )

    @property
    def label(self) -> str:
        return f"{self.start:%Y%m%d}-{self.end:%Y%m%d}"

    def contains(self, epoch_seconds: Column) -> Column:
        start_epoch, end_epoch = (
            (day - date(1970, 1, 1)).total_seconds() + REPORT_OFFSET_HOURS * 3600
            for day in (self.start, self.end)
        )
        return epoch_seconds.between(start_epoch, end_epoch)
