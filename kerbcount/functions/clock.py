"""Date and time arithmetic that is independent of the session time zone.

Stations and receivers share one clock with no time zone or daylight saving time (DST). Spark's
truncation functions convert such timestamps through the session time zone, which shifts or merges
hours around a DST transition. These helpers use offsets from the epoch (1970-01-01 00:00) instead.
An *hour number* is the number of whole hours since the epoch, so consecutive hours differ by one;
a *day number* is the equivalent for days.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbcount.functions.measures import truncated_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Watermarks start at the epoch and drop older rows, so event time is shifted forward by almost
# 10,000 years. This number of days has many divisors, which keeps window boundaries aligned.
_EVENT_TIME_OFFSET = 3_603_600 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide, rounding toward negative infinity so pre-epoch times fall in the correct bucket."""
    return truncated_div(
        _to_column(dividend) - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def to_micros(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the epoch."""
    return truncated_div(_to_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the epoch to a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * _to_column(micros)


def to_instant(timestamp: Column | str) -> Column:
    """Interpret a TIMESTAMP_NTZ as a UTC instant."""
    return F.timestamp_micros(to_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    """Convert an instant back to a TIMESTAMP_NTZ. Inverse of `to_instant`."""
    return from_micros(F.unix_micros(instant))


def to_event_time(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to the shifted event time for watermarks and streaming windows."""
    return F.timestamp_micros(to_micros(timestamp) + _EVENT_TIME_OFFSET)


def from_event_time(instant: Column | str) -> Column:
    """Convert a window bound back to a TIMESTAMP_NTZ. Inverse of `to_event_time`."""
    return from_micros(F.unix_micros(instant) - _EVENT_TIME_OFFSET)


def next_time_boundary(timestamp: Column | str, interval_micros: int) -> Column:
    """Return the first multiple of `interval_micros` strictly after `timestamp`, as a timestamp."""
    return from_micros(
        (floor_div(to_micros(timestamp), interval_micros) + 1) * interval_micros
    )


def hour_number(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to whole hours since the epoch."""
    return F.unix_date(_to_column(timestamp).cast("date")).cast("long") * 24 + F.hour(
        timestamp
    )


def hour_start(hour: Column | str) -> Column:
    """Return the start timestamp for an hour number."""
    return from_micros(_to_column(hour) * HOUR)


def hour_of_day(hour: Column | str) -> Column:
    """Return the hour of day (0 to 23) for an hour number."""
    return F.pmod(hour, F.lit(24)).cast("int")


def day_number(hour: Column | str) -> Column:
    """Return the day number for an hour number."""
    return floor_div(hour, 24).cast("int")


def date_of(hour: Column | str) -> Column:
    """Return the date for an hour number."""
    return F.date_from_unix_date(day_number(hour))


def month_of(hour: Column | str) -> Column:
    """Return the first day of the month for an hour number."""
    return F.trunc(date_of(hour), "month")


def weekday(hour: Column | str) -> Column:
    """Return the ISO weekday (1 = Monday, 7 = Sunday) for an hour number."""
    return F.pmod(day_number(hour) + 3, F.lit(7)) + 1


def is_weekend(hour: Column | str) -> Column:
    """Check whether an hour number falls on a Saturday or Sunday."""
    return weekday(hour) >= 6
