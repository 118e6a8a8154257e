"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_micros`` convert through the
session time zone and shift timestamps that fall into a daylight-saving gap. These functions do not.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_sub,
    expr,
    hour,
    lit,
    month,
    pmod,
    trunc,
    unix_date,
    weekday,
    year,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The epoch for ``day_number``, and the sentinel value for a null day or month.
EPOCH_DATE = date(1970, 1, 1)
NULL_DATE_SENTINEL = -(10**9)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: str) -> Column:
    return expr(f"({time} - {_EPOCH}) div {_MICROSECOND}")


def from_epoch_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def time_bucket(micros: Column, bucket_size: int) -> Column:
    """Return the index of the time bucket since the epoch. Differences count the bucket boundaries crossed."""
    return call_function(
        "div", micros - pmod(micros, lit(bucket_size)), lit(bucket_size)
    )


def minutes_between(start_micros: Column, end_micros: Column) -> Column:
    """Count the minute boundaries crossed, e.g. 00:00:59 to 00:01:01 is one minute."""
    return time_bucket(end_micros, MINUTE) - time_bucket(start_micros, MINUTE)


def years_between(start_col: str, end_col: str) -> Column:
    """Return the difference in calendar years. All ages in the project are computed this way."""
    return year(end_col) - year(start_col)


def to_date(time: str) -> Column:
    return col(time).cast("date")


def day_number(time: str) -> Column:
    return coalesce(unix_date(to_date(time)), lit(NULL_DATE_SENTINEL))


def month_number(time: str) -> Column:
    """Return the month as a ``yyyyMM`` integer, e.g. 202010."""
    return coalesce(100 * year(time) + month(time), lit(NULL_DATE_SENTINEL))


def hour_start(time: str) -> Column:
    return from_epoch_micros(time_bucket(epoch_micros(time), HOUR) * HOUR)


def week_start(time: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return date_sub(to_date(time), weekday(time))


def month_start(time: str) -> Column:
    return trunc(to_date(time), "month")


def is_weekend(time: str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday; false for null."""
    return coalesce(weekday(time) >= 5, lit(False))


def is_late_night(time: str) -> Column:
    """Check whether the time of day is between 02:00:00 and 05:59:59; false for null."""
    return coalesce(hour(time).between(2, 5), lit(False))
