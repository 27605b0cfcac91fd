"""Calendar buckets and periods, computed on Unix seconds regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

EPOCH = date(1970, 1, 1)
FIRST_SUNDAY_EPOCH_DAY = (date(1970, 1, 4) - EPOCH).days


def utc_epoch_day(timestamp_col: str = "timestamp") -> Column:
    """Return the UTC date as days since the Unix epoch."""
    return F.floor(F.col(timestamp_col) / SECONDS_PER_DAY)


def utc_year(timestamp_col: str = "timestamp") -> Column:
    return F.year(F.date_from_unix_date(utc_epoch_day(timestamp_col).cast("int")))


def utc_epoch_hour(timestamp_col: str = "timestamp") -> Column:
    """Return the UTC date and hour as hours since the Unix epoch."""
    return F.floor(F.col(timestamp_col) / SECONDS_PER_HOUR)


def minute_start(timestamp_col: str = "timestamp") -> Column:
    """Truncate the timestamp to the start of the minute."""
    return F.col(timestamp_col) - F.pmod(timestamp_col, F.lit(SECONDS_PER_MINUTE))


def midnight(day: date) -> int:
    """Return the Unix timestamp of 00:00 UTC on the given date."""
    return (day - EPOCH).days * SECONDS_PER_DAY


def biweekly_bin_end(day: Column, first_day: Column) -> Column:
    """Return the last day of the two-week bin containing `day`.

    The first bin ends on the first Sunday on or after `first_day`.
    """
    first_bin_end = first_day + F.pmod(FIRST_SUNDAY_EPOCH_DAY - first_day, F.lit(7))
    return day + F.pmod(first_bin_end - day, F.lit(14))


def count_periods(period_hours: int, window_hours: int) -> int:
    """Return the number of periods in a window. Raise ValueError unless it divides evenly."""
    if period_hours < 1 or window_hours < 1 or window_hours % period_hours:
        raise ValueError(
            f"periods of {period_hours} h do not divide a window of {window_hours} h"
        )
    return window_hours // period_hours


def period_index(elapsed: Column, period_length: Column | int) -> Column:
    """Return the zero-based period index. Periods are end-inclusive; the first also includes 0."""
    return (
        F.when(elapsed > 0, F.floor((elapsed - 1) / period_length))
        .otherwise(0)
        .cast("int")
    )


def period_label(period_no: Column, period_hours: Column | int) -> Column:
    """Return the label of a period, such as `0-24H`."""
    start, end = (
        ((period_no + offset) * period_hours).cast("string") for offset in (0, 1)
    )
    return F.concat(start, F.lit("-"), end, F.lit("H"))
