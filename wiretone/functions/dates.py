"""UTC date and period expressions, independent of the session time zone."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from wiretone.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def period_index(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of complete periods of `period_seconds` since the Unix epoch."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(time, SECONDS_PER_DAY).cast("int"))


def utc_week(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return F.trunc(utc_day(time), "week")


def utc_month(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(time), "month")


def day_range_window(partition_key: str, start: int, end: int) -> WindowSpec:
    """Return a range window of `start` to `end` days relative to `news_day`, per `partition_key`.

    Intended for daily aggregates, so that partition size is bounded by the number of days.
    """
    return (
        Window.partitionBy(partition_key)
        .orderBy(F.unix_date("news_day"))
        .rangeBetween(start, end)
    )
