"""Truncate timezone-naive timestamps to calendar periods, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc


def calendar_day(column: str) -> Column:
    """Return the date of the timestamp."""
    return col(column).cast("date")


def week_start(column: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(calendar_day(column), "week")


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(calendar_day(column), "month")
