"""Expressions for parsing and validating a log line's `pos`, `elapsed` and `reading` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when

# Log format: the sentinel for unknown readings, the number of static lines at the start of a log,
# and the pattern for time since admission (hours:minutes).
UNKNOWN_READING = -1.0
STATIC_LINE_COUNT = 5
ELAPSED_PATTERN = r"\A[0-9]{1,4}:[0-5][0-9]\z"


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < math.inf


def clean_reading(column: str = "reading") -> Column:
    """Return the reading, or null if it is missing, non-finite or the "unknown" sentinel."""
    reading = col(column)
    return when(is_finite(reading) & (reading != UNKNOWN_READING), reading)


def is_static_line(column: str = "pos") -> Column:
    """Check whether a line is one of the static admission values at the start of every log."""
    return col(column) < STATIC_LINE_COUNT


def has_valid_time(column: str = "elapsed") -> Column:
    """Check whether the elapsed time is well formed. Never returns null."""
    return col(column).isNotNull() & col(column).rlike(ELAPSED_PATTERN)


def parse_elapsed_hours(column: str = "elapsed") -> Column:
    """Extract the hour component of an already validated elapsed time."""
    return substring_index(column, ":", 1).try_cast("int")


def elapsed_hours(column: str = "elapsed") -> Column:
    """Return fractional hours since admission (47.5 for '47:30'), or null for a malformed time."""
    minutes = substring_index(column, ":", -1).try_cast("int")
    return when(has_valid_time(column), parse_elapsed_hours(column) + minutes / 60)
