"""Helpers for converting Python values to Spark literals.

Expressions repeated across a hundred features are built as SQL strings, because every `Column`
operation is a call into the JVM. These helpers quote and escape identifiers and values for that SQL.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    """Format a float as a SQL double without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"


def sql_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree, so it stays shallow even with many terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({sql_sum(terms[:middle])} + {sql_sum(terms[middle:])})"


def is_one_of(expression: str, values: Iterable[str | int]) -> Column:
    """Build a SQL IN predicate. Use instead of `isin` for long lists of strings or integers."""
    literals = [
        sql_string(value) if isinstance(value, str) else f"{value:d}L"
        for value in values
    ]
    return expr(f"{expression} IN ({', '.join(literals)})") if literals else lit(False)


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def small_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients or settings, without a Python worker."""
    literal = nested_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(literal))
