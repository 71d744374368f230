"""Ranks and running totals over groups of any size.

A window over a whole group runs in a single task. To avoid that, each group is range-partitioned
by its sort key, windows run within each range, and a summary with one row per range supplies the
offset from preceding ranges. A row's range depends only on its key, so task retries are
deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    first,
    lead,
    lit,
    min_by,
    shiftright,
    struct,
    substring,
)

from stayrisk.functions.arrays import count_at_most
from stayrisk.functions.literals import nested_literal
from stayrisk.runtime import get_slice_count

_SORT_KEY_COLUMN = "_sort_key"
_GROUP_RANGE_COLUMN = "_group_range"


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned and ordered by an ascending sort key within each group."""

    _rows: DataFrame

    @classmethod
    def given(
        cls, df: DataFrame, sort_key: Column, range_id: Column, by: Sequence[str] = ()
    ) -> Self:
        """Order rows by `range_id` and then by `sort_key`, for data that has natural ranges."""
        group = struct(*by) if by else lit(0)
        group_range = struct(group.alias("group"), range_id.alias("range_id"))
        return cls(
            df.withColumns(
                {_SORT_KEY_COLUMN: sort_key, _GROUP_RANGE_COLUMN: group_range}
            )
        )

    @classmethod
    def of_number(cls, df: DataFrame, sort_key: Column, by: Sequence[str] = ()) -> Self:
        """Range-partition at the quantiles of a numeric key. Null keys sort first.

        Equal keys share a range, so pre-aggregate frequent keys to avoid skew. `df` is scanned
        several times, so materialize it if it is expensive to compute.
        """
        return cls.given(df, sort_key, range_bucket_id(df, sort_key), by)

    @classmethod
    def of_digest(cls, df: DataFrame, digest: Column, by: Sequence[str] = ()) -> Self:
        """Partition into equal-width ranges of a hexadecimal hash, without scanning the data."""
        prefix = conv(substring(digest, 1, 8), 16, 10).cast("long")
        range_id = shiftright(prefix * get_slice_count(df.sparkSession), 32)
        return cls.given(df, digest, range_id, by)

    def running_totals(
        self, amounts: Mapping[str, Column], firsts: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add each amount's running total (including ties) as NAME and group total as NAME_total.

        `firsts` adds values from the group's first row to all of its rows.
        """
        firsts = firsts or {}
        cumulative_window = _across_ranges_window()
        group_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        range_summary = (
            self._rows.groupBy(_GROUP_RANGE_COLUMN)
            .agg(
                *(
                    F.sum(amount.cast("long")).alias(name)
                    for name, amount in amounts.items()
                ),
                *(
                    min_by(value, _SORT_KEY_COLUMN).alias(name)
                    for name, value in firsts.items()
                ),
            )
            .select(
                _GROUP_RANGE_COLUMN,
                *(
                    (F.sum(name).over(cumulative_window) - col(name)).alias(f"_{name}")
                    for name in amounts
                ),
                *(
                    F.sum(name).over(group_window).alias(f"{name}_total")
                    for name in amounts
                ),
                *(first(name).over(cumulative_window).alias(name) for name in firsts),
            )
        )
        local_window = _within_range_window()
        local_totals = {
            name: F.sum(amount.cast("long")).over(local_window)
            for name, amount in amounts.items()
        }
        return (
            self._rows.withColumns(local_totals)
            .join(range_summary, _GROUP_RANGE_COLUMN)
            .withColumns({name: col(name) + col(f"_{name}") for name in amounts})
            .drop(
                _SORT_KEY_COLUMN, _GROUP_RANGE_COLUMN, *(f"_{name}" for name in amounts)
            )
        )

    def numbered(self, name: str) -> DataFrame:
        """Number the rows of each group from 1 as NAME, with the group's size as NAME_total."""
        return self.running_totals({name: lit(1)})

    def laid_end_to_end(
        self, name: str, size: Column, then_by: Sequence[Column] = ()
    ) -> DataFrame:
        """Add the exclusive prefix sum of `size` per group as NAME. `then_by` breaks ties."""
        size = size.cast("long")
        range_offsets = (
            self._rows.groupBy(_GROUP_RANGE_COLUMN)
            .agg(F.sum(size).alias(name))
            .select(
                _GROUP_RANGE_COLUMN,
                (F.sum(name).over(_across_ranges_window()) - col(name)).alias(
                    "_carried"
                ),
            )
        )
        local_window = (
            _within_range_window()
            .orderBy(_SORT_KEY_COLUMN, *then_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            self._rows.withColumn(name, F.sum(size).over(local_window) - size)
            .join(range_offsets, _GROUP_RANGE_COLUMN)
            .withColumn(name, col(name) + col("_carried"))
            .drop(_SORT_KEY_COLUMN, _GROUP_RANGE_COLUMN, "_carried")
        )

    def with_next(self, name: str, value: Column) -> Self:
        """Add the next row's `value`, or null on a group's last row. `value` must be non-null."""
        next_range_values = (
            self._rows.groupBy(_GROUP_RANGE_COLUMN)
            .agg(min_by(value, _SORT_KEY_COLUMN).alias("opening"))
            .select(
                _GROUP_RANGE_COLUMN,
                lead("opening").over(_across_ranges_window()).alias("_following"),
            )
        )
        df = (
            self._rows.withColumn(name, lead(value).over(_within_range_window()))
            .join(next_range_values, _GROUP_RANGE_COLUMN)
            .withColumn(name, coalesce(name, "_following"))
            .drop("_following")
        )
        return RangePartitionedRows(df)


def range_bucket_id(df: DataFrame, sort_key: Column) -> Column:
    """Return the range bucket ID of a numeric key. Buckets have roughly equal row counts."""
    n_buckets = get_slice_count(df.sparkSession)
    probabilities = [index / n_buckets for index in range(1, n_buckets)]
    keys = df.select(sort_key.cast("double").alias("key"))
    boundaries = sorted(
        set(keys.approxQuantile("key", probabilities, 0.25 / n_buckets))
    )
    return count_at_most(
        nested_literal(boundaries, "array<double>"),
        sort_key.cast("double"),
        len(boundaries),
    )


def _within_range_window() -> WindowSpec:
    return Window.partitionBy(_GROUP_RANGE_COLUMN).orderBy(_SORT_KEY_COLUMN)


def _across_ranges_window() -> WindowSpec:
    """Return a window across a group's ranges, for a summary with one row per range."""
    return Window.partitionBy(f"{_GROUP_RANGE_COLUMN}.group").orderBy(
        f"{_GROUP_RANGE_COLUMN}.range_id"
    )
