"""A persisted table of per-record maxima, refreshed incrementally by load month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from stayrisk.functions.literals import small_table
from stayrisk.functions.times import month_start
from stayrisk.operators.features import MAX_PREFIX
from stayrisk.operators.lines import line_bitmask, filter_series_lines, stretch
from stayrisk.sources.batches import BATCH, BatchTable, UpsertTable
from stayrisk.variables import STANDARD_VARIABLES, Variables

KEY = ("record_id", "feature")
SCHEMA = (
    "record_id bigint, feature string, max_value double, n_readings bigint, first_month date, "
    "changed_month date"
)
COMMIT_LOG_SCHEMA = "month date, rows_so_far bigint"


class MaximaStore:
    """Stores the maximum, reading count, and first and last-changed months per record and series.

    Each month is one table batch, so upserting it and marking it as applied are a single step.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        variables: Variables = STANDARD_VARIABLES,
    ) -> None:
        self._table = UpsertTable(spark, folder, SCHEMA, KEY)
        self._ledger = BatchTable(spark, f"{folder}/ledger", COMMIT_LOG_SCHEMA)
        self._variables = variables

    def read(self) -> DataFrame:
        return self._table.read()

    def applied_months(self) -> list[date]:
        return [date(*divmod(batch_no, 100), 1) for batch_no in self._table.batches()]

    def refresh(self, measurements: DataFrame) -> None:
        """Apply months in order, starting from the earliest month whose loads have changed.

        The commit log records each month's cumulative row count at the time it was applied.
        A late-arriving file changes that count for its own month and all later months, so an
        interrupted refresh can resume safely. Only `loaded_at` is read for unchanged months.
        """
        counts = measurements.groupBy(month_start("loaded_at")).count().collect()
        counts_by_month = dict.fromkeys(self.applied_months(), 0) | dict(counts)
        committed_totals = dict(self._ledger.read().drop(BATCH).collect())
        running_total = 0
        for month, count in sorted(counts_by_month.items()):
            running_total += count
            if committed_totals.get(month) != running_total:
                self._upsert(measurements, month)
                entry = {"month": month.isoformat(), "rows_so_far": running_total}
                commit_df = small_table(
                    measurements.sparkSession, [entry], COMMIT_LOG_SCHEMA
                )
                self._ledger.write(_month_to_batch_no(month), commit_df)

    def apply_month(self, measurements: DataFrame, month: date) -> None:
        """Upsert one month's loads. No-op if both it and a later month are already applied."""
        applied = self.applied_months()
        if applied and month < applied[-1]:
            if month not in applied:
                raise ValueError(
                    f"{month:%Y-%m} cannot be applied after {applied[-1]:%Y-%m}"
                )
        else:
            self._upsert(measurements, month)

    def _upsert(self, measurements: DataFrame, month: date) -> None:
        batch_no = _month_to_batch_no(month)
        monthly_maxima = self._month_alone(measurements, lit(month))
        existing = self._table.read(before=batch_no).select(
            *KEY, struct("*").alias("old")
        )
        old = col("old")
        is_unchanged = old.max_value >= col("max_value")
        merged = monthly_maxima.join(existing, list(KEY), "left").select(
            *KEY,
            greatest("max_value", old.max_value).alias("max_value"),
            (col("n_readings") + zeroifnull(old.n_readings)).alias("n_readings"),
            coalesce(old.first_month, lit(month)).alias("first_month"),
            when(is_unchanged, old.changed_month)
            .otherwise(lit(month))
            .alias("changed_month"),
        )
        self._table.upsert(batch_no, merged, compact=False)

    def _month_alone(self, measurements: DataFrame, month: Column) -> DataFrame:
        loaded_at = col("loaded_at")
        in_month = (loaded_at >= _start_of_day(month)) & (
            loaded_at < _start_of_day(add_months(month, 1))
        )
        return (
            filter_series_lines(measurements.where(in_month), self._variables)
            .where(col("reading").isNotNull())
            .groupBy("record_id", "var_name", stretch())
            .agg(
                F.max("reading").alias("max_value"),
                bit_or(line_bitmask()).alias("lines"),
            )
            .groupBy("record_id", concat(lit(MAX_PREFIX), "var_name").alias("feature"))
            .agg(
                F.max("max_value").alias("max_value"),
                F.sum(bit_count("lines")).alias("n_readings"),
            )
        )


def _month_to_batch_no(month: date) -> int:
    return 100 * month.year + month.month


def _start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")
