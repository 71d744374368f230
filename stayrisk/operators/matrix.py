"""A DataFrame wrapper that tracks which columns are features and which are keys."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode

from stayrisk.functions.literals import nested_literal, small_table, sql_name
from stayrisk.runtime import materialize


@dataclass(frozen=True)
class FeatureMatrix:
    """One row per record, with one numeric column per feature and any other columns as keys."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def keyed_by(cls, df: DataFrame, *keys: str) -> Self:
        """Treat all columns except `keys` as features, sorted by name in code-point order."""
        return cls(df, tuple(sorted(set(df.columns) - set(keys))))

    @property
    def keys(self) -> list[str]:
        """The names of the non-feature columns, such as IDs, labels and cohorts."""
        return [name for name in self.rows.columns if name not in self.features]

    def with_rows(self, df: DataFrame) -> Self:
        return replace(self, rows=df)

    def with_column(self, name: str, value: Column) -> Self:
        return self.with_rows(self.rows.withColumn(name, value))

    def where(self, condition: Column) -> Self:
        return self.with_rows(self.rows.where(condition))

    def materialize(self) -> Self:
        return self.with_rows(materialize(self.rows))

    def for_records(self, records: DataFrame) -> Self:
        """Left join the features onto `records` and add `has_log`. If false, features are null."""
        joined = records.join(
            self.rows.withColumn("has_log", lit(True)), "record_id", "left"
        )
        return self.with_rows(joined.withColumn("has_log", col("has_log").isNotNull()))

    def table(self, *keys: str) -> DataFrame:
        """Select the given keys followed by the feature columns."""
        return self.rows.selectExpr(*keys, *map(sql_name, self.features))

    def vector(self) -> Column:
        """Return the features as a single `array<double>` column."""
        return expr(
            f"CAST(array({', '.join(map(sql_name, self.features))}) AS array<double>)"
        )

    def cells(self, *keys: str) -> DataFrame:
        """Unpivot to long format (the given keys, `feature` and `value`), keeping nulls."""
        exploded = self.rows.select(
            *keys, posexplode(self.vector()).alias("slot", "value")
        )
        feature_name = get(nested_literal(self.features, "array<string>"), "slot")
        return exploded.select(*keys, feature_name.alias("feature"), "value")

    def feature_list(self) -> DataFrame:
        """Return the feature names as a single-column DataFrame."""
        feature_rows = ({"feature": name} for name in self.features)
        return small_table(self.rows.sparkSession, feature_rows, "feature string")
