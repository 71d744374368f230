"""Missing value imputation and min-max scaling, with separate fit and transform steps."""

from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    expr,
    get,
    lit,
    size,
)

from stayrisk.functions.literals import (
    nested_literal,
    small_table,
    sql_double,
    sql_name,
)
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.quantiles import compute_exact_summary

IMPUTATION_STRATEGIES = ("mean", "median")
SCALER_SCHEMA = "feature string, fill double, lo double, hi double"


class FeatureScalingParams(NamedTuple):
    """A feature's imputation value and the bounds that scale to 0 and 1."""

    fill: float
    lo: float
    hi: float


@dataclass(frozen=True)
class Scaler:
    """Fitted imputation and scaling parameters. Features that were all null have no entry."""

    ranges: Mapping[str, FeatureScalingParams]

    def fill(self, matrix: FeatureMatrix) -> FeatureMatrix:
        """Impute nulls without scaling. Features that were all null at fit time are unchanged."""
        return _transform_features(
            matrix, {name: self._filled(name) for name in matrix.features}
        )

    def apply(
        self, matrix: FeatureMatrix, shift_constants: bool = False
    ) -> FeatureMatrix:
        """Impute nulls and scale, without clipping.

        Features that were all null or constant at fit time become 0. With `shift_constants`, a
        constant feature becomes its offset from that constant instead.
        """
        scaled_exprs = {
            name: self._scaled(name, shift_constants) for name in matrix.features
        }
        return _transform_features(matrix, scaled_exprs)

    def parameters(self, name: str) -> tuple[float, float, float | None]:
        """Return a feature's fill value, lower bound and span (None if the feature scales to 0)."""
        fill, lo, hi = self.ranges.get(name, (0.0, 0.0, 0.0))
        return fill, lo, hi - lo or None

    def to_table(self, matrix: FeatureMatrix) -> DataFrame:
        """Serialize the scaler to a DataFrame with one row per feature of the matrix."""
        params_by_feature = {
            name: params._asdict() for name, params in self.ranges.items()
        }
        rows = (
            {"feature": name, **params_by_feature.get(name, {})}
            for name in matrix.features
        )
        return small_table(matrix.rows.sparkSession, rows, SCALER_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Restore a scaler from the output of `to_table`."""
        rows = table.where(col("fill").isNotNull()).collect()
        return cls(
            {
                row.feature: FeatureScalingParams(row.fill, row.lo, row.hi)
                for row in rows
            }
        )

    def _filled(self, name: str) -> str:
        if name not in self.ranges:
            return sql_name(name)
        return f"coalesce({sql_name(name)}, {sql_double(self.ranges[name].fill)})"

    def _scaled(self, name: str, shift_constants: bool) -> str:
        if name not in self.ranges:
            return "0D"
        _, lo, hi = self.ranges[name]
        if lo == hi and not shift_constants:
            return "0D"
        return f"({self._filled(name)} - {sql_double(lo)}) / {sql_double(hi - lo or 1)}"


def fit_scalers(
    matrix: FeatureMatrix,
    group: Column,
    groups: Sequence[Hashable],
    strategy: str = "mean",
) -> dict[Hashable, Scaler]:
    """Fit one scaler for each value of `group` in `groups`, all in the same pass."""
    if strategy not in IMPUTATION_STRATEGIES:
        raise ValueError(
            f"Unknown filling {strategy!r}; choose from {', '.join(IMPUTATION_STRATEGIES)}"
        )
    grouped = matrix.with_column("_group", group).where(col("_group").isin(*groups))
    params_by_group = {key: {} for key in groups}
    for key, feature, fill, lo, hi in (
        _compute_median_stats(grouped)
        if strategy == "median"
        else _compute_mean_stats(grouped)
    ):
        # Clamp, because a floating-point mean of equal values can fall just outside their range.
        params_by_group[key][feature] = FeatureScalingParams(
            min(max(fill, lo), hi), lo, hi
        )
    return {key: Scaler(params) for key, params in params_by_group.items()}


def fit_scaler(matrix: FeatureMatrix, strategy: str = "mean") -> Scaler:
    """Fit imputation values ('mean' or exact 'median') and scaling bounds on all rows."""
    return fit_scalers(matrix, lit(0), [0], strategy)[0]


def scale_within_groups(
    matrix: FeatureMatrix,
    group_col: str,
    groups: Sequence[Hashable],
    strategy: str = "mean",
) -> FeatureMatrix:
    """Impute and scale each group in `groups` using its own statistics."""
    return apply_group_scalers(
        matrix, group_col, fit_scalers(matrix, col(group_col), groups, strategy)
    )


def apply_group_scalers(
    matrix: FeatureMatrix, group_col: str, scalers: Mapping[Hashable, Scaler]
) -> FeatureMatrix:
    """Apply the scaler for each row's `group_col` value. Rows without a scaler are dropped."""
    group_params = [
        [value for name in matrix.features for value in scaler.parameters(name)]
        for scaler in scalers.values()
    ]
    group_position = array_position(lit(list(scalers)), col(group_col)).cast("int")
    row_params = get(
        nested_literal(group_params, "array<array<double>>"), group_position - 1
    )
    scaled_exprs = {}
    for index, name in enumerate(matrix.features):
        fill, lo, span = (f"_own[{3 * index + offset}]" for offset in range(3))
        scaled_exprs[name] = (
            f"coalesce((coalesce({sql_name(name)}, {fill}) - {lo}) / {span}, 0D)"
        )
    scaled = _transform_features(
        matrix.where(group_position > 0).with_column("_own", row_params), scaled_exprs
    )
    return scaled.with_rows(scaled.rows.drop("_own"))


def with_missing_count(matrix: FeatureMatrix) -> FeatureMatrix:
    """Add `n_missing`, the number of null features in each row."""
    n_missing = len(matrix.features) - size(array_compact(matrix.vector()))
    return matrix.with_column("n_missing", n_missing)


def _compute_mean_stats(matrix: FeatureMatrix) -> Iterator[tuple]:
    """Yield (group, feature, mean, min, max) from one aggregation, skipping all-null features."""
    columns = map(sql_name, matrix.features)
    stats_sql = ", ".join(
        f"array(avg({name}), min({name}), max({name}))" for name in columns
    )
    for key, statistics in (
        matrix.rows.groupBy("_group").agg(expr(f"array({stats_sql})")).collect()
    ):
        for feature, (mean, lo, hi) in zip(matrix.features, statistics):
            if mean is not None:
                yield key, feature, mean, lo, hi


def _compute_median_stats(matrix: FeatureMatrix) -> Iterable[tuple]:
    """Like `_compute_mean_stats`, but with exact medians. Unpivots in order to rank each feature."""
    non_null_cells = matrix.cells("_group").where(col("value").isNotNull())
    by = ["_group", "feature"]
    statistics = compute_exact_summary(non_null_cells, by, "value", {"median": 0.5})
    return statistics.select(*by, "median", "lo", "hi").collect()


def _transform_features(
    matrix: FeatureMatrix, expressions: Mapping[str, str]
) -> FeatureMatrix:
    features = (
        f"{expression} AS {sql_name(name)}" for name, expression in expressions.items()
    )
    return matrix.with_rows(
        matrix.rows.selectExpr(*map(sql_name, matrix.keys), *features)
    )
