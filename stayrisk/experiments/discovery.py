"""Train a model on all variables found in the logs, including unconfigured ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from stayrisk.experiments.datasets import (
    DevelopmentDataset,
    raw_features,
    discover_log_variables,
)
from stayrisk.functions.literals import small_table
from stayrisk.models.logistic import fit_logistic
from stayrisk.models.settings import Logistic
from stayrisk.operators.features import MAX_PREFIX
from stayrisk.operators.metrics import ranking_metrics

SCHEMA = (
    "is_static boolean, feature string, n_known bigint, fill double, lo double, hi double, "
    "coef double, test_auroc double"
)


def fit_on_discovered_features(
    measurements: DataFrame, records: DataFrame, setting: Logistic
) -> DataFrame:
    """Fit a model and return its test AUROC with each feature's raw statistics and coefficient.

    Features are reported under the variable names used in the logs.
    """
    variables = discover_log_variables(measurements, records)
    data = DevelopmentDataset.from_raw(
        raw_features(measurements, records, "max", variables).materialize()
    )
    model = fit_logistic(data.train, [setting])
    auroc = ranking_metrics(model.score(data.test)).first().auroc
    coefs = dict(zip(model.features, model.coefs[0, 0]))
    non_null_counts = dict(
        data.raw.cells().groupBy("feature").agg(count("value")).collect()
    )

    static_pairs = zip(variables.static, variables.static_columns)
    series_pairs = zip(variables.series, variables.series_stems)
    features = [(True, name, column) for name, column in static_pairs]
    features += [
        (False, MAX_PREFIX + name, MAX_PREFIX + stem) for name, stem in series_pairs
    ]
    scaler_stats = {
        column: bounds._asdict() for column, bounds in data.scaler.ranges.items()
    }
    rows = (
        {
            "is_static": is_static,
            "feature": name,
            "n_known": non_null_counts.get(column, 0),
            **scaler_stats.get(column, {}),
            "coef": coefs[column] + 0.0,
            "test_auroc": auroc,
        }
        for is_static, name, column in features
    )
    return small_table(measurements.sparkSession, rows, SCHEMA)
