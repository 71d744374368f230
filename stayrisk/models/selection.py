"""Cross-validation and grid search over rows with a `fold` column.

Each model is fitted once and each row is scored once per setting, regardless of how many metrics
are requested.
"""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)

from stayrisk.functions.literals import nested_literal, small_table
from stayrisk.models.landmarks import LandmarkModels, fit_rbf_ridge
from stayrisk.models.linear import LinearModels, fit_linear_ridge
from stayrisk.models.logistic import fit_logistic
from stayrisk.models.parts import UNPARTITIONED, ModelPartitioning
from stayrisk.models.settings import LinearRidge, Logistic, RbfRidge, Setting
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.metrics import (
    METRICS,
    validate_metric,
    build_metric_report,
    summarise_folds,
)
from stayrisk.operators.sampling import FOLDS
from stayrisk.sources.batches import BatchTable

FITTERS = {
    Logistic: fit_logistic,
    LinearRidge: fit_linear_ridge,
    RbfRidge: fit_rbf_ridge,
}

# Settings in a batch share passes over the data, but an interruption loses the whole batch.
SETTINGS_PER_SAVE = 10
PROGRESS_SCHEMA = (
    "data_id string, setting_id string, fold int, metric string, metric_value double"
)


def fit(
    matrix: FeatureMatrix,
    settings: Sequence[Setting],
    parts: ModelPartitioning = UNPARTITIONED,
) -> LinearModels | LandmarkModels:
    """Fit settings of one model family together."""
    return FITTERS[_get_model_family(settings)](matrix, settings, parts)


def describe_settings(spark: SparkSession, settings: Sequence[Setting]) -> DataFrame:
    """Return one row per `setting` index with the hyperparameters shown in reports."""
    rows = (
        {"setting": index, **asdict(setting)} for index, setting in enumerate(settings)
    )
    return small_table(
        spark, rows, f"setting int, {_get_model_family(settings).reported_as}"
    )


def out_of_fold_scores(
    matrix: FeatureMatrix, settings: Sequence[Setting], folds: int = FOLDS
) -> DataFrame:
    """For each `setting`, score every row using the model fitted with that row's fold held out."""
    return fit(matrix, settings, ModelPartitioning.held_out_folds(folds)).score(matrix)


def fold_report(
    matrix: FeatureMatrix, settings: Sequence[Setting], folds: int = FOLDS
) -> DataFrame:
    """Compute all metrics for each `setting` and non-empty `fold`."""
    return build_metric_report(
        out_of_fold_scores(matrix, settings, folds), ["setting", "fold"]
    )


def grid_search(
    matrix: FeatureMatrix,
    settings: Sequence[Setting],
    metrics: Sequence[str] = METRICS,
    folds: int = FOLDS,
    progress_dir: str | None = None,
) -> DataFrame:
    """Return hyperparameters, `cv_mean`, `cv_min`, `cv_max` and `is_best` per setting and metric.

    Ties go to the earliest setting. With `progress_dir`, fold results are checkpointed as settings
    complete, and a later search over the same data fits only the remaining settings.
    """
    for metric in metrics:
        validate_metric(metric)
    settings_df = describe_settings(matrix.rows.sparkSession, settings)
    grid = settings_df.withColumn("metric", explode(lit(list(metrics))))
    if progress_dir:
        report = _resume_fold_report(matrix, settings, folds, progress_dir)
    else:
        report = fold_report(matrix, settings, folds)
    summary = grid.join(
        summarise_folds(report, ["setting"], "cv"), ["setting", "metric"], "left"
    )
    rank = row_number().over(
        Window.partitionBy("metric").orderBy(desc("cv_mean"), "setting")
    )
    return summary.withColumns(
        {
            "n_folds": zeroifnull("n_folds"),
            "is_best": (rank == 1) & col("cv_mean").isNotNull(),
        }
    )


def select_best_setting(
    results: DataFrame, settings: Sequence[Setting]
) -> tuple[Setting, float | None]:
    """Return the best setting and its `cv_mean` from a single-metric search.

    Falls back to the first setting and None if no fold produced a metric value.
    """
    best = results.where("is_best").first()
    return (settings[best.setting], best.cv_mean) if best else (settings[0], None)


def _get_model_family(settings: Sequence[Setting]) -> type:
    families = {type(setting) for setting in settings}
    if len(families) != 1:
        raise ValueError("Give one or more settings, all of the same model family")
    return families.pop()


def _resume_fold_report(
    matrix: FeatureMatrix, settings: Sequence[Setting], folds: int, progress_dir: str
) -> DataFrame:
    progress_table = BatchTable(matrix.rows.sparkSession, progress_dir, PROGRESS_SCHEMA)
    data_id = _compute_fingerprint(matrix, folds)

    def read_saved_results() -> DataFrame:
        return progress_table.read().where(col("data_id") == data_id)

    def build_setting_ids(selected_settings: Sequence[Setting]) -> Column:
        return nested_literal(
            [repr(setting) for setting in selected_settings], "array<string>"
        )

    completed_ids = {
        row.setting_id
        for row in read_saved_results().select("setting_id").distinct().collect()
    }
    pending_settings = [
        setting
        for setting in dict.fromkeys(settings)
        if repr(setting) not in completed_ids
    ]
    # Sort by gamma, since kernel settings with the same gamma share most of their computation.
    pending_settings.sort(key=lambda setting: getattr(setting, "gamma", 0))
    for batch in batched(pending_settings, SETTINGS_PER_SAVE):
        id_columns = {
            "data_id": lit(data_id),
            "setting_id": get(build_setting_ids(batch), "setting"),
        }
        results = (
            fold_report(matrix, batch, folds).withColumns(id_columns).drop("setting")
        )
        progress_table.write(progress_table.next_batch(), results)
    return read_saved_results().withColumn(
        "setting", array_position(build_setting_ids(settings), col("setting_id")) - 1
    )


def _compute_fingerprint(matrix: FeatureMatrix, folds: int) -> str:
    """Fingerprint the dataset so that results saved for different data are never reused.

    Casting to single precision drops the low-order bits of a mean, which vary with summation order.
    """
    row_hash = xxhash64("record_id", "y", "fold", matrix.vector().cast("array<float>"))
    n_rows, digest = matrix.rows.agg(count("*"), bit_xor(row_hash)).first()
    return f"{folds}:{n_rows}:{digest}"
