"""Cross-validation and hyperparameter tuning experiments. Training records must have folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, get, lit, struct, when
from pyspark.sql.types import StructType

from stayrisk.experiments.datasets import DevelopmentDataset
from stayrisk.experiments.reports import DENSE_MODEL, model_report
from stayrisk.models.parts import ModelPartitioning
from stayrisk.models.selection import select_best_setting, fit, grid_search
from stayrisk.models.settings import Grid, Logistic, Setting
from stayrisk.operators.joins import union_all
from stayrisk.operators.metrics import build_metric_report
from stayrisk.operators.sampling import TRAIN
from stayrisk.operators.scaling import fit_scalers

# Hyperparameter grids. Ties are broken in favour of the earlier setting.
LOGISTIC_SEARCH = Grid("logistic")
RBF_SEARCH = Grid("rbf", c_values=(0.01, 0.1, 1.0, 10.0, 100.0))
GAMMA_SEARCH = Grid("rbf", c_values=(1.0,), gammas=(0.001, 0.01, 0.1, 1.0, 10.0, 100.0))
LOGISTIC_GRID = LOGISTIC_SEARCH.settings()
POSITIVE_CLASS_WEIGHTS = (1, 2, 5, 10, 20, 50)

CV_COLUMNS = ("cv_mean", "cv_min", "cv_max")


def cross_validation(
    data: DevelopmentDataset, setting: Setting = DENSE_MODEL
) -> DataFrame:
    """Cross-validate one model and return each metric's mean, min and max across folds."""
    results = grid_search(data.train, [setting], folds=data.folds)
    return results.select("metric", *CV_COLUMNS, "n_folds")


def search(
    data: DevelopmentDataset,
    grid: Sequence[Setting],
    metric: str = "auroc",
    progress_dir: str | None = None,
) -> DataFrame:
    """Run a grid search on one metric.

    Returns each `setting` with its parameters, fold statistics and an `is_best` flag.
    """
    results = grid_search(data.train, grid, [metric], data.folds, progress_dir)
    return results.drop("metric", "n_folds")


def best_per_metric(
    data: DevelopmentDataset,
    grid: Sequence[Logistic] = LOGISTIC_GRID,
    progress_dir: str | None = None,
) -> DataFrame:
    """Return the best setting for each metric, or nulls if no fold produced a value for it."""
    best_setting = struct("c", "penalty", *CV_COLUMNS)
    return (
        grid_search(data.train, grid, folds=data.folds, progress_dir=progress_dir)
        .groupBy("metric")
        .agg(F.max(when(col("is_best"), best_setting)).alias("winner"))
        .select("metric", "winner.*")
    )


def evaluate_best_setting(
    data: DevelopmentDataset, grid: Sequence[Setting], results: DataFrame
) -> DataFrame:
    """Refit the best setting from an AUROC `search`.

    Returns its test metrics, parameters and mean cross-validation AUROC.
    """
    best_setting, cv_auroc = select_best_setting(results, grid)
    parameters = {
        field.name: lit(getattr(best_setting, field.name)).cast(field.dataType)
        for field in StructType.fromDDL(best_setting.reported_as)
    }
    report = model_report(data, best_setting).withColumns(
        dict(sorted(parameters.items()))
    )
    return report.withColumn("cv_auroc", lit(cv_auroc).cast("double"))


def tuned_report(
    data: DevelopmentDataset, grid: Sequence[Setting], progress_dir: str | None = None
) -> DataFrame:
    """Run a grid search on AUROC and return the report from `evaluate_best_setting`."""
    return evaluate_best_setting(
        data, grid, search(data, grid, progress_dir=progress_dir)
    )


def death_weight_search(
    data: DevelopmentDataset, weights: Sequence[int] = POSITIVE_CLASS_WEIGHTS
) -> DataFrame:
    """Return mean F1, sensitivity and specificity per positive class weight; flag the best F1."""
    metrics = ["f1_score", "sensitivity", "specificity"]
    grid = [Logistic(class_weight=(1, weight)) for weight in weights]
    metric = col("metric")
    return (
        grid_search(data.train, grid, metrics, data.folds)
        .groupBy(get(lit(list(weights)), "setting").alias("positive_weight"))
        .agg(
            *(
                F.max(when(metric == name, col("cv_mean"))).alias(name)
                for name in metrics
            ),
            bool_or(col("is_best") & (metric == "f1_score")).alias("is_best"),
        )
    )


def leak_free_fold_report(
    data: DevelopmentDataset, setting: Setting = DENSE_MODEL, filling: str = "mean"
) -> DataFrame:
    """Return all metrics per `fold`, with imputation and scaling fitted on the other folds only."""
    train = data.raw.where(col("split") == TRAIN)
    fold_ids = list(range(data.folds))
    held_out = col("held_out")
    is_validation = col("fold") == held_out

    replicated = train.with_column("held_out", explode(lit(fold_ids)))
    scalers = fit_scalers(replicated.where(~is_validation), held_out, fold_ids, filling)
    scaled = (
        scalers[fold].apply(train).with_column("held_out", lit(fold))
        for fold in fold_ids
    )
    all_folds = train.with_rows(union_all(fold_data.rows for fold_data in scaled))

    models = fit(
        all_folds.where(~is_validation),
        [setting],
        ModelPartitioning("held_out", tuple(fold_ids)),
    )
    return build_metric_report(models.score(all_folds.where(is_validation)), ["fold"])
