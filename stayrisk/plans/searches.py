"""Cross-validation and hyperparameter tuning jobs."""

import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stayrisk.experiments import tuning
from stayrisk.experiments.datasets import DatasetConfig
from stayrisk.experiments.plan import DEFAULT_PLAN, Experiment, run_plan
from stayrisk.experiments.reports import DENSE_MODEL
from stayrisk.experiments.tuning import GAMMA_SEARCH, LOGISTIC_SEARCH, RBF_SEARCH
from stayrisk.models import selection
from stayrisk.models.settings import Grid, Logistic
from stayrisk.operators.metrics import validate_metric
from stayrisk.plans.inputs import load_folded_development, load_stays
from stayrisk.runtime import materialize, resolve_output_dir
from stayrisk.sources.tables import write_table
from stayrisk.sources.text_files import write_csv


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = DENSE_MODEL,
) -> DataFrame:
    """Return each metric's mean, min and max across five folds for the L2 logistic model."""
    return tuning.cross_validation(
        load_folded_development(spark, data_dir, scope), model
    )


def leak_free_cross_validate(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = DENSE_MODEL,
) -> DataFrame:
    """Cross-validate, refitting imputation and scaling on the training folds to avoid leakage."""
    return tuning.leak_free_fold_report(
        load_folded_development(spark, data_dir, scope), model
    )


def out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = DENSE_MODEL,
) -> DataFrame:
    """Write the out-of-fold score of each training record."""
    dataset = load_folded_development(spark, data_dir, scope)
    scored_df = selection.out_of_fold_scores(dataset.train, [model])
    output_df = scored_df.select("record_id", "fold", "y", "risk_score", "label")
    return write_table(
        output_df,
        f"{resolve_output_dir(spark, output_dir, 'scores')}/out_of_fold_scores",
    )


def select_logreg(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str = "auroc",
    scope: DatasetConfig = DatasetConfig(),
    grid: Grid = LOGISTIC_SEARCH,
) -> DataFrame:
    """Run or resume a grid search over penalty and C; return all results with the best flagged."""
    validate_metric(metric)
    progress_dir = f"{resolve_output_dir(spark, output_dir, 'search')}/logistic_search"
    dataset = load_folded_development(spark, data_dir, scope)
    return tuning.search(dataset, grid.settings(), metric, progress_dir).drop("setting")


def select_rbf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str = "auroc",
    scope: DatasetConfig = DatasetConfig(),
    grid: Grid = RBF_SEARCH,
) -> DataFrame:
    """Run or resume a grid search over the RBF model's C and gamma; return all results."""
    validate_metric(metric)
    progress_dir = f"{resolve_output_dir(spark, output_dir, 'search')}/rbf_search"
    dataset = load_folded_development(spark, data_dir, scope)
    return tuning.search(dataset, grid.settings(), metric, progress_dir).drop("setting")


def select_per_metric(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    grid: Grid = LOGISTIC_SEARCH,
) -> DataFrame:
    """Find the best logistic penalty and C for each of the seven metrics."""
    return tuning.best_per_metric(
        load_folded_development(spark, data_dir, scope), grid.settings()
    )


def rbf_gamma_sweep(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    grid: Grid = GAMMA_SEARCH,
) -> DataFrame:
    """Cross-validate the RBF model over six gamma values at C = 1."""
    dataset = load_folded_development(spark, data_dir, scope)
    return tuning.search(dataset, grid.settings()).drop("setting", "c")


def class_weight_search(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    weights: tuple[int, ...] = tuning.POSITIVE_CLASS_WEIGHTS,
) -> DataFrame:
    """Select the positive class weight by F1 and report each weight's specificity trade-off."""
    return tuning.death_weight_search(
        load_folded_development(spark, data_dir, scope), weights
    )


def tuned_logreg_report(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    grid: Grid = LOGISTIC_SEARCH,
) -> DataFrame:
    """Tune the logistic model by AUROC, refit it and return its test metrics."""
    return tuning.tuned_report(
        load_folded_development(spark, data_dir, scope), grid.settings()
    )


def tuned_rbf_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: DatasetConfig = DatasetConfig(),
    grid: Grid = RBF_SEARCH,
) -> DataFrame:
    """Tune the RBF model by AUROC, write the search results, refit and return the test metrics."""
    dataset = load_folded_development(spark, data_dir, scope)
    results = materialize(tuning.search(dataset, grid.settings()))
    job_dir = resolve_output_dir(spark, output_dir, "tuned_rbf")
    write_csv(results.drop("setting"), f"{job_dir}/rbf_grid.csv", ["c", "gamma"])
    return tuning.evaluate_best_setting(dataset, grid.settings(), results)


def run_experiment_plan(
    spark: SparkSession,
    data_dir: str,
    experiments: Sequence[Experiment] = DEFAULT_PLAN,
    plan_file: str | None = None,
) -> DataFrame:
    """Tune, refit and evaluate each experiment with its own cohort, target, grid and metric.

    `plan_file` overrides `experiments` with a JSON array of objects for `Experiment.from_options`.
    """
    if plan_file:
        experiments = list(
            map(Experiment.from_options, json.loads(Path(plan_file).read_text()))
        )
    return run_plan(*load_stays(spark, data_dir), experiments)
