"""Run user-defined experiments: tune by cross-validation, refit and evaluate on the test split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame

from stayrisk.experiments import tuning
from stayrisk.experiments.datasets import DevelopmentDataset, DatasetConfig
from stayrisk.experiments.reports import model_report
from stayrisk.functions.labels import MORTALITY_30D
from stayrisk.functions.literals import small_table
from stayrisk.models.settings import Grid
from stayrisk.operators.cohorts import TRAINING
from stayrisk.operators.metrics import validate_metric
from stayrisk.runtime import map_concurrently

RESULT_SCHEMA = (
    "experiment string, setting_no int, c double, gamma double, cv_mean double, is_best boolean, "
    "test_value double"
)


@dataclass(frozen=True)
class Experiment:
    """An experiment's dataset config, hyperparameter grid and model selection metric."""

    name: str
    scope: DatasetConfig = DatasetConfig()
    grid: Grid = Grid()
    metric: str = "auroc"

    def __post_init__(self) -> None:
        validate_metric(self.metric)

    @classmethod
    def from_options(cls, options: Mapping[str, Any]) -> Self:
        """Build from a flat mapping (e.g. a JSON object) of experiment, dataset and grid fields."""
        kwargs = {
            name: tuple(v) if isinstance(v, list) else v for name, v in options.items()
        }
        dataset_config, grid = (
            config_cls(
                **{
                    field.name: kwargs.pop(field.name)
                    for field in fields(config_cls)
                    if field.name in kwargs
                }
            )
            for config_cls in (DatasetConfig, Grid)
        )
        return cls(scope=dataset_config, grid=grid, **kwargs)


DEFAULT_PLAN = (
    Experiment(
        "sparse",
        DatasetConfig(folds=10),
        Grid(c_values=(0.1, 1, 10), penalties=("l1",)),
        "average_precision",
    ),
    Experiment(
        "weighted",
        DatasetConfig(TRAINING, MORTALITY_30D, folds=3),
        Grid(c_values=(0.01, 1, 100), penalties=("l2",), class_weight=(1, 5)),
        "f1_score",
    ),
    Experiment(
        "kernel",
        DatasetConfig(target=MORTALITY_30D),
        Grid("rbf", (0.1, 1), gammas=(0.01, 0.1)),
    ),
)


def run_plan(
    lines: DataFrame, outcomes: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Return one row per experiment and setting, with `test_value` only for each best setting."""
    if len({experiment.name for experiment in experiments}) < len(experiments):
        raise ValueError("Every experiment needs a name of its own")
    results = map_concurrently(partial(_run_experiment, lines, outcomes), experiments)
    return small_table(
        lines.sparkSession, (row for rows in results for row in rows), RESULT_SCHEMA
    )


def _run_experiment(
    lines: DataFrame, outcomes: DataFrame, experiment: Experiment
) -> list[dict[str, Any]]:
    data = DevelopmentDataset.from_logs(lines, outcomes, experiment.scope, folded=True)
    settings = experiment.grid.settings()
    cv_results = tuning.search(data, settings, experiment.metric).collect()
    best_index = next((row.setting for row in cv_results if row.is_best), 0)
    test_metrics = dict(model_report(data, settings[best_index]).collect())
    return [
        {
            **row.asDict(),
            "experiment": experiment.name,
            "setting_no": row.setting + 1,
            "is_best": row.setting == best_index,
            "test_value": (
                test_metrics[experiment.metric] if row.setting == best_index else None
            ),
        }
        for row in cv_results
    ]
