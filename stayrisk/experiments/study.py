"""Run the full study as a single resumable job."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from stayrisk.experiments import coefficients, reports, tuning
from stayrisk.experiments.datasets import (
    DevelopmentDataset,
    select_development_records,
    raw_features,
)
from stayrisk.experiments.holdout import PREDICTION_FILE, predict_holdout, scale_cohorts
from stayrisk.functions.literals import small_table
from stayrisk.operators.cohorts import select_cohort_members, with_cohort
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.sampling import FOLDS
from stayrisk.runtime import map_concurrently, materialize
from stayrisk.sources.batches import read_or_build_table
from stayrisk.sources.filesystem import FileSystem, escape_glob
from stayrisk.sources.text_files import write_csv
from stayrisk.variables import STANDARD_VARIABLES, Variables

logger = logging.getLogger(__name__)

STATUS_SCHEMA = "step string, status string, report string, n_rows bigint"


class PreparedData(NamedTuple):
    """Raw features for all records, keyed by feature set, and the standard development dataset."""

    raw_sets: Mapping[str, FeatureMatrix]
    development: DevelopmentDataset


class Step(NamedTuple):
    """A study step, considered complete once its `report` file exists in the study folder."""

    name: str
    report: str
    write: Callable[[PreparedData], None]


@dataclass(frozen=True)
class Study:
    """Prepares the data once, runs every experiment and writes one CSV report for each.

    Prepared tables, grid search checkpoints and reports are persisted in `folder`. Reports are
    written atomically, so a rerun only executes unfinished work. Reusing a folder with different
    inputs or options raises an error. `cohort` filters the records used for the experiments, but
    not for hold-out scoring.
    """

    lines: DataFrame
    outcomes: DataFrame
    folder: str
    variables: Variables = STANDARD_VARIABLES
    cohort: str | None = None

    def run(self, only: Collection[str] = ()) -> DataFrame:
        """Run pending steps, limited to `only` if given, and return each selected step's status."""
        chains = self._chains()
        step_names = [step.name for chain in chains for step in chain]
        if unknown := sorted(set(only) - set(step_names)):
            raise ValueError(
                f"Unknown step {unknown[0]!r}; choose from {', '.join(step_names)}"
            )
        selected_steps = [
            step
            for chain in chains
            for step in chain
            if step.name in (only or step_names)
        ]

        self._claim_folder()
        pending_steps = [step for step in selected_steps if not self._is_finished(step)]
        if pending_steps:
            pending_chains = (
                [step for step in chain if step in pending_steps] for chain in chains
            )
            map_concurrently(partial(_run_steps, self._prepare()), pending_chains)

        statuses = (
            {
                "step": step.name,
                "status": "done" if step in pending_steps else "skipped",
                "report": step.report,
                "n_rows": n_rows,
            }
            for step, n_rows in zip(
                selected_steps, map_concurrently(self._count_rows, selected_steps)
            )
        )
        return small_table(self._spark, statuses, STATUS_SCHEMA)

    def _claim_folder(self) -> None:
        """Save the options and input checksums on the first run, and validate them on reruns."""
        fingerprint = {
            "measurements": _hash_rows(self.lines),
            "outcomes": _hash_rows(self.outcomes),
            "variables": repr(self.variables),
            "cohort": self.cohort,
        }
        schema = ", ".join(f"{name} string" for name in fingerprint)
        build = partial(small_table, self._spark, [fingerprint], schema)
        saved_fingerprint = read_or_build_table(
            self._spark, self._path("data/inputs"), build
        ).first()
        if changed := [
            name
            for name, value in fingerprint.items()
            if saved_fingerprint[name] != value
        ]:
            raise ValueError(
                f"{self.folder} holds a study with different {' and '.join(changed)}"
            )

    def _chains(self) -> list[list[Step]]:
        """Group the steps into chains that run concurrently.

        Steps within a chain run sequentially because they share a grid search checkpoint.
        """
        logistic_kwargs = {
            "grid": tuning.LOGISTIC_GRID,
            "progress_dir": self._path("searches/logistic"),
        }
        logistic_steps = [
            self._experiment(
                "select_logreg", partial(tuning.search, **logistic_kwargs)
            ),
            self._experiment(
                "select_per_metric", partial(tuning.best_per_metric, **logistic_kwargs)
            ),
            self._experiment(
                "tuned_logreg_report", partial(tuning.tuned_report, **logistic_kwargs)
            ),
        ]
        rbf_kwargs = {
            "grid": tuning.RBF_SEARCH.settings(),
            "progress_dir": self._path("searches/rbf"),
        }
        sweep_kwargs = rbf_kwargs | {"grid": tuning.GAMMA_SEARCH.settings()}
        rbf_steps = [
            self._experiment("select_rbf", partial(tuning.search, **rbf_kwargs)),
            self._experiment("rbf_gamma_sweep", partial(tuning.search, **sweep_kwargs)),
            self._experiment(
                "tuned_rbf_report", partial(tuning.tuned_report, **rbf_kwargs)
            ),
        ]
        independent_steps = [
            self._experiment("holdout_report", reports.model_report),
            self._report("compare_feature_sets", _compare_feature_sets),
            self._holdout("score_heldout", "max", "mean"),
            self._holdout("score_heldout_windowed", "window", "median"),
            self._experiment("feature_summary", reports.spread_report),
            self._experiment("cross_validate", tuning.cross_validation),
            self._experiment("leak_free_cross_validate", tuning.leak_free_fold_report),
            self._experiment("class_weight_search", tuning.death_weight_search),
            self._experiment("class_weight_report", reports.weighting_report),
            self._experiment("weighted_roc_report", reports.roc_report),
            self._experiment("undersampled_report", reports.undersampling_report),
            self._experiment("compare_models", reports.family_report),
            self._experiment("per_icu_models", reports.care_unit_report),
            self._experiment("sparsity_path", coefficients.sparsity),
            self._experiment("top_coefficients", coefficients.extreme_coefficients),
            self._experiment("coefficient_stability", coefficients.stability),
        ]
        return [rbf_steps, logistic_steps, *([step] for step in independent_steps)]

    def _report(self, name: str, compute: Callable[[PreparedData], DataFrame]) -> Step:
        report_path = f"reports/{name}.csv"

        def write(prepared: PreparedData) -> None:
            rows = materialize(compute(prepared).drop("setting"))
            write_csv(rows, self._path(report_path), order_by=rows.columns)

        return Step(name, report_path, write)

    def _experiment(
        self, name: str, compute: Callable[[DevelopmentDataset], DataFrame]
    ) -> Step:
        return self._report(name, lambda prepared: compute(prepared.development))

    def _holdout(self, name: str, feature_set: str, filling: str) -> Step:
        def write(prepared: PreparedData) -> None:
            scaled = scale_cohorts(prepared.raw_sets[feature_set], filling)
            predict_holdout(scaled, self._path(name))

        return Step(name, f"{name}/{PREDICTION_FILE}", write)

    def _prepare(self) -> PreparedData:
        records = read_or_build_table(
            self._spark, self._path("data/records"), self._list_records
        )

        def read_or_build_features(name: str) -> FeatureMatrix:
            rows = read_or_build_table(
                self._spark,
                self._path(f"data/{name}_features"),
                lambda: raw_features(self.lines, records, name, self.variables).rows,
            )
            return FeatureMatrix.keyed_by(rows, *records.columns, "has_log")

        names = reports.COMPARED_FEATURE_SETS
        feature_sets = dict(zip(names, map_concurrently(read_or_build_features, names)))
        return PreparedData(
            feature_sets,
            DevelopmentDataset.from_raw(_filter_labelled(feature_sets["max"])),
        )

    def _list_records(self) -> DataFrame:
        """Return all records with `cohort`, plus `y`, `split` and `fold` if used in experiments."""
        cohort_outcomes = (
            select_cohort_members(self.outcomes, [self.cohort])
            if self.cohort
            else self.outcomes
        )
        split_assignments = select_development_records(
            cohort_outcomes, folds=FOLDS
        ).select("record_id", "y", "split", "fold")
        return with_cohort(self.outcomes).join(split_assignments, "record_id", "left")

    def _is_finished(self, step: Step) -> bool:
        return FileSystem(self._spark, self.folder).has_content(self._path(step.report))

    def _count_rows(self, step: Step) -> int:
        return self._spark.read.text(escape_glob(self._path(step.report))).count() - 1

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def _spark(self) -> SparkSession:
        return self.lines.sparkSession


def _hash_rows(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    hash_sum = F.sum(xxhash64(*rows.columns).cast("decimal(20)"))
    return "{}:{}".format(*rows.agg(count("*"), hash_sum).first())


def _run_steps(prepared: PreparedData, chain: list[Step]) -> None:
    for step in chain:
        step.write(prepared)
        logger.info("Finished %s", step.name)


def _compare_feature_sets(prepared: PreparedData) -> DataFrame:
    feature_sets = {
        name: _filter_labelled(raw) for name, raw in prepared.raw_sets.items()
    }
    return reports.feature_set_report(feature_sets)


def _filter_labelled(raw: FeatureMatrix) -> FeatureMatrix:
    return raw.where(col("y").isNotNull())
