"""Build modelling datasets from measurement logs and labels."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayrisk.functions.labels import IN_HOSPITAL_DEATH, TARGETS
from stayrisk.operators.cohorts import (
    COHORTS,
    select_cohort_members,
    select_labelled_records,
)
from stayrisk.operators.features import max_features, reset_max_features
from stayrisk.operators.joins import lookup_join
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.sampling import (
    FOLDS,
    TEST,
    TRAIN,
    sample_debug_records,
    with_folds,
    with_split,
)
from stayrisk.operators.scaling import Scaler, fit_scaler
from stayrisk.operators.windows import extract_window_features
from stayrisk.runtime import materialize
from stayrisk.variables import STANDARD_VARIABLES, Variables

FEATURE_SETS = ("max", "max_reset", "window")


def raw_features(
    measurements: DataFrame,
    records: DataFrame,
    feature_set: str = "max",
    variables: Variables = STANDARD_VARIABLES,
) -> FeatureMatrix:
    """Return one row per record with its original columns, `has_log` and unimputed features."""
    match feature_set:
        case "max":
            return max_features(measurements, variables).for_records(records)
        case "max_reset":
            return reset_max_features(measurements, variables).for_records(records)
        case "window":
            return extract_window_features(measurements, records, variables)
    raise ValueError(
        f"Unknown feature set {feature_set!r}; choose from {', '.join(FEATURE_SETS)}"
    )


def select_development_records(
    outcomes: DataFrame, target: str = IN_HOSPITAL_DEATH, folds: int | None = None
) -> DataFrame:
    """Return labelled records with `y`, `split` and, optionally, a `fold` within each split."""
    records = with_split(select_labelled_records(outcomes, target))
    return with_folds(materialize(records), folds, by=["split"]) if folds else records


def discover_log_variables(measurements: DataFrame, records: DataFrame) -> Variables:
    """Return all variables found in the logs of `records`, plus all configured time series."""
    record_ids = materialize(records.select("record_id"))
    discovered = Variables.from_logs(
        lookup_join(measurements, record_ids, ["record_id"], "left_semi")
    )
    return Variables(
        discovered.static,
        tuple(sorted({*discovered.series, *STANDARD_VARIABLES.series})),
    )


@dataclass(frozen=True)
class DatasetConfig:
    """The `cohort`, `target` and number of `folds` for an experiment.

    If `discover` is set, features are built from all logged variables, not just configured ones.
    """

    cohort: str = "all"
    target: str = IN_HOSPITAL_DEATH
    folds: int = FOLDS
    discover: bool = False

    def __post_init__(self) -> None:
        for name, choices in {
            "cohort": ("all", "debug", *COHORTS),
            "target": TARGETS,
        }.items():
            if (value := getattr(self, name)) not in choices:
                raise ValueError(
                    f"Unknown {name} {value!r}; choose from {', '.join(choices)}"
                )

    def members(self, outcomes: DataFrame) -> DataFrame:
        """Filter `outcomes` to the configured cohort."""
        match self.cohort:
            case "all":
                return outcomes
            case "debug":
                return materialize(sample_debug_records(outcomes))
        return materialize(
            select_cohort_members(outcomes, [self.cohort]).select(outcomes.columns)
        )


@dataclass(frozen=True)
class DevelopmentDataset:
    """Raw features for the output of `select_development_records`, with a scaler and fold count."""

    raw: FeatureMatrix
    scaler: Scaler
    folds: int = FOLDS

    @classmethod
    def from_raw(
        cls,
        raw: FeatureMatrix,
        imputation: str = "mean",
        scale_on_train: bool = False,
        folds: int = FOLDS,
    ) -> Self:
        """Fit the scaler on all records, or only on the training split if `scale_on_train`."""
        scaler_input = raw.where(col("split") == TRAIN) if scale_on_train else raw
        return cls(raw, fit_scaler(scaler_input, imputation), folds)

    @classmethod
    def from_logs(
        cls,
        measurements: DataFrame,
        outcomes: DataFrame,
        config: DatasetConfig = DatasetConfig(),
        folded: bool = False,
    ) -> Self:
        """Build the standard dataset of admission values and maxima for the configured target."""
        cohort_outcomes = config.members(outcomes)
        records = select_development_records(
            cohort_outcomes, config.target, config.folds if folded else None
        )
        variables = STANDARD_VARIABLES
        if config.discover:
            variables = discover_log_variables(
                measurements, select_labelled_records(cohort_outcomes, config.target)
            )
        raw = raw_features(measurements, records, "max", variables).materialize()
        return cls.from_raw(raw, folds=config.folds)

    @cached_property
    def scaled(self) -> FeatureMatrix:
        return self.scaler.apply(self.raw)

    @property
    def train(self) -> FeatureMatrix:
        return self.scaled.where(col("split") == TRAIN)

    @property
    def test(self) -> FeatureMatrix:
        return self.scaled.where(col("split") == TEST)
