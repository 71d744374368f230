"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.experiments.datasets import (
    DevelopmentDataset,
    DatasetConfig,
    raw_features,
)
from stayrisk.experiments.holdout import build_cohort_features
from stayrisk.models.saved import LOGISTIC, RIDGE, SavedLinearModels
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.predictions import build_evaluation_cases, get_latest_scores
from stayrisk.sources.tables import read_table
from stayrisk.variables import Variables


def load_variables(spark: SparkSession, data_dir: str) -> Variables:
    """Load the configured variables from the variable catalog."""
    return Variables.from_catalog(read_table(spark, data_dir, "variable_catalog"))


def load_stays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the `measurements` and `outcomes` tables."""
    return read_table(spark, data_dir, "measurements"), read_table(
        spark, data_dir, "outcomes"
    )


def load_features(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """Load `outcomes` joined with each record's raw static features and time series maxima."""
    return raw_features(*load_stays(spark, data_dir))


def load_cohort_features(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """Load the same features as `load_features`, plus each record's cohort."""
    return build_cohort_features(*load_stays(spark, data_dir))


def load_development(
    spark: SparkSession, data_dir: str, scope: DatasetConfig = DatasetConfig()
) -> DevelopmentDataset:
    """Load the development dataset for a cohort and target, with an 80/20 train/test split."""
    return DevelopmentDataset.from_logs(*load_stays(spark, data_dir), scope)


def load_folded_development(
    spark: SparkSession, data_dir: str, scope: DatasetConfig = DatasetConfig()
) -> DevelopmentDataset:
    """Load the same dataset as `load_development`, with cross-validation folds assigned."""
    return DevelopmentDataset.from_logs(
        *load_stays(spark, data_dir), scope, folded=True
    )


def load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each external scorer's latest score per record, if valid, with the 30-day outcome."""
    latest_scores = get_latest_scores(read_table(spark, data_dir, "outside_scores"))
    return build_evaluation_cases(
        latest_scores, read_table(spark, data_dir, "outcomes")
    )


def load_linear_models(
    spark: SparkSession, data_dir: str, families: tuple[str, ...] = (LOGISTIC, RIDGE)
) -> SavedLinearModels:
    """Load the saved linear models of the given families."""
    models, terms = (
        read_table(spark, data_dir, name) for name in ("risk_models", "model_terms")
    )
    return SavedLinearModels(models, terms, families)
