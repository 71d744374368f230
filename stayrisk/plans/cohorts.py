"""Jobs that divide the outcomes table into cohorts, samples, splits and folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stayrisk.functions.labels import IN_HOSPITAL_DEATH, MORTALITY_30D, valid_class
from stayrisk.operators import cohorts, sampling
from stayrisk.operators.joins import lookup_join
from stayrisk.operators.lines import nullify_unknown_readings
from stayrisk.plans.inputs import load_stays
from stayrisk.runtime import materialize, resolve_output_dir
from stayrisk.sources.tables import read_table, write_table


def select_cohort(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(cohorts.COHORTS)
) -> DataFrame:
    """Return the members of the named cohorts with their position in each cohort."""
    members = cohorts.select_cohort_members(
        read_table(spark, data_dir, "outcomes"), names
    )
    return members.select("cohort", "record_id", "cohort_pos")


def sample_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 of the first 2,000 records in the outcomes table."""
    return sampling.sample_debug_records(read_table(spark, data_dir, "outcomes"))


def cohort_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write measurements partitioned by cohort, with the target for training records only."""
    lines, outcomes = load_stays(spark, data_dir)
    target = when(col("cohort") == cohorts.TRAINING, valid_class(MORTALITY_30D))
    members = cohorts.with_cohort(outcomes).select(
        "record_id", "cohort", target.alias("y")
    )
    cleaned_lines = nullify_unknown_readings(lines).drop("loaded_at")
    cohort_lines = lookup_join(
        cleaned_lines, materialize(members), ["record_id"], distinct=True
    )
    measurements = cohort_lines.select(
        "record_id", "pos", "cohort", "elapsed", "var_name", "reading", "y"
    )
    output_path = resolve_output_dir(spark, output_dir, "cohorts")
    return write_table(measurements, f"{output_path}/cohort_measurements", "cohort")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 80/20 train/test split, exactly stratified by 30-day mortality."""
    records = cohorts.select_labelled_records(
        read_table(spark, data_dir, "outcomes"), MORTALITY_30D
    )
    return sampling.with_split(records).select("record_id", "y", "split")


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance in-hospital deaths and survivors by undersampling the majority class."""
    records = cohorts.select_labelled_records(
        read_table(spark, data_dir, "outcomes"), IN_HOSPITAL_DEATH
    )
    return sampling.undersample(records).select("record_id", "y", "row_ord")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five unshuffled folds, stratified by in-hospital death."""
    records = cohorts.select_labelled_records(
        read_table(spark, data_dir, "outcomes"), IN_HOSPITAL_DEATH
    )
    return sampling.with_folds(records).select("record_id", "y", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for each target in the training cohort."""
    training = cohorts.select_cohort_members(
        read_table(spark, data_dir, "outcomes"), [cohorts.TRAINING]
    )
    return cohorts.compute_balanced_weights(
        cohorts.explode_targets(training), ["target"]
    )
