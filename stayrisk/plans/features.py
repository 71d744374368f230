"""Jobs that extract raw features from measurement logs."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.functions.labels import MORTALITY_30D
from stayrisk.operators import features
from stayrisk.operators.cohorts import select_labelled_records
from stayrisk.operators.windows import compute_window_statistics
from stayrisk.plans.inputs import load_features, load_stays, load_variables
from stayrisk.sources.tables import read_table
from stayrisk.variables import CARE_UNIT_VARIABLE, Variables


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of static features and time series maxima per record in `outcomes`."""
    return load_features(spark, data_dir).table("record_id")


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission values per record in `outcomes`, reading only each log's static block."""
    measurements, outcomes = load_stays(spark, data_dir)
    return (
        features.static_features(measurements).for_records(outcomes).table("record_id")
    )


def max_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time series maxima for every record with a log, even if not in `outcomes`."""
    measurements = read_table(spark, data_dir, "measurements")
    return features.max_features(measurements, Variables(static=())).table("record_id")


def attach_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 30-day mortality target to the raw features, dropping unlabelled records."""
    raw_matrix = load_features(spark, data_dir)
    return raw_matrix.with_rows(
        select_labelled_records(raw_matrix.rows, MORTALITY_30D)
    ).table("record_id", "row_ord", "y")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the static features with the care unit one-hot encoded as four columns."""
    static_df = static_features(spark, data_dir)
    return features.one_hot(static_df, CARE_UNIT_VARIABLE, features.CARE_UNIT_FLAGS)


def discovered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a feature for every logged variable, configured or not, with its record count."""
    return features.discover_features(read_table(spark, data_dir, "measurements"))


def max_features_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' overall maximum with a maximum that resets at each unknown reading."""
    measurements = read_table(spark, data_dir, "measurements")
    return features.compare_maxima(measurements, load_variables(spark, data_dir))


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' median, min and max over the second day, falling back to the first."""
    measurements = read_table(spark, data_dir, "measurements")
    return compute_window_statistics(measurements, load_variables(spark, data_dir))
