"""The input tables, each stored as `<name>.parquet` (a file or a folder) in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.runtime import get_shuffle_partitions
from stayrisk.sources.filesystem import FileSystem, escape_glob, split_path

STREAM_BYTES_PER_TASK = 128 * 1024 * 1024

SCHEMAS = {
    "measurements": (
        "record_id bigint, pos bigint, elapsed string, var_name string, reading double, "
        "loaded_at timestamp_ntz"
    ),
    "outcomes": "record_id bigint, row_ord bigint, in_hospital_death int, mortality_30d int",
    "variable_catalog": "var_name string, kind string",
    "log_files": "file_id bigint, file_name string, delivered_at timestamp_ntz, body string",
    "label_lines": "line_no bigint, raw_line string",
    "outside_scores": (
        "scorer string, record_id bigint, scored_at timestamp_ntz, label int, risk_score double"
    ),
    "submission_lines": "file_name string, line_no bigint, raw_line string",
    "risk_models": "model_name string, family string, gamma double",
    "model_terms": (
        "model_name string, feature string, fill double, lo double, hi double, coef double"
    ),
    "model_support": "support_id bigint, model_name string, dual_coef double, coords array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source.

    A backlog is processed in bounded micro-batches, so a restart repeats only the interrupted one.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=STREAM_BYTES_PER_TASK * get_shuffle_partitions(spark),
        # By default Spark ignores new files timestamped over a week before the latest file.
        maxFileAge="36500d",
    )
    # The file source accepts a single file only through a glob pattern, hence the braces.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    The table is published only once complete, and overwrites any table written the same way.
    """
    folder, _ = split_path(path)
    fs = FileSystem(df.sparkSession, folder)
    fs.check_replaceable(path)
    with fs.staging_folder() as staging_dir:
        df.write.partitionBy(*partition_by).parquet(f"{staging_dir}/table")
        fs.publish(f"{staging_dir}/table", path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return written_df.select(df.columns) if partition_by else written_df
