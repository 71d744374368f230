"""Shared helpers for building test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from stayrisk.sources.batches import BatchTable
from stayrisk.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
BASE_TIMESTAMP = datetime(2024, 1, 1)


def make_arrow_table(rows, schema):
    fields = dict(field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], arrow_schema)


def make_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_measurements_df(spark, measurements_by_record):
    """Create a measurements DataFrame from each record's list of (elapsed, var_name, reading)."""
    rows = [
        (record_id, pos, *measurement, BASE_TIMESTAMP)
        for record_id, measurements in measurements_by_record.items()
        for pos, measurement in enumerate(measurements)
    ]
    return make_dataframe(spark, rows, "measurements")


def write_tables(data_dir, tables):
    """Append rows to each named input table as one Parquet file and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / "_unfinished"
        pq.write_table(make_arrow_table(rows, SCHEMAS[name]), staging_path)
        staging_path.rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


@contextmanager
def sql_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the total shuffle write bytes of the Spark jobs it triggers."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_ids
    )


def make_heart_rate_df(spark, records=400, readings_per_record=500):
    """Create a measurements DataFrame of distinct, non-null heart rate readings."""
    return spark.range(0, records * readings_per_record, 1, 4).selectExpr(
        f"id DIV {readings_per_record} AS record_id",
        f"id % {readings_per_record} AS pos",
        "'01:00' AS elapsed",
        "'HR' AS var_name",
        "80 + sin(id) AS reading",
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_after_write(table):
    """Raise `Stopped` right after a batch is written to the table whose path ends in `table`."""
    original_write = BatchTable.write

    def write_then_stop(self, batch_no, rows):
        result = original_write(self, batch_no, rows)
        if self.path.endswith(table):
            raise Stopped
        return result

    with patch.object(BatchTable, "write", write_then_stop):
        yield


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return _sort_rows(tuple(row) for row in df.collect())


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows by key, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in keys) if keys[1:] else row[keys[0]]: row for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_rows_equal(actual_df, expected, tolerance=1e-9):
    """Assert that a DataFrame's rows match the expected tuples, ignoring row order."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_rows_equal(actual_df, zip(*expected.to_pydict().values()))


def _sort_rows(rows):
    def sort_key(value):
        return (value is None, round(value, 5) if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right
