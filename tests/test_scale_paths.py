"""Test that code paths for large or skewed data match the default paths' results."""

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from stayrisk.experiments.holdout import scale_cohorts
from stayrisk.models import kernel
from stayrisk.plans import features, preparation
from stayrisk.plans.inputs import load_cohort_features, load_linear_models
from tests.support import collect_sorted_rows


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_extraction_prunes_unused_columns(spark, awkward_dir, capsys):
    plan = get_query_plan(features.feature_matrix(spark, awkward_dir), capsys)
    assert (
        "ReadSchema: struct<record_id:bigint,pos:bigint,var_name:string,reading:double>"
        in plan
    )
    assert (
        "partial_max" in plan and "Python" not in plan and "SortAggregate" not in plan
    )


def test_static_variable_filter_is_pushed_down_to_scan(spark, awkward_dir, capsys):
    assert "LessThan(pos,5)" in get_query_plan(
        features.one_hot(spark, awkward_dir), capsys
    )


def test_downstream_steps_do_not_rescan_measurements(spark, awkward_dir, capsys):
    assert "measurements" not in get_query_plan(
        preparation.train_test_data(spark, awkward_dir), capsys
    )


def test_scaling_and_scoring_scan_features_once_without_shuffle(
    spark, awkward_dir, capsys
):
    raw_features = load_cohort_features(spark, awkward_dir)
    scaling_plan = get_query_plan(scale_cohorts(raw_features).rows, capsys)
    assert not any(
        operator in scaling_plan for operator in ("Union", "Generate", "Exchange")
    )
    scoring_plan = get_query_plan(
        load_linear_models(spark, awkward_dir).score(raw_features), capsys
    )
    assert "hashpartitioning" not in scoring_plan
