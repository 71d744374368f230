"""Approximate results match exact results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode
from pytest import approx

from stayrisk.operators.estimates import approx_ranking_metrics, bootstrap_auroc
from stayrisk.operators.log_profiles import estimate_weekly_coverage
from stayrisk.operators.metrics import ranking_metrics
from stayrisk.plans import evaluation, logs, preparation
from stayrisk.plans.inputs_sql import (
    CASES,
    LINES,
    RAW_FEATURES,
    all_metrics,
    unpivot_features,
)
from stayrisk.variables import STANDARD_VARIABLES
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_dataframe,
    collect_by_key,
    run_sql,
    collect_sorted_rows,
)

TABLES = ["awkward", "sf0.01"]

NON_NULL_READINGS_SQL = (
    f"FROM ({LINES}) JOIN variable_catalog USING (var_name) WHERE reading IS NOT NULL"
)


def assert_near_quantile(estimate, values, quantile):
    assert min(values) <= estimate <= max(values)
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def compute_reference_bootstrap(y, scores, n_resamples=4000):
    """Compute a 95% AUROC interval by resampling individual cases and counting pairs per distinct score."""
    rng = np.random.default_rng(0)
    score_ranks = np.unique(scores, return_inverse=True)[1]
    aurocs = []
    for _ in range(n_resamples):
        indices = rng.integers(len(y), size=len(y))
        positives, negatives = (
            np.bincount(score_ranks[indices], y[indices] == label) for label in (1, -1)
        )
        if positives.sum() and negatives.sum():
            aurocs.append(
                positives
                @ (negatives.cumsum() - negatives / 2)
                / positives.sum()
                / negatives.sum()
            )
    return np.quantile(aurocs, [0.025, 0.975])


def assert_confidence_interval_close(row, y, scores):
    low, high = compute_reference_bootstrap(y, scores)
    assert (row.n_cases, row.auroc) == (len(y), approx(brute_force.auroc(y, scores)))
    assert (row.ci_low, row.ci_high) == approx(
        (low, high), abs=0.15 * (high - low) + 0.001
    )


def test_reading_quantiles(spark, data_dir):
    readings = dict(
        list(
            run_sql(data_dir, NON_NULL_READINGS_SQL)
            .to_pandas()
            .groupby("var_name")
            .reading
        )
    )
    actual = collect_by_key(
        logs.approx_reading_quantiles(spark, data_dir), "var_name", "pct"
    )
    assert set(actual) == {
        (name, pct) for name in readings for pct in (1, 25, 50, 75, 99)
    }
    for (name, pct), row in actual.items():
        assert row.n_known == len(readings[name])
        assert_near_quantile(row.estimate, readings[name], pct / 100)


def test_feature_quartiles(spark, data_dir):
    unpivoted_pdf = run_sql(data_dir, unpivot_features(RAW_FEATURES)).to_pandas()
    actual = collect_by_key(
        preparation.approx_feature_summary(spark, data_dir), "feature"
    )
    assert len(actual) == 40
    for name, row in actual.items():
        values = unpivoted_pdf.v[unpivoted_pdf.feature == name].dropna()
        if values.empty:
            assert tuple(row) == (name, 0, None, None, None, None, None)
            continue
        assert (row.n_known, row.mean) == (len(values), approx(values.mean()))
        assert row.inter == row.q75 - row.q25
        for estimate, quantile in [(row.q25, 0.25), (row.median, 0.5), (row.q75, 0.75)]:
            assert_near_quantile(estimate, values, quantile)


def test_record_coverage_is_exact_below_sketch_capacity(spark, data_dir):
    exact_sql = f"""
    SELECT var_name, coalesce(week::VARCHAR, 'all') AS load_week,
        count(DISTINCT record_id) AS n_records
    FROM (SELECT *, date_trunc('week', loaded_at)::DATE AS week {NON_NULL_READINGS_SQL})
    GROUP BY var_name, ROLLUP (week)
    """
    assert_matches_sql(
        logs.approx_record_coverage(spark, data_dir), data_dir, exact_sql
    )


def test_high_cardinality_record_coverage_ignores_duplicates_and_order(spark):
    measurements_df = spark.range(300_000).selectExpr(
        "id % 200000 AS record_id",
        "'HR' AS var_name",
        "70D AS reading",
        "make_timestamp_ntz(2024, 1, 1 + 7 * INT(id DIV 150000), 0, 0, 0) AS loaded_at",
    )
    actual = collect_sorted_rows(
        estimate_weekly_coverage(measurements_df, STANDARD_VARIABLES)
    )
    assert [estimate for *_, estimate in actual] == approx(
        [150_000, 150_000, 200_000], rel=0.05
    )
    assert (
        collect_sorted_rows(
            estimate_weekly_coverage(
                measurements_df.union(measurements_df).repartition(3),
                STANDARD_VARIABLES,
            )
        )
        == actual
    )


def test_ranking_estimates(spark, data_dir):
    columns = "scorer, n_positive, n_negative, auroc, average_precision"
    exact = run_sql(data_dir, f"SELECT {columns} FROM ({all_metrics(CASES, 'scorer')})")
    actual_df = evaluation.approx_ranking_metrics(spark, data_dir)
    assert_rows_equal(actual_df, zip(*exact.to_pydict().values()), tolerance=0.002)


def test_ranking_estimates_are_accurate_for_tied_and_long_tailed_scores(spark):
    distributions = {
        "tailed": "exp(50 * level)",
        "tied": "if(abs(level) < 1, 0, level)",
        "bunched": "if(y = 1, level * 1e-12, level)",
    }
    base_df = spark.range(120_000).selectExpr(
        "if(id % 4 = 0, 1, -1) AS y", "randn(1) AS noise"
    )
    scores = F.expr(
        f"map({', '.join(f"'{name}', {expr}" for name, expr in distributions.items())})"
    )
    cases_df = base_df.selectExpr("y", "noise + y / 2 AS level").select(
        "y", explode(scores).alias("shape", "risk_score")
    )
    exact = collect_by_key(ranking_metrics(cases_df, ["shape"]), "shape")
    for name, row in collect_by_key(
        approx_ranking_metrics(cases_df, ["shape"]), "shape"
    ).items():
        assert row.auroc == approx(exact[name].auroc, abs=0.001)
        assert row.average_precision == approx(exact[name].average_precision, abs=0.01)


def test_confidence_intervals(spark, data_dir):
    cases_by_scorer = run_sql(data_dir, CASES).to_pandas().groupby("scorer")
    actual = collect_by_key(
        evaluation.auroc_confidence_interval(spark, data_dir), "scorer"
    )
    assert set(actual) == {
        name for name, group in cases_by_scorer if group.y.nunique() == 2
    }
    for name, row in actual.items():
        group = cases_by_scorer.get_group(name).sort_values("record_id")
        assert_confidence_interval_close(
            row, group.y.to_numpy(), group.risk_score.to_numpy()
        )


@pytest.mark.parametrize("deaths", [6, 1500])
def test_confidence_intervals_are_accurate_with_binned_ranks(spark, deaths):
    y = np.where(np.arange(9000) < deaths, 1, -1)
    scores = np.random.default_rng(3).normal(y / 2)
    scores[np.abs(scores) < 0.4] = 0
    rows = [("one", *case) for case in zip(y.tolist(), scores.tolist())]
    cases_df = make_dataframe(spark, rows, "scorer string, y int, risk_score double")
    actual = bootstrap_auroc(cases_df, ["scorer"]).first()
    assert_confidence_interval_close(actual, y, scores)
    assert bootstrap_auroc(cases_df.repartition(5), ["scorer"]).first() == actual
