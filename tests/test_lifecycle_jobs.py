"""Test experiment plans, feature discovery, calibration, promotion and backtests against brute force."""

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from stayrisk.experiments.datasets import DatasetConfig
from stayrisk.experiments.plan import Experiment
from stayrisk.models.settings import Logistic
from stayrisk.plans import evaluation, heldout, models, searches
from stayrisk.plans.cohorts_sql import SAMPLE_COHORT
from stayrisk.plans.features_sql import DISCOVERED_FEATURES
from stayrisk.plans.inputs_sql import (
    FEATURES,
    LINES,
    MAX_AGGREGATES,
    RANKED_OUTCOMES,
    STATIC_AGGREGATES,
    with_folds,
)
from stayrisk.plans.preparation_sql import (
    MINMAX_SCALE,
    TRAIN_TEST_DATA,
    development_set_sql,
)
from stayrisk.plans.scoring_sql import DECISION_SCORES, KERNEL_DECISION_SCORES
from tests import brute_force
from tests.brute_force import logistic, compute_margins
from tests.support import (
    BASE_TIMESTAMP,
    assert_rows_equal,
    collect_by_key,
    write_tables,
)
from tests.test_model_jobs import query_by_record_id, parametrize_job

TABLES = ["sf0.01"]


def expected_grid_search_rows(
    data_dir, name, cohort_sql, target, num_folds, metric, grid, fit_predict
):
    rows = query_by_record_id(
        data_dir,
        with_folds(development_set_sql(cohort_sql, target), "split", num_folds),
    )
    x = rows[FEATURES].to_numpy()
    y = rows.y.to_numpy()
    is_train = (rows.split == "train").to_numpy()

    def evaluate_split(train_mask, tested, c, gamma):
        scores = fit_predict(x[train_mask], y[train_mask], x[tested], c, gamma)
        return brute_force.compute_metrics(y[tested], scores, gamma is not None)[metric]

    cv_splits = [
        (is_train & (rows.fold != k), is_train & (rows.fold == k))
        for k in range(num_folds)
    ]
    cv_means = [
        round(np.mean([evaluate_split(*split, *params) for split in cv_splits]), 12)
        for params in grid
    ]
    for index, (params, cv_mean) in enumerate(zip(grid, cv_means)):
        is_best = index == np.argmax(cv_means)
        test_score = evaluate_split(is_train, ~is_train, *params) if is_best else None
        yield name, index + 1, *params, cv_mean, is_best, test_score


def make_logistic_fitter(penalty, weights=(1, 1)):
    return lambda x, y, tested, c, _: compute_margins(
        tested, logistic(x, y, penalty, c, weights)
    )


def kernel_fit(x, y, tested, c, gamma):
    return compute_margins(
        brute_force.kernel(tested, x, gamma),
        brute_force.solve_rbf_duals(x, y, c, gamma),
    )


@parametrize_job(searches.run_experiment_plan)
def test_default_experiment_plan(result, data_dir):
    all_records_sql = "FROM outcomes"
    train_sql = f"FROM ({RANKED_OUTCOMES}) WHERE cohort <> 'challenge'"
    narrow_grid, wide_grid = (
        [(c, None) for c in (1 / max_c, 1, max_c)] for max_c in (10, 100)
    )
    sparse_fit = make_logistic_fitter("l1")
    plans = [
        (
            "sparse",
            all_records_sql,
            "in_hospital_death",
            10,
            "average_precision",
            narrow_grid,
            sparse_fit,
        ),
        (
            "weighted",
            train_sql,
            "mortality_30d",
            3,
            "f1_score",
            wide_grid,
            make_logistic_fitter("l2", (1, 5)),
        ),
    ]
    expected = [
        row for plan in plans for row in expected_grid_search_rows(data_dir, *plan)
    ]
    assert_rows_equal(result.where("gamma IS NULL"), expected, 1e-6)
    grid = [(c, gamma) for c in (0.1, 1) for gamma in (0.01, 0.1)]
    plan = "kernel", all_records_sql, "mortality_30d", 5, "auroc", grid, kernel_fit
    assert_rows_equal(
        result.where("gamma IS NOT NULL"),
        expected_grid_search_rows(data_dir, *plan),
        0.002,
    )


def test_applies_custom_plan_file_and_job_options(spark, data_dir, tmp_path):
    options = {"cohort": "debug", "target": "mortality_30d", "folds": 2}
    plan = {
        "name": "own",
        "metric": "accuracy",
        "c_values": [3],
        "penalties": ["l2"],
        **options,
    }
    (tmp_path / "plan.json").write_text(json.dumps([plan]))
    result = searches.run_experiment_plan(
        spark, data_dir, plan_file=str(tmp_path / "plan.json")
    )
    reference_plan = (
        "own",
        SAMPLE_COHORT,
        "mortality_30d",
        2,
        "accuracy",
        [(3, None)],
        make_logistic_fitter("l2"),
    )
    assert_rows_equal(result, expected_grid_search_rows(data_dir, *reference_plan))

    train = query_by_record_id(
        data_dir, development_set_sql(*reference_plan[1:3])
    ).query("split == 'train'")
    coefs = logistic(train[FEATURES].to_numpy(), train.y.to_numpy(), c=3)
    coefs_df = models.logreg_l2(
        spark, data_dir, DatasetConfig(**options), Logistic(c=3)
    )
    assert_rows_equal(coefs_df, zip(FEATURES, coefs), 1e-6)


@pytest.mark.parametrize("option", ["cohort", "target", "model", "metric"])
def test_rejects_unknown_option_values(option):
    with pytest.raises(ValueError, match=f"Unknown {option}"):
        Experiment.from_options({"name": "own", option: "other"})


@parametrize_job(models.discovered_feature_model)
def test_discovered_feature_model(result, data_dir):
    records = query_by_record_id(data_dir, TRAIN_TEST_DATA)
    features = query_by_record_id(data_dir, DISCOVERED_FEATURES)
    features = features[features.index.isin(records.index)]
    raw = features.pivot(columns=["is_static", "feature"], values="feature_value")
    raw = raw.reindex(records.index)
    x = brute_force.scale(raw)
    y = records.y.to_numpy()
    is_train = records.split == "train"
    coefs = logistic(x[is_train], y[is_train])
    auroc = brute_force.auroc(y[~is_train], compute_margins(x[~is_train], coefs))
    statistics = raw.agg(["count", "mean", "min", "max"]).replace({np.nan: None})
    assert len({(is_static, name.lower()) for is_static, name in raw}) < len(
        raw.columns
    )
    assert_rows_equal(
        result,
        [(*key, *statistics[key], coef, auroc) for key, coef in zip(raw, coefs)],
        1e-6,
    )


def fit_reference_isotonic(scores, is_positive):
    """Fit isotonic regression with the max-min formula over all intervals, without pooling."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cum_deaths, cum_counts = (
        np.r_[0, np.bincount(inverse, w).cumsum()]
        for w in (is_positive, np.ones(len(is_positive)))
    )
    rates = (cum_deaths[1:] - cum_deaths[:-1, None]) / np.maximum(
        cum_counts[1:] - cum_counts[:-1, None], 1
    )
    return unique_scores, np.triu(
        np.minimum.accumulate(rates[:, ::-1], axis=1)[:, ::-1]
    ).max(axis=0)


@parametrize_job(evaluation.calibrate_scores)
def test_calibrate_scores(result, data_dir):
    latest_scores_sql = f"""
    SELECT DISTINCT ON (scorer, record_id) * FROM outside_scores
    JOIN ({RANKED_OUTCOMES}) USING (record_id) ORDER BY scored_at DESC"""
    scores = query_by_record_id(
        data_dir, f"FROM ({latest_scores_sql}) WHERE isfinite(risk_score)"
    )
    expected = []
    for scorer, rows in scores.groupby("scorer"):
        train = rows.query("cohort != 'challenge' and mortality_30d in (1, -1)")
        curve = len(train) and fit_reference_isotonic(
            train.risk_score, train.mortality_30d == 1
        )
        for record_id, score in rows.query("cohort == 'challenge'").risk_score.items():
            expected.append(
                (scorer, record_id, score, np.interp(score, *curve) if curve else None)
            )
    assert_rows_equal(result, expected)


@parametrize_job(heldout.promote_model)
def test_promote_model(result, data_dir):
    outcomes = query_by_record_id(data_dir, RANKED_OUTCOMES).query(
        "mortality_30d in (1, -1)"
    )
    x = (
        query_by_record_id(data_dir, MINMAX_SCALE)
        .loc[outcomes.index, FEATURES]
        .to_numpy()
    )
    y = outcomes.mortality_30d.to_numpy()
    is_test = (outcomes.cohort == "challenge").to_numpy()

    def compute_concordance(scores):
        return (
            np.sign(scores[y[is_test] == 1][:, None] - scores[y[is_test] == -1]) + 1
        ) / 2

    candidate = compute_concordance(
        compute_margins(
            x[is_test], logistic(x[~is_test], y[~is_test], weights="balanced")
        )
    )
    baseline_scores = pd.concat(
        query_by_record_id(data_dir, sql)
        for sql in (DECISION_SCORES, KERNEL_DECISION_SCORES)
    )
    expected = []
    for name, rows in baseline_scores.groupby("model_name"):
        baseline = compute_concordance(
            rows.risk_score[outcomes.index[is_test]].to_numpy()
        )
        deltas = [(candidate - baseline).mean(axis=axis) for axis in (0, 1)]
        std_error = np.sqrt(sum(delta.var(ddof=1) / len(delta) for delta in deltas))
        is_improvement = candidate.mean() - baseline.mean() > 1.96 * std_error
        expected.append(
            (
                name,
                is_test.sum(),
                baseline.mean(),
                candidate.mean(),
                std_error,
                is_improvement,
            )
        )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(("coef", "is_saved"), [(-1, True), (1, False)])
def test_promotes_candidate_only_if_it_outperforms_baseline(
    spark, tmp_path, coef, is_saved
):
    tables = {
        "outcomes": [(key, key, None, key % 2 * 2 - 1) for key in range(36)],
        "measurements": [
            (key, 0, "00:00", "Age", key % 2 * 40, BASE_TIMESTAMP) for key in range(36)
        ],
        "risk_models": [("old", "logistic", None)],
        "model_terms": [("old", "Age", 0, 0, 1, coef)],
        "model_support": [],
    }
    result = heldout.promote_model(spark, write_tables(tmp_path, tables), str(tmp_path))
    assert collect_by_key(result, "model_name")["old"].candidate_auroc == approx(1)
    assert (tmp_path / "promoted" / "model_terms.parquet").exists() == is_saved


@parametrize_job(heldout.weekly_backtest)
def test_weekly_backtest(result, data_dir):
    def load_features_before(cutoff):
        measurements_sql = f"FROM measurements WHERE loaded_at < '{cutoff}'"
        lines_sql = LINES.replace("FROM measurements", measurements_sql)
        query = f"SELECT record_id, {STATIC_AGGREGATES}, {MAX_AGGREGATES} FROM ({lines_sql}) GROUP BY 1"
        return query_by_record_id(data_dir, query)

    start_times_sql = """
    SELECT record_id, mortality_30d AS y, min(loaded_at) AS began, date_trunc('week', began) AS week
    FROM outcomes JOIN measurements USING (record_id) WHERE y IN (1, -1) GROUP BY 1, 2"""
    records = query_by_record_id(data_dir, start_times_sql)
    all_features = load_features_before("2100-01-01")
    expected = []
    for week, test in records.groupby("week"):
        train = records[records.began <= week - timedelta(days=30)]
        metrics = {}
        if train.y.nunique() == 2:
            raw = load_features_before(week).loc[train.index]
            coefs = logistic(
                brute_force.scale(raw), train.y.to_numpy(), weights="balanced"
            )
            scores = compute_margins(
                brute_force.scale(all_features.loc[test.index], raw), coefs
            )
            metrics = brute_force.compute_metrics(test.y.to_numpy(), scores)
        metric_values = map(metrics.get, ("auroc", "sensitivity", "specificity"))
        expected.append((week.date(), len(train), len(test), *metric_values))
    assert any(row[-1] for row in expected)
    assert_rows_equal(result, expected)
