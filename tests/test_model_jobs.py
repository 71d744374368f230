"""Check model training jobs against brute-force reference fits on features computed in DuckDB."""

from functools import cache
from types import SimpleNamespace

import numpy as np
import pytest
from pytest import approx

from stayrisk.models.settings import Grid
from stayrisk.plans import heldout, models, searches
from stayrisk.plans.features_sql import FEATURE_MATRIX, ONE_HOT, WINDOW_FEATURES
from stayrisk.plans.ingestion_sql import READ_LABELS, READ_MEASUREMENTS
from stayrisk.plans.inputs import load_features, load_linear_models
from stayrisk.plans.inputs_sql import FEATURES, RANKED_OUTCOMES, with_folds
from stayrisk.plans.preparation_sql import TRAIN_TEST_DATA
from tests import brute_force
from tests.brute_force import logistic, compute_margins
from tests.support import (
    BASE_TIMESTAMP,
    assert_rows_equal,
    collect_by_key,
    run_sql,
    write_tables,
)

TABLES = ["sf0.01"]

STRICT_TOLERANCE = 1e-6
LOGISTIC_GRID = [
    (penalty, c)
    for c in (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
    for penalty in ("l1", "l2")
]
RBF_GRID = [
    (c, gamma)
    for c in (0.01, 0.1, 1.0, 10.0, 100.0)
    for gamma in (0.01, 0.1, 1.0, 10.0)
]
CLASS_WEIGHTS = {"1:5": (1, 5), "1:50": (1, 50), "balanced": "balanced"}


def parametrize_job(job):
    """Parametrize a test with the job that the `result` fixture runs."""
    return pytest.mark.parametrize("job", [job], ids=[job.__name__])


def query_by_record_id(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas().set_index("record_id")


def raw_features(data_dir, feature_set="max"):
    if feature_set == "max":
        return query_by_record_id(data_dir, FEATURE_MATRIX)
    statistics = ["median_value", "max_value", "min_value"]
    series = query_by_record_id(data_dir, WINDOW_FEATURES).pivot(
        columns="var_name", values=statistics
    )
    series.columns = series.columns.to_flat_index()
    return query_by_record_id(data_dir, ONE_HOT).join(series).astype(float)


@cache
def development(data_dir):
    dataset = query_by_record_id(data_dir, with_folds(TRAIN_TEST_DATA, "split"))

    def get_split(name):
        rows = dataset[dataset.split == name]
        arrays = {
            "x": rows[FEATURES],
            "y": rows.y,
            "fold": rows.fold,
            "ids": rows.index,
        }
        return SimpleNamespace(
            **{key: value.to_numpy() for key, value in arrays.items()}
        )

    return get_split("train"), get_split("test")


def compute_holdout_metrics(data_dir, coefs, zero_is_positive=False):
    _, test = development(data_dir)
    return brute_force.compute_metrics(
        test.y, compute_margins(test.x, coefs), zero_is_positive
    ).items()


@cache
def fitted(data_dir, penalty="l2", c=1.0, weights=(1, 1), without_fold=None):
    train, _ = development(data_dir)
    train_mask = train.fold != without_fold
    return logistic(train.x[train_mask], train.y[train_mask], penalty, c, weights)


def summarize_folds(fold_metrics, metric):
    values = [fold[metric] for fold in fold_metrics if fold[metric] is not None]
    return np.mean(values), min(values), max(values)


def cross_validate_logistic(data_dir, penalty="l2", c=1.0, weights=(1, 1)):
    train, _ = development(data_dir)
    return [
        brute_force.compute_metrics(
            train.y[train.fold == fold],
            compute_margins(
                train.x[train.fold == fold], fitted(data_dir, penalty, c, weights, fold)
            ),
        )
        for fold in range(5)
    ]


def select_best_logistic_params(data_dir, metric):
    summaries = {
        params: summarize_folds(cross_validate_logistic(data_dir, *params), metric)
        for params in LOGISTIC_GRID
    }
    return max(summaries.items(), key=lambda item: round(item[1][0], 12))


@cache
def rbf_auroc_summary(data_dir, c, gamma):
    train, _ = development(data_dir)
    kernel = brute_force.kernel(train.x, train.x, gamma)
    fold_metrics = []
    for fold in range(5):
        train_mask = train.fold != fold
        regularized_kernel = kernel[train_mask][:, train_mask] + np.eye(
            train_mask.sum()
        ) / (2 * c)
        scores = compute_margins(
            kernel[~train_mask][:, train_mask],
            np.linalg.solve(regularized_kernel, train.y[train_mask]),
        )
        fold_metrics.append({"auroc": brute_force.auroc(train.y[~train_mask], scores)})
    return summarize_folds(fold_metrics, "auroc")


def expected_predictions(data_dir, feature_set="max", imputation="mean"):
    raw = raw_features(data_dir, feature_set)
    outcomes = query_by_record_id(data_dir, RANKED_OUTCOMES)
    train = outcomes[outcomes.cohort != "challenge"]
    holdout = outcomes[outcomes.cohort == "challenge"]
    x = brute_force.scale(raw.loc[train.index], filling=imputation)
    y = train.mortality_30d
    is_labeled = y.isin([1, -1]).to_numpy()
    coefs = logistic(x[is_labeled], y[is_labeled].to_numpy(), weights="balanced")
    scores = brute_force.scale(raw.loc[holdout.index], filling=imputation) @ coefs
    return list(
        zip(holdout.index, holdout.row_ord, np.where(scores > 0, 1, -1), scores)
    )


def test_score_heldout(spark, data_dir, tmp_path):
    result = heldout.score_heldout(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, expected_predictions(data_dir), STRICT_TOLERANCE)

    header, *lines = (tmp_path / "predictions.csv").read_text().splitlines()
    assert header == "label,risk_score"
    sorted_rows = result.orderBy("row_ord").select("label", "risk_score").collect()
    assert [tuple(map(float, line.split(","))) for line in lines] == [
        tuple(r) for r in sorted_rows
    ]

    confusion_header, counts = (tmp_path / "training_confusion.csv").read_text().split()
    tn, fp, fn, tp = map(int, counts.split(","))
    labels = (
        query_by_record_id(data_dir, RANKED_OUTCOMES)
        .query("cohort != 'challenge'")
        .mortality_30d
    )
    assert (confusion_header, tn + fp, fn + tp) == (
        "tn,fp,fn,tp",
        (labels == -1).sum(),
        (labels == 1).sum(),
    )


@parametrize_job(heldout.score_heldout_windowed)
def test_score_heldout_windowed(result, data_dir):
    expected = expected_predictions(data_dir, "window", "median")
    assert_rows_equal(result, expected, STRICT_TOLERANCE)


def test_score_heldout_from_files(spark, data_dir, tmp_path):
    lines, labels = (
        run_sql(data_dir, sql).to_pylist() for sql in (READ_MEASUREMENTS, READ_LABELS)
    )
    parsed_tables = {
        "measurements": [(*list(line.values())[:5], BASE_TIMESTAMP) for line in lines],
        "outcomes": [tuple(label.values()) for label in labels],
    }
    expected = expected_predictions(write_tables(tmp_path / "parsed", parsed_tables))
    assert_rows_equal(
        heldout.score_heldout_from_files(spark, data_dir, str(tmp_path)),
        expected,
        STRICT_TOLERANCE,
    )

    missing_log_ids = {row["record_id"] for row in labels} - {
        row["record_id"] for row in lines
    }
    report_lines = (tmp_path / "missing_logs.csv").read_text().split()[1:]
    assert [int(line.split(",")[0]) for line in report_lines] == sorted(missing_log_ids)


def test_exported_model_reproduces_scores_from_raw_features(spark, data_dir, tmp_path):
    raw = raw_features(data_dir)
    outcomes = query_by_record_id(data_dir, RANKED_OUTCOMES)
    y = outcomes.mortality_30d[outcomes.cohort != "challenge"]
    is_labeled = y.isin([1, -1]).to_numpy()
    coefs = logistic(
        brute_force.scale(raw.loc[y.index])[is_labeled],
        y.values[is_labeled],
        weights="balanced",
    )
    expected = zip(
        raw.index, brute_force.scale(raw, learn_from=raw.loc[y.index]) @ coefs
    )

    heldout.export_model(spark, data_dir, str(tmp_path))
    scores_df = load_linear_models(spark, str(tmp_path)).score(
        load_features(spark, data_dir)
    )
    assert_rows_equal(
        scores_df.select("record_id", "risk_score"), expected, STRICT_TOLERANCE
    )


@parametrize_job(models.logreg_l2)
def test_logreg_l2(result, data_dir):
    assert_rows_equal(result, zip(FEATURES, fitted(data_dir)), STRICT_TOLERANCE)


@parametrize_job(models.logreg_l1)
def test_logreg_l1(result, data_dir):
    coefs = fitted(data_dir, "l1")
    assert_rows_equal(result, zip(FEATURES, coefs), STRICT_TOLERANCE)
    assert result.where("coef = 0").count() == (coefs == 0).sum()


@parametrize_job(models.logreg_weighted)
def test_logreg_weighted(result, data_dir):
    expected = [
        (name, *term)
        for name, weights in CLASS_WEIGHTS.items()
        for term in zip(FEATURES, fitted(data_dir, weights=weights))
    ]
    assert_rows_equal(result, expected, STRICT_TOLERANCE)


@parametrize_job(models.ridge_linear)
def test_ridge_linear(result, data_dir):
    train, _ = development(data_dir)
    coefs = brute_force.fit_linear_ridge(train.x, train.y)
    assert_rows_equal(result, zip(FEATURES, coefs))


@parametrize_job(models.ridge_rbf)
def test_ridge_rbf(result, data_dir):
    train, test = development(data_dir)
    duals = brute_force.solve_rbf_duals(train.x, train.y)
    train_scores = brute_force.kernel(train.x, train.x, 0.1) @ duals
    test_scores = brute_force.kernel(test.x, train.x, 0.1) @ duals
    expected = [
        (key, "train", *row) for key, *row in zip(train.ids, duals, train_scores)
    ]
    expected += [
        (key, "test", None, score) for key, score in zip(test.ids, test_scores)
    ]
    assert_rows_equal(result, expected, 5e-5)


@parametrize_job(models.ridge_rbf_approx)
def test_ridge_rbf_approx(result, data_dir):
    train, test = development(data_dir)
    exact_scores = brute_force.kernel(
        test.x, train.x, 0.1
    ) @ brute_force.solve_rbf_duals(train.x, train.y)
    actual = collect_by_key(result, "record_id")
    assert {key: row.y for key, row in actual.items()} == dict(zip(test.ids, test.y))
    errors = np.array([actual[key].risk_score for key in test.ids]) - exact_scores
    assert np.sqrt(np.mean(errors**2)) < 0.02 and np.abs(errors).max() < 0.25
    assert all(
        row.label == (1 if row.risk_score >= 0 else -1) for row in actual.values()
    )


@parametrize_job(models.top_coefficients)
def test_top_coefficients(result, data_dir):
    sorted_terms = sorted(zip(fitted(data_dir, "l1"), FEATURES))
    expected = [
        (group, rank, feature, coef)
        for group, terms in {
            "smallest": sorted_terms[:4],
            "largest": sorted_terms[-4:],
        }.items()
        for rank, (coef, feature) in enumerate(terms, 1)
    ]
    assert_rows_equal(result, expected, STRICT_TOLERANCE)


@parametrize_job(models.sparsity_path)
def test_sparsity_path(result, data_dir):
    expected = [
        (*params, np.count_nonzero(fitted(data_dir, *params)))
        for params in LOGISTIC_GRID
    ]
    assert_rows_equal(result, expected)


@parametrize_job(models.coefficient_stability)
def test_coefficient_stability(result, data_dir):
    coefs = np.array([fitted(data_dir, "l1", 1.0, (1, 1), fold) for fold in range(5)])
    statistics = (
        coefs.mean(0),
        coefs.min(0),
        coefs.max(0),
        (coefs > 0).sum(0),
        (coefs < 0).sum(0),
    )
    assert_rows_equal(result, zip(FEATURES, *statistics), STRICT_TOLERANCE)


@parametrize_job(models.holdout_report)
def test_holdout_report(result, data_dir):
    expected = compute_holdout_metrics(data_dir, fitted(data_dir, "l1"))
    assert_rows_equal(result, expected)


@parametrize_job(models.class_weight_report)
def test_class_weight_report(result, data_dir):
    expected = [
        (name, *metric)
        for name in ("1:50", "balanced")
        for metric in compute_holdout_metrics(
            data_dir, fitted(data_dir, weights=CLASS_WEIGHTS[name])
        )
    ]
    assert_rows_equal(result, expected)


@parametrize_job(models.weighted_roc_report)
def test_weighted_roc_report(result, data_dir):
    _, test = development(data_dir)
    scores = compute_margins(test.x, fitted(data_dir, weights=(1, 5)))
    thresholds = np.unique(scores)[::-1]
    counts = np.array(
        [[(scores[test.y == y] >= t).sum() for y in (-1, 1)] for t in thresholds]
    )
    keep_mask = np.r_[True, np.diff(counts, 2, axis=0).any(axis=1), True]
    points = [
        (None, 0.0, 0.0),
        *zip(thresholds[keep_mask], *(counts / counts[-1])[keep_mask].T),
    ]
    auroc = brute_force.auroc(test.y, scores)
    expected = [(index, *point, auroc) for index, point in enumerate(points)]
    assert_rows_equal(result, expected, STRICT_TOLERANCE)


@parametrize_job(models.undersampled_report)
def test_undersampled_report(result, data_dir):
    train, _ = development(data_dir)
    minority_count = min((train.y == 1).sum(), (train.y == -1).sum())
    undersampled = query_by_record_id(
        data_dir,
        f"""FROM ({TRAIN_TEST_DATA}) WHERE split = 'train'
        QUALIFY row_number() OVER (PARTITION BY y ORDER BY md5('42:' || record_id)) <= {minority_count}""",
    )
    coefs = logistic(undersampled[FEATURES].to_numpy(), undersampled.y.to_numpy())
    expected = [
        (*metric, 2 * minority_count)
        for metric in compute_holdout_metrics(data_dir, coefs)
    ]
    assert_rows_equal(result, expected)


@parametrize_job(models.compare_models)
def test_compare_models(result, data_dir):
    train, _ = development(data_dir)
    ridge_coefs = brute_force.fit_linear_ridge(train.x, train.y)
    expected = [
        ("logistic", *metric)
        for metric in compute_holdout_metrics(data_dir, fitted(data_dir))
    ]
    expected += [
        ("ridge", *metric)
        for metric in compute_holdout_metrics(data_dir, ridge_coefs, True)
    ]
    assert_rows_equal(result, expected)


@parametrize_job(models.compare_feature_sets)
def test_compare_feature_sets(result, data_dir):
    train, test = development(data_dir)
    expected = []
    for feature_set in ("max", "window"):
        raw = raw_features(data_dir, feature_set).loc[[*train.ids, *test.ids]]
        for imputation in ("mean", "median"):
            x_train, x_test = np.split(
                brute_force.scale(raw, filling=imputation), [len(train.y)]
            )
            scores = compute_margins(
                x_test, logistic(x_train, train.y, weights="balanced")
            )
            metrics = brute_force.compute_metrics(test.y, scores)
            expected += [
                (feature_set, imputation, *metric) for metric in metrics.items()
            ]
    assert_rows_equal(result, expected)


@parametrize_job(models.per_icu_models)
def test_per_icu_models(result, data_dir):
    train, test = development(data_dir)
    icu_types = raw_features(data_dir).ICUType
    expected = []
    for icu_type in (1, 2, 3, 4):
        train_mask, test_mask = (
            (icu_types[split.ids] == icu_type).to_numpy() for split in (train, test)
        )
        model_coefs = (
            logistic(train.x[train_mask], train.y[train_mask]),
            fitted(data_dir),
        )
        aurocs = [
            brute_force.auroc(
                test.y[test_mask], compute_margins(test.x[test_mask], coefs)
            )
            for coefs in model_coefs
        ]
        expected.append((icu_type, train_mask.sum(), test_mask.sum(), *aurocs))
    assert_rows_equal(result, expected)


@parametrize_job(searches.cross_validate)
def test_cross_validate(result, data_dir):
    fold_metrics = cross_validate_logistic(data_dir)
    expected = [
        (metric, *summarize_folds(fold_metrics, metric), 5)
        for metric in fold_metrics[0]
    ]
    assert_rows_equal(result, expected)


@parametrize_job(searches.leak_free_cross_validate)
def test_leak_free_cross_validate(result, data_dir):
    train, _ = development(data_dir)
    raw = raw_features(data_dir).loc[train.ids]
    expected = []
    for fold in range(5):
        train_mask = train.fold != fold
        x = brute_force.scale(raw, learn_from=raw[train_mask])
        scores = compute_margins(
            x[~train_mask], logistic(x[train_mask], train.y[train_mask])
        )
        expected += [
            (fold, *metric)
            for metric in brute_force.compute_metrics(
                train.y[~train_mask], scores
            ).items()
        ]
    assert_rows_equal(result, expected)


@parametrize_job(searches.out_of_fold_scores)
def test_out_of_fold_scores(result, data_dir):
    train, _ = development(data_dir)
    scores = np.array(
        [x @ fitted(data_dir, without_fold=k) for x, k in zip(train.x, train.fold)]
    )
    expected = zip(train.ids, train.fold, train.y, scores, np.where(scores > 0, 1, -1))
    assert_rows_equal(result, expected, STRICT_TOLERANCE)


@parametrize_job(searches.select_logreg)
def test_select_logreg(result, data_dir):
    best_params, _ = select_best_logistic_params(data_dir, "auroc")
    expected = [
        (
            *params,
            *summarize_folds(cross_validate_logistic(data_dir, *params), "auroc"),
            params == best_params,
        )
        for params in LOGISTIC_GRID
    ]
    assert_rows_equal(result, expected)


@parametrize_job(searches.select_per_metric)
def test_select_per_metric(result, data_dir):
    best_by_metric = {
        metric: select_best_logistic_params(data_dir, metric)
        for metric in cross_validate_logistic(data_dir)[0]
    }
    expected = [
        (metric, c, penalty, *cv)
        for metric, ((penalty, c), cv) in best_by_metric.items()
    ]
    assert_rows_equal(result, expected)


@parametrize_job(searches.tuned_logreg_report)
def test_tuned_logreg_report(result, data_dir):
    (penalty, c), (cv_auroc, _, _) = select_best_logistic_params(data_dir, "auroc")
    metrics = compute_holdout_metrics(data_dir, fitted(data_dir, penalty, c))
    expected = [(*metric, c, penalty, cv_auroc) for metric in metrics]
    assert_rows_equal(result, expected)


@parametrize_job(searches.class_weight_search)
def test_class_weight_search(result, data_dir):
    cv_means = {
        weight: [
            summarize_folds(
                cross_validate_logistic(data_dir, weights=(1, weight)), metric
            )[0]
            for metric in ("f1_score", "sensitivity", "specificity")
        ]
        for weight in (1, 2, 5, 10, 20, 50)
    }
    best_weight = max(cv_means, key=lambda weight: round(cv_means[weight][0], 12))
    expected = [
        (weight, *values, weight == best_weight) for weight, values in cv_means.items()
    ]
    assert_rows_equal(result, expected)


def assert_cv_scores_close(row, expected, tolerance):
    assert row.cv_mean == approx(expected[0], abs=tolerance)
    assert (row.cv_min, row.cv_max) == approx(expected[1:], abs=2 * tolerance)


def assert_first_highest_is_best(rows):
    best_row = max(rows, key=lambda row: row.cv_mean)
    assert [row for row in rows if row.is_best] == [best_row]


@parametrize_job(searches.rbf_gamma_sweep)
def test_rbf_gamma_sweep(result, data_dir):
    actual = collect_by_key(result, "gamma")
    assert sorted(actual) == [0.001, 0.01, 0.1, 1, 10, 100]
    for gamma, row in actual.items():
        tolerance = 0.05 if gamma > 0.1 else 0.005
        assert_cv_scores_close(row, rbf_auroc_summary(data_dir, 1.0, gamma), tolerance)
    assert_first_highest_is_best([actual[gamma] for gamma in sorted(actual)])


@parametrize_job(searches.select_rbf)
def test_select_rbf(result, data_dir):
    actual = collect_by_key(result, "c", "gamma")
    assert sorted(actual) == RBF_GRID
    expected = {params: rbf_auroc_summary(data_dir, *params) for params in RBF_GRID}
    best_auroc = max(summary[0] for summary in expected.values())
    for params, row in actual.items():
        assert_cv_scores_close(
            row,
            expected[params],
            0.005 if expected[params][0] > best_auroc - 0.01 else 0.15,
        )
    assert_first_highest_is_best([actual[params] for params in RBF_GRID])


def test_tuned_rbf_report(spark, data_dir, tmp_path):
    train, test = development(data_dir)
    actual = collect_by_key(
        searches.tuned_rbf_report(spark, data_dir, str(tmp_path)), "metric"
    )
    ((c, gamma, cv_auroc),) = {
        (row.c, row.gamma, row.cv_auroc) for row in actual.values()
    }
    exact_mean = rbf_auroc_summary(data_dir, c, gamma)[0]
    assert (
        exact_mean
        > max(rbf_auroc_summary(data_dir, *params)[0] for params in RBF_GRID) - 0.005
    )
    assert cv_auroc == approx(exact_mean, abs=0.01)

    duals = brute_force.solve_rbf_duals(train.x, train.y, c, gamma)
    scores = compute_margins(brute_force.kernel(test.x, train.x, gamma), duals)
    metric_values = {metric: row.metric_value for metric, row in actual.items()}
    assert metric_values == approx(
        brute_force.compute_metrics(test.y, scores, True), abs=0.01
    )
    assert len((tmp_path / "rbf_grid.csv").read_text().split()) == 1 + len(RBF_GRID)


@pytest.mark.parametrize("landmarks", [930, 240])
def test_kernel_approximation_is_within_tolerance_with_more_rows_than_landmarks(
    spark, data_dir, landmarks
):
    assert len(development(data_dir)[0].y) > landmarks
    grid = Grid("rbf", (1, 100), gammas=(0.1, 10, 100), landmarks=landmarks)
    for row in searches.select_rbf(spark, data_dir, grid=grid).collect():
        tolerance = 0.15 if row.c > 1 else 0.05 if row.gamma > 0.1 else 0.005
        assert_cv_scores_close(
            row, rbf_auroc_summary(data_dir, row.c, row.gamma), tolerance
        )
