"""Test solver convergence on typical and degenerate datasets."""

import numpy as np
import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr
from pytest import approx

from stayrisk.models import landmarks, newton, selection, sums
from stayrisk.models.landmarks import fit_rbf_ridge
from stayrisk.models.parts import ModelPartitioning
from stayrisk.models.selection import fit, grid_search
from stayrisk.models.settings import LinearRidge, Logistic, ConvergenceError, RbfRidge
from stayrisk.operators.matrix import FeatureMatrix
from tests import brute_force
from tests.support import (
    Stopped,
    assert_rows_equal,
    make_dataframe,
    stop_after_write,
    collect_sorted_rows,
)

TOY_X = np.array([(0, 1), (0.25, 0.75), (0.5, 1), (0.75, 0.5), (0.5, 0.25), (1, 0)])
TOY_Y = np.array([-1, -1, -1, -1, 1, 1])


def make_matrix(spark, x, y):
    feature_names = tuple(f"x{index}" for index in range(x.shape[1]))
    rows = [
        (index, index % 3, int(label), *row)
        for index, (label, row) in enumerate(zip(y, x))
    ]
    schema = "record_id bigint, fold int, y int, " + ", ".join(
        f"{name} double" for name in feature_names
    )
    return FeatureMatrix(make_dataframe(spark, rows, schema), feature_names)


def make_noisy_dataset(num_rows=300, width=6):
    rng = np.random.default_rng(num_rows)
    x = rng.random((num_rows, width))
    return x, np.where(x[:, 0] - x[:, 1] + rng.normal(0, 0.3, num_rows) > 0.2, 1, -1)


def collect_risk_scores(model, matrix):
    return np.array(
        [row.risk_score for row in model.score(matrix).orderBy("record_id").collect()]
    )


def test_linear_models_match_known_coefficients(spark):
    matrix = make_matrix(spark, TOY_X, TOY_Y)
    expected = {
        Logistic("l2"): [0.173598, -0.920589],
        Logistic("l2", class_weight="balanced"): [0.457512, -0.743498],
        Logistic("l1"): [0, -0.720288],
        Logistic("l1", c=0.1): [0, 0],
    }
    actual = fit(matrix, list(expected)).coefs[:, 0]
    assert actual == approx(np.array(list(expected.values())), abs=1e-6)
    assert fit(matrix, [LinearRidge()]).coefs[0, 0] == approx(
        [0.478238, -1.057158], abs=1e-6
    )


@pytest.mark.parametrize("penalty", ["l1", "l2", None])
def test_logistic_regression_matches_mllib(spark, penalty):
    x, y = make_noisy_dataset(width=3)
    matrix = make_matrix(spark, x, y)
    train_df = matrix.rows.coalesce(1).select(
        array_to_vector(matrix.vector()).alias("features"),
        expr("DOUBLE(y = 1) AS label"),
        expr("if(y = 1, 5D, 1D) AS weight"),
    )
    mllib_model = LogisticRegression(
        regParam=1 / np.where(y == 1, 5, 1).sum() if penalty else 0,
        elasticNetParam=float(penalty == "l1"),
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        tol=1e-12,
    ).fit(train_df)
    actual = fit(matrix, [Logistic(penalty, class_weight=(1, 5))]).coefs[0, 0]
    assert actual == approx(mllib_model.coefficients.toArray(), abs=1e-4)


@pytest.mark.parametrize("count", [4, 25, 300])
def test_optimality_with_duplicate_zero_and_separating_features(spark, count):
    x, y = make_noisy_dataset(count, width=8)
    x[:, 2], x[:, 3], x[:, 4] = x[:, 0], 0, np.arange(count) == 0
    settings = [
        Logistic(penalty, c) for penalty in ("l1", "l2") for c in (0.001, 1.0, 1000.0)
    ]
    for setting, (w,) in zip(settings, fit(make_matrix(spark, x, y), settings).coefs):
        neg_gradient = setting.c * (y / (1 + np.exp(y * (x @ w)))) @ x
        assert w[3] == 0
        if setting.penalty == "l2":
            assert neg_gradient == approx(w, abs=1e-5)
        else:
            assert neg_gradient[w != 0] == approx(np.sign(w[w != 0]), abs=1e-5)
            assert np.abs(neg_gradient).max() <= 1 + 1e-5


def test_held_out_fold_is_excluded_from_training_and_class_weights(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 2)
    x, y = make_noisy_dataset()
    matrix = make_matrix(spark, x, y)
    partitioning = ModelPartitioning.held_out_folds(3)
    matrix = matrix.with_rows(matrix.rows.repartition(5))
    logistic_coefs = fit(
        matrix, [Logistic(class_weight="balanced")], partitioning
    ).coefs[0]
    ridge_coefs = fit(matrix, [LinearRidge(c=10)], partitioning).coefs[0]
    for fold in range(3):
        train_mask = np.arange(len(y)) % 3 != fold
        assert logistic_coefs[fold] == approx(
            brute_force.logistic(x[train_mask], y[train_mask], weights="balanced")
        )
        assert ridge_coefs[fold] == approx(
            brute_force.fit_linear_ridge(x[train_mask], y[train_mask], c=10)
        )


@pytest.mark.parametrize(
    ("setting", "label"), [(Logistic(), -1), (LinearRidge(), 1), (RbfRidge(), 1)]
)
def test_model_fitted_on_empty_data_scores_zero(spark, setting, label):
    matrix = make_matrix(spark, TOY_X, TOY_Y)
    scored_df = fit(matrix.where(col("y") == 0), [setting]).score(matrix)
    assert_rows_equal(scored_df.select("risk_score", "label"), [(0.0, label)] * 6)


def test_rejects_out_of_range_fold(spark):
    with pytest.raises(SparkRuntimeException, match="fold must be one of"):
        fit(
            make_matrix(spark, TOY_X, TOY_Y),
            [LinearRidge()],
            ModelPartitioning.held_out_folds(2),
        )


def test_rejects_null_features(spark):
    matrix = FeatureMatrix(
        make_dataframe(spark, [(1, None)], "y int, a double"), ("a",)
    )
    with pytest.raises(PythonException, match="must be filled"):
        fit(matrix, [Logistic()])


def test_landmarks_approximate_exact_fit_and_preserve_ties(spark, monkeypatch):
    monkeypatch.setattr(landmarks, "FAN_IN", 3)
    x, y = make_noisy_dataset(900)
    x[::3] = x[0]
    matrix = make_matrix(spark, x, y)
    scores = collect_risk_scores(
        fit_rbf_ridge(matrix, [RbfRidge(landmarks=80)]), matrix
    )
    assert scores == approx(
        brute_force.kernel(x, x, 0.1) @ brute_force.solve_rbf_duals(x, y), abs=0.01
    )
    assert len(set(scores[::3])) == 1


def test_moment_aggregation_does_not_shuffle_or_explode_input_rows(spark, capsys):
    x, y = make_noisy_dataset()
    vectors_df = ModelPartitioning.held_out_folds(3).vectors(
        make_matrix(spark, x, y), "y"
    )
    settings = [RbfRidge(gamma=gamma) for gamma in (0.1, 1.0)]
    landmarks._aggregate_landmark_moments(
        vectors_df, len(y), x[:4], settings, 3
    ).explain()
    plan = capsys.readouterr().out.rpartition("MapInArrow")[2]
    assert "Exchange" not in plan and "Generate" not in plan


def test_moment_aggregation_returns_one_row_per_model_regardless_of_partition_count(
    spark,
):
    x, y = make_noisy_dataset()
    vectors_df = ModelPartitioning.held_out_folds(3).vectors(
        make_matrix(spark, x, y), "y"
    )
    settings = [RbfRidge(gamma=gamma) for gamma in (0.1, 1.0)]

    def collect_moments(num_partitions):
        moments_df = landmarks._aggregate_landmark_moments(
            vectors_df.repartition(num_partitions), len(y), x[:4], settings, 3
        )
        return np.array(
            [np.frombuffer(row.moments) for row in sorted(moments_df.collect())]
        )

    multi_partition_moments = collect_moments(6)
    assert len(multi_partition_moments) == len(settings) * 3
    assert multi_partition_moments == approx(collect_moments(1))


def test_l1_step_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(newton, "ROUNDS_PER_FEATURE", 0)
    with pytest.raises(ConvergenceError):
        fit(make_matrix(spark, TOY_X, TOY_Y), [Logistic("l1")])


def test_grid_search_resumes_with_only_unfinished_settings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(selection, "SETTINGS_PER_SAVE", 2)
    matrix = make_matrix(spark, *make_noisy_dataset())
    grid = [LinearRidge(c) for c in (0.001, 0.1, 10.0)]
    uninterrupted_results = collect_sorted_rows(grid_search(matrix, grid, folds=3))

    fitted_settings = []
    monkeypatch.setattr(
        selection, "fit", lambda *args: fitted_settings.extend(args[1]) or fit(*args)
    )
    with stop_after_write(tmp_path.name), pytest.raises(Stopped):
        grid_search(matrix, grid, folds=3, progress_dir=str(tmp_path))
    assert fitted_settings == grid[:2]
    assert_rows_equal(
        grid_search(matrix, grid, folds=3, progress_dir=str(tmp_path)),
        uninterrupted_results,
    )
    assert fitted_settings == grid

    grid_search(
        matrix.where(col("record_id") > 0),
        grid[:1],
        folds=3,
        progress_dir=str(tmp_path),
    )
    assert fitted_settings == grid + grid[:1]


def test_grid_search_selects_first_setting_on_tie(spark):
    grid = [Logistic("l1", 0.002), Logistic("l1", 0.001)]
    results_df = grid_search(
        make_matrix(spark, *make_noisy_dataset()), grid, ["auroc"], folds=3
    )
    expected = [(0.002, 0.5, True), (0.001, 0.5, False)]
    assert_rows_equal(results_df.select("c", "cv_mean", "is_best"), expected)


@pytest.mark.parametrize(
    "unusable",
    [
        lambda matrix: grid_search(matrix, [Logistic()], ["f1-score"]),
        lambda matrix: grid_search(matrix, []),
        lambda matrix: fit(matrix, [Logistic(), RbfRidge()]),
        lambda _: Logistic("elastic"),
        lambda _: Logistic(c=0),
        lambda _: Logistic(class_weight="even"),
        lambda _: RbfRidge(gamma=-1),
        lambda matrix: fit(matrix, [RbfRidge(landmarks=5), RbfRidge(landmarks=6)]),
    ],
)
def test_rejects_invalid_arguments(spark, unusable):
    with pytest.raises(ValueError):
        unusable(make_matrix(spark, TOY_X, TOY_Y))
