"""Check metrics and curves against hand-computed values for eight samples with ties and zero scores."""

import pytest
from pytest import approx

from stayrisk.functions.labels import predicted_label
from stayrisk.operators.curves import roc_points
from stayrisk.operators.metrics import METRICS, evaluate, build_metric_report
from tests.support import assert_rows_equal, make_dataframe

SCORES = [
    (0.9, 1),
    (0.6, -1),
    (0.6, 1),
    (0.0, 1),
    (-0.0, -1),
    (-0.3, -1),
    (-0.5, 1),
    (-0.8, -1),
]
FULL_CURVE = [
    (0, 0),
    (0, 0.25),
    (0.25, 0.5),
    (0.5, 0.75),
    (0.75, 0.75),
    (0.75, 1),
    (1, 1),
]


def make_predictions_df(spark, rows=SCORES, zero_is_positive=False):
    scores_df = make_dataframe(spark, rows, "risk_score double, y int")
    return scores_df.withColumn(
        "label", predicted_label("risk_score", zero_is_positive)
    )


@pytest.mark.parametrize(
    ("zero_is_positive", "cells", "ratios"),
    [
        (False, (3, 1, 2, 2), (5 / 8, 2 / 3, 4 / 7, 1 / 2, 3 / 4)),
        (True, (2, 2, 1, 3), (5 / 8, 3 / 5, 2 / 3, 3 / 4, 1 / 2)),
    ],
)
def test_all_metrics(spark, zero_is_positive, cells, ratios):
    actual = evaluate(
        make_predictions_df(spark, zero_is_positive=zero_is_positive)
    ).first()
    assert (actual.tn, actual.fp, actual.fn, actual.tp) == cells
    ranking_metrics = (11 / 16, (1 + 2 / 3 + 3 / 5 + 4 / 7) / 4)
    assert [actual[name] for name in METRICS] == approx([*ratios, *ranking_metrics])


def test_undefined_metrics_are_zero_except_for_auroc(spark):
    expected = dict.fromkeys(METRICS, 0.0) | {"auroc": None}
    assert_rows_equal(
        build_metric_report(make_predictions_df(spark, [])), expected.items()
    )
    expected_all_negative = expected | {"accuracy": 1.0, "specificity": 1.0}
    assert_rows_equal(
        build_metric_report(make_predictions_df(spark, [(-1.0, -1)])),
        expected_all_negative.items(),
    )


@pytest.mark.parametrize("thin", [False, True])
def test_roc_thinning_drops_only_intermediate_collinear_points(spark, thin):
    expected_curve = [
        point for point in FULL_CURVE if not (thin and point == (0.25, 0.5))
    ]
    points_df = roc_points(make_predictions_df(spark), thin=thin).select(
        "point_no", "fpr", "tpr"
    )
    assert_rows_equal(
        points_df, [(index, *point) for index, point in enumerate(expected_curve)]
    )
