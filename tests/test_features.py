"""Test feature extraction, imputation and scaling on four stays with hand-computed results."""

import pytest
from pyspark.sql.functions import expr, lit

from stayrisk.experiments.datasets import DevelopmentDataset, raw_features
from stayrisk.experiments.holdout import (
    MissingLogsError,
    report_missing_logs,
    scale_cohorts,
)
from stayrisk.operators import joins
from stayrisk.operators.feature_profiles import summarise
from stayrisk.operators.features import compare_maxima
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.scaling import Scaler, fit_scaler
from stayrisk.variables import STATIC_VARIABLES, Variables
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    collect_by_key,
    make_measurements_df,
    make_heart_rate_df,
    measure_shuffle_bytes,
    sql_settings,
)

VARIABLES = Variables(series=("HR", "Temp"))


def make_log(static_values, *readings):
    return [
        *(
            ("00:00", name, value)
            for name, value in zip(STATIC_VARIABLES, static_values)
        ),
        *readings,
    ]


@pytest.fixture(scope="module")
def lines(spark):
    logs = {
        1: make_log(
            (54, 0, -1, 4, -1),
            ("00:07", "HR", 73),
            ("01:00", "Temp", 36.5),
            ("02:00", "Temp", 37.5),
            ("23:59", "HR", 120),
            ("24:00", "HR", 80),
            ("47:30", "HR", 90),
        ),
        2: make_log(
            (76, 1, 175, 2, 80),
            ("00:30", "HR", 100),
            ("01:00", "HR", -1),
            ("02:00", "HR", 60),
        ),
        3: make_log(
            (65, 1, 165, -1, 80),
            ("03:00", "Temp", 39.5),
            ("05:00", "HR", 70),
            ("30:00", "HR", -1),
        ),
        4: make_log(
            (32, -1, 185, 3, 80), ("25:00", "Temp", 36.5), ("26:00", "Weight", 82)
        ),
    }
    return make_measurements_df(spark, logs)


def extract_features(lines_df, feature_set="max", variables=VARIABLES, last_record=4):
    records_df = lines_df.sparkSession.range(1, last_record + 1).toDF("record_id")
    return raw_features(lines_df, records_df, feature_set, variables)


def column(matrix, name):
    rows = collect_by_key(matrix.rows, "record_id")
    return [rows[record_id][name] for record_id in sorted(rows)]


def test_missing_reading_is_skipped_or_resets_max(lines):
    assert column(extract_features(lines), "max_HR") == [120, 100, 70, None]
    reset_matrix = extract_features(lines, "max_reset")
    assert column(reset_matrix, "max_HR") == [120, 60, None, None]
    assert column(reset_matrix, "Age") == [54, 76, 65, 32]


def test_late_window_starts_at_24_hours_without_fallback(lines):
    windowed = extract_features(lines, "window", last_record=5)
    assert len(windowed.features) == 4 + 4 + 2 * 3
    assert_rows_equal(
        windowed.rows.select(
            "record_id", "median_HR", "min_HR", "median_Temp", "surgical_icu"
        ),
        [
            (1, 85.0, 80.0, 37.0, 1),
            (2, 80.0, 60.0, None, 0),
            (3, None, None, 39.5, 0),
            (4, None, None, 36.5, 0),
            (5, None, None, None, 0),
        ],
    )


def test_discovers_variables_from_logs(lines):
    discovered = Variables.from_logs(lines)
    assert discovered == Variables(STATIC_VARIABLES, ("HR", "Temp", "Weight"))
    assert column(extract_features(lines, variables=discovered), "max_Weight") == [
        None,
        None,
        None,
        82,
    ]


@pytest.mark.parametrize("feature_set", ["max", "window"])
def test_supports_special_characters_in_variable_names(spark, feature_set):
    name = "O2 sat. (`arm's` \\ %)"
    lines_df = make_measurements_df(
        spark, {key: make_log([1] * 5, ("01:00", name, key)) for key in (1, 2, 3)}
    )
    raw = extract_features(lines_df, feature_set, Variables(series=(name,)))
    assert column(fit_scaler(raw).apply(raw), f"max_{name}") == [0, 0.5, 1, 0.5]


@pytest.mark.parametrize("feature_set", ["max", "window"])
def test_resolves_column_name_collisions(spark, feature_set):
    names = ["y", "max_HR", "", "", "", "HR", "hr"]
    lines_df = make_measurements_df(
        spark, {1: [("01:00", name, pos) for pos, name in enumerate(names)]}
    )
    records_df = make_dataframe(spark, [(1, -1)], "record_id bigint, y int")
    row = raw_features(
        lines_df, records_df, feature_set, Variables.from_logs(lines_df)
    ).rows.first()
    assert [row[name] for name in ("y", "y'", "max_HR''", "max_HR", "max_hr'")] == [
        -1,
        0,
        1,
        5,
        6,
    ]


def test_rejects_invalid_options(lines):
    with pytest.raises(ValueError, match="do not fit"):
        Variables(series=tuple(map(str, range(1000))))
    with pytest.raises(ValueError, match="feature set"):
        extract_features(lines, "sum")
    with pytest.raises(ValueError, match="filling"):
        fit_scaler(extract_features(lines), "mode")


def test_mean_and_median_imputation_values(lines):
    raw = extract_features(lines)
    means, medians = (
        fit_scaler(raw, imputation).ranges for imputation in ("mean", "median")
    )
    assert (means["Age"].fill, medians["Age"].fill) == (56.75, 59.5)
    assert (means["max_HR"].fill, medians["max_HR"].fill) == (
        pytest.approx(290 / 3),
        100,
    )


def test_scaled_features_and_summary_statistics(lines):
    raw = extract_features(lines)
    scaled = fit_scaler(raw).apply(raw)
    assert column(scaled, "max_HR") == pytest.approx([1, 0.6, 0, 8 / 15])
    assert column(scaled, "Weight") == [0, 0, 0, 0]
    summary = collect_by_key(summarise(scaled), "feature")
    assert (summary["Age"].mean, summary["Age"].inter) == (0.5625, 0.4375)
    assert (summary["Weight"].mean, summary["Weight"].inter) == (0, 0)


def test_scaler_round_trips_and_transforms_new_rows_without_refitting(spark):
    schema = "record_id int, constant double, spread double, unseen double"
    train_df = make_dataframe(spark, [(1, 5, 0.1, None), (2, 5, 0.3, None)], schema)
    train_matrix = FeatureMatrix.keyed_by(train_df, "record_id")
    scaler = fit_scaler(train_matrix)
    assert Scaler.from_table(scaler.to_table(train_matrix)) == scaler

    new_matrix = train_matrix.with_rows(
        make_dataframe(spark, [(3, 7, 0.5, 9), (4, None, None, None)], schema)
    )
    assert_rows_equal(scaler.apply(new_matrix).rows, [(3, 0, 2, 0), (4, 0, 0.5, 0)])
    assert_rows_equal(
        scaler.apply(new_matrix, shift_constants=True).rows,
        [(3, 2, 2, 0), (4, 0, 0.5, 0)],
    )


def test_scaler_can_be_fit_on_training_records_only(spark):
    rows = [(1, "train", "training_full", 0), (2, "train", "training_full", 2)]
    rows += [(3, "test", "challenge", 4), (4, "test", "challenge", 8)]
    df = make_dataframe(
        spark, rows, "record_id int, split string, cohort string, a double"
    )
    raw = FeatureMatrix(df, ("a",))
    assert column(DevelopmentDataset.from_raw(raw).scaled, "a") == [0, 0.25, 0.5, 1]
    assert column(
        DevelopmentDataset.from_raw(raw, scale_on_train=True).scaled, "a"
    ) == [0, 1, 2, 4]
    assert column(scale_cohorts(raw), "a") == [0, 1, 0, 1]
    assert column(scale_cohorts(raw, scale_on_training=True), "a") == [0, 1, 2, 4]


def test_strict_mode_reports_and_raises_on_missing_logs(lines, tmp_path):
    raw = extract_features(lines, last_record=5).with_column("cohort", lit("challenge"))
    with pytest.raises(MissingLogsError):
        report_missing_logs(raw, str(tmp_path), strict=True)
    assert (
        tmp_path / "missing_logs.csv"
    ).read_text() == "record_id,cohort\n5,challenge\n"


def test_series_without_missing_readings_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    decreasing_reading = expr("if(record_id % 50 = 0 AND pos = 100, -1D, 1000D - pos)")
    lines_df = make_heart_rate_df(spark, records=400).withColumn(
        "reading", decreasing_reading
    )
    expected = [
        (key, "HR", 995.0, 995.0 if key % 50 else 899.0, not key % 50)
        for key in range(400)
    ]
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: assert_rows_equal(compare_maxima(lines_df), expected)
        )
    assert 0 < shuffle_bytes < lines_df.count()
