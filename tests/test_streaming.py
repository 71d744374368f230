"""Test that streams match batch results regardless of arrival order, batching or restarts."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stayrisk.plans import streams, streams_sql
from stayrisk.plans.inputs import load_linear_models
from stayrisk.sources import batches
from stayrisk.sources.tables import stream_table, write_table
from stayrisk.streaming.features import StreamingMaxFeatures, StreamingWindowFeatures
from stayrisk.streaming.job import HistoryStore
from stayrisk.streaming.monitors import ScorerMonitor
from stayrisk.streaming.risk import RiskAlerts
from stayrisk.variables import STANDARD_VARIABLES
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    BASE_TIMESTAMP,
    assert_matches_sql,
    assert_rows_equal,
    make_dataframe,
    stop_after_write,
    write_tables,
)

# Job name -> (source table, table whose write is followed by a simulated failure).
STREAMS = {
    "stream_ingest_logs": ("log_files", "lines"),
    "stream_max_features": ("measurements", "features"),
    "stream_window_features": ("measurements", "keys"),
    "stream_risk_scores": ("measurements", "scores"),
    "stream_risk_alerts": ("measurements", "rows"),
    "stream_load_monitor": ("measurements", "days"),
    "stream_scorer_monitor": ("outside_scores", "latest"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 1)
    job, (source, stop_after_table) = getattr(streams, name), STREAMS[name]
    tables = make_edge_case_tables()
    rows = tables.pop(source)
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "output")

    write_tables(data_dir, {source: rows[0::3]})
    job(spark, data_dir, output_dir)

    write_tables(data_dir, {source: rows[1::3]})
    with stop_after_write(stop_after_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, data_dir, output_dir)

    write_tables(data_dir, {source: rows[2::3]})
    result_df = job(spark, data_dir, output_dir)
    assert_matches_sql(result_df, data_dir, getattr(streams_sql, name.upper()))


def test_alert_is_retracted_by_same_load_but_not_by_later_load(spark, tmp_path):
    later_timestamp = BASE_TIMESTAMP + timedelta(hours=1)
    tables = {
        "risk_models": [("model", "logistic", None)],
        "model_terms": [
            ("model", "max_HR", 0, 0, 1, 1),
            ("model", "max_GCS", 0, 0, 1, -10),
        ],
        "measurements": [
            (record_id, 5, "01:00", "HR", 80, BASE_TIMESTAMP) for record_id in (1, 2)
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "output")
    assert streams.stream_risk_alerts(spark, data_dir, output_dir).count() == 2

    low_risk_rows = [
        (1, 6, "01:00", "GCS", 15, BASE_TIMESTAMP),
        (2, 6, "01:00", "GCS", 15, later_timestamp),
    ]
    write_tables(data_dir, {"measurements": low_risk_rows})
    alerts_df = streams.stream_risk_alerts(spark, data_dir, output_dir)
    assert_rows_equal(alerts_df, [("model", 2, BASE_TIMESTAMP, 80.0)])


def test_stream_splits_backlog_into_batches_and_processes_old_files(
    spark, tmp_path, monkeypatch
):
    def append_measurement(pos):
        write_tables(
            tmp_path, {"measurements": [(1, pos, "01:00", "HR", pos, BASE_TIMESTAMP)]}
        )

    def run_and_get_max_hr():
        return (
            streams.stream_max_features(spark, str(tmp_path), str(output_dir))
            .first()
            .max_HR
        )

    monkeypatch.setattr("stayrisk.sources.tables.STREAM_BYTES_PER_TASK", 1)
    output_dir = tmp_path / "output"
    append_measurement(5)
    append_measurement(6)
    assert (
        run_and_get_max_hr() == 6
        and len(list(output_dir.glob("features/batch-*"))) == 2
    )
    append_measurement(7)
    os.utime(max(tmp_path.glob("measurements.parquet/*")), (10**9, 10**9))
    assert run_and_get_max_hr() == 7


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def append_measurement(pos, reading):
        write_tables(
            tmp_path,
            {"measurements": [(1, pos, "01:00", "HR", reading, BASE_TIMESTAMP)]},
        )

    job = StreamingMaxFeatures(spark, str(tmp_path / "output"))
    assert job.read().isEmpty()
    append_measurement(5, 70)
    query = job.start(
        stream_table(spark, str(tmp_path), "measurements"), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.read().first().max_HR == 70
        append_measurement(6, 95)
        deadline = time.monotonic() + 60
        while job.read().first().max_HR != 95:
            assert time.monotonic() < deadline
    finally:
        query.stop()


def make_hourly_batches(num_batches):
    """Yield hourly batches with one stay spanning all batches and one stay unique to each."""
    for hour in range(num_batches):
        loaded_at, elapsed = BASE_TIMESTAMP + timedelta(hours=hour), f"{2 * hour:02}:00"
        readings = [
            (1, ["HR", "GCS"][hour % 2], hour * 37 % 23),
            (100 + hour, "HR", hour),
        ]
        yield [
            (record_id, 5 + hour, elapsed, name, reading, loaded_at)
            for record_id, name, reading in readings
        ]


def test_alerts_do_not_read_history_across_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 6)
    monkeypatch.setattr(HistoryStore, "earlier", pytest.fail)
    hourly_batches = list(make_hourly_batches(20))
    tables = {
        "risk_models": [("model", "logistic", None)],
        "model_terms": [
            ("model", "max_HR", 0, 9, 10, 1),
            ("model", "max_GCS", 0, 0, 2, -1),
        ],
        "measurements": sum(hourly_batches, []),
    }
    data_dir = write_tables(tmp_path, tables)
    job = RiskAlerts(
        spark, str(tmp_path / "output"), load_linear_models(spark, data_dir)
    )
    for batch_id, rows in enumerate(hourly_batches):
        job.apply(job.prepare(make_dataframe(spark, rows, "measurements")), batch_id)
    assert_matches_sql(job.read(), data_dir, streams_sql.STREAM_RISK_ALERTS)
    assert job.read().where("record_id = 1").first().alerted_at > BASE_TIMESTAMP


def test_medians_read_only_updated_series_from_bounded_number_of_dirs(
    spark, tmp_path, monkeypatch
):
    def spy_on_earlier(history, batch_id, keys):
        history_reads.append(original_earlier(history, batch_id, keys))
        return history_reads[-1]

    history_reads = []
    original_earlier = HistoryStore.earlier
    hourly_batches = list(make_hourly_batches(20))
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 6)
    monkeypatch.setattr(HistoryStore, "earlier", spy_on_earlier)
    job = StreamingWindowFeatures(spark, str(tmp_path / "output"))
    for batch_id, rows in enumerate(hourly_batches):
        job.apply(job.prepare(make_dataframe(spark, rows, "measurements")), batch_id)
    data_dir = write_tables(tmp_path, {"measurements": sum(hourly_batches, [])})
    write_table(
        STANDARD_VARIABLES.to_catalog(spark), f"{data_dir}/variable_catalog.parquet"
    )
    assert_matches_sql(job.read(), data_dir, streams_sql.STREAM_WINDOW_FEATURES)
    assert (
        max(len(set(map(os.path.dirname, df.inputFiles()))) for df in history_reads)
        <= 6
    )
    assert_rows_equal(
        history_reads[-1].select("record_id", "var_name", "is_late").distinct(),
        [(1, "GCS", True)],
    )


def test_scorer_monitor_writes_only_changed_keys_and_weeks(spark, tmp_path):
    weeks = [BASE_TIMESTAMP + timedelta(weeks=offset) for offset in range(6)]
    outcomes_df = make_dataframe(
        spark, [(key, key, 1, 1) for key in range(6)], "outcomes"
    )
    job = ScorerMonitor(spark, str(tmp_path), outcomes_df)
    first_batch = [("a", key, week, 1, 0.5) for key, week in enumerate(weeks)]
    second_batch = [
        ("a", 0, weeks[1], -1, 0.5),
        ("a", 5, weeks[3], -1, 0.5),
        first_batch[2],
    ]
    for batch_id, scores in enumerate([first_batch, second_batch]):
        job.apply(make_dataframe(spark, scores, "outside_scores"), batch_id)
    written_dfs = (
        spark.read.parquet(f"{tmp_path}/{name}/batch-*1-*")
        for name in ("latest", "weeks")
    )
    assert [df.count() for df in written_dfs] == [1, 2]
    assert_rows_equal(job.read().select("fn", "tp"), [(1, 1)] + [(0, 1)] * 4)
