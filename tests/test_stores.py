"""Test that persisted tables handle interruptions and replays without losing or duplicating rows."""

import os
from datetime import date, datetime

import pytest
from stayrisk.sources import batches
from stayrisk.sources.batches import BatchTable, UpsertTable, read_or_build_table
from stayrisk.sources.maxima_store import MaximaStore
from stayrisk.sources.measurement_store import MeasurementStore
from tests.support import (
    BASE_TIMESTAMP,
    Stopped,
    assert_rows_equal,
    make_dataframe,
    make_heart_rate_df,
    measure_shuffle_bytes,
    stop_after_write,
)

SCHEMA = "key int, value string"
HEADER = "Time,Variable,Value\n"


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "odd [name]*"), SCHEMA)
    assert table.read().isEmpty()
    for batch_id, value in [(0, "kept"), (1, "first try"), (1, "second try")]:
        table.write(batch_id, make_dataframe(spark, [(1, value)], SCHEMA))
    assert_rows_equal(table.read(), [(1, "kept", 0), (1, "second try", 1)])
    assert_rows_equal(table.read(before=1), [(1, "kept", 0)])


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.write(0, make_dataframe(spark, [(1, "torn")], SCHEMA))
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert table.batches() == [] and table.read().isEmpty()
    table.write(table.next_batch(), make_dataframe(spark, [(1, "whole")], SCHEMA))
    assert_rows_equal(table.read(), [(1, "whole", 0)])


def test_upserts_keep_latest_row_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 2)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    changes = [[(1, "a"), (2, "b"), (3, "c")], [(1, None)], [], [(2, "d"), (4, "e")]]
    for batch_id, rows in enumerate(changes):
        table.upsert(batch_id, make_dataframe(spark, rows, SCHEMA))
    assert list(tmp_path.glob("snapshot-*"))
    assert_rows_equal(table.read(), [(1, None), (2, "d"), (3, "c"), (4, "e")])
    assert_rows_equal(table.read(before=3), [(1, None), (2, "b"), (3, "c")])
    assert_rows_equal(table.read(before=1), changes[0])


def test_compacted_batches_can_be_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 1)
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (3, 5):
        table.write(batch_id, make_dataframe(spark, [(batch_id, "a")], SCHEMA))
    table.compact(before=9)
    for marker in tmp_path.glob("batch-*/_SUCCESS"):
        marker.unlink()
    assert table.next_batch() == 6
    assert_rows_equal(table.read(), [(3, "a", 3), (5, "a", 5)])


def test_read_or_build_table_builds_only_once(spark, tmp_path):
    df = make_dataframe(spark, [(1, "a")], SCHEMA)
    assert_rows_equal(read_or_build_table(spark, str(tmp_path), lambda: df), [(1, "a")])
    assert_rows_equal(
        read_or_build_table(spark, str(tmp_path), pytest.fail), [(1, "a")]
    )


def test_refresh_includes_new_rows_in_latest_month(spark, tmp_path):
    store = MaximaStore(spark, str(tmp_path))
    rows = [
        (1, 5, None, "HR", 70, BASE_TIMESTAMP),
        (1, 6, None, "HR", 90, datetime(2024, 1, 31, 23)),
    ]
    store.refresh(make_dataframe(spark, rows[:1], "measurements"))
    store.refresh(make_dataframe(spark, rows, "measurements"))
    assert_rows_equal(
        store.read(), [(1, "max_HR", 90.0, 2, date(2024, 1, 1), date(2024, 1, 1))]
    )


def test_refresh_includes_late_data_for_earlier_month_after_interruption(
    spark, tmp_path
):
    months = [datetime(2024, number, 15) for number in (1, 2, 3)]
    rows = [(1, 5 + index, None, "HR", 70, month) for index, month in enumerate(months)]
    store = MaximaStore(spark, str(tmp_path))
    store.refresh(make_dataframe(spark, rows, "measurements"))
    with_late_row_df = make_dataframe(
        spark, [*rows, (1, 9, None, "HR", 150, months[1])], "measurements"
    )
    with stop_after_write("ledger"), pytest.raises(Stopped):
        store.refresh(with_late_row_df)
    store.refresh(with_late_row_df)
    assert_rows_equal(
        store.read(), [(1, "max_HR", 150.0, 4, date(2024, 1, 1), date(2024, 2, 1))]
    )
    assert len(list(tmp_path.glob("batch-*202401-*"))) == 1


def test_initial_load_shuffles_less_than_two_bytes_per_row(spark, tmp_path):
    df = make_heart_rate_df(spark)
    store = MeasurementStore(spark, str(tmp_path))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: store.start_from(df.union(df.where("pos < 5")))
    )
    assert store.lines().count() == df.count()
    assert 0 < shuffle_bytes < 2 * df.count()
