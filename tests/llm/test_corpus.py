"""Test that the partition count of a materialized DataFrame scales with its row count."""

import pytest

from stayrisk.llm import corpus


@pytest.mark.parametrize("rows_per_core, tasks_per_core", [(1, 1), (20, 2), (100, 5)])
def test_coalesces_only_small_partitions(
    spark, monkeypatch, rows_per_core, tasks_per_core
):
    monkeypatch.setattr(corpus, "COMPACT_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    df = corpus.materialize_and_coalesce(
        spark.range(0, rows_per_core * cores, 1, 5 * cores)
    )
    assert df.rdd.getNumPartitions() == tasks_per_core * cores
    assert sorted(row.id for row in df.collect()) == list(range(rows_per_core * cores))
