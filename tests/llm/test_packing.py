"""Test that sequence packing preserves all tokens, respects capacity and is near-optimal."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayrisk.llm import jobs
from stayrisk.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from stayrisk.llm.packing_plan import plan_bins
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    reference_encodings,
    read_stored_rows,
    tables_dir,
)
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows


def brute_force_chunks(rows, capacity):
    for (doc_id, _), encoding in zip(
        rows, reference_encodings([text for _, text in rows])
    ):
        token_ids = np.array([*encoding.ids, 2], "<u4")
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def get_sequence_lengths(packed_df):
    """Return each sequence's token count, asserting that chunks and sequence ids are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 60), st.one_of(st.integers(1, 9), st.integers(1, 10**12))
    ),
    st.integers(1, 40),
    st.sampled_from([0.0, 0.1, 1 / 3, 1.0]),
)
def test_plan_assigns_each_chunk_once_within_capacity(
    histogram, n_groups, small_fraction
):
    assigned_counts = Counter()
    for run in plan_bins(histogram, 60, n_groups, small_fraction):
        assert (
            run.count > 0 and 0 < sum(n * repeats for n, repeats in run.content) <= 60
        )
        for length, repeats in run.content:
            assigned_counts[length] += repeats * run.count
    assert assigned_counts == histogram


def test_bin_configurations_outperform_best_fit_on_its_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert sum(run.count for run in plan_bins(histogram, 100, 50, 1.0)) == 11000
    assert sum(run.count for run in plan_bins(histogram, 100, 50, 0.2)) == 9000


def test_plan_is_compact_and_near_optimal_for_trillions_of_chunks():
    rng = random.Random(0)
    histogram = {
        n: int(rng.uniform(1, 1.2) * 1e10 * math.exp(-n / 900)) for n in range(1, 1025)
    }
    bins = plan_bins(histogram, 1024, 512, 1 / 3)
    assert sum(len(run.content) for run in bins) < 10_000
    assert (
        sum(run.count for run in bins)
        < 1.002 * sum(map(math.prod, histogram.items())) / 1024
    )


def test_packs_and_assembles_edge_case_rows_without_token_loss(spark, vocabulary):
    rows = make_edge_case_rows()
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), vocabulary, 2, 64), 64
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), brute_force_chunks(rows, 64)
    )
    assert max(get_sequence_lengths(packed_df)) == 64
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_packing_is_partition_independent_and_overwrites_conflicting_columns(spark):
    rows = [(n % 50, 3 if n % 3 else n % 10 + 1, "old", "extra") for n in range(600)]
    chunks_df = make_dataframe(
        spark, rows, "doc_id bigint, length int, offset string, rank string"
    )
    packed_df = pack_pieces(chunks_df, 10)
    assert packed_df.columns == ["doc_id", "length", "offset", "rank", "sequence_id"]
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(chunks_df.repartition(5), 10)
    )
    assert sum(get_sequence_lengths(packed_df)) == sum(row[1] for row in rows)


def test_handles_empty_input(spark, vocabulary):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), vocabulary, 2, 8), 8
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(make_dataframe(spark, [(3,), (length,)], "length int"), 8)


def test_packing_job_is_within_two_percent_of_lower_bound(spark):
    packed_df = jobs.packed_pieces(spark, tables_dir("sf0.01"))
    chunks = brute_force_chunks(
        read_stored_rows("documents", "doc_id", "text", tables="sf0.01"), 1024
    )
    expected = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) == 1024 and len(lengths) <= 1.02 * sum(lengths) / 1024
