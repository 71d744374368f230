"""Token files round-trip exactly, whether read with Spark or a standalone Arrow reader."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.llm import jobs, ragged
from stayrisk.llm.token_files import (
    TokenFileLayout,
    TokenFileReader,
    read_documents,
    write_token_files,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    reference_encodings,
    make_random_text,
    read_stored_rows,
    tables_dir,
)
from tests.support import assert_rows_equal, sql_settings


def encode_documents(rows):
    encodings = reference_encodings([text for _, text in rows])
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


def test_edge_cases_round_trip_across_tasks_files_and_batches(
    spark, vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr(ragged, "BATCH_BYTES", 300)
    # "!" has the same token ID as the end-of-document marker.
    rows = make_edge_case_rows() + [
        (500 - n, make_random_text(n, n % 40) + "!") for n in range(200)
    ]
    output_dir = tmp_path / "token files [1]"
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        layout = TokenFileLayout(end_id=0, sequence_length=16, file_tokens=700)
        manifest_df = write_token_files(
            documents(spark, rows), vocabulary, str(output_dir), layout
        )
    stored_df = read_documents(spark, str(output_dir))
    expected = [
        (row[0], len(ids), ids.tobytes())
        for row, ids in zip(rows, encode_documents(rows))
    ]
    assert_rows_equal(stored_df.drop("start"), expected)

    sorted_rows = stored_df.orderBy("start").collect()
    assert [row.doc_id for row in sorted_rows] == [None] * 2 + sorted(
        r[0] for r in rows if r[0]
    )
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(r.n_tokens for r in sorted_rows[:-1]),
    ]

    token_stream = []
    n_sequences = 0
    entries = manifest_df.orderBy("file").collect()
    for entry in entries:
        assert (entry.first_token, entry.first_sequence) == (
            len(token_stream),
            n_sequences,
        )
        for ids, mask in TokenFileReader(str(output_dir / entry.file)):
            assert len(ids) == len(mask) == 16
            token_stream += ids.filter(mask).to_pylist()
            n_sequences += 1
    assert len(entries) > 10
    assert np.array(token_stream, "<u4").tobytes() == b"".join(
        row.ids for row in sorted_rows
    )


def test_random_access_is_zero_copy(spark, vocabulary, tmp_path):
    docs_df = documents(spark, [(1, make_random_text(0, 20_000))])
    entry = write_token_files(
        docs_df, vocabulary, str(tmp_path), TokenFileLayout(0, 128)
    ).first()
    allocated_before = pa.total_allocated_bytes()
    reader = TokenFileReader(str(tmp_path / entry.file))
    ids, mask = reader[300]
    assert (
        pa.total_allocated_bytes() == allocated_before
        and len(reader) == entry.n_sequences
    )
    expected = encode_documents([(1, make_random_text(0, 20_000))])[0][300 * 128 :][
        :128
    ]
    assert (
        mask.true_count == 128 and (ids.to_numpy(zero_copy_only=True) == expected).all()
    )


def test_empty_input_commits_empty_output(spark, vocabulary, tmp_path):
    args = documents(spark, []), vocabulary, str(tmp_path), TokenFileLayout(0)
    assert write_token_files(*args).count() == 0
    assert read_documents(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_job_reports_every_document(spark):
    rows = sorted(read_stored_rows("documents", "doc_id", "text"))
    all_ids = encode_documents(rows)
    offsets = accumulate(map(len, all_ids), initial=0)
    expected = [
        (r[0], offset, len(ids), zlib.crc32(ids))
        for r, offset, ids in zip(rows, offsets, all_ids)
    ]
    assert_rows_equal(jobs.token_file_audit(spark, tables_dir()), expected)
