"""Each pipeline stage removes only the content it targets. All test texts are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    tokenizer_path,
)
from tests.support import assert_rows_equal, make_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run(spark, data_dir, rows, labels, benchmark_rows):
    rows = [
        (doc_id, text, text and "en", None, len(text) if text else None)
        for doc_id, text in rows
    ]
    tables = {
        "documents": documents(spark, rows, SCHEMA),
        "labels": make_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_dataframe(
            spark, benchmark_rows, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    packed_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == tables["documents"].dtypes for stage_df in stage_dfs)
    return stage_dfs, packed_df


def test_stages_remove_targeted_content_and_preserve_edge_cases(spark, tmp_path):
    question = make_random_text("question", 20)
    clean = [(n, make_random_text(n, 60, 300)) for n in range(150)] + list(
        dict.fromkeys(make_edge_case_rows(3000))
    )
    toxic = [
        (n, make_random_text(n, 60, 300) + " grumblewart") for n in range(150, 200)
    ]
    duplicates = [
        (300, clean[0][1]),
        (301, clean[1][1] + " more"),
        *make_edge_case_rows()[6:8],
    ]
    contaminated = [(400, f"{make_random_text(400, 60)} {question}")]
    clean += [
        (600 + n, f"Mail {make_random_text(600 + n, 60, 300)} now") for n in range(3)
    ]
    pii_row = (500, "Mail Xylander nobody@example.org now")
    masked_row = (500, "Mail [REMOVED] [EMAIL] now")
    labels = [(n, int(n >= 150)) for n in range(190)]
    rows = [*clean, pii_row, *contaminated, *duplicates, *toxic]
    stage_dfs, packed_df = run(spark, tmp_path, rows, labels, [(1, question)])

    extra_rows_by_stage = [
        [pii_row, *contaminated, *duplicates],
        [pii_row, *contaminated],
        [pii_row],
        [masked_row],
    ]
    for stage_df, extra_rows in zip(stage_dfs, extra_rows_by_stage):
        assert_rows_equal(stage_df.select("doc_id", "text"), clean + extra_rows)
    assert stage_dfs[-1].where("n_chars != length(text)").count() == 0
    assert packed_df.where("piece = 0").count() == len(clean) + 1
    ids = np.frombuffer(packed_df.where("doc_id = 500").first().ids, "<u4").tolist()
    assert Tokenizer.from_file(tokenizer_path()).decode(ids[:-1]) == masked_row[1]


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], [], [])[1].count() == 0
