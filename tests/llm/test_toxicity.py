"""The toxicity classifier learns from text alone and is accurate on held-out rows."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.llm import jobs, text_cnn, toxicity
from stayrisk.llm.text_cnn import CnnConfig, TextCnn
from stayrisk.llm.toxicity import (
    TrainingConfig,
    calibrate,
    classify_toxicity,
    drop_toxic,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    tables_dir,
)
from tests.support import assert_rows_equal, make_dataframe, collect_by_key

SMALL_DESIGN = CnnConfig(table_rows=2**16, steps=300)
SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_synthetic_posts(count):
    """Generate (doc_id, text) rows in which every fourth post contains a synthetic insult."""
    insults = ["", "", "", "Grumblewart!"]
    return [
        (
            n,
            f"{make_random_text(n, 30, 300)} {insults[n % 4]} {make_random_text(-n, 9, 300)}",
        )
        for n in range(count)
    ]


def fitted(texts, labels, cnn_config):
    encoded = cnn_config.encode(pa.array(texts))
    return TextCnn.fit(encoded, np.array(labels), cnn_config), encoded


def test_gradients_match_finite_differences():
    labels = np.array([0, 0, 0, 1] * 3)
    model, encoded = fitted(
        [t for _, t in make_synthetic_posts(12)],
        labels,
        replace(SMALL_DESIGN, steps=20),
    )
    dense_gradients, (row_indices, row_gradients) = model.gradients(encoded, labels)
    embedding_gradient = np.zeros_like(model.table)
    np.add.at(embedding_gradient, row_indices, row_gradients[:, None])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.scores(encoded))).mean()

    params = [model.kernels, model.biases, model.output, model.intercept, model.table]
    for param, gradient in zip(params, [*dense_gradients, embedding_gradient]):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(step * gradient), rel=0.05
        )


def test_wide_filters_learn_word_order():
    rng = random.Random(0)
    labels = [rng.randrange(2) for _ in range(900)]
    phrases = "lost get", "get lost"
    texts = [
        f"{make_random_text(n, 4, 9)} {phrases[y]} {make_random_text(-n, 4, 9)}"
        for n, y in enumerate(labels)
    ]
    cnn_config = replace(SMALL_DESIGN, steps=1500, embedding_rate=1.0)
    model, _ = fitted(texts[:700], labels[:700], cnn_config)
    predicted = model.scores(cnn_config.encode(pa.array(texts[700:]))) >= 0.5
    assert (predicted == labels[700:]).mean() > 0.95


def test_scores_are_independent_of_block_size_and_batching(monkeypatch):
    texts = [text for _, text in make_synthetic_posts(40)] + ["", "..."]
    model, encoded = fitted(texts, [0, 0, 0, 1] * 10 + [0, 0], SMALL_DESIGN)
    batch_scores = model.scores(encoded)
    monkeypatch.setattr(text_cnn, "BLOCK_WORDS", 7)
    individual_scores = [
        model.scores(SMALL_DESIGN.encode(pa.array([text])))[0] for text in texts
    ]
    assert individual_scores == pytest.approx(batch_scores, abs=1e-6)


def test_serialised_weights_are_compact_and_round_trip():
    model, encoded = fitted(
        [text for _, text in make_synthetic_posts(40)], [0, 0, 0, 1] * 10, SMALL_DESIGN
    )
    weights = model.to_bytes()
    restored = TextCnn.from_bytes(weights, SMALL_DESIGN)
    assert (
        np.array_equal(restored.table, model.table)
        and len(weights) < model.table.nbytes / 10
    )
    assert np.array_equal(restored.scores(encoded), model.scores(encoded))


def test_model_is_not_materialised_on_driver(spark):
    cnn_config = CnnConfig(steps=20)
    docs_df = documents(
        spark, [(*post, "en") for post in make_synthetic_posts(40)], SCHEMA
    )
    labels_df = make_dataframe(
        spark, [(n, int(n % 4 == 3)) for n in range(40)], LABEL_SCHEMA
    )
    tracemalloc.start()
    try:
        scored_df = classify_toxicity(docs_df, labels_df, TrainingConfig(cnn_config))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        scored_df.count() == 40
        and peak_bytes < 4 * cnn_config.table_rows * cnn_config.dimensions
    )


def test_calibrates_threshold_per_language(spark):
    scores = {
        "low": (0.105, 0.305),
        "high": (0.705, 0.9),
        "clear": (0.0, 1.0),
        None: (0.605, 1.0),
    }
    rows = [(lang, pair[y], y) for lang, pair in scores.items() for y in (0, 1)] * 3
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    thresholds_df = calibrate(
        make_dataframe(spark, rows, "lang string, score double, toxic int"), "lang", 3
    )
    # Shrinkage puts the rare language's threshold a third of the way from the pooled 0.71 to its own 0.2.
    expected = [
        ("low", 0.3),
        ("high", 0.71),
        ("clear", 0.5),
        (None, 0.61),
        ("rare", 0.54),
    ]
    assert_rows_equal(thresholds_df, expected)


def test_single_class_language_uses_pooled_threshold(spark):
    rows = [("en", 0.105, 0), ("en", 0.305, 1), ("clean", 0.0, 0), ("toxic", 0.9, 1)]
    thresholds_df = calibrate(
        make_dataframe(spark, rows, "lang string, score double, toxic int"), "lang", 3
    )
    assert_rows_equal(thresholds_df, [("en", 0.3), ("clean", 0.3), ("toxic", 0.3)])


def test_calibration_uses_out_of_sample_scores_for_all_labels(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        toxicity, "calibrate", lambda *args: calls.append(args) or calibrate(*args)
    )
    # The labels are independent of the texts, so a model can only predict them through label leakage.
    docs_df = documents(
        spark, [(n, make_random_text(n, 30), "en") for n in range(120)], SCHEMA
    )
    labels_df = make_dataframe(
        spark, [(n, int(n % 4 == 0)) for n in range(120)], LABEL_SCHEMA
    )
    classify_toxicity(docs_df, labels_df, TrainingConfig(SMALL_DESIGN))
    calibration_df = calls[0][0]
    assert calibration_df.count() == 120 and calibration_df.corr("score", "toxic") < 0.3


def test_scores_edge_cases_and_drops_only_toxic_rows(spark):
    clean = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    posts = [
        (n, text, ["en", None][n % 7 == 0]) for n, text in make_synthetic_posts(400)
    ]
    toxic = [(None, make_random_text(1, 40_000) + " grumblewart", "xx")] * 2
    labels = [(n, int(n % 4 == 3)) for n in range(300)] + [
        (3, 0),
        (4, None),
        (None, 1),
        (8, 7),
    ]
    docs_df = documents(spark, clean + posts + toxic, SCHEMA)
    labels = make_dataframe(spark, labels, LABEL_SCHEMA)
    training_config = TrainingConfig(SMALL_DESIGN, max_rows=200, min_examples=5)

    scored_rows = classify_toxicity(docs_df, labels, training_config).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        len({row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)}) == 1
    )
    filtered_df = drop_toxic(docs_df, labels, training_config)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang"),
        clean + [p for p in posts if p[0] % 4 != 3],
    )


@pytest.mark.parametrize("count", [0, 8])
def test_drops_no_rows_without_labels(spark, count):
    docs_df = documents(
        spark, [(*post, "en") for post in make_synthetic_posts(count)], SCHEMA
    )
    assert (
        drop_toxic(
            docs_df,
            make_dataframe(spark, [], LABEL_SCHEMA),
            TrainingConfig(SMALL_DESIGN),
        ).count()
        == count
    )


def test_job_is_accurate_on_held_out_rows(spark):
    """Some toxic texts contain no insult and some clean ones do; the majority-class baseline is 89%."""
    scored_by_id = collect_by_key(
        jobs.toxicity_scores(spark, tables_dir("sf0.1")), "doc_id"
    )
    labels = read_stored_rows("labels", "doc_id", "toxic", tables="sf0.1")
    pairs = [
        (scored_by_id[doc_id].predicted, y)
        for doc_id, y in labels
        if scored_by_id[doc_id].held_out
    ]
    assert len(pairs) > 500 and sum(
        predicted == y for predicted, y in pairs
    ) > 0.98 * len(pairs)
