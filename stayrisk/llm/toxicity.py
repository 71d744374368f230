"""Toxicity scoring and filtering of documents, with thresholds calibrated per language.

A task trains the `text_cnn` model on a bounded sample of the labelled documents, with text as the
only feature. Spark then scores every document and aggregates over all labelled documents to choose
each language's threshold. Calibration uses out-of-fold scores for documents in the training sample.

Labels are rows of `doc_id` and `toxic`. Values other than 0 and 1 are ignored, and 1 takes
precedence if a document has both.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from stayrisk.llm.corpus import (
    materialize_and_coalesce,
    limit_by_rows_and_bytes,
    select_id_and_text,
    map_batches,
    map_text_batches,
    text_key,
    anti_join,
)
from stayrisk.llm.ragged import Batches, RaggedArray, split_batches
from stayrisk.llm.text_cnn import CnnConfig, TextCnn
from stayrisk.operators.joins import lookup_join

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100

FITTED = "draw bigint, out_of_fold double, weights binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training and calibration settings.

    The model trains on at most `max_rows` documents and `max_bytes` of text. One labelled text in
    `calibration_part` is held out of training, and the training texts get their calibration scores
    from cross-validation with `folds` folds. If a language has fewer than `min_examples` documents
    of either label, its threshold is shrunk toward the pooled threshold of all languages.
    """

    design: CnnConfig = CnnConfig()
    max_rows: int = 20_000
    max_bytes: int = 32 * 1024 * 1024
    calibration_part: int = 8
    min_examples: int = 20
    folds: int = 5

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("Calibration needs at least two folds")


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `score` from 0 to 1, `threshold` and `rejected` flag.

    Identical texts get identical scores, and null text is scored as empty. A null `lang` is treated
    as a separate language, and a language without labels gets the pooled threshold. If there are no
    labels, or all are 0, every score is below every threshold.
    """
    return _train_and_classify(docs, labels, config).drop(
        "language", "text_key", "draw"
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Drop the rows that `classify_toxicity` rejects, preserving all columns."""
    rejected = (
        _train_and_classify(docs, labels, config)
        .where("rejected")
        .select("text_key", "language")
    )
    return anti_join(
        docs,
        materialize_and_coalesce(rejected.distinct()),
        text_key(),
        _language_join_key(),
    )


def _language_join_key() -> Column:
    """Wrap `lang` in a struct to make a null-safe join key."""
    return struct(col("lang").cast("string").alias("lang")).alias("language")


def _sampling_hash() -> Column:
    """Hash the text for sampling, so that duplicates always land in the same split."""
    return xxhash64("text").alias("draw")


def _train_and_classify(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    labels = materialize_and_coalesce(
        labels.where(col("toxic").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = select_id_and_text(docs, _language_join_key())
    sample = _sample_training_texts(texts, labels, config)
    weights, out_of_fold = _fit_with_cross_validation(texts, sample, config)
    scores = materialize_and_coalesce(_score_texts(texts, config.design, weights))
    examples = materialize_and_coalesce(
        lookup_join(scores, labels, ["doc_id"])
        .join(broadcast(out_of_fold), "draw", "left")
        .select("language", coalesce("out_of_fold", "score").alias("score"), "toxic")
    )
    thresholds = materialize_and_coalesce(
        calibrate(examples, "language", config.min_examples)
    )
    threshold = coalesce("threshold", lit(find_pooled_threshold(examples)))
    return lookup_join(scores, thresholds, ["language"], "left").select(
        "doc_id",
        "language.lang",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
        "language",
        "text_key",
        "draw",
    )


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return the `draw` hash and label of each distinct training text, without shuffling text."""
    sizes = materialize_and_coalesce(
        texts.select("doc_id", _sampling_hash(), octet_length("text").alias("bytes"))
    )
    eligible = (
        lookup_join(sizes, labels, ["doc_id"])
        .where(pmod("draw", lit(config.calibration_part)) != 0)
        .where(col("bytes") <= config.max_bytes)
        .groupBy("draw")
        .agg(F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes"))
    )
    return limit_by_rows_and_bytes(eligible, config.max_rows, config.max_bytes)


def _fit_with_cross_validation(
    texts: DataFrame, sample: DataFrame, config: TrainingConfig
) -> tuple[bytes, DataFrame]:
    """Return the weights trained on the full sample, and the `out_of_fold` score per `draw`.

    Each model is trained in its own task, so the texts never leave the executors.
    """
    design = config.design
    hashes = sorted(sample.toArrow()["draw"].to_pylist())
    bounds = np.unique(np.linspace(0, len(hashes), config.folds + 1, dtype=int))
    folds = [
        col("draw").between(hashes[start], hashes[end - 1])
        for start, end in pairwise(bounds)
    ]
    fit_results = materialize_and_coalesce(
        texts.select("text", _sampling_hash())
        .join(broadcast(sample), "draw")
        .dropDuplicates(["draw"])
        .select("*", posexplode(array(lit(False), *folds)).alias("network", "held_out"))
        .repartitionById(1 + len(folds), "network")
        .sortWithinPartitions("held_out", "draw")
        .transform(map_batches, partial(_fit_network, design), FITTED)
    )
    weight_rows = fit_results.select("weights").dropna().collect()
    weights = (
        weight_rows[0].weights
        if weight_rows
        else _build_untrained_model(design).to_bytes()
    )
    return weights, fit_results.drop("weights").where("draw IS NOT NULL")


def _fit_network(design: CnnConfig, batches: Batches) -> Batches:
    """Train a model and yield scores for the `held_out` rows, or its weights if there are none.

    Training rows must precede the held-out rows.
    """
    hashes, labels, held_out = [], [], []

    def encode_batches() -> Iterator[RaggedArray]:
        for batch in split_batches(batches):
            for values, name in (
                (hashes, "draw"),
                (labels, "toxic"),
                (held_out, "held_out"),
            ):
                values.extend(batch[name].to_pylist())
            yield design.encode(batch["text"])

    words = _encode_empty_batch(design).followed_by(encode_batches())
    n_train = held_out.count(False)
    model = TextCnn.fit(
        words.first(n_train), np.array(labels[:n_train], np.int32), design
    )
    for rows in map(np.array, batched(range(n_train, len(words)), design.batch_rows)):
        scores = model.scores(words.take(rows)).round(6)
        yield _build_fit_result_batch(
            hashes[rows[0] : rows[-1] + 1], scores, [None] * len(rows)
        )
    del words
    if n_train == len(labels):
        yield _build_fit_result_batch([None], [None], [model.to_bytes()])


def _build_fit_result_batch(*columns: Sequence) -> pa.RecordBatch:
    types = {"draw": pa.int64(), "out_of_fold": pa.float64(), "weights": pa.binary()}
    return pa.record_batch(list(columns), schema=pa.schema(types))


def _encode_empty_batch(design: CnnConfig) -> RaggedArray:
    return design.encode(pa.array([], pa.string()))


def _build_untrained_model(design: CnnConfig) -> TextCnn:
    return TextCnn.fit(_encode_empty_batch(design), np.zeros(0, np.int32), design)


def _score_texts(texts: DataFrame, design: CnnConfig, weights: bytes) -> DataFrame:
    def score_batches(batches: Batches) -> Batches:
        model = TextCnn.from_bytes(weights, design)
        for batch in split_batches(batches):
            scores = model.scores(design.encode(batch["text"]))
            yield batch.drop_columns("text").append_column(
                "score", pa.array(scores.round(6))
            )

    keyed = texts.select("*", text_key(), _sampling_hash())
    return map_text_batches(
        keyed, score_batches, keyed.drop("text").schema.add("score", "double")
    )


def calibrate(examples: DataFrame, by: str, min_examples: int) -> DataFrame:
    """Compute each group's `threshold` from rows with `score` and `toxic`.

    A group with at least `min_examples` rows of each label gets the threshold that maximizes its F1
    score. With fewer, that threshold is shrunk toward the pooled one, with a weight equal to the
    minority class count divided by `min_examples`.
    """
    pooled = find_pooled_threshold(examples)
    weight = least(col("support") / max(min_examples, 1), lit(1.0))
    shrunk = F.round(pooled + weight * (col("threshold") - pooled), 6)
    return _find_best_thresholds(examples, by).select(by, shrunk.alias("threshold"))


def find_pooled_threshold(examples: DataFrame) -> float:
    """Return the threshold that maximizes F1 over all rows, or the default if a class is absent."""
    best = _find_best_thresholds(examples.withColumn("pool", lit(0)), "pool").first()
    return best.threshold if best and best.support else DEFAULT_THRESHOLD


def _find_best_thresholds(examples: DataFrame, by: str) -> DataFrame:
    """Return each group's F1-maximizing `threshold`, and its minority class count as `support`.

    Thresholds are multiples of 1 / `THRESHOLD_STEPS`. Ties go to the one closest to the default.
    """
    step = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    counts = examples.groupBy(by, step.alias("step")).agg(
        F.sum("toxic").alias("toxic"), count("*").alias("rows")
    )
    all_steps = explode(sequence(lit(0), lit(THRESHOLD_STEPS - 1))).alias("step")
    group_window = Window.partitionBy(by)
    cumulative_window = group_window.orderBy(desc("step"))
    candidates = (
        counts.unionByName(counts.select(by).distinct().select(by, all_steps), True)
        .select(
            by,
            (col("step") / THRESHOLD_STEPS).alias("threshold"),
            zeroifnull(F.sum("toxic").over(cumulative_window)).alias("caught"),
            zeroifnull(F.sum("rows").over(cumulative_window)).alias("rejected"),
            F.sum("toxic").over(group_window).alias("toxic"),
            F.sum("rows").over(group_window).alias("rows"),
        )
        .where("threshold > 0")
    )
    f1 = try_divide(2 * col("caught"), col("rejected") + col("toxic"))
    ranking_key = struct(f1, -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    return candidates.groupBy(by).agg(
        F.max(ranking_key)["threshold"].alias("threshold"),
        expr("max(least(toxic, rows - toxic))").alias("support"),
    )
