"""Corpus job entry points. Each applies one operator to the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from stayrisk.llm import pii, secret_scan
from stayrisk.llm.corpus import read_corpus_table
from stayrisk.llm.decontamination import find_contamination
from stayrisk.llm.jaccard_join import cluster_with_link_counts
from stayrisk.llm.packing import tokenize_and_split, pack_pieces
from stayrisk.llm.token_counts import SENTENCE_PATTERN, count_tokens_by_match
from stayrisk.llm.token_files import TokenFileLayout, read_documents, write_token_files
from stayrisk.llm.tokenizer import Vocabulary
from stayrisk.llm.toxicity import classify_toxicity
from stayrisk.runtime import resolve_output_dir

SEQUENCE_TOKENS = 1024
PACKING_END_ID = 2
TOKEN_FILE_END_ID = 0


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingle sets have a Jaccard similarity of at least 0.75.

    For each document, `n_links` is the number of other documents that meet this threshold.
    """
    return cluster_with_link_counts(_load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the 20% `held_out` split from training labels.

    `predicted` uses a score threshold of 0.5; `rejected` uses the per-language threshold.
    """
    scores = classify_toxicity(
        _load_documents(spark, data_dir), load_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(), "score", predicted, "threshold", "rejected"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = build_checksummed_pieces(_load_documents(spark, data_dir), tokenizer_file)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def token_file_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write documents to Arrow token files and read back each document's position and checksum."""
    token_dir = resolve_output_dir(spark, output_dir, "token_files")
    layout = TokenFileLayout(TOKEN_FILE_END_ID, SEQUENCE_TOKENS)
    write_token_files(
        _load_documents(spark, data_dir),
        Vocabulary.load(tokenizer_file),
        token_dir,
        layout,
    )
    return (
        read_documents(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in every document, and locate the words that disclose it."""
    return _build_span_report(
        pii.find_personal_data(_load_documents(spark, data_dir)), list(pii.ENTITY_RULES)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(_load_documents(spark, data_dir), benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def sentence_token_counts(
    spark: SparkSession,
    data_dir: str,
    rule: str = "majority",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens per sentence, based on the tokenization of the full document."""
    vocabulary = Vocabulary.load(tokenizer_file)
    return count_tokens_by_match(
        _load_documents(spark, data_dir), vocabulary, "sentence", SENTENCE_PATTERN, rule
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    findings = secret_scan.find_secrets(_load_documents(spark, data_dir))
    return _build_span_report(findings, [rule.kind for rule in secret_scan.SHAPE_RULES])


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out split."""
    return read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for packing, adding a CRC-32 of each piece's token ids."""
    pieces = tokenize_and_split(
        docs, Vocabulary.load(tokenizer_file), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report counts and a digest of `base_kinds` spans, plus all spans as `kind:start:end,...`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
