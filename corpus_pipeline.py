"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back, so losing an executor requires recomputing at most the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stayrisk.llm.corpus import read_corpus_table, store
from stayrisk.llm.decontamination import drop_contaminated
from stayrisk.llm.jaccard_join import drop_near_duplicates
from stayrisk.llm.jobs import (
    SEQUENCE_TOKENS,
    build_checksummed_pieces,
    load_training_labels,
)
from stayrisk.llm.packing import pack_pieces
from stayrisk.llm.pii import sanitise
from stayrisk.llm.toxicity import drop_toxic
from stayrisk.runtime import resolve_output_dir
from stayrisk.session import build_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, load_training_labels(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows with no words are always kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and words that reveal it, keeping all rows and updating `n_chars` if present."""
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, with their token `ids`, into training sequences."""
    return pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing one table per stage under `output_dir`.

    Each stage inherits its operator's handling of nulls, duplicates, extra columns and empty input.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
