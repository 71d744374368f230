"""Test helpers for small synthetic corpora and the edge cases every operator must handle."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stayrisk.llm.tokenizer import DEFAULT_FILE
from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "row key text_key size length spans score words set_id label class count ids rank threshold "
    "toxic draw start term fingerprint _salt _sort_key"
).split()


def make_random_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}x" for _ in range(n_words))


def make_edge_case_rows(long_text_words=30_000):
    """Return rows covering nulls, blank and very long texts, duplicate rows and a duplicate id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (
            9004,
            "Ünïcödé 😀 中文 text\r\nwith odd blanks \x00 and it's <|endoftext|> here!",
        ),
        (9005, make_random_text("long", long_text_words)),
        (9006, "z" * 70_000),
        (9007, "a row that comes three times over"),
        (9007, "a row that comes three times over"),
        (9007, "a row that comes three times over"),
        (9008, "one id"),
        (9008, "with two different texts"),
        (None, "a text without an id"),
        (None, None),
        (-5, "x"),
    ]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame from `rows`, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    return make_dataframe(spark, rows, schema).select(
        "*", *(lit("extra").alias(n) for n in CONFLICTING_COLUMNS)
    )


def tables_dir(dataset="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def read_stored_rows(table_name, *columns, tables="sf0.001"):
    arrow_table = pq.read_table(
        Path(tables_dir(tables), f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def tokenizer_path(filename=DEFAULT_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_encodings(texts, filename=DEFAULT_FILE):
    """Encode each full text directly with the `tokenizers` library, treating nulls as empty."""
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
