"""Helpers for reading corpus tables and joining per-text results back to their source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from stayrisk.operators.joins import lookup_join
from stayrisk.runtime import materialize, resolve_output_dir, repartition_across_cores
from stayrisk.sources.filesystem import escape_glob

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Above PARTITIONS_PER_CORE partitions per core, coalesce to about COMPACT_ROWS rows per partition.
PARTITIONS_PER_CORE = 4
COMPACT_ROWS = 20_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from `data_dir`."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def clean_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, cleaned `text` and `extra_cols` to avoid column name collisions."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, clean_text().alias("text"), *extra_cols)


def map_text_batches(
    texts: DataFrame, work: Callable, schema: StructType | str
) -> DataFrame:
    """Distribute the input across all cores, then apply `map_batches`."""
    return map_batches(repartition_across_cores(texts), work, schema)


def map_batches(
    texts: DataFrame, work: Callable, schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` without repartitioning.

    Sets a small Arrow batch size limit on the session unless one is already configured. Each batch
    is copied several times off-heap, which costs hundreds of megabytes per core at Spark's default.
    """
    conf = texts.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, "4m")
    return texts.mapInArrow(work, schema)


def materialize_and_coalesce(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and coalesce it if it has many small partitions.

    Shuffle partitions are sized for the corpus, but most derived tables are much smaller and are
    read many times. Every task adds scheduling and memory overhead, even for an empty partition.
    """
    rows, cores = materialize(rows), rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() <= PARTITIONS_PER_CORE * cores:
        return rows
    return rows.coalesce(max(cores, rows.coalesce(cores).count() // COMPACT_ROWS))


def text_key() -> Column:
    """Return a 128-bit content hash. Results are keyed by it, so duplicates are processed once."""
    return unhex(substring(sha2(clean_text(), 256), 1, 32)).alias("text_key")


def wrap_rows_in_struct(docs: DataFrame, *keys: Column) -> DataFrame:
    """Nest all columns in a `row` struct to avoid collisions with `keys` and joined columns."""
    return docs.select(struct("*").alias("row"), *keys)


def anti_join(docs: DataFrame, excluded_keys: DataFrame, *keys: Column) -> DataFrame:
    """Return the rows whose `keys` have no match in `excluded_keys`, preserving all columns."""
    return lookup_join(
        wrap_rows_in_struct(docs, *keys),
        excluded_keys,
        excluded_keys.columns,
        "left_anti",
    ).select("row.*")


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a large DataFrame to a new compressed Parquet table and read it back.

    This avoids recomputing it. `path` defaults to a location in the shared directory.
    """
    path = resolve_output_dir(rows.sparkSession, path, "table")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def bounded_sample(
    rows: DataFrame, column: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample one row per distinct text in `column`, in hash order, up to the row and byte limits.

    The selection is deterministic and shuffles only hashes and sizes.
    """
    text_hash = xxhash64(column).alias("draw")
    size = octet_length(column).alias("bytes")
    sizes = rows.where(size <= max_bytes).select(text_hash, size).distinct()
    sampled_hashes = limit_by_rows_and_bytes(sizes, max_rows, max_bytes)
    sampled_rows = wrap_rows_in_struct(rows, text_hash).join(
        broadcast(sampled_hashes), "draw"
    )
    return sampled_rows.dropDuplicates(["draw"]).select("row.*")


def limit_by_rows_and_bytes(
    sizes: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Take up to `max_rows` rows in `draw` order while cumulative `bytes` is within `max_bytes`."""
    candidates = sizes.orderBy("draw").limit(max_rows).toArrow()
    within_limit = candidates.filter(
        candidates["bytes"].to_numpy().cumsum() <= max_bytes
    )
    return sizes.sparkSession.createDataFrame(within_limit.drop_columns("bytes"))
