"""Losslessly compress the distinct shingle sets of a corpus for a similarity join.

A shingle unique to one set contributes to that set's size but not to any intersection, so it is
only counted. Shingles that occur in exactly the same sets are merged into one weighted *token*,
whose id is the XOR of those set ids. Two near-duplicate books therefore reduce to a few tokens,
and the intersection size of any two sets still equals the total weight of their shared tokens.

Shingles, sets and tokens are identified by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from stayrisk.llm.corpus import (
    materialize_and_coalesce,
    select_id_and_text,
    map_text_batches,
)
from stayrisk.llm.ragged import Batches, RaggedArray, find_run_starts, split_batches
from stayrisk.llm.words import mix64, build_shingle_sets
from stayrisk.runtime import get_shuffle_partitions

# Approximate maximum number of (shingle, set) pairs a task holds in memory at a time.
BUCKET_ENTRIES = 1_500_000

# A shingle is frequent if it occurs at least this many times in one batch, or in a sample of every
# SIGHTING_STRIDE-th corpus entry. The most frequent ones use partial aggregation instead of
# bucketing, to avoid skew. Both paths produce the same result.
COMMON_SIGHTINGS = 12
SIGHTING_STRIDE = 2048
MAX_COMMON = 200_000

BUCKETS = "bucket int, shingles binary, set_ids binary"
TOKEN = "n_sets bigint, token bigint, weight bigint"


def compute_set_metadata(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `size` and `set_id`. Equal sets share a `set_id`."""
    texts_df = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    schema = "doc_id bigint, text_hash bigint, size bigint, set_id bigint"
    return materialize_and_coalesce(
        map_text_batches(texts_df, partial(_compute_metadata_batches, width), schema)
    )


def find_shared_tokens(
    docs: DataFrame, metadata_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return `set_id`, `size` and `tokens` (rarest first) for sets that could reach `threshold`.

    The fraction of a set's shingles that occur in other sets is an upper bound on its similarity.
    """
    texts_df = select_id_and_text(docs).select("text")
    common = _find_frequent_shingles(texts_df, width)
    n_entries = metadata_df.agg(F.sum("size")).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    buckets = n_partitions * (1 + n_entries // (n_partitions * BUCKET_ENTRIES))

    tokens_df = (
        map_text_batches(
            texts_df, partial(_bucket_rare_shingles, width, common, buckets), BUCKETS
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_build_bucket_tokens, f"set_id bigint, {TOKEN}")
        .repartition("set_id")
        .groupBy("set_id", "n_sets", "token")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("set_id")
        .agg(collect_list(struct("n_sets", "token", "weight")).alias("tokens"))
    )
    if len(common):
        all_tokens = flatten(array_compact(array("tokens", "common")))
        tokens_df = tokens_df.join(
            _build_frequent_tokens(texts_df, width, common), "set_id", "full"
        )
        tokens_df = tokens_df.select("set_id", all_tokens.alias("tokens"))

    shared_weight = aggregate(
        "tokens.weight", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return materialize_and_coalesce(
        tokens_df.join(
            metadata_df.groupBy("set_id").agg(F.max("size").alias("size")), "set_id"
        )
        .select(
            "set_id",
            "size",
            shared_weight.alias("shared"),
            sort_array("tokens").alias("tokens"),
        )
        .where(
            col("shared") * threshold.denominator >= col("size") * threshold.numerator
        )
    )


def _compute_set_ids(sets: RaggedArray) -> np.ndarray:
    return mix64(sets.sums()).view(np.int64)


def _compute_metadata_batches(width: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        columns = [
            batch["doc_id"],
            batch["text_hash"],
            sets.lengths(),
            _compute_set_ids(sets),
        ]
        yield pa.record_batch(columns, ["doc_id", "text_hash", "size", "set_id"])


def _flatten_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a batch's sets and flatten them into parallel arrays of shingles and set ids."""
    sets = build_shingle_sets(batch["text"], width)
    set_ids, first_idx = np.unique(_compute_set_ids(sets), return_index=True)
    sets = sets.take(first_idx)
    return sets.values, np.repeat(set_ids, sets.lengths())


def _is_in(shingles: np.ndarray, common: pa.Array) -> np.ndarray:
    return pc.is_in(shingles.view(np.int64), common).to_numpy(zero_copy_only=False)


def _find_frequent_shingles(texts_df: DataFrame, width: int) -> pa.Array:
    def sample_shingle_counts(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            entries = build_shingle_sets(batch["text"], width).values.view(np.int64)
            shingles, counts = np.unique(entries, return_counts=True)
            is_frequent = counts >= COMMON_SIGHTINGS
            sample = entries[::SIGHTING_STRIDE]
            yield pa.record_batch(
                {"shingle": shingles[is_frequent], "n": counts[is_frequent]}
            )
            yield pa.record_batch({"shingle": sample, "n": np.ones_like(sample)})

    frequent_df = (
        map_text_batches(texts_df, sample_shingle_counts, "shingle bigint, n bigint")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= COMMON_SIGHTINGS)
        .orderBy(desc("n"), "shingle")
        .limit(MAX_COMMON)
    )
    return frequent_df.toArrow()["shingle"].combine_chunks()


def _build_frequent_tokens(
    texts_df: DataFrame, width: int, common: pa.Array
) -> DataFrame:
    """Build each set's `common` tokens by partial aggregation, without collecting posting lists."""

    def filter_frequent(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles, set_ids = _flatten_shingle_sets(batch, width)
            is_frequent = _is_in(shingles, common)
            shingles = shingles[is_frequent].view(np.int64)
            set_ids = set_ids[is_frequent]
            starts = find_run_starts(set_ids)
            shingle_lists = pa.ListArray.from_arrays(
                np.append(starts, len(shingles)), shingles
            )
            yield pa.record_batch(
                {"set_id": set_ids[starts], "shingles": shingle_lists}
            )

    def aggregate_by_shingle(batches: Batches) -> Batches:
        for batch in batches:
            shingle_lists = batch["shingles"]
            shingles, inverse = np.unique(shingle_lists.flatten(), return_inverse=True)
            partial_ids = np.zeros_like(shingles)
            np.bitwise_xor.at(
                partial_ids,
                inverse,
                batch["set_id"].take(shingle_lists.value_parent_indices()),
            )
            yield pa.record_batch(
                {"shingle": shingles, "n": np.bincount(inverse), "name": partial_ids}
            )

    sets_df = materialize_and_coalesce(
        map_text_batches(
            texts_df, filter_frequent, "set_id bigint, shingles array<bigint>"
        ).distinct()
    )
    # Each token has one representative shingle, so at most MAX_COMMON rows are collected.
    token_lookup = (
        sets_df.mapInArrow(
            aggregate_by_shingle, "shingle bigint, n bigint, name bigint"
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n_sets"), bit_xor("name").alias("token"))
        .groupBy("n_sets", "token")
        .agg(count("*").alias("weight"), F.min("shingle").alias("shingle"))
        .toArrow()
    )
    *fields, representatives = (
        column.combine_chunks() for column in token_lookup.columns
    )
    tokens = pa.StructArray.from_arrays(fields, token_lookup.column_names[:-1])

    def map_to_tokens(batches: Batches) -> Batches:
        for batch in batches:
            token_idx = pc.index_in(batch["shingles"].flatten(), representatives)
            row_idx = (
                batch["shingles"].value_parent_indices().filter(token_idx.is_valid())
            )
            bounds = np.searchsorted(row_idx, np.arange(len(batch) + 1))
            token_lists = pa.ListArray.from_arrays(
                bounds, tokens.take(token_idx.drop_null())
            )
            yield pa.record_batch({"set_id": batch["set_id"], "common": token_lists})

    return sets_df.mapInArrow(
        map_to_tokens, f"set_id bigint, common array<struct<{TOKEN}>>"
    )


def _bucket_rare_shingles(
    width: int, common: pa.Array, buckets: int, batches: Batches
) -> Batches:
    """Pack rare (shingle, set) pairs by bucket, which is far more compact than one row per pair."""
    for batch in split_batches(batches):
        shingles, set_ids = _flatten_shingle_sets(batch, width)
        rare_idx = np.flatnonzero(~_is_in(shingles, common))
        bucket = (shingles[rare_idx] % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        starts = find_run_starts(bucket[order])
        bounds = np.append(starts, len(order))
        yield pa.record_batch(
            {
                "bucket": bucket[order[starts]].astype(np.int32),
                "shingles": RaggedArray(shingles[rare_idx[order]], bounds).to_binary(),
                "set_ids": RaggedArray(set_ids[rare_idx[order]], bounds).to_binary(),
            }
        )


def _build_bucket_tokens(bucket: pa.Table) -> pa.Table:
    shingles = RaggedArray.from_binary(bucket["shingles"], "<u8").values
    set_ids = RaggedArray.from_binary(bucket["set_ids"], "<i8").values
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    pair_idx = np.flatnonzero(_is_in(shingles, pa.array(duplicates.view(np.int64))))
    pair_idx = pair_idx[np.lexsort((set_ids[pair_idx], shingles[pair_idx]))]
    pair_idx = pair_idx[find_run_starts(shingles[pair_idx], set_ids[pair_idx])]

    starts = find_run_starts(shingles[pair_idx])
    postings = RaggedArray(set_ids[pair_idx], np.append(starts, len(pair_idx)))
    shared_idx = np.flatnonzero(postings.lengths() > 1)
    token_ids = np.bitwise_xor.reduceat(postings.values, starts)[shared_idx]
    tokens, first_idx, weights = np.unique(
        token_ids, return_index=True, return_counts=True
    )
    postings = postings.take(shared_idx[first_idx])
    row_idx = postings.row_numbers()
    columns = [
        postings.values,
        postings.lengths()[row_idx],
        tokens[row_idx],
        weights[row_idx],
    ]
    return pa.table(columns, ["set_id", "n_sets", "token", "weight"])
