"""Pack tokenized documents into as few training sequences as possible.

Spark builds a histogram of piece lengths, `packing_plan` turns it into numbered slots, and each
piece is assigned to a slot by rank. The packing is therefore global across the corpus, although
each task only processes its own partition.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stayrisk.functions.literals import small_table
from stayrisk.llm.corpus import (
    wrap_rows_in_struct,
    select_id_and_text,
    map_text_batches,
    store,
)
from stayrisk.llm.packing_plan import Bins, plan_bins
from stayrisk.llm.ragged import (
    Batches,
    RaggedArray,
    lengths_to_bounds,
    ranges,
    split_batches,
)
from stayrisk.llm.tokenizer import Vocabulary
from stayrisk.operators.ordering import RangePartitionedRows

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, repeats bigint, "
    "first_sequence bigint, first_offset bigint"
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns `PIECES_SCHEMA` rows: `start` is the piece's token offset in its document, and `ids`
    holds little-endian uint32 values. Only a document's first piece may be short. A null or empty
    text yields one piece containing only `end_id`, and each duplicate row yields its own pieces.
    """
    tokenize_batches = partial(
        _tokenize_and_split_batches, vocabulary, end_id, capacity
    )
    return map_text_batches(select_id_and_text(docs), tokenize_batches, PIECES_SCHEMA)


def _tokenize_and_split_batches(
    vocabulary: Vocabulary, end_id: int, capacity: int, batches: Batches
) -> Batches:
    encoder = vocabulary.encoder()
    for batch in split_batches(batches):
        ids = encoder.ids(batch["text"]).ending_with(end_id)
        piece_counts = -(-ids.lengths() // capacity)
        row_idx = np.repeat(np.arange(len(ids)), piece_counts)
        piece_idx = ranges(0, piece_counts)
        end = (
            ids.lengths()[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        )
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": RaggedArray(
                    ids.values, lengths_to_bounds(end - start)
                ).to_binary(),
            }
        )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_groups: int = 512,
    small_fraction: float = 1 / 3,
) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset` within that sequence.

    Raises ValueError if any `length` is null or not between 1 and `capacity`. Existing
    `sequence_id` and `offset` columns are overwritten; all others are preserved. Ties in length are
    broken by row hash, so the result does not depend on partitioning. A higher `num_groups` reduces
    rounding but slows planning; lengths up to `small_fraction` of the capacity use best fit.
    """
    pieces = store(pieces)
    length = col("length").cast("long").alias("length")
    histogram = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    bins = plan_bins(histogram, capacity, num_groups, small_fraction)
    slots = small_table(
        pieces.sparkSession, _assign_slots(bins, histogram), SLOTS_SCHEMA
    )

    # Add a fractional salt so that pieces of the same length can be ranked across several tasks.
    salt = pmod(xxhash64("row"), lit(2**32)) / 2**32
    by_length = RangePartitionedRows.of_number(
        wrap_rows_in_struct(pieces, length), col("length") + salt
    )
    ranked = by_length.laid_end_to_end("rank", lit(1), [xxhash64("row")])
    # Safe to broadcast: each length splits at most a few runs of bins, so the capacity bounds the
    # number of slots.
    candidates = ranked.join(broadcast(slots), "length")
    assigned = candidates.where("rank >= first_rank AND rank < end_rank")
    row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV repeats")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % repeats * length")
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def _assign_slots(
    bins: list[Bins], histogram: Mapping[int, int]
) -> Iterator[dict[str, int]]:
    """Yield the rank range for each slot in each run of identical bins. Ranks ascend by length."""
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    sequence_id = 0
    for run in bins:
        offset = 0
        for length, repeats in run.content:
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + run.count * repeats,
                "repeats": repeats,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            next_rank[length] += run.count * repeats
            offset += length * repeats
        sequence_id += run.count


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
