"""Bloom filter that avoids shuffling rows whose keys cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr, zeroifnull

from stayrisk.runtime import materialize

# The filter has at most this many 64-bit words, one per row, so it can always be broadcast.
FILTER_WORDS = 1 << 20
BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose keys may occur in `lookup` and those that cannot match.

    Each lookup key sets a few bits of one word, chosen by its hash, and `rows` is not shuffled.
    Rows with equal keys go to the same output, and null is treated as a value. The false positive
    rate grows with the number of lookup keys: about one in eighteen for ten million keys.
    """
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(
        f"pmod(shiftright({key_hash_sql}, {6 * BITS_PER_KEY}), {FILTER_WORDS})"
    )
    bit_offsets = (
        f"INT(shiftright({key_hash_sql}, {6 * i}) & 63)" for i in range(BITS_PER_KEY)
    )
    bitmask = expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
    cast_keys = lookup.select(
        *(col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    bloom_filter = materialize(
        cast_keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = bitwise_not(zeroifnull("_bits")).bitwiseAND(bitmask) == 0
    return probed.where(might_match).drop(*bloom_filter.columns), probed.where(
        ~might_match
    ).drop(*bloom_filter.columns)
