"""Cleaning, filtering and counting log lines.

Lines are rows of `record_id, pos, elapsed, var_name, reading`. Rows with the same `record_id` and
`pos` are exact duplicates. One stay may account for a large fraction of all lines, so to avoid
skew, lines are never shuffled by `record_id` alone.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    expr,
    getbit,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stayrisk.functions.literals import is_one_of
from stayrisk.functions.readings import elapsed_hours, is_static_line, clean_reading
from stayrisk.operators.key_filter import split_by_bloom_filter
from stayrisk.variables import Variables

LINE_KEY = ("record_id", "pos")
POSITIONS_PER_BUCKET = 1024


def nullify_unknown_readings(lines: DataFrame) -> DataFrame:
    """Replace unknown readings with null."""
    return lines.withColumn("reading", clean_reading())


def filter_series_lines(lines: DataFrame, variables: Variables) -> DataFrame:
    """Return the time series lines after the static block, with unknown readings set to null."""
    return nullify_unknown_readings(
        lines.where(~is_static_line() & is_one_of("var_name", variables.series))
    )


def filter_configured_lines(lines: DataFrame, variables: Variables) -> DataFrame:
    """Return the lines for `variables` at any position, with unknown readings set to null."""
    return nullify_unknown_readings(lines.where(is_one_of("var_name", variables.names)))


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lines, returning `record_id`, `pos` and the given columns.

    A first pass over the positions finds candidate duplicates, and only those lines are shuffled.
    `lines` is read three times.
    """
    lines = lines.select(*LINE_KEY, *columns)
    candidates, unique_lines = split_by_bloom_filter(
        lines, _find_duplicate_candidates(lines), LINE_KEY
    )
    return unique_lines.unionByName(deduplicate_lines_ordered(candidates, *columns))


def deduplicate_lines_ordered(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lines so that duplicates do not affect the output order.

    Unlike `deduplicate_lines`, this shuffles every line. A plain `distinct` would scatter a stay
    across all partitions and defeat downstream partial aggregation, so its lines are instead
    grouped into sorted buckets of bounded size.
    """
    sorted_lines = sort_array(collect_set(struct("pos", *columns))).alias("bundle")
    buckets = lines.groupBy("record_id", expr(f"pos DIV {POSITIONS_PER_BUCKET}")).agg(
        sorted_lines
    )
    return buckets.select("record_id", inline("bundle"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, nullify unknown readings, convert time to hours and flag static lines."""
    return deduplicate_lines(
        nullify_unknown_readings(lines), "elapsed", "var_name", "reading"
    ).select(
        "record_id",
        "pos",
        "var_name",
        is_static_line().alias("is_static"),
        elapsed_hours().alias("elapsed_hours"),
        "reading",
    )


def stretch() -> Column:
    """Return the index of the 64-position block that contains a line."""
    return shiftright("pos", 6).alias("stretch")


def line_bitmask() -> Column:
    """Return the bitmask for a line's position within its 64-position block (`stretch`)."""
    return expr("shiftleft(1L, INT(pos & 63))")


def build_line_bitmaps(
    lines: DataFrame, conditions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Build a bitmap of the lines matching each condition, per record and 64-position block.

    Duplicates set the same bit, so distinct lines can be counted exactly while up to 64 of them
    are shuffled as one row. `n_rows` includes duplicates.
    """
    bitmask = line_bitmask()
    return lines.groupBy(*by, "record_id", stretch()).agg(
        count("*").alias("n_rows"),
        *(
            bit_or(when(condition, bitmask).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
    )


def count_bitmaps(
    bitmaps: DataFrame, bitmap_cols: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Merge any number of `build_line_bitmaps` results into distinct line counts per record."""
    bitmap_cols = list(bitmap_cols)
    block_counts = bitmaps.groupBy(*by, "record_id", "stretch").agg(
        F.sum("n_rows").alias("n_rows"),
        *(bit_count(bit_or(name)).alias(name) for name in bitmap_cols),
    )
    totals = (F.sum(name).alias(name) for name in ["n_rows", *bitmap_cols])
    return block_counts.groupBy(*by, "record_id").agg(*totals)


def count_lines(lines: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count each record's rows (`n_rows`) and its distinct lines matching each condition."""
    return count_bitmaps(build_line_bitmaps(lines, conditions), conditions)


def _find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Return every duplicated (`record_id`, `pos`) key, possibly with nearby false positives.

    If the lines that occur an even number of times account for all duplicate rows in a 64-position
    block, they are its only duplicated lines. Otherwise every line in the block is returned.
    """
    blocks = lines.groupBy("record_id", stretch()).agg(
        count("*").alias("n_rows"),
        bit_or(line_bitmask()).alias("present"),
        bit_xor(line_bitmask()).alias("odd"),
    )
    present_mask = col("present")
    offset = col("offset")
    n_duplicates = col("n_rows") - zeroifnull(bit_count(present_mask))
    even_count_mask = present_mask.bitwiseXOR(col("odd"))
    candidate_mask = when(
        bit_count(even_count_mask) == n_duplicates, even_count_mask
    ).otherwise(present_mask)
    return (
        blocks.where(n_duplicates > 0)
        .withColumn("offset", explode(sequence(lit(0), lit(63))))
        .where(col("stretch").isNull() | (getbit(candidate_mask, offset) == 1))
        .select("record_id", (shiftleft("stretch", 6) + offset).alias("pos"))
    )
