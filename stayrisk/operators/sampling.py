"""Samples, splits and folds of exact sizes.

Sampling is ordered by the MD5 of a seed and the record ID, so it does not depend on partitioning,
row order or task retries. Rows need a unique `record_id`, and a class `y` to be stratified.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, least, lit, md5, when

from stayrisk.functions.labels import is_positive
from stayrisk.operators.ordering import RangePartitionedRows

TRAIN = "train"
TEST = "test"
FOLDS = 5

# Random seeds used in the study.
SAMPLE_SEED = 445
SPLIT_SEED = 3
UNDERSAMPLE_SEED = 42


def random_sort_key(seed: int) -> Column:
    """Return a reproducible random sort key."""
    return md5(concat(lit(f"{seed}:"), col("record_id").cast("string")))


def sample_debug_records(
    outcomes: DataFrame,
    size: int = 500,
    among_first: int = 2000,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample `size` records without replacement from the first `among_first` outcomes."""
    return (
        outcomes.orderBy("row_ord")
        .limit(among_first)
        .orderBy(random_sort_key(seed))
        .limit(size)
    )


def with_split(
    records: DataFrame, test_fraction: Fraction = Fraction(1, 5), seed: int = SPLIT_SEED
) -> DataFrame:
    """Add `split`: 'test' for `test_fraction` of the records, rounded up, else 'train'.

    The split is stratified by the largest remainder method, with ties going to the negative class.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("The test share must lie between 0 and 1")
    numerator, denominator = (
        Fraction(test_fraction).limit_denominator(10_000).as_integer_ratio()
    )
    total = "(positives_total + negatives_total)"
    test_size = f"(({total} * {numerator} + {denominator - 1}) DIV {denominator})"
    # Round test_size * positives / total to the nearest integer, rounding halves down. Use DECIMAL
    # because the product of two counts can overflow a BIGINT.
    positive_test_size = expr(
        f"(CAST(2 * {test_size} AS DECIMAL(17)) * positives_total + {total} - 1) DIV (2 * {total})"
    )
    class_test_size = _select_by_class(
        positive_test_size, expr(test_size) - positive_test_size
    )
    split = when(_rank_in_class() <= class_test_size, TEST).otherwise(TRAIN)
    ranked = RangePartitionedRows.of_digest(
        records, random_sort_key(seed)
    ).running_totals(_class_conditions())
    return ranked.select(*records.columns, split.alias("split"))


def undersample(records: DataFrame, seed: int = UNDERSAMPLE_SEED) -> DataFrame:
    """Undersample the majority class to the exact size of the minority class."""
    ranked = RangePartitionedRows.of_digest(
        records, random_sort_key(seed)
    ).running_totals(_class_conditions())
    balanced = ranked.where(
        _rank_in_class() <= least("positives_total", "negatives_total")
    )
    return balanced.select(*records.columns)


def with_folds(
    records: DataFrame, folds: int = FOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Add a stratified `fold`, splitting each group's classes into contiguous blocks by `row_ord`.

    The remainder of the first record's class goes round-robin to folds 0, 1, ... and the other class
    continues from there, so fold sizes differ by at most one, both overall and within a class.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    ranked = RangePartitionedRows.of_number(records, col("row_ord"), by).running_totals(
        _class_conditions(), firsts={"first_class": col("y")}
    )
    n_positive = col("positives_total")
    n_negative = col("negatives_total")
    is_second_class = col("y") != col("first_class")
    with_class_stats = ranked.withColumns(
        {
            "place": _rank_in_class(),
            "size": _select_by_class(n_positive, n_negative),
            "dealt": when(
                is_second_class, _select_by_class(n_negative, n_positive)
            ).otherwise(0),
        }
    )
    fold, block_end = lit(0), lit(0)
    for index in range(folds - 1):
        has_extra_record = f"pmod({index} - dealt, {folds}) < size % {folds}"
        block_end += expr(f"size DIV {folds} + INT({has_extra_record})")
        fold += (col("place") > block_end).cast("int")
    return with_class_stats.select(*records.columns, fold.alias("fold"))


def _class_conditions() -> dict[str, Column]:
    return {"positives": is_positive("y"), "negatives": ~is_positive("y")}


def _select_by_class(if_positive: Column, if_negative: Column) -> Column:
    return when(is_positive("y"), if_positive).otherwise(if_negative)


def _rank_in_class() -> Column:
    return _select_by_class(col("positives"), col("negatives"))
