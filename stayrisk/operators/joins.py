"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from stayrisk.functions.literals import is_one_of
from stayrisk.operators.ordering import RangePartitionedRows
from stayrisk.runtime import materialize, get_slice_count, get_task_count

BROADCAST_BYTES = 32 * 1024 * 1024
LITERAL_SHARE = 1 / 64
HOT_KEY_ROWS = 250_000
MAX_HOT_KEYS = 2_000
PUSHED_RECORDS = 5_000

_SALT = "_salt"


def fits_broadcast(rows: DataFrame, fraction: float = 1.0) -> bool:
    """Scan `rows` to check whether its estimated size is within `fraction` of `BROADCAST_BYTES`."""
    row_bytes = lit(8 * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | ArrayType | StructType):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= fraction * BROADCAST_BYTES


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    distinct: bool = False,
) -> DataFrame:
    """Join skewed `facts` to a `lookup` that has no hot keys (inner, left, semi or anti).

    The lookup is broadcast if its measured size allows. Otherwise hot keys in `facts` are salted
    across all tasks and only their lookup rows are replicated. `distinct` deduplicates `facts`.
    This requires a shuffle, which the join reuses and whose partition count scales with the row
    count. Either input may be read more than once.
    """
    if not distinct and fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)

    spark = facts.sparkSession
    salted_keys = [*keys, _SALT]
    n_salts = when(_is_hot_key(facts, keys), get_slice_count(spark)).otherwise(1)
    # Hash the partition ID to spread identical rows, unless deduplication needs them co-located.
    row_hash = xxhash64("*") if distinct else xxhash64(spark_partition_id(), "*")
    salted_facts = facts.withColumn(_SALT, pmod(row_hash, n_salts).cast("int"))
    salted_lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    if distinct:
        n_partitions = get_task_count(spark, max(facts.count(), salted_lookup.count()))
        salted_facts = salted_facts.repartition(n_partitions, *salted_keys).distinct()
        salted_lookup = salted_lookup.repartition(n_partitions, *salted_keys).hint(
            "shuffle_hash"
        )
    return salted_facts.join(salted_lookup, salted_keys, how).drop(_SALT)


def _is_hot_key(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Build a hot-key predicate. Any other key holds at most 1/MAX_HOT_KEYS of a large table."""
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        facts.groupBy(expr(key_hash_sql).alias("key"))
        .count()
        .where(col("count") > HOT_KEY_ROWS)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return is_one_of(key_hash_sql, [row.key for row in hot_keys])


def make_cross_joiner(items: DataFrame, name: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that cross joins a DataFrame with `items`, e.g. records with models.

    If its measured size is small enough, `items` is inlined as a literal. Otherwise the items are
    numbered by the unique string column `name`, and each input row is exploded over those numbers
    and joined on them, which keeps the tasks balanced.
    """
    items = materialize(items)
    if fits_broadcast(items, LITERAL_SHARE):
        items_json = items.agg(to_json(collect_list(struct("*")))).first()[0]
        items_literal = from_json(lit(items_json), ArrayType(items.schema))
        return lambda rows: rows.select("*", inline(items_literal))

    indexed_items = RangePartitionedRows.of_digest(items, sha2(name, 256)).numbered(
        "_item"
    )
    indexed_items = materialize(indexed_items.drop("_item_total"))
    item_index = explode(
        sequence(lit(1), lit(max(indexed_items.count(), 1)).cast("long"))
    )

    def cross_join(rows: DataFrame) -> DataFrame:
        return lookup_join(
            rows.withColumn("_item", item_index), indexed_items, ["_item"]
        ).drop("_item")

    return cross_join


def filter_by_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys occur in `lookup`, which must be cheap to read twice.

    If `lookup` has few record IDs, they are also pushed down to the scan. In files sorted by
    record, Parquet can then skip the pages of all other records.
    """
    if "record_id" in keys:
        id_rows = lookup.select("record_id").distinct().take(PUSHED_RECORDS + 1)
        if len(id_rows) <= PUSHED_RECORDS:
            df = df.where(
                is_one_of("record_id", [record_id for (record_id,) in id_rows])
            )
    return lookup_join(df, lookup.select(*keys), keys, "left_semi")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def complete(
    report: DataFrame, expected_keys: DataFrame, zeros: Sequence[str] = ()
) -> DataFrame:
    """Return `report` with a row for every expected key, filling nulls in `zeros` with 0."""
    zero_filled_cols = {name: zeroifnull(name) for name in zeros}
    return expected_keys.join(report, expected_keys.columns, "left").withColumns(
        zero_filled_cols
    )
