"""Parquet tables written incrementally in numbered batches, for restartable jobs.

Each write goes to a new directory and is committed once Spark writes its `_SUCCESS` marker.
Rewriting a batch number supersedes the previous attempt, so replays are idempotent. Files are
never deleted: readers of older versions remain valid, and retention is left to the table's owner.
Concurrent writers are not supported.
"""

import math
from collections.abc import Callable, Sequence
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, expr, lit

from stayrisk.functions.literals import small_table, sql_name
from stayrisk.operators.joins import filter_by_keys
from stayrisk.sources.filesystem import FileSystem, escape_glob, split_path

BATCH = "batch_no"
FINISHED = "_SUCCESS"
COMPACT_AFTER_BATCHES = 24
SIZE_RATIO = 2


def read_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, building it first if no committed version exists."""
    if success_markers := FileSystem(spark, path).find(path, f"batch-*/{FINISHED}"):
        stored_df = spark.read.parquet(
            escape_glob(success_markers[-1].removesuffix(FINISHED))
        )
    else:
        rows = build()
        stored_df = BatchTable(spark, path, rows.schema.toNullable().toDDL()).write(
            0, rows
        )
    return stored_df.drop(BATCH)


class Fragment(NamedTuple):
    """A directory holding batches `first` to `last`: a single batch or a compacted snapshot."""

    first: int
    last: int
    folder: str


class BatchTable:
    """A table of committed batches, with each row tagged by its `batch_no`."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self.path = path
        self._schema = f"{schema}, {BATCH} bigint"
        self._system = FileSystem(spark, path)

    def batches(self) -> list[int]:
        """Return committed batch numbers, ascending. A snapshot is listed as its last batch."""
        return sorted(self._finished())

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, batch_no: int, rows: DataFrame) -> DataFrame:
        """Write a batch and return it as read back from storage."""
        batch_df = rows.withColumn(BATCH, lit(batch_no).cast("long"))
        batch_dir = self._save(f"batch-{batch_no:012d}", batch_df)
        return self._load([Fragment(batch_no, batch_no, batch_dir)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was `before` a batch being written or replayed."""
        return self._load(self.fragments(before))

    def read_holding(self, batches_df: DataFrame, before: int) -> DataFrame:
        """Read only the fragments that cover a `batch_no` in `batches_df`."""
        fragments = self.fragments(before)
        match_exprs = (
            bool_or(col(BATCH).between(first, last)) for first, last, _ in fragments
        )
        return self._load(
            list(compress(fragments, batches_df.agg(array(*match_exprs)).first()[0]))
        )

    def fragments(self, before: int | None = None) -> list[Fragment]:
        """Return the active fragments that `read` combines, oldest first."""
        active = []
        upper_bound = math.inf if before is None else before
        for last, fragment in sorted(self._finished().items(), reverse=True):
            if last < upper_bound:
                active.append(fragment)
                upper_bound = fragment.first
        return active[::-1]

    def compact(
        self, before: int, keep: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact recent fragments into a snapshot once the fragment count exceeds the threshold.

        Merges the newer half, then adds older fragments while each is at most `SIZE_RATIO` times
        the accumulated size. A row is thus rewritten about once each time the table doubles, and
        a large initial load is left untouched. `keep` can filter stale rows out of the snapshot.
        """
        candidates = self.fragments(before)
        if len(candidates) <= COMPACT_AFTER_BATCHES:
            return
        to_compact = []
        total_size = 0
        min_fragments = max(len(candidates) // 2, 2)
        for fragment in reversed(candidates):
            fragment_size = self._system.size(fragment.folder)
            if (
                len(to_compact) >= min_fragments
                and fragment_size > SIZE_RATIO * total_size
            ):
                break
            to_compact.append(fragment)
            total_size += fragment_size
        rows = self._load(to_compact)
        prefix = f"snapshot-{to_compact[-1].first:012d}-{to_compact[0].last:012d}"
        self._save(prefix, keep(rows) if keep else rows)

    def _save(self, prefix: str, rows: DataFrame) -> str:
        fragment_dir = f"{self.path}/{prefix}-{len(self._system.find(self.path, f'{prefix}-*')):06d}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(fragment_dir)
        return fragment_dir

    def _finished(self) -> dict[int, Fragment]:
        """Map each last batch number to its latest committed attempt, preferring snapshots."""
        committed = {}
        for marker in self._system.find(self.path, f"{{batch,snapshot}}-*/{FINISHED}"):
            fragment_dir, _ = split_path(marker)
            _, *batch_range, _ = split_path(fragment_dir)[1].split("-")
            committed[int(batch_range[-1])] = Fragment(
                int(batch_range[0]), int(batch_range[-1]), fragment_dir
            )
        return committed

    def _load(self, fragments: Sequence[Fragment]) -> DataFrame:
        if not fragments:
            return small_table(self._spark, [], self._schema).limit(0)
        paths = (escape_glob(fragment.folder) for fragment in fragments)
        return self._spark.read.schema(self._schema).parquet(*paths)


class UpsertTable:
    """A merge-on-read table: batches write only changed rows and reads return the latest per key.

    Snapshots are sorted by the key columns, in the given order, so point lookups scan little data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._table = BatchTable(spark, path, schema)
        self._keys = list(keys)

    def batches(self) -> list[int]:
        """Return committed batch numbers, ascending."""
        return self._table.batches()

    def upsert(self, batch_no: int, rows: DataFrame, compact: bool = True) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and return them as stored.

        Always disable `compact` if earlier batches may need to be rewritten.
        """
        if compact:
            self._table.compact(
                batch_no, lambda df: self._latest(df).orderBy(self._keys)
            )
        return self._table.write(batch_no, rows).drop(BATCH)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally using only batches earlier than `before`.

        If given, `keys` filters the result on whichever of the table's key columns it contains.
        """
        rows, n_fragments = self._table.read(before), len(self._table.fragments(before))
        columns = [sql_name(name) for name in rows.columns if name != BATCH]
        if keys is not None and n_fragments:
            rows = filter_by_keys(
                rows, keys, [name for name in self._keys if name in keys.columns]
            )
        return (self._latest(rows) if n_fragments > 1 else rows).selectExpr(*columns)

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_columns = (
            sql_name(name) for name in rows.columns if name not in self._keys
        )
        latest_exprs = (
            expr(f"max_by({name}, {BATCH}) AS {name}") for name in value_columns
        )
        return rows.groupBy(self._keys).agg(*latest_exprs)
