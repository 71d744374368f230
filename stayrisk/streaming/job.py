"""Base class and history storage shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from stayrisk.functions.literals import sql_name
from stayrisk.operators.joins import filter_by_keys
from stayrisk.runtime import materialize
from stayrisk.sources.batches import BATCH, BatchTable


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables in one folder from a stream.

    The folder also holds Spark's checkpoint, so a restarted job resumes where it stopped. Spark
    may then replay the last micro-batch, so every `apply` must be idempotent. No job uses a
    watermark, because late-arriving rows must never be dropped.
    """

    output_mode = "append"

    def __init__(self, folder: str) -> None:
        self._checkpoint = f"{folder}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_no: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then return the result."""
        self.start(stream).awaitTermination()
        return self.read()


class HistoryStore:
    """Stores all ingested rows, for results that must be recomputed from a key's full history.

    Streaming state would hold that history in one row, which a long log would overflow, so it is
    stored in a bounded number of Parquet folders instead. An index on the first key column lets
    reads skip irrelevant folders, and compacted folders are sorted by key. `prune` may drop rows
    that can no longer affect results, and may be applied to any subset of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key_fields: Sequence[str],
        value_fields: str,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._keys = [field.split()[0] for field in key_fields]
        self._rows = BatchTable(
            spark, f"{folder}/rows", ", ".join([*key_fields, value_fields])
        )
        self._index = BatchTable(spark, f"{folder}/keys", key_fields[0])
        self._retire = prune

    def append(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a batch and return the rows read back, including their `batch_no`."""
        self._rows.compact(batch_no, self._compacted)
        self._index.compact(
            batch_no, lambda index_df: index_df.orderBy(self._keys[0], BATCH)
        )
        new_rows = self._rows.write(batch_no, df)
        self._index.write(batch_no, new_rows.select(self._keys[0]).distinct())
        return new_rows

    def earlier(self, batch_no: int, keys: DataFrame) -> DataFrame:
        """Return the rows for the given keys from batches before `batch_no`."""
        if not self._rows.fragments(batch_no):
            return self._rows.read(batch_no)
        keys = materialize(keys.select(self._keys).distinct())
        index_matches = filter_by_keys(self._index.read(batch_no), keys, self._keys[:1])
        return filter_by_keys(
            self._rows.read_holding(index_matches, batch_no), keys, self._keys
        )

    def extend(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a batch and return the full history of the keys it contains."""
        new_rows = self.append(batch_no, df)
        return new_rows.unionByName(self.earlier(batch_no, new_rows))

    def _compacted(self, df: DataFrame) -> DataFrame:
        """Prune and sort by key, salting with a row hash to spread a skewed key across tasks."""
        return self._retire(df).orderBy(
            *self._keys, xxhash64(*map(sql_name, df.columns))
        )
