"""A persisted measurement table in which a newer log file replaces all of a record's lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from stayrisk.functions.readings import clean_reading
from stayrisk.operators.joins import lookup_join
from stayrisk.operators.lines import deduplicate_lines
from stayrisk.runtime import materialize
from stayrisk.sources.batches import BATCH, BatchTable, UpsertTable
from stayrisk.sources.log_files import (
    FILE_KEY,
    QUARANTINE_SCHEMA,
    Deliveries,
    newest_files,
)

LINES_SCHEMA = "record_id bigint, pos bigint, elapsed string, var_name string, reading double, file_id bigint"
REGISTRY_SCHEMA = "record_id bigint, delivered_at timestamp_ntz, file_id bigint"


class MeasurementStore:
    """Stores log lines, a registry of each record's current file, and a quarantine table.

    A merge appends the lines of the latest files and then updates the registry, so its cost scales
    with the size of the delivery, not the stored logs. Subsequent reads exclude superseded lines.
    The registry is written last, so an interrupted merge has no visible effect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._lines = BatchTable(spark, f"{folder}/lines", LINES_SCHEMA)
        self._register = UpsertTable(
            spark, f"{folder}/files", REGISTRY_SCHEMA, ["record_id"]
        )
        self._quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def start_from(self, measurements: DataFrame) -> None:
        """Initialize the store with deduplicated lines. No-op if it is already initialized."""
        if self._next_batch() == 0:
            lines = deduplicate_lines(measurements, "elapsed", "var_name", "reading")
            self._lines.write(0, lines.withColumn("file_id", lit(None).cast("long")))
            self._register.upsert(0, self._register.read())

    def merge(self, deliveries: Deliveries) -> None:
        """Idempotently merge the files that are newer than their record's current file."""
        batch_no = self._next_batch()
        self._lines.compact(batch_no, self._without_replaced)

        incoming_files = materialize(deliveries.current_files())
        existing_files = self._register.read(keys=incoming_files)
        latest_files = newest_files(incoming_files.unionByName(existing_files))
        new_files = materialize(
            latest_files.join(existing_files, list(FILE_KEY), "left_anti")
        )

        self._quarantine.write(batch_no, deliveries.quarantine())
        self._lines.write(
            batch_no, deliveries.measurements(new_files.select(*FILE_KEY))
        )
        self._register.upsert(batch_no, new_files)

    def lines(self) -> DataFrame:
        """Return the current lines of all records. `file_id` is null for the initial load."""
        return self._without_replaced(self._stored_lines()).drop(BATCH)

    def quarantine(self) -> DataFrame:
        """Return all rejected files and malformed lines, deduplicated."""
        return self._quarantine.read(before=self._next_batch()).drop(BATCH).distinct()

    def record_summary(self) -> DataFrame:
        """Return the current file, counts and mean reading for each record that has lines."""
        file_stats = (
            self._stored_lines()
            .groupBy(*FILE_KEY)
            .agg(
                count("*").alias("n_lines"),
                F.max("pos").alias("last_pos"),
                count(clean_reading()).alias("n_known"),
                avg(clean_reading()).alias("reading_mean"),
            )
        )
        return _filter_current_files(
            file_stats.join(self._current_files(), "record_id", "left")
        )

    def _next_batch(self) -> int:
        return max(self._register.batches(), default=-1) + 1

    def _stored_lines(self) -> DataFrame:
        return self._lines.read(before=self._next_batch())

    def _current_files(self) -> DataFrame:
        return self._register.read().withColumnRenamed("file_id", "current_id")

    def _without_replaced(self, lines: DataFrame) -> DataFrame:
        current_files = self._current_files().drop("delivered_at")
        return _filter_current_files(
            lookup_join(lines, current_files, ["record_id"], "left")
        )


def _filter_current_files(df: DataFrame) -> DataFrame:
    return df.where(col("file_id").eqNullSafe(col("current_id"))).drop("current_id")
