"""Continuous ingestion of delivered log files."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.sources.log_files import Deliveries
from stayrisk.sources.measurement_store import MeasurementStore
from stayrisk.streaming.job import StreamJob


class LogIngest(StreamJob):
    """Merges a stream of `log_files` into a store that holds each record's latest readable log."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.store = MeasurementStore(spark, folder)

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        self.store.merge(Deliveries.from_bodies(batch))

    def read(self) -> DataFrame:
        return self.store.record_summary().select(
            "record_id", "file_id", "delivered_at", "n_lines", "last_pos", "n_known"
        )
