"""Feature tables updated incrementally from a stream of log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.functions.literals import sql_name
from stayrisk.operators.features import SERIES_KEY, max_feature_names, max_features
from stayrisk.operators.windows import (
    in_chosen_window,
    summarise_windows,
    get_timed_readings,
)
from stayrisk.sources.batches import UpsertTable
from stayrisk.streaming.job import HistoryStore, StreamJob
from stayrisk.variables import STANDARD_VARIABLES, Variables

WINDOW_SCHEMA = (
    "record_id bigint, var_name string, window_used string, n_known bigint, median_value double, "
    "max_value double, min_value double"
)


def aggregate_max_features(lines: DataFrame, variables: Variables) -> DataFrame:
    """Aggregate a stream using one fixed-size state row per stay, regardless of log length."""
    return max_features(lines, variables, {"last_loaded_at": F.max("loaded_at")}).rows


class StreamingMaxFeatures(StreamJob):
    """Maintains admission values and maxima per stay, upserting the stays in each micro-batch."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        variables: Variables = STANDARD_VARIABLES,
    ) -> None:
        super().__init__(folder)
        self._variables = variables
        fields = ", ".join(
            f"{sql_name(name)} double" for name in max_feature_names(variables)
        )
        schema = f"record_id bigint, last_loaded_at timestamp_ntz, {fields}"
        self._table = UpsertTable(spark, f"{folder}/features", schema, ["record_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_max_features(stream, self._variables)

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        self._table.upsert(batch_no, batch)

    def read(self) -> DataFrame:
        return self._table.read()


class StreamingWindowFeatures(StreamJob):
    """Maintains exact window median, min and max, recomputing only the series in each micro-batch.

    First-day readings are pruned from the history once their series has second-day readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        variables: Variables = STANDARD_VARIABLES,
    ) -> None:
        super().__init__(folder)
        self._variables = variables
        keys = ["record_id bigint", "var_name string"]
        fields = "pos bigint, is_late boolean, reading double"
        self._history = HistoryStore(
            spark, f"{folder}/readings", keys, fields, in_chosen_window
        )
        self._table = UpsertTable(
            spark, f"{folder}/features", WINDOW_SCHEMA, SERIES_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_timed_readings(stream, self._variables)

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        self._table.upsert(
            batch_no, summarise_windows(self._history.extend(batch_no, batch))
        )

    def read(self) -> DataFrame:
        return self._table.read()
