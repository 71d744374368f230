"""A persisted table of risk scores, updated incrementally from corrected log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stayrisk.models.saved import SavedLinearModels
from stayrisk.operators.features import max_features
from stayrisk.runtime import materialize
from stayrisk.sources.batches import UpsertTable
from stayrisk.sources.log_files import FILE_KEY, Deliveries, newest_files

KEY = ["record_id", "model_name"]
SCHEMA = (
    "model_name string, record_id bigint, file_id bigint, delivered_at timestamp_ntz, "
    "old_score double, old_label int, risk_score double, label int"
)


class RiskStore:
    """Stores the current and initial (baseline) score for each record and model."""

    def __init__(
        self, spark: SparkSession, folder: str, models: SavedLinearModels
    ) -> None:
        self._table = UpsertTable(spark, folder, SCHEMA, KEY)
        self._models = models

    def start_from(self, measurements: DataFrame) -> None:
        """Initialize the store by scoring all loaded logs. No-op if it is already initialized."""
        if not self._table.batches():
            scores = self._models.score(max_features(measurements))
            self._table.upsert(
                0, scores.selectExpr("*", "risk_score old_score", "label old_label")
            )

    def rescore(self, deliveries: Deliveries) -> None:
        """Rescore records that have a newer file than the stored one, using only that file."""
        incoming_files = materialize(deliveries.current_files())
        existing = materialize(self._table.read(keys=incoming_files))
        applied_files = existing.where(col("file_id").isNotNull()).select(
            incoming_files.columns
        )
        latest_files = newest_files(incoming_files.unionByName(applied_files))
        new_files = materialize(
            latest_files.join(applied_files, list(FILE_KEY), "left_anti")
        )

        features = max_features(deliveries.measurements(new_files)).for_records(
            new_files
        )
        baseline = existing.select(*KEY, "old_score", "old_label")
        scores = self._models.score(features, new_files.columns).join(
            baseline, KEY, "left"
        )
        self._table.upsert(max(self._table.batches(), default=-1) + 1, scores)

    def read(self) -> DataFrame:
        """Return scores with the label `change` from the baseline: new, raised, cleared or same."""
        old_label = col("old_label")
        new_label = col("label")
        change = (
            when(old_label.isNull(), "new")
            .when(new_label > old_label, "raised")
            .when(new_label < old_label, "cleared")
            .otherwise("same")
        )
        return (
            self._table.read()
            .withColumn("change", change)
            .drop("delivered_at", "old_label")
        )
