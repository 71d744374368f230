"""Risk scores and alerts updated incrementally from a stream of log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from stayrisk.models.saved import SavedLinearModels
from stayrisk.operators.features import max_feature_names
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.replay import (
    accumulate_steps,
    compact_steps,
    extract_step_features,
    step_features_schema,
)
from stayrisk.runtime import materialize
from stayrisk.sources.batches import BATCH, UpsertTable
from stayrisk.streaming.features import aggregate_max_features
from stayrisk.streaming.job import HistoryStore, StreamJob
from stayrisk.variables import STANDARD_VARIABLES, Variables

SCORE_KEY = ("record_id", "model_name")
SCORE_SCHEMA = (
    "model_name string, record_id bigint, risk_score double, label int, "
    "last_loaded_at timestamp_ntz"
)
ALERT_SCHEMA = (
    "model_name string, record_id bigint, alerted_at timestamp_ntz, alert_score double"
)


class StreamingRiskScores(StreamJob):
    """Maintains a score per stay and model, rescoring the stays in each micro-batch."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: SavedLinearModels,
        variables: Variables = STANDARD_VARIABLES,
    ) -> None:
        super().__init__(folder)
        self._models = models
        self._variables = variables
        self._table = UpsertTable(spark, f"{folder}/scores", SCORE_SCHEMA, SCORE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_max_features(stream, self._variables)

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        # Materialize even with no saved models: Spark commits state only if the full batch is read.
        features = FeatureMatrix(
            batch, max_feature_names(self._variables)
        ).materialize()
        self._table.upsert(
            batch_no, self._models.score(features, ["record_id", "last_loaded_at"])
        )

    def read(self) -> DataFrame:
        return self._table.read()


class RiskAlerts(StreamJob):
    """Records the first load after which a stay's score exceeded 0, for each model.

    A stay's state is two rows: its latest load, which may still receive lines, and an aggregate of
    all earlier loads. New loads are merged into that state, so batch cost is independent of stay
    length. A stay is replayed from the load history only if it receives an out-of-order load,
    which may correct or retract its alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: SavedLinearModels,
        variables: Variables = STANDARD_VARIABLES,
    ) -> None:
        super().__init__(folder)
        self._models = models
        self._variables = variables
        fields = f"loaded_at timestamp_ntz, {step_features_schema(variables)}"
        self._history = HistoryStore(
            spark, f"{folder}/loads", ["record_id bigint"], fields
        )
        schema = f"record_id bigint, settled boolean, {fields}"
        self._stays = UpsertTable(
            spark, f"{folder}/stays", schema, ["record_id", "settled"]
        )
        self._table = UpsertTable(spark, f"{folder}/alerts", ALERT_SCHEMA, SCORE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("elapsed")

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        new_loads = self._history.append(
            batch_no, extract_step_features(batch, "loaded_at", self._variables)
        )
        affected_stays = materialize(
            new_loads.groupBy("record_id").agg(F.min("loaded_at").alias("new_from"))
        )
        loads = new_loads.drop(BATCH).unionByName(
            self._earlier_loads(batch_no, affected_stays)
        )
        self._stays.upsert(batch_no, compact_steps(loads, "loaded_at", self._variables))

        cumulative_features = accumulate_steps(loads, "loaded_at", self._variables)
        candidate_alerts = self._models.score(
            cumulative_features, cumulative_features.keys
        ).selectExpr(
            *SCORE_KEY,
            "IF(risk_score > 0, loaded_at, NULL) AS alerted_at",
            "risk_score AS alert_score",
        )
        existing_alerts = self._table.read(before=batch_no, keys=affected_stays).join(
            affected_stays, "record_id"
        )
        retained_alerts = existing_alerts.where("alerted_at < new_from").drop(
            "new_from"
        )
        alerts = (
            candidate_alerts.unionByName(retained_alerts)
            .groupBy(*SCORE_KEY)
            .agg(
                F.min("alerted_at").alias("alerted_at"),
                min_by("alert_score", "alerted_at").alias("alert_score"),
            )
        )
        self._table.upsert(batch_no, alerts)

    def _earlier_loads(self, batch_no: int, affected_stays: DataFrame) -> DataFrame:
        state = materialize(self._stays.read(before=batch_no, keys=affected_stays))
        out_of_order = state.join(affected_stays, "record_id").where(
            "new_from < loaded_at"
        )
        if out_of_order.isEmpty():
            return state.drop("settled")
        in_order = state.join(out_of_order, "record_id", "left_anti").drop("settled")
        return in_order.unionByName(
            self._history.earlier(batch_no, out_of_order).drop(BATCH)
        )

    def read(self) -> DataFrame:
        return self._table.read().where(col("alerted_at").isNotNull())
