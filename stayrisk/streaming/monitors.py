"""Running counts for monitoring the health of input feeds and deployed scorers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from stayrisk.functions.labels import MORTALITY_30D
from stayrisk.functions.literals import is_one_of
from stayrisk.functions.readings import is_finite, clean_reading
from stayrisk.functions.times import calendar_day, week_start
from stayrisk.operators.cohorts import select_labelled_records
from stayrisk.operators.joins import filter_by_keys
from stayrisk.operators.lines import count_bitmaps, build_line_bitmaps
from stayrisk.operators.metrics import CONFUSION_CELLS, confusion_cell_conditions
from stayrisk.operators.predictions import get_latest_scores
from stayrisk.runtime import materialize
from stayrisk.sources.batches import UpsertTable
from stayrisk.streaming.job import HistoryStore, StreamJob
from stayrisk.variables import STANDARD_VARIABLES, Variables

LINE_COUNTS = ("n_lines", "n_unknown", "n_unlisted")
COUNT_FIELDS = "n_rows bigint, n_lines bigint, n_unknown bigint, n_unlisted bigint"

LATEST_KEY = ["record_id", "scorer"]
LATEST_SCHEMA = (
    "record_id bigint, scorer string, scored_at timestamp_ntz, label int, y int"
)
WEEK_KEY = ("scorer", "week_start")
WEEK_SCHEMA = (
    "scorer string, week_start date, tn bigint, fp bigint, fn bigint, tp bigint"
)


class LoadMonitor(StreamJob):
    """Maintains exact daily counts of rows, distinct lines, invalid lines and records.

    Seen lines are tracked in bitmaps, and only the days affected by a micro-batch are recounted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        variables: Variables = STANDARD_VARIABLES,
    ) -> None:
        super().__init__(folder)
        self._variables = variables
        fields = f"record_id bigint, stretch bigint, {COUNT_FIELDS}"
        self._history = HistoryStore(
            spark, f"{folder}/lines", ["load_day date"], fields
        )
        schema = f"load_day date, {COUNT_FIELDS}, n_records bigint"
        self._table = UpsertTable(spark, f"{folder}/days", schema, ["load_day"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            calendar_day("loaded_at").alias("load_day"),
            "record_id",
            "pos",
            clean_reading().isNull().alias("is_unknown"),
            is_one_of("var_name", self._variables.names)
            .eqNullSafe(True)
            .alias("is_listed"),
        )

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        conditions = dict(
            zip(LINE_COUNTS, [lit(True), col("is_unknown"), ~col("is_listed")])
        )
        bitmaps = self._history.extend(
            batch_no, build_line_bitmaps(batch, conditions, ["load_day"])
        )
        daily_counts = (
            count_bitmaps(bitmaps, LINE_COUNTS, ["load_day"])
            .groupBy("load_day")
            .agg(
                *(F.sum(name).alias(name) for name in ["n_rows", *LINE_COUNTS]),
                count("*").alias("n_records"),
            )
        )
        self._table.upsert(batch_no, daily_counts)

    def read(self) -> DataFrame:
        return self._table.read()


class ScorerMonitor(StreamJob):
    """Maintains a confusion matrix per scorer and week, counting only the latest scores.

    Each micro-batch adds its scores and retracts superseded ones, updating only the affected keys
    and weeks. Each stored score keeps the outcome `y` it was counted with, or null if excluded.
    """

    def __init__(self, spark: SparkSession, folder: str, outcomes: DataFrame) -> None:
        super().__init__(folder)
        self._outcomes = outcomes
        self._latest = UpsertTable(spark, f"{folder}/latest", LATEST_SCHEMA, LATEST_KEY)
        self._weeks = UpsertTable(spark, f"{folder}/weeks", WEEK_SCHEMA, WEEK_KEY)

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        incoming = materialize(get_latest_scores(batch))
        existing = materialize(self._latest.read(before=batch_no, keys=incoming))
        updates = incoming.join(
            existing.select(*LATEST_KEY, col("scored_at").alias("stored_at")),
            LATEST_KEY,
            "left",
        ).where("stored_at IS NULL OR scored_at > stored_at")
        ground_truth = select_labelled_records(
            filter_by_keys(self._outcomes, incoming, ["record_id"]), MORTALITY_30D
        )
        y = when(is_finite("risk_score"), col("y")).alias("y")
        labelled = updates.join(ground_truth, "record_id", "left").select(
            *LATEST_KEY, "scored_at", "label", y
        )
        upserted = self._latest.upsert(batch_no, labelled)
        superseded = existing.join(upserted, LATEST_KEY, "left_semi")

        changelog = upserted.withColumn("sign", lit(1)).unionByName(
            superseded.withColumn("sign", lit(-1))
        )
        delta_exprs = (
            F.sum(when(condition, col("sign")).otherwise(0)).alias(cell)
            for cell, condition in confusion_cell_conditions().items()
        )
        week = week_start("scored_at").alias("week_start")
        deltas = materialize(
            changelog.where("y IS NOT NULL").groupBy("scorer", week).agg(*delta_exprs)
        )
        total_exprs = (F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
        weekly_counts = self._weeks.read(before=batch_no, keys=deltas).unionByName(
            deltas
        )
        self._weeks.upsert(batch_no, weekly_counts.groupBy(*WEEK_KEY).agg(*total_exprs))

    def read(self) -> DataFrame:
        return self._weeks.read().where(greatest(*CONFUSION_CELLS) > 0)
