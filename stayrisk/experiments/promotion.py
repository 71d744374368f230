"""Champion/challenger comparison of saved and retrained mortality models on the hold-out cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stayrisk.experiments.holdout import scale_cohorts
from stayrisk.functions.labels import MORTALITY_30D
from stayrisk.models.saved import (
    SavedLinearModels,
    score_saved_kernels,
    filter_valid_models,
)
from stayrisk.operators.cohorts import HOLDOUT, select_labelled_records
from stayrisk.operators.comparisons import compute_auroc_gains
from stayrisk.operators.joins import complete
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.metrics import class_count_aggregates
from stayrisk.runtime import materialize

# An AUROC gain is significant when it exceeds this many standard errors.
CRITICAL_Z_SCORE = 1.96


def challenge(
    raw: FeatureMatrix,
    candidate: SavedLinearModels,
    models: DataFrame,
    terms: DataFrame,
    support_vectors: DataFrame,
) -> DataFrame:
    """Return both AUROCs, the standard error of the gain and `is_beaten` for each saved model.

    Records with identical features are scored once to guarantee tied scores.
    """
    labelled_holdout = select_labelled_records(
        raw.rows.where(col("cohort") == HOLDOUT), MORTALITY_30D
    )
    groups = labelled_holdout.groupBy(raw.vector()).agg(
        F.min("record_id").alias("record_id"), *class_count_aggregates()
    )
    groups = materialize(groups.select("record_id", "positives", "negatives"))

    def select_representatives(matrix: FeatureMatrix) -> FeatureMatrix:
        return matrix.with_rows(matrix.rows.join(groups, "record_id", "left_semi"))

    linear_scores = SavedLinearModels(models, terms).score(select_representatives(raw))
    saved_scores = linear_scores.unionByName(
        score_saved_kernels(
            select_representatives(scale_cohorts(raw)), models, support_vectors
        )
    )
    gains = compute_auroc_gains(
        groups, saved_scores, candidate.score(select_representatives(raw)), "model_name"
    )
    gain = col("candidate_auroc") - col("saved_auroc")
    return complete(
        gains, filter_valid_models(models).select("model_name"), ["n_cases"]
    ).withColumn(
        "is_beaten", (gain > CRITICAL_Z_SCORE * col("gain_se")).eqNullSafe(True)
    )
