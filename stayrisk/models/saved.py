"""Scoring with models stored in the `risk_models`, `model_terms` and `model_support` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)

from stayrisk.functions.labels import predicted_label
from stayrisk.functions.literals import nested_literal
from stayrisk.functions.readings import is_finite
from stayrisk.models.kernel import kernel_scores
from stayrisk.models.settings import RbfRidge
from stayrisk.operators.features import max_feature_names
from stayrisk.operators.joins import lookup_join, make_cross_joiner
from stayrisk.operators.matrix import FeatureMatrix

LOGISTIC, RIDGE, RBF = "logistic", "ridge", "rbf"


class SavedLinearModels:
    """Scores raw features with linear models whose terms include fill values and scaling bounds.

    Each row is cross joined with one array of terms per model and summed within the row. This
    avoids a shuffle unless the terms are too large to broadcast.
    """

    def __init__(
        self,
        models: DataFrame,
        terms: DataFrame,
        families: Sequence[str] = (LOGISTIC, RIDGE),
        features: tuple[str, ...] = max_feature_names(),
    ) -> None:
        self._features = features
        selected_models = models.where(col("family").isin(*families))
        self._under_each_model = make_cross_joiner(
            _with_terms(selected_models, terms, features), "model_name"
        )

    def score(
        self, matrix: FeatureMatrix, keys: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Return `model_name`, the `keys` columns, `risk_score` and `label` per model and row."""
        term_sql = "t.coef * (nvl(get(x, t.slot), t.fill) - t.lo) / t.span"
        risk_score = expr(
            f"aggregate(terms, 0D, (total, t) -> total + {term_sql})"
        ).alias("risk_score")
        scored_df = self._with_models(matrix, keys).select(
            "model_name", *keys, risk_score, "is_ridge"
        )
        label = predicted_label("risk_score", col("is_ridge"))
        return scored_df.withColumn("label", label).drop("is_ridge")

    def top_contributions(self, matrix: FeatureMatrix, top_n: int = 3) -> DataFrame:
        """Return the `top_n` largest positive feature contributions per model and record.

        A contribution is the increase in the score relative to using the feature's fill value.
        """
        contributions_sql = """transform(terms, t -> named_struct(
            'drop', -(t.coef * (get(x, t.slot) - t.fill) / t.span),
            'feature', t.feature,
            'feature_value', get(x, t.slot)))"""
        top_n_sql = f"slice(sort_array(filter({contributions_sql}, effect -> effect.drop < 0)), 1, {top_n:d})"
        return (
            self._with_models(matrix, ["record_id"])
            .selectExpr(
                "model_name", "record_id", f"posexplode({top_n_sql}) AS (pos, effect)"
            )
            .selectExpr(
                "model_name",
                "record_id",
                "pos + 1 AS place",
                "effect.feature",
                "effect.feature_value",
                "-effect.drop AS contribution",
            )
        )

    def _with_models(self, matrix: FeatureMatrix, keys: Sequence[str]) -> DataFrame:
        x = FeatureMatrix(matrix.rows, self._features).vector().alias("x")
        return self._under_each_model(matrix.rows.select(*keys, x))


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Keep all linear models, and kernel models with a finite, non-negative gamma."""
    family, gamma = col("family"), col("gamma")
    is_valid_kernel = (family == RBF) & is_finite(gamma) & (gamma >= 0)
    return models.where(family.isin(LOGISTIC, RIDGE) | is_valid_kernel)


def score_saved_kernels(
    matrix: FeatureMatrix, models: DataFrame, support: DataFrame
) -> DataFrame:
    """Return `model_name, record_id, risk_score, label` per valid RBF model and scaled record.

    Support vectors with missing feature values are ignored.
    """
    n_features = len(matrix.features)
    rbf_models = filter_valid_models(models).where(col("family") == RBF).drop("family")
    is_complete = (array_size("coords") == n_features) & ~exists("coords", isnull)
    support_vectors = lookup_join(
        support.where(is_complete), rbf_models, ["model_name"]
    )
    # Add a zero-weight placeholder per model so that models without support vectors score 0.
    placeholders = rbf_models.withColumns(
        {"dual_coef": lit(0.0), "coords": array_repeat(lit(0.0), n_features)}
    )
    records = matrix.rows.select("record_id", matrix.vector().alias("x"))
    scores = kernel_scores(
        records, support_vectors.unionByName(placeholders, allowMissingColumns=True)
    )
    return scores.withColumn(
        "label", predicted_label("risk_score", RbfRidge.zero_is_positive)
    )


def _with_terms(
    models: DataFrame, terms: DataFrame, features: tuple[str, ...]
) -> DataFrame:
    """Collect each model's non-zero `terms`, with the feature index as `slot` (-1 if unknown)."""
    feature_index = (
        array_position(nested_literal(features, "array<string>"), col("feature")).cast(
            "int"
        )
        - 1
    )
    span = expr("if(hi = lo, 1D, hi - lo)")
    term = struct(
        feature_index.alias("slot"), "feature", "fill", "lo", span.alias("span"), "coef"
    )
    terms_by_model = (
        terms.where("coef != 0")
        .groupBy("model_name")
        .agg(collect_list(term).alias("terms"))
    )
    return models.join(terms_by_model, "model_name", "left").select(
        "model_name",
        (col("family") == RIDGE).alias("is_ridge"),
        sort_array(coalesce("terms", array())).alias("terms"),
    )
