"""DuckDB reference queries for the jobs in `scoring`."""

from stayrisk.plans.inputs_sql import (
    FEATURES,
    LINES,
    MAX_AGGREGATES,
    RAW_FEATURES,
    STATIC_AGGREGATES,
    unpivot_features,
)
from stayrisk.plans.preparation_sql import PREPARE_FEATURES

_TERM_VALUE = (
    f"CASE feature {' '.join(f"WHEN '{name}' THEN {name}" for name in FEATURES)} END"
)


def _under_each_model(source_sql: str, model_filter: str) -> str:
    return f"""
    SELECT *, unnest((SELECT list(model_name) FROM risk_models WHERE {model_filter})) AS model_name
    FROM ({source_sql})
    """


def linear_scores_sql(
    features_sql: str, keys: str, families: str = "'logistic', 'ridge'"
) -> str:
    """Build SQL that scores each row of raw features with the saved models in `families`."""
    return f"""
    SELECT model_name, {keys},
        coalesce(sum(coef * (coalesce({_TERM_VALUE}, fill) - lo) / if(hi = lo, 1, hi - lo)), 0)
            AS risk_score,
        if(risk_score > 0 OR risk_score = 0 AND family = 'ridge', 1, -1) AS label
    FROM ({_under_each_model(features_sql, f"family IN ({families})")})
    JOIN risk_models USING (model_name) LEFT JOIN model_terms USING (model_name)
    GROUP BY model_name, family, {keys}
    """


DECISION_SCORES = linear_scores_sql(RAW_FEATURES, "record_id")

_VECTORS = f"SELECT record_id, [{', '.join(FEATURES)}] AS x FROM ({PREPARE_FEATURES})"

KERNEL_DECISION_SCORES = f"""
SELECT model_name, record_id,
    coalesce(sum(dual_coef * exp(-gamma * list_distance(x, coords) ** 2)), 0) AS risk_score,
    if(risk_score >= 0, 1, -1) AS label
FROM ({_under_each_model(_VECTORS, "family = 'rbf' AND isfinite(gamma) AND gamma >= 0")})
JOIN risk_models USING (model_name)
LEFT JOIN (
    SELECT model_name, dual_coef, [coalesce(coord, 0) FOR coord IN coords] AS coords
    FROM model_support WHERE len(coords) = 40 AND list_count(coords) = 40
) USING (model_name)
GROUP BY model_name, record_id
"""

PREDICT_LABELS = f"""
SELECT model_name, record_id, label FROM ({DECISION_SCORES})
UNION ALL SELECT model_name, record_id, label FROM ({KERNEL_DECISION_SCORES})
"""

SCORE_CONTRIBUTIONS = f"""
SELECT model_name, record_id,
    row_number() OVER (PARTITION BY model_name, record_id ORDER BY contribution DESC, feature)::INT
        AS place,
    feature, v AS feature_value, contribution
FROM (
    SELECT *, coef * (v - fill) / if(hi = lo, 1, hi - lo) AS contribution
    FROM ({unpivot_features(RAW_FEATURES)})
    JOIN model_terms USING (feature) JOIN risk_models USING (model_name)
)
WHERE family IN ('logistic', 'ridge') AND contribution > 0
QUALIFY place <= 3
"""

_HORIZON_FEATURES = f"""
SELECT stay.record_id, horizon_hours, {STATIC_AGGREGATES}, {MAX_AGGREGATES}
FROM (SELECT record_id, unnest([6, 12, 24, 36, 48]) AS horizon_hours FROM outcomes) AS stay
LEFT JOIN ({LINES}) AS line
    ON line.record_id = stay.record_id AND if(pos < 5, 0, elapsed_hours) <= horizon_hours
GROUP BY stay.record_id, horizon_hours
"""

RISK_TRAJECTORY = f"""
SELECT * EXCLUDE (label)
FROM ({linear_scores_sql(_HORIZON_FEATURES, "record_id, horizon_hours", "'logistic'")})
"""
