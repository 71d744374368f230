"""DuckDB reference queries for the jobs in `preparation`."""

from stayrisk.plans.cohorts_sql import SAMPLE_COHORT
from stayrisk.plans.inputs_sql import (
    FEATURES,
    RAW_FEATURES,
    all_metrics,
    unpivot_features,
    format_feature_list,
    with_split,
)

_SCALED_WITHIN_GROUP = format_feature_list(
    "coalesce((coalesce({0}, avg({0}) OVER peers) - min({0}) OVER peers)"
    " / nullif(max({0}) OVER peers - min({0}) OVER peers, 0), 0)"
)
_FEATURE_LIST = f"(SELECT unnest({FEATURES}) AS feature)"


def development_set_sql(cohort_sql: str, target: str = "in_hospital_death") -> str:
    """Build SQL for the scaled train/test dataset of the records selected by `cohort_sql`."""
    records_sql = f"""
    SELECT *, {target} AS y FROM ({RAW_FEATURES}) SEMI JOIN ({cohort_sql}) USING (record_id)
    WHERE {target} IN (1, -1)
    """
    return f"""
    SELECT record_id, row_ord, y, split, {_SCALED_WITHIN_GROUP}
    FROM ({with_split(records_sql)}) WINDOW peers AS ()
    """


def _filled(aggregate: str) -> str:
    return f"""
    SELECT record_id, {" + ".join(f"({name} IS NULL)::INT" for name in FEATURES)} AS n_missing,
        {format_feature_list("coalesce({0}, " + aggregate + "({0}) OVER ())")}
    FROM ({RAW_FEATURES})
    """


PREPARE_FEATURES = f"""
SELECT record_id, cohort, row_ord, {_SCALED_WITHIN_GROUP}
FROM ({RAW_FEATURES}) WINDOW peers AS (PARTITION BY cohort)
"""

TRAIN_TEST_DATA = development_set_sql("FROM outcomes")

DEBUG_TRAIN_TEST_DATA = development_set_sql(SAMPLE_COHORT)

IMPUTE_MEAN = _filled("avg")

IMPUTE_MEDIAN = _filled("median")

MINMAX_SCALE = f"""
WITH cells AS ({unpivot_features(RAW_FEATURES)}),
learned AS (
    SELECT feature, avg(v) AS fill, min(v) AS lo, max(v) AS hi
    FROM cells WHERE cohort = 'training_full' GROUP BY feature
),
scaled AS (
    SELECT record_id, cohort, feature,
        coalesce(if(hi = lo, v - lo, (coalesce(v, fill) - lo) / (hi - lo)), 0) AS v
    FROM cells LEFT JOIN learned USING (feature)
)
SELECT record_id, cohort, {format_feature_list("max(v) FILTER (feature = '{0}')")}
FROM scaled GROUP BY record_id, cohort
"""

FEATURE_SUMMARY = f"""
SELECT feature AS name, avg(v) AS mean, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS inter
FROM {_FEATURE_LIST} LEFT JOIN ({unpivot_features(TRAIN_TEST_DATA)} WHERE split = 'train') USING (feature)
GROUP BY feature
"""

WRITE_FEATURE_SUMMARY = FEATURE_SUMMARY

COHORT_SHIFT = f"""
WITH cells AS (
    SELECT feature, v, cohort = 'challenge' AS held_out,
        if(held_out, NULL, v) AS train_value, if(held_out, v, NULL) AS holdout_value
    FROM ({unpivot_features(RAW_FEATURES)})
),
compared AS (
    SELECT *,
        holdout_value NOT BETWEEN min(train_value) OVER whole AND max(train_value) OVER whole
            AS is_outside,
        count(train_value) OVER upto / nullif(count(train_value) OVER whole, 0)
            - count(holdout_value) OVER upto / nullif(count(holdout_value) OVER whole, 0) AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY v)
)
SELECT feature,
    count(*) FILTER (NOT held_out AND v IS NULL) AS train_missing,
    count(*) FILTER (held_out AND v IS NULL) AS holdout_missing,
    avg(train_value) AS train_mean, avg(holdout_value) AS holdout_mean,
    min(train_value) AS train_min, max(train_value) AS train_max,
    min(holdout_value) AS holdout_min, max(holdout_value) AS holdout_max,
    count(*) FILTER (is_outside) AS n_outside, max(abs(gap)) AS max_cdf_gap
FROM {_FEATURE_LIST} LEFT JOIN compared USING (feature) GROUP BY feature
"""

_TARGET_CELLS = f"""
SELECT target, feature, y, v AS risk_score, NULL AS label
FROM ({unpivot_features(RAW_FEATURES)}) UNPIVOT (y FOR target IN (in_hospital_death, mortality_30d))
WHERE y IN (1, -1)
"""

FEATURE_AUROC = f"""
WITH cells AS ({_TARGET_CELLS})
SELECT target, feature, coalesce(n_positive, 0) AS n_positive,
    coalesce(n_negative, 0) AS n_negative, coalesce(n_missing, 0) AS n_missing, auroc
FROM (SELECT feature, unnest(['in_hospital_death', 'mortality_30d']) AS target FROM {_FEATURE_LIST})
LEFT JOIN ({all_metrics("FROM cells WHERE risk_score IS NOT NULL", "target, feature")})
    USING (target, feature)
LEFT JOIN (
    SELECT target, feature, count(*) AS n_missing FROM cells WHERE risk_score IS NULL GROUP BY ALL
) USING (target, feature)
"""
