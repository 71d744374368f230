"""DuckDB reference queries for the jobs in `evaluation`."""

from stayrisk.plans.inputs_sql import CASES, RAW_FEATURES, all_metrics, with_folds


def _scorer_metrics_sql(columns: str) -> str:
    return f"SELECT scorer, {columns} FROM ({all_metrics(CASES, 'scorer')})"


CONFUSION_MATRIX = _scorer_metrics_sql("tn, fp, fn, tp")
THRESHOLD_METRICS = _scorer_metrics_sql(
    'tn, fp, fn, tp, accuracy, "precision", f1_score, sensitivity, specificity'
)
ACCURACY = _scorer_metrics_sql("accuracy")
PRECISION = _scorer_metrics_sql('"precision"')
F1_SCORE = _scorer_metrics_sql("f1_score")
SENSITIVITY = _scorer_metrics_sql("sensitivity")
SPECIFICITY = _scorer_metrics_sql("specificity")
AUROC = _scorer_metrics_sql("n_positive, n_negative, auroc")
AVERAGE_PRECISION = _scorer_metrics_sql(
    "n_cases, n_positive / n_cases AS prevalence, average_precision"
)

_THRESHOLDS = f"""
SELECT DISTINCT scorer, risk_score AS threshold,
    count(*) FILTER (y = -1) OVER flagged AS fp, count(*) FILTER (y = 1) OVER flagged AS tp,
    count(*) FILTER (y = -1) OVER whole AS negatives,
    count(*) FILTER (y = 1) OVER whole AS positives
FROM ({CASES})
WINDOW whole AS (PARTITION BY scorer), flagged AS (PARTITION BY scorer ORDER BY risk_score DESC)
"""

ROC_CURVE = f"""
WITH kept AS (
    FROM ({_THRESHOLDS}) WINDOW curve AS (PARTITION BY scorer ORDER BY threshold DESC)
    QUALIFY coalesce(
        2 * fp <> lag(fp) OVER curve + lead(fp) OVER curve
        OR 2 * tp <> lag(tp) OVER curve + lead(tp) OVER curve, true)
)
SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY fp + tp) - 1 AS point_no,
    threshold, fp, tp, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM (FROM kept UNION SELECT scorer, NULL, 0, 0, negatives, positives FROM kept)
"""

OPERATING_THRESHOLDS = f"""
SELECT scorer, target_pct, threshold, tp, fp, tp / positives AS sensitivity,
    coalesce((negatives - fp) / nullif(negatives, 0), 0) AS specificity,
    tp / (tp + fp) AS "precision"
FROM (SELECT *, unnest([50, 80, 90, 95]) AS target_pct FROM ({_THRESHOLDS}))
WHERE positives > 0 AND 100 * tp >= target_pct * positives
QUALIFY threshold = max(threshold) OVER (PARTITION BY scorer, target_pct)
"""

RISK_DECILES = f"""
SELECT *, sum(n_positive) OVER (PARTITION BY scorer ORDER BY decile)
    / nullif(sum(n_positive) OVER (PARTITION BY scorer), 0) AS captured_share
FROM (
    SELECT scorer, decile, count(*) AS n_cases, count(*) FILTER (y = 1) AS n_positive,
        min(risk_score) AS min_score, max(risk_score) AS max_score,
        n_positive / n_cases AS death_rate
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (PARTITION BY scorer ORDER BY risk_score DESC) - 1)
            // count(*) OVER (PARTITION BY scorer))::INT AS decile
        FROM ({CASES})
    )
    GROUP BY scorer, decile
)
"""

FOLD_METRIC_SUMMARY = f"""
SELECT scorer, metric, avg(v) AS fold_mean, min(v) AS fold_min, max(v) AS fold_max,
    count(v)::INT AS n_folds
FROM ({all_metrics(with_folds(CASES, "scorer"), "scorer, fold")})
UNPIVOT INCLUDE NULLS (v FOR metric IN (
    accuracy, "precision", f1_score, auroc, average_precision, sensitivity, specificity))
GROUP BY scorer, metric
"""

_UNIT_CASES = f"""
SELECT scorer, y, label, risk_score, unnest(['all', CASE ICUType
    WHEN 1 THEN 'Coronary Care Unit' WHEN 2 THEN 'Cardiac Surgery Recovery Unit'
    WHEN 3 THEN 'Medical ICU' WHEN 4 THEN 'Surgical ICU' ELSE 'unknown' END]) AS unit
FROM ({CASES}) JOIN ({RAW_FEATURES}) USING (record_id)
"""

METRICS_BY_ICU_TYPE = f"""
SELECT scorer, unit, n_cases, n_positive, auroc, sensitivity, specificity
FROM ({all_metrics(_UNIT_CASES, "scorer, unit")})
"""
