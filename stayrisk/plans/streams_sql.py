"""DuckDB reference queries for the output of the jobs in `streams` after all input is processed."""

from stayrisk.plans.features_sql import WINDOW_FEATURES
from stayrisk.plans.ingestion_sql import READ_MEASUREMENTS
from stayrisk.plans.inputs_sql import (
    CASES,
    LINES,
    LOADED_ROWS,
    MAX_AGGREGATES,
    STATIC_AGGREGATES,
    all_metrics,
)
from stayrisk.plans.scoring_sql import linear_scores_sql

STREAM_INGEST_LOGS = f"""
SELECT record_id, file_id, delivered_at, count(*) AS n_lines, max(pos) AS last_pos,
    count(*) FILTER (isfinite(reading) AND reading <> -1) AS n_known
FROM ({READ_MEASUREMENTS}) JOIN log_files USING (file_id)
GROUP BY record_id, file_id, delivered_at
"""

STREAM_MAX_FEATURES = f"""
SELECT record_id, max(loaded_at) AS last_loaded_at, {STATIC_AGGREGATES}, {MAX_AGGREGATES}
FROM ({LINES}) GROUP BY record_id
"""

STREAM_WINDOW_FEATURES = WINDOW_FEATURES

STREAM_RISK_SCORES = f"""
SELECT model_name, record_id, risk_score, label, last_loaded_at
FROM ({linear_scores_sql(STREAM_MAX_FEATURES, "record_id, last_loaded_at")})
"""

_FEATURES_AFTER_EACH_LOAD = f"""
SELECT record_id, load_time, {STATIC_AGGREGATES}, {MAX_AGGREGATES}
FROM (SELECT DISTINCT record_id, loaded_at AS load_time FROM measurements)
JOIN ({LINES}) USING (record_id)
WHERE loaded_at <= load_time
GROUP BY record_id, load_time
"""

STREAM_RISK_ALERTS = f"""
SELECT model_name, record_id, min(load_time) AS alerted_at,
    arg_min(risk_score, load_time) AS alert_score
FROM ({linear_scores_sql(_FEATURES_AFTER_EACH_LOAD, "record_id, load_time", "'logistic'")})
WHERE risk_score > 0
GROUP BY model_name, record_id
"""

STREAM_LOAD_MONITOR = f"""
SELECT loaded_at::DATE AS load_day, count(*) AS n_rows,
    count(DISTINCT (record_id, pos)) AS n_lines,
    count(DISTINCT (record_id, pos)) FILTER (reading IS NULL) AS n_unknown,
    count(DISTINCT (record_id, pos)) FILTER (kind IS NULL) AS n_unlisted,
    count(DISTINCT record_id) AS n_records
FROM ({LOADED_ROWS}) LEFT JOIN variable_catalog USING (var_name)
GROUP BY load_day
"""

_WEEKLY_CASES = (
    f"SELECT *, date_trunc('week', scored_at)::DATE AS week_start FROM ({CASES})"
)

STREAM_SCORER_MONITOR = f"""
SELECT scorer, week_start, tn, fp, fn, tp FROM ({all_metrics(_WEEKLY_CASES, "scorer, week_start")})
"""
