"""DuckDB reference queries for the jobs in `logs`."""

from stayrisk.plans.inputs_sql import LINES, LOADED_ROWS

CLEAN_MEASUREMENTS = f"""
SELECT record_id, pos, var_name, pos < 5 AS is_static, elapsed_hours, reading FROM ({LINES})
"""

SENTINEL_TO_NULL = f"SELECT record_id, pos, var_name, reading FROM ({LOADED_ROWS})"

SPLIT_STATIC_TIMESERIES = """
SELECT record_id, pos, var_name, CASE WHEN pos < 5 THEN 'static' ELSE 'timeseries' END AS block
FROM measurements
"""

ELAPSED_HOURS = f"SELECT record_id, pos, elapsed_hours FROM ({LOADED_ROWS})"

LOG_QUALITY_REPORT = f"""
WITH described AS (FROM ({LINES}) LEFT JOIN variable_catalog USING (var_name))
SELECT 'repeated_row' AS rule, count(*) AS n_rows, count(DISTINCT record_id) AS n_records
FROM (FROM measurements QUALIFY row_number() OVER (PARTITION BY record_id, pos) > 1)
UNION ALL SELECT 'bad_elapsed', count(*), count(DISTINCT record_id)
FROM described WHERE elapsed_hours IS NULL
UNION ALL SELECT 'beyond_48h', count(*), count(DISTINCT record_id)
FROM described WHERE elapsed_hours > 48
UNION ALL SELECT 'unlisted_variable', count(*), count(DISTINCT record_id)
FROM described WHERE kind IS NULL
UNION ALL SELECT 'misplaced_variable', count(*), count(DISTINCT record_id)
FROM described WHERE (kind = 'static') <> (pos < 5)
UNION ALL SELECT 'unknown_reading', count(*), count(DISTINCT record_id)
FROM described WHERE reading IS NULL
"""

COHORT_COVERAGE = """
SELECT record_id,
    CASE WHEN count(pos) = 0 THEN 'no_log' WHEN count(row_ord) = 0 THEN 'no_label'
        WHEN max(pos) < 5 THEN 'static_only' ELSE 'ok' END AS status,
    count(DISTINCT pos) AS n_lines,
    count(DISTINCT pos) FILTER (pos < 5) AS n_static_lines,
    count(*) FILTER (in_hospital_death IN (1, -1) AND mortality_30d IN (1, -1)) > 0 AS has_targets
FROM outcomes FULL JOIN measurements USING (record_id)
GROUP BY record_id
"""

VARIABLE_PROFILE = f"""
SELECT var_name, kind, count(pos) AS n_rows, count(reading) AS n_known,
    count(DISTINCT record_id) FILTER (reading IS NOT NULL) AS n_records,
    coalesce(max(in_record), 0) AS most_per_record,
    avg(reading) AS mean_value, min(reading) AS min_value, max(reading) AS max_value
FROM variable_catalog LEFT JOIN (
    SELECT *, count(reading) OVER (PARTITION BY record_id, var_name) AS in_record FROM ({LINES})
) USING (var_name)
GROUP BY var_name, kind
"""
