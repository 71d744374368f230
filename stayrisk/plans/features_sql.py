"""DuckDB reference queries for the jobs in `features`."""

from stayrisk.plans.inputs_sql import (
    LINES,
    MAX_AGGREGATES,
    RAW_FEATURES,
    SERIES_LINES,
    format_feature_list,
)

FEATURE_MATRIX = f"SELECT record_id, {format_feature_list('{0}')} FROM ({RAW_FEATURES})"

STATIC_FEATURES = (
    f"SELECT record_id, Age, Gender, Height, ICUType, Weight FROM ({RAW_FEATURES})"
)

MAX_FEATURES = f"SELECT record_id, {MAX_AGGREGATES} FROM ({LINES}) GROUP BY record_id"

ATTACH_TARGET = f"""
SELECT record_id, row_ord, mortality_30d AS y, {format_feature_list("{0}")}
FROM ({RAW_FEATURES}) WHERE mortality_30d IN (1, -1)
"""

ONE_HOT = f"""
SELECT record_id, Age, Gender, Height, Weight,
    if(ICUType = 1, 1, 0) AS coronary_care_unit,
    if(ICUType = 2, 1, 0) AS cardiac_surgery_recovery_unit,
    if(ICUType = 3, 1, 0) AS medical_icu,
    if(ICUType = 4, 1, 0) AS surgical_icu
FROM ({RAW_FEATURES})
"""

DISCOVERED_FEATURES = f"""
SELECT *, count(*) OVER (PARTITION BY is_static, feature) AS n_records
FROM (
    SELECT record_id, pos < 5 AS is_static, if(pos < 5, '', 'max_') || var_name AS feature,
        if(min(pos) < 5, last(reading ORDER BY pos), max(reading)) AS feature_value
    FROM ({LINES}) WHERE var_name <> '' GROUP BY 1, 2, 3
)
"""

MAX_FEATURES_RESET = f"""
SELECT record_id, var_name, max(reading) AS max_plain,
    max(reading) FILTER (unknown_from_here = 0) AS max_reset,
    max_plain IS DISTINCT FROM max_reset AS differs
FROM (
    SELECT *, count(*) FILTER (reading IS NULL)
        OVER (PARTITION BY record_id, var_name ORDER BY pos DESC) AS unknown_from_here
    FROM ({SERIES_LINES})
)
GROUP BY record_id, var_name
"""

WINDOW_FEATURES = f"""
SELECT record_id, var_name, window_used, count(reading) AS n_known,
    median(reading) AS median_value, max(reading) AS max_value, min(reading) AS min_value
FROM (
    SELECT *, if(elapsed_hours >= 24, 'late', 'early') AS window_used
    FROM ({SERIES_LINES}) WHERE elapsed_hours IS NOT NULL
    QUALIFY window_used = max(window_used) OVER (PARTITION BY record_id, var_name)
)
GROUP BY record_id, var_name, window_used
"""
