"""DuckDB reference queries for the jobs in `ingestion`."""

from stayrisk.plans.inputs_sql import (
    LINES,
    MAX_AGGREGATES,
    SERIES_LINES,
    STATIC_AGGREGATES,
)
from stayrisk.plans.scoring_sql import linear_scores_sql

CLASSIFIED_FILES = r"""
SELECT *, coalesce(fault, CASE
    WHEN row_number() OVER (PARTITION BY record_id, fault ORDER BY delivered_at DESC, file_id DESC)
        = 1 THEN 'current' ELSE 'superseded' END) AS status
FROM (
    SELECT file_id, delivered_at, regexp_split_to_array(body, '\r?\n') AS text_lines,
        try_cast(regexp_extract(file_name, '^([0-9]{1,18})\.csv$', 1) AS BIGINT) AS record_id,
        CASE WHEN record_id IS NULL THEN 'bad_name'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN regexp_replace(text_lines[1], '^\x{FEFF}', '') <> 'Time,Variable,Value'
            THEN 'bad_header' END AS fault
    FROM log_files
)
"""

FILE_LINES = rf"""
SELECT *, string_split(text_line, ',') AS fields,
    len(fields) = 3 AND regexp_full_match(fields[3], '(-?[0-9]+(\.[0-9]+)?)?') AS is_good
FROM (
    SELECT file_id, record_id, delivered_at, status,
        unnest(filled) AS text_line, unnest(range(len(filled))) AS pos
    FROM (
        SELECT *, [part FOR part IN text_lines[2:] IF part <> ''] AS filled
        FROM ({CLASSIFIED_FILES}) WHERE fault IS NULL
    )
)
"""

READ_MEASUREMENTS = f"""
SELECT record_id, pos, nullif(fields[1], '') AS elapsed, nullif(fields[2], '') AS var_name,
    try_cast(fields[3] AS DOUBLE) AS reading, file_id
FROM ({FILE_LINES}) WHERE is_good AND status = 'current'
"""

READ_LABELS = r"""
SELECT record_id, row_number() OVER (ORDER BY line_no) - 1 AS row_ord,
    try_cast(fields[2] AS INT) AS in_hospital_death, try_cast(fields[3] AS INT) AS mortality_30d
FROM (
    SELECT line_no, string_split(regexp_replace(raw_line, '\r$', ''), ',') AS fields,
        try_cast(fields[1] AS BIGINT) AS record_id
    FROM label_lines
    WHERE len(fields) = 3 AND regexp_full_match(fields[1], '[0-9]{1,18}')
        AND fields[2] IN ('1', '-1', '') AND fields[3] IN ('1', '-1', '')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY try_cast(fields[1] AS BIGINT))
)
"""

LOG_FILE_AUDIT = f"""
SELECT file_id, record_id, status,
    CASE WHEN fault IS NULL THEN coalesce(good, 0) END AS n_good,
    CASE WHEN fault IS NULL THEN coalesce(bad, 0) END AS n_bad,
    row_ord IS NOT NULL AS is_listed
FROM ({CLASSIFIED_FILES}) LEFT JOIN ({READ_LABELS}) USING (record_id) LEFT JOIN (
    SELECT file_id, count(*) FILTER (is_good) AS good, count(*) FILTER (NOT is_good) AS bad
    FROM ({FILE_LINES}) GROUP BY file_id
) USING (file_id)
"""

MERGE_REDELIVERED_LOGS = f"""
SELECT record_id, file_id, count(*) AS n_lines, max(pos) AS last_pos,
    count(*) FILTER (isfinite(reading) AND reading <> -1) AS n_known,
    avg(reading) FILTER (isfinite(reading) AND reading <> -1) AS reading_mean
FROM (
    SELECT DISTINCT record_id, pos, reading, NULL::BIGINT AS file_id FROM measurements
    WHERE record_id NOT IN (SELECT record_id FROM ({CLASSIFIED_FILES}) WHERE status = 'current')
    UNION ALL
    SELECT record_id, pos, reading, file_id FROM ({READ_MEASUREMENTS})
)
GROUP BY record_id, file_id
"""

INCREMENTAL_FEATURE_REFRESH = f"""
SELECT record_id, 'max_' || var_name AS feature, max(reading) AS max_value, count(*) AS n_readings,
    date_trunc('month', min(loaded_at))::DATE AS first_month,
    date_trunc('month', first(loaded_at ORDER BY reading DESC, loaded_at))::DATE AS changed_month
FROM ({SERIES_LINES}) WHERE reading IS NOT NULL
GROUP BY record_id, var_name
"""

_LOADED_FEATURES = f"""
SELECT record_id, {STATIC_AGGREGATES}, {MAX_AGGREGATES} FROM ({LINES}) GROUP BY record_id
"""

_DELIVERED_FEATURES = f"""
SELECT record_id, file_id, {STATIC_AGGREGATES}, {MAX_AGGREGATES}
FROM ({CLASSIFIED_FILES}) LEFT JOIN (
    SELECT * REPLACE (if(isfinite(reading) AND reading <> -1, reading, NULL) AS reading)
    FROM ({READ_MEASUREMENTS})
) USING (record_id, file_id)
WHERE status = 'current' GROUP BY record_id, file_id
"""

RESCORE_CORRECTED_LOGS = f"""
SELECT model_name, record_id, file_id, loaded.risk_score AS old_score,
    coalesce(delivered.risk_score, loaded.risk_score) AS risk_score,
    coalesce(delivered.label, loaded.label) AS label,
    CASE WHEN loaded.label IS NULL THEN 'new' WHEN delivered.label > loaded.label THEN 'raised'
        WHEN delivered.label < loaded.label THEN 'cleared' ELSE 'same' END AS change
FROM ({linear_scores_sql(_LOADED_FEATURES, "record_id")}) loaded
FULL JOIN ({linear_scores_sql(_DELIVERED_FEATURES, "record_id, file_id")}) delivered
    USING (model_name, record_id)
"""
