"""DuckDB reference queries for the jobs in `submissions`."""

from stayrisk.plans.inputs_sql import HOLDOUT_RECORDS, all_metrics

WRITE_PREDICTIONS = f"""
SELECT scorer, line_no, label, CASE WHEN isfinite(risk_score) THEN risk_score END AS risk_score
FROM (
    SELECT record_id, line_no, unnest((SELECT list(DISTINCT scorer) FROM outside_scores)) AS scorer
    FROM ({HOLDOUT_RECORDS})
) LEFT JOIN outside_scores USING (scorer, record_id)
QUALIFY row_number() OVER (PARTITION BY scorer, record_id ORDER BY scored_at DESC) = 1
"""

_FIELDS = r"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS line_no,
    [regexp_replace(field, '(?s)^"(.*)"$', '\1')
        FOR field IN string_split(regexp_replace(coalesce(raw_line, ''), '\r$', ''), ',')] AS fields
FROM submission_lines
"""

VALIDATE_PREDICTIONS = f"""
SELECT file_name, rule, violations, violations = 0 AS passed
FROM (
    SELECT file_name, (file_name NOT LIKE '%.csv')::BIGINT AS suffix,
        count(*) FILTER (line_no = 0 AND fields[1] <> 'label') AS "header",
        count(*) FILTER (line_no > 0 AND NOT regexp_full_match(fields[1], ' *[+-]?(0+|0*1) *'))
            AS label_domain,
        abs(max(line_no) - (SELECT count(*) FROM ({HOLDOUT_RECORDS}))) AS row_count
    FROM ({_FIELDS}) GROUP BY file_name
) UNPIVOT (violations FOR rule IN (suffix, "header", label_domain, row_count))
"""

_GRADED_LINES = rf"""
SELECT file_name, mortality_30d AS y, try_cast(fields[1] AS INT) AS label,
    try_cast(fields[2] AS DOUBLE) + 0 AS risk_score
FROM ({_FIELDS}) JOIN ({HOLDOUT_RECORDS}) USING (line_no)
WHERE y IN (1, -1) AND isfinite(risk_score)
    AND regexp_full_match(fields[2], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
"""

GRADE_SUBMISSIONS = f"""
SELECT file_name, coalesce(n_cases, 0) AS n_cases, auroc, coalesce(f1_score, 0) AS f1_score,
    CASE WHEN auroc IS NOT NULL
        THEN (rank() OVER (ORDER BY round(auroc, 12) DESC NULLS LAST))::INT END AS place
FROM (SELECT file_name FROM ({VALIDATE_PREDICTIONS}) GROUP BY file_name HAVING bool_and(passed))
LEFT JOIN ({all_metrics(_GRADED_LINES, "file_name")}) USING (file_name)
"""
