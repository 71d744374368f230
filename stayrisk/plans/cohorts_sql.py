"""DuckDB SQL equivalents of the jobs in `cohorts`."""

from stayrisk.plans.inputs_sql import LINES, RANKED_OUTCOMES, with_folds, with_split


def _labelled_records_sql(target: str) -> str:
    return f"SELECT record_id, {target} AS y, row_ord FROM outcomes WHERE {target} IN (1, -1)"


SELECT_COHORT = f"""
SELECT cohort, record_id, row_number() OVER (PARTITION BY cohort ORDER BY row_ord) - 1 AS cohort_pos
FROM ({RANKED_OUTCOMES})
UNION ALL
SELECT 'training_subset', record_id, list_rank
FROM ({RANKED_OUTCOMES}) WHERE list_rank < list_size // 6
"""

SAMPLE_COHORT = """
SELECT * FROM (FROM outcomes ORDER BY row_ord LIMIT 2000)
ORDER BY md5('445:' || record_id) LIMIT 500
"""

COHORT_MEASUREMENTS = f"""
SELECT record_id, pos, cohort, elapsed, var_name, reading,
    CASE WHEN cohort = 'training_full' AND mortality_30d IN (1, -1) THEN mortality_30d END AS y
FROM ({LINES}) JOIN ({RANKED_OUTCOMES}) USING (record_id)
"""

STRATIFIED_SPLIT = f"SELECT record_id, y, split FROM ({with_split(_labelled_records_sql('mortality_30d'))})"

UNDERSAMPLE = f"""
SELECT * FROM ({_labelled_records_sql("in_hospital_death")})
QUALIFY row_number() OVER (PARTITION BY y ORDER BY md5('42:' || record_id))
    <= least(count(*) FILTER (y = 1) OVER (), count(*) FILTER (y = -1) OVER ())
"""

STRATIFIED_FOLDS = f"SELECT record_id, y, fold FROM ({with_folds(_labelled_records_sql('in_hospital_death'))})"

CLASS_WEIGHTS = f"""
SELECT target, y, count(*) AS n_records,
    sum(count(*)) OVER (PARTITION BY target) / (2 * count(*)) AS weight
FROM ({RANKED_OUTCOMES}) UNPIVOT (y FOR target IN (in_hospital_death, mortality_30d))
WHERE cohort = 'training_full' AND y IN (1, -1)
GROUP BY target, y
"""
