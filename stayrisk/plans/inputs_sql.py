"""DuckDB SQL fragments shared by the reference queries.

The `*_sql` modules define the expected results that tests compare the Spark jobs against, so they
favour clarity over scalability. Each input table must be registered as a view of the same name.
"""

from stayrisk.variables import SERIES_VARIABLES, STATIC_VARIABLES

FEATURES = sorted([*STATIC_VARIABLES, *(f"max_{name}" for name in SERIES_VARIABLES)])


def format_feature_list(template: str) -> str:
    """Build a select list by applying `template` to each feature, where {0} is the feature name."""
    return ", ".join(f"{template.format(name)} AS {name}" for name in FEATURES)


def with_split(records_sql: str) -> str:
    """Add a stratified 80/20 `split` column to a query with `record_id` and `y`."""
    return f"""
    WITH records AS ({records_sql}),
    classes AS (
        SELECT y, count(*) AS m, sum(count(*)) OVER () AS n, (n + 4) // 5 AS t
        FROM records GROUP BY y
    ),
    quotas AS (
        SELECT y, t * m // n + (
            row_number() OVER (ORDER BY t * m % n DESC, y) <= t - sum(t * m // n) OVER ()
        )::INT AS places
        FROM classes
    )
    SELECT records.*, CASE
        WHEN row_number() OVER (PARTITION BY y ORDER BY md5('3:' || record_id)) <= places
        THEN 'test' ELSE 'train' END AS split
    FROM records JOIN quotas USING (y)
    """


def with_folds(records_sql: str, group_by: str = "''", folds: int = 5) -> str:
    """Add a stratified `fold` column, sizing each block by round-robin over class-sorted rows."""
    return f"""
    WITH marked AS (
        SELECT *, y <> first(y) OVER (PARTITION BY {group_by} ORDER BY row_ord) AS goes_second
        FROM ({records_sql})
    ),
    dealt AS (
        SELECT *,
            (row_number() OVER (PARTITION BY {group_by} ORDER BY goes_second) - 1) % {folds} AS card,
            row_number() OVER (PARTITION BY {group_by}, y ORDER BY row_ord) AS place
        FROM marked
    )
    SELECT * EXCLUDE (goes_second, card, place),
        list_sort(list(card) OVER (PARTITION BY {group_by}, y))[place]::INT AS fold
    FROM dealt
    """


LOADED_ROWS = """
SELECT record_id, pos, elapsed, var_name, loaded_at,
    CASE WHEN isfinite(reading) AND reading <> -1 THEN reading END AS reading,
    CASE WHEN regexp_full_match(elapsed, '[0-9]{1,4}:[0-5][0-9]')
        THEN split_part(elapsed, ':', 1)::INT + split_part(elapsed, ':', 2)::INT / 60
    END AS elapsed_hours
FROM measurements
"""

LINES = f"SELECT DISTINCT * FROM ({LOADED_ROWS})"

SERIES_LINES = f"""
SELECT * FROM ({LINES})
WHERE pos >= 5 AND var_name IN (SELECT var_name FROM variable_catalog WHERE kind = 'timeseries')
"""

STATIC_AGGREGATES = ", ".join(
    f"last(reading ORDER BY pos) FILTER (pos < 5 AND var_name = '{name}') AS {name}"
    for name in STATIC_VARIABLES
)
MAX_AGGREGATES = ", ".join(
    f"max(reading) FILTER (pos >= 5 AND var_name = '{name}') AS max_{name}"
    for name in SERIES_VARIABLES
)

RANKED_OUTCOMES = """
SELECT *, row_number() OVER (ORDER BY row_ord) - 1 AS list_rank, count(*) OVER () AS list_size,
    CASE WHEN list_rank < 5 * list_size // 6 THEN 'training_full' ELSE 'challenge' END AS cohort
FROM outcomes
"""

HOLDOUT_RECORDS = f"""
SELECT *, row_number() OVER (ORDER BY row_ord) AS line_no
FROM ({RANKED_OUTCOMES}) WHERE cohort = 'challenge'
"""

RAW_FEATURES = f"""
SELECT * FROM ({RANKED_OUTCOMES}) LEFT JOIN (
    SELECT record_id, {STATIC_AGGREGATES}, {MAX_AGGREGATES} FROM ({LINES}) GROUP BY record_id
) USING (record_id)
"""


def unpivot_features(wide_sql: str) -> str:
    """Unpivot a wide query's feature columns into (`feature`, `v`) rows, including nulls."""
    return f"FROM ({wide_sql}) UNPIVOT INCLUDE NULLS (v FOR feature IN ({', '.join(FEATURES)}))"


CASES = """
SELECT scorer, record_id, row_ord, scored_at, label, risk_score + 0 AS risk_score,
    mortality_30d AS y
FROM (
    FROM outside_scores
    QUALIFY row_number() OVER (PARTITION BY scorer, record_id ORDER BY scored_at DESC) = 1
) JOIN outcomes USING (record_id)
WHERE isfinite(risk_score) AND mortality_30d IN (1, -1)
"""


def all_metrics(cases_sql: str, group_by: str) -> str:
    """Build SQL for counts and all seven metrics per group from `y`, `label` and `risk_score`."""
    return f"""
    SELECT {group_by}, count(*) AS n_cases,
        count(*) FILTER (y = 1) AS n_positive,
        count(*) FILTER (y = -1) AS n_negative,
        count(*) FILTER (y = -1 AND label IS DISTINCT FROM 1) AS tn,
        count(*) FILTER (y = -1 AND label = 1) AS fp,
        count(*) FILTER (y = 1 AND label IS DISTINCT FROM 1) AS fn,
        count(*) FILTER (y = 1 AND label = 1) AS tp,
        (tp + tn) / n_cases AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
        coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
        coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
        (sum(mid_rank) FILTER (y = 1) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auroc,
        coalesce(avg(death_rate_above) FILTER (y = 1), 0) AS average_precision
    FROM (
        SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
            avg((y = 1)::INT) OVER downward AS death_rate_above
        FROM ({cases_sql})
        WINDOW upward AS (PARTITION BY {group_by} ORDER BY risk_score),
            downward AS (PARTITION BY {group_by} ORDER BY risk_score DESC)
    )
    GROUP BY {group_by}
    """
