"""Externally produced predictions: score logs and submitted prediction files.

A prediction file has the header `label,risk_score` followed by one line per holdout record. Lines
are matched to records by position only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    trim,
    when,
)

from stayrisk.functions.labels import MORTALITY_30D
from stayrisk.functions.readings import is_finite
from stayrisk.functions.text import matches, unquoted_field, without_trailing_cr
from stayrisk.operators.cohorts import (
    HOLDOUT,
    select_cohort_members,
    count_holdout_records,
    select_labelled_records,
)
from stayrisk.operators.joins import complete, lookup_join, make_cross_joiner
from stayrisk.operators.metrics import TIE_DECIMALS, evaluate
from stayrisk.operators.ordering import RangePartitionedRows
from stayrisk.runtime import materialize

SCORE_KEY = ("scorer", "record_id")

# Prediction file format: suffix, columns, and patterns for the label (-1, 0 or 1) and the score.
PREDICTION_SUFFIX = ".csv"
PREDICTION_COLUMNS = ("label", "risk_score")
LABEL_PATTERN = r"[+-]?0*[01]"
SCORE_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest prediction for each scorer and record."""
    return scores.groupBy(*SCORE_KEY).agg(
        F.max("scored_at").alias("scored_at"),
        *(max_by(name, "scored_at").alias(name) for name in PREDICTION_COLUMNS),
    )


def build_evaluation_cases(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Keep the predictions with a finite score and a known 30-day outcome, which becomes `y`."""
    scored = predictions.where(is_finite("risk_score"))
    return scored.join(select_labelled_records(outcomes, MORTALITY_30D), "record_id")


def build_holdout_lines(
    scores: DataFrame, scorers: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build one row per scorer and holdout record, with `line_no`. Missing predictions are null."""
    holdout = select_cohort_members(outcomes, [HOLDOUT])
    line_numbers = holdout.select("record_id", (col("cohort_pos") + 1).alias("line_no"))
    expected_lines = line_numbers.transform(make_cross_joiner(scorers, "scorer"))
    lines = expected_lines.join(get_latest_scores(scores), list(SCORE_KEY), "left")
    return lines.withColumn(
        "risk_score", when(is_finite("risk_score"), col("risk_score"))
    )


def validate_files(lines: DataFrame, expected_rows: int) -> DataFrame:
    """Validate rows of `file_name, line_no, raw_line`, counting `violations` per file and `rule`.

    The rules check the file suffix, the first column's name, the label values and the row count.
    """
    first_field = unquoted_field(_line_text(), 0)
    invalid_label = (~matches(trim(first_field), LABEL_PATTERN)).cast("long")
    file_checks = lines.groupBy("file_name").agg(
        (~col("file_name").endswith(PREDICTION_SUFFIX)).cast("long").alias("suffix"),
        min_by(first_field != PREDICTION_COLUMNS[0], "line_no")
        .cast("long")
        .alias("header"),
        (F.sum(invalid_label) - min_by(invalid_label, "line_no")).alias("label_domain"),
        F.abs(count("*") - 1 - expected_rows).alias("row_count"),
    )
    rule_results = file_checks.unpivot("file_name", None, "rule", "violations")
    return rule_results.withColumn("passed", col("violations") == 0)


def grade_files(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Evaluate the valid files against 30-day mortality and rank them by AUROC."""
    rule_results = validate_files(lines, count_holdout_records(outcomes))
    file_results = rule_results.groupBy("file_name").agg(
        bool_and("passed").alias("passed")
    )
    valid_files = materialize(file_results.where("passed").select("file_name"))

    valid_lines = lookup_join(lines, valid_files, ["file_name"], "left_semi")
    numbered = RangePartitionedRows.of_number(
        valid_lines, col("line_no"), ["file_name"]
    ).numbered("line")
    label, score = (trim(unquoted_field(_line_text(), index)) for index in (0, 1))
    predictions = numbered.select(
        "file_name",
        (col("line") - 2).alias("cohort_pos"),
        label.try_cast("int").alias("label"),
        when(matches(score, SCORE_PATTERN), score.try_cast("double")).alias(
            "risk_score"
        ),
    )
    ground_truth = select_labelled_records(
        select_cohort_members(outcomes, [HOLDOUT]), MORTALITY_30D
    )
    cases = predictions.where(is_finite("risk_score")).join(ground_truth, "cohort_pos")

    file_metrics = evaluate(cases, ["file_name"]).select(
        "file_name", "n_cases", "auroc", "f1_score"
    )
    return _with_auroc_rank(
        materialize(complete(file_metrics, valid_files, zeros=["n_cases", "f1_score"]))
    )


def _with_auroc_rank(file_metrics: DataFrame) -> DataFrame:
    """Add the rank as `place`: one plus the number of files with a higher AUROC."""
    ranked = RangePartitionedRows.of_number(
        file_metrics, F.round("auroc", TIE_DECIMALS)
    ).numbered("no_better")
    rank = (1 + col("no_better_total") - col("no_better")).cast("int")
    return ranked.select(
        *file_metrics.columns, when(col("auroc").isNotNull(), rank).alias("place")
    )


def _line_text() -> Column:
    return without_trailing_cr(coalesce("raw_line", lit("")))
