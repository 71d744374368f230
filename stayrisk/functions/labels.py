"""Signed class labels: 1 for a death, -1 for a survivor."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

POSITIVE = 1
NEGATIVE = -1

IN_HOSPITAL_DEATH = "in_hospital_death"
MORTALITY_30D = "mortality_30d"
TARGETS = (IN_HOSPITAL_DEATH, MORTALITY_30D)


def valid_class(column: str) -> Column:
    """Return the label if it is a valid class, otherwise null."""
    return when(col(column).isin(POSITIVE, NEGATIVE), col(column))


def is_positive(column: str) -> Column:
    """Return true for the positive class and false for anything else, including null."""
    return col(column).eqNullSafe(POSITIVE)


def predicted_label(score_col: str, zero_is_positive: Column | bool) -> Column:
    """Convert a score to a class label by its sign.

    Ridge models treat a score of exactly 0 as positive; logistic models do not.
    """
    predicted_positive = (col(score_col) > 0) | (
        (col(score_col) == 0) & lit(zero_is_positive)
    )
    return when(predicted_positive, POSITIVE).otherwise(NEGATIVE)
