"""Expressions over array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, lit, shiftright, try_element_at, when


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= `value` in a sorted array by binary search. Null input returns 0."""
    strides = lit(
        [1 << power for power in reversed(range(max(max_size, 1).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        candidate = count + stride
        return when(
            try_element_at(sorted_array, candidate) <= value, candidate
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def median_of_sorted(sorted_array: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(sorted_array)
    lower = get(sorted_array, shiftright(size - 1, 1))
    upper = get(sorted_array, shiftright(size, 1))
    return lower / 2 + upper / 2
