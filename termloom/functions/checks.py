"""Column expressions for optional filters and row validation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit, size, when

from termloom.functions.text import is_non_empty_string
from termloom.schemas import MAX_LENGTHS


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true."""
    labels = (when(condition, label) for label, condition in rules.items())
    return coalesce(*labels, lit(otherwise))


def too_long(column: str) -> Column:
    """Check whether the column's value exceeds its declared maximum length."""
    return expr(f"length({column}) > {MAX_LENGTHS[column]}")


def is_non_empty_array(values: Column | str) -> Column:
    """Check whether the array is neither null nor empty."""
    return coalesce(size(values) > 0, lit(False))


def matches_list_filter(value_col: str, filter_col: str) -> Column:
    """Check whether the value is in the filter list. A null or empty list matches all rows."""
    return ~is_non_empty_array(filter_col) | array_contains(filter_col, col(value_col))


def matches_value_filter(value_col: str, filter_col: str) -> Column:
    """Check whether the value equals the filter value. A null or empty filter matches all rows."""
    return ~is_non_empty_string(filter_col) | (col(value_col) == col(filter_col))
