"""Facets and user-selected sort orders for any result table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    create_map,
    explode,
    lit,
)
from pyspark.sql.types import StringType

from termloom.functions.text import natural_sort_key
from termloom.operators.skew import number_rows, row_number_in


def facet_counts(
    results: DataFrame, keys: Sequence[str], facets: Mapping[str, str]
) -> DataFrame:
    """Count rows per group, facet and value. ``facets`` maps facet names to label columns."""
    facet_map = create_map(
        *(item for name, column in facets.items() for item in (lit(name), column))
    )
    return (
        results.select(*keys, explode(facet_map).alias("facet", "value"))
        .groupBy(*keys, "facet", "value")
        .agg(count("*").alias("n"))
        .withColumn("position", row_number_in([*keys, "facet"], ["value"]))
    )


def natural_sort(results: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add ascending and descending row numbers in the natural sort order of ``column``.

    Ties are broken by ``position``. Intended for ranked results, whose groups are no larger than
    the search limit.
    """
    sort_key = col("_key")
    return (
        results.withColumn("_key", natural_sort_key(column))
        .withColumn(
            "ascending_position", row_number_in(keys, [sort_key.asc(), "position"])
        )
        .withColumn(
            "descending_position", row_number_in(keys, [sort_key.desc(), "position"])
        )
        .drop("_key")
    )


def sort_by_column(
    results: DataFrame, keys: Sequence[str], column: str, descending: bool = False
) -> DataFrame:
    """Add ``sorted_position``, the row number within each group when ordered by ``column``.

    Strings use Unicode collation with nulls treated as empty; numbers sort by value. Ties are
    broken by ``position``. Supports groups of any size.
    """
    sort_key = col(column)
    if isinstance(results.schema[column].dataType, StringType):
        sort_key = collate(coalesce(sort_key, lit("")), "UNICODE")
    order = [sort_key.desc() if descending else sort_key.asc(), "position"]
    return number_rows(results, keys, order, "sorted_position")
