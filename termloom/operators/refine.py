"""Apply request filters and exclusions to built code sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, isnull, lit

from termloom.functions.checks import matches_list_filter, is_non_empty_array
from termloom.functions.text import empty_to_null, is_non_empty_string
from termloom.operators.assembly import collect_distinct_lists

_SET_CODE_KEY = ["set_id", "child_vocabulary_id", "child_code"]


def filter_code_sets(code_sets: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter by each request's vocabularies, and by attribute if both name and value are set."""
    has_attribute_filter = is_non_empty_string("attribute_name") & is_non_empty_string(
        "attribute_value"
    )
    filters = requests.filter(
        is_non_empty_array("vocabularies") | has_attribute_filter
    ).select("set_id", "vocabularies", "attribute_name", "attribute_value")
    matches_attribute = expr(
        "concept_attribute = attribute_name AND value = attribute_value"
    )
    return (
        code_sets.join(filters, "set_id", "left")
        .filter(matches_list_filter("child_vocabulary_id", "vocabularies"))
        .filter(~has_attribute_filter | matches_attribute)
        .select(*code_sets.columns)
    )


def refine_code_sets(code_sets: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply :func:`filter_code_sets` and drop excluded codes. Positions are not renumbered."""
    filtered = filter_code_sets(code_sets, requests)
    included = filtered.join(_explode_exclusions(requests), _SET_CODE_KEY, "left_anti")
    return included.select(*code_sets.columns)


def summarize_inclusion(code_sets: DataFrame, requests: DataFrame) -> DataFrame:
    """Count total, included and excluded rows per set and vocabulary after filtering."""
    exclusions = (
        _explode_exclusions(requests).distinct().withColumn("is_excluded", lit(True))
    )
    return (
        filter_code_sets(code_sets, requests)
        .join(exclusions, _SET_CODE_KEY, "left")
        .groupBy("set_id", "child_vocabulary_id")
        .agg(
            count("*").alias("total"),
            count_if(isnull("is_excluded")).alias("included"),
            count("is_excluded").alias("excluded"),
        )
    )


def attribute_facets(code_sets: DataFrame) -> DataFrame:
    """Collect the distinct values of each attribute into a list, per set."""
    attribute_rows = code_sets.filter(is_non_empty_string("concept_attribute"))
    keys = ["set_id", "concept_attribute"]
    error_hint = "attribute_value_counts has a row for each value"
    return collect_distinct_lists(
        attribute_rows, keys, empty_to_null("value"), "attribute_values", error_hint
    )


def attribute_value_counts(code_sets: DataFrame) -> DataFrame:
    """Return one row per :func:`attribute_facets` value, with its count of matching ``codes``."""
    attribute_rows = code_sets.filter(
        is_non_empty_string("concept_attribute") & is_non_empty_string("value")
    )
    return attribute_rows.groupBy("set_id", "concept_attribute", "value").agg(
        count("*").alias("codes")
    )


def _explode_exclusions(requests: DataFrame) -> DataFrame:
    return requests.selectExpr("set_id", "explode(excluded) AS entry").selectExpr(
        "set_id",
        "entry.vocabulary_id AS child_vocabulary_id",
        "entry.code AS child_code",
    )
