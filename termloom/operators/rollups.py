"""Rollups group the raw attribute values of lab tests into the labels that users filter by."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    max_by,
    posexplode,
    sort_array,
    when,
)

from termloom.functions.checks import matches_list_filter, matches_value_filter
from termloom.functions.parsing import parse_json_records
from termloom.functions.text import contains_ignoring_case, is_non_empty_string
from termloom.operators import labs
from termloom.operators.skew import number_rows, salted_join
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary


class Rollup(NamedTuple):
    file_field: str
    column: str
    default: str | None


# Per axis: the label field in the lookup file, the output column, and the default label for values
# missing from the file (None falls back to the raw value).
ROLLUPS = {
    "scale": Rollup("label", "scale_label", None),
    "system": Rollup("system_category", "system_category", "Unknown / Other"),
    "time": Rollup("time_bucket", "time_bucket", "Unspecified / Other"),
    "property": Rollup("property_group", "property_group", "other"),
}
FILTER_AXES = ("scale", "system", "time")

_ENTRY_SCHEMA = "raw_value: STRING, {label}: STRING, flags: ARRAY<STRING>"


def load_rollups(files: DataFrame) -> DataFrame:
    """Parse the JSON lookup files and deduplicate by axis and raw value, keeping the last entry."""

    def parse_entries(axis: str) -> Column:
        parsed = parse_json_records(
            "content", _ENTRY_SCHEMA.format(label=ROLLUPS[axis].file_field)
        )
        common_schema = f"ARRAY<STRUCT<{_ENTRY_SCHEMA.format(label='label')}>>"
        return when(col("axis") == axis, parsed.cast(common_schema))

    indexed_entries = posexplode(coalesce(*map(parse_entries, ROLLUPS)))
    return (
        files.select("axis", indexed_entries.alias("place", "entry"))
        .filter("entry.raw_value IS NOT NULL")
        .groupBy("axis", "entry.raw_value")
        .agg(max_by("entry", "place").alias("last"))
        .select("axis", "raw_value", "last.label", "last.flags")
    )


def get_labelled_tests(vocabulary: Vocabulary, rollups: DataFrame) -> DataFrame:
    """Return all enriched lab tests with rollup labels. Missing attributes get a null label."""
    return with_labels(
        labs.enrich_tests(labs.lab_tests(vocabulary), vocabulary), rollups
    )


def filter_by_labels(
    tests: DataFrame, rollups: DataFrame, label_filters: Mapping[str, str]
) -> DataFrame:
    """Filter enriched tests by the selected label for each axis. Null attributes never match."""
    labelled = with_labels(tests, rollups)
    for axis, label in label_filters.items():
        labelled = labelled.filter(col(ROLLUPS[axis].column) == label)
    return labelled.select(*tests.columns)


def with_labels(tests: DataFrame, rollups: DataFrame) -> DataFrame:
    """Add a rollup label column for each attribute of the enriched tests."""
    labels = materialize(rollups.filter(is_non_empty_string("label")))
    for axis, (_, column, default) in ROLLUPS.items():
        lookup = labels.filter(col("axis") == axis).selectExpr(
            f"raw_value AS {axis}", f"label AS {column}"
        )
        label = coalesce(column, lit(default), axis)
        tests = tests.join(lookup, axis, "left").withColumn(
            column, when(is_non_empty_string(axis), label)
        )
    return tests


def refine_lab_searches(
    searches: DataFrame, vocabulary: Vocabulary, rollups: DataFrame
) -> DataFrame:
    """Apply each search's ``filters`` to its tests, ranking by default order and by panel count.

    Searches with the same term and filters are computed only once.
    """
    query_key = ["term", "filters"]
    searches = materialize(searches.select("search_id", *query_key).distinct())
    label_columns = [ROLLUPS[axis].column for axis in FILTER_AXES]
    columns = [
        "std_concept_id",
        "search_result",
        "vocabulary_id",
        *label_columns,
        "panel_count",
    ]
    matches = _get_labelled_matches(searches, vocabulary, rollups).select(
        "term", *columns
    )

    queries = searches.select(*query_key).distinct()
    filtered = salted_join(queries, materialize(matches), ["term"]).filter(
        matches_list_filter("vocabulary_id", "filters.vocabularies")
        & (
            ~is_non_empty_string("filters.text")
            | contains_ignoring_case("search_result", "filters.text")
        )
    )
    for axis in FILTER_AXES:
        filtered = filtered.filter(
            matches_value_filter(ROLLUPS[axis].column, f"filters.{axis}")
        )

    display_order = lit(list(vocabulary.policy.lab_test_classes))
    by_vocabulary = [
        array_position(display_order, col("vocabulary_id")),
        "std_concept_id",
    ]
    by_panel_count = [desc("panel_count"), "vocabulary_id", "std_concept_id"]
    ranked = number_rows(filtered, query_key, by_vocabulary)
    ranked = number_rows(ranked, query_key, by_panel_count, "panel_position")
    results = salted_join(searches, materialize(ranked), query_key)
    return results.select("search_id", *columns, "position", "panel_position")


def rollup_facets(
    searches: DataFrame, vocabulary: Vocabulary, rollups: DataFrame
) -> DataFrame:
    """Count each term's tests per label, and collect the raw values that map to the label."""
    facets = ", ".join(
        f"'{axis}', {ROLLUPS[axis].column}, {axis}" for axis in FILTER_AXES
    )
    return (
        _get_labelled_matches(searches, vocabulary, rollups)
        .selectExpr(
            "term", f"stack({len(FILTER_AXES)}, {facets}) AS (axis, label, raw_value)"
        )
        .filter("label IS NOT NULL")
        .groupBy("term", "axis", "label")
        .agg(
            sort_array(collect_set("raw_value")).alias("raw_values"),
            count("*").alias("n"),
        )
    )


def _get_labelled_matches(
    searches: DataFrame, vocabulary: Vocabulary, rollups: DataFrame
) -> DataFrame:
    matches = labs.find_matching_tests(searches, vocabulary)
    ids = matches.selectExpr("term", "concept_id AS std_concept_id")
    return ids.join(get_labelled_tests(vocabulary, rollups), "std_concept_id")
