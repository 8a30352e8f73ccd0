"""Lab test attribute enrichment, search and panel lookup."""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from termloom.functions.scope import is_lab_test, is_valid
from termloom.functions.text import WHITE_SPACE, contains_ignoring_case, strip
from termloom.functions.wildcards import Syntax
from termloom.operators.matching import match_term, match_terms
from termloom.operators.requests import explode_concept_ids
from termloom.operators.skew import number_rows, salted_join
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary

# Relationship ID that links a test to the value of each attribute.
AXIS_RELATIONSHIPS = {
    "property": "Has property",
    "scale": "Has scale type",
    "system": "Has system",
    "time": "Has time aspect",
}
DESCRIPTION_COLUMNS = (
    "concept_name AS search_result",
    "concept_code AS searched_code",
    "concept_class_id AS searched_concept_class_id",
    "vocabulary_id",
)

# Storage name of the lab test inverted index.
POSTINGS_NAME = "lab"


def lab_tests(vocabulary: Vocabulary) -> DataFrame:
    """Return all lab test concepts, including retired ones."""
    return vocabulary.concept.filter(is_lab_test(vocabulary.policy))


def get_panel_edges(vocabulary: Vocabulary, member_column: str) -> DataFrame:
    """Return the valid edges from each ``panel_concept_id`` to its members."""
    relationship_id = vocabulary.policy.panel_relationship
    return vocabulary.edges(
        relationship_id, "panel_concept_id", member_column, valid_only=True
    )


def enrich_tests(
    tests: DataFrame, vocabulary: Vocabulary, *keep: str, repeat_values: bool = True
) -> DataFrame:
    """Enrich each test with its four attributes and the number of panels that contain it.

    Multi-valued attributes list all their values. Unless ``repeat_values`` is False, each value
    appears once per combination of the other attributes' edges. Repeats are computed from edge
    counts to avoid building the Cartesian product.
    """
    edges = vocabulary.relationship.filter(
        col("relationship_id").isin(*AXIS_RELATIONSHIPS.values())
    )
    value_names = (
        vocabulary.concept.filter(is_valid())
        .selectExpr("concept_id AS concept_id_2", "concept_name AS value")
        .join(edges.select("concept_id_2").distinct(), "concept_id_2")
    )
    attributes = (
        edges.join(materialize(value_names), "concept_id_2", "left")
        .groupBy(col("concept_id_1").alias("concept_id"))
        .agg(
            *(
                _concat_axis_values(axis, repeat_values).alias(axis)
                for axis in AXIS_RELATIONSHIPS
            )
        )
    )
    panel_counts = (
        get_panel_edges(vocabulary, "concept_id").groupBy("concept_id").count()
    )
    return (
        tests.join(attributes, "concept_id", "left")
        .join(panel_counts, "concept_id", "left")
        .selectExpr(
            *keep,
            "'Lab Test' AS lab_test_type",
            "concept_id AS std_concept_id",
            *DESCRIPTION_COLUMNS,
            *AXIS_RELATIONSHIPS,
            "coalesce(count, 0) AS panel_count",
        )
    )


def parse_lab_searches(search_log: DataFrame) -> DataFrame:
    """Extract lab searches and add a trimmed, lowercase ``term``. Null is treated as empty."""
    term = lower(coalesce(strip("search_term"), lit("")))
    return search_log.filter("kind = 'lab'").withColumn("term", term)


def find_matching_tests(searches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Match each distinct ``term`` to lab test concepts. An empty term matches all tests."""
    postings = vocabulary.stored_postings(POSTINGS_NAME)
    return match_terms(
        searches.select("term"), lab_tests(vocabulary), postings=postings
    )


def search_lab_tests(searches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the enriched tests matching each distinct ``term``, ranked by vocabulary and ID."""
    return _build_results(find_matching_tests(searches, vocabulary), vocabulary)


def filter_tests(
    tests: DataFrame,
    vocabularies: Sequence[str],
    test_types: Sequence[str],
    text: str | None,
) -> DataFrame:
    """Filter tests or panels by vocabulary, type and whether their name contains ``text``.

    Empty filters are ignored.
    """
    for column, allowed_values in {
        "vocabulary_id": vocabularies,
        "lab_test_type": test_types,
    }.items():
        if allowed_values:
            tests = tests.filter(col(column).isin(*allowed_values))
    return (
        tests.filter(contains_ignoring_case("search_result", lit(text)))
        if text
        else tests
    )


def search_one_term(
    vocabulary: Vocabulary, term: str = "", syntax: Syntax = Syntax.FULL
) -> DataFrame:
    """Search lab tests for a single term."""
    term = (term or "").strip(WHITE_SPACE)
    tests = match_term(lab_tests(vocabulary), term, syntax)
    return _build_results(tests.withColumn("term", lower(lit(term))), vocabulary)


def search_lab_panels(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """List each request's tests, each followed by the panels that contain it.

    A request returns no rows if none of its tests belongs to a panel.
    """
    concepts = vocabulary.concept.selectExpr(
        "concept_id AS panel_concept_id", *DESCRIPTION_COLUMNS
    )
    tests = materialize(
        explode_concept_ids(requests, "set_id")
        .selectExpr(
            "set_id", "concept_id AS std_concept_id", "concept_id AS panel_concept_id"
        )
        .join(concepts, "panel_concept_id")
    )
    panel_edges = get_panel_edges(vocabulary, "std_concept_id").join(
        concepts, "panel_concept_id"
    )
    panels = salted_join(
        tests.select("set_id", "std_concept_id"),
        materialize(panel_edges),
        ["std_concept_id"],
    )
    included_tests = tests.join(panels.select("set_id").distinct(), "set_id")
    results = included_tests.withColumn("lab_test_type", lit("Lab Test")).unionByName(
        panels.withColumn("lab_test_type", lit("Panel"))
    )
    order_by = [
        "std_concept_id",
        "lab_test_type",
        lower("searched_code"),
        "panel_concept_id",
    ]
    return number_rows(results, ["set_id"], order_by).selectExpr(
        "set_id",
        "position",
        "lab_test_type",
        "std_concept_id",
        *concepts.columns,
        *(f"string(NULL) AS {axis}" for axis in AXIS_RELATIONSHIPS),
    )


def _build_results(tests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    enriched = enrich_tests(tests, vocabulary, "term")
    ranked = number_rows(enriched, ["term"], ["vocabulary_id", "std_concept_id"])
    return ranked.select("term", "position", *enriched.columns[1:])


def _concat_axis_values(axis: str, repeat_values: bool) -> Column:
    """Aggregate a test's attribute edges into a sorted, comma-separated string for one axis."""
    values = expr(
        f"sort_array(collect_list(if(relationship_id = '{AXIS_RELATIONSHIPS[axis]}', value, NULL)))"
    )
    if repeat_values:
        edge_counts = (
            expr(f"greatest(count_if(relationship_id = '{relationship_id}'), 1)")
            for other_axis, relationship_id in AXIS_RELATIONSHIPS.items()
            if other_axis != axis
        )
        repeated = array_repeat(values, reduce(mul, edge_counts).cast("int"))
        output_values = sort_array(flatten(repeated))
    else:
        output_values = array_distinct(values)
    return when(size(values) > 0, array_join(output_values, ", "))
