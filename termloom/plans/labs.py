"""Search, filter and group lab tests and their panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.wildcards import Syntax
from termloom.operators import labs, results, rollups, traversal
from termloom.operators.requests import rejected_requests
from termloom.plans.postings import get_indexed_vocabulary
from termloom.sources.catalog import Catalog
from termloom.sources.release import read_rollup_files


def lab_test_catalog(
    spark: SparkSession, data_dir: str, repeat_values: bool = True
) -> DataFrame:
    """List every lab test with its property, scale, system, time and panel count."""
    vocabulary = Catalog(spark, data_dir).vocabulary()
    return labs.enrich_tests(
        labs.lab_tests(vocabulary), vocabulary, repeat_values=repeat_values
    )


def find_lab_tests(
    spark: SparkSession,
    data_dir: str,
    term: str = "",
    syntax: Syntax = Syntax.FULL,
    vocabularies: Sequence[str] = (),
    test_types: Sequence[str] = (),
    text: str | None = None,
    scale: str | None = None,
    system: str | None = None,
    time: str | None = None,
) -> DataFrame:
    """Search the lab tests for one term. An empty term matches all tests.

    The results can be filtered by vocabulary, type and ``text`` in the name, and by the rollup
    labels of ``scale``, ``system`` and ``time``. Filtering preserves their original positions.
    """
    matches = labs.search_one_term(Catalog(spark, data_dir).vocabulary(), term, syntax)
    matches = labs.filter_tests(matches, vocabularies, test_types, text)
    labels = zip(rollups.FILTER_AXES, (scale, system, time), strict=True)
    if label_filters := {axis: label for axis, label in labels if label}:
        return rollups.filter_by_labels(
            matches, load_lab_rollups(spark, data_dir), label_filters
        )
    return matches


def search_lab_tests(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the tests matching each logged lab search term, with attributes and panel counts.

    If ``data_dir`` has no lab test postings, they are stored in ``index_dir`` for reuse.
    """
    tables = Catalog(spark, data_dir)
    vocabulary = get_indexed_vocabulary(tables, index_dir, labs.POSTINGS_NAME)
    return labs.search_lab_tests(
        labs.parse_lab_searches(tables["search_log"]), vocabulary
    )


def sort_lab_results(
    spark: SparkSession,
    data_dir: str,
    column: str = "search_result",
    descending: bool = False,
) -> DataFrame:
    """Re-sort each lab search's results by one column, using dictionary order for text."""
    return results.sort_by_column(
        search_lab_tests(spark, data_dir), ["term"], column, descending
    )


def search_lab_panels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the panels that contain the tests in each lab test request.

    If ``output_dir`` is set, also write the panels and the requests rejected for listing no tests.
    """
    tables = Catalog(spark, data_dir)
    requests = tables["build_requests"].filter("build_type = 'labtest'")
    panels = labs.search_lab_panels(requests, tables.vocabulary())
    if output_dir is None:
        return panels
    with Catalog(spark, output_dir).commit() as commit:
        commit.replace("refused_panel_requests", rejected_requests(requests))
        return commit.replace("lab_panels", panels)


def expand_nested_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all members of each panel, expanding nested panels to any depth."""
    return traversal.nested_panel_members(Catalog(spark, data_dir).vocabulary())


def load_lab_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rollup files, which group raw lab attribute values, into one lookup table.

    Reads the ``lab_rollup_files`` table, falling back to ``lab_rollups/rollup_*.json``.
    """
    files = Catalog(spark, data_dir).get("lab_rollup_files")
    if files is None:
        files = read_rollup_files(spark, f"{data_dir}/lab_rollups")
    return rollups.load_rollups(files)


def lab_rollup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lab test's raw attributes to the rollup labels that users filter by."""
    vocabulary = Catalog(spark, data_dir).vocabulary()
    tests = rollups.get_labelled_tests(vocabulary, load_lab_rollups(spark, data_dir))
    return tests.select(
        "std_concept_id", *(axis.column for axis in rollups.ROLLUPS.values())
    )


def refine_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the user's filters to each lab search and sort the remaining results."""
    tables = Catalog(spark, data_dir)
    searches = labs.parse_lab_searches(tables["search_log"]).filter(
        "filters IS NOT NULL"
    )
    lookup = load_lab_rollups(spark, data_dir)
    return rollups.refine_lab_searches(searches, tables.vocabulary(), lookup)


def lab_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lab search's results by vocabulary and by concept class."""
    tables = Catalog(spark, data_dir)
    tests = labs.find_matching_tests(
        labs.parse_lab_searches(tables["search_log"]), tables.vocabulary()
    )
    facets = {"vocabulary": "vocabulary_id", "concept_class": "concept_class_id"}
    return results.facet_counts(tests, ["term"], facets)


def rollup_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lab search's results per scale, system and time label."""
    tables = Catalog(spark, data_dir)
    searches = labs.parse_lab_searches(tables["search_log"])
    return rollups.rollup_facets(
        searches, tables.vocabulary(), load_lab_rollups(spark, data_dir)
    )
