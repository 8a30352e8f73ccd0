"""Concept search, for one term or for the whole search log."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.wildcards import Syntax
from termloom.operators import results, search, spelling
from termloom.plans.postings import get_indexed_vocabulary
from termloom.sources.catalog import Catalog


def find_concepts(
    spark: SparkSession,
    data_dir: str,
    term: str,
    domain: str,
    limit: int = search.RESULT_LIMIT,
    syntax: Syntax = Syntax.FULL,
) -> DataFrame:
    """Find the concepts matching a single term in the given domain."""
    return search.search_one(
        Catalog(spark, data_dir).vocabulary(), term, domain, limit, syntax
    )


def search_concepts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = search.RESULT_LIMIT,
    syntax: Syntax = Syntax.FULL,
) -> DataFrame:
    """Return ranked matches and their standard concepts for every logged concept search.

    If ``output_dir`` is set, also write the results and the rejected searches. If ``data_dir`` has
    no concept postings, they are written to ``output_dir`` too and reused by later runs.
    """
    tables = Catalog(spark, data_dir)
    searches = search.get_concept_searches(tables["search_log"])
    vocabulary = get_indexed_vocabulary(tables, output_dir, search.POSTINGS)
    matches = search.search_concepts(searches, vocabulary, limit, syntax)
    matches = matches.select(*search.RESULT_COLUMNS)
    if output_dir is None:
        return matches
    with Catalog(spark, output_dir).commit() as commit:
        commit.replace("refused_searches", refused_searches(spark, data_dir))
        return commit.replace("search_results", matches)


def refused_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List concept searches whose term is too short or whose domain is missing or unsupported."""
    tables = Catalog(spark, data_dir)
    return search.refused_searches(tables["search_log"], tables.vocabulary().policy)


def refine_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the user's vocabulary, class and text filters to each search's ranked results."""
    tables = Catalog(spark, data_dir)
    searches = search.get_concept_searches(
        tables["search_log"].filter("filters IS NOT NULL"), "filters"
    )
    matches = search.search_concepts(searches, tables.vocabulary())
    return search.refine_results(matches).select(*search.RESULT_COLUMNS)


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's results by vocabulary and by concept class, for faceted filtering."""
    tables = Catalog(spark, data_dir)
    searches = search.get_concept_searches(tables["search_log"])
    query_results = search.run_queries(searches, tables.vocabulary())
    facets = {
        "vocabulary": "searched_vocabulary",
        "concept_class": "searched_concept_class_id",
    }
    counts = results.facet_counts(query_results, search.QUERY_KEY, facets)
    return search.join_results_to_searches(searches, counts).drop(*search.QUERY_KEY)


def natural_sort_results(
    spark: SparkSession, data_dir: str, column: str = "search_result"
) -> DataFrame:
    """Re-sort each search's results by a column in natural order, ignoring case and accents."""
    tables = Catalog(spark, data_dir)
    searches = search.get_concept_searches(tables["search_log"])
    query_results = search.run_queries(searches, tables.vocabulary())
    values = query_results.select(*search.QUERY_KEY, "position", column)
    sorted_results = results.natural_sort(values, search.QUERY_KEY, column)
    return search.join_results_to_searches(searches, sorted_results).drop(
        *search.QUERY_KEY
    )


def search_shortest_name(
    spark: SparkSession, data_dir: str, limit: int = search.SHORTEST_NAME_LIMIT
) -> DataFrame:
    """Run every search in both legacy modes: shortest names first, including retired concepts."""
    tables = Catalog(spark, data_dir)
    searches = search.get_concept_searches(tables["search_log"])
    return search.search_shortest_names(searches, tables.vocabulary(), limit)


def suggest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for single-word searches with no results."""
    tables = Catalog(spark, data_dir)
    searches = search.get_concept_searches(tables["search_log"])
    return spelling.suggest_spellings(searches, tables.vocabulary())
