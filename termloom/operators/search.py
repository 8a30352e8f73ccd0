"""Concept search: match a term within a domain, map the hits to standard concepts and rank them.

Searches with the same term and domain are deduplicated into one *query*. Each query runs once,
and only its final ranked rows are joined back to the searches.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    length,
    lit,
    lower,
    when,
)

from termloom.functions import scope
from termloom.functions.checks import (
    matches_list_filter,
    matches_value_filter,
    first_matching_label,
)
from termloom.functions.parsing import parse_integer
from termloom.functions.text import (
    WHITE_SPACE,
    contains_ignoring_case,
    is_non_empty_string,
    search_text,
    strip,
)
from termloom.functions.wildcards import Syntax
from termloom.operators.mapping import (
    SEARCH_COLUMNS,
    STANDARD_COLUMNS,
    map_to_standard,
    with_best_tier,
)
from termloom.operators.matching import match_term, match_terms, build_postings
from termloom.operators.skew import salted_join, top_n_per_group
from termloom.policy import Policy
from termloom.sources.scratch import materialize
from termloom.vocabulary import InvertedIndex, Vocabulary

RESULT_LIMIT = 1000
SHORTEST_NAME_LIMIT = 75
MIN_TERM_LENGTH = 2

# Lowercasing can change a term's length, and the ranking uses the original length.
QUERY_KEY = ("domain", "term", "term_length")
RESULT_COLUMNS = ("search_id", "position", *SEARCH_COLUMNS)

# Columns referenced by the search filters.
_TEXT_FILTER_COLUMNS = ("searched_term", "standard_name", "standard_code")
FILTERED_COLUMNS = (
    "searched_vocabulary",
    "searched_concept_class_id",
    *_TEXT_FILTER_COLUMNS,
)

# Storage name and scope columns of the inverted index over searchable concepts.
POSTINGS = "search"
SCOPE_COLUMNS = ("domain",)

_RANKING_FEATURES = ("exact_id", "exact_code", "length_gap")
_TERM_PARTS = ("searched_concept_id", "searched_code", "search_result")


def get_concept_searches(search_log: DataFrame, *keep: str) -> DataFrame:
    """Return distinct valid concept searches with their id, query key and ``keep`` columns."""
    valid_searches = _validate_searches(search_log).filter("reason IS NULL")
    return materialize(valid_searches.select("search_id", *QUERY_KEY, *keep).distinct())


def refused_searches(search_log: DataFrame, policy: Policy) -> DataFrame:
    """Return concept searches that are invalid or use an unsupported domain, with the reason."""
    supported_domains = [
        name.lower()
        for name, vocabulary_ids in policy.domain_vocabularies.items()
        if vocabulary_ids
    ]
    reason = coalesce(
        "reason", when(~col("domain").isin(supported_domains), "unsupported_domain")
    )
    rejected = (
        _validate_searches(search_log)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    return rejected.select(
        "search_id", "search_term", "domain_type", "reason"
    ).distinct()


def run_queries(
    searches: DataFrame,
    vocabulary: Vocabulary,
    limit: int = RESULT_LIMIT,
    syntax: Syntax = Syntax.FULL,
) -> DataFrame:
    """Return the ranked results for each distinct query in ``searches``."""
    return _rank_hits(
        select_top_hits(_find_hits(searches, vocabulary, syntax), limit),
        vocabulary,
        limit,
    )


def build_search_postings(vocabulary: Vocabulary) -> InvertedIndex:
    """Build the inverted index of searchable concepts, scoped by domain."""
    return build_postings(searchable(vocabulary), SCOPE_COLUMNS)


def select_top_hits(hits: DataFrame, limit: int) -> DataFrame:
    """Select the top ``limit`` hits per query, with their sort keys.

    Each hit maps to at least one row in its ``best_tier``, so a hit ranked below the top ``limit``
    cannot reach the final results and can be pruned before the mapping and even the shuffle.
    In the output, ``name_key`` is a dense rank that preserves the sort order of the names.
    """
    scored = hits.select(
        *QUERY_KEY,
        "concept_id",
        "best_tier",
        parse_integer(col("term")).eqNullSafe(col("concept_id")).alias("exact_id"),
        expr("term = lower(concept_code) AS exact_code"),
        expr("abs(term_length - length(rtrim(concept_name))) AS length_gap"),
        expr("lower(concept_name) AS name_key"),
    )
    top_hits = top_n_per_group(
        scored, QUERY_KEY, _order("best_tier", "concept_id"), limit
    ).drop("position")
    name_window = Window.partitionBy(*QUERY_KEY).orderBy("name_key")
    return top_hits.withColumn("name_key", dense_rank().over(name_window))


def join_results_to_searches(
    searches: DataFrame, query_results: DataFrame
) -> DataFrame:
    """Join per-query results back to every search with the same query key."""
    return salted_join(searches, materialize(query_results, tight=True), QUERY_KEY)


def search_concepts(
    searches: DataFrame,
    vocabulary: Vocabulary,
    limit: int = RESULT_LIMIT,
    syntax: Syntax = Syntax.FULL,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Join each row from :func:`get_concept_searches` to its ranked results.

    The results are materialized, so pass only the ``columns`` needed in addition to ``position``.
    """
    query_results = run_queries(searches, vocabulary, limit, syntax)
    required_columns = (
        query_results.columns if columns is None else [*QUERY_KEY, "position", *columns]
    )
    unused_columns = set(query_results.columns).difference(required_columns)
    if "searched_term" in unused_columns:
        return join_results_to_searches(searches, query_results.drop(*unused_columns))
    # searched_term is the widest column and derives from three others, so rebuild it post-shuffle.
    joined = join_results_to_searches(
        searches,
        query_results.drop("searched_term", *unused_columns.difference(_TERM_PARTS)),
    )
    return joined.withColumn("searched_term", search_text(*_TERM_PARTS))


def search_one(
    vocabulary: Vocabulary,
    term: str,
    domain: str,
    limit: int = RESULT_LIMIT,
    syntax: Syntax = Syntax.FULL,
) -> DataFrame:
    """Return the ranked results of a single search. Raise ``ValueError`` if it is invalid."""
    term = (term or "").strip(WHITE_SPACE)
    if len(term) < MIN_TERM_LENGTH:
        raise ValueError(f"a search term needs at least {MIN_TERM_LENGTH} characters")
    if not domain:
        raise ValueError("a search needs a domain")
    # Filter on the domain's stored casing so that the scan can prune the other domains.
    known_domains = vocabulary.policy.domain_vocabularies
    domains = [name for name in known_domains if name.lower() == domain.lower()]
    concepts = searchable(vocabulary).filter(col("domain_id").isin(domains))
    hits = with_best_tier(match_term(concepts, term, syntax), vocabulary).withColumns(
        {"term": lower(lit(term)), "term_length": lit(len(term))}
    )
    return _rank_hits(select_top_hits(hits, limit), vocabulary, limit).select(
        "position", *SEARCH_COLUMNS
    )


def refine_results(results: DataFrame) -> DataFrame:
    """Apply the vocabulary, concept class and text filters in each result's ``filters`` column."""
    filter_text = col("filters.text")
    matches_text = scope.any_of(
        contains_ignoring_case(column, filter_text) for column in _TEXT_FILTER_COLUMNS
    )
    return results.filter(
        matches_list_filter("searched_vocabulary", "filters.vocabularies")
        & matches_value_filter("searched_concept_class_id", "filters.concept_class")
        & when(length(filter_text) >= MIN_TERM_LENGTH, matches_text).otherwise(True)
    )


def search_shortest_names(
    searches: DataFrame, vocabulary: Vocabulary, limit: int = SHORTEST_NAME_LIMIT
) -> DataFrame:
    """Return the matches with the shortest names, including retired concepts, in two versions.

    Both search the vocabularies of the requested domain. Version 1 also requires the hit to be in
    that domain. The standard columns are null unless the hit maps to a standard concept.
    """
    policy = vocabulary.policy
    requested_domain = first_matching_label(
        {name: col("domain") == name.lower() for name in policy.domain_vocabularies}
    )
    queries = searches.select(
        *QUERY_KEY, requested_domain.alias("asked_domain")
    ).dropna()
    vocabulary_ids = sorted(set().union(*policy.domain_vocabularies.values()))
    concepts = vocabulary.concept.filter(
        col("vocabulary_id").isin(vocabulary_ids)
        & scope.has_drug_class(policy.search_drug_classes)
    )
    hits = (
        match_terms(queries, concepts, syntax=Syntax.SIMPLE)
        .filter(scope.is_allowed_vocabulary(policy, domain="asked_domain"))
        .selectExpr(
            "*",
            "explode(if(domain_id = asked_domain, array(1, 2), array(2))) AS version",
        )
    )
    # Every hit maps to at least one row, so it is safe to apply the limit before mapping.
    by_length = [length("concept_name"), "concept_id"]
    hits = top_n_per_group(hits, [*QUERY_KEY, "version"], by_length, limit).drop(
        "position"
    )
    mapped = map_to_standard(hits, vocabulary, *QUERY_KEY, "version").withColumns(
        {column: expr(f"if(tier = 0, {column}, NULL)") for column in STANDARD_COLUMNS}
    )
    order_by = [
        length("search_result"),
        "searched_concept_id",
        asc_nulls_last("std_concept_id"),
    ]
    query_results = top_n_per_group(
        mapped, [*QUERY_KEY, "version"], order_by, limit
    ).select(
        *QUERY_KEY,
        "version",
        "position",
        *STANDARD_COLUMNS,
        "search_result",
        "searched_code",
        "searched_concept_class_id",
        col("searched_vocabulary").alias("vocabulary_id"),
    )
    return join_results_to_searches(searches, query_results).drop(*QUERY_KEY)


def searchable(vocabulary: Vocabulary) -> DataFrame:
    """Return the searchable concepts with a lowercase ``domain`` column."""
    concepts = vocabulary.concept.filter(scope.is_searchable(vocabulary.policy))
    return concepts.withColumn("domain", lower("domain_id"))


def _validate_searches(search_log: DataFrame) -> DataFrame:
    trimmed_term = coalesce(strip("search_term"), lit(""))
    rules = {
        "short_term": length(trimmed_term) < MIN_TERM_LENGTH,
        "missing_domain": ~is_non_empty_string("domain_type"),
    }
    return search_log.filter("kind = 'concept'").withColumns(
        {
            "domain": lower("domain_type"),
            "term": lower(trimmed_term),
            "term_length": length(trimmed_term),
            "reason": first_matching_label(rules),
        }
    )


def _find_hits(
    searches: DataFrame, vocabulary: Vocabulary, syntax: Syntax
) -> DataFrame:
    postings = vocabulary.stored_postings(POSTINGS) or build_search_postings(vocabulary)
    concepts = with_best_tier(searchable(vocabulary), vocabulary)
    return match_terms(
        searches.select(*QUERY_KEY), concepts, SCOPE_COLUMNS, syntax, postings
    )


def _order(tier_column: str, *ids: str) -> list[Column | str]:
    """Return the sort keys: exact id, exact code, mapping tier, length difference, name and ids."""
    return [
        desc("exact_id"),
        desc("exact_code"),
        tier_column,
        "length_gap",
        "name_key",
        *ids,
    ]


def _rank_hits(leading: DataFrame, vocabulary: Vocabulary, limit: int) -> DataFrame:
    """Enrich :func:`select_top_hits` output with concept attributes and mappings, then rank it."""
    enriched = leading.join(vocabulary.concept, "concept_id")
    mapped = map_to_standard(
        enriched, vocabulary, *QUERY_KEY, *_RANKING_FEATURES, "name_key", "domain_id"
    )
    order_by = _order("tier", "searched_concept_id", "std_concept_id")
    return top_n_per_group(mapped, QUERY_KEY, order_by, limit).drop("name_key")
