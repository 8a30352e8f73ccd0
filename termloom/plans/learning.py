"""Jobs that train a model, apply it and evaluate it on held-out data.

Each job writes its result and one row of evaluation metrics in ``<result>_quality``.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom.learning import domains, mappings, members, ranking
from termloom.operators import carts, search
from termloom.sources.catalog import Catalog

log = logging.getLogger(__name__)


def suggest_standard_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest standard concepts for unmapped source codes, which expanded sets would miss."""
    vocabulary = Catalog(spark, data_dir).vocabulary()
    return _write_result(
        Catalog.for_output(spark, output_dir),
        "mapping_suggestions",
        mappings.suggest_mappings(vocabulary),
        lambda suggestions: mappings.hit_rate(suggestions, vocabulary),
    )


def predict_search_domain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each search term's domain, to redirect searches with a missing or wrong domain."""
    tables = Catalog(spark, data_dir)
    searches = domains.extract_search_terms(tables["search_log"])
    concept = tables["concept"]
    return _write_result(
        Catalog.for_output(spark, output_dir),
        "domain_predictions",
        domains.predict_domains(searches, domains.fit_domain_votes(concept)),
        lambda predictions: domains.compute_accuracy(predictions, searches, concept),
    )


def recommend_set_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend members that may be missing from each saved code set."""
    memberships = members.split_memberships(Catalog(spark, data_dir)["saved_code_sets"])
    return _write_result(
        Catalog.for_output(spark, output_dir),
        "member_proposals",
        members.recommend_members(memberships),
        lambda recommendations: members.hit_rate(recommendations, memberships),
    )


def learn_search_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-rank each search's results based on what users added to their carts after searching.

    Every fifth search is held out. ``learned_ranking_quality`` compares the original and learned
    rankings on that holdout set.
    """
    tables = Catalog(spark, data_dir)
    searches = search.get_concept_searches(
        tables["search_log"], "cart_id", "searched_at"
    )
    results = search.search_concepts(
        searches, tables.vocabulary(), columns=ranking.RESULT_COLUMNS
    )
    edits = carts.get_distinct_cart_edits(tables["user_actions"])
    labelled = ranking.label_results(results, edits, tables.get("search_picks"))
    return _write_result(
        Catalog.for_output(spark, output_dir),
        "learned_ranking",
        ranking.rerank(labelled),
        ranking.reciprocal_ranks,
    ).drop("chosen_order")


def _write_result(
    output: Catalog,
    name: str,
    result: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with output.commit() as commit:
        written = commit.replace(name, result)
        metrics = commit.replace(f"{name}_quality", evaluate(written))
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, metrics.first().asDict())
    return written
