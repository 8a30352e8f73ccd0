"""Batch hierarchical, direct and lab test workflows that build code sets from searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, lower, struct

from termloom.operators import carts, codesets, hierarchy, labs, paths, search
from termloom.operators.expansion import EXPANSION_KEY, expand
from termloom.operators.requests import explode_concept_ids
from termloom.operators.skew import number_rows, salted_join, top_n_per_group
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary

_CODE_COLUMNS = ("child_concept_id", "child_vocabulary_id", "child_code", "child_name")


def run_hierarchical_workflow(searches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Use the standard concept of each search's top result as the root, and expand it."""
    roots = search.run_queries(searches, vocabulary, limit=1).selectExpr(
        *search.QUERY_KEY,
        "std_concept_id AS root_concept_id",
        "search_result AS root_term"
    )
    selected = search.join_results_to_searches(searches, roots).select(
        "search_id", "root_concept_id", "root_term"
    )
    resolved_roots = paths.resolve_roots(
        selected.withColumn("combo", lit("ALL")), vocabulary
    )
    expanded = salted_join(
        resolved_roots, expand(resolved_roots, vocabulary), EXPANSION_KEY
    )
    return expanded.select(*selected.columns, "root_concept_name", *_CODE_COLUMNS)


def run_direct_workflow(searches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a code set per cart from its filtered search results, without expansion."""
    # Deduplicate searches within each cart, since repeats add no concepts.
    unique_searches = searches.groupBy("cart_id", *search.QUERY_KEY, "filters").agg(
        F.min("search_id").alias("search_id")
    )
    required_cols = ["searched_concept_id", *search.FILTERED_COLUMNS]
    results = search.search_concepts(
        materialize(unique_searches), vocabulary, columns=required_cols
    )
    selected = (
        search.refine_results(results)
        .groupBy("cart_id", col("searched_concept_id").alias("child_concept_id"))
        .agg(F.min("search_id").alias("first_search_id"))
    )
    return _build_from_selection(selected, "cart_id", "first_search_id", vocabulary)


def run_labtest_workflow(searches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a code set per term from its matching lab tests and their panels, without expansion."""
    tests = materialize(
        labs.find_matching_tests(searches, vocabulary).select("term", "concept_id")
    )
    unpivot_expr = "stack(2, concept_id, true, panel_concept_id, false) AS (child_concept_id, matched)"
    selected = (
        salted_join(
            tests,
            labs.get_panel_edges(vocabulary, "concept_id"),
            ["concept_id"],
            "left",
        )
        .selectExpr("term", unpivot_expr)
        .groupBy("term", "child_concept_id")
        .agg(expr("if(bool_or(matched), 'Lab Test', 'Panel') AS picked_as"))
    )
    return _build_from_selection(selected, "term", "picked_as", vocabulary)


def get_hierarchy_cart_items(
    searches: DataFrame, edits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each cart's added concepts that are in the hierarchy of one of its top results."""
    top_results = search.run_queries(searches, vocabulary, limit=1).selectExpr(
        *search.QUERY_KEY, "std_concept_id AS anchor_id", "domain_id AS anchor_domain"
    )
    cart_anchors = search.join_results_to_searches(searches, top_results).drop(
        *search.QUERY_KEY
    )
    cart_anchors = materialize(
        top_n_per_group(cart_anchors, ["cart_id", "anchor_id"], ["search_id"], 1)
    )
    anchors = hierarchy.find_anchors(
        cart_anchors.selectExpr("anchor_id AS concept_id"), vocabulary
    )
    add_actions = explode_concept_ids(edits.filter("action = 'cart_add'"), "cart_id")
    added = materialize(
        add_actions.selectExpr(
            "cart_id", "concept_id AS hierarchy_concept_id"
        ).distinct()
    )
    relatives = hierarchy.find_relatives(anchors, vocabulary, added).drop(
        "anchor_domain"
    )
    added_relatives = materialize(
        relatives.join(added, "hierarchy_concept_id", "left_semi")
    )
    candidates = salted_join(cart_anchors, added_relatives, ["anchor_id"])
    origin_cols = ("search_id", "anchor_id", "steps_away")
    items = carts.to_cart_items(
        candidates.join(added, added.columns), "relative", "cart_id", *origin_cols
    )
    return _fill_carts(
        items, ["search_id", desc("steps_away"), "hierarchy_concept_id"], *origin_cols
    )


def get_lab_cart_items(results: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the tests in each cart's lab search ``results``, followed by their panels."""
    tests = materialize(
        results.groupBy("cart_id", "std_concept_id").agg(
            F.min(struct("search_id", "position")).alias("turn")
        )
    )
    panels = salted_join(
        tests, labs.get_panel_edges(vocabulary, "std_concept_id"), ["std_concept_id"]
    )
    descriptions = vocabulary.concept.selectExpr(
        "concept_id", *labs.DESCRIPTION_COLUMNS
    )
    tests = tests.join(descriptions, expr("concept_id = std_concept_id"))
    panels = panels.join(descriptions, expr("concept_id = panel_concept_id"))
    tests = carts.to_cart_items(tests, "lab_test", "cart_id", "turn")
    panels = carts.to_cart_items(
        panels, "panel", "cart_id", "std_concept_id", "searched_code"
    )
    items = tests.withColumn("picked_as", lit("Lab Test")).unionByName(
        panels.withColumn("picked_as", lit("Panel")), allowMissingColumns=True
    )
    panel_order = ["std_concept_id", lower("searched_code"), "hierarchy_concept_id"]
    return _fill_carts(items, ["picked_as", "turn", *panel_order], "picked_as")


def _fill_carts(items: DataFrame, order_by: list, *extra_cols: str) -> DataFrame:
    """Deduplicate each cart's items, keeping the first occurrence, and number them in order."""
    deduplicated = top_n_per_group(
        items, ["cart_id", "hierarchy_concept_id"], order_by, 1
    ).drop("position")
    numbered = number_rows(deduplicated, ["cart_id"], order_by)
    return numbered.select("cart_id", "position", *carts.ITEM_COLUMNS, *extra_cols)


def _build_from_selection(
    selected: DataFrame, key_col: str, extra_col: str, vocabulary: Vocabulary
) -> DataFrame:
    members = selected.join(paths.to_children(vocabulary.concept), "child_concept_id")
    numbered = codesets.number_by_code(members, key_col)
    return numbered.select(
        key_col, "position", *_CODE_COLUMNS, "concept_class_id", extra_col
    )
