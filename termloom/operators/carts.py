"""Carts: the ordered lists of concepts that users collect before they build a code set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from termloom.operators.requests import explode_concept_ids
from termloom.operators.roots import recommend_build_type
from termloom.operators.skew import number_rows
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary

ITEM_COLUMNS = (
    "hierarchy_concept_id",
    "concept_name",
    "vocabulary_id",
    "concept_class_id",
    "root_term",
    "domain_id",
)

# Source expressions for the item columns, by result type. A search hit is added as the matched
# concept in the direct workflow, and as its standard concept in the hierarchical workflow.
_LAB_ITEM = (
    "search_result",
    "vocabulary_id",
    "searched_concept_class_id",
    "search_result",
)
_ITEM_SOURCES = {
    "direct": (
        "searched_concept_id",
        "search_result",
        "searched_vocabulary",
        "searched_concept_class_id",
        "search_result",
        "domain_id",
    ),
    "hierarchical": (
        "std_concept_id",
        "standard_name",
        "standard_vocabulary",
        "concept_class_id",
        "search_result",
        "domain_id",
    ),
    "relative": (*ITEM_COLUMNS[:-1], "anchor_domain"),
    "lab_test": ("std_concept_id", *_LAB_ITEM, "'Measurement'"),
    "panel": ("panel_concept_id", *_LAB_ITEM, "'Measurement'"),
}
SEARCH_WORKFLOWS = ("direct", "hierarchical")


def get_item_sources(result_type: str) -> tuple[str, ...]:
    """Return the source expressions for :data:`ITEM_COLUMNS` for the given result type."""
    if result_type not in _ITEM_SOURCES:
        raise ValueError(
            f"the kind of result must be one of {', '.join(_ITEM_SOURCES)}"
        )
    return _ITEM_SOURCES[result_type]


def to_cart_items(
    results: DataFrame, result_type: str, *extra_columns: str
) -> DataFrame:
    """Map search hits, hierarchy relatives, lab tests or panels to the cart item schema."""
    return results.selectExpr(*extra_columns, *get_item_sources(result_type)).toDF(
        *extra_columns, *ITEM_COLUMNS
    )


def parse_cart_edits(actions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the cart add, remove and clear actions, including duplicates."""
    edits = actions.filter(
        "cart_id IS NOT NULL AND action IN ('cart_add', 'cart_remove', 'cart_clear')"
    )
    return edits.select(
        "cart_id", "action_id", "action", "acted_at", "concept_ids", *extra_columns
    )


def get_distinct_cart_edits(actions: DataFrame) -> DataFrame:
    """Return the deduplicated output of :func:`parse_cart_edits`."""
    return parse_cart_edits(actions).distinct()


def get_remaining_items(edits: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the items left in each cart after all edits, with the ``moment`` they were added.

    Edits are not replayed sequentially. A concept remains if it was added after both its last
    removal and the cart's last clear, and the earliest such add is the effective one. Both steps
    are aggregations, so even a heavily edited cart is distributed across tasks.
    """
    item_keys = ["cart_id", "concept_id"]
    edits = edits.withColumn("moment", struct("acted_at", "action_id"))
    clears = (
        edits.filter("action = 'cart_clear'")
        .groupBy("cart_id")
        .agg(F.max("moment").alias("cleared"))
    )
    removals = (
        explode_concept_ids(edits.filter("action = 'cart_remove'"), "cart_id", "moment")
        .groupBy(*item_keys)
        .agg(F.max("moment").alias("removed"))
    )
    adds = explode_concept_ids(edits.filter("action = 'cart_add'"), "cart_id", "moment")
    effective_adds = (
        adds.join(materialize(clears), "cart_id", "left")
        .join(materialize(removals), item_keys, "left")
        .filter("coalesce(moment > greatest(cleared, removed), true)")
        .groupBy(*item_keys)
        .agg(F.min("moment").alias("moment"))
    )
    return (
        adds.join(effective_adds, [*item_keys, "moment"], "left_semi")
        .join(vocabulary.concept, "concept_id")
        .selectExpr(
            "*", "concept_id AS hierarchy_concept_id", "concept_name AS root_term"
        )
        .select("cart_id", "moment", "place", *ITEM_COLUMNS)
    )


def replay_carts(edits: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each cart's final items in insertion order, keeping duplicates within one add."""
    numbered_items = number_rows(
        get_remaining_items(edits, vocabulary), ["cart_id"], ["moment", "place"]
    )
    return numbered_items.select("cart_id", "position", *ITEM_COLUMNS)


def build_cart_requests(actions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a code set request for each non-empty cart, attributed to its last editor.

    ``set_id`` is the cart id. The build type is direct when recommended for the cart's domains.
    """
    edits = parse_cart_edits(actions, "user_id")
    concept_lists = materialize(
        get_remaining_items(edits.drop("user_id").distinct(), vocabulary)
        .groupBy(col("cart_id").alias("set_id"), "hierarchy_concept_id")
        .agg(F.min(struct("moment", "place", "hierarchy_concept_id")).alias("first"))
        .groupBy("set_id")
        .agg(
            sort_array(collect_list("first"))["hierarchy_concept_id"].alias(
                "concept_ids"
            )
        )
    )
    last_edits = edits.groupBy(col("cart_id").alias("set_id")).agg(
        F.max(struct("acted_at", "action_id", "user_id")).alias("last")
    )
    return (
        concept_lists.join(last_edits, "set_id")
        .join(recommend_build_type(concept_lists, vocabulary), "set_id")
        .selectExpr(
            "set_id",
            "lower(last.user_id) AS user_id",
            "concept_ids",
            "if(recommendation <=> 'direct', 'direct', 'hierarchical') AS build_type",
            "'ALL' AS combo_filter",
            "'Cart ' || set_id AS code_set_name",
            "last.acted_at AS requested_at",
        )
    )


def count_results_in_cart(
    searches: DataFrame, results: DataFrame, items: DataFrame
) -> DataFrame:
    """Count how many of each search's results are in its cart, per workflow.

    ``searches`` has one row per ``search_id`` with its ``cart_id``; ``results`` has both columns.
    """
    cart_concepts = materialize(
        items.select("cart_id", "hierarchy_concept_id").distinct()
    )
    for workflow in SEARCH_WORKFLOWS:
        join_key = _ITEM_SOURCES[workflow][0]
        flags = cart_concepts.selectExpr(
            "cart_id", f"hierarchy_concept_id AS {join_key}", f"1 AS {workflow}"
        )
        results = results.join(flags, ["cart_id", join_key], "left")
    counts = results.groupBy("search_id").agg(
        count("*").alias("results"),
        *(count(workflow).alias(workflow) for workflow in SEARCH_WORKFLOWS),
    )
    return (
        searches.join(counts, "search_id", "left")
        .fillna(0, ["results", *SEARCH_WORKFLOWS])
        .unpivot(
            ["search_id", "cart_id", "results"],
            list(SEARCH_WORKFLOWS),
            "workflow",
            "in_cart",
        )
        .selectExpr(
            "search_id",
            "workflow",
            "cart_id",
            "results",
            "in_cart",
            "in_cart > 0 AS any_in_cart",
            "in_cart > 0 AND in_cart = results AS all_in_cart",
        )
    )
