"""Look up ancestors and descendants of selected concepts (*anchors*) in the precomputed closure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    when,
)

from termloom.functions.scope import is_allowed_vocabulary
from termloom.operators.lookups import filter_by_keys
from termloom.operators.skew import group_sizes, lookup_join, number_rows
from termloom.policy import Policy
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary

HIERARCHY_COLUMNS = (
    "steps_away",
    "concept_name",
    "hierarchy_concept_id",
    "concept_code",
    "vocabulary_id",
    "concept_class_id",
    "root_term",
)


def find_anchors(concept_ids: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Look up the name, domain and vocabulary of each known, non-zero ``concept_id``."""
    concepts = vocabulary.concept.filter("concept_id != 0").join(
        concept_ids, "concept_id", "left_semi"
    )
    return materialize(_to_anchors(concepts))


def find_relatives(
    anchors: DataFrame, vocabulary: Vocabulary, filter_ids: DataFrame | None = None
) -> DataFrame:
    """Return each anchor's relatives allowed by the policy for its domain, unordered.

    ``steps_away`` is positive for ancestors, zero for the anchor and negative for descendants.
    ``filter_ids`` is an optional materialized table of ``hierarchy_concept_id`` values used to
    pre-filter relatives before any shuffle. The filter is approximate, so a few others may remain.
    """
    policy = vocabulary.policy
    is_allowed = is_allowed_vocabulary(
        policy, domain="anchor_domain"
    ) & _drug_class_filter(policy, policy.atc_classes)
    relatives = _find_all_relatives(anchors, vocabulary, filter_ids).filter(is_allowed)
    return relatives.select("anchor_id", "anchor_domain", *HIERARCHY_COLUMNS)


def explore_hierarchy(anchors: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Number the results of :func:`find_relatives` per anchor, most distant ancestor first."""
    order_by = [desc("steps_away"), "hierarchy_concept_id"]
    sizes = group_sizes(_links(vocabulary), ["anchor_id"]).join(
        anchors, "anchor_id", "left_semi"
    )
    numbered = number_rows(
        find_relatives(anchors, vocabulary), ["anchor_id"], order_by, sizes=sizes
    )
    return numbered.select("anchor_id", "position", *HIERARCHY_COLUMNS)


def explore_one(vocabulary: Vocabulary, concept_id: int) -> DataFrame:
    """Return the hierarchy of a single concept. Raises ``LookupError`` if it does not exist."""
    if not concept_id:
        raise ValueError("a hierarchy needs a non-zero concept id")
    anchor = materialize(
        _to_anchors(vocabulary.concept.filter(col("concept_id") == concept_id))
    )
    if anchor.isEmpty():
        raise LookupError(f"concept {concept_id} not found")
    # Spark pushes this predicate down through the join into the closure scans.
    anchor = anchor.filter(col("anchor_id") == concept_id)
    return explore_hierarchy(anchor, vocabulary).drop("anchor_id")


def build_hierarchy_variants(anchors: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build the hierarchy under three legacy policies to reproduce historical results.

    ``v1`` limits ATC to its two lowest levels and includes descendants if the anchor's own
    vocabulary is allowed. ``v2`` excludes ATC descendants of a drug. Both emit one row per matching
    direction, so the anchor can appear twice. ``v2_distinct`` is ``v2`` without duplicates.
    """
    policy = vocabulary.policy
    is_upward = col("upward")
    is_downward = col("downward")
    is_allowed = is_allowed_vocabulary(policy, domain="anchor_domain")
    is_anchor_allowed = is_allowed_vocabulary(
        policy, domain="anchor_domain", vocabulary="anchor_vocabulary"
    )
    v1_class_filter = _drug_class_filter(policy, policy.atc_classes[-2:])
    v2_upward = is_upward & is_allowed & _drug_class_filter(policy, policy.atc_classes)
    v2_downward = is_downward & is_allowed & _drug_class_filter(policy, ())
    variants = array(
        when(is_upward & is_allowed & v1_class_filter, "v1"),
        when(is_downward & is_anchor_allowed & v1_class_filter, "v1"),
        when(v2_upward, "v2"),
        when(v2_downward, "v2"),
        when(v2_upward | v2_downward, "v2_distinct"),
    )
    variant = explode(array_compact(variants)).alias("variant")
    relatives = _find_all_relatives(anchors, vocabulary).select(
        variant, "anchor_id", *HIERARCHY_COLUMNS
    )
    return relatives.drop("concept_code")


def label_relatives(
    hierarchy: DataFrame, concept_class: str | None = None
) -> DataFrame:
    """Add a ``relation`` column (parent, self or child), optionally filtering by concept class."""
    if concept_class:
        hierarchy = hierarchy.filter(col("concept_class_id") == concept_class)
    steps = col("steps_away")
    relation = when(steps > 0, "parent").when(steps == 0, "self").otherwise("child")
    return hierarchy.withColumn("relation", relation)


def hierarchy_facets(hierarchy: DataFrame) -> DataFrame:
    """Count parent, self and child rows per anchor and concept class."""
    counts = [
        count_if(col("relation") == relation).alias(f"{relation}_count")
        for relation in ("parent", "self", "child")
    ]
    per_class = label_relatives(hierarchy).groupBy("anchor_id", "concept_class_id")
    return per_class.agg(*counts, count("*").alias("n"))


def _to_anchors(concepts: DataFrame) -> DataFrame:
    return concepts.selectExpr(
        "concept_id AS anchor_id",
        "concept_name AS root_term",
        "domain_id AS anchor_domain",
        "vocabulary_id AS anchor_vocabulary",
    )


def _links(vocabulary: Vocabulary) -> DataFrame:
    """Return each closure row in both directions, with ``up`` true for descendant to ancestor."""
    id_columns = ("anchor_id", "hierarchy_concept_id")
    ancestors = vocabulary.closure(
        "hierarchy_concept_id", descendant="anchor_id", upward=True
    )
    descendants = vocabulary.closure(
        ancestor="anchor_id", descendant="hierarchy_concept_id"
    )
    upward_links = ancestors.selectExpr(
        *id_columns, "steps AS steps_away", "true AS up"
    )
    return upward_links.union(descendants.selectExpr(*id_columns, "-steps", "false"))


def _find_all_relatives(
    anchors: DataFrame, vocabulary: Vocabulary, filter_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per anchor, relative and distance, with ``upward`` and ``downward`` flags."""
    concepts = vocabulary.concept.withColumnRenamed(
        "concept_id", "hierarchy_concept_id"
    )
    links = _links(vocabulary)
    if filter_ids is not None:
        concepts = filter_by_keys(concepts, filter_ids, ["hierarchy_concept_id"])
        links = filter_by_keys(links, filter_ids, ["hierarchy_concept_id"])
        links = filter_by_keys(links, anchors, ["anchor_id"])
    return (
        lookup_join(links, anchors, ["anchor_id"])
        .groupBy(*anchors.columns, "hierarchy_concept_id", "steps_away")
        .agg(expr("bool_or(up) AS upward"), expr("bool_or(NOT up) AS downward"))
        .join(concepts, "hierarchy_concept_id")
    )


def _drug_class_filter(policy: Policy, atc_classes: Sequence[str]) -> Column:
    """Restrict the relatives of drug anchors to ``atc_classes`` and the policy's RxNorm classes."""
    vocabulary_id = col("vocabulary_id")
    class_id = col("concept_class_id")
    return (
        (col("anchor_domain") != "Drug")
        | ((vocabulary_id == "ATC") & class_id.isin(*atc_classes))
        | ((vocabulary_id == "RxNorm") & class_id.isin(*policy.hierarchy_drug_classes))
    )
