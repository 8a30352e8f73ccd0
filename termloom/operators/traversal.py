"""Multi-hop graph traversals over the vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull

from termloom.functions.checks import first_matching_label
from termloom.functions.scope import is_valid
from termloom.operators import graph
from termloom.sources.scratch import materialize
from termloom.vocabulary import IS_A, MAPS_TO, REPLACED_BY, Vocabulary


def source_closure(vocabulary: Vocabulary) -> DataFrame:
    """Compute the transitive closure of source codes, with a self row per code that has an edge."""
    source_concepts = vocabulary.concept.filter("standard_concept IS NULL")
    edges = _get_subgraph_edges(source_concepts, vocabulary, IS_A)
    connected_nodes = edges.selectExpr(
        "explode(array(source, target)) AS concept_id"
    ).distinct()
    return _transitive_closure(edges, connected_nodes)


def find_closure_mismatches(vocabulary: Vocabulary) -> DataFrame:
    """Find pairs whose stored closure distance differs from the one derived from parent edges."""
    nodes = vocabulary.concept.filter("standard_concept IS NOT NULL")
    join_keys = ["ancestor_concept_id", "descendant_concept_id"]
    stored = vocabulary.closure(*join_keys).toDF(*join_keys, "stored_levels")
    derived = _transitive_closure(
        _get_subgraph_edges(nodes, vocabulary, IS_A), nodes
    ).toDF(*join_keys, "derived_levels")
    rules = {
        "missing": isnull("stored_levels"),
        "unsupported": isnull("derived_levels"),
    }
    return (
        stored.join(derived, join_keys, "full")
        .filter("stored_levels IS DISTINCT FROM derived_levels")
        .withColumn("problem", first_matching_label(rules, otherwise="wrong_distance"))
    )


def nested_panel_members(vocabulary: Vocabulary) -> DataFrame:
    """Return each panel's members at any depth, flagging those that are panels themselves."""
    edges = _get_subgraph_edges(
        vocabulary.concept, vocabulary, vocabulary.policy.panel_relationship
    )
    paths = graph.shortest_paths(edges)
    panels = (
        paths.filter("steps = 1")
        .selectExpr("source AS target", "true AS is_panel")
        .distinct()
    )
    return paths.join(materialize(panels), "target", "left").selectExpr(
        "source AS panel_concept_id",
        "target AS member_concept_id",
        "steps AS depth",
        "is_panel IS NOT NULL AS is_panel",
    )


def resolve_replacements(vocabulary: Vocabulary) -> DataFrame:
    """Resolve each retired concept to a valid replacement, taking the smallest id at each hop."""
    retired = vocabulary.concept.filter(~is_valid()).selectExpr("concept_id AS source")
    targets = vocabulary.concept.select("concept_id", is_valid()).toDF(
        "target", "valid"
    )
    edges = (
        vocabulary.edges(REPLACED_BY, "source", "target", valid_only=True)
        .join(targets, "target", "left_semi")
        .join(retired, "source", "left_semi")
        .groupBy("source")
        .agg(F.min("target").alias("target"))
    )
    chains = graph.resolve_chains(materialize(edges)).join(targets, "target")
    return retired.join(chains, "source", "left").selectExpr(
        "source AS concept_id",
        "CASE WHEN valid THEN 'resolved' WHEN NOT ended THEN 'cycle' ELSE 'dead_end' END AS status",
        "if(valid, target, NULL) AS current_concept_id",
        "int(if(valid, hops, NULL)) AS hops",
    )


def find_mapping_components(vocabulary: Vocabulary) -> DataFrame:
    """Find each concept's connected component in the undirected 'Maps to' graph."""
    nodes = vocabulary.concept.selectExpr("concept_id AS node", "standard_concept")
    edges = _get_subgraph_edges(
        vocabulary.concept, vocabulary, MAPS_TO, valid_only=False
    )
    labelled_nodes = materialize(graph.connected_components(nodes, edges))
    components = labelled_nodes.groupBy("label").agg(
        F.min("node").alias("component_id"),
        count("*").alias("component_size"),
        expr("count_if(standard_concept = 'S') AS standard_count"),
    )
    return labelled_nodes.join(materialize(components), "label").selectExpr(
        "node AS concept_id", "component_id", "component_size", "standard_count"
    )


def _get_subgraph_edges(
    concepts: DataFrame,
    vocabulary: Vocabulary,
    relationship: str,
    valid_only: bool = True,
) -> DataFrame:
    edges = vocabulary.edges(relationship, "source", "target", valid_only)
    for endpoint in ("source", "target"):
        edges = edges.join(
            concepts.selectExpr(f"concept_id AS {endpoint}"), endpoint, "left_semi"
        )
    return edges


def _transitive_closure(parent_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    self_pairs = nodes.selectExpr(
        "concept_id AS target", "concept_id AS source", "0 AS steps"
    )
    return self_pairs.unionByName(graph.shortest_paths(parent_edges)).toDF(
        "ancestor_concept_id", "descendant_concept_id", "min_levels_of_separation"
    )
