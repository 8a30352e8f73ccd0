"""Jobs that explore the hierarchy around selected concepts and recommend roots."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import hierarchy, requests, roots
from termloom.sources.catalog import Catalog


def concept_hierarchy(spark: SparkSession, data_dir: str, concept_id: int) -> DataFrame:
    """List the ancestors and descendants of one concept."""
    return hierarchy.explore_one(Catalog(spark, data_dir).vocabulary(), concept_id)


def explore_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the ancestors and descendants of every requested concept, with signed distances.

    If ``output_dir`` is set, the hierarchies and any unknown ids are also written there.
    """
    tables = Catalog(spark, data_dir)
    ids = requests.get_requested_ids(tables["build_requests"])
    vocabulary = tables.vocabulary()
    hierarchies = hierarchy.explore_hierarchy(
        hierarchy.find_anchors(ids, vocabulary), vocabulary
    )
    if output_dir is None:
        return hierarchies
    with Catalog(spark, output_dir).commit() as commit:
        commit.replace(
            "unknown_concept_ids", requests.find_unknown_ids(ids, vocabulary)
        )
        return commit.replace("hierarchies", hierarchies)


def unknown_concept_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested concept ids that are missing from the vocabulary."""
    tables = Catalog(spark, data_dir)
    return requests.find_unknown_ids(
        requests.get_requested_ids(tables["build_requests"]), tables.vocabulary()
    )


def refine_hierarchy(
    spark: SparkSession, data_dir: str, concept_class: str | None = None
) -> DataFrame:
    """Label every hierarchy row as parent, self or child, optionally filtering by concept class."""
    return hierarchy.label_relatives(explore_hierarchy(spark, data_dir), concept_class)


def hierarchy_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each requested concept's parents and children per concept class."""
    tables = Catalog(spark, data_dir)
    return hierarchy.hierarchy_facets(
        hierarchy.find_relatives(_find_requested_anchors(tables), tables.vocabulary())
    )


def explore_hierarchy_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every requested concept's hierarchy under the three legacy policies."""
    tables = Catalog(spark, data_dir)
    return hierarchy.build_hierarchy_variants(
        _find_requested_anchors(tables), tables.vocabulary()
    )


def vocabulary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mapping paths below each requested concept, to estimate set size before a build."""
    tables = Catalog(spark, data_dir)
    ids = requests.get_requested_ids(tables["build_requests"])
    return roots.count_paths_by_vocabulary(ids, tables.vocabulary())


def review_build_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requested roots that are unknown, duplicated, unsupported or descendants of another."""
    tables = Catalog(spark, data_dir)
    return roots.flag_redundant_roots(tables["build_requests"], tables.vocabulary())


def nearest_common_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest common ancestor of each request's concepts, as a candidate root."""
    tables = Catalog(spark, data_dir)
    return roots.find_nearest_common_ancestors(
        tables["build_requests"], tables.vocabulary()
    )


def recommend_build_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a hierarchical or direct build for each request from its concepts' domains."""
    tables = Catalog(spark, data_dir)
    return roots.recommend_build_type(tables["build_requests"], tables.vocabulary())


def _find_requested_anchors(tables: Catalog) -> DataFrame:
    ids = requests.get_requested_ids(tables["build_requests"])
    return hierarchy.find_anchors(ids, tables.vocabulary())
