"""Compress saved sets into compact definitions, or migrate them to the current vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    min_by,
    struct,
)

from termloom.functions.checks import first_matching_label
from termloom.functions.scope import is_valid
from termloom.operators import members, paths, traversal
from termloom.operators.assembly import JsonArrays, build_json_arrays, build_sorted_runs
from termloom.operators.paths import ROOT
from termloom.operators.skew import number_rows, salted_join, top_n_per_group
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary


def compress_sets(saved_sets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Express each set as its highest fully contained roots plus any remaining members.

    A root is fully contained if all of its codes are in the set. These roots are found by counting
    members per ancestor, which avoids a cross join of sets and roots.
    """
    concept = vocabulary.concept
    child_col = "child_concept_id"
    all_roots = concept.selectExpr(f"concept_id AS {ROOT}")
    all_paths = paths.follow(
        all_roots, materialize(paths.get_mapped_codes(vocabulary)), vocabulary
    )
    expansions = materialize(all_paths.select(ROOT, "domain_id", child_col).distinct())
    set_members = materialize(
        members.get_member_concepts(saved_sets).toDF("id", child_col)
    )
    member_roots = materialize(salted_join(set_members, expansions, [child_col]))
    root_sizes = materialize(expansions.groupBy(ROOT).count())
    member_counts = member_roots.groupBy("id", ROOT, "domain_id").count()
    contained_roots = materialize(member_counts.join(root_sizes, root_sizes.columns))

    ancestors = contained_roots.selectExpr("id", f"{ROOT} AS ancestor_id", "domain_id")
    redundant_roots = (
        salted_join(contained_roots, vocabulary.closure("ancestor_id", ROOT), [ROOT])
        .filter(f"ancestor_id != {ROOT}")
        .join(ancestors, ancestors.columns, "left_semi")
    )
    roots = materialize(
        contained_roots.join(redundant_roots, ["id", ROOT], "left_anti")
    )
    uncovered = set_members.join(
        member_roots.join(roots, ["id", ROOT], "left_semi"),
        ["id", child_col],
        "left_anti",
    )
    return (
        roots.selectExpr(
            "id", "'root' AS kind", f"{ROOT} AS concept_id", "count AS codes"
        )
        .union(uncovered.selectExpr("id", "'single'", child_col, "1L"))
        .join(concept, "concept_id", "left")
        .select("id", "kind", "concept_id", "concept_name", "codes")
    )


def migrate_sets(saved_sets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Update each set's members from the current vocabulary and append successors of retired ones.

    No member is dropped, because historical records still use retired codes.
    """
    key_cols = ["id", "concept_id"]
    omop_members = members.get_omop_members(saved_sets).filter("concept_id IS NOT NULL")
    successors = traversal.resolve_replacements(vocabulary).selectExpr(
        "concept_id", "current_concept_id AS successor_id"
    )
    existing_members = materialize(
        top_n_per_group(omop_members, key_cols, ["position"], 1, "rank")
        .select(*key_cols, struct(*omop_members.columns).alias("was"))
        .join(materialize(successors), "concept_id", "left")
    )
    added_members = (
        existing_members.filter("successor_id IS NOT NULL")
        .groupBy("id", col("successor_id").alias("concept_id"))
        .agg(min_by("was.root_term", "was.position").alias("inherited_term"))
        .join(existing_members, key_cols, "left_anti")
    )
    status_rules = {
        "added": isnull("was"),
        "unknown": isnull("concept_name"),
        "replaced": isnotnull("successor_id"),
        "retired": ~is_valid(),
        "renamed": expr("was.name IS DISTINCT FROM concept_name"),
    }
    migrated = (
        existing_members.unionByName(added_members, allowMissingColumns=True)
        .join(vocabulary.concept, "concept_id", "left")
        .withColumn("status", first_matching_label(status_rules, "unchanged"))
    )
    return number_rows(
        migrated, ["id"], [asc_nulls_last("was.position"), "concept_id"]
    ).selectExpr(
        "id",
        "position",
        "concept_id",
        "status",
        "successor_id",
        "coalesce(concept_name, was.name) AS concept_name",
        "coalesce(vocabulary_id, was.vocabulary) AS vocabulary_id",
        "coalesce(concept_class_id, was.concept_class_id) AS concept_class_id",
        "coalesce(inherited_term, was.root_term) AS root_term",
        "coalesce(was.domain_id, domain_id) AS domain_id",
    )


def build_member_arrays(set_members: DataFrame) -> JsonArrays:
    """Serialize each set's members as a JSON array.

    The input needs ``id`` and ``position`` columns, as returned by :func:`migrate_sets`.
    """
    member_json = expr(
        """to_json(struct(concept_id AS hierarchy_concept_id, concept_name, vocabulary_id,
            concept_class_id, root_term, domain_id))"""
    )
    return build_json_arrays(
        build_sorted_runs(set_members, ["id"], member_json, ","), "id"
    )


def to_saved_sets(member_arrays: DataFrame, saved_sets: DataFrame) -> DataFrame:
    """Update saved sets with the values from :func:`build_member_arrays`.

    Sets that cannot be updated have a non-null ``reason``.
    """
    skip_rules = {
        "not_omop": expr("source_type IS DISTINCT FROM 'OMOP'"),
        "no_members": isnull("items"),
    }
    return (
        saved_sets.join(member_arrays, "id", "left")
        .withColumns(
            {"concepts": col("text"), "total_concepts": col("items").cast("int")}
        )
        .select(
            *saved_sets.columns,
            coalesce(first_matching_label(skip_rules), "flaw").alias("reason"),
        )
    )
