"""Detect changes to saved code sets across versions, rebuilds and vocabulary updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, expr, lit

from termloom.functions.scope import is_valid
from termloom.functions.text import strip
from termloom.operators import expansion, members, paths
from termloom.operators.paths import ROOT
from termloom.operators.skew import (
    number_rows,
    row_number_in,
    salted_join,
    top_n_per_group,
)
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary


def recover_roots(saved_sets: DataFrame) -> DataFrame:
    """Return the members whose name equals their ``root_term``, as cart items.

    A root that is not a member of its own set, such as an ingredient, cannot be recovered.
    """
    roots = top_n_per_group(
        _get_root_members(saved_sets),
        ["id", "concept_id", "root_term"],
        ["position"],
        1,
        "n",
    )
    # A set's members are parsed from a single stored value, so its window partition fits one task.
    return roots.withColumn("position", row_number_in(["id"], ["position"])).selectExpr(
        "id",
        "position",
        "concept_id AS hierarchy_concept_id",
        "name AS concept_name",
        "vocabulary AS vocabulary_id",
        "concept_class_id",
        "root_term",
        "domain_id",
    )


def get_saved_roots(saved_sets: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of set ``id`` and root id (see :func:`recover_roots`)."""
    return materialize(
        _get_root_members(saved_sets)
        .selectExpr("id", f"concept_id AS {ROOT}")
        .distinct()
    )


def expand_root_children(
    roots: DataFrame, vocabulary: Vocabulary, cached: DataFrame | None = None
) -> DataFrame:
    """Expand each distinct root to one row per ``child_concept_id``.

    Each root also gets a row with a null child, so roots without children are retained. Roots
    found in ``cached``, a previous result, are reused instead of being expanded again.
    """
    new_roots = roots.select(ROOT).distinct()
    new_roots = (
        new_roots if cached is None else new_roots.join(cached, ROOT, "left_anti")
    )
    resolved_roots = paths.resolve_roots(
        new_roots.withColumn("combo", lit("ALL")), vocabulary
    )
    children = expansion.expand(resolved_roots, vocabulary).select(
        ROOT, "child_concept_id"
    )
    children = children.unionByName(new_roots, allowMissingColumns=True)
    return (
        children
        if cached is None
        else children.union(cached.join(roots, ROOT, "left_semi"))
    )


def rebuild(
    saved_sets: DataFrame, roots: DataFrame, children: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Rebuild saved sets and classify each member as kept, added or dropped.

    ``roots`` comes from :func:`get_saved_roots` and ``children`` from :func:`expand_root_children`.
    """
    rebuilt_members = salted_join(roots, children.dropna(), [ROOT]).selectExpr(
        "id", "child_concept_id AS concept_id", "true AS rebuilt"
    )
    saved_members = members.get_member_concepts(
        saved_sets.join(roots, "id", "left_semi")
    )
    change_type = "if(every(rebuilt), 'added', if(any(rebuilt), 'kept', 'dropped'))"
    return (
        rebuilt_members.unionByName(saved_members.withColumn("rebuilt", lit(False)))
        .groupBy("id", "concept_id")
        .agg(expr(change_type).alias("change"))
        .join(vocabulary.concept, "concept_id", "left")
        .select("id", "concept_id", "change", "vocabulary_id", "concept_code")
    )


def compare_versions(saved_sets: DataFrame) -> DataFrame:
    """Return the members added and removed since the owner's previous set of the same name."""
    partition_keys = ["owner", "code_set_name", "source_type"]

    def extract_member_keys(
        source_type: str, member_schema: str, key_expr: str
    ) -> DataFrame:
        return members.with_members(saved_sets, source_type, member_schema).selectExpr(
            "id",
            "lower(user_id) AS owner",
            "code_set_name",
            "source_type",
            "created_at",
            f"array_distinct(transform(members, member -> {key_expr})) AS keys",
        )

    omop = extract_member_keys(
        "OMOP", "hierarchy_concept_id: BIGINT", "string(member.hierarchy_concept_id)"
    )
    umls = extract_member_keys(
        "UMLS", members.UMLS_MEMBER_SCHEMA, "member.vocabulary || ':' || member.code"
    )
    sets = materialize(omop.unionByName(umls)).filter("size(keys) > 0")
    oldest_first = [asc_nulls_first("created_at"), "id"]
    versions = materialize(number_rows(sets, partition_keys, oldest_first, "version"))
    previous = versions.selectExpr(
        *partition_keys,
        "version + 1 AS version",
        "id AS previous_id",
        "keys AS previous_keys",
    )
    diff_expr = """stack(2,
        'added', array_except(keys, previous_keys),
        'removed', array_except(previous_keys, keys)) AS (change, changed)"""
    return (
        versions.join(previous, [*partition_keys, "version"])
        .selectExpr("id", "previous_id", diff_expr)
        .selectExpr(
            "id",
            "previous_id",
            "explode(array_compact(changed)) AS member_key",
            "change",
        )
    )


def find_affected_members(
    saved_sets: DataFrame, concept: DataFrame, update: DataFrame
) -> DataFrame:
    """Return saved set members that ``update`` retires, renames or moves to another domain."""

    def select_tracked_columns(concepts: DataFrame, prefix: str) -> DataFrame:
        return concepts.select(
            "concept_id",
            col("concept_name").alias(f"{prefix}_name"),
            col("domain_id").alias(f"{prefix}_domain"),
            is_valid().alias(f"{prefix}_valid"),
        )

    changes = (
        select_tracked_columns(concept, "old")
        .join(select_tracked_columns(update, "new"), "concept_id")
        .select(
            "concept_id",
            expr("old_valid AND NOT new_valid AS retired"),
            (strip("old_name") != strip("new_name")).alias("renamed"),
            expr("old_domain != new_domain AS moved"),
            "old_name",
            "new_name",
        )
        .filter("retired OR renamed OR moved")
    )
    affected = members.get_member_concepts(saved_sets, "user_id").join(
        materialize(changes), "concept_id"
    )
    return affected.selectExpr("id", "lower(user_id) AS user_id", *changes.columns)


def _get_root_members(saved_sets: DataFrame) -> DataFrame:
    return members.get_omop_members(saved_sets).filter(
        "concept_id IS NOT NULL AND name = root_term"
    )
