"""Incrementally refresh built code sets after a vocabulary update.

An update upserts rows and never deletes any. Its *delta* is the rows that differ from the stored
ones. The delta is joined to the descendants whose codes or details it changes, then propagated up
the hierarchy to their roots. Unaffected roots reuse their stored expansions.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    struct,
    when,
    xxhash64,
)

from termloom.functions.checks import first_matching_label
from termloom.operators import codesets, drugs, expansion
from termloom.operators.lookups import filter_by_keys
from termloom.operators.paths import DESCENDANT, ROOT
from termloom.operators.requests import HIERARCHICAL, build_type, explode_concept_ids
from termloom.sources.scratch import materialize
from termloom.vocabulary import HAS_DOSE_FORM, MAPS_TO, Vocabulary

# The only concept columns that a build reads. Builds ignore validity.
_CONCEPT_COLUMNS = [
    "concept_id",
    "concept_name",
    "domain_id",
    "vocabulary_id",
    "concept_class_id",
    "concept_code",
]
_MEMBER_KEY = ["set_id", "child_concept_id"]


class UpdateImpact(NamedTuple):
    """Materialized tables of the ``concept_id`` values affected by an update."""

    concepts: DataFrame
    """New or modified concepts."""
    roots: DataFrame
    """New or modified concepts, plus all roots whose expansion may change."""


class RefreshResult(NamedTuple):
    requests: DataFrame
    """Requests whose code sets may have changed."""
    code_sets: DataFrame
    """Rebuilt code sets for those requests."""
    expansions: DataFrame
    """Root expansions for all requests, including unaffected ones."""


def compute_impact(
    update: Mapping[str, DataFrame], old: Vocabulary, new: Vocabulary
) -> UpdateImpact:
    """Find the concepts and roots that ``update`` may affect when it turns ``old`` into ``new``."""
    incoming = Vocabulary(update)
    changed_concepts = materialize(
        incoming.concept.join(old.concept, _CONCEPT_COLUMNS, "left_anti").select(
            "concept_id"
        )
    )
    closure_delta = materialize(
        _exclude_existing(
            *(vocab.closure(ROOT, DESCENDANT) for vocab in (incoming, old))
        )
    )

    def get_edges(vocabulary: Vocabulary) -> list[DataFrame]:
        mapping_edges = vocabulary.edges(MAPS_TO, "concept_id", DESCENDANT)
        return [
            mapping_edges,
            vocabulary.edges(HAS_DOSE_FORM, DESCENDANT, "concept_id", backward=True),
        ]

    # A concept that becomes or stops being an ingredient changes the flags of all its descendants.
    old_ingredients, new_ingredients = (
        drugs.get_ingredient_ids(vocab).toDF(ROOT) for vocab in (old, new)
    )
    reclassified = materialize(
        old_ingredients.union(new_ingredients).groupBy(ROOT).count().filter("count = 1")
    )
    changes = [
        *map(_exclude_existing, get_edges(incoming), get_edges(old)),
        *(
            edges.join(changed_concepts, "concept_id", "left_semi")
            for edges in get_edges(new)
        ),
        new.closure(ROOT, DESCENDANT).join(reclassified, ROOT, "left_semi"),
        closure_delta.join(new_ingredients, ROOT, "left_semi"),
    ]
    affected_descendants = reduce(
        DataFrame.union, (df.select(DESCENDANT) for df in changes)
    ).distinct()
    ancestors = new.closure(ROOT, DESCENDANT, upward=True).join(
        materialize(affected_descendants), DESCENDANT
    )
    roots = changed_concepts.union(ancestors.select(ROOT)).union(
        closure_delta.select(ROOT)
    )
    return UpdateImpact(changed_concepts, materialize(roots.distinct()))


def refresh_affected_sets(
    requests: DataFrame, expansions: DataFrame, impact: UpdateImpact, new: Vocabulary
) -> RefreshResult:
    """Rebuild affected sets, re-expanding affected roots and reusing all other expansions."""
    entries = explode_concept_ids(
        requests.withColumn("kind", build_type()), "set_id", "kind"
    )
    is_hierarchical = col("kind") == HIERARCHICAL
    affected = entries.filter(is_hierarchical).join(
        impact.roots, "concept_id", "left_semi"
    )
    affected = affected.union(
        entries.filter(~is_hierarchical).join(impact.concepts, "concept_id")
    )
    requests = materialize(requests.join(affected, "set_id", "left_semi"))

    roots = expansion.resolve_requested_roots(requests, new)
    stale_roots = impact.roots.toDF(ROOT)
    recomputed = expansion.expand(roots.join(stale_roots, ROOT, "left_semi"), new)
    expansions = recomputed.unionByName(expansions.join(stale_roots, ROOT, "left_anti"))
    required_expansions = materialize(
        expansions.join(roots, expansion.EXPANSION_KEY, "left_semi")
    )
    code_sets = codesets.assemble_code_sets(roots, required_expansions).union(
        codesets.build_direct(requests, new)
    )
    return RefreshResult(requests, materialize(code_sets), expansions)


def diff_code_sets(old_sets: DataFrame, new_sets: DataFrame) -> DataFrame:
    """Return the added, removed and changed codes of each set, ignoring position-only changes.

    Members are compared by hash first to avoid shuffling the text columns of unchanged rows.
    """
    digests = _hash_members(old_sets, "old").join(
        _hash_members(new_sets, "new"), _MEMBER_KEY, "full"
    )
    changed_keys = materialize(digests.filter("NOT old <=> new").select(*_MEMBER_KEY))
    old_sets, new_sets = (
        filter_by_keys(sets, changed_keys, _MEMBER_KEY) for sets in (old_sets, new_sets)
    )
    old, new = (
        sets.select(*_MEMBER_KEY, struct(*sets.columns).alias(version))
        for sets, version in ((old_sets, "old"), (new_sets, "new"))
    )
    column_diffs = (
        when(~col(f"old.{column}").eqNullSafe(col(f"new.{column}")), column)
        for column in sorted(codesets.MEMBER_COLUMNS)
    )
    change_type = first_matching_label(
        {"added": isnull("old"), "removed": isnull("new")}, "changed"
    )
    changed_columns = when(
        change_type == "changed", array_compact(array(*column_diffs))
    )
    display_columns = ("child_vocabulary_id", "child_code", "child_name")
    return (
        old.join(new, _MEMBER_KEY, "full")
        .select(
            *_MEMBER_KEY,
            change_type.alias("change"),
            changed_columns.otherwise(array()).alias("changed_columns"),
            col("old.position").alias("old_position"),
            col("new.position").alias("new_position"),
            *(
                coalesce("new", "old")[column].alias(column)
                for column in display_columns
            ),
        )
        .filter("change != 'changed' OR size(changed_columns) > 0")
    )


def _hash_members(sets: DataFrame, output_column: str) -> DataFrame:
    # xxhash64 skips nulls, so include null flags to distinguish which column is null.
    digest = xxhash64(*codesets.MEMBER_COLUMNS, *map(isnull, codesets.MEMBER_COLUMNS))
    return sets.select(*_MEMBER_KEY, digest.alias(output_column))


def _exclude_existing(rows: DataFrame, stored: DataFrame) -> DataFrame:
    return rows.join(stored, rows.columns, "left_anti")
