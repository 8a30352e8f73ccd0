"""Expand root concepts into enriched child codes, shared across the requests that use them.

Roots are joined to the hierarchy once. Their descendants are materialized and used to pre-filter
every other table before it is joined or aggregated. With few roots, Spark broadcasts the filtered
side and only scans the vocabulary. With many, it joins on an imported vocabulary's bucket columns.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, lit, struct, when

from termloom.functions.scope import is_code_set_eligible
from termloom.functions.text import empty_to_null, is_non_empty_string
from termloom.operators import drugs, paths
from termloom.operators.paths import CHILD_COLUMNS, DESCENDANT, ROOT
from termloom.operators.requests import (
    COMBO_FILTERS,
    get_hierarchical_requests,
    explode_concept_ids,
)
from termloom.sources.measures import get_write_metrics, row_count
from termloom.sources.scratch import materialize, run_all
from termloom.vocabulary import HAS_DOSE_FORM, MAPS_TO, Vocabulary

# Columns that uniquely identify an expansion.
EXPANSION_KEY = [ROOT, "combo"]

# Columns that determine whether a path extends from a descendant to a code.
_PATH_END_COLUMNS = (DESCENDANT, "domain_id", "combinationyesno")


def get_requested_roots(requests: DataFrame) -> DataFrame:
    """Return the roots of hierarchical requests. A duplicate root keeps only its first ``place``."""
    hierarchical_requests = get_hierarchical_requests(requests).withColumn(
        "concept_ids", array_distinct("concept_ids")
    )
    return explode_concept_ids(
        hierarchical_requests, "set_id", "combo"
    ).withColumnRenamed("concept_id", ROOT)


def normalize_combo_filter() -> Column:
    """Normalize unknown combination filters to '', as they are equivalent and share an expansion."""
    return (
        when(col("combo").isin(*COMBO_FILTERS), col("combo"))
        .otherwise("")
        .alias("combo")
    )


def resolve_requested_roots(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize the requested roots that exist in the vocabulary, with their name and domain."""
    roots = get_requested_roots(requests).withColumn("combo", normalize_combo_filter())
    return paths.resolve_roots(roots, vocabulary)


def expand(roots: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize the children of each distinct root and combination filter.

    ``roots`` comes from :func:`resolve_requested_roots`. The vocabulary's stored expansions are
    reused where available.
    """
    if (cache := vocabulary.stored_expansions()) is None:
        return materialize(Reach(roots, vocabulary).children())
    cached_roots = cache.roots.join(roots, EXPANSION_KEY, "left_semi")
    children = cache.children.join(cached_roots, EXPANSION_KEY, "left_semi")
    if row_count(
        uncached_roots := materialize(
            roots.join(cache.roots, EXPANSION_KEY, "left_anti")
        )
    ):
        children = children.unionByName(Reach(uncached_roots, vocabulary).children())
    return materialize(children)


class Reach:
    """The vocabulary subgraph reachable from a set of roots, and the paths through it.

    ``roots`` comes from :func:`resolve_requested_roots`. Results are per distinct root and filter.
    """

    def __init__(self, roots: DataFrame, vocabulary: Vocabulary):
        def load_subgraph() -> tuple[DataFrame, DataFrame]:
            # Each closure row matches at most one row per filter, so this join needs no salting.
            distinct_roots = roots.select(*EXPANSION_KEY, "domain_id").distinct()
            descendants = materialize(
                vocabulary.closure(ROOT, DESCENDANT).join(distinct_roots, ROOT)
            )
            return descendants, _links(descendants, vocabulary)

        (self._below, self._links), ingredients = run_all(
            roots.sparkSession,
            load_subgraph,
            lambda: materialize(drugs.get_ingredient_ids(vocabulary)),
        )
        self._codes = _get_enriched_codes(
            self._below, self._links, ingredients, vocabulary
        )
        self._vocabulary = vocabulary

    def children(self) -> DataFrame:
        """Return one row per child. Details are joined only after selecting the shortest path."""
        endpoints = self._codes.select(*_PATH_END_COLUMNS, "child_concept_id")
        shortest_paths = (
            paths.complete(
                self._below,
                endpoints,
                at_most=get_write_metrics(self._codes)["most_paths"] or 0,
            )
            .groupBy(*EXPANSION_KEY, "child_concept_id")
            .agg(F.min(struct("steps", DESCENDANT)).alias("path"))
            .select(*EXPANSION_KEY, "child_concept_id", "path.*")
        )
        details = self._codes.drop("domain_id", "paths", "ingredient_count")
        return shortest_paths.join(details, [DESCENDANT, "child_concept_id"])

    def paths_with_forms(self) -> DataFrame:
        """Return one row per path and descendant dose form, keeping paths with no dose form."""
        edges = self._links.filter("is_form").selectExpr(
            f"{DESCENDANT} AS concept_id", "concept_id AS dose_form_id"
        )
        forms = drugs.label_dose_forms(edges, self._vocabulary)
        codes = self._codes.select(*_PATH_END_COLUMNS, *CHILD_COLUMNS).join(
            forms.withColumnRenamed("concept_id", DESCENDANT), DESCENDANT, "left"
        )
        return paths.complete(self._below, materialize(codes))

    def attributes(self) -> DataFrame:
        """Return each child's distinct named attributes and values across all of its paths."""
        named_attributes = self._vocabulary.attribute.filter(
            is_non_empty_string("concept_attribute")
        ).select(
            col("concept_id").alias(DESCENDANT),
            "concept_attribute",
            empty_to_null("value").alias("value"),
        )
        endpoints = self._codes.select(*_PATH_END_COLUMNS, "child_concept_id")
        codes = materialize(
            endpoints.join(
                _filter_to_descendants(named_attributes, self._below).distinct(),
                DESCENDANT,
            )
        )
        child_paths = paths.complete(self._below, codes)
        return child_paths.select(
            *EXPANSION_KEY, "child_concept_id", "concept_attribute", "value"
        ).distinct()


def _filter_to_descendants(rows: DataFrame, descendants: DataFrame) -> DataFrame:
    return rows.join(descendants.select(DESCENDANT), DESCENDANT, "left_semi")


def _links(descendants: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each descendant's incoming 'Maps to' edges and its dose form edges (``is_form``)."""
    mappings = vocabulary.edges(MAPS_TO, "concept_id", DESCENDANT, backward=True)
    forms = vocabulary.edges(HAS_DOSE_FORM, DESCENDANT, "concept_id")
    mappings, forms = (
        _filter_to_descendants(edges, descendants).withColumn("is_form", lit(is_form))
        for edges, is_form in ((mappings, False), (forms, True))
    )
    return materialize(mappings.unionByName(forms))


def _get_enriched_codes(
    descendants: DataFrame,
    links: DataFrame,
    ingredients: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Return the eligible codes that map to the descendants, with all code set detail columns.

    Each descendant is reduced to its first attribute and dose form before the join to avoid
    fan-out. The same aggregation counts its ``paths``, so detecting hot keys needs no extra pass.
    """
    ancestors = _filter_to_descendants(
        vocabulary.closure("ingredient_id", DESCENDANT, upward=True), descendants
    )
    forms = links.filter("is_form").join(vocabulary.concept, "concept_id")
    attributes = _filter_to_descendants(
        vocabulary.attribute.withColumnRenamed("concept_id", DESCENDANT), descendants
    )
    mappings = links.filter("NOT is_form").selectExpr(
        DESCENDANT, "concept_id AS child_concept_id"
    )
    nulls_last = (
        "struct(concept_attribute IS NULL, concept_attribute, value IS NULL, value)"
    )
    detail_sources = [
        descendants.select(DESCENDANT, ROOT),
        mappings,
        ancestors.join(ingredients, "ingredient_id", "left_semi").drop("steps"),
        forms.selectExpr(DESCENDANT, "concept_name AS dose_form"),
        attributes.selectExpr(DESCENDANT, f"{nulls_last} AS attribute"),
    ]
    details = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), detail_sources)
        .groupBy(DESCENDANT)
        .agg(
            (count(ROOT) * count("child_concept_id")).alias("paths"),
            count("ingredient_id").alias("ingredient_count"),
            F.min("dose_form").alias("dose_form"),
            *(
                F.min("attribute")[name].alias(name)
                for name in ("concept_attribute", "value")
            ),
        )
        .withColumn(
            "dfg_name", drugs.classify_dose_form(col("dose_form"), vocabulary.policy)
        )
    )
    children = paths.to_children(
        vocabulary.concept.filter(is_code_set_eligible(vocabulary.policy))
    )
    codes = mappings.join(children, "child_concept_id").join(details, DESCENDANT)
    codes = codes.withColumn("combinationyesno", drugs.combination_flag())
    return materialize(codes, most_paths=F.max("paths"))
