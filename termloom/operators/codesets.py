"""Build code sets from a DataFrame of requests.

Hierarchical builds deduplicate the paths to each child, preferring the earliest root in the request
and then the shortest distance. Direct and lab test builds use their concepts without expansion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull

from termloom.functions.checks import first_matching_label, is_non_empty_array
from termloom.operators import expansion, paths, skew
from termloom.operators.assembly import collect_distinct_lists
from termloom.operators.expansion import (
    EXPANSION_KEY,
    Reach,
    expand,
    resolve_requested_roots,
)
from termloom.operators.lookups import filter_by_keys
from termloom.operators.paths import CHILD_COLUMNS, DESCENDANT, ROOT
from termloom.operators.refine import refine_code_sets
from termloom.operators.requests import HIERARCHICAL, build_type, create_single_request
from termloom.sources.measures import row_count
from termloom.sources.scratch import materialize, run_concurrently
from termloom.vocabulary import Vocabulary

DRUG_COLUMNS = ("combinationyesno", "dose_form", "dfg_name")
DETAIL_COLUMNS = (*DRUG_COLUMNS, "concept_attribute", "value")
MEMBER_COLUMNS = ("root_concept_name", *CHILD_COLUMNS, *DETAIL_COLUMNS)
CODE_SET_COLUMNS = ("set_id", "position", *MEMBER_COLUMNS)

_VOCABULARY_KEY = "lower(child_vocabulary_id) AS vocabulary_key"


def number_by_code(
    members: DataFrame, key: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Number the members of unexpanded sets, ordered case-insensitively by vocabulary and code."""
    with_sort_keys = members.selectExpr(
        "*", _VOCABULARY_KEY, "lower(child_code) AS code_key"
    )
    order_by = ["vocabulary_key", "code_key", "child_concept_id"]
    return skew.number_rows(with_sort_keys, [key], order_by, sizes=sizes)


def build_hierarchical_members(
    requests: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build the members of hierarchical code sets, without positions."""
    roots = resolve_requested_roots(requests, vocabulary)
    child_paths = skew.salted_join(roots, expand(roots, vocabulary), EXPANSION_KEY)
    return _deduplicate_paths(child_paths).select("set_id", *MEMBER_COLUMNS)


def build_direct_members(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build the members of direct and lab test code sets, without positions."""
    requested_ids = requests.filter(build_type() != HIERARCHICAL).selectExpr(
        "set_id", "explode(array_distinct(concept_ids)) AS child_concept_id"
    )
    return requested_ids.join(
        paths.to_children(vocabulary.concept), "child_concept_id"
    ).selectExpr(
        "set_id",
        "child_name AS root_concept_name",
        *CHILD_COLUMNS,
        *(f"string(NULL) AS {column}" for column in DETAIL_COLUMNS),
    )


def build_all_members(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build the members of all code sets, for callers that do not need positions."""
    return build_hierarchical_members(requests, vocabulary).union(
        build_direct_members(requests, vocabulary)
    )


def build_hierarchical(
    requests: DataFrame, vocabulary: Vocabulary, refined: bool = False
) -> DataFrame:
    """Build the hierarchical code sets. See :func:`build_all` for ``refined``."""
    roots = resolve_requested_roots(requests, vocabulary)
    return assemble_code_sets(
        roots, expand(roots, vocabulary), requests if refined else None
    )


def assemble_code_sets(
    roots: DataFrame, children: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Assemble code sets from resolved roots and their expansions.

    Members are ordered by root, vocabulary (descending) and distance. Set sizes are estimated up
    front: regular sets are deduplicated and numbered after a single shuffle, while sets too large
    for one task are distributed across many. If given, ``requests`` is used to refine the sets.
    """
    root_sizes = roots.join(skew.group_sizes(children, EXPANSION_KEY), EXPANSION_KEY)
    total_rows = F.sum("rows").alias("rows")
    max_rows = row_count(roots) * row_count(children)
    if max_rows > skew.get_rows_per_task(roots):
        groups = root_sizes.groupingSets(
            [["set_id"], EXPANSION_KEY], "set_id", *EXPANSION_KEY
        ).agg(total_rows)
        max_rows = max(
            (group.rows for group in groups.orderBy(desc("rows")).take(1)), default=0
        )
    roots, hot_roots = skew.split_hot_groups(
        roots, root_sizes.groupBy("set_id").agg(total_rows), max_rows
    )

    def build_members(df: DataFrame) -> DataFrame:
        deduplicated = _deduplicate_paths(df)
        return (
            deduplicated
            if requests is None
            else refine_code_sets(deduplicated, requests)
        )

    def get_children(root_subset: DataFrame) -> DataFrame:
        return (
            children
            if hot_roots is None
            else filter_by_keys(children, root_subset, EXPANSION_KEY)
        )

    order_by = ["place", desc("vocabulary_key"), "steps", "child_concept_id"]
    child_paths = skew.salted_join(
        roots, get_children(roots), EXPANSION_KEY, at_most=max_rows
    )
    position = skew.row_number_in(["set_id"], order_by)
    code_sets = build_members(child_paths.repartition("set_id")).withColumn(
        "position", position
    )
    if hot_roots is not None:
        hot_members = build_members(
            skew.salted_join(hot_roots, get_children(hot_roots), EXPANSION_KEY)
        )
        code_sets = code_sets.unionByName(
            skew.number_rows_distributed(hot_members, ["set_id"], order_by)
        )
    return code_sets.select(*CODE_SET_COLUMNS)


def build_direct(
    requests: DataFrame, vocabulary: Vocabulary, refined: bool = False
) -> DataFrame:
    """Build the direct and lab test code sets, ordered by vocabulary and code."""
    members = build_direct_members(requests, vocabulary)
    if refined:
        members = refine_code_sets(members, requests)
    sizes = requests.selectExpr("set_id", "size(concept_ids) AS rows")
    return number_by_code(members, "set_id", sizes).select(*CODE_SET_COLUMNS)


def build_all(
    requests: DataFrame, vocabulary: Vocabulary, refined: bool = False
) -> DataFrame:
    """Build a code set for each request according to its build type.

    If ``refined`` is true, each request's filters are applied before numbering, so the remaining
    rows have consecutive positions.
    """
    hierarchical, direct = run_concurrently(
        requests.sparkSession,
        lambda: build_hierarchical(requests, vocabulary, refined),
        lambda: build_direct(requests, vocabulary, refined),
    )
    return hierarchical.union(direct)


def build_one(
    vocabulary: Vocabulary,
    concept_ids: Sequence[int],
    kind: str = HIERARCHICAL,
    combo: str = "ALL",
) -> DataFrame:
    """Build a single code set. Raises ``ValueError`` for an empty list or an unknown option."""
    request = create_single_request(
        vocabulary.concept.sparkSession, concept_ids, kind, combo
    )
    build = build_hierarchical if kind == HIERARCHICAL else build_direct
    return build(request, vocabulary).drop("set_id")


def build_outcomes(requests: DataFrame, code_sets: DataFrame) -> DataFrame:
    """Summarize each request's build type, status (rejected, empty or built) and code set size."""
    sizes = (
        code_sets.groupBy("set_id", "child_vocabulary_id")
        .count()
        .groupBy("set_id")
        .agg(F.sum("count").alias("code_count"), count("*").alias("vocabulary_count"))
    )
    status = first_matching_label(
        {"rejected": ~is_non_empty_array("concept_ids"), "empty": isnull("code_count")},
        "built",
    )
    return requests.join(sizes, "set_id", "left").select(
        "set_id",
        build_type().alias("build_type"),
        status.alias("status"),
        expr("coalesce(code_count, 0) AS code_count"),
        expr("coalesce(vocabulary_count, 0) AS vocabulary_count"),
    )


def expanded_paths(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return all paths and dose forms per requested root and combination filter, with duplicates."""
    combo_columns = col("combo").alias("asked"), expansion.normalize_combo_filter()
    requested_roots = (
        expansion.get_requested_roots(requests).select(ROOT, *combo_columns).distinct()
    )
    roots = paths.resolve_roots(requested_roots, vocabulary)
    child_paths = Reach(roots, vocabulary).paths_with_forms().join(roots, EXPANSION_KEY)
    return child_paths.selectExpr(
        ROOT,
        "asked AS combo",
        DESCENDANT,
        "root_concept_name",
        *CHILD_COLUMNS,
        *DRUG_COLUMNS,
    )


def collect_all_attributes(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Collect the distinct values of each child's attributes across all of its paths."""
    roots = resolve_requested_roots(requests, vocabulary)
    attributes = skew.salted_join(
        roots, materialize(Reach(roots, vocabulary).attributes()), EXPANSION_KEY
    )
    keys = ["set_id", "child_concept_id", "concept_attribute"]
    error_hint = "join the descendants of build_expanded to the attributes instead"
    return collect_distinct_lists(
        attributes, keys, col("value"), "attribute_values", error_hint
    )


def _deduplicate_paths(child_paths: DataFrame) -> DataFrame:
    deduplicated = skew.top_n_per_group(
        child_paths, ["set_id", "child_concept_id"], ["place"], limit=1
    )
    return deduplicated.selectExpr(
        "set_id", "place", _VOCABULARY_KEY, "steps", *MEMBER_COLUMNS
    )
