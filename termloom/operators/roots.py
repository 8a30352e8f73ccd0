"""Pre-build checks and recommendations for the concepts in a request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    sort_array,
)

from termloom.functions.checks import first_matching_label
from termloom.functions.scope import has_drug_class
from termloom.operators.paths import find_descendants, resolve_roots
from termloom.operators.requests import get_hierarchical_requests, explode_concept_ids
from termloom.operators.skew import row_number_in, salted_join
from termloom.sources.scratch import materialize
from termloom.vocabulary import MAPS_TO, Vocabulary


def recommend_build_type(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each request's concept domains and the build type recommended for them."""
    policy = vocabulary.policy
    entries = requests.selectExpr("set_id", "explode_outer(concept_ids) AS concept_id")
    domain_id = col("domain_id")
    has_hierarchical = bool_or(domain_id.isin(*policy.hierarchical_domains))
    has_direct = bool_or(domain_id.isin(*policy.direct_domains))
    recommendation = first_matching_label(
        {
            "mixed": has_hierarchical & has_direct,
            "hierarchical": has_hierarchical,
            "direct": has_direct,
        }
    )
    return (
        entries.join(vocabulary.concept, "concept_id", "left")
        .groupBy("set_id")
        .agg(
            sort_array(collect_set(domain_id)).alias("domains"),
            recommendation.alias("recommendation"),
        )
    )


def flag_redundant_roots(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Flag each root of a hierarchical request that would add nothing to its code set.

    Covering roots are looked up among an entry's ancestors to avoid an all-pairs self-join.
    """
    domains = vocabulary.concept.select("concept_id", "domain_id")
    entries = materialize(
        explode_concept_ids(get_hierarchical_requests(requests), "set_id").join(
            domains, "concept_id", "left"
        )
    )
    root_key = ["set_id", "concept_id", "domain_id"]
    roots = entries.dropna().groupBy(*root_key).agg(F.min("place").alias("first_place"))
    candidate_ancestors = roots.selectExpr(
        "set_id", "concept_id AS ancestor_id", "domain_id"
    )
    covered = (
        salted_join(
            roots, vocabulary.closure("ancestor_id", "concept_id"), ["concept_id"]
        )
        .filter("ancestor_id != concept_id")
        .join(candidate_ancestors, candidate_ancestors.columns)
        .groupBy(*root_key)
        .agg(F.min("ancestor_id").alias("covered_by"))
    )
    rules = {
        "unknown": isnull("domain_id"),
        "repeated": expr("place > first_place"),
        "unsupported": ~col("domain_id").isin(*vocabulary.policy.domain_vocabularies),
        "covered": isnotnull("covered_by"),
    }
    return (
        entries.join(roots.join(covered, root_key, "left"), root_key, "left")
        .withColumn("status", first_matching_label(rules, otherwise="ok"))
        .selectExpr(
            "set_id",
            "place AS position",
            "concept_id",
            "domain_id",
            "status",
            "if(status = 'covered', covered_by, NULL) AS covered_by",
        )
    )


def find_nearest_common_ancestors(
    requests: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Find the nearest common ancestor for requests with two or more concepts in the hierarchy."""
    closure = vocabulary.closure(
        ancestor="ancestor_concept_id", descendant="concept_id"
    )
    entries = requests.selectExpr(
        "set_id", "explode(array_distinct(concept_ids)) AS concept_id"
    )
    member_counts = (
        entries.join(closure, "concept_id", "left_semi")
        .groupBy("set_id")
        .agg(count("*").alias("members"))
        .filter("members >= 2")
    )
    ancestor_names = vocabulary.concept.selectExpr(
        "concept_id AS ancestor_concept_id", "concept_name AS ancestor_name"
    )
    # Rank by member count first, so that a common ancestor is selected whenever one exists.
    best_ancestor_expr = (
        "min(struct(-members, total_steps, ancestor_concept_id, ancestor_name))"
    )
    best_ancestors = (
        salted_join(entries, closure, ["concept_id"])
        .groupBy("set_id", "ancestor_concept_id")
        .agg(count("*").alias("members"), F.sum("steps").alias("total_steps"))
        .join(ancestor_names, "ancestor_concept_id")
        .groupBy("set_id")
        .agg(F.max("members").alias("members"), expr(f"{best_ancestor_expr} AS best"))
    )
    return member_counts.join(best_ancestors, ["set_id", "members"], "left").select(
        "set_id",
        "members",
        "best.ancestor_concept_id",
        "best.ancestor_name",
        "best.total_steps",
    )


def count_paths_by_vocabulary(ids: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the mapping paths below each ``concept_id`` per vocabulary.

    Vocabularies not listed in the policy are included. Code counts are pre-aggregated per
    descendant to avoid enumerating individual paths.
    """
    children = vocabulary.concept.filter(
        has_drug_class(vocabulary.policy.build_drug_classes)
    )
    code_counts = (
        vocabulary.edges(MAPS_TO, "concept_id", "descendant_concept_id")
        .join(children, "concept_id")
        .groupBy("descendant_concept_id", "domain_id", "vocabulary_id")
        .count()
    )
    roots = resolve_roots(ids.selectExpr("concept_id AS root_concept_id"), vocabulary)
    order = [desc("code_count"), "vocabulary_id"]
    return (
        find_descendants(roots, vocabulary)
        .join(code_counts, ["descendant_concept_id", "domain_id"])
        .groupBy("root_concept_id", "vocabulary_id")
        .agg(F.sum("count").alias("code_count"))
        .withColumn("position", row_number_in(["root_concept_id"], order))
    )
