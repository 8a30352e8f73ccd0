"""Map codes across vocabularies via shared or broader standard concepts, and resolve UMLS sets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    sort_array,
    struct,
)

from termloom.functions.checks import first_matching_label
from termloom.functions.scope import is_allowed_vocabulary, is_valid
from termloom.operators.lookups import hybrid_join
from termloom.operators.mapping import map_to_standard
from termloom.operators.members import saved_set_members
from termloom.operators.skew import row_number_in, salted_join
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary

# OMOP vocabulary ids for the UMLS sources whose names differ.
UMLS_VOCABULARIES = {
    "SNOMEDCT_US": "SNOMED",
    "RXNORM": "RxNorm",
    "CPT": "CPT4",
    "LNC": "LOINC",
}


def crosswalk(vocabulary: Vocabulary) -> DataFrame:
    """Map each allowed concept to its nearest matches in every other vocabulary of its domain.

    A match maps to the same standard concept or to an ancestor ``steps`` levels above it. Ties are
    kept, and an unmatched concept gets one row with nulls. The nearest common ancestor per
    vocabulary is selected first, so high-fan-out concepts are joined to their codes only when
    they appear in the result.
    """
    allowed_concepts = vocabulary.concept.filter(
        is_allowed_vocabulary(vocabulary.policy)
    )
    concept_columns = ["concept_id", "vocabulary_id", "concept_code"]
    mappings = materialize(
        map_to_standard(allowed_concepts, vocabulary, *concept_columns, "domain_id")
        .filter("tier < 2")
        .select(*concept_columns, "domain_id", "std_concept_id")
        .distinct()
    )
    source_columns, target_columns = (
        [f"{side}_concept_id", f"{side}_vocabulary_id", f"{side}_code"]
        for side in ("source", "target")
    )
    sources = mappings.toDF(*source_columns, "domain_id", "std_concept_id")
    targets = mappings.toDF(*target_columns, "domain_id", "meeting_id")

    join_keys = ["meeting_id", "domain_id", "target_vocabulary_id"]
    self_pairs = mappings.selectExpr(
        "std_concept_id AS meeting_id", "std_concept_id", "0 AS steps"
    )
    ancestors = self_pairs.distinct().union(
        vocabulary.closure("meeting_id", "std_concept_id")
    )
    mapped_ancestors = ancestors.join(
        materialize(targets.select(*join_keys).distinct()), "meeting_id"
    )
    nearest_by_standard = materialize(
        _keep_nearest_candidates(mapped_ancestors, "std_concept_id", "domain_id")
    )
    candidates = salted_join(
        sources, nearest_by_standard, ["std_concept_id", "domain_id"]
    )
    candidates = candidates.filter("source_vocabulary_id != target_vocabulary_id")
    nearest = materialize(_keep_nearest_candidates(candidates, "source_concept_id"))

    matched = (
        salted_join(nearest, targets, join_keys)
        .select(*source_columns, *target_columns, "steps")
        .distinct()
    )
    unmatched = (
        allowed_concepts.select(*concept_columns)
        .toDF(*source_columns)
        .join(nearest, "source_concept_id", "left_anti")
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def resolve_umls_members(saved_sets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Match each UMLS set member to a concept by vocabulary and code, and add a conversion status.

    With multiple ``matches``, valid concepts are preferred, then the lowest id. ``status`` is
    'unmatched', 'repeated' (an earlier member resolved to the same concept) or 'converted'.
    """
    concept_columns = ["concept_id", "concept_name", "concept_class_id", "domain_id"]
    mappings = (
        map_to_standard(vocabulary.concept, vocabulary, "concept_id")
        .filter("tier < 2")
        .groupBy("concept_id")
        .agg(sort_array(collect_set("std_concept_id")).alias("std_concept_ids"))
    )
    best_match = F.min(struct(~is_valid(), *concept_columns))
    code_lookup = materialize(
        vocabulary.concept.groupBy("vocabulary_id", col("concept_code").alias("code"))
        .agg(
            count("*").alias("matches"),
            *(best_match[name].alias(name) for name in concept_columns),
        )
        .join(mappings, "concept_id", "left")
    )
    members = (
        saved_set_members(saved_sets.filter("source_type = 'UMLS'"))
        .selectExpr(
            "id", "position", "vocabulary", "code", "vocabulary AS vocabulary_id"
        )
        .replace(UMLS_VOCABULARIES, subset=["vocabulary_id"])
    )
    # A set's members come from a single stored value, so each window partition fits in one task.
    is_duplicate = row_number_in(["id", "concept_id"], ["position"]) > 1
    rules = {"unmatched": isnull("concept_id"), "repeated": is_duplicate}
    return hybrid_join(
        materialize(members), code_lookup, ["vocabulary_id", "code"], "left"
    ).withColumns(
        {
            "matches": coalesce("matches", lit(0)),
            "std_concept_ids": coalesce("std_concept_ids", array()),
            "status": first_matching_label(rules, "converted"),
            "root_term": col("concept_name"),
        }
    )


def _keep_nearest_candidates(candidates: DataFrame, *keys: str) -> DataFrame:
    """Keep the candidates with the fewest steps per key and target vocabulary, including ties."""
    rank = F.rank().over(
        Window.partitionBy(*keys, "target_vocabulary_id").orderBy("steps")
    )
    return candidates.withColumn("rank", rank).filter("rank = 1").drop("rank")
