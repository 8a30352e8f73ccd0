"""Crosswalks from source codes to standard concepts, and per-concept policy flags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from termloom.functions import scope
from termloom.functions.text import search_text
from termloom.vocabulary import MAPS_TO, Vocabulary

STANDARD_COLUMNS = (
    "standard_name",
    "std_concept_id",
    "standard_code",
    "standard_vocabulary",
    "concept_class_id",
)
SEARCH_COLUMNS = (
    *STANDARD_COLUMNS,
    "search_result",
    "searched_concept_id",
    "searched_code",
    "searched_vocabulary",
    "searched_concept_class_id",
    "searched_term",
)


def get_scope_flags(vocabulary: Vocabulary) -> DataFrame:
    """Flag whether each concept is valid, in an allowed vocabulary, searchable and buildable."""
    policy = vocabulary.policy
    return vocabulary.concept.select(
        "concept_id",
        scope.is_valid().alias("is_valid"),
        scope.is_allowed_vocabulary(policy).alias("listed"),
        scope.is_searchable(policy).alias("searchable"),
        scope.is_code_set_eligible(policy).alias("buildable"),
    )


def map_to_standard(
    concepts: DataFrame, vocabulary: Vocabulary, *keep: str
) -> DataFrame:
    """Return one row per 'Maps to' edge of each concept, or a single row if it has none.

    ``tier`` is 0 if the edge points to a standard concept, which then populates the standard
    columns. Otherwise they fall back to the source concept, and ``tier`` is 1 if it is standard and
    2 if not. The ``keep`` columns of ``concepts`` are passed through.
    """
    standard_concepts = _to_targets(vocabulary.concept.filter("standard_concept = 'S'"))
    targets = standard_concepts.withColumn("mapped", lit(True))
    edges = vocabulary.edges(MAPS_TO, "concept_id", "target_id", backward=True)
    edges = edges.join(targets, "target_id", "left")
    return _select_result_columns(concepts.join(edges, "concept_id", "left"), *keep)


def with_best_tier(concepts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``best_tier``, the minimum tier that :func:`map_to_standard` assigns to each concept."""
    standard_concepts = _to_targets(vocabulary.concept.filter("standard_concept = 'S'"))
    edges = vocabulary.edges(MAPS_TO, "source_id", "target_id", backward=True)
    is_mapped = col("concept_id").isin(
        edges.join(standard_concepts, "target_id").select("source_id")
    )
    tier = when(is_mapped, 0).when(col("standard_concept") == "S", 1).otherwise(2)
    return concepts.withColumn("best_tier", tier)


def standard_concepts_by_code(vocabulary: Vocabulary) -> DataFrame:
    """Return the distinct standard concepts for each (``vocabulary_id``, ``code``) pair."""
    return (
        map_to_standard(vocabulary.concept, vocabulary)
        .filter("tier < 2")
        .select(
            col("searched_vocabulary").alias("vocabulary_id"),
            col("searched_code").alias("code"),
            "std_concept_id",
            "standard_vocabulary",
            "standard_code",
            "standard_domain",
        )
        .distinct()
    )


def _to_targets(concepts: DataFrame) -> DataFrame:
    return concepts.selectExpr(
        "concept_id AS target_id",
        "concept_name AS target_name",
        "concept_code AS target_code",
        "vocabulary_id AS target_vocabulary",
        "concept_class_id AS target_class",
        "domain_id AS target_domain",
    )


def _select_result_columns(joined: DataFrame, *keep: str) -> DataFrame:
    """Select the result columns, using the target if ``mapped`` and the source concept if not."""
    return joined.withColumn("searched_term", search_text()).selectExpr(
        *keep,
        "if(mapped, target_name, concept_name) AS standard_name",
        "if(mapped, target_id, concept_id) AS std_concept_id",
        "if(mapped, target_code, concept_code) AS standard_code",
        "if(mapped, target_vocabulary, vocabulary_id) AS standard_vocabulary",
        "if(mapped, target_class, concept_class_id) AS concept_class_id",
        "if(mapped, target_domain, domain_id) AS standard_domain",
        "concept_name AS search_result",
        "concept_id AS searched_concept_id",
        "concept_code AS searched_code",
        "vocabulary_id AS searched_vocabulary",
        "concept_class_id AS searched_concept_class_id",
        "searched_term",
        "CASE WHEN mapped THEN 0 WHEN standard_concept = 'S' THEN 1 ELSE 2 END AS tier",
    )
