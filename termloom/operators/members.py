"""Parse the members of saved code sets, stored as JSON in either the OMOP or UMLS schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from termloom.functions.parsing import parse_json_records
from termloom.operators.skew import repartition_across_cores

OMOP_MEMBER_SCHEMA = """
    hierarchy_concept_id: BIGINT, concept_name: STRING, vocabulary_id: STRING,
    concept_class_id: STRING, root_term: STRING, domain_id: STRING"""
UMLS_MEMBER_SCHEMA = (
    "code: STRING, vocabulary: STRING, term: STRING, sourceConcept: STRING"
)


def with_members(
    saved_sets: DataFrame, source_type: str, member_schema: str
) -> DataFrame:
    """Filter sets by source type and add their parsed ``members``, or null if parsing fails."""
    filtered_sets = repartition_across_cores(
        saved_sets.filter(col("source_type") == source_type), "id"
    )
    return filtered_sets.withColumn(
        "members", parse_json_records("concepts", member_schema)
    )


def get_omop_members(saved_sets: DataFrame) -> DataFrame:
    """Return the members of sets built from the OMOP vocabulary."""
    return _explode_members(saved_sets, "OMOP", OMOP_MEMBER_SCHEMA).selectExpr(
        "id",
        "position",
        "source_type",
        "hierarchy_concept_id AS concept_id",
        "string(NULL) AS code",
        "concept_name AS name",
        "vocabulary_id AS vocabulary",
        "concept_class_id",
        "root_term",
        "domain_id",
    )


def saved_set_members(saved_sets: DataFrame) -> DataFrame:
    """Union OMOP and UMLS members, preserving their saved values and position in the set."""
    umls_members = _explode_members(
        saved_sets, "UMLS", UMLS_MEMBER_SCHEMA
    ).withColumnsRenamed({"term": "name", "sourceConcept": "source_concept"})
    return get_omop_members(saved_sets).unionByName(
        umls_members, allowMissingColumns=True
    )


def get_concept_id_lists(saved_sets: DataFrame, *keep: str) -> DataFrame:
    """Return each OMOP set's distinct ``concept_ids`` as an array, or null if parsing fails."""
    parsed_sets = with_members(saved_sets, "OMOP", "hierarchy_concept_id: BIGINT")
    concept_ids_expr = (
        "array_compact(array_distinct(members.hierarchy_concept_id)) AS concept_ids"
    )
    return parsed_sets.selectExpr("id", *keep, concept_ids_expr)


def get_member_concepts(saved_sets: DataFrame, *keep: str) -> DataFrame:
    """Return one row per set and distinct member ``concept_id``."""
    concept_id_lists = get_concept_id_lists(saved_sets, *keep)
    return concept_id_lists.select(
        "id", *keep, explode("concept_ids").alias("concept_id")
    )


def _explode_members(
    saved_sets: DataFrame, source_type: str, member_schema: str
) -> DataFrame:
    return (
        with_members(saved_sets, source_type, member_schema)
        .selectExpr("id", "source_type", "posexplode(members) AS (place, member)")
        .selectExpr("id", "place + 1 AS position", "source_type", "member.*")
    )
