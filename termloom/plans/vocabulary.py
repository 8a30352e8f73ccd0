"""Derived tables and data quality checks over the full vocabulary."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import audit, crosswalk, drugs, mapping, traversal
from termloom.sources.catalog import Catalog
from termloom.sources.sql import query_vocabulary

# Mapping coverage and maximum hierarchy depth of the mapping targets, per domain and vocabulary.
MAPPING_PROFILE = """
    WITH depths AS (
        SELECT descendant_concept_id, max(min_levels_of_separation) AS depth
        FROM concept_ancestor
        GROUP BY descendant_concept_id
    ),
    mapped AS (
        SELECT concept_id_1 AS concept_id, max(depth) AS depth
        FROM concept_relationship LEFT JOIN depths ON descendant_concept_id = concept_id_2
        WHERE relationship_id = :relationship
        GROUP BY concept_id_1
    )
    SELECT domain_id, vocabulary_id, count(*) AS concepts, count(mapped.concept_id) AS mapped,
           count(described.concept_id) AS with_attributes, max(depth) AS deepest_target
    FROM concept
    LEFT JOIN mapped ON mapped.concept_id = concept.concept_id
    LEFT JOIN (SELECT DISTINCT concept_id FROM concept_attribute) AS described
        ON described.concept_id = concept.concept_id
    WHERE valid_start_date <= :as_of
    GROUP BY domain_id, vocabulary_id
"""
MAPPING_PROFILE_PARAMETERS = {"relationship": "Maps to", "as_of": date(2026, 1, 1)}


def concept_scope_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each concept is valid, searchable and allowed in expanded code sets."""
    return mapping.get_scope_flags(Catalog(spark, data_dir).vocabulary())


def map_to_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each concept to its standard concepts, falling back to the concept itself."""
    vocabulary = Catalog(spark, data_dir).vocabulary()
    crosswalk_df = mapping.map_to_standard(vocabulary.concept, vocabulary)
    return crosswalk_df.select(*mapping.SEARCH_COLUMNS, "tier")


def crosswalk_vocabularies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each code to equivalent or broader codes in its domain's other vocabularies."""
    pairs = crosswalk.crosswalk(Catalog(spark, data_dir).vocabulary())
    return Catalog.for_output(spark, output_dir).publish("crosswalk", pairs)


def drug_dose_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's dose forms and dose form groups, such as oral or injectable."""
    return drugs.get_dose_forms(Catalog(spark, data_dir).vocabulary())


def combination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each mapped drug code as single-ingredient or multi-ingredient."""
    return drugs.get_combination_flags(Catalog(spark, data_dir).vocabulary())


def derive_source_closure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the transitive closure for source codes, which the input ancestor table omits."""
    closure = traversal.source_closure(Catalog(spark, data_dir).vocabulary())
    return Catalog.for_output(spark, output_dir).publish("source_closure", closure)


def audit_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the input ancestor table and the parent edges."""
    return traversal.find_closure_mismatches(Catalog(spark, data_dir).vocabulary())


def resolve_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired concept to a valid concept by following its replacement chain."""
    return traversal.resolve_replacements(Catalog(spark, data_dir).vocabulary())


def mapping_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the mapping graph to reveal leakage between code sets."""
    return traversal.find_mapping_components(Catalog(spark, data_dir).vocabulary())


def audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, missing values, length violations and orphan rows in stored tables.

    Raises ``ValueError`` first if a table is missing or lacks a declared column or type.
    """
    catalog = Catalog(spark, data_dir)
    errors = []
    for name in audit.AUDITED_TABLES:
        if name in catalog:
            errors += audit.find_schema_mismatches(
                name, spark.read.parquet(*catalog.paths(name)).schema
            )
        else:
            errors.append(f"{name} is missing")
    if errors:
        raise ValueError("; ".join(errors))
    return audit.count_violations(catalog)


def run_parameterized_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query with named parameters over the vocabulary tables.

    If ``sql`` is omitted, profile the mapping coverage of each vocabulary.
    """
    if sql is None:
        sql = MAPPING_PROFILE
        parameters = {**MAPPING_PROFILE_PARAMETERS, **(parameters or {})}
    return query_vocabulary(Catalog(spark, data_dir).vocabulary(), sql, parameters)
