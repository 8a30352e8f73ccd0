"""Apply the vocabulary and code sets to patient records."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import codesets, records, refine
from termloom.sources.catalog import Catalog


def apply_code_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the patient records that match each refined code set."""
    tables = Catalog(spark, data_dir)
    output = Catalog.for_output(spark, output_dir)
    requests = tables["build_requests"]
    vocabulary = tables.vocabulary(output)
    members = refine.refine_code_sets(
        codesets.build_all_members(requests, vocabulary), requests
    )
    selected = records.tag_records(
        _read_records_with_row_index(tables), records.get_set_codes(members)
    )
    return output.publish("selected_records", selected.drop("row_index"))


def standardize_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the source codes of all records to standard concepts, retaining unmapped records."""
    tables = Catalog(spark, data_dir)
    standardized = records.standardize_records(
        _read_records_with_row_index(tables), tables.vocabulary()
    )
    output = Catalog.for_output(spark, output_dir)
    return output.publish("standardized_records", standardized.drop("row_index"))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recorded codes that do not map to a standard concept, with a suggested fix."""
    tables = Catalog(spark, data_dir)
    return records.find_unmapped_codes(tables["coded_records"], tables.vocabulary())


def frequent_codes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequently recorded codes in each vocabulary."""
    return records.find_frequent_codes(
        Catalog(spark, data_dir)["coded_records"], min_share
    )


def concept_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per concept, including its descendants, to help choose root concepts."""
    tables = Catalog(spark, data_dir)
    return records.count_records_per_concept(
        tables["coded_records"], tables.vocabulary()
    )


def approx_persons_per_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct persons per concept, including its descendants, for cohort feasibility."""
    tables = Catalog(spark, data_dir)
    return records.approx_persons_per_concept(
        tables["coded_records"], tables.vocabulary()
    )


def code_set_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each saved set's cohort, with each person's first and last matching dates."""
    tables = Catalog.for_update(spark, data_dir, output_dir)
    codes = records.get_saved_set_codes(tables["saved_code_sets"], tables.vocabulary())
    return tables.publish("cohorts", records.cohorts(tables["coded_records"], codes))


def characterize_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    days: int = 365,
    min_persons: int = 5,
) -> DataFrame:
    """Characterize each saved set's cohort by records before and after each person's first match.

    The sets are read from ``store_dir`` if they are not in ``data_dir``. Concepts recorded for
    fewer than ``min_persons`` persons are suppressed to prevent re-identification.
    """
    if days < 1:
        raise ValueError("a period needs at least one day")
    tables = Catalog.for_update(spark, data_dir, output_dir)
    coded_records = tables["coded_records"]
    vocabulary = tables.vocabulary()
    saved = (Catalog(spark, store_dir) if store_dir else tables)["saved_code_sets"]
    cohorts = records.cohorts(
        coded_records, records.get_saved_set_codes(saved, vocabulary)
    )
    summary = records.characterize(
        coded_records, cohorts, vocabulary, days, min_persons
    )
    return tables.publish("cohort_descriptions", summary)


def code_set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved set's observed codes and its matching records and persons."""
    tables = Catalog(spark, data_dir)
    omop_sets = tables["saved_code_sets"].filter("source_type = 'OMOP'")
    codes = records.get_saved_set_codes(omop_sets, tables.vocabulary())
    return records.compute_coverage(
        tables["coded_records"], codes, omop_sets.select("id")
    )


def _read_records_with_row_index(tables: Catalog) -> DataFrame:
    """Read records with their per-file ``row_index`` so duplicates are salted independently."""
    return tables["coded_records"].select(
        *records.RECORD_COLUMNS, "_metadata.row_index"
    )
