from datetime import date

import pytest

from termloom.plans import records
from tests.builders import (
    ancestor_row,
    concept,
    edge,
    record,
    rows_of,
    saved_set,
    source_code,
)
from tests.oracle import query_expected_rows


@pytest.fixture
def folder(tables):
    """Code A.1 is shared by two source concepts and maps to 2 and 3, both descendants of 1."""
    return tables(
        concept=[
            *map(concept, (1, 2, 3)),
            source_code(4, code="A.1"),
            source_code(5, code="A.1"),
            source_code(6, code="B"),
        ],
        concept_ancestor=[
            ancestor_row(1, 2),
            ancestor_row(1, 3),
            ancestor_row(2, 2, 0),
            ancestor_row(99, 3),
        ],
        concept_relationship=[edge(4, 2), edge(5, 2), edge(5, 3)],
        saved_code_sets=[saved_set(1, [4, 5, 6, 1, 99]), saved_set(2, [])],
        coded_records=[
            *[record(1, -1, "A.1")] * 2,
            record(2, 2**40, "A.1", day=None),
            record(3, -1, "B", day=5),
            record(4, None, "B"),
            record(5, 63, " a1", "icd10cm"),
            record(6, 63, None),
        ],
    )


def test_standardization_preserves_all_records(spark, folder):
    standardized = rows_of(
        records.standardize_records(spark, folder), "record_id", "std_concept_id"
    )
    mapped = [(1, 2), (1, 2), (1, 3), (1, 3), (2, 2), (2, 3)]
    assert standardized == mapped + [(n, None) for n in (3, 4, 5, 6)]


def test_unmapped_codes_suggests_corrections_only_for_unknown_codes(spark, folder):
    assert rows_of(records.unmapped_codes(spark, folder)) == [
        ("ICD10CM", "B", "no_standard", 2, 1, None),
        ("icd10cm", " a1", "unknown_code", 1, 1, 4),
    ]


def test_record_counts_deduplicate_across_ancestor_paths(spark, folder):
    counts = records.concept_record_counts(spark, folder)
    assert rows_of(counts) == [(1, 0, 3), (2, 3, 3), (3, 3, 3)]


def test_cohorts_and_coverage_count_shared_code_once(spark, folder):
    assert rows_of(records.code_set_cohorts(spark, folder)) == [
        (1, -1, 3, 2, date(2025, 1, 1), date(2025, 1, 5)),
        (1, 2**40, 1, 0, None, None),
    ]
    assert rows_of(records.code_set_coverage(spark, folder)) == [
        (1, 3, 2, 5, 2),
        (2, 0, 0, 0, 0),
    ]


def test_approx_person_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = dict(query_expected_rows("exact_persons_per_concept", data_dir))
    estimates = dict(rows_of(records.approx_persons_per_concept(spark, data_dir)))
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - exact[key]) <= max(1, 0.05 * exact[key]) for key in exact
    )
