"""Tests for filtering the results of a single lab search."""

import json

import pytest

from termloom.plans.labs import find_lab_tests
from tests.builders import concept, edge, rows_of


@pytest.mark.parametrize(
    ("choices", "expected"),
    [
        ({"test_types": ["Lab Test"], "scale": ""}, [(1, 3), (2, 1), (3, 2)]),
        ({"test_types": ["Panel"]}, []),
        ({"vocabularies": ["LOINC"], "text": "URINE"}, [(3, 2)]),
        ({"scale": "Quantitative"}, [(2, 1)]),
        ({"scale": "Ord", "system": "Unknown / Other"}, [(3, 2)]),
    ],
)
def test_filters_narrow_results_and_preserve_positions(
    spark, tables, choices, expected
):
    tests = [
        (1, "Urate in serum", "LOINC"),
        (2, "Urate in urine", "LOINC"),
        (3, "Urate", "CPT4"),
    ]
    scales_json = json.dumps([{"raw_value": "Qn", "label": "Quantitative"}])
    data_dir = tables(
        concept=[
            *(
                concept(n, name, "Measurement", vocab, "Lab Test")
                for n, name, vocab in tests
            ),
            *(concept(*value) for value in [(7, "Qn"), (8, "Ord"), (9, "Urine")]),
        ],
        concept_relationship=[
            edge(1, 7, "Has scale type"),
            edge(2, 8, "Has scale type"),
            edge(2, 9, "Has system"),
        ],
        lab_rollup_files=[{"axis": "scale", "content": scales_json}],
    )
    result_df = find_lab_tests(spark, data_dir, "urate", **choices)
    assert rows_of(result_df, "position", "std_concept_id") == expected
