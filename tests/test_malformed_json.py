"""Tests for valid JSON followed by trailing content. The inputs are intentionally malformed."""

import json

import pytest

from termloom.plans import accounts, labs, saved_sets
from tests.builders import profile, rows_of, saved_set, search

MEMBER = '{"hierarchy_concept_id":1}'
RESULTS = '[{"ui":"M10","rootSource":"ICD10CM"}]'


@pytest.mark.parametrize("tail", ["", '],"x":[', '],"complete":true}', ',"x":1'])
def test_json_with_trailing_content_is_rejected(spark, tables, tail):
    response = f'{{"result":{{"results":{RESULTS}}}}}'
    data_dir = tables(
        saved_code_sets=[saved_set(1, f"[{MEMBER}]{tail}")],
        user_profiles=[profile("ann", preferences='{"theme":"dark"}' + tail)],
        lab_rollup_files=[{"axis": "scale", "content": '[{"raw_value":"Qn"}]' + tail}],
        search_log=[search(1, "x", kind="umls", response=response + tail)],
    )
    result_dfs = [
        saved_sets.saved_set_members(spark, data_dir),
        accounts.upsert_preferences(spark, data_dir).filter("theme IS NOT NULL"),
        labs.load_lab_rollups(spark, data_dir),
        saved_sets.normalize_umls_results(spark, data_dir),
    ]
    assert [df.count() for df in result_dfs] == [0 if tail else 1] * 4


def test_double_encoded_json_is_treated_as_string(spark, tables):
    response = json.dumps({"result": {"results": RESULTS}})
    data_dir = tables(
        saved_code_sets=[saved_set(1, f"[{json.dumps(MEMBER)},{MEMBER}]")],
        search_log=[search(1, "x", kind="umls", response=response)],
    )
    members_df = saved_sets.saved_set_members(spark, data_dir)
    assert rows_of(members_df, "position", "concept_id") == [(1, None), (2, 1)]
    assert saved_sets.normalize_umls_results(spark, data_dir).isEmpty()
