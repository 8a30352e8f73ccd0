import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from termloom import Catalog
from termloom.plans import saved_sets
from tests.builders import (
    ancestor_row,
    action,
    at,
    concept,
    edge,
    collect_lists_by_key,
    profile,
    request,
    rows_of,
    saved_set,
    search,
    source_code,
)


def test_save_is_idempotent_and_set_can_be_opened_and_rebuilt(spark, tables):
    data_dir = tables(
        concept=[concept(1, 'Goût "A"'), source_code(2)],
        concept_ancestor=[ancestor_row(1, 1, 0)],
        concept_relationship=[edge(1, 1), edge(2, 1)],
        user_profiles=[profile("ann")],
        saved_code_sets=[saved_set(5, [])],
        build_requests=[
            request(1, [99, 1], user="ANN", code_set_name="gout"),
            request(2, [1], code_set_name=""),
            request(3, [1], code_set_name="x" * 201),
            request(4, [1], user="bob", code_set_name="gout"),
            request(5, [1], code_set_name="gout"),
            request(6, [99], code_set_name="gout"),
        ],
        user_actions=[action(1, "open_set", set_id=1)],
    )
    (saved_row,) = saved_sets.save_code_sets(spark, data_dir, data_dir).collect()
    assert (saved_row.id, saved_row.user_id, saved_row.description) == (
        1,
        "ann",
        "Saved on 2025-03-01",
    )
    assert saved_row.concepts.startswith(
        '[{"hierarchy_concept_id":1,"concept_name":"Goût \\"A\\"","vocabulary_id":"SNOMED",'
        '"concept_class_id":"Disorder","root_term":"Goût \\"A\\"","domain_id":"Condition"},{'
    )
    assert rows_of(Catalog(spark, data_dir)["refused_saves"], "set_id", "reason") == [
        (2, "missing_name"),
        (3, "name_too_long"),
        (4, "unknown_user"),
        (5, "id_taken"),
        (6, "no_members"),
    ]

    assert saved_sets.save_code_sets(spark, data_dir, data_dir).isEmpty()
    assert collect_lists_by_key(
        saved_sets.list_code_sets(spark, data_dir), "user_id", "id"
    ) == {"ann": [1, 5]}
    detail_df = saved_sets.code_set_detail(spark, data_dir)
    assert collect_lists_by_key(detail_df, "status", "concept_id") == {"ok": [1, 2]}
    roots_df = saved_sets.recover_roots(spark, data_dir)
    assert rows_of(roots_df, "id", "hierarchy_concept_id") == [(1, 1)]
    rebuilt_df = saved_sets.rebuild_saved_sets(spark, data_dir)
    assert rows_of(rebuilt_df, "concept_id", "change") == [(1, "kept"), (2, "kept")]


def test_members_are_parsed_only_from_valid_json_arrays(spark, tables):
    member = '{"hierarchy_concept_id":7}'
    # Synthetic test data, intentionally malformed.
    malformed = [
        "",
        member,
        "[{'a':1}]",
        *(f"[{member}{suffix}" for suffix in (",", "", "] x", "],[]")),
    ]
    sets = [saved_set(set_id, text) for set_id, text in enumerate(malformed)]
    sets += [saved_set(20, f' [1,null,{{}},{member},{{"hierarchy_concept_id":"x"}}] ')]
    sets += [
        saved_set(21, [7], source_type=None),
        saved_set(22, [7], source_type="UMLS"),
    ]
    members = saved_sets.saved_set_members(spark, tables(saved_code_sets=sets))
    assert collect_lists_by_key(members, "id", "concept_id") == {
        20: [None, None, None, 7, None],
        22: [None],
    }


@pytest.fixture
def access_attempts(tables):
    def write_tables(action_type):
        attempts = [("ANN", 1), ("bob", 3), ("ann", 9), ("ann", None), ("ann", 2)]
        actions = [
            action(n, action_type, user, set_id=set_id)
            for n, (user, set_id) in enumerate(attempts)
        ]
        sets = [saved_set(1, [7]), saved_set(2, []), saved_set(3, [8])]
        return tables(saved_code_sets=sets, user_actions=actions * 2)

    return write_tables


def test_detail_does_not_expose_other_users_sets(spark, access_attempts):
    detail_df = saved_sets.code_set_detail(spark, access_attempts("open_set"))
    assert rows_of(
        detail_df, "action_id", "status", "code_set_name", "position", "concept_id"
    ) == [
        (0, "ok", "set", 1, 7),
        (1, "forbidden", None, 0, None),
        (2, "not_found", None, 0, None),
        (3, "bad_request", None, 0, None),
        (4, "no_members", None, 0, None),
    ]


def test_only_owners_can_delete_sets(spark, access_attempts):
    data_dir = access_attempts("delete_set")
    assert rows_of(saved_sets.delete_code_sets(spark, data_dir, data_dir), "id") == [
        (3,)
    ]
    catalog = Catalog(spark, data_dir)
    assert rows_of(catalog["saved_code_sets"], "concepts") == [
        ('[{"hierarchy_concept_id":8}]',)
    ]
    assert rows_of(catalog["refused_deletions"], "action_id", "reason") == [
        (1, "not_owner"),
        (2, "not_found"),
        (3, "missing_id"),
    ]


def test_reports_with_colliding_names_use_separate_files(spark, tables, tmp_path):
    atoms = [("B", "2"), ("A", None), (None, "3"), ("É", "4"), ("A", "1"), ("B", "2")]
    members = json.dumps(
        [{"vocabulary": vocabulary, "code": code} for vocabulary, code in atoms]
    )
    sets = [
        saved_set(1, members, name="a/é", source_type="UMLS", description="notes"),
        saved_set(2, [7], name="a..", description=""),
        saved_set(3, [7], name="n" * 400),
    ]
    now = datetime(2030, 5, 6, 7, 8, 9)
    saved_sets.export_saved_report(
        spark, tables(saved_code_sets=sets), str(tmp_path), now
    )
    (export_dir,) = Catalog(spark, tmp_path).paths("report_files")
    files = {
        file.name: file.read_text(encoding="utf-8")
        for file in Path(export_dir).iterdir()
    }
    header_suffix = "Generated: 2030-05-06 07:08:09\n\n" + "=" * 80 + "\n\n"
    assert len(files) == 3
    assert files["2_a__.txt"] == f"Code Set: a..\nTotal Concepts: 1\n{header_suffix}"
    assert files["1_a__.txt"] == (
        f"Code Set: a/é\nDescription: notes\nTotal Concepts: 6\n{header_suffix}"
        "B (2 codes):\n2, 2\n\nÉ (1 codes):\n4\n\nA (1 codes):\n1\n\n"
    )


def test_report_with_truncated_filename_is_readable_from_stored_path(
    spark, tables, tmp_path
):
    data_dir = tables(saved_code_sets=[saved_set(7, [1], name="n" * 300)])
    reports_df = saved_sets.export_saved_report(spark, data_dir, str(tmp_path))
    catalog = Catalog(spark, tmp_path)
    ((path,),), (export_dir,) = rows_of(catalog["reports"], "path"), catalog.paths(
        "report_files"
    )
    assert path == f"7_{'n' * 200}.txt"
    assert rows_of(reports_df) == [
        (7, "n" * 300 + ".txt", Path(export_dir, path).read_text())
    ]


def test_version_diff_skips_unreadable_sets_and_orders_null_dates_first(spark, tables):
    sets = [
        saved_set(1, [2, 3, 3], created_at=at(1)),
        saved_set(2, [], created_at=at(2)),
        saved_set(3, [3, 2], user="ANN", created_at=at(3)),
        saved_set(4, "[{}]", created_at=at(3)),
        saved_set(5, [1, 2]),
        saved_set(6, [9], user="bob"),
    ]
    assert rows_of(
        saved_sets.compare_saved_sets(spark, tables(saved_code_sets=sets))
    ) == [
        (1, 5, "1", "removed"),
        (1, 5, "3", "added"),
        (4, 3, "2", "removed"),
        (4, 3, "3", "removed"),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_sets_match_brute_force_jaccard(
    splitting_spark, tables, monkeypatch, threshold
):
    monkeypatch.setattr("termloom.operators.similarity._FIRST_WAVE", 2)
    rng = random.Random(11)
    base_sets = [rng.sample(range(300), rng.randint(1, 40)) for _ in range(25)]
    members = {
        n: {concept_id for concept_id in rng.choice(base_sets) if rng.random() < 0.85}
        for n in range(200)
    }
    members |= {n: set(base_sets[0]) for n in range(200, 300)}
    owners = {n: rng.choice(["ann", "ANN", "ann", "bob", "cy"]) for n in members}
    sets = [saved_set(n, sorted(members[n]), user=owners[n]) for n in members]

    result_df = saved_sets.similar_saved_sets(
        splitting_spark, tables(saved_code_sets=sets), threshold
    )

    similar_pairs = {
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for left_id, left in members.items()
        for right_id, right in members.items()
        if left and owners[left_id].lower() != owners[right_id].lower()
        if len(left & right) / len(left | right) >= threshold
    }
    rows = rows_of(result_df)
    assert set(rows) <= similar_pairs
    assert [row[0] for row in rows] == sorted({row[0] for row in similar_pairs})


def test_umls_searches_are_sorted_filtered_and_saved_once(spark, tables, tmp_path):
    results = [
        {"ui": "b", "rootSource": "RXNORM", "name": "é"},
        {"ui": "A", "rootSource": "RXNORM"},
        {"ui": "c", "rootSource": "LOCAL"},
        {"rootSource": "RXNORM"},
    ]
    response = json.dumps({"result": {"results": results}})
    search_log = [
        search(1, " zol ", kind="umls", response=response),
        search(
            2,
            "zol",
            kind="umls",
            response=response,
            filters={"vocabularies": ["LOCAL"]},
        ),
        # Synthetic test data, intentionally truncated.
        search(3, "zol", kind="umls", response=response[:-1]),
    ]
    data_dir = tables(search_log=search_log * 2, user_profiles=[profile("ann")])
    for _ in range(2):
        saved_df = saved_sets.save_umls_sets(spark, data_dir, str(tmp_path))
    saved_at = '"saved_at":"2026-01-01T00:00:00.000Z"}'
    assert rows_of(saved_df, "search_id", "concepts", "source_metadata") == [
        (
            1,
            '[{"code":"A","vocabulary":"RXNORM","sourceConcept":"A"},'
            '{"code":"b","vocabulary":"RXNORM","term":"é","sourceConcept":"b"}]',
            '{"search_term":" zol ","total_results":2,' + saved_at,
        ),
        (
            2,
            '[{"code":"c","vocabulary":"LOCAL","sourceConcept":"c"}]',
            '{"search_term":"zol","selected_vocabularies":["LOCAL"],"total_results":1,'
            + saved_at,
        ),
    ]
