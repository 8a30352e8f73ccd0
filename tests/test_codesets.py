"""Test hierarchies and code set builds, refinement and exports on a small shared vocabulary."""

import json
from pathlib import Path

import pytest

from termloom import Catalog
from termloom.operators import exports
from termloom.plans import codesets, hierarchy
from termloom.plans.records import apply_code_sets
from termloom.plans.vocabulary import combination_flags, drug_dose_forms
from tests.builders import (
    ancestor_row,
    concept,
    edge,
    collect_lists_by_key,
    request,
    rows_of,
    source_code,
)
from tests.oracle import connect

DOSE_FORM = "RxNorm has dose form"


def drug(concept_id, concept_class, vocabulary="RxNorm", name=None):
    return concept(concept_id, name, "Drug", vocabulary, concept_class)


def attribute(concept_id, name, value):
    return {"concept_id": concept_id, "concept_attribute": name, "value": value}


# Condition hierarchy: 1 > 2 > 3, with source codes 4 to 7. Drug hierarchy: class 10 > ingredient 11
# > drugs 13 and 14; ingredient 12 > 14; 13 > branded drug 15 with package code 16. Device: 30.
VOCABULARY = {
    "concept": [
        concept(1, "top"),
        concept(2, "middle"),
        concept(3, 'the "leaf" '),
        source_code(4, code="O'1"),
        source_code(5, vocabulary="ICD9CM", code="053", retired="D"),
        source_code(6, domain="Observation"),
        source_code(7, vocabulary="Local"),
        drug(10, "ATC 1st", "ATC"),
        drug(11, "Ingredient"),
        drug(12, "Ingredient"),
        drug(13, "Clinical Drug"),
        drug(14, "Clinical Drug"),
        drug(15, "Branded Drug"),
        drug(16, "11-digit NDC", "NDC"),
        drug(17, "Multiple Ingredients"),
        drug(20, "Dose Form", name="Sublingual Tablet"),
        drug(21, "Dose Form", name="Nasal Inhaler"),
        drug(22, "Dose Form", name="Enema"),
        concept(30, domain="Device"),
    ],
    "concept_ancestor": [
        *(ancestor_row(n, n, 0) for n in (1, 2, 3, 10, 11, 12, 13, 14, 15, 30)),
        *(ancestor_row(*pair) for pair in [(1, 2), (2, 3)]),
        *(
            ancestor_row(*pair)
            for pair in [(10, 11), (11, 13), (11, 14), (12, 14), (13, 15)]
        ),
        *(ancestor_row(*pair, 2) for pair in [(1, 3), (10, 13), (10, 14), (11, 15)]),
        ancestor_row(10, 15, 3),
    ],
    "concept_relationship": [
        *(edge(n, n) for n in (1, 2, 3, 11, 12, 13, 14, 15, 30)),
        *(edge(*pair) for pair in [(4, 2), (4, 3), (6, 3), (7, 3), (16, 15), (17, 11)]),
        edge(5, 3, retired="D"),
        *(edge(*pair, DOSE_FORM) for pair in [(13, 20), (13, 21), (14, 99), (15, 22)]),
    ],
    "concept_attribute": [
        attribute(3, "tier", "b"),
        attribute(3, "tier", "a"),
        attribute(3, "tier", None),
        attribute(3, None, "a"),
        attribute(2, "zone", ""),
        attribute(4, "own", "unused"),
    ],
}


@pytest.fixture
def requested(tables):
    return lambda *requests: tables(**VOCABULARY, build_requests=list(requests))


def members(df):
    return collect_lists_by_key(df, "set_id", "child_concept_id")


def test_root_order_affects_provenance_but_not_membership(spark, requested):
    folder = requested(
        request(1, [1, 3]), request(2, [None, 0, 99, 3, 1, 3], build_type="tree")
    )
    result = codesets.build_hierarchical(spark, folder)
    assert members(result) == {1: [1, 2, 3, 5, 4], 2: [3, 5, 4, 1, 2]}
    roots = collect_lists_by_key(result, "set_id", "root_concept_name")
    assert roots == {1: ["top"] * 5, 2: ['the "leaf" '] * 3 + ["top"] * 2}


def test_code_uses_first_attribute_of_nearest_descendant(spark, requested):
    folder = requested(request(1, [2]))
    columns = ("child_concept_id", "concept_attribute")
    assert rows_of(codesets.build_hierarchical(spark, folder), *columns, "value") == [
        (2, "zone", ""),
        (3, "tier", "a"),
        (4, "zone", ""),
        (5, "tier", "a"),
    ]
    all_attributes = codesets.code_set_all_attributes(spark, folder).filter(
        "child_concept_id = 4"
    )
    assert rows_of(all_attributes, *columns, "attribute_values") == [
        (4, "tier", ["a", "b"]),
        (4, "zone", []),
    ]


def test_combination_filters_count_ingredients_outside_the_root(spark, requested):
    combos = [None, "single", "COMBINATION", "BOTH"]
    folder = requested(
        *(request(n, [11, 3], combo_filter=combo) for n, combo in enumerate(combos))
    )
    condition_ids = [3, 5, 4]
    assert members(codesets.build_hierarchical(spark, folder)) == {
        0: [13, 14, 16, *condition_ids],
        1: [13, 16, *condition_ids],
        2: [14, *condition_ids],
        3: condition_ids,
    }


def test_drug_combination_flags_and_dose_forms(spark, requested):
    folder = requested()
    code_set = codesets.build_code_set(spark, folder, [10])
    assert rows_of(
        code_set, "child_concept_id", "combinationyesno", "dose_form", "dfg_name"
    ) == [
        (13, "SINGLE", "Nasal Inhaler", "Inhalant Product"),
        (14, "COMBINATION", None, None),
        (16, "SINGLE", "Enema", "Other"),
    ]
    assert (13, 20, "Sublingual Tablet", "Oral") in rows_of(
        drug_dose_forms(spark, folder)
    )
    assert (17, 11, 1, "COMBINATION") in rows_of(combination_flags(spark, folder))


@pytest.mark.parametrize("arguments", [([],), ([1], "tree"), ([1], "direct", "BOTH")])
def test_build_code_set_rejects_invalid_arguments(spark, requested, arguments):
    with pytest.raises(ValueError):
        codesets.build_code_set(spark, requested(), *arguments)


def test_policy_file_enables_additional_domain(spark, requested):
    folder = requested()
    assert codesets.build_code_set(spark, folder, [30]).isEmpty()
    policy = {"domain_vocabularies": {"Device": ["SNOMED"]}}
    Path(folder, "policy.json").write_text(json.dumps(policy))
    assert rows_of(
        codesets.build_code_set(spark, folder, [30]), "child_concept_id"
    ) == [(30,)]


def test_build_code_sets_reports_all_requests_and_is_idempotent(
    spark, requested, tmp_path
):
    folder = requested(
        request(1, None),
        request(2, [], build_type="direct"),
        request(3, [30]),
        request(4, [30, 7, 7, 99], build_type="labtest"),
    )
    for _ in range(2):
        outcomes = codesets.build_code_sets(spark, folder, str(tmp_path))
    assert rows_of(outcomes) == [
        (1, "hierarchical", "rejected", 0, 0),
        (2, "direct", "rejected", 0, 0),
        (3, "hierarchical", "empty", 0, 0),
        (4, "labtest", "built", 2, 2),
    ]
    catalog = Catalog(spark, tmp_path)
    assert members(catalog["code_sets"]) == {4: [7, 30]}
    rejected = rows_of(catalog["rejected_requests"], "set_id", "reason")
    assert rejected == [(1, "missing_list"), (2, "empty_list")]


def test_refinement_applies_filters_and_exclusions(spark, requested):
    exclusions = [{"vocabulary_id": "ICD9CM", "code": "053"}] * 2 + [
        {"code": "c3"},
        None,
    ]
    folder = requested(
        request(1, [2], vocabularies=["ICD9CM", "ICD10CM", None]),
        request(2, [2], attribute_name="tier", attribute_value="a"),
        request(3, [2], attribute_name="tier", attribute_value="b"),
        request(4, [2], attribute_name="tier", attribute_value="", excluded=exclusions),
    )
    refined = members(codesets.refine_code_sets(spark, folder))
    assert refined == {1: [5, 4], 2: [3, 5], 4: [2, 3, 4]}
    assert (4, "ICD9CM", 1, 0, 1) in rows_of(codesets.inclusion_summary(spark, folder))


def test_tsv_export_writes_unquoted_lines_and_replaces_previous_export(
    spark, requested, tmp_path
):
    codesets.export_tsv(spark, requested(request(1, [1])), str(tmp_path))
    lines = codesets.export_tsv(spark, requested(request(2, [3])), str(tmp_path))
    expected = (
        "CHILD_VOCABULARY_ID\tCHILD_CODE\tCHILD_NAME\n"
        'SNOMED\tc3\tthe "leaf" \n'
        "ICD9CM\t053\tname 5\n"
        "ICD10CM\tO'1\tname 4\n"
    )
    (export_dir,) = Catalog(spark, tmp_path).paths("tsv_files")
    contents = {
        file.parent.name: file.read_text() for file in Path(export_dir).glob("*/*")
    }
    assert contents == {"codeset_2": expected}
    _, paths, _, chunks = zip(*rows_of(exports.tsv_files(lines, lines_per_file=3)))
    assert len(set(paths)) == 2 and "".join(chunks) == expected


def test_tsv_export_records_output_path_and_splits_files(spark, requested, tmp_path):
    lines = codesets.export_tsv(
        spark, requested(request(2, [3])), str(tmp_path), lines_per_file=3
    )
    ((folder,),) = rows_of(Catalog(spark, tmp_path)["tsv_export"])
    files = [
        file.read_text().splitlines()
        for file in sorted(Path(folder).glob("codeset_2/*"))
    ]
    expected = [line for _, line in rows_of(lines, "line_no", "line")]
    assert len(expected) == 4 and files == [expected[:3], expected[3:]]


def test_sql_predicates_preserve_order_and_escape_single_quotes(spark, requested):
    folder = requested(request(1, [2]))
    assert rows_of(codesets.export_sql_predicate(spark, folder)) == [
        (
            1,
            "VOCABULARY_ID = 'SNOMED' AND CODE IN ('c2','c3')\n"
            "OR VOCABULARY_ID = 'ICD9CM' AND CODE IN ('053')\n"
            "OR VOCABULARY_ID = 'ICD10CM' AND CODE IN ('O''1')",
        )
    ]
    clauses = codesets.export_sql_clauses(spark, folder, codes_per_clause=1)
    assert (2, "VOCABULARY_ID = 'SNOMED' AND CODE IN ('c3')") in rows_of(
        clauses, "part", "clause"
    )


def test_sql_predicate_selects_same_records_as_apply_code_sets(spark, data_root):
    folder = str(data_root / "sf0.001")
    expected = collect_lists_by_key(
        apply_code_sets(spark, folder), "set_id", "record_id", "record_id"
    )
    connection = connect(folder)
    for set_id, predicate in rows_of(codesets.export_sql_predicate(spark, folder)):
        query = f"SELECT record_id FROM coded_records WHERE {predicate} ORDER BY 1"
        assert [row[0] for row in connection.execute(query).fetchall()] == expected.get(
            set_id, []
        )


def test_hierarchy_returns_signed_distances_and_filters_drug_classes(
    spark, requested, tmp_path
):
    folder = requested(request(1, [2, 15, 99]), request(2, [2, None]))
    result = hierarchy.explore_hierarchy(spark, folder, str(tmp_path))
    assert collect_lists_by_key(result, "anchor_id", "hierarchy_concept_id") == {
        2: [1, 2, 3],
        15: [10, 11, 13],
    }
    assert collect_lists_by_key(result, "anchor_id", "steps_away") == {
        2: [1, 0, -1],
        15: [3, 2, 1],
    }
    assert rows_of(Catalog(spark, tmp_path)["unknown_concept_ids"]) == [(99,)]
    single_result = hierarchy.concept_hierarchy(spark, folder, 15)
    assert rows_of(single_result) == rows_of(
        result.filter("anchor_id = 15").drop("anchor_id")
    )
    with pytest.raises(LookupError):
        hierarchy.concept_hierarchy(spark, folder, 99)


def test_hierarchy_class_filter_and_variants(spark, requested):
    folder = requested(request(1, [11]))
    drugs = hierarchy.refine_hierarchy(spark, folder, "Clinical Drug")
    assert rows_of(drugs, "hierarchy_concept_id", "relation") == [
        (13, "child"),
        (14, "child"),
    ]
    variants = hierarchy.explore_hierarchy_variants(spark, folder)
    assert collect_lists_by_key(
        variants, "variant", "hierarchy_concept_id", "hierarchy_concept_id"
    ) == {
        "v1": [11, 11, 13, 14],
        "v2": [10, 11, 11, 13, 14],
        "v2_distinct": [10, 11, 13, 14],
    }


def test_root_review_common_ancestor_and_build_type_recommendation(spark, requested):
    folder = requested(
        request(1, [3, 2, 1, 3, 30, None]), request(2, [13, 14, 4]), request(3, [])
    )
    review = hierarchy.review_build_roots(spark, folder).filter("set_id = 1")
    assert rows_of(review, "position", "status", "covered_by") == [
        (1, "covered", 1),
        (2, "covered", 1),
        (3, "ok", None),
        (4, "repeated", None),
        (5, "unsupported", None),
        (6, "unknown", None),
    ]
    assert rows_of(hierarchy.nearest_common_ancestor(spark, folder)) == [
        (1, 4, None, None, None),
        (2, 2, 11, "name 11", 2),
    ]
    assert rows_of(hierarchy.recommend_build_type(spark, folder)) == [
        (1, ["Condition", "Device"], "mixed"),
        (2, ["Condition", "Drug"], "hierarchical"),
        (3, [], None),
    ]
