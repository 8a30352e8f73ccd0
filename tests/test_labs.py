import json

import pytest

from termloom import Catalog
from termloom.plans import labs
from termloom.plans.workflows import lab_cart_items, labtest_workflow
from tests.builders import concept, edge, collect_lists_by_key, request, rows_of, search

CONTAINED_IN_PANEL = "Contained in panel"
SCALES = [
    {"raw_value": "Qn", "label": "old"},
    {"raw_value": "Qn", "label": "Quantitative"},
]
SYSTEMS = [
    {"raw_value": "Serum", "system_category": ""},
    {"system_category": "no raw value"},
]


def lab(concept_id, name, vocabulary="LOINC", kind="Lab Test"):
    return concept(concept_id, name, "Measurement", vocabulary, kind)


LABS = {
    "concept": [
        lab(1, "Zinc in serum"),
        lab(2, "zinc in fluids"),
        lab(3, "Éther assay", "CPT4", "CPT4"),
        lab(4, "Metals", kind="Panel"),
        lab(5, "Everything", kind="Panel"),
        concept(10, "Qn"),
        concept(11, "Serum"),
        concept(12, "Urine"),
        concept(13, "Old property", retired="D"),
    ],
    "concept_relationship": [
        *(edge(test_id, 10, "Has scale type") for test_id in (1, 2)),
        *(edge(*pair, "Has system") for pair in [(1, 11), (2, 12), (2, 11)]),
        edge(2, 13, "Has property"),
        *(
            edge(*pair, CONTAINED_IN_PANEL)
            for pair in [(4, 1), (99, 1), (5, 4), (4, 5)]
        ),
        edge(4, 2, CONTAINED_IN_PANEL, retired="D"),
    ],
    "lab_rollup_files": [
        {"axis": "scale", "content": json.dumps(SCALES)},
        {"axis": "system", "content": json.dumps(SYSTEMS)},
        # Synthetic JSON, intentionally truncated.
        {"axis": "time", "content": '[{"raw_value": "Day", "time_bucket": "Long"},'},
        {"axis": "colour", "content": json.dumps(SCALES)},
    ],
}


@pytest.fixture
def searched(tables):
    def write_tables(*terms, filters=None):
        log = [
            search(n, term, kind="lab", filters=filters) for n, term in enumerate(terms)
        ]
        return tables(**LABS, search_log=log)

    return write_tables


def test_values_repeat_once_per_combination_of_other_axes(spark, searched):
    columns = ("std_concept_id", "property", "scale", "system", "panel_count")
    assert rows_of(labs.lab_test_catalog(spark, searched()), *columns) == [
        (1, None, "Qn", "Serum", 2),
        (2, None, "Qn, Qn", "Serum, Urine", 0),
        (3, None, None, None, 0),
    ]
    deduplicated_df = labs.lab_test_catalog(spark, searched(), repeat_values=False)
    assert rows_of(deduplicated_df, *columns)[1] == (2, None, "Qn", "Serum, Urine", 0)


def test_facet_counts_deduplicate_repeated_search_terms(spark, searched):
    data_dir = searched("zinc", "ZINC", "assay")
    assert rows_of(labs.lab_facets(spark, data_dir), "term", "facet", "value", "n") == [
        ("assay", "concept_class", "CPT4", 1),
        ("assay", "vocabulary", "CPT4", 1),
        ("zinc", "concept_class", "Lab Test", 2),
        ("zinc", "vocabulary", "LOINC", 2),
    ]
    rollup_facets_df = labs.rollup_facets(spark, data_dir)
    assert rows_of(rollup_facets_df, "term", "axis", "label", "raw_values", "n") == [
        ("zinc", "scale", "Qn, Qn", ["Qn, Qn"], 1),
        ("zinc", "scale", "Quantitative", ["Qn"], 1),
        ("zinc", "system", "Unknown / Other", ["Serum", "Serum, Urine"], 2),
    ]


def test_empty_term_matches_all_tests_and_single_character_terms_are_allowed(
    spark, searched
):
    data_dir = searched(None, " ", "ZINC ", "é", "1 c1 z")
    batch_df = labs.search_lab_tests(spark, data_dir)
    assert collect_lists_by_key(batch_df, "term", "std_concept_id") == {
        "": [3, 1, 2],
        "zinc": [1, 2],
        "é": [3],
        "1 c1 z": [1],
    }
    single_search_df = labs.find_lab_tests(spark, data_dir, " Zinc")
    assert rows_of(single_search_df) == rows_of(batch_df.filter("term = 'zinc'"))


@pytest.mark.parametrize(
    ("column", "descending", "expected"),
    [
        ("search_result", False, [3, 2, 1]),
        ("system", True, [2, 1, 3]),
        ("panel_count", True, [1, 3, 2]),
    ],
)
def test_sorts_results_by_column(spark, searched, column, descending, expected):
    sorted_df = labs.sort_lab_results(spark, searched(""), column, descending)
    assert collect_lists_by_key(
        sorted_df, "term", "std_concept_id", "sorted_position"
    ) == {"": expected}


def test_panel_search_returns_tests_only_if_any_has_a_panel(spark, tables, tmp_path):
    ids_by_set = {1: [2, 1, 1], 2: [2, 3], 3: []}
    requests = [
        request(set_id, ids, build_type="labtest") for set_id, ids in ids_by_set.items()
    ]
    panels_df = labs.search_lab_panels(
        spark, tables(**LABS, build_requests=requests), str(tmp_path)
    )
    assert collect_lists_by_key(panels_df, "set_id", "panel_concept_id") == {
        1: [1, 1, 4, 4, 2]
    }
    rejected_df = Catalog(spark, tmp_path)["refused_panel_requests"]
    assert rows_of(rejected_df, "set_id", "reason") == [(3, "empty_list")]


def test_workflow_adds_direct_panels_and_nested_expansion_is_transitive(
    spark, searched
):
    data_dir = searched("serum")
    workflow_df = labtest_workflow(spark, data_dir)
    assert rows_of(workflow_df, "child_concept_id", "picked_as") == [
        (1, "Lab Test"),
        (4, "Panel"),
    ]
    assert rows_of(labs.expand_nested_panels(spark, data_dir)) == [
        (4, 1, 1, False),
        (4, 5, 1, True),
        (5, 1, 2, False),
        (5, 4, 1, True),
    ]


def test_rollups_keep_last_entry_and_fall_back_to_defaults(spark, searched):
    data_dir = searched("", filters={"scale": "Quantitative", "text": "Z"})
    assert rows_of(labs.load_lab_rollups(spark, data_dir)) == [
        ("scale", "Qn", "Quantitative", None),
        ("system", "Serum", "", None),
    ]
    assert rows_of(labs.lab_rollup_labels(spark, data_dir)) == [
        (1, "Quantitative", "Unknown / Other", None, None),
        (2, "Qn, Qn", "Unknown / Other", None, None),
        (3, None, None, None, None),
    ]
    assert rows_of(labs.refine_lab(spark, data_dir), "std_concept_id") == [(1,)]


def test_loads_rollups_from_json_files(spark, tmp_path):
    (tmp_path / "lab_rollups").mkdir()
    (tmp_path / "lab_rollups" / "rollup_scale_type.json").write_text(
        json.dumps(SCALES, indent=2)
    )
    rollups_df = labs.load_lab_rollups(spark, str(tmp_path))
    assert rows_of(rollups_df) == [("scale", "Qn", "Quantitative", None)]


def test_cart_lists_tests_in_search_order_followed_by_panels(spark, tables):
    search_kwargs = {"kind": "lab", "filters": {"text": ""}, "cart_id": 7}
    log = [search(1, "fluids", **search_kwargs), search(2, "zinc", **search_kwargs)]
    log.append(search(3, "assay", kind="lab", cart_id=7))
    items_df = lab_cart_items(spark, tables(**LABS, search_log=log))
    assert rows_of(
        items_df, "position", "hierarchy_concept_id", "root_term", "picked_as"
    ) == [
        (1, 2, "zinc in fluids", "Lab Test"),
        (2, 1, "Zinc in serum", "Lab Test"),
        (3, 4, "Metals", "Panel"),
    ]
