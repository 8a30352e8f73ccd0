"""End-to-end workflow, chained job and rerun tests on a small vocabulary with hand-computed results."""

import json
from pathlib import Path

import pytest

from termloom import Catalog
from termloom.operators.assembly import MAX_VALUE_BYTES, ValueTooLarge
from termloom.plans import (
    accounts,
    codesets,
    delivery,
    hierarchy,
    records,
    saved_sets,
    workflows,
)
from termloom.plans import search as searching
from termloom.plans import vocabulary as vocabulary_jobs
from termloom.streaming.carts import stream_cart_state
from tests import builders as b
from tests.builders import rows_of

UMLS_RESPONSE = (
    '{"result":{"results":[{"ui":"M10","name":"Gout","rootSource":"ICD10CM"}]}}'
)


@pytest.fixture
def folder(tables):
    """Arthritis (1) is the parent of gout (2). Code 11 maps to both, and code 12 only to gout."""
    return tables(
        concept=[
            b.concept(1, "arthritis"),
            b.concept(2, "gout"),
            b.source_code(11, "gout, toe"),
            b.source_code(12, "podagra", "MeSH"),
        ],
        concept_ancestor=[
            b.ancestor_row(1, 1, 0),
            b.ancestor_row(2, 2, 0),
            b.ancestor_row(1, 2),
        ],
        concept_relationship=[
            *(b.edge(*pair) for pair in [(2, 2), (11, 2), (11, 1), (12, 2)]),
            b.edge(11, 12, "Is a"),
        ],
        search_log=[
            b.search(1, "gout", cart_id=7),
            b.search(2, "gout", kind="umls", response=UMLS_RESPONSE),
            b.search(3, "stent", "Device"),
        ],
        build_requests=[b.request(7, [1], code_set_name="joints"), b.request(8, [])],
        saved_code_sets=[b.saved_set(1, [2, 11, 99]), b.saved_set(3, [2])],
        user_profiles=[b.profile("ann")],
        user_actions=[
            b.action(1, "cart_add", cart_id=7, concept_ids=[2, 11, 1, 2]),
            b.action(2, "delete_set", set_id=3),
            b.action(3, "open_set", set_id=9),
        ],
    )


def test_hierarchical_and_direct_search_workflows(spark, folder):
    hierarchical_df = workflows.hierarchical_workflow(spark, folder)
    assert rows_of(hierarchical_df, "root_concept_id", "child_concept_id") == [
        (2, 2),
        (2, 11),
    ]
    direct_df = workflows.direct_workflow(spark, folder)
    assert rows_of(direct_df, "cart_id", "position", "child_concept_id") == [
        (7, 1, 11),
        (7, 2, 2),
    ]
    rejected_df = searching.refused_searches(spark, folder)
    assert rows_of(rejected_df, "search_id", "reason") == [(3, "unsupported_domain")]


def test_cart_items_include_only_concepts_in_hierarchy(spark, folder):
    assert rows_of(workflows.hierarchy_cart_items(spark, folder)) == [
        (7, 1, 1, "arthritis", "SNOMED", "Disorder", "gout", "Condition", 1, 2, 1),
        (7, 2, 2, "gout", "SNOMED", "Disorder", "gout", "Condition", 1, 2, 0),
    ]


def test_vocabulary_summaries(spark, folder):
    summary_df = hierarchy.vocabulary_summary(spark, folder)
    assert rows_of(summary_df) == [
        (1, "ICD10CM", 2, 1),
        (1, "MeSH", 1, 2),
        (1, "SNOMED", 1, 3),
    ]
    flags_df = vocabulary_jobs.concept_scope_flags(spark, folder)
    assert rows_of(flags_df.filter("NOT searchable")) == [
        (12, True, False, False, False)
    ]
    mapped_df = vocabulary_jobs.map_to_standard(spark, folder)
    expected = [(1, 1, 1), (2, 2, 0), (11, 1, 0), (11, 2, 0), (12, 2, 0)]
    assert (
        rows_of(mapped_df, "searched_concept_id", "std_concept_id", "tier") == expected
    )
    components_df = vocabulary_jobs.mapping_components(spark, folder)
    assert rows_of(components_df) == [
        (concept_id, 1, 4, 2) for concept_id in (1, 2, 11, 12)
    ]
    closure_df = vocabulary_jobs.derive_source_closure(spark, folder)
    assert rows_of(closure_df) == [(11, 11, 0), (12, 11, 1), (12, 12, 0)]
    assert rows_of(vocabulary_jobs.audit_closure(spark, folder)) == [
        (1, 2, 1, None, "unsupported")
    ]


def test_search_facets_count_mappings_and_code_set_facets_count_distinct_codes(
    spark, folder
):
    columns = ("facet", "value", "n", "position")
    assert rows_of(searching.search_facets(spark, folder), "search_id", *columns) == [
        (1, "concept_class", "Disorder", 3, 1),
        (1, "vocabulary", "ICD10CM", 2, 1),
        (1, "vocabulary", "SNOMED", 1, 2),
    ]
    assert rows_of(codesets.code_set_facets(spark, folder), "set_id", *columns) == [
        (7, "concept_class", "Disorder", 2, 1),
        (7, "vocabulary", "ICD10CM", 1, 1),
        (7, "vocabulary", "SNOMED", 1, 2),
    ]
    assert rows_of(hierarchy.hierarchy_facets(spark, folder)) == [
        (1, "Disorder", 0, 1, 1, 2)
    ]


def test_expanded_build_lists_each_code_once_per_path(spark, folder):
    columns = ("root_concept_id", "combo", "descendant_concept_id", "child_concept_id")
    expected = [(1, "ALL", 1, 11), (1, "ALL", 2, 2), (1, "ALL", 2, 11)]
    assert rows_of(codesets.build_expanded(spark, folder), *columns) == expected


def test_root_lists_preserve_entries_and_only_owner_can_delete(spark, tables):
    folder = tables(
        build_requests=[
            b.request(1, [5, None, 0, 5], "ANN", code_set_name="first"),
            b.request(2, [6], code_set_name="deleted"),
            b.request(3, [7], code_set_name="last"),
            b.request(4, [None], code_set_name="no ids"),
            b.request(5, [8], code_set_name=""),
        ],
        user_actions=[
            b.action(1, "delete_set", "Ann", set_id=2),
            b.action(2, "delete_set", "bob", set_id=3),
        ],
    )
    root_lists_df = saved_sets.save_root_lists(spark, folder)
    expected = [(1, "ann", [5, 0, 5], 2), (3, "ann", [7], 1)]
    assert (
        rows_of(root_lists_df, "id", "user_id", "hierarchy_concept_ids", "position")
        == expected
    )


def test_code_frequency_threshold_is_relative_to_each_vocabulary(spark, tables):
    codes = ["A"] * 1496 + ["a"] * 3 + ["rare", None]
    rows = [b.record(1, 1, code) for code in codes] + [b.record(2, 1, "rare", "LOINC")]
    frequent_df = records.frequent_codes(spark, tables(coded_records=rows))
    assert rows_of(
        frequent_df, "vocabulary_id", "code", "records", "vocabulary_records"
    ) == [
        ("ICD10CM", "A", 1496, 1500),
        ("ICD10CM", "a", 3, 1500),
        ("LOINC", "rare", 1, 1),
    ]


def test_lists_are_complete_or_raise_error_identifying_oversized_group(spark, tables):
    limited_spark = spark.newSession()
    limited_spark.conf.set(MAX_VALUE_BYTES, "200")
    attributes = [("grade", "high"), ("grade", "High"), ("grade", "high"), ("site", "")]
    attributes += [("note", "x" * 150), ("note", "y" * 150)]
    ids = list(range(1, 7))
    folder = tables(
        concept=[b.concept(n) for n in ids],
        concept_ancestor=[b.ancestor_row(1, n) for n in ids],
        concept_relationship=[b.edge(n, n) for n in ids],
        concept_attribute=[
            {"concept_id": n, "concept_attribute": name, "value": value}
            for n, (name, value) in zip(ids, attributes)
        ],
        build_requests=[b.request(1, [1])],
        user_actions=[
            b.action(1, "cart_add", cart_id=1, concept_ids=[2, 1]),
            b.action(2, "cart_add", cart_id=2, concept_ids=ids),
            b.action(3, "cart_clear", cart_id=3),
        ],
    )
    notes = ["x" * 150, "y" * 150]
    expected = [(1, "grade", ["High", "high"]), (1, "note", notes), (1, "site", [])]
    assert rows_of(codesets.attribute_facets(spark, folder)) == expected
    with pytest.raises(
        ValueTooLarge, match=r"set_id 1, concept_attribute 'note' \(332 bytes\):"
    ):
        codesets.attribute_facets(limited_spark, folder)
    counts = rows_of(
        codesets.attribute_value_counts(limited_spark, folder), "value", "codes"
    )
    assert counts == [("High", 1), ("high", 2), *((note, 1) for note in notes)]
    carts_df = stream_cart_state(limited_spark, folder)
    assert rows_of(carts_df, "cart_id", "concept_ids") == [
        (1, [2, 1]),
        (2, ids),
        (3, []),
    ]


def test_delete_job_reads_save_job_output(spark, folder, tmp_path):
    saved_sets.save_code_sets(spark, folder, str(tmp_path))
    assert rows_of(saved_sets.delete_code_sets(spark, folder, str(tmp_path)), "id") == [
        (1,),
        (7,),
    ]


def test_set_maintenance_stores_omop_and_umls_sets_and_is_idempotent(spark, folder):
    for _ in range(2):
        saved_df = saved_sets.maintain_saved_sets(spark, folder, folder)
        expected = [(1, "stored", 3, 3), (7, "build", 2, 2), (9, "umls", 1, 1)]
        assert rows_of(saved_df, "id", "origin", "position", "members") == expected
    assert rows_of(saved_sets.code_set_detail(spark, folder), "status", "code") == [
        ("ok", "M10")
    ]


def test_single_delivery_exports_and_saves_idempotently(spark, folder, tmp_path):
    for _ in range(2):
        report = delivery.deliver_code_set(
            spark,
            folder,
            [1],
            str(tmp_path),
            20,
            "toes",
            "Ann",
            vocabularies=["ICD10CM"],
        ).first()
        assert report[:7] == (20, "exported", 2, 1, 63, 45, True)
    assert {file.name: file.read_text() for file in Path(report.folder).iterdir()} == {
        "part-00000.txt": "CHILD_VOCABULARY_ID\tCHILD_CODE\tCHILD_NAME\nICD10CM\tc11\tgout, toe\n",
        "condition.sql": "VOCABULARY_ID = 'ICD10CM' AND CODE IN ('c11')",
    }
    assert rows_of(Catalog(spark, tmp_path)["saved_code_sets"], "id") == [
        (1,),
        (3,),
        (20,),
    ]


def test_single_delivery_matches_batch_delivery(spark, folder, tmp_path):
    batch_rows = rows_of(delivery.deliver_code_sets(spark, folder, f"{tmp_path}/all"))
    single_report_df = delivery.deliver_code_set(
        spark, folder, [1], f"{tmp_path}/one", 7, "joints", "ann", now=b.at(0)
    )
    assert batch_rows == [
        single_report_df.first()[:7],
        (8, "rejected", 0, 0, None, None, False),
    ]
    single_sets_df, batch_sets_df = (
        Catalog(spark, tmp_path / name)["saved_code_sets"] for name in ("one", "all")
    )
    assert rows_of(single_sets_df) == rows_of(batch_sets_df)


def test_distinct_deliveries_get_unique_ids_and_do_not_supersede_each_other(
    spark, folder, tmp_path
):
    def deliver(**options):
        report_df = delivery.deliver_code_set(
            spark, folder, [1], tmp_path, user_id="ann", **options
        )
        return report_df.select("set_id", "kept", "saved").first()

    exclusion_options = {
        "name": "trimmed",
        "excluded": ["ICD10CM:c11"],
        "description": "no toes",
    }
    assert deliver(**exclusion_options) == (9, 1, True)
    assert deliver(name="whole") == (10, 2, True)
    assert deliver(name="graded", attribute="grade=high") == (11, 0, False)
    assert deliver(**exclusion_options) == (9, 1, True)

    catalog = Catalog(spark, tmp_path)
    saved_rows = rows_of(
        catalog["saved_code_sets"].filter("id > 3"), "id", "description"
    )
    assert saved_rows == [(9, "no toes"), (10, "Saved on 2026-01-01")]
    assert rows_of(catalog["refused_saves"], "set_id", "reason") == [(11, "no_members")]
    active_paths = {
        str(Path(row.folder).parent) for row in catalog["deliveries"].dropna().collect()
    }
    assert (
        active_paths == set(catalog.paths("delivered_files")) and len(active_paths) == 2
    )
    assert active_paths.isdisjoint(catalog.superseded_paths())


def test_oversized_set_is_rejected_and_exported_while_others_are_saved(
    spark, tables, tmp_path
):
    limited_spark = spark.newSession()
    limited_spark.conf.set(MAX_VALUE_BYTES, "500")
    options = {"build_type": "direct", "code_set_name": "set"}
    folder = tables(
        concept=[b.concept(n) for n in range(1, 10)],
        build_requests=[
            b.request(1, [1], **options),
            b.request(2, list(range(10)), **options),
        ],
        user_profiles=[b.profile("ann")],
    )
    assert rows_of(
        saved_sets.save_code_sets(limited_spark, folder, str(tmp_path)), "id"
    ) == [(1,)]
    rejected_df = Catalog(spark, tmp_path)["refused_saves"]
    assert rows_of(rejected_df, "set_id", "reason") == [(2, "too_large")]
    (export_dir,) = Catalog(spark, tmp_path).paths("oversized_sets")
    members = json.loads(Path(export_dir, "2.json").read_text())
    assert [member["hierarchy_concept_id"] for member in members] == list(range(1, 10))


def test_profile_change_rejection_survives_rerun_and_is_deleted_with_user(
    spark, tables
):
    folder = tables(
        user_profiles=[b.profile("ann"), b.profile("bob")],
        user_actions=[
            b.action(1, "save_profile", "ann", email="new@example.com"),
            b.action(2, "save_profile", "bob", email="ann@example.com"),
            b.action(3, "delete_user", "bob"),
        ],
    )
    for _ in range(2):
        profiles_df = accounts.upsert_profiles(spark, folder, folder)
        assert rows_of(profiles_df, "email") == [
            ("bob@example.com",),
            ("new@example.com",),
        ]
        assert Catalog(spark, folder)["refused_profile_changes"].count() == 1
    accounts.cascade_delete_users(spark, folder, folder)
    assert Catalog(spark, folder)["refused_profile_changes"].isEmpty()
