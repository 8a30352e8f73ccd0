"""Tests for cart checkout, account maintenance and code set conversion, with hand-computed results."""

import json

import pytest

from termloom import Catalog
from termloom.plans import accounts, checkout, codesets, records, saved_sets
from termloom.plans.vocabulary import crosswalk_vocabularies
from tests import builders as b
from tests.builders import StreamFeed, action, at, rows_of

# Arthritis (1) is the parent of gout (2) and tophus (3). The retired code 13 was replaced by 11.
VOCABULARY = {
    "concept": [
        *(b.concept(*pair) for pair in enumerate(["arthritis", "gout", "tophus"], 1)),
        b.concept(4, "x-ray", "Procedure"),
        b.source_code(11, "gout, toe"),
        b.source_code(12, "joint disease", "ICD9CM"),
        b.source_code(13, "podagra", code="c11", retired="U"),
    ],
    "concept_ancestor": [
        *(b.ancestor_row(n, n, 0) for n in (1, 2)),
        b.ancestor_row(1, 2),
        b.ancestor_row(1, 3),
    ],
    "concept_relationship": [
        *(b.edge(*pair) for pair in [(2, 2), (3, 3), (11, 2), (12, 1)]),
        b.edge(13, 11, "Concept replaced by"),
    ],
}


def member_ids(concepts_json):
    return [member["hierarchy_concept_id"] for member in json.loads(concepts_json)]


@pytest.fixture
def carts(tables):
    def cart_add(action_id, cart_id, concept_ids, user="Ann"):
        return action(
            action_id, "cart_add", user, cart_id=cart_id, concept_ids=concept_ids
        )

    actions = [
        cart_add(1, 1, [2], "bob"),
        cart_add(2, 1, [1]),
        cart_add(3, 2, [4]),
        cart_add(4, 3, [13]),
    ]
    actions += [
        cart_add(5, 4, [2], "bob"),
        cart_add(6, 5, [2]),
        action(7, "cart_clear", cart_id=5),
    ]
    seed_tables = {
        "saved_code_sets": [b.saved_set(40, [2])],
        "user_profiles": [b.profile("ann")],
    }
    return tables(**VOCABULARY, **seed_tables, user_actions=actions)


def test_checkout_assigns_new_ids_and_is_idempotent(spark, carts, tmp_path):
    for _ in range(2):
        result_df = checkout.checkout_carts(spark, carts, str(tmp_path))
        assert rows_of(result_df.drop("concepts")) == [
            (1, "ann", at(2), "hierarchical", "saved", 41, 4),
            (2, "ann", at(3), "direct", "saved", 42, 1),
            (3, "ann", at(4), "hierarchical", "empty", None, 0),
            (4, "bob", at(5), "hierarchical", "no_profile", None, 2),
        ]
    saved_rows = rows_of(
        Catalog(spark, tmp_path)["saved_code_sets"], "id", "concepts", "code_set_name"
    )
    assert [row[:2] for row in saved_rows[1:]] == rows_of(
        result_df.dropna(), "id", "concepts"
    )
    assert [
        (member_ids(concepts_json), name) for _, concepts_json, name in saved_rows
    ] == [
        ([2], "set"),
        ([2, 11, 3, 12], "Cart 1"),
        ([4], "Cart 2"),
    ]


def test_single_cart_checkout_applies_options_and_preserves_earlier_sets(
    spark, carts, tmp_path
):
    options = {"vocabularies": ["SNOMED", "ICD9CM"], "excluded": ["SNOMED:c3"]}
    checkout.checkout_cart(
        spark, carts, 1, str(tmp_path), "joints", "chosen", **options
    )
    checkout.checkout_cart(spark, carts, 3, str(tmp_path), build_type="direct")
    saved_df = Catalog(spark, tmp_path)["saved_code_sets"].filter("id > 40")
    sets_by_id = {
        row.id: (row.code_set_name, member_ids(row.concepts))
        for row in saved_df.collect()
    }
    assert sets_by_id == {41: ("joints", [2, 12]), 42: ("Cart 3", [13])}
    with pytest.raises(LookupError, match="cart 5"):
        checkout.checkout_cart(spark, carts, 5, str(tmp_path))
    with pytest.raises(ValueError, match="between its two parts"):
        checkout.checkout_cart(spark, carts, 1, str(tmp_path), attribute="grade")


def test_account_maintenance_with_late_actions_matches_full_recompute(
    spark, tables, tmp_path
):
    owners = enumerate(["ANN", "ann", "bob"])
    searchers = enumerate(["bob", "cy", "dee"])
    base_dir = tables(
        user_profiles=[b.profile("ann"), b.profile("bob")],
        saved_code_sets=[
            b.saved_set(n, [2], user, created_at=at(n)) for n, user in owners
        ],
        search_log=[
            b.search(n, "gout", user=user, searched_at=at(n)) for n, user in searchers
        ],
    )
    feed = StreamFeed(tmp_path, base_dir, "user_actions")
    shared_email = "desk@example.org"
    feed.deliver(
        [
            action(5, "save_profile", "cy", email=shared_email),
            action(6, "delete_set", set_id=1),
        ]
    )
    first_run_df = accounts.maintain_accounts(spark, feed.data, feed.output)
    expected = [("ann", 1, 0), ("bob", 1, 1), ("cy", 0, 1)]
    assert rows_of(first_run_df, "user_id", "saved_sets", "searches") == expected
    accounts.backfill_approval(spark, feed.data, feed.output, [], ["ann@example.com"])

    feed.deliver(
        [
            action(2, "save_profile", "dee", email=shared_email),
            action(7, "delete_user", "bob"),
        ]
    )
    for _ in range(2):
        assert rows_of(accounts.maintain_accounts(spark, feed.data, feed.output)) == [
            ("ann", "ann@example.com", True, 1, 0, at(0), None),
            ("dee", shared_email, False, 0, 1, None, at(2)),
        ]
        catalog = Catalog(spark, feed.output)
        assert rows_of(catalog["saved_code_sets"], "id") == [(0,)]
        assert rows_of(catalog["search_history"], "user_id") == [("dee",)]
        assert rows_of(catalog["refused_profile_changes"], "reason") == [
            ("address_taken",)
        ]
        assert catalog["refused_deletions"].isEmpty()
    with pytest.raises(ValueError, match="apart"):
        accounts.maintain_accounts(spark, feed.data, feed.data)


def test_converts_umls_sets_to_omop(spark, tables, tmp_path):
    def make_umls_set(set_id, *codes):
        members = [dict(zip(("vocabulary", "code"), code.split(":"))) for code in codes]
        return b.saved_set(set_id, json.dumps(members), source_type="UMLS")

    code_sets = [
        make_umls_set(1, "ICD10CM:c11", "SNOMEDCT_US:c1", "SNOMED:c1", "SNOMED:C2"),
        make_umls_set(2, "LNC"),
    ]
    folder = tables(
        **VOCABULARY,
        saved_code_sets=[*code_sets, make_umls_set(3), b.saved_set(4, [2])]
    )
    assert rows_of(saved_sets.convert_umls_sets(spark, folder, str(tmp_path))) == [
        (1, 1, "ICD10CM", "c11", 2, 11, [2], "converted"),
        (1, 2, "SNOMEDCT_US", "c1", 1, 1, [1], "converted"),
        (1, 3, "SNOMED", "c1", 1, 1, [1], "repeated"),
        (1, 4, "SNOMED", "C2", 0, None, [], "unmatched"),
        (2, 1, "LNC", None, 0, None, [], "unmatched"),
    ]
    catalog = Catalog(spark, tmp_path)
    (row,) = catalog["converted_code_sets"].collect()
    assert (row.id, row.source_type, row.total_concepts) == (1, "OMOP", 2)
    assert [member["root_term"] for member in json.loads(row.concepts)] == [
        "gout, toe",
        "arthritis",
    ]
    assert rows_of(catalog["skipped_conversions"]) == [
        (2, "no_code_matched"),
        (3, "no_members"),
    ]


def test_crosswalk_maps_to_equivalent_code_or_nearest_ancestor(spark, tables):
    crosswalk_df = crosswalk_vocabularies(spark, tables(**VOCABULARY))
    assert rows_of(crosswalk_df, "source_concept_id", "target_concept_id", "steps") == [
        (1, 12, 0),
        (2, 11, 0),
        (2, 12, 1),
        (3, 12, 1),
        (4, None, None),
        (11, 2, 0),
        (11, 12, 1),
        (12, 1, 0),
        (13, None, None),
    ]


def test_cohort_periods_span_one_year_and_exclude_index_date(spark, tables):
    days_by_person = {
        1: [35, 400, 401, 402],
        2: [35, 765],
        3: [34, 400, 766],
        4: [None],
    }
    rows = [
        b.record(person, person, "c2", "SNOMED", day=400) for person in days_by_person
    ]
    rows += [
        b.record(9, person, "c12", "ICD9CM", day)
        for person in days_by_person
        for day in days_by_person[person]
    ]
    rows.append(b.record(10, 1, "c3", "SNOMED", day=500))
    folder = tables(
        **VOCABULARY, saved_code_sets=[b.saved_set(7, [2, 2])], coded_records=rows * 2
    )
    assert rows_of(records.characterize_cohorts(spark, folder, min_persons=2)) == [
        (7, period, 1, "arthritis", "Condition", 2, 4, 0.5)
        for period in ("after", "before")
    ]


def test_migration_rerun_adds_no_members(spark, tables, tmp_path):
    code_sets = [b.saved_set(1, [13, 99, 13])]
    for statuses in (
        ["replaced", "unknown", "added"],
        ["replaced", "unknown", "unchanged"],
    ):
        folder = tables(**VOCABULARY, saved_code_sets=code_sets)
        migrated_df = saved_sets.migrate_saved_sets(spark, folder, str(tmp_path))
        expected = list(zip([1, 2, 3], [13, 99, 11], statuses))
        assert rows_of(migrated_df, "position", "concept_id", "status") == expected
        code_sets = Catalog(spark, tmp_path)["migrated_code_sets"].toArrow().to_pylist()


def test_set_compression_round_trip_preserves_members(spark, tables):
    members_by_set = {1: {2, 11, 3, 12}, 2: {2, 11, 12, 99}, 3: {11}}
    code_sets = [
        b.saved_set(set_id, sorted(ids)) for set_id, ids in members_by_set.items()
    ]
    compressed_df = saved_sets.compress_saved_sets(
        spark, tables(**VOCABULARY, saved_code_sets=code_sets)
    )
    entries = rows_of(compressed_df, "kind", "id", "concept_id")
    single_members = [(2, 12), (2, 99), (3, 11)]
    assert entries == [
        ("root", 1, 1),
        ("root", 2, 2),
        *(("single", *member) for member in single_members),
    ]
    requests = [b.request(set_id, [root]) for _, set_id, root in entries[:2]]
    rebuilt_df = codesets.build_hierarchical(
        spark, tables(**VOCABULARY, build_requests=requests)
    )
    restored_members = {
        *rows_of(rebuilt_df, "set_id", "child_concept_id"),
        *single_members,
    }
    assert restored_members == {
        (set_id, concept_id)
        for set_id, ids in members_by_set.items()
        for concept_id in ids
    }
