from datetime import datetime

import pytest

from termloom import Catalog
from termloom.plans import accounts
from tests.builders import (
    action,
    at,
    collect_lists_by_key,
    profile,
    rows_of,
    saved_set,
    search,
)


def test_upsert_profiles_enforces_unique_emails_and_overwrites_with_null(
    spark, tables, tmp_path
):
    folder = tables(
        user_profiles=[profile("ann", display_name="Ann", is_approved=True)],
        user_actions=[
            action(
                1,
                "save_profile",
                "ANN",
                minute=50,
                email="new@example.com",
                display_name="",
            ),
            action(
                2,
                "save_profile",
                "ann",
                email="ann@example.com",
                display_name="earlier",
            ),
            action(3, "save_profile", "bob", email="ANN@example.com"),
            action(4, "save_profile", "bob", email="NEW@example.com"),
            action(
                5, "save_profile", "bob", email="cy@example.com", display_name="x" * 101
            ),
            action(6, "save_profile", "cy", email="cy@example.com"),
            action(7, "save_profile", "cy", email="CY@example.com"),
            action(8, "save_profile", "cy", email=""),
        ],
    )
    assert rows_of(accounts.upsert_profiles(spark, folder, str(tmp_path))) == [
        ("ann", "new@example.com", None, None, None, at(50), True),
        ("cy", "CY@example.com", None, None, at(6), at(7), False),
    ]
    assert rows_of(
        Catalog(spark, tmp_path)["refused_profile_changes"], "action_id", "reason"
    ) == [
        (3, "address_taken"),
        (4, "address_taken"),
        (5, "name_too_long"),
        (8, "missing_email"),
    ]


def test_upsert_preferences_updates_only_supplied_fields(spark, tables):
    # The last payload is synthetic, intentionally truncated JSON.
    payloads = [
        '{"theme":"dark"}',
        '{"theme":null}',
        "[]",
        '{"theme":"light","default_domain":"Dr',
    ]
    folder = tables(
        user_profiles=[
            profile("ann", preferences='{"default_domain":"Drug"}'),
            profile("bob"),
        ],
        user_actions=[
            action(n, "save_preferences", "Ann", preferences=raw)
            for n, raw in enumerate(payloads)
        ],
    )
    assert rows_of(accounts.upsert_preferences(spark, folder)) == [
        ("ann", "Drug", "dark", at(3)),
        ("bob", None, None, None),
    ]


def test_backfill_approval_adds_column_and_is_idempotent(spark, tables, tmp_path):
    emails = [
        "a@EXAMPLE.org",
        "b@lab.example.org",
        "Batch.Desk@example.net",
        "d@example.org ",
    ]
    profiles = [
        profile(email[0].lower() + str(n), email) for n, email in enumerate(emails)
    ]
    legacy_df = Catalog(spark, tables(user_profiles=profiles))["user_profiles"].drop(
        "is_approved"
    )
    legacy_df.write.parquet(str(tmp_path / "user_profiles.parquet"))

    for updated_count in (2, 0):
        result = accounts.backfill_approval(spark, str(tmp_path), str(tmp_path))
        assert rows_of(result, "user_id", "is_approved", "updated_at") == [
            ("a0", True, datetime(2026, 1, 1)),
            ("b1", False, None),
            ("b2", True, datetime(2026, 1, 1)),
            ("d3", False, None),
        ]
        assert rows_of(Catalog(spark, tmp_path)["approval_report"]) == [
            (4, updated_count)
        ]


def test_user_deletion_cascades_to_saved_sets_and_searches(spark, tables):
    folder = tables(
        user_profiles=[profile("ann"), profile("cy")],
        saved_code_sets=[saved_set(1, [], user="ANN"), saved_set(2, [], user="BOB")],
        search_log=[search(1, "gout"), *[search(2, "gout", user="cy")] * 2],
        user_actions=[action(1, "delete_user", "Ann"), action(2, "delete_user", "bob")],
    )
    accounts.append_search_history(spark, folder, folder)
    assert rows_of(accounts.cascade_delete_users(spark, folder, folder)) == [
        ("saved_code_sets", "2", "bob"),
        ("search_log", "2", "cy"),
        ("user_profiles", "cy", "cy"),
    ]
    catalog = Catalog(spark, folder)
    assert catalog.version == 2 and rows_of(catalog["search_history"], "user_id") == [
        ("cy",)
    ]


def test_search_history_appends_valid_searches_without_duplicates(
    spark, tables, tmp_path
):
    log = [
        *[search(1, " ", "", user="ANN", result_count=0)] * 2,
        search(2, "gout", result_count=3, searched_at=at(1)),
        search(3, ""),
        search(4, "x" * 501),
        search(5, "gout", user="bob"),
    ]
    folder = tables(search_log=log, user_profiles=[profile("ann")])
    for _ in range(2):
        history = accounts.append_search_history(spark, folder, str(tmp_path))
    assert rows_of(history) == [
        (1, "ann", " ", None, None, None),
        (2, "ann", "gout", "Condition", 3, at(1)),
    ]


def test_recent_searches_limit(spark, tables):
    log = [
        search(n, "gout", searched_at=at(n // 2) if n < 14 else None) for n in range(15)
    ]
    folder = tables(search_log=log, user_profiles=[profile("ann")])

    def get_recent_ids(limit):
        return collect_lists_by_key(
            accounts.recent_searches(spark, folder, limit), "user_id", "id"
        )["ann"]

    assert get_recent_ids(0) == list(range(13, 3, -1))
    assert get_recent_ids(100) == [*range(13, -1, -1), 14]
    for limit in (-1, 101):
        with pytest.raises(ValueError):
            get_recent_ids(limit)
