"""Tests that bucketed vocabularies join without a shuffle and deletes rewrite few partitions."""

from pathlib import Path

import pytest

from termloom import Catalog
from termloom.operators import codesets
from termloom.plans import accounts, saved_sets
from termloom.plans.ingest import merge_vocabulary_update
from termloom.streaming.searches import stream_search_sessions
from tests.builders import StreamFeed, action, at, profile, rows_of, saved_set, search

USERS = [f"user{n}" for n in range(60)]
USER_TABLES = ("user_profiles", "saved_code_sets", "search_log", "search_history")


def find_table_scans(plan, shuffled=False):
    """Yield each scanned table's name and whether its rows are shuffled before their first join."""
    if plan.nodeName().startswith("Scan parquet"):
        yield plan.relation().location().rootPaths().head().getParent().getName(), shuffled
    shuffled = "Join" not in plan.nodeName() and (
        shuffled or plan.nodeName() == "Exchange"
    )
    for child_index in range(plan.children().size()):
        yield from find_table_scans(plan.children().apply(child_index), shuffled)


@pytest.mark.parametrize(
    "build", [codesets.build_hierarchical, codesets.expanded_paths]
)
def test_build_does_not_shuffle_bucketed_vocabulary_tables(
    spark, data_root, tmp_path, written, build
):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "Ann's words")
    merge_vocabulary_update(spark, data_dir, output_dir)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    requests_df = Catalog(session, data_dir)["build_requests"]
    catalog = Catalog(session, output_dir)
    written.clear()
    bucketed_result_df = build(requests_df, catalog.vocabulary())

    plans = (df._jdf.queryExecution().executedPlan() for df in written)
    scans = {
        scan
        for plan in plans
        for scan in find_table_scans(plan)
        if scan[0].startswith("concept")
    }
    suffixes = (
        "",
        "_ancestor",
        "_ancestor_upward",
        "_relationship",
        "_relationship_backward",
    )
    assert scans == {(f"concept{suffix}", False) for suffix in suffixes}
    assert not session.catalog.listTables()

    unbucketed_dir = tmp_path / "plain"
    unbucketed_dir.mkdir()
    for name in ("concept", "concept_ancestor", "concept_relationship"):
        (unbucketed_dir / f"{name}.parquet").symlink_to(*catalog.paths(name))
    requests_df = Catalog(spark, data_dir)["build_requests"]
    unbucketed_result_df = build(
        requests_df, Catalog(spark, unbucketed_dir).vocabulary()
    )
    assert rows_of(bucketed_result_df) == rows_of(unbucketed_result_df) != []


@pytest.fixture
def feed(tables, tmp_path):
    base_dir = tables(
        user_profiles=[profile(user) for user in USERS],
        saved_code_sets=[
            saved_set(n, [1], user.upper()) for n, user in enumerate(USERS)
        ],
        search_log=[search(n, "gout", user=user) for n, user in enumerate(USERS)],
    )
    return StreamFeed(tmp_path, base_dir, "user_actions")


def partitions(spark, feed, table_name):
    return set(Catalog(spark, feed.output).paths(table_name))


def test_user_delete_rewrites_one_partition_per_table(spark, feed):
    accounts.append_search_history(spark, feed.data, feed.output)
    accounts.cascade_delete_users(spark, feed.data, feed.output)
    before = {
        name: partitions(spark, feed, name)
        for name in (*USER_TABLES, "unrecorded_searches")
    }

    feed.deliver([action(1, "delete_user", "User7")])
    remaining_df = accounts.cascade_delete_users(spark, feed.data, feed.output)
    assert rows_of(remaining_df, "user_id") == sorted(
        (user,) for user in 3 * USERS if user != "user7"
    )
    rewritten = {
        name: paths - partitions(spark, feed, name) for name, paths in before.items()
    }
    assert all(
        len(before[name]) == 8 and len(rewritten[name]) == 1 for name in USER_TABLES
    )
    assert not rewritten["unrecorded_searches"]
    assert set().union(*rewritten.values()) <= set(
        Catalog(spark, feed.output).superseded_paths()
    )
    assert Catalog(spark, feed.output)["search_history"].count() == 59


def test_set_delete_and_lookup_prune_to_owner_partition(spark, feed):
    saved_sets.delete_code_sets(spark, feed.data, feed.output)
    before = partitions(spark, feed, "saved_code_sets")
    feed.deliver([action(n, "delete_set", "user7", set_id=n) for n in range(20)])
    remaining_df = saved_sets.delete_code_sets(spark, feed.data, feed.output)
    assert rows_of(remaining_df, "id") == [(n,) for n in range(60) if n != 7]
    assert len(before - partitions(spark, feed, "saved_code_sets")) == 1

    pruned_df = Catalog(spark, feed.output).near(
        "saved_code_sets", spark.sql("SELECT 'user8' user_id")
    )
    assert (8,) in rows_of(pruned_df, "id")
    assert len({Path(file).parent for file in pruned_df.inputFiles()}) == 1


def test_separate_output_ingests_new_searches_and_purges_deleted_users(
    spark, tables, tmp_path
):
    users = [profile("ann"), profile("cy")]
    base_dir = tables(user_profiles=users, user_actions=[action(1, "delete_user")])
    feed = StreamFeed(tmp_path, base_dir, "search_log")

    def append_searches(*search_ids):
        searches = zip(search_ids, ["ann", "cy"])
        feed.deliver(
            [search(n, "gout", user=user, searched_at=at(n)) for n, user in searches]
        )

    append_searches(1, 2)
    assert stream_search_sessions(spark, feed.data, feed.output).count() == 2
    accounts.cascade_delete_users(spark, feed.data, feed.output)
    append_searches(3, 4)
    history_df = accounts.append_search_history(spark, feed.data, feed.output)
    assert rows_of(history_df, "id") == [(2,), (4,)]
    sessions_df = stream_search_sessions(spark, feed.data, feed.output)
    assert rows_of(sessions_df, "user_id", "searches") == [("cy", 2)]
    output_catalog = Catalog(spark, feed.output)
    for name in output_catalog.tables_with("user_id"):
        assert output_catalog[name].filter("user_id = 'ann'").isEmpty(), name
