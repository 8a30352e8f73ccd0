"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termloom import Catalog
from termloom.jobs import all_jobs
from termloom.operators.records import tag_records
from termloom.plans import accounts
from termloom.sources.files import Location
from termloom.streaming.accounts import stream_profile_upserts
from termloom.streaming.carts import standing_entries, stream_cart_state
from termloom.streaming.codesets import stream_apply_code_sets
from termloom.streaming.runner import Pace
from termloom.streaming.searches import stream_search_history, stream_search_sessions
from tests.builders import (
    StreamFeed,
    action,
    at,
    concept,
    profile,
    record,
    request,
    rows_of,
    search,
)
from tests.oracle import assert_matches_oracle

SOURCE_TABLES = {
    "stream_apply_code_sets": "coded_records",
    "stream_build_requests": "build_requests",
    "stream_cart_state": "user_actions",
    "stream_profile_upserts": "user_actions",
    "stream_search_history": "search_log",
    "stream_search_sessions": "search_log",
}


def read_state_keys(spark, feed, query_name):
    """Read the state store keys of a query's first stateful operator."""
    return spark.read.load(f"{feed.output}/_streams/{query_name}", "statestore").select(
        "key.*"
    )


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_handles_out_of_order_and_duplicate_events(spark, data_root, tmp_path, name):
    data_dir = data_root / "sf0.01"
    job = all_jobs()[name]
    source_table = pq.read_table(data_dir / f"{SOURCE_TABLES[name]}.parquet")
    shuffled_indices = random.Random(1).sample(
        range(len(source_table)), len(source_table)
    )
    feed = StreamFeed(tmp_path, data_dir, SOURCE_TABLES[name])

    feed.deliver(source_table.take(shuffled_indices[0::3]))
    job(spark, feed.data, feed.output)
    feed.deliver(source_table.take(shuffled_indices[1::3] + shuffled_indices[0::30]))
    feed.deliver(source_table.take(shuffled_indices[2::3] + shuffled_indices[0::20]))
    result_df = job(spark, feed.data, feed.output, Pace(files_per_batch=1))

    assert_matches_oracle(result_df.toArrow(), name, data_dir)


@pytest.mark.parametrize("committed", [False, True])
def test_recovers_from_failure_before_or_after_commit(
    spark, tables, tmp_path, monkeypatch, committed
):
    feed = StreamFeed(tmp_path, tables(user_profiles=[profile("ann")]), "search_log")
    feed.deliver([search(1, "gout", searched_at=at(0), result_count=0)])
    original_create_text = Location.create_text

    def failing_create_text(location, text):
        if committed:
            original_create_text(location, text)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "create_text", failing_create_text)
        stream_search_history(spark, feed.data, feed.output)

    usage = stream_search_history(spark, feed.data, feed.output)
    assert rows_of(usage) == [(at(0).date(), "condition", 1, 1, 1)]
    assert Catalog(spark, feed.output)["search_history"].count() == 1


def test_late_search_merges_two_sessions(spark, tables, tmp_path):
    feed = StreamFeed(tmp_path, tables(), "search_log")

    def run_sessionization():
        return rows_of(stream_search_sessions(spark, feed.data, feed.output))

    assert run_sessionization() == []
    feed.deliver(
        [
            search(n, "gout", searched_at=at(minute))
            for n, minute in enumerate([10, 70, 100.01])
        ]
    )
    assert len(run_sessionization()) == 3
    feed.deliver([search(9, " GOUT", user="ANN", searched_at=at(40))])
    assert run_sessionization() == [
        ("ann", at(10), at(70), 3, 1),
        ("ann", at(100.01), at(100.01), 1, 1),
    ]


def test_late_event_reassigns_email_to_earliest_claimant(spark, tables, tmp_path):
    feed = StreamFeed(tmp_path, tables(), "user_actions")
    for action_id, user in [(5, "ann"), (2, "bob")]:
        feed.deliver(
            [action(action_id, "save_profile", user, email="desk@example.com")]
        )
        profiles = stream_profile_upserts(spark, feed.data, feed.output)
        assert rows_of(profiles, "user_id") == [(user,)]


def test_profile_reverts_to_previous_email_after_reassignment(spark, tables, tmp_path):
    feed = StreamFeed(tmp_path, tables(), "user_actions")
    home_email = "home@example.com"
    desk_email = "desk@example.com"
    feed.deliver(
        [
            action(4, "save_profile", email=home_email),
            action(5, "save_profile", email=desk_email),
        ]
    )
    assert rows_of(stream_profile_upserts(spark, feed.data, feed.output), "email") == [
        (desk_email,)
    ]
    feed.deliver([action(2, "save_profile", "bob", email=desk_email)])
    profiles = stream_profile_upserts(spark, feed.data, feed.output)
    assert rows_of(profiles, "user_id", "email", "updated_at") == [
        ("ann", home_email, at(4)),
        ("bob", desk_email, at(2)),
    ]


def test_profile_state_scales_with_users_not_updates(spark, tables, tmp_path):
    feed = StreamFeed(tmp_path, tables(), "user_actions")

    def make_profile_update(action_id):
        fields = {"email": "desk@example.com", "display_name": f"name {action_id}"}
        return action(action_id, "save_profile", f"user{action_id % 10}", **fields)

    for action_ids in (range(500), [3, 7, 500]):
        feed.deliver([make_profile_update(action_id) for action_id in action_ids])
        profiles = stream_profile_upserts(spark, feed.data, feed.output)
        assert Catalog(spark, feed.output)["address_claims"].count() == 10
    assert rows_of(profiles, "display_name", "created_at") == [("name 500", at(0))]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tables, tmp_path):
    feed = StreamFeed(tmp_path, tables(), "search_log")
    options = Pace(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_search_sessions, spark, feed.data, feed.output, options
        )
        try:
            for batch_number in (1, 2):
                feed.deliver(
                    [search(batch_number, "gout", searched_at=at(batch_number))]
                )
                while (
                    Catalog(spark, feed.output).version < batch_number
                    and not future.done()
                ):
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows_of(future.result()) == [("ann", at(1), at(2), 2, 1)]


def test_tagging_is_stateless_and_accepts_any_stream(spark, tables, tmp_path):
    input_catalog = Catalog(
        spark, tables(coded_records=[record(1, 1, "A"), record(2, 1, "B")])
    )
    codes = spark.sql("SELECT 7 AS set_id, 'ICD10CM' AS vocabulary_id, 'A' AS code")
    writer = tag_records(input_catalog.stream("coded_records"), codes).writeStream
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start(str(tmp_path / "rows")).awaitTermination()
    assert rows_of(
        spark.read.parquet(str(tmp_path / "rows")), "set_id", "record_id"
    ) == [(7, 1)]


def test_streams_drop_deleted_user_and_still_read_new_files(spark, tables, tmp_path):
    users = [profile("ann"), profile("cy")]
    base_dir = tables(user_profiles=users, user_actions=[action(1, "delete_user")])
    feed = StreamFeed(tmp_path, base_dir, "search_log")
    feed.deliver([search(1, "gout", searched_at=at(1)), search(2, "acne", user="cy")])
    assert rows_of(
        stream_search_sessions(spark, feed.data, feed.output), "user_id"
    ) == [("ann",)]

    accounts.cascade_delete_users(spark, feed.data, feed.data)
    feed.deliver([search(3, "rash", user="cy", searched_at=at(3))])
    assert rows_of(accounts.recent_searches(spark, feed.data), "id") == [(2,), (3,)]
    for output_dir in (feed.output, None):
        assert rows_of(
            stream_search_sessions(spark, feed.data, output_dir), "user_id"
        ) == [("cy",)]


def test_keeps_state_only_for_matched_records_and_rewrites_only_affected_months(
    spark, tables, tmp_path
):
    base_dir = tables(
        concept=[concept(1, vocabulary="ICD10CM", code="A")],
        build_requests=[request(7, [1], build_type="direct")],
    )
    feed = StreamFeed(tmp_path, base_dir, "coded_records")
    unmatched_ids = range(10, 60)
    january, undated, march = (
        record(n, None, "A", day=day) for n, day in enumerate([1, None, 60], 1)
    )
    feed.deliver(
        [january, undated, march, *(record(n, 1, f"B{n}") for n in unmatched_ids)]
    )
    stream_apply_code_sets(spark, feed.data, feed.output)
    paths_before = set(Catalog(spark, feed.output).paths("monthly_counts"))

    feed.deliver([january, undated, {**march, "person_id": 2}])
    counts = stream_apply_code_sets(spark, feed.data, feed.output)
    assert [
        (month.month, record_count) for _, month, record_count in rows_of(counts)
    ] == [(1, 1), (3, 2)]
    catalog = Catalog(spark, feed.output)
    expected_ids = [(1,), (2,), (3,), (3,)]
    assert rows_of(catalog["tagged_records"], "record_id") == expected_ids
    assert (
        rows_of(read_state_keys(spark, feed, "tagged_records"), "record_id")
        == expected_ids
    )
    assert (
        len(paths_before) == 2
        and len(paths_before & set(catalog.paths("monthly_counts"))) == 1
    )


def test_late_cart_edits_are_applied_in_event_time_order(spark, tables, tmp_path):
    feed = StreamFeed(
        tmp_path, tables(concept=[concept(n) for n in (1, 2, 3)]), "user_actions"
    )

    def make_edit(action_id, edit_type, *concept_ids):
        return action(
            action_id, f"cart_{edit_type}", cart_id=7, concept_ids=list(concept_ids)
        )

    steps = [
        ([make_edit(1, "add", 1, 2, 99), make_edit(5, "add", 3, 1, 1)], [1, 2, 3], 2),
        ([make_edit(2, "remove", 1), make_edit(5, "add", 3, 1, 1)], [2, 3, 1, 1], 3),
        ([make_edit(4, "clear"), make_edit(3, "add", 2)], [3, 1, 1], 5),
    ]
    for edits, expected_items, expected_edit_count in steps:
        feed.deliver(edits)
        carts = stream_cart_state(spark, feed.data, feed.output)
        assert rows_of(carts) == [(7, expected_items, expected_edit_count, at(5))]


def make_shuffled_cart_edits(num_edits):
    """Yield (action ID, action type, concept IDs) edits over ten concepts, in random order."""
    rng = random.Random(1)
    action_types = ["cart_add", "cart_remove", "cart_clear"]
    for action_id in rng.sample(range(num_edits), num_edits):
        yield action_id, rng.choices(action_types, [50, 40, 1])[0], rng.choices(
            range(1, 11), k=3
        )


def test_hot_cart_entries_are_compacted_per_task():
    entries = pd.DataFrame(
        [
            (
                7,
                action_type,
                action_id // 3,
                action_id,
                position,
                concept_id,
                int(position == 0),
            )
            for action_id, action_type, concept_ids in make_shuffled_cart_edits(2500)
            for position, concept_id in enumerate([action_id, *concept_ids])
        ],
        columns=[
            "cart_id",
            "action",
            "tick",
            "action_id",
            "place",
            "concept_id",
            "edits",
        ],
    )
    compacted = standing_entries(entries)
    assert len(compacted) < len(entries) / 100 and compacted["edits"].sum() == 2500


def test_hot_cart_state_matches_sequential_replay(spark, tables, tmp_path):
    edits = [
        action(
            action_id,
            action_type,
            minute=action_id // 3,
            cart_id=action_id % 7 // 5,
            concept_ids=concept_ids,
        )
        for action_id, action_type, concept_ids in make_shuffled_cart_edits(600)
    ]
    base_dir = tables(concept=[concept(n) for n in range(1, 10)], user_actions=edits)
    feed = StreamFeed(tmp_path, base_dir, "user_actions")
    feed.deliver(edits[:400])
    feed.deliver(edits[300:])
    carts = stream_cart_state(spark, feed.data, feed.output, Pace(files_per_batch=1))
    assert_matches_oracle(carts.toArrow(), "stream_cart_state", base_dir)


def test_batch_and_streaming_jobs_share_history_table(spark, tables, tmp_path):
    feed = StreamFeed(tmp_path, tables(user_profiles=[profile("ann")]), "search_log")
    jobs = [
        stream_search_history,
        accounts.append_search_history,
        stream_search_history,
    ]
    for search_id, job in enumerate(jobs):
        feed.deliver([search(search_id, "gout")])
        job(spark, feed.data, feed.output)
    assert rows_of(Catalog(spark, feed.output)["search_history"], "id") == [
        (0,),
        (1,),
        (2,),
    ]
