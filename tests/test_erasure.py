"""Test that deleting a saved set or its owner cascades to data derived from the set."""

import json
import shutil
from pathlib import Path

import pytest

from termloom import Catalog
from termloom.plans import accounts, records, saved_sets
from tests import builders
from tests.builders import (
    StreamFeed,
    action,
    concept,
    profile,
    record,
    rows_of,
    saved_set,
)

SET_IDS = range(24)
DERIVED_TABLES = ("cohorts", "rebuilt_code_sets", "migrated_code_sets", "reports")


@pytest.fixture(scope="module")
def worked_out(spark, tmp_path_factory):
    """Write input and derived tables and return their directories. User n owns sets 2n, 2n + 1."""
    member = {
        "hierarchy_concept_id": 1,
        "concept_name": "",
        "root_term": "",
        "vocabulary_id": "V",
    }
    input_dir = builders.write_tables(
        tmp_path_factory.mktemp("tables"),
        concept=[concept(1)],
        coded_records=[record(1, 5, "c1", "SNOMED")],
        user_profiles=[profile(f"user{n}") for n in range(12)],
        saved_code_sets=[
            saved_set(n, json.dumps([member]), f"USER{n // 2}") for n in SET_IDS
        ],
    )
    output_dir = str(tmp_path_factory.mktemp("output"))
    records.code_set_cohorts(spark, input_dir, output_dir)
    saved_sets.rebuild_saved_sets(spark, input_dir, output_dir)
    saved_sets.migrate_saved_sets(spark, input_dir, output_dir)
    saved_sets.write_saved_reports(spark, input_dir, output_dir)
    return input_dir, output_dir


@pytest.fixture
def feed(worked_out, tmp_path):
    input_dir, output_dir = worked_out
    feed = StreamFeed(tmp_path, input_dir, "user_actions")
    shutil.copytree(output_dir, feed.output)
    owner_delete, non_owner_delete = (
        action(n, "delete_set", "user4", set_id=n) for n in (9, 10)
    )
    feed.deliver([action(1, "delete_user", "User3"), owner_delete, non_owner_delete])
    return feed


@pytest.mark.parametrize(
    ("job", "gone"),
    [
        (accounts.cascade_delete_users, [6, 7]),
        (saved_sets.delete_code_sets, [9]),
        (accounts.maintain_accounts, [6, 7, 9]),
    ],
)
def test_deletion_removes_derived_rows_and_lists_withdrawn_files_once(
    spark, feed, job, gone
):
    old_paths = set(Catalog(spark, feed.output).paths("cohorts"))
    for _ in range(2):
        job(spark, feed.data, feed.output)
    catalog = Catalog(spark, feed.output)
    for name in DERIVED_TABLES:
        assert rows_of(catalog[name], "id") == [
            (n,) for n in SET_IDS if n not in gone
        ], name
    assert (
        1
        <= len(old_paths - set(catalog.paths("cohorts")))
        <= len(gone)
        < len(old_paths)
    )
    files = [Path(path) for (path,) in rows_of(catalog["withdrawn_files"])]
    assert [file.name for file in files if file.exists()] == [
        f"{n}_set.txt" for n in gone
    ]


def test_rerun_does_not_restore_deleted_sets(spark, feed):
    saved_sets.delete_code_sets(spark, feed.data, feed.output)
    for job in (records.code_set_cohorts, saved_sets.write_saved_reports):
        assert rows_of(job(spark, feed.data, feed.output), "id") == [
            (n,) for n in SET_IDS if n != 9
        ]
