"""Test that builds reuse stored expansions until invalidated and match a full rebuild."""

import json
from pathlib import Path

import pytest

from termloom import Catalog
from termloom.operators import codesets, expansion
from termloom.plans import codesets as jobs
from termloom.plans.records import apply_code_sets
from termloom.plans.saved_sets import save_code_sets
from tests.builders import (
    StreamFeed,
    ancestor_row,
    concept,
    edge,
    request,
    rows_of,
    source_code,
)
from tests.odd_tables import EdgeCaseTableGenerator
from tests.oracle import assert_matches_oracle


@pytest.fixture
def expanded(monkeypatch) -> list[tuple]:
    """Record each (root, filter) pair expanded through the hierarchy during the test."""
    expansion_keys = []
    original_reach = expansion.Reach

    def spy_reach(roots, vocabulary):
        expansion_keys.extend(
            rows_of(roots.select(*expansion.EXPANSION_KEY).distinct())
        )
        return original_reach(roots, vocabulary)

    monkeypatch.setattr(expansion, "Reach", spy_reach)
    return expansion_keys


@pytest.fixture
def base(tables):
    """Roots 10 and 20 expand to codes 11 and 21. Root 30 has an empty expansion."""
    return tables(
        concept=[*map(concept, (10, 20, 30)), *map(source_code, (11, 21))],
        concept_ancestor=[ancestor_row(root, root, 0) for root in (10, 20, 30)],
        concept_relationship=[edge(11, 10), edge(21, 20)],
        build_requests=[request(1, [10, 30])],
    )


def test_incremental_build_expands_only_new_roots(spark, base, tmp_path, expanded):
    feed = StreamFeed(tmp_path, base, "build_requests")
    feed.deliver([request(1, [10, 30])])
    jobs.build_code_sets(spark, feed.data, feed.output)
    feed.deliver([request(2, [20, 30, 10]), request(3, [10], combo_filter="SINGLE")])
    jobs.build_code_sets(spark, feed.data, feed.output)
    assert expanded == [(10, "ALL"), (30, "ALL"), (10, "SINGLE"), (20, "ALL")]

    input_catalog = Catalog(spark, feed.data)
    rebuilt_df = codesets.build_all(
        input_catalog["build_requests"], input_catalog.vocabulary()
    )
    assert (
        rows_of(Catalog(spark, feed.output)["code_sets"]) == rows_of(rebuilt_df) != []
    )


def test_downstream_jobs_reuse_stored_expansions(
    spark, tmp_path_factory, tmp_path, expanded
):
    data_dir = EdgeCaseTableGenerator(1).write(tmp_path_factory.mktemp("odd"))
    jobs.build_code_sets(spark, data_dir, str(tmp_path))
    expanded.clear()
    for job in (jobs.export_tsv, save_code_sets, apply_code_sets):
        assert_matches_oracle(
            job(spark, data_dir, str(tmp_path)).toArrow(), job.__name__, data_dir
        )
    assert not expanded


def test_attribute_or_policy_change_invalidates_expansions(spark, base, tmp_path):
    feed = StreamFeed(tmp_path, base, "concept_attribute")

    def build_members():
        return rows_of(
            jobs.build_code_set(spark, feed.data, [10]), "child_concept_id", "value"
        )

    jobs.build_code_sets(spark, feed.data, feed.data)
    policy_path = Path(feed.data, "policy.json")
    policy_path.write_text(
        json.dumps({"domain_vocabularies": {"Condition": ["SNOMED"]}})
    )
    assert build_members() == []
    policy_path.write_text("{}")
    assert build_members() == [(11, None)]
    feed.deliver([{"concept_id": 10, "concept_attribute": "grade", "value": "high"}])
    assert build_members() == [(11, "high")]


@pytest.mark.parametrize("stopped", [False, True])
def test_refreshed_expansions_are_reused_only_for_new_vocabulary(
    spark, base, tmp_path, expanded, monkeypatch, stopped
):
    output_dir = str(tmp_path / "output")
    release_dir = tmp_path / "release"
    release_dir.mkdir()
    for name in ("CONCEPT", "CONCEPT_ANCESTOR"):
        (release_dir / f"{name}.csv").write_text("header")
    (release_dir / "CONCEPT_RELATIONSHIP.csv").write_text(
        "header\n21|10|Maps to|19700101|20991231|"
    )
    jobs.build_code_sets(spark, base, output_dir)
    if stopped:
        monkeypatch.setattr(jobs, "_mark_builds", lambda *_: None)
    jobs.refresh_code_sets(spark, base, output_dir, update_dir=str(release_dir))

    expanded.clear()
    new_vocabulary = Catalog.for_update(spark, base, output_dir).vocabulary()
    assert rows_of(codesets.build_one(new_vocabulary, [10]), "child_concept_id") == [
        (11,),
        (21,),
    ]
    assert bool(expanded) == stopped
    old_vocabulary = Catalog(spark, base).vocabulary(Catalog(spark, output_dir))
    assert rows_of(codesets.build_one(old_vocabulary, [10]), "child_concept_id") == [
        (11,)
    ]
