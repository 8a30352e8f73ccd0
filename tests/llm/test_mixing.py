"""Check water-filling against hand-computed allocations, and sample sizes against their targets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from termloom.llm.jobs import mix_sources
from termloom.llm.mixing import Mixture, mix_documents, plan_mix
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, split_words

CYCLIC_MIXTURE = Mixture((3, 1, 2), epochs=1.5, max_epochs=2)


def make_sized_document(doc_id, num_words, source):
    return doc_id, "word " * num_words, None, source


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of the 600-word budget, "B" is capped immediately and null after one redistribution, leaving 360.
    rows = [
        make_sized_document(1, 10, "B"),
        make_sized_document(2, 140, "a"),
        make_sized_document(3, 140, "é"),
        make_sized_document(4, 110, None),
    ]
    targets = {
        row.source: row.target
        for row in plan_mix(documents(spark, rows), CYCLIC_MIXTURE).collect()
    }
    assert targets == pytest.approx({"B": 20, "a": 120, "é": 240, None: 220})


def test_each_source_is_within_half_a_document_of_target(splitting_spark):
    rng = random.Random(8)
    rows = [
        make_sized_document(i, rng.randint(0, 40), rng.choice("aaaabcde"))
        for i in range(600)
    ]
    rows += [make_sized_document(7, 10, "copies")] * 300 + [
        make_sized_document(None, 6, None)
    ] * 100
    docs = documents(splitting_spark, rows)
    plan = plan_mix(docs, CYCLIC_MIXTURE).collect()
    sampled_words = Counter()
    for row in plan:
        assert row.taken == row.size * row.copies and row.copies <= 2
        assert row.copies - row.target // row.source_size in (0, 1)
        sampled_words[row.source, row.target] += row.taken
    assert len(plan) == len(rows)
    assert all(
        abs(num_words - target) <= 20
        for (_, target), num_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(r.size for r in plan)
    )

    mixed_df = mix_documents(docs.repartition(3), CYCLIC_MIXTURE)
    expected = Counter(
        (r.doc_id, r.source, "own size") for r in plan for _ in range(r.copies)
    )
    assert (
        mixed_df.columns == docs.columns
        and collect_multiset(mixed_df, "doc_id", "source", "size") == expected
    )


def test_handles_named_weights_edge_case_rows_and_budget_above_caps(spark):
    rows = [
        *EDGE_CASE_ROWS,
        make_sized_document(1, 5, "unnamed"),
        make_sized_document(2, 0, "blank"),
    ]
    plan = plan_mix(
        documents(spark, rows), Mixture({None: 1, "blank": 5}, epochs=9, max_epochs=3)
    )
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, size, 3 * size) for doc_id, size in sizes] + [
        (1, 5, 0),
        (2, 0, 0),
    ]
    assert collect_multiset(plan, "doc_id", "size", "taken") == Counter(expected)


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), CYCLIC_MIXTURE).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture((1, -1))


def test_job_matches_sequential_water_filling(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    pending_weights = dict(zip(sorted(sizes), cycle([3, 1, 2])))
    targets = {}
    while pending_weights:
        source = min(
            pending_weights,
            key=lambda name: Fraction(sizes[name], pending_weights[name]),
        )
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(targets.values())
        targets[source] = min(
            remaining_budget * pending_weights[source] / sum(pending_weights.values()),
            2 * sizes[source],
        )
        del pending_weights[source]

    plan = mix_sources(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row[:2] for row in plan) == sorted(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(float(target)) and row.copies <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
