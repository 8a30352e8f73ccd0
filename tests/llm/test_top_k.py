"""Tests for top-k search against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest

from termloom.llm.sorted_lists import SortedLists
from termloom.llm.top_k import Tiles, quantize, top_k_search
from tests.llm.corpora import collect_multiset, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(queries, candidates, k):
    results = Counter()
    for query_id, query in queries:
        scores = [
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        results.update(
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        )
    return results


@pytest.mark.parametrize(
    "spread", [1, 100, 2**29, 2**40], ids=["ties", "plain", "wide", "huge"]
)
def test_top_k_matches_brute_force(spark, spread):
    vectors = (
        np.random.default_rng(spread).integers(-spread, spread + 1, (300, 6)).tolist()
    )
    vectors[100:200] = [vectors[0]] * 100
    rows = list(enumerate(vectors))
    result_df = top_k_search(
        table(spark, rows[::3], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        5,
        64,
    )
    assert collect_multiset(result_df) == brute_force_top_k(rows[::3], rows, 5)


def test_scan_terminates_early_when_top_scores_are_well_separated():
    vectors = np.random.default_rng(0).integers(-9, 10, (1000, 8)).astype(float)
    vectors[:3] += 100
    candidate_mask = np.ones((1, 1000), bool)
    num_skipped = SortedLists(vectors).narrow(np.ones((1, 8)), candidate_mask, k=3)
    assert num_skipped >= 500 and np.flatnonzero(candidate_mask).tolist() == [0, 1, 2]


def test_dense_scan_terminates_per_query_and_earlier_with_lower_bound():
    rng = np.random.default_rng(0)
    queries, vectors, other_vectors = (
        np.floor(rng.normal(0, 32, (n, 64))) for n in (99, 2000, 40000)
    )
    scores, scan_fractions = queries @ vectors.T, []
    for lower_bounds in (
        np.full(99, -np.inf),
        np.sort(queries @ other_vectors.T)[:, -5],
    ):
        candidate_mask = np.ones(scores.shape, bool)
        scan_fractions.append(
            1
            - SortedLists(vectors).narrow(queries, candidate_mask, 5, lower_bounds)
            / 2000
        )
        assert candidate_mask[
            scores >= np.maximum(np.sort(scores)[:, -5], lower_bounds)[:, None]
        ].all()
    assert (
        len(set(scan_fractions[0])) > 1
        and scan_fractions[0].mean() < 0.95
        and scan_fractions[1].mean() < 0.7
    )


def test_search_prunes_blocks_of_low_norm_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1, (1600, 6)) * 2 ** rng.uniform(1, 12, (1600, 1))
    rows = list(enumerate(vectors.astype(int).tolist()))
    query_rows = [*rows[::40], (-1, [0] * 6)]
    queries_df = table(spark, query_rows, VECTORS_SCHEMA)
    candidates_df = table(spark, rows, VECTORS_SCHEMA)
    assert collect_multiset(
        top_k_search(queries_df, candidates_df, 5, 50)
    ) == brute_force_top_k(query_rows, rows, 5)

    tiles = Tiles(queries_df, candidates_df, 5, 50)
    second_pass_df = tiles.later_visits(tiles.best(tiles.search(tiles.first_visits())))
    assert 0 < second_pass_df.count() < tiles.first_visits().count()


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (-4, [-1, 0, 7])]
    df = with_conflicting_columns(
        table(
            spark, [*valid_rows, (None, [1]), (5, None), (6, [1, None])], VECTORS_SCHEMA
        )
    )
    assert collect_multiset(top_k_search(df, df, 9)) == brute_force_top_k(
        valid_rows, valid_rows, 9
    )
    assert top_k_search(df, df.limit(0), 1).collect() == []
    assert top_k_search(df.limit(0), df, 1).collect() == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.999, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    df = table(spark, [(vector,) for vector in vectors], "embedding ARRAY<FLOAT>")
    quantized = [row[0] for row in df.select(quantize("embedding", 256)).collect()]
    assert quantized == [[255, -1], None, None, None, None, []]
