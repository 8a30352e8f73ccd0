"""Tests for product quantization against a brute-force k-means reference."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from termloom.llm.jobs import compress_embeddings
from termloom.llm.vector_codes import Bounds, VectorCodec, compress_vectors
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_quantize(vectors, num_subspaces, num_centroids, num_iterations):
    """Return the codes, squared errors and codebooks. Vectors must be sorted by ID."""
    subvectors = (
        np.array(vectors).reshape(len(vectors), num_subspaces, -1).swapaxes(0, 1)
    )
    codebooks = subvectors[:, :num_centroids].copy()
    for remaining in range(num_iterations, -1, -1):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, centroid in np.ndindex(codebooks.shape[:2]):
            if remaining and len(
                members := subvectors[subspace, codes[subspace] == centroid]
            ):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    return (
        [bytes(code.tolist()) for code in codes.T],
        distances.min(axis=2).sum(axis=0),
        codebooks,
    )


@pytest.mark.parametrize(
    ("spread", "entries", "rounds"),
    [(300, 64, 2), (3, 21, 6), (40, 9, 12), (50, 1, 1), (9, 8, 0)],
)
def test_bound_pruning_matches_brute_force(spark, spread, entries, rounds):
    vectors = np.random.default_rng(spread).integers(-spread, spread, (900, 6)).tolist()
    compressed = compress_vectors(
        table(spark, enumerate(vectors), VECTORS_SCHEMA), 3, entries, rounds
    )
    codes, errors, codebooks = brute_force_quantize(vectors, 3, entries, rounds)
    assert sorted(compressed.rows.collect()) == list(zip(range(900), codes, errors))
    assert np.array_equal(compressed.codebooks, codebooks)


@pytest.mark.parametrize(
    ("least", "spread"), [(-128, 255), (-(2**62), 2**29), (2**62, 0)]
)
def test_packing_is_lossless_at_range_boundaries(spark, least, spread):
    random_vectors = (
        np.random.default_rng(2).integers(least, least + spread + 1, (300, 4)).tolist()
    )
    vectors = [[least] * 4, [least + spread] * 4, *random_vectors]
    compressed = compress_vectors(
        table(spark, enumerate(vectors), VECTORS_SCHEMA), 2, 9, 2
    )
    codes, errors, codebooks = brute_force_quantize(np.array(vectors) - least, 2, 9, 2)
    assert sorted(compressed.rows.collect()) == list(zip(range(302), codes, errors))
    assert np.array_equal(compressed.codebooks, codebooks + least)


def test_small_components_and_bounds_are_packed_compactly():
    codec = VectorCodec(parts=16, width=4, entries=64, rounds=2, least=-60, spread=120)
    packed_vector = codec.pack_points(np.zeros((1, 16, 4), np.int64))
    packed_bounds = codec.pack_bounds([Bounds.unknown(1, 64)] * 16)
    assert (len(packed_vector[0].as_py()), len(packed_bounds[0].as_py())) == (
        64,
        16 * 28,
    )


def test_encode_matches_training_codes_and_decode_matches_reported_error(spark):
    vectors = np.random.default_rng(3).integers(-90, 90, (200, 6)).tolist()
    compressed = compress_vectors(
        table(spark, enumerate(vectors), VECTORS_SCHEMA), 3, 20, 1
    )
    vectors.append([10_000] * 6)
    encoded_df = compressed.encode(
        table(spark, [*enumerate(vectors), (-1, None), (-2, [1, 2, 3])], VECTORS_SCHEMA)
    )
    rows = sorted(encoded_df.withColumn("decoded", compressed.decode("code")).collect())
    assert [row[:3] for row in rows[:-1]] == sorted(compressed.rows.collect())
    residuals = np.array([row.decoded for row in rows]) - vectors
    assert (residuals**2).sum(axis=1).tolist() == [row.error for row in rows]
    assert spark.sql("SELECT binary(NULL) AS code").select(
        compressed.decode("code")
    ).first() == (None,)
    assert compressed.encode(table(spark, [], VECTORS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="64-bit"):
        compressed.encode(table(spark, [(1, [2**40] * 6)], VECTORS_SCHEMA))


def test_later_iterations_compute_fewer_distances(spark):
    vectors = np.random.default_rng(1).integers(-500, 500, (4000, 4)).tolist()
    compressed = compress_vectors(
        table(spark, enumerate(vectors), VECTORS_SCHEMA), parts=2, rounds=8
    )
    first_count, *_, last_count = compressed.distances
    assert first_count >= 4000 * 2 * 64 and last_count < first_count / 8


def test_oscillating_centroid_does_not_trigger_rescan():
    point = np.array([[0]])
    bounds = Bounds.unknown(1, 2)
    history = np.array([[[1], [position]] for position in (10, 5, 10, 5, 10, 5)])
    distance_counts = [
        bounds.assign(point, history[:iteration])[0] for iteration in range(1, 7)
    ]
    # The second centroid's cumulative drift (25) far exceeds the gap, but its net displacement is at most 5.
    assert distance_counts[1:] == [0] * 5 and bounds.lower_round.tolist() == [[0]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (1, [0, 5]),
        (2, [-3, 1]),
        (2, [4, 4]),
        (3, [0, 5]),
        (3, [0, 5]),
        (None, [-8, 0]),
    ]
    invalid_rows = [(0, None), (4, []), (5, [1, None]), (6, [1] * 100_000)]
    df = with_conflicting_columns(
        table(spark, invalid_rows + valid_rows[::-1], VECTORS_SCHEMA)
    )
    df = df.withColumns({name: lit("own") for name in ("code", "entry", "distances")})
    encoded_df = compress_vectors(df, parts=2, entries=2).rows
    ids, vectors = zip(*valid_rows)
    codes, errors, _ = brute_force_quantize(vectors, 2, 2, 2)
    assert collect_multiset(encoded_df, "vec_id", "code", "error") == Counter(
        zip(ids, codes, errors)
    )
    assert collect_multiset(encoded_df, "entry", "distances", "row") == {
        ("own", "own", "own row"): 6
    }
    assert set(CONFLICTING_COLUMN_NAMES) < set(encoded_df.columns)


def test_handles_fewer_vectors_than_centroids_and_empty_input(spark):
    small_result = compress_vectors(
        table(spark, [(7, [1, 2]), (3, [5, 2])], VECTORS_SCHEMA), parts=2
    )
    assert sorted(small_result.rows.collect()) == [(3, b"\0\0", 0), (7, b"\1\0", 0)]
    empty_result = compress_vectors(table(spark, [], VECTORS_SCHEMA))
    assert empty_result.rows.collect() == [] and empty_result.codebooks.size == 0


@pytest.mark.parametrize(
    ("vector", "complaint"), [([1, 2, 3], "equal"), ([0, 2**40], "64-bit")]
)
def test_rejects_indivisible_dimensions_and_int64_overflow(spark, vector, complaint):
    with pytest.raises(ValueError, match=complaint):
        compress_vectors(table(spark, [(1, vector)], VECTORS_SCHEMA), parts=2)


def test_compress_embeddings_matches_brute_force_and_drops_invalid_rows(
    spark, data_root, tmp_path
):
    records = (
        pq.read_table(data_root / "sf0.01" / "embeddings.parquet")
        .sort_by("vec_id")
        .to_pylist()
    )
    rows = [
        (record["vec_id"], record["embedding"], record["label"] or None)
        for record in records
    ]
    invalid_values = (None, float("nan"), float("inf"))
    invalid_rows = [
        (-9, None, 1),
        *((-n - 1, [value] + [0.0] * 63, 1) for n, value in enumerate(invalid_values)),
    ]
    embeddings_df = table(
        spark, rows + invalid_rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    ids, vectors, labels = zip(*rows)
    codes, errors, codebooks = brute_force_quantize(
        np.floor(256 * np.array(vectors)).astype(int), 16, 64, 2
    )
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    assert sorted(compress_embeddings(spark, str(tmp_path)).collect()) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(ids, codes, errors, labels)
    ]
