"""Tests that the hybrid join returns the same rows as a regular join and shuffles few of them."""

import pytest

from termloom.operators import lookups, skew
from termloom.operators.bloom import BloomFilter
from termloom.sources.scratch import materialize
from tests.builders import plan_of, rows_of

JOIN_KEYS = ["vocabulary_id", "code"]


@pytest.fixture(scope="module")
def records(splitting_spark):
    """Return records skewed by code: 60% on three hot keys, 10% rare, 30% unmatched or null."""
    code = """CASE WHEN id % 10 < 6 THEN string(id % 3) WHEN id % 10 = 6 THEN string(3 + id % 997)
        WHEN id % 10 < 9 THEN 'unknown ' || id END"""
    df = splitting_spark.range(30_000).selectExpr(
        "id", "'V' AS vocabulary_id", f"{code} AS code"
    )
    return materialize(df)


@pytest.fixture(scope="module")
def codes(splitting_spark):
    """Return a lookup of 1,000 codes, each in two sets, too large to broadcast in this session."""
    df = splitting_spark.range(2000)
    lookup_df = materialize(
        df.selectExpr("id set_id", "'V' vocabulary_id", "string(id DIV 2) code")
    )
    assert not skew.fits_broadcast(lookup_df)
    return lookup_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hybrid_join_matches_regular_join(records, codes, how):
    assert rows_of(lookups.hybrid_join(records, codes, JOIN_KEYS, how)) == rows_of(
        records.join(codes, JOIN_KEYS, how)
    )


@pytest.mark.parametrize("sample_bytes", [2**30, 4000])
def test_only_records_with_rare_keys_are_shuffled(
    records, codes, monkeypatch, sample_bytes
):
    monkeypatch.setattr(lookups, "_SAMPLE_BYTES", sample_bytes)
    join_inputs = lookups.split_join_inputs(records, codes, JOIN_KEYS)
    key_groups = [row.id % 10 for row in join_inputs.shuffled_rows.collect()]
    assert (
        min(key_groups) == 6
        and key_groups.count(6) > 2800
        and len(key_groups) - key_groups.count(6) < 45
    )
    assert join_inputs.staying_rows.count() == 30_000 - len(key_groups)
    assert skew.fits_broadcast(join_inputs.broadcast_table)
    assert "hashpartitioning" not in plan_of(join_inputs.staying_rows)


def test_hot_key_too_large_to_broadcast_is_salted(splitting_spark):
    df = materialize(
        splitting_spark.range(500).selectExpr("id", "'V' vocabulary_id", "'A' code")
    )
    lookup_df = materialize(df.filter("id < 100").withColumnRenamed("id", "set_id"))
    joined_df = lookups.hybrid_join(df, lookup_df, JOIN_KEYS).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 20_000


def test_bloom_filter_has_no_false_negatives_across_key_types_and_drops_nulls(spark):
    bloom = BloomFilter(spark.range(0, 200_000, 10), ["id"], capacity=20_000)
    probe_df = spark.range(-1, 200_000).selectExpr("nullif(int(id), -1) AS id")
    positives = [
        key for key, _ in bloom.flag(probe_df, "passes").filter("passes").collect()
    ]
    assert set(positives) >= set(range(0, 200_000, 10)) and None not in positives
    assert len(positives) < 20_000 + 180_000 / 500
