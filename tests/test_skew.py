"""Test that skew-aware operators match Spark's built-ins and distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc_nulls_last, expr, spark_partition_id

from termloom.operators import skew
from tests.builders import rows_of


@pytest.fixture
def skewed(splitting_spark):
    """Return a DataFrame where half of the rows have key 0 and a few have a null key."""
    return splitting_spark.range(30_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 99 THEN 1 + id % 2001 END AS key",
        "if(id % 11 = 0, NULL, string(hash(id) % 50)) AS label",
        "id",
    )


def max_hot_key_share(df, hot_key_filter="key = 0"):
    """Return the largest fraction of the hot key's rows in any one partition."""
    hot_rows = (
        df.withColumn("task", spark_partition_id()).filter(hot_key_filter).collect()
    )
    return max(Counter(row.task for row in hot_rows).values()) / len(hot_rows)


def test_number_rows_matches_window_row_number(skewed):
    order_by = [desc_nulls_last("label"), "id"]
    numbered_df = skew.number_rows(skewed, ["key"], order_by)
    window_df = skewed.withColumn("position", skew.row_number_in(["key"], order_by))
    assert rows_of(numbered_df) == rows_of(window_df)
    assert max_hot_key_share(window_df) == 1 and max_hot_key_share(numbered_df) < 0.4


def test_top_n_above_spark_limit_pushdown_threshold(skewed):
    top_df = skew.top_n_per_group(skewed, ["key"], ["id"], 1500).filter("key = 0")
    assert rows_of(top_df, "position", "id") == [(n + 1, 2 * n) for n in range(1500)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_matches_unsalted_join(splitting_spark, skewed, how, hot_side):
    uniform_df = splitting_spark.range(3000).selectExpr(
        "id DIV 3 AS key", "id AS other"
    )
    left, right = (skewed, uniform_df) if hot_side == "left" else (uniform_df, skewed)
    joined_df = skew.salted_join(left, right, ["key"], how)
    assert rows_of(joined_df) == rows_of(left.join(right, "key", how))
    if (how, hot_side) != ("left", "right"):
        assert max_hot_key_share(joined_df) < 0.4


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_unmatched_hot_key(splitting_spark, skewed, hot_key):
    left = skewed.withColumn("key", expr(f"if(key = 0, {hot_key}, key)"))
    right = splitting_spark.range(3000).selectExpr(
        "nullif(id DIV 30, 0) AS key", "id AS other"
    )
    joined_df = skew.salted_join(left, right, ["key"], "left")
    assert rows_of(joined_df) == rows_of(left.join(right, "key", "left"))
    assert max_hot_key_share(joined_df, f"key <=> {hot_key}") < 0.4


def test_high_fanout_join_of_small_inputs_is_distributed_by_default(spark):
    session = spark.newSession()
    left = session.range(3000, numPartitions=1).selectExpr("id DIV 3000 AS key", "id")
    right = session.range(1000, numPartitions=1).selectExpr(
        "id DIV 1000 AS key", "id AS other"
    )
    joined_df = skew.salted_join(left, right, ["key"])
    for df in (joined_df, skew.number_rows(joined_df, ["key"], ["id", "other"])):
        partition_counts = (
            df.groupBy(spark_partition_id()).agg(count_if(F.hash("*") != 0)).collect()
        )
        assert max(count for _, count in partition_counts) < 1_000_000


def test_all_hot_keys_are_split_at_high_cardinality(splitting_spark):
    df = splitting_spark.range(30_000).selectExpr("nullif(id % 1500, 0) AS key")
    regular_df, hot_df = skew.split_hot_groups(df, skew.group_sizes(df, ["key"]))
    assert (regular_df.count(), hot_df.count()) == (0, 30_000)
