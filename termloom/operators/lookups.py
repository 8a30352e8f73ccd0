"""Join a very large table to a lookup table too big to broadcast, with minimal shuffling.

Join keys are skewed, so a small subset of the lookup table matches most rows. That subset is
broadcast. A Bloom filter on the remaining keys identifies most unmatched rows, which also skip the
shuffle. Only rows with rare keys are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, lit

from termloom.operators import skew
from termloom.operators.bloom import BloomFilter
from termloom.sources.measures import row_count
from termloom.sources.scratch import largest_input_bytes, materialize, run_all

# Target sample size for finding frequent keys. The sampling fraction is this divided by input size.
_SAMPLE_BYTES = 256 * 1024**2

# At low sampling fractions, keys with fewer occurrences than this may be sampling noise.
_MIN_KEY_OCCURRENCES = 32

# Maximum number of frequent keys, which are ranked in a single task.
_MAX_FREQUENT_KEYS = 100_000


class JoinSplit(NamedTuple):
    """Join inputs split into broadcast and shuffle branches. Rows match only within a branch."""

    staying_rows: DataFrame
    broadcast_table: DataFrame
    shuffled_rows: DataFrame
    shuffled_table: DataFrame
    shuffled_sizes: DataFrame


def hybrid_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a very large DataFrame to a materialized table of any size.

    If the whole table can be broadcast, no rows are shuffled. Otherwise each branch from
    :func:`split_join_inputs` scans ``rows``, which is much cheaper than one full shuffle.
    """
    if rows.isStreaming or skew.fits_broadcast(table):
        return skew.lookup_join(rows, table, keys, how)
    split = split_join_inputs(rows, table, keys)
    broadcast_joined = split.staying_rows.join(
        skew.broadcast_if_fits(split.broadcast_table), list(keys), how
    )
    shuffle_joined = skew.salted_join(
        split.shuffled_rows,
        split.shuffled_table,
        keys,
        how,
        left_sizes=split.shuffled_sizes,
    )
    return broadcast_joined.unionByName(shuffle_joined)


def split_join_inputs(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> JoinSplit:
    """Split the inputs so that the keys saving the most shuffle per lookup row are broadcast."""
    keys, spark = list(keys), rows.sparkSession
    row_counts, lookup_counts = run_all(
        spark,
        lambda: estimate_group_sizes(rows, keys),
        lambda: materialize(
            skew.group_sizes(table, keys).withColumnRenamed("rows", "entries")
        ),
    )
    # Use half the broadcast limit to allow for rows that are wider or compress worse than average.
    broadcast_budget = skew.max_broadcast_rows(table) // 2
    savings_order = [desc(col("rows") / col("entries")), *keys]
    frequent_keys = materialize(
        row_counts.join(lookup_counts.filter(col("entries") <= broadcast_budget), keys)
        .orderBy(*savings_order)
        .limit(_MAX_FREQUENT_KEYS)
        .withColumn("spent", F.sum("entries").over(Window.orderBy(*savings_order)))
        .filter(col("spent") <= broadcast_budget)
        .select(*keys, lit(True).alias("_frequent"))
    )
    frequent_keys = skew.broadcast_if_fits(frequent_keys)
    broadcast_table, rare_key_filter = run_all(
        spark,
        lambda: materialize(table.join(frequent_keys, keys, "left_semi")),
        lambda: BloomFilter(
            lookup_counts.join(frequent_keys, keys, "left_anti"),
            keys,
            row_count(lookup_counts),
        ),
    )
    flagged = rare_key_filter.flag(rows, "_rare").join(frequent_keys, keys, "left")
    needs_shuffle = expr("_rare AND _frequent IS NULL")
    return JoinSplit(
        flagged.filter(~needs_shuffle).select(*rows.columns),
        broadcast_table,
        flagged.filter(needs_shuffle).select(*rows.columns),
        table.join(frequent_keys, keys, "left_anti"),
        row_counts.join(frequent_keys, keys, "left_anti"),
    )


def estimate_group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the row count of each frequent key. Estimates affect the plan, never the result."""
    fraction = min(_SAMPLE_BYTES / max(largest_input_bytes(rows), 1), 1.0)
    sample = rows.select(*keys).dropna().sample(fraction, seed=0)
    frequent_keys = skew.group_sizes(sample, keys).filter(
        col("rows") >= _MIN_KEY_OCCURRENCES * (1 - fraction)
    )
    return materialize(frequent_keys.withColumn("rows", ceil(col("rows") / fraction)))


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in a materialized table, without shuffling them.

    Uses a Bloom filter, so a few false positives may remain.
    """
    flagged = BloomFilter(table, keys, row_count(table)).flag(rows, "_likely")
    return flagged.filter("_likely").drop("_likely")


def filter_by_keys(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply an exact semi-join if the table can be broadcast, else :func:`prefilter_by_keys`."""
    if not skew.fits_broadcast(table):
        return prefilter_by_keys(rows, table, keys)
    return rows.join(broadcast(table.select(*keys)), list(keys), "left_semi").select(
        rows.columns
    )
