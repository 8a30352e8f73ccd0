"""Skew-aware row numbering and joins.

Aggregates and top-k windows are reduced map-side, and adaptive query execution (AQE) splits the
skewed partitions of a plain lookup join. This module covers what Spark does not: a window sends a
whole group to one task, and a many-to-many join can have skewed output without skewed inputs.
A key is hot based on the number of rows it would send to one task, regardless of total input size.
Detecting hot keys costs an extra pass, unless row counts from earlier writes rule them out.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    named_struct,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from termloom.sources.measures import get_write_metrics, row_count
from termloom.sources.scratch import largest_input_bytes, materialize

ROWS_PER_TASK = "spark.termloom.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 200_000

# Maximum number of hot keys inlined in the query plan. Longer lists are materialized as a table.
_MAX_LISTED_KEYS = 1000

# Largest window group limit that Spark pushes down to the map side of the shuffle.
_MAX_PUSHDOWN_LIMIT = 1000

# Salt buckets are hash-partitioned, so many are needed per task to balance the load.
_SLICES_PER_TASK = 16

# A join's hash table, broadcast or not, may hold up to this many tasks' worth of rows.
_MAX_HASHED_TASKS = 5
_MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# A table with fewer bytes per core may have too few splits or row groups to use every core.
_BYTES_PER_CORE = 16 * 1024 * 1024

Order = Sequence[Column | str]


def get_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows that a single task may process for one key."""
    return int(df.sparkSession.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    ``keys`` are expected to be unique.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        largest_input_bytes(df) >= num_cores * _BYTES_PER_CORE
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores, *keys)


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count per key in a ``rows`` column."""
    return df.groupBy(*keys).agg(count("*").alias("rows"))


def split_hot_groups(
    df: DataFrame, sizes: DataFrame, at_most: float = math.inf
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows, or ``None`` for the latter if no key is hot.

    ``sizes`` has the key columns and each group's ``rows`` count, which may be an upper bound.
    ``at_most`` is a known upper bound on the size of any group.
    """
    hot_keys = _find_hot_keys(sizes, at_most)
    if hot_keys is None:
        return df, None
    keys = sizes.drop("rows").columns
    return _null_safe_join(df, hot_keys, keys, "left_anti"), _null_safe_join(
        df, hot_keys, keys, "left_semi"
    )


def row_number_in(keys: Sequence[str], order_by: Order) -> Column:
    """Return a plain ``row_number`` window expression, for groups known to be small."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1."""
    if limit > _MAX_PUSHDOWN_LIMIT:
        numbered = number_rows(df, keys, order_by, output_column)
    else:
        numbered = df.withColumn(output_column, row_number_in(keys, order_by))
    return numbered.filter(f"{output_column} <= {limit}")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_column: str = "position",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, without sending a hot group to a single task.

    ``df`` is materialized to compute its group sizes, unless precomputed ``sizes`` are passed.
    """
    if sizes is None:
        df = materialize(df)
        sizes = group_sizes(df, keys)
    regular_rows, hot_rows = split_hot_groups(df, sizes, _get_measured_row_count(df))
    numbered = regular_rows.withColumn(output_column, row_number_in(keys, order_by))
    if hot_rows is None:
        return numbered
    return numbered.unionByName(
        number_rows_distributed(hot_rows, keys, order_by, output_column)
    )


def number_rows_distributed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_column: str = "position",
    sql_type: str = "int",
) -> DataFrame:
    """Number the rows of hot groups using a range-partitioned sort and per-partition offsets.

    If ``keys`` is empty, the whole table is one group.
    """
    # Range bounds are sampled, so materialize to keep the partitioning stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = materialize(
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("rows"), F.max("_serial").alias("_last_serial"))
        .select(*keys, "_slice", (running_count - col("_last_serial")).alias("_shift"))
    )
    return _null_safe_join(
        partitioned, broadcast_if_fits(offsets), [*keys, "_slice"]
    ).select(*df.columns, expr("_serial + _shift").cast(sql_type).alias(output_column))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_sizes: DataFrame | None = None,
    strategy: str = "merge",
    left_sizes: DataFrame | None = None,
    at_most: float = math.inf,
) -> DataFrame:
    """Run an inner or left equi-join, salting the keys whose output is too large for one task.

    For each hot key, the larger side is split into salt buckets and the smaller side is replicated
    to every bucket. Both sides are counted first, so materialize any that are expensive to compute,
    or pass their :func:`group_sizes`, which may be estimates. ``strategy`` is the join hint for the
    salted right side, and ``at_most`` is a known upper bound on the output rows per key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt a {how} join")
    keys = list(keys)
    if left_sizes is None:
        left_sizes = left.selectExpr(*keys, "1 AS rows")
    if right_sizes is None:
        right_sizes = right.selectExpr(*keys, "1 AS rows")
    # Unmatched keys, including nulls, are still shuffled, so they can be hot too.
    hot_keys = _find_hot_keys(
        left_sizes.selectExpr(*keys, "rows AS _left", "0 AS _right")
        .union(right_sizes.selectExpr(*keys, "0", "rows"))
        .groupBy(*keys)
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
        .withColumn("rows", expr("double(greatest(_left, 1)) * greatest(_right, 1)")),
        min(at_most, _get_measured_row_count(left) * _get_measured_row_count(right)),
    )
    if hot_keys is None:
        return left.join(right, keys, how)

    # Always split the outer side: replicating it would emit an unmatched row per empty bucket.
    split_left = "_left > 0" if how == "left" else "_left >= _right"
    num_tasks = f"least(ceil(rows / {get_rows_per_task(left)}), {_get_shuffle_partitions(left)})"
    salt_plan = hot_keys.selectExpr(
        *keys,
        f"{split_left} AS _cut_left",
        f"least({_SLICES_PER_TASK} * {num_tasks}, if({split_left}, _left, _right)) AS _slices",
    )

    def add_salt(df: DataFrame, is_split: Column) -> DataFrame:
        # Derive the salt from row content only, so that it is deterministic across task retries.
        row_bucket = array(pmod(xxhash64(*df.columns), "_slices"))
        all_buckets = expr("sequence(0L, coalesce(_slices, 1) - 1)")
        salt = explode(when(is_split, row_bucket).otherwise(all_buckets))
        salted = _null_safe_join(df, salt_plan, keys, "left").select(
            *df.columns, salt.alias("_salt")
        )
        # Set the partition count, or AQE would coalesce small partitions regardless of join output.
        return salted.repartition(_get_shuffle_partitions(df), *keys, "_salt")

    left = add_salt(left, col("_cut_left"))
    right = add_salt(right, ~col("_cut_left"))
    # Avoid a broadcast join, which would leave each key's work in the few tasks that scan its rows.
    return left.join(right.hint(strategy), [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a stored table is within the broadcast limits on rows and compressed bytes."""
    return largest_input_bytes(table) <= _MAX_BROADCAST_BYTES and _fits_memory(
        table, row_count(table)
    )


def broadcast_if_fits(table: DataFrame) -> DataFrame:
    return broadcast(table) if fits_broadcast(table) else table


def max_broadcast_rows(table: DataFrame) -> int:
    """Estimate how many rows of a stored table fit in one broadcast, from its average row size."""
    max_rows_by_size = (
        row_count(table) * _MAX_BROADCAST_BYTES // max(largest_input_bytes(table), 1)
    )
    return min(max_rows_by_size, _MAX_HASHED_TASKS * get_rows_per_task(table))


def lookup_join(
    df: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large or streaming DataFrame to a stored lookup table.

    The table is broadcast if it fits, which avoids shuffling ``df``. Otherwise hot keys are salted.
    """
    if df.isStreaming:
        return df.join(lookup_table, list(keys), how)
    if fits_broadcast(lookup_table):
        return df.join(broadcast(lookup_table), list(keys), how)
    # If each partition of the table fits in memory, a shuffle hash join avoids the sort.
    use_hash_join = _fits_memory(
        lookup_table, row_count(lookup_table) / _get_shuffle_partitions(lookup_table)
    )
    return salted_join(
        df,
        lookup_table,
        keys,
        how,
        strategy="shuffle_hash" if use_hash_join else "merge",
    )


def concat_ordered(
    text: Column | str, order_by: Column | str, separator: str
) -> Column:
    """Return an aggregate that concatenates a small group's non-null strings in the given order."""
    pairs = collect_list(named_struct(lit("order"), order_by, lit("text"), text))
    return array_join(sort_array(pairs)["text"], separator)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_memory(df: DataFrame, num_rows: float) -> bool:
    return num_rows <= _MAX_HASHED_TASKS * get_rows_per_task(df)


def _get_measured_row_count(df: DataFrame) -> float:
    return get_write_metrics(df).get("rows", math.inf) or 1


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(sizes: DataFrame, at_most: float) -> DataFrame | None:
    """Return keys over the per-task row limit, with a broadcast hint if they fit, or ``None``."""
    if at_most <= get_rows_per_task(sizes):
        return None
    hot_keys = sizes.filter(col("rows") > get_rows_per_task(sizes))
    collected = hot_keys.limit(_MAX_LISTED_KEYS + 1).toArrow()
    if len(collected) > _MAX_LISTED_KEYS:
        return broadcast_if_fits(materialize(hot_keys))
    return (
        broadcast(hot_keys.sparkSession.createDataFrame(collected, hot_keys.schema))
        if len(collected)
        else None
    )
