"""Aggregate the rows of each group into large strings and lists.

Adjacent entries are sorted and concatenated in parallel into *runs* of bounded length. The runs are
then ordered as *chunks*, which a file sink can write in any number. A result is aggregated into a
single value only when required, and only after its size is known.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    format_string,
    lit,
    octet_length,
    row_number,
    sort_array,
    when,
)

from termloom.operators.skew import concat_ordered
from termloom.sources.measures import get_write_metrics, row_count
from termloom.sources.scratch import materialize

# A task holds several copies of a value in memory while building and writing it.
MAX_VALUE_BYTES = "spark.termloom.maxValueBytes"
_DEFAULT_MAX_VALUE_BYTES = 128 * 1024**2

# Approximate size at which output rolls over to a new file, written by another task.
FILE_BYTES = "spark.termloom.fileBytes"
_DEFAULT_FILE_BYTES = 1024**3

_ENTRIES_PER_RUN = 10_000

# Overhead per list element, in addition to its text.
_ELEMENT_BYTES = 16

_MAX_REPORTED_GROUPS = 5


class ValueTooLarge(ValueError):
    """Raised when a value would exceed ``maxValueBytes``. The message names it and gives a fix."""


class JsonArrays(NamedTuple):
    """JSON arrays, split by whether they fit in a single value."""

    values: DataFrame
    """One row per group with its ``items`` and either its ``text`` or the ``flaw`` 'too_large'."""
    overflow: DataFrame | None
    """Chunks of the oversized arrays, if any."""


def build_sorted_runs(
    rows: DataFrame, keys: Sequence[str], entry: Column | str, separator: str
) -> DataFrame:
    """Aggregate each group's ``position`` ranges into ``text``, ``items``, ``first_position``."""
    run_id = expr(f"position DIV {_ENTRIES_PER_RUN} AS _run")
    runs = rows.groupBy(*keys, run_id).agg(
        concat_ordered(entry, "position", separator).alias("text"),
        count("*").alias("items"),
        F.min("position").alias("first_position"),
    )
    return runs.drop("_run")


def with_byte_sizes(df: DataFrame, overhead: int = 0) -> DataFrame:
    """Add a ``bytes`` column with the size of ``text`` plus ``overhead``, and materialize."""
    size = coalesce(octet_length("text"), lit(0)) + overhead
    return materialize(df.withColumn("bytes", size), bytes=F.sum("bytes"))


def build_ordered_chunks(
    runs: DataFrame, keys: Sequence[str], prefix: Column, separator: str, suffix: str
) -> DataFrame:
    """Convert runs from :func:`with_byte_sizes` into ordered chunks.

    Returns the first key, a 1-based ``piece``, ``offset`` and ``text``. Additional keys split the
    text into sections, ordered by their first entry. A section's ``prefix`` may reference its keys,
    its ``section_items`` and its first ``piece``. Ordering uses one small metadata row per run, so
    a group's text is never shuffled into a single task.
    """
    key = keys[0]
    section_window = Window.partitionBy(*keys)
    chunk_window = Window.partitionBy(key).orderBy("section_start", "first_position")
    layout = (
        runs.drop("text")
        .repartition(key)
        .select(
            key,
            "first_position",
            "bytes",
            F.min("first_position").over(section_window).alias("section_start"),
            F.max("first_position").over(section_window).alias("last_start"),
            F.sum("items").over(section_window).alias("section_items"),
        )
        .withColumn("piece", row_number().over(chunk_window))
        .withColumn("offset", F.sum("bytes").over(chunk_window) - col("bytes"))
    )
    text = concat(
        when(expr("first_position = section_start"), prefix).otherwise(separator),
        "text",
        when(expr("first_position = last_start"), suffix).otherwise(""),
    )
    joined_df = runs.join(layout, [key, "first_position"])
    return joined_df.select(key, "piece", "offset", text.alias("text"))


def assign_file_paths(chunks: DataFrame, name: Column) -> DataFrame:
    """Assign each chunk a ``path``: ``name``, then ``name.00001`` and so on for large output.

    Concatenating the files in name order reproduces the text exactly.
    """
    file_bytes = int(chunks.sparkSession.conf.get(FILE_BYTES, str(_DEFAULT_FILE_BYTES)))
    file_idx = expr(f"offset DIV {file_bytes}")
    suffix = when(file_idx > 0, format_string(".%05d", file_idx)).otherwise("")
    return chunks.withColumn("path", concat(name, suffix)).drop("offset")


def file_sizes(files: DataFrame, *keys: str) -> DataFrame:
    """Return the total ``bytes`` for each ``path`` from :func:`assign_file_paths`."""
    return files.groupBy(*keys, "path").agg(F.sum(octet_length("text")).alias("bytes"))


def concat_chunks(chunks: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Concatenate each group's chunks into one value. Call :func:`check_value_sizes` first."""
    return chunks.groupBy(*keys).agg(concat_ordered("text", "piece", "").alias(name))


def check_value_sizes(
    df: DataFrame, keys: Sequence[str], label: str, hint: str
) -> None:
    """Raise :class:`ValueTooLarge` if a group from :func:`with_byte_sizes` exceeds the limit."""
    if (oversized_groups := _find_oversized_groups(df, keys)) is None:
        return
    details = [
        ", ".join(f"{key} {row[key]!r}" for key in keys) + f" ({row.bytes} bytes)"
        for row in oversized_groups.orderBy(*keys).take(_MAX_REPORTED_GROUPS)
    ]
    if num_omitted := row_count(oversized_groups) - len(details):
        details.append(f"{num_omitted} more")
    raise ValueTooLarge(
        f"{label} exceeds {MAX_VALUE_BYTES} for {'; '.join(details)}: {hint}"
    )


def collect_distinct_lists(
    rows: DataFrame, keys: Sequence[str], text: Column, name: str, hint: str
) -> DataFrame:
    """Collect sorted, distinct, non-null strings per group. May raise :class:`ValueTooLarge`."""
    distinct_df = with_byte_sizes(
        rows.select(*keys, text.alias("text")).distinct(), _ELEMENT_BYTES
    )
    check_value_sizes(distinct_df, keys, f"the list {name}", hint)
    return distinct_df.groupBy(*keys).agg(sort_array(collect_list("text")).alias(name))


def build_json_arrays(runs: DataFrame, key: str) -> JsonArrays:
    """Combine runs of comma-separated JSON values into one JSON array per group."""
    runs = with_byte_sizes(runs)
    oversized_groups = _find_oversized_groups(runs, [key])
    overflow = None
    inline_runs = (
        runs
        if oversized_groups is None
        else runs.join(oversized_groups, key, "left_anti")
    )
    text = concat(lit("["), concat_ordered("text", "first_position", ","), lit("]"))
    item_count = F.sum("items").alias("items")
    null_string = lit(None).cast("string")
    values = inline_runs.groupBy(key).agg(
        item_count, text.alias("text"), null_string.alias("flaw")
    )
    if oversized_groups is not None:
        overflow_runs = runs.join(oversized_groups, key, "left_semi")
        values = values.union(
            overflow_runs.groupBy(key).agg(item_count, null_string, lit("too_large"))
        )
        overflow = build_ordered_chunks(overflow_runs, [key], lit("["), ",", "]")
    return JsonArrays(values, overflow)


def _find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    limit = int(
        df.sparkSession.conf.get(MAX_VALUE_BYTES, str(_DEFAULT_MAX_VALUE_BYTES))
    )
    if (get_write_metrics(df)["bytes"] or 0) <= limit:
        return None
    totals = df.groupBy(*keys).agg(F.sum("bytes").alias("bytes"))
    oversized_groups = materialize(totals.filter(col("bytes") > limit))
    return oversized_groups if row_count(oversized_groups) else None
