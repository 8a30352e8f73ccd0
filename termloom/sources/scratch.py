"""Intermediate tables in the cluster's shared checkpoint folder.

Lineage is truncated by writing Parquet and reading it back. Unlike cached blocks, these tables
survive executor loss, and Spark knows their actual size when it picks a join strategy. They are
removed when the application ends, or earlier by a :func:`scratch_scope`.
"""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from termloom.sources.files import Location, OwnedFolder
from termloom.sources.measures import write_with_metrics

# Small row groups let many tasks read one task's output in parallel. Size checks start at the
# first row, since a single row can be several megabytes.
_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, OwnedFolder] = {}


def shared_folder(spark: SparkSession) -> Location:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode has no separate executors, so every task can access the local temp directory.
    return Location(spark, sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def application_folder(spark: SparkSession) -> OwnedFolder:
    """This application's own folder in ``spark.checkpoint.dir``, which goes when it ends."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = OwnedFolder(shared_folder(spark), f"termloom-{app_id}")
        folder.remove_on_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables written inside the block when it exits.

    DataFrames created in the block must not be used afterwards unless they read committed tables.
    """
    folder = OwnedFolder(application_folder(spark), "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique temporary path that is cleaned up with the intermediate tables."""
    return OwnedFolder(_scope.get() or application_folder(spark), prefix)


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    tight: bool = False,
    **metrics: Column,
) -> DataFrame:
    """Write ``df`` to an intermediate table and read it back, using ``spark`` if given.

    Use this for results that are read twice, and for join inputs produced by an aggregate or a
    large explode. Spark then broadcasts based on actual size instead of a poor estimate, and can
    split skewed join partitions, which it does not do directly after an aggregate.
    The row count and the aggregates in ``metrics`` are available via :func:`get_write_metrics`.
    ``tight`` uses slower, stronger compression, for tables that are large relative to job input.
    """
    spark = spark or df.sparkSession
    table_folder = scratch_folder(spark, "table")
    options = _WRITE_OPTIONS | ({"compression": "zstd"} if tight else {})

    def write_and_reload(output_df: DataFrame) -> DataFrame:
        with _eager_shuffle_cleanup(output_df.sparkSession):
            output_df.write.options(**options).parquet(table_folder.path)
        return spark.read.schema(df.schema).parquet(table_folder.path)

    return write_with_metrics(df, write_and_reload, metrics)


def apply_sequentially(
    df: DataFrame, *steps: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result, and return the final one.

    Once a result is written, that step's intermediate tables and the previous result are removed.
    """
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = scratch_folder(spark, "step")
        with scratch_scope(spark):
            result = step(df)
            # The result has to outlive the scope whose tables it reads.
            _scope.set(folder)
            df = materialize(result)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return df


def run_concurrently(spark: SparkSession, *steps: Callable) -> Iterator:
    """Run independent steps concurrently, yielding each result when ready, in submission order.

    One step's tasks use the cores left idle by another's stragglers. All steps inherit the
    caller's job group and :func:`scratch_scope`. Exceptions propagate after all steps finish.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        yield from (future.result() for future in futures)


def run_all(spark: SparkSession, *steps: Callable) -> list:
    """Run ``steps`` with :func:`run_concurrently` and wait for all results."""
    return list(run_concurrently(spark, *steps))


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest table ``df`` scans. Unknown sizes count as very large."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each query in the block instead of waiting for GC."""
    # A concurrent write may have enabled this already. Only the write that enables it resets it.
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
