"""SparkSession factory with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that are fixed at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single build generates more classes than the default codegen cache holds, which would force
    # every subsequent request or micro-batch to recompile them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The codegen cache is keyed by source code and class loader. Stage IDs vary between runs, and
    # artifact isolation gives each stream its own loader, which fetches classes over the network.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that apply unless overridden by the caller or the cluster.
DEFAULT_SETTINGS = {
    # Most lookup joins feed an aggregation or a window. By default, Spark preserves their
    # partitioning instead of splitting skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs and codes compress so well that the 1 MB default overloads one core and leaves the others
    # idle. Shuffles large enough to use all cores are not affected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "96k",
    # AQE renders the plan after every stage, even if the output is never viewed.
    "spark.sql.ui.explainMode": "simple",
    # Streaming queries retain IDs indefinitely, so store their state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (
        (builder.master(master) if master else builder)
        .appName("termloom")
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
