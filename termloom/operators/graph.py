"""Graph algorithms on edge lists of ``source`` and ``target`` ids.

Each algorithm takes a number of iterations logarithmic in the longest path and terminates on cyclic
graphs. Every iteration is materialized to shared storage, which keeps query plans short and limits
recomputation to one iteration if an executor is lost.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from termloom.operators.skew import lookup_join, get_rows_per_task, salted_join
from termloom.sources.scratch import materialize

_EDGE_COLUMNS = ["source", "target"]


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest distance in ``steps`` from each node to every other reachable node.

    Uses path doubling. Once all distances up to d are known, any longer shortest path of up to 2d
    steps passes through a node at exactly distance d, so only that frontier has to be extended.
    """
    direct_edges = (
        edges.filter("source != target")
        .selectExpr(*_EDGE_COLUMNS, "1 AS steps")
        .distinct()
    )
    distances = frontier = materialize(direct_edges)
    depth = 1
    while not frontier.isEmpty():
        prefixes = frontier.selectExpr("source", "target AS via")
        suffixes = distances.withColumnRenamed("source", "via")
        new_paths = materialize(
            salted_join(prefixes, suffixes, ["via"])
            .filter("source != target")
            .groupBy(*_EDGE_COLUMNS)
            .agg((F.min("steps") + depth).alias("steps"))
            .join(distances, _EDGE_COLUMNS, "left_anti")
        )
        distances = distances.unionByName(new_paths)
        depth *= 2
        frontier = new_paths.filter(col("steps") == depth)
    return distances


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``source`` to the terminal node of its chain using pointer jumping.

    Each source must have exactly one outgoing link. Returns the terminal node as ``target`` with
    the number of ``hops``. ``ended`` is false for chains that lead into a cycle.
    """
    non_terminal_nodes = links.selectExpr("source AS target", "false AS ended")
    first_hops = links.join(non_terminal_nodes, "target", "left")
    chains = materialize(
        first_hops.selectExpr(*_EDGE_COLUMNS, "1L AS hops", "ended IS NULL AS ended")
    )
    depth = 1
    # Any longer terminating chain has a suffix of exactly `depth` hops, so stop if there is none.
    while not chains.filter(col("ended") & (col("hops") == depth)).isEmpty():
        successors = chains.selectExpr(
            "source AS target", "struct(target, hops, ended) AS ahead"
        )
        chains = materialize(
            chains.join(successors, "target", "left").selectExpr(
                "source",
                "coalesce(ahead.target, target) AS target",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "coalesce(ahead.ended, true) AS ended",
            )
        )
        depth *= 2
    return chains


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``label`` that identifies the connected component of each ``node``.

    Each iteration contracts nodes into a nearby representative and continues with the edges between
    representatives, so the graph shrinks geometrically (Bögeholz et al., "In-database Connected
    Component Analysis", 2020).
    """
    edges = materialize(edges.filter("source != target").select(*_EDGE_COLUMNS))
    levels = [nodes.withColumn("label", col("node"))]
    while num_partitions := math.ceil(edges.count() / get_rows_per_task(edges)):
        representatives = materialize(
            _find_representatives(edges, num_partitions, seed=len(levels))
        )
        levels.append(representatives)
        if num_partitions == 1:
            break
        edges = materialize(
            edges.join(representatives.toDF("source", "one"), "source")
            .join(representatives.toDF("target", "other"), "target")
            .filter("one != other")
            .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
            .distinct()
        )

    labels = levels.pop()
    while levels:
        lower_level = levels.pop()
        joined = lookup_join(
            lower_level, labels.toDF("label", "leader"), ["label"], "left"
        )
        labels = joined.withColumn("label", coalesce("leader", "label")).select(
            *lower_level.columns
        )
        if levels:
            labels = materialize(labels)
    return labels


def _find_representatives(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map each node to the lowest-ranked node connected to it within any single edge partition.

    Ranks are hashes of the node ids, so chains of ascending ids contract as fast as any other.
    """
    multiplier = np.random.default_rng(seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(partition).columns]
        )
        hashes = (endpoints.view(np.uint64) * multiplier).view(np.int64)
        ranks, first_indices, inverse_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        sources, targets = np.split(inverse_indices, 2)
        parent = np.arange(len(ranks))
        while (sources != targets).any():
            np.minimum.at(
                parent, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
            sources = parent[sources]
            targets = parent[targets]
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "label": nodes[parent], "rank": ranks[parent]}
        )

    partitioned_edges = edges.repartition(num_partitions)
    local_labels = partitioned_edges.mapInArrow(
        label_partition, "node BIGINT, label BIGINT, rank BIGINT"
    )
    return local_labels.groupBy("node").agg(min_by("label", "rank").alias("label"))
