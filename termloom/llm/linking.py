"""Grouping near duplicates from banded sketches, without listing the pairs of any bucket.

Each distinct content is a *node* with a few dozen *bands*. Every pair of its bands is the key of
one hash table, and nodes that share such a key are candidates. All candidates are either verified
on their full contents or found to be connected already:

1. Exact copies become one node, and bands that no two nodes share are dropped. Most nodes are then
   left without a pair of bands, and never form a table key.
2. The others meet in their fullest buckets, which are cut into tiles of bounded size. That connects
   even a huge group of near copies in linear time.
3. In all buckets that still hold different groups, the nodes are cut into bounded blocks, and each
   node visits the blocks that have a candidate for it. If only contents of like size can match,
   blocks are cut by size, and a node visits none but those of its own and the neighbouring sizes.

A tile returns only the links that join two of its groups, so links are never quadratic in number.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from termloom.llm import arrays
from termloom.operators.graph import connected_components
from termloom.operators.lookups import prefilter_by_keys, filter_by_keys
from termloom.operators.skew import (
    broadcast_if_fits,
    fits_broadcast,
    lookup_join,
    number_rows_distributed,
    salted_join,
    repartition_across_cores,
)
from termloom.sources.scratch import materialize

SKETCH_SCHEMA = "digest BINARY, size BIGINT, bands ARRAY<BIGINT>"
TILE_SIZE = 2**20

# Minimum weight a node counts towards the tile size. This also caps the number of nodes per tile.
_MIN_WEIGHT = 512

# Ids may be duplicated or null, so the join key back to the source row includes a hash of the text.
_ORIGIN_KEYS = ["origin_id", "origin_hash"]

Matcher = Callable[[int, np.ndarray], np.ndarray]

# Takes nodes and their contents, and drops the nodes that cannot match another group. It may also
# set ``slack``, such that two nodes cannot match if their slack values sum to less than 0.
ExactFilter = Callable[[DataFrame, DataFrame], DataFrame]


class Comparison(ABC):
    """How texts are sketched, and when two of them are near duplicates."""

    @property
    def size_percent(self) -> int:
        """Minimum smaller-to-larger size ratio of a match, as a percentage, or 0 if unknown."""
        return 0

    @abstractmethod
    def sketch(self, text: Column) -> Column:
        """Return a :data:`SKETCH_SCHEMA` struct for each text.

        Equal digests identify exact duplicates. A null digest never matches.
        """

    @abstractmethod
    def content(self, text: Column) -> Column:
        """Return the representation of a text used to verify candidates."""

    @abstractmethod
    def matcher(self, contents: pa.ChunkedArray) -> Matcher:
        """Return a function that verifies one item of ``contents`` against others, by index."""


class DuplicateGroups:
    """The connected groups of near duplicates among the ``doc_id`` and ``text`` of ``docs``.

    Every row is a document, also a repeated one or one with a null or repeated id. Other columns
    play no part, and an empty table gives empty results. One task holds contents of about
    ``tile_size``, or of two documents if those are larger.
    """

    def __init__(
        self,
        docs: DataFrame,
        comparison: Comparison,
        exact_filter: ExactFilter | None = None,
        tile_size: int = TILE_SIZE,
    ):
        self._docs = docs.select(
            struct("*").alias("row"),
            "doc_id",
            "text",
            coalesce("doc_id", lit(2**63 - 1)).alias("origin_id"),
            xxhash64("text", isnull("doc_id")).alias("origin_hash"),
        )
        self._rows = materialize(
            repartition_across_cores(self._docs.drop("row"))
            .withColumn("sketch", comparison.sketch(col("text")))
            .select("doc_id", *_ORIGIN_KEYS, "sketch.*")
            .withColumn("serial", monotonically_increasing_id())
        )
        sketches = self._rows.filter("digest IS NOT NULL")
        nodes = materialize(
            sketches.groupBy("digest").agg(
                F.min(struct(*_ORIGIN_KEYS, "doc_id")).alias("first"),
                count("*").alias("copies"),
                F.min("serial").alias("node"),
            )
        )
        candidates = _keep_shared_bands(_init_singleton_groups(sketches, nodes))
        labelled = _label_components(
            nodes, candidates, self._docs, comparison, exact_filter, tile_size
        )
        labelled = labelled.filter("label IS NOT NULL OR copies > 1").withColumn(
            "label", coalesce("label", "node")
        )
        representatives = materialize(
            labelled.groupBy("label").agg(F.min("first").alias("first"))
        )
        members = lookup_join(
            labelled.select("digest", "label"), representatives, ["label"]
        )
        self._firsts = materialize(members.select("digest", "first"))

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest id in the row's group, or null if all its ids are null.
        ``kept`` is true when ``doc_id`` equals ``component_id`` (null-safe).
        """
        joined = lookup_join(self._rows.drop("bands"), self._firsts, ["digest"], "left")
        return joined.selectExpr(
            "doc_id", "size", "coalesce(first.doc_id, doc_id) AS component_id"
        ).withColumn("kept", expr("doc_id <=> component_id"))

    def survivors(self) -> DataFrame:
        """Deduplicate to exactly one row per group, keeping the smallest id and all columns."""
        grouped = lookup_join(
            self._rows.select(*_ORIGIN_KEYS, "digest"), self._firsts, ["digest"]
        )
        is_first = " AND ".join(f"{name} = first.{name}" for name in _ORIGIN_KEYS)
        keep_flags = materialize(
            grouped.selectExpr(*_ORIGIN_KEYS, f"{is_first} AS stays").distinct()
        )
        flagged = lookup_join(
            self._docs.select("row", *_ORIGIN_KEYS), keep_flags, _ORIGIN_KEYS, "left"
        )
        representatives = flagged.filter("stays").dropDuplicates(_ORIGIN_KEYS)
        return (
            flagged.filter("stays IS NULL").unionByName(representatives).select("row.*")
        )


def _init_singleton_groups(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node to its own group, using the bands of the row that supplied its node id."""
    duplicated_nodes = materialize(nodes.filter("copies > 1").select("digest", "node"))
    weight_expr = f"greatest(size, {_MIN_WEIGHT}) AS weight"
    groups = (
        lookup_join(sketches, duplicated_nodes, ["digest"], "left")
        .filter("node IS NULL OR node = serial")
        .selectExpr(
            "serial AS node",
            "serial AS label",
            weight_expr,
            "0D AS slack",
            "bands AS shared",
        )
    )
    return groups if fits_broadcast(duplicated_nodes) else materialize(groups)


def _label_components(
    nodes: DataFrame,
    candidates: DataFrame,
    docs: DataFrame,
    comparison: Comparison,
    exact_filter: ExactFilter | None,
    tile_size: int,
) -> DataFrame:
    """Add the connected component ``label`` to ``nodes``, null for nodes without candidates."""
    candidate_nodes = lookup_join(nodes, candidates.select("node"), ["node"])
    origins = materialize(
        candidate_nodes.select("node", *(f"first.{name}" for name in _ORIGIN_KEYS))
    )
    contents = materialize(
        lookup_join(docs.select("text", *_ORIGIN_KEYS), origins, _ORIGIN_KEYS)
        .dropDuplicates(["node"])
        .join(candidates.selectExpr("node", "shared AS bands"), "node")
        .select("node", "bands", comparison.content(col("text")).alias("content"))
    )

    unlabelled = candidates.drop("label")
    # Larger tiles would not reduce replication here, and would limit parallelism for large groups.
    assignments = _fullest_buckets(candidates, min(tile_size, TILE_SIZE))
    edges = materialize(_verify(assignments, contents, comparison))
    components = materialize(connected_components(unlabelled, edges))
    unresolved = _keep_shared_bands(components)
    if exact_filter and not unresolved.isEmpty():
        unresolved = _keep_shared_bands(exact_filter(unresolved, contents))
    if not unresolved.isEmpty():
        if comparison.size_percent:
            assignments = _assign_tiles_by_size(
                unresolved, comparison.size_percent, tile_size
            )
        else:
            assignments = _assign_tiles_by_bucket(unresolved, tile_size)
        new_edges = _verify(assignments, contents, comparison)
        components = materialize(
            connected_components(unlabelled, edges.union(new_edges))
        )
    return lookup_join(
        nodes.drop("bands"), components.select("node", "label"), ["node"], "left"
    )


def _keep_shared_bands(nodes: DataFrame) -> DataFrame:
    """Keep the nodes that share at least two bands with other groups.

    ``shared`` lists only those bands, by descending total node weight, and ``loads`` lists the
    corresponding totals.
    """
    node_cols = ["node", "label", "weight", "slack"]
    node_bands = nodes.select(*node_cols, explode("shared").alias("band"))
    shared_bands = materialize(
        node_bands.groupBy("band")
        .agg(
            F.sum("weight").alias("load"),
            F.max("slack").alias("most_slack"),
            (F.min("label") != F.max("label")).alias("mixed"),
        )
        .filter("mixed")
    )
    if not fits_broadcast(shared_bands):
        node_bands = prefilter_by_keys(node_bands, shared_bands, ["band"])
    return materialize(
        lookup_join(node_bands, shared_bands, ["band"])
        .filter("slack + most_slack >= 0")
        .groupBy(*node_cols)
        .agg(sort_array(collect_list(struct("load", "band")), asc=False).alias("kept"))
        .filter("size(kept) >= 2")
        .selectExpr(*node_cols, "kept.band AS shared", "kept.load AS loads")
    )


def _fullest_buckets(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Assign each node to a tile in up to two buckets: its top two bands by load and its next two.

    The two buckets are split independently, so their tiles overlap and shared nodes connect them.
    """
    index_expr = "explode(if(size(shared) >= 4 AND loads[3] > 3 * weight, array(0, 2), array(0))) AS i"
    return nodes.selectExpr("*", index_expr).selectExpr(
        "node",
        "label",
        "xxhash64(shared[i], shared[i + 1]) AS bucket",
        f"xxhash64(bucket, pmod(xxhash64(bucket, node), ceil(loads[i + 1] / {tile_size}))) AS tile",
        "0L AS block",
    )


def _assign_tiles_by_bucket(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Assign each node to tiles for its own block and each block with an unconnected candidate."""
    # This sort order co-locates each group and similar groups in a small number of blocks.
    sort_cols = [col("shared")[0], "label", "node"]
    ranked = number_rows_distributed(
        nodes.drop("loads"), [], sort_cols, "rank", "bigint"
    )
    scale_expr = "ceil(log(4, weight))"
    block_expr = f"xxhash64({scale_expr}, floor(rank * pow(4, {scale_expr}) / {tile_size})) AS block"
    table_keys_expr = """flatten(transform(shared, (one, i) ->
        transform(slice(shared, 1, i), other -> xxhash64(other, one))))"""
    node_blocks = ranked.selectExpr("node", "label", "slack", "shared", block_expr)
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A cell is one (block, bucket) group. Join cells rather than nodes to avoid listing node pairs.
    cells = materialize(
        node_blocks.repartition(n_partitions, "block")
        .selectExpr("*", f"explode({table_keys_expr}) AS bucket")
        .groupBy("block", "bucket")
        .agg(collect_list(struct("node", "label", "slack")).alias("members"))
    )
    cell_stats = cells.selectExpr(
        "bucket",
        "block AS other",
        "array_min(members.label) AS low",
        "array_max(members.label) AS high",
        "array_max(members.slack) AS most",
    )
    candidates_expr = "filter(members, m -> (low != m.label OR high != m.label) AND m.slack + most >= 0)"
    return (
        salted_join(cells, cell_stats, ["bucket"])
        .filter("block != other")
        .groupBy("block", "other")
        .agg(
            expr(
                f"array_distinct(flatten(collect_set({candidates_expr}.node))) AS visitors"
            )
        )
        .selectExpr("explode(visitors) AS node", "other")
        .union(node_blocks.select("node", "block"))
        .join(node_blocks, "node")
        .withColumn(
            "tile", expr("xxhash64(least(block, other), greatest(block, other))")
        )
    )


def _assign_tiles_by_size(nodes: DataFrame, percent: int, tile_size: int) -> DataFrame:
    """Assign each node to every block where other groups of similar size share two of its bands.

    Each size class spans the largest size ratio a match allows. As long as each class fits in one
    block, a node is replicated to at most three tiles, regardless of its number of candidates.
    """
    size_ratio = 100 / min(percent, 99)
    binned = nodes.drop("loads").withColumn("scale", ceil(log(size_ratio, "weight")))
    sort_cols = [col("shared")[0], "label", "node"]
    ranked = number_rows_distributed(binned, ["scale"], sort_cols, "rank", "bigint")
    block_expr = f"xxhash64(scale, floor((rank - 1) * pow({size_ratio}D, scale) / {tile_size})) AS block"
    node_blocks = ranked.selectExpr("node", "label", "weight", "shared", block_expr)
    node_bands = node_blocks.selectExpr(
        "node", "label", "weight", "block", "explode(shared) AS band"
    )
    cell_stats = materialize(
        node_bands.groupBy("band", col("block").alias("other")).agg(
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            F.min("weight").alias("lightest"),
            F.max("weight").alias("heaviest"),
        )
    )
    return (
        salted_join(node_bands, cell_stats, ["band"])
        .filter("low != label OR high != label")
        .filter(
            f"100 * weight >= {percent} * lightest AND 100 * heaviest >= {percent} * weight"
        )
        .groupBy("node", "label", "block", "other")
        .count()
        .filter("count >= 2")
        .withColumn(
            "tile", expr("xxhash64(least(block, other), greatest(block, other))")
        )
    )


def _verify(
    visits: DataFrame, contents: DataFrame, comparison: Comparison
) -> DataFrame:
    """Verify the candidates in each tile and return spanning edges between matching groups."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes, blocks, labels = (
            tile[name].to_numpy() for name in ("node", "block", "label")
        )
        edges = _find_spanning_edges(
            tile["bands"], blocks, labels, comparison.matcher(tile["content"])
        )
        source, target = nodes[np.array(edges, int).reshape(-1, 2).T]
        return pa.table({"source": source, "target": target})

    # Single-group tiles produce no edges, so drop them to avoid shuffling their contents.
    tile_window = Window.partitionBy("tile")
    has_multiple_groups = F.min("label").over(tile_window) != F.max("label").over(
        tile_window
    )
    visits = visits.select(
        "node", "label", "tile", "block", has_multiple_groups.alias("mixed")
    )
    visits = materialize(visits.filter("mixed").drop("mixed"))
    tiles = filter_by_keys(contents, visits, ["node"]).join(
        broadcast_if_fits(visits), "node"
    )
    return tiles.groupBy("tile").applyInArrow(
        find_tile_edges, "source BIGINT, target BIGINT"
    )


def _find_spanning_edges(
    bands: pa.ChunkedArray, blocks: np.ndarray, labels: np.ndarray, matches: Matcher
) -> list[tuple[int, int]]:
    """Return one edge from each node in a tile to each preceding group that contains a match."""
    labels, edges = labels.copy(), []
    # In a two-block tile, compare only across blocks. Other tiles cover the pairs within a block.
    sides = blocks if (blocks != blocks[0]).any() else np.arange(len(blocks))
    get_preceding_candidates = _index_bands(bands)
    for node in range(1, len(labels)):
        pending = get_preceding_candidates(node)
        pending = pending[
            (labels[pending] != labels[node]) & (sides[pending] != sides[node])
        ]
        # One match is enough to merge a whole group, so verify candidates in growing batches.
        batch_size = 1
        while len(pending):
            for other in pending[:batch_size][matches(node, pending[:batch_size])]:
                if labels[other] != labels[node]:
                    edges.append((node, other))
                    labels[labels == labels[node]] = labels[other]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            pending = pending[labels[pending] != labels[node]]
    return edges


def _index_bands(bands: pa.ChunkedArray) -> Callable[[int], np.ndarray]:
    """Build an inverted index of bands and return a candidate lookup function.

    Given a node, the function returns the preceding nodes that share at least two of its bands.
    """
    values, lengths = arrays.from_list_array(bands)
    order = np.argsort(values, kind="stable")
    offsets = arrays.bounds(lengths)
    postings = arrays.owners(lengths)[order]
    # Each band's postings are contiguous and sorted, so preceding nodes end at a node's own entry.
    spans = np.column_stack([values[order].searchsorted(values), np.argsort(order)])

    def get_preceding_candidates(node: int) -> np.ndarray:
        hits = [
            postings[start:end]
            for start, end in spans[offsets[node] : offsets[node + 1]].tolist()
        ]
        return np.flatnonzero(np.bincount(np.concatenate(hits)) >= 2)

    return get_preceding_candidates
