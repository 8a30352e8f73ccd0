"""Exact top-k inner product search, tiled by query block and candidate block.

Each tile is a bounded unit of work handled by :mod:`~termloom.llm.sorted_lists`. Candidates with
the largest norms are searched first, giving each query a score threshold (the ``floor`` column):
its k-th best score so far. A query is then routed only to blocks whose norms are large enough to
reach that threshold, which it also uses to terminate the scan of those blocks early.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    log2,
    pmod,
    transform,
    when,
    xxhash64,
)

from termloom.llm import arrays
from termloom.llm.sorted_lists import SCORE_RANGE, SortedLists, pair_slices
from termloom.operators.skew import top_n_per_group
from termloom.sources.measures import row_count
from termloom.sources.scratch import materialize, run_all

# Number of queries that share one scan of the sorted lists.
_QUERIES_PER_SCAN = 128

# Fraction of candidate blocks searched first to set the score thresholds for the rest.
_LEADING_SHARE = 1 / 8

# Squared norms get four buckets per power of two. Even 2**31 64-bit components stay below this.
_LEVELS = 640

_RESULT_SCHEMA = "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query skips candidates with its own
    id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores saturate at the int64 limits. Duplicate rows are treated as separate queries and
    candidates, other columns are ignored, and an empty input produces no rows.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and the block size must be at least 1")
    tiles = Tiles(queries, candidates, k, block_rows)
    initial_top_k = materialize(tiles.best(tiles.search(tiles.first_visits())))
    remaining_matches = tiles.search(tiles.later_visits(initial_top_k), leading=False)
    top_k = tiles.best(initial_top_k.drop("rank").union(remaining_matches))
    return top_k.select("query_id", "rank", "vec_id", "score")


class Tiles:
    """Valid rows partitioned into balanced blocks, with candidates ordered by descending norm.

    A *visit* pairs a query and its score threshold (``floor``) with a ``row_block`` to search.
    """

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
    ):
        spark = queries.sparkSession
        queries, candidates = run_all(
            spark,
            lambda: _prepare_vectors(queries),
            lambda: _prepare_vectors(candidates),
        )
        self._k = k
        self._cores = spark.sparkContext.defaultParallelism
        self._query_blocks = max(math.ceil(row_count(queries) / block_rows), 1)
        query_block = pmod(xxhash64("serial"), lit(self._query_blocks))
        self._queries = queries.withColumn("query_block", query_block)

        # Split even small inputs into enough tiles to balance the load across all cores.
        num_rows = max(row_count(candidates), 1)
        target_blocks = 3 * self._cores / self._query_blocks
        self._block_rows = min(block_rows, math.ceil(num_rows / target_blocks))
        self._row_blocks = math.ceil(num_rows / self._block_rows)
        self._leading_blocks = math.ceil(_LEADING_SHARE * self._row_blocks)

        level_counts = np.zeros(_LEVELS + 1, np.int64)
        for level, count in (
            candidates.groupBy(_norm_level(col("energy"))).count().collect()
        ):
            level_counts[level] = count
        self._from_level = expr(
            f"array({'L, '.join(map(str, level_counts[::-1].cumsum()[::-1]))}L)"
        )
        end, start = (
            self._from_level[_norm_level(col("energy")) + offset] for offset in (0, 1)
        )
        position = start + pmod(xxhash64("serial"), end - start)
        self._candidates = candidates.withColumn(
            "row_block", floor(position / self._block_rows)
        )

    def first_visits(self) -> DataFrame:
        """Pair every query with each leading block, with no score threshold yet."""
        blocks = f"explode(sequence(0L, {self._leading_blocks - 1}L)) AS row_block"
        return self._queries.selectExpr("*", "bigint(NULL) AS floor", blocks)

    def later_visits(self, initial_top_k: DataFrame) -> DataFrame:
        """Pair every query with the remaining blocks that could reach its k-th best score."""
        thresholds = initial_top_k.filter(col("rank") == self._k).selectExpr(
            "query serial", "score floor"
        )
        # Cauchy-Schwarz: no score exceeds the product of the norms. The factor allows for rounding.
        min_sq_norm = expr("if(floor > 0, 0.999999 * pow(floor, 2) / energy, 0)")
        last_block = (
            ceil(self._from_level[_norm_level(min_sq_norm)] / self._block_rows) - 1
        )
        return (
            self._queries.join(thresholds, "serial", "left")
            .withColumn("last_block", last_block)
            .filter(col("last_block") >= self._leading_blocks)
            .selectExpr(
                "*",
                f"explode(sequence({self._leading_blocks}L, last_block)) AS row_block",
            )
        )

    def search(self, visits: DataFrame, leading: bool = True) -> DataFrame:
        """Return the top candidates per visit, in either the leading or the remaining blocks."""
        k = self._k
        tile_keys = ["query_block", "row_block"]
        num_blocks = (
            self._leading_blocks if leading else self._row_blocks - self._leading_blocks
        )
        num_partitions = min(
            max(2 * self._query_blocks * num_blocks, 1), 64 * self._cores
        )

        def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            matches = np.concatenate(
                [
                    np.empty((0, 4), np.int64),
                    *_search_tile(tile_queries, tile_candidates, k),
                ]
            )
            return pa.table(list(matches.T), ["query", "query_id", "vec_id", "score"])

        def group_by_tile(df: DataFrame, *extra_columns: str):
            projected = df.select(*tile_keys, "vec_id", "vector", *extra_columns)
            return projected.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)

        candidates = self._candidates.filter(
            (col("row_block") < self._leading_blocks) == leading
        )
        all_query_blocks = expr(
            f"explode(sequence(0L, {self._query_blocks - 1}L)) AS query_block"
        )
        cogrouped = group_by_tile(visits, "serial", "floor").cogroup(
            group_by_tile(candidates.select("*", all_query_blocks))
        )
        return cogrouped.applyInArrow(search_tile, _RESULT_SCHEMA)

    def best(self, matches: DataFrame) -> DataFrame:
        """Return the top ``k`` matches for each query, with their ``rank``."""
        return top_n_per_group(
            matches, ["query"], [desc("score"), "vec_id"], self._k, "rank"
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with nulls, and add a unique ``serial`` and the squared norm as ``energy``."""
    return materialize(
        df.filter(
            "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        ).selectExpr(
            "bigint(vec_id) AS vec_id",
            "cast(vector AS ARRAY<BIGINT>) AS vector",
            "monotonically_increasing_id() AS serial",
            "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS energy",
        )
    )


def _norm_level(sq_norm: Column) -> Column:
    return ceil(4 * log2(sq_norm + 1)).cast("int")


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield a tile's top matches as arrays of (query serial, query id, candidate id, score)."""
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    serials = queries["serial"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    thresholds = (
        queries["floor"].cast(pa.float64(), safe=False).fill_null(-math.inf).to_numpy()
    )
    ids = candidates["vec_id"].to_numpy()
    weights, vectors = _to_padded_matrices(queries["vector"], candidates["vector"])
    eligible = _limit_duplicate_vectors(vectors, ids, k)
    ids, vectors = ids[eligible], vectors[eligible]
    sorted_lists = SortedLists(vectors)
    for start in range(0, len(queries), _QUERIES_PER_SCAN):
        batch = slice(start, start + _QUERIES_PER_SCAN)
        candidate_mask = query_ids[batch, None] != ids
        sorted_lists.narrow(weights[batch], candidate_mask, k, thresholds[batch])
        query_indices, row_indices = np.nonzero(candidate_mask)
        query_indices = query_indices + start
        scores = np.zeros(len(row_indices), np.int64)
        for pairs in pair_slices(len(row_indices), vectors.shape[1]):
            scores[pairs] = _exact_scores(
                weights[query_indices[pairs]], vectors[row_indices[pairs]]
            )
        top_k = np.lexsort((~scores, query_indices))[
            arrays.concat_ranges(0, candidate_mask.sum(axis=1)) < k
        ]
        yield np.column_stack(
            [serials[query_indices], query_ids[query_indices], ids[row_indices], scores]
        )[top_k]


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    flat = [arrays.from_list_array(column) for column in columns]
    width = max(int(lengths.max(initial=1)) for _, lengths in flat)
    for values, lengths in flat:
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = values
        yield matrix


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return row indices for each vector's ``k + 1`` smallest distinct ids. ``ids`` must be sorted.

    Later duplicates always lose the tie-break to these, even if one of the ids is the query's own.
    """
    _, groups = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
    )
    order = np.argsort(groups, kind="stable")
    group_sizes = np.bincount(groups)
    id_ranks = np.cumsum(np.append(False, ids[order][1:] != ids[order][:-1]))
    return np.sort(
        order[
            id_ranks - np.repeat(id_ranks[arrays.bounds(group_sizes)[:-1]], group_sizes)
            <= k
        ]
    )


def _exact_scores(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return row-wise inner products clipped to int64, using Python ints if they could overflow."""
    max_product = math.prod(
        np.abs(matrix.astype(float)).max() for matrix in (weights, vectors)
    )
    if max_product * vectors.shape[1] < 2**62:
        return np.einsum("ij,ij->i", weights, vectors)
    scores = (weights.astype(object) * vectors.astype(object)).sum(axis=1)
    return scores.clip(SCORE_RANGE.min, SCORE_RANGE.max)
