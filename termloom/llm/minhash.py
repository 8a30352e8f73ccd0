"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. This module computes a small set
of half-keys and uses each pair of them as the key for one table (Andoni and Indyk, 2006). By
default, 24 half-keys of 4 minhashes give 276 tables of 8, using 96 minhashes instead of 2,208. The
false negative rate is then 1 in 17,000 at a similarity of exactly 0.8, and 1 in 3 billion at 0.9.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from termloom.llm import arrays, texts
from termloom.llm.linking import (
    SKETCH_SCHEMA,
    TILE_SIZE,
    Comparison,
    DuplicateGroups,
    Matcher,
)
from termloom.operators.skew import (
    group_sizes,
    lookup_join,
    get_rows_per_task,
    split_hot_groups,
)
from termloom.sources.measures import row_count
from termloom.sources.scratch import materialize

# Sized so that a batch of shingles stays in the CPU cache while all hash functions are applied.
_SHINGLES_PER_PASS = 65_536

# Expected occurrences in the hot-key sample of a shingle with just enough rows to fill one task.
_HOT_SHINGLE_SAMPLE_HITS = 64


@dataclass(frozen=True)
class MinHash(Comparison):
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Only ASCII letters are lower-cased, and texts are not truncated. A text with fewer than
    ``shingle_words`` words produces one shingle. Null texts and texts without words have no
    shingles and never match. Shingles are compared by 64-bit hash. For billions of texts, increase
    ``hashes_per_half`` and ``halves``.
    """

    shingle_words: int = 5
    percent: int = 80
    halves: int = 24
    hashes_per_half: int = 4
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.hashes_per_half, self.halves - 1) < 1:
            raise ValueError(
                "shingles need a word, halves a hash and table keys two halves"
            )
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be between 1 and 100 percent")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with the given similarity share no table key."""
        collision_prob = similarity**self.hashes_per_half
        return (1 - collision_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * collision_prob
        )

    def sketch(self, text: Column) -> Column:
        def compute_sketches(block: pa.Array) -> pa.Array:
            shingles, sizes = self._shingle_sets(block)
            shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
            digests = [
                xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets
            ]
            half_keys = self._half_keys(shingles, sizes[sizes > 0])
            bands = arrays.to_list_array(
                half_keys.view(np.int64).ravel(), self.halves * (sizes > 0)
            )
            columns = [pa.array(digests, pa.binary()), sizes, bands]
            return pa.StructArray.from_arrays(columns, ["digest", "size", "bands"])

        return texts.map_texts(text, compute_sketches, SKETCH_SCHEMA)

    def content(self, text: Column) -> Column:
        def compute_shingles(block: pa.Array) -> pa.Array:
            shingles, sizes = self._shingle_sets(block)
            return arrays.to_list_array(shingles.view(np.int64), sizes)

        return texts.map_texts(text, compute_shingles, "ARRAY<BIGINT>")

    def matcher(self, contents: pa.ChunkedArray) -> Matcher:
        shingles, sizes = arrays.from_list_array(contents)
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        offsets = arrays.bounds(sizes)
        in_query = np.zeros(len(unique_shingles), bool)

        def matches(query: int, candidates: np.ndarray) -> np.ndarray:
            query_ids = shingle_ids[offsets[query] : offsets[query + 1]]
            in_query[query_ids] = True
            candidate_ids = shingle_ids[
                arrays.concat_ranges(offsets[candidates], sizes[candidates])
            ]
            overlap = arrays.reduce_rows(in_query[candidate_ids], sizes[candidates])
            in_query[query_ids] = False
            return 100 * overlap >= self.percent * (
                sizes[candidates] - overlap + len(query_ids)
            )

        return matches

    def _shingle_sets(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and the size of each set."""
        words = texts.Words.of(pc.ascii_lower(block))
        width, lengths = self.shingle_words, words.lengths
        # Zero-pad short texts to one full shingle.
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        hashes = texts.hash_texts(words.vocabulary)[words.ids]
        hashes = np.insert(hashes, np.repeat(np.cumsum(lengths), padding), 0)
        counts = np.maximum(lengths + padding - width + 1, 0)
        starts = arrays.concat_ranges(arrays.bounds(lengths + padding)[:-1], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            shingles = arrays.splitmix64(shingles + hashes[starts + offset])
        unique_shingles, _, sizes = arrays.distinct_in_rows(shingles, counts)
        return unique_shingles, sizes

    def _half_keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of half-keys for each non-empty shingle set."""
        shape = self.hashes_per_half, self.halves
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        minhashes = np.empty((*shape, len(sizes)), np.uint32)
        offsets = arrays.bounds(sizes)
        for batch in arrays.bounded_slices(sizes, _SHINGLES_PER_PASS):
            values = shingles[offsets[batch.start] : offsets[batch.stop]].astype(
                np.uint32
            )
            starts = offsets[batch] - offsets[batch.start]
            for hash_idx, multiplier in np.ndenumerate(multipliers | 1):
                minhashes[hash_idx][batch] = np.minimum.reduceat(
                    values * multiplier, starts
                )
        keys = np.arange(1, self.halves + 1, dtype=np.uint64)[:, None]
        for hashes in minhashes:
            keys = arrays.splitmix64(keys) + hashes
        return np.ascontiguousarray(keys.T)


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates. See
    :class:`MinHash` for text edge cases and :class:`DuplicateGroups` for row edge cases.
    """
    return (
        _build_duplicate_groups(docs, minhash, tile_size)
        .members()
        .withColumnRenamed("size", "n_shingles")
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates. Texts without words all stay."""
    return _build_duplicate_groups(docs, minhash, tile_size).survivors()


def _build_duplicate_groups(
    docs: DataFrame, minhash: MinHash, tile_size: int
) -> DuplicateGroups:
    return DuplicateGroups(
        docs, minhash, partial(_prune_by_unique_shingles, minhash.percent), tile_size
    )


def _prune_by_unique_shingles(
    percent: int, nodes: DataFrame, contents: DataFrame
) -> DataFrame:
    """Prune nodes that have too many shingles unique to their group to match another group.

    Matching sets may differ by a fixed fraction of their combined size. A set's ``slack`` is its
    share of that budget minus the cost of these shingles, which are guaranteed mismatches. Texts
    that only share a passage have no slack left and are never compared.
    """
    shingle_sets = lookup_join(
        contents.drop("bands"), nodes.select("node", "label"), ["node"]
    )
    node_shingles = shingle_sets.withColumn("size", size("content")).selectExpr(
        "node", "label", "size", "explode(content) AS shingle"
    )
    node_slack = (
        _filter_shared_shingles(node_shingles, row_count(nodes))
        .groupBy("node", "size")
        .count()
        .filter(f"100L * count >= {percent}L * size")
        .selectExpr(
            "node",
            f"{100 - percent}D * size - {100 + percent}D * (size - count) AS slack",
        )
    )
    return materialize(nodes.drop("slack").join(node_slack, "node"))


def _filter_shared_shingles(df: DataFrame, sets: int) -> DataFrame:
    """Keep the rows whose ``shingle`` occurs under more than one ``label``.

    ``sets`` is the number of shingle sets in ``df``. Rows are shuffled once, except for those of
    hot shingles, which are not shuffled. Hot shingles are detected by sampling, which does not
    affect the result.
    """
    fraction = min(_HOT_SHINGLE_SAMPLE_HITS / get_rows_per_task(df), 1.0)
    sizes = group_sizes(df.sample(fraction, seed=0), ["shingle"])
    cold_df, hot_df = split_hot_groups(
        df, sizes.withColumn("rows", col("rows") / fraction), sets
    )
    min_label = F.min("label")
    max_label = F.max("label")
    window = Window.partitionBy("shingle")
    flagged_df = cold_df.withColumn(
        "mixed", min_label.over(window) != max_label.over(window)
    )
    if hot_df is not None:
        flags = materialize(
            hot_df.groupBy("shingle").agg((min_label != max_label).alias("mixed"))
        )
        flagged_df = flagged_df.unionByName(lookup_join(hot_df, flags, ["shingle"]))
    return flagged_df.filter("mixed")
