"""N-gram language model scoring with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform estimate and the maximum-likelihood estimates of
every order. The weights depend on a *bucket*, defined by the longest context seen in training and
the log2 bin (octave) of its count. They are fitted by expectation-maximisation (EM) on the
*deleted* (validation) split of the training texts, using counts from the *retained* split.
Scoring uses the counts from both splits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from termloom.llm import arrays
from termloom.llm.ngram_counts import (
    DELETED,
    HELD_OUT,
    RETAINED,
    CountedBlock,
    NgramCounts,
    CorpusTotals,
)
from termloom.llm.sampling import uniform

# Bucket ``n * OCTAVES + k`` has highest order n and a context count in [2**k, 2**(k + 1)).
# Unigrams have no context, so they only use k = 0.
OCTAVES = 64

# Quantisation bins per octave. Deleted-split tokens whose estimates all fall in the same bins are
# pooled. The pool count is bounded regardless of corpus size, so EM needs no further corpus scans.
_POOLS_PER_OCTAVE = 2

# Strength, in tokens, of the prior that shrinks a bucket's weights towards its order's average.
_PRIOR_TOKENS = 5
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5

_SCORE_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,"
    " base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts and one row of mixture ``weights`` (uniform, unigram, ...) per bucket."""

    counts: NgramCounts
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Score the corpus, returning one row per input row.

        ``score`` is the text's log10 probability, and ``base_score`` is the add-one unigram
        baseline. ``n_known`` is how many of its ``n_tokens`` are in the training vocabulary, and
        ``train_tokens`` is the size of the training set. ``perplexity`` is only unbiased for
        ``held_out`` texts, which are excluded from training.
        """
        totals = self.counts.training
        weights = self.weights

        def score_block(block: CountedBlock) -> pa.Table:
            buckets = _assign_buckets(block, totals)
            unigrams = block.counts[0]
            lengths = block.lengths
            components = zip(
                weights.T, _ngram_probabilities(block, totals), strict=True
            )
            mixture_probs = sum(
                weight[buckets] * estimate for weight, estimate in components
            )
            add_one_probs = (unigrams + 1) / (totals.tokens + totals.types + 1)
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "held_out": np.full(len(lengths), block.part == HELD_OUT),
                    "n_tokens": lengths,
                    "n_known": arrays.reduce_rows(unigrams > 0, lengths),
                    "train_tokens": np.full(len(lengths), totals.tokens),
                    "base_score": arrays.reduce_rows(np.log10(add_one_probs), lengths),
                    "score": arrays.reduce_rows(np.log10(mixture_probs), lengths),
                }
            )

        scored_df = self.counts.map_all(score_block, _SCORE_SCHEMA)
        return scored_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def fit_language_model(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    deleted: Column | None = None,
    block_bytes: int = 8 * 1024 * 1024,
    fan_out: int = 8192,
) -> LanguageModel:
    """Fit an n-gram model on the ``text`` of ``docs``, excluding rows where ``held_out`` is true.

    ``deleted`` selects the validation split used to fit the weights (default: 10% by ``doc_id``).
    ``block_bytes`` and ``fan_out`` tune the exchange in :class:`NgramCounts` without affecting the
    counts. Each hop needs extra shuffles, so by default one is added only when messages would
    otherwise contain few n-grams.

    A null or empty text is a single end token, and long texts are not truncated. Duplicate rows
    are each counted and scored, null ids are passed through, and other columns are ignored. An
    empty deleted split gives equal weights, an empty training set gives all-zero scores, and empty
    input gives no scores.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("the order must be at least 1 and the fan-out at least 2")
    held_out = lit(False) if held_out is None else held_out
    deleted = uniform(0, "doc_id") < 0.1 if deleted is None else deleted
    split = when(held_out, HELD_OUT).when(deleted, DELETED).otherwise(RETAINED)
    counts = NgramCounts(docs, split, order, block_bytes, fan_out)
    return LanguageModel(
        counts, _fit_mixture_weights(*_pool_deleted_tokens(counts, order))
    )


def _context_counts(block: CountedBlock, totals: CorpusTotals) -> Iterator[np.ndarray]:
    """Yield the per-token context counts for each order, starting with bigrams.

    The context is the (n-1)-gram ending at the previous token. For a text's first token, it is the
    start of the text.
    """
    for lower_order_counts in block.counts[:-1]:
        context_count = np.roll(lower_order_counts, 1)
        context_count[arrays.bounds(block.lengths)[:-1]] = totals.documents
        yield context_count


def _ngram_probabilities(
    block: CountedBlock, totals: CorpusTotals
) -> Iterator[np.ndarray]:
    """Yield token probabilities for each order. Out-of-vocabulary words share one extra type."""
    yield np.full(len(block.counts[0]), 1 / (totals.types + 1))
    yield block.counts[0] / max(totals.tokens, 1)
    for count, context_count in zip(
        block.counts[1:], _context_counts(block, totals), strict=True
    ):
        yield count / np.maximum(context_count, 1)


def _assign_buckets(block: CountedBlock, totals: CorpusTotals) -> np.ndarray:
    buckets = np.full(len(block.counts[0]), OCTAVES if totals.tokens else 0)
    for n, context_count in enumerate(_context_counts(block, totals), start=2):
        octave = np.frexp(context_count)[1] - 1
        np.copyto(buckets, n * OCTAVES + octave, where=context_count > 0)
    return buckets


def _pool_deleted_tokens(counts: NgramCounts, order: int) -> tuple[np.ndarray, ...]:
    """Aggregate deleted-split tokens into pools; return their buckets, sizes and mean estimates."""
    totals = counts.retained
    sum_cols = [f"sum_{n}" for n in range(order + 1)]

    def aggregate_block(block: CountedBlock) -> pa.Table:
        buckets = _assign_buckets(block, totals)
        estimates = list(_ngram_probabilities(block, totals))
        keys = buckets.astype(np.uint64)
        for estimate in estimates:
            level = -_POOLS_PER_OCTAVE * np.log2(np.maximum(estimate, 2.0**-OCTAVES))
            keys = arrays.splitmix64(keys) + level.astype(np.uint64)
        pool_keys, first_idx, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        columns = [pool_keys.view(np.int64), buckets[first_idx], np.bincount(inverse)]
        columns += [np.bincount(inverse, estimate) for estimate in estimates]
        return pa.table(columns, ["pool", "bucket", "tokens", *sum_cols])

    schema = "pool BIGINT, bucket BIGINT, tokens BIGINT, " + ", ".join(
        f"{c} DOUBLE" for c in sum_cols
    )
    pools = (
        counts.map_deleted(aggregate_block, schema)
        .groupBy("pool", "bucket")
        .agg(
            F.sum("tokens").alias("size"),
            *(F.sum(name) / F.sum("tokens") for name in sum_cols),
        )
        .toArrow()
        .sort_by("pool")
    )
    _, buckets, sizes, *means = (column.to_numpy() for column in pools.columns)
    return buckets, sizes, np.column_stack(means)


def _fit_mixture_weights(
    buckets: np.ndarray, sizes: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Fit each bucket's mixture weights by expectation-maximisation."""

    def normalise_rows(matrix: np.ndarray) -> np.ndarray:
        return matrix / matrix.sum(axis=1, keepdims=True)

    n_orders = estimates.shape[1]
    mask = np.tri(n_orders)
    weights = np.repeat(normalise_rows(mask), OCTAVES, axis=0)
    for _ in range(_MAX_ITERATIONS):
        soft_counts = normalise_rows(weights[buckets] * estimates) * sizes[:, None]
        expected = np.column_stack(
            [np.bincount(buckets, c, len(weights)) for c in soft_counts.T]
        )
        prior = normalise_rows(
            expected.reshape(n_orders, OCTAVES, n_orders).sum(axis=1) + mask
        )
        prev_weights = weights
        weights = normalise_rows(
            expected + _PRIOR_TOKENS * np.repeat(prior, OCTAVES, axis=0)
        )
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
