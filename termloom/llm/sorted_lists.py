"""No-random-access (NRA) aggregation over one block of vectors (Fagin et al., 2001).

Each dimension is stored as a list sorted by descending magnitude and is scanned sequentially. An
unread value is bounded in magnitude by the last value read, and a row's unread components are also
bounded by its residual norm. The tighter of the two gives each row a lower and an upper score
bound, and a query terminates early once no row outside its top k can qualify.
"""

from collections.abc import Iterator

import numpy as np

from termloom.llm import arrays

SCORE_RANGE = np.iinfo(np.int64)

# Bounds are checked after scanning these fractions of each list.
_SCAN_CHECKPOINTS = np.array([1 / 2, 5 / 8, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 63 / 64, 1])

# Up to this fraction of (query, row) pairs, per-pair evaluation is cheaper than a dense matrix.
_SPARSE_PAIR_FRACTION = 1 / 32
_VALUES_PER_BATCH = 2**18


class SortedLists:
    """Per-dimension sorted lists for a block of vectors, along with their scan state."""

    def __init__(self, vectors: np.ndarray):
        by_dimension = np.ascontiguousarray(vectors.T, float)
        self._rows = np.argsort(-np.abs(by_dimension), axis=1)
        self._values = np.take_along_axis(by_dimension, self._rows, axis=1)
        self._depths = np.unique(np.ceil(_SCAN_CHECKPOINTS * len(vectors))).astype(int)
        self._energies = np.square(by_dimension).sum(axis=0)
        # Bounds are widened by this relative tolerance, which exceeds any rounding error.
        self._rounding = 4 * (len(by_dimension) + 8) * np.finfo(float).eps

        self._seen = np.zeros(vectors.shape)
        self._seen_at = np.full(vectors.shape, len(_SCAN_CHECKPOINTS), np.uint8)
        self._unread_lengths: list[np.ndarray] = []
        self._first_stop = 0

    def narrow(
        self,
        weights: np.ndarray,
        candidate_mask: np.ndarray,
        k: int,
        thresholds: np.ndarray | None = None,
    ) -> np.ndarray:
        """Scan and prune until each query has at most ``k`` candidates, plus any ties.

        ``candidate_mask`` has one boolean row per query and is updated in place. Candidates that
        cannot reach a query's entry in ``thresholds`` are also pruned. Returns, for each query, the
        number of entries left unread in each list.
        """
        weights, unread_counts = weights.astype(float), np.zeros(len(weights), int)
        thresholds = (
            np.full(len(weights), -np.inf) if thresholds is None else thresholds
        )
        queries, rows = np.nonzero(self._screen(weights, candidate_mask, k, thresholds))
        candidate_mask[:], is_active = False, np.ones(len(weights), bool)
        for checkpoint in range(self._first_stop, len(self._depths)):
            lower, upper = self._bounds(weights, queries, rows, checkpoint)
            thresholds = np.maximum(
                thresholds, _kth_largest(lower, queries, len(weights), k)
            )
            qualifies = upper >= _saturate_thresholds(thresholds)[queries]
            unread_counts[is_active] = self._depths[-1] - self._depths[checkpoint]
            is_active = np.bincount(queries[qualifies], minlength=len(weights)) > k
            resolved = qualifies & ~is_active[queries]
            pending = qualifies & is_active[queries]
            candidate_mask[queries[resolved], rows[resolved]] = True
            queries, rows = queries[pending], rows[pending]
            if not is_active.any():
                break
        candidate_mask[queries, rows] = True
        return unread_counts

    def _read_to(self, checkpoint: int) -> None:
        for step in range(len(self._unread_lengths), checkpoint + 1):
            segment = slice(self._depths[step - 1] if step else 0, self._depths[step])
            np.put_along_axis(
                self._seen.T, self._rows[:, segment], self._values[:, segment], 1
            )
            np.put_along_axis(self._seen_at.T, self._rows[:, segment], step, 1)
            residual_sq_norms = (1 + self._rounding) * self._energies - np.square(
                self._seen
            ).sum(axis=1)
            self._unread_lengths.append(np.sqrt(residual_sq_norms))

    def _screen(
        self,
        weights: np.ndarray,
        candidate_mask: np.ndarray,
        k: int,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Prune by norm bounds only, stopping at the first checkpoint where few candidates remain.

        Later queries start at that checkpoint, so each needs only one matrix multiplication.
        """
        query_norms = np.linalg.norm(weights, axis=1)
        no_threshold = np.isinf(thresholds)
        while candidate_mask.shape[1] > k:
            checkpoint = self._first_stop
            self._read_to(checkpoint)
            partial_scores = (
                weights @ np.where(self._seen_at <= checkpoint, self._seen, 0).T
            )
            margins = np.outer(query_norms, self._unread_lengths[checkpoint])
            cutoffs = thresholds.copy()
            lower = np.where(
                candidate_mask[no_threshold],
                partial_scores[no_threshold] - margins[no_threshold],
                -np.inf,
            )
            cutoffs[no_threshold] = np.partition(lower, -k, axis=1)[:, -k]
            candidate_mask = candidate_mask & (
                np.add(partial_scores, margins, out=partial_scores)
                >= _saturate_thresholds(cutoffs)[:, None]
            )
            max_sparse_pairs = (
                _SPARSE_PAIR_FRACTION * candidate_mask.size + 4 * k * len(weights)
            )
            if np.count_nonzero(
                candidate_mask
            ) <= max_sparse_pairs or checkpoint + 1 == len(self._depths):
                break
            self._first_stop += 1
        return candidate_mask

    def _bounds(
        self,
        weights: np.ndarray,
        queries: np.ndarray,
        rows: np.ndarray,
        checkpoint: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds of each (query, row) pair at a checkpoint."""
        self._read_to(checkpoint)
        last_read = np.abs(self._values[:, self._depths[checkpoint] - 1])
        partial_scores, margins = np.zeros((2, len(rows)))
        for batch in pair_slices(len(rows), len(last_read)):
            batch_weights = weights[queries[batch]]
            batch_rows = rows[batch]
            unread_weights = batch_weights * (self._seen_at[batch_rows] > checkpoint)
            partial_scores[batch] = np.einsum(
                "ij,ij->i", batch_weights - unread_weights, self._seen[batch_rows]
            )
            norm_bound = (
                np.linalg.norm(unread_weights, axis=1)
                * self._unread_lengths[checkpoint][batch_rows]
            )
            margins[batch] = np.minimum(np.abs(unread_weights) @ last_read, norm_bound)
        norm_products = np.linalg.norm(weights, axis=1)[queries] * np.sqrt(
            self._energies[rows]
        )
        margins += self._rounding * norm_products
        return partial_scores - margins, partial_scores + margins


def pair_slices(num_pairs: int, num_dims: int) -> Iterator[slice]:
    """Return slices that batch vector pairs to limit memory use."""
    batch_size = max(_VALUES_PER_BATCH // num_dims, 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_pairs, batch_size)
    )


def _kth_largest(
    values: np.ndarray, groups: np.ndarray, num_groups: int, k: int
) -> np.ndarray:
    """Return the k-th largest value per group, or -inf for groups with fewer than ``k`` values."""
    sizes = np.bincount(groups, minlength=num_groups)
    result = np.full(num_groups, -np.inf)
    sorted_values = values[np.lexsort((values, groups))]
    result[sizes >= k] = sorted_values[arrays.bounds(sizes)[1:][sizes >= k] - k]
    return result


def _saturate_thresholds(thresholds: np.ndarray) -> np.ndarray:
    """Adjust thresholds for saturation: scores beyond either end of the int64 range tie there."""
    return np.where(
        thresholds <= SCORE_RANGE.min, -np.inf, np.minimum(thresholds, SCORE_RANGE.max)
    )
