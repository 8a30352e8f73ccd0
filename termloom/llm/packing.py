"""Pack document pieces into training sequences using bulk-synchronous best-fit bin packing.

Pieces are range-sorted by descending length and then identified by rank. Pieces of equal length are
run-length encoded as one *run*, as are consecutive sequences with equal gaps (free space). Ties
therefore never cause a hot key, and step size depends on capacity, not corpus size. In each step:

1. Pending pieces and gaps are range-partitioned by size, with one task per range.
2. Each task scans its pieces from longest to shortest and assigns each to the smallest gap that
   fits. When pieces compete for a gap, the lowest ranks take priority.
3. The remaining gaps and unmatched pieces are repartitioned for the next step.

Only the top range can determine that no gap fits a piece, so only it opens new sequences. The
number of ranges halves at each step. Finally, pieces are joined to their placements by rank.

These steps use only the sort keys. The payload of a piece, such as its token ids, is materialized
once and shuffled once, for the final join.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from termloom.llm.tokenizing import tokenize_pieces
from termloom.operators.skew import lookup_join, number_rows_distributed
from termloom.sources.scratch import materialize

_WAITING, _GAP, _PLACED = range(3)

# Number of consecutive pieces shuffled to the same task, since they compress better together.
_BUNDLE_SIZE = 64


class _Run(NamedTuple):
    """A run of ``amount`` pieces or gaps of equal ``size``. Ranks or sequence ids start at ``first``.

    Placed runs put ``each`` pieces at ``offset`` in consecutive sequences starting at ``sequence``.
    """

    kind: int
    size: int
    first: int
    amount: int
    sequence: int = 0
    each: int = 0
    offset: int = 0


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents with :func:`tokenize_pieces` and pack them with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_pieces(docs, tokenizer_file, capacity, end_id), capacity
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    tiebreak_cols: Sequence[str] = ("doc_id", "piece"),
    ranges: int = 8,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, replacing any columns with those names.

    Pieces in a sequence are contiguous, with total ``length`` at most ``capacity``. Equal lengths
    are ordered by ``tiebreak_cols`` for determinism, and duplicate rows are each placed. Empty input
    returns no rows. Raises ``ValueError`` unless all lengths are between 1 and ``capacity``.
    """
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("bigint"),
            monotonically_increasing_id().alias("serial"),
        ),
        tight=True,
    )
    tiebreakers = {f"tie{i}": col("row")[name] for i, name in enumerate(tiebreak_cols)}
    sort_keys = [desc("length"), *tiebreakers, "serial"]
    ranked = number_rows_distributed(
        rows.withColumns(tiebreakers).drop("row"), [], sort_keys, "rank", "bigint"
    )
    placed_runs = _place_runs(ranked, capacity, ranges)

    # Bin the ranks for the range join. With one bin per run, a rank joins two runs on average.
    num_pieces, num_runs = placed_runs.agg(F.sum("amount"), count("*")).first()
    stride = math.ceil(num_pieces / num_runs) if num_runs else 1
    strides_expr = f"explode(sequence(first DIV {stride}, (first + amount - 1) DIV {stride})) AS stride"
    placements = materialize(placed_runs.selectExpr("*", strides_expr))
    bundle_expr = f"serial DIV {_BUNDLE_SIZE} AS bundle"
    placement_map_expr = (
        "map_from_entries(collect_list(struct(serial, struct(sequence_id, offset))))"
    )
    bundles = (
        lookup_join(
            ranked.selectExpr("*", f"rank DIV {stride} AS stride"),
            placements,
            ["stride"],
        )
        .filter("rank >= first AND rank < first + amount")
        .selectExpr(
            bundle_expr,
            "serial",
            "sequence + (rank - first) DIV each AS sequence_id",
            "offset + (rank - first) % each * size AS offset",
        )
        .repartition("bundle")
        .groupBy("bundle")
        .agg(expr(placement_map_expr).alias("places"))
    )
    return (
        rows.selectExpr("row", "serial", bundle_expr)
        .join(bundles.hint("merge"), "bundle")
        .selectExpr("row", "places[serial] AS place")
        .select("row.*", "place.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and ``ids``.

    Null and duplicate ids are preserved, other columns are ignored, and empty input returns no
    rows. Sequence size is bounded by the capacity, regardless of document length.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _place_runs(ranked: DataFrame, capacity: int, ranges: int) -> DataFrame:
    """Run packing steps until no pieces are pending, and return the placed runs from all steps."""
    state = materialize(
        ranked.groupBy(col("length").alias("size"))
        .agg(F.min("rank").alias("first"), count("*").alias("amount"))
        .withColumns(
            {name: lit(0) for name in _Run._field_defaults} | {"kind": lit(_WAITING)}
        )
        .select(*(col(name).cast("bigint") for name in _Run._fields))
    )
    states = [state]
    while (
        pending := state.filter(col("kind") == _WAITING)
        .select("size")
        .take(capacity + 1)
    ):
        sizes = sorted(row.size or 0 for row in pending)
        if sizes[0] < 1 or sizes[-1] > capacity:
            raise ValueError(f"every length must be between 1 and {capacity}")
        range_bounds = sorted({sizes[len(sizes) * i // ranges] for i in range(ranges)})
        state = materialize(_run_packing_step(state, range_bounds, capacity))
        states.append(state)
        ranges = max(ranges // 2, 1)
    return reduce(DataFrame.union, states).filter(col("kind") == _PLACED)


def _run_packing_step(
    state: DataFrame, range_bounds: list[int], capacity: int
) -> DataFrame:
    def pack_range(key: tuple, runs: pa.Table) -> pa.Table:
        sorted_runs = sorted(
            _Run(**row) for row in runs.drop_columns("range").to_pylist()
        )
        is_top_range = key[0].as_py() == len(range_bounds)
        return pa.Table.from_pylist(
            [
                run._asdict()
                for run in _match_runs_to_gaps(sorted_runs, capacity, is_top_range)
            ]
        )

    range_id = sum((col("size") >= bound).cast("int") for bound in range_bounds)
    # Gaps smaller than the shortest pending piece can never be filled.
    return (
        state.filter((col("kind") != _PLACED) & (col("size") >= range_bounds[0]))
        .withColumn("range", range_id)
        .repartition(len(range_bounds), "range")
        .groupBy("range")
        .applyInArrow(pack_range, ", ".join(f"{name} BIGINT" for name in _Run._fields))
    )


def _match_runs_to_gaps(
    runs: list[_Run], capacity: int, allow_new_sequences: bool
) -> Iterator[_Run]:
    """Best-fit one range's sorted runs. Yield placed pieces, unmatched pieces and remaining gaps."""
    gaps = [run for run in runs if run.kind == _GAP]
    for _, length, rank, remaining, *_ in reversed(
        [run for run in runs if run.kind == _WAITING]
    ):
        while remaining:
            best_fit_index = bisect_left(gaps, (_GAP, length))
            if best_fit_index < len(gaps):
                gap = gaps.pop(best_fit_index)
            elif allow_new_sequences:
                # Reuse piece ranks as the ids of new sequences, which guarantees uniqueness.
                gap = _Run(_GAP, capacity, rank, -(-remaining // (capacity // length)))
            else:
                yield _Run(_WAITING, length, rank, remaining)
                break
            per_gap = min(gap.size // length, remaining)
            num_filled = min(gap.amount, remaining // per_gap)
            yield _Run(
                _PLACED,
                length,
                rank,
                num_filled * per_gap,
                gap.first,
                per_gap,
                capacity - gap.size,
            )
            if gap.size > per_gap * length:
                insort(
                    gaps, _Run(_GAP, gap.size - per_gap * length, gap.first, num_filled)
                )
            if gap.amount > num_filled:
                insort(
                    gaps,
                    _Run(
                        _GAP, gap.size, gap.first + num_filled, gap.amount - num_filled
                    ),
                )
            rank = rank + num_filled * per_gap
            remaining = remaining - num_filled * per_gap
    yield from gaps
