"""Product quantization of vectors, using exact k-means with norm-of-sum bounds.

Each subvector keeps an upper bound on the distance to its assigned centroid, and a lower bound on
the distance to each group of other centroids. A bound is an exact distance from an earlier
iteration, tagged with that iteration. All previous codebooks are retained, so the bound is relaxed
by the centroids' net drift since then. This norm of the sum of their updates never exceeds the sum
of the norms (Newling and Fleuret, "Fast k-means with accurate bounds", 2016). Only groups that
cannot be pruned by their bound are rescanned, so the codes match those of a full scan.

Bounds are materialized alongside the vectors, both packed into the smallest integer types that fit.
Vectors are never shuffled. Only the codebooks, whose size is fixed by the parameters, are collected
to the driver.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    conv,
    desc,
    explode_outer,
    flatten,
    from_json,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from termloom.llm import arrays
from termloom.operators.skew import repartition_across_cores
from termloom.sources.measures import get_write_metrics
from termloom.sources.scratch import materialize

_CENTROIDS_PER_GROUP = 8
_MAX_CENTROIDS = 256
_CODEBOOKS_TYPE = "ARRAY<ARRAY<ARRAY<BIGINT>>>"

# Sentinel for "no centroid", larger than any real squared distance.
_MAX_DISTANCE = 2**62


@dataclass(frozen=True)
class ProductCodes:
    """Encoded ``rows`` and their ``codebooks``, indexed by subspace, centroid and component.

    ``distances`` holds the number of distance computations in each assignment step.
    """

    rows: DataFrame
    codebooks: np.ndarray
    distances: list[int]

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode new vectors with the existing codebooks, without retraining.

        Edge cases follow :func:`compress_vectors`, with the dimension taken from the codebooks.
        """
        parts, entries, width = self.codebooks.shape
        valid_df = _filter_valid_vectors(vectors).filter(
            size("vector") == parts * width
        )
        dimension, *extrema = _infer_dimension_and_range(valid_df, parts)
        if dimension:
            extrema += [int(self.codebooks.min()), int(self.codebooks.max())]
        codec = VectorCodec(
            parts, width, entries, 0, min(extrema), max(extrema) - min(extrema)
        )
        encoded_df = _assign_codes(
            repartition_across_cores(valid_df),
            self.codebooks[None],
            codec,
            is_last=True,
        )
        return encoded_df.select("row.*", "code", "error")

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code, with squared error ``error``. Nulls are preserved."""
        codebooks = from_json(lit(json.dumps(self.codebooks.tolist())), _CODEBOOKS_TYPE)
        hex_bytes = regexp_extract_all(F.hex(code), lit(".."), 0)
        centroids = transform(
            hex_bytes, lambda x, i: codebooks[i][conv(x, 16, 10).cast("int")]
        )
        return flatten(centroids)


@dataclass
class Bounds:
    """Centroid assignments and squared-distance bounds for one subspace of a batch of vectors."""

    entry: np.ndarray
    upper: np.ndarray
    upper_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray

    @classmethod
    def unknown(cls, num_rows: int, entries: int) -> "Bounds":
        """Create initial bounds that prune no centroids."""
        zeros = partial(np.zeros, dtype=np.int64)
        shape = (num_rows, -(-entries // _CENTROIDS_PER_GROUP))
        return cls(
            zeros(num_rows),
            np.full(num_rows, _MAX_DISTANCE),
            zeros(num_rows),
            zeros(shape),
            zeros(shape),
        )

    def assign(self, points: np.ndarray, history: np.ndarray) -> np.ndarray:
        """Assign points to their nearest centroids and count the distances computed per row.

        ``history`` holds this subspace's codebook for every iteration; the last one is current.
        """
        current_round = len(history) - 1
        codebook = history[-1]
        group_starts = np.arange(0, len(codebook), _CENTROIDS_PER_GROUP)
        drift = np.sqrt(_squared_norms(history - codebook))
        max_group_drift = np.maximum.reduceat(drift, group_starts, axis=1)
        slack = max_group_drift[self.lower_round, np.arange(len(group_starts))]

        def may_be_nearer(upper_bound: np.ndarray) -> np.ndarray:
            # The tolerance covers floating-point error and prevents ties from being pruned.
            return np.sqrt(self.lower) <= (upper_bound[:, None] + slack) * (1 + 1e-12)

        relaxed_upper = np.sqrt(self.upper) + drift[self.upper_round, self.entry]
        needs_check = may_be_nearer(relaxed_upper).any(axis=1)
        self.upper[needs_check] = _squared_norms(
            points[needs_check] - codebook[self.entry[needs_check]]
        )
        self.upper_round[needs_check] = current_round
        scan_mask = may_be_nearer(np.sqrt(self.upper)) & needs_check[:, None]
        rows = np.flatnonzero(scan_mask.any(axis=1))
        # After a reassignment the old centroid counts toward its group's bound, so refresh it too.
        scan_mask[rows, self.entry[rows] // _CENTROIDS_PER_GROUP] = True
        self._rescan(points, np.split(codebook, group_starts[1:]), scan_mask)
        self.lower_round = np.where(scan_mask, current_round, self.lower_round)
        return needs_check + scan_mask @ np.diff(group_starts, append=len(codebook))

    def _rescan(
        self, points: np.ndarray, groups: list[np.ndarray], scan_mask: np.ndarray
    ) -> None:
        """Pick each row's nearest centroid in the ``scan_mask`` groups and set exact bounds."""
        group_rows = [np.flatnonzero(column) for column in scan_mask.T]
        group_distances = [
            _squared_distances(group, points[rows])
            for group, rows in zip(groups, group_rows)
        ]
        for group_idx, (rows, distances) in enumerate(zip(group_rows, group_distances)):
            self.lower[rows, group_idx] = distances.min(axis=0)
        nearest_groups = np.where(scan_mask, self.lower, _MAX_DISTANCE).argmin(axis=1)
        for group_idx, (rows, distances) in enumerate(zip(group_rows, group_distances)):
            is_nearest = nearest_groups[rows] == group_idx
            rows, distances = rows[is_nearest], distances[:, is_nearest]
            nearest = distances.argmin(axis=0)
            self.entry[rows] = group_idx * _CENTROIDS_PER_GROUP + nearest
            self.upper[rows] = self.lower[rows, group_idx]
            distances[nearest, np.arange(len(rows))] = _MAX_DISTANCE
            self.lower[rows, group_idx] = distances.min(axis=0)


_BOUND_FIELDS = [field.name for field in fields(Bounds)]


@dataclass(frozen=True)
class VectorCodec:
    """Binary codec for vectors and bounds, storing offsets from ``least`` of up to ``spread``."""

    parts: int
    width: int
    entries: int
    rounds: int
    least: int
    spread: int

    def __post_init__(self):
        if self.parts * self.width * self.spread**2 >= _MAX_DISTANCE:
            raise ValueError(
                "the components lie too far apart for exact 64-bit distances"
            )

    def pack_points(self, points: np.ndarray) -> pa.Array:
        return _to_bytes((points - self.least).astype(np.min_scalar_type(self.spread)))

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Convert packed or list vectors to an array indexed by row, subspace and component."""
        if pa.types.is_nested(vectors.type):
            flat = arrays.from_list_array(vectors)[0]
        else:
            flat = _from_bytes(vectors, np.min_scalar_type(self.spread)).astype(
                np.int64
            )
            flat += self.least
        return flat.reshape(-1, self.parts, self.width)

    def pack_bounds(self, bounds_by_part: list[Bounds]) -> pa.Array:
        records = np.empty((len(bounds_by_part[0].entry), self.parts), self._record())
        for part, bounds in enumerate(bounds_by_part):
            for name in _BOUND_FIELDS:
                # Clamping only affects groups with no other centroids, where any bound is valid.
                max_value = min(np.iinfo(records[name].dtype).max, _MAX_DISTANCE)
                records[name][:, part] = np.minimum(getattr(bounds, name), max_value)
        return _to_bytes(records)

    def bounds(self, packed: pa.Array) -> list[Bounds]:
        records = _from_bytes(packed, self._record()).reshape(-1, self.parts)
        return [
            Bounds(*(part[name].astype(np.int64) for name in _BOUND_FIELDS))
            for part in records.T
        ]

    def _record(self) -> np.dtype:
        distance_dtype = np.min_scalar_type(self.width * self.spread**2)
        round_dtype = np.min_scalar_type(self.rounds)
        shape = (-(-self.entries // _CENTROIDS_PER_GROUP),)
        dtypes = [
            np.uint8,
            distance_dtype,
            round_dtype,
            (distance_dtype, shape),
            (round_dtype, shape),
        ]
        return np.dtype(list(zip(_BOUND_FIELDS, dtypes, strict=True)))


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2
) -> ProductCodes:
    """Train a codebook for each of ``parts`` equal slices of the integer ``vector`` and encode it.

    Codebooks are seeded from the ``entries`` vectors with the smallest ``vec_id``, or from all
    vectors if there are fewer. Each iteration sets a centroid to the floored mean of its assigned
    subvectors; empty clusters keep their centroid. Ties resolve to the lowest centroid index. Rows
    keep their other columns and gain a ``code`` (one byte per subspace) and the squared ``error``,
    overwriting any columns with those names.

    Vectors that are null, empty, contain nulls or differ from the most common dimension are
    dropped. Rows are not deduplicated. Duplicate ids are ordered by vector and null ids sort last.
    Empty input yields no rows and empty codebooks. Raises ``ValueError`` if the dimension is not
    divisible by ``parts``, or if a squared distance could overflow 64 bits.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= _MAX_CENTROIDS:
        raise ValueError(
            f"codes need one or more parts and 1 to {_MAX_CENTROIDS} entries for each"
        )
    valid_df = _filter_valid_vectors(vectors)
    dimension, min_value, max_value = _infer_dimension_and_range(valid_df, parts)
    state = valid_df.filter(size("vector") == dimension)
    seeds = (
        state.orderBy(asc_nulls_last("row.vec_id"), "vector")
        .select("vector")
        .take(entries)
    )
    codec = VectorCodec(
        parts, dimension // parts, len(seeds), rounds, min_value, max_value - min_value
    )
    initial_centroids = np.array([seed.vector for seed in seeds], np.int64)
    history = [initial_centroids.reshape(len(seeds), parts, codec.width).swapaxes(0, 1)]

    state = repartition_across_cores(state)
    distance_counts = []
    for remaining in range(rounds, -1, -1):
        assigned_df = _assign_codes(
            state, np.stack(history), codec, is_last=not remaining
        )
        state = materialize(assigned_df, tight=True, distances=F.sum("distances"))
        distance_counts.append(get_write_metrics(state)["distances"] or 0)
        if remaining:
            history.append(_update_centroids(state, history[-1], codec))
    return ProductCodes(
        state.select("row.*", "code", "error"), history[-1], distance_counts
    )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _squared_distances(entries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, indexed by centroid and point."""
    distances = np.zeros((len(entries), len(points)), np.int64)
    for centroid_coords, point_coords in zip(
        entries.T, np.ascontiguousarray(points.T), strict=True
    ):
        differences = point_coords - centroid_coords[:, None]
        distances += np.square(differences, out=differences)
    return distances


def _to_bytes(rows: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(rows[0].nbytes)
    data = pa.py_buffer(rows.tobytes())
    return pa.Array.from_buffers(arrow_type, len(rows), [None, data]).cast(pa.binary())


def _from_bytes(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep non-empty, null-free vectors and nest the other columns in a ``row`` struct."""
    other_columns = vectors.drop("vector", "code", "error").columns
    # The explode blocks predicate pushdown, which would re-evaluate the caller's vector expression.
    vector = explode_outer(array(col("vector").cast("array<bigint>"))).alias("vector")
    df = vectors.select(struct(*other_columns).alias("row"), vector)
    return df.filter("size(vector) > 0 AND size(array_compact(vector)) = size(vector)")


def _infer_dimension_and_range(df: DataFrame, parts: int) -> tuple[int, int, int]:
    """Return the most common dimension and the min and max component of vectors that have it."""
    stats = (
        df.groupBy(size("vector").alias("length"))
        .agg(
            F.count("*").alias("rows"),
            F.min(array_min("vector")),
            F.max(array_max("vector")),
        )
        .orderBy(desc("rows"), "length")
        .first()
    )
    dimension, _, min_value, max_value = stats or (0, 0, 0, 0)
    if dimension % parts:
        raise ValueError(
            f"vectors of {dimension} components cannot be cut into {parts} equal parts"
        )
    return dimension, min_value, max_value


def _assign_codes(
    state: DataFrame, history: np.ndarray, codec: VectorCodec, is_last: bool
) -> DataFrame:
    """Encode rows with the latest codebooks, keeping any state the next iteration needs."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points, parts = codec.points(batch["vector"]), np.arange(codec.parts)
            if "bounds" in batch.schema.names:
                bounds = codec.bounds(batch["bounds"])
            else:
                bounds = [Bounds.unknown(len(batch), codec.entries) for _ in parts]
            distance_counts = sum(
                bounds[i].assign(points[:, i].copy(), history[:, i]) for i in parts
            )
            codes = np.column_stack([part.entry for part in bounds])
            columns = {
                "row": batch["row"],
                "code": _to_bytes(codes.astype(np.uint8)),
                "error": _squared_norms(points - history[-1][parts, codes]).sum(axis=1),
                "distances": distance_counts,
            }
            if not is_last:
                columns["vector"] = codec.pack_points(points)
                columns["bounds"] = codec.pack_bounds(bounds)
            yield pa.record_batch(columns)

    output_ddl = "code BINARY, error BIGINT, distances BIGINT"
    output_ddl += "" if is_last else ", vector BINARY, bounds BINARY"
    schema = StructType([state.schema["row"], *StructType.fromDDL(output_ddl)])
    return state.drop("code", "error", "distances").mapInArrow(assign_batches, schema)


def _update_centroids(
    state: DataFrame, codebooks: np.ndarray, codec: VectorCodec
) -> np.ndarray:
    """Compute the next codebooks, pre-aggregating per task so large clusters do not cause skew."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_ids = np.arange(codebooks.size).reshape(codebooks.shape)
        totals, counts = np.zeros((2, codebooks.size), np.int64)
        for batch in filter(len, batches):
            codes = _from_bytes(batch["code"], np.uint8).reshape(-1, codec.parts)
            cells = cell_ids[np.arange(codec.parts), codes].ravel()
            np.add.at(
                totals, cells, codec.points(batch["vector"]).ravel() - codec.least
            )
            counts += np.bincount(cells, minlength=codebooks.size)
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonempty, "total": totals[nonempty], "count": counts[nonempty]}
        )

    sums = (
        state.select("vector", "code")
        .mapInArrow(aggregate_partition, "cell BIGINT, total BIGINT, count BIGINT")
        .groupBy("cell")
        .agg(F.sum("total"), F.sum("count"))
        .toArrow()
    )
    cell, total, count = (column.to_numpy() for column in sums.columns)
    means = codebooks.copy()
    means.flat[cell] = total // count + codec.least
    return means
