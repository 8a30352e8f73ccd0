"""Count n-grams across a corpus and route the counts back to the documents that contain them.

Texts are tokenised once into materialized blocks. Each block sends its distinct n-grams to shards
partitioned by hash, so even the most frequent n-gram is sent only once per block. Each shard sums
the counts and responds in request order, so responses can omit the keys. Blocks and shards are
bounded in size and grow in number with the corpus. No n-grams are pruned.

An all-to-all exchange between blocks and shards would need a number of messages quadratic in corpus
size, so each sender writes to a bounded number of hash ranges. When a range spans multiple shards,
*relays* each merge requests from a subset of senders and forward them to narrower ranges, as in a
butterfly network. Each hop then sends a linear number of messages and deduplicates frequent n-grams.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from termloom.llm import arrays, texts
from termloom.operators.skew import repartition_across_cores
from termloom.sources.scratch import materialize

# Corpus splits. Training texts are either retained or deleted; held-out texts are never counted.
RETAINED, DELETED, HELD_OUT = range(3)

_SHARDS_PER_TASK = 2
_RELAY_KEYS = ("relay", "part", "shard")

_BLOCK_SCHEMA = (
    "part INT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, tokens BIGINT,"
    " word_hashes BINARY, word_ids BINARY"
)
_REQUEST_SCHEMA = (
    "sender BIGINT, part INT, shard BIGINT, keys ARRAY<BIGINT>, counts ARRAY<{}>"
)
_RESPONSE_SCHEMA = (
    "sender BIGINT, part INT, shard BIGINT, training ARRAY<BIGINT>, retained ARRAY<BIGINT>,"
    " types BIGINT"
)


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents. ``counts[n - 1]`` holds the count of the n-gram ending at each token."""

    part: int
    doc_ids: pa.Array
    lengths: np.ndarray
    counts: list[np.ndarray]


@dataclass(frozen=True)
class CorpusTotals:
    """Totals for the counted texts. ``types`` is the number of distinct training tokens."""

    documents: int
    tokens: int
    types: int


class NgramCounts:
    """Corpus-wide n-gram counts, up to ``order``, for every token in the corpus.

    Tokens are ASCII-lowercased words, plus one end token per text. N-grams are identified by a
    64-bit hash. ``part`` assigns each row to a split, ``block_bytes`` bounds memory per task, and
    ``fan_out`` limits the number of messages sent by each block or relay.
    """

    def __init__(
        self, docs: DataFrame, part: Column, order: int, block_bytes: int, fan_out: int
    ):
        doc_id = col("doc_id").cast("bigint")
        rows = docs.select(doc_id, texts.text_or_empty("text"), part.alias("part"))
        self._order = order
        self._blocks = materialize(
            repartition_across_cores(rows)
            .mapInArrow(lambda batches: _tokenize(batches, block_bytes), _BLOCK_SCHEMA)
            .withColumn("block", monotonically_increasing_id())
        )
        split_totals = self._blocks.groupBy("part").agg(
            F.sum(size("lengths")), F.sum("tokens")
        )
        sizes = np.zeros((3, 2), np.int64)
        for split_id, num_docs, num_tokens in split_totals.collect():
            sizes[split_id] = num_docs, num_tokens

        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(8 * int(sizes[:, 1].sum()) / block_bytes), 8 * num_cores
        )
        self._widths = range_widths(num_shards, fan_out)
        responses = [materialize(self._exchange(n)) for n in range(1, order + 1)]
        self._answers = reduce(DataFrame.union, responses)
        vocab_size = responses[0].agg(F.sum("types")).first()[0] or 0
        self.retained = CorpusTotals(*sizes[RETAINED].tolist(), vocab_size)
        self.training = CorpusTotals(
            *(sizes[RETAINED] + sizes[DELETED]).tolist(), vocab_size
        )

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using counts from all training texts."""
        return self._map(lit(True), "training", func, schema)

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to blocks in the deleted split, using only the retained split's counts."""
        return self._map(col("part") == DELETED, "retained", func, schema)

    def requests(self, n: int) -> list[DataFrame]:
        """Return each hop's requests for order ``n``. ``shard`` is the start of the target range."""
        num_shards, width = self._widths[:2]

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in batch.to_struct_array()
            ):
                keys, counts = np.unique(_ngram_keys(block, n), return_counts=True)
                sender = block["block"], block["part"]
                yield _build_request(
                    *sender, keys, counts.astype(np.int32), num_shards, width
                )

        hops = [
            self._blocks.drop("doc_ids").mapInArrow(
                emit_requests, _REQUEST_SCHEMA.format("INT")
            )
        ]
        for in_width, out_width in pairwise(self._widths[1:]):
            relays = self._at_relays(hops[-1], in_width)
            hops.append(
                relays.applyInArrow(
                    _make_request_merger(num_shards, out_width),
                    _REQUEST_SCHEMA.format("LONG"),
                )
            )
        return hops

    def _exchange(self, n: int) -> DataFrame:
        *relay_hops, final_hop = self.requests(n)
        responses = self._grouped(final_hop, "shard").applyInArrow(
            _aggregate_shard_counts, _RESPONSE_SCHEMA
        )
        for requests, width in reversed(
            list(zip(relay_hops, self._widths[1:-1], strict=True))
        ):
            relay_cols = {
                "relay": col("sender"),
                "shard": expr(f"shard - shard % {width}"),
            }
            responses = responses.withColumn("place", col("shard"))
            responses_by_relay = self._grouped(
                responses.withColumns(relay_cols), *_RELAY_KEYS
            )
            cogrouped = self._at_relays(requests, width).cogroup(responses_by_relay)
            responses = cogrouped.applyInArrow(_route_responses, _RESPONSE_SCHEMA)
        return responses.withColumnRenamed("sender", "block").withColumn("n", lit(n))

    def _at_relays(self, requests: DataFrame, width: int) -> GroupedData:
        """Group requests by relay. One relay per shard keeps a relay's load within a shard's."""
        relay = pmod(xxhash64("sender", "shard"), lit(width))
        return self._grouped(requests.withColumn("relay", relay), *_RELAY_KEYS)

    def _grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(
            math.ceil(self._widths[0] / _SHARDS_PER_TASK), *keys
        ).groupBy(*keys)

    def _map(
        self, condition: Column, count_col: str, func: Callable, schema: str
    ) -> DataFrame:
        order = self._order

        def apply_to_block(block_table: pa.Table, answers: pa.Table) -> pa.Table:
            block = block_table.to_struct_array()[0]
            counts = []
            for n in range(1, order + 1):
                sorted_responses = answers.filter(pc.equal(answers["n"], n)).sort_by(
                    "shard"
                )
                _, inverse = np.unique(_ngram_keys(block, n), return_inverse=True)
                counts.append(
                    pc.list_flatten(sorted_responses[count_col]).to_numpy()[inverse]
                )
            part = block["part"].as_py()
            lengths = block["lengths"].values.to_numpy()
            return func(CountedBlock(part, block["doc_ids"].values, lengths, counts))

        responses = self._answers.filter(condition).select(
            "block", "n", "shard", count_col
        )
        blocks = self._grouped(self._blocks.filter(condition), "block")
        return blocks.cogroup(self._grouped(responses, "block")).applyInArrow(
            apply_to_block, schema
        )


def range_widths(num_shards: int, fan_out: int) -> list[int]:
    """Return the shards per range, from at least ``num_shards`` down to 1 in the fewest hops."""
    num_hops = 1
    while fan_out**num_hops < num_shards:
        num_hops += 1
    widths = [1]
    for hops_left in range(num_hops, 0, -1):
        branching_factor = next(
            k for k in range(1, fan_out + 1) if widths[0] * k**hops_left >= num_shards
        )
        widths.insert(0, widths[0] * branching_factor)
    return widths


def _tokenize(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    split_batches = (
        batch.filter(pc.equal(batch["part"], part))
        for batch in batches
        for part in (RETAINED, DELETED, HELD_OUT)
    )
    for block in texts.blocks(split_batches, block_bytes):
        words = texts.Words.of(pc.ascii_lower(block["text"]))
        # Words are never empty, so the empty string can represent the end token.
        hashes = np.concatenate(
            [texts.hash_texts(pa.array([""])), texts.hash_texts(words.vocabulary)]
        )
        ids = np.insert(words.ids + 1, np.cumsum(words.lengths), 0).astype("<u4")
        # Frequent words have low ids, so their high bytes compress well when stored contiguously.
        byte_planes = ids.view(np.uint8).reshape(-1, 4).T.tobytes()
        yield pa.record_batch(
            {
                "part": block["part"][:1],
                "doc_ids": arrays.to_list_array(
                    block["doc_id"], np.array([len(block)])
                ),
                "lengths": [words.lengths + 1],
                "tokens": [len(ids)],
                "word_hashes": [hashes.tobytes()],
                "word_ids": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )


def _ngram_keys(block: pa.StructScalar, n: int) -> np.ndarray:
    """Hash the n-gram ending at each token, left-padding each text with zeros."""
    byte_planes = pa.decompress(
        block["word_ids"].as_buffer(), 4 * block["tokens"].as_py(), "zstd"
    )
    ids = np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view("<u4")
    keys = lagged_hashes = np.frombuffer(block["word_hashes"].as_py(), np.uint64)[ids]
    doc_starts = arrays.bounds(block["lengths"].values.to_numpy())[:-1]
    for _ in range(n - 1):
        lagged_hashes = np.roll(lagged_hashes, 1)
        lagged_hashes[doc_starts] = 0
        keys = arrays.splitmix64(keys) + lagged_hashes
    return keys


def _build_request(
    sender: pa.Scalar,
    part: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    width: int,
) -> pa.RecordBatch:
    """Partition sorted, distinct n-gram keys into one request row per range of ``width`` shards."""
    hashes_per_range = np.uint64((2**64 // num_shards + 1) * width)
    range_ids, lengths = np.unique(keys // hashes_per_range, return_counts=True)
    return pa.record_batch(
        {
            "sender": pa.repeat(sender, len(range_ids)),
            "part": pa.repeat(part, len(range_ids)),
            "shard": range_ids.view(np.int64) * width,
            "keys": arrays.to_list_array(keys.view(np.int64), lengths),
            "counts": arrays.to_list_array(counts, lengths),
        }
    )


def _make_request_merger(num_shards: int, width: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges a relay's requests into one per range of ``width`` shards."""

    def merge_requests(requests: pa.Table) -> pa.Table:
        keys, inverse, _ = _distinct_keys(requests)
        counts = np.bincount(
            inverse, arrays.from_list_array(requests["counts"])[0]
        ).astype(np.int64)
        sender = requests["relay"][0], requests["part"][0]
        return pa.Table.from_batches(
            [_build_request(*sender, keys, counts, num_shards, width)]
        )

    return merge_requests


def _route_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    """Route the responses received by a relay back to the requesting senders."""
    _, inverse, lengths = _distinct_keys(requests)
    answers = answers.sort_by("place")
    routed_counts = {}
    for name in ("training", "retained"):
        totals = pc.list_flatten(answers[name]).to_numpy()
        # Only blocks in the deleted split receive the retained counts.
        has_counts = len(totals) > 0
        routed_counts[name] = arrays.to_list_array(
            totals[inverse] if has_counts else totals, lengths * has_counts
        )
    return _build_responses(requests, pc.sum(answers["types"]).as_py(), **routed_counts)


def _distinct_keys(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the inverse indices and the number of keys per request."""
    keys, lengths = arrays.from_list_array(requests["keys"])
    return *np.unique(keys.view(np.uint64), return_inverse=True), lengths


def _build_responses(
    requests: pa.Table, types: int, training: pa.Array, retained: pa.Array
) -> pa.Table:
    """Build one response per request. Only the first row carries the ``types`` count."""
    routing_cols = {name: requests[name] for name in ("sender", "part", "shard")}
    type_counts = types * (np.arange(len(requests)) == 0)
    return pa.table(
        {
            **routing_cols,
            "training": training,
            "retained": retained,
            "types": type_counts,
        }
    )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts and count the distinct n-grams seen in training."""
    _, inverse, lengths = _distinct_keys(requests)
    counts, _ = arrays.from_list_array(requests["counts"])
    request_splits = requests["part"].to_numpy()
    key_splits = np.repeat(request_splits, lengths)
    training = np.bincount(inverse, counts * (key_splits != HELD_OUT)).astype(np.int64)
    retained = np.bincount(inverse, counts * (key_splits == RETAINED)).astype(np.int64)
    retained_for_deleted = retained[inverse[key_splits == DELETED]]
    return _build_responses(
        requests,
        np.count_nonzero(training),
        arrays.to_list_array(training[inverse], lengths),
        arrays.to_list_array(
            retained_for_deleted, lengths * (request_splits == DELETED)
        ),
    )
