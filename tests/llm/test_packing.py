"""Tests for sequence packing, using tokenizer round trips and a best-fit-decreasing baseline."""

import os
import random
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termloom.llm.jobs import pack_sequences
from termloom.llm.packing import assemble_sequences, pack_documents, pack_pieces
from termloom.llm.tokenizing import (
    _encode_by_word,
    _with_empty_cache,
    _supports_wordwise_encoding,
)
from tests.builders import plan_of
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, prose, table

PIECES_SCHEMA = "doc_id BIGINT, length BIGINT, piece INT, rank STRING, offset STRING"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_token_ids_match_tokenizer_output(spark, name):
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rows = [(i, prose(rng, rng.randint(1, 200))) for i in range(100)] + EDGE_CASE_ROWS
    rows.append((200, "It's ΟΔΟΣ e\u0301 \u0301x a<|endoftext|>b \u2003 \u0085 3.14"))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 256)):
            expected[doc_id, piece, start, ids[start : start + 256].tobytes()] += 1

    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(name), 256, end_id=1
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    def get_piece_ids(row):
        return bytes(
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        )

    assert count_valid_sequences(packed_rows, 256) == len(sequences)
    assert Counter((*row[:3], get_piece_ids(row)) for row in packed_rows) == expected


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 512),
        lambda rng: min(512, 1 + int(rng.lognormvariate(4, 1))),
        lambda rng: rng.choice([3, 3, 3, 171, 257]),
    ],
    ids=["uniform", "skewed", "ties"],
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, draw):
    rng = random.Random(7)
    rows = [(i % 1000, draw(rng), 0, "own") for i in range(4000)]
    packed_rows = pack_pieces(table(spark, rows, PIECES_SCHEMA), 512).collect()
    assert Counter(row[:4] for row in packed_rows) == Counter(rows)
    baseline_count = best_fit_decreasing([row[1] for row in rows], 512)
    assert count_valid_sequences(packed_rows, 512) <= 1.002 * baseline_count


def test_packing_is_independent_of_row_order(spark):
    rows = [(i, 1 + i * i % 10) for i in range(50)]
    forward_df, reversed_df = (
        pack_pieces(table(spark, r, PIECES_SCHEMA), 16, ranges=2)
        for r in (rows, rows[::-1])
    )
    assert collect_multiset(forward_df) == collect_multiset(reversed_df)


def test_token_ids_are_materialized_once_and_shuffled_once(spark, written):
    pieces_df = table(spark, [(i, 1 + i % 7, 0) for i in range(200)], PIECES_SCHEMA)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "binary(string(doc_id)) AS ids"), 8, ranges=1
    )
    assert collect_multiset(packed_df, "doc_id", "ids") == Counter(
        (i, b"%d" % i) for i in range(200)
    )
    assert sum("ids:binary" in df.schema.simpleString() for df in written) == 1
    assert not any("ids:binary" in plan_of(df) for df in written[1:])
    assert (
        len(re.findall(r"\) Exchange\nInput.*\b(?:row|ids)#", plan_of(packed_df))) == 1
    )


def test_rejects_piece_longer_than_sequence_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(table(spark, [(1, 9)], PIECES_SCHEMA), 8)


def test_empty_input_produces_no_pieces(spark):
    packed_df = pack_documents(
        documents(spark, []), tokenizer_file("word_bpe_49k.json"), 8, 1
    )
    assert packed_df.collect() == []


def test_token_id_checksums_match_tokenizer_on_random_unicode(spark, tmp_path):
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    assert _supports_wordwise_encoding(tokenizer)
    unicode_ranges = [
        (0, 0x600),
        (0x1E00, 0x2200),
        (0xFB00, 0xFB50),
        (0x1D400, 0x1D440),
    ]
    rare_chars = [
        chr(code) for start, end in unicode_ranges for code in range(start, end)
    ]
    common_fragments = [*"aZsİΣß..,,'  \u0301\u0307", "<|endoftext|>"]

    def generate_text():
        return "".join(
            rng.choice(rng.choice([rare_chars, common_fragments])) for _ in range(12)
        )

    texts = [
        "BİLGİ.",
        *(f"A{char}. {char}," for char in rare_chars),
        *(generate_text() for _ in range(20_000)),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    expected_ids = (
        [*enc.ids, 1] for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
    )
    assert collect_multiset(
        pack_sequences(spark, str(tmp_path)), "doc_id", "length", "ids_crc32"
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids in enumerate(expected_ids)
    )


class ChecksumTokenizer:
    """Fake tokenizer that encodes each string as its CRC32 and records each call's input size."""

    def __init__(self):
        self.calls = []

    def encode_batch_fast(self, strings, add_special_tokens):
        self.calls.append(sum(map(len, strings)))
        return [SimpleNamespace(ids=[zlib.crc32(text.encode())]) for text in strings]


def test_cache_and_tokenizer_batch_sizes_are_bounded_for_long_words():
    tokenizer = ChecksumTokenizer()
    baseline_bytes = pa.total_allocated_bytes()
    state = _with_empty_cache(tokenizer)

    def measure_tokenized_bytes(numbers):
        words = [f"{number:04000}" for number in numbers]
        tokenizer.calls.clear()
        ids, _ = _encode_by_word(state, pa.array([" ".join(words)]))
        assert ids.tolist() == [zlib.crc32(word.encode()) for word in words]
        assert max(tokenizer.calls, default=0) < 2**16
        return sum(tokenizer.calls)

    for start in range(1, 16_000, 500):
        measure_tokenized_bytes([0, *range(start, start + 500)])
    assert pa.total_allocated_bytes() - baseline_bytes < 2**25
    assert measure_tokenized_bytes([16_000, 0, 14_000, 15_000]) == 0
    assert measure_tokenized_bytes([13_000, 1, 0]) == 4000
    assert measure_tokenized_bytes([]) == 0
