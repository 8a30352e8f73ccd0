"""Tokenize documents and split the token ids into pieces that fit one training sequence."""

import os
from collections.abc import Iterator
from itertools import compress, pairwise
from string import ascii_lowercase
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from termloom.llm import arrays, texts
from termloom.operators.skew import repartition_across_cores

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

# These limits are in bytes because a word can span a whole line in scripts without spaces.
# Tokenizer output takes on the order of 100 times the memory of its input text.
_CACHE_BYTES = 24 * 1024 * 1024
_BYTES_PER_CALL = 8 * 1024

# A trailing full stop or comma is tokenized separately only after one of these letters. Others,
# such as İ, normalize to a letter plus an accent, which then merges with the punctuation.
_PLAIN_ENDINGS = [*ascii_lowercase, *filter(str.isalpha, map(chr, range(0xC0, 0x100)))]
_TRAILING_PUNCTUATION = [".", ","]

# If whole-text and word-by-word encoding of this text give the same ids, the tokenizer ignores
# case and whitespace, and splits each of the letters above from trailing punctuation.
_PROBE_TEXT = (
    " It's 42,\tsaid  Zoë,\r\n'twas\x0ba\x0cWORD-like \u0301 Test. So: .\n"
    + " ".join(
        f"A{letter}{mark}"
        for letter in _PLAIN_ENDINGS
        for mark in _TRAILING_PUNCTUATION
    )
)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and split after every ``max_length`` tokens.

    Each row has the ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length``, and
    its ``ids`` as little-endian uint32 values. Null or empty text produces only the EOS token.
    Duplicate rows and null ids are processed like any other row, and other columns are ignored.
    ``tokenizer_file`` is the path to a local JSON file in the ``tokenizers`` library format.
    """
    if max_length < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _encode_by_word if _supports_wordwise_encoding(tokenizer) else _encode_whole
    )
    # Workers retain broadcast values, so the cache of tokenized words persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        _with_empty_cache(tokenizer)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for block in texts.blocks(batches):
            ids, lengths = encode(broadcast_state.value, block["text"])
            ids = np.insert(ids, np.cumsum(lengths), eos_id).astype("<u4", copy=False)
            yield _pieces(block["doc_id"], ids, lengths + 1, max_length)

    rows = docs.select(col("doc_id").cast("bigint"), texts.text_or_empty("text"))
    return repartition_across_cores(rows).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    doc_indices = arrays.owners(piece_counts)
    piece_indices = arrays.concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = pa.array(ids.itemsize * arrays.bounds(piece_lengths), pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
        }
    )


def _empty_ids() -> pa.ListArray:
    return pa.array([], pa.list_(pa.uint32()))


def _with_empty_cache(tokenizer: Tokenizer) -> SimpleNamespace:
    return SimpleNamespace(tokenizer=tokenizer, cache=[])


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return False
    state = _with_empty_cache(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    return np.array_equal(
        _encode_whole(state, probe)[0], _encode_by_word(state, probe)[0]
    )


def _encode(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    parts = [_empty_ids()]
    for row_slice in arrays.bounded_slices(
        pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL
    ):
        batch = strings[row_slice].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        parts.append(pa.array([encoding.ids for encoding in encodings], parts[0].type))
    return pa.concat_arrays(parts)


def _encode_whole(
    state: SimpleNamespace, block: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return arrays.from_list_array(_encode(state.tokenizer, block))


def _encode_by_word(
    state: SimpleNamespace, block: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each distinct word once, after normalizing case and trailing punctuation."""
    words = texts.Words.of(block)
    parts = texts.Words.of(_normalize_words(words.vocabulary))
    part_tokens = _cached_ids(state, parts.vocabulary)
    token_counts = parts.total(pc.list_value_length(part_tokens).to_numpy())
    word_tokens = arrays.to_list_array(
        part_tokens.take(parts.ids).flatten(), token_counts
    )
    return word_tokens.take(words.ids).flatten().to_numpy(), words.total(token_counts)


def _normalize_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase alphabetic words and insert a space before a trailing full stop or comma."""
    lowered = pc.ascii_lower(words)
    stem = pc.utf8_slice_codeunits(lowered, 0, -1)
    last_char = pc.utf8_slice_codeunits(lowered, -1)
    endings = pa.array(
        [letter + mark for letter in _PLAIN_ENDINGS for mark in _TRAILING_PUNCTUATION]
    )
    has_splittable_ending = pc.is_in(pc.utf8_slice_codeunits(lowered, -2), endings)
    should_split = pc.and_(pc.utf8_is_alpha(stem), has_splittable_ending)
    unsplit = pc.if_else(pc.utf8_is_alpha(words), lowered, words)
    return pc.if_else(
        should_split, pc.binary_join_element_wise(stem, last_char, " "), unsplit
    )


def _cached_ids(state: SimpleNamespace, words: pa.Array) -> pa.ListArray:
    """Return token ids for distinct words, tokenizing only those missing from the LRU cache.

    The cache has one segment per recent block, newest first, holding the words last used in that
    block. Segments are rebuilt one at a time to avoid holding two copies of the cache in memory.
    """
    cached_words = pa.chunked_array(
        [segment["word"] for segment in state.cache], words.type
    )
    positions = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
    is_hit, hit_ids = positions >= 0, []
    for i, (start, end) in enumerate(pairwise(arrays.bounds([*map(len, state.cache)]))):
        hit_ids.append(state.cache[i]["ids"].filter(is_hit[start:end]))
        state.cache[i] = state.cache[i].filter(~is_hit[start:end])
    misses = np.delete(np.arange(len(words)), positions[is_hit])
    token_ids = pa.concat_arrays(
        [*hit_ids, _encode(state.tokenizer, words.take(misses))]
    )
    token_ids = token_ids.take(np.argsort(np.concatenate([positions[is_hit], misses])))
    segments = [
        *filter(len, [pa.record_batch({"word": words, "ids": token_ids}), *state.cache])
    ]
    state.cache = [
        *compress(
            segments,
            np.cumsum([segment.nbytes for segment in segments]) <= _CACHE_BYTES,
        )
    ]
    return token_ids
