"""Edit-tolerant fingerprints based on a randomised embedding of edit distance in Hamming distance.

A random walk over a text emits the current character, then advances or stays according to a random
bit for that character and step (Chakraborty, Goldenberg and Koucký, 2016). All texts share the bits.
After an edit, the walks over two texts diverge until they reach corresponding positions at the same
step, after which their output agrees again. A fingerprint samples bits from the output of several
walks. LSH bands of these samples generate near-duplicate candidates, verified by exact edit distance.

Walks need on the order of a hundred characters per edit to resynchronise. Candidates with denser
edits come from additional bands, the *anchors*: minhashes of shingles that fit between edits.
"""

import math
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    concat,
    conv,
    lit,
    regexp_extract_all,
    sha2,
    shiftright,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from termloom.llm import arrays, texts
from termloom.llm.linking import Comparison, DuplicateGroups, Matcher
from termloom.operators.skew import repartition_across_cores

WALKS, SAMPLES_PER_WALK = 4, 64
DIGITS = WALKS * SAMPLES_PER_WALK
_DIGITS_PER_BAND = 8

# Period of the random bit sequence, chosen so that lookups can use 16-bit arithmetic.
_WALK_PERIOD = 2**16
# Walks are vectorized across texts while enough remain to amortize the array overhead.
_MIN_VECTORIZED_WALKS = 16
# More than enough jumps for a sample to pass the end of the longest possible walk.
_MOVES = 96

# Text lengths are bucketed on several staggered scales, each with its own anchors.
_SCALES, _ANCHORS_PER_SCALE = 4, 24
# Number of position zones in each half of a text. An anchor encodes the zone of its shingle.
_ZONES = 4
_SHINGLES_PER_PASS = 2**18

# Shingle width and hash size in bits for the prefilter that runs before two texts are aligned.
_RUN, _RUN_BITS = 7, 20
# Number of distance matrix columns to process before shifting the band down.
_COLUMNS = 128
# Verification tile size in characters. A text is shuffled once per tile it is compared against.
_TILE_CHARACTERS = 2**23


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Return :data:`DIGITS` hex digits, each hashed from a sampled step of a walk over the full text.

    Identical texts have identical fingerprints. Null and empty texts produce all zeros.
    """
    return texts.map_texts(
        text, lambda batch: SharedWalks(seed).fingerprints(batch), "STRING"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the chance-adjusted fraction of equal digits: 1 if identical, near 0 if unrelated."""

    def count_mismatched_digits(left_band: Column, right_band: Column) -> Column:
        bits = left_band.bitwiseXOR(right_band)
        for shift in (2, 1):
            bits = bits.bitwiseOR(shiftright(bits, shift))
        return bit_count(bits.bitwiseAND(0x11111111))

    distances = zip_with(
        _split_into_bands(left), _split_into_bands(right), count_mismatched_digits
    )
    distance = aggregate(distances, lit(0), lambda acc, x: acc + x)
    random_baseline = DIGITS * 15 / 16
    return when(distance > random_baseline, 0.0).otherwise(
        1 - distance / random_baseline
    )


def fingerprint_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id`` and :func:`fingerprint` for every row, including duplicates and null ids."""
    repartitioned = repartition_across_cores(docs.select("doc_id", "text"))
    return repartitioned.select(
        "doc_id", fingerprint("text", seed).alias("fingerprint")
    )


@dataclass(frozen=True)
class EditDistanceComparison(Comparison):
    """Match texts whose edit distance is at most ``percent`` of the longer text's length.

    Null and empty texts never match. There are no false positives. Bands are randomised and sized
    for the maximum edit rate, so false negatives are possible, but less likely with fewer edits.
    """

    percent: int = 10
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.percent < 100:
            raise ValueError("the share of edits must be between 0 and 99 percent")

    @property
    def size_percent(self) -> int:
        return 100 - self.percent

    def sketch(self, text: Column) -> Column:
        size = F.length(texts.text_or_empty(text)).cast("bigint")
        bands = transform(
            _split_into_bands(fingerprint(text, self.seed)),
            lambda band, i: band * DIGITS + i,
        )
        bands = concat(bands, texts.map_texts(text, self.anchors, "ARRAY<BIGINT>"))
        digest = when(size > 0, unhex(sha2(text, 256)))
        return struct(digest.alias("digest"), size.alias("size"), bands.alias("bands"))

    def anchors(self, batch: pa.Array) -> pa.Array:
        """Compute band keys from a text's length bucket and a minhash of each half's shingles.

        Matching texts fall into different buckets on at most one scale. Texts that only share a
        line or a language rarely collide in both halves.
        """
        rng = np.random.default_rng(self.seed)
        edit_rate = max(self.percent, 1) / 100
        shape = _SCALES, _ANCHORS_PER_SCALE
        multipliers = rng.integers(2**32, size=shape, dtype=np.uint32) | 1
        salts = rng.integers(2**62, size=shape)
        offsets = rng.random(shape)
        code_points, lengths = texts.code_points(batch)
        log_lengths = (
            np.log(np.maximum(lengths, 1)) // -math.log1p(-edit_rate)
        ).astype(np.int64)[:, None]
        length_buckets = log_lengths - (log_lengths + np.arange(_SCALES)) % _SCALES
        widths = _anchor_widths((1 - edit_rate) ** -length_buckets, edit_rate)
        minhashes, zones = np.zeros((2, 2, len(batch), *shape), np.uint32)
        for row, text in enumerate(np.split(code_points, np.cumsum(lengths))[:-1]):
            for width in set(widths[row].tolist()) if len(text) else ():
                shingles = _shingle_hashes(text, width).astype(np.uint32)
                scale_mask = widths[row] == width
                for side, half in enumerate(
                    (
                        shingles[: (len(shingles) + 1) // 2],
                        shingles[len(shingles) // 2 :],
                    )
                ):
                    positions = _minhash_positions(half, multipliers[scale_mask])
                    minhashes[side, row, scale_mask] = half[positions]
                    zones[side, row, scale_mask] = (
                        positions * (_ZONES / len(half)) + offsets[scale_mask]
                    )
        keys = (salts + length_buckets[..., None]).astype(np.uint64)
        for component in (*minhashes, *zones):
            keys = arrays.splitmix64(keys) + component
        return arrays.to_list_array(
            keys.view(np.int64).ravel(), np.full(len(batch), multipliers.size)
        )

    def content(self, text: Column) -> Column:
        return text

    def matcher(self, contents: pa.ChunkedArray) -> Matcher:
        strings = contents.to_pylist()
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        starts = arrays.bounds(lengths)
        shingles = np.zeros(lengths.sum(), np.int32)
        for rows in arrays.bounded_slices(lengths, _SHINGLES_PER_PASS):
            code_points, _ = texts.code_points(contents[rows].combine_chunks())
            hashes = _shingle_hashes(code_points, _RUN) >> np.uint64(64 - _RUN_BITS)
            shingles[starts[rows.start] :][: len(hashes)] = hashes
        counts = np.maximum(lengths - _RUN + 1, 0)
        in_query = np.zeros(2**_RUN_BITS, bool)

        def verify_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
            max_edits = (
                self.percent * np.maximum(lengths[query], lengths[candidates]) // 100
            )
            is_match = np.abs(lengths[query] - lengths[candidates]) <= max_edits
            eligible = candidates[is_match]
            query_shingles = shingles[starts[query] : starts[query] + counts[query]]
            in_query[query_shingles], unmatched_counts = True, np.empty(
                len(eligible), np.int64
            )
            for chunk in arrays.bounded_slices(counts[eligible], _SHINGLES_PER_PASS):
                is_unmatched = ~in_query[
                    shingles[
                        arrays.concat_ranges(
                            starts[eligible[chunk]], counts[eligible[chunk]]
                        )
                    ]
                ]
                unmatched_counts[chunk] = arrays.reduce_rows(
                    is_unmatched, counts[eligible[chunk]]
                )
            in_query[query_shingles] = False
            # q-gram count filter: each edit introduces at most q new shingles of width q.
            is_match[is_match] = unmatched_counts <= _RUN * max_edits[is_match]
            for i in np.flatnonzero(is_match):
                is_match[i] = within_edit_distance(
                    strings[query], strings[candidates[i]], int(max_edits[i])
                )
            return is_match

        return verify_candidates


def find_edit_duplicates(
    docs: DataFrame, comparison: EditDistanceComparison = EditDistanceComparison()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_chars``, minimum id of its connected component and ``kept``.

    See :class:`EditDistanceComparison` for text edge cases and :class:`DuplicateGroups` for row
    edge cases.
    """
    groups = DuplicateGroups(docs, comparison, tile_size=_TILE_CHARACTERS)
    return groups.members().withColumnRenamed("size", "n_chars")


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    # Ukkonen's algorithm is quadratic in the number of edits, so it is faster for small distances.
    ukkonen_limit = min(max_edits, math.isqrt(len(left)) // 4)
    if _within_distance_ukkonen(left, right, ukkonen_limit):
        return True
    return (
        ukkonen_limit < max_edits
        and _banded_distance(left, right, max_edits) <= max_edits
    )


class SharedWalks:
    """Random walks driven by seeded random state that is shared across all texts."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self._salt = rng.integers(2**63, dtype=np.uint64)
        self.phases = rng.integers(_WALK_PERIOD, size=WALKS, dtype=np.uint16)
        # At step t, a walk advances past character c if the bit at phase + t + symbol(c) is set.
        self.bits = rng.random(_WALK_PERIOD) < 0.5
        set_bits = np.flatnonzero(np.tile(self.bits, 2))
        positions = np.arange(_WALK_PERIOD)
        self._stays = (
            set_bits[np.searchsorted(set_bits, positions)] - positions + 1
        ).astype(np.uint8)
        # Reservoir sampling: a sample jumps to step t with probability 1 / (t + 1), so it is uniform
        # for any walk length. Two walks share it if the longer walk's sample is within the shorter.
        self._moves = np.zeros((DIGITS, _MOVES))
        for jump in range(1, _MOVES):
            self._moves[:, jump] = (self._moves[:, jump - 1] + 1) // (
                1 - rng.random(DIGITS)
            )

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each code point to a pseudorandom 16-bit symbol."""
        alphabet = np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint64)
        return arrays.splitmix64(alphabet + self._salt).astype(np.uint16)[code_points]

    def walk(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the dwell times: the number of steps each walk spends on each character."""
        order = np.argsort(-lengths)
        lengths, starts = lengths[order].tolist(), arrays.bounds(lengths)[order]
        dwell_times = np.empty((WALKS, len(symbols)), np.uint8)
        counters = np.repeat(self.phases[:, None], len(lengths), axis=1)
        offset = 0
        for n_active in range(len(lengths), _MIN_VECTORIZED_WALKS, -1):
            positions = starts[:n_active] + offset
            active_counters = counters[:, :n_active]
            for _ in range(offset, lengths[n_active - 1]):
                dwell_times[:, positions] = steps = self._stays.take(
                    active_counters + symbols.take(positions)
                )
                active_counters += steps
                positions += 1
            offset = lengths[n_active - 1]
        dwell_table = self._stays.tobytes()
        for row, length in enumerate(lengths[:_MIN_VECTORIZED_WALKS]):
            remaining = slice(starts[row] + offset, starts[row] + length)
            for walk, counter in enumerate(counters[:, row].tolist()):
                dwell_times[walk, remaining] = _walk_scalar(
                    dwell_table, symbols[remaining], counter
                )
        return dwell_times

    def fingerprints(self, batch: pa.Array) -> pa.Array:
        code_points, lengths = texts.code_points(batch)
        symbols = self.symbols(code_points)
        non_empty = lengths > 0
        digits = np.zeros((len(batch), DIGITS), np.uint8)
        for walk, dwell_times in enumerate(self.walk(symbols, lengths)):
            digit_slice = slice(walk * SAMPLES_PER_WALK, (walk + 1) * SAMPLES_PER_WALK)
            exit_steps = np.cumsum(dwell_times, dtype=np.int64)
            ends = exit_steps[np.cumsum(lengths[non_empty]) - 1]
            walk_lengths = np.diff(ends, prepend=0)
            sampled = [
                jumps[np.searchsorted(jumps, walk_lengths) - 1]
                for jumps in self._moves[digit_slice]
            ]
            steps = np.column_stack(sampled).astype(np.int64)
            positions = np.searchsorted(
                exit_steps, (ends - walk_lengths)[:, None] + steps, "right"
            )
            hash_inputs = (
                steps * _WALK_PERIOD + symbols[positions]
            ) * DIGITS + np.arange(DIGITS)[digit_slice]
            digits[non_empty, digit_slice] = arrays.splitmix64(
                hash_inputs.view(np.uint64)
            ) >> np.uint64(60)
        hex_chars = np.frombuffer(b"0123456789abcdef", np.uint8)[digits]
        return pa.array(hex_chars.view(f"S{DIGITS}").ravel()).cast(pa.string())


def _walk_scalar(dwell_table: bytes, symbols: np.ndarray, counter: int) -> bytearray:
    dwell_times = bytearray()
    for symbol in symbols.data:
        steps = dwell_table[(counter + symbol) % _WALK_PERIOD]
        dwell_times.append(steps)
        counter += steps
    return dwell_times


def _split_into_bands(digits: Column | str) -> Column:
    """Split a fingerprint into integer bands of :data:`_DIGITS_PER_BAND` hex digits each."""
    groups = regexp_extract_all(digits, lit(f".{{{_DIGITS_PER_BAND}}}"), 0)
    return transform(groups, lambda group: conv(group, 16, 10).cast("bigint"))


def _anchor_widths(lengths: np.ndarray, edit_rate: float) -> np.ndarray:
    """Return shingle widths: the mean gap between edits, reduced for texts with few gaps."""
    gap_factors = np.minimum(np.log2(lengths) / 8 - 0.3, 1 - edit_rate)
    return np.maximum(np.minimum(gap_factors / edit_rate, lengths / 6), 1).astype(int)


def _minhash_positions(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier, return the index of the shingle with the smallest multiplicative hash."""
    column = multipliers.reshape(-1, 1)
    chunk_size = max(_SHINGLES_PER_PASS // len(shingles), 1)
    positions = [
        (column[i : i + chunk_size] * shingles).argmin(axis=1)
        for i in range(0, len(column), chunk_size)
    ]
    return np.concatenate(positions).reshape(multipliers.shape)


def _shingle_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` characters."""
    hashes = arrays.splitmix64(code_points.astype(np.uint64) + np.uint64(1))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = arrays.splitmix64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes


def _banded_distance(left: str, right: str, max_edits: int) -> int:
    """Return the edit distance if it is at most ``max_edits``, otherwise a value above that limit.

    Each distance matrix column is stored as bit vectors of positive (``vp``) and negative (``vn``)
    vertical deltas (Myers, 1999). Only rows that an alignment within the limit can cross are kept.
    """
    length_diff = len(right) - len(left)
    band_above = (max_edits + length_diff) // 2
    band_below = (max_edits - length_diff) // 2
    top = bottom = top_distance = vp = vn = 0
    char_masks = {}
    for start in range(0, len(right), _COLUMNS):
        columns, shift = (
            right[start : start + _COLUMNS],
            max(start - band_above, 0) - top,
        )
        dropped_mask = (1 << shift) - 1
        top_distance += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(columns)
        )
        top = top + shift
        vp = vp >> shift
        vn = vn >> shift
        char_masks = {
            char: shifted
            for char, mask in char_masks.items()
            if (shifted := mask >> shift)
        }
        for char in left[bottom : start + len(columns) + band_below]:
            bit = 1 << (bottom - top)
            char_masks[char], vp, bottom = (
                char_masks.get(char, 0) | bit,
                vp | bit,
                bottom + 1,
            )
        band_mask = (1 << (bottom - top)) - 1
        for char in columns:
            xv = char_masks.get(char, 0) | vn
            d0 = (((xv & vp) + vp) ^ vp) | xv
            hp = ((vn | ((d0 | vp) ^ band_mask)) << 1) | 1
            vp = (((d0 & vp) << 1) | ((d0 | hp) ^ band_mask)) & band_mask
            vn = d0 & hp & band_mask
    return top_distance + vp.bit_count() - vn.bit_count() + len(left) - bottom


def _within_distance_ukkonen(left: str, right: str, max_edits: int) -> bool:
    """Check the edit limit by tracking the furthest-reaching point per diagonal (Ukkonen, 1985)."""
    target_diagonal = len(right) - len(left)
    furthest = {0: _find_first_mismatch(left, right, 0, 0)}
    for edits in range(1, max_edits + 1):
        if abs(target_diagonal) > max_edits or furthest.get(target_diagonal) == len(
            left
        ):
            break
        previous, furthest = furthest, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            substitute_or_delete = (
                max(previous.get(diagonal, -1), previous.get(diagonal + 1, -1)) + 1
            )
            start = min(
                max(substitute_or_delete, previous.get(diagonal - 1, 0)),
                len(left),
                len(right) - diagonal,
            )
            furthest[diagonal] = _find_first_mismatch(left, right, start, diagonal)
    return furthest.get(target_diagonal) == len(left)


def _find_first_mismatch(left: str, right: str, start: int, shift: int) -> int:
    """Return the first ``i >= start`` where ``left[i] != right[i + shift]`` or either text ends."""
    width = 4
    while True:
        chunks = (
            left[start : start + width],
            right[start + shift : start + shift + width],
        )
        if chunks[0] != chunks[1] or len(chunks[0]) < width:
            return start + len(commonprefix(chunks))
        start, width = start + width, min(2 * width, 256)
