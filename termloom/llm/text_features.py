"""Language-agnostic document features: length, character, repetition and line statistics."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm import arrays
from termloom.llm.texts import Words, code_points

_SENTENCE_MARKS = ".!?…。！？؟।"
_PROSE_MARKS = _SENTENCE_MARKS + ",;:'\"()-–—‘’“”«»¿¡，、；：،"
_LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL = range(5)


def text_features(block: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text feature values keyed by name. All are 0 for a text with no words."""
    words = Words.of(block)
    return {
        **_character_features(words),
        **_repetition_features(words),
        **_line_features(block),
    }


def feature_names() -> list[str]:
    return list(text_features(pa.array([""])))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return _MARK if character in _PROSE_MARKS else _SYMBOL


def _character_features(words: Words) -> dict[str, np.ndarray]:
    characters, word_lengths = code_points(words.vocabulary)
    class_lookup = np.bincount(characters)
    distinct_codes = np.flatnonzero(class_lookup)
    class_lookup[distinct_codes] = [
        _character_class(chr(code)) for code in distinct_codes
    ]
    classes = class_lookup.astype(np.uint8)[characters]
    lower, upper, digits, punctuation, symbols = (
        arrays.reduce_rows(classes == char_class, word_lengths)
        for char_class in (_LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL)
    )
    char_counts = words.total(word_lengths)
    return {
        "words": words.lengths,
        "word_length": _safe_ratio(char_counts, words.lengths),
        "short_words": _safe_ratio(words.total(word_lengths <= 3), words.lengths),
        "long_words": _safe_ratio(words.total(word_lengths >= 20), words.lengths),
        "words_without_letters": _safe_ratio(
            words.total(lower + upper == 0), words.lengths
        ),
        "words_with_capitals": _safe_ratio(words.total(upper > 0), words.lengths),
        "capitals": _safe_ratio(words.total(upper), char_counts),
        "digits": _safe_ratio(words.total(digits), char_counts),
        "punctuation": _safe_ratio(words.total(punctuation), char_counts),
        "symbols": _safe_ratio(words.total(symbols), char_counts),
    }


def _repetition_features(words: Words) -> dict[str, np.ndarray]:
    ids = words.ids.astype(np.uint64)
    word_counts = words.lengths
    starts = arrays.bounds(word_counts)[:-1]
    _, frequencies, distinct_words = arrays.distinct_in_rows(words.ids, word_counts)
    bigram_counts = np.maximum(word_counts - 1, 0)
    trigram_counts = np.maximum(word_counts - 2, 0)
    positions = arrays.concat_ranges(starts, bigram_counts)
    adjacent_repeats = arrays.reduce_rows(
        ids[positions] == ids[positions + 1], bigram_counts
    )
    positions = arrays.concat_ranges(starts, trigram_counts)
    trigram_hashes = (
        arrays.splitmix64(ids[positions] << np.uint64(32) | ids[positions + 1])
        + ids[positions + 2]
    )
    distinct_trigrams = arrays.distinct_in_rows(trigram_hashes, trigram_counts)[2]
    return {
        "repeated_words": _safe_ratio(word_counts - distinct_words, word_counts),
        "top_word": _safe_ratio(
            arrays.reduce_rows(frequencies - 1, distinct_words, np.maximum), word_counts
        ),
        "doubled_words": _safe_ratio(adjacent_repeats, bigram_counts),
        "repeated_trigrams": _safe_ratio(
            trigram_counts - distinct_trigrams, trigram_counts
        ),
    }


def _line_features(block: pa.Array) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(block, "\n")
    trimmed = pa.ListArray.from_arrays(
        raw_lines.offsets, pc.ascii_trim_whitespace(raw_lines.values)
    )
    lines = Words.from_pieces(trimmed)
    line_lengths = pc.utf8_length(lines.vocabulary).to_numpy()
    line_counts = lines.lengths
    last_chars = pc.utf8_slice_codeunits(lines.vocabulary, -1)
    ends_sentence = pc.is_in(last_chars, pa.array(list(_SENTENCE_MARKS))).to_numpy(
        zero_copy_only=False
    )
    return {
        "line_length": _safe_ratio(lines.total(line_lengths), line_counts),
        "short_lines": _safe_ratio(lines.total(line_lengths < 30), line_counts),
        "finished_lines": _safe_ratio(lines.total(ends_sentence), line_counts),
        "repeated_lines": _safe_ratio(
            line_counts - arrays.distinct_in_rows(lines.ids, line_counts)[2],
            line_counts,
        ),
    }
