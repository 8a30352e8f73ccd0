"""Word-based language identification with backoff to character n-grams.

A word found in any language profile is scored by its log frequency in each language. An
out-of-vocabulary word backs off to the mean score of its longest character n-grams found in any
profile, and a text's score is the mean over its words (Jauhiainen et al., "HeLI, a Word-Based
Backoff Method for Language Identification", 2016). Words are lower-cased runs of letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, octet_length

from termloom.llm import arrays, texts
from termloom.llm.sampling import uniform
from termloom.llm.texts import Words
from termloom.operators.skew import lookup_join
from termloom.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

# Pseudo-count for a feature unseen in a language, normalised by the largest language's total.
_SMOOTHING_COUNT = 0.1
_COUNT_SCHEMA = "lang STRING, width BIGINT, key BIGINT, count DOUBLE"


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted language identification model with one entry per (feature, language) pair.

    ``languages`` is ordered by training size, descending. Entries are sorted by the feature hash in
    ``keys``. ``owners`` holds each entry's language index, and ``gains`` its log10 frequency minus
    that of an unseen feature.
    """

    languages: list[str]
    longest_ngram: int
    keys: np.ndarray
    owners: np.ndarray
    gains: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Predict the language of each text as a struct of ``lang_pred`` and ``score``.

        ``score`` is the predicted language's probability, computed from the mean word scores.
        Texts are scored independently and without truncation, so duplicate rows get the same
        result. Null texts and texts without letters return 'und' with score 0, as do all texts if
        the model has no languages. Ties (e.g. for an unknown script) go to the language with the
        most training text.
        """
        return texts.map_texts(text, self._predict, "lang_pred STRING, score DOUBLE")

    def _predict(self, block: pa.Array) -> pa.StructArray:
        tokens, words = _split_words(block)
        has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
        word_counts = tokens.total(
            words.total(has_letter.to_numpy(zero_copy_only=False))
        )
        sums = [
            tokens.total(words.total(gains))
            for gains in self._word_gains(words.vocabulary)
        ]
        means = np.array(sums) / np.maximum(word_counts, 1)
        is_scorable = (word_counts > 0) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        best_idx = np.where(is_scorable, means.argmax(axis=0), len(self.languages))
        score = is_scorable / (10 ** (means - means.max(axis=0))).sum(axis=0)
        return pa.StructArray.from_arrays(
            [labels.take(best_idx), score], ["lang_pred", "score"]
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a (language, word) gain matrix, backing off to n-grams for unknown words."""
        gains, found = self._mean_gains(
            texts.hash_texts(words), np.ones(len(words), np.int64)
        )
        oov_idx = np.flatnonzero(~found)
        for width in range(self.longest_ngram, 0, -1):
            gains[:, oov_idx], found = self._mean_gains(
                *_hash_ngrams(words.take(oov_idx), width)
            )
            oov_idx = oov_idx[~found]
        return gains

    def _mean_gains(
        self, keys: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gains over its known features, and a mask of words with any."""
        unique_keys, inverse = np.unique(keys.view(np.int64), return_inverse=True)
        starts = np.searchsorted(self.keys, unique_keys)[inverse]
        match_counts = (
            np.searchsorted(self.keys, unique_keys, "right")[inverse] - starts
        )
        entries = arrays.concat_ranges(starts, match_counts)
        shape = max(len(self.languages), 1), len(lengths)
        flat_idx = self.owners[entries] * shape[1] + np.repeat(
            arrays.owners(lengths), match_counts
        )
        sums = np.bincount(flat_idx, self.gains[entries], shape[0] * shape[1]).reshape(
            shape
        )
        known_counts = arrays.reduce_rows(match_counts > 0, lengths)
        return sums / np.maximum(known_counts, 1), known_counts > 0


def fit_language_profiles(
    labelled_df: DataFrame, longest_ngram: int = 5, sample_bytes: int = 16 * 1024 * 1024
) -> LanguageProfiles:
    """Fit word and character n-gram frequencies for each ``lang`` from a sample of its ``text``.

    ``sample_bytes`` is split evenly across languages, with each quota rounded up to a whole text.
    This bounds the size of the model, which is sent to every task. Rows with a null language or a
    null or empty text are skipped, the sample is deduplicated, and other columns are ignored.
    Empty input produces a model with no languages.
    """
    languages, sample_df = _sample_by_language(labelled_df, sample_bytes)
    features = (
        sample_df.mapInArrow(
            lambda batches: _count(batches, longest_ngram), _COUNT_SCHEMA
        )
        .groupBy("lang", "width", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by([("key", "ascending"), ("lang", "ascending")])
    )
    lang_ids = (
        pc.index_in(features["lang"], pa.array(languages, pa.string()))
        .to_numpy()
        .astype(int)
    )
    widths, keys, counts = (
        features[name].to_numpy() for name in ("width", "key", "count")
    )
    totals = np.zeros((longest_ngram + 1, max(len(languages), 1)))
    np.add.at(totals, (widths, lang_ids), counts)
    unseen_freq = _SMOOTHING_COUNT / totals.max(axis=1)[widths]
    gains = np.log10(counts / totals[widths, lang_ids] / unseen_freq)
    return LanguageProfiles(
        languages, longest_ngram, keys, lang_ids, gains.astype(np.float32)
    )


def _sample_by_language(
    labelled_df: DataFrame, sample_bytes: int
) -> tuple[list[str], DataFrame]:
    """Return the languages by descending size, and a stratified sample with equal byte quotas."""
    valid_df = labelled_df.select(
        "lang",
        "text",
        octet_length("text").alias("size"),
        uniform(0, "text").alias("draw"),
    ).filter("lang IS NOT NULL AND size > 0")
    sizes_df = materialize(
        valid_df.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("draw").alias("first_draw")
        )
    )
    language_rows = sizes_df.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    byte_quota = lit(sample_bytes / max(len(language_rows), 1))
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - col("size")
    sample_df = (
        lookup_join(valid_df, sizes_df, ["lang"])
        .filter(col("draw") <= greatest(byte_quota / col("total"), "first_draw"))
        .distinct()
        .withColumn("earlier", preceding_bytes)
        .filter(col("earlier") < byte_quota)
    )
    return [row.lang for row in language_rows], sample_df.select("lang", "text")


def _count(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    """Yield feature counts per block and language. Whole-word features have width 0."""
    language_batches = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for block in texts.blocks(language_batches):
        tokens, words = _split_words(block["text"])
        word_counts = np.bincount(
            words.ids, np.repeat(np.bincount(tokens.ids), words.lengths)
        )
        features = [(texts.hash_texts(words.vocabulary), 1)]
        features += [
            _hash_ngrams(words.vocabulary, n + 1) for n in range(longest_ngram)
        ]
        for width, (keys, lengths) in enumerate(features):
            unique_keys, inverse = np.unique(keys.view(np.int64), return_inverse=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(block["lang"][0], len(unique_keys)),
                    "width": np.full(len(unique_keys), width),
                    "key": unique_keys,
                    "count": np.bincount(
                        inverse, np.repeat(word_counts, lengths)
                    ).astype(float),
                }
            )


def _split_words(block: pa.Array) -> tuple[Words, Words]:
    """Tokenise texts on whitespace, then split the distinct tokens into lower-cased words."""
    tokens = Words.of(block)
    letter_runs = pc.split_pattern_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+"
    )
    return tokens, Words.from_pieces(letter_runs)


def _hash_ngrams(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes and the number of n-grams per word.

    For widths above 1, words are padded with spaces to mark their boundaries.
    """
    padded = pc.binary_join_element_wise("", words, "", " ") if width > 1 else words
    code_points, lengths = texts.code_points(padded)
    ngram_counts = np.maximum(lengths - width + 1, 0)
    starts = arrays.concat_ranges(arrays.bounds(lengths)[:-1], ngram_counts)
    keys = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        keys = arrays.splitmix64(keys) + code_points[starts + offset]
    return keys, ngram_counts
