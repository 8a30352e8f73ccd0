"""Test language identification on synthetic languages."""

import math
import random
import re
from collections import Counter
from statistics import mean

import pytest

from termloom.llm.language_id import fit_language_profiles
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, prose

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo sch ung ei ß",
    "cc": "да ни ко ло ве ту",
}


def predict_languages(spark, profiles, texts):
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    return [tuple(row[0]) for row in docs.select(profiles.predict("text")).collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    languages = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 2
    rows = [
        (i, prose(rng, 60, SYLLABLES[lang]), lang) for i, lang in enumerate(languages)
    ]
    return documents(spark, [*rows, *EDGE_CASE_ROWS, (1, None, "dd"), (2, "123", "aa")])


@pytest.fixture(scope="module")
def profiles(labelled):
    return fit_language_profiles(labelled)


def test_predicts_language_of_unseen_texts(spark, profiles):
    rng = random.Random(3)
    languages = list(SYLLABLES) * 30
    predictions = predict_languages(
        spark, profiles, [prose(rng, 12, SYLLABLES[lang]) for lang in languages]
    )
    assert [lang for lang, _ in predictions] == languages
    assert all(1 / 3 < score <= 1 for _, score in predictions)


def test_unknown_words_back_off_to_shorter_ngrams(spark, profiles):
    texts = ["SCHUNGEISCHUNGEI", "minesutaminesu", "xxßxx", "ялия", LONG_TEXT + " ß"]
    predictions = [lang for lang, _ in predict_languages(spark, profiles, texts)]
    assert predictions == ["bb", "aa", "bb", "cc", "bb"]


def test_known_word_is_scored_by_word_frequency_not_character_ngrams(spark):
    rows = [(1, "zzz zzzz zzzzz zzzzzz both", "aa"), (2, "zz both both", "bb")]
    predictions = predict_languages(
        spark, fit_language_profiles(documents(spark, rows)), ["zz", "Both, both!"]
    )
    assert predictions[0][0] == predictions[1][0] == "bb"
    assert math.isclose(predictions[1][1], (2 / 3) / (2 / 3 + 1 / 5), rel_tol=1e-5)


def test_texts_without_letters_are_undetermined_and_ties_use_majority_language(
    spark, profiles
):
    predictions = predict_languages(
        spark, profiles, [None, "", " 12, 3 😀 \u0301", "漢字"]
    )
    assert predictions[:3] == [("und", 0)] * 3
    assert predictions[3] == ("aa", pytest.approx(1 / 3))


def test_small_sample_limits_model_size_and_keeps_all_languages(labelled, profiles):
    sampled = fit_language_profiles(labelled, sample_bytes=900)
    assert sampled.languages == ["aa", "bb", "cc"] and set(sampled.owners) == {0, 1, 2}
    assert len(sampled.keys) < len(profiles.keys) / 1.5


def test_predicts_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(documents(spark, []))
    assert predict_languages(spark, profiles, ["word"]) == [("und", 0)]
    assert predict_languages(spark, profiles, []) == []


def test_predictions_match_per_word_backoff_reference(spark):
    def extract_features(text, width):
        words = re.findall(r"[^\W\d_]+", text.lower())
        padded = [f" {word} " if width > 1 else word for word in words]
        ngrams = [
            word[i : i + width] for word in padded for i in range(len(word) - width + 1)
        ]
        return ngrams if width else words

    rng = random.Random(4)
    corpus = {lang: prose(rng, 300, syllables) for lang, syllables in SYLLABLES.items()}
    counts = [
        {lang: Counter(extract_features(corpus[lang], n)) for lang in corpus}
        for n in range(6)
    ]

    def log_frequency(word, lang):
        for width in (0, 5, 4, 3, 2, 1):
            lang_counts, all_counts = counts[width][lang], counts[width].values()
            unseen_freq = 0.1 / max(map(Counter.total, all_counts))
            if known := [
                feature
                for feature in extract_features(word, width)
                if any(feature in c for c in all_counts)
            ]:
                return mean(
                    math.log10(
                        lang_counts[feature] / lang_counts.total() or unseen_freq
                    )
                    for feature in known
                )
        return 0

    texts = [prose(rng, 6, "ka lo mi sch да x q") + " ka" for _ in range(60)]
    expected = []
    for text in texts:
        likelihoods = {
            lang: 10 ** mean(log_frequency(w, lang) for w in extract_features(text, 0))
            for lang in corpus
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        expected.append(
            (
                best_lang,
                pytest.approx(
                    likelihoods[best_lang] / sum(likelihoods.values()), rel=1e-4
                ),
            )
        )
    model = fit_language_profiles(
        documents(spark, [(0, corpus[lang], lang) for lang in corpus])
    )
    assert predict_languages(spark, model, texts) == expected
