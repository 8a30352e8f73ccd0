"""Tests for the quality classifier's held-out accuracy. The corrupted texts are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.additive_model import fit_additive_model
from termloom.llm.quality import fit_quality_model
from termloom.llm.text_features import text_features
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, prose, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: (text[:40] + "\n") * 12,
)


def is_good(doc_id):
    return doc_id % 4 > 0


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    texts = [prose(rng, rng.randint(30, 200)) for _ in range(600)]
    rows = [
        (i, t if is_good(i) else rng.choice(TEXT_CORRUPTIONS)(t))
        for i, t in enumerate(texts)
    ]
    return documents(spark, rows + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(i, int(is_good(i))) for i in range(400)]
    labels += [
        (1, 1),
        (2, 0),
        (None, 1),
        (3, None),
        (5, 7),
        (77_777, 0),
        (9001, 0),
        (9006, 1),
    ]
    return fit_quality_model(
        docs, table(spark, labels, LABELS_SCHEMA), max_examples=350
    )


def test_filters_held_out_documents_by_quality(docs, model):
    filtered_df = model.keep_good(docs.filter("doc_id BETWEEN 400 AND 599"), 0.3)
    assert filtered_df.columns == docs.columns
    assert set(collect_multiset(filtered_df, "doc_id", "score")) == {
        (i, "own score") for i in range(400, 600) if is_good(i)
    }
    assert sum(len(features) == 2 for features in model.influences()) == 8


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = (
        documents(spark, EDGE_CASE_ROWS).select("text", model.score("text")).collect()
    )
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and scores[None] == scores[""]
    assert all(0 <= score <= 1 and score == scores[text] for text, score in rows)


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_multiset(
        documents(spark, [(1, "text")]).select(model.score("text"))
    ) == {(0.5,): 1}


def test_pairwise_interaction_learns_xor():
    values = np.random.default_rng(0).random((3000, 5))
    labels = (values[:, 1] > 0.5) ^ (values[:, 3] > 0.25)

    def evaluate_accuracy(num_pairs):
        model = fit_additive_model(
            values[:2000], labels[:2000].astype(float), num_pairs
        )
        return np.mean((model.probabilities(values[2000:]) > 0.5) == labels[2000:])

    assert evaluate_accuracy(0) < 0.8 and evaluate_accuracy(1) > 0.95


def test_text_features_match_hand_computed_values():
    features = text_features(pa.array(["", "Go go go!\n#1\n\n#1 ", " "]))
    expected = {
        "words": 5,
        "capitals": 1 / 11,
        "symbols": 2 / 11,
        "words_without_letters": 2 / 5,
        "repeated_words": 1 / 5,
        "doubled_words": 1 / 4,
        "finished_lines": 1 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] or values[2] for values in features.values())


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 6, (300, 2)).astype(float)
    labels = ((values[:, 0] > 1) ^ (values[:, 1] > 3) ^ (rng.random(300) < 0.1)).astype(
        int
    )
    margins = np.full(300, np.log((labels.sum() + 1) / (301 - labels.sum())))

    def evaluate_split(features, thresholds):
        probabilities = 1 / (1 + np.exp(-margins))
        updates = np.zeros(300)
        leaves = (values[:, features] > thresholds) @ 2 ** np.arange(len(features))
        for mask in (leaves == leaf for leaf in set(leaves)):
            hessian = (probabilities * (1 - probabilities))[mask].sum()
            updates[mask] = (labels - probabilities)[mask].sum() / (hessian + 1)
        return updates @ (labels - probabilities), updates

    for features in [[0], [1]] * 5 + [[0, 1]] * 5:
        splits = (
            evaluate_split(features, thresholds)
            for thresholds in product(range(6), repeat=len(features))
        )
        margins += 0.5 * max(splits, key=lambda split: split[0])[1]
    model = fit_additive_model(values, labels, pairs=1, cycles=5, rate=0.5)
    assert model.probabilities(values) == pytest.approx(1 / (1 + np.exp(-margins)))
