"""Compare the deleted-interpolation language model with a dictionary-based reference."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from termloom.llm.language_model import OCTAVES, fit_language_model
from termloom.llm.ngram_counts import RETAINED, NgramCounts, range_widths
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words

END, START = " end", " start"


class ReferenceTrigramModel:
    def __init__(self, texts):
        self.grams, self.contexts = Counter(), Counter()
        for text in texts:
            for trigram in self.trigrams(text):
                for n in (1, 2, 3):
                    self.grams[trigram[-n:]] += 1
                    self.contexts[trigram[-n:-1]] += 1
        self.tokens, self.types = self.contexts[()], sum(
            len(gram) == 1 for gram in self.grams
        )

    @staticmethod
    def trigrams(text):
        tokens = [START, START, *split_words(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:], strict=False))

    def bucket_and_estimates(self, trigram):
        bucket = 0
        estimates = [1 / (self.types + 1), 0, 0, 0]
        for n in (1, 2, 3):
            if context_count := self.contexts[trigram[-n:-1]]:
                bucket = n * OCTAVES + (context_count.bit_length() - 1 if n > 1 else 0)
                estimates[n] = self.grams[trigram[-n:]] / context_count
        return bucket, np.array(estimates)

    def probability(self, trigram, weights):
        bucket, estimates = self.bucket_and_estimates(trigram)
        return weights[bucket] @ estimates


@pytest.fixture(scope="module")
def corpus():
    """Generate texts in which most words are determined by the previous two."""
    rng, rows = random.Random(1), []
    for doc_id in range(240):
        token_ids = [rng.randrange(25), rng.randrange(25)]
        for _ in range(rng.randint(5, 80)):
            next_id = (3 * token_ids[-1] + token_ids[-2]) % 25
            token_ids.append(
                next_id if rng.random() < 0.8 else int(rng.paretovariate(0.5))
            )
        rows.append((doc_id, " ".join(f"W{token_id}" for token_id in token_ids)))
    return rows + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def model(spark, corpus):
    fold = col("doc_id") % 5
    docs = documents(spark, corpus)
    return fit_language_model(docs, fold == 4, deleted=fold == 1, block_bytes=4000)


@pytest.fixture(scope="module")
def scores(model):
    return model.scores().collect()


def select_texts_by_fold(corpus, *folds):
    return [text for doc_id, text in corpus if (doc_id or 0) % 5 in folds]


def test_scores_match_reference_model(corpus, model, scores):
    reference = ReferenceTrigramModel(select_texts_by_fold(corpus, 0, 1, 2, 3))
    scores_by_key = {(row.doc_id, row.n_tokens): row for row in scores}
    assert len(scores) == len(corpus)
    for doc_id, text in corpus:
        trigrams = reference.trigrams(text)
        row, counts = scores_by_key[doc_id, len(trigrams)], [
            reference.grams[trigram[-1:]] for trigram in trigrams
        ]
        base_score = sum(
            math.log10((c + 1) / (reference.tokens + reference.types + 1))
            for c in counts
        )
        score = sum(
            math.log10(reference.probability(trigram, model.weights))
            for trigram in trigrams
        )
        assert row.held_out == ((doc_id or 0) % 5 == 4)
        assert (row.n_known, row.train_tokens) == (
            np.count_nonzero(counts),
            reference.tokens,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


def test_multi_hop_count_lookup_gives_same_scores(spark, corpus, scores):
    fold = col("doc_id") % 5
    docs = documents(spark, corpus)
    multi_hop_model = fit_language_model(docs, fold == 4, deleted=fold == 1, fan_out=4)
    assert len(multi_hop_model.counts.requests(1)) > 1

    def sort_rows(rows):
        return sorted(rows, key=lambda row: str(row[:5]))

    for actual, expected in zip(
        sort_rows(multi_hop_model.scores().collect()), sort_rows(scores), strict=True
    ):
        assert actual[:5] == expected[:5] and actual[5:] == pytest.approx(
            expected[5:], rel=1e-9
        )


def test_request_count_scales_linearly_with_corpus_size(spark):
    def get_max_requests_per_hop(size):
        text_expr = "concat_ws(' ', transform(sequence(1, 199), i -> hex(xxhash64(id, i)))) AS text"
        docs = spark.range(size).selectExpr("id AS doc_id", text_expr)
        counts = NgramCounts(docs, lit(RETAINED), order=1, block_bytes=1600, fan_out=7)
        return max(hop.count() for hop in counts.requests(1))

    # Each text is one block and fills one shard. With direct lookups, it would query most shards.
    for size in (8 * spark.sparkContext.defaultParallelism, 200):
        assert get_max_requests_per_hop(size) <= 7 * size


@pytest.mark.parametrize("shards", [2, 511, 512, 513, 512**2, 512**2 + 1, 20_000_000])
def test_no_hop_exceeds_fan_out(shards):
    widths = range_widths(shards, 512)
    assert shards <= widths[0] < 1.1 * shards and widths[-1] == 1
    assert 512 ** (len(widths) - 2) < shards
    assert all(
        wide % narrow == 0 and wide <= 512 * narrow for wide, narrow in pairwise(widths)
    )


def test_probabilities_sum_to_one_for_any_context(corpus, model):
    reference = ReferenceTrigramModel(select_texts_by_fold(corpus, 0, 1, 2, 3))
    vocab = [gram[0] for gram in reference.grams if len(gram) == 1] + ["unknown"]
    for context in [
        (START, START),
        (START, "w1"),
        ("w1", "w2"),
        ("new", "w1"),
        ("w1", "new"),
    ]:
        total = sum(
            reference.probability((*context, word), model.weights) for word in vocab
        )
        assert total == pytest.approx(1)


def test_interpolation_weights_are_near_optimal_on_deleted_fold(corpus, model):
    reference = ReferenceTrigramModel(select_texts_by_fold(corpus, 0, 2, 3))
    trigrams = [
        trigram
        for text in select_texts_by_fold(corpus, 1)
        for trigram in reference.trigrams(text)
    ]
    buckets, estimates = map(
        np.array, zip(*map(reference.bucket_and_estimates, trigrams))
    )
    em_weights = np.full(model.weights.shape, 0.25)
    for _ in range(200):
        posteriors = em_weights[buckets] * estimates
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        for bucket in set(buckets):
            em_weights[bucket] = posteriors[buckets == bucket].mean(axis=0)

    def loss(weights):
        return -np.log((weights[buckets] * estimates).sum(axis=1)).mean()

    assert loss(em_weights) <= loss(model.weights) < 1.005 * loss(em_weights)


def test_held_out_likelihood_beats_unigram_baseline(scores):
    held_out = [row for row in scores if row.held_out and row.doc_id < 9000]
    assert sum(row.score for row in held_out) > 0.75 * sum(
        row.base_score for row in held_out
    )


def test_scores_are_zero_without_training_data(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    rows = fit_language_model(docs, lit(True), order=2).scores().collect()
    assert sorted(row[:7] for row in rows) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]


def test_empty_input_returns_no_scores(spark):
    assert fit_language_model(documents(spark, []), order=1).scores().collect() == []
