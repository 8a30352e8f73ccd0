"""Compare the divergence audit with a dense pure-Python reference on synthetic texts."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from termloom.llm.divergence import AuditConfig, audit_sources, profile_terms
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, prose

SMALL_AUDIT = AuditConfig(min_documents=3, top_terms=7)


def brute_force_divergence(rows, config):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(term_counts, vocab):
        total = sum(term_counts[term] + config.smoothing for term in vocab)
        return {
            term: 1 + config.scale * (term_counts[term] + config.smoothing) // total
            for term in vocab
        }

    def rank_by_score(scores):
        sorted_items = sorted(
            scores.items(), key=lambda pair: (-pair[1], pair[0].encode())
        )
        return [(*pair, rank) for rank, pair in enumerate(sorted_items, 1)]

    expected = Counter()
    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.min_documents
        ]
        q = compute_shares(sum(sources.values(), Counter()), vocab)
        source_shares = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, p in source_shares.items():
            others = source_shares.keys() - {source}
            distances = {
                other: sum(abs(p[term] - source_shares[other][term]) for term in vocab)
                for other in others
            }
            terms = {
                t: p[t] - q[t] for t in vocab if sources[source][t] and p[t] > q[t]
            }
            expected.update(
                (lang, source, "pair", *row) for row in rank_by_score(distances)
            )
            expected.update(
                (lang, source, "term", *r)
                for r in rank_by_score(terms)[: config.top_terms]
            )
    return expected


def make_skewed_corpus(size):
    """Generate a corpus with about half its rows in one source and a distinct syllable per source."""
    rng, rows = random.Random(size), []
    for doc_id in range(size):
        source = rng.choice(["hot"] * 12 + [*"abcdefghiÉ😀", None])
        text = prose(rng, rng.randint(1, 40), f"ka Lo mé 4 {source}")
        rows.append((doc_id, text, rng.choice(["en", "fr", None, ""]), source))
    return rows


@pytest.mark.parametrize(("groups", "terms"), [(16, 8192), (3, 40), (1, 500)])
def test_matches_brute_force_for_any_block_size(spark, groups, terms):
    rows = make_skewed_corpus(400)
    config = replace(SMALL_AUDIT, groups_per_block=groups, terms_per_block=terms)
    assert collect_multiset(
        audit_sources(documents(spark, rows), config)
    ) == brute_force_divergence(rows, config)


def test_matches_brute_force_without_broadcast_joins(splitting_spark):
    rows = [
        (*row[:2], f"{row[2]}{row[0] % 2}", row[3]) for row in make_skewed_corpus(600)
    ]
    result = audit_sources(documents(splitting_spark, rows), SMALL_AUDIT)
    assert collect_multiset(result) == brute_force_divergence(rows, SMALL_AUDIT)


def test_slices_stay_near_block_size_under_source_skew(spark):
    profiles = profile_terms(
        documents(spark, make_skewed_corpus(400)),
        replace(SMALL_AUDIT, terms_per_block=20),
    )
    assert profiles.groups.agg({"terms": "min"}).first()[0] > 50
    assert profiles._slices().selectExpr("max(size(entries))").first()[0] <= 40


def test_handles_edge_case_rows_and_groups_or_languages_without_terms(spark):
    rows = [
        (*row, "en", [None, "", "web"][n % 3]) for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    rows += [
        (1, None, "en", "mute"),
        (2, "12", "xx", "a"),
        (3, "", "xx", "b"),
        (4, "a", "yy", "a"),
    ]
    config = AuditConfig(min_documents=1)
    result = collect_multiset(audit_sources(documents(spark, rows), config))
    assert result == brute_force_divergence(rows, config)
    assert result["xx", "a", "pair", "b", 0, 1] == 1
    assert collect_multiset(audit_sources(documents(spark, [(1, None), (2, "")]))) == {}
    assert collect_multiset(audit_sources(documents(spark, []))) == {}


def test_shares_are_exact_when_scaled_count_exceeds_64_bits(spark):
    count, total = 3 * 10**13 + 1, 7 * 10**14
    df = spark.sql(f"SELECT {count} AS count, {total} AS total, 1000L AS terms")
    share = df.select(AuditConfig().share("count", "total")).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (total + 5000)
