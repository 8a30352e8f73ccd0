"""Tests that evaluate the models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

from termloom import Catalog
from termloom.learning import members
from termloom.plans import learning
from tests.builders import (
    StreamFeed,
    action,
    at,
    concept,
    edge,
    rows_of,
    saved_set,
    search,
    source_code,
)
from tests.oracle import connect, query_expected_rows


def validate_and_group_rankings(rows, limit):
    """Validate ranked (key, rank, item, score, ...) rows and return the items grouped by key."""
    items_by_key, last_score = {}, {}
    for key, rank, item, score, *_ in rows:
        items = items_by_key.setdefault(key, [])
        assert rank == len(items) + 1 <= limit and item not in items
        assert math.isfinite(score) and score <= last_score.get(key, math.inf)
        items.append(item)
        last_score[key] = score
    return items_by_key


def test_mapping_suggestions_find_held_out_targets(
    spark, splitting_spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    rows = rows_of(learning.suggest_standard_mappings(spark, data_dir, str(tmp_path)))
    suggestions = validate_and_group_rankings(rows, 3)

    conn = connect(data_dir)
    domains_sql = (
        "SELECT concept_id, domain_id FROM concept WHERE standard_concept = 'S'"
    )
    standard_domains = dict(conn.execute(domains_sql).fetchall())
    sources = conn.execute(
        """SELECT concept_id, domain_id, list(concept_id_2) FROM concept c
           LEFT JOIN concept_relationship
               ON concept_id_1 = concept_id AND relationship_id = 'Maps to'
           WHERE standard_concept IS NULL AND coalesce(c.invalid_reason, '') = '' GROUP BY ALL"""
    ).fetchall()
    hits = []
    for source, domain, targets in sources:
        ground_truth = standard_domains.keys() & targets
        assert (source in suggestions) == (not ground_truth or source % 10 == 0)
        assert all(
            standard_domains[target] == domain for target in suggestions.get(source, [])
        )
        if ground_truth and source in suggestions:
            hits.append(bool(ground_truth.intersection(suggestions[source])))
    assert sum(hits) / len(hits) > 0.9
    metrics_df = Catalog(spark, tmp_path)["mapping_suggestions_quality"]
    assert rows_of(metrics_df, "held_out", "hits") == [(len(hits), sum(hits))]
    assert (
        rows_of(learning.suggest_standard_mappings(splitting_spark, data_dir)) == rows
    )


def test_mapping_suggestions_match_brute_force_scoring(spark, splitting_spark, tables):
    # Synthetic names built from a few words, forming one large cluster with many tied scores.
    rng = random.Random(21)
    words = "ka lo mi ne su ta ri po fe gu".split()
    names = {i: frozenset(rng.sample(words, rng.randint(1, 8))) for i in range(1, 501)}
    targets, sources = range(1, 401), range(401, 501)
    concepts = [concept(i, " ".join(sorted(names[i]))) for i in targets]
    concepts += [source_code(i, " ".join(sorted(names[i]))) for i in sources]
    doc_freq = Counter(word for i in targets for word in names[i])

    def sum_weights(tokens):
        return sum(math.ceil(1e6 / math.sqrt(doc_freq[word])) for word in tokens)

    expected = []
    for i in sources:
        scores = {
            j: sum_weights(names[i] & names[j]) / sum_weights(names[i] | names[j])
            for j in targets
        }
        top_targets = sorted(targets, key=scores.get, reverse=True)[:3]
        expected += [
            (i, rank, j, scores[j], False)
            for rank, j in enumerate(top_targets, start=1)
        ]
    data_dir = tables(concept=concepts)
    for session in (spark, splitting_spark):
        assert (
            sorted(rows_of(learning.suggest_standard_mappings(session, data_dir)))
            == expected
        )


def test_held_out_mapping_does_not_affect_suggestions(spark, tables):
    concepts = [concept(1, "gout"), concept(2, "acne")]
    concepts += [source_code(10, "GOUT nos"), source_code(11, "?")]

    def get_suggestions(target):
        data_dir = tables(concept=concepts, concept_relationship=[edge(10, target)])
        return rows_of(learning.suggest_standard_mappings(spark, data_dir))

    assert (
        get_suggestions(1)
        == get_suggestions(2)
        == [(10, 1, 1, 1.0, True), (11, 1, 2, 0.0, False)]
    )


def test_domains_are_predicted_for_every_term(
    spark, splitting_spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    rows = rows_of(learning.predict_search_domain(spark, data_dir, str(tmp_path)))
    predictions = {
        term: domain for term, domain, confidence in rows if 0 <= confidence <= 1
    }

    conn = connect(data_dir)
    domains = {
        row[0] for row in conn.execute("SELECT domain_id FROM concept").fetchall()
    }
    log = conn.execute(
        "SELECT DISTINCT search_id, search_term, domain_type FROM search_log WHERE kind = 'concept'"
    ).fetchall()
    labeled_terms = [((term or "").strip().lower(), domain) for _, term, domain in log]
    assert predictions.keys() == {term for term, _ in labeled_terms if len(term) >= 2}
    hits = [
        predictions[term] == domain
        for term, domain in labeled_terms
        if term in predictions and domain in domains and not any(map(str.isdigit, term))
    ]
    assert sum(hits) / len(hits) > 0.9
    metrics_df = Catalog(spark, tmp_path)["domain_predictions_quality"]
    assert rows_of(metrics_df, "searches", "hits") == [(len(hits), sum(hits))]
    assert rows_of(learning.predict_search_domain(splitting_spark, data_dir)) == rows


def test_held_out_members_are_recommended(spark, splitting_spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    rows = rows_of(learning.recommend_set_members(spark, data_dir, str(tmp_path)))
    recommended = validate_and_group_rankings(rows, 5)

    train_sets, held_out = {}, {}
    for set_id, _, _, concept_id, *_ in query_expected_rows(
        "saved_set_members", data_dir
    ):
        if concept_id is not None:
            train_sets.setdefault(set_id, set()).add(concept_id)
    for set_id, member_ids in train_sets.items():
        if len(member_ids) >= 5 and set_id % 5 == 0:
            held_out[set_id] = max(member_ids)
            member_ids.remove(held_out[set_id])
    train_ids = set().union(*train_sets.values())
    assert all(
        set(items) <= train_ids - train_sets[key] for key, items in recommended.items()
    )
    hits = [
        member in recommended.get(key, [])
        for key, member in held_out.items()
        if member in train_ids
    ]
    assert sum(hits) / len(hits) > 0.5
    metrics_df = Catalog(spark, tmp_path)["member_proposals_quality"]
    assert rows_of(metrics_df, "held_out", "hits") == [(len(hits), sum(hits))]
    assert rows_of(learning.recommend_set_members(splitting_spark, data_dir)) == rows


def test_held_out_member_is_excluded_from_training(spark, tables):
    code_sets = [
        saved_set(5, [1, 2, 3, 4, 9]),
        saved_set(6, [1, 2, 3, 4]),
        saved_set(7, "[{}]"),
    ]
    assert learning.recommend_set_members(
        spark, tables(saved_code_sets=code_sets)
    ).isEmpty()


def test_ranking_learns_preference_missing_from_fixed_order(spark, tables, tmp_path):
    concepts, log, cart_actions = [], [], []
    for topic in range(60):
        name, base_id = f"topic{topic}x", 10 * topic
        concepts += [
            *(concept(base_id + n, name) for n in range(3)),
            source_code(base_id + 3, name),
        ]
        log.append(search(topic, name, cart_id=topic, searched_at=at(topic)))
        for delay, concept_id in [(-1, base_id), (30, base_id + 3), (31, base_id + 1)]:
            action_kwargs = {
                "minute": topic + delay,
                "cart_id": topic,
                "concept_ids": [concept_id],
            }
            cart_actions.append(action(len(cart_actions), "cart_add", **action_kwargs))
    data_dir = tables(concept=concepts, search_log=log, user_actions=cart_actions)
    # Cart adds are only used as fallback labels when no picks are logged.
    for name in ("concept", "concept_relationship", "search_log", "user_actions"):
        (tmp_path / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))

    ranking_df = learning.learn_search_ranking(spark, str(tmp_path), str(tmp_path))

    assert (
        rows_of(ranking_df.filter("picked"), "position", "learned_position")
        == [(4, 1)] * 60
    )
    metrics = Catalog(spark, tmp_path)["learned_ranking_quality"].first()
    assert metrics.searches > 0 and (metrics.fixed_mrr, metrics.learned_mrr) == (
        0.25,
        1,
    )


def test_ranking_trains_on_logged_picks_without_holdout_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    output_dir = str(tmp_path / "learned")
    ranking_df = learning.learn_search_ranking(spark, data_dir, output_dir)
    metrics = Catalog(spark, output_dir)["learned_ranking_quality"].first()
    assert metrics.searches >= 50 and metrics.learned_mrr > metrics.fixed_mrr + 0.05

    picks_df = Catalog(spark, data_dir)["search_picks"]
    logged_picks = set(rows_of(picks_df, "search_id", "workflow", "concept_id"))
    for row in ranking_df.collect():
        pick_keys = [
            ("direct", row.searched_concept_id),
            ("hierarchical", row.std_concept_id),
        ]
        assert row.picked == any(
            (row.search_id, *key) in logged_picks for key in pick_keys
        )
        assert row.held_out == (row.search_id % 5 == 0)

    feed = StreamFeed(tmp_path, data_dir, "search_picks")
    feed.deliver(picks_df.filter("search_id % 5 != 0").toArrow())
    train_only_ranking_df = learning.learn_search_ranking(spark, feed.data)
    columns = ("search_id", "position", "learned_position")
    assert rows_of(train_only_ranking_df, *columns) == rows_of(ranking_df, *columns)


def test_ranking_falls_back_to_fixed_order_without_picks(spark, tables):
    concepts = [concept(1, "gout"), concept(2, "gouty")]
    data_dir = tables(concept=concepts, search_log=[search(1, "gout")])
    ranking_df = learning.learn_search_ranking(spark, data_dir)
    assert rows_of(ranking_df, "position", "learned_position") == [(1, 1), (2, 2)]


def test_exact_match_on_long_name_ranks_first_among_near_duplicates(spark, tables):
    prefix = "displaced comminuted fracture shaft radius forearm"
    names = [
        f"{prefix} {side} {visit}"
        for side in ("left", "right")
        for visit in ("a", "b", "c")
    ]
    concepts = [
        concept(concept_id, name) for concept_id, name in enumerate(names, start=1)
    ]
    data_dir = tables(concept=[*concepts, source_code(11, names[-1])])
    assert rows_of(learning.suggest_standard_mappings(spark, data_dir))[0] == (
        11,
        1,
        6,
        1.0,
        False,
    )


def test_recommendations_match_brute_force_sum_of_bucket_votes(spark, tables):
    rng = random.Random(1)
    member_ids = {
        n: {*range(3), *rng.sample(range(60), rng.choice([0, 1, 9]))} for n in range(80)
    }
    code_sets = [saved_set(5 * n + 1, ids) for n, ids in member_ids.items()]
    sets_df = members.split_memberships(
        Catalog(spark, tables(saved_code_sets=code_sets))["saved_code_sets"]
    )
    assignments, vote_rows = (df.collect() for df in members.bucket_votes(sets_df))
    votes = defaultdict(Counter)
    for assignment in assignments:
        candidates = {
            row.concept_id: row.vote
            for row in vote_rows
            if row.bucket == assignment.bucket
        }
        votes[assignment.id].update(
            {
                c: vote
                for c, vote in candidates.items()
                if c not in member_ids[assignment.id // 5]
            }
        )
    expected = {
        key: sorted(v, key=lambda c: (-v[c], c))[:5] for key, v in votes.items() if v
    }
    assert (
        validate_and_group_rankings(rows_of(members.recommend_members(sets_df)), 5)
        == expected
    )


def test_random_picks_of_standard_concepts_keep_fixed_order(spark, tables, tmp_path):
    rng, topics = random.Random(2), range(1, 61)
    codes = [
        source_code(10 * topic + n, f"topic{topic}x")
        for topic in topics
        for n in range(4)
    ]
    source_ids = [code["concept_id"] for code in codes]
    picks = [
        {
            "search_id": t,
            "workflow": "hierarchical",
            "concept_id": -10 * t - rng.randrange(4),
        }
        for t in topics
    ]
    data_dir = tables(
        concept=codes + [concept(-source_id) for source_id in source_ids],
        concept_relationship=[edge(source_id, -source_id) for source_id in source_ids],
        search_log=[search(topic, f"topic{topic}x") for topic in topics],
        search_picks=picks,
    )
    ranking_df = learning.learn_search_ranking(spark, data_dir, str(tmp_path))
    assert ranking_df.filter("picked").count() == 60
    assert ranking_df.filter("position != learned_position").isEmpty()
    assert (
        Catalog(spark, tmp_path)["learned_ranking_quality"].first().chosen_order
        == "fixed"
    )
