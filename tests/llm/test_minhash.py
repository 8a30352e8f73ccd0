"""Check MinHash near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest

from termloom.llm.minhash import (
    MinHash,
    _prune_by_unique_shingles,
    drop_near_duplicates,
    find_near_duplicates,
)
from termloom.operators.skew import ROWS_PER_TASK
from termloom.sources.scratch import materialize
from tests.builders import plan_of
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    brute_force_components,
    split_words,
)


def brute_force_deduplicate(rows, width):
    def get_shingles(words):
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}

    sets = [get_shingles(split_words(text)) for _, text in rows]

    def is_near_duplicate(i, j):
        return bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(
            sets[i] | sets[j]
        )

    component_ids = brute_force_components(rows, is_near_duplicate)
    return Counter(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, sets, component_ids, strict=True
        )
    )


def make_near_duplicate_corpus():
    """Generate tight and loose clusters, a long edit chain, and texts that only share a passage."""
    rng = random.Random(5)

    def make_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def mutate(words, num_edits, positions):
        words = list(words)
        for pos in rng.sample(positions, num_edits):
            words[pos] += "x"
        return words

    tight_base = make_words(80)
    loose_base = make_words(80)
    passage = make_words(50)
    chain = [make_words(60)]
    for _ in range(25):
        chain.append(mutate(chain[-1], 3, range(60)))
    texts = [mutate(tight_base, 1, range(80)) for _ in range(70)]
    texts += [mutate(loose_base, 6, range(0, 80, 4)) for _ in range(60)]
    texts += [passage + make_words(rng.randint(4, 25)) for _ in range(40)]
    texts += chain + [make_words(30) for _ in range(20)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("tile_size", [2**20, 2**13])
def test_groups_match_brute_force(spark, tile_size):
    rows = make_near_duplicate_corpus()
    result = find_near_duplicates(
        documents(spark, rows), MinHash(shingle_words=2), tile_size
    )
    assert collect_multiset(result) == brute_force_deduplicate(rows, 2)


def count_shuffles_with_column(column, df):
    return len(re.findall(rf"\) Exchange\nInput.*\b{column}#", plan_of(df)))


def session_for_large_tables(spark, rows_per_task):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK, str(rows_per_task))
    return session


def compute_slacks(session, num_nodes, label_expr, content_expr):
    sets_df = session.range(num_nodes).selectExpr(
        "id AS node", f"{label_expr} AS label", f"{content_expr} content"
    )
    nodes_df = materialize(sets_df.selectExpr("node", "label", "0D AS slack"))
    return dict(
        _prune_by_unique_shingles(80, nodes_df, sets_df.drop("label"))
        .select("node", "slack")
        .collect()
    )


def test_shingles_are_shuffled_once_regardless_of_overlap(spark, written):
    content_expr = (
        "array_append(sequence(id DIV 2 * 100, id DIV 2 * 100 + 98), -1 - id)"
    )
    slacks = compute_slacks(session_for_large_tables(spark, 12), 11, "id", content_expr)
    assert slacks == dict.fromkeys(range(10), 20 * 100 - 180)
    assert sum(count_shuffles_with_column("shingle", df) for df in written) == 1


def test_hot_shingle_counts_as_shared_only_across_groups(spark):
    global_shingles = "sequence(1, 8)"
    group_shingle = "100 + id DIV 30"
    cross_group_shingle = "200 + id % 30"
    content_expr = (
        f"concat({global_shingles}, array({group_shingle}, {cross_group_shingle}))"
    )
    slacks = compute_slacks(
        session_for_large_tables(spark, 12), 50, "id DIV 30", content_expr
    )
    assert slacks == dict.fromkeys(range(50), 200 - 180) | dict.fromkeys(
        range(20, 30), 200 - 360
    )


def test_contents_are_shuffled_to_tiles_once(spark, written):
    rows = [(1, LONG_TEXT), (2, LONG_TEXT + " more")]
    result = find_near_duplicates(
        documents(session_for_large_tables(spark, 1000), rows)
    )
    assert collect_multiset(result) == brute_force_deduplicate(rows, 5)
    assert max(count_shuffles_with_column("content", df) for df in written) == 1


def test_handles_edge_case_rows_and_exact_jaccard_threshold(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A  b\tc d e f g H"),
        (3, "c d e f g h i"),
        (4, ""),
        (5, "One ID"),
        (6, "äö 😀 a\u00a0b\x1cc \x00 İ"),
        (7, LONG_TEXT + " and a little more"),
        (8, LONG_TEXT[: len(LONG_TEXT) // 2]),
        (None, "with two texts"),
        *EDGE_CASE_ROWS,
    ]
    result = collect_multiset(find_near_duplicates(documents(spark, rows)))
    assert result == brute_force_deduplicate(rows, 5)
    assert {(2, 4, 1, False), (3, 3, 3, True), (9002, 0, 9002, True)} <= result.keys()


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (9100, LONG_TEXT + " more"), (1, "With two TEXTS")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = {*EDGE_CASE_ROWS, (1, "With two TEXTS")} - {(9006, "with two texts")}
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text", "row") == Counter(
        (*row, "own row") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_band_collision_rate_matches_jaccard_prediction(spark):
    def make_text(pair_id, start):
        return " ".join(f"{pair_id}-{word}" for word in range(start, start + 90))

    minhash = MinHash(shingle_words=1)
    docs = documents(spark, [(i, make_text(i // 2, 10 * (i % 2))) for i in range(1000)])
    sketches = docs.orderBy("doc_id").select(minhash.sketch("text"))
    bands = [sketch.bands for (sketch,) in sketches.collect()]
    collisions = [
        len({*left} & {*right})
        for left, right in zip(bands[::2], bands[1::2], strict=True)
    ]
    assert sum(collisions) / len(collisions) == pytest.approx(24 * 0.8**4, rel=0.04)
    assert min(collisions) >= 2 and minhash.miss_probability(0.8) < 1 / 17_000
