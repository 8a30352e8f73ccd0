"""Compare winnowing with brute-force sliding-window matching on synthetic texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from termloom.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
    winnow,
)
from tests.builders import plan_of
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def brute_force_contamination(rows, items, width=10):
    ids_by_window = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ids_by_window.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    lengths = set(map(len, ids_by_window))
    expected = Counter()
    for doc_id, text in rows:
        words, matched_ids = split_words(text), set()
        mask = ["."] * len(words)
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ids_by_window.get(tuple(words[start : start + length])):
                    mask[start : start + length] = "x" * length
                    matched_ids |= ids
        spans = tuple(run.span() for run in re.finditer("x+", "".join(mask)))
        expected[
            doc_id,
            len(words),
            mask.count("x"),
            spans,
            tuple(sorted(matched_ids - {None})),
        ] += 1
    return expected


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id BIGINT, text STRING"))


def found(spark, rows, items, config=WinnowingConfig()):
    result = find_contamination(documents(spark, rows), benchmark(spark, items), config)
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids))
        for row in result.collect()
    )


@pytest.mark.parametrize(("width", "gram"), [(10, 5), (7, 1), (6, 6)])
def test_finds_all_shared_windows_with_many_hash_ties(spark, width, gram):
    rng = random.Random(width)

    def make_text(length):
        return "".join(rng.choice("aAbé") + rng.choice(" ,-\n") for _ in range(length))

    rows = [(doc_id, make_text(rng.randint(0, 120))) for doc_id in range(150)]
    items = [
        (item_id, make_text(rng.choice([3, 5, 6, 8, 9, 10, 11, 25])))
        for item_id in range(40)
    ]
    assert found(
        spark, rows, items, WinnowingConfig(width, gram)
    ) == brute_force_contamination(rows, items, width)


def test_matches_ten_words_but_not_nine_at_every_offset(spark):
    item = [f"q{i}" for i in range(30)]
    rows = [
        (
            100 * length + start,
            " ".join(["before"] * start + item[start : start + length]).upper(),
        )
        for length in (9, 10)
        for start in range(21)
    ]
    hits = {row[0]: row[2] for row in found(spark, rows, [(1, " ".join(item))])}
    assert hits == {doc_id: 10 * (doc_id >= 1000) for doc_id, _ in rows}


def test_finds_passage_shared_by_many_documents_and_items(splitting_spark):
    rng = random.Random(2)
    passage = prose(rng, 14)
    rows = [
        (n, f"{prose(rng, 20)} {passage * (n % 2)} {prose(rng, 5)}") for n in range(200)
    ]
    items = [(n, f"{passage} {prose(rng, 12)}") for n in range(40)]
    assert found(splitting_spark, rows, items) == brute_force_contamination(rows, items)


def test_handles_edge_case_rows_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ROW"),
        (4, "ROW"),
        (None, "one id"),
        (5, "ÄÖ 😀"),
    ]
    items += [
        (6, "äö"),
        (7, LONG_TEXT[-3000:]),
        (4, "with two texts"),
        (8, "two texts and more"),
    ]
    assert found(spark, EDGE_CASE_ROWS, items) == brute_force_contamination(
        EDGE_CASE_ROWS, items
    )
    assert found(spark, EDGE_CASE_ROWS, []) == brute_force_contamination(
        EDGE_CASE_ROWS, []
    )
    assert found(spark, [], items) == {}


def test_drop_contaminated_keeps_clean_rows_and_all_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, "One ID"), (2, "without an id")])
    )
    dropped_texts = ("one id", "a row without an id")
    assert collect_multiset(clean_df) == {
        row: count
        for row, count in collect_multiset(docs).items()
        if row[1] not in dropped_texts
    }


def test_winnowing_has_expected_density_and_covers_every_window(spark):
    words_df = table(spark, [(LONG_TEXT.split(),)], "words ARRAY<STRING>")
    positions = sorted(
        row.place
        for row in winnow(words_df, [10], 5).select("place").dropna().collect()
    )
    assert len(positions) / 40_000 == pytest.approx(2 / 7, abs=0.01)
    assert max(curr - prev for prev, curr in zip(positions, positions[1:])) <= 6


def test_plans_have_no_python_udfs_or_nested_loop_joins(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    result = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [(1, "a")])
    )
    assert not re.search(
        "Python|InArrow|InPandas|NestedLoop", "".join([*plans, plan_of(result)])
    )


def test_rejects_ngram_longer_than_window():
    with pytest.raises(ValueError, match="gram"):
        WinnowingConfig(window_words=4, gram_words=5)
