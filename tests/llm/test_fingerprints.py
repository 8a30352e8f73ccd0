"""Check the edit-distance embedding against a sequential walk, and its groups against exact distances."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm import fingerprints, linking
from termloom.llm.fingerprints import (
    SharedWalks,
    fingerprint,
    fingerprint_similarity,
    within_edit_distance,
)
from termloom.llm.texts import code_points
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    prose,
    table,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "é", "é" + text[pos]]) + text[pos + 1 :]
    return text


def compute_similarities(spark, pairs):
    pairs_df = table(spark, pairs, "one STRING, other STRING")
    fingerprints_df = pairs_df.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    return np.array(
        [
            row[0]
            for row in fingerprints_df.select(
                fingerprint_similarity("one", "other")
            ).collect()
        ]
    )


def test_batched_walk_matches_sequential_walk():
    rng = random.Random(12)
    walks = SharedWalks(seed=3)
    texts = [prose(rng, rng.randint(1, 30)) + "😀" for _ in range(40)] + [
        "",
        "é" * 40_000,
    ]
    characters, lengths = code_points(pa.array(texts))
    symbols = walks.symbols(characters)
    for phase, repeats in zip(
        walks.phases.tolist(), walks.walk(symbols, lengths), strict=True
    ):
        expected = []
        for text in np.split(symbols, np.cumsum(lengths)[:-1]):
            pos = step = 0
            while pos < len(text):
                expected.append(int(text[pos]))
                pos += bool(walks.bits[(phase + step + expected[-1]) % len(walks.bits)])
                step += 1
        assert np.repeat(symbols, repeats).tolist() == expected
    unbatched = [walks.fingerprints(pa.array([text]))[0].as_py() for text in texts]
    assert walks.fingerprints(pa.array(texts)).to_pylist() == unbatched


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(13)
    texts = [prose(rng, 400) for _ in range(40)]
    no_edits, one_edit, ten_edits = (
        compute_similarities(
            spark, [(text, apply_random_edits(rng, text, num_edits)) for text in texts]
        )
        for num_edits in (0, 1, 10)
    )
    unrelated = compute_similarities(spark, zip(texts, texts[1:], strict=False))
    assert (
        no_edits == 1
    ).all() and one_edit.mean() > 0.9 > ten_edits.mean() > 0.4 > 0.3 > unrelated.max()


def test_fingerprint_covers_entire_long_text(spark):
    tail_length = len(LONG_TEXT) // 4
    (similarity,) = compute_similarities(
        spark, [(LONG_TEXT, LONG_TEXT[:-tail_length] + "?" * tail_length)]
    )
    assert 0.65 < similarity < 0.85


def test_returns_one_fingerprint_per_edge_case_row(spark):
    rows = fingerprints.fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS)
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row.fingerprint for row in rows if row.doc_id in (9001, 9002)} == {
        "0" * 256
    }
    assert len({row.fingerprint for row in rows}) == len(EDGE_CASE_ROWS) - 2
    assert fingerprints.fingerprint_documents(documents(spark, [])).collect() == []


@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 8))
def test_verification_matches_reference_edit_distance(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_banding_finds_edited_copies_and_verification_rejects_false_positives(spark):
    # The texts and their typos are synthetic.
    rng = random.Random(14)
    originals = [prose(rng, 400) for _ in range(50)]
    rows = list(enumerate(originals))
    rows += [
        (100 + i, apply_random_edits(rng, text, 1 + i % 3))
        for i, text in enumerate(originals)
    ]
    rows += [(200 + i, text + "x" * 25) for i, text in enumerate(originals)]
    rows += [
        (300 + i, text + "y" * (len(text) // 9 + 1)) for i, text in enumerate(originals)
    ]
    result = fingerprints.find_edit_duplicates(documents(spark, rows + EDGE_CASE_ROWS))
    expected = [
        (i, i % 100 if i in range(100, 300) else i) for i, _ in rows + EDGE_CASE_ROWS
    ]
    assert collect_multiset(result, "doc_id", "component_id") == Counter(expected)


def test_verification_is_exact_for_many_edits():
    # The texts and their typos are synthetic.
    rng = random.Random(16)
    for _ in range(30):
        text = prose(rng, rng.randint(30, 90))
        edited = apply_random_edits(rng, text[rng.randrange(40) :], rng.randrange(80))
        distance = edit_distance(text, edited)
        for pair in ((text, edited), (edited, text)):
            assert within_edit_distance(*pair, distance) and not within_edit_distance(
                *pair, distance - 1
            )


def test_edit_threshold_scales_with_text_length():
    # The text and its edited copies are synthetic.
    text = prose(random.Random(17), 5000)[:20_000]
    at_threshold = "".join("#" + text[i + 1 : i + 10] for i in range(0, len(text), 10))
    contents = [
        text,
        at_threshold,
        at_threshold[:-1] + "#",
        text[2000:],
        text[2001:],
        "ab",
    ]
    matches = fingerprints.EditDistanceComparison().matcher(
        pa.chunked_array([contents])
    )
    assert matches(0, np.arange(1, 6)).tolist() == [True, False, True, False, False]
    assert not matches(5, np.arange(5)).any()


def test_finds_copies_with_ten_percent_edit_rate(spark):
    # The texts and their typos are synthetic.
    rng = random.Random(18)
    originals = [
        prose(rng, num_words) for num_words in (5, 20, 100, 600) for _ in range(50)
    ]
    copies = [apply_random_edits(rng, text, len(text) // 10) for text in originals]
    result = fingerprints.find_edit_duplicates(
        documents(spark, enumerate(originals + copies))
    )
    groups = {row.doc_id: row.component_id for row in result.collect()}
    assert all(group in (i, i - 200) for i, group in groups.items())
    for start in range(0, 200, 50):
        assert sum(groups[i + 200] == i for i in range(start, start + 50)) >= 45


def test_links_texts_sharing_boilerplate_with_bounded_tile_replication(
    spark, monkeypatch
):
    # The texts, their shared header and footer, and their typos are synthetic.
    rng = random.Random(19)

    def make_text(length):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=length))

    header, footer = make_text(3500), make_text(3500)
    originals = [
        header + make_text(rng.randint(24_000, 44_000)) + footer for _ in range(200)
    ]
    copies = [apply_random_edits(rng, text, 3) for text in originals[:10]]
    max_tile_counts = []
    original_verify = linking._verify

    def recording_verify(tile_assignments, contents, *args):
        assert contents.selectExpr("avg(size(bands))").first()[0] < 64
        max_tile_counts.append(max(collect_multiset(tile_assignments, "node").values()))
        return original_verify(tile_assignments, contents, *args)

    monkeypatch.setattr(linking, "_verify", recording_verify)
    result = fingerprints.find_edit_duplicates(
        documents(spark, enumerate(originals + copies))
    )
    assert collect_multiset(result, "doc_id", "component_id") == Counter(
        (i, i % 200) for i in range(210)
    )
    assert len(max_tile_counts) == 2 and max(max_tile_counts) <= 3


def test_links_copies_across_blocks_and_size_classes(spark, monkeypatch):
    # The texts and their truncated copies are synthetic.
    rng = random.Random(20)
    originals = [prose(rng, num_words) for num_words in range(60, 300, 8)]
    copies = [text[: -(len(text) // 10)] for text in originals]
    docs = documents(spark, enumerate(originals + copies))
    original_fullest_buckets = linking._fullest_buckets
    monkeypatch.setattr(
        linking,
        "_fullest_buckets",
        lambda *args: original_fullest_buckets(*args).limit(1),
    )
    result = linking.DuplicateGroups(
        docs, fingerprints.EditDistanceComparison(), tile_size=2**12
    ).members()
    assert collect_multiset(result, "doc_id", "component_id") == Counter(
        (i, i % 30) for i in range(60)
    )
