"""End-to-end pipeline tests on a small corpus with known cases. The email address is synthetic."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from termloom.llm import jobs
from termloom.sources.scratch import application_folder, materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    prose,
    brute_force_components,
    table,
    split_words,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_corpus(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    texts = [prose(rng, 150) for _ in range(100)]
    texts += [prose(rng, 150).upper().replace(" ", "$$ ") for _ in range(40)]
    texts += [texts[0], texts[1] + " More.", prose(rng, 150) + " Ask jane@example.org."]
    rows = [(i, text, "xx", f"s{i % 3}", len(text)) for i, text in enumerate(texts)]
    labels = [(i, int(i < 100)) for i in range(10, 130)] + [
        (i, 1) for i, _ in EDGE_CASE_ROWS
    ]
    folder = write_corpus(spark, tmp_path, rows + EDGE_CASE_ROWS, labels)

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, deduplicated, redacted, mixed = (
        collect_multiset(df, "doc_id", "text") for df in results[:-1]
    )

    assert {doc_id for doc_id, _ in raw - filtered} == set(range(100, 140))
    assert {doc_id for doc_id, _ in filtered - deduplicated} == {140, 141, 9005}
    assert redacted - deduplicated == {
        (142, texts[142].replace("jane@example.org", "[EMAIL]")): 1
    }
    assert redacted.total() == deduplicated.total()
    assert mixed.keys() <= redacted.keys() and max(mixed.values()) == 2

    def count_words(row_counts):
        return sum(
            len(split_words(text)) * copies
            for (i, text), copies in row_counts.items()
            if i != 9004
        )

    assert count_words(mixed) > 1.9 * count_words(redacted)
    first_pieces = collect_multiset(results[-1].filter("piece = 0"), "doc_id")
    assert first_pieces == Counter((doc_id,) for doc_id, _ in mixed.elements())

    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    expected_pieces = Counter()
    for doc_id, text in mixed.elements():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, jobs.END_ID]
        for start in range(0, len(ids), jobs.SEQUENCE_TOKENS):
            piece = np.array(ids[start : start + jobs.SEQUENCE_TOKENS], "<u4")
            expected_pieces[doc_id, start, piece.tobytes()] += 1
    assert collect_multiset(results[-1], "doc_id", "start", "ids") == expected_pieces


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_run_cleans_up_unneeded_intermediate_tables(spark, tmp_path, monkeypatch):
    def list_scratch_tables():
        return set(Path(application_folder(spark).path).rglob("table-*"))

    def stage(spark, docs, sf_dir):
        table_counts.append(len(list_scratch_tables() - existing_tables))
        return materialize(docs).selectExpr("doc_id + 1 AS doc_id")

    caller_df = materialize(spark.range(1))
    folder = write_corpus(spark, tmp_path, [(1, "one")], [])
    existing_tables = list_scratch_tables()
    table_counts = []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("next", stage)] * 3)
    assert collect_multiset(corpus_pipeline.run(spark, folder)) == {(4,): 1}
    assert (
        table_counts == [0, 1, 1] and len(list_scratch_tables() - existing_tables) == 1
    )
    assert (
        caller_df.count()
        == spark.read.parquet(f"{folder}/documents.parquet").count()
        == 1
    )


def test_deduplication_matches_brute_force(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    word_lists = [split_words(text) for _, text in rows]
    shingles = [
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]

    def is_near_duplicate(i, j):
        overlap = len(shingles[i] & shingles[j])
        return word_lists[i] and 100 * overlap >= 80 * (
            len(shingles[i]) + len(shingles[j]) - overlap
        )

    expected = set(brute_force_components(rows, is_near_duplicate))
    assert collect_multiset(
        corpus_pipeline.deduplicate(spark, docs, ""), "doc_id"
    ) == Counter(zip(expected))
    assert len(expected) < len(rows)


@pytest.mark.parametrize("name", ["quality", "near_dedup", "packing"])
def test_stage_limits_arrow_batch_size_without_truncating_texts(spark, tmp_path, name):
    session = spark.newSession()
    folder = write_corpus(spark, tmp_path, [], [])
    docs = session.read.parquet(f"{folder}/documents.parquet")
    dict(corpus_pipeline.STAGES)[name](session, docs, folder)

    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch({"sizes": [[*map(len, batch["text"].to_pylist())]]})

    text_expr = "repeat('a', if(id < 200, 100000, 5000000)) AS text"
    texts_df = session.range(201, numPartitions=1).selectExpr(text_expr)
    lengths_by_batch = [
        row.sizes
        for row in texts_df.mapInArrow(
            get_text_lengths, "sizes ARRAY<BIGINT>"
        ).collect()
    ]
    assert sum(lengths_by_batch, []) == [100_000] * 200 + [5_000_000]
    assert max(sum(lengths[:-1]) for lengths in lengths_by_batch) <= 2**21


@pytest.mark.parametrize("own", [None, "16m"])
def test_run_restores_arrow_batch_size_config(spark, tmp_path, monkeypatch, own):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    session = spark.newSession()
    if own:
        session.conf.set(MAX_BATCH_BYTES_KEY, own)
    corpus_pipeline.run(session, write_corpus(spark, tmp_path, [], []))
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) == own
