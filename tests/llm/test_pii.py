"""Tests for PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from termloom.llm import boosted_trees, pii
from termloom.llm.pii_examples import generate_synthetic_examples
from termloom.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, prose, table


def passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def reference_base_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 12 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def clean_docs(spark):
    rng = random.Random(9)
    return documents(spark, [(i, prose(rng, 50)) for i in range(50)] + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def model(clean_docs):
    return pii.fit_synthetic_span_model(clean_docs)


def redact_texts(spark, model, texts):
    redacted_df = pii.redact_personal_data(documents(spark, enumerate(texts)), model)
    return [row.text for row in sorted(redacted_df.collect())]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(10)
    fragments = "a@b.c _ @ . . - + +1 ( ) 0 1 25 255 256 0001 1.2 4111 1111 4111111111111111 x é 😀"
    fragments = [*fragments.split(), " ", " ", "10.0.0.", "000000"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    detections = sorted(
        pii.find_personal_data(documents(spark, enumerate(texts)), model).collect()
    )
    base_spans = [
        [span[:3] for span in row.spans if span.is_base] for row in detections
    ]
    assert base_spans == [reference_base_spans(text) for text in texts]
    assert {span[0] for spans in base_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_model_redacts_pii_missed_by_base_patterns(spark, model):
    cases = {
        "😀 call me on (212) 555-0187 today": "😀 call me on [PHONE] today",
        "Tel: 2125550187.": "Tel: [PHONE].",
        "to jane [at] example [dot] org, please": "to [EMAIL], please",
        "to josé.7@mail.example.com now": "to [EMAIL] now",
        "paid with 4111111111111112 twice": "paid with [CARD] twice",
        "two 4111111111111111 4111111111111112 cards": "two [CARD] [CARD] cards",
        "+1 (212) 555-0187 192.0.2.17 then": "[PHONE] then",
        "SSN 078-05-1120": "SSN [SSN]",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
        "pay DE00 1234 5678 9012 3456 78 soon": "pay [IBAN] soon",
        f'token = "{"0a1b2c3d" * 5}"': 'token = "[SECRET]"',
        "\ufeffa@b.co\ufeff": "\ufeff[EMAIL]\ufeff",
    }
    assert redact_texts(spark, model, cases) == list(cases.values())


def test_non_pii_numbers_are_not_redacted(spark, model):
    texts = [
        "on 2024-03-15 at 10:30:59, from 1998-2004",
        "order number 4111111111111112 was shipped",
        "invoice 2125550187 and timestamp 1700000000000",
        f"commit {'0a1b2c3d' * 5} fixed it",
        "it is available at example.com, version 2.0.",
        "ISBN 978-3-161-48410-1 sold 12 345 678 copies",
    ]
    assert redact_texts(spark, model, texts) == texts


def test_model_accuracy_on_held_out_examples(clean_docs, model):
    examples_df = materialize(generate_synthetic_examples(clean_docs, 1000, seed=1))
    examples_df = examples_df.selectExpr("*", "xxhash64(text) AS doc_id")
    has_pii = {row.doc_id: bool(row.spans) for row in examples_df.collect()}
    detections = pii.find_personal_data(examples_df, model).collect()
    model_predictions = [
        row for row in detections if not any(span.is_base for span in row.spans)
    ]
    assert (
        np.mean([bool(row.spans) == has_pii[row.doc_id] for row in model_predictions])
        > 0.97
    )


def test_redaction_handles_long_runs_and_many_spans(spark, model):
    long_runs = [
        "1" * 100_000,
        "a" * 100_000,
        "1 " * 10_000 + "x",
        "x@" + "y." * 50_000 + "z",
    ]
    redacted = redact_texts(spark, model, [*long_runs, "é a@b.co, " * 10_000])
    assert redacted == [*long_runs[:3], "[EMAIL]", "é [EMAIL], " * 10_000]


def test_redaction_preserves_edge_case_rows_and_other_columns(spark, clean_docs, model):
    docs = clean_docs.union(documents(spark, [(1, "to a@b.co", "en", "web", 9)]))
    expected_df = clean_docs.union(
        documents(spark, [(1, "to [EMAIL]", "en", "web", 10)])
    )
    redacted_df = pii.redact_personal_data(docs, model)
    assert redacted_df.dtypes == docs.dtypes and collect_multiset(
        redacted_df
    ) == collect_multiset(expected_df)
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_custom_annotations_determine_what_is_redacted(spark):
    rows = [(f"desk {5550000 + i} here", [("phone", 5, 12)]) for i in range(100)]
    rows += [(f"paid {4000000000000000 + i} here", None) for i in range(100)]
    schema = (
        "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )
    custom_model = pii.fit_span_model(table(spark, rows, schema), trees=5)
    assert redact_texts(spark, custom_model, ["7654321 or 4111111111111112"]) == [
        "[PHONE] or 4111111111111112"
    ]

    untrained_model = pii.fit_span_model(table(spark, [], schema))
    assert redact_texts(spark, untrained_model, ["a@b.co 212-555-0187"]) == [
        "[EMAIL] 212-555-0187"
    ]
    assert redact_texts(spark, untrained_model, []) == []


def test_tree_sql_matches_python_predictions(spark):
    features = np.random.default_rng(0).integers(0, 80, (400, 3))
    labels = (features[:, 0] > 20) & (features[:, 2] < 50)
    trees = boosted_trees.fit_trees(features, labels, count=5, depth=2, rate=0.5)
    margins = sum(boosted_trees.predict_tree(tree, features) for tree in trees)
    features_df = table(spark, [(row,) for row in features.tolist()], "f ARRAY<INT>")
    margins_df = features_df.selectExpr(
        " + ".join(boosted_trees.tree_to_sql(tree, "f") for tree in trees)
    )
    assert [row[0] for row in margins_df.collect()] == pytest.approx(margins)
    assert ((margins > 0) == labels).all()
