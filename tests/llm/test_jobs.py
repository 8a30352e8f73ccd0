"""Test jobs on generated tables against their reference SQL or by held-out accuracy."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape

import duckdb
import pytest

from termloom.llm import definitions, jobs
from tests.llm.corpora import LONG_TEXT, collect_multiset, documents


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def query(folder):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return lambda statement: connection.execute(statement).fetchall()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.group_near_duplicates, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.nearest_embeddings, definitions.NEAREST_EMBEDDINGS_SQL),
        (jobs.audit_source_divergence, definitions.SOURCE_DIVERGENCE_SQL),
        (jobs.report_contamination, definitions.CONTAMINATION_SQL),
        (jobs.compress_embeddings, definitions.PRODUCT_CODES_SQL),
    ],
    ids=[
        "near duplicates",
        "nearest embeddings",
        "source divergence",
        "contamination",
        "codes",
    ],
)
def test_job_matches_reference_sql(spark, folder, query, job, statement):
    assert collect_multiset(job(spark, folder)) == Counter(query(statement))


def test_language_id_accuracy_on_held_out_documents(spark, folder, query):
    labels = dict(query("SELECT doc_id, lang FROM documents"))
    rows = jobs.identify_languages(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        i for i in labels if zlib.crc32(b"%d" % i) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) > 0.97 * len(rows)


def test_quality_classifier_accuracy_on_held_out_documents(spark, folder, query):
    labels = dict(query("SELECT doc_id, quality FROM labels"))
    rows = jobs.score_quality(spark, folder).filter("held_out").collect()
    correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(correct) > 0.97 * len(correct)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, folder):
    rows = jobs.score_likelihood(spark, folder).filter("held_out").collect()
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_pii_report_counts_and_hashes_only_base_spans(spark, tmp_path):
    # The email address, IP address and phone number are fictitious.
    docs = documents(spark, [(1, "é 192.0.2.1@b.co, call (212) 555-0187"), (2, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "email:2:16,ip:2:11"
    assert sorted(jobs.report_personal_data(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            1,
            0,
            0,
            sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},phone:23:37",
        ),
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_extracted_text_matches_article_element(spark, folder, query):
    def get_article_text(html):
        content = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        content = re.sub(r"</?(?:a|b|i|em|strong|span)\b[^>]*>", "", content)
        return " ".join(unescape(re.sub("<[^>]*>", " ", content)).split())

    pages = query("SELECT page_id, html FROM pages")
    result = collect_multiset(jobs.extract_articles(spark, folder), "page_id", "text")
    assert result == Counter(
        (page_id, get_article_text(html)) for page_id, html in pages
    )


@pytest.mark.parametrize("count", [3, 0])
def test_groups_edited_copies_and_handles_empty_input(spark, tmp_path, count):
    text = LONG_TEXT[:2000]
    rows = [(1, text), (2, text.replace("w77x", "W")), (3, text[::-1])][:count]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    groups = collect_multiset(
        jobs.group_edited_copies(spark, str(tmp_path)), "doc_id", "component_id"
    )
    assert groups == Counter([(1, 1), (2, 1), (3, 3)][:count])
