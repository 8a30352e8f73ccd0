"""Tests for candidate selectivity, reuse of stored postings, and pruning hits before mapping."""

import pytest

from termloom import Catalog
from termloom.operators import matching
from termloom.operators import search as searching
from termloom.operators.labs import lab_tests
from termloom.plans import labs
from termloom.plans.codesets import refresh_code_sets
from termloom.plans.ingest import merge_vocabulary_update
from termloom.plans.postings import index_concepts
from termloom.plans.search import search_concepts
from tests.builders import (
    concept,
    edge,
    collect_lists_by_key,
    plan_of,
    rows_of,
    search,
    source_code,
)
from tests.oracle import assert_matches_oracle, query_expected_rows


@pytest.fixture
def candidates_of(spark, tables):
    """Return a function that finds each term's candidate concepts and asserts they all match."""

    def find_candidates(names, *terms):
        concepts_df = Catalog(
            spark, tables(concept=[concept(*pair) for pair in names])
        )["concept"]
        terms = spark.sql(
            "SELECT explode(split(:terms, ',')) AS term", {"terms": ",".join(terms)}
        )
        postings = matching.build_postings(concepts_df)
        candidates = rows_of(matching.candidates(terms, postings), "term", "concept_id")
        assert (
            rows_of(matching.match_terms(terms, concepts_df), "term", "concept_id")
            == candidates
        )
        return candidates

    return find_candidates


def test_short_ngrams_select_few_candidates(candidates_of):
    names = [*((n, "abc cab bad") for n in range(1, 200)), (200, "a b c x-y-z")]
    candidates = candidates_of(names, "a b c", "x%y%z", "x_y_z", "[abc")
    assert candidates == [("a b c", 200), ("x%y%z", 200), ("x_y_z", 200)]


def test_character_classes_select_union_of_expansions(candidates_of):
    names = [
        *((n, "abcdef") for n in range(10, 200)),
        (1, "lace"),
        (2, "bdf"),
        (3, "βγ"),
    ]
    candidates = candidates_of(
        names, "[ab][cd][ef]", "[α-δ][α-δ]", "[k-m]a[^x]", "[c-a]bc"
    )
    assert candidates == [
        ("[ab][cd][ef]", 1),
        ("[ab][cd][ef]", 2),
        ("[k-m]a[^x]", 1),
        ("[α-δ][α-δ]", 3),
    ]


def test_common_words_select_intersection_of_postings(candidates_of):
    names = [(n, ["acute rash", "chronic gout"][n % 2]) for n in range(1, 200)]
    assert candidates_of([*names, (200, "acute gout")], "acute gout") == [
        ("acute gout", 200)
    ]


def test_second_search_reuses_stored_postings(spark, data_root, tmp_path, written):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path)
    search_concepts(spark, data_dir, output_dir)
    labs.search_lab_tests(spark, data_dir, output_dir)
    index_paths = [
        Catalog(spark, output_dir).paths(f"{name}_words") for name in ("search", "lab")
    ]
    written.clear()
    for job in (search_concepts, labs.search_lab_tests):
        assert_matches_oracle(
            job(spark, data_dir, output_dir).toArrow(), job.__name__, data_dir
        )
    plans = "".join(map(plan_of, written))
    assert "search_pieces" in plans and "lab_pieces" in plans and "_spaced" not in plans
    assert [
        Catalog(spark, output_dir).paths(f"{name}_words") for name in ("search", "lab")
    ] == index_paths


def test_stale_postings_are_ignored(spark, tables):
    data_dir = tables(concept=[concept(1, "gout")], search_log=[search(1, "gout")])
    assert rows_of(index_concepts(spark, data_dir, data_dir)) == [("search", 1, 3)]
    catalog = Catalog(spark, data_dir)
    assert catalog.vocabulary().stored_postings("search")
    catalog.publish(
        "concept", Catalog(spark, tables(concept=[concept(2, "gouty")]))["concept"]
    )
    assert catalog.vocabulary().stored_postings("search") is None
    assert rows_of(search_concepts(spark, data_dir), "searched_concept_id") == [(2,)]


@pytest.mark.parametrize("update", [merge_vocabulary_update, refresh_code_sets])
def test_update_refreshes_postings_and_builds_ngrams_only_for_new_words(
    spark, tables, tmp_path, monkeypatch, update
):
    """Cover renamed, retired, domain-changed, unchanged and new concepts, and a renamed lab test."""
    names = ["acute gout", "acute rash", "old gout", "acute acne"]
    lab_test = concept(6, "urate level", "Measurement", "LOINC", "Lab Test")
    data_dir = tables(
        concept=[*(concept(*pair) for pair in enumerate(names, 1)), lab_test],
        search_log=[
            search(1, "gout"),
            search(2, "acute"),
            search(3, "gout", "Observation"),
        ],
    )
    lines = [
        "1|mild gout|Condition|SNOMED|Disorder|S|c1|19700101|20991231|",
        "2|acute rash|Condition|SNOMED|Disorder|S|c2|19700101|20991231|D",
        "3|old gout|Observation|SNOMED|Disorder|S|c3|19700101|20991231|",
        "4|acute acne|Condition|SNOMED|Disorder|S|c4|19700101|20991231|",
        "5|mild acne|Condition|SNOMED|Disorder|S|c5|19700101|20991231|",
        "6|urate ratio|Measurement|LOINC|Lab Test|S|c6|19700101|20991231|",
    ]
    (tmp_path / "CONCEPT.csv").write_text("\n".join(["header", *lines]))
    index_concepts(spark, data_dir, data_dir)
    indexed_words = []
    build_ngrams = matching._pieces_of_words

    def spy_build_ngrams(dictionary_df):
        indexed_words.extend(word for (word,) in rows_of(dictionary_df, "word"))
        return build_ngrams(dictionary_df)

    with monkeypatch.context() as patch:
        patch.setattr(matching, "_pieces_of_words", spy_build_ngrams)
        update(spark, data_dir, data_dir, update_dir=str(tmp_path))
        matches = rows_of(
            search_concepts(spark, data_dir), "search_id", "searched_concept_id"
        )
    assert matches == [(1, 1), (2, 4), (3, 3)]
    # All words of the moved concept are new to its domain, and the lab test is in both indexes.
    assert indexed_words == [
        "",
        "3",
        "5",
        "c3",
        "c5",
        "gout",
        "mild",
        "old",
        "ratio",
        "ratio",
    ]

    vocabulary = Catalog(spark, data_dir).vocabulary()
    rebuilt = searching.build_search_postings(vocabulary), matching.build_postings(
        lab_tests(vocabulary)
    )
    for name, expected in zip(("search", "lab"), rebuilt, strict=True):
        assert [*map(rows_of, vocabulary.stored_postings(name))] == [
            *map(rows_of, expected)
        ]


def test_broad_term_prunes_hits_to_top_k_before_mapping(spark, tables, monkeypatch):
    """One third of codes each have two standard targets, only a non-standard target, or none."""
    codes = [source_code(n, "gout" + "y" * (n % 7)) for n in range(10, 4000)]
    edges = [
        edge(n, target)
        for n in range(10, 4000)
        for target in [(1, 2, 3), (3,), ()][n % 3]
    ]
    data_dir = tables(
        concept=[concept(1, "gout"), concept(2), source_code(3), *codes],
        concept_relationship=edges,
        search_log=[search(1, "gout")],
    )
    hit_counts = []
    map_to_standard = searching.map_to_standard

    def spy_map_to_standard(hits_df, *args):
        hit_counts.append(hits_df.count())
        return map_to_standard(hits_df, *args)

    monkeypatch.setattr(searching, "map_to_standard", spy_map_to_standard)
    result_df = search_concepts(spark, data_dir)
    assert hit_counts == [1000] and rows_of(result_df) == sorted(
        query_expected_rows("search_concepts", data_dir)
    )
    assert collect_lists_by_key(
        search_concepts(spark, data_dir, limit=3), "search_id", "std_concept_id"
    ) == {1: [1, 2, 1]}
