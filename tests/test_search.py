import random

import pytest

from termloom import Catalog
from termloom.functions.wildcards import Syntax
from termloom.operators.matching import match_terms
from termloom.plans import search as jobs
from tests.builders import (
    concept,
    edge,
    collect_lists_by_key,
    rows_of,
    search,
    source_code,
)


def hits(df):
    return collect_lists_by_key(df, "search_id", "searched_concept_id")


def matches_prefix(text: str, term: str, syntax: Syntax) -> bool:
    """Return whether ``text`` starts with ``term``, matching wildcards by backtracking."""
    if not term:
        return True
    if term[0] == "%" and syntax != Syntax.LITERAL:
        return any(
            matches_prefix(text[offset:], term[1:], syntax)
            for offset in range(len(text) + 1)
        )
    if not text:
        return False
    if term[0] == "[" and syntax == Syntax.FULL:
        char_class, closing_bracket, rest = term[1:].partition("]")
        negated = char_class.startswith("^")
        char_class = char_class.removeprefix("^")
        if not closing_bracket or not char_class:
            return False
        in_class = False
        while char_class:
            width = 3 if char_class[1:2] == "-" and len(char_class) > 2 else 1
            in_class |= char_class[0] <= text[0] <= char_class[width - 1]
            char_class = char_class[width:]
        return in_class != negated and matches_prefix(text[1:], rest, syntax)
    char_matches = term[0] == text[0] or (term[0] == "_" and syntax != Syntax.LITERAL)
    return char_matches and matches_prefix(text[1:], term[1:], syntax)


@pytest.mark.parametrize("syntax", Syntax)
def test_match_terms_agrees_with_brute_force(spark, tables, syntax):
    rng = random.Random(7)
    alphabet = "aaabbbcé😀  -.^]\\*[%_&"
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(150)]
    concepts = [concept(concept_id, name) for concept_id, name in enumerate(names)]
    wildcards = r"% _ [a-c] [^a] [c-a] [^c-a] [] [^] [ [&&a] [\-] [a-]".split()
    terms = {"", " ", *wildcards}
    for _ in range(500):
        concept_id, start = rng.randrange(len(names)), rng.randint(0, 20)
        term = list(
            f"{concept_id} c{concept_id} {names[concept_id]}"[
                start : start + rng.randint(1, 16)
            ]
        )
        for index in rng.sample(
            range(len(term)), min(len(term), rng.choice([0, 0, 1, 2]))
        ):
            term[index] = rng.choice(wildcards)
        terms.add("".join(term))

    result_df = match_terms(
        spark.createDataFrame([(term,) for term in terms], "term STRING"),
        Catalog(spark, tables(concept=concepts))["concept"],
        syntax=syntax,
    )

    texts = {
        concept_id: f"{concept_id} c{concept_id} {name}"
        for concept_id, name in enumerate(names)
    }
    expected = [
        (term, concept_id)
        for term in sorted(terms)
        for concept_id, text in texts.items()
        if any(matches_prefix(text[start:], term, syntax) for start in range(len(text)))
    ]
    assert rows_of(result_df, "term", "concept_id") == expected


def test_many_percent_wildcards_avoid_catastrophic_backtracking(spark, tables):
    search_log = [search(1, "a%" * 60 + "b"), search(2, "a%" * 60)]
    data_dir = tables(concept=[concept(1, "a" * 250)], search_log=search_log)
    assert hits(jobs.search_concepts(spark, data_dir)) == {2: [1]}


def test_ranking_prefers_id_then_code_then_mapping_then_length(spark, tables):
    data_dir = tables(
        concept=[
            source_code(53, "found by its id 053"),
            source_code(2, "found by its code", code="053"),
            source_code(3, "mapped, with a very long name 053"),
            concept(4, "standard 053"),
            source_code(5, "x053      "),
            source_code(6, "B 053"),
            source_code(7, "a 053"),
        ],
        concept_relationship=[edge(3, 4)],
        search_log=[search(1, " 053\t", "CONDITION")] * 2,
    )
    assert hits(jobs.search_concepts(spark, data_dir)) == {1: [53, 2, 3, 4, 5, 7, 6]}


def test_each_mapping_counts_toward_limit(spark, tables):
    data_dir = tables(
        concept=[
            source_code(1, "gout"),
            concept(2),
            source_code(3),
            source_code(4, "gout"),
        ],
        concept_relationship=[edge(1, 2, retired="D"), edge(1, 3), edge(1, 99)],
        search_log=[search(1, "gout")],
    )
    result_df = jobs.search_concepts(spark, data_dir, limit=3)
    assert rows_of(result_df, "position", "searched_concept_id", "std_concept_id") == [
        (1, 1, 2),
        (2, 1, 1),
        (3, 1, 1),
    ]


def test_search_returns_only_searchable_concepts_in_domain(spark, tables):
    data_dir = tables(
        concept=[
            concept(1, "zol", "Drug", "RxNorm", "Ingredient", retired=""),
            concept(2, "zol", "Drug", "RxNorm", "Ingredient", retired="D"),
            concept(3, "zol", "Drug", "RxNorm", "Dose Form"),
            concept(4, "zol", "Drug", "ATC", "Any class"),
            concept(5, "zol", "Drug", "Local", "Ingredient"),
            concept(6, "zol", "Device"),
        ],
        search_log=[
            search(1, "ZOL", "drug"),
            search(2, "zol", "Device"),
            search(3, "zol"),
        ],
    )
    assert hits(jobs.search_concepts(spark, data_dir)) == {1: [1, 4]}


def test_rejected_searches_are_stored_with_reason(spark, tables, tmp_path):
    search_log = [
        search(1, " a "),
        search(2, None),
        search(3, "gout", ""),
        search(4, "a", kind="lab"),
    ]
    assert jobs.search_concepts(
        spark, tables(search_log=search_log), str(tmp_path)
    ).isEmpty()
    assert rows_of(
        Catalog(spark, tmp_path)["refused_searches"], "search_id", "reason"
    ) == [
        (1, "short_term"),
        (2, "short_term"),
        (3, "missing_domain"),
    ]


def test_single_search_matches_batch_results(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    batch_rows = rows_of(jobs.search_concepts(spark, data_dir))
    search_log = Catalog(spark, data_dir)["search_log"].select(
        "search_id", "search_term", "domain_type"
    )
    ids_with_hits = {row[0] for row in batch_rows}
    searches = [
        row for row in rows_of(search_log.distinct()) if row[0] in ids_with_hits
    ]
    wildcard_searches = [row for row in searches if set(row[1]) & set("%_[")]
    for search_id, term, domain in searches[:2] + wildcard_searches[:2]:
        single_rows = rows_of(jobs.find_concepts(spark, data_dir, term, domain))
        assert single_rows == [row[1:] for row in batch_rows if row[0] == search_id]


def test_name_with_brackets_requires_literal_syntax(spark, tables):
    data_dir = tables(concept=[concept(1, "Tablet [Brand]")])
    search_args = (spark, data_dir, "Tablet [Brand]", "Condition")
    assert jobs.find_concepts(*search_args).isEmpty()
    assert jobs.find_concepts(*search_args, syntax=Syntax.LITERAL).count() == 1


@pytest.mark.parametrize(
    ("term", "domain"), [(" a\t", "Drug"), (None, "Drug"), ("gout", "")]
)
def test_invalid_single_search_raises(spark, tables, term, domain):
    with pytest.raises(ValueError):
        jobs.find_concepts(spark, tables(), term, domain)


def test_filters_preserve_positions_and_ignore_single_character_text(spark, tables):
    filters = [
        {"vocabularies": ["ICD10CM"]},
        {"text": "K"},
        {"text": "KN"},
        {"text": "g_ut"},
        None,
    ]
    data_dir = tables(
        concept=[
            concept(1, "gout"),
            source_code(2, "gout, knee"),
            source_code(3, "gout, ankle"),
        ],
        search_log=[
            search(search_id, "gout", filters=spec)
            for search_id, spec in enumerate(filters)
        ],
    )
    assert collect_lists_by_key(
        jobs.refine_search(spark, data_dir), "search_id", "position"
    ) == {
        0: [2, 3],
        1: [1, 2, 3],
        2: [2],
    }


def test_natural_sort_is_stable_and_handles_arbitrary_length_numbers(spark, tables):
    tied_names = ["B2", "b002"]
    long_number_names = ["b" + "9" * 30, "b1" + "0" * 30]
    ascending = [
        "a!",
        "á1",
        "a3",
        "a:",
        *tied_names,
        "b2.9",
        "b2.10",
        "b10",
        *long_number_names,
    ]
    concepts = [
        concept(concept_id, name, code="zz")
        for concept_id, name in enumerate(ascending)
    ]
    result_df = jobs.natural_sort_results(
        spark, tables(concept=concepts, search_log=[search(1, "zz")])
    )
    assert collect_lists_by_key(
        result_df, "search_id", "search_result", "ascending_position"
    ) == {1: ascending}
    descending = [*ascending[:5:-1], *tied_names, *ascending[3::-1]]
    assert collect_lists_by_key(
        result_df, "search_id", "search_result", "descending_position"
    ) == {1: descending}


def test_natural_sort_on_numeric_column(spark, tables):
    data_dir = tables(
        concept=[concept(10), concept(9, "name nine")], search_log=[search(1, "name")]
    )
    result_df = jobs.natural_sort_results(spark, data_dir, "std_concept_id")
    assert rows_of(result_df, "ascending_position", "std_concept_id") == [
        (1, 9),
        (2, 10),
    ]


def test_shortest_name_versions_differ_in_domain_filter(spark, tables):
    data_dir = tables(
        concept=[
            concept(1, "gout [old] flare", retired="D"),
            concept(2, "gout [old]", domain="Observation"),
        ],
        concept_relationship=[edge(2, 2)],
        search_log=[search(1, "g_ut [old]")],
    )
    result_df = jobs.search_shortest_name(spark, data_dir)
    assert rows_of(
        result_df, "version", "position", "searched_code", "std_concept_id"
    ) == [
        (1, 1, "c1", None),
        (2, 1, "c2", 2),
        (2, 2, "c1", None),
    ]


def test_suggests_spellings_at_edit_distance_one_only_for_terms_without_hits(
    spark, tables
):
    names = ["goutt flare", "gouty gouty knee", "gouty hip", "goûts", "gouts", "mellow"]
    terms = ["goutx", "melow", "melllow", "flaer", "flare", "outy", "goûtx"]
    data_dir = tables(
        concept=[concept(concept_id, name) for concept_id, name in enumerate(names)],
        search_log=[search(search_id, term) for search_id, term in enumerate(terms)],
    )
    assert rows_of(jobs.suggest_spellings(spark, data_dir).drop("domain")) == [
        ("goutx", 1, "gouty", 2),
        ("goutx", 2, "gouts", 1),
        ("goutx", 3, "goutt", 1),
        ("goûtx", 1, "goûts", 1),
        ("melllow", 1, "mellow", 1),
        ("melow", 1, "mellow", 1),
    ]
