"""What jobs broadcast and shuffle must stay in proportion to their tables."""

import re

import pytest

from termloom import Catalog
from termloom.operators import codesets, loading, refresh
from termloom.operators import search as searching
from termloom.operators.records import characterize
from termloom.plans import learning, records, search, workflows
from tests import builders as b
from tests.builders import plan_of, rows_of
from tests.oracle import query_expected_rows


def broadcast_keys(tables):
    """The columns by which anything is looked up in a broadcast."""
    joins = re.findall(
        r"BroadcastHashJoin.*\nLeft keys.*", "".join(map(plan_of, tables))
    )
    return set(re.findall(r"(\w+)#\d+", "".join(joins)))


def test_predicting_domains_broadcasts_no_terms_or_fragments(spark, tables, written):
    folder = tables(
        concept=[b.concept(1, "gout"), b.concept(2, "aspirin", "Drug")],
        search_log=[b.search(1, "gouty"), b.search(2, "aspirin gout")],
    )
    found = learning.predict_search_domain(spark, folder)
    assert rows_of(found.drop("confidence")) == [
        ("aspirin gout", "Drug"),
        ("gouty", "Condition"),
    ]
    assert broadcast_keys(written) == {"domain_type"}


def test_proposing_members_broadcasts_no_sets_or_members(spark, tables, written):
    folder = tables(
        saved_code_sets=[b.saved_set(1, range(1, 9)), b.saved_set(2, range(1, 10))]
    )
    assert rows_of(
        learning.recommend_set_members(spark, folder), "id", "concept_id"
    ) == [(1, 9)]
    assert not broadcast_keys(written)


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """A session that plans as it does for large tables, with no broadcast of its own accord."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def max_shuffle_rows(tables):
    """The most rows that one shuffle writes when the tables are computed."""

    def shuffles(plan):
        if plan.nodeName() == "Exchange":
            yield plan.metrics().apply("shuffleRecordsWritten").value()
        for child in range(plan.children().size()):
            yield from shuffles(plan.children().apply(child))

    plans = [table._jdf.queryExecution().executedPlan() for table in tables]
    for plan in plans:
        plan.execute().count()
    return max(rows for plan in plans for rows in shuffles(plan))


@pytest.mark.parametrize(
    "job",
    [
        search.search_shortest_name,
        search.search_facets,
        search.natural_sort_results,
        workflows.hierarchical_workflow,
        workflows.hierarchy_cart_items,
        search.search_concepts,
        workflows.cart_membership,
        workflows.search_cart_items,
        learning.learn_search_ranking,
        workflows.direct_workflow,
    ],
)
def test_pieces_that_no_term_asks_for_are_not_shuffled(
    shuffling_spark, tables, written, job
):
    """The fifty concepts have two words of their own each, and two in common."""
    folder = tables(
        concept=[b.concept(n, "gout") for n in range(1_000_000, 1_000_050)],
        search_log=[b.search(1, "c1000007", cart_id=1)],
    )
    job(shuffling_spark, folder)
    assert (
        max_shuffle_rows(table for table in written if "_spaced" in plan_of(table))
        <= 2 * 102
    )


def test_only_the_shortest_names_are_mapped(spark, tables, monkeypatch):
    folder = tables(
        concept=[b.concept(n, "gout" + "y" * (n % 7)) for n in range(1, 400)],
        concept_relationship=[
            b.edge(n, to) for n in range(1, 400, 3) for to in (1, 2, 999)
        ],
        search_log=[b.search(1, "gout")],
    )
    mapped = []
    map_to_standard = searching.map_to_standard

    def recording_map(hits, *others):
        mapped.append(hits.count())
        return map_to_standard(hits, *others)

    monkeypatch.setattr(searching, "map_to_standard", recording_map)
    found = rows_of(search.search_shortest_name(spark, folder))
    assert mapped == [2 * 75] and found == sorted(
        query_expected_rows("search_shortest_name", folder)
    )


def test_large_cohorts_and_long_histories_are_described_in_full(
    splitting_spark, tables
):
    """Ten sets select thirteen persons, who all have forty further concepts."""
    ids, persons = range(1, 42), range(13)
    folder = tables(
        concept=[b.concept(n) for n in ids],
        saved_code_sets=[b.saved_set(n, [20]) for n in range(10)],
        coded_records=[
            b.record(n, one, f"c{n}", "SNOMED", n) for n in ids for one in persons
        ],
    )
    expected = sorted(query_expected_rows("characterize_cohorts", folder))
    assert len(expected) == 400
    assert rows_of(records.characterize_cohorts(splitting_spark, folder)) == expected


def test_describing_cohorts_shuffles_no_row_per_set_person_and_concept(
    shuffling_spark, tables
):
    """Twenty sets select five persons, who have thirty concepts of their own each."""
    rows = [b.record(n, n % 5, f"c{n}", "SNOMED", day=9) for n in range(1, 151)]
    catalog = Catalog(
        shuffling_spark,
        tables(concept=[b.concept(n) for n in range(1, 151)], coded_records=rows),
    )
    cohorts = shuffling_spark.range(100).selectExpr(
        "id DIV 5 AS id", "id % 5 AS person_id", "DATE '2025-01-01' AS first_date"
    )
    described = characterize(
        catalog["coded_records"], cohorts, catalog.vocabulary(), 365, 2
    )
    assert max_shuffle_rows([described]) <= 150


def test_an_upsert_shuffles_only_the_rows_that_it_may_replace(shuffling_spark, tables):
    name = "concept_relationship"
    edges = [b.edge(n, 1) for n in range(300)]
    stored, update = (
        Catalog(shuffling_spark, tables(concept_relationship=rows))[name]
        for rows in (edges, [b.edge(7, 1, retired="D"), b.edge(300, 1)])
    )
    merged = loading.upsert(stored, update, name)
    assert max_shuffle_rows([merged]) <= 2
    expected = [(n, "D" if n == 7 else None) for n in range(301)]
    assert rows_of(merged, "concept_id_1", "invalid_reason") == expected


def test_only_members_that_differ_are_compared_in_full(shuffling_spark):
    """In one member of three hundred, a text moves to the next column."""
    blank = (f"string(NULL) AS {name}" for name in codesets.MEMBER_COLUMNS)
    members = shuffling_spark.range(300).selectExpr(
        "id AS set_id", "1 AS position", *blank
    )
    members = members.withColumn("child_concept_id", members["set_id"])
    old = members.fillna({"dose_form": "gel"})
    new = old.filter("set_id != 7").union(
        members.filter("set_id = 7").fillna({"dfg_name": "gel"})
    )
    changes = refresh.diff_code_sets(old, new)
    assert max_shuffle_rows([changes]) == 1
    assert rows_of(changes, "set_id", "changed_columns") == [
        (7, ["dfg_name", "dose_form"])
    ]


@pytest.fixture
def shuffled_by(shuffling_spark, tables, written):
    """Runs a job on a few searches, and gives the names of the columns in each of its shuffles."""
    folder = tables(
        concept=[
            b.concept(1, "gout"),
            b.concept(2, "Gout b"),
            b.source_code(3, "gout a"),
        ],
        concept_relationship=[b.edge(1, 1), b.edge(2, 2), b.edge(3, 1), b.edge(3, 2)],
        concept_ancestor=[
            b.ancestor_row(1, 1, 0),
            b.ancestor_row(2, 2, 0),
            b.ancestor_row(1, 2),
        ],
        search_log=[
            b.search(1, "gout", cart_id=1),
            b.search(2, "g_ut", cart_id=2, filters={"text": "3 c3 gout"}),
        ],
        user_actions=[b.action(1, "cart_add", cart_id=1, concept_ids=[2])],
    )

    def run(job, is_defined=True):
        result = job(shuffling_spark, folder)
        rows = rows_of(result)
        assert rows and (
            not is_defined or rows == sorted(query_expected_rows(job.__name__, folder))
        )
        plans = "".join(map(plan_of, [*written, result]))
        inputs = re.findall(r"\) Exchange\nInput.*", plans)
        return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]

    return run


def test_candidates_are_shuffled_once(shuffled_by):
    shuffles = shuffled_by(search.search_facets)
    assert sum({"_pattern", "concept_id"} <= columns for columns in shuffles) == 1


def test_leading_hits_carry_the_order_of_their_names_as_a_number(spark):
    hits = spark.sql("""
        SELECT 'drug' AS domain, 'gel' AS term, 3 AS term_length, 0 AS best_tier,
            'c' AS concept_code, *
        FROM VALUES (1L, 'gel b'), (2L, 'Gel B'), (3L, 'gel a') AS hits(concept_id, concept_name)
    """)
    leading = searching.select_top_hits(hits, 3)
    assert rows_of(leading, "concept_id", "name_key") == [(1, 2), (2, 2), (3, 1)]


def test_pieces_compete_without_the_text_of_their_term(shuffled_by):
    pieces = [
        names
        for names in shuffled_by(workflows.hierarchical_workflow)
        if "_start" in names
    ]
    assert pieces and not any("term" in names for names in pieces)


def test_relatives_that_no_cart_has_are_not_shuffled(shuffling_spark, tables, written):
    folder = tables(
        concept=[b.concept(1, "gout"), *(b.concept(n, "rash") for n in range(2, 200))],
        concept_ancestor=[b.ancestor_row(1, n) for n in range(2, 200)],
        search_log=[b.search(1, "gout", cart_id=1)],
        user_actions=[b.action(1, "cart_add", cart_id=1, concept_ids=[7, 9])],
    )
    items = workflows.hierarchy_cart_items(shuffling_spark, folder)
    assert rows_of(items, "hierarchy_concept_id", "steps_away") == [(7, -1), (9, -1)]
    assert (
        max_shuffle_rows(table for table in written if "min_levels" in plan_of(table))
        <= 2
    )


def test_the_searched_term_is_not_shuffled_beside_its_parts(shuffled_by):
    shuffled = set().union(*shuffled_by(search.search_concepts))
    assert "search_result" in shuffled and "searched_term" not in shuffled


def test_results_are_counted_in_carts_without_their_texts(shuffled_by):
    shuffled = set().union(*shuffled_by(workflows.cart_membership))
    assert "std_concept_id" in shuffled and not shuffled & {
        "search_result",
        "standard_name",
    }


def test_results_become_cart_items_without_their_sort_keys(shuffled_by, written):
    results = [
        names
        for names in shuffled_by(workflows.search_cart_items)
        if "position" in names
    ]
    assert results and not set().union(*results) & {
        "length_gap",
        "tier",
        "standard_domain",
    }
    assert not any("length_gap" in table.columns for table in written)


def test_results_are_labelled_without_their_names_and_terms(shuffled_by):
    shuffles = shuffled_by(learning.learn_search_ranking, is_defined=False)
    labelling = [names for names in shuffles if {"fold", "tier"} <= names]
    assert len(labelling) == 3 and not set().union(*labelling) & {
        "search_result",
        "term",
    }


def test_direct_code_sets_take_only_what_the_filters_need_of_standard_concepts(
    shuffled_by,
):
    shuffled = set().union(*shuffled_by(workflows.direct_workflow))
    assert "standard_name" in shuffled and not shuffled & {
        "standard_vocabulary",
        "standard_domain",
    }
