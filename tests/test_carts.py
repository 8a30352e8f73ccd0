import random

from termloom import Catalog
from termloom.operators import hierarchy
from termloom.operators.carts import to_cart_items
from termloom.plans import labs, workflows
from tests.builders import (
    ancestor_row,
    action,
    concept,
    edge,
    collect_lists_by_key,
    request,
    rows_of,
    search,
    source_code,
)


def test_replay_matches_applying_edits_sequentially(splitting_spark, tables):
    rng = random.Random(3)
    known_ids = range(1, 81)
    edits = [
        action(
            action_id,
            rng.choices(
                ["cart_add", "cart_remove", "cart_clear", "open_set"], [60, 30, 1, 5]
            )[0],
            minute=rng.randrange(200),
            cart_id=rng.choice([0, rng.randrange(40), rng.randrange(40)]),
            concept_ids=rng.choices([*known_ids, None, 999], k=rng.randrange(8))
            or None,
        )
        for action_id in range(900)
    ]
    carts = {}
    for edit in sorted(edits, key=lambda edit: (edit["acted_at"], edit["action_id"])):
        items, ids = carts.get(edit["cart_id"], []), edit["concept_ids"] or []
        carts[edit["cart_id"]] = {
            "cart_add": items
            + [item for item in ids if item in known_ids and item not in items],
            "cart_remove": [item for item in items if item not in ids],
            "cart_clear": [],
        }.get(edit["action"], items)

    folder = tables(
        concept=[concept(n) for n in known_ids], user_actions=edits + edits[::7]
    )
    replayed = workflows.replay_carts(splitting_spark, folder)
    expected = {cart_id: items for cart_id, items in carts.items() if items}
    assert collect_lists_by_key(replayed, "cart_id", "hierarchy_concept_id") == expected


def test_cart_membership_differs_by_workflow_and_includes_rejected_searches(
    spark, tables
):
    folder = tables(
        concept=[concept(1, "gout"), source_code(2, "gout")],
        concept_relationship=[edge(2, 1)],
        search_log=[
            search(1, "gout", cart_id=7),
            search(2, "g", cart_id=7),
            search(3, "gout"),
        ],
        user_actions=[action(1, "cart_add", cart_id=7, concept_ids=[1, 1])],
    )
    assert rows_of(workflows.cart_membership(spark, folder)) == [
        (1, "direct", 7, 2, 1, True, False),
        (1, "hierarchical", 7, 2, 2, True, True),
        (2, "direct", 7, 0, 0, False, False),
        (2, "hierarchical", 7, 0, 0, False, False),
    ]


def test_all_result_types_convert_to_cart_items(spark, tables):
    folder = tables(
        concept=[
            concept(1, "Zinc", "Measurement", "LOINC", "Lab Test"),
            concept(2, "Metals", "Measurement", "LOINC", "Panel"),
            source_code(3, "Zn assay", "HCPCS", domain="Measurement", kind="Modifier"),
        ],
        concept_ancestor=[ancestor_row(2, 1)],
        concept_relationship=[edge(3, 1), edge(2, 1, "Contained in panel")],
        search_log=[search(1, "zn", "measurement")],
        build_requests=[request(1, [1], build_type="labtest")],
    )
    vocabulary = Catalog(spark, folder).vocabulary()
    anchors = hierarchy.find_anchors(spark.sql("SELECT 2L AS concept_id"), vocabulary)

    def make_zinc_item(root_term):
        return (1, "Zinc", "LOINC", "Lab Test", root_term, "Measurement")

    assert rows_of(workflows.search_cart_items(spark, folder)) == [
        (1, 1, *make_zinc_item("Zn assay"))
    ]
    assert rows_of(workflows.search_cart_items(spark, folder, "direct")) == [
        (1, 1, 3, "Zn assay", "HCPCS", "Modifier", "Zn assay", "Measurement")
    ]
    relatives = hierarchy.find_relatives(anchors, vocabulary)
    assert rows_of(to_cart_items(relatives, "relative")) == [make_zinc_item("Metals")]
    assert rows_of(to_cart_items(labs.find_lab_tests(spark, folder), "lab_test")) == [
        make_zinc_item("Zinc")
    ]
    assert rows_of(to_cart_items(labs.search_lab_panels(spark, folder), "panel")) == [
        make_zinc_item("Zinc"),
        (2, "Metals", "LOINC", "Panel", "Metals", "Measurement"),
    ]
