"""Test that an incremental refresh matches a full rebuild and skips unaffected roots."""

import json

import pytest

from termloom import Catalog
from termloom.operators import codesets, expansion
from termloom.plans.codesets import build_code_sets, refresh_code_sets
from termloom.plans.saved_sets import rebuild_saved_sets
from tests.builders import (
    ancestor_row,
    concept,
    edge,
    request,
    rows_of,
    saved_set,
    source_code,
)
from tests.odd_tables import EdgeCaseTableGenerator

VALIDITY_FIELDS = "19700101|20991231|"


def reference_diff(old, new):
    old, new = (
        {(row.set_id, row.child_concept_id): row for row in rows} for rows in (old, new)
    )
    for key in sorted(old.keys() | new.keys()):
        old_row, new_row = old.get(key), new.get(key)
        changed_columns = sorted(
            c
            for c in codesets.MEMBER_COLUMNS
            if old_row and new_row and old_row[c] != new_row[c]
        )
        if changed_columns or not (old_row and new_row):
            change = "changed" if changed_columns else "added" if new_row else "removed"
            display_values = (new_row or old_row)[3:6]
            yield (
                *key,
                change,
                changed_columns,
                old_row and old_row.position,
                new_row and new_row.position,
                *display_values,
            )


@pytest.mark.parametrize("kind", ["typical", "odd"])
def test_refresh_matches_full_rebuild(
    spark, data_root, tmp_path_factory, tmp_path, kind
):
    data_dir = str(data_root / "sf0.01")
    if kind == "odd":
        data_dir = EdgeCaseTableGenerator(2).write(tmp_path_factory.mktemp(kind))
    changes = refresh_code_sets(spark, data_dir, str(tmp_path))
    old_catalog = Catalog(spark, data_dir)
    new_catalog = Catalog.for_update(spark, data_dir, tmp_path)
    old_rows, new_rows = (
        codesets.build_all(
            old_catalog["build_requests"], catalog.vocabulary()
        ).collect()
        for catalog in (old_catalog, new_catalog)
    )
    assert sorted(new_catalog["code_sets"].collect()) == sorted(new_rows)
    assert rows_of(changes) == list(reference_diff(old_rows, new_rows)) != []


def test_each_change_type_invalidates_only_affected_root(
    spark, tables, tmp_path, monkeypatch
):
    """Each root (10, 20, ...) has one descendant drug, whose ID is the root ID plus one."""

    def make_drug(concept_id, concept_class="Clinical Drug"):
        return concept(
            concept_id, domain="Drug", vocabulary="RxNorm", kind=concept_class
        )

    roots = range(10, 90, 10)
    members = [
        {"hierarchy_concept_id": n, "concept_name": "", "root_term": ""}
        for n in (20, 80)
    ]
    data_dir = tables(
        concept=[
            *(make_drug(root + offset) for root in roots for offset in (0, 1)),
            *(make_drug(concept_id, "Dose Form") for concept_id in (1, 2)),
            make_drug(3, "Ingredient"),
            source_code(4, domain="Drug", vocabulary="NDC", kind="11-digit NDC"),
        ],
        concept_ancestor=[
            *(ancestor_row(root, root + 1) for root in roots),
            ancestor_row(2, 61),
        ],
        concept_relationship=[
            *(edge(root + 1, root + 1) for root in roots),
            edge(41, 1, "RxNorm has dose form"),
        ],
        build_requests=[
            request(1, list(roots)),
            request(2, [80]),
            request(3, [11, 21], build_type="direct"),
        ],
        saved_code_sets=[saved_set(9, json.dumps(members))],
    )
    release = {
        "CONCEPT": [
            f"11|renamed|Drug|RxNorm|Clinical Drug|S|c11|{VALIDITY_FIELDS}",
            f"1|Oral Tablet|Drug|RxNorm|Dose Form|S|c1|{VALIDITY_FIELDS}",
            f"2|name 2|Drug|RxNorm|Ingredient|S|c2|{VALIDITY_FIELDS}",
            f"81|name 81|Drug|RxNorm|Clinical Drug|S|c81|{VALIDITY_FIELDS}D",
        ],
        "CONCEPT_ANCESTOR": ["30|81|2|2", "3|71|1|1", "80|81|1|5"],
        "CONCEPT_RELATIONSHIP": [
            f"4|21|Maps to|{VALIDITY_FIELDS}",
            f"51|2|RxNorm has dose form|{VALIDITY_FIELDS}",
        ],
    }
    for name, lines in release.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["header", *lines]))
    output_dir = str(tmp_path / "output")
    build_code_sets(spark, data_dir, output_dir)
    rebuild_saved_sets(spark, data_dir, output_dir)

    expanded_roots = []
    original_expand = expansion.expand

    def spy_expand(roots_df, vocabulary):
        expanded_roots.extend(root for (root,) in rows_of(roots_df, "root_concept_id"))
        return original_expand(roots_df, vocabulary)

    monkeypatch.setattr(expansion, "expand", spy_expand)
    for _ in range(2):
        changes = refresh_code_sets(
            spark, data_dir, output_dir, update_dir=str(tmp_path)
        )
        assert rows_of(
            changes, "set_id", "child_concept_id", "change", "changed_columns"
        ) == [
            (1, 4, "added", []),
            (1, 11, "changed", ["child_name"]),
            (1, 41, "changed", ["dfg_name", "dose_form"]),
            (1, 51, "changed", ["dfg_name", "dose_form"]),
            (1, 61, "changed", ["combinationyesno"]),
            (1, 71, "changed", ["combinationyesno"]),
            (1, 81, "changed", ["root_concept_name"]),
            (3, 11, "changed", ["child_name", "root_concept_name"]),
        ]
    assert expanded_roots == [10, 20, 30, 40, 50, 60, 70]

    expanded_roots.clear()
    added_df = rebuild_saved_sets(spark, data_dir, output_dir).filter(
        "change = 'added'"
    )
    assert rows_of(added_df, "concept_id") == [
        (4,),
        (21,),
        (81,),
    ] and expanded_roots == [20]
