"""Tests for parsing, loading and auditing. The malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import ParseException
from pyspark.sql.functions import lit, posexplode

from termloom import Catalog
from termloom.operators import loading
from termloom.plans import ingest
from termloom.plans.codesets import build_code_set
from termloom.plans.vocabulary import audit_tables, run_parameterized_sql
from termloom.sources.release import Release
from tests.builders import (
    ancestor_row,
    concept,
    edge,
    profile,
    rows_of,
    saved_set,
    search,
)


def concept_line(concept_id, name="name", start="19700101", code="007", retired=""):
    return f"{concept_id}|{name}|Condition|SNOMED|Disorder|S|{code}|{start}|2099-12-31|{retired}"


def deliver(folder, **files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text(
            "\r\n".join(["header", *lines]) + "\r\n", newline=""
        )
    return str(folder)


def reference_split_line(line):
    fields, in_quotes = [""], False
    for character in line:
        if character == '"':
            in_quotes = not in_quotes
        elif character == "|" and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return [field.strip() or None for field in fields]


@settings(max_examples=10, deadline=None, database=None)
@example(['1|"x|y"|', '2|3" pin|z', "", '"a"' * 20_000])
@given(st.lists(st.text('a|" \t\r\\é ', max_size=14), min_size=40, max_size=80))
def test_split_lines_matches_reference_parser(spark, lines):
    lines_df = spark.range(1).select(posexplode(lit(lines)).alias("line_id", "line"))
    parsed_fields = [fields for _, fields, _ in rows_of(loading.split_lines(lines_df))]
    assert parsed_fields == [reference_split_line(line) for line in lines]


def test_malformed_lines_are_quarantined_with_reject_reason(spark, tmp_path):
    reason_by_line = {
        concept_line(1, "first"): "superseded",
        concept_line("+01", '" sécond "', "2024-02-29") + "|extra": None,
        concept_line(1, "x" * 256): "concept_name is too long",
        concept_line("1.0"): "concept_id is malformed",
        concept_line(2**63): "concept_id is malformed",
        concept_line(2, start="2025-02-29"): "valid_start_date is malformed",
        concept_line(2, start="2025-0101"): "valid_start_date is malformed",
        "2|short": "domain_id is missing",
        "": "concept_id is missing",
    }
    source = deliver(tmp_path / "release", CONCEPT=reason_by_line)
    target = str(tmp_path / "target")
    loaded_df = ingest.load_concept(spark, source, target)
    assert rows_of(
        loaded_df, "concept_id", "concept_name", "concept_code", "valid_start_date"
    ) == [(1, "sécond", "007", date(2024, 2, 29))]
    assert rows_of(Catalog(spark, target)["concept_rejects"], "line_no", "reason") == [
        (line_no, reason)
        for line_no, reason in enumerate(reason_by_line.values(), 2)
        if reason
    ]


@pytest.mark.parametrize(
    ("quoting", "names"), [("toggle", ["say hi"]), ("csv", ['say "hi"', '5" nail'])]
)
def test_quoting_rules(spark, tmp_path, quoting, names):
    lines = [concept_line(1, '"say ""hi"""'), concept_line(2, '5" nail')]
    loaded_df = ingest.load_concept(
        spark, deliver(tmp_path, CONCEPT=lines), quoting=quoting
    )
    assert [
        name for _, name in rows_of(loaded_df, "concept_id", "concept_name")
    ] == names


def test_lines_are_numbered_across_splits_and_directories(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    for subdir in ("first one", "second"):
        deliver(tmp_path / subdir, CONCEPT=[f"{subdir} {n}" for n in range(2, 101)])
    lines = rows_of(
        Release(session, str(tmp_path)).lines(), "line_id", "line_no", "line"
    )
    assert [line_id for line_id, _, _ in lines] == list(range(1, 201))
    assert all(
        line == "header\r" if n == 1 else line.endswith(f" {n}\r")
        for _, n, line in lines
    )
    assert lines[-1][2] == "second 100\r"


def test_import_resumes_after_last_completed_table(spark, tmp_path, monkeypatch):
    source = deliver(
        tmp_path / "release",
        CONCEPT=[concept_line(1)],
        CONCEPT_ANCESTOR=["1|1|0|0", "1|1|0|1", f"1|2|{2**31}|1"],
    )
    target = str(tmp_path / "target")
    check_lines = loading.check_lines

    def fail_on_concept_ancestor(lines, table, quoting):
        if table == "concept_ancestor":
            raise OSError("stopped")
        return check_lines(lines, table, quoting)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loading, "check_lines", fail_on_concept_ancestor)
        ingest.import_vocabulary(spark, source, target)
    concept_paths = Catalog(spark, target).paths("concept")

    for _ in range(2):
        assert rows_of(ingest.import_vocabulary(spark, source, target)) == [
            ("concept", 1, 1, 0, 0),
            ("concept_ancestor", 3, 1, 1, 1),
            ("concept_relationship", 0, 0, 0, 0),
        ]
    assert Catalog(spark, target).paths("concept") == concept_paths

    deliver(tmp_path / "release" / "later", CONCEPT=[concept_line(2)])
    assert ingest.load_concept(spark, source, target).count() == 2


def test_merge_is_idempotent_and_preserves_previous_snapshot(spark, tables, tmp_path):
    reasons = {1: None, 2: None, 3: "", 5: None}
    data_dir = tables(
        concept=[
            concept(n, "name", code="007", retired=reason)
            for n, reason in reasons.items()
        ],
        concept_ancestor=[ancestor_row(1, 2), ancestor_row(1, 3)],
        saved_code_sets=[saved_set(9, [2, 3, 5, 5], user="ANN")],
    )
    lines = [*map(concept_line, (2, 3, 4)), concept_line(5, "Name", retired="D")]
    update_dir = deliver(
        tmp_path, CONCEPT=lines, CONCEPT_ANCESTOR=["1|3|2|2", "1|4|1|1"]
    )
    impact_df = ingest.update_impact_on_saved_sets(spark, data_dir, update_dir)
    assert rows_of(impact_df) == [(9, "ann", 5, True, True, False, "name", "Name")]

    pre_merge_catalog = Catalog(spark, data_dir)

    def run_merge():
        merged_df = ingest.merge_vocabulary_update(
            spark, data_dir, data_dir, update_dir
        )
        return [change for _, change in rows_of(merged_df, "concept_id", "change")]

    assert run_merge() == ["untouched", "same", "updated", "inserted", "updated"]
    assert run_merge() == ["untouched", "same", "same", "same", "same"]
    ancestor_rows = rows_of(Catalog(spark, data_dir)["concept_ancestor"])
    assert ancestor_rows == [(1, 2, 1, 1), (1, 3, 2, 2), (1, 4, 1, 1)]
    assert pre_merge_catalog["concept"].count() == 4


def test_audit_detects_data_quality_violations(spark, tables):
    data_dir = tables(
        concept=[concept(1), concept(1), concept(2, code="x" * 51)],
        concept_ancestor=[ancestor_row(8, 9), ancestor_row(1, 9), ancestor_row(1, 2)],
        concept_relationship=[edge(1, 2), edge(1, 2, retired="D")],
        concept_attribute=[{"value": "no id"}],
        user_profiles=[profile("ann"), profile("bob", "ANN@example.com")],
        search_log=[search(1, None, user="cy")] * 2,
    )
    audit_rows = rows_of(audit_tables(spark, data_dir))
    assert len(audit_rows) == 18
    assert [row for row in audit_rows if row[2]] == [
        ("concept", "duplicate_key", 1),
        ("concept", "too_long", 1),
        ("concept_ancestor", "orphan", 2),
        ("concept_attribute", "missing_value", 1),
        ("concept_relationship", "duplicate_key", 1),
        ("search_log", "duplicate_key", 1),
        ("search_log", "missing_value", 2),
        ("search_log", "orphan", 2),
        ("user_profiles", "duplicate_email", 1),
    ]


def test_audit_reports_missing_tables_and_type_mismatches(spark, tmp_path):
    spark.sql("SELECT 'one' AS concept_id").write.parquet(
        str(tmp_path / "concept.parquet")
    )
    error_pattern = "concept_id should be bigint but is string.*search_log is missing"
    with pytest.raises(ValueError, match=error_pattern):
        audit_tables(spark, str(tmp_path))


def test_attribute_table_is_optional(spark, tables):
    data_dir = tables(
        concept=[concept(1)],
        concept_ancestor=[ancestor_row(1, 1, 0)],
        concept_relationship=[edge(1, 1)],
    )
    Path(data_dir, "concept_attribute.parquet").unlink()
    assert rows_of(run_parameterized_sql(spark, data_dir)) == [
        ("Condition", "SNOMED", 1, 1, 0, 0)
    ]
    assert rows_of(build_code_set(spark, data_dir, [1]), "child_code", "value") == [
        ("c1", None)
    ]


def test_sql_binds_parameters_and_rejects_non_query_statements(spark, tables):
    name = "x' OR '{1}'='{1}"
    data_dir = tables(concept=[concept(1, name), concept(2), concept(3, name)])
    sql = """SELECT concept_id FROM concept
             WHERE concept_name = :name AND valid_end_date > :day AND concept_code RLIKE 'c.{1}'
             ORDER BY concept_id DESC;"""
    result_df = run_parameterized_sql(
        spark, data_dir, sql, {"name": name, "day": date(2025, 1, 1)}
    )
    assert [row.concept_id for row in result_df.collect()] == [3, 1]
    assert not spark.catalog.tableExists("concept")
    with pytest.raises(ParseException):
        run_parameterized_sql(spark, data_dir, "DROP TABLE concept")
