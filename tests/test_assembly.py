"""Test that text of any length is written in full and oversized column values raise an error."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from termloom import Catalog
from termloom.operators import assembly
from termloom.plans import codesets, delivery, saved_sets
from termloom.sources.files import Location
from termloom.sources.text_files import write_text_files
from tests.builders import rows_of
from tests.oracle import assert_matches_oracle, query_expected_rows


@pytest.fixture
def cramped(spark, monkeypatch):
    """Return a session with a one-byte value limit, small sorted runs and small Arrow batches."""
    monkeypatch.setattr(assembly, "_ENTRIES_PER_RUN", 3)
    session = spark.newSession()
    session.conf.set(assembly.MAX_VALUE_BYTES, "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    return session


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def concatenate_files(files) -> str:
    return b"".join(file.read_bytes() for file in sorted(files)).decode()


def test_text_sink_writes_shuffled_chunks_in_order(cramped, tmp_path):
    chunks = (
        cramped.range(3000)
        .repartition(7)
        .selectExpr(
            "'in/' || id % 3 AS path",
            "id AS piece",
            "if(id % 3 = 2, '', id || 'é') AS text",
        )
    )
    write_text_files(chunks, Location(cramped, tmp_path))
    contents = {file.name: file.read_text() for file in (tmp_path / "in").iterdir()}
    assert contents == {
        str(n): "".join(f"{piece}é" for piece in range(n, 3000, 3) if n < 2)
        for n in range(3)
    }


def test_json_array_preserves_order_across_sorted_runs(splitting_spark):
    df = (
        splitting_spark.range(25_000)
        .repartition(5)
        .selectExpr("1 AS key", "id * 3 AS position")
    )
    runs = assembly.build_sorted_runs(df, ["key"], col("position").cast("string"), ",")
    expected = "[" + ",".join(map(str, range(0, 75_000, 3))) + "]"
    assert rows_of(assembly.build_json_arrays(runs, "key").values) == [
        (1, 25_000, expected, None)
    ]


def test_delivery_writes_complete_predicate_for_each_exported_set(
    cramped, folder, tmp_path
):
    report = delivery.deliver_code_sets(cramped, folder, str(tmp_path))
    assert rows_of(report.drop("saved")) == sorted(
        row[:-1] for row in query_expected_rows("deliver_code_sets", folder)
    )
    paths = rows_of(
        Catalog(cramped, tmp_path)["deliveries"].dropna(), "set_id", "folder"
    )
    predicates = {
        set_id: concatenate_files([Path(path, "condition.sql")])
        for set_id, path in paths
    }
    assert predicates == dict(query_expected_rows("export_sql_predicate", folder))


def test_long_predicate_is_split_across_files(cramped, folder, tmp_path):
    cramped.conf.set(assembly.FILE_BYTES, "100")
    manifest = rows_of(
        codesets.write_sql_conditions(cramped, folder, str(tmp_path)), "path", "bytes"
    )
    (export_dir,) = map(Path, Catalog(cramped, tmp_path).paths("condition_files"))
    expected = dict(query_expected_rows("export_sql_predicate", folder))
    assert {
        set_id: concatenate_files(export_dir.glob(f"codeset_{set_id}/*"))
        for set_id in expected
    } == expected
    assert len(manifest) > len(expected)
    assert all(
        (export_dir / path).stat().st_size == size < 400 for path, size in manifest
    )


def test_oversized_predicate_raises_error_with_set_id(cramped, folder):
    set_id = min(query_expected_rows("export_sql_predicate", folder))[0]
    with pytest.raises(
        assembly.ValueTooLarge, match=f"set_id {set_id} .* write_sql_conditions"
    ):
        codesets.export_sql_predicate(cramped, folder)


def test_reports_too_large_to_return_are_written_in_full(cramped, folder, tmp_path):
    with pytest.raises(assembly.ValueTooLarge, match="the report .* for id"):
        saved_sets.export_saved_report(cramped, folder, str(tmp_path))
    (export_dir,) = map(Path, Catalog(cramped, tmp_path).paths("report_files"))
    reports = query_expected_rows("export_saved_report", folder)
    expected = {f"{set_id}_{name}": text for set_id, name, text in reports}
    assert {
        file.name: concatenate_files([file]) for file in export_dir.iterdir()
    } == expected
    manifest = saved_sets.write_saved_reports(cramped, folder)
    assert_matches_oracle(manifest.toArrow(), "write_saved_reports", folder)
