import pytest

from termloom import Catalog
from termloom.cli import main
from termloom.jobs import all_jobs
from tests.builders import concept, profile, rows_of


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    usage = capsys.readouterr().out
    assert all(name in usage for name in all_jobs())


def test_result_is_printed_or_written_to_parquet(spark, tables, tmp_path, capsys):
    folder = tables(concept=[concept(1, "gout"), concept(2)])
    assert (
        main(["find_concepts", folder, "--term", "GOUT", "--domain", "Condition"]) == 0
    )
    assert "1 c1 gout" in capsys.readouterr().out

    result_dir = str(tmp_path / "result")
    options = [
        "--concept-ids",
        "2",
        "1",
        "--build-type",
        "direct",
        "--result-dir",
        result_dir,
    ]
    assert main(["build_code_set", folder, *options]) == 0
    assert rows_of(spark.read.parquet(result_dir), "child_concept_id") == [(1,), (2,)]


def test_parses_typed_options_and_publishes_tables(spark, tables, tmp_path):
    folder = tables(user_profiles=[profile("ann")])
    options = [
        "--output-dir",
        str(tmp_path),
        "--suffixes",
        ".com",
        "--now",
        "2031-02-03",
    ]
    assert main(["backfill_approval", folder, *options]) == 0
    assert Catalog(spark, tmp_path)["user_profiles"].first().updated_at.year == 2031


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        main(
            ["import_vocabulary", str(tmp_path), "--output-dir", str(tmp_path / "out")]
        )
        == 1
    )
