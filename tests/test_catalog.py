from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from termloom import Catalog
from termloom.operators.skew import fits_broadcast
from termloom.plans.housekeeping import rewrite_tables
from termloom.sources.measures import get_write_metrics, row_count
from termloom.sources.scratch import (
    materialize,
    scratch_scope,
    shared_folder,
    run_concurrently,
)
from tests.builders import count_jobs, rows_of


def test_multi_table_commit_is_atomic(spark, tmp_path):
    catalog = Catalog(spark, tmp_path)
    catalog.publish("first", spark.range(1))
    with pytest.raises(OSError), catalog.commit() as commit:
        commit.replace("first", spark.range(5))
        commit.replace("second", spark.range(5))
        commit.mark("job", 1)
        raise OSError("stopped")
    for reader in (catalog, Catalog(spark, tmp_path)):
        assert rows_of(reader["first"]) == [(0,)]
        assert "second" not in reader and reader.mark("job") is None


def test_compaction_preserves_reader_snapshot(spark, tmp_path):
    for number in range(3):
        with Catalog(spark, tmp_path).commit() as commit:
            commit.append("numbers", spark.range(number, number + 1))
    reader = Catalog(spark, tmp_path)
    assert rows_of(rewrite_tables(spark, str(tmp_path), ["numbers"])) == [
        ("numbers", 3)
    ]
    latest = Catalog(spark, tmp_path)
    assert (
        rows_of(latest["numbers"]) == rows_of(reader["numbers"]) == [(0,), (1,), (2,)]
    )
    assert len(latest.paths("numbers")) == 1
    assert latest.superseded_paths() == reader.paths("numbers")


def test_upsert_inserts_updates_and_deletes_by_key(spark, tmp_path):
    catalog, expected = Catalog(spark, tmp_path), {}
    for step, (upsert_id, delete_id) in enumerate(
        [(1, 9), (2, 9), (3, 3), (4, 1), (2, 9), (5, 4)]
    ):
        with catalog.commit() as commit:
            updates = spark.sql(f"SELECT {upsert_id} AS id, {step} AS step")
            commit.upsert(
                "steps", updates, ["id"], removed=spark.sql(f"SELECT {delete_id} AS id")
            )
        expected.pop(delete_id, None)
        expected[upsert_id] = step
        assert dict(rows_of(catalog["steps"])) == expected


def test_stale_writer_fails_with_commit_conflict(spark, tmp_path):
    writer = Catalog(spark, tmp_path)
    stale_writer = Catalog(spark, tmp_path)
    writer.publish("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.publish("numbers", spark.range(2))
    assert Catalog(spark, tmp_path)["numbers"].count() == 1


def test_materialized_table_metrics_require_no_spark_job(spark):
    df, empty_df = (
        materialize(spark.range(num_rows), last=F.max("id")) for num_rows in (5, 0)
    )
    assert (get_write_metrics(df), get_write_metrics(empty_df)) == (
        {"rows": 5, "last": 4},
        {"rows": 0, "last": None},
    )
    assert count_jobs(spark, lambda: fits_broadcast(df)) == 0
    assert row_count(df.filter("id > 1")) == 3


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_file(materialize(spark.range(3)))
        assert scoped_file.is_relative_to(urlparse(shared_folder(spark).uri()).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_steps_run_concurrently_in_callers_scratch_scope(spark):
    barrier = Barrier(2, timeout=30)

    def stage_table(num_rows):
        barrier.wait()
        return materialize(spark.range(num_rows))

    with scratch_scope(spark):
        staged_dfs = list(
            run_concurrently(spark, lambda: stage_table(3), lambda: stage_table(1))
        )
        assert [df.count() for df in staged_dfs] == [3, 1]
        files = [Path(urlparse(df.inputFiles()[0]).path) for df in staged_dfs]
    assert not any(file.exists() for file in files)


def test_run_concurrently_yields_earlier_results_before_raising(spark):
    results = run_concurrently(spark, lambda: "first", lambda: 1 / 0)
    assert next(results) == "first"
    with pytest.raises(ZeroDivisionError):
        next(results)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert shared_folder(cluster_session).path == "hdfs:///shared"
