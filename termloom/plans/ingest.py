"""Import vocabulary releases and merge updates."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from termloom.operators import loading, revisions
from termloom.plans.postings import keeping_postings
from termloom.sources.catalog import Catalog, Commit
from termloom.sources.measures import get_write_metrics, row_count
from termloom.sources.release import RELEASE_FILES, Release
from termloom.sources.scratch import materialize, run_all, run_concurrently

log = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """The validated ``update`` and ``merged`` tables, keyed by name, and per-concept changes."""

    update: dict[str, DataFrame]
    merged: dict[str, DataFrame]
    concept_changes: DataFrame


def parse_delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw pipe-delimited lines of a release into fields, as the loaders do."""
    return loading.split_lines(Release(spark, data_dir).lines())


def load_concept(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quoting: str = "toggle",
) -> DataFrame:
    """Load the concept files into a typed table with one row per concept id."""
    return _load_tables(spark, data_dir, output_dir, quoting, "concept")["concept"]


def load_concept_ancestor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quoting: str = "toggle",
) -> DataFrame:
    """Load the hierarchy files into a typed table with one row per ancestor-descendant pair."""
    return _load_tables(spark, data_dir, output_dir, quoting, "concept_ancestor")[
        "concept_ancestor"
    ]


def load_concept_relationship(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quoting: str = "toggle",
) -> DataFrame:
    """Load the relationship files into a typed table with one row per edge."""
    table = "concept_relationship"
    return _load_tables(spark, data_dir, output_dir, quoting, table)[table]


def import_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quoting: str = "toggle",
) -> DataFrame:
    """Import all three vocabulary tables from a release and report line counts by outcome.

    Rejected lines are written to ``<table>_rejects`` with a reason. Each table is committed as
    soon as it is complete, and a rerun on the same files skips the tables already loaded.
    The hierarchy and edge tables are bucketed by each endpoint to avoid a shuffle in joins.
    """
    target = _load_tables(spark, data_dir, output_dir, quoting, *RELEASE_FILES)
    concept, ancestor, relationship = (
        target[f"{table}_report"] for table in RELEASE_FILES
    )
    return concept.union(ancestor).union(relationship)


def merge_vocabulary_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    update_dir: str | None = None,
    quoting: str = "toggle",
) -> DataFrame:
    """Upsert a release into the vocabulary tables and return each concept with its change type.

    The release is read from ``update_dir``, defaulting to ``data_dir``. All three tables are
    committed atomically, so readers see the previous version until the new one is complete. Stored
    postings are then updated incrementally from the changed concepts.
    """
    catalog = Catalog.for_update(spark, data_dir, output_dir)
    release = Release(spark, update_dir or data_dir)
    with keeping_postings(catalog), catalog.commit() as commit:
        return merge_release(catalog, commit, release, quoting).concept_changes


def merge_release(
    catalog: Catalog, commit: Commit, release: Release, quoting: str
) -> MergeResult:
    """Validate a release and write the next version of all three vocabulary tables."""
    update = {}
    for table, rows, rejected in list(
        _validate_release(catalog.spark, release, RELEASE_FILES, quoting)
    ):
        commit.replace(f"{table}_rejects", rejected)
        update[table] = rows
    changes = commit.replace(
        "concept_changes", loading.merge_concepts(catalog["concept"], update["concept"])
    )
    rows = {"concept": changes.drop("change")}
    edge_tables = [table for table in update if table != "concept"]
    rows |= {
        table: loading.upsert(catalog[table], update[table], table)
        for table in edge_tables
    }
    written = run_all(
        catalog.spark, *(partial(commit.replace, *pair) for pair in rows.items())
    )
    return MergeResult(update, dict(zip(rows, written, strict=True)), changes)


def update_impact_on_saved_sets(
    spark: SparkSession,
    data_dir: str,
    update_dir: str | None = None,
    quoting: str = "toggle",
) -> DataFrame:
    """List the members of saved sets that a release would retire, rename or move."""
    tables = Catalog(spark, data_dir)
    release = Release(spark, update_dir or data_dir)
    validated = loading.check_lines(release.lines("concept"), "concept", quoting)
    latest = loading.get_latest_lines(materialize(validated), "concept")
    return revisions.find_affected_members(
        tables["saved_code_sets"], tables["concept"], latest.select("row.*")
    )


def _validate_release(
    spark: SparkSession, release: Release, tables: Iterable[str], quoting: str
) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Parse ``tables`` concurrently, yielding each table's name, valid rows and rejected lines."""

    def validate_table(table: str) -> tuple[str, DataFrame, DataFrame]:
        lines = release.lines(table)
        validated = materialize(loading.check_lines(lines, table, quoting))
        latest = materialize(loading.get_latest_lines(validated, table))
        return (
            table,
            latest.select("row.*"),
            loading.get_rejected_lines(lines, validated, latest, table),
        )

    return run_concurrently(
        spark, *(partial(validate_table, table) for table in tables)
    )


def _load_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    quoting: str,
    *tables: str,
) -> Catalog:
    release = Release(spark, source_dir)
    target = Catalog.for_output(spark, target_dir)
    fingerprint = f"{release.fingerprint()}:{quoting}"
    pending = [table for table in tables if target.mark(f"load_{table}") != fingerprint]
    with closing(_validate_release(spark, release, pending, quoting)) as validated:
        for table, rows, rejected in validated:
            with target.commit() as commit:
                superseded_count = count_if(col("reason") == "superseded")
                loaded, rejected = run_all(
                    spark,
                    partial(commit.replace, table, rows),
                    partial(
                        commit.replace,
                        f"{table}_rejects",
                        rejected,
                        superseded=superseded_count,
                    ),
                )
                counts = _get_line_counts(loaded, rejected)
                columns = (
                    lit(counts[name]).cast("bigint").alias(name) for name in counts
                )
                report = spark.range(1, numPartitions=1).select(
                    lit(table).alias("table_name")
                )
                commit.replace(f"{table}_report", report.select("*", *columns))
                commit.mark(f"load_{table}", fingerprint)
            log.info("loaded %s: %s", table, counts)
    return target


def _get_line_counts(loaded: DataFrame, rejected: DataFrame) -> dict[str, int]:
    """Return a table's line counts by outcome, using metrics collected during the write."""
    superseded_count = get_write_metrics(rejected)["superseded"]
    return {
        "lines_read": row_count(loaded) + row_count(rejected),
        "rows_loaded": row_count(loaded),
        "rows_invalid": row_count(rejected) - superseded_count,
        "rows_superseded": superseded_count,
    }
