"""Jobs that manage saved code sets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termloom.operators import (
    assembly,
    codesets,
    crosswalk,
    exports,
    members,
    refine,
    revisions,
    saved_sets,
    similarity,
    umls,
    upkeep,
)
from termloom.plans import DEFAULT_JOB_TIME, store
from termloom.plans.store import ROOT_CHILDREN_TABLE, SAVED
from termloom.schemas import VOCABULARY_KEYS
from termloom.sources.catalog import Catalog
from termloom.sources.scratch import materialize, run_all


def save_code_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each named request's refined code set to the saved sets and return the new rows.

    Rejected requests are written to ``refused_saves`` with a reason. A rerun rejects ids that are
    already saved. Members of sets 'too_large' for a row are exported to ``oversized_sets``.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    validated = store.validate_requests(tables, tables["build_requests"])
    accepted = validated.filter("reason IS NULL")
    code_sets = refine.refine_code_sets(
        codesets.build_all(accepted, tables.vocabulary()), accepted
    )
    with tables.commit() as commit:
        return store.add_built_sets(tables, commit, validated, code_sets)


def maintain_saved_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_JOB_TIME,
) -> DataFrame:
    """Save built and UMLS code sets in one table, apply deletions, and list the remaining sets.

    The jobs that list, open, export and delete saved sets can then run on the output directory.
    """
    output_dir = Catalog.for_output(spark, output_dir).folder.path
    save_code_sets(spark, data_dir, output_dir)
    tables = Catalog.for_update(spark, data_dir, output_dir)
    with tables.commit() as commit:
        store.add_umls_sets(tables, commit, now)
    with tables.commit() as commit:
        store.delete_sets(tables, commit)
    remaining = tables[SAVED]
    return (
        saved_sets.list_saved_sets(remaining)
        .join(store.read_origins(tables), "id", "left")
        .join(members.saved_set_members(remaining).groupBy("id").count(), "id", "left")
        .selectExpr(
            "id",
            "coalesce(origin, 'stored') AS origin",
            "if(origin = 'umls', source, NULL) AS search_id",
            "user_id",
            "position",
            "code_set_name",
            "source_type",
            "source_metadata",
            "total_concepts",
            "coalesce(count, 0) AS members",
            "created_at",
        )
    )


def save_root_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store named requests as lists of root ids, excluding those deleted by their owners."""
    tables = Catalog(spark, data_dir)
    root_lists = saved_sets.root_lists(tables["build_requests"])
    remaining = saved_sets.number_by_recency(
        saved_sets.apply_deletions(root_lists, tables["user_actions"])
    )
    return Catalog.for_output(spark, output_dir).publish("root_lists", remaining)


def normalize_umls_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored UMLS service responses into sorted rows of source codes."""
    return umls.normalize_results(
        umls.get_umls_searches(Catalog(spark, data_dir)["search_log"])
    )


def save_umls_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_JOB_TIME,
) -> DataFrame:
    """Save the results of each unsaved UMLS search as a flat code set."""
    tables = Catalog(spark, data_dir)
    output = Catalog.for_output(spark, output_dir)
    searches = umls.get_umls_searches(tables["search_log"])
    if "umls_code_sets" in output:
        searches = searches.join(output["umls_code_sets"], "search_id", "left_anti")
    validated = materialize(umls.check_searches(searches, tables["user_profiles"]))
    with output.commit() as commit:
        sets = umls.to_saved_sets(validated.filter("reason IS NULL"), now)
        inserted = commit.append("umls_code_sets", sets)
        commit.replace(
            "refused_umls_saves",
            saved_sets.refused_saves(validated, inserted, "search_id"),
        )
    return output["umls_code_sets"]


def list_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every user's saved code sets, newest first, without their members."""
    return saved_sets.list_saved_sets(Catalog(spark, data_dir)[SAVED])


def saved_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON members of all saved code sets into one table."""
    return members.saved_set_members(Catalog(spark, data_dir)[SAVED])


def code_set_detail(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process all requests to open a saved set, returning its members only to its owner.

    The sets are read from ``store_dir``, defaulting to ``data_dir``.
    """
    saved = Catalog(spark, store_dir or data_dir)[SAVED]
    return saved_sets.open_sets(Catalog(spark, data_dir)["user_actions"], saved)


def delete_code_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete saved sets at their owners' request and list the remaining sets.

    Deletes cascade to cohorts, reports and derived representations of the sets. Requests that
    delete nothing are written to ``refused_deletions`` with a reason.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    with tables.commit() as commit:
        store.delete_sets(tables, commit)
    return tables[SAVED].select(
        "id", "user_id", "code_set_name", "total_concepts", "source_type", "created_at"
    )


def export_saved_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_JOB_TIME,
) -> DataFrame:
    """Write the same reports as :func:`write_saved_reports` and return their text.

    If a report is too large for a single column value, all files are still written in full, and
    the job then fails with the set's id.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    reports = exports.TextReports(tables[SAVED], now)
    _write_reports(reports, tables)
    return reports.values()


def write_saved_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_JOB_TIME,
) -> DataFrame:
    """Export a text report for every saved set, regardless of size, to ``report_files``.

    File names use the set's id and the first 200 characters of its name, due to file system
    length limits. The result, stored as ``reports``, lists each file's ``path`` in the export.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    return _write_reports(exports.TextReports(tables[SAVED], now), tables)


def recover_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the root concepts that each saved set was built from, for editing."""
    return revisions.recover_roots(Catalog(spark, data_dir)[SAVED])


def rebuild_saved_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every saved set against the current vocabulary and report added and removed members.

    The roots' children are cached in the output directory. Later runs expand only new roots and,
    after refresh_code_sets, the roots affected by the update.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    vocabulary = tables.vocabulary()
    version = tables.edition(*VOCABULARY_KEYS)
    roots = revisions.get_saved_roots(tables[SAVED])
    cached = (
        tables[ROOT_CHILDREN_TABLE]
        if tables.mark(ROOT_CHILDREN_TABLE) == version
        else None
    )
    with tables.commit() as commit:
        children = commit.replace(
            ROOT_CHILDREN_TABLE,
            revisions.expand_root_children(roots, vocabulary, cached),
        )
        commit.mark(ROOT_CHILDREN_TABLE, version)
        rebuilt = revisions.rebuild(tables[SAVED], roots, children, vocabulary)
        return commit.replace("rebuilt_code_sets", rebuilt)


def migrate_saved_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the members of all saved sets and add the successors of retired concepts.

    Migrated sets are written to ``migrated_code_sets`` and the rest to ``skipped_migrations``.
    Members of sets that become 'too_large' for a row are exported to ``oversized_migrations``.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    migrated = materialize(upkeep.migrate_sets(tables[SAVED], tables.vocabulary()))
    arrays = upkeep.build_member_arrays(migrated)
    sets = materialize(upkeep.to_saved_sets(arrays.values, tables[SAVED]))
    with tables.commit() as commit:
        store.export_oversized_sets(commit, "oversized_migrations", arrays)
        commit.replace(
            "migrated_code_sets", sets.filter("reason IS NULL").drop("reason")
        )
        commit.replace("skipped_migrations", sets.select("id", "reason").dropna())
    return migrated.drop("root_term", "domain_id")


def convert_umls_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the codes of every saved UMLS set to concepts and return each code's status.

    The sets are written to ``converted_code_sets`` as OMOP sets, which can be rebuilt, migrated
    and applied to records. Sets with no resolved concepts are listed in ``skipped_conversions``.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    umls_sets = tables[SAVED].filter("source_type = 'UMLS'")
    resolved = materialize(
        crosswalk.resolve_umls_members(umls_sets, tables.vocabulary())
    )
    arrays = upkeep.build_member_arrays(resolved.filter("status = 'converted'"))
    relabelled = umls_sets.withColumn("source_type", lit("OMOP"))
    sets = materialize(upkeep.to_saved_sets(arrays.values, relabelled))
    readable_ids = resolved.selectExpr("id", "true AS readable").distinct()
    skipped = sets.filter("reason IS NOT NULL").join(readable_ids, "id", "left")
    reason_expr = (
        "if(readable AND reason = 'no_members', 'no_code_matched', reason) AS reason"
    )
    with tables.commit() as commit:
        store.export_oversized_sets(commit, "oversized_conversions", arrays)
        commit.replace(
            "converted_code_sets", sets.filter("reason IS NULL").drop("reason")
        )
        commit.replace("skipped_conversions", skipped.selectExpr("id", reason_expr))
    return resolved.select(
        *("id", "position", "vocabulary", "code"),
        *("matches", "concept_id", "std_concept_ids", "status"),
    )


def compress_saved_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Losslessly compress each saved set into a few hierarchy roots and individual concepts."""
    tables = Catalog.for_update(spark, data_dir, output_dir)
    return tables.publish(
        "set_definitions", upkeep.compress_sets(tables[SAVED], tables.vocabulary())
    )


def compare_saved_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved set with the previous version that has the same owner and name."""
    return revisions.compare_versions(Catalog(spark, data_dir)[SAVED])


def similar_saved_sets(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find a near-duplicate of each saved set among other users' sets, so work can be shared."""
    return similarity.find_similar_sets(Catalog(spark, data_dir)[SAVED], threshold)


def _write_reports(reports: exports.TextReports, output: Catalog) -> DataFrame:
    files = reports.files()
    with output.commit() as commit:
        manifest, _ = run_all(
            output.spark,
            lambda: commit.replace(
                "reports", assembly.file_sizes(files, "id", "file_name")
            ),
            lambda: commit.replace_files("report_files", files),
        )
    return manifest
