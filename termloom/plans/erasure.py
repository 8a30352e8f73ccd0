"""Cascading deletes for users and saved sets, shared by batch and streaming jobs."""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from termloom.operators.accounts import filter_to_deleted_users, exclude_deleted_users
from termloom.sources.catalog import Catalog, Commit
from termloom.sources.scratch import materialize, run_all

_SAVED_SETS_TABLE = "saved_code_sets"

# Tables that are derived from saved sets and reference them by ``id``.
_SET_DERIVED_TABLES = {
    "rebuilt_code_sets",
    "set_definitions",
    "migrated_code_sets",
    "skipped_migrations",
    "converted_code_sets",
    "skipped_conversions",
    "cohorts",
    "cohort_descriptions",
    "reports",
}

# Manifest tables, which list each exported file's ``path``, mapped to their exports.
_EXPORT_MANIFESTS = {"reports": "report_files"}


def erase_users(
    tables: Catalog,
    commit: Commit,
    deleted_users: DataFrame,
    input_tables: Collection[str] = (),
    replacements: Mapping[str, DataFrame] | None = None,
    deleted_sets: DataFrame | None = None,
) -> None:
    """Add users to the ``deleted_users`` table and delete their rows from all job-written tables.

    Data derived from their saved sets, and from any additional ``deleted_sets``, is deleted as in
    :func:`erase_derived_set_data`. ``input_tables`` names source tables, which are copied and
    partitioned by user on the first run. Tables in ``replacements`` are always written.
    """
    previously_deleted = tables.deleted_users()
    all_deleted = (
        deleted_users
        if previously_deleted is None
        else deleted_users.union(previously_deleted)
    )
    all_deleted = commit.replace("deleted_users", all_deleted.distinct())
    replacements = replacements or {}
    user_tables = {*input_tables, *replacements, *tables.tables_with("user_id")}
    derived_tables, set_ids = (
        _find_set_derived_tables(tables) if _SAVED_SETS_TABLE in tables else set()
    ), None
    if derived_tables:
        set_ids = filter_to_deleted_users(
            tables.near(_SAVED_SETS_TABLE, all_deleted.toDF("user_id")), all_deleted
        ).select("id")
        set_ids = materialize(
            set_ids
            if deleted_sets is None
            else set_ids.union(deleted_sets.select("id"))
        )

    def erase_from_table(name: str) -> None:
        if name in replacements:
            commit.replace(name, exclude_deleted_users(replacements[name], all_deleted))
        elif name in input_tables and not tables.has_written(name):
            commit.replace(name, exclude_deleted_users(tables[name], all_deleted))
        else:
            users = all_deleted if name in user_tables else None
            _delete_rows(
                tables, commit, name, users, set_ids if name in derived_tables else None
            )

    run_all(
        tables.spark,
        *(
            partial(erase_from_table, name)
            for name in sorted(user_tables | derived_tables)
        ),
    )


def erase_derived_set_data(
    tables: Catalog, commit: Commit, deleted_sets: DataFrame
) -> None:
    """Delete data derived from the saved sets whose ``id`` is in ``deleted_sets``.

    Their report files are listed in ``withdrawn_files`` for the directory's owner to clean up.
    """
    erase_from_table = partial(
        _delete_rows, tables, commit, users=None, sets=deleted_sets.select("id")
    )
    run_all(
        tables.spark,
        *(
            partial(erase_from_table, name)
            for name in sorted(_find_set_derived_tables(tables))
        ),
    )


def _find_set_derived_tables(tables: Catalog) -> set[str]:
    return _SET_DERIVED_TABLES.intersection(tables.tables_with("id"))


def _delete_rows(
    tables: Catalog,
    commit: Commit,
    name: str,
    users: DataFrame | None,
    sets: DataFrame | None,
) -> None:
    """Delete the rows for the given users and sets from one table in a single rewrite.

    Only their partitions are scanned, and only those with matching rows are rewritten.
    """

    def exclude_deleted(df: DataFrame) -> DataFrame:
        df = df if users is None else exclude_deleted_users(df, users)
        return (
            df if sets is None else df.join(sets, "id", "left_anti").select(*df.columns)
        )

    matches = []
    if users is not None:
        matches.append(
            filter_to_deleted_users(tables.near(name, users.toDF("user_id")), users)
        )
    if sets is not None:
        matches.append(tables.near(name, sets).join(sets, "id", "left_semi"))
    rows_to_delete = reduce(DataFrame.unionByName, matches)
    if rows_to_delete.isEmpty():
        return
    commit.rewrite(name, rows_to_delete, exclude_deleted)
    if name in _EXPORT_MANIFESTS:
        (export_dir,) = tables.paths(_EXPORT_MANIFESTS[name])
        path = concat(lit(f"{export_dir}/"), "path").alias("path")
        commit.append("withdrawn_files", rows_to_delete.select(path))
