"""Write operations on the saved sets table, shared by the save and delete jobs.

``saved_set_origins`` tracks every inserted or deleted id and each set's provenance. This makes
reruns idempotent: they neither create duplicates nor restore deleted sets.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, xxhash64

from termloom.operators import assembly, saved_sets, umls
from termloom.operators.skew import number_rows_distributed
from termloom.plans.erasure import erase_derived_set_data
from termloom.sources.catalog import Catalog, Commit
from termloom.sources.scratch import materialize, run_all

SAVED = "saved_code_sets"
ORIGINS = "saved_set_origins"

# Cached children of the saved sets' roots, tagged with the vocabulary version they are valid for.
ROOT_CHILDREN_TABLE = "saved_root_children"

# Table name -> id column, for tables containing existing or pending saved set ids.
_ID_COLUMNS = {
    SAVED: "id",
    ORIGINS: "id",
    "build_requests": "set_id",
    "deliveries": "set_id",
}


def read_origins(tables: Catalog) -> DataFrame:
    """Return each set's ``id``, ``origin`` and ``source`` (the search id or request hash)."""
    if ORIGINS in tables:
        return tables[ORIGINS]
    return tables.spark.range(0).selectExpr("id", "'' AS origin", "id AS source")


def build_request_origins(requests: DataFrame) -> DataFrame:
    """Build the origin rows to append when these requests are saved (see :func:`read_origins`)."""
    source = xxhash64(lower("user_id"), "concept_ids", "code_set_name").alias("source")
    return requests.select(
        col("set_id").alias("id"), lit("build").alias("origin"), source
    )


def last_id(tables: Catalog) -> int:
    """Return the highest set id ever saved, requested or delivered, with a minimum of 0."""
    used_ids = [
        catalog[name].select(column)
        for catalog in {tables, tables.source}
        for name, column in _ID_COLUMNS.items()
        if name in catalog
    ]
    return (
        reduce(DataFrame.union, used_ids, tables.spark.range(1))
        .agg(F.max("id"))
        .first()[0]
    )


def with_new_ids(tables: Catalog, df: DataFrame, order_by: str) -> DataFrame:
    """Assign each row an ``id`` above :func:`last_id`, ordered by a column with unique values."""
    numbered = number_rows_distributed(df, [], [order_by], "id", "bigint")
    return numbered.withColumn("id", col("id") + last_id(tables))


def validate_requests(tables: Catalog, requests: DataFrame) -> DataFrame:
    """Return the requests with a rejection ``reason`` for those that cannot be saved."""
    used_ids = (
        tables[SAVED].select("id").union(read_origins(tables).select("id")).distinct()
    )
    return materialize(
        saved_sets.check_save_requests(requests, used_ids, tables["user_profiles"])
    )


def add_built_sets(
    tables: Catalog, commit: Commit, validated: DataFrame, code_sets: DataFrame
) -> DataFrame:
    """Save the accepted requests' code sets, record rejections, and return the inserted rows."""
    accepted = validated.filter("reason IS NULL")
    arrays = saved_sets.build_member_arrays(code_sets, accepted, tables.vocabulary())
    valid_sets = accepted.join(
        arrays.values.filter("flaw IS NULL"), expr("set_id = id")
    )
    inserted = commit.append(SAVED, saved_sets.to_saved_sets(valid_sets))
    inserted_ids = inserted.selectExpr("id AS set_id")
    errors = arrays.values.selectExpr("id AS set_id", "flaw").filter("flaw IS NOT NULL")
    reasons = validated.join(errors, "set_id", "left")
    reasons = reasons.withColumn("reason", coalesce("reason", "flaw"))
    rejected = saved_sets.refused_saves(reasons, inserted_ids, "set_id")
    run_all(
        tables.spark,
        lambda: commit.append(
            ORIGINS, build_request_origins(accepted.join(inserted_ids, "set_id"))
        ),
        lambda: commit.upsert("refused_saves", rejected, ["set_id"], removed=validated),
        lambda: export_oversized_sets(commit, "oversized_sets", arrays),
    )
    return inserted


def export_oversized_sets(
    commit: Commit, export_name: str, arrays: assembly.JsonArrays
) -> None:
    """Export the members of each set that is too large for a row to ``<id>.json``."""
    if arrays.overflow is not None:
        commit.add_files(
            export_name,
            assembly.assign_file_paths(arrays.overflow, expr("id || '.json'")),
        )


def add_umls_sets(tables: Catalog, commit: Commit, now: datetime) -> None:
    """Save each UMLS search that has never been saved, assigning ids above all existing ones."""
    saved_search_ids = (
        read_origins(tables).filter("origin = 'umls'").selectExpr("source AS search_id")
    )
    searches = umls.get_umls_searches(tables["search_log"]).join(
        saved_search_ids, "search_id", "left_anti"
    )
    validated = materialize(umls.check_searches(searches, tables["user_profiles"]))
    sets = materialize(umls.to_saved_sets(validated.filter("reason IS NULL"), now))

    ids = with_new_ids(tables, sets.select("search_id"), "search_id")
    timestamp = lit(now.isoformat()).cast("timestamp_ntz")
    new_sets = sets.join(ids, "search_id").withColumns(
        {"created_at": timestamp, "updated_at": timestamp}
    )
    commit.append(SAVED, new_sets.select(*tables[SAVED].columns))
    commit.append(
        ORIGINS, ids.selectExpr("id", "'umls' AS origin", "search_id AS source")
    )
    commit.replace(
        "refused_umls_saves", saved_sets.refused_saves(validated, sets, "search_id")
    )


def delete_sets(tables: Catalog, commit: Commit) -> None:
    """Delete sets and their derived data at their owners' request, and record rejected deletions.

    Only partitions containing a deleted set are rewritten.
    """
    saved = tables[SAVED]
    actions = tables["user_actions"]
    commit.replace("refused_deletions", saved_sets.refused_deletions(actions, saved))
    deleted = materialize(
        saved_sets.get_deleted_sets(saved.select("id", "user_id"), actions)
    )
    commit.rewrite(SAVED, deleted, lambda sets: sets.join(deleted, "id", "left_anti"))
    erase_derived_set_data(tables, commit, deleted)
    untracked = deleted.join(read_origins(tables), "id", "left_anti")
    commit.append(
        ORIGINS, untracked.selectExpr("id", "'stored' origin", "bigint(NULL) AS source")
    )
