"""Jobs for user profiles, preferences and search history."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termloom.operators import accounts, history, saved_sets
from termloom.plans import DEFAULT_JOB_TIME
from termloom.plans.erasure import erase_users
from termloom.plans.store import SAVED
from termloom.sources.catalog import Catalog
from termloom.sources.scratch import materialize

_PROFILES = "user_profiles"
_HISTORY = "search_history"

# Tables that contain user data, mapped to their key columns.
_USER_TABLES = {_PROFILES: "user_id", SAVED: "id", "search_log": "search_id"}
_PROCESSED_CHANGES_TABLE = "settled_profile_changes"


def upsert_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert profile changes, keeping email addresses unique.

    Changes that are malformed or use another user's address go to ``refused_profile_changes``.
    Each change is processed only once, so the job is idempotent.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    profiles = tables[_PROFILES]
    changes = accounts.parse_profile_changes(tables["user_actions"])
    if _PROCESSED_CHANGES_TABLE in tables:
        changes = changes.join(
            tables[_PROCESSED_CHANGES_TABLE], "action_id", "left_anti"
        )
    validated = materialize(accounts.check_email_conflicts(changes, profiles))
    with tables.commit() as commit:
        commit.append(_PROCESSED_CHANGES_TABLE, validated.select("action_id"))
        commit.append("refused_profile_changes", validated.filter("reason IS NOT NULL"))
        return commit.replace(_PROFILES, accounts.upsert_profiles(profiles, validated))


def upsert_preferences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge partial preference changes into each user's default domain and theme."""
    tables = Catalog.for_update(spark, data_dir, output_dir)
    preferences = accounts.upsert_preferences(tables[_PROFILES], tables["user_actions"])
    return tables.publish("user_preferences", preferences)


def backfill_approval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suffixes: Sequence[str] = ("@example.org",),
    addresses: Sequence[str] = ("batch.desk@example.net",),
    now: datetime = DEFAULT_JOB_TIME,
) -> DataFrame:
    """Backfill the approval flag on all profiles, and approve users by email suffix or address.

    The number of updated rows is written to ``approval_report``.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    flagged = accounts.approve_users(tables[_PROFILES], suffixes, addresses, now)
    with tables.commit() as commit:
        commit.replace(_PROFILES, flagged.drop("newly_approved"))
        report = flagged.selectExpr(
            "count(*) AS profiles", "count_if(newly_approved) AS updated"
        )
        commit.replace("approval_report", report)
    return flagged


def cascade_delete_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete users who requested it, with their sets and searches, and list the remaining rows.

    Deletion cascades to every job-written table that has a ``user_id`` or is derived from their
    saved sets. All tables change in one atomic commit, so no user is partially deleted. Streams
    read ``deleted_users`` to exclude these users. Once the tables exist in the output directory,
    a run rewrites only the deleted users' partitions.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    deleted_users = accounts.deleted_users(tables["user_actions"], tables[_PROFILES])
    with tables.commit() as commit:
        erase_users(tables, commit, deleted_users, _USER_TABLES)
    remaining = [
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"string({key}) AS row_key",
            "lower(user_id) AS user_id",
        )
        for name, key in _USER_TABLES.items()
    ]
    return reduce(DataFrame.union, remaining).distinct()


def append_search_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid concept searches that are not yet recorded, and return the full history."""
    tables = Catalog.for_update(spark, data_dir, output_dir)
    validated = materialize(
        history.check_searches(tables["search_log"], tables[_PROFILES])
    )
    new_rows = history.to_history_rows(validated)
    if _HISTORY in tables:
        new_rows = new_rows.join(tables[_HISTORY], "id", "left_anti")
    with tables.commit() as commit:
        commit.append(_HISTORY, new_rows)
        commit.replace("unrecorded_searches", validated.filter("reason IS NOT NULL"))
    return tables[_HISTORY]


def maintain_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply profile changes, searches and deletions in one commit, and summarize each account.

    A late-arriving change can undo an earlier one, so profiles and history are recomputed from the
    input directory on every run. Saved sets and approvals in the output directory are preserved.
    Rejected actions are written to ``refused_profile_changes`` and ``refused_deletions``.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    if (source := tables.source) is tables:
        raise ValueError("the output folder must be apart from the input folder")
    actions = source["user_actions"]
    base_profiles = source[_PROFILES]
    saved = tables[SAVED]
    changes = materialize(
        accounts.check_email_conflicts(
            accounts.parse_profile_changes(actions), base_profiles
        )
    )
    profiles = materialize(
        accounts.upsert_profiles(base_profiles, changes)
        .join(
            tables[_PROFILES].selectExpr("user_id", "is_approved AS given"),
            "user_id",
            "left",
        )
        .withColumn("is_approved", expr("is_approved OR given <=> true"))
        .drop("given")
    )
    owners = saved.union(source[SAVED]).select("id", "user_id").distinct()
    replacements = {
        _PROFILES: profiles,
        SAVED: saved_sets.apply_deletions(saved, actions),
        _HISTORY: history.to_history_rows(
            history.check_searches(source["search_log"], profiles)
        ),
        "refused_profile_changes": changes.filter("reason IS NOT NULL"),
        "refused_deletions": saved_sets.refused_deletions(actions, owners),
    }
    deleted_users = accounts.deleted_users(actions, profiles)
    deleted_sets = saved_sets.get_deleted_sets(saved, actions)
    with tables.commit() as commit:
        erase_users(
            tables,
            commit,
            deleted_users,
            replacements=replacements,
            deleted_sets=deleted_sets,
        )
        commit.replace(_PROCESSED_CHANGES_TABLE, changes.select("action_id"))
    return accounts.summarize_user_activity(
        tables[_PROFILES], tables[SAVED], tables[_HISTORY]
    )


def recent_searches(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return each user's most recent searches, up to ``limit`` (1 to 100, default 10)."""
    tables = Catalog(spark, data_dir)
    history_rows = history.to_history_rows(
        history.parse_search_log(tables["search_log"]).distinct()
    )
    # Validate users after applying the limit, when even the most active user has few rows left.
    recent = history.get_recent_searches(history_rows, limit)
    flagged = accounts.flag_known_users(recent, tables[_PROFILES])
    return flagged.filter("known_user").drop("known_user")
