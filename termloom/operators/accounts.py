"""Transformations that apply change records to the user profile and preference tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from termloom.functions.checks import first_matching_label, too_long
from termloom.functions.parsing import parse_json
from termloom.functions.scope import any_of
from termloom.functions.text import is_non_empty_string
from termloom.sources.scratch import materialize

_PROFILE_FIELDS = ("email", "display_name", "preferences")
_PREFERENCE_FIELDS = ("default_domain", "theme")


def flag_known_users(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lowercase ``user_id`` and add a ``known_user`` flag for users who have a profile."""
    known_users = profiles.selectExpr(
        "lower(user_id) AS user_id", "true AS known_user"
    ).distinct()
    return (
        df.withColumn("user_id", lower("user_id"))
        .join(materialize(known_users), "user_id", "left")
        .selectExpr(*df.columns, "known_user IS NOT NULL AS known_user")
    )


def parse_profile_changes(actions: DataFrame) -> DataFrame:
    """Return deduplicated profile changes, with a rejection ``reason`` for invalid ones."""
    rules = {
        "missing_email": ~is_non_empty_string("email"),
        "email_too_long": too_long("email"),
        "name_too_long": too_long("display_name"),
    }
    return (
        actions.filter("action = 'save_profile'")
        .selectExpr(
            "action_id",
            "lower(user_id) AS user_id",
            "acted_at",
            "lower(email) AS address",
            *(f"nullif({field}, '') AS {field}" for field in _PROFILE_FIELDS),
        )
        .distinct()
        .withColumn("reason", first_matching_label(rules))
    )


def check_email_conflicts(changes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reject otherwise valid changes whose email address belongs to another user.

    An address belongs to its current owner in ``profiles``. If there is none, it goes to the user
    whose valid change requests it with the smallest ``action_id``.
    """
    existing_owners = profiles.selectExpr("lower(email) AS address", "user_id")
    new_owners = (
        changes.filter("reason IS NULL")
        .groupBy("address")
        .agg(min_by("user_id", "action_id").alias("user_id"))
        .join(existing_owners, "address", "left_anti")
    )
    owners = materialize(
        existing_owners.unionByName(new_owners).withColumn("owns", lit(True))
    )
    reason = expr("coalesce(reason, if(owns, NULL, 'address_taken'))")
    validated_df = changes.join(owners, ["address", "user_id"], "left").withColumn(
        "reason", reason
    )
    return validated_df.select(*changes.columns)


def upsert_profiles(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each user's latest accepted change into ``profiles``."""
    return apply_claims(profiles, to_email_claims(changes))


def to_email_claims(changes: DataFrame) -> DataFrame:
    """Convert each change to a *claim*: a mergeable record of a user's request for an address."""
    last_change = struct("acted_at", "action_id", *_PROFILE_FIELDS).alias("last")
    first_change = col("acted_at").alias("first_change")
    return changes.select(
        "address", "user_id", "action_id", first_change, last_change, "reason"
    )


def merge_claims(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge into one unvalidated claim per key. The merge is order-independent and idempotent."""
    return claims.groupBy(*keys).agg(
        F.min("action_id").alias("action_id"),
        F.min("first_change").alias("first_change"),
        F.max("last").alias("last"),
        expr("string(NULL) AS reason"),
    )


def apply_claims(profiles: DataFrame, claims: DataFrame) -> DataFrame:
    """Upsert accepted claims into ``profiles``, as :func:`upsert_profiles` does for changes."""
    latest_claims = merge_claims(claims.filter("reason IS NULL"), ["user_id"])
    merged_df = profiles.withColumn("existed", lit(True)).join(
        latest_claims, "user_id", "full"
    )
    return merged_df.selectExpr(
        "user_id",
        *(
            f"if(last IS NULL, {field}, last.{field}) AS {field}"
            for field in _PROFILE_FIELDS
        ),
        "if(existed, created_at, first_change) AS created_at",
        "coalesce(last.acted_at, updated_at) AS updated_at",
        "coalesce(is_approved, false) AS is_approved",
    )


def upsert_preferences(profiles: DataFrame, actions: DataFrame) -> DataFrame:
    """Upsert each user's default domain and theme, updating only the fields a change supplies."""
    stored_preferences = profiles.select("user_id", "preferences")
    changes = actions.filter("action = 'save_preferences'").selectExpr(
        "lower(user_id) AS user_id", "preferences", "acted_at", "action_id"
    )
    schema = f"STRUCT<{', '.join(f'{field}: STRING' for field in _PREFERENCE_FIELDS)}>"

    def get_latest_non_null(field: str) -> Column:
        # Stored values have a null timestamp, so they sort before any change.
        value = col(f"supplied.{field}")
        versioned_value = when(
            value.isNotNull(), struct("acted_at", "action_id", value.alias("value"))
        )
        return F.max(versioned_value)["value"].alias(field)

    return (
        changes.unionByName(stored_preferences, allowMissingColumns=True)
        .withColumn("supplied", parse_json("preferences", schema))
        .groupBy("user_id")
        .agg(
            *map(get_latest_non_null, _PREFERENCE_FIELDS),
            F.max("acted_at").alias("updated_at"),
        )
    )


def approve_users(
    profiles: DataFrame,
    suffixes: Sequence[str],
    addresses: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Approve users by email suffix or exact address, and flag changed rows as ``newly_approved``.

    Profiles that predate the approval flag default to not approved.
    """
    has_approval_column = "is_approved" in profiles.columns
    was_approved = (
        coalesce("is_approved", lit(False)) if has_approval_column else lit(False)
    )
    email = lower("email")
    is_allowlisted = any_of(
        email.endswith(suffix.lower()) for suffix in suffixes
    ) | email.isin([address.lower() for address in addresses])
    is_newly_approved = is_allowlisted & ~was_approved
    approved_at = lit(now.isoformat()).cast("timestamp_ntz")
    return profiles.withColumns(
        {
            "updated_at": when(is_newly_approved, approved_at).otherwise(
                col("updated_at")
            ),
            "is_approved": was_approved | is_newly_approved,
            "newly_approved": is_newly_approved,
        }
    )


def deleted_users(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ids of existing users who requested deletion, as ``deleted_user``."""
    delete_requests = actions.filter("action = 'delete_user'").selectExpr(
        "lower(user_id) AS deleted_user"
    )
    known_users = profiles.selectExpr("lower(user_id) AS deleted_user")
    return materialize(
        delete_requests.distinct().join(known_users, "deleted_user", "left_semi")
    )


def filter_to_deleted_users(df: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Keep only rows that belong to a user in :func:`deleted_users`."""
    return df.join(deleted_ids, expr("lower(user_id) = deleted_user"), "left_semi")


def exclude_deleted_users(df: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Drop rows that belong to a user in :func:`deleted_users`."""
    return df.join(deleted_ids, expr("lower(user_id) = deleted_user"), "left_anti")


def summarize_user_activity(
    profiles: DataFrame, saved_sets: DataFrame, search_log: DataFrame
) -> DataFrame:
    """Return the count and latest timestamp of saved sets and of searches for each profile."""

    def aggregate_activity(
        df: DataFrame, time_column: str, count_alias: str, latest_alias: str
    ) -> DataFrame:
        by_user = df.groupBy(lower("user_id").alias("user"))
        return by_user.agg(
            count("*").alias(count_alias), F.max(time_column).alias(latest_alias)
        )

    return (
        profiles.selectExpr("lower(user_id) AS user", "user_id", "email", "is_approved")
        .join(
            aggregate_activity(saved_sets, "created_at", "saved_sets", "last_saved_at"),
            "user",
            "left",
        )
        .join(
            aggregate_activity(
                search_log, "searched_at", "searches", "last_searched_at"
            ),
            "user",
            "left",
        )
        .fillna({"saved_sets": 0, "searches": 0})
        .select(
            *("user_id", "email", "is_approved"),
            *("saved_sets", "searches", "last_saved_at", "last_searched_at"),
        )
    )
