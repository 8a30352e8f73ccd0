"""Upsert user profiles from a stream of changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termloom.operators import accounts
from termloom.sources.catalog import Catalog, Commit
from termloom.sources.scratch import materialize
from termloom.streaming.runner import Pace, Streams

_CLAIMS = "address_claims"
_CLAIM_KEY = ["address", "user_id"]
_STARTING_PROFILES_TABLE = "starting_profiles"


def stream_profile_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert incoming profile changes into ``profiles``, initialized from ``user_profiles``.

    A late change can be the earliest claim on an email address, invalidating a previously accepted
    change. The stream therefore stores one claim per user and address, regardless of the number of
    changes. Each batch re-resolves conflicts for its addresses and rewrites the partitions of users
    whose claims changed. Duplicate changes leave claims unchanged, so no other state is needed.
    """
    with Streams(spark, data_dir, output_dir, pace) as streams:
        if _STARTING_PROFILES_TABLE not in streams.output:
            profiles = streams.without_deleted(streams.source["user_profiles"])
            with streams.output.commit() as commit:
                commit.replace(_STARTING_PROFILES_TABLE, profiles)
                commit.replace("profiles", profiles)
                commit.replace(
                    _CLAIMS, _extract_claims(streams.source["user_actions"].limit(0))
                )
        changes = streams.read("user_actions").filter("action = 'save_profile'")
        streams.update("profiles", changes, _upsert_profiles)
    return streams.output["profiles"]


def _upsert_profiles(batch: DataFrame, output: Catalog, commit: Commit) -> None:
    new_claims = materialize(_extract_claims(batch))
    existing_claims = materialize(
        output[_CLAIMS].join(new_claims, "address", "left_semi")
    )
    initial_owners = output[_STARTING_PROFILES_TABLE].join(
        new_claims, expr("lower(email) = address"), "left_semi"
    )
    merged_claims = accounts.merge_claims(
        new_claims.unionByName(existing_claims), _CLAIM_KEY
    )
    changed_claims = materialize(
        accounts.check_email_conflicts(merged_claims, initial_owners).subtract(
            existing_claims
        )
    )
    commit.upsert(_CLAIMS, changed_claims, _CLAIM_KEY)

    starting_profiles, previous_claims = (
        output.near(table, changed_claims).join(changed_claims, "user_id", "left_semi")
        for table in (_STARTING_PROFILES_TABLE, _CLAIMS)
    )
    user_claims = changed_claims.unionByName(
        previous_claims.join(changed_claims, _CLAIM_KEY, "left_anti")
    )
    updated_profiles = materialize(
        accounts.apply_claims(starting_profiles, user_claims)
    )
    commit.upsert("profiles", updated_profiles, ["user_id"], removed=changed_claims)


def _extract_claims(actions: DataFrame) -> DataFrame:
    return accounts.to_email_claims(
        accounts.parse_profile_changes(actions).filter("reason IS NULL")
    )
