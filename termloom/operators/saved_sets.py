"""Save, list, open and delete code sets. User id comparisons are case-insensitive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lower,
    min_by,
)

from termloom.functions.checks import first_matching_label, is_non_empty_array, too_long
from termloom.functions.text import is_non_empty_string
from termloom.operators.accounts import flag_known_users
from termloom.operators.assembly import JsonArrays, build_json_arrays, build_sorted_runs
from termloom.operators.members import saved_set_members
from termloom.operators.requests import explode_concept_ids
from termloom.operators.skew import group_sizes, number_rows, salted_join
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary


def header_validation_rules() -> dict[str, Column]:
    """Return the rejection rules for ``code_set_name`` and ``known_user``, keyed by reason."""
    return {
        "missing_name": ~is_non_empty_string("code_set_name"),
        "name_too_long": too_long("code_set_name"),
        "unknown_user": ~col("known_user"),
    }


def check_save_requests(
    requests: DataFrame, saved_sets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Validate each save request's name, owner and id, adding a ``reason`` on failure."""
    existing_ids = saved_sets.selectExpr("id AS set_id", "true AS taken")
    reason = first_matching_label(
        {**header_validation_rules(), "id_taken": col("taken")}
    )
    return (
        flag_known_users(requests, profiles)
        .join(existing_ids, "set_id", "left")
        .select(*requests.columns, reason.alias("reason"))
    )


def build_member_arrays(
    code_sets: DataFrame, requests: DataFrame, vocabulary: Vocabulary
) -> JsonArrays:
    """Serialize each code set's members to a JSON array, keyed by the ``id`` to save it under.

    All members get the domain of the first known concept in the request. A line feed, which never
    occurs in the serialized JSON, is the placeholder for that last field until the members have
    been concatenated into sorted runs.
    """
    domain_suffixes = (
        explode_concept_ids(requests, "set_id")
        .join(vocabulary.concept, "concept_id")
        .groupBy("set_id")
        .agg(min_by("domain_id", "place").alias("domain_id"))
        .selectExpr(
            "set_id", "',' || substring(to_json(struct(domain_id)), 2) AS ending"
        )
    )
    member_json = expr("""trim(TRAILING '}' FROM to_json(struct(
            child_concept_id AS hierarchy_concept_id, child_name AS concept_name,
            child_vocabulary_id AS vocabulary_id, concept_class_id,
            root_concept_name AS root_term)))""")
    runs = build_sorted_runs(code_sets, ["set_id"], member_json, "\n,").join(
        domain_suffixes, "set_id"
    )
    text_expr = r"replace(text, '\n', ending) || ending AS text"
    return build_json_arrays(
        runs.selectExpr("set_id AS id", "first_position", "items", text_expr), "id"
    )


def to_saved_sets(requests: DataFrame) -> DataFrame:
    """Convert requests with an ``id`` and :func:`build_member_arrays` output to saved set rows."""
    return requests.selectExpr(
        "id",
        "lower(user_id) AS user_id",
        "code_set_name",
        "coalesce(nullif(description, ''), 'Saved on ' || date(requested_at)) AS description",
        "text AS concepts",
        "int(items) AS total_concepts",
        "'OMOP' AS source_type",
        "string(NULL) AS source_metadata",
        "requested_at AS created_at",
        "requested_at AS updated_at",
    )


def refused_saves(validated: DataFrame, stored: DataFrame, join_key: str) -> DataFrame:
    """Return validated rows that were not stored, defaulting ``reason`` to ``no_members``."""
    return validated.join(stored, join_key, "left_anti").selectExpr(
        join_key, "user_id", "code_set_name", "coalesce(reason, 'no_members') AS reason"
    )


def number_by_recency(sets: DataFrame) -> DataFrame:
    """Number each user's sets by ``created_at`` descending, with nulls last."""
    sets = sets.withColumn("user_id", lower("user_id"))
    order_by = [desc_nulls_last("created_at"), desc("id")]
    return number_rows(
        sets, ["user_id"], order_by, sizes=group_sizes(sets, ["user_id"])
    )


def list_saved_sets(saved_sets: DataFrame) -> DataFrame:
    """List each user's sets without reading the ``concepts`` column."""
    other_columns = [
        column for column in saved_sets.columns if column not in ("user_id", "concepts")
    ]
    return number_by_recency(saved_sets.drop("concepts")).select(
        "user_id", "position", *other_columns
    )


def check_access(actions: DataFrame, action: str, saved_sets: DataFrame) -> DataFrame:
    """Deduplicate actions of the given type and add a ``refusal`` unless the user owns the set."""
    requests = actions.filter(col("action") == action).select(
        "action_id", "user_id", "set_id"
    )
    owners = saved_sets.selectExpr("id AS set_id", "user_id AS owner")
    rules = {
        "bad_request": isnull("set_id"),
        "not_found": isnull("owner"),
        "forbidden": lower("owner") != lower("user_id"),
    }
    with_owners = requests.distinct().join(owners, "set_id", "left")
    return with_owners.select(
        *requests.columns, first_matching_label(rules).alias("refusal")
    )


def open_sets(actions: DataFrame, saved_sets: DataFrame) -> DataFrame:
    """Return the members for each ``open_set`` action, or a single row with a failure status."""
    requests = materialize(
        check_access(actions, "open_set", saved_sets).selectExpr(
            "*", "if(refusal IS NULL, set_id, NULL) AS id"
        )
    )
    authorized_sets = saved_sets.join(requests.select("id").distinct(), "id")
    members = saved_set_members(authorized_sets).join(
        saved_sets.select("id", "code_set_name"), "id"
    )
    return salted_join(requests, materialize(members), ["id"], "left").selectExpr(
        "action_id",
        "set_id",
        "coalesce(refusal, if(position IS NULL, 'no_members', 'ok')) AS status",
        "code_set_name",
        "source_type",
        "coalesce(position, 0) AS position",
        "concept_id",
        "code",
        "name",
        "vocabulary",
    )


def apply_deletions(sets: DataFrame, actions: DataFrame) -> DataFrame:
    """Filter out the sets that have a delete action from their owner."""
    return _join_deletions(sets, actions, "left_anti")


def get_deleted_sets(sets: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the sets that have a delete action from their owner."""
    return _join_deletions(sets, actions, "left_semi")


def refused_deletions(actions: DataFrame, saved_sets: DataFrame) -> DataFrame:
    """Return the rejected delete actions with their ``reason``."""
    reason_by_refusal = {"bad_request": "missing_id", "forbidden": "not_owner"}
    rejected = check_access(actions, "delete_set", saved_sets).filter(
        "refusal IS NOT NULL"
    )
    return rejected.replace(reason_by_refusal, subset=["refusal"]).withColumnRenamed(
        "refusal", "reason"
    )


def root_lists(requests: DataFrame) -> DataFrame:
    """Return each named request's root concept ids, from which its set can always be rebuilt."""
    root_id_lists = requests.selectExpr(
        "set_id AS id",
        "user_id",
        "code_set_name AS name",
        "array_compact(concept_ids) AS hierarchy_concept_ids",
        "requested_at AS created_at",
    )
    return root_id_lists.filter(
        is_non_empty_string("name") & is_non_empty_array("hierarchy_concept_ids")
    )


def _join_deletions(sets: DataFrame, actions: DataFrame, how: str) -> DataFrame:
    deletions = actions.filter("action = 'delete_set'").selectExpr(
        "set_id AS deleted_id", "lower(user_id) AS deleted_by"
    )
    deleted_by_owner = expr("id = deleted_id AND lower(user_id) = deleted_by")
    return sets.join(deletions.distinct(), deleted_by_owner, how)
