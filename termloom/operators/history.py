"""User search history and search sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    lag,
    lower,
    nullifzero,
    when,
)

from termloom.functions.checks import first_matching_label, too_long
from termloom.functions.text import empty_to_null, is_non_empty_string, strip
from termloom.functions.times import time_bucket
from termloom.operators.accounts import flag_known_users
from termloom.operators.skew import top_n_per_group
from termloom.sources.scratch import materialize

DEFAULT_RECENT_LIMIT = 10
MAX_RECENT_LIMIT = 100
SESSION_GAP = "INTERVAL 30 MINUTES"


def parse_search_log(search_log: DataFrame) -> DataFrame:
    """Extract concept searches, keeping duplicates and setting ``reason`` on invalid rows."""
    searches = search_log.filter("kind = 'concept'").selectExpr(
        "search_id AS id",
        "lower(user_id) AS user_id",
        "search_term",
        "domain_type",
        "result_count",
        "searched_at",
    )
    rules = {
        "missing_term": ~is_non_empty_string("search_term"),
        "term_too_long": too_long("search_term"),
        "domain_too_long": too_long("domain_type"),
    }
    return searches.withColumn("reason", first_matching_label(rules))


def check_users(searches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Mark rows from :func:`parse_search_log` as rejected if their user has no profile."""
    reason = expr("coalesce(reason, if(known_user, NULL, 'unknown_user'))")
    flagged = flag_known_users(searches, profiles)
    return flagged.withColumn("reason", reason).drop("known_user")


def check_searches(search_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate and validate logged concept searches, setting ``reason`` on rejected rows."""
    return check_users(parse_search_log(search_log).distinct(), profiles)


def daily_usage(accepted: DataFrame) -> DataFrame:
    """Count distinct searches, distinct users and zero-result searches per day and domain.

    Each search is exploded into a search ID row and a hashed user ID row, then deduplicated. This
    avoids distinct aggregations in streaming and keeps raw user IDs out of the state store.
    """
    explode_expr = """inline(array(
        struct(id, binary(NULL) AS visitor), struct(NULL AS id, unhex(md5(user_id)) AS visitor)))"""
    return (
        accepted.filter("searched_at IS NOT NULL")
        .selectExpr(
            "date(searched_at) AS day",
            "coalesce(lower(nullif(domain_type, '')), 'none') AS domain",
            "result_count",
            explode_expr,
        )
        .dropDuplicates(["day", "domain", "id", "visitor"])
        .groupBy("day", "domain")
        .agg(
            count("id").alias("searches"),
            count("visitor").alias("users"),
            expr("count_if(id IS NOT NULL AND result_count = 0) AS zero_results"),
        )
    )


def to_history_rows(validated: DataFrame) -> DataFrame:
    """Prepare accepted searches for storage, converting empty domains and zero counts to null."""
    normalized_columns = {
        "domain_type": empty_to_null("domain_type"),
        "result_count": nullifzero("result_count"),
    }
    return (
        validated.filter("reason IS NULL")
        .drop("reason")
        .withColumns(normalized_columns)
    )


def get_recent_searches(history: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each user's latest searches. ``limit`` ranges from 1 to 100; 0 or None means 10."""
    limit = limit or DEFAULT_RECENT_LIMIT
    if not 1 <= limit <= MAX_RECENT_LIMIT:
        raise ValueError(f"the limit must be between 1 and {MAX_RECENT_LIMIT}")
    latest = top_n_per_group(
        history, ["user_id"], [desc_nulls_last("searched_at"), desc("id")], limit
    )
    return latest.select("user_id", "position", *history.drop("user_id").columns)


def timed_searches(search_log: DataFrame) -> DataFrame:
    """Return timestamped searches with the user ID and term normalized for sessionization."""
    term = empty_to_null(lower(strip("search_term"))).alias("term")
    timestamped = search_log.filter("searched_at IS NOT NULL")
    return timestamped.select(
        "search_id", lower("user_id").alias("user_id"), "searched_at", term
    )


def sessionize_searches(searches: DataFrame) -> DataFrame:
    """Group each user's deduplicated :func:`timed_searches` into sessions.

    A session ends after more than ``SESSION_GAP`` of inactivity. Searches are pre-aggregated into
    time buckets of that length, which cannot span two sessions. Each user's window partition
    therefore grows with the time range rather than the number of searches.
    """
    bucketed = searches.withColumn("slot", time_bucket("searched_at", SESSION_GAP))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = col("first") <= lag("last").over(user_window) + expr(SESSION_GAP)
    session_starts = (
        bucketed.groupBy("user_id", "slot")
        .agg(F.min("searched_at").alias("first"), F.max("searched_at").alias("last"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first")))
        .select(
            "user_id", "slot", F.max("opening").over(user_window).alias("started_at")
        )
    )
    return (
        bucketed.join(materialize(session_starts), ["user_id", "slot"])
        .groupBy("user_id", "started_at")
        .agg(
            F.max("searched_at").alias("ended_at"),
            count("*").alias("searches"),
            count_distinct("term").alias("terms"),
        )
    )
