"""Streaming jobs that derive search history, daily usage and sessions from the search log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from termloom.operators import history
from termloom.sources.catalog import Catalog, Commit
from termloom.sources.measures import get_write_metrics
from termloom.sources.scratch import materialize
from termloom.streaming.runner import Pace, Streams

_HISTORY_TABLE = "search_history"


def stream_search_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append incoming searches to ``search_history``, and count usage per day and domain.

    Searches that append_search_history already wrote to the output folder are not appended again.
    """
    with Streams(spark, data_dir, output_dir, pace) as streams:
        searches = history.parse_search_log(streams.read("search_log"))
        valid_searches = history.check_users(searches, streams.source["user_profiles"])
        valid_searches = valid_searches.filter("reason IS NULL")
        new_rows = history.to_history_rows(valid_searches).dropDuplicates(["id"])
        if streams.output.has_written(_HISTORY_TABLE):
            new_rows = new_rows.join(streams.output[_HISTORY_TABLE], "id", "left_anti")
        streams.append(_HISTORY_TABLE, new_rows)
        streams.upsert(
            "daily_usage", history.daily_usage(valid_searches), ["day", "domain"]
        )
    return streams.output["daily_usage"]


def stream_search_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize each user's incoming searches into the ``sessions`` table.

    An arbitrarily late search may extend a session or merge two, which Spark's session windows do
    not support. Searches are therefore stored in ``timed_searches``, and each batch recomputes
    and replaces only the sessions within the session gap of its per-user time range.
    """

    def recompute_sessions(batch: DataFrame, output: Catalog, commit: Commit) -> None:
        intervals = batch.selectExpr(
            "user_id", "searched_at started_at", "searched_at ended_at"
        )
        affected_sessions = None
        if "sessions" in output:
            sessions = output["sessions"]
            gap = history.SESSION_GAP
            affected_sessions = materialize(
                _find_overlapping_rows(
                    sessions, "started_at", "ended_at", intervals, gap
                )
            )
            intervals = intervals.union(affected_sessions.select(*intervals.columns))
        searches = _find_overlapping_rows(
            output["timed_searches"], "searched_at", "searched_at", intervals
        )
        updated_sessions = materialize(history.sessionize_searches(searches))
        commit.upsert(
            "sessions",
            updated_sessions,
            ["user_id", "started_at"],
            removed=affected_sessions,
        )

    with Streams(spark, data_dir, output_dir, pace) as streams:
        searches = history.timed_searches(streams.read("search_log"))
        streams.append("timed_searches", searches.dropDuplicates(["search_id"]))
        streams.update("sessions", streams.follow("timed_searches"), recompute_sessions)
    return streams.output["sessions"]


def _find_overlapping_rows(
    df: DataFrame,
    start_col: str,
    end_col: str,
    intervals: DataFrame,
    gap: str = "INTERVAL 0 SECONDS",
) -> DataFrame:
    """Return the rows within ``gap`` of the overall time span of their user's ``intervals``."""
    spans = intervals.groupBy("user_id").agg(
        expr(f"min(started_at) - {gap} AS span_start"),
        expr(f"max(ended_at) + {gap} AS span_end"),
    )
    # Collect the bounds as strings so they round-trip exactly in any local time zone.
    spans = materialize(
        spans,
        earliest=F.min("span_start").cast("string"),
        latest=F.max("span_end").cast("string"),
    )
    # Literal bounds are pushed down to the scan, which skips files outside the time range.
    earliest, latest = (
        lit(get_write_metrics(spans)[name]).cast("timestamp_ntz")
        for name in ("earliest", "latest")
    )
    return (
        df.filter((col(end_col) >= earliest) & (col(start_col) <= latest))
        .join(spans, "user_id")
        .filter(f"{end_col} >= span_start AND {start_col} <= span_end")
        .select(*df.columns)
    )
