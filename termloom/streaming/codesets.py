"""Streaming jobs that build code sets from requests and apply them to records."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import codesets, records, refine
from termloom.operators.requests import rejected_requests
from termloom.sources.catalog import Catalog, Commit
from termloom.streaming.runner import Pace, Streams


def stream_build_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Build ``code_sets`` from incoming requests, routing invalid ones to ``rejected_requests``."""
    vocabulary = Catalog(spark, data_dir).vocabulary()

    def process_batch(requests: DataFrame, _: Catalog, commit: Commit) -> None:
        commit.append("code_sets", codesets.build_all(requests, vocabulary))
        commit.append("rejected_requests", rejected_requests(requests))

    with Streams(spark, data_dir, output_dir, pace) as streams:
        unique_requests = streams.read("build_requests").dropDuplicates(["set_id"])
        streams.update("build_requests", unique_requests, process_batch)
    return streams.output["code_sets"].drop(
        "concept_class_id", *codesets.DETAIL_COLUMNS
    )


def stream_apply_code_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Tag incoming records with the refined code sets, and count them per set and month.

    Each distinct record is written to ``tagged_records`` once per matching set and aggregated
    into ``monthly_counts``.
    """
    with Streams(spark, data_dir, output_dir, pace) as streams:
        tables = streams.source
        requests = tables["build_requests"]
        existing_records = tables["coded_records"]
        members = codesets.build_all_members(requests, tables.vocabulary())
        codes = records.get_set_codes(refine.refine_code_sets(members, requests))
        tagged = records.tag_distinct_records(
            streams.read("coded_records"), codes, existing_records
        )
        streams.append("tagged_records", tagged)
        counts = records.monthly_counts(streams.follow("tagged_records"))
        streams.upsert("monthly_counts", counts, ["set_id", "month"])
    return streams.output["monthly_counts"]
