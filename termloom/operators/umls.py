"""Parse stored UMLS search responses into result rows and saved code sets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    from_json,
    lit,
    lower,
    posexplode,
    struct,
    to_json,
    when,
)

from termloom.functions.checks import first_matching_label, is_non_empty_array
from termloom.functions.parsing import parse_json, parse_json_records
from termloom.functions.text import strip
from termloom.operators.accounts import flag_known_users
from termloom.operators.saved_sets import header_validation_rules
from termloom.operators.skew import concat_ordered, row_number_in

# Source vocabularies to keep when a search does not select any.
DEFAULT_SOURCES = (
    "ICD10CM",
    "SNOMEDCT_US",
    "ICD9CM",
    "RXNORM",
    "NDC",
    "ATC",
    "CPT",
    "HCPCS",
    "LNC",
)

# Read the results array as a string first, so one malformed element does not invalidate the rest.
RESPONSE_SCHEMA = "STRUCT<result: STRUCT<results: STRING>>"
_RESULT_LIST_SCHEMA = "STRUCT<result: STRUCT<results: ARRAY<STRING>>>"
RESULT_SCHEMA = "ui: STRING, name: STRING, uri: STRING, rootSource: STRING, semanticTypes: ARRAY<STRING>"


def get_umls_searches(search_log: DataFrame) -> DataFrame:
    """Return UMLS searches deduplicated by id, with their ``selected`` sources or null."""
    selected_sources = when(
        is_non_empty_array("filters.vocabularies"), col("filters.vocabularies")
    )
    return (
        search_log.filter("kind = 'umls'")
        .select(
            "search_id",
            "user_id",
            "search_term",
            selected_sources.alias("selected"),
            "response",
        )
        .dropDuplicates(["search_id"])
    )


def normalize_results(searches: DataFrame) -> DataFrame:
    """Flatten responses to one row per result from an allowed source, ranked by source and code."""
    results = posexplode(parse_json_records("results", RESULT_SCHEMA)).alias(
        "place", "result"
    )
    allowed_sources = coalesce("selected", lit(list(DEFAULT_SOURCES))).alias("wanted")
    order_by = [lower("result.rootSource"), lower("result.ui"), "place"]
    return (
        searches.filter(
            from_json("response", _RESULT_LIST_SCHEMA)["result"]["results"].isNotNull()
        )
        .withColumn(
            "results", parse_json("response", RESPONSE_SCHEMA)["result"]["results"]
        )
        .select("search_id", allowed_sources, results)
        .filter("result.ui IS NOT NULL AND array_contains(wanted, result.rootSource)")
        .withColumn("position", row_number_in(["search_id"], order_by))
        .selectExpr(
            "search_id",
            "position",
            "result.ui AS code",
            "result.rootSource AS vocabulary",
            "result.name AS term",
            "result.ui AS source_concept",
            "result.uri",
            "coalesce(result.semanticTypes, array()) AS semantic_types",
        )
    )


def check_searches(searches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Derive ``code_set_name`` from the search term and add a ``reason`` if validation fails."""
    named_searches = flag_known_users(searches, profiles).withColumn(
        "code_set_name", strip("search_term")
    )
    return named_searches.withColumn(
        "reason", first_matching_label(header_validation_rules())
    )


def to_saved_sets(searches: DataFrame, now: datetime) -> DataFrame:
    """Convert each validated search that has results to a saved set, including search metadata."""
    member_json = expr(
        "to_json(struct(code, vocabulary, term, source_concept AS sourceConcept))"
    )
    members = (
        normalize_results(searches)
        .groupBy("search_id")
        .agg(
            format_string("[%s]", concat_ordered(member_json, "position", ",")).alias(
                "concepts"
            ),
            count("*").cast("int").alias("total_concepts"),
        )
    )
    description = format_string(
        f'UMLS search for "%s" saved on {now:%Y-%m-%d}', "search_term"
    )
    metadata = struct(
        "search_term",
        col("selected").alias("selected_vocabularies"),
        col("total_concepts").alias("total_results"),
        lit(f"{now.isoformat(timespec='milliseconds')}Z").alias("saved_at"),
    )
    return searches.join(members, "search_id").select(
        "search_id",
        "user_id",
        "code_set_name",
        description.alias("description"),
        "concepts",
        "total_concepts",
        lit("UMLS").alias("source_type"),
        to_json(metadata).alias("source_metadata"),
    )
