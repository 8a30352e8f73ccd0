"""Parse and validate build requests, including their build types and concept lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from termloom.functions.checks import first_matching_label, is_non_empty_array
from termloom.schemas import TABLE_SCHEMAS
from termloom.vocabulary import Vocabulary

HIERARCHICAL = "hierarchical"
BUILD_TYPES = (HIERARCHICAL, "direct", "labtest")
COMBO_FILTERS = ("ALL", "SINGLE", "COMBINATION")


def create_single_request(
    spark: SparkSession,
    concept_ids: Sequence[int],
    kind: str,
    combo_filter: str,
    **extra_fields,
) -> DataFrame:
    """Create a one-row request table. Raise ``ValueError`` for an empty list or unknown option."""
    if not concept_ids:
        raise ValueError("a code set needs at least one concept id")
    check_options(kind, combo_filter)
    values = {
        "concept_ids": list(concept_ids),
        "build_type": kind,
        "combo_filter": combo_filter,
        **extra_fields,
    }
    # A literal id would be constant-folded, leaving downstream joins without a join key.
    values["set_id"] = col("id") + values.get("set_id", 0)
    return to_requests(spark.range(1, numPartitions=1), **values)


def check_options(kind: str, combo_filter: str) -> None:
    """Raise ``ValueError`` for an unknown build type or combination filter."""
    if kind not in BUILD_TYPES:
        raise ValueError(f"the build type must be one of {', '.join(BUILD_TYPES)}")
    if combo_filter.upper() not in COMBO_FILTERS:
        raise ValueError(
            f"the combination filter must be one of {', '.join(COMBO_FILTERS)}"
        )


def to_requests(rows: DataFrame, **overrides) -> DataFrame:
    """Cast rows to the request schema. ``overrides`` take precedence; missing fields are null."""
    values = {name: col(name) for name in rows.columns} | overrides
    schema = StructType.fromDDL(TABLE_SCHEMAS["build_requests"])
    return rows.select(
        *(
            lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def parse_refinements(
    vocabularies: Sequence[str], attribute: str | None, excluded: Sequence[str]
) -> dict:
    """Parse a NAME=VALUE attribute and VOCABULARY:CODE exclusions into request fields."""

    def split_pair(text: str, separator: str) -> list[str]:
        first, _, second = text.partition(separator)
        if not first or not second:
            raise ValueError(f"{text!r} needs a {separator!r} between its two parts")
        return [first, second]

    name, value = split_pair(attribute, "=") if attribute else (None, None)
    codes = [struct(*map(lit, split_pair(code, ":"))) for code in excluded]
    return {
        "vocabularies": list(vocabularies) or None,
        "attribute_name": name,
        "attribute_value": value,
        "excluded": array(*codes) if codes else None,
    }


def request_digest() -> Column:
    """Hash all request fields except ``set_id`` and ``requested_at`` into a ``digest`` column."""
    fields = StructType.fromDDL(TABLE_SCHEMAS["build_requests"]).names
    payload = struct(
        *(name for name in fields if name not in ("set_id", "requested_at"))
    )
    return xxhash64(to_json(payload)).alias("digest")


def build_type() -> Column:
    """Return a request's build type, defaulting to hierarchical if missing or unknown."""
    requested_type = col("build_type")
    return when(requested_type.isin(*BUILD_TYPES), requested_type).otherwise(
        HIERARCHICAL
    )


def get_hierarchical_requests(requests: DataFrame) -> DataFrame:
    """Return hierarchical requests, with the combination filter upper-cased as ``combo``."""
    return requests.filter(build_type() == HIERARCHICAL).selectExpr(
        "set_id", "concept_ids", "upper(coalesce(combo_filter, 'ALL')) AS combo"
    )


def explode_concept_ids(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``concept_ids`` with a 1-based ``place`` index, retaining ``keep_columns``."""
    entries = df.selectExpr(
        *keep_columns, "posexplode(concept_ids) AS (place, concept_id)"
    )
    return entries.selectExpr(*keep_columns, "place + 1 AS place", "concept_id")


def get_requested_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null ``concept_id`` values across all requests."""
    return explode_concept_ids(requests).select("concept_id").dropna().distinct()


def find_unknown_ids(ids: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the rows of ``ids`` whose ``concept_id`` is not in the vocabulary."""
    return ids.join(vocabulary.concept, "concept_id", "left_anti")


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return requests whose concept list is null or empty, with the rejection reason."""
    reason = first_matching_label({"missing_list": isnull("concept_ids")}, "empty_list")
    return requests.filter(~is_non_empty_array("concept_ids")).withColumn(
        "reason", reason
    )
