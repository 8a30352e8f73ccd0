"""Parse raw vocabulary file lines into typed rows and upsert them into stored tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    max_by,
    size,
    struct,
    transform,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from termloom.functions import parsing
from termloom.functions.checks import first_matching_label, too_long
from termloom.operators.skew import lookup_join, repartition_across_cores
from termloom.operators.bloom import BloomFilter
from termloom.schemas import MAX_LENGTHS, TABLE_SCHEMAS, VOCABULARY_KEYS
from termloom.sources.scratch import materialize

QUOTING_RULES = ("toggle", "csv")

_OPTIONAL_COLUMNS = ("standard_concept", "invalid_reason")
_LINE_COLUMNS = ("line_id", "folder", "file_name", "line_no", "line")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into cleaned fields and add the field count."""
    fields = transform(parsing.split_fields(col("line")), parsing.clean_field).alias(
        "fields"
    )
    parsed = repartition_across_cores(lines, "line_id").select("line_id", fields)
    return parsed.withColumn("field_count", size("fields"))


def check_lines(lines: DataFrame, table: str, quoting: str = "toggle") -> DataFrame:
    """Parse each non-header line into its ``line_id``, typed ``row`` and ``reason`` if malformed.

    Fields map to columns by position. With ``quoting='csv'``, quotes inside a field are preserved.
    """
    if quoting not in QUOTING_RULES:
        raise ValueError(f"quoting must be one of {', '.join(QUOTING_RULES)}")
    columns = StructType.fromDDL(TABLE_SCHEMAS[table]).fields
    if quoting == "csv":
        fields = parsing.split_csv_fields(col("line"), len(columns))
    else:
        fields = parsing.split_fields(col("line"))
    string_columns = {
        column.name: parsing.clean_field(get("fields", index))
        for index, column in enumerate(columns)
    }
    return (
        repartition_across_cores(lines.filter("line_no != 1"), "line_id")
        .withColumn("fields", fields)
        .withColumns(string_columns)
        .withColumn("row", struct(*map(_parse_column, columns)))
        .select(
            "line_id",
            "row",
            first_matching_label(_field_validation_rules(string_columns)).alias(
                "reason"
            ),
        )
    )


def get_latest_lines(validated: DataFrame, table: str) -> DataFrame:
    """Return the count of valid ``lines`` per key, with the last line's ID and ``row``."""
    return (
        validated.filter("reason IS NULL")
        .groupBy(*(f"row.{column}" for column in VOCABULARY_KEYS[table]))
        .agg(
            count("*").alias("lines"),
            F.max("line_id").alias("last_line_id"),
            max_by("row", "line_id").alias("row"),
        )
        .select("lines", "last_line_id", "row")
    )


def get_rejected_lines(
    lines: DataFrame, validated: DataFrame, latest: DataFrame, table: str
) -> DataFrame:
    """Return lines that are malformed or superseded by a later line with the same key.

    Rejects are identified by ID before joining to their raw text, so no other raw line is stored.
    """
    keys = VOCABULARY_KEYS[table]
    key_fields = [f"row.{column}" for column in keys]
    duplicate_keys = materialize(
        latest.filter("lines > 1").select(*key_fields, "last_line_id")
    )
    superseded = (
        lookup_join(
            validated.filter("reason IS NULL").select("line_id", *key_fields),
            duplicate_keys,
            keys,
        )
        .filter("line_id < last_line_id")
        .selectExpr("line_id", "'superseded' AS reason")
    )
    reasons = (
        validated.filter("reason IS NOT NULL")
        .select("line_id", "reason")
        .union(superseded)
    )
    return lines.select(*_LINE_COLUMNS).join(materialize(reasons), "line_id")


def upsert(existing: DataFrame, updates: DataFrame, table: str) -> DataFrame:
    """Upsert ``updates`` into ``existing`` on the table's key.

    A Bloom filter limits the shuffle to existing rows that are likely to be replaced.
    """
    keys = list(VOCABULARY_KEYS[table])
    flagged = BloomFilter(updates, keys, updates.count()).flag(existing, "_likely")
    false_positives = flagged.filter("_likely").join(updates, keys, "left_anti")
    unchanged = (
        flagged.filter("NOT _likely").unionByName(false_positives).drop("_likely")
    )
    return unchanged.unionByName(updates).select(*existing.columns)


def merge_concepts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge concepts like :func:`upsert`, recording each row's change type in ``change``."""
    old = existing.selectExpr("concept_id", "struct(*) AS old")
    new = updates.select(*existing.columns).selectExpr("concept_id", "struct(*) AS new")
    rules = {
        "inserted": isnull("old"),
        "untouched": isnull("new"),
        "same": expr("old = new"),
    }
    change_type = first_matching_label(rules, otherwise="updated")
    return (
        old.join(new, "concept_id", "full")
        .select(coalesce("new", "old").alias("row"), change_type.alias("change"))
        .select("row.*", "change")
    )


def _parse_column(column: StructField) -> Column:
    raw_value = col(column.name)
    if isinstance(column.dataType, StringType):
        return raw_value
    if isinstance(column.dataType, DateType):
        return parsing.parse_date(raw_value).alias(column.name)
    return parsing.parse_integer(raw_value, column.dataType.simpleString()).alias(
        column.name
    )


def _field_validation_rules(column_names: Iterable[str]) -> dict[str, Column]:
    """Build validation rules over each field's string value and its typed value in ``row``."""
    rules = {}
    for name in column_names:
        if name not in _OPTIONAL_COLUMNS:
            rules[f"{name} is missing"] = isnull(name)
        if name in MAX_LENGTHS:
            rules[f"{name} is too long"] = too_long(name)
        else:
            rules[f"{name} is malformed"] = isnull(f"row.{name}")
    return rules
