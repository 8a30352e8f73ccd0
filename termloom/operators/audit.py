"""Data quality checks for constraints that a database would enforce but Parquet does not."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, isnotnull, isnull
from pyspark.sql.types import StructType

from termloom.functions.checks import too_long
from termloom.functions.scope import any_of
from termloom.schemas import TABLE_SCHEMAS, VOCABULARY_KEYS
from termloom.sources.scratch import materialize

UNIQUE_KEYS = {
    **VOCABULARY_KEYS,
    "user_profiles": ("lower(user_id)",),
    "saved_code_sets": ("id",),
    "search_log": ("search_id",),
}
REQUIRED_COLUMNS = {"search_log": "search_term", "concept_attribute": "concept_id"}
LENGTH_LIMITED_COLUMNS = {
    "concept": (
        "concept_name",
        "concept_code",
        "domain_id",
        "vocabulary_id",
        "concept_class_id",
    ),
    "user_profiles": ("email", "display_name"),
    "saved_code_sets": ("code_set_name",),
    "search_log": ("search_term", "domain_type"),
}
# Maps (parent table, key) to the child tables and their foreign key expressions.
FOREIGN_KEYS = {
    ("concept", "concept_id"): {
        "concept_ancestor": ("ancestor_concept_id", "descendant_concept_id"),
        "concept_relationship": ("concept_id_1", "concept_id_2"),
        "concept_attribute": ("concept_id",),
    },
    ("user_profiles", "lower(user_id)"): {
        "saved_code_sets": ("lower(user_id)",),
        "search_log": ("lower(user_id)",),
    },
}
AUDITED_TABLES = (*UNIQUE_KEYS, "concept_attribute")


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """Return a message for each declared column that is missing or has the wrong type."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    mismatches = []
    for column in StructType.fromDDL(TABLE_SCHEMAS[table]):
        expected = column.dataType.simpleString()
        actual = actual_types.get(column.name, "missing")
        if actual != expected:
            mismatches.append(
                f"{table}.{column.name} should be {expected} but is {actual}"
            )
    return mismatches


def count_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the violation count for each table and check, including checks that pass."""
    checks = {}
    checks["user_profiles", "duplicate_email"] = _count_duplicates(
        tables["user_profiles"], "lower(email)"
    )
    for table, key in UNIQUE_KEYS.items():
        checks[table, "duplicate_key"] = _count_duplicates(tables[table], *key)
    for table, column in REQUIRED_COLUMNS.items():
        checks[table, "missing_value"] = _count_matching_rows(
            tables[table], isnull(column)
        )
    for table, columns in LENGTH_LIMITED_COLUMNS.items():
        checks[table, "too_long"] = _count_matching_rows(
            tables[table], any_of(map(too_long, columns))
        )
    for (parent, key), children in FOREIGN_KEYS.items():
        parent_keys = tables[parent].selectExpr(f"{key} AS key")
        for table, foreign_keys in children.items():
            checks[table, "orphan"] = _count_orphans(
                tables[table], foreign_keys, parent_keys
            )
    labelled_counts = (
        count_df.selectExpr(
            f"'{table}' AS table_name", f"'{check}' AS check_name", "violations"
        )
        for (table, check), count_df in checks.items()
    )
    return reduce(DataFrame.unionByName, labelled_counts)


def _count_matching_rows(df: DataFrame, condition: Column) -> DataFrame:
    return df.agg(count_if(condition).alias("violations"))


def _count_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    return df.selectExpr(
        f"count(*) - count(DISTINCT struct({', '.join(keys)})) AS violations"
    )


def _count_orphans(
    df: DataFrame, foreign_keys: tuple[str, ...], parent_keys: DataFrame
) -> DataFrame:
    """Count orphan rows. Distinct keys are checked first, so rows join only the few orphan keys."""
    child_keys = df.selectExpr(
        f"explode(array({', '.join(foreign_keys)})) AS key"
    ).distinct()
    orphan_keys = materialize(child_keys.join(parent_keys, "key", "left_anti"))
    flags = [f"dangling_{i}" for i in range(len(foreign_keys))]
    for foreign_key, flag in zip(foreign_keys, flags):
        df = df.join(orphan_keys.toDF(flag), expr(f"{foreign_key} = {flag}"), "left")
    return _count_matching_rows(df, any_of(map(isnotnull, flags)))
