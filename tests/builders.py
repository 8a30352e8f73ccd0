"""Test data builders. All names, codes, users and addresses in the tests are synthetic."""

import uuid
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.schemas import TABLE_SCHEMAS

VALIDITY = {"valid_start_date": date(1970, 1, 1), "valid_end_date": date(2099, 12, 31)}


def at(minutes: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(minutes=minutes)


def concept(
    concept_id,
    name=None,
    domain="Condition",
    vocabulary="SNOMED",
    kind="Disorder",
    standard="S",
    code=None,
    retired=None,
):
    return {
        "concept_id": concept_id,
        "concept_name": name or f"name {concept_id}",
        "domain_id": domain,
        "vocabulary_id": vocabulary,
        "concept_class_id": kind,
        "standard_concept": standard,
        "concept_code": code or f"c{concept_id}",
        "invalid_reason": retired,
        **VALIDITY,
    }


def source_code(concept_id, name=None, vocabulary="ICD10CM", **others):
    return concept(concept_id, name, vocabulary=vocabulary, standard=None, **others)


def edge(source, target, kind="Maps to", retired=None):
    endpoints = {"concept_id_1": source, "concept_id_2": target}
    return {**endpoints, "relationship_id": kind, "invalid_reason": retired, **VALIDITY}


def ancestor_row(ancestor, descendant, distance=1):
    return {
        "ancestor_concept_id": ancestor,
        "descendant_concept_id": descendant,
        "min_levels_of_separation": distance,
        "max_levels_of_separation": distance,
    }


def search(search_id, term, domain="Condition", kind="concept", user="ann", **others):
    query_fields = {"kind": kind, "search_term": term, "domain_type": domain}
    return {"search_id": search_id, "user_id": user, **query_fields, **others}


def request(set_id, concept_ids, user="ann", **others):
    header = {"set_id": set_id, "user_id": user, "requested_at": at(0)}
    return {**header, "concept_ids": concept_ids, **others}


def action(action_id, kind, user="ann", minute=None, **others):
    acted_at = at(action_id if minute is None else minute)
    return {
        "action_id": action_id,
        "user_id": user,
        "action": kind,
        "acted_at": acted_at,
        **others,
    }


def profile(user, email=None, **others):
    email = email or f"{user}@example.com"
    return {"user_id": user, "email": email, "is_approved": False, **others}


def saved_set(set_id, members, user="ann", name="set", source_type="OMOP", **others):
    """Build a saved code set row. ``members`` is a JSON string or a list of concept ids."""
    if not isinstance(members, str):
        members = (
            "["
            + ",".join(
                f'{{"hierarchy_concept_id":{concept_id}}}' for concept_id in members
            )
            + "]"
        )
    header = {
        "id": set_id,
        "user_id": user,
        "code_set_name": name,
        "source_type": source_type,
    }
    return {**header, "concepts": members, "total_concepts": 0, **others}


def record(record_id, person_id, code, vocabulary="ICD10CM", day=1):
    return {
        "record_id": record_id,
        "person_id": person_id,
        "vocabulary_id": vocabulary,
        "code": code,
        "service_date": day and date(2025, 1, 1) + timedelta(days=day - 1),
        "received_at": at(record_id),
    }


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


def write_tables(folder: Path, **rows) -> str:
    for table in TABLE_SCHEMAS:
        arrow_table = pa.Table.from_pylist(rows.pop(table, []), arrow_schema(table))
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


class StreamFeed:
    """Streaming test input: one table starts empty and receives files; others link to the base."""

    def __init__(self, root: Path, base_dir: Path | str, table: str):
        self.data = str(root / "data")
        self.output = str(root / "output")
        self._table = table
        self._inbox = root / "data" / f"{table}.parquet"
        self._inbox.mkdir(parents=True)
        for static_table in TABLE_SCHEMAS.keys() - {table}:
            Path(self.data, f"{static_table}.parquet").symlink_to(
                Path(base_dir, f"{static_table}.parquet")
            )

    def deliver(self, rows: pa.Table | list[dict]) -> None:
        if isinstance(rows, list):
            rows = pa.Table.from_pylist(rows, arrow_schema(self._table))
        name = f"{len(list(self._inbox.iterdir()))}.parquet"
        # Spark ignores hidden files, so a running stream never reads a partial write.
        pq.write_table(rows, self._inbox / f".{name}")
        (self._inbox / f".{name}").rename(self._inbox / name)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def plan_of(df: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_lists_by_key(
    df: DataFrame, key_col: str, value_col: str, order_col: str = "position"
) -> dict:
    """Collect ``value_col`` into one list per key, sorted by ``order_col``."""
    values_by_key = {}
    for key, _, value in rows_of(df, key_col, order_col, value_col):
        values_by_key.setdefault(key, []).append(value)
    return values_by_key


def count_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
