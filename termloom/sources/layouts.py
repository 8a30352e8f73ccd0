"""Storage layouts for Parquet tables: unpartitioned, bucketed or partitioned."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from termloom.sources.files import Location

# Number of buckets or partitions for a new table. Defaults to spark.sql.shuffle.partitions.
TABLE_SPLITS_KEY = "spark.termloom.tableSplits"


def get_table_splits(spark: SparkSession) -> int:
    return int(
        spark.conf.get(TABLE_SPLITS_KEY, spark.conf.get("spark.sql.shuffle.partitions"))
    )


class Layout:
    """Default layout: Parquet directories without partitioning or bucketing."""

    def arrange(self, df: DataFrame, splits: int) -> DataFrame:
        """Distribute rows across write tasks as the layout requires."""
        return df

    def write(self, df: DataFrame, folder: Location, splits: int) -> list[Location]:
        """Write the output of :meth:`arrange` to a new location and return its data directories."""
        df.write.parquet(folder.path)
        return [folder]

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[Location],
        schema: StructType,
        splits: int,
    ) -> DataFrame:
        if not folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return spark.range(0).select(*null_columns).limit(0)
        return spark.read.schema(schema).parquet(*(folder.path for folder in folders))

    def holding(
        self, keys_df: DataFrame, parts: Sequence[str], splits: int
    ) -> list[str]:
        """Return the table directories that may contain rows matching ``keys_df``."""
        return list(parts)


@dataclass(frozen=True)
class Bucketed(Layout):
    """One sorted file per hash bucket of ``keys``, so joins on them avoid shuffling the table.

    Spark reads bucketing metadata only from its catalog, so the directory is temporarily
    registered as an external table to write it or to plan its scan.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def arrange(self, df: DataFrame, splits: int) -> DataFrame:
        return df.repartition(splits, *self.keys)

    def write(self, df: DataFrame, folder: Location, splits: int) -> list[Location]:
        name = _generate_unique_name()
        writer = df.write.bucketBy(splits, *self.keys).sortBy(*self.order)
        writer.saveAsTable(name, "parquet", path=folder.absolute())
        df.sparkSession.sql(f"DROP TABLE {name}")
        return [folder]

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[Location],
        schema: StructType,
        splits: int,
    ) -> DataFrame:
        (folder,), name = folders, _generate_unique_name()
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = folder.absolute().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""CREATE TABLE {name} ({columns}) USING parquet
            CLUSTERED BY ({", ".join(self.keys)}) SORTED BY ({", ".join(self.order)})
            INTO {splits} BUCKETS LOCATION '{location}'""")
        try:
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


@dataclass(frozen=True)
class Partitioned(Layout):
    """Partitioned by ``number`` modulo ``splits``, so updates rewrite only affected partitions.

    ``number`` is a SQL expression that references only ``column``.
    """

    column: str
    number: str

    def arrange(self, df: DataFrame, splits: int) -> DataFrame:
        # Unlike repartition, the rebalance hint splits a skewed partition across several tasks.
        return df.select("*", self._partition(splits)).hint("rebalance", "partition")

    def write(self, df: DataFrame, folder: Location, splits: int) -> list[Location]:
        df.write.partitionBy("partition").parquet(folder.path)
        return [
            folder / name for name in folder.names() if name.startswith("partition=")
        ]

    def holding(
        self, keys_df: DataFrame, parts: Sequence[str], splits: int
    ) -> list[str]:
        if self.column not in keys_df.columns or not parts:
            return list(parts)
        partition_ids = keys_df.select(self._partition(splits)).distinct().collect()
        suffixes = tuple(
            f"/partition={partition_id}" for (partition_id,) in partition_ids
        )
        return [part for part in parts if part.endswith(suffixes)]

    def _partition(self, splits: int) -> Column:
        return expr(f"coalesce(int(pmod({self.number}, {splits})), 0) AS partition")


_BY_USER = Partitioned("user_id", "xxhash64(lower(user_id))")
_BY_SET = Partitioned("id", "xxhash64(id)")

# Sorting within buckets enables Parquet data skipping by domain, relationship type and root.
_LAYOUTS = {
    "concept": Bucketed(["concept_id"], ["domain_id", "concept_id"]),
    "concept_ancestor": Bucketed(["ancestor_concept_id"], ["ancestor_concept_id"]),
    "concept_ancestor_upward": Bucketed(
        ["descendant_concept_id"], ["descendant_concept_id"]
    ),
    "concept_relationship": Bucketed(
        ["concept_id_1"], ["relationship_id", "concept_id_1"]
    ),
    "concept_relationship_backward": Bucketed(
        ["concept_id_2"], ["relationship_id", "concept_id_2"]
    ),
    "search_words": Bucketed(["domain", "word"], ["domain", "word"]),
    "search_pieces": Bucketed(["domain", "piece"], ["domain", "piece"]),
    "lab_words": Bucketed(["word"], ["word"]),
    "lab_pieces": Bucketed(["piece"], ["piece"]),
    "user_profiles": _BY_USER,
    "user_preferences": _BY_USER,
    "saved_code_sets": _BY_USER,
    "umls_code_sets": _BY_USER,
    "search_log": _BY_USER,
    "search_history": _BY_USER,
    "starting_profiles": _BY_USER,
    "profiles": _BY_USER,
    "address_claims": _BY_USER,
    "rebuilt_code_sets": _BY_SET,
    "set_definitions": _BY_SET,
    "cohorts": _BY_SET,
    "cohort_descriptions": _BY_SET,
    # Micro-batches mostly touch recent carts and dates, so colocate them in a few partitions.
    "carts": Partitioned("cart_id", "cart_id DIV 4096"),
    "sessions": Partitioned("started_at", "unix_date(date(started_at))"),
    "daily_usage": Partitioned("day", "year(day)"),
    "monthly_counts": Partitioned("month", "12 * year(month) + month(month)"),
}

# Edge tables stored with a second copy, bucketed by the opposite join key for reverse lookups.
MIRRORS = {
    "concept_ancestor": "concept_ancestor_upward",
    "concept_relationship": "concept_relationship_backward",
}


def get_layout(table: str) -> Layout:
    return _LAYOUTS.get(table, Layout())


def _generate_unique_name() -> str:
    return f"termloom_{uuid.uuid4().hex}"
