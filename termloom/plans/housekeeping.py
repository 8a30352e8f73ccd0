"""Table maintenance jobs for an output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.catalog import Catalog
from termloom.sources.measures import row_count


def rewrite_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    """Compact the small files left by repeated appends. Stop the directory's streams first."""
    tables = Catalog(spark, data_dir)
    with tables.commit() as commit:
        counts = [
            (name, row_count(commit.replace(name, tables[name]))) for name in names
        ]
    return spark.createDataFrame(counts, "table_name STRING, rows BIGINT")
