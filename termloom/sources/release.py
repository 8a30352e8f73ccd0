"""Read vocabulary release files and lab lookup files as DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from termloom.sources.catalog import Catalog
from termloom.sources.files import fingerprint
from termloom.sources.scratch import materialize

# Source file name for each vocabulary table.
RELEASE_FILES = {
    "concept": "CONCEPT.csv",
    "concept_ancestor": "CONCEPT_ANCESTOR.csv",
    "concept_relationship": "CONCEPT_RELATIONSHIP.csv",
}


class Release:
    """A release folder containing a ``release_lines`` table or delimited files at any depth."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, str(folder)
        self._tables = Catalog(spark, folder)
        self._is_table = "release_lines" in self._tables
        if not self._is_table and not self._files(*RELEASE_FILES).inputFiles():
            raise FileNotFoundError(f"no vocabulary files in {folder}")

    def fingerprint(self) -> int | None:
        """Return a digest that changes when a release file is added or replaced."""
        if self._is_table:
            return fingerprint(self._spark, self._tables.paths("release_lines"))
        return fingerprint(
            self._spark, [self._folder], **_file_filter_options(*RELEASE_FILES)
        )

    def lines(self, table: str | None = None) -> DataFrame:
        """Return the lines for ``table`` (default: all tables) in the ``release_lines`` schema."""
        if not self._is_table:
            return _number_lines(self._files(*([table] if table else RELEASE_FILES)))
        lines = self._tables["release_lines"]
        return (
            lines.filter(col("file_name") == RELEASE_FILES[table]) if table else lines
        )

    def _files(self, *tables: str) -> DataFrame:
        return self._spark.read.load(
            self._folder, "text", lineSep="\n", **_file_filter_options(*tables)
        )


def _file_filter_options(*tables: str) -> dict:
    """Return reader options that select the source files for the given tables."""
    file_names = ",".join(RELEASE_FILES[table] for table in tables)
    return {"pathGlobFilter": f"{{{file_names}}}", "recursiveFileLookup": True}


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number lines per file (``line_no``) and per file name in path order (``line_id``).

    Lines are numbered within each input split. Computing the split offsets sorts only one row
    per split, so the lines themselves are never sorted.
    """
    lines = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )

    def compute_offset(partition_col: str) -> Column:
        running_total = F.sum("size").over(
            Window.partitionBy(partition_col).orderBy("path", "split")
        )
        return running_total - col("size") - col("first_serial") + 1

    split_offsets = (
        lines.groupBy("file_name", "path", "split")
        .agg(count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(
            "path",
            "split",
            compute_offset("file_name").alias("id_shift"),
            compute_offset("path").alias("shift"),
        )
    )
    return lines.join(materialize(split_offsets), ["path", "split"]).selectExpr(
        "serial + id_shift AS line_id",
        "element_at(split(path, '/'), -2) AS folder",
        "file_name",
        "serial + shift AS line_no",
        "line",
    )


def read_rollup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``rollup_<axis>*.json`` files into the ``lab_rollup_files`` schema."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="rollup_*.json")
    return files.selectExpr(
        "regexp_extract(_metadata.file_name, '^rollup_([a-z]+)') AS axis",
        "value AS content",
    )
