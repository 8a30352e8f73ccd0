"""Export code sets as TSV, SQL conditions and plain-text reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from termloom.functions.text import empty_to_null, sql_literal
from termloom.operators import assembly
from termloom.operators.members import saved_set_members
from termloom.operators.skew import concat_ordered, number_rows

TSV_HEADER = "CHILD_VOCABULARY_ID\tCHILD_CODE\tCHILD_NAME"
CLAUSE_OPENING = "VOCABULARY_ID = %s AND CODE IN ("
LINES_PER_FILE = 100_000

# File names are limited to 255 bytes, so leave room for the set id and the extension.
_MAX_STEM_LENGTH = 200


def tsv_lines(code_sets: DataFrame, has_gaps: bool = True) -> DataFrame:
    """Format each set's header and rows as numbered TSV lines, without quoting or trimming.

    Pass ``has_gaps=False`` to skip renumbering if positions are already consecutive from 1.
    """
    line = concat_ws("\t", "child_vocabulary_id", "child_code", "child_name")
    rows = code_sets.select("set_id", "position", line.alias("line"))
    if has_gaps:
        rows = number_rows(rows, ["set_id"], ["position"], "row")
    else:
        rows = rows.withColumnRenamed("position", "row")
    return (
        rows.selectExpr(
            "*", "explode(if(row = 1, array(1, 2), array(row + 1))) AS line_no"
        )
        .withColumn(
            "line", when(col("line_no") == 1, TSV_HEADER).otherwise(col("line"))
        )
        .select("set_id", "line_no", "line")
    )


def tsv_files(lines: DataFrame, lines_per_file: int = LINES_PER_FILE) -> DataFrame:
    """Convert lines to file chunks, with one directory per set. Large sets span multiple files."""
    return lines.selectExpr(
        "*", f"string((line_no - 1) DIV {lines_per_file}) AS part"
    ).selectExpr(
        "set_id",
        "concat('codeset_', set_id, '/part-', repeat('0', 5 - length(part)), part, '.txt') AS path",
        "line_no AS piece",
        r"line || '\n' AS text",
    )


class SqlConditions:
    """Builds one SQL condition per code set to match its codes, with one clause per vocabulary."""

    def __init__(self, code_sets: DataFrame):
        keys = ["set_id", "child_vocabulary_id"]
        sorted_runs = assembly.build_sorted_runs(
            code_sets, keys, sql_literal("child_code"), ","
        )
        prefix = concat(
            when(col("piece") > 1, "\nOR ").otherwise(""),
            format_string(CLAUSE_OPENING, sql_literal("child_vocabulary_id")),
        )
        self._runs = assembly.with_byte_sizes(sorted_runs)
        self._pieces = assembly.build_ordered_chunks(self._runs, keys, prefix, ",", ")")

    def files(self) -> DataFrame:
        """The pieces of a ``condition.sql`` in each set's folder, for sets of any size."""
        path = format_string("codeset_%d/condition.sql", "set_id")
        return assembly.assign_file_paths(self._pieces, path)

    def values(self) -> DataFrame:
        """Return each set's ``predicate``. Raises ``ValueTooLarge`` if one exceeds the size limit."""
        error_hint = "write_sql_conditions and export_sql_clauses take sets of any size"
        assembly.check_value_sizes(self._runs, ["set_id"], "the condition", error_hint)
        return assembly.concat_chunks(self._pieces, ["set_id"], "predicate")


def build_sql_clauses(code_sets: DataFrame, codes_per_clause: int = 1000) -> DataFrame:
    """Build each set's SQL condition as bounded-length clauses, one per row, to combine with OR.

    Use this for sets too large for a single value, or for databases that limit IN list length.
    """
    if codes_per_clause < 1:
        raise ValueError("a clause needs room for at least one code")
    keys = ["set_id", "child_vocabulary_id"]
    codes = code_sets.select(*keys, "position", "child_code")
    codes = number_rows(codes, keys, ["position"], "row")
    part = expr(f"int((row - 1) DIV {codes_per_clause}) + 1 AS part")
    in_list = concat_ordered(sql_literal("child_code"), "row", ",")
    clause = format_string(
        f"{CLAUSE_OPENING}%s)", sql_literal("child_vocabulary_id"), in_list
    )
    return codes.groupBy(*keys, part).agg(
        count("*").alias("codes"), clause.alias("clause")
    )


class TextReports:
    """Builds a text report for each readable saved set, with members grouped by vocabulary."""

    def __init__(self, saved: DataFrame, now: datetime):
        # Members with no concept id or code get a null vocabulary: they are counted but not listed.
        entries = saved_set_members(saved).selectExpr(
            "id",
            "position",
            "coalesce(string(concept_id), code) AS entry",
            "if(concept_id IS NULL AND code IS NULL, NULL, vocabulary) AS vocabulary",
        )
        keys = ["id", "vocabulary"]
        self._runs = assembly.with_byte_sizes(
            assembly.build_sorted_runs(entries, keys, "entry", ", ")
        )
        section_header = expr(r"concat(vocabulary, ' (', section_items, ' codes):\n')")
        section_runs = self._runs.filter("vocabulary IS NOT NULL")
        sections = assembly.build_ordered_chunks(
            section_runs, keys, section_header, ", ", "\n\n"
        )
        totals = self._runs.groupBy("id").agg(F.sum("items").alias("members"))
        header_rows = totals.selectExpr("*", "0 AS piece", "0L AS offset")
        header_text = concat_ws(
            "\n",
            concat(lit("Code Set: "), "code_set_name"),
            concat(lit("Description: "), empty_to_null("description")),
            format_string("Total Concepts: %d", "members"),
            lit(f"Generated: {now:%Y-%m-%d %H:%M:%S}\n\n{'=' * 80}\n\n"),
        )
        file_name = concat(
            regexp_replace("code_set_name", "[^A-Za-z0-9]", "_"), lit(".txt")
        )
        self._pieces = (
            sections.unionByName(header_rows, allowMissingColumns=True)
            .join(saved, "id")
            .withColumns(
                {"file_name": file_name, "text": coalesce("text", header_text)}
            )
            .select("id", "file_name", "piece", "offset", "text")
        )

    def files(self) -> DataFrame:
        """Return the report file chunks. File names start with the set id to avoid collisions."""
        stem = substring(substring_index("file_name", ".", 1), 1, _MAX_STEM_LENGTH)
        return assembly.assign_file_paths(
            self._pieces, format_string("%d_%s.txt", "id", stem)
        )

    def values(self) -> DataFrame:
        """Return each set's ``report``. Raises ``ValueTooLarge`` if one exceeds the size limit."""
        error_hint = "write_saved_reports takes sets of any size"
        assembly.check_value_sizes(self._runs, ["id"], "the report", error_hint)
        return assembly.concat_chunks(self._pieces, ["id", "file_name"], "report")
