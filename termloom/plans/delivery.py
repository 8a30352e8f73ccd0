"""End-to-end jobs that build, refine, export and save code sets from selected concepts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, when

from termloom.functions.checks import first_matching_label, is_non_empty_array
from termloom.operators import codesets, exports, refine
from termloom.operators.requests import (
    HIERARCHICAL,
    parse_refinements,
    rejected_requests,
    request_digest,
    create_single_request,
)
from termloom.plans import DEFAULT_JOB_TIME, store
from termloom.sources.catalog import Catalog
from termloom.sources.scratch import materialize

_DELIVERIES_TABLE = "deliveries"


def deliver_code_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, refine, export and save every requested set, and return a delivery report.

    Each set gets a directory with its TSV export and SQL condition, regardless of size. The
    ``deliveries`` table records that directory and retains sets from earlier runs that are not
    requested again. All output is committed atomically, so no set is partially delivered.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    return _deliver(tables["build_requests"], tables).drop("folder")


def deliver_code_set(
    spark: SparkSession,
    data_dir: str,
    concept_ids: Sequence[int],
    output_dir: str,
    set_id: int | None = None,
    name: str | None = None,
    user_id: str | None = None,
    build_type: str = HIERARCHICAL,
    combo_filter: str = "ALL",
    vocabularies: Sequence[str] = (),
    attribute: str | None = None,
    excluded: Sequence[str] = (),
    description: str | None = None,
    now: datetime = DEFAULT_JOB_TIME,
) -> DataFrame:
    """Build and export one code set, and save it if it has a name and an owner.

    ``attribute`` has the format NAME=VALUE. Each ``excluded`` code has the format VOCABULARY:CODE.
    ``set_id`` defaults to the id from a previous delivery of the same request, or else a new id.
    """
    fields = {"code_set_name": name, "user_id": user_id, "description": description}
    fields |= {
        "requested_at": now.isoformat(),
        **parse_refinements(vocabularies, attribute, excluded),
    }
    tables = Catalog.for_update(spark, data_dir, output_dir)
    if set_id is None:
        request = create_single_request(
            spark, concept_ids, build_type, combo_filter, **fields
        )
        set_id = _resolve_set_id(request, tables)
    request = create_single_request(
        spark, concept_ids, build_type, combo_filter, set_id=set_id, **fields
    )
    return _deliver(request, tables)


def _resolve_set_id(request: DataFrame, tables: Catalog) -> int:
    if _DELIVERIES_TABLE in tables:
        matching_deliveries = tables[_DELIVERIES_TABLE].join(
            request.select(request_digest()), "digest"
        )
        if (
            existing_id := matching_deliveries.agg(F.min("set_id")).first()[0]
        ) is not None:
            return existing_id
    return store.last_id(tables) + 1


def _deliver(requests: DataFrame, tables: Catalog) -> DataFrame:
    built_sets = materialize(codesets.build_all(requests, tables.vocabulary()))
    refined_sets = materialize(refine.refine_code_sets(built_sets, requests))
    tsv_files = exports.tsv_files(exports.tsv_lines(refined_sets))
    files = materialize(
        tsv_files.unionByName(exports.SqlConditions(refined_sets).files())
    )
    # Exclude the trailing newline from the TSV size.
    sizes = files.groupBy("set_id").agg(
        expr(
            "sum(octet_length(text)) FILTER (WHERE path LIKE '%.txt') - 1 AS tsv_bytes"
        ),
        expr(
            "sum(octet_length(text)) FILTER (WHERE path NOT LIKE '%.txt') AS sql_bytes"
        ),
    )
    counts = [df.groupBy("set_id").count() for df in (built_sets, refined_sets)]
    status_rules = {
        "rejected": ~is_non_empty_array("concept_ids"),
        "empty": col("built") == 0,
        "filtered_out": col("kept") == 0,
    }
    already_saved = store.build_request_origins(requests).intersect(
        store.read_origins(tables)
    )
    already_saved = already_saved.selectExpr("id AS set_id")
    validated = store.validate_requests(
        tables, requests.join(already_saved, "set_id", "left_anti")
    )

    with tables.commit() as commit:
        commit.upsert(
            "rejected_requests", rejected_requests(requests), ["set_id"], requests
        )
        export_dir = commit.replace_files(
            "delivered_files", files, _get_referenced_export_dirs(tables, requests)
        )
        saved_ids = already_saved.union(
            store.add_built_sets(tables, commit, validated, refined_sets).select("id")
        )
        set_dir = format_string("%s/codeset_%d", lit(export_dir), "set_id")
        report = materialize(
            requests.join(counts[0].toDF("set_id", "built"), "set_id", "left")
            .join(counts[1].toDF("set_id", "kept"), "set_id", "left")
            .join(sizes, "set_id", "left")
            .join(saved_ids.withColumn("saved", lit(True)), "set_id", "left")
            .fillna({"built": 0, "kept": 0, "saved": False})
            .withColumn("status", first_matching_label(status_rules, "exported"))
            .select(
                *(
                    "set_id",
                    "status",
                    "built",
                    "kept",
                    "tsv_bytes",
                    "sql_bytes",
                    "saved",
                ),
                when(col("kept") > 0, set_dir).alias("folder"),
                request_digest(),
            )
        )
        commit.upsert(_DELIVERIES_TABLE, report, ["set_id"])
    return report.drop("digest")


def _get_referenced_export_dirs(tables: Catalog, requests: DataFrame) -> list[str]:
    """Return the names of export directories still referenced by sets not in ``requests``."""
    if _DELIVERIES_TABLE not in tables:
        return []
    retained = (
        tables[_DELIVERIES_TABLE]
        .join(requests, "set_id", "left_anti")
        .filter("folder IS NOT NULL")
    )
    export_dirs = retained.selectExpr("split_part(folder, '/', -2)").distinct()
    return [name for (name,) in export_dirs.collect()]
