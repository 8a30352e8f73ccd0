"""Jobs that build, refine and export code sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import (
    assembly,
    codesets,
    expansion,
    exports,
    refine,
    refresh,
    results,
)
from termloom.operators.paths import ROOT
from termloom.operators.requests import HIERARCHICAL, rejected_requests
from termloom.plans.ingest import merge_release
from termloom.plans.postings import keeping_postings
from termloom.plans.store import ROOT_CHILDREN_TABLE
from termloom.schemas import BUILD_TABLES, VOCABULARY_KEYS
from termloom.sources.catalog import Catalog, Commit
from termloom.sources.release import Release
from termloom.vocabulary import Vocabulary

_CODE_SETS = "code_sets"
_EXPANSIONS = "root_expansions"


def build_code_set(
    spark: SparkSession,
    data_dir: str,
    concept_ids: Sequence[int],
    build_type: str = HIERARCHICAL,
    combo_filter: str = "ALL",
) -> DataFrame:
    """Build one code set from a list of concept ids."""
    vocabulary = Catalog(spark, data_dir).vocabulary()
    return codesets.build_one(vocabulary, concept_ids, build_type, combo_filter)


def build_hierarchical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each request's roots to every code that maps to one of their descendants."""
    tables = Catalog(spark, data_dir)
    return codesets.build_hierarchical(tables["build_requests"], tables.vocabulary())


def build_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the direct and lab test code sets, which contain exactly the selected concepts."""
    tables = Catalog(spark, data_dir)
    return codesets.build_direct(tables["build_requests"], tables.vocabulary())


def build_code_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Build and write the code sets for all requests, and report the outcome of each.

    The vocabulary is read from ``vocabulary_dir``, which defaults to ``data_dir``. Sets, rejected
    requests and outcomes are overwritten atomically, so reruns do not duplicate sets.
    Root expansions are also persisted, so later runs expand only new roots.
    """
    request_catalog = Catalog(spark, data_dir)
    source = Catalog(spark, vocabulary_dir or data_dir)
    return _write_builds(request_catalog, source, Catalog.for_output(spark, output_dir))


def refresh_code_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
    update_dir: str | None = None,
    quoting: str = "toggle",
) -> DataFrame:
    """Merge a vocabulary release, incrementally refresh the code sets and return the changes.

    ``vocabulary_dir`` and ``update_dir`` default to ``data_dir``. If the output's ``code_sets``
    table is missing or stale for the current requests and vocabulary, it is built first. Then only
    the roots that the release can affect are expanded again. The merged tables and the refreshed
    sets are committed atomically, and a rerun returns the same changes.
    """
    request_catalog = Catalog(spark, data_dir)
    release = Release(spark, update_dir or data_dir)
    tables = Catalog.for_update(spark, vocabulary_dir or data_dir, output_dir)
    if tables.mark(_CODE_SETS) != _fingerprint_inputs(request_catalog, tables):
        _write_builds(request_catalog, tables, tables)
    release_key = f"{release.fingerprint()}:{quoting}"
    if tables.mark("refreshed_by") == release_key:
        return tables["code_set_changes"]

    requests = request_catalog["build_requests"]
    old_vocab = tables.vocabulary()
    stored_sets = tables[_CODE_SETS]
    has_saved_roots = tables.mark(ROOT_CHILDREN_TABLE) == tables.edition(
        *VOCABULARY_KEYS
    )
    with keeping_postings(tables), tables.commit() as commit:
        merge = merge_release(tables, commit, release, quoting)
        new_vocab = Vocabulary(
            {**merge.merged, "concept_attribute": old_vocab.attribute}, old_vocab.policy
        )
        impact = refresh.compute_impact(merge.update, old_vocab, new_vocab)
        refreshed = refresh.refresh_affected_sets(
            requests, tables[_EXPANSIONS], impact, new_vocab
        )
        commit.replace(_EXPANSIONS, refreshed.expansions)
        commit.mark(_EXPANSIONS, "")
        unaffected_sets = stored_sets.join(refreshed.requests, "set_id", "left_anti")
        code_sets = commit.replace(
            _CODE_SETS, unaffected_sets.union(refreshed.code_sets)
        )
        commit.replace("build_outcomes", codesets.build_outcomes(requests, code_sets))
        old_sets = stored_sets.join(refreshed.requests, "set_id", "left_semi")
        changes = commit.replace(
            "code_set_changes", refresh.diff_code_sets(old_sets, refreshed.code_sets)
        )
        if has_saved_roots:
            unaffected_roots = tables[ROOT_CHILDREN_TABLE].join(
                impact.roots.toDF(ROOT), ROOT, "left_anti"
            )
            commit.replace(ROOT_CHILDREN_TABLE, unaffected_roots)
        commit.mark("refreshed_by", release_key)
    # If the job fails before writing these markers, the only cost is a full rebuild next run.
    with tables.commit() as commit:
        _mark_builds(commit, request_catalog, tables)
        if has_saved_roots:
            commit.mark(ROOT_CHILDREN_TABLE, tables.edition(*VOCABULARY_KEYS))
    return changes


def build_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every mapping path from each requested root to its codes, duplicates included."""
    tables = Catalog(spark, data_dir)
    return codesets.expanded_paths(tables["build_requests"], tables.vocabulary())


def code_set_all_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all attributes of each code in the hierarchical sets, whose rows show only one."""
    tables = Catalog(spark, data_dir)
    return codesets.collect_all_attributes(
        tables["build_requests"], tables.vocabulary()
    )


def refine_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each code set by its request's vocabularies, attribute and excluded codes."""
    return _build_refined_sets(Catalog(spark, data_dir))


def code_set_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each code set's codes by vocabulary and by concept class, for use as filter facets."""
    tables = Catalog(spark, data_dir)
    members = codesets.build_all_members(tables["build_requests"], tables.vocabulary())
    facets = {"vocabulary": "child_vocabulary_id", "concept_class": "concept_class_id"}
    return results.facet_counts(members, ["set_id"], facets)


def attribute_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attribute names and values in each code set, for use as filter facets."""
    tables = Catalog(spark, data_dir)
    members = codesets.build_hierarchical_members(
        tables["build_requests"], tables.vocabulary()
    )
    return refine.attribute_facets(members)


def attribute_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes that match each attribute filter, per code set."""
    tables = Catalog(spark, data_dir)
    members = codesets.build_hierarchical_members(
        tables["build_requests"], tables.vocabulary()
    )
    return refine.attribute_value_counts(members)


def inclusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the included and excluded codes per vocabulary in each code set."""
    tables = Catalog(spark, data_dir)
    requests = tables["build_requests"]
    return refine.summarize_inclusion(
        codesets.build_all_members(requests, tables.vocabulary()), requests
    )


def export_tsv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lines_per_file: int = exports.LINES_PER_FILE,
) -> DataFrame:
    """Export every refined code set as TSV, and return the lines.

    Sets longer than ``lines_per_file`` are split across files, with a header only in the first.
    The export replaces any previous one, and its directory is recorded in the ``tsv_export`` table.
    """
    if lines_per_file < 1:
        raise ValueError("a file needs room for at least one line")
    tables = Catalog(spark, data_dir)
    output = Catalog.for_output(spark, output_dir)
    refined_sets = codesets.build_all(
        tables["build_requests"], tables.vocabulary(output), refined=True
    )
    with output.commit() as commit:
        lines = commit.replace(
            "tsv_lines", exports.tsv_lines(refined_sets, has_gaps=False)
        )
        export_dir = commit.replace_files(
            "tsv_files", exports.tsv_files(lines, lines_per_file)
        )
        commit.replace(
            "tsv_export", spark.sql("SELECT :folder AS folder", {"folder": export_dir})
        )
    return lines


def export_sql_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every refined code set to a SQL condition for users to run on their own data.

    If a condition is too large for a single value, the job fails and reports the set's id.
    """
    return exports.SqlConditions(refine_code_sets(spark, data_dir)).values()


def write_sql_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SQL condition of every refined code set, of any size, to ``condition_files``.

    Returns a manifest with each exported file's ``path``, which is also stored as ``conditions``.
    """
    output = Catalog.for_output(spark, output_dir)
    files = exports.SqlConditions(
        _build_refined_sets(Catalog(spark, data_dir), output)
    ).files()
    with output.commit() as commit:
        commit.replace_files("condition_files", files)
        return commit.replace("conditions", assembly.file_sizes(files, "set_id"))


def export_sql_clauses(
    spark: SparkSession, data_dir: str, codes_per_clause: int = 1000
) -> DataFrame:
    """Return the SQL conditions as clauses of bounded length, to support sets of any size."""
    return exports.build_sql_clauses(
        refine_code_sets(spark, data_dir), codes_per_clause
    )


def _build_refined_sets(tables: Catalog, output: Catalog | None = None) -> DataFrame:
    requests = tables["build_requests"]
    vocabulary = tables.vocabulary(output)
    return refine.refine_code_sets(codesets.build_all(requests, vocabulary), requests)


def _fingerprint_inputs(request_catalog: Catalog, source: Catalog) -> str:
    """Return a fingerprint of all input tables used to build the code sets."""
    return request_catalog.edition("build_requests") + source.edition(*BUILD_TABLES)


def _mark_builds(commit: Commit, request_catalog: Catalog, source: Catalog) -> None:
    commit.mark(_CODE_SETS, _fingerprint_inputs(request_catalog, source))
    commit.mark(_EXPANSIONS, source.edition(*BUILD_TABLES))


def _write_builds(
    request_catalog: Catalog, source: Catalog, output: Catalog
) -> DataFrame:
    """Write the code sets, persist root expansions for reuse, and return the build outcomes."""
    requests = request_catalog["build_requests"]
    vocabulary = source.vocabulary(output)
    roots = expansion.resolve_requested_roots(requests, vocabulary)
    with output.commit() as commit:
        _mark_builds(commit, request_catalog, source)
        commit.replace(
            "expanded_roots", roots.select(*expansion.EXPANSION_KEY).distinct()
        )
        commit.replace("rejected_requests", rejected_requests(requests))
        children = commit.replace(_EXPANSIONS, expansion.expand(roots, vocabulary))
        direct_sets = codesets.build_direct(requests, vocabulary)
        code_sets = commit.replace(
            _CODE_SETS, codesets.assemble_code_sets(roots, children).union(direct_sets)
        )
        return commit.replace(
            "build_outcomes", codesets.build_outcomes(requests, code_sets)
        )
