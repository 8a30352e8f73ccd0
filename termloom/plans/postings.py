"""Store and update the inverted indexes (postings) used to look up search terms."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from termloom.operators import labs, search
from termloom.operators.matching import build_postings, update_postings
from termloom.sources.catalog import Catalog
from termloom.sources.scratch import materialize, run_all
from termloom.vocabulary import InvertedIndex, Vocabulary

# Index name -> (selector for searchable concepts, columns on which a term and concept must match).
_SEARCH_INDEX_SPECS = {
    search.POSTINGS: (search.searchable, search.SCOPE_COLUMNS),
    labs.POSTINGS_NAME: (labs.lab_tests, ()),
}


def index_concepts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the concept and lab search indexes and return their concept and posting counts.

    Indexes stored alongside the vocabulary are used by all search jobs and updated when a release
    is merged. After any other change to the concepts or the policy, searches compute what they
    need at query time until this job is rerun.
    """
    output_dir = Catalog.for_output(spark, output_dir).folder.path
    vocabulary = get_indexed_vocabulary(
        Catalog(spark, data_dir), output_dir, *_SEARCH_INDEX_SPECS
    )
    words = (
        vocabulary.stored_postings(name).words.select(lit(name).alias("search"), "word")
        for name in _SEARCH_INDEX_SPECS
    )
    return (
        reduce(DataFrame.union, words)
        .groupBy("search")
        .agg(
            expr("count_if(word = '') AS concepts"),
            expr("count_if(word != '') AS postings"),
        )
    )


def get_indexed_vocabulary(
    tables: Catalog, index_dir: str | None, *names: str
) -> Vocabulary:
    """Return the vocabulary of ``tables``, writing missing postings to ``index_dir`` if set."""
    if index_dir is None:
        return tables.vocabulary()
    index_catalog = Catalog(tables.spark, index_dir)
    vocabulary = tables.vocabulary(index_catalog)
    for name in names:
        if vocabulary.stored_postings(name) is None:
            get_searchable, scope_columns = _SEARCH_INDEX_SPECS[name]
            _write_postings(
                index_catalog,
                name,
                build_postings(get_searchable(vocabulary), scope_columns),
                tables.edition("concept"),
            )
    return vocabulary


@contextmanager
def keeping_postings(tables: Catalog) -> Iterator[None]:
    """Update any stored postings with the concept changes committed in the ``with`` block.

    A failure between the commit and the index update leaves stale postings, which searches ignore.
    """
    vocabulary = tables.vocabulary()
    stored_postings = {
        name: vocabulary.stored_postings(name) for name in _SEARCH_INDEX_SPECS
    }
    old_concepts = vocabulary.concept
    yield
    if not any(stored_postings.values()):
        return
    upserted = materialize(
        tables["concept_changes"].filter("change IN ('inserted', 'updated')")
    )
    replaced = materialize(old_concepts.join(upserted, "concept_id", "left_semi"))
    old, new = (
        Vocabulary({"concept": rows}, vocabulary.policy)
        for rows in (replaced, upserted)
    )
    for name, (get_searchable, scope_columns) in _SEARCH_INDEX_SPECS.items():
        if stored_postings[name]:
            postings = update_postings(
                stored_postings[name],
                get_searchable(old),
                get_searchable(new),
                scope_columns,
            )
            _write_postings(tables, name, postings, tables.edition("concept"))


def _write_postings(
    index_catalog: Catalog, name: str, postings: InvertedIndex, version: str
) -> None:
    with index_catalog.commit() as commit:
        run_all(
            index_catalog.spark,
            partial(commit.replace, f"{name}_words", postings.words),
            partial(commit.replace, f"{name}_pieces", postings.pieces),
        )
        commit.mark(f"{name}_postings", version)
