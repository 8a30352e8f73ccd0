"""Batch substring search using an inverted index to avoid cross-joining terms and concepts.

A literal n-gram (``piece``) of a term can only have spaces at its ends, so it must fall within a
single space-padded word of any matching text. The index maps n-grams to the words that contain
them, and words to concepts.

Each literal segment of a term yields a *clause*: its rarest n-gram or, with brackets, one n-gram
per bracket expansion. A clause selects the union of its n-grams' postings, and a term's candidates
are the intersection of its most selective clauses. Only candidates are checked against the full
term. There are no false negatives.

The index is many times larger than the concept table. It is filtered at scan time to the n-grams
and words that the terms need, so only those are shuffled, regardless of the number of terms.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    split,
)

from termloom.functions.text import search_text
from termloom.functions.wildcards import (
    Syntax,
    can_match,
    contains_term,
    extract_literal_segments,
    expand_brackets,
    term_to_regex,
)
from termloom.operators.lookups import filter_by_keys
from termloom.operators.skew import (
    group_sizes,
    lookup_join,
    salted_join,
    repartition_across_cores,
)
from termloom.sources.measures import get_write_metrics
from termloom.sources.scratch import materialize
from termloom.vocabulary import InvertedIndex

# Words are indexed at these n-gram sizes, and each term segment uses the largest size that fits.
# Only terms with no literal characters, such as "" or "[^a]_", are checked against all concepts.
_NGRAM_SIZES = "array(1, 2, 3, 5, 8, 11)"

# Only a term's longest segments are considered, since every n-gram requires a lookup.
_MAX_SEGMENTS = 8

# An additional clause is read only if the best clause exceeds _SELECTIVE_CONCEPT_COUNT postings and
# the additional one has at most _MAX_POSTINGS_RATIO times as many. Otherwise, checking the
# candidates directly is cheaper than reading it.
_MAX_CLAUSES = 3
_SELECTIVE_CONCEPT_COUNT = 8
_MAX_POSTINGS_RATIO = 4


def match_term(
    concepts: DataFrame, term: str, syntax: Syntax = Syntax.FULL
) -> DataFrame:
    """Return concepts whose search text contains ``term``, ignoring case, in a single scan."""
    lowercase_term = lower(lit(term))
    text = lower(search_text())
    return concepts.filter(
        contains_term(text, lowercase_term, term_to_regex(lowercase_term, syntax))
    )


def build_postings(concepts: DataFrame, scope: Sequence[str] = ()) -> InvertedIndex:
    """Build an inverted index of concept search text for each value of the ``scope`` columns.

    Every concept is also indexed under the empty word, which contains the empty n-gram.
    """
    dictionary = group_sizes(_words(concepts, scope), [*scope, "word"])
    words = _words(repartition_across_cores(concepts, "concept_id"), scope)
    return InvertedIndex(words, _pieces_of_words(dictionary))


def update_postings(
    postings: InvertedIndex,
    removed: DataFrame,
    added: DataFrame,
    scope: Sequence[str] = (),
) -> InvertedIndex:
    """Incrementally update the index. Modified concepts appear in both ``removed`` and ``added``.

    Only these concepts are tokenized, and n-grams are generated only for new words.
    """
    word_key = [*scope, "word"]
    removed_words = _words(removed, scope)
    added_words = _words(added, scope)
    count_deltas = materialize(
        added_words.selectExpr(*word_key, "1 AS shift")
        .union(removed_words.selectExpr(*word_key, "-1"))
        .groupBy(*word_key)
        .agg(F.sum("shift").alias("shift"))
        .filter("shift != 0")
    )
    updated_ngrams = (
        lookup_join(postings.pieces, count_deltas, word_key, "left")
        .withColumn("rows", expr("rows + coalesce(shift, 0)"))
        .filter("rows > 0")
        .select(*postings.pieces.columns)
    )
    new_words = count_deltas.join(
        postings.words.select(*word_key).distinct(), word_key, "left_anti"
    )
    new_ngrams = _pieces_of_words(
        materialize(new_words.withColumnRenamed("shift", "rows"))
    )
    retained_words = postings.words.join(
        removed.select("concept_id"), "concept_id", "left_anti"
    )
    return InvertedIndex(
        added_words.unionByName(retained_words), updated_ngrams.unionByName(new_ngrams)
    )


def match_terms(
    terms: DataFrame,
    concepts: DataFrame,
    scope: Sequence[str] = (),
    syntax: Syntax = Syntax.FULL,
    postings: InvertedIndex | None = None,
) -> DataFrame:
    """Join each distinct row of ``terms`` to the concepts whose search text contains its term.

    ``terms`` must have a lowercase ``term`` column. Both sides must match on the ``scope`` columns,
    and the result has the columns of both. If ``postings`` is omitted, it is computed on the fly.
    """
    candidate_pairs = candidates(
        terms, postings or build_postings(concepts, scope), scope, syntax
    )
    concept_texts = concepts.withColumn("_text", lower(search_text()))
    return (
        candidate_pairs.join(concept_texts.drop(*scope), "concept_id")
        .filter(contains_term(col("_text"), col("term"), col("_pattern")))
        .drop("_pattern", "_text")
    )


def candidates(
    terms: DataFrame,
    postings: InvertedIndex,
    scope: Sequence[str] = (),
    syntax: Syntax = Syntax.FULL,
) -> DataFrame:
    """Pair each distinct term row with every ``concept_id`` matching all its selected clauses."""
    word_key = [*scope, "word"]
    probes = materialize(
        _build_probes(terms, postings.pieces, scope, syntax), total=F.sum("rows")
    )
    matched_postings = salted_join(
        probes.drop("rows"),
        filter_by_keys(postings.words, probes, word_key),
        word_key,
        right_sizes=probes.select(*word_key, "rows").distinct(),
        at_most=get_write_metrics(probes)["total"] or 0,
    )
    # A single shuffle on concept_id serves both this intersection and the join to the concept text.
    return (
        matched_postings.drop("word")
        .repartition("concept_id")
        .groupBy(*terms.columns, "_pattern", "_clauses", "concept_id")
        .agg(expr("bit_count(bit_or(shiftleft(1L, _clause))) AS _met"))
        .filter("_met = _clauses")
        .drop("_met", "_clauses")
    )


def find_terms_within_words(
    terms: DataFrame, words: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return distinct term rows whose ``term`` is a literal substring of a ``word`` in scope."""
    word_ngrams = _pieces_of_words(group_sizes(words, [*scope, "word"]))
    probes = _build_probes(terms, word_ngrams, scope, Syntax.LITERAL)
    return probes.filter("contains(word, term)").select(*terms.columns).distinct()


def _build_probes(
    terms: DataFrame, word_ngrams: DataFrame, scope: Sequence[str], syntax: Syntax
) -> DataFrame:
    """Pair each term with every ``word`` that matches one of its most selective clauses.

    ``rows`` is the word's posting count.
    """
    ngram_key = [*scope, "piece"]
    # A term has many n-grams, so they carry a surrogate ID to avoid shuffling the term text.
    query_terms = terms.filter(can_match(col("term"), syntax)).distinct()
    query_terms = materialize(
        query_terms.withColumn("_number", monotonically_increasing_id())
    )
    term_ngrams = materialize(_extract_term_ngrams(query_terms, scope, syntax))
    candidate_words = materialize(
        filter_by_keys(word_ngrams, term_ngrams, ngram_key), tight=True
    )
    ngram_counts = candidate_words.groupBy(*ngram_key).agg(
        expr("sum(rows) postings"), expr("count(*) words")
    )
    clause_filter = f"""(clause, place) -> place = 0 OR _best[0].postings > {_SELECTIVE_CONCEPT_COUNT}
        AND clause.postings <= {_MAX_POSTINGS_RATIO} * _best[0].postings"""
    # A clause with no postings is the most selective, and correctly yields no words for its term.
    selected_ngrams = (
        term_ngrams.join(ngram_counts, ngram_key, "left")
        .repartition("_number")
        .groupBy("_number", "_run", "_start")
        .agg(
            expr("coalesce(sum(postings), 0) AS postings"),
            expr("collect_set(struct(piece, words, _whole)) AS pieces"),
        )
        .groupBy("_number", "_run")
        .agg(expr("min(struct(postings, _start, pieces)) AS _best"))
        .groupBy("_number")
        .agg(
            expr(f"slice(sort_array(collect_list(_best)), 1, {_MAX_CLAUSES}) AS _best")
        )
        .withColumn("_best", expr(f"filter(_best, {clause_filter})"))
        .join(query_terms, "_number")
        .withColumn("_pattern", term_to_regex(col("term"), syntax))
        .selectExpr(
            "*",
            "size(_best) AS _clauses",
            "posexplode(_best.pieces) AS (_clause, pieces)",
        )
        .selectExpr(*terms.columns, "_pattern", "_clauses", "_clause", "inline(pieces)")
    )
    selected_ngrams = materialize(selected_ngrams, total=F.sum("words"))
    candidate_words = filter_by_keys(candidate_words, selected_ngrams, ngram_key)
    probes = salted_join(
        selected_ngrams,
        candidate_words,
        ngram_key,
        at_most=get_write_metrics(selected_ngrams)["total"] or 0,
    )
    # Drop words that contain the n-gram but not its full segment. These false positives become
    # more common as the dictionary grows.
    return probes.filter("contains(' ' || word || ' ', _whole)").drop(
        "piece", "words", "_whole"
    )


def _words(concepts: DataFrame, scope: Sequence[str]) -> DataFrame:
    tokens = split(concat(lower(search_text()), lit(" ")), " ")
    return concepts.select(
        *scope, explode(array_distinct(tokens)).alias("word"), "concept_id"
    )


def _pieces_of_words(dictionary: DataFrame) -> DataFrame:
    """Explode each ``word`` into its distinct n-grams, in the ``piece`` column."""
    widths_expr = f"explode(if(word = '', array(0), {_NGRAM_SIZES})) AS _width"
    padded = repartition_across_cores(dictionary).selectExpr(
        "*", "' ' || word || ' ' AS _spaced", widths_expr
    )
    ngrams = _explode_ngrams(padded, "_spaced").filter("instr(_spaced, piece) = _start")
    return ngrams.select(*dictionary.columns, "piece")


def _extract_term_ngrams(
    terms: DataFrame, scope: Sequence[str], syntax: Syntax
) -> DataFrame:
    """Extract n-grams from each term's literal segments.

    N-grams with the same ``_run`` and ``_start`` are alternatives; a match must contain one.
    ``_whole`` is the n-gram's source segment, or empty if bracket expansion could make it vary.
    """
    longest_first = "array_sort(_runs, (one, other) -> length(other) - length(one))"
    top_segments = (
        f"filter(slice({longest_first}, 1, {_MAX_SEGMENTS}), run -> run != '')"
    )
    segments = (
        terms.repartition("_number")
        .withColumn("_spelling", explode(expand_brackets(col("term"), syntax)))
        .withColumn("_runs", extract_literal_segments(col("_spelling"), syntax))
        .withColumn(
            "_runs", expr(f"if(array_max(_runs) = '', array(''), {top_segments})")
        )
        .selectExpr("*", "posexplode_outer(_runs) AS (_run, _text)")
        .selectExpr(
            "*", f"filter({_NGRAM_SIZES}, width -> width <= length(_text)) AS _widths"
        )
        .selectExpr("*", "coalesce(array_max(_widths), 0) AS _width")
    )
    ngrams = _explode_ngrams(segments, "_text").withColumn(
        "_whole", expr("if(contains(term, '['), '', _text)")
    )
    return ngrams.select(
        "_number", *scope, "_run", "_start", "piece", "_whole"
    ).distinct()


def _explode_ngrams(rows: DataFrame, text: str) -> DataFrame:
    """Explode the ``text`` column into one row per n-gram (``piece``) of length ``_width``."""
    return (
        rows.filter(f"length({text}) >= _width")
        .selectExpr("*", f"explode(sequence(1, length({text}) - _width + 1)) AS _start")
        .selectExpr("*", f"substring({text}, _start, _width) AS piece")
    )
