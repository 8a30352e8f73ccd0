"""Spelling suggestions for single-word searches with no results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, lower

from termloom.functions.text import letter_runs
from termloom.operators.matching import find_terms_within_words
from termloom.operators.search import searchable
from termloom.operators.skew import top_n_per_group, repartition_across_cores
from termloom.sources.scratch import materialize
from termloom.vocabulary import Vocabulary

_MIN_LETTERS = 5
_QUERY_KEY = ["domain", "term"]

# SQL templates that apply an edit at position i, with ? as a single-letter wildcard.
_REPLACE = "if(i <= length({0}), overlay({0} PLACING '?' FROM i FOR 1), NULL)"
_INSERT = "overlay({0} PLACING '?' FROM i FOR 0)"
_DELETE = "overlay({0} PLACING '' FROM i FOR 1)"
_KEEP = "if(i = 1, {0}, NULL)"


def suggest_spellings(
    searches: DataFrame, vocabulary: Vocabulary, limit: int = 3
) -> DataFrame:
    """Suggest words from the domain's concept names at edit distance 1 from each unmatched term.

    Terms and words are joined on keys with one character masked or deleted. Only a few strings can
    share such a key, so the join has no hot keys and yields no pairs at a greater edit distance.
    """
    dictionary = materialize(_build_dictionary(searchable(vocabulary)))
    is_single_word = col("term").rlike(rf"\A\p{{L}}{{{_MIN_LETTERS},}}\z")
    terms = searches.filter(is_single_word).select(*_QUERY_KEY).distinct()
    unmatched_terms = terms.join(
        find_terms_within_words(terms, dictionary, ["domain"]), _QUERY_KEY, "left_anti"
    )

    term_keys = _explode_edit_keys(unmatched_terms, "term", _REPLACE, _INSERT, _DELETE)
    word_keys = _explode_edit_keys(
        dictionary.filter("concepts > 0"), "word", _REPLACE, _KEEP
    )
    candidates = (
        term_keys.hint("shuffle_hash")
        .join(word_keys, ["domain", "key"])
        .drop("key")
        .distinct()
    )
    ranked = top_n_per_group(candidates, _QUERY_KEY, [desc("concepts"), "word"], limit)
    return ranked.selectExpr(
        "term", "domain", "position AS rank", "word AS suggestion", "concepts"
    )


def _build_dictionary(concepts: DataFrame) -> DataFrame:
    """Tokenize each domain's names and codes into words, and count the names containing each."""

    def tokenize(column: str, weight: int) -> DataFrame:
        word = explode(letter_runs(lower(column))).alias("word")
        return concepts.select("domain", word, lit(weight).alias("concepts"))

    tokens = tokenize("concept_name", weight=1).union(
        tokenize("concept_code", weight=0)
    )
    return tokens.groupBy("domain", "word").agg(F.sum("concepts").alias("concepts"))


def _explode_edit_keys(
    df: DataFrame, text_column: str, *edit_templates: str
) -> DataFrame:
    """Explode each row into one join ``key`` per edit and position ``i`` in ``text_column``."""
    edit_exprs = ", ".join(template.format(text_column) for template in edit_templates)
    return (
        repartition_across_cores(df, text_column)
        .selectExpr("*", f"explode(sequence(1, length({text_column}) + 1)) AS i")
        .selectExpr(*df.columns, f"explode(array({edit_exprs})) AS key")
    )
