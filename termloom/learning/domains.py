"""Predict the domain of a search term from each domain's concept names.

Words and their character n-grams vote for the domains they occur in. N-grams handle misspelled,
truncated and unseen words. The model is a count table that grows with the number of distinct words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    col,
    concat,
    explode,
    expr,
    format_string,
    length,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from termloom.functions.text import letter_runs, strip
from termloom.operators.search import MIN_TERM_LENGTH
from termloom.operators.skew import salted_join
from termloom.sources.scratch import materialize

_NGRAM_SIZES = (4, 6)

# Added to every text as a weak prior, which decides the domain when no other feature matches.
_PRIOR_FEATURE = ""


def extract_search_terms(search_log: DataFrame) -> DataFrame:
    """Return concept searches whose trimmed, lowercased ``term`` meets the minimum length."""
    searches = search_log.withColumn("term", lower(strip("search_term")))
    return searches.filter(f"kind = 'concept' AND length(term) >= {MIN_TERM_LENGTH}")


def fit_domain_votes(concept: DataFrame) -> DataFrame:
    """Compute each feature's ``vote`` per domain: its occurrence share, weighted by specificity."""
    word_counts = (
        concept.select(
            "domain_id", explode(_words(lower("concept_name"))).alias("word")
        )
        .groupBy("domain_id", "word")
        .count()
    )
    feature_counts = (
        _extract_features(word_counts)
        .groupBy("feature", "domain_id")
        .agg(F.sum("count").alias("n"))
    )
    feature_window = Window.partitionBy("feature")
    # Smooth the denominator so that a feature seen only once does not get a share of 1.
    total = F.sum("n").over(feature_window) + 1
    share = col("n") / total
    max_share = F.max("n").over(feature_window) / total
    weight = when(col("feature") == _PRIOR_FEATURE, 1e3).otherwise(
        1e6 * length("feature")
    )
    # Use integer votes so that sums do not depend on aggregation order.
    vote = ceil(weight * share * max_share**2)
    return feature_counts.select("feature", "domain_id", vote.alias("vote"))


def predict_domains(terms: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the top-voted domain and its vote share for each distinct ``term``.

    Each distinct word is scored once. Broadcast joins are avoided because Spark would estimate the
    size of the exploded n-grams from the much smaller table of words.
    """
    words = (
        terms.select("term").distinct().withColumn("word", explode(_words(col("term"))))
    )
    words = materialize(words)
    word_scores = materialize(
        _extract_features(words.select("word").distinct())
        .join(materialize(votes).hint("merge"), "feature")
        .groupBy("word", "domain_id")
        .agg(F.sum("vote").alias("vote"))
    )
    return (
        salted_join(words, word_scores.hint("merge"), ["word"])
        .groupBy("term", "domain_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("term")
        .agg(
            expr("max_by(domain_id, struct(votes, domain_id)) AS predicted_domain"),
            expr("max(votes) / sum(votes) AS confidence"),
        )
    )


def compute_accuracy(
    predictions: DataFrame, searches: DataFrame, concept: DataFrame
) -> DataFrame:
    """Compute accuracy against the domain each search specified, excluding ids and codes."""
    domains = concept.selectExpr("domain_id AS domain_type").distinct()
    return (
        searches.filter(~col("term").rlike("[0-9]"))
        .select("search_id", "term", "domain_type")
        .distinct()
        .join(materialize(domains), "domain_type", "left_semi")
        .join(predictions.hint("merge"), "term")
        .selectExpr("predicted_domain = domain_type AS hit")
        .selectExpr(
            "count(*) AS searches", "count_if(hit) AS hits", "avg(int(hit)) AS accuracy"
        )
    )


def _words(text: Column) -> Column:
    return array_append(letter_runs(text), _PRIOR_FEATURE)


def _extract_features(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into itself and its character n-grams with boundary markers."""
    padded_word = format_string("<%s>", "word")

    def extract_ngrams(size: int) -> Column:
        return regexp_extract_all(padded_word, lit(f"(?=(.{{{size}}}))"), 1)

    features = concat(array("word"), *map(extract_ngrams, _NGRAM_SIZES))
    return words.withColumn("feature", explode(array_distinct(features)))
