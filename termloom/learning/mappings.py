"""Suggest standard concepts for unmapped source codes.

Names are compared by weighted Jaccard similarity of their words. A word's weight increases with its
rarity among the domain's standard concepts and with how often existing mappings retain it. The
model thereby learns to ignore qualifiers such as "unspecified" or a package size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from termloom.functions.scope import is_valid
from termloom.operators.skew import (
    salted_join,
    top_n_per_group,
    repartition_across_cores,
)
from termloom.sources.scratch import materialize
from termloom.vocabulary import MAPS_TO, Vocabulary

# Hold out every tenth mapped source from training to evaluate the suggestions.
_HOLDOUT_CONDITION = "concept_id % 10 = 0"

# Maximum words per bucket key. Buckets still unresolved at that depth are scanned in full.
_BUCKET_WORDS = 3

_WORD_KEYS = ["domain_id", "word"]


def known_mappings(vocabulary: Vocabulary) -> DataFrame:
    """Return each valid source code's standard ``target_id`` values with a ``held_out`` flag."""
    targets = _standard_concepts(vocabulary).selectExpr("concept_id AS target_id")
    return (
        vocabulary.edges(MAPS_TO, "concept_id", "target_id")
        .join(targets, "target_id", "left_semi")
        .join(_source_concepts(vocabulary), "concept_id", "left_semi")
        .withColumn("held_out", expr(_HOLDOUT_CONDITION))
    )


def suggest_mappings(vocabulary: Vocabulary, limit: int = 3) -> DataFrame:
    """Return the top standard concepts in the same domain for each unmapped or held-out source.

    Equivalent to scoring every target that shares a word with the source, breaking ties by lowest
    id. A source that shares no word with any target falls back to its domain's most frequent
    target, with a score of 0.
    """
    mappings = materialize(known_mappings(vocabulary))
    training = mappings.filter("NOT held_out")
    sources_to_map = _source_concepts(vocabulary).join(
        training, "concept_id", "left_anti"
    )
    target_words = materialize(_words(_standard_concepts(vocabulary)))
    weights = materialize(
        _word_weights(_words(_source_concepts(vocabulary)), target_words, training)
    )

    sources, targets = (
        materialize(_build_weighted_names(words, weights))
        for words in (_words(sources_to_map), target_words)
    )
    return (
        sources_to_map.join(
            materialize(_most_frequent_targets(vocabulary, training)), "domain_id"
        )
        .join(_find_top_targets(sources, targets, limit), "concept_id", "left")
        .join(
            mappings.select("concept_id", "held_out").distinct(), "concept_id", "left"
        )
        .selectExpr(
            "concept_id",
            "coalesce(rank, 1) AS rank",
            "coalesce(suggested_concept_id, usual_target) AS suggested_concept_id",
            "coalesce(score, 0D) AS score",
            "coalesce(held_out, false) AS held_out",
        )
    )


def hit_rate(suggestions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the fraction of held-out sources with a true target among their suggestions."""
    suggested_targets = suggestions.selectExpr(
        "concept_id", "suggested_concept_id AS target_id", "rank"
    )
    return (
        known_mappings(vocabulary)
        .filter("held_out")
        .join(suggested_targets, ["concept_id", "target_id"], "left")
        .groupBy("concept_id")
        .agg(expr("count(rank) > 0 AS hit"))
        .selectExpr(
            "count(*) AS held_out", "count_if(hit) AS hits", "avg(int(hit)) AS hit_rate"
        )
    )


def _standard_concepts(vocabulary: Vocabulary) -> DataFrame:
    return vocabulary.concept.filter("standard_concept = 'S'")


def _source_concepts(vocabulary: Vocabulary) -> DataFrame:
    return vocabulary.concept.filter(isnull("standard_concept") & is_valid())


def _most_frequent_targets(vocabulary: Vocabulary, training: DataFrame) -> DataFrame:
    target_counts = training.groupBy(col("target_id").alias("concept_id")).count()
    return (
        _standard_concepts(vocabulary)
        .join(target_counts, "concept_id", "left")
        .groupBy("domain_id")
        .agg(expr("max_by(concept_id, struct(count, concept_id)) AS usual_target"))
    )


def _words(concepts: DataFrame) -> DataFrame:
    words = regexp_extract_all(
        lower("concept_name"), lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0
    )
    return repartition_across_cores(concepts, "concept_id").select(
        "concept_id", "domain_id", explode(array_distinct(words)).alias("word")
    )


def _word_weights(
    source_words: DataFrame, target_words: DataFrame, training: DataFrame
) -> DataFrame:
    """Compute word weights as integers, so that sums do not depend on aggregation order."""
    retention_flags = target_words.selectExpr(
        "concept_id AS target_id", "word", "1 AS kept"
    )
    retention = (
        source_words.join(training, "concept_id")
        .join(retention_flags, ["target_id", "word"], "left")
        .groupBy(*_WORD_KEYS)
        .agg(expr("(count(kept) + 1) / (count(*) + 1) AS retention"))
    )
    weight_expr = "ceil(1e6 * coalesce(retention, 1) / sqrt(count)) AS weight"
    return (
        target_words.groupBy(*_WORD_KEYS)
        .count()
        .join(retention, _WORD_KEYS, "left")
        .selectExpr(*_WORD_KEYS, weight_expr)
    )


def _build_weighted_names(words: DataFrame, weights: DataFrame) -> DataFrame:
    """Collect each concept's ``words`` in descending weight order, with their ``total`` weight."""
    sorted_words_expr = "sort_array(collect_list(struct(weight, word)), false) AS words"
    return (
        words.join(weights, _WORD_KEYS)
        .groupBy("concept_id", "domain_id")
        .agg(expr(sorted_words_expr), F.sum("weight").alias("total"))
    )


def _find_top_targets(sources: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` targets for each source, with their ``score`` and ``rank``.

    Targets are bucketed by the words they contain, and a source is scored against those with the
    lowest total weight in each bucket. Other targets can only score higher by sharing another word,
    so buckets are refined one word at a time until the upper bound rules out all unscored targets.
    """
    initial_columns = (
        "concept_id",
        "total",
        "xxhash64(domain_id) AS bucket",
        "0L AS held",
        "words AS later",
    )
    source_buckets = sources.selectExpr(*initial_columns, "0D AS to_beat")
    target_buckets = targets.selectExpr(*initial_columns)
    source_names = sources.select("concept_id", "words", "total")
    target_names = targets.selectExpr(
        "concept_id AS suggested_concept_id",
        "words AS target_words",
        "total AS target_total",
    )
    target_columns = (
        "bucket",
        "concept_id AS suggested_concept_id",
        "total AS target_total",
    )

    def rank_candidates(
        candidates: DataFrame, previous_matches: DataFrame | None
    ) -> DataFrame:
        scores = (
            candidates.select("concept_id", "suggested_concept_id")
            .distinct()
            .join(source_names, "concept_id")
            .join(target_names, "suggested_concept_id")
            .withColumn(
                "shared",
                expr(_total_weight_sql("array_intersect(words, target_words)")),
            )
            .selectExpr(
                "concept_id",
                "suggested_concept_id",
                f"{_score_upper_bound_sql('shared')} AS score",
            )
        )
        if previous_matches is not None:
            scores = scores.union(previous_matches.drop("rank")).distinct()
        order_by = [desc("score"), "suggested_concept_id"]
        return materialize(
            top_n_per_group(scores, ["concept_id"], order_by, limit, "rank")
        )

    top_matches = None
    for _ in range(_BUCKET_WORDS):
        source_buckets = materialize(
            _refine_buckets(source_buckets).filter("reach / total >= to_beat")
        )
        target_buckets = materialize(
            _refine_buckets(target_buckets).join(
                _distinct_buckets(source_buckets), "bucket", "left_semi"
            )
        )
        lowest_weight_targets = top_n_per_group(
            target_buckets, ["bucket"], ["total", "concept_id"], limit + 1
        )
        lowest_weight_targets = materialize(
            lowest_weight_targets.selectExpr(*target_columns, "position")
        )
        top_matches = rank_candidates(
            source_buckets.join(
                lowest_weight_targets.filter(col("position") <= limit), "bucket"
            ),
            top_matches,
        )
        cutoffs = top_matches.filter(col("rank") == limit).selectExpr(
            "concept_id", "score AS to_beat", "suggested_concept_id AS last_id"
        )
        may_win_tie = "target_total < reach OR suggested_concept_id < last_id"
        source_buckets = materialize(
            source_buckets.drop("to_beat")
            .join(lowest_weight_targets.filter(col("position") > limit), "bucket")
            .join(cutoffs, "concept_id")
            .withColumn("bound", expr(_score_upper_bound_sql("reach")))
            .filter(f"bound > to_beat OR (bound = to_beat AND ({may_win_tie}))")
            .select(*source_buckets.columns)
        )
        if source_buckets.isEmpty():
            return top_matches
        target_buckets = target_buckets.join(
            _distinct_buckets(source_buckets), "bucket", "left_semi"
        )
    remaining_targets = materialize(
        target_buckets.selectExpr(*target_columns, "reach AS target_reach")
    )
    pairs = salted_join(source_buckets.drop("later"), remaining_targets, ["bucket"])
    return rank_candidates(
        pairs.filter(
            f"{_score_upper_bound_sql('least(reach, target_reach)')} >= to_beat"
        ),
        top_matches,
    )


def _refine_buckets(names: DataFrame) -> DataFrame:
    """Explode each name into sub-buckets, extending its bucket key with each ``later`` word.

    ``held`` is the total weight of the key's words, and ``reach`` adds that of all later words.
    """
    column_updates = {
        "bucket": xxhash64("bucket", "added.word"),
        "held": expr("held + added.weight"),
        "later": expr("slice(later, place + 2, size(later))"),
    }
    return (
        names.selectExpr("*", "posexplode(later) AS (place, added)")
        .withColumns(column_updates)
        .withColumn("reach", expr(f"held + {_total_weight_sql('later')}"))
        .drop("place", "added")
    )


def _distinct_buckets(names: DataFrame) -> DataFrame:
    return names.select("bucket").distinct()


def _total_weight_sql(words: str) -> str:
    return f"aggregate({words}, 0L, (sum, word) -> sum + word.weight)"


def _score_upper_bound_sql(max_overlap: str) -> str:
    """Build SQL for the score upper bound of targets with weight of at least ``target_total``."""
    return f"{max_overlap} / (total + greatest(target_total - {max_overlap}, 0))"
