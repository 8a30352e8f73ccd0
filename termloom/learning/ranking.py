"""Learning to rank search results from users' post-search cart additions."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sqrt,
    stddev,
)

from termloom.functions.times import time_bucket
from termloom.operators.requests import explode_concept_ids
from termloom.operators.skew import row_number_in
from termloom.sources.scratch import materialize, scratch_folder

# Without a pick log, a result counts as picked if added to the search's cart within this window.
_ATTRIBUTION_WINDOW = "INTERVAL 30 MINUTES"

# Searches that share a cart form one session and don't affect each other's popularity feature.
_SESSION_HASH = "xxhash64(coalesce(cart_id, search_id))"

# Searches are split into five folds by ID. The holdout fold evaluates the ranking, and the
# validation fold decides whether the learned ranking is used at all.
_HELD_OUT, _VALIDATION = 0, 1
_IS_TRAINING = f"fold > {_VALIDATION}"

# The learned ranking must beat the fixed one on the validation fold by this many standard errors.
_CONFIDENCE = 2

_NUMERIC_FEATURES = {
    "log_position": "ln(position)",
    "log_results": "ln(results)",
    "exact": "double(exact_id OR exact_code)",
    "is_standard": "double(tier < 2 AND std_concept_id = searched_concept_id)",
    "unmapped": "double(tier = 2)",
    "log_length_gap": "ln(1 + length_gap)",
    "leads_name": "double(term_leads)",
    "log_picks": "ln(1 + other_carts)",
}
_CATEGORICAL_FEATURES = ("searched_vocabulary", "searched_concept_class_id")
_NUM_HASH_FEATURES = 1024

_RANKING_COLUMNS = ("exact_id", "exact_code", "tier", "length_gap")
_PASSTHROUGH_COLUMNS = (
    "searched_concept_id",
    "std_concept_id",
    *_RANKING_COLUMNS,
    *_CATEGORICAL_FEATURES,
)

# Search result columns required to compute the features.
RESULT_COLUMNS = (*_PASSTHROUGH_COLUMNS, "search_result")


def label_results(
    results: DataFrame, edits: DataFrame, picks: DataFrame | None
) -> DataFrame:
    """Compute the features and the ``picked`` label for each ranked result.

    A result is picked if the logged ``picks`` for its search contain its own concept in the direct
    workflow, or its standard concept in the hierarchical one. Without a pick log, it is picked if
    either concept is added to the search's cart within the attribution window. ``results`` must
    include each search's ``cart_id`` and ``searched_at``. To prevent label leakage, concept
    popularity counts only training carts other than the search's own.
    """
    result_keys = ["search_id", "position"]
    # Compare names and terms up front to keep both columns out of the joins below.
    results = materialize(
        results.selectExpr(
            *result_keys,
            *_PASSTHROUGH_COLUMNS,
            "cart_id",
            "searched_at",
            "startswith(lower(search_result), term) AS term_leads",
            f"{_SESSION_HASH} AS session",
            "pmod(search_id, 5) AS fold",
        )
    )
    unpivot_expr = (
        "stack(2, 'direct', searched_concept_id, 'hierarchical', std_concept_id)"
    )
    impressions = results.selectExpr(
        *result_keys,
        "cart_id",
        "searched_at",
        f"{unpivot_expr} AS (workflow, concept_id)",
    )
    if picks is None:
        cart_adds = materialize(
            explode_concept_ids(
                edits.filter("action = 'cart_add'"), "cart_id", "acted_at"
            )
        )
        positives = _flag_picks(
            impressions, cart_adds, ["cart_id", "concept_id"]
        ).filter("picked")
    else:
        positives = impressions.join(
            picks, ["search_id", "workflow", "concept_id"], "left_semi"
        )
    positives = materialize(positives.select(*result_keys).distinct())

    pick_keys = ["session", "searched_concept_id"]
    training_picks = (
        results.filter(_IS_TRAINING).join(positives, result_keys).select(*pick_keys)
    )
    training_picks = materialize(training_picks.distinct())
    popularity = materialize(training_picks.groupBy("searched_concept_id").count())
    # Join the picks on search_id so the join and the window functions share one shuffle.
    pick_positions = positives.groupBy("search_id").agg(
        collect_list("position").alias("places")
    )
    enriched = (
        results.join(popularity, "searched_concept_id", "left")
        .join(training_picks.withColumn("own", lit(1)), pick_keys, "left")
        .join(pick_positions, "search_id", "left")
        .withColumn(
            "picked", F.expr("coalesce(array_contains(places, position), false)")
        )
        .selectExpr(
            "*",
            "coalesce(count, 0) - coalesce(own, 0) AS other_carts",
            "count(*) OVER (PARTITION BY search_id) AS results",
            "bool_or(picked) OVER (PARTITION BY search_id) AS led_to_pick",
        )
    )
    return materialize(
        enriched.selectExpr(
            "search_id",
            "position",
            "searched_concept_id",
            "std_concept_id",
            "picked",
            "led_to_pick",
            "fold",
            *(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
            *_CATEGORICAL_FEATURES,
        )
    )


def rerank(labelled: DataFrame) -> DataFrame:
    """Rerank each search's results by predicted pick probability.

    Falls back to the fixed ranking unless the learned one is significantly better on the
    validation fold. ``chosen_order`` records which ranking was used.
    """
    hasher = FeatureHasher(
        inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    examples = hasher.transform(labelled).withColumn(
        "label", col("picked").cast("double")
    )
    training = examples.filter(f"led_to_pick AND {_IS_TRAINING}")
    if training.select("label").distinct().count() == 2:
        model = _fit_model(training)
        # Round for reproducibility: the last digits depend on task completion order in training.
        probability = bround(vector_to_array(col("probability"))[1], 6)
        scored = model.transform(examples).withColumn("score", probability)
        validation_ranks = _first_picks(
            _rank_results(scored.filter(col("fold") == _VALIDATION), "learned")
        )
        gain = F.expr("1 / learned - 1 / fixed")
        if validation_ranks.agg(
            F.sum(gain) > _CONFIDENCE * stddev(gain) * sqrt(count(gain))
        ).first()[0]:
            return _rank_results(scored, "learned")
    return _rank_results(labelled.withColumn("score", 1 / col("position")), "fixed")


def reciprocal_ranks(ranking: DataFrame) -> DataFrame:
    """Return the chosen order and the first pick's mean reciprocal rank on the holdout fold."""
    chosen_order = ranking.agg(coalesce(F.max("chosen_order"), lit("fixed"))).first()[0]
    return _first_picks(ranking.filter("held_out")).selectExpr(
        "count(*) AS searches",
        "avg(1 / fixed) AS fixed_mrr",
        "avg(1 / learned) AS learned_mrr",
        f"'{chosen_order}' AS chosen_order",
    )


def _rank_results(scored: DataFrame, order_name: str) -> DataFrame:
    return scored.select(
        "search_id",
        "position",
        "searched_concept_id",
        "std_concept_id",
        "picked",
        (col("fold") == _HELD_OUT).alias("held_out"),
        "score",
        row_number_in(["search_id"], [desc("score"), "position"]).alias(
            "learned_position"
        ),
        lit(order_name).alias("chosen_order"),
    )


def _first_picks(ranking: DataFrame) -> DataFrame:
    min_positions = F.min("position").alias("fixed"), F.min("learned_position").alias(
        "learned"
    )
    return ranking.filter("picked").groupBy("search_id").agg(*min_positions)


def _flag_picks(
    results: DataFrame, cart_adds: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Flag results added to the cart within the attribution window, via a time-bucket equi-join.

    Buckets are as wide as the window, so a result is picked if the last add in the search's bucket
    is at or after the search, or the first add in the next bucket is still within the window.
    """
    bucketed_adds = (
        cart_adds.selectExpr(*join_keys, "acted_at", "explode(array(0, 1)) AS ahead")
        .groupBy(
            *join_keys,
            (time_bucket("acted_at", _ATTRIBUTION_WINDOW) - col("ahead")).alias("slot"),
        )
        .agg(
            F.expr("max(if(ahead = 0, acted_at, NULL)) AS last_in_slot"),
            F.expr("min(if(ahead = 1, acted_at, NULL)) AS first_in_next"),
        )
    )
    picked_condition = f"""coalesce(
        last_in_slot >= searched_at
        OR first_in_next <= searched_at + {_ATTRIBUTION_WINDOW}, false)"""
    return (
        results.withColumn("slot", time_bucket("searched_at", _ATTRIBUTION_WINDOW))
        .join(materialize(bucketed_adds), [*join_keys, "slot"], "left")
        .withColumn("picked", F.expr(picked_condition))
    )


def _fit_model(training: DataFrame) -> LogisticRegressionModel:
    """Fit the model, then save and reload it to drop its training summary.

    The summary references the SparkSession, which cannot be serialized into a task once the
    session has observed any metrics.
    """
    path = scratch_folder(training.sparkSession, "model").path
    LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(training).save(path)
    return LogisticRegressionModel.load(path)
