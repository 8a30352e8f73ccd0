"""Recommend missing members for saved code sets based on similar sets.

Sets are assigned to MinHash buckets, where greater overlap makes collisions more likely. Each
bucket ranks concepts by how many of its sets contain them, and votes are summed over a set's
buckets. This weights neighbours by similarity without pairwise comparison of sets or concepts.

Tables with one row per set or member use sort-merge joins. Their ids compress so well, and explode
into so many rows, that Spark would otherwise broadcast them even when they are far too large.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from termloom.operators.members import get_concept_id_lists
from termloom.operators.skew import number_rows, top_n_per_group
from termloom.sources.scratch import materialize

# Hold out one member from every fifth sufficiently large set to evaluate the recommendations.
_HOLDOUT_CONDITION = "size(concept_ids) >= 5 AND id % 5 = 0"

# One hash makes a wide bucket of loosely related sets, two make a narrow one of close neighbours.
_HASHES_PER_BUCKET = (1, 1, 1, 1, 2, 2, 2, 2)


def split_memberships(saved_sets: DataFrame) -> DataFrame:
    """Split each set into its ``visible`` members and, for holdout sets, one ``hidden`` member."""
    sets = get_concept_id_lists(saved_sets).selectExpr(
        "*", f"if({_HOLDOUT_CONDITION}, array_max(concept_ids), NULL) AS hidden"
    )
    visible_expr = "array_except(concept_ids, array(hidden)) AS visible"
    return materialize(sets.selectExpr("id", "hidden", visible_expr)).filter(
        "size(visible) > 0"
    )


def recommend_members(sets: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top-voted missing concepts for each set from :func:`split_memberships`.

    Scans each set's bucket rankings to increasing depth and totals the votes of each candidate,
    until no unseen concept can enter the top ``limit``. The result is the same as a full scan.
    """
    set_buckets, votes = bucket_votes(sets)
    votes = votes.hint("merge")
    existing_members = materialize(
        sets.selectExpr("id", "explode(visible) AS concept_id")
    ).hint("merge")
    ranking_lengths = votes.groupBy("bucket").agg(F.max("position").alias("length"))
    shared_buckets = materialize(
        set_buckets.join(materialize(ranking_lengths).hint("merge"), "bucket")
    )
    active_buckets = shared_buckets.withColumn("depth", col("size") + limit)
    results = []
    while not results or not active_buckets.isEmpty():
        top_candidates = materialize(
            _top_candidates_at_depth(active_buckets, votes, existing_members, limit)
        )
        unseen_bounds = (
            active_buckets.join(votes, "bucket")
            .filter("position = depth + 1")
            .groupBy("id")
            .agg(
                F.sum("vote").alias("most_votes"),
                F.max("concept_id").alias("least_tying_id"),
            )
        )
        may_be_outranked = (
            "votes < most_votes OR (votes = most_votes AND concept_id > least_tying_id)"
        )
        cutoffs = top_candidates.filter(col("rank") == limit).hint("merge")
        unresolved_sets = materialize(
            unseen_bounds.join(cutoffs, "id", "left").filter(
                f"rank IS NULL OR {may_be_outranked}"
            )
        )
        unresolved_sets = unresolved_sets.hint("merge")
        results.append(top_candidates.join(unresolved_sets, "id", "left_anti"))
        active_buckets = active_buckets.join(
            unresolved_sets, "id", "left_semi"
        ).withColumn("depth", 8 * col("depth"))
        active_buckets = materialize(active_buckets)
        active_keys = active_buckets.select("bucket").distinct().hint("merge")
        votes = materialize(votes.join(active_keys, "bucket", "left_semi")).hint(
            "merge"
        )
    score_expr = f"votes / {1e6 * len(_HASHES_PER_BUCKET)}D AS score"
    recommendations = reduce(DataFrame.union, results).join(sets.hint("merge"), "id")
    return recommendations.selectExpr(
        "id", "rank", "concept_id", score_expr, "hidden IS NOT NULL AS held_out"
    )


def bucket_votes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each set's bucket assignments and each shared bucket's concepts ranked by ``vote``."""

    def build_bucket_key_sql(band: int, num_hashes: int) -> str:
        min_hashes = (
            f"array_min(transform(visible, id -> xxhash64({band}, {seed}, id)))"
            for seed in range(num_hashes)
        )
        return f"xxhash64({', '.join(min_hashes)})"

    bucket_keys = ", ".join(
        build_bucket_key_sql(*band_spec) for band_spec in enumerate(_HASHES_PER_BUCKET)
    )
    set_buckets = sets.selectExpr("*", f"explode(array({bucket_keys})) AS bucket")
    bucket_concepts = set_buckets.selectExpr("bucket", "explode(visible) AS concept_id")
    ranking = number_rows(
        bucket_concepts.groupBy("bucket", "concept_id").count(),
        ["bucket"],
        [desc("count"), "concept_id"],
    )
    bucket_sizes = (
        set_buckets.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    # Use integer votes so that sums do not depend on aggregation order.
    votes = ranking.join(materialize(bucket_sizes).hint("merge"), "bucket").selectExpr(
        "bucket", "position", "concept_id", "count * 1000000 DIV crowd AS vote"
    )
    assignments = set_buckets.selectExpr(
        "id", "bucket", "bigint(size(visible)) AS size"
    )
    return materialize(assignments), materialize(votes)


def hit_rate(recommendations: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the fraction of held-out members recommended, among those visible in another set."""
    visible_concepts = sets.selectExpr("explode(visible) AS concept_id").distinct()
    return (
        sets.selectExpr("id", "hidden AS concept_id")
        .join(materialize(visible_concepts).hint("merge"), "concept_id", "left_semi")
        .join(recommendations.hint("merge"), ["id", "concept_id"], "left")
        .selectExpr("rank IS NOT NULL AS hit")
        .selectExpr(
            "count(*) AS held_out", "count_if(hit) AS hits", "avg(int(hit)) AS hit_rate"
        )
    )


def _top_candidates_at_depth(
    active_buckets: DataFrame, votes: DataFrame, existing_members: DataFrame, limit: int
) -> DataFrame:
    """Return each set's top candidates within ``depth``, ranked by votes from all its buckets."""
    candidates = (
        active_buckets.selectExpr(
            "id", "bucket", "explode(sequence(1, least(depth, length))) AS position"
        )
        .join(votes, ["bucket", "position"])
        .select("id", "concept_id")
        .distinct()
        .join(existing_members, ["id", "concept_id"], "left_anti")
    )
    vote_totals = (
        candidates.join(active_buckets.hint("merge"), "id")
        .join(votes, ["bucket", "concept_id"])
        .groupBy("id", "concept_id")
        .agg(F.sum("vote").alias("votes"))
    )
    return top_n_per_group(
        vote_totals, ["id"], [desc("votes"), "concept_id"], limit, "rank"
    )
