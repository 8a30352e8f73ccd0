"""Set similarity join that matches each saved code set to a near-duplicate from another user.

Candidate pairs come from prefix filtering: with members sorted by ascending frequency, two similar
sets must share a prefix member (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008), so those members are the join keys. Small member bitmaps then prune most pairs
inside the join, before they are shuffled (Sandes et al., "Bitmap Filter", 2020). Neither filter
produces false negatives.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from termloom.operators.members import get_concept_id_lists
from termloom.operators.skew import group_sizes, row_number_in, salted_join
from termloom.sources.scratch import materialize

# Approximate number of candidate sets per member in the first round, and the factor by which it
# grows in each later round.
_FIRST_WAVE = 64
_ROUND_GROWTH_FACTOR = 16

_BITMAP_WORDS = range(4)


def find_similar_sets(saved_sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return one match per set with a Jaccard similarity of at least ``threshold``, if any exists.

    Only one match is needed, which avoids an all-pairs comparison of large near-duplicate clusters.
    Candidates are compared in rounds of increasing size, and matched sets leave the probe side.
    The last round covers all remaining candidates, so none is missed. Exact duplicates are
    deduplicated before the join.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    hashed_sets = materialize(
        get_concept_id_lists(saved_sets, "user_id")
        .selectExpr(
            "id", "lower(user_id) AS owner", "sort_array(concept_ids) AS members"
        )
        .selectExpr(
            "*",
            "bigint(size(members)) AS size",
            "sha2(string(members), 256) AS content",
        )
    ).filter("size > 0")
    distinct_sets = materialize(
        hashed_sets.groupBy("content", "owner").agg(F.min("id").alias("id"))
    )
    prefixes = materialize(
        _build_prefixes(
            hashed_sets.join(_select_representatives(distinct_sets), "id"), min_jaccard
        )
    )

    probes, round_matches = prefixes.drop("wave"), []
    candidates = prefixes.toDF(
        "member", *(f"similar_{column}" for column in prefixes.columns[1:])
    )
    for round_index in range(1 + (prefixes.agg(F.max("wave")).first()[0] or 0)):
        pairs = salted_join(
            probes, candidates.filter(col("similar_wave") == round_index), ["member"]
        )
        round_matches.append(
            materialize(_select_best_matches(pairs, hashed_sets, min_jaccard))
        )
        probes = probes.join(round_matches[-1], "id", "left_anti")

    matches = distinct_sets.join(reduce(DataFrame.union, round_matches), "id").drop(
        "id"
    )
    return hashed_sets.join(materialize(matches), ["content", "owner"]).select(
        "id", "similar_id", "shared", "jaccard"
    )


def _select_representatives(distinct_sets: DataFrame) -> DataFrame:
    """Flag at most two owners' copies of each identical set as candidates.

    Two are enough, because at least one of them differs from the owner of any probe set.
    """
    owner_bounds = distinct_sets.groupBy("content").agg(
        array(F.min("owner"), F.max("owner")).alias("ends")
    )
    return distinct_sets.join(materialize(owner_bounds), "content").selectExpr(
        "id", "array_contains(ends, owner) AS offered"
    )


def _build_prefixes(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return each set's least frequent members with their suffix length and candidate round."""
    members = sets.selectExpr(
        "id", "owner", "size", "offered", "explode(members) AS member"
    )
    approx_rank = "(pmod(xxhash64(id), 1e9) + 1) / 1e9 * count"
    round_expr = (
        f"greatest(0, ceil(log({_ROUND_GROWTH_FACTOR}, {approx_rank} / {_FIRST_WAVE})))"
    )
    # A set's members are exploded from a single stored value, so the window fits in one task.
    suffix_length = col("size") - row_number_in(["id"], ["count", "member"]) + 1
    return (
        members.join(materialize(members.groupBy("member").count()), "member")
        .select("*", suffix_length.alias("rest"), *map(_bitmap_word, _BITMAP_WORDS))
        .filter(f"rest * {min_jaccard.denominator} >= size * {min_jaccard.numerator}")
        .withColumn("wave", expr(f"if(offered, {round_expr}, NULL)"))
        .drop("offered", "count")
    )


def _bitmap_word(word: int) -> Column:
    """Compute one 64-bit word of a set's XOR bitmap.

    Each member flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bit_index = f"pmod(hash(member), {64 * len(_BITMAP_WORDS)})"
    bit_mask = f"if({bit_index} DIV 64 = {word}, shiftleft(1L, {bit_index} % 64), 0)"
    return expr(f"bit_xor({bit_mask}) OVER (PARTITION BY id) AS bits_{word}")


def _select_best_matches(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Prune pairs by their overlap upper bound, verify the rest and keep each set's best match."""

    def meets_threshold(overlap: str) -> str:
        numerator = min_jaccard.numerator
        denominator = min_jaccard.denominator
        return f"{overlap} * {numerator + denominator} >= both_sizes * {numerator}"

    hamming_distance = " + ".join(
        f"bit_count(bits_{n} ^ similar_bits_{n})" for n in _BITMAP_WORDS
    )
    max_overlap = (
        f"least(rest, similar_rest, (both_sizes - ({hamming_distance})) DIV 2)"
    )
    jaccard = "shared / (both_sizes - shared) AS jaccard"
    candidate_pairs = materialize(
        pairs.withColumn("both_sizes", expr("size + similar_size"))
        .filter(f"{meets_threshold(max_overlap)} AND owner != similar_owner")
        .select("id", "similar_id", "both_sizes")
        .distinct()
    )
    # A set's members are copied to every pair it occurs in, so salt the join to avoid skew.
    with_members = candidate_pairs
    for column_prefix in ("", "similar_"):
        member_lists = sets.selectExpr(
            f"id AS {column_prefix}id", f"members AS {column_prefix}members"
        )
        join_keys = [f"{column_prefix}id"]
        with_members = salted_join(
            with_members,
            member_lists,
            join_keys,
            left_sizes=group_sizes(candidate_pairs, join_keys),
        )
    return (
        with_members.selectExpr(
            "*", "bigint(size(array_intersect(members, similar_members))) AS shared"
        )
        .filter(meets_threshold("shared"))
        .groupBy("id")
        .agg(expr(f"max(struct({jaccard}, similar_id, shared)) AS best"))
        .select("id", "best.*")
    )
