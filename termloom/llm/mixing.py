"""Mix sources to target weights using capped water-filling.

The budget is allocated to sources by weight. A source whose allocation exceeds the epoch limit is
capped, and the excess is redistributed until all allocations are feasible. Each source then repeats
all its documents once per full epoch, and adds a seeded sample for the fractional epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from termloom.llm.sampling import uniform
from termloom.llm.texts import word_count
from termloom.operators.skew import lookup_join, number_rows_distributed, number_rows
from termloom.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """Mixing config: a budget of ``epochs`` times the corpus size, up to ``max_epochs`` per source.

    ``weights`` is either a mapping by source name, where omitted sources have weight 0, or a
    sequence assigned round-robin in code point order. Null counts as a source and sorts last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    epochs: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.epochs, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and no weight or epoch may be negative"
            )


def plan_mix(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Compute the number of copies of each row. ``size`` defaults to the word count of ``text``.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (size times
    copies), ``copies`` and ``source``. A source's total ``taken`` is within half a document of its
    target, provided that rows with the same id have the same size.

    Null text has size 0, and rows of size 0 are included for full epochs only. A source of size 0
    has target 0. If the budget exceeds the combined caps, all weighted sources are capped. Duplicate
    rows and null ids are sampled individually. Other columns are ignored, and empty input returns
    no rows.
    """
    size = word_count("text") if size is None else size
    doc_sizes = materialize(docs.select("doc_id", "source", size.alias("size")))
    plan = _compute_copies(doc_sizes, mixture, col("size")).withColumn(
        "taken", expr("size * copies")
    )
    return plan.select(
        "row.doc_id", "size", "source_size", "target", "taken", "copies", "row.source"
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    plan = _compute_copies(docs, mixture, word_count("text") if size is None else size)
    return plan.selectExpr("row", "explode(array_repeat(0, copies))").select("row.*")


def _compute_copies(docs: DataFrame, mixture: Mixture, size: Column) -> DataFrame:
    """Compute ``copies`` per ``row``: one per full epoch, plus one if below the sampling cutoff."""
    rows = docs.select(
        struct("*").alias("row"),
        expr("coalesce('0' || source, '1') AS key"),
        greatest(size, lit(0)).cast("bigint").alias("size"),
        uniform(mixture.seed, "doc_id").alias("draw"),
    )
    draws = materialize(rows.drop("row"))
    targets = materialize(_compute_source_targets(draws, mixture))
    plan = materialize(
        targets.join(_find_sampling_cutoffs(draws, targets), "key", "left")
    )
    rows = lookup_join(rows, plan, ["key"])

    # Rows with the same id get the same random draw, so break ties at the cutoff by row number.
    at_cutoff = expr("draw <=> cut AND size > 0")
    tied = number_rows(
        rows.filter(at_cutoff), ["key"], ["size", xxhash64(to_json("row"))]
    )
    tied = tied.withColumn("extra", expr("position <= taken_at_cut")).drop("position")
    untied = rows.filter(~at_cutoff).withColumn(
        "extra", expr("draw < cut AND size > 0")
    )
    return untied.unionByName(tied).withColumn(
        "copies", expr("whole + if(extra, 1, 0)")
    )


def _compute_source_targets(draws: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``target`` size, split into ``whole`` epochs and a ``wanted`` remainder."""
    sources = materialize(
        draws.groupBy("key").agg(
            F.sum("size").alias("source_size"),
            ceil(sqrt(count("*"))).alias("slices"),
        )
    )
    sources = _with_weights(sources, mixture.weights).withColumn(
        "cap", col("source_size") * float(mixture.max_epochs)
    )
    target = least(col("weight") * _solve_budget_scale(sources, mixture.epochs), "cap")
    return sources.withColumn("target", target).selectExpr(
        "key",
        "source_size",
        "slices",
        "target",
        "int(floor(target / greatest(source_size, 1))) AS whole",
        "target - whole * source_size AS wanted",
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = lit(["1" if name is None else f"0{name}" for name in weights])
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn("weight", coalesce(weight_map[col("key")], lit(0.0)))
    weight_index = (col("position") - 1) % len(weights)
    numbered = number_rows_distributed(sources, [], ["key"])
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _solve_budget_scale(sources: DataFrame, epochs: float) -> float:
    """Solve for the size per unit of weight at which the capped targets sum to the budget."""
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * scale >= col("cap")
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return scale
        scale = (epochs * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _find_sampling_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the draw at which each source's cumulative size, ordered by draw, reaches ``wanted``.

    Draws are bucketed and the bucket totals searched first, so only one bucket per source is
    sorted. Both steps then handle about the square root of the source's row count.
    """
    bucketed = lookup_join(draws, targets, ["key"]).withColumn(
        "slice", expr("floor(draw * slices)")
    )
    cutoff_buckets = materialize(
        _find_cutoff_part(bucketed, "slice").select("key", "slice", "wanted")
    )
    candidates = lookup_join(bucketed.drop("wanted"), cutoff_buckets, ["key", "slice"])
    return _find_cutoff_part(candidates, "draw").selectExpr(
        "key", "draw AS cut", "round(wanted * members / amount) AS taken_at_cut"
    )


def _find_cutoff_part(df: DataFrame, group_col: str) -> DataFrame:
    """Find the group where each source's cumulative size exceeds ``wanted``.

    In the result, ``wanted`` is the size still to be sampled from that group.
    """
    preceding_size = F.sum("amount").over(
        Window.partitionBy("key").orderBy(group_col)
    ) - col("amount")
    return (
        df.filter("size > 0")
        .groupBy("key", group_col, "wanted")
        .agg(F.sum("size").alias("amount"), count("*").alias("members"))
        .withColumn("wanted", col("wanted") - preceding_size)
        .filter("wanted >= 0 AND wanted < amount")
    )
