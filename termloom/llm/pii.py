"""Detect and redact PII using gradient boosting over candidate spans.

Strict patterns produce the *base* spans, which are always treated as PII:

- an e-mail address;
- an IPv4 address whose octets are at most 255;
- 12 to 19 digits, optionally separated by single spaces or dashes, that pass the Luhn check;
- a phone number that starts with a plus and has 9 to 15 digits.

Looser patterns generate additional candidates: obfuscated addresses, national phone numbers,
mistyped cards, IPv6, social security and bank account numbers, and secrets. Boosted trees score each
candidate on format and context features, and a calibrated threshold is applied per kind. The trees
compile to a SQL expression, so the corpus is processed in one pass using only built-in functions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_sort,
    col,
    concat,
    expr,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from termloom.llm import boosted_trees, spans
from termloom.llm.pii_candidates import KINDS, base_spans, candidate_spans
from termloom.llm.pii_examples import generate_synthetic_examples
from termloom.llm.sampling import sample_at_most, uniform
from termloom.operators.skew import repartition_across_cores
from termloom.sources.scratch import materialize

_CALIBRATION_SHARE = 0.25


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold for each kind."""

    trees: list[boosted_trees.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def accepted(self, candidates_col: str) -> Column:
        """Return the candidate spans that meet their threshold, with their ``probability``."""
        margin_sql = " + ".join(
            boosted_trees.tree_to_sql(tree, "one.features") for tree in self.trees
        )
        probability_sql = (
            f"1 / (1 + exp(-({self.slope!r}D * ({margin_sql}) + {self.intercept!r}D)))"
        )
        fields_sql = "one.start AS start, one.kind AS kind, one.end AS end"
        scored_span_sql = f"struct({fields_sql}, {probability_sql} AS probability)"
        scored = expr(f"transform({candidates_col}, one -> {scored_span_sql})")
        thresholds = lit([self.thresholds[kind] for kind in KINDS])
        return F.filter(
            scored, lambda span: span["probability"] >= thresholds[span["kind"]]
        )


def fit_span_model(
    annotated: DataFrame,
    max_candidates: int = 100_000,
    false_negative_cost: float = 2.0,
    trees: int = 40,
    depth: int = 5,
) -> SpanModel:
    """Train on texts whose PII is labelled in ``spans`` with ``kind``, ``start`` and ``end``.

    Samples at most ``max_candidates`` candidates. Those from a quarter of the texts are held out
    for calibration and threshold tuning, where a missed span costs ``false_negative_cost`` times as
    much as a false positive. If there are no candidates, the model adds nothing to the base spans.
    """
    candidate_span = struct(lit(list(KINDS))[col("kind")].alias("kind"), "start", "end")
    true_span_sql = (
        "struct(one.kind AS kind, int(one.start) AS start, int(one.end) AS end)"
    )
    candidates = materialize(
        annotated.select(
            expr(f"transform(spans, one -> {true_span_sql})").alias("truth"),
            uniform(0, "text").alias("draw"),
            inline(candidate_spans(col("text"))),
        ).withColumn("truth", array_contains("truth", candidate_span).eqNullSafe(True))
    )
    sample = sample_at_most(
        candidates, max_candidates, uniform(0, "draw", "start", "kind")
    )
    rows = sample.select("features", "truth", "kind", "draw").collect()
    if not rows:
        return SpanModel([0.0], 0.0, 0.0, dict.fromkeys(KINDS, 1.0))

    features, labels, kinds, draws = map(np.array, zip(*rows, strict=True))
    is_holdout = draws < _CALIBRATION_SHARE
    ensemble = boosted_trees.fit_trees(
        features[~is_holdout], labels[~is_holdout], trees, depth, rate=0.5
    )
    features, labels, kinds = (
        features[is_holdout],
        labels[is_holdout],
        kinds[is_holdout],
    )
    margins = sum(boosted_trees.predict_tree(tree, features) for tree in ensemble)
    slope, intercept = boosted_trees.fit_platt_scaling(margins, labels)
    probs = boosted_trees.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: boosted_trees.best_threshold(
            probs[kinds == i], labels[kinds == i], false_negative_cost
        )
        for i, kind in enumerate(KINDS)
    }
    return SpanModel(ensemble, slope, intercept, thresholds)


def fit_synthetic_span_model(docs: DataFrame, num_examples: int = 8000) -> SpanModel:
    """Train a model for an unlabelled corpus using :func:`generate_synthetic_examples`."""
    return fit_span_model(materialize(generate_synthetic_examples(docs, num_examples)))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and all PII ``spans`` in its ``text``, sorted by start and kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``
    and ``is_base``. All base spans are kept, even if they overlap. An accepted candidate is added
    unless another span contains it. For identical offsets, the more probable candidate is kept.

    Null or empty text has no spans. Duplicate rows and null ids each produce a row, other columns
    are ignored, and empty input returns no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "spans"
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share a placeholder. Texts without spans, including nulls, and all other
    columns are unchanged, except that ``n_chars``, if present, is recomputed for modified texts.
    """
    redacted = spans.replace(
        col("row.text"), col("spans"), lambda span: format_string("[%S]", span["kind"])
    )

    def update_row(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" not in docs.columns:
            return row
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        changed = text != col("row.text")
        return row.withField(
            "n_chars", when(changed, length).otherwise(col("row.n_chars"))
        )

    return _with_spans(docs, model).select(
        inline(transform(array(redacted), update_row))
    )


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    text = col("text")
    matches = repartition_across_cores(docs).select(
        struct("*").alias("row"),
        base_spans(text).alias("base"),
        candidate_spans(text).alias("candidates"),
    )

    def to_sort_key(span: Column, is_base: bool) -> Column:
        """Build a struct that sorts a span after all spans that contain it."""
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shortness"),
            lit(not is_base).alias("is_added"),
            (lit(0.0) if is_base else 1 - span["probability"]).alias("doubt"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def drop_contained_candidates(sorted_spans: Column) -> Column:
        return spans.let(
            spans.reaches(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: ~s["is_added"] | (s["end"] > max_ends[i])
            ),
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (1 - span["doubt"]).alias("probability"),
            (~span["is_added"]).alias("is_base"),
        )

    def compare_spans(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return when(start_diff != 0, start_diff).otherwise(left["kind"] - right["kind"])

    all_spans = concat(
        transform("base", lambda span: to_sort_key(span, True)),
        transform(model.accepted("candidates"), lambda span: to_sort_key(span, False)),
    )
    selected = array_sort(
        spans.let(sort_array(all_spans), drop_contained_candidates), compare_spans
    )
    return matches.select("row", transform(selected, to_output_span).alias("spans"))
