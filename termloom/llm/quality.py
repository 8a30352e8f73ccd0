"""Text quality classifier: an additive model over text features, trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, when

from termloom.llm import arrays
from termloom.llm.additive_model import AdditiveModel, fit_additive_model
from termloom.llm.sampling import sample_at_most, uniform
from termloom.llm.text_features import feature_names, text_features
from termloom.llm.texts import map_texts
from termloom.operators.skew import lookup_join, repartition_across_cores
from termloom.sources.scratch import materialize


@dataclass(frozen=True)
class QualityModel:
    """Classifier that scores a corpus in one pass using a few kilobytes of lookup tables."""

    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability of high quality from the full text only. Null counts as empty."""
        model = self.model
        return map_texts(
            text,
            lambda block: pa.array(model.probabilities(_feature_matrix(block))),
            "DOUBLE",
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep rows whose ``text`` scores >= ``threshold``, preserving columns and duplicates."""
        rows = repartition_across_cores(docs).select(struct("*").alias("row"), "text")
        passing_rows = when(self.score("text") >= threshold, array("row"))
        return rows.select(inline(passing_rows))

    def influences(self) -> dict[tuple[str, ...], float]:
        """Return the range of the log-odds contribution of each feature and feature pair."""
        names = feature_names()
        return {
            tuple(names[feature] for feature in term.features): float(
                np.ptp(term.table)
            )
            for term in self.model.terms
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    num_interactions: int = 8,
) -> QualityModel:
    """Fit a model of ``quality`` (0 or 1) on the ``text`` of up to ``max_examples`` labelled docs.

    Labels with a null id, an invalid value or no matching document are ignored. Labels and rows
    are deduplicated, and an id with conflicting labels gets a label of 0.5. Other columns are
    ignored. With no training examples, every text scores 0.5.
    """
    doc_labels = materialize(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(((F.min("quality") + F.max("quality")) / 2).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = materialize(
        sample_at_most(doc_labels, max_examples, uniform(0, "doc_id"))
    )

    def extract_features(block: pa.Array) -> pa.Array:
        matrix = _feature_matrix(block)
        return arrays.to_list_array(
            matrix.ravel(), np.full(len(matrix), matrix.shape[1])
        )

    examples = (
        repartition_across_cores(
            lookup_join(docs.select("doc_id", "text"), sampled_labels, ["doc_id"])
        )
        .select(
            "doc_id",
            "label",
            map_texts("text", extract_features, "ARRAY<DOUBLE>").alias("values"),
        )
        .distinct()
        .orderBy(uniform(0, "doc_id", "values"))
        .limit(max_examples)
        .toArrow()
    )
    features = arrays.from_list_array(examples["values"])[0].reshape(
        -1, len(feature_names())
    )
    return QualityModel(
        fit_additive_model(features, examples["label"].to_numpy(), num_interactions)
    )


def _feature_matrix(block: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(block).values()))
