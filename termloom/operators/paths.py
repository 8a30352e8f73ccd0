"""Mapping path traversal for hierarchical code set builds.

A path goes from a root down the hierarchy to a descendant, then follows a 'Maps to' edge in
reverse to a code in the root's domain, called the *child*.
"""

import math

from pyspark.sql import DataFrame

from termloom.functions.scope import is_code_set_eligible
from termloom.operators.skew import salted_join
from termloom.sources.scratch import materialize
from termloom.vocabulary import MAPS_TO, Vocabulary

CHILD_COLUMNS = (
    "child_vocabulary_id",
    "child_code",
    "child_name",
    "child_concept_id",
    "concept_class_id",
)
ROOT = "root_concept_id"
DESCENDANT = "descendant_concept_id"


def to_children(concepts: DataFrame) -> DataFrame:
    """Project concepts to the code set's child columns, plus ``domain_id``."""
    return concepts.selectExpr(
        "vocabulary_id AS child_vocabulary_id",
        "concept_code AS child_code",
        "concept_name AS child_name",
        "concept_id AS child_concept_id",
        "concept_class_id",
        "domain_id",
    )


def get_mapped_codes(vocabulary: Vocabulary) -> DataFrame:
    """Pair each eligible child with the descendants it maps to (the second half of a path)."""
    children = to_children(
        vocabulary.concept.filter(is_code_set_eligible(vocabulary.policy))
    )
    edges = vocabulary.edges(MAPS_TO, "child_concept_id", DESCENDANT)
    return edges.join(children, "child_concept_id")


def resolve_roots(roots: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize the ``roots`` that exist in the vocabulary, adding their name and domain."""
    root_concepts = vocabulary.concept.selectExpr(
        f"concept_id AS {ROOT}", "concept_name AS root_concept_name", "domain_id"
    )
    return materialize(roots.join(root_concepts, ROOT))


def find_descendants(resolved_roots: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Join each row from :func:`resolve_roots` to its descendants (the first half of a path)."""
    return salted_join(
        resolved_roots, vocabulary.closure(ancestor=ROOT, descendant=DESCENDANT), [ROOT]
    )


def complete(
    descendants: DataFrame, codes: DataFrame, at_most: float = math.inf
) -> DataFrame:
    """Join the output of :func:`find_descendants` to ``codes``. Both must be materialized.

    If ``descendants`` has a ``combo`` filter column, drug paths must have the requested flag.
    ``at_most`` is a known upper bound on the number of paths through a single descendant.
    """
    paths = salted_join(descendants, codes, [DESCENDANT, "domain_id"], at_most=at_most)
    if "combo" in descendants.columns:
        return paths.filter(
            "domain_id != 'Drug' OR combo = 'ALL' OR combo = combinationyesno"
        )
    return paths


def follow(roots: DataFrame, codes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return all full mapping paths from ``roots`` to ``codes``."""
    return complete(
        materialize(find_descendants(resolve_roots(roots, vocabulary), vocabulary)),
        codes,
    )
