"""The OMOP vocabulary tables together with the policy that scopes them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from termloom.functions.scope import is_valid
from termloom.policy import Policy
from termloom.sources.layouts import MIRRORS

MAPS_TO = "Maps to"
IS_A = "Is a"
REPLACED_BY = "Concept replaced by"
HAS_DOSE_FORM = "RxNorm has dose form"


class InvertedIndex(NamedTuple):
    """An index from search term substrings to candidate concepts."""

    words: DataFrame
    """Maps each ``word`` to every ``concept_id`` that contains it."""
    pieces: DataFrame
    """Maps each substring (``piece``) to every ``word`` containing it and its ``rows`` count."""


class CachedExpansions(NamedTuple):
    """Root concept expansions cached by an earlier build."""

    roots: DataFrame
    """Each root and combination filter that was expanded, whether or not it has children."""
    children: DataFrame
    """The children of those roots, with their concept details."""


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary tables by name, from a :class:`Catalog` or a plain dict of DataFrames.

    Tables are looked up lazily. ``concept_attribute`` is optional, as are the mirrors of the
    ancestor and relationship tables, the search indexes (``stored_postings``) and the
    build cache (``stored_expansions``).
    """

    tables: Mapping[str, DataFrame]
    policy: Policy = field(default_factory=Policy)
    stored_postings: Callable[[str], InvertedIndex | None] = field(
        default_factory=lambda: {}.get
    )
    stored_expansions: Callable[[], CachedExpansions | None] = field(
        default=lambda: None
    )

    @property
    def concept(self) -> DataFrame:
        return self.tables["concept"]

    @property
    def ancestor(self) -> DataFrame:
        return self.tables["concept_ancestor"]

    @property
    def relationship(self) -> DataFrame:
        return self.tables["concept_relationship"]

    @property
    def attribute(self) -> DataFrame:
        if "concept_attribute" in self.tables:
            return self.tables["concept_attribute"]
        return self.concept.limit(0).selectExpr(
            "concept_id", "string(NULL) AS concept_attribute", "string(NULL) AS value"
        )

    def closure(
        self, ancestor: str, descendant: str, upward: bool = False
    ) -> DataFrame:
        """Return aliased ancestor and descendant ids with their minimum distance in ``steps``.

        Set ``upward`` when joining on the descendant to prefer the mirror bucketed by that key.
        """
        return self._from_either_end("concept_ancestor", upward).selectExpr(
            f"ancestor_concept_id AS {ancestor}",
            f"descendant_concept_id AS {descendant}",
            "min_levels_of_separation AS steps",
        )

    def edges(
        self,
        relationship_id: str,
        source: str,
        target: str,
        valid_only: bool = False,
        backward: bool = False,
    ) -> DataFrame:
        """Return source and target ids for one edge type. Set ``backward`` to join on target."""
        relationship = self._from_either_end("concept_relationship", backward)
        edges = relationship.filter(relationship["relationship_id"] == relationship_id)
        if valid_only:
            edges = edges.filter(is_valid())
        return edges.selectExpr(
            f"concept_id_1 AS {source}", f"concept_id_2 AS {target}"
        )

    def _from_either_end(self, name: str, use_mirror: bool) -> DataFrame:
        return self.tables[
            MIRRORS[name] if use_mirror and MIRRORS[name] in self.tables else name
        ]
