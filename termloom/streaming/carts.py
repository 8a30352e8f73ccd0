"""Maintain cart state from a stream of edits."""

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming.state import GroupState

from termloom.functions.times import time_bucket_start, time_bucket
from termloom.operators import carts
from termloom.streaming.runner import Pace, Streams
from termloom.vocabulary import Vocabulary

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pass timestamps through Python as integers to avoid time zone conversion.
_TICK = "INTERVAL 1 MICROSECOND"
_ENTRY_COLUMNS = ("action", "tick", "action_id", "place", "concept_id", "edits")
_CART_SCHEMA = (
    "cart_id BIGINT, concept_ids ARRAY<BIGINT>, edits BIGINT, last_tick BIGINT"
)
_STATE_SCHEMA = """edits BIGINT, last_tick BIGINT, cleared ARRAY<BIGINT>,
    removals ARRAY<ARRAY<BIGINT>>, adds ARRAY<ARRAY<BIGINT>>"""


def stream_cart_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the ``carts`` table from edits that may be late or duplicated.

    A cart's state holds its latest clear, each concept's latest removal since then, and the adds
    still in effect. A late edit can affect only this state, so earlier edits are never reread.
    Each task pre-aggregates its edits the same way before they are shuffled by cart.
    """
    with Streams(spark, data_dir, output_dir, pace) as streams:
        edits = carts.parse_cart_edits(streams.read("user_actions")).dropDuplicates(
            ["action_id"]
        )
        entries = _explode_edits(edits, streams.source.vocabulary())
        updated_carts = (
            entries.mapInPandas(
                lambda batches: map(standing_entries, batches), entries.schema
            )
            .groupBy("cart_id")
            .applyInPandasWithState(
                _update_cart_state, _CART_SCHEMA, _STATE_SCHEMA, "update", "NoTimeout"
            )
            .withColumn("last_edit_at", time_bucket_start("last_tick", _TICK))
        )
        streams.upsert("carts", updated_carts.drop("last_tick"), ["cart_id"])
    return streams.output["carts"]


def standing_entries(entries: pd.DataFrame) -> pd.DataFrame:
    """Drop superseded entries and store each cart's total ``edits`` on its last entry."""
    entries = entries.sort_values(["tick", "action_id"], ignore_index=True)
    row_index = entries.index.to_series()
    cart_ids = entries["cart_id"]
    has_concept = entries["place"] > 0
    action = entries["action"]
    clear_indices = row_index.where(action == "cart_clear", -1)
    removal_indices = row_index.where(has_concept & (action == "cart_remove"), -1)
    last_clear = clear_indices.groupby(cart_ids).transform("max")
    last_removal = removal_indices.groupby([cart_ids, entries["concept_id"]]).transform(
        "max"
    )
    is_last = row_index == row_index.groupby(cart_ids).transform("max")
    is_active = has_concept & (row_index > last_clear) & (row_index >= last_removal)
    with_counts = entries.assign(
        edits=entries["edits"].groupby(cart_ids).transform("sum") * is_last
    )
    return with_counts[is_active | (row_index == last_clear) | is_last]


def _explode_edits(edits: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode each edit into a header row (``place`` 0) and one row per known concept it lists."""
    known_concepts = vocabulary.concept.selectExpr("concept_id", "true AS known")
    # Header rows use the action id as a placeholder join key to avoid skew on a single value.
    ids_expr = "array_prepend(coalesce(concept_ids, array()), action_id)"
    return (
        edits.withColumn("tick", time_bucket("acted_at", _TICK))
        .selectExpr("*", f"posexplode({ids_expr}) AS (place, concept_id)")
        .join(known_concepts, "concept_id", "left")
        .where("place = 0 OR known")
        .withColumn("edits", expr("bigint(place = 0)"))
        .select("cart_id", *_ENTRY_COLUMNS)
    )


def _update_cart_state(
    key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge unordered entries into a cart's state, using ``[tick, action_id]`` as the sort key."""
    edit_count, last_tick, last_clear, removals, adds = state.getOption or (
        0,
        -(2**63),
        [],
        [],
        [],
    )
    last_removals = {concept_id: sort_key for concept_id, *sort_key in removals}
    for batch in batches:
        columns = (batch[name].tolist() for name in _ENTRY_COLUMNS)
        for action, *sort_key, position, concept_id, entry_edits in zip(*columns):
            edit_count = edit_count + entry_edits
            last_tick = max(last_tick, sort_key[0])
            if action == "cart_clear":
                last_clear = max(last_clear, sort_key)
            elif position and action == "cart_remove":
                last_removals[concept_id] = max(
                    last_removals.get(concept_id, []), sort_key
                )
            elif position:
                adds.append([*sort_key, position, concept_id])
        last_removals = {
            concept_id: sort_key
            for concept_id, sort_key in last_removals.items()
            if sort_key > last_clear
        }
        adds = sorted(
            add for add in adds if add[:2] > last_removals.get(add[-1], last_clear)
        )

    removals = [
        [concept_id, *sort_key] for concept_id, sort_key in last_removals.items()
    ]
    state.update((edit_count, last_tick, last_clear, removals, adds))
    # Keep only each concept's earliest active add, preserving duplicates within that add.
    first_adds = {}
    items = [
        concept_id
        for *sort_key, _, concept_id in adds
        if first_adds.setdefault(concept_id, sort_key) == sort_key
    ]
    cart = {
        "cart_id": key[0],
        "concept_ids": items,
        "edits": edit_count,
        "last_tick": last_tick,
    }
    yield pd.DataFrame([cart])
