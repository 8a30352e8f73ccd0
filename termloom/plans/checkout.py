"""Jobs that build and save code sets from cart edits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, xxhash64

from termloom.functions.checks import first_matching_label
from termloom.operators import accounts, carts, codesets, refine, saved_sets
from termloom.operators.requests import (
    HIERARCHICAL,
    to_requests,
    check_options,
    parse_refinements,
    request_digest,
)
from termloom.plans import store
from termloom.schemas import MAX_LENGTHS
from termloom.sources.catalog import Catalog
from termloom.sources.measures import row_count
from termloom.sources.scratch import materialize


def checkout_carts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build every cart and save it under a new id, owned by its last editor.

    Each cart uses the build type recommended for its domains. A previously saved cart keeps its id
    and is not saved again, unless its content has changed.
    """
    tables = Catalog.for_update(spark, data_dir, output_dir)
    cart_requests = carts.build_cart_requests(
        tables["user_actions"], tables.vocabulary()
    )
    return _checkout_requests(materialize(to_requests(cart_requests)), tables)


def checkout_cart(
    spark: SparkSession,
    data_dir: str,
    cart_id: int,
    output_dir: str,
    name: str | None = None,
    description: str | None = None,
    build_type: str | None = None,
    combo_filter: str = "ALL",
    vocabularies: Sequence[str] = (),
    attribute: str | None = None,
    excluded: Sequence[str] = (),
) -> DataFrame:
    """Build, refine and save one cart under a new id.

    ``attribute`` has the format NAME=VALUE. Each ``excluded`` code has the format VOCABULARY:CODE.
    """
    check_options(build_type or HIERARCHICAL, combo_filter)
    if len(name or "") > MAX_LENGTHS["code_set_name"]:
        raise ValueError(f"a name may have {MAX_LENGTHS['code_set_name']} characters")
    overrides = {
        "code_set_name": name,
        "description": description,
        "build_type": build_type,
    }
    overrides = {field: value for field, value in overrides.items() if value}
    overrides |= {
        "combo_filter": combo_filter,
        **parse_refinements(vocabularies, attribute, excluded),
    }

    tables = Catalog.for_update(spark, data_dir, output_dir)
    actions = tables["user_actions"].filter(col("cart_id") == cart_id)
    request = materialize(
        to_requests(
            carts.build_cart_requests(actions, tables.vocabulary()), **overrides
        )
    )
    if not row_count(request):
        raise LookupError(f"cart {cart_id} holds nothing")
    return _checkout_requests(request, tables)


def _checkout_requests(requests: DataFrame, tables: Catalog) -> DataFrame:
    """Build and save cart requests, using the cart id as ``set_id`` until an id is assigned."""
    vocabulary = tables.vocabulary()
    refined_sets = refine.refine_code_sets(
        codesets.build_all(requests, vocabulary), requests
    )
    member_arrays = saved_sets.build_member_arrays(refined_sets, requests, vocabulary)
    status_rules = {"empty": isnull("items"), "no_profile": ~col("known_user")}
    validated = materialize(
        accounts.flag_known_users(requests, tables["user_profiles"])
        .join(member_arrays.values.withColumnRenamed("id", "set_id"), "set_id", "left")
        .withColumn(
            "status", coalesce(first_matching_label(status_rules), "flaw", lit("saved"))
        )
        .withColumn("source", xxhash64("set_id", request_digest()))
    )
    existing_ids = (
        store.read_origins(tables).filter("origin = 'cart'").select("source", "id")
    )
    unsaved = validated.filter("status = 'saved'").join(
        existing_ids, "source", "left_anti"
    )
    new_ids = store.with_new_ids(
        tables, unsaved.select("set_id", "source"), "set_id"
    ).drop("set_id")
    with tables.commit() as commit:
        commit.append(
            store.SAVED, saved_sets.to_saved_sets(validated.join(new_ids, "source"))
        )
        commit.append(
            store.ORIGINS, new_ids.selectExpr("id", "'cart' AS origin", "source")
        )
        store.export_oversized_sets(commit, "oversized_carts", member_arrays)
    return validated.join(
        existing_ids.unionByName(new_ids), "source", "left"
    ).selectExpr(
        "set_id AS cart_id",
        "user_id",
        "requested_at",
        "build_type",
        "status",
        "if(status = 'saved', id, NULL) AS id",
        "int(coalesce(items, 0)) AS total_concepts",
        "if(status = 'saved', text, NULL) AS concepts",
    )
