"""Cart jobs and workflows that build and publish code sets from searches."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import carts, labs, search, workflows
from termloom.plans.labs import refine_lab
from termloom.sources.catalog import Catalog


def replay_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each cart's edits to compute its final ordered items."""
    catalog = Catalog(spark, data_dir)
    return carts.replay_carts(
        carts.get_distinct_cart_edits(catalog["user_actions"]), catalog.vocabulary()
    )


def search_cart_items(
    spark: SparkSession, data_dir: str, workflow: str = "hierarchical"
) -> DataFrame:
    """Convert all filtered results of each search to cart items for the given workflow."""
    if workflow not in carts.SEARCH_WORKFLOWS:
        raise ValueError(
            f"the workflow must be one of {', '.join(carts.SEARCH_WORKFLOWS)}"
        )
    catalog = Catalog(spark, data_dir)
    searches = search.get_concept_searches(catalog["search_log"], "filters")
    required_columns = [*search.FILTERED_COLUMNS, *carts.get_item_sources(workflow)]
    results = search.search_concepts(
        searches, catalog.vocabulary(), columns=required_columns
    )
    return carts.to_cart_items(
        search.refine_results(results), workflow, "search_id", "position"
    )


def hierarchy_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the hierarchy rows that users selected after a search to cart items."""
    catalog = Catalog(spark, data_dir)
    searches = search.get_concept_searches(
        catalog["search_log"].filter("cart_id IS NOT NULL"), "cart_id"
    )
    edits = carts.get_distinct_cart_edits(catalog["user_actions"])
    return workflows.get_hierarchy_cart_items(searches, edits, catalog.vocabulary())


def lab_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate each cart with the filtered tests of its lab searches, followed by their panels."""
    catalog = Catalog(spark, data_dir)
    search_carts = (
        catalog["search_log"].select("search_id", "cart_id").dropna().distinct()
    )
    results = refine_lab(spark, data_dir).join(search_carts, "search_id")
    return workflows.get_lab_cart_items(results, catalog.vocabulary())


def cart_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results of each search that are in the user's cart."""
    catalog = Catalog(spark, data_dir)
    vocabulary = catalog.vocabulary()
    log = catalog["search_log"].filter("kind = 'concept' AND cart_id IS NOT NULL")
    searches = search.get_concept_searches(log, "cart_id")
    id_columns = [
        carts.get_item_sources(workflow)[0] for workflow in carts.SEARCH_WORKFLOWS
    ]
    results = search.search_concepts(searches, vocabulary, columns=id_columns)
    items = carts.get_remaining_items(
        carts.get_distinct_cart_edits(catalog["user_actions"]), vocabulary
    )
    return carts.count_results_in_cart(
        log.select("search_id", "cart_id").distinct(), results, items
    )


def hierarchical_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a code set for each search by expanding the standard concept of its top result."""
    catalog = Catalog(spark, data_dir)
    searches = search.get_concept_searches(catalog["search_log"])
    code_sets = workflows.run_hierarchical_workflow(searches, catalog.vocabulary())
    return Catalog.for_output(spark, output_dir).publish("search_code_sets", code_sets)


def direct_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a code set for each cart from all filtered results of its searches."""
    catalog = Catalog(spark, data_dir)
    log = catalog["search_log"].filter("cart_id IS NOT NULL")
    searches = search.get_concept_searches(log, "cart_id", "filters")
    code_sets = workflows.run_direct_workflow(searches, catalog.vocabulary())
    return Catalog.for_output(spark, output_dir).publish("cart_code_sets", code_sets)


def labtest_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a code set for each lab search term from its tests and their panels."""
    catalog = Catalog(spark, data_dir)
    searches = labs.parse_lab_searches(catalog["search_log"])
    code_sets = workflows.run_labtest_workflow(searches, catalog.vocabulary())
    return Catalog.for_output(spark, output_dir).publish("lab_code_sets", code_sets)
