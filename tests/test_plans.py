"""What the physical plans must and must not contain."""

import re
from concurrent.futures import ThreadPoolExecutor

from termloom import Catalog
from termloom.jobs import whole_table_jobs
from termloom.operators.search import run_queries, get_concept_searches
from termloom.plans import accounts, codesets, hierarchy, saved_sets, search
from tests.builders import concept, count_jobs, plan_of


def test_all_jobs_run_on_empty_tables_without_pairing_all_rows(spark, tables, written):
    folder, plans = tables(), []

    def run(job):
        result = job(spark, folder)
        plans.append(plan_of(result))
        return job.__name__, len(result.collect())

    with ThreadPoolExecutor(5) as pool:
        counts = {
            name: rows
            for name, rows in pool.map(run, whole_table_jobs().values())
            if rows
        }
    assert counts == {"import_vocabulary": 3, "audit_tables": 18}
    plans += map(plan_of, written)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_filters_and_columns_reach_the_scans(spark, data_root):
    folder = str(data_root / "sf0.001")
    plan = plan_of(search.find_concepts(spark, folder, "itis", "condition"))
    assert (
        "EqualTo(domain_id,Condition)" in plan
        and "EqualTo(relationship_id,Maps to)" in plan
    )
    assert "valid_start_date" not in plan
    assert not re.search(
        r"\bconcepts\b", plan_of(saved_sets.list_code_sets(spark, folder))
    )


def test_a_single_hierarchy_reads_only_its_rows_of_the_closure(splitting_spark, tables):
    plan = plan_of(
        hierarchy.concept_hierarchy(splitting_spark, tables(concept=[concept(7)]), 7)
    )
    assert (
        "EqualTo(ancestor_concept_id,7)" in plan
        and "EqualTo(descendant_concept_id,7)" in plan
    )


def test_top_rows_are_cut_before_the_shuffle(spark, data_root):
    folder = str(data_root / "sf0.001")
    catalog = Catalog(spark, folder)
    answers = run_queries(
        get_concept_searches(catalog["search_log"]), catalog.vocabulary()
    )
    assert "1000, Partial" in plan_of(answers)
    assert "10, Partial" in plan_of(accounts.recent_searches(spark, folder))


def test_search_hits_are_ranked_without_their_texts(spark, data_root):
    plan = plan_of(
        search.find_concepts(spark, str(data_root / "sf0.001"), "itis", "condition")
    )
    # The cut by best tier is the one that sees all hits.
    ranked = re.findall(r"WindowGroupLimit\nInput \[\d+\]: (.*best_tier.*)", plan)
    assert ranked and not re.search(
        "_name|vocabulary|class|searched_term", "".join(ranked)
    )


def test_the_plan_of_a_build_does_not_grow_with_its_roots(spark, data_root):
    def joins(roots):
        built = codesets.build_code_set(spark, str(data_root / "sf0.001"), roots)
        return plan_of(built).count("Join")

    assert joins([1]) == joins(range(1, 50))


def test_a_build_of_five_roots_takes_few_jobs_and_meets_the_closure_once(
    spark, data_root, written
):
    folder = str(data_root / "sf0.01")
    sizes = (
        Catalog(spark, folder)["concept_ancestor"]
        .groupBy("ancestor_concept_id")
        .count()
    )
    roots = [root for root, _ in sizes.orderBy("count", ascending=False).take(5)]
    assert (
        count_jobs(
            spark, lambda: codesets.build_code_set(spark, folder, roots).collect()
        )
        <= 25
    )
    assert sum("min_levels_of_separation" in plan_of(table) for table in written) == 1
