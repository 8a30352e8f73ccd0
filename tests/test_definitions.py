"""Validate every job that has an exact result against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termloom.definitions import has_definition
from termloom.jobs import all_jobs
from termloom.plans.vocabulary import run_parameterized_sql
from tests.odd_tables import EdgeCaseTableGenerator
from tests.oracle import assert_matches_oracle

JOBS_WITH_SQL_DEFINITIONS = {
    name: job for name, job in all_jobs().items() if has_definition(name)
}
JOBS_WITH_SQL_DEFINITIONS["mapping_profile"] = run_parameterized_sql


@pytest.fixture(scope="module", params=["typical", "odd"])
def run(request, spark, splitting_spark, data_root, tmp_path_factory):
    """Run the selected jobs concurrently, since query planning dominates their runtime.

    On the edge-case tables, the jobs also exercise the code paths for large inputs and hot keys.
    """
    if request.param == "typical":
        session, folder = spark, str(data_root / "sf0.01")
    else:
        session, folder = splitting_spark, EdgeCaseTableGenerator(1).write(
            tmp_path_factory.mktemp("odd")
        )
    tests = (item for item in request.session.items if item.parent is request.node)
    test_params = (test.callspec.params for test in tests)
    job_names = [
        params["name"] for params in test_params if params["run"] == request.param
    ]

    def run_job(name):
        return JOBS_WITH_SQL_DEFINITIONS[name](session, folder).toArrow()

    pool = ThreadPoolExecutor(5)
    yield folder, {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_definition(run, name):
    folder, futures = run
    result = futures[name].result()
    assert result.num_rows > 0
    assert_matches_oracle(result, name, folder)
