"""Test that every job with reference SQL matches its output exactly and uses no cross joins or Python UDFs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward_shop import write_edge_case_shop
from tests.support import assert_tables_equal, get_physical_plan, run_sql, write_shop
from tidemark.jobs import discover_jobs, get_expected_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_expected_sql(job)
}
SHOPS = ["sample", "awkward", "empty"]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, small_data, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since query planning dominates the runtime of jobs this small."""
    data_dirs = {
        "sample": small_data,
        "awkward": write_edge_case_shop(tmp_path_factory.mktemp("awkward")),
        "empty": write_shop(tmp_path_factory.mktemp("empty")),
    }

    def compare(name: str, shop: str) -> None:
        result_df = JOBS_WITH_SQL[name](spark, data_dirs[shop])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        assert_tables_equal(
            result_df, run_sql(get_expected_sql(JOBS_WITH_SQL[name]), data_dirs[shop])
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["shop"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SHOPS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, shop):
    comparisons[name, shop].result()
