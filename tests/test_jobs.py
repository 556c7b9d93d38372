"""Compare jobs with their DuckDB reference queries on sample and edge-case data, and run them on empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from roompulse.plans.catalog import list_jobs, sql_for
from roompulse.schemas import TABLES
from tests.compare import assert_same_rows, run_sql
from tests.plans import recorded_plans
from tests.rows import write_tables

JOBS = list_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_for(job)]

# Matches joins without join keys, row-at-a-time Python UDFs, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*Exchange SinglePartition"


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, [])
    )
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected case. Cases run concurrently because jobs this small mostly wait."""

    def run_job(name, data):
        rows = JOBS[name](spark, folders[data]).toArrow()
        assert not re.findall(UNSCALABLE_PLAN_PATTERN, "\n".join(take_plans()))
        return rows

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with recorded_plans() as take_plans:
        pool = ThreadPoolExecutor(4)
        yield {
            (case["name"], case["data"]): pool.submit(run_job, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_job_matches_reference_sql(results, folders, name, data):
    expected = run_sql(folders[data], sql_for(JOBS[name]))
    assert expected.num_rows or data == "sample"
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty"])
def test_job_returns_no_rows_for_empty_tables(results, name, data):
    assert results[name, data].result().num_rows == 0
