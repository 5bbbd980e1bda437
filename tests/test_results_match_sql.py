"""Tests that compare jobs with their reference SQL, where defined, on sample, edge-case and empty tables in parallel."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from feedloom.plans import runner
from tests.compare import SQL, assert_matches_sql, query

PLANS = {name: job.plan for name, job in runner.JOBS.items()} | {
    "run_named_jobs": runner.run_named_jobs
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(
    spark, sample_tables, odd_tables, empty_tables, name
):
    @inheritable_thread_target(spark)
    def check_job(source: str) -> None:
        result_df = PLANS[name](spark, source)
        assert_matches_sql(result_df, source, SQL[name])
        if name in runner.JOBS:
            assert (
                runner.JOBS[name].in_report_order(result_df).columns
                == result_df.columns
            )

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_job, (sample_tables, odd_tables, empty_tables)))


def test_every_reference_query_returns_rows_on_edge_case_tables(odd_tables):
    assert [
        name for name, statement in SQL.items() if not query(odd_tables, statement)
    ] == []
