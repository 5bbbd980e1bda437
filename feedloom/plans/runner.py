"""Job registry and a resumable runner for multiple jobs."""

import logging
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from feedloom.operators.feeds import union_all
from feedloom.plans import accounts, hashtags, ingest, models, places, streams, text
from feedloom.plans.job import Job
from feedloom.sources import tables
from feedloom.sources.store import StoredTable
from feedloom.workspace import new_output_path

JOBS: dict[str, Job] = {
    name: plan.job
    for module in (ingest, places, text, hashtags, accounts, streams, models)
    for name, plan in vars(module).items()
    if isinstance(getattr(plan, "job", None), Job)
}
DEFAULT_JOBS = (
    "top_places",
    "hashtags_with",
    "keyword_counts",
    "country_counts",
    "snapshot_arrays_sorted",
    "snapshot_arrays",
    "account_leaderboard",
)
# Run jobs concurrently so that one can use the cores another leaves idle.
MAX_PARALLEL_JOBS = 4

_log = logging.getLogger(__name__)


class UnknownJobError(ValueError):
    """Raised when no job is registered under the requested name."""


def find_job(name: str) -> Job:
    """Return the job registered as ``name``, or raise :class:`UnknownJobError`."""
    if name not in JOBS:
        raise UnknownJobError(
            f"unknown job {name!r}; the jobs are: {', '.join(sorted(JOBS))}"
        )
    return JOBS[name]


def run_named_jobs(
    spark: SparkSession,
    source: tables.Source,
    output: str | None = None,
    names: Sequence[str] = DEFAULT_JOBS,
    refresh: bool = False,
) -> DataFrame:
    """Write each named job's result to ``<output>/<name>`` and return the row count per job.

    Job names and inputs are validated before any job starts. A result is complete only once committed, so a
    rerun on the same output skips completed jobs and recomputes partially written results. With ``refresh``,
    completed results are overwritten too; streaming and merge jobs then process only new data.
    """
    jobs = {name: find_job(name) for name in names}
    for table in sorted({table for job in jobs.values() for table in job.reads}):
        tables.locate(spark, source, table)
    output = os.fspath(output or new_output_path(spark, "jobs"))

    @inheritable_thread_target(spark)
    def run_job(name: str) -> DataFrame:
        result_table = StoredTable(spark, f"{output}/{name}")
        if result_table.exists() and not refresh:
            _log.info("keeping the finished result of %s", name)
        else:
            _log.info("running %s", name)
            output_kwargs = (
                {"output": f"{output}/{name}.data"}
                if jobs[name].takes("output")
                else {}
            )
            result_table.replace(jobs[name].plan(spark, source, **output_kwargs))
        return result_table.read().agg(
            lit(name).alias("job"), count("*").alias("result_rows")
        )

    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        return union_all(*pool.map(run_job, jobs))
