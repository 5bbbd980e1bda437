"""Command-line interface to list, describe and run batch and streaming jobs and show their results."""

import argparse
import inspect
import json
import logging
import signal
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedloom import schemas
from feedloom.plans import runner
from feedloom.plans.job import Job
from feedloom.session import build_session
from feedloom.sources import tables
from feedloom.sources.store import StoredTable
from feedloom.streaming.sinks import TriggerConfig


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s feedloom: %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, ValueError) as error:
        print(f"feedloom: {error}", file=sys.stderr)
        return 2
    return 0


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in runner.JOBS.items():
        print(f"{name} ({', '.join(job.reads)})\n    {job.purpose}")


def _describe_job(options: argparse.Namespace) -> None:
    job = runner.find_job(options.job)
    print(f"{inspect.getdoc(job.plan)}\n\nReads: {', '.join(job.reads)}")
    for name, parameter in job.parameters.items():
        print(f"Parameter {name}, by default {parameter.default!r}")


def _run_job(options: argparse.Namespace) -> None:
    job_names = options.jobs or runner.DEFAULT_JOBS
    jobs = [runner.find_job(name) for name in job_names]
    spark = build_session(options.master)
    table_paths = _resolve_table_paths(
        spark, options, [table for job in jobs for table in job.reads]
    )
    summary = runner.run_named_jobs(
        spark, table_paths, options.output, job_names, options.refresh
    )
    summary.show(len(job_names), truncate=False)


def _show_result(options: argparse.Namespace) -> None:
    job = runner.find_job(options.job)
    parameters = _parse_job_parameters(job, options)
    result = job.in_report_order(
        _invoke_job(build_session(options.master), job, options, parameters)
    )
    result.show(
        options.rows or job.shown_rows or result.count(),
        truncate=options.truncate or False,
    )


def _run_streaming_job(options: argparse.Namespace) -> None:
    job = runner.find_job(options.job)
    if not job.takes("pace"):
        raise ValueError(f"{options.job} is no stream; use show or run")
    trigger_config = TriggerConfig(
        None if options.once else options.interval,
        options.files_per_batch,
        console=True,
    )
    parameters = {
        **_parse_job_parameters(job, options),
        "output": options.output,
        "pace": trigger_config,
    }
    spark = build_session(options.master)
    # Streams are safe to interrupt at any point, so let Ctrl-C terminate the process.
    spark_handler = signal.signal(signal.SIGINT, signal.SIG_DFL)
    try:
        _invoke_job(spark, job, options, parameters)
    finally:
        signal.signal(signal.SIGINT, spark_handler)


def _list_unused_folders(options: argparse.Namespace) -> None:
    table = StoredTable(build_session(options.master), options.table.rstrip("/"))
    if not table.exists():
        raise FileNotFoundError(f"{options.table} is no stored table")
    for path in table.unused_folders():
        print(path)


def _invoke_job(
    spark: SparkSession,
    job: Job,
    options: argparse.Namespace,
    parameters: dict[str, Any],
) -> DataFrame:
    table_paths = _resolve_table_paths(
        spark, options, parameters.get("tables", job.reads)
    )
    if options.schema or job.shows_schema:
        for table in table_paths:
            print(f"{table}:")
            tables.read_table(spark, table_paths, table).printSchema()
    return job.plan(spark, table_paths, **parameters)


def _resolve_table_paths(
    spark: SparkSession, options: argparse.Namespace, names: Sequence[str]
) -> dict[str, str]:
    """Resolve each table's path from --table, falling back to the --input directory."""
    overrides = dict(options.table)
    return {
        table: tables.locate(
            spark,
            overrides if table in overrides or not options.input else options.input,
            table,
        )
        for table in names
    }


def _parse_job_parameters(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    """Parse the --set values as JSON, passing string-typed parameters through unchanged."""
    declared = job.parameters
    parameters = {}
    for name, value in options.set:
        if name not in declared:
            raise ValueError(
                f"{options.job} has no parameter {name}; it has: {', '.join(declared) or 'none'}"
            )
        parameters[name] = (
            value
            if declared[name].annotation in (str, str | None)
            else json.loads(value)
        )
    return parameters


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignment_kwargs = {"action": "append", "default": [], "type": _parse_assignment}
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input",
        help="directory with <table>.parquet or a landing folder <table> for each table",
    )
    input_parser.add_argument(
        "--table",
        metavar="NAME=PATH",
        help=f"path of one of: {', '.join(schemas.TABLE_SCHEMAS)}",
        **assignment_kwargs,
    )
    input_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    job_parser.add_argument("job")
    job_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the job",
        **assignment_kwargs,
    )
    job_parser.add_argument(
        "--schema", action="store_true", help="print the schema of the input first"
    )

    parser = argparse.ArgumentParser(
        prog="feedloom", description="Analytics for post feeds and account metrics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    describe_parser = subparsers.add_parser(
        "describe", help="tell what a job returns and which parameters it has"
    )
    describe_parser.add_argument("job")
    describe_parser.set_defaults(command=_describe_job)

    run_parser = subparsers.add_parser(
        "run",
        parents=[input_parser],
        help="store the results of jobs; resumes after a stop",
    )
    run_parser.add_argument(
        "jobs", nargs="*", help=f"by default: {', '.join(runner.DEFAULT_JOBS)}"
    )
    run_parser.add_argument(
        "--output", required=True, help="directory that gets one folder per result"
    )
    run_parser.add_argument(
        "--refresh", action="store_true", help="also bring finished results up to date"
    )
    run_parser.set_defaults(command=_run_job)

    show_parser = subparsers.add_parser(
        "show", parents=[job_parser], help="print the first rows of a job's result"
    )
    show_parser.add_argument(
        "--rows",
        type=int,
        help="rows to print; by default those of the job's usual report",
    )
    show_parser.add_argument(
        "--truncate",
        type=int,
        metavar="WIDTH",
        help="cut values to this width; by default uncut",
    )
    show_parser.set_defaults(command=_show_result)

    follow_parser = subparsers.add_parser(
        "follow", parents=[job_parser], help="run a stream and print every batch"
    )
    follow_parser.add_argument(
        "--output", required=True, help="folder for the stream's result and checkpoint"
    )
    follow_parser.add_argument(
        "--interval", default="10 seconds", help="how often to look for new files"
    )
    follow_parser.add_argument(
        "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
    )
    follow_parser.add_argument(
        "--once", action="store_true", help="stop after the files that have landed"
    )
    follow_parser.set_defaults(command=_run_streaming_job)

    unused_parser = subparsers.add_parser(
        "unused",
        help="list the folders of a stored table that later loads have replaced",
    )
    unused_parser.add_argument("table", help="folder of the table")
    unused_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    unused_parser.set_defaults(command=_list_unused_folders)
    return parser
