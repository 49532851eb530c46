"""The command line. A command fails with an error, or with status 1 if a check finds a fault."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from quayside import catalog, storage
from quayside.logs import logged_job
from quayside.operators.lineage import JOB_NAME, Run
from quayside.plans.backfill import backfill_folder
from quayside.plans.csv_job import run_csv_job
from quayside.plans.feeds import load_checked_feed, load_feed
from quayside.plans.json_job import run_json_job
from quayside.plans.mixed_job import run_mixed_job
from quayside.reports.deliveries import check_tables
from quayside.reports.outputs import audit_file_outputs
from quayside.session import build_session, scratch_space
from quayside.sinks.datasets import write_parquet
from quayside.sources.directory import list_outputs, list_uploads, read_landing
from quayside.sources.persons import PERSON_FIELDS, PERSONS_DATASET
from quayside.sources.tables import stream_table
from quayside.streaming.conversions import (
    NOTIFICATION_FILES_PER_BATCH,
    convert_on_notification,
)
from quayside.streaming.watching import catch_up, watch_folder

# A command returns False if it found a fault.
Command = Callable[[SparkSession, argparse.Namespace], bool | None]


def _csv(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Convert a CSV file, or each plain or gzip one below a folder, into <name>_processed/."""
    report = run_csv_job(
        spark, args.job_name, args.input_path, args.output_path, args.processed_at
    )
    return report.where("status = 'failed'").isEmpty()


def _json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append some fields of the JSON records in a folder tree to one dataset."""
    run_json_job(
        spark,
        args.job_name,
        args.input_path,
        args.output_path,
        args.processed_at,
        args.dataset,
        fields=args.fields,
        schema=args.schema,
        partition_by=args.partition_by,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Convert CSV, JSON and Parquet files, each by its extension, and flag unreadable ones."""
    paths = args.input_path, args.output_path
    report = run_mixed_job(spark, args.job_name, *paths, args.processed_at)
    report.groupBy("status").count().show()
    return report.where("status = 'failed'").isEmpty()


def _feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all CSV files below a folder into one dataset with a declared schema."""
    run = Run.starting(args.job_name, args.processed_at)
    schema = dict(args.columns)
    with logged_job(args.job_name, args.input_path, args.output_path), scratch_space(
        spark
    ):
        storage.require_disjoint_paths(spark, args.input_path, args.output_path)
        files = read_landing(spark, args.input_path, csv_only=True).all_readable()
        if args.quarantine:
            storage.require_disjoint_paths(spark, args.input_path, args.quarantine)
            load_checked_feed(files, schema, args.output_path, args.quarantine, run)
        else:
            load_feed(files, schema, args.output_path, run)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the new and replaced CSV files below a folder, once or for as long as they arrive."""
    job = spark, args.job_name, args.input_path, args.output_path
    if args.every:
        watch_folder(*job, args.every).awaitTermination()
    else:
        catch_up(*job)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the CSV files that new notifications in the tables announce."""
    deliveries = stream_table(
        spark, args.tables, "upload_events", NOTIFICATION_FILES_PER_BATCH
    )
    paths = args.tables, args.output_path, args.checkpoint
    convert_on_notification(
        deliveries, *paths, args.job_name, args.every
    ).awaitTermination()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert just the CSV files whose output is missing, unfinished or outdated."""
    run = Run.starting(args.job_name, args.processed_at)
    with logged_job(args.job_name, args.input_path, args.output_path), scratch_space(
        spark
    ):
        backfill_folder(spark, args.input_path, args.output_path, run).show(
            truncate=False
        )


def _audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the landed files whose output is missing or older than they are."""
    uploads = list_uploads(spark, args.input_path).where("format IS NOT NULL")
    faults = audit_file_outputs(uploads, list_outputs(spark, args.output_path)).where(
        "stale OR NOT has_output"
    )
    faults.show(truncate=False)
    return faults.isEmpty()


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check that every landed file had a successful run in time and has output."""
    result = check_tables(spark, args.tables)
    result.verdicts.where("verdict != 'passed'").show(truncate=False)
    return result.passed


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over the tables, and show or save its result."""
    with scratch_space(spark):
        result = catalog.QUERIES[args.name](spark, args.tables)
        if args.save:
            write_parquet(result, args.save, "errorifexists")
        else:
            result.show(args.rows, truncate=False)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name, value


def _format_query_list() -> str:
    return "\n\n".join(
        f"{topic}:"
        + "".join(f"\n  {query.__name__}\n      {query.__doc__}" for query in queries)
        for topic, queries in catalog.TOPICS.items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quayside", description="Turn landed files into Parquet."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command, *shared: argparse.ArgumentParser, **looks
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        about = run.__doc__
        added = commands.add_parser(
            name, parents=shared, help=about, description=about, **looks
        )
        added.add_argument(
            "--conf",
            type=_pair,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="for Spark",
        )
        added.set_defaults(run=run)
        return added

    paths, job, clock, tables, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    paths.add_argument("--input-path", required=True)
    paths.add_argument("--output-path", required=True)
    job.add_argument(
        "--job-name", default=JOB_NAME, help="goes into the column processing_job"
    )
    clock.add_argument(
        "--processed-at", type=datetime.fromisoformat, help="default: now"
    )
    tables.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    stream.add_argument(
        "--every", help="keep running, and look this often: '30 seconds'"
    )

    command(_csv, paths, job, clock)

    json = command(_json, paths, job, clock)
    json.add_argument(
        "--dataset", default=PERSONS_DATASET, help="file or folder in the input"
    )
    json.add_argument("--fields", nargs="+", default=PERSON_FIELDS, metavar="NAME")
    json.add_argument(
        "--schema", help="types to use instead of inferring them: 'id string, ...'"
    )
    json.add_argument("--partition-by", nargs="+", default=(), metavar="NAME")

    command(_ingest, paths, job, clock)

    feed = command(_feed, paths, job, clock)
    feed.add_argument(
        "--columns", nargs="+", required=True, type=_pair, metavar="NAME=TYPE"
    )
    feed.add_argument(
        "--quarantine", help="a folder for the records that would be misread"
    )

    command(_watch, paths, job, stream)
    follow = command(_follow, tables, job, stream)
    follow.add_argument("--output-path", required=True)
    follow.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    command(_backfill, paths, job, clock)
    command(_audit, paths)
    command(_check, tables)

    as_written = argparse.RawDescriptionHelpFormatter
    query = command(
        _query, tables, epilog=_format_query_list(), formatter_class=as_written
    )
    query.add_argument("name", choices=catalog.QUERIES, metavar="name")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.add_argument(
        "--save", metavar="PATH", help="write all rows to a new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = build_session("quayside", dict(args.conf))
    return 1 if args.run(spark, args) is False else 0
