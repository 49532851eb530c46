"""Streaming appends of incoming files to a dataset, with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import to_utc_ntz
from quayside.operators.lineage import JOB_NAME, Run, with_lineage
from quayside.session import new_work_dir
from quayside.sinks.datasets import write_parquet
from quayside.sources.csv_scan import DeclaredScan
from quayside.sources.files import read_or_empty
from quayside.sources.landing import Landing, with_routing
from quayside.sources.persons import (
    PERSON_SCHEMA,
    PERSON_SUMMARY,
    filter_dataset_lines,
    parse_person_records,
)
from quayside.sources.tables import stream_table
from quayside.streaming.batches import for_each_batch, triggered

METER_SCHEMA = {
    "meter_id": "bigint",
    "read_at": "timestamp",
    "kwh": "double",
    "valid": "boolean",
    "postcode": "string",
}
READINGS_SCHEMA = (
    "upload_id bigint, line_no bigint, meter_id bigint, read_at timestamp_ntz, kwh double,"
    " valid boolean, postcode string, source_file string"
)

# Cap the batch size so a large backlog commits incrementally and an interruption loses little work.
_LINE_FILES_PER_BATCH = 10_000
_UPLOAD_FILES_PER_BATCH = 100


def append_feed(
    uploads: DataFrame,
    tables_dir: str,
    feed: str,
    schema: Mapping[str, str],
    time_column: str,
    output: str,
    checkpoint: str,
    job_name: str = JOB_NAME,
    every: str | None = None,
) -> StreamingQuery:
    """Append records from new CSV files in ``feed``, partitioned by the date of ``time_column``.

    Each micro-batch writes its own ``batch_id`` subpartition per day and overwrites it on replay.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing = Landing.from_tables(batch_df.sparkSession, tables_dir).narrowed_to(
            batch_df
        )
        if landing is None:
            return
        records = DeclaredScan(landing, schema).typed_records("source_file")
        flattened_df = records.select("upload_id", "line_no", "values.*", "source_file")
        output_df = with_lineage(
            flattened_df, Run.starting(job_name), col("source_file")
        ).withColumns({"day": col(time_column).cast("date"), "batch_id": lit(batch_id)})
        # Rebalancing coalesces a small day partition into one file and splits a large one across tasks.
        rebalanced_df = output_df.hint("rebalance", "day")
        partition_columns = ["day", "batch_id"]
        write_parquet(
            rebalanced_df,
            output,
            "overwrite",
            partition_columns,
            partitionOverwriteMode="dynamic",
        )

    csv_uploads = with_routing(uploads).where(
        (col("feed") == feed) & (col("format") == "csv")
    )
    return for_each_batch(csv_uploads, append_batch, checkpoint, every)


def feed_append_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all uploads, append the readings from the meters feed and return the dataset."""
    root = new_work_dir(spark, "meters")
    uploads = stream_table(spark, tables_dir, "uploads", _UPLOAD_FILES_PER_BATCH)
    output = f"{root}/readings"
    checkpoint = f"{root}/checkpoint"
    query = append_feed(
        uploads, tables_dir, "meters", METER_SCHEMA, "read_at", output, checkpoint
    )
    query.awaitTermination()
    return read_or_empty(spark, output, READINGS_SCHEMA).drop("day", "batch_id")


def append_persons(
    lines: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append person records parsed from new lines. Spark's file sink commits each batch exactly once."""
    records = parse_person_records(filter_dataset_lines(lines))
    output_df = records.withColumn("processed_at", to_utc_ntz("current_timestamp()"))
    return triggered(output_df, checkpoint, every).start(output, format="parquet")


def read_appended_persons(spark: SparkSession, output: str) -> DataFrame:
    """Return the source file, line number and summary fields of each appended record."""
    persons = read_or_empty(spark, output, PERSON_SCHEMA)
    return persons.selectExpr("file_path", "line_no", *PERSON_SUMMARY)


def persons_append_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the JSON job over a stream of all input lines and return the appended records."""
    root = new_work_dir(spark, "delivered")
    lines = stream_table(spark, tables_dir, "person_lines", _LINE_FILES_PER_BATCH)
    append_persons(lines, f"{root}/persons", f"{root}/checkpoint").awaitTermination()
    return read_appended_persons(spark, f"{root}/persons")
