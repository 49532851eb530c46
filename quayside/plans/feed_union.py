"""Loading each feed into one dataset, handling schema drift between its files."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.functions.arrow_columns import as_text
from quayside.functions.csv_cells import parse_line_packed
from quayside.operators.lineage import Run
from quayside.operators.lookup import LookupTable, hash_salt
from quayside.operators.parts import PartitionPlan
from quayside.session import new_work_dir
from quayside.sinks.converters import convert_feed, input_fields
from quayside.sinks.folders import FolderSink, WrittenFolders
from quayside.sources.csv_scan import CsvScan
from quayside.sources.landing import Landing

# A feed's folder is this prefix plus the feed name, which is empty for top-level files.
FEED_PREFIX = "feed_"

# Split files into chunks of an eighth of a part, assigned round-robin so that parts fill evenly.
_PARTITION_WEIGHT_SQL = "8 * n_bytes"


def union_feed_files(landing: Landing, output_root: str, run: Run) -> WrittenFolders:
    """Overwrite one folder per feed with the records of its current CSV files.

    A feed's schema is the union of its files' lowercased columns, each with a type compatible
    with all files. Records are shuffled in compact form and only expanded to that schema on write.
    """
    spark = landing.uploads.sparkSession
    scan = CsvScan(landing.of_format("csv").current())
    feeds = LookupTable(_summarize_feeds(scan), "feed")
    plan = PartitionPlan.of(spark, scan.n_bytes, feeds.totals["n_rows"])
    n_parts = plan.n_parts("feed_bytes")

    def assign_parts(chunks: DataFrame) -> DataFrame:
        part_sql = f"int(pmod(hash(upload_id) + bigint(share), {n_parts})) AS part"
        joined = feeds.attach(chunks, hash_salt("upload_id", "share"), ["feed_bytes"])
        return joined.selectExpr("* EXCEPT (share, feed_bytes)", part_sql)

    all_chunks = f"{plan.every_part(_PARTITION_WEIGHT_SQL)} AS share"
    record_chunk = f"{plan.part_of('line_no', _PARTITION_WEIGHT_SQL)} AS share"
    files = assign_parts(
        scan.files.selectExpr("upload_id", "feed", "source_file", "lowered", all_chunks)
    )
    lines = scan.records("feed", "n_bytes")
    records = assign_parts(lines.selectExpr("upload_id", "feed", "text", record_chunk))
    folders = feeds.table.selectExpr("*", f"{plan.every_part('feed_bytes')} AS part")
    sources = folders.unionByName(files, allowMissingColumns=True)
    payload = ["upload_id", parse_line_packed("text").alias("cells")]
    convert = partial(convert_feed, run)
    with FolderSink(spark, output_root) as sink:
        return sink.publish(
            sink.stage(sources, records, payload, convert, plan.n_tasks, "feed")
        )


def _summarize_feeds(scan: CsvScan) -> DataFrame:
    """Return each feed's output folder, record and byte counts, and ``columns`` sorted by name."""
    column = "struct(column_name AS name, data_type AS type)"
    schemas = (
        scan.feed_columns()
        .groupBy("feed")
        .agg(expr(f"collect_list({column}) AS columns"))
    )
    return (
        scan.files.groupBy("feed")
        .agg(expr("sum(n_records) AS n_records"), expr("sum(n_bytes) AS feed_bytes"))
        .join(schemas, "feed", "left")
        .selectExpr(
            "* EXCEPT (columns)",
            "coalesce(sort_array(columns), array()) AS columns",
            f"concat('{FEED_PREFIX}', feed, '/') AS output_dir",
        )
    )


def _format_record_batch(output_dir: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    pairs = [
        pc.binary_join_element_wise(f"|{name}=", as_text(batch[field.name]), "")
        for name, field in input_fields(batch.schema)
    ]
    joined = pc.binary_join_element_wise(
        pa.repeat("", len(batch)), *pairs, "", null_handling="replace"
    )
    return pa.record_batch(
        {
            "feed": pa.repeat(output_dir[len(FEED_PREFIX) : -1], len(batch)),
            "source_file": batch["source_file"],
            "record_text": pc.utf8_slice_codeunits(joined, 1),
        }
    )


def feed_union_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one dataset per feed and return each stored row as its ``name=value`` pairs."""
    landing = Landing.from_tables(spark, tables_dir)
    written = union_feed_files(landing, new_work_dir(spark, "feeds"), Run.starting())
    schema = "feed string, source_file string, record_text string"
    return written.read(_format_record_batch, schema, skip_null_columns=True)
