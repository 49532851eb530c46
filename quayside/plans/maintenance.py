"""Dataset maintenance: appends, load deduplication, compaction and cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.functions.paths import output_dir
from quayside.operators.fields import quoted
from quayside.operators.lookup import LookupTable, hash_salt, row_hash, row_salt
from quayside.operators.ordering import keep_last_per_key
from quayside.session import new_work_dir
from quayside.sinks.datasets import rewrite_dataset, write_parquet
from quayside.sources.events import deduplicate_events
from quayside.sources.files import read_parquet
from quayside.sources.landing import read_uploads
from quayside.sources.outputs import with_output_dir
from quayside.sources.tables import read_table

MAX_ROWS_PER_FILE = 1_000_000


def parquet_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append staff rows before mid-2024, then the rest, partitioned by department; return all."""
    staff = read_table(spark, tables_dir, "staff_loaded")
    dataset = new_work_dir(spark, "departments")
    for comparison in ("<", ">="):
        rows = staff.where(f"processed_at {comparison} TIMESTAMP_NTZ '2024-07-01'")
        write_parquet(
            rows.hint("rebalance", "department"), dataset, "append", ["department"]
        )
    return read_parquet(spark, dataset, staff.schema).select(*staff.columns)


def latest_loads(rows: DataFrame) -> DataFrame:
    """Return the rows from the latest load of each source file."""
    latest = rows.groupBy("source_file").agg(expr("max(processed_at) AS processed_at"))
    latest_rows = LookupTable(latest, "source_file", "processed_at").attach(
        rows, row_salt(), how="left_semi"
    )
    return latest_rows.select(*map(quoted, rows.columns))


def parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove superseded loads in place from a working copy of the staff dataset, and return it."""
    staff = read_table(spark, tables_dir, "staff_loaded")
    dataset = new_work_dir(spark, "latest-staff")
    staff.write.parquet(dataset)
    rewrite_dataset(spark, dataset, staff.schema, latest_loads)
    return read_parquet(spark, dataset, staff.schema)


def compact(
    rows: DataFrame, output: str, max_rows: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Compact ``rows`` into ``load_month`` partitions, verify the row count and return the result.

    Each month is distributed over as many tasks as it needs files, so a large month is not a
    bottleneck. It gets at most twice the minimum number of files.
    """
    rows = rows.selectExpr(
        "*", "date_format(CAST(processed_at AS DATE), 'yyyy-MM') AS load_month"
    )
    # Aim below the limit, so that uneven hashing does not make each task write a tiny extra file.
    n_slots_sql = (
        f"IF(count(*) <= {max_rows}, 1, ceil(count(*) / {max_rows} / 0.95D)) AS n_slots"
    )
    month_counts = rows.groupBy("load_month").agg(
        expr("count(*) AS n"), expr(n_slots_sql)
    )
    months = LookupTable(
        month_counts, "load_month", rows_read="sum(n)", n_slots="sum(n_slots)"
    )
    n_tasks = max(months.totals["n_slots"] or 0, 1)
    rows = rows.withColumn("_row", row_hash())
    repartitioned = (
        months.attach(rows, hash_salt("_row"), ["n_slots"], how="left")
        .repartition(n_tasks, "load_month", expr("pmod(_row, n_slots)"))
        .drop("_row", "n_slots")
    )
    write_parquet(
        repartitioned, output, "overwrite", ["load_month"], maxRecordsPerFile=max_rows
    )
    compacted = read_parquet(rows.sparkSession, output, repartitioned.schema)
    rows_read = months.totals["rows_read"] or 0
    rows_written = compacted.count()
    if rows_written != rows_read:
        raise RuntimeError(f"Read {rows_read} rows, but {output} holds {rows_written}")
    return compacted


def compact_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the staff dataset and return row, source file and output file counts per month."""
    compacted = compact(
        read_table(spark, tables_dir, "staff_loaded"), new_work_dir(spark, "compacted")
    )
    return (
        compacted.groupBy("load_month", "source_file", "_metadata.file_name")
        .count()
        .groupBy("load_month")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("count(DISTINCT source_file) AS n_source_files"),
            expr("count(DISTINCT file_name) AS n_files"),
        )
    )


def find_objects_to_delete(
    deliveries: DataFrame, uploads: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return the output objects whose inputs were all removed, excluding folders still in use."""
    events = deduplicate_events(deliveries).where(
        "event_name IN ('created', 'removed') AND encoded_key IS NOT NULL"
    )
    events = events.select("object_key", "event_name", "event_time", "event_id")
    latest_events = keep_last_per_key(
        events, ["object_key"], ["event_time", "event_id"]
    ).select(
        output_dir("object_key").alias("output_dir"),
        expr("IF(event_name = 'removed', event_time, NULL) AS removed_at"),
    )
    orphaned_dirs = (
        latest_events.unionByName(
            uploads.select("output_dir"), allowMissingColumns=True
        )
        .groupBy("output_dir")
        .agg(
            expr("max(removed_at) AS removed_at"),
            expr("bool_or(removed_at IS NULL) AS live"),
        )
        .where("NOT live")
    )
    to_delete = LookupTable(orphaned_dirs, "output_dir").attach(
        with_output_dir(objects), hash_salt("object_key")
    )
    return to_delete.select("object_key", "output_dir", "size_bytes", "removed_at")


def cleanup_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the list of output objects that can be deleted. Nothing is deleted."""
    to_delete = find_objects_to_delete(
        read_table(spark, tables_dir, "upload_events"),
        read_uploads(spark, tables_dir),
        read_table(spark, tables_dir, "output_objects"),
    )
    output = new_work_dir(spark, "deletion-list")
    write_parquet(to_delete, output, "overwrite")
    return read_parquet(spark, output, to_delete.schema)
