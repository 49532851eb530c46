"""Loading all CSV files of a feed into one dataset with a declared schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from quayside import storage
from quayside.functions.barriers import evaluate_once
from quayside.operators.lineage import PINNED_RUN, Run, with_lineage
from quayside.session import new_work_dir
from quayside.sinks.datasets import write_parquet
from quayside.sinks.keyed import KeyedDataset
from quayside.sources.csv_scan import DeclaredScan
from quayside.sources.files import read_parquet
from quayside.sources.landing import Landing
from quayside.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

STAFF_SCHEMA = {
    "name": "string",
    "age": "int",
    "city": "string",
    "department": "string",
}
QUARANTINE_SCHEMA = "upload_id bigint, line_no bigint, source_file string, reason string, raw_text string"


@dataclass(frozen=True)
class FeedLoad:
    """Row counts for a load: records read, written and rejected, and existing rows replaced."""

    rows_read: int
    rows_written: int
    rows_rejected: int = 0
    rows_removed: int = 0


def load_feed(
    files: Landing, schema: Mapping[str, str], output: str, run: Run
) -> FeedLoad:
    """Overwrite ``output`` with all records of ``files``. Values that fail to cast become null."""
    scan = DeclaredScan(files, schema)
    rows = _to_output_rows(scan.typed_records("source_file"), run)
    return _log_load(FeedLoad(scan.n_records, write_parquet(rows, output, "overwrite")))


def load_checked_feed(
    files: Landing, schema: Mapping[str, str], output: str, quarantine: str, run: Run
) -> FeedLoad:
    """Like :func:`load_feed`, but write invalid records to ``quarantine``.

    The ``reason`` is ``header`` if the file lacks a declared column, ``short`` or ``long`` if the
    record has fewer or more cells than the header, or else the first column that fails to cast.
    """
    storage.require_disjoint_paths(files.uploads.sparkSession, output, quarantine)
    scan = DeclaredScan(files, schema)
    structure_error = expr("""CASE
            WHEN array_contains(ordinals, -1) THEN 'header'
            WHEN size(cells) < width THEN 'short'
            WHEN size(cells) > width THEN 'long'
        END""")
    cast_errors = (
        when(expr(f"cell_{i} IS NOT NULL") & col("values")[name].isNull(), name)
        for i, (name, data_type) in enumerate(schema.items())
        if data_type != "string"
    )
    records = scan.typed_records("source_file", "width").withColumn(
        "reason", evaluate_once(coalesce(structure_error, *cast_errors))
    )
    accepted = _to_output_rows(records.where("reason IS NULL"), run)
    rejected = records.where("reason IS NOT NULL").selectExpr(
        "upload_id", "line_no", "source_file", "reason", "line_text AS raw_text"
    )
    rows_written = write_parquet(accepted, output, "overwrite")
    rows_rejected = write_parquet(rejected, quarantine, "overwrite")
    return _log_load(FeedLoad(scan.n_records, rows_written, rows_rejected))


def merge_feed(
    files: Landing, schema: Mapping[str, str], target: KeyedDataset, run: Run
) -> FeedLoad:
    """Upsert the latest file for each base name into ``target``, replacing all its earlier rows.

    ``target`` must be keyed by ``source_file``. Reruns are idempotent, even after an interruption.
    """
    scan = DeclaredScan(files.newest_per("source_file"), schema)
    rows = _to_output_rows(scan.typed_records("source_file"), run)
    rows_removed, rows_added = target.replace(scan.files, rows)
    return _log_load(FeedLoad(scan.n_records, rows_added, rows_removed=rows_removed))


def _to_output_rows(typed_records: DataFrame, run: Run) -> DataFrame:
    return with_lineage(
        typed_records.select("values.*", "source_file"), run, col("source_file")
    )


def _log_load(load: FeedLoad) -> FeedLoad:
    log.info("%s", load)
    if load.rows_written + load.rows_rejected != load.rows_read:
        raise RuntimeError(f"Records are unaccounted for: {load}")
    return load


def _read_staff_files(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing.from_tables(spark, tables_dir).of_feed("staff").of_format("csv")


def feed_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the current staff files into one dataset, and return it."""
    output = new_work_dir(spark, "staff")
    load_feed(
        _read_staff_files(spark, tables_dir).current(), STAFF_SCHEMA, output, PINNED_RUN
    )
    return read_parquet(spark, output, SCHEMAS["staff_loaded"])


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the valid records of the current staff files, and return the quarantined records."""
    files = _read_staff_files(spark, tables_dir).current()
    root = new_work_dir(spark, "checked-staff")
    load_checked_feed(
        files, STAFF_SCHEMA, f"{root}/staff", f"{root}/quarantine", Run.starting()
    )
    return read_parquet(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def feed_merge_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed staff files into a working copy of the staff dataset, and return it."""
    staff = read_table(spark, tables_dir, "staff_loaded")
    target = KeyedDataset(
        spark, new_work_dir(spark, "merged-staff"), staff.schema, "source_file"
    )
    target.append(staff)
    merge_feed(_read_staff_files(spark, tables_dir), STAFF_SCHEMA, target, PINNED_RUN)
    return target.read()
