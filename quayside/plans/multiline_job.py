"""Convert CSV files whose cells contain line breaks and escaped (doubled) quotes."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.operators.checkpoints import observe_aggregates
from quayside.operators.lineage import Run, with_lineage
from quayside.session import new_work_dir
from quayside.sinks.datasets import write_parquet
from quayside.sources.csv_multiline import MultilineScan
from quayside.sources.csv_scan import with_typed_values
from quayside.sources.files import read_parquet
from quayside.sources.landing import Landing

log = logging.getLogger(__name__)

TICKET_SCHEMA = {
    "ticket_id": "bigint",
    "opened_at": "timestamp",
    "priority": "string",
    "body": "string",
}


@dataclass(frozen=True)
class MultilineLoad:
    """Result of a multiline CSV load. ``schema`` is the output schema."""

    schema: StructType
    rows_written: int
    records_set_aside: int


def load_multiline(
    landing: Landing,
    schema: Mapping[str, str],
    output_path: str,
    quarantine_path: str,
    run: Run,
) -> MultilineLoad:
    """Overwrite ``output_path`` with the records in ``landing``, applying ``schema`` by position.

    Lines of records with malformed quoting are written to ``quarantine_path``.
    """
    scan = MultilineScan(landing)
    records = with_typed_values(scan.records(), schema, range(len(schema)))
    typed_records = records.select("upload_id", "line_no", "values.*", "source_file")
    rows = with_lineage(typed_records, run, col("source_file"))
    rows_written = write_parquet(rows, output_path, "overwrite")

    quarantined, metrics = observe_aggregates(
        scan.set_aside(), n_records="count_if(line_no = first_line)"
    )
    quarantined.write.parquet(quarantine_path, mode="overwrite")
    log.info("Set aside %d records in %s", metrics.get["n_records"], quarantine_path)
    return MultilineLoad(rows.schema, rows_written, metrics.get["n_records"])


def csv_multiline_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the current ticket files, which have multiline bodies, and return the tickets."""
    landing = (
        Landing.from_tables(spark, tables_dir)
        .of_feed("tickets")
        .of_format("csv")
        .current()
    )
    work_dir = new_work_dir(spark, "tickets")
    output_path = f"{work_dir}/tickets"
    quarantine_path = f"{work_dir}/quarantine"
    result = load_multiline(
        landing, TICKET_SCHEMA, output_path, quarantine_path, Run.starting()
    )
    return read_parquet(spark, output_path, result.schema).drop(
        "processed_at", "processing_job"
    )
