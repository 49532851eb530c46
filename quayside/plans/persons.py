"""Tables derived from the person records: one row per term, and one current row per person."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.operators.checkpoints import observe_aggregates, checkpoint_to_parquet
from quayside.operators.json_records import with_record
from quayside.operators.lookup import LookupTable
from quayside.session import new_work_dir
from quayside.sinks.datasets import write_parquet
from quayside.sinks.keyed import KeyedDataset
from quayside.sources.files import read_parquet
from quayside.sources.persons import (
    PERSON_SCHEMA,
    PERSON_SUMMARY,
    parse_person_records,
    read_person_lines,
)

log = logging.getLogger(__name__)

# Ordering columns for deduplication: the latest record per person is kept.
DELIVERY_ORDER = ("delivered_at", "file_path", "line_no")
_DELIVERY_ORDER_STRUCT = f"struct({', '.join(DELIVERY_ORDER)})"

_TERMS_SCHEMA = """id string, name string, terms array<struct<
    kind: string, start: string, end: string, province: string, district: string, party: string>>"""


def explode_terms(lines: DataFrame) -> DataFrame:
    """Return one row per term, numbered from 1. A record with no terms gets one row, numbered 0."""
    return (
        with_record(lines, _TERMS_SCHEMA)
        .where("record IS NOT NULL")
        .selectExpr(
            "file_path",
            "line_no",
            "record.id",
            "record.name",
            "posexplode_outer(record.terms) AS (position, term)",
        )
        .selectExpr(
            "file_path",
            "line_no",
            "coalesce(position + 1, 0) AS term_no",
            "id",
            "name",
            "term.kind",
            "term.start AS term_start",
            "term.end AS term_end",
            "term.province",
            "term.district",
            "term.party",
        )
    )


def flatten_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the nested terms of all person records as a flat table, and return it."""
    terms = explode_terms(read_person_lines(spark, tables_dir))
    output_path = new_work_dir(spark, "terms")
    write_parquet(terms, output_path, "overwrite")
    return read_parquet(spark, output_path, terms.schema)


@dataclass(frozen=True)
class UpsertResult:
    """Result of an upsert. ``without_id`` holds the records rejected for having a null id."""

    rows_read: int
    rows_without_id: int
    rows_inserted: int
    rows_updated: int
    without_id: DataFrame


def get_or_create_person_table(spark: SparkSession, path: str) -> KeyedDataset:
    """Return the table of current persons at ``path``, creating it if it does not exist."""
    return KeyedDataset(spark, path, PERSON_SCHEMA, "id")


def upsert_persons(lines: DataFrame, table: KeyedDataset) -> UpsertResult:
    """Upsert the records parsed from ``lines`` into ``table``, keeping the latest record per id.

    The table stores each row's lineage, so the upsert is idempotent and deliveries can be merged
    in any order.
    """
    # Group records with a null id by file and line so that they are not deduplicated.
    latest, metrics = observe_aggregates(
        parse_person_records(lines)
        .groupBy("id", expr("IF(id IS NULL, struct(file_path, line_no), NULL)"))
        .agg(
            expr(f"max_by(struct(*), {_DELIVERY_ORDER_STRUCT}) AS record"),
            expr("count(*) AS n_versions"),
        )
        .select("record.*", "n_versions"),
        n_records="coalesce(sum(n_versions), 0)",
        n_without_id="count_if(id IS NULL)",
    )
    latest = checkpoint_to_parquet(latest.drop("n_versions"), "delivered")
    changes = _filter_newer_records(latest.where("id IS NOT NULL"), table)

    rows_updated, rows_added = table.replace(changes, changes)
    rows_inserted = rows_added - rows_updated
    n_records = metrics.get["n_records"]
    n_without_id = metrics.get["n_without_id"]
    log.info("Read %d records and set aside %d without an id", n_records, n_without_id)
    log.info("Inserted %d persons and updated %d", rows_inserted, rows_updated)
    return UpsertResult(
        n_records, n_without_id, rows_inserted, rows_updated, latest.where("id IS NULL")
    )


def _filter_newer_records(records: DataFrame, table: KeyedDataset) -> DataFrame:
    """Keep records that are new or newer than the stored row. Small deliveries need no shuffle."""
    if table.is_new():
        return records
    incoming_versions = LookupTable(
        records.selectExpr("id", f"{_DELIVERY_ORDER_STRUCT} AS new_origin"), "id"
    )
    up_to_date = incoming_versions.attach(table.read(), salt=None).where(
        f"{_DELIVERY_ORDER_STRUCT} >= new_origin"
    )
    return LookupTable(up_to_date.select("id"), "id").attach(
        records, salt=None, how="left_anti"
    )


def persons_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the deliveries in two batches, split at 2024-07-01, and return the current persons."""
    lines = read_person_lines(spark, tables_dir)
    table = get_or_create_person_table(spark, new_work_dir(spark, "current-persons"))
    for comparison in ("<", ">="):
        upsert_persons(
            lines.where(f"delivered_at {comparison} TIMESTAMP_NTZ '2024-07-01'"), table
        )
    return table.read().selectExpr(*PERSON_SUMMARY, *DELIVERY_ORDER)
