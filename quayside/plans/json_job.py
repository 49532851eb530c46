"""The JSON job: read person records from a folder tree, select four fields and append Parquet."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampNTZType

from quayside import storage
from quayside.functions.json_text import ARRAY_ELEMENT, Path
from quayside.functions.nested import NestedColumn
from quayside.logs import logged_job
from quayside.operators.checkpoints import observe_aggregates
from quayside.operators.fields import quoted
from quayside.operators.json_records import with_record
from quayside.operators.json_schema import infer_schema, to_storage_type, type_names
from quayside.operators.lineage import PINNED_RUN, Run, with_processed_at
from quayside.session import new_work_dir
from quayside.sinks.evolving import EvolvingDataset
from quayside.sources.directory import read_lines
from quayside.sources.files import read_parquet
from quayside.sources.persons import PERSON_FIELDS, PERSONS_DATASET, read_person_lines

log = logging.getLogger(__name__)

# Read identifiers, names and dates as strings: parsing as double would change their formatting.
PERSON_TEXT_PATHS = (
    ("id",),
    ("name",),
    ("bio", "birthday"),
    ("bio", "gender"),
    ("terms", ARRAY_ELEMENT, "start"),
)


@dataclass(frozen=True)
class JsonLoad:
    """The result of one run. ``schema`` describes the rows written."""

    schema: StructType
    rows_read: int
    rows_written: int
    malformed_lines: int


def run_json_job(
    spark: SparkSession,
    job_name: str,
    input_location: str,
    output_location: str,
    processed_at: datetime | None = None,
    dataset: str = PERSONS_DATASET,
    **options,
) -> JsonLoad:
    """Load ``dataset`` from ``input_location``, reading it recursively if it is a folder.

    ``options`` are passed to :func:`load_records`.
    """
    source = f"{input_location.rstrip('/')}/{dataset}"
    with logged_job(job_name, source, output_location):
        run = Run.starting(job_name, processed_at)
        storage.require_disjoint_paths(spark, source, output_location)
        return load_records(read_lines(spark, source), output_location, run, **options)


def load_records(
    lines: DataFrame,
    output_location: str,
    run: Run,
    fields: Sequence[str] = PERSON_FIELDS,
    as_text: Collection[Path] = PERSON_TEXT_PATHS,
    schema: StructType | str | None = None,
    partition_by: Sequence[str] = (),
    as_variant: Collection[Path] = (),
) -> JsonLoad:
    """Parse the JSON records in column ``text`` and append their ``fields`` with ``processed_at``.

    One pass infers the schema from all records and a second writes them, without shuffling the
    records. Fields absent from every record are skipped. Malformed lines are counted and dropped.
    Passing a ``schema`` skips inference. Types widen across runs that write to the same dataset,
    and an all-null field takes its type from the other runs. ``as_variant`` lists the paths of
    objects with dynamic keys.
    """
    input_schema = schema or infer_schema(lines, fields, as_text, as_variant)
    input_schema = (
        StructType.fromDDL(input_schema)
        if isinstance(input_schema, str)
        else input_schema
    )
    names = [
        name
        for name in fields
        if name in input_schema.names and name.lower() != "processed_at"
    ]
    dataset = EvolvingDataset(lines.sparkSession, output_location, partition_by)
    required_schema = StructType([input_schema[name] for name in names]).add(
        "processed_at", TimestampNTZType()
    )
    merged_schema = dataset.make_room_for(required_schema)
    write_schema = StructType([merged_schema[name] for name in names])
    parsed, counts = observe_aggregates(
        with_record(
            lines,
            to_storage_type(write_schema, rename=False) if names else write_schema,
            as_text,
        ),
        n_records="count(record)",
        n_malformed="count_if(record IS NULL)",
    )
    columns = (
        col(f"record.{quoted(n)}").cast(to_storage_type(merged_schema[n].dataType))
        for n in names
    )
    records = parsed.where("record IS NOT NULL").select(*columns).toDF(*names)
    output_rows = with_processed_at(records, run.processed_at)
    rows_written = dataset.append(output_rows)
    n_records = counts.get["n_records"]
    n_malformed = counts.get["n_malformed"]
    log.info("Read %d records", n_records)
    if n_malformed:
        log.warning("Left out %d lines that are not one JSON object each", n_malformed)
    return JsonLoad(output_rows.schema, n_records, rows_written, n_malformed)


def read_stored_fields(spark: SparkSession, dataset: str) -> DataFrame:
    """Return ``path`` and ``data_type`` for each column, nested field and element of a dataset."""
    rows = [
        (
            "".join(
                "[]" if segment is ARRAY_ELEMENT else f".{segment}" for segment in path
            )[1:],
            type_name,
        )
        for path, type_name in type_names(read_parquet(spark, dataset).schema)
        if path
    ]
    fields = spark.createDataFrame(rows, "path string, data_type string")
    return fields.replace("timestamp_ntz", "timestamp", "data_type")


def json_job_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the JSON job and return the flattened output schema, one row per field."""
    output = new_work_dir(spark, "persons")
    load_records(read_person_lines(spark, tables_dir), output, PINNED_RUN)
    return read_stored_fields(spark, output)


def json_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the JSON job and return a flat summary of each record written."""
    output = new_work_dir(spark, "persons")
    load = load_records(read_person_lines(spark, tables_dir), output, PINNED_RUN)
    persons = read_parquet(spark, output, load.schema)
    bio = NestedColumn.column(persons, "bio")
    terms = NestedColumn.column(persons, "terms")
    return persons.select(
        NestedColumn.column(persons, "id").text().alias("id"),
        NestedColumn.column(persons, "name").text().alias("name"),
        bio.field("birthday").text().alias("birthday"),
        bio.field("gender").text().alias("gender"),
        terms.length().alias("n_terms"),
        terms.last().field("start").text().alias("last_term_start"),
        "processed_at",
    )
