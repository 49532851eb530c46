"""Source for the JSON job: JSON Lines files of office holders under a single input path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.operators.json_records import with_record
from quayside.sources.landing import filter_non_blank_lines
from quayside.sources.tables import read_table

# The file or directory that the JSON job reads, and the fields that it selects.
PERSONS_DATASET = "persons.json"
PERSON_FIELDS = ("id", "name", "bio", "terms")

_PERSON_FIELDS_SCHEMA = "id string, name string, bio variant, terms variant"
PERSON_SCHEMA = f"{_PERSON_FIELDS_SCHEMA}, delivered_at timestamp_ntz, file_path string, line_no bigint"

# SQL expressions that summarize a stored person record.
PERSON_SUMMARY = (
    "id",
    "name",
    "try_variant_get(bio, '$.birthday', 'string') AS birthday",
    "array_size(try_variant_get(terms, '$', 'array<variant>')) AS n_terms",
)


def filter_dataset_lines(lines: DataFrame, dataset: str = PERSONS_DATASET) -> DataFrame:
    """Return the non-blank lines of the file ``dataset``, or of all files under it, recursively."""
    path = col("file_path")
    return filter_non_blank_lines(
        lines.where((path == dataset) | path.startswith(f"{dataset}/"))
    )


def read_person_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_dataset_lines(read_table(spark, tables_dir, "person_lines"))


def parse_person_records(lines: DataFrame) -> DataFrame:
    """Parse lines into a schema common to all deliveries, dropping malformed records.

    ``bio`` and ``terms`` are variants, so they stay nested regardless of the types a delivery uses.
    """
    persons = with_record(lines, _PERSON_FIELDS_SCHEMA, [("bio", "birthday")]).where(
        "record IS NOT NULL"
    )
    return persons.select("record.*", "delivered_at", "file_path", "line_no")
