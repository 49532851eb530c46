"""Reports on JSON input: records, malformed lines, fields and their types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    collect_list,
    explode,
    expr,
    json_object_keys,
    lit,
    map_from_arrays,
)
from pyspark.sql.types import StringType, StructField, StructType

from quayside.operators.json_records import with_record
from quayside.operators.json_schema import count_paths
from quayside.operators.lookup import LookupTable, hash_salt
from quayside.sources.json_scan import JsonScan
from quayside.sources.landing import Landing
from quayside.sources.persons import read_person_lines

CONTACT_FIELDS = ("id", "name", "age", "city", "timestamp")
REQUESTED_FIELDS = ("id", "name", "city", "tags", "terms")


def _build_string_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in fields])


def read_json_records(landing: Landing, fields: Sequence[str]) -> DataFrame:
    """Read each record's ``fields`` as strings. An unreadable file yields one row, numbered 0."""
    scan = JsonScan(landing)
    records = with_record(scan.records(numbered=True), _build_string_schema(fields))
    unreadable_files = scan.files.where("layout IS NULL").selectExpr(
        "upload_id", "0L AS record_no", "'unreadable' AS layout"
    )
    return records.select("upload_id", "record_no", "layout", "record.*").unionByName(
        unreadable_files, allowMissingColumns=True
    )


def json_scan_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read contacts from all JSON uploads, whether JSON Lines, a single document or an array."""
    landing = Landing.from_tables(spark, tables_dir).of_format("json")
    return read_json_records(landing, CONTACT_FIELDS).withColumnRenamed(
        "timestamp", "timestamp_text"
    )


def extract_requested_fields(landing: Landing, fields: Sequence[str]) -> DataFrame:
    """Return one row per record and requested field, skipping fields absent from the whole file."""
    scan = JsonScan(landing)
    requested_fields = lit(list(fields))
    present_field = explode(array_intersect(requested_fields, json_object_keys("text")))
    fields_by_file = (
        scan.records()
        .select("upload_id", present_field.alias("name"))
        .distinct()
        .groupBy("upload_id")
        .agg(array_intersect(requested_fields, collect_list("name")).alias("kept"))
    )
    records = LookupTable(fields_by_file, "upload_id").attach(
        scan.records(numbered=True), hash_salt("record_no")
    )
    return (
        with_record(records, _build_string_schema(fields))
        .withColumn("texts", map_from_arrays(requested_fields, array("record.*")))
        .selectExpr("*", "posexplode(kept) AS (ordinal, field_name)")
        .selectExpr(
            "upload_id",
            "record_no",
            "field_name",
            "ordinal",
            "texts[field_name] AS value_text",
        )
    )


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select ``id``, ``name``, ``city``, ``tags`` and ``terms`` from each current JSON file."""
    landing = Landing.from_tables(spark, tables_dir).of_format("json").current()
    return extract_requested_fields(landing, REQUESTED_FIELDS)


def parse_records_with_lineage(lines: DataFrame) -> DataFrame:
    """Return each line's source location, id and name. Malformed lines keep raw text for repair."""
    return with_record(lines, _build_string_schema(["id", "name"])).selectExpr(
        "file_path",
        "line_no",
        "record IS NULL AS malformed",
        "record.id",
        "record.name",
        "IF(record IS NULL, NULL, size(array_distinct(json_object_keys(text)))) AS n_fields",
        "IF(record IS NULL, line_text, NULL) AS raw_text",
    )


def json_scan_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every line of the person files, at any directory depth, and flag malformed lines."""
    return parse_records_with_lineage(read_person_lines(spark, tables_dir))


def summarize_fields(lines: DataFrame) -> DataFrame:
    """Return the observed types and merged type of each field path, such as ``terms[].start``."""
    segments_expr = "transform(path, step -> coalesce(concat('.', step), '[]'))"
    data_type_expr = """CASE
        WHEN kinds = 'bigint,double' THEN 'double'
        WHEN kinds = '' OR contains(kinds, ',') THEN 'string'
        ELSE kinds
    END AS data_type"""
    return (
        count_paths(lines)
        .replace("decimal", "double", "kind")
        .groupBy(expr(f"substr(array_join({segments_expr}, ''), 2) AS path"))
        .agg(
            expr("array_join(sort_array(collect_set(kind)), ',') AS kinds"),
            expr("sum(IF(kind IS NULL, 0, n)) AS n_values"),
            expr("sum(IF(kind IS NULL, n, 0)) AS n_nulls"),
        )
        .selectExpr("path", data_type_expr, "kinds", "n_values", "n_nulls")
    )


def unify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer one schema for all person records, with value counts and type conflicts per field."""
    return summarize_fields(read_person_lines(spark, tables_dir))
