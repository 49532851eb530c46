"""Per-file and per-feed CSV schema reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, struct

from quayside.functions.cell_types import try_cast_cell
from quayside.functions.csv_cells import cell_at
from quayside.operators.lookup import LookupTable, hash_salt
from quayside.sources.csv_scan import CsvScan, read_current_csv, schema_text
from quayside.sources.landing import Landing

SAMPLE_SIZE = 1_000


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the name and inferred type of each column in every CSV upload."""
    scan = CsvScan(Landing.from_tables(spark, tables_dir).of_format("csv"))
    return scan.columns().select("upload_id", "ordinal", "column_name", "data_type")


def infer_columns_from_sample(
    landing: Landing, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Infer each file's column types from about ``sample_size`` records sampled across the file.

    Records are selected by a hash of their position, so sampling is deterministic and needs no
    shuffle. Files with at most ``sample_size`` records are used in full.
    """
    scan = CsvScan(landing)
    sample_filter = (
        f"pmod(xxhash64(upload_id, line_no), greatest(n_records, 1)) < {sample_size}"
    )
    sample = scan.records("width", "n_records").where(sample_filter)
    return (
        scan.schemas(sample, n_sampled="true")
        .selectExpr("upload_id", "n_sampled", "posexplode(columns) AS (ordinal, found)")
        .selectExpr(
            "upload_id",
            "ordinal",
            "found.name AS column_name",
            "found.type AS data_type",
            "n_sampled",
        )
    )


def schema_infer_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the schema of each current CSV file from a sample of about 1,000 records."""
    return infer_columns_from_sample(read_current_csv(spark, tables_dir))


def merge_feed_schemas(landing: Landing) -> DataFrame:
    """Merge file schemas into one per feed, which can be declared instead of inferred each run."""
    scan = CsvScan(landing)
    feed_counts = scan.files.groupBy("feed").agg(expr("sum(n_records) AS n_records"))
    columns = scan.feed_columns().join(feed_counts, "feed")
    return columns.selectExpr(
        "* EXCEPT (n_records)", "n_values < n_records AS nullable"
    )


def feed_schema_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the merged schema of each feed's current CSV files."""
    return merge_feed_schemas(read_current_csv(spark, tables_dir))


def compare_headers(landing: Landing) -> DataFrame:
    """Compare each file's header with the most common header in its feed."""
    headers = CsvScan(landing).files.where("width > 0")
    most_common_headers = (
        headers.groupBy("feed", "lowered")
        .agg(expr("struct(-count(*), min(upload_id)) AS rarity"))
        .groupBy("feed")
        .agg(expr("min_by(lowered, rarity) AS usual"))
    )
    status_expr = """CASE
        WHEN lowered = usual THEN 'same'
        WHEN size(missing) + size(extra) = 0 THEN 'reordered'
        ELSE 'different'
    END AS status"""
    return (
        LookupTable(most_common_headers, "feed")
        .attach(headers, hash_salt("upload_id"))
        .selectExpr(
            "*",
            "array_except(usual, lowered) AS missing",
            "array_except(lowered, usual) AS extra",
        )
        .selectExpr(
            "upload_id",
            "feed",
            status_expr,
            "array_join(sort_array(missing), ',') AS missing",
            "array_join(sort_array(extra), ',') AS extra",
        )
    )


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag current CSV files whose columns would misalign if read with the rest of their feed."""
    return compare_headers(read_current_csv(spark, tables_dir))


def detect_separators_and_schemas(landing: Landing) -> DataFrame:
    """Detect each file's likely separator, with the resulting schema and ragged record count."""
    scan = CsvScan(landing, detect_separator=True)
    schemas = scan.schemas(n_ragged="size(cells) != width").where("width > 0")
    return schemas.select(
        "upload_id",
        "separator",
        schema_text().alias("schema_text"),
        "n_records",
        "n_ragged",
    )


def csv_scan_separators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan each current CSV file with its detected separator: comma, semicolon, tab or pipe."""
    return detect_separators_and_schemas(read_current_csv(spark, tables_dir))


def profile_columns(landing: Landing) -> DataFrame:
    """Compute exact counts and an approximate distinct count and median per feed and column.

    Both estimates come from mergeable sketches, so no cell is shuffled. The distinct count has a
    standard error of 0.6%; the median's rank error is at most 0.1%.
    """
    # Null out duplicate column names within a file, keeping the first occurrence.
    names_expr = "transform(lowered, (name, i) -> IF(array_position(lowered, name) > i, name, NULL))"
    scan = CsvScan(landing)
    headers = scan.files.selectExpr(
        "upload_id", "header_line", "feed", f"{names_expr} AS names"
    )
    cells = (
        scan.with_files(LookupTable(headers, "upload_id"))
        .records("feed", "names")
        .selectExpr("feed", "cells", "posexplode(names) AS (ordinal, column_name)")
        .where("column_name IS NOT NULL")
        .select("feed", "column_name", cell_at("cells", "ordinal").alias("cell"))
    )
    # Sketch aggregates run outside codegen, so precompute three numeric inputs from the text.
    digest = expr("IF(cell IS NULL, NULL, xxhash64(cell)) AS digest")
    numeric_value = try_cast_cell("cell", "double").alias("number")
    agg_inputs = struct(digest, numeric_value, expr("length(cell) AS size"))
    return (
        cells.select("feed", "column_name", inline(array(agg_inputs)))
        .groupBy("feed", "column_name")
        .agg(
            expr("count(size) AS n_values"),
            expr("count(*) - count(size) AS n_nulls"),
            expr("max(size) AS max_length"),
            expr("hll_sketch_estimate(hll_sketch_agg(digest, 15)) AS approx_distinct"),
            expr("percentile_approx(number, 0.5, 1000) AS approx_median"),
        )
    )


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column of every feed's current CSV files."""
    return profile_columns(read_current_csv(spark, tables_dir))
