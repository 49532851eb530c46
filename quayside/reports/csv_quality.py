"""CSV previews and data quality checks for silent errors caused by default read options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, count_if, size, when

from quayside.functions.barriers import evaluate_once
from quayside.functions.cell_types import (
    compatible_type_mask,
    has_leading_zeros,
    has_zone_offset,
    includes_type,
)
from quayside.functions.csv_cells import (
    cell_at,
    parse_cells,
    has_unclosed_quote,
    split_cells,
)
from quayside.operators.lineage import JOB_NAME, with_processing_job
from quayside.operators.lookup import LookupTable
from quayside.sources.csv_scan import CsvScan, read_current_csv
from quayside.sources.landing import Landing

# A candidate is a column's likely type if it matches at least this percentage of its values.
CANDIDATE_TYPES = ("double", "timestamp", "boolean")
MIN_TYPE_MATCH_PERCENT = 90


def preview_cells(landing: Landing, n_rows: int = 5) -> DataFrame:
    """Return the cells of each file's first ``n_rows`` records as untruncated strings.

    Lines too close to the end of the file to be among the first records are filtered out early.
    Spark limits the rest in each task before the shuffle, so a large file shuffles few lines.
    """
    scan = CsvScan(landing)
    return (
        scan.records("last_line", "n_records")
        .where(f"last_line - line_no >= n_records - {n_rows}")
        .selectExpr("upload_id", "line_no", "text")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS n"
        )
        .where(f"n <= {n_rows}")
        .withColumn("cells", split_cells("text"))
        .join(scan.files.select("upload_id", "names", "source_file"), "upload_id")
        .selectExpr("*", "posexplode(names) AS (ordinal, column_name)")
        .withColumn("cell", cell_at("cells", "ordinal"))
        .select("upload_id", "line_no", "ordinal", "column_name", "cell", "source_file")
    )


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five records of every current CSV file, with their lineage."""
    return with_processing_job(
        preview_cells(read_current_csv(spark, tables_dir)), JOB_NAME
    )


def summarize_parse_issues(landing: Landing) -> DataFrame:
    """Report padded or truncated records, dropped cells and signs of another dialect per file."""
    scan = CsvScan(landing)
    n_dropped_cells = size(
        array_remove(parse_cells("slice(cells, width + 1, size(cells))"), "")
    )
    aggregates = {
        "n_short": F.expr("count_if(size(cells) < width)"),
        "n_long": F.expr("count_if(size(cells) > width)"),
        "n_cells_lost": F.sum(when(F.expr("size(cells) > width"), n_dropped_cells)),
        "n_open_quotes": count_if(has_unclosed_quote("text")),
    }
    issue_counts = (
        scan.records("width")
        .groupBy("upload_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        scan.files.where("width > 0")
        .join(issue_counts, "upload_id", "left")
        .selectExpr(
            "upload_id",
            "width AS n_columns",
            "n_records",
            *(f"coalesce({name}, 0) AS {name}" for name in aggregates),
            r"width = 1 AND get(names, 0) RLIKE r'[;\t|]' AS other_separator",
        )
    )


def csv_misread_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report what the default read options pad, drop or split in each CSV upload."""
    return summarize_parse_issues(
        Landing.from_tables(spark, tables_dir).of_format("csv")
    )


def find_inference_losses(landing: Landing) -> DataFrame:
    """Find columns whose inferred type drops leading zeros or a zone offset, with an example."""
    scan = CsvScan(landing)
    is_lossy = when(
        includes_type("types", "double"), has_leading_zeros("cell")
    ).otherwise(includes_type("types", "timestamp") & has_zone_offset("cell"))
    lossy_columns = scan.columns(
        n_cells=count_if(is_lossy), line_no=F.min(when(is_lossy, col("line_no")))
    ).where("n_cells > 0 AND data_type != 'string'")
    # Examples are fetched afterwards: a string in the aggregate would make Spark sort all cells.
    example_lines = lossy_columns.groupBy("upload_id", "header_line", "line_no").agg(
        F.expr(
            "collect_list(struct(ordinal, column_name, data_type, n_cells)) AS columns"
        )
    )
    return (
        scan.with_files(LookupTable(example_lines, "upload_id", "line_no"))
        .records("columns")
        .selectExpr("upload_id", "line_no", "cells", "inline(columns)")
        .withColumn("example", cell_at("cells", "ordinal"))
        .selectExpr(
            "upload_id",
            "ordinal",
            "column_name",
            "data_type",
            "IF(data_type = 'timestamp', 'zone_offset', 'leading_zeros') AS loss",
            "n_cells",
            "line_no AS first_line_no",
            "example",
        )
    )


def csv_inference_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find where type inference loses information in the current CSV files."""
    return find_inference_losses(read_current_csv(spark, tables_dir))


def find_type_outliers(landing: Landing) -> DataFrame:
    """Find outlier cells that prevent inferring a column as numeric, timestamp or boolean.

    The first pass counts type matches per column; the second parses only the affected files.
    """
    scan = CsvScan(landing)
    type_counts = {
        f"n_{name}": count_if(includes_type("types", name)) for name in CANDIDATE_TYPES
    }
    when_clauses = " ".join(
        f"WHEN n_{name} < n_values AND 100 * n_{name} >= {MIN_TYPE_MATCH_PERCENT} * n_values THEN '{name}'"
        for name in CANDIDATE_TYPES
    )
    mixed_type_columns = (
        scan.columns(**type_counts)
        .selectExpr("*", f"CASE {when_clauses} END AS likely_type")
        .where("likely_type IS NOT NULL")
        .groupBy("upload_id", "header_line")
        .agg(
            F.expr("collect_list(struct(ordinal, column_name, likely_type)) AS columns")
        )
    )
    likely_type = col("likely_type")
    matches_type = coalesce(
        *(when(likely_type == t, includes_type("types", t)) for t in CANDIDATE_TYPES)
    )
    return (
        scan.with_files(LookupTable(mixed_type_columns, "upload_id"))
        .records("columns")
        .selectExpr("upload_id", "line_no", "cells", "inline(columns)")
        .withColumn("cell", cell_at("cells", "ordinal"))
        .where("cell IS NOT NULL")
        .withColumn("types", evaluate_once(compatible_type_mask("cell")))
        .where(~matches_type)
        .drop("cells", "types")
    )


def csv_type_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the cells that force a column of a current CSV file to be read as string."""
    return find_type_outliers(read_current_csv(spark, tables_dir))
