"""Landing area reports: record counts, output routing, format checks and duplicate uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.functions.digests import multiset_digest, row_digest
from quayside.functions.paths import output_dir
from quayside.operators.checkpoints import eager_checkpoint
from quayside.operators.lookup import LookupTable, hash_salt
from quayside.sources.json_scan import JsonScan
from quayside.sources.landing import Landing, filter_non_blank_lines, read_uploads
from quayside.sources.line_order import apply_in_line_order, with_position
from quayside.sources.parquet_scan import parquet_files


def detect_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each upload's format, based on its file extension."""
    return read_uploads(spark, tables_dir).select("upload_id", "source_file", "format")


def resolve_output_routes(uploads: DataFrame, output_root: str) -> DataFrame:
    """Return each upload's output path, how many keys share it and whether it writes last."""
    routed_uploads = uploads.withColumn(
        "output_path", output_dir("object_key", output_root)
    )
    destinations = routed_uploads.groupBy("output_path").agg(
        expr("count(DISTINCT object_key) AS n_keys"),
        expr("max(struct(uploaded_at, upload_id)).upload_id AS newest"),
    )
    return (
        LookupTable(destinations, "output_path")
        .attach(routed_uploads, hash_salt("upload_id"))
        .selectExpr(
            "upload_id",
            "output_path",
            "n_keys",
            "n_keys > 1 AS collides",
            "upload_id = newest AS writes_last",
        )
    )


def route_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map uploads to directories under ``output/`` and flag any that would overwrite each other."""
    return resolve_output_routes(read_uploads(spark, tables_dir), "output/")


def count_records_by_feed(landing: Landing) -> DataFrame:
    """Count files, unreadable files and records by feed and format."""
    line_counts = filter_non_blank_lines(landing.lines).groupBy("upload_id").count()
    csv_files = landing.of_format("csv").uploads.join(line_counts, "upload_id", "left")
    columns = ["feed", "format", "n_records"]
    return (
        csv_files.selectExpr("feed", "format", "coalesce(count - 1, 0) AS n_records")
        .unionByName(JsonScan(landing.of_format("json")).files.select(*columns))
        .unionByName(parquet_files(landing.of_format("parquet")).select(*columns))
        .groupBy("feed", "format")
        .agg(
            expr("count(*) AS n_files"),
            expr("count_if(n_records IS NULL) AS n_unreadable"),
            expr("coalesce(sum(n_records), 0) AS rows_read"),
        )
    )


def count_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the records of the current files without converting them."""
    return count_records_by_feed(Landing.from_tables(spark, tables_dir).current())


def detect_content_formats(landing: Landing) -> DataFrame:
    """Detect each upload's format (``looks_like``) from its magic bytes or first character."""
    starts_like_json = r"left(ltrim(' \t', text), 1) IN ('{', '[')"
    text_formats = (
        filter_non_blank_lines(landing.lines)
        .groupBy("upload_id")
        .agg(
            expr(f"IF(min_by({starts_like_json}, line_no), 'json', 'csv') AS text_kind")
        )
    )
    blob_formats = landing.blobs.selectExpr(
        "upload_id",
        """CASE
            WHEN substr(content, 1, 4) = CAST('PAR1' AS BINARY) THEN 'parquet'
            WHEN substr(content, 1, 2) = X'1F8B' THEN 'gzip'
            ELSE 'binary'
        END AS blob_kind""",
    )
    return (
        landing.uploads.join(text_formats, "upload_id", "left")
        .join(blob_formats, "upload_id", "left")
        .selectExpr(
            "upload_id",
            "format",
            "coalesce(blob_kind, text_kind, 'empty') AS looks_like",
        )
        .selectExpr("*", "looks_like NOT IN ('empty', format) AS mismatch")
    )


def content_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag uploads whose content does not match their file extension."""
    return detect_content_formats(Landing.from_tables(spark, tables_dir))


def compute_content_digests(landing: Landing) -> DataFrame:
    """Return the uploads that have content, with a content hash in ``digest``.

    A text file is hashed as a multiset of (position, line) pairs. If its lines are numbered from 1
    without gaps, this takes one pass and no shuffle of the text; other files are renumbered.
    """
    text_digests = _compute_text_digests(
        landing.lines.selectExpr("*", "line_no AS position")
    )
    text_digests = LookupTable(
        text_digests, "upload_id", n_with_gaps="count_if(has_gaps)"
    )
    digests = text_digests.table.where("NOT has_gaps")
    if text_digests.totals["n_with_gaps"]:
        renumbered = apply_in_line_order(
            text_digests.where("has_gaps"), landing.lines, with_position
        )
        digests = digests.unionByName(_compute_text_digests(renumbered))
    blob_digests = landing.blobs.selectExpr(
        "upload_id", "sha2(content, 256) AS blob_digest"
    )
    return (
        landing.uploads.join(digests, "upload_id", "left")
        .join(blob_digests, "upload_id", "left")
        .selectExpr(
            *landing.uploads.columns, "coalesce(blob_digest, text_digest) AS digest"
        )
        .where("digest IS NOT NULL")
    )


def _compute_text_digests(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("digest", row_digest(["position", "line_text"]))
        .groupBy("upload_id")
        .agg(
            multiset_digest("digest").alias("text_digest"),
            expr("max(line_no) AS last_line"),
            expr("min(line_no) != 1 OR max(line_no) != count(*) AS has_gaps"),
        )
    )


def find_duplicate_uploads(landing: Landing) -> DataFrame:
    """Find duplicate uploads and match each to the earliest upload with the same content."""
    files = eager_checkpoint(compute_content_digests(landing))
    originals = (
        files.groupBy("digest")
        .agg(
            expr("min(struct(uploaded_at, upload_id, output_dir)) AS original"),
            expr("count(*) AS n_copies"),
        )
        .where("n_copies > 1")
    )
    return (
        LookupTable(originals, "digest")
        .attach(files, hash_salt("upload_id"))
        .where("upload_id != original.upload_id")
        .selectExpr(
            "upload_id",
            "object_key",
            "original.upload_id AS original_upload_id",
            "output_dir = original.output_dir AS same_destination",
        )
    )


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List files that were re-uploaded with identical content, regardless of file name."""
    return find_duplicate_uploads(Landing.from_tables(spark, tables_dir))
