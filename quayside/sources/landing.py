"""A landing area modeled as three tables: uploads, text file lines and binary file contents."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quayside.functions import paths
from quayside.logs import warn_if_nonempty
from quayside.operators.checkpoints import eager_checkpoint
from quayside.operators.lookup import LookupTable
from quayside.operators.ordering import keep_last_per_key
from quayside.sources.tables import read_table
from quayside.sources.text_splits import TextSplits

# Versions of a file are ordered by these columns.
UPLOAD_ORDER = ("uploaded_at", "upload_id")

# Large files are always processed in blocks of at most this many lines.
BLOCK_LINES = 16_384

_MAX_PUSHED_IDS = 1_000


def line_block() -> Column:
    """Return the index of the block that a line belongs to."""
    return expr(f"line_no div {BLOCK_LINES}")


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without the file's byte-order mark or a trailing carriage return."""
    no_bom = r"IF(line_no = 1 AND startswith(line_text, '\uFEFF'), substr(line_text, 2), line_text)"
    text = rf"IF(endswith(line_text, '\r'), substr({no_bom}, 1, length({no_bom}) - 1), {no_bom})"
    return lines.selectExpr("*", f"{text} AS text")


def filter_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` and drop lines that are empty or contain only spaces."""
    return with_text(lines).where("ltrim(text) != ''")


def with_routing(uploads: DataFrame) -> DataFrame:
    """Derive ``source_file``, ``feed``, ``format`` and ``output_dir`` from the object key."""
    return uploads.withColumns(
        {
            "source_file": paths.base_name("object_key"),
            "feed": paths.feed("object_key"),
            "format": paths.file_format("object_key"),
            "output_dir": paths.output_dir("object_key"),
        }
    )


@dataclass(frozen=True)
class Landing:
    """A selection of files in the landing area.

    ``uploads`` has one row per stored version of a selected file. ``lines`` and ``blobs`` hold
    their content and may include other files' content, which the readers filter out. For files in
    a directory, ``root`` is its path and the text is read from ``splits``.
    """

    uploads: DataFrame
    lines: DataFrame
    blobs: DataFrame
    root: str | None = None
    splits: TextSplits | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> Landing:
        return cls(
            read_uploads(spark, tables_dir),
            read_table(spark, tables_dir, "upload_lines"),
            read_table(spark, tables_dir, "upload_blobs"),
        )

    def with_uploads(self, uploads: DataFrame) -> Landing:
        return replace(self, uploads=uploads)

    def where(self, condition: Column | str) -> Landing:
        return self.with_uploads(self.uploads.where(condition))

    def of_format(self, name: str) -> Landing:
        return self.where(col("format") == name)

    def of_feed(self, name: str) -> Landing:
        return self.where(col("feed") == name)

    def newest_per(self, column: str) -> Landing:
        return self.with_uploads(newest_per(self.uploads, column))

    def current(self) -> Landing:
        """Select the latest version of each file."""
        return self.newest_per("object_key")

    def readable(self) -> Landing:
        """Drop corrupt or non-UTF-8 files from a directory source, logging a warning."""
        if self.splits is None:
            return self
        warn_if_nonempty(
            "Damaged files", self.uploads.where("NOT readable").select("object_key")
        )
        return self.where("readable")

    def all_readable(self) -> Landing:
        """Return this directory source unchanged, or raise if any file is corrupt or not UTF-8."""
        if unreadable := self.uploads.where("NOT readable").first():
            raise ValueError(
                f"{unreadable.object_key} is a broken archive or not UTF-8"
            )
        return self

    def lines_of(self, selection: LookupTable) -> DataFrame:
        """Return the selected uploads' lines, pruning others where possible without a shuffle."""
        return (
            self.splits.lines(selection.table)
            if self.splits
            else selection.prune(self.lines)
        )

    def narrowed_to(self, uploads: DataFrame) -> Landing | None:
        """Select a batch of uploads, or return None if it is empty.

        For a small batch, an id filter is pushed down so that scans skip other files' content.
        """
        uploads = eager_checkpoint(uploads)
        id_rows = uploads.select("upload_id").limit(_MAX_PUSHED_IDS + 1).collect()
        if not id_rows:
            return None
        if len(id_rows) > _MAX_PUSHED_IDS:
            return self.with_uploads(uploads)
        id_filter = f"upload_id IN ({', '.join(str(row.upload_id) for row in id_rows)})"
        return replace(
            self,
            uploads=uploads,
            lines=self.lines.where(id_filter),
            blobs=self.blobs.where(id_filter),
        )

    def selected_blobs(self, *upload_columns: str) -> DataFrame:
        """Return the ``content`` of the selected binary files, joined with ``upload_columns``."""
        lookup = LookupTable(
            self.uploads.select("upload_id", *upload_columns), "upload_id"
        )
        return lookup.attach(self.blobs, salt=None)


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the uploads table and add the routing columns."""
    return with_routing(read_table(spark, tables_dir, "uploads").drop("content_type"))


def newest_per(uploads: DataFrame, column: str) -> DataFrame:
    """Return the latest upload for each value of ``column``."""
    return keep_last_per_key(uploads, [column], UPLOAD_ORDER)
