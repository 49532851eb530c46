"""Read text files directly from storage on the executors, based on a file listing.

Spark's built-in readers skip names that start with ``_`` or ``.``, fail on colons and need all
paths on the driver. Here each file is represented by table rows, one per byte range (split). No
data is copied: every pass rereads the files, and fails if one has changed since it was listed.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, to_json
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from quayside import storage
from quayside.functions.paths import has_extension
from quayside.operators.checkpoints import eager_checkpoint
from quayside.operators.parts import PartitionPlan

FILE_CHANGED_MESSAGE = "changed or went away after it was listed"
CORRUPT_ARCHIVE_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

_CHUNK_BYTES = 4 << 20
_SPLIT_COLUMNS = (
    "upload_id",
    "object_key",
    "size_bytes",
    "uploaded_at",
    "is_packed",
    "start",
    "end",
)
_SPLIT_STATS_SCHEMA = (
    "readable boolean, n_lines bigint, n_filled bigint, n_bytes bigint,"
    " first_filled bigint, last_filled bigint, first_text string"
)


@dataclass(frozen=True)
class TextSplits:
    """The input splits of a set of text files, with line counts from an initial scan."""

    table: DataFrame
    upload_columns: tuple[str, ...]
    root: str
    n_tasks: int

    @classmethod
    def of(cls, uploads: DataFrame, root: str, plan: PartitionPlan) -> TextSplits:
        """Scan each file once to number its lines, find its header and check it is readable."""
        splits = _plan_splits(uploads, plan)
        stats_type = StructType.fromDDL(_SPLIT_STATS_SCHEMA)
        location = storage.resolve_arrow_location(root)
        arrow_stats_type = to_arrow_type(stats_type)

        def append_split_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stats = [
                    _compute_split_stats(location, split) for split in batch.to_pylist()
                ]
                yield batch.append_column("found", pa.array(stats, arrow_stats_type))

        file_window = "OVER (PARTITION BY upload_id)"
        table = (
            splits.mapInArrow(
                append_split_stats, splits.schema.toNullable().add("found", stats_type)
            )
            .selectExpr("* EXCEPT (found)", "found.*")
            .withColumn(
                "lines_before",
                expr(
                    "sum(n_lines) OVER (PARTITION BY upload_id ORDER BY part) - n_lines"
                ),
            )
            .selectExpr(
                *splits.columns,
                "lines_before",
                f"bool_and(readable) {file_window} AS readable",
                f"""IF(part = 0, struct(
                    min(lines_before + first_filled) {file_window} AS header_line,
                    max(lines_before + last_filled) {file_window} AS last_line,
                    min_by(first_text, lines_before + first_filled) {file_window} AS text,
                    greatest(sum(n_filled) {file_window} - 1, 0) AS n_records,
                    sum(n_bytes) {file_window} AS n_bytes), NULL) AS head""",
            )
        )
        return cls(eager_checkpoint(table), tuple(uploads.columns), root, plan.n_tasks)

    def files(self) -> DataFrame:
        """Return the uploads with their ``head`` and a ``readable`` flag (intact, valid UTF-8)."""
        return self.table.where("part = 0").select(
            *self.upload_columns, "readable", "head"
        )

    def lines(self, uploads: DataFrame | None = None) -> DataFrame:
        """Return ``upload_id``, ``line_no`` and ``line_text`` for the readable files.

        If ``uploads`` is given, only those files are read.
        """
        splits = self.table.where("readable")
        if uploads is not None:
            splits = splits.join(uploads.select("upload_id"), "upload_id", "left_semi")
        return _read_lines(splits.repartition(self.n_tasks), self.root)

    def parts(self, files: DataFrame) -> DataFrame:
        """Return the lines of ``files`` by split. Each task reads whole splits, in line order.

        Each split starts with a metadata row whose ``opening`` holds the file's columns and the
        ``part`` number as JSON. Lines up to and including a file's ``header_line`` are skipped.
        """
        splits = self.table.select(*_SPLIT_COLUMNS, "part", "lines_before").join(
            files, "upload_id"
        )
        splits = splits.withColumn("opening", to_json(struct(*files.columns, "part")))
        return _read_lines(splits.repartition(self.n_tasks), self.root)


def read_unnumbered_lines(
    uploads: DataFrame, root: str, plan: PartitionPlan
) -> DataFrame:
    """Read lines without an initial scan. ``line_no`` is only reliable for a file's first line."""
    return _read_lines(
        _plan_splits(uploads, plan).withColumn("lines_before", col("start")), root
    )


def iter_line_chunks(file: BinaryIO, end: float = float("inf")) -> Iterator[bytes]:
    """Yield whole lines starting between the current offset and ``end``, in chunks of a few MB."""
    while (remaining := end - file.tell()) > 0 and (
        chunk := file.read(min(_CHUNK_BYTES, remaining))
    ):
        yield chunk if chunk.endswith(b"\n") else chunk + file.readline()


def split_lines(chunk: bytes, errors: str = "replace") -> pa.Array:
    text = pa.array([chunk.removesuffix(b"\n").decode(errors=errors)], pa.string())
    return pc.split_pattern(text, "\n").flatten()


def _plan_splits(uploads: DataFrame, plan: PartitionPlan) -> DataFrame:
    """Divide files into byte ranges. Gzip is not splittable, so each gzip file is one split."""
    return (
        uploads.withColumn("is_packed", has_extension("object_key", ".gz"))
        .selectExpr("*", f"{plan.every_part('IF(is_packed, 0, size_bytes)')} AS part")
        .selectExpr(
            "*",
            f"part * {plan.part_bytes}L AS start",
            f"start + {plan.part_bytes} AS end",
        )
        .repartition(plan.n_tasks)
    )


def _read_split_chunks(location: tuple, split: dict) -> Iterator[bytes]:
    filesystem = location[0]
    path = f"{location[1]}/{split['object_key']}"
    try:
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 16) as file:
            if split["is_packed"]:
                if not split["size_bytes"]:
                    raise EOFError("An empty file is no archive")
                yield from iter_line_chunks(gzip.open(file))
            else:
                if split["start"]:
                    file.seek(split["start"] - 1)
                    file.readline()
                yield from iter_line_chunks(file, split["end"])
    finally:
        file_info = filesystem.get_file_info(path)
        modified_at = file_info.mtime and file_info.mtime.replace(tzinfo=None)
        if (file_info.size, modified_at) != (split["size_bytes"], split["uploaded_at"]):
            raise RuntimeError(f"{split['object_key']} {FILE_CHANGED_MESSAGE}")


def _compute_split_stats(location: tuple, split: dict) -> dict:
    stats = {"readable": True, "n_lines": 0, "n_filled": 0, "n_bytes": 0}
    try:
        for chunk in _read_split_chunks(location, split):
            if not split["start"] and not stats["n_lines"]:
                chunk = chunk.removeprefix("\N{BOM}".encode())
            lines = split_lines(
                chunk.removesuffix(b"\r").replace(b"\r\n", b"\n"), errors="strict"
            )
            non_blank_indices = np.flatnonzero(
                pc.binary_length(pc.ascii_ltrim(lines, " "))
            )
            if len(non_blank_indices):
                stats.setdefault(
                    "first_filled", stats["n_lines"] + non_blank_indices[0] + 1
                )
                stats["last_filled"] = stats["n_lines"] + non_blank_indices[-1] + 1
                if split["format"] == "csv":
                    stats.setdefault("first_text", lines[non_blank_indices[0]].as_py())
            stats["n_lines"] += len(lines)
            stats["n_filled"] += len(non_blank_indices)
            stats["n_bytes"] += len(chunk)
    except (*CORRUPT_ARCHIVE_ERRORS, UnicodeDecodeError):
        return {"readable": False, "n_lines": 0}
    return stats


def _read_lines(splits: DataFrame, root: str) -> DataFrame:
    location = storage.resolve_arrow_location(root)
    schema = StructType.fromDDL("upload_id bigint, line_no bigint, line_text string")
    has_metadata = "opening" in splits.columns
    if has_metadata:
        schema.add("opening", "string")

    def build_batch(
        split: dict, first_line: int, lines: pa.Array, *metadata: pa.Array
    ) -> pa.RecordBatch:
        ids = np.full(len(lines), split["upload_id"])
        line_nos = np.arange(len(lines)) + first_line
        return pa.record_batch([ids, line_nos, lines, *metadata], schema.names)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, split in enumerate(batch.to_pylist()):
                line_no = split["lines_before"] + 1
                if has_metadata:
                    yield build_batch(
                        split, 0, pa.array([""]), batch["opening"].take([row_index])
                    )
                for lines in map(split_lines, _read_split_chunks(location, split)):
                    null_metadata = (
                        [pa.nulls(len(lines), pa.string())] if has_metadata else []
                    )
                    n_skipped = max((split.get("header_line") or 0) + 1 - line_no, 0)
                    yield build_batch(split, line_no, lines, *null_metadata)[n_skipped:]
                    line_no += len(lines)

    extra_columns = ("header_line", "opening") if has_metadata else ()
    return splits.select(*_SPLIT_COLUMNS, "lines_before", *extra_columns).mapInArrow(
        read_splits, schema
    )
