"""Decompress gzipped text files into lines."""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quayside.operators.checkpoints import checkpoint_to_parquet
from quayside.sources.landing import Landing
from quayside.sources.text_splits import (
    CORRUPT_ARCHIVE_ERRORS,
    iter_line_chunks,
    split_lines,
)

_SCHEMA = "upload_id bigint, line_no bigint, line_text string"

# Sentinel line number, emitted once an archive's checksum is verified. Real lines start at 1.
_END_OF_ARCHIVE = 0


def decompress_archives(landing: Landing) -> Landing:
    """Return the same uploads with their decompressed lines and a ``readable`` column.

    Each archive is decompressed once, in chunks, after which its lines are distributed across the
    cluster. A corrupt archive's lines are incomplete, so filter on ``readable`` before reading.
    """
    rows = checkpoint_to_parquet(
        landing.selected_blobs().mapInArrow(_decompress_batches, _SCHEMA), "unpacked"
    )
    verified = rows.where(f"line_no = {_END_OF_ARCHIVE}").selectExpr(
        "upload_id", "true AS readable"
    )
    uploads = landing.uploads.join(verified, "upload_id", "left").fillna(
        {"readable": False}
    )
    return Landing(uploads, rows.where(f"line_no != {_END_OF_ARCHIVE}"), landing.blobs)


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for upload_id, content in zip(batch["upload_id"], batch["content"]):
            for first_line, lines in _iter_line_chunks(content.as_buffer()):
                yield pa.record_batch(
                    {
                        "upload_id": pa.repeat(upload_id, len(lines)),
                        "line_no": np.arange(
                            first_line, first_line + len(lines), dtype=np.int64
                        ),
                        "line_text": lines,
                    }
                )


def _iter_line_chunks(content: pa.Buffer) -> Iterator[tuple[int, pa.Array]]:
    if not content.size:
        return
    line_no = 1
    try:
        with gzip.open(pa.BufferReader(content)) as archive:
            for lines in map(split_lines, iter_line_chunks(archive)):
                yield line_no, lines
                line_no += len(lines)
    except CORRUPT_ARCHIVE_ERRORS:
        return
    yield _END_OF_ARCHIVE, pa.array([""])
