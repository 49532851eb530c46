"""Store web pages as WARC records in seekable Zstandard bundles, indexed for random access.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
id to its bundle, frame and offset within the frame. The tasks that write the bundles also write
the index, and a bundle only becomes part of the archive when Spark commits the index. A failed or
duplicate task attempt therefore leaves at most an orphan file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length
from pyspark.sql.pandas.types import from_arrow_schema

from quayside import storage
from quayside.llm.batches import Batches, split_batches
from quayside.llm.inputs import deduplicate_by_id, text_bytes
from quayside.llm.scratch import materialize
from quayside.llm.seekable import SeekableReader, SeekableWriter
from quayside.llm.sizing import estimate_partitions, repartition_for_compute
from quayside.llm.warc_records import page_record, parse_record, record_id
from quayside.session import scratch_space

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512
_FRAMES_PER_READ = 64
_RECORDS_PER_TASK = 1 << 15


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and the others become revisit records. A null URL is written as ``about:blank``, and
    characters not allowed in a URI are percent-encoded. Rows with a null id are dropped, and for
    duplicate ids the row with the greatest ``html`` is kept.
    """
    spark = pages.sparkSession
    path = storage.qualify_path(spark, path)
    filesystem, bundle_dir = storage.resolve_arrow_location(f"{path}/bundles")
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_and_index(rows: Iterator[dict]) -> Iterator[dict]:
        for first_page in rows:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            filesystem.create_dir(bundle_dir)
            with filesystem.open_output_stream(
                f"{bundle_dir}/{bundle_name}", compression=None
            ) as file:
                writer = SeekableWriter(file, frame_bytes)
                for page in chain([first_page], rows):
                    record = page_record(page, warc_date)
                    ids = record_id(page["page_id"]), page["page_id"]
                    yield dict(
                        zip(
                            INDEX_SCHEMA.names,
                            (*ids, bundle_name, *writer.append(record), len(record)),
                        )
                    )
                    if writer.n_bytes >= bundle_bytes:
                        break
                writer.finish()

    def write_bundles(batches: Batches) -> Batches:
        rows = _rows(split_batches(batches, "payload", _BATCH_BYTES))
        return _rows_to_batches(write_and_index(rows), INDEX_SCHEMA)

    pages = pages.selectExpr("BIGINT(page_id) AS page_id", "BINARY(url) AS url", "html")
    pages = deduplicate_by_id(pages, "page_id", "html", "url")
    pages = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    with scratch_space(spark):
        revisits = _find_revisits(pages, min_revisit_bytes).hint("shuffle_hash")
        records = pages.join(revisits, "page_id", "left").sortWithinPartitions(
            "page_id"
        )
        materialize(
            records.mapInArrow(write_bundles, from_arrow_schema(INDEX_SCHEMA)),
            f"{path}/index",
        )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{storage.escape_glob(path)}/index"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records, validating frames and payloads. ``payload`` is null for revisit records.

    Seek tables make bundles splittable, so each task reads its own range of frames.
    """
    filesystem, bundle_dir = storage.resolve_arrow_location(
        f"{storage.qualify_path(spark, path)}/bundles"
    )

    def read_records(batches: Batches) -> Iterator[dict]:
        for split in _rows(batches):
            with filesystem.open_input_file(f"{bundle_dir}/{split['bundle']}") as file:
                reader = SeekableReader(file)
                for frame_idx in range(reader.n_frames)[split["first"] :][
                    :_FRAMES_PER_READ
                ]:
                    content, offset = reader.frame(frame_idx), 0
                    while offset < len(content):
                        record, offset = parse_record(content, offset)
                        yield record

    index = read_index(spark, path)
    splits = index.selectExpr(
        "bundle", f"frame - frame % {_FRAMES_PER_READ} AS first"
    ).distinct()
    n_tasks = estimate_partitions(index, at_least=index.count() // _RECORDS_PER_TASK)
    return repartition_for_compute(splits, n_partitions=n_tasks).mapInArrow(
        lambda batches: _rows_to_batches(read_records(batches), RECORD_SCHEMA),
        from_arrow_schema(RECORD_SCHEMA),
    )


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Read one record per distinct ``record_id``, decompressing only the required frames."""
    spark = record_ids.sparkSession
    filesystem, bundle_dir = storage.resolve_arrow_location(
        f"{storage.qualify_path(spark, path)}/bundles"
    )

    def read_records(batches: Batches) -> Iterator[dict]:
        for bundle_name, bundle_entries in groupby(
            _rows(batches), itemgetter("bundle")
        ):
            with filesystem.open_input_file(f"{bundle_dir}/{bundle_name}") as file:
                reader = SeekableReader(file)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame_idx)
                    yield from (
                        parse_record(content, entry["offset"])[0]
                        for entry in frame_entries
                    )

    index_entries = read_index(spark, path).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    index_entries = repartition_for_compute(
        index_entries, "bundle", expr(f"frame DIV {_FRAMES_PER_READ}")
    )
    return index_entries.sortWithinPartitions("bundle", "frame").mapInArrow(
        lambda batches: _rows_to_batches(read_records(batches), RECORD_SCHEMA),
        from_arrow_schema(RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` and ``refers_to`` page id from its response record."""
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *inherited_cols
    )
    revisits = records.where("record_type = 'revisit'").drop(*inherited_cols)
    resolved = revisits.join(originals, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id`` and ``refers_to`` for duplicate payloads, shuffling only their digests."""
    eligible_pages = pages.where(length("payload") >= min_bytes)
    digests = materialize(
        eligible_pages.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("n")
    )
    duplicates = digests.join(materialize(originals.where("n > 1")), "digest")
    return duplicates.where("page_id != refers_to").select("page_id", "refers_to")


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
