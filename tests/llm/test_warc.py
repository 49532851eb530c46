"""Test WARC archive round trips and compatibility with a standard Zstandard reader."""

import hashlib
import io
import os
import random

import pytest
import zstandard

from quayside.llm import queries, warc
from quayside.llm.seekable import SeekableReader, SeekableWriter
from quayside.llm.warc_records import page_record, parse_record, record_id
from tests.helpers import assert_same_rows
from tests.llm.samples import generate_text, read_sample_rows

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, payload string, refers_to string"
)


def make_pages_df(spark, rows):
    return spark.createDataFrame([(*row, "mine", "mine") for row in rows], PAGES_SCHEMA)


@pytest.fixture(scope="module")
def htmls():
    rng = random.Random(0)
    edge_cases = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\n\r\n\0",
    ]
    return [
        *edge_cases,
        generate_text(rng, 100_000),
        *(generate_text(rng, 90) for _ in range(400)),
        *["é" * 50] * 200,
    ]


@pytest.fixture(scope="module")
def archive(spark, htmls, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive [1]")
    rows = [
        (n, None if n else "http://a.example/é b\r\nX: y", html)
        for n, html in enumerate(htmls)
    ]
    pages = make_pages_df(spark, [*rows, rows[2], (None, None, "no id")])
    warc.write_archive(pages, str(archive_dir), frame_bytes=1500, bundle_bytes=100_000)
    return archive_dir


def test_payloads_round_trip_and_duplicates_become_revisits(spark, htmls, archive):
    records = warc.resolve_revisits(warc.read_archive(spark, str(archive)), "payload")
    assert_same_rows(
        records.selectExpr("page_id", "STRING(payload)", "record_type", "refers_to"),
        [
            (
                n,
                html or "",
                *(("revisit", 2) if n > 2 and html == htmls[2] else ("response", None)),
            )
            for n, html in enumerate(htmls)
        ],
    )
    urls = {row.url for row in records.collect()}
    assert urls == {"about:blank", "http://a.example/%C3%A9%20b%0D%0AX:%20y"}


def test_index_locates_records_in_standard_zstd_frames(spark, htmls, archive):
    bundles = {
        path.name: path.read_bytes() for path in archive.glob("bundles/*.warc.zst")
    }
    index = warc.read_index(spark, str(archive)).orderBy("frame", "offset").collect()
    assert len(bundles) > 1 and len(index) == len(htmls)
    for name, content in bundles.items():
        reader = SeekableReader(io.BytesIO(content))
        records = []
        for entry in (entry for entry in index if entry.bundle == name):
            records.append(reader.frame(entry.frame)[entry.offset :][: entry.length])
            assert parse_record(records[-1], 0)[0]["record_id"] == entry.record_id
        zstd_reader = zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        )
        assert zstd_reader.read() == b"".join(records)


def test_fetches_records_by_id(spark, htmls, archive):
    record_ids = spark.createDataFrame(
        [(record_id(n),) for n in (9, 9, 300, -1)], "record_id string"
    )
    actual = warc.fetch_records(record_ids, str(archive)).selectExpr(
        "page_id", "STRING(payload)"
    )
    assert_same_rows(actual, [(9, htmls[9]), (300, htmls[300])])


def test_detects_corruption():
    record = page_record(
        {"page_id": 1, "url": None, "payload": b"body", "refers_to": None}, "now"
    )
    # Both records and the bundle are intentionally corrupted.
    for corrupted in (record.replace(b"body", b"bodY"), record[:-1]):
        with pytest.raises(ValueError):
            parse_record(corrupted, 0)
    writer = SeekableWriter(file := io.BytesIO(), frame_bytes=10)
    writer.append(record)
    writer.finish()
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(file.getvalue()[:-1]))
    with pytest.raises(ValueError, match="checksum"):
        SeekableReader(
            io.BytesIO(file.getvalue()[:-13] + bytes(4) + file.getvalue()[-9:])
        ).frame(0)


def test_task_retry_does_not_drop_or_duplicate_records(spark, tmp_path, monkeypatch):
    crash_marker = tmp_path / "lost"

    def flaky_page_record(page, date):
        if page["page_id"] == 5 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return page_record(page, date)

    monkeypatch.setattr(warc, "page_record", flaky_page_record)
    pages = make_pages_df(spark, [(n, None, f"page {n}") for n in range(9)]).coalesce(1)
    warc.write_archive(pages, f"{tmp_path}/archive", frame_bytes=1)
    assert crash_marker.exists()
    rows = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    assert sorted(row.page_id for row in rows) == list(range(9))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_archived_pages_reports_every_sample_page(spark, sample_tables):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        read_sample_rows(sample_tables, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        refers_to = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page["page_id"])
        digest = hashlib.sha256(payload).hexdigest()
        record_type = "response" if refers_to is None else "revisit"
        expected.append((page["page_id"], len(payload), digest, record_type, refers_to))
    assert_same_rows(queries.archived_pages(spark, sample_tables), expected)
