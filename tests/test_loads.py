"""Tests for the data and metrics that load jobs produce. All person records are synthetic."""

import gzip
from datetime import datetime

import pytest

from quayside.operators.lineage import LINEAGE_COLUMNS, PINNED_RUN
from quayside.plans.feeds import FeedLoad, load_checked_feed, merge_feed
from quayside.plans.gzip_job import convert_archives
from quayside.plans.maintenance import compact
from quayside.plans.mixed_job import convert_landing
from quayside.plans.multiline_job import load_multiline
from quayside.plans.persons import get_or_create_person_table, upsert_persons
from quayside.sinks.keyed import KeyedDataset
from quayside.sources import gzip_scan, text_splits
from quayside.sources.files import read_parquet
from quayside.sources.landing import Landing
from quayside.sources.persons import read_person_lines
from tests import awkward
from tests.brute_force.tables import Tables
from tests.helpers import assert_same_rows, make_landing, read_stored_rows

SCHEMA = {"name": "string", "age": "int"}


def test_edge_case_outputs_are_readable_by_spark(spark, tmp_path, awkward_tables):
    report = convert_landing(
        Landing.from_tables(spark, awkward_tables), str(tmp_path), PINNED_RUN
    )
    written = report.where("status = 'written'").collect()
    assert {f"{p.name}/" for p in tmp_path.glob("*_processed")} == {
        r.output_dir for r in written
    }
    for result in written:
        df = read_parquet(
            spark, str(next((tmp_path / result.output_dir).glob("*.parquet")))
        )
        lineage = (PINNED_RUN.processed_at, result.source_file, PINNED_RUN.job_name)
        assert tuple(df.columns[-3:]) == LINEAGE_COLUMNS
        assert [row[-3:] for row in df.collect()] == [lineage] * result.rows_read


def test_only_valid_archives_are_written(spark, tmp_path, awkward_tables):
    convert_archives(
        Landing.from_tables(spark, awkward_tables), str(tmp_path), PINNED_RUN
    )
    stems = {path.name.removesuffix("_processed") for path in tmp_path.iterdir()}
    assert stems == {"z.csv", "two.csv", "empty.csv"}
    rows = read_stored_rows(tmp_path / "z.csv_processed", "n", "source_file")
    assert sorted(rows) == [(1, "z.csv.GZ"), (2, "z.csv.GZ")]


def test_chunked_decompression_preserves_line_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_splits, "_CHUNK_BYTES", 7)
    lines = ["größe" * (n % 4) for n in range(50)]
    landing = make_landing(
        spark, tmp_path, [("a.csv.gz", gzip.compress("\n".join(lines).encode()))]
    )
    assert_same_rows(
        gzip_scan.decompress_archives(landing).lines.drop("upload_id"),
        enumerate(lines, 1),
    )


def test_every_record_is_loaded_or_quarantined(spark, tmp_path):
    files = [
        ("a.csv", "AGE,name\n30,Mira\n,\nn/a,Tomas\n1\n1,2,3"),
        ("b.csv", "name\nInes"),
    ]
    paths = f"{tmp_path}/good", f"{tmp_path}/bad"
    result = load_checked_feed(
        make_landing(spark, tmp_path, files), SCHEMA, *paths, PINNED_RUN
    )
    assert result == FeedLoad(rows_read=6, rows_written=2, rows_rejected=4)
    assert_same_rows(
        read_stored_rows(tmp_path / "good", "name", "age"), [("Mira", 30), (None, None)]
    )
    assert_same_rows(
        read_stored_rows(tmp_path / "bad", "reason", "raw_text"),
        [("age", "n/a,Tomas"), ("short", "1"), ("long", "1,2,3"), ("header", "Ines")],
    )


def test_malformed_quoting_quarantines_only_affected_records(spark, tmp_path):
    text = 'name,age\n"Mira\n""M""",1\nTo"mas\n",2\nInes,3\n"open\nto the end'
    landing = make_landing(spark, tmp_path, [("a.csv", text)])
    result = load_multiline(
        landing, SCHEMA, f"{tmp_path}/good", f"{tmp_path}/bad", PINNED_RUN
    )
    assert (result.rows_written, result.records_set_aside) == (2, 2)
    assert_same_rows(
        read_stored_rows(tmp_path / "good", "name", "age"),
        [('Mira\n"M"', 1), ("Ines", 3)],
    )
    assert_same_rows(
        read_stored_rows(tmp_path / "bad", "line_no", "problem"),
        [(4, "stray_quote"), (5, "stray_quote"), (7, "unfinished"), (8, "unfinished")],
    )


def test_merge_feed_is_idempotent(spark, tmp_path):
    base_schema = "name string, age int, processed_at timestamp_ntz, source_file string"
    target = KeyedDataset(
        spark, f"{tmp_path}/t", f"{base_schema}, processing_job string", "source_file"
    )
    initial_files = [(f"{stem}.csv", "name,age\nMira,1\nMira,1") for stem in "abc"]
    merge_feed(
        make_landing(spark, tmp_path / "first", initial_files),
        SCHEMA,
        target,
        PINNED_RUN,
    )
    updates = make_landing(
        spark, tmp_path / "again", [("x/a.csv", "age\n2"), ("b.csv", None)]
    )
    results = [merge_feed(updates, SCHEMA, target, PINNED_RUN) for _ in range(2)]
    assert [(result.rows_removed, result.rows_written) for result in results] == [
        (4, 1),
        (1, 1),
    ]
    assert_same_rows(
        target.read().select("source_file", "name", "age"),
        [("a.csv", None, 2), ("c.csv", "Mira", 1), ("c.csv", "Mira", 1)],
    )


def test_upsert_persons_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_tables
):
    lines = read_person_lines(spark, awkward_tables)
    table = get_or_create_person_table(spark, f"{tmp_path}/p")
    is_early = f"delivered_at = TIMESTAMP_NTZ '{awkward.START}'"
    upsert_persons(lines.where(f"NOT {is_early}"), table)
    assert upsert_persons(lines.where(is_early), table).rows_updated == 0
    rows_before = table.read().select("id", "file_path", "line_no").collect()

    rerun = upsert_persons(lines, table)
    persons = Tables(awkward_tables).persons
    without_id = [
        (p.file_path, p.line_no) for p in persons if p.record.get("id") is None
    ]
    assert (rerun.rows_read, rerun.rows_inserted, rerun.rows_updated) == (
        len(persons),
        0,
        0,
    )
    assert rerun.rows_without_id == len(without_id)
    assert_same_rows(rerun.without_id.select("file_path", "line_no"), without_id)
    assert_same_rows(table.read().select("id", "file_path", "line_no"), rows_before)


@pytest.mark.parametrize("n_rows", [100, 101, 1050])
def test_compaction_preserves_rows_and_bounds_file_count_and_size(
    spark, tmp_path, n_rows
):
    rows = [(datetime(2024, 1, 31, 23), None)] * n_rows + [(datetime(2024, 2, 1), "x")]
    source_df = spark.createDataFrame(rows, "processed_at timestamp_ntz, name string")
    source_df.write.parquet(f"{tmp_path}/small")
    compacted = compact(
        read_parquet(spark, f"{tmp_path}/small"), f"{tmp_path}/large", max_rows=100
    )
    assert_same_rows(compacted.drop("load_month"), rows)
    rows_per_file = (
        compacted.where("load_month = '2024-01'").groupBy("_metadata.file_name").count()
    )
    row_counts = [row[1] for row in rows_per_file.collect()]
    min_files = -(-n_rows // 100)
    assert max(row_counts) <= 100 and min_files <= len(row_counts) <= 2 * min_files
