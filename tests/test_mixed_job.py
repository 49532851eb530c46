"""Tests for the mixed-format job's scan counts and handling of malformed input."""

import re

import pytest
from pyspark.sql.functions import lit

from quayside.operators.lineage import PINNED_RUN
from quayside.plans.mixed_job import convert_landing
from quayside.sources.json_scan import JsonScan
from tests import awkward
from tests.helpers import (
    NO_BROADCASTS,
    assert_same_rows,
    make_landing,
    get_executed_plan,
    record_written_plans,
    settings,
    read_stored_rows,
)

FILES = [
    ("a.csv", "n,word\n" + "\n".join(f"{n},x" for n in range(50))),
    ("b.json", '{"id": 1}\n{"id": 2.5}'),
    ("c.json", '[\n{"id": 3}\n]'),
]
REUSED_EXCHANGE_PATTERN = r"ReusedExchange \[upload_id\S+ part\S+ text"


def final_part(plan: str) -> str:
    return plan.partition("\n+- == Initial Plan ==")[0]


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the final adaptive plan of every checkpointed DataFrame."""
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(final_part(get_executed_plan(df)))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


def count_line_table_scans(plans: list[str]) -> int:
    return len(
        re.findall(
            r"FileScan .*/upload_lines\.parquet", "".join(map(final_part, plans))
        )
    )


def test_inference_and_writing_share_one_scan_per_format(
    spark, tmp_path, checkpointed_plans
):
    convert_landing(make_landing(spark, tmp_path, FILES), f"{tmp_path}/out", PINNED_RUN)
    (write_plan,) = (plan for plan in checkpointed_plans if "bit_and" in plan)
    assert write_plan.count("FileScan") == 2
    assert len(re.findall(REUSED_EXCHANGE_PATTERN, write_plan)) == 2


def test_records_are_joined_to_file_metadata_once(spark, tmp_path, checkpointed_plans):
    with settings(spark, NO_BROADCASTS):
        convert_landing(
            make_landing(spark, tmp_path, FILES), f"{tmp_path}/out", PINNED_RUN
        )
    (write_plan,) = (plan for plan in checkpointed_plans if "bit_and" in plan)
    # One join each for CSV, JSON Lines and multiline records.
    assert len(re.findall(r"SortMergeJoin \[upload_id\S+ _salt", write_plan)) == 3
    assert len(re.findall(REUSED_EXCHANGE_PATTERN, write_plan)) == 2


def test_small_json_subset_needs_only_one_table_scan(
    spark, tmp_path, monkeypatch, checkpointed_plans
):
    written_plans = record_written_plans(monkeypatch)
    convert_landing(make_landing(spark, tmp_path, FILES), f"{tmp_path}/out", PINNED_RUN)
    # The other two scans are for CSV: one reads the headers, one the records.
    assert count_line_table_scans(checkpointed_plans + written_plans) == 3


@pytest.mark.parametrize(
    "size, other_bytes, is_copied",
    [(10, 1000, True), (1000, 10, False), (None, 1000, False)],
)
def test_json_is_materialized_only_if_known_to_be_small_fraction_of_input(
    spark, tmp_path, size, other_bytes, is_copied
):
    landing = make_landing(spark, tmp_path, FILES).of_format("json")
    uploads = landing.uploads.withColumn("size_bytes", lit(size).cast("bigint"))
    records = JsonScan(landing.with_uploads(uploads), other_bytes).records()
    assert (
        any("/upload_lines.parquet/" in path for path in records.inputFiles())
        != is_copied
    )
    assert_same_rows(
        records.select("text"), [('{"id": 1}',), ('{"id": 2.5}',), ('{"id": 3}',)]
    )


@pytest.mark.parametrize("session, n_rows", [({}, 1), ({}, 500), (NO_BROADCASTS, 500)])
def test_edge_case_lines_do_not_affect_schemas_or_row_counts(
    spark, tmp_path, session, n_rows
):
    # All data is synthetic, and cut.json is intentionally truncated.
    files = [
        ("narrow.csv", "n\n1,surplus,cells\n\n1\n1\n,x"),
        ("wide.csv", "a,b,c,d\n1\n2,2.5,true,x,surplus"),
        ("lines.json", '{"id": 1}\n \n{"id": 1}\n{"id": null}\n{}'),
        ("array.json", '[{"id": 1},\n{"id":\n"x"}]'),
        ("header.csv", "a,b"),
        ("empty.csv", None),
        ("nothing.json", None),
        ("cut.csv", "n\n" + "\n".join(["7"] * n_rows)),
        ("cut.json", '{"id": 1}\n{"id":'),
    ]
    csv_id, _, json_id = (
        row[0] for row in awkward.build_landing_rows(files)["uploads"][:3]
    )
    invalid_lines = [
        (csv_id, 99, None),
        (json_id, 99, None),
        (None, 1, "x"),
        (5, 1, "x"),
        (5, 1, "x"),
    ]
    awkward.write_table(tmp_path, "upload_lines", invalid_lines, "strays")
    root = tmp_path / "out"
    with settings(spark, session):
        report = convert_landing(
            make_landing(spark, tmp_path, files), str(root), PINNED_RUN
        )

    assert_same_rows(
        report.select(
            "object_key", "status", "schema_text", "rows_read", "rows_written"
        ),
        [
            ("narrow.csv", "written", "n:int", 4, 4),
            ("wide.csv", "written", "a:int,b:double,c:boolean,d:string", 2, 2),
            ("lines.json", "written", "id:bigint", 4, 4),
            ("array.json", "written", "id:string", 2, 2),
            ("header.csv", "written", "a:string,b:string", 0, 0),
            ("empty.csv", "written", "", 0, 0),
            ("nothing.json", "written", "", 0, 0),
            ("cut.csv", "written", "n:int", n_rows, n_rows),
            ("cut.json", "failed", None, None, 0),
        ],
    )
    assert_same_rows(
        read_stored_rows(root / "narrow_processed", "n"), [(1,), (1,), (1,), (None,)]
    )
    assert_same_rows(
        read_stored_rows(root / "lines_processed", "id"), [(1,), (1,), (None,), (None,)]
    )
    assert_same_rows(read_stored_rows(root / "array_processed", "id"), [("1",), ("x",)])


def convert_with_repeated(spark, base_dir, object_key: str):
    duplicates = [
        row
        for row in awkward.build_landing_rows(FILES)["uploads"]
        if row[1] == object_key
    ]
    awkward.write_table(base_dir, "uploads", duplicates, "again")
    return convert_landing(
        make_landing(spark, base_dir, FILES), f"{base_dir}/out", PINNED_RUN
    )


@pytest.mark.parametrize("key", ["a.csv", "b.json"])
def test_duplicate_line_delimited_upload_fails_the_run(spark, tmp_path, key):
    with pytest.raises(RuntimeError, match="are not the records read"):
        convert_with_repeated(spark, tmp_path, key)


def test_duplicate_json_array_upload_writes_no_rows(spark, tmp_path):
    report = convert_with_repeated(spark, tmp_path, "c.json").where(
        "object_key = 'c.json'"
    )
    assert_same_rows(report.select("status", "rows_written"), [("failed", 0)] * 2)
