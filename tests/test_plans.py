"""Tests for column pruning, predicate pushdown, shuffles and partition sizing."""

import re

import pytest

from quayside.catalog import QUERIES
from quayside.operators import lookup
from quayside.operators.checkpoints import measured
from quayside.operators.lineage import PINNED_RUN
from quayside.operators.parts import MAX_PART_BYTES, PartitionPlan
from quayside.sources.csv_scan import CsvScan, DeclaredScan
from quayside.sources.landing import Landing
from tests.helpers import get_executed_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def landing(spark, sample_tables):
    return Landing.from_tables(spark, sample_tables)


def test_scan_prunes_unused_columns(spark, sample_tables):
    plan = get_executed_plan(QUERIES["detect_formats"](spark, sample_tables))
    assert "ReadSchema: struct<upload_id:bigint,object_key:string>" in plan


def test_dataset_filter_is_pushed_down(spark, sample_tables):
    plan = get_executed_plan(QUERIES["json_scan_recursive"](spark, sample_tables))
    assert "StringStartsWith(file_path,persons.json/)" in plan
    assert "Exchange" not in plan and plan.count("from_json(") == 1


def test_upload_id_filter_is_pushed_down_for_small_batch(landing):
    batch = landing.narrowed_to(landing.of_feed("meters").uploads)
    assert "PushedFilters: [In(upload_id" in get_executed_plan(batch.lines)


def test_typed_records_and_binary_files_are_not_shuffled(landing):
    for df in (
        DeclaredScan(landing.current(), {"age": "int"}).typed_records("source_file"),
        landing.current().selected_blobs("source_file"),
    ):
        assert "Exchange hashpartitioning" not in get_executed_plan(df)


def test_schema_inference_shuffles_only_partial_aggregates(landing):
    plan = get_executed_plan(CsvScan(landing).columns())
    assert re.search(
        r"Exchange hashpartitioning.*\n.*\bHashAggregate.*partial_bit_and", plan
    )


def test_header_detection_avoids_sort_and_reads_only_selected_uploads(
    landing, monkeypatch
):
    plans = []

    def measured_spy(df, **aggregates):
        plans.append(get_executed_plan(df))
        return measured(df, **aggregates)

    monkeypatch.setattr(lookup, "measured", measured_spy)
    CsvScan(landing.of_feed("meters"))
    before_first_shuffle = re.search(
        r"(\w+)\(keys=.*partial_count\(1\)(?s:.*)", plans[-1]
    )
    assert (
        before_first_shuffle[1] == "HashAggregate"
        and "Sort" not in before_first_shuffle[0]
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", before_first_shuffle[0])


def test_partition_size_is_capped_for_large_inputs(spark):
    partition_plan = PartitionPlan.of(spark, n_bytes=100 << 40, n_folders=10**6)
    n_parts = spark.sql(f"SELECT {partition_plan.n_parts(str(33 << 40))}").first()[0]
    assert (partition_plan.part_bytes, n_parts) == (
        MAX_PART_BYTES,
        (33 << 40) // MAX_PART_BYTES,
    )
