"""Tests for DataFrame operators, comparing skew-resistant ones with their plain equivalents."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from quayside.operators import lookup
from quayside.operators.fields import select_fields, preview
from quayside.operators.lineage import Run, with_lineage, with_processed_at
from quayside.operators.lookup import LookupTable, hash_salt
from quayside.operators.ordering import (
    RunningAggregate,
    keep_first_per_key,
    keep_last_per_key,
    with_running,
    with_window_aggregates,
)
from quayside.operators.trees import find_roots
from tests.helpers import (
    NO_BROADCASTS,
    NO_COALESCING,
    assert_same_rows,
    get_executed_plan,
    settings,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    value_expr = "nullif(pmod(hash(id), 9), 0) AS value"
    return spark.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 41) AS key", value_expr
    )


@pytest.fixture
def names(spark):
    return spark.range(30).selectExpr("id AS key", "repeat('x', 100) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", [{}, NO_BROADCASTS], ids=["broadcast", "salted"])
def test_lookup_join_matches_plain_join(spark, rows, names, how, session):
    with settings(spark, session):
        joined = LookupTable(names, "key").attach(rows, hash_salt("id"), how=how)
        assert ("BroadcastHashJoin" in get_executed_plan(joined)) == (not session)
        assert_same_rows(joined, rows.join(names, "key", how))


def test_broadcast_depends_on_measured_size_of_selected_columns(
    spark, rows, names, monkeypatch
):
    monkeypatch.setattr(lookup, "MEASURED_BROADCAST_BYTES", 3000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        table = LookupTable(names, "key")
        assert "Broadcast" in get_executed_plan(table.attach(rows, hash_salt("id"), []))
        assert "Broadcast" not in get_executed_plan(
            table.attach(rows, hash_salt("id"), ["name"], "left")
        )
        assert table.where("key = 2").fits(["key", "name"])


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, names):
    with settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        joined = LookupTable(names, "key").attach(rows, hash_salt("id"), how="left")
        max_partition_rows = (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
    assert max_partition_rows < 6000 / 6


@pytest.mark.parametrize("bucket", ["id div 50", None], ids=["given", "sampled"])
def test_running_aggregates_are_independent_of_bucketing(spark, rows, bucket):
    aggregates = {
        f"{function}_{exclusive}_{backward}": RunningAggregate(
            function, "value", exclusive, backward
        )
        for function in ("sum", "min", "max")
        for exclusive in (False, True)
        for backward in (False, True)
    }
    with settings(spark, NO_COALESCING):
        bucketed_df = with_running(
            rows, ["key"], ["id"], bucket and expr(bucket), **aggregates
        )
    assert_same_rows(
        bucketed_df, with_window_aggregates(rows, ["key"], ["id"], **aggregates)
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr("'hot' AS key", "0 AS time", "id")
    with settings(spark, NO_COALESCING):
        numbered = with_running(
            skewed_df, ["key"], ["time", "id"], n=RunningAggregate("sum", "1")
        )
        partitions = (
            numbered.where("n = id + 1").groupBy(spark_partition_id()).count().collect()
        )
    row_counts = [partition["count"] for partition in partitions]
    assert sum(row_counts) == 6000 and max(row_counts) < 6000 / 2


def test_running_aggregates_match_expected_values(spark):
    df = spark.createDataFrame(
        [(1, 1, 5), (1, 2, None), (1, 9, 3)], "key int, id int, v int"
    )
    prefix_sum = RunningAggregate("sum", "v", exclusive=True)
    suffix_max = RunningAggregate("max", "v", backward=True)
    result = with_running(
        df, ["key"], ["id"], expr("id div 2"), before=prefix_sum, ahead=suffix_max
    )
    assert_same_rows(
        result.select("id", "before", "ahead"), [(1, 0, 5), (2, 5, 3), (9, 5, 3)]
    )


def test_deduplication_keeps_one_complete_row_per_key(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, None), (2, 1, "c")], "k int, n int, v string"
    )
    assert_same_rows(keep_last_per_key(df, ["k"], ["n"]), [(1, 2, None), (2, 1, "c")])
    assert_same_rows(keep_first_per_key(df, ["k"], ["n"]), [(1, 1, "a"), (2, 1, "c")])


def test_find_roots_handles_chain_star_and_random_tree(spark):
    rng = random.Random(2)
    edges = [(n, n - 1) for n in range(1, 1000)]
    edges += [(n, 1000) for n in range(1001, 2000)]
    edges += [(n, rng.randrange(2000, n)) for n in range(2001, 3000)]
    roots = find_roots(spark.createDataFrame(edges, "node long, parent long"))
    assert_same_rows(roots, [(node, node // 1000 * 1000) for node, _ in edges])


def test_select_fields_preserves_requested_order(spark):
    df = spark.sql("SELECT 1 AS id, named_struct('x', 2) AS `a.b`, 3 AS other")
    assert select_fields(df, ["a.b", "absent", "ID", "id"]).columns == ["a.b", "id"]
    with pytest.raises(ValueError, match="absent"):
        select_fields(df, ["id", "absent"], strict=True)


def test_preview_is_deterministic_when_ordered(rows):
    assert preview(rows).count() == 5
    assert [row.id for row in preview(rows, 3, ["key", "id"]).collect()] == [0, 2, 4]


def test_lineage_overwrites_conflicting_input_columns(spark):
    run = Run("nightly", datetime(2025, 1, 2))
    result = with_lineage(
        spark.sql("SELECT 'old' AS Source_File, 1 AS n"), run, lit("a.csv")
    )
    assert result.columns == ["n", "processed_at", "source_file", "processing_job"]
    assert tuple(result.first()) == (1, run.processed_at, "a.csv", "nightly")


def test_processed_at_is_evaluated_once_in_utc(spark):
    before = datetime.now(timezone.utc).replace(tzinfo=None)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result = with_processed_at(spark.range(20))
        after = datetime.now(timezone.utc).replace(tzinfo=None)
        [processed_at] = {
            row.processed_at for row in result.collect() + result.collect()
        }
    assert before <= processed_at <= after
