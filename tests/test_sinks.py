"""Tests for sink output, including repeated and interrupted writes."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from quayside.operators import parts
from quayside.operators.lineage import PINNED_RUN
from quayside.plans.feed_union import union_feed_files
from quayside.plans.mixed_job import convert_landing
from quayside.sinks import datasets, keyed
from quayside.sinks.datasets import rewrite_dataset, write_parquet
from quayside.sinks.keyed import KeyedDataset
from quayside.sources.files import read_parquet
from tests.helpers import (
    assert_same_rows,
    make_landing,
    snapshot_mtimes,
    read_stored_rows,
)


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(parts, "MIN_PART_BYTES", 1)
    monkeypatch.setattr(parts, "MAX_PART_BYTES", 20_000)


@pytest.fixture
def stop_while_overwriting(monkeypatch):
    """Return a callable that makes the next rewrite fail after truncating its target files."""

    def truncate_then_fail(df, path, *args, **kwargs):
        monkeypatch.undo()
        for file in Path(path).rglob("*.parquet"):
            file.write_bytes(b"")
        raise OSError("made-up outage")

    return lambda: monkeypatch.setattr(datasets, "write_parquet", truncate_then_fail)


def test_write_parquet_supports_overwrite_and_append(spark, tmp_path):
    path = str(tmp_path / "rows")
    counts = [write_parquet(spark.range(n), path, "overwrite") for n in (5, 0, 3)]
    counts.append(write_parquet(spark.range(2), path, "append"))
    assert counts == [5, 0, 3, 2]
    assert sorted(read_stored_rows(tmp_path / "rows")) == [(0,), (0,), (1,), (1,), (2,)]


def test_large_file_is_written_in_parallel_with_consistent_schema(
    spark, tmp_path, small_parts
):
    numbers = [*range(20_000), 0.5]
    files = [
        ("a.csv", "\n".join(map(str, ["n", *numbers]))),
        ("b.json", "\n".join(f'{{"n": {n}}}' for n in numbers)),
    ]
    convert_landing(make_landing(spark, tmp_path, files), f"{tmp_path}/out", PINNED_RUN)
    for stem in "ab":
        df = read_parquet(spark, f"{tmp_path}/out/{stem}_processed")
        row_counts = [
            row[1] for row in df.groupBy("_metadata.file_name").count().collect()
        ]
        assert max(row_counts) < len(numbers) / 3
        assert sorted(row.n for row in df.collect()) == sorted(numbers)


def test_large_feed_is_written_in_parallel_with_consistent_schema(
    spark, tmp_path, small_parts
):
    files = [("f/big.csv", "n\n" + "\n".join(map(str, range(20_000))))]
    files += [(f"f/{n}.csv", f"Note,N\nx,{n}.5") for n in range(20)]
    result = union_feed_files(
        make_landing(spark, tmp_path, files), f"{tmp_path}/out", PINNED_RUN
    )
    assert result.folders.first().n_parts > 3
    assert_same_rows(
        read_parquet(spark, f"{tmp_path}/out/feed_f").select(
            "n", "note", "source_file"
        ),
        [(n, None, "big.csv") for n in range(20_000)]
        + [(n + 0.5, "x", f"{n}.csv") for n in range(20)],
    )


def test_dataset_can_be_rewritten_in_place(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/rows")
    assert (
        rewrite_dataset(
            spark, f"{tmp_path}/rows", "id long", lambda df: df.where("id < 2")
        )
        == 2
    )
    assert sorted(read_stored_rows(tmp_path / "rows")) == [(0,), (1,)]
    assert [path.name for path in tmp_path.iterdir()] == ["rows"]


def test_failed_transform_leaves_dataset_unchanged(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/rows")
    before = snapshot_mtimes(tmp_path / "rows")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        rewrite_dataset(
            spark, f"{tmp_path}/rows", "id long", lambda df: df.where("1 div id > 0")
        )
    assert snapshot_mtimes(tmp_path / "rows") == before


def test_interrupted_rewrite_is_recovered_exactly_once(
    spark, tmp_path, stop_while_overwriting
):
    path = f"{tmp_path}/rows"
    spark.range(10).write.parquet(path)
    stop_while_overwriting()
    with pytest.raises(OSError):
        rewrite_dataset(spark, path, "id long", lambda df: df.where("id < 4"))
    assert rewrite_dataset(spark, path, "id long", lambda df: df.where("id > 1")) == 2
    assert rewrite_dataset(spark, path, "id long", lambda df: df) == 2


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    dataset = KeyedDataset(spark, f"{tmp_path}/t [1]", "id long, note string", "id")
    dataset.append(
        spark.range(0, 200_000, 1, 40).selectExpr("id", "sha1(STRING(id)) AS note")
    )
    before = snapshot_mtimes(tmp_path)
    changes = spark.range(0, 201_000, 1000).selectExpr("id", "'new' AS note")
    assert dataset.replace(changes, changes) == (200, 201)
    after = snapshot_mtimes(tmp_path)
    sizes = {name: (tmp_path / name).stat().st_size for name in after}
    assert before.items() < after.items()
    assert sum(sizes[name] for name in before) > 0.99 * sum(sizes.values())
    assert dataset.read().selectExpr("count(*)", "count_if(note = 'new')").first() == (
        200_001,
        201,
    )


def test_compaction_preserves_rows_and_supports_later_commits(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key string, n long")

    dataset = KeyedDataset(spark, f"{tmp_path}/t", "key string, n long", "key")
    dataset.append(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    dataset.replace(make_df(("a", 0)), make_df(("a", 5)))
    dataset.append(make_df(("a", 6)))
    assert dataset.compact() == 4
    assert dataset.replace(make_df(("b", 0)), make_df()) == (1, 0)
    assert_same_rows(dataset.read(), [("a", 5), ("a", 6), (None, 4)])


def test_interrupted_replace_leaves_dataset_unchanged(spark, tmp_path, monkeypatch):
    def open_dataset():
        return KeyedDataset(spark, f"{tmp_path}/rows", "id long", "id")

    def write_then_fail(*args):
        monkeypatch.undo()
        write_parquet(*args)
        raise OSError("made-up outage")

    open_dataset().append(spark.range(3))
    monkeypatch.setattr(keyed, "write_parquet", write_then_fail)
    with pytest.raises(OSError):
        open_dataset().replace(spark.range(2), spark.range(7, 9))
    assert sorted(row.id for row in open_dataset().read().collect()) == [0, 1, 2]
    open_dataset().replace(spark.range(1), spark.range(5, 6))
    assert sorted(row.id for row in open_dataset().read().collect()) == [1, 2, 5]


def test_keyed_dataset_rejects_plain_parquet_directory(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/rows")
    with pytest.raises(ValueError, match="has no commits"):
        KeyedDataset(spark, f"{tmp_path}/rows", "id long", "id")
