"""Tests for the location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from quayside import storage
from quayside.operators.checkpoints import eager_checkpoint, checkpoint_to_parquet
from quayside.session import scratch_space, ensure_shared_dir, new_work_dir
from tests.helpers import snapshot_mtimes


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoint_dir = Path(
        storage.strip_scheme_and_host(spark.sparkContext.getCheckpointDir())
    )
    df = eager_checkpoint(spark.range(3))
    assert shared_dir in checkpoint_dir.parents and any(checkpoint_dir.glob("rdd-*"))
    assert (
        shared_dir
        in Path(storage.strip_scheme_and_host(new_work_dir(spark, "x"))).parents
    )
    assert df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_space_deletes_only_its_own_tables(spark):
    outer_df = checkpoint_to_parquet(spark.range(3), "outside")
    with scratch_space(spark):
        [scratch_file] = checkpoint_to_parquet(
            spark.range(0, 3, 1, 1), "inside"
        ).inputFiles()
        assert storage.exists(spark, scratch_file)
    assert not storage.exists(spark, scratch_file)
    assert outer_df.count() == 3


def test_staging_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("x")
    with pytest.raises(FileExistsError):
        storage.StagingFolder(spark, str(tmp_path))
    assert list(snapshot_mtimes(tmp_path)) == ["precious"]
