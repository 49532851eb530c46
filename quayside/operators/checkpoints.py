"""Checkpoint to the shared directory to truncate lineage and survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from quayside.session import ensure_shared_dir, new_work_dir
from quayside.storage import escape_glob


def observe_aggregates(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes SQL aggregates during the next action on ``df``."""
    observation = Observation()
    columns = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    return df.observe(observation, *columns), observation


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` immediately as a reliable checkpoint."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def measured(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Eagerly checkpoint ``df`` and compute SQL aggregates over it in the same pass."""
    df, observation = observe_aggregates(df, **aggregates)
    return eager_checkpoint(df), observation.get


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large ``df`` as Parquet to enable column pruning and predicate pushdown."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
