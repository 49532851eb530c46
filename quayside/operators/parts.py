"""Partitioning of a run's records into parts, each written by one task as one Parquet file."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Bounds on the input bytes per part. Within them, parts are sized to give each core a few.
MIN_PART_BYTES = 4 << 20
MAX_PART_BYTES = 128 << 20
_PARTS_PER_CORE = 4
_MAX_TASKS_PER_CORE = 16

# Creating a file takes about as long as converting this much text.
_FILE_COST_BYTES = 32 << 10

# Number of consecutive records kept in the same part, because they compress well together.
_RUN_LENGTH = 64


@dataclass(frozen=True)
class PartitionPlan:
    """The target input bytes per part and the number of write tasks for a run."""

    part_bytes: int
    n_tasks: int

    @classmethod
    def of(cls, spark: SparkSession, n_bytes: int, n_folders: int) -> PartitionPlan:
        cores = spark.sparkContext.defaultParallelism
        cost_bytes = max(n_bytes + n_folders * _FILE_COST_BYTES, 1)
        target_bytes = math.ceil(cost_bytes / (_PARTS_PER_CORE * cores))
        part_bytes = min(max(target_bytes, MIN_PART_BYTES), MAX_PART_BYTES)
        return cls(
            part_bytes,
            min(math.ceil(cost_bytes / part_bytes), _MAX_TASKS_PER_CORE * cores),
        )

    def n_parts(self, n_bytes: str = "n_bytes") -> str:
        """Return SQL for the number of parts needed for ``n_bytes`` of input, at least one."""
        return f"int(greatest(ceil({n_bytes} / {self.part_bytes}), 1))"

    def every_part(self, n_bytes: str = "n_bytes") -> str:
        """Return SQL that explodes a file's row into one row per part index."""
        return f"explode(sequence(0, {self.n_parts(n_bytes)} - 1))"

    def part_of(self, position: str, n_bytes: str = "n_bytes") -> str:
        """Return SQL for the part index of the record at ``position`` in a file."""
        hash_sql = f"xxhash64(upload_id, {position} div {_RUN_LENGTH})"
        return f"int(pmod({hash_sql}, {self.n_parts(n_bytes)}))"
