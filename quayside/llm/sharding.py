"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup, Zadimoghaddam, 2018).

Each shard owns many virtual nodes, and a key is assigned to the first node clockwise from its
hash. Once a shard reaches capacity, further keys overflow to the next available shard clockwise.
This guarantees balanced shards, and when a shard is added, most reassigned keys move to it.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, shiftright, xxhash64

from quayside.llm.inputs import hash_range_bucket, deduplicate_by_id
from quayside.llm.scratch import materialize, self_cleaning
from quayside.operators.ordering import RunningAggregate, with_running

_RING_START, _RING_END = -(2**63), 2**63 - 1


class HashRing:
    """The virtual nodes of ``n_shards`` shards, in clockwise order."""

    def __init__(self, n_shards: int, n_virtual: int):
        names = (
            f"{shard}/{node}" for shard in range(n_shards) for node in range(n_virtual)
        )
        hashes = b"".join(hashlib.sha256(name.encode()).digest()[:8] for name in names)
        self.points, order = np.unique(np.frombuffer(hashes, "<i8"), return_index=True)
        self.owners = (order // n_virtual).astype(np.int32)
        self.sector_shift = 64 - len(self.points).bit_length()

    def arcs(self, remaining_capacity: np.ndarray) -> pa.Table:
        """Return the hash ranges that map to each shard with remaining capacity.

        Ranges are split at fixed-width sector boundaries, so keys can be matched by an equi-join.
        """
        has_capacity = remaining_capacity[self.owners] > 0
        points = self.points[has_capacity]
        owners = self.owners[has_capacity]
        sectors = np.arange(
            _RING_START >> self.sector_shift, (_RING_END >> self.sector_shift) + 1
        )
        lower_bounds = np.union1d(sectors << self.sector_shift, points + 1)
        shards = owners.take(np.searchsorted(points, lower_bounds), mode="wrap")
        return pa.table(
            {
                "sector": lower_bounds >> self.sector_shift,
                "low": lower_bounds,
                "high": np.append(lower_bounds[1:] - 1, _RING_END),
                "shard": shards,
                "room": remaining_capacity[shards],
            }
        )


def shard_capacities(n_keys: int, n_shards: int, slack: float) -> np.ndarray:
    """Distribute ``1 + slack`` slots per key across shards; capacities differ by at most one."""
    base_capacity, remainder = divmod(n_keys + math.ceil(slack * n_keys), n_shards)
    return base_capacity + (np.arange(n_shards) < remainder)


@self_cleaning
def assign_shards(
    docs: DataFrame, n_shards: int, slack: float = 0.0, n_virtual: int = 256
) -> DataFrame:
    """Assign each distinct ``doc_id`` a ``shard`` and a consecutive, zero-based ``slot`` in it.

    No shard exceeds ``1 + slack`` times the mean size, rounded up; with no slack, sizes differ by
    at most one. More slack means fewer passes, and fewer reassignments when ``n_shards`` changes.
    A full shard keeps the keys from the earliest passes, breaking ties by lowest secondary hash.
    Assignment depends only on ids, so source or text skew has no effect. Null ids are ignored.

    Each pass ranks only the overflow keys from the previous pass and fills at least one shard.
    """
    if n_shards < 1 or n_virtual < 1 or slack < 0:
        raise ValueError(
            "n_shards and n_virtual must be positive, and slack not negative"
        )
    ring = HashRing(n_shards, n_virtual)
    unassigned = materialize(docs.select("doc_id").dropna().distinct())
    n_unassigned = unassigned.count()
    capacities = shard_capacities(n_unassigned, n_shards, slack)
    remaining_capacity = capacities.copy()
    capacity_sql = (
        f"{capacities.min()}L + INT(shard < {(capacities > capacities.min()).sum()})"
    )
    assignments = [unassigned.selectExpr("doc_id", "0 AS shard", "0L AS slot").limit(0)]
    while n_unassigned:
        ranked = materialize(
            _assign_and_rank_keys(unassigned, n_unassigned, ring, remaining_capacity)
        )
        accepted = ranked.where("rank < room")
        assignments.append(
            accepted.selectExpr("doc_id", "shard", f"{capacity_sql} - room + rank")
        )
        unassigned = ranked.where("rank >= room").select("doc_id")
        for shard, n_accepted in accepted.groupBy("shard").count().collect():
            remaining_capacity[shard] -= n_accepted
            n_unassigned -= n_accepted
    return reduce(DataFrame.union, assignments)


def _assign_and_rank_keys(
    keys: DataFrame, n_keys: int, ring: HashRing, remaining_capacity: np.ndarray
) -> DataFrame:
    """Map each key to the next shard clockwise with capacity, and ``rank`` it within that shard."""
    hash_ranges = keys.sparkSession.createDataFrame(ring.arcs(remaining_capacity))
    candidates = (
        keys.withColumn("point", xxhash64("doc_id"))
        .withColumn("sector", shiftright("point", ring.sector_shift))
        .join(broadcast(hash_ranges), "sector")
        .where("point BETWEEN low AND high")
        .selectExpr("doc_id", "shard", "room", "xxhash64(point) AS draw")
    )
    rank = RunningAggregate("sum", "1L", exclusive=True)
    return with_running(
        candidates,
        ["shard"],
        ["draw", "doc_id"],
        hash_range_bucket("draw", n_keys),
        rank=rank,
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, slack: float = 0.0) -> None:
    """Write the documents to a new Parquet dataset, partitioned by shard and sorted by slot.

    Existing ``shard`` and ``slot`` columns are replaced. Rows with a null id are dropped, and rows
    with the same id are deduplicated by keeping the one with the maximum text.
    """
    deduped = deduplicate_by_id(docs.drop("shard", "slot"), "doc_id", "text")
    sharded = deduped.join(assign_shards(deduped, n_shards, slack), "doc_id")
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
