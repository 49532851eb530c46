"""Finding the root of every node in a forest of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.operators.checkpoints import measured

_HOPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, given acyclic edges from ``node`` to ``parent``.

    Uses pointer jumping: each node replaces its pointer with its target's pointer. Every pass
    quadruples the distance covered, so a chain of a million nodes needs about ten passes.
    """
    pointers = edges.selectExpr("node", "parent AS root", "false AS settled")
    while True:
        pointers, metrics = measured(pointers, n_open="count_if(NOT settled)")
        if not metrics["n_open"]:
            return pointers.drop("settled")
        active = pointers.where("NOT settled")
        for _ in range(_HOPS_PER_PASS):
            active = _jump_pointers(active, pointers)
        pointers = pointers.where("settled").unionByName(active).hint("rebalance")


def _jump_pointers(active: DataFrame, pointers: DataFrame) -> DataFrame:
    targets = pointers.toDF("target", "next_root", "next_settled")
    # A settled node joins on its own ID, so the root of a large tree does not become a hot key.
    return active.join(
        targets, expr("IF(settled, node, root) = target"), "left"
    ).selectExpr(
        "node",
        "IF(settled, root, coalesce(next_root, root)) AS root",
        "settled OR coalesce(next_settled, true) AS settled",
    )
