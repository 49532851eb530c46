"""Link counts and connected components from candidate pairs, without materializing every link.

A group of near-duplicates has a quadratic number of links, so the similarity operators never
materialize the full edge list. They group nearly identical items into *cohorts* and use similarity
bounds to accept or prune entire cohort pairs. The remaining pairs are verified exactly in tiles of
bounded size, each of which returns one row per item.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quayside.llm.batches import Batches, mark_group_starts, rebatch_by_group
from quayside.llm.scratch import materialize
from quayside.operators.trees import find_roots

TILE_SIZE = 256

_PROBE_BATCH_SIZE = 4096
_TILES_PER_BATCH = 256


def find_candidate_pairs(
    entries: DataFrame,
    probe: Callable[[np.ndarray, pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    sort_cols: tuple[str, ...] = (),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Search inverted lists for distinct candidate pairs with ``family_a`` < ``family_b``.

    ``entries`` has a ``list`` key, a ``family`` and any columns ``probe`` needs. A list with more
    than ``tile_side`` entries is hash-partitioned into stripes, and each pair of stripes forms one
    tile. ``probe`` receives tile numbers and entries, sorted by tile and ``sort_cols``, and returns
    the row indices of the matching pairs.
    """
    entries = materialize(entries)
    stripe_counts = materialize(
        entries.groupBy("list")
        .agg(count("*").alias("n"), expr("min(family) < max(family) AS mixed"))
        .where("mixed")
        .selectExpr("list", f"ceil(n / {tile_side}) AS n_stripes")
    )
    tiles = (
        entries.join(stripe_counts, "list")
        .withColumn("own", pmod(xxhash64(*entries.columns), "n_stripes"))
        .withColumn("other", expr("explode(sequence(0, n_stripes - 1))"))
        .where("own != other OR n_stripes = 1")
        .withColumn(
            "tile", expr("xxhash64(list, least(own, other), greatest(own, other))")
        )
        .drop("list", "own", "other", "n_stripes")
    )

    def probe_tiles(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "tile", _PROBE_BATCH_SIZE):
            families = batch["family"].to_numpy()
            idx_a, idx_b = probe(
                np.cumsum(mark_group_starts(batch["tile"].to_numpy())), batch
            )
            low, high = np.sort([families[idx_a], families[idx_b]], axis=0)
            pairs = pa.table({"family_a": low, "family_b": high}).filter(low < high)
            yield from pairs.group_by(pairs.column_names, False).aggregate(
                []
            ).to_batches()

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", *sort_cols)
    return sorted_tiles.mapInArrow(
        probe_tiles, "family_a bigint, family_b bigint"
    ).distinct()


def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``_<suffix>`` to every column name to mark one side (``a`` or ``b``) of a pair."""
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def aggregate_cohorts(
    members: DataFrame, tile_side: int, **agg_exprs: str
) -> DataFrame:
    """Return per-``cohort`` totals for :func:`count_links`, plus the aggregates ``agg_exprs``."""
    return members.groupBy("cohort").agg(
        F.min("node").alias("first_node"),
        F.sum("copies").alias("all_copies"),
        count("*").alias("n_members"),
        expr(f"ceil(count(*) / {tile_side}) AS n_chunks"),
        *(expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items()),
    )


def count_links(
    members: DataFrame,
    pairs: DataFrame,
    compare: Callable[[pa.StructArray, pa.StructArray, pa.StructScalar], np.ndarray],
) -> DataFrame:
    """Return ``node``, ``n_links`` and ``component_id`` for the members that have a link.

    ``members`` has ``node``, the number of ``copies`` it represents, its ``cohort`` and a
    ``payload``. ``pairs`` has one row per unordered pair of candidate cohorts, with the
    :func:`aggregate_cohorts` columns of both sides, a ``certain`` flag (all member pairs are
    guaranteed to be linked) and a ``context``. For pairs that are not ``certain``, ``compare``
    takes two chunks of members and the context and returns a boolean adjacency matrix.
    """
    pairs = materialize(pairs.where("cohort_a != cohort_b OR n_members_a > 1"))
    link_summaries = materialize(
        _guaranteed_links(members, pairs.where("certain")).unionByName(
            _verify_candidate_links(members, pairs.where("NOT certain"), compare)
        )
    )
    counts = link_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(link_summaries.select("node", "reaches"))
    return counts.join(roots, "node", "left").selectExpr(
        "node", "n_links", "coalesce(root, node) AS component_id"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node in a two-column edge list.

    The root is the minimum id in its component. Each iteration hooks every node to its smallest
    neighbour and contracts the resulting trees, which at least halves the number of nodes with
    remaining edges every two iterations.
    """
    edges = edges.toDF("a", "b").where("a != b")
    roots = edges.toDF("node", "root").limit(0)
    while not edges.isEmpty():
        edges_by_node = edges.groupBy(greatest("a", "b").alias("node"))
        contracted = find_roots(
            edges_by_node.agg(F.min(least("a", "b")).alias("parent"))
        )
        roots = materialize(
            _relabel_with_roots(roots, "root", contracted).unionByName(contracted)
        )
        edges = _relabel_with_roots(
            _relabel_with_roots(edges, "a", contracted), "b", contracted
        )
        edges = materialize(edges.where("a != b").distinct())
    return roots


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("old", "new"), col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).drop("old", "new")


def _guaranteed_links(members: DataFrame, pairs: DataFrame) -> DataFrame:
    endpoints = pairs.selectExpr(
        """inline(slice(array(
               struct(cohort_a AS cohort, all_copies_b AS partners),
               struct(cohort_b AS cohort, all_copies_a AS partners)
           ), 1, IF(cohort_a = cohort_b, 1, 2)))""",
        "least(first_node_a, first_node_b) AS reaches",
        "cohort_a = cohort_b AS inner",
    )
    cohort_links = endpoints.groupBy("cohort").agg(
        F.sum("partners").alias("partners"),
        F.max("inner").alias("inner"),
        F.min("reaches").alias("reaches"),
    )
    member_links = members.join(materialize(cohort_links), "cohort").selectExpr(
        "node", "partners - IF(inner, copies, 0) AS n_links", "reaches"
    )
    return member_links.union(pairs.selectExpr("first_node_a", "0L", "first_node_b"))


def _verify_candidate_links(
    members: DataFrame, pairs: DataFrame, compare: Callable
) -> DataFrame:
    chunk_counts = pairs.select("cohort_a", "n_chunks_a").union(
        pairs.select("cohort_b", "n_chunks_b")
    )
    chunks = (
        members.join(
            materialize(chunk_counts.toDF("cohort", "n_chunks").distinct()), "cohort"
        )
        .withColumn("chunk", expr("pmod(xxhash64(node), n_chunks)"))
        # Repartition to avoid skew: Spark would otherwise keep an entire cohort in its join task.
        .repartition("cohort", "chunk")
        .groupBy("cohort", "chunk")
        .agg(
            sort_array(collect_list(struct("node", "copies", "payload"))).alias(
                "members"
            )
        )
    )
    tiles = pairs
    for side in "ab":
        tiles = tiles.withColumn(
            f"chunk_{side}", expr(f"explode(sequence(0, n_chunks_{side} - 1))")
        )
        tiles = tiles.join(
            suffix_columns(chunks, side), [f"cohort_{side}", f"chunk_{side}"]
        )
    tiles = tiles.where("cohort_a != cohort_b OR chunk_a <= chunk_b")

    def compare_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _TILES_PER_BATCH):
                summaries = [
                    _summarize_tile(
                        a.values, b.values, compare(a.values, b.values, context)
                    )
                    for a, b, context in zip(
                        *batch.slice(start, _TILES_PER_BATCH).columns
                    )
                ]
                yield pa.record_batch(
                    list(np.hstack(summaries)), ["node", "n_links", "reaches"]
                )

    return tiles.select("members_a", "members_b", "context").mapInArrow(
        compare_tiles, "node bigint, n_links bigint, reaches bigint"
    )


def _summarize_tile(
    a: pa.StructArray, b: pa.StructArray, linked: np.ndarray
) -> np.ndarray:
    """Return a tile's linked nodes, their link counts and the minimum node reachable from each."""
    nodes_a = a.field("node").to_numpy()
    nodes_b = b.field("node").to_numpy()
    same_node = nodes_a[:, None] == nodes_b
    linked, adjacency = linked & ~same_node, linked | same_node
    labels_a = nodes_a
    labels_b = nodes_b
    prev_labels = None
    while not np.array_equal(prev_labels, labels_a):
        prev_labels = labels_a
        labels_b = np.minimum(
            labels_b, np.where(adjacency, labels_a[:, None], labels_b).min(axis=0)
        )
        labels_a = np.minimum(
            labels_a, np.where(adjacency, labels_b, labels_a[:, None]).min(axis=1)
        )
    summary = np.array([nodes_a, linked @ b.field("copies").to_numpy(), labels_a])
    if not same_node.any():
        summary = np.hstack(
            [summary, [nodes_b, a.field("copies").to_numpy() @ linked, labels_b]]
        )
    return summary[:, summary[1] > 0]
