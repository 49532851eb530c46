"""Exact near-duplicate detection for embeddings, using a pivot index for lossless pruning.

A dense cluster has a quadratic number of links. Vectors that are close to a *leader* and share its
nearest pivots are therefore grouped into a *family*, and the triangle inequality accepts or prunes
most family pairs without comparing their members (see :mod:`links`).

Each family is assigned to the inverted list of its nearest pivot, and lists are split into blocks.
Each block pair is compared with one matrix multiplication, unless the triangle inequality rules
out any link. Pivots therefore affect only performance, never the result. Well-separated clusters
are never compared, but uniformly distributed high-dimensional vectors require all block pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    struct,
)

from quayside.llm.batches import Batches, list_array
from quayside.llm.inputs import hash_uniform
from quayside.llm.links import TILE_SIZE, aggregate_cohorts, count_links, suffix_columns
from quayside.llm.scratch import materialize, self_cleaning
from quayside.llm.sizing import repartition_for_compute
from quayside.llm.vectors import IS_FINITE, as_unit_vectors, select_vectors_by_id

_MIN_PIVOTS = 2048
_DISTANCES_PER_BATCH = 1 << 20
_FAMILY_PIVOTS = 3
_TILE_SIDES_PER_BLOCK = 4
# Well above an angle's rounding error, so borderline pairs are never decided by bounds alone.
_ANGLE_MARGIN = 1e-6


@self_cleaning
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    max_pivots: int = 32768,
    seed: int = 0,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its
    connected component) and ``kept`` (true for that minimum id). There are no false positives or
    false negatives.

    Pivots come from a sample that grows with the square root of the row count, up to
    ``max_pivots``. The result does not depend on the pivots or on ``seed``.

    Vectors that are null, zero or empty, or contain non-finite values, have no links. Shorter
    vectors are zero-padded. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the maximum embedding.
    """
    if not _FAMILY_PIVOTS <= max_pivots <= 1 << 16:
        raise ValueError(f"It must hold that {_FAMILY_PIVOTS} <= max_pivots <= 65536")
    vectors = select_vectors_by_id(vectors)
    valid_vectors = vectors.where(f"{IS_FINITE} AND exists(embedding, x -> x != 0)")
    reach = math.acos(threshold)
    pivots = _choose_pivots(valid_vectors, max_pivots, reach, seed)
    width = pivots.shape[1]
    members = _families(
        _with_permutations(valid_vectors, pivots, _FAMILY_PIVOTS), reach, width
    )
    pairs = _build_family_pairs(members, pivots, reach, tile_side)

    def compare_chunks(a: pa.StructArray, b: pa.StructArray, _) -> np.ndarray:
        unit_a, unit_b = (
            as_unit_vectors(chunk.field("payload"), width) for chunk in (a, b)
        )
        return unit_a @ unit_b.T >= threshold

    links = count_links(members, pairs, compare_chunks).withColumnRenamed(
        "node", "vec_id"
    )
    return (
        vectors.join(links, "vec_id", "left")
        .selectExpr("vec_id", "coalesce(n_links, 0)", "coalesce(component_id, vec_id)")
        .toDF("vec_id", "n_links", "component_id")
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _choose_pivots(
    vectors: DataFrame, max_pivots: int, reach: float, seed: int
) -> np.ndarray:
    """Sample well-separated unit vectors as pivots, padding with random unit vectors.

    Multiple pivots in one cluster would be ranked by noise, splitting it into many families.
    """
    n_rows, width = vectors.agg(count("*"), F.max(size("embedding"))).first()
    width = width or 1
    n_pivots = min(max(16 * math.isqrt(n_rows), _MIN_PIVOTS), max_pivots)
    randomized = vectors.withColumn("draw", hash_uniform("vec_id", lit(seed)))
    sample = (
        randomized.where(col("draw") * n_rows < 2 * n_pivots)
        .orderBy("draw")
        .limit(n_pivots)
    )
    pivots = np.random.default_rng(seed).normal(size=(n_pivots, width))
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    n_chosen = 0
    max_cosine = math.cos(min(1.5 * reach, math.pi / 2))
    for candidate in as_unit_vectors(sample.toArrow()["embedding"], width):
        if not (pivots[:n_chosen] @ candidate >= max_cosine).any():
            pivots[n_chosen] = candidate
            n_chosen += 1
    return pivots.astype(np.float32)


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, n_nearest: int
) -> DataFrame:
    rows_per_slice = _DISTANCES_PER_BATCH // len(pivots)

    def rank_pivots(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_slice):
                rows = batch.slice(start, rows_per_slice)
                unit_vectors = as_unit_vectors(rows["embedding"], pivots.shape[1])
                distances = -unit_vectors.astype(np.float32) @ pivots.T
                nearest = np.argpartition(distances, n_nearest - 1, axis=1)[
                    :, :n_nearest
                ]
                order = np.take_along_axis(distances, nearest, 1).argsort(axis=1)
                ranked = np.take_along_axis(nearest, order, 1).astype(np.int16).ravel()
                offsets = np.arange(rows.num_rows + 1) * n_nearest
                yield rows.append_column("permutation", list_array(ranked, offsets))

    schema = f"{vectors.schema.toNullable().toDDL()}, permutation array<smallint>"
    return vectors.mapInArrow(rank_pivots, schema)


def _with_angle(pairs: DataFrame, width: int) -> DataFrame:
    """Add the ``angle`` between ``embedding_a`` and ``embedding_b``."""

    def compute_angles(batches: Batches) -> Batches:
        for batch in batches:
            unit_a, unit_b = (
                as_unit_vectors(batch[f"embedding_{side}"], width) for side in "ab"
            )
            half_chords = np.minimum(np.linalg.norm(unit_a - unit_b, axis=1) / 2, 1)
            yield batch.append_column("angle", pa.array(2 * np.arcsin(half_chords)))

    return pairs.mapInArrow(
        compute_angles, f"{pairs.schema.toNullable().toDDL()}, angle double"
    )


@self_cleaning
def _families(described: DataFrame, reach: float, width: int) -> DataFrame:
    """Bucket vectors by their three nearest pivots and pick one leader per bucket.

    Vectors close to the leader join its family; the rest form singleton families.
    """
    signature = expr("xxhash64(sort_array(permutation))")
    described = materialize(described.withColumn("signature", signature))
    leaders = described.groupBy("signature").agg(
        expr(
            "min_by(struct(vec_id AS leader, embedding AS embedding_b), xxhash64(vec_id)) AS one"
        )
    )
    with_leaders = described.join(
        materialize(leaders.select("signature", "one.*")), "signature"
    )
    return _with_angle(
        with_leaders.withColumnRenamed("embedding", "embedding_a"), width
    ).selectExpr(
        "vec_id AS node",
        "1L AS copies",
        f"angle < {reach / 2 - _ANGLE_MARGIN} AS follows",
        "IF(follows, leader, vec_id) AS cohort",
        "IF(follows, angle, 0) AS radius",
        "embedding_a AS payload",
    )


def _pivot_angles(embeddings: pa.Array, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(
        np.clip(as_unit_vectors(embeddings, pivots.shape[1]) @ pivots.T, -1, 1)
    )


def _build_blocks(
    families: DataFrame, pivots: np.ndarray, reach: float, block_rows: int
) -> DataFrame:
    """Group ``families`` by ``list`` and ``block``, adding the candidate lists as ``in_reach``."""
    pivots = pivots[: families.count() // block_rows + 1].astype(float)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    rows_per_slice = _DISTANCES_PER_BATCH // len(pivots)

    def assign_lists(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_slice):
                rows = batch.slice(start, rows_per_slice)
                angles = _pivot_angles(rows["embedding"], pivots)
                extent = pa.array(angles.min(axis=1) + rows["radius"].to_numpy())
                rows = rows.append_column("list", pa.array(angles.argmin(axis=1)))
                yield rows.append_column("extent", extent)

    schema = f"{families.schema.toNullable().toDDL()}, list bigint, extent double"
    list_entries = materialize(families.mapInArrow(assign_lists, schema))
    list_stats = materialize(
        list_entries.groupBy("list").agg(
            F.max("extent").alias("extent"),
            expr(f"ceil(count(*) / {block_rows}) AS n_blocks"),
        )
    )
    # A vector beyond this angle from a pivot cannot link to any vector in that pivot's list.
    max_angles = np.full(len(pivots), -np.inf)
    for row in list_stats.collect():
        max_angles[row.list] = row.extent + reach + _ANGLE_MARGIN

    def find_candidate_lists(block: pa.StructArray) -> np.ndarray:
        is_candidate = np.zeros(len(pivots), bool)
        for start in range(0, len(block), rows_per_slice):
            _, radii, leaders = block.slice(start, rows_per_slice).flatten()
            is_candidate |= (
                _pivot_angles(leaders, pivots) - radii.to_numpy()[:, None] <= max_angles
            ).any(0)
        return np.flatnonzero(is_candidate)

    def add_candidate_lists(batches: Batches) -> Batches:
        for batch in batches:
            candidate_lists = [
                find_candidate_lists(block.values) for block in batch["families"]
            ]
            yield batch.append_column(
                "in_reach", pa.array(candidate_lists, pa.list_(pa.int64()))
            )

    bucketed = list_entries.join(
        broadcast(list_stats.drop("extent")), "list"
    ).withColumn("block", expr("pmod(xxhash64(cohort), n_blocks)"))
    blocks = (
        repartition_for_compute(bucketed, "list", "block")
        .groupBy("list", "block")
        .agg(collect_list(struct("cohort", "radius", "embedding")).alias("families"))
    )
    schema = f"{blocks.schema.toNullable().toDDL()}, in_reach array<bigint>"
    return materialize(blocks.mapInArrow(add_candidate_lists, schema))


def _find_nearby_families(blocks: DataFrame, reach: float, width: int) -> DataFrame:
    """Return the distinct family pairs whose leaders are within ``reach`` plus their radii."""

    def compare_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for a, b, is_same_block in zip(*batch.columns):
                ids_a, radii_a, leaders_a = a.values.flatten()
                ids_b, radii_b, leaders_b = b.values.flatten()
                cosines = (
                    as_unit_vectors(leaders_a, width)
                    @ as_unit_vectors(leaders_b, width).T
                )
                search_radii = radii_a.to_numpy() + reach + _ANGLE_MARGIN
                radii_b = radii_b.to_numpy()
                min_cosines = np.cos(np.minimum(search_radii + radii_b.max(), np.pi))
                idx_a, idx_b = np.nonzero(cosines >= min_cosines[:, None])
                is_near = cosines[idx_a, idx_b] >= np.cos(
                    np.minimum(search_radii[idx_a] + radii_b[idx_b], np.pi)
                )
                if is_same_block.as_py():
                    is_near &= idx_a < idx_b
                yield pa.record_batch(
                    [ids_a.take(idx_a[is_near]), ids_b.take(idx_b[is_near])], ["a", "b"]
                )

    # A Cartesian product rereads the materialized blocks, whereas a shuffle would write every pair.
    tiles = suffix_columns(blocks, "a").join(
        suffix_columns(blocks, "b").hint("shuffle_replicate_nl"),
        expr(
            "(list_a, block_a) <= (list_b, block_b) AND array_contains(in_reach_a, list_b)"
        ),
    )
    return tiles.selectExpr(
        "families_a", "families_b", "list_a = list_b AND block_a = block_b AS is_same"
    ).mapInArrow(compare_blocks, "a bigint, b bigint")


def _build_family_pairs(
    members: DataFrame, pivots: np.ndarray, reach: float, tile_side: int
) -> DataFrame:
    """Build candidate family pairs, bounding member angles by the leader angle and family radii."""
    leaders = members.where("node = cohort").selectExpr(
        "cohort", "payload AS embedding"
    )
    families = materialize(
        aggregate_cohorts(members, tile_side, radius="max(radius)").join(
            leaders, "cohort"
        )
    )
    width = pivots.shape[1]
    block_rows = _TILE_SIDES_PER_BLOCK * tile_side
    blocks = _build_blocks(
        families.select("cohort", "radius", "embedding"), pivots, reach, block_rows
    )
    self_pairs = families.where("n_members > 1").select("cohort", "cohort")
    pairs = (
        _find_nearby_families(blocks, reach, width)
        .union(self_pairs)
        .toDF("cohort_a", "cohort_b")
    )
    pairs = pairs.join(suffix_columns(families, "a"), "cohort_a").join(
        suffix_columns(families, "b"), "cohort_b"
    )
    return (
        _with_angle(pairs, width)
        .where(f"angle - radius_a - radius_b <= {reach + _ANGLE_MARGIN}")
        .selectExpr(
            "* EXCEPT (embedding_a, embedding_b)",
            f"angle + radius_a + radius_b < {reach - _ANGLE_MARGIN} AS certain",
            "angle AS context",
        )
    )
