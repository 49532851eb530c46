"""Exact Jaccard self-join on word shingles, using set-relation skipping (Wang et al., 2017).

Shingles are sorted by ascending frequency, so two similar sets must share a shingle in their
prefixes (prefix filtering). Two kinds of skipping then eliminate almost all comparisons:

* **Index-level skipping.** Each shingle's posting list is split into blocks of equal set size,
  sorted by the shingle's position. A probe scans a block only up to the last position that can
  still reach the required overlap.
* **Answer-level skipping.** A set that is similar to another, its *leader*, is stored as a delta of
  added and removed shingles. Only leaders are intersected. Overlaps between members of their
  *families* (sets with the same leader) are derived from that result and the deltas. Entire
  cohorts are resolved at once when the delta sizes give tight enough bounds.

Shingles are compared by 64-bit hashes and full sets by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from quayside.llm.batches import (
    Batches,
    mark_group_starts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from quayside.llm.inputs import select_texts_by_id, named, deduplicate_by_id
from quayside.llm.links import (
    TILE_SIZE,
    aggregate_cohorts,
    count_links,
    find_candidate_pairs,
    suffix_columns,
)
from quayside.llm.scratch import materialize, self_cleaning, without_broadcasts
from quayside.llm.shingles import shingle_sets
from quayside.llm.sizing import join_by_id

_SLICE_BYTES = 1 << 18
_COLUMNS_PER_BATCH = 4096


@without_broadcasts
@self_cleaning
def jaccard_join(
    docs: DataFrame, percent: int = 80, width: int = 5, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``percent`` %.

    Expects ``doc_id`` and ``text``. Returns one row per document with ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in its connected component) and ``n_links`` (the number of
    directly linked documents).

    A text shorter than ``width`` words is a single shingle. Null and blank texts have no shingles
    or links. Rows with a null id are dropped, and duplicate ids keep the greatest text.
    ``tile_side`` controls the size of each unit of work and does not affect the result.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width positive")
    sets = _linkable_sets(select_texts_by_id(docs), percent, width)
    candidates = sets.where("digest IS NOT NULL")
    digest_groups = materialize(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    distinct_sets = candidates.selectExpr(
        "doc_id AS node", "n_shingles AS size", "shingles"
    ).join(digest_groups.drop("digest").hint("shuffle_hash"), "node")
    members = _families(distinct_sets, percent, tile_side)
    pairs = _build_cohort_pairs(members, percent, tile_side)
    links = count_links(members, pairs, partial(_derive_links, percent))
    digest_results = digest_groups.join(links, "node", "left").selectExpr(
        "digest",
        "coalesce(component_id, node) AS component_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    doc_results = candidates.select("doc_id", "digest").join(digest_results, "digest")
    return sets.join(doc_results, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def without_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the lowest-id document in each :func:`jaccard_join` component, with all its columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        jaccard_join(docs, percent, width)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return join_by_id(docs, duplicate_ids, "left_anti").select(
        *map(named, docs.columns)
    )


@self_cleaning
def _linkable_sets(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Compute ``n_shingles`` for every text, plus ``shingles`` and ``digest`` for join candidates.

    A set cannot match if over ``100 - percent`` % of its shingles are unique to it. Counting the
    shingles in one hash range across all documents prunes most sets; the rest remain candidates.
    """
    max_sampled_hash = np.uint64(min(2**64 - 1, 2**64 * 3 * (101 - percent) // 200))

    def sample_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"], width)
            is_sampled = shingles <= max_sampled_hash
            lists = list_array(
                shingles[is_sampled].view(np.int64),
                lengths_to_offsets(is_sampled)[offsets],
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": lists})

    def build_full_sets(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"], width)
            sizes = np.diff(offsets)
            max_shared = sizes - batch["n_private"].fill_null(0).to_numpy()
            candidate_mask = (sizes > 0) & (100 * max_shared >= percent * sizes)
            digests = [
                (
                    hashlib.sha256(shingles[start:end]).digest()[:16]
                    if is_candidate
                    else None
                )
                for is_candidate, start, end in zip(
                    candidate_mask, offsets, offsets[1:]
                )
            ]
            candidate_shingles = shingles[np.repeat(candidate_mask, sizes)].view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": list_array(
                        candidate_shingles, lengths_to_offsets(sizes * candidate_mask)
                    ),
                }
            )

    singleton_counts = materialize(
        texts.mapInArrow(sample_shingles, "doc_id bigint, shingles array<bigint>")
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_sets"), F.min("doc_id").alias("doc_id"))
        .where("n_sets = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )
    return texts.join(
        singleton_counts.hint("shuffle_hash"), "doc_id", "left"
    ).mapInArrow(
        build_full_sets,
        "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>",
    )


@self_cleaning
def _families(sets: DataFrame, percent: int, tile_side: int) -> DataFrame:
    """Sort each set's shared shingles by frequency and delta-encode the set against a leader.

    Sets with the same three smallest shingle hashes are likely to be similar, and the one with the
    highest mean shingle frequency becomes their leader. A set that differs too much from that
    leader becomes its own leader.
    """
    occurrences = sets.select(
        "node", "size", "copies", explode("shingles").alias("shingle")
    )
    frequencies = materialize(occurrences.groupBy("shingle").count().where("count > 1"))
    sorted_sets = materialize(
        occurrences.join(frequencies.hint("shuffle_hash"), "shingle")
        .repartition("node")
        .groupBy("node", "size", "copies")
        .agg(
            expr("sort_array(collect_list(struct(count, shingle))).shingle AS shared"),
            expr("sum(count) / size AS commonness"),
        )
        .where(f"100L * size(shared) >= {percent} * size")
        .withColumn("signature", expr("xxhash64(slice(sort_array(shared), 1, 3))"))
    )
    leaders = materialize(
        sorted_sets.groupBy("signature").agg(
            expr("max_by(struct(node, shared), struct(commonness, node)) AS leader"),
            count("*").alias("n_alike"),
        )
    )
    deltas = sorted_sets.join(leaders, "signature").selectExpr(
        "*",
        "array_except(shared, leader.shared) AS added",
        "array_except(leader.shared, shared) AS removed",
    )
    return deltas.selectExpr(
        "node",
        "size",
        "copies",
        "node != leader.node AND 2 * (size(added) + size(removed)) <= size AS follows",
        "IF(follows, leader.node, node) AS family",
        f"""struct(family AS family, IF(
                follows AND n_alike > {tile_side}, hash(size, size(added), size(removed)), 0
            ) AS profile) AS cohort""",
        """struct(
               IF(follows, added, array()) AS added, IF(follows, removed, array()) AS removed, size
           ) AS payload""",
        "IF(follows, NULL, shared) AS leading_set",
        "size(shared) AS n_shared",
        f"slice(shared, 1, INT(size(shared) - ({percent} * size + 99) DIV 100 + 1)) AS prefix",
    )


def _build_cohort_pairs(members: DataFrame, percent: int, tile_side: int) -> DataFrame:
    """Find candidate family pairs, intersect their leaders and bound each cohort pair's overlap."""
    entries = (
        members.selectExpr(
            "family", "size", "n_shared", "posexplode(prefix) AS (place, list)"
        )
        .groupBy("list", "family", "size")
        .agg(expr("min(size - n_shared + place) AS position"))
    )
    candidate_pairs = find_candidate_pairs(
        entries, partial(probe_blocks, percent), ("size", "position"), tile_side
    )
    leaders = members.where("NOT follows").selectExpr("family", "leading_set AS set")
    cross_family_overlaps = (
        candidate_pairs.join(suffix_columns(leaders, "a"), "family_a")
        .join(suffix_columns(leaders, "b"), "family_b")
        .selectExpr(
            "family_a",
            "family_b",
            "array_except(set_a, set_b) AS only_a",
            "array_except(set_b, set_a) AS only_b",
            "size(set_a) - size(only_a) AS overlap",
        )
    )
    leader_overlaps = cross_family_overlaps.union(
        leaders.selectExpr("family", "family", "array()", "array()", "size(set)")
    )
    cohorts = materialize(
        aggregate_cohorts(
            members,
            tile_side,
            family="min(family)",
            least="min(size)",
            most="max(size)",
            shared="max(n_shared)",
            added="max(size(payload.added))",
            removed="max(size(payload.removed))",
        )
    )
    min_overlap = "overlap - removed_a - removed_b"
    max_overlap = "least(overlap + added_a + added_b, shared_a, shared_b)"
    return (
        leader_overlaps.join(suffix_columns(cohorts, "a"), "family_a")
        .join(suffix_columns(cohorts, "b"), "family_b")
        .where("cohort_a <= cohort_b")
        .where(f"{100 + percent}L * {max_overlap} >= {percent} * (least_a + least_b)")
        .selectExpr(
            "* EXCEPT (only_a, only_b)",
            f"{100 + percent}L * ({min_overlap}) >= {percent} * (most_a + most_b) AS certain",
            "IF(certain, NULL, struct(overlap, only_a, only_b)) AS context",
        )
    )


def probe_blocks(
    percent: int, lists: np.ndarray, entries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Probe posting lists with their own entries and return candidate pairs of row indices.

    Each list must be sorted by ``size`` and ``position``.
    """
    sizes = entries["size"].to_numpy()
    positions = entries["position"].to_numpy()
    is_block_start = mark_group_starts(lists, sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_keys = (lists << 32 | sizes)[block_starts]
    entry_keys = (np.cumsum(is_block_start) - 1) << 32 | positions

    min_sizes = -(-percent * sizes // 100)
    max_sizes = np.clip(
        (sizes - positions) * (100 + percent) // percent - sizes, 0, sizes
    )
    first_blocks = np.searchsorted(block_keys, lists << 32 | min_sizes)
    end_blocks = np.searchsorted(block_keys, lists << 32 | max_sizes, "right")
    n_blocks = np.maximum(end_blocks - first_blocks, 0)
    probes = np.repeat(np.arange(len(sizes)), n_blocks)
    blocks = concat_ranges(first_blocks, n_blocks)

    starts = block_starts[blocks]
    required_overlap = -(-percent * (sizes[probes] + sizes[starts]) // (100 + percent))
    ends = np.searchsorted(
        entry_keys, (blocks << 32) + sizes[starts] - required_overlap, "right"
    )
    return np.repeat(probes, ends - starts), concat_ranges(starts, ends - starts)


def _derive_links(
    percent: int, a: pa.StructArray, b: pa.StructArray, leaders: pa.StructScalar
) -> np.ndarray:
    """Return a mask of the member pairs that meet the threshold, given their leaders' overlap.

    Each member's indicator vector is its leader's plus a delta, so
    ``(A + da) . (B + db) = A . B + da . B + A . db + da . db``.
    """
    only_a, only_b = (leaders[name].values.to_numpy() for name in ("only_a", "only_b"))
    delta_a = _DeltaMatrix(a)
    delta_b = _DeltaMatrix(b)
    overlaps = (
        leaders["overlap"].as_py()
        + delta_a.with_other_leader(only_a, only_b)[:, None]
        + delta_b.with_other_leader(only_b, only_a)
    )
    common = np.intersect1d(delta_a.shingles, delta_b.shingles)
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        columns = common[start : start + _COLUMNS_PER_BATCH]
        overlaps = overlaps + delta_a.matrix(columns) @ delta_b.matrix(columns).T
    return (100 + percent) * overlaps >= percent * (
        delta_a.sizes[:, None] + delta_b.sizes
    )


class _DeltaMatrix:
    """Sparse matrix of each member's added (+1) and removed (-1) shingles versus its leader."""

    def __init__(self, members: pa.StructArray):
        added, removed, sizes = members.field("payload").flatten()
        self.sizes = sizes.to_numpy()
        parts = [added.flatten().to_numpy(), removed.flatten().to_numpy()]
        lengths = np.concatenate([np.diff(lists.offsets) for lists in (added, removed)])
        self.rows = np.repeat(np.arange(len(lengths)) % len(members), lengths)
        self.shingles = np.concatenate(parts)
        self.signs = np.repeat([1, -1], [len(part) for part in parts])

    def with_other_leader(
        self, only_own: np.ndarray, only_other: np.ndarray
    ) -> np.ndarray:
        """Return how much each member's delta changes the overlap with the other leader."""
        in_symmetric_diff = np.isin(
            self.shingles, np.concatenate([only_own, only_other])
        )
        in_other = in_symmetric_diff == (self.signs > 0)
        return np.bincount(self.rows, self.signs * in_other, len(self.sizes))

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        column_indices = np.searchsorted(columns, self.shingles)
        present = columns.take(column_indices, mode="clip") == self.shingles
        dense = np.zeros((len(self.sizes), len(columns)), np.float32)
        dense[self.rows[present], column_indices[present]] = self.signs[present]
        return dense
