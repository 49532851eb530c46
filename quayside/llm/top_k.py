"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin et al., 2001).

Each dimension has a list of the candidates sorted by their value in that dimension. A query scans
each list in descending or ascending order, depending on the sign of its weight. The values seen so
far, combined with the range of the unread values, give lower and upper bounds on each candidate's
score. The scan stops as soon as no other candidate's upper bound can beat the top k lower bounds,
and exact scores are then computed for those k only.

Spark partitions queries and candidates into blocks. Each task searches a query block against a
candidate block, and merging the per-block results gives the exact global top k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from quayside.llm.sizing import estimate_partitions, repartition_for_compute
from quayside.llm.vectors import IS_FINITE, as_matrix, select_vectors_by_id

_LIST_ROWS = 4096
_QUERIES_PER_BATCH = 64
_PAIRS_PER_BATCH = 1 << 12
# Compute bounds with dense matrix products until fewer than this fraction of the pairs remain.
_DENSE_FRACTION = 1 / 32
_DOUBLE_EXACT_LIMIT = 2.0**53
_BIGINT_EXACT_LIMIT = 2.0**62


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    exclude_self: bool = True,
    block_rows: int = 32768,
) -> DataFrame:
    """Return the top ``k`` candidates per query. Both inputs need ``vec_id`` and ``embedding``.

    Each component ``x`` is quantized to the integer ``floor(scale * x)``, so scores are exact.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id,
    and a query with fewer than ``k`` candidates gets all of them. ``exclude_self`` skips the
    candidate with the query's own id.

    Null vectors, vectors with non-finite components and rows with a null id are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. A score that
    overflows 64 bits is ranked exactly but returned as null. ``block_rows`` controls the block
    size and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    inputs = [
        select_vectors_by_id(vectors).where(IS_FINITE)
        for vectors in (queries, candidates)
    ]
    stats = [df.agg(count("*"), F.max(F.size("embedding"))).first() for df in inputs]
    (n_queries, _), (n_candidates, _) = stats
    n_query_blocks = n_queries // block_rows + 1
    target_blocks = (
        4 * queries.sparkSession.sparkContext.defaultParallelism // n_query_blocks
    )
    n_blocks = (
        max(n_candidates // block_rows, min(target_blocks, n_candidates // _LIST_ROWS))
        + 1
    )
    n_dims = max(max_length or 1 for _, max_length in stats)

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_block = candidate_block.sort_by("vec_id")
        ids = [table["vec_id"].to_numpy() for table in (query_block, candidate_block)]
        quantized = [
            np.floor(scale * as_matrix(t["embedding"], n_dims))
            for t in (query_block, candidate_block)
        ]
        query_idx, candidate_idx, scores = top_k_in_block(*quantized, k + exclude_self)
        columns = [ids[0][query_idx], ids[1][candidate_idx], *_score_sort_keys(scores)]
        return pa.table(columns, ["query_id", "vec_id", "score", "excess"])

    n_tasks = estimate_partitions(candidates, at_least=n_query_blocks * n_blocks)
    query_groups = _replicate_to_blocks(
        inputs[0], "query_block", n_query_blocks, "block", n_blocks, n_tasks
    )
    candidate_groups = _replicate_to_blocks(
        inputs[1], "block", n_blocks, "query_block", n_query_blocks, n_tasks
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block,
        "query_id bigint, vec_id bigint, score bigint, excess array<bigint>",
    )
    if exclude_self:
        matches = matches.where("query_id != vec_id")
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("excess"), desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _replicate_to_blocks(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    replica_col: str,
    n_replicas: int,
    n_tasks: int,
):
    """Hash each vector to a block and replicate it for every block of the other input."""
    blocks = vectors.selectExpr(
        "vec_id AS vec_id",
        "embedding AS embedding",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS {block_col}",
        f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}",
    )
    group_keys = "query_block", "block"
    return repartition_for_compute(blocks, *group_keys, n_partitions=n_tasks).groupBy(
        *group_keys
    )


def _score_sort_keys(scores: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return bigint scores and order-preserving overflow keys (digit count, then digits)."""
    bigint_scores, overflow_keys = [], []
    for score in map(int, scores):
        fits_bigint = -(2**63) <= score < 2**63
        digits = (
            [] if fits_bigint else [len(str(abs(score))), *map(int, str(abs(score)))]
        )
        bigint_scores.append(score if fits_bigint else None)
        overflow_keys.append(
            [digit if score > 0 else -digit for digit in digits] or [0]
        )
    return pa.array(bigint_scores, pa.int64()), pa.array(
        overflow_keys, pa.list_(pa.int64())
    )


def top_k_in_block(queries: np.ndarray, candidates: np.ndarray, k: int):
    """Return query indices, top ``k`` candidate indices and scores. Ties go to the lower index."""
    query_idx = candidate_idx = scores = np.zeros(0, np.int64)
    if not len(queries) or not len(candidates):
        return query_idx, candidate_idx, scores
    queries, candidates = _cast_to_exact_dtype(queries, candidates)
    for candidate_start in range(0, len(candidates), _LIST_ROWS):
        sorted_lists = SortedLists(candidates[candidate_start:][:_LIST_ROWS])
        matches = [(query_idx, candidate_idx)]
        for query_start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch_query_idx, top_idx, _ = sorted_lists.aggregate(
                queries[query_start:][:_QUERIES_PER_BATCH], k
            )
            matches.append((query_start + batch_query_idx, candidate_start + top_idx))
        query_idx, candidate_idx = map(np.concatenate, zip(*matches))
        scores = _row_products(queries, query_idx, candidates, candidate_idx)
        order = _argsort_by_query_and_score(query_idx, scores)
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        query_idx = query_idx[top_k]
        candidate_idx = candidate_idx[top_k]
        scores = scores[top_k]
    return query_idx, candidate_idx, scores


def _argsort_by_query_and_score(
    query_idx: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the indices that stably sort pairs by query, then by descending score."""
    order = np.argsort(-scores, kind="stable")
    return order[np.argsort(query_idx[order], kind="stable")]


class SortedLists:
    """A block's per-dimension lists in descending order, with negated copies for negative weights.

    All lists are scanned in lockstep, each stride covering half of the remaining entries. The
    values read in a stride do not depend on the query, so they are cached for later queries.
    """

    def __init__(self, candidates: np.ndarray):
        signed = np.hstack([candidates, -candidates])
        self._rows = np.argsort(-signed, axis=0, kind="stable")
        self._values = np.take_along_axis(signed, self._rows, axis=0)
        size = len(candidates)
        self.depths = [
            size - (size >> shift) for shift in range(1, size.bit_length() + 1)
        ]
        self._read = np.zeros_like(signed)
        self._read_in = np.full(signed.shape, len(self.depths), np.int8)
        self._n_strides = 0

    def aggregate(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the top-k pairs and each query's scan depth."""
        weights = np.maximum(np.hstack([queries, -queries]), 0)
        size = len(self._read)
        k = min(k, size)
        query_idx, candidate_idx = np.divmod(np.arange(len(queries) * size), size)
        top_pairs = []
        depths = np.zeros(len(queries), np.int64)
        for stride, depth in enumerate(self.depths):
            if stride == self._n_strides:
                self._read_on()
            if len(candidate_idx) > _DENSE_FRACTION * len(queries) * size:
                query_idx, candidate_idx = self._thin_out(
                    stride, weights, k, depths == 0
                )
            if (
                len(candidate_idx) <= max(_DENSE_FRACTION * size, k) * len(queries)
                or depth == size
            ):
                query_idx, candidate_idx = self._contenders(
                    stride, weights, k, query_idx, candidate_idx
                )
                query_done = np.bincount(query_idx, minlength=len(queries)) == k
                depths[query_done] = depth
                pair_done = query_done[query_idx]
                top_pairs.append((query_idx[pair_done], candidate_idx[pair_done]))
                query_idx = query_idx[~pair_done]
                candidate_idx = candidate_idx[~pair_done]
            if not len(candidate_idx):
                break
        return *map(np.concatenate, zip(*top_pairs)), depths

    def _read_on(self) -> None:
        stride = self._n_strides
        scan_range = slice(
            self.depths[stride - 1] if stride else 0, self.depths[stride]
        )
        np.put_along_axis(
            self._read, self._rows[scan_range], self._values[scan_range], axis=0
        )
        np.put_along_axis(self._read_in, self._rows[scan_range], stride, axis=0)
        self._n_strides += 1

    def _worst_and_best(
        self, stride: int, candidate_idx
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return value bounds after a stride. Unread values lie between a list's end and cursor."""
        seen = self._read_in[candidate_idx] <= stride
        values = self._read[candidate_idx]
        cursors = self._values[self.depths[stride] - 1]
        return np.where(seen, values, self._values[-1]), np.where(seen, values, cursors)

    def _thin_out(
        self, stride: int, weights: np.ndarray, k: int, is_active: np.ndarray
    ):
        """Filter all pairs to those whose upper bound reaches the query's k-th best lower bound."""
        min_values, max_values = self._worst_and_best(stride, slice(None))
        threshold = np.partition(weights @ min_values.T, -k, axis=1)[:, -k, None]
        return np.nonzero((weights @ max_values.T >= threshold) & is_active[:, None])

    def _contenders(
        self, stride: int, weights: np.ndarray, k: int, query_idx, candidate_idx
    ):
        """Prune the given pairs as in :meth:`_thin_out`. Ties go to the lower candidate index."""
        unique_idx, inverse = np.unique(candidate_idx, return_inverse=True)
        min_values, max_values = self._worst_and_best(stride, unique_idx)
        lower, upper = (
            _row_products(weights, query_idx, bounds, inverse)
            for bounds in (min_values, max_values)
        )
        kth = _argsort_by_query_and_score(query_idx, lower)[
            np.searchsorted(query_idx, query_idx) + k - 1
        ]
        keep_mask = (upper > lower[kth]) | (
            (upper == lower[kth]) & (candidate_idx <= candidate_idx[kth])
        )
        return query_idx[keep_mask], candidate_idx[keep_mask]


def _row_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
):
    products = np.zeros(len(right_idx), left.dtype)
    for start in range(0, len(right_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        products[batch] = (left[left_idx[batch]] * right[right_idx[batch]]).sum(axis=1)
    return products


def _cast_to_exact_dtype(
    queries: np.ndarray, candidates: np.ndarray
) -> list[np.ndarray]:
    """Cast both matrices to the fastest dtype that represents their inner products exactly."""
    max_abs = [
        max(float(np.abs(matrix).max()), 1.0) for matrix in (queries, candidates)
    ]
    bound = math.prod(max_abs) * queries.shape[1]
    if bound < _DOUBLE_EXACT_LIMIT:
        return [queries, candidates]
    if bound < _BIGINT_EXACT_LIMIT:
        return [matrix.astype(np.int64) for matrix in (queries, candidates)]
    return [
        np.frompyfunc(int, 1, 1)(np.nan_to_num(matrix))
        for matrix in (queries, candidates)
    ]
