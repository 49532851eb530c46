"""Build a run-length index over a small set of strings and compute their matching statistics.

The index is the r-index of Gagie, Navarro and Prezza (2018): a run-length encoded Burrows-Wheeler
transform (BWT), with the suffix array sampled only at run boundaries. Repeats produce long runs,
so the index size scales with the amount of distinct content. Matching statistics are streamed
from right to left as in PHONI (Boucher et al., 2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.llm.batches import mark_group_starts

_PACKED_BITS = 21
_COMPARISON_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT in which run ``i`` is ``lengths[i]`` copies of ``heads[i]``.

    ``first_samples[i]`` and ``last_samples[i]`` are the suffix array values at the run's first
    and last rows.
    """

    heads: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> RunLengthIndex:
        """Build an index from the symbols returned by :func:`append_sentinels`."""
        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        starts = np.flatnonzero(mark_group_starts(bwt))
        ends = np.append(starts[1:], len(symbols))
        return cls(
            bwt[starts], ends - starts, suffix_array[starts], suffix_array[ends - 1]
        )

    def matching_statistics(self, symbols: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        The longest match is always with an adjacent suffix array row. Inside a run, stepping left
        preserves adjacency, so the match grows by one. The neighbour changes only at a run
        boundary, where it becomes the closest sample of the nearest run with the same symbol.
        """
        run_order = np.argsort(self.heads, kind="stable")
        same_symbol = ~mark_group_starts(self.heads[run_order])[1:]
        prev_runs = run_order[:-1][same_symbol]
        next_runs = run_order[1:][same_symbol]
        match_lengths = 1 + _common_prefix_lengths(
            symbols, self.last_samples[prev_runs], self.first_samples[next_runs]
        )
        size = int(self.lengths.sum())
        match_ends = np.zeros(size, np.int64)
        for samples, matched_runs in (
            (self.first_samples, next_runs),
            (self.last_samples, prev_runs),
        ):
            restarts = (samples - 1) % size
            ends = np.full(size, size)
            ends[restarts] = restarts
            ends[restarts[matched_runs]] += match_lengths
            np.maximum(
                match_ends, np.minimum.accumulate(ends[::-1])[::-1], out=match_ends
            )
        return match_ends - np.arange(size)


def append_sentinels(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a unique sentinel to each string so that matches cannot cross string boundaries.

    Returns the symbols and the start offset of each string.
    """
    string_ids = np.arange(len(offsets) - 1)
    return (
        np.insert(data.astype(np.int32), offsets[1:], 256 + string_ids),
        offsets[:-1] + string_ids,
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, stopping once all ranks are distinct."""
    size = len(symbols)
    bits = (size + 256).bit_length()
    positions = np.arange(size)
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        keys = ranks << bits
        keys[:-prefix_length] |= ranks[prefix_length:]
        if bits <= _PACKED_BITS:
            # Sorting keys packed with their positions is several times faster than argsort.
            packed = np.sort(keys << bits | positions)
            order = packed & ((1 << bits) - 1)
            keys = packed >> bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_group_start = mark_group_starts(keys)
        if is_group_start.all():
            return order
        ranks[order] = np.cumsum(is_group_start)
        prefix_length *= 2


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of suffixes.

    The comparison stride grows as fewer pairs remain.
    """
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    n_compared = 0
    while len(active):
        offsets = n_compared + np.arange(
            np.clip(_COMPARISON_BATCH_SIZE // len(active), 2, 4 + 2 * n_compared)
        )
        left_block, right_block = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        mismatches = left_block != right_block
        first_mismatch = mismatches.argmax(axis=1)
        lengths[active] = n_compared + first_mismatch
        active = active[(first_mismatch == 0) & ~mismatches[:, 0]]
        n_compared += len(offsets)
    return lengths
