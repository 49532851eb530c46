"""Compute word shingle sets for a batch of texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import (
    GOLDEN_RATIO_64,
    mark_group_starts,
    flatten_bytes,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    word_bounds,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and per-text offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = word_bounds(data, offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    padded_offsets = lengths_to_offsets(n_words + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = _word_hashes(
        data, starts, ends - starts
    )

    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + word_hashes[step : step + len(rolling_hashes)]
        )
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = mark_group_starts(shingles)
    distinct_mask[bounds[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[bounds]


def _word_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in 8-byte chunks, salting each chunk with the remaining length of its word."""
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(np.zeros_like(starts), n_chunks)
    remaining = np.repeat(lengths, n_chunks) - chunk_offsets
    excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    chunks = (
        uint64_windows(data)[np.repeat(starts, n_chunks) + chunk_offsets] << excess_bits
    )
    hashes = mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])[
            lengths_to_offsets(n_chunks)
        ]
    )
