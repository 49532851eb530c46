"""Minimizer anchors: short keys for matching identical substrings regardless of position."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    mark_group_starts,
    flatten_bytes,
    mix64,
    uint64_windows,
    split_batches,
)

_SLICE_BYTES = 1 << 16
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def window_anchors(
    segments_df: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Compute an anchor for each sliding window over the segments (``key``, ``start``, ``data``).

    Windows are ``window_size`` bytes long. The anchor is a hash of ``anchor_length`` bytes at a
    position determined only by the window's content (a minimizer), so identical windows always
    share an anchor and adjacent windows usually do. Each output row represents the run of windows
    starting at offsets ``first`` through ``last``, whose shared ``anchor`` was selected at
    ``n_places`` distinct positions.
    """

    def find_anchors(batches: Batches) -> Batches:
        for batch in split_batches(batches, "data", _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["data"])
            row_ids, first, last, anchors, n_positions = _find_anchor_runs(
                data, offsets, window_size, anchor_length
            )
            offset_delta = (batch["start"].to_numpy() - offsets[:-1])[row_ids]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_ids),
                    "first": (first + offset_delta).astype(np.int32),
                    "last": (last + offset_delta).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "n_places": n_positions.astype(np.int32),
                }
            )

    key_type = segments_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, first int, last int, anchor bigint, n_places int"
    return segments_df.mapInArrow(find_anchors, schema)


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
):
    words = uint64_windows(data)
    indexed_hashes = (words * GOLDEN_RATIO_64 & ~_LOW_32_MASK) | np.arange(
        len(data), dtype=np.uint64
    )
    minimizers = _sliding_minimum(indexed_hashes, window_size - anchor_length + 1)
    window_ends = offsets[1:] - window_size + 1
    boundaries = mark_group_starts(minimizers)
    boundaries[offsets[:-1]] = boundaries[window_ends] = True
    boundaries = np.flatnonzero(boundaries)
    row_ids = np.searchsorted(offsets, boundaries, "right") - 1
    valid_idx = np.flatnonzero(boundaries < window_ends[row_ids])
    row_ids = row_ids[valid_idx]
    first = boundaries[valid_idx]
    last = boundaries[valid_idx + 1] - 1

    positions = (minimizers[first] & _LOW_32_MASK).astype(np.int64)
    anchors = np.zeros(len(positions), np.uint64)
    for byte_offset in (*range(0, anchor_length - 8, 8), anchor_length - 8):
        anchors = mix64(anchors + words[positions + byte_offset])
    # Periodic text produces the same anchor at successive positions, so merge those runs.
    run_starts = np.flatnonzero(mark_group_starts(row_ids, anchors))
    run_ends = np.append(run_starts[1:], len(row_ids))
    return (
        row_ids[run_starts],
        first[run_starts],
        last[run_ends - 1],
        anchors[run_starts],
        run_ends - run_starts,
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
