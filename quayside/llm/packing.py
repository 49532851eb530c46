"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram
with at most ``capacity`` entries, regardless of corpus size. Spark then assigns row numbers within
each length, and a piece's row number determines its position in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, sort_array, struct, when

from quayside.llm.batches import Batches, binary_array, concat_ranges, release_memory
from quayside.llm.inputs import hash_range_bucket
from quayside.llm.scratch import materialize
from quayside.llm.tokens import Encoder
from quayside.operators.ordering import RunningAggregate, with_running

_PIECES_PER_RANGE = 16384
_TOLERANCES = (0, 1, 2, 4, 8, 16, 32)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (token ids encoded
    as little-endian uint32). Only a document's first piece may be shorter than ``capacity``. A null
    or empty text yields only the EOS token. Duplicate rows and rows with a null id are kept, so a
    document sampled twice in a mix is packed twice. ``tokenizer_file`` is read only on the driver.
    """
    compressed_tokenizer = zlib.compress(Path(tokenizer_file).read_bytes())

    def tokenize_batches(batches: Batches) -> Batches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(zlib.decompress(compressed_tokenizer).decode())
            doc_ids = batch["doc_id"]
            for token_ids, offsets in encoder.encode(batch["text"]):
                yield _split_into_pieces(
                    doc_ids,
                    np.insert(token_ids, offsets[1:], eos_id),
                    offsets,
                    capacity,
                )
                doc_ids = doc_ids[len(offsets) - 1 :]
        del encoder
        release_memory()

    texts = docs.selectExpr(
        "BIGINT(doc_id) AS doc_id", "make_valid_utf8(STRING(text)) AS text"
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
):
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_array(
                token_ids, 4 * np.append(0, offsets[doc_idx] + doc_idx + ends)
            ),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    Existing columns with those two names are replaced; all others are preserved. Sequences are
    numbered from 0 and filled contiguously. Ties are broken by a hash of the piece's identifiers,
    so the result is deterministic. Raises ``ValueError`` if a length is null, non-positive or
    greater than ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    numbered = with_running(
        pieces.selectExpr(
            "length",
            "xxhash64(doc_id, piece) AS draw",
            "doc_id",
            "piece",
            "struct(*) AS row",
        ),
        ["length"],
        ["draw", "doc_id", "piece"],
        hash_range_bucket("draw", sum(histogram.values()), _PIECES_PER_RANGE),
        number=RunningAggregate("sum", "1L", exclusive=True),
    )
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(histogram, capacity)
    )
    return (
        numbered.join(broadcast(placements), "length")
        .where("number >= first_number AND number < end_number")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first_number) DIV per_sequence AS sequence_id",
            "first_offset + (number - first_number) % per_sequence * length AS offset",
        )
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into one row per ``sequence_id``, with its ``doc_ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Return each packing pattern (piece count per length) and the number of bins that use it.

    Strictly minimizing slack can exhaust the short pieces early and leave medium pieces that pack
    poorly. If the bin count exceeds the lower bound given by the total length, plans with a small
    slack tolerance are also tried (Fleszar and Hindi, 2002), and the one with the fewest bins is
    returned.
    """
    min_bins = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = {}
    for tolerance in _TOLERANCES:
        plan = list(_fill_bins(histogram, capacity, tolerance))
        plans.setdefault(sum(n_bins for _, n_bins in plan), plan)
        if min_bins in plans:
            break
    return plans[min(plans)]


def _fill_bins(
    histogram: Mapping[int, int], capacity: int, tolerance: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns and their bin counts, reusing each pattern as often as possible.

    A minimum-slack pattern stays optimal while enough of its pieces remain. Each step exhausts a
    length or at least halves its remaining count, which keeps the plan small.
    """
    available = +Counter(histogram)
    while available:
        pattern = find_min_slack_bin(available, capacity, tolerance)
        n_bins = min(available[length] // count for length, count in pattern.items())
        available -= {length: count * n_bins for length, count in pattern.items()}
        yield pattern, n_bins


def find_min_slack_bin(
    available: Mapping[int, int], capacity: int, tolerance: int = 0
) -> Counter:
    """Return the minimum-slack packing pattern that includes the longest piece.

    Solves subset sum with a bitset: bit ``s`` of ``sums`` is set if a subset of the pieces seen so
    far sums to ``s``. Pieces are tried longest first, and the search stops once the slack is within
    ``tolerance``, which saves short pieces for later bins.
    """
    longest = max(available)
    free_capacity = capacity - longest
    sums, capacity_mask = 1, (2 << free_capacity) - 1
    steps = []
    for length in sorted(available, reverse=True):
        for _ in range(
            min(available[length] - (length == longest), free_capacity // length)
        ):
            steps.append((length, sums))
            sums |= sums << length & capacity_mask
        if sums >> max(free_capacity - tolerance, 0):
            break
    pattern = Counter([longest])
    remaining = sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        if not prev_sums >> remaining & 1:
            pattern[length] += 1
            remaining -= length
    return pattern


def _build_placement_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table from each length's row number ranges to sequences and offsets."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            number_range = (
                assigned_counts[length],
                assigned_counts[length] + count * n_bins,
            )
            rows.append((length, *number_range, first_sequence, count, offset))
            assigned_counts[length] += count * n_bins
            offset += count * length
        first_sequence += n_bins
    names = "length first_number end_number first_sequence per_sequence first_offset".split()
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(names)).T.copy()), names
    )
