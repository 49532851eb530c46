"""Exact substring deduplication across a corpus, using run-length indexes.

A full corpus is too large to index on one machine, and most of it is not duplicated. Texts are
therefore first reduced to anchors (see :mod:`anchors`). Segments with a repeated anchor are
shuffled to that anchor's bucket (the ``home`` column), which co-locates all candidate matches.
Each bucket is small and highly repetitive. A task builds its run-length index, streams the
matching statistics and marks the long matches (see :mod:`run_index`). Hashes are used only for
partitioning; matches are determined by comparing bytes.

A hot anchor would skew its bucket. Its segments are deduplicated into variants, which are then
split into parts and deduplicated again, collapsing the content that many variants share. The
parts are searched recursively, with full windows as anchors.
"""

from __future__ import annotations

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    least,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from quayside.functions.barriers import evaluate_once
from quayside.llm.anchors import window_anchors
from quayside.llm.batches import Batches, flatten_bytes, split_batches, rebatch_by_group
from quayside.llm.inputs import select_texts_by_id, deduplicate_by_id, text_bytes
from quayside.llm.run_index import RunLengthIndex, append_sentinels
from quayside.llm.scratch import materialize, self_cleaning, without_broadcasts
from quayside.llm.sizing import join_by_id

_SEGMENT_WINDOWS = 3800
_HOT_ANCHOR_WINDOWS = 128
_INDEX_BYTES = 1 << 16
_SLICE_BYTES = 1 << 20


@without_broadcasts
@self_cleaning
def repeated_spans(
    docs: DataFrame, min_length: int = 200, crowd: int = 64
) -> DataFrame:
    """Find the byte spans covered by duplicate substrings of at least ``min_length`` bytes.

    Expects ``doc_id`` and ``text`` columns. Returns ``doc_id`` and ``spans`` for each document
    with a match. Spans are maximal, sorted, and given as UTF-8 byte offsets ``start`` and ``end``
    (exclusive). Every occurrence is reported, including the first, overlapping occurrences and
    repeats within one document. Matches never cross document boundaries. Null, empty and short
    texts have no spans. Rows with a null id are ignored, and rows with the same id are
    deduplicated by keeping the maximum text.

    ``crowd`` is the occurrence count above which an anchor is considered hot and is split. It
    does not affect the result.
    """
    if min_length < 16:
        raise ValueError("min_length must be at least 16 bytes")
    texts = select_texts_by_id(docs).select(
        col("doc_id").alias("key"), text_bytes().alias("data")
    )
    spans = _merge_spans(_find_match_spans(texts, min_length, min_length // 2, crowd))
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy("key").agg(sorted_spans).toDF("doc_id", "spans")


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 200, crowd: int = 64
) -> DataFrame:
    """Remove the :func:`repeated_spans` from every document at exact byte offsets.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (possibly empty) and the remaining bytes as
    ``kept``. Null text is treated as empty.
    """
    docs = select_texts_by_id(docs)
    return _with_spans(docs, repeated_spans(docs, min_length, crowd)).select(
        "doc_id",
        octet_length("data").cast("bigint").alias("n_bytes"),
        "spans",
        _concat_outside_spans("{}", "{}").cast("binary").alias("kept"),
    )


def without_repeats(
    docs: DataFrame, min_length: int = 200, crowd: int = 64
) -> DataFrame:
    """Remove the :func:`repeated_spans` from ``text``, preserving all other columns.

    A multi-byte character that is partly covered by a span is removed entirely. A document is
    dropped if only whitespace remains after removal. Documents without repeats, including null
    and empty ones, are returned unchanged.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    remaining_text = _concat_outside_spans(
        _char_boundary_template("+"), _char_boundary_template("-")
    )
    doc = col("doc").withField(
        "text", when(col("doc.text").isNotNull(), remaining_text)
    )
    result = _with_spans(docs, repeated_spans(docs, min_length, crowd))
    result = result.select(evaluate_once(doc).alias("doc"), "spans")
    return result.where(r"size(spans) = 0 OR doc.text RLIKE '\\S'").select("doc.*")


def _find_match_spans(
    texts: DataFrame, min_length: int, anchor_length: int, crowd: int
) -> DataFrame:
    """Return possibly overlapping spans (``key``, ``start``, ``end``) covering all repeats."""
    segments = _shared_stretches(texts, min_length, anchor_length, crowd)
    matches = _find_indexed_matches(segments.where("NOT crowded"), min_length)
    hot_segments = segments.where("crowded")
    if hot_segments.isEmpty():
        return matches
    if anchor_length < min_length:
        parts = _split_variants(
            _deduplicate_segments(hot_segments), min_length, anchor_length
        )
        deduped_parts = materialize(_deduplicate_segments(parts).select("key", "data"))
        variant_spans = _propagate_spans_to_copies(
            parts, _find_match_spans(deduped_parts, min_length, min_length, crowd)
        )
    else:
        variant_spans = _find_indexed_matches(
            _deduplicate_segments(hot_segments), min_length
        )
    return matches.union(_propagate_spans_to_copies(hot_segments, variant_spans))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep at most two copies of each distinct segment, since further copies add no matches."""
    return (
        segments.groupBy("data")
        .agg(F.min("home").alias("home"), count("*").alias("n_copies"))
        .withColumn(
            "copy", expr("explode(IF(n_copies > 1, array(X'00', X'01'), array(X'00')))")
        )
        .withColumns({"key": _variant_key(col("copy")), "start": lit(0)})
        .drop("copy")
    )


def _propagate_spans_to_copies(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """Map spans found in the output of :func:`_deduplicate_segments` back to the source texts."""
    occurrences = segments.select(
        "key", "start", _variant_key(lit(b"\0")).alias("variant")
    )
    joined = occurrences.join(
        materialize(_merge_spans(spans)).toDF("variant", "low", "high"), "variant"
    )
    return joined.selectExpr("key", "start + low", "start + high").toDF(
        "key", "start", "end"
    )


def _variant_key(copy_id: Column) -> Column:
    return concat(substring(unhex(sha2("data", 256)), 1, 15), copy_id)


@self_cleaning
def _split_variants(
    variants: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Split variants into parts that deduplicate well; each window is in exactly one part.

    At the boundary of a shared passage, every text produces a different variant. Splitting where
    they diverge from the anchor's most frequent variant gives them all the same part inside the
    passage. Periodic text is split at multiples of the period, which yields identical parts
    regardless of its length.
    """

    def split_into_parts(batches: Batches) -> Batches:
        for batch in split_batches(batches, "data", _SLICE_BYTES):
            pairs = zip(batch["data"].to_pylist(), batch["usual"].to_pylist())
            parts = [
                (row, start, data[start : end + min_length - 1])
                for row, (data, reference) in enumerate(pairs)
                for start, end in pairwise(
                    _part_bounds(data, reference, min_length, anchor_length)
                )
            ]
            rows, starts, part_data = map(list, zip(*parts))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": pa.array(starts, pa.int32()),
                    "data": pa.array(part_data, pa.binary()),
                    "home": batch["home"].take(rows),
                }
            )

    variants = materialize(variants)
    most_frequent = expr("max(struct(n_copies, length(data), data)).data AS usual")
    with_reference = variants.join(
        materialize(variants.groupBy("home").agg(most_frequent)), "home"
    )
    return with_reference.select("key", "data", "home", "usual").mapInArrow(
        split_into_parts, "key binary, start int, data binary, home bigint"
    )


def _part_bounds(
    data: bytes, reference: bytes, min_length: int, anchor_length: int
) -> list[int]:
    """Return window offsets that split ``data`` around a periodic run or a ``reference`` match."""
    n_windows = len(data) - min_length + 1
    middle = (len(data) - anchor_length) // 2
    probe = data[middle : middle + anchor_length]
    period = max(data.find(probe, middle + 1) - middle, 0)
    other, match_pos = (
        (data, middle + period) if period else (reference, reference.find(probe))
    )
    if match_pos < 0:
        return [0, n_windows]
    first = middle - len(commonprefix([data[:middle][::-1], other[:match_pos][::-1]]))
    last = (
        middle
        + period
        + len(commonprefix([data[middle:], other[match_pos:]]))
        - min_length
    )
    if first > last:
        return [0, n_windows]
    step = -(-_HOT_ANCHOR_WINDOWS // period) * period if period else n_windows
    return sorted({0, *range(first, last + 1, step), last + 1, n_windows})


@self_cleaning
def _shared_stretches(
    texts: DataFrame, min_length: int, anchor_length: int, crowd: int
) -> DataFrame:
    """Extract windows with a repeated anchor, merging adjacent windows in the same bucket."""
    segments = texts.where(f"length(data) >= {min_length}").selectExpr(
        "key",
        f"explode(sequence(0, length(data) - {min_length}, {_SEGMENT_WINDOWS})) AS start",
        "data",
    )
    segments = segments.withColumn(
        "data", expr(f"substring(data, start + 1, {_SEGMENT_WINDOWS + min_length - 1})")
    )
    anchors = materialize(window_anchors(segments, min_length, anchor_length))
    anchors = anchors.withColumn("start", expr(f"first - first % {_SEGMENT_WINDOWS}"))
    # A hot anchor shorter than a window is its own bucket key, which co-locates its variants.
    hot_bucket_col = "anchor" if anchor_length < min_length else "home"
    anchor_buckets = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.min(xxhash64("key", "start")).alias("home"),
            F.sum(least("n_places", lit(2))).alias("n_seen"),
        )
        .where("n_seen > 1")
        .selectExpr("anchor", "home", f"n_seen > {crowd} AS crowded")
        .withColumn("home", expr(f"IF(crowded, {hot_bucket_col}, home)"))
    )
    window_spec = Window.partitionBy("key", "start").orderBy("first")
    expected = lag(expr("struct(last + 1 AS first, home, crowded)")).over(window_spec)
    # Hot full-window anchors can still be merged, as they have few variants within their bucket.
    stride = _HOT_ANCHOR_WINDOWS if anchor_length == min_length else 1
    force_split = expr(
        f"crowded AND (first % {stride} = 0 OR first DIV {stride} != last DIV {stride})"
    )
    shared_ranges = (
        anchors.join(anchor_buckets.hint("shuffle_hash"), "anchor")
        .withColumn(
            "opens",
            force_split | ~expected.eqNullSafe(struct("first", "home", "crowded")),
        )
        .withColumn("stretch", count_if("opens").over(window_spec))
        .groupBy("key", "start", "stretch", "home", "crowded")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return segments.join(
        materialize(shared_ranges).hint("shuffle_hash"), ["key", "start"]
    ).selectExpr(
        "key",
        "first AS start",
        f"substring(data, first - start + 1, last - first + {min_length}) AS data",
        "home",
        "crowded",
    )


def _find_indexed_matches(segments: DataFrame, min_length: int) -> DataFrame:
    """Index segments a few buckets at a time and find matches of at least ``min_length`` bytes."""

    def mark_matches(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "home", _INDEX_BYTES, bytes_of="data"):
            symbols, starts = append_sentinels(*flatten_bytes(batch["data"]))
            is_match = (
                RunLengthIndex.of(symbols).matching_statistics(symbols) >= min_length
            )
            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2).T
            )
            rows = np.searchsorted(starts, run_starts, "right") - 1
            shift = (batch["start"].to_numpy() - starts)[rows]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": (run_starts + shift).astype(np.int32),
                    "end": (run_ends + shift + min_length - 1).astype(np.int32),
                }
            )

    key_type = segments.schema["key"].dataType.simpleString()
    partitioned = segments.select("key", "start", "data", "home").repartition("home")
    return partitioned.sortWithinPartitions("home").mapInArrow(
        mark_matches, f"key {key_type}, start int, end int"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, the full row as ``doc``, its text bytes as ``data`` and its ``spans``."""
    rows = docs.select("doc_id", struct("*").alias("doc"))
    return join_by_id(rows, spans, "left").withColumns(
        {"data": text_bytes("doc.text"), "spans": expr("coalesce(spans, array())")}
    )


def _concat_outside_spans(start_template: str, end_template: str) -> Column:
    """Concatenate the parts of ``data`` outside ``spans``; the templates adjust their bounds."""
    starts = (
        f"concat(array(0), transform(spans.end, at -> {start_template.format('at')}))"
    )
    ends = f"concat(transform(spans.start, at -> {end_template.format('at')}), array(length(data)))"
    part = "CAST(substring(data, low + 1, high - low) AS STRING)"
    return expr(f"array_join(zip_with({starts}, {ends}, (low, high) -> {part}), '')")


def _char_boundary_template(sign: str) -> str:
    """Build a SQL template that moves an offset forward or back to a UTF-8 character boundary."""
    cases = (
        f"WHEN substring(data, {{0}} {sign} {step} + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {step}"
        for step in range(3)
    )
    return f"{{0}} {sign} CASE {' '.join(cases)} ELSE 3 END"
