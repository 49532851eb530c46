"""Test the run-length index and repeated-span removal against brute-force references."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries, repeats, run_index
from quayside.llm.anchors import window_anchors
from quayside.llm.batches import flatten_bytes
from quayside.llm.repeats import remove_repeated_spans, without_repeats
from quayside.llm.run_index import RunLengthIndex, append_sentinels
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)


def encode_symbols(strings):
    return append_sentinels(*flatten_bytes(pa.array(strings)))[0]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=25), min_size=1, max_size=4))
def test_index_bwt_and_matching_statistics_match_brute_force(strings):
    symbols = encode_symbols(strings)
    index = RunLengthIndex.of(symbols)
    suffixes = [symbols[i:].tolist() for i in range(len(symbols))]
    suffix_array = sorted(range(len(symbols)), key=suffixes.__getitem__)
    assert np.repeat(index.heads, index.lengths).tolist() == [
        symbols[i - 1] for i in suffix_array
    ]
    assert index.matching_statistics(symbols).tolist() == [
        max(
            (len(os.path.commonprefix([a, b])) for b in suffixes if b is not a),
            default=0,
        )
        for a in suffixes
    ]


def test_duplicate_texts_add_few_runs():
    text = generate_text(random.Random(0), 300)
    assert len(RunLengthIndex.of(encode_symbols([text] * 50)).heads) < len(text) + 50


def test_packed_and_unpacked_sorts_match(monkeypatch):
    symbols = encode_symbols([generate_text(random.Random(1), 200)] * 2)
    packed = RunLengthIndex.of(symbols).first_samples
    monkeypatch.setattr(run_index, "_PACKED_BITS", 0)
    assert np.array_equal(RunLengthIndex.of(symbols).first_samples, packed)


def make_edge_case_texts(min_length):
    rng = random.Random(min_length)
    passage = generate_text(rng, 80, "жи")
    long_text = generate_text(rng, 3000)
    at_min, below_min = (
        rng.randbytes(min_length).hex()[:n] for n in (min_length, min_length - 1)
    )
    return [
        *[
            None,
            "",
            " ",
            "short",
            "short",
            f"<{at_min}>",
            f"[{at_min}]",
            f"<{below_min}>",
            f"[{below_min}]",
        ],
        *[
            "z" * min_length,
            "y" * (min_length + 1),
            "ab" * 5000,
            long_text,
            apply_random_edits(rng, long_text, 30),
        ],
        f"{generate_text(rng, 50)} twice {generate_text(rng, 60, 'lé') * 2}",
        *(
            f"{generate_text(rng, n)}{passage}{generate_text(rng, 40 - n)}"
            for n in range(40)
        ),
        *(apply_random_edits(rng, long_text[:1500], n % 3) for n in range(30)),
        *("-" * (min_length + n) for n in range(12)),
    ]


@pytest.mark.parametrize("length, crowd", [(200, 64), (200, 3), (17, 8)])
def test_removes_exactly_the_bytes_in_repeated_spans(spark, length, crowd):
    texts = make_edge_case_texts(length)
    rows = remove_repeated_spans(
        make_documents_df(spark, texts), length, crowd
    ).collect()
    actual = {
        r.doc_id: (r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    }
    assert len(rows) == len(texts)
    assert actual == brute_force.remove_repeated_substrings(
        dict(enumerate(texts)), length
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=12), min_size=5, max_size=5), st.integers(0, 200)
)
def test_part_bounds_cover_each_window_once(pieces, n_repeats):
    core = f"{pieces[0] * n_repeats:a<16}"
    data, reference = (
        core.join(affixes).encode() for affixes in (pieces[1:3], pieces[3:])
    )
    bounds = repeats._part_bounds(data, reference, 16, 8)
    assert bounds == sorted(set(bounds)) and (bounds[0], bounds[-1]) == (
        0,
        len(data) - 15,
    )


@pytest.mark.parametrize(
    "passages, limit",
    [
        # About 1/16 of the texts also share the hex digit adjacent to the passage.
        ([generate_text(random.Random(6), 80)] * 600, 600 // 8),
        (["ho hum. " * n for n in range(30, 330)], 600),
    ],
    ids=["fixed", "periodic"],
)
def test_common_passage_is_not_reprocessed_per_document(
    spark, monkeypatch, passages, limit
):
    max_anchor_counts = {}

    def spy_window_anchors(segments, window, anchor_length):
        anchors = window_anchors(segments, window, anchor_length)
        counts = anchors.groupBy("anchor").count()
        max_anchor_counts[anchor_length] = counts.selectExpr("max(count)").first()[0]
        return anchors

    monkeypatch.setattr(repeats, "window_anchors", spy_window_anchors)
    rng = random.Random(7)
    texts = [
        passage.join(rng.randbytes(80).hex() for _ in range(2)) for passage in passages
    ]
    rows = remove_repeated_spans(make_documents_df(spark, texts)).collect()
    actual = {
        r.doc_id: (r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    }
    assert actual == brute_force.remove_repeated_substrings(dict(enumerate(texts)), 200)
    assert max_anchor_counts[100] >= len(texts) and max_anchor_counts[200] < limit


def test_removal_preserves_character_boundaries_and_other_columns(spark):
    shared = "a passage that both documents have"
    # The characters on either side of the passage differ in only one of their two UTF-8 bytes.
    texts = [
        f"one é{shared}é",
        f"two ũ{shared}è end",
        f"{shared} ",
        None,
        "",
        "a",
        "b",
        "no id",
    ]
    docs = make_documents_df(spark, texts, [0, 1, 2, 3, 4, 5, 5, None])
    deduplicated_df = without_repeats(docs, min_length=20)
    assert deduplicated_df.columns == docs.columns
    expected = [(0, "one "), (1, "two  end"), (3, None), (4, ""), (5, "b")]
    assert sorted(deduplicated_df.collect()) == [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_repeat_removal_matches_brute_force_on_sample_data(spark, sample_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_tables, "documents")
    }
    assert sorted(queries.repeat_removal(spark, sample_tables).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (size, spans, retained) in brute_force.remove_repeated_substrings(
            texts, 200
        ).items()
    )
