"""Test source targets against iterative reallocation, and check the sampling distribution."""

import random
from collections import Counter

import pytest

from quayside.llm import queries
from quayside.llm.mixing import measure_documents, mix_documents, plan_mix
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, generate_text, read_sample_rows


def assert_near_targets(rows, docs):
    sizes = {doc["doc_id"]: len(brute_force.tokenize(doc["text"])) for doc in docs}
    assert len(rows) == len(docs) and {row.doc_id: row.size for row in rows} == sizes
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += sizes[doc["doc_id"]]
    for source, target in brute_force.source_targets(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            r.target == pytest.approx(target) and r.taken <= 2 * r.size
            for r in source_rows
        )
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            max(row.n_copies for row in source_rows)
            - min(row.n_copies for row in source_rows)
            <= 1
        )


def test_edge_case_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 200 + ["", "Z", "a", "￿", "𠮷", None] * 20 + ["tiny", "mute", "mute"]
    )
    texts = [generate_text(rng, rng.randrange(60)) for _ in sources[:-2]] + [
        None,
        " \x0b",
    ]
    metrics_df = measure_documents(make_documents_df(spark, texts, source=sources))
    rows = sorted(plan_mix(metrics_df, **queries.MIX_CONFIG).collect())
    docs = [
        {"doc_id": n, "text": text, "source": sources[n]}
        for n, text in enumerate(texts)
    ]
    assert_near_targets(rows, docs)
    assert (
        sorted(plan_mix(metrics_df.repartition(5), **queries.MIX_CONFIG).collect())
        == rows
    )


def test_sampling_is_proportional_to_quality(spark):
    metrics_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'web' AS source",
        "10 AS size",
        "IF(id % 2 = 0, 0.9, 0.3) AS quality",
    )
    sampled_rows = (
        plan_mix(metrics_df, {"web": 1}, budget_ratio=0.05)
        .where("n_copies = 1")
        .collect()
    )
    counts = Counter(row.doc_id % 2 for row in sampled_rows)
    assert len(sampled_rows) == 2000 and counts[0] / counts[1] == pytest.approx(
        3, rel=0.15
    )


def test_prose_scores_higher_quality_than_symbols(spark):
    docs = make_documents_df(
        spark, ["Plain words, mostly.", "#1 | 22 | $$"], source=["a", "a"]
    )
    prose_row, symbols_row = sorted(measure_documents(docs).collect())
    assert prose_row.quality > 0.5 > 0.05 > symbols_row.quality


def test_mix_upsamples_entire_rows(spark):
    texts = ["a b", "c d", "c d", "e f", "no id"]
    sources = ["x", None, None, "unlisted", "x"]
    docs = make_documents_df(spark, texts, [0, 1, 1, 2, None], source=sources)
    mixed_df = mix_documents(docs, {"x": 2, None: 1})
    assert mixed_df.columns == docs.columns
    assert sorted(row[:2] for row in mixed_df.collect()) == [
        (0, "a b"),
        (0, "a b"),
        (1, "c d"),
    ]


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = make_documents_df(spark, ["a", "b c"], source=["x", "y"])
    assert mix_documents(docs, [1, 5], budget_ratio=9, max_epochs=3).count() == 6


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(
            make_documents_df(spark, [], source=[]), **queries.MIX_CONFIG
        ).collect()
        == []
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample_tables):
    rows = queries.source_mix(spark, sample_tables).collect()
    assert_near_targets(rows, read_sample_rows(sample_tables, "documents"))
