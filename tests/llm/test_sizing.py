"""Test that the partition count scales with input size and never affects results."""

import random

import pytest

from quayside.llm import sizing
from quayside.llm.jaccard import without_near_duplicates
from quayside.llm.mixing import mix_documents
from quayside.llm.repeats import without_repeats
from quayside.llm.scratch import materialize, self_cleaning
from quayside.operators.checkpoints import eager_checkpoint
from tests.helpers import NO_COALESCING, assert_same_rows, get_executed_plan, settings
from tests.llm.samples import make_documents_df, generate_text

N_NEEDED = 13


@pytest.fixture(scope="module")
def stored_docs(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 80) for _ in range(300)]
    return materialize(
        make_documents_df(spark, [*texts, *texts[:5]], source=["web"] * 305)
    )


@pytest.fixture
def large_docs(stored_docs, monkeypatch):
    """Lower the partition size so the documents need more partitions than the session default."""
    monkeypatch.setattr(
        sizing, "PARTITION_BYTES", -(-sizing.input_bytes(stored_docs) // N_NEEDED)
    )
    return stored_docs


def test_small_input_uses_session_partition_count(stored_docs):
    assert sizing.estimate_partitions(stored_docs) == 8
    assert (
        sizing.estimate_partitions(stored_docs, at_least=10**9) == sizing.MAX_PARTITIONS
    )


def test_input_bytes_ignores_join_size_estimate(stored_docs):
    joined_df = stored_docs.join(stored_docs.select("doc_id"), "doc_id")
    assert sizing.input_bytes(joined_df) == sizing.input_bytes(stored_docs) > 0
    assert sizing.input_bytes(eager_checkpoint(joined_df)) == 0


def test_large_input_increases_shuffle_partitions(spark, large_docs):
    with settings(spark, NO_COALESCING):
        partition_ids = materialize(
            large_docs.groupBy("doc_id").count().selectExpr("spark_partition_id() AS n")
        )
    assert partition_ids.distinct().count() == N_NEEDED


def test_shuffle_partitions_config_is_restored_after_failure(spark, large_docs):
    @self_cleaning
    def failing_operator(docs):
        raise RuntimeError(spark.conf.get("spark.sql.shuffle.partitions"))

    with pytest.raises(RuntimeError, match=str(N_NEEDED)):
        failing_operator(large_docs)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    "operator, kept",
    [
        (without_near_duplicates, range(300)),
        (without_repeats, range(5, 300)),
        (lambda docs: mix_documents(docs, [1]), range(305)),
    ],
)
def test_operator_output_plan_retains_partition_count(large_docs, operator, kept):
    result = operator(large_docs)
    assert get_executed_plan(result).count(f", {N_NEEDED}), ") == 2
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept])
