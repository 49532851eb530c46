"""Mixing sources to target weights by weighted sampling (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. For the remainder, each
document gets an exponentially distributed key divided by its quality. Documents are selected in
key order until the word budget is exhausted, which is equivalent to quality-weighted sampling
without replacement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, least, lit, log, struct, when

from quayside.llm.batches import Batches, flatten_bytes, split_batches, word_bounds
from quayside.llm.inputs import deduplicate_by_id, hash_uniform
from quayside.llm.scratch import materialize, self_cleaning
from quayside.llm.sizing import join_by_id
from quayside.operators.lookup import LookupTable, hash_salt
from quayside.operators.ordering import RunningAggregate, with_running

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-3
_SLICE_BYTES = 1 << 20
_IS_NOISE = np.array(
    [code < 128 and not chr(code).isalpha() and code != 32 for code in range(256)]
)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words and a ``quality`` from 0 to 1.

    Quality is the fraction of bytes that are letters, spaces or non-ASCII, to the fourth power:
    prose scores about 0.9 and tables of digits or symbols much lower. A null text has size 0.
    """

    def compute_metrics(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            word_counts = np.diff(
                np.searchsorted(word_bounds(data, offsets)[0], offsets)
            )
            noise_counts = np.diff(
                np.searchsorted(np.flatnonzero(_IS_NOISE[data]), offsets)
            )
            quality = (1 - noise_counts / np.maximum(np.diff(offsets), 1)) ** 4
            columns = [batch["doc_id"], batch["source"], word_counts, quality]
            yield pa.record_batch(columns, ["doc_id", "source", "size", "quality"])

    typed_docs = docs.selectExpr("BIGINT(doc_id)", "STRING(source)", "STRING(text)")
    return typed_docs.toDF("doc_id", "source", "text").mapInArrow(
        compute_metrics, "doc_id bigint, source string, size bigint, quality double"
    )


@self_cleaning
def plan_mix(
    measured: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how often to sample each document (``doc_id``, ``source``, ``size``, ``quality``).

    A budget of ``budget_ratio`` times the total size is allocated to sources by weight. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed to the others.
    ``weights`` is either a mapping from source to weight (default 0) or a sequence assigned
    round-robin to the sorted sources, nulls last.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``n_copies``
    and ``taken``. Documents are never split, so each source's total is within half a document of
    its target. Null is treated as a separate source. A null size becomes 0, and a null or
    non-positive quality becomes 0.001. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the largest. The result is deterministic for the given ids and
    ``seed``, regardless of row order or partitioning.
    """
    normalized = measured.select(
        "doc_id",
        expr(
            "struct(source IS NULL AS absent, coalesce(source, '') AS name) AS origin"
        ),
        expr("greatest(BIGINT(size), 0) AS size"),
        expr(f"greatest(nanvl(DOUBLE(quality), 0), {_MIN_QUALITY}) AS quality"),
    )
    docs = deduplicate_by_id(
        materialize(normalized), "doc_id", "size", "origin", "quality"
    )
    sources = docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(sources, weights))
    words_per_weight = _solve_words_per_weight(sources, budget_ratio, max_epochs)
    target = least(
        col("weight") * words_per_weight, col("source_size") * float(max_epochs)
    )
    ranked_docs = with_running(
        docs.withColumn(
            "key", -log(hash_uniform("doc_id", lit(seed))) / col("quality")
        ),
        ["origin"],
        ["key", "doc_id"],
        words_before=RunningAggregate("sum", "size", exclusive=True),
    )
    targets = LookupTable(
        sources.select("origin", "source_size", target.alias("target")), "origin"
    )
    return (
        targets.attach(ranked_docs, hash_salt("doc_id"))
        .withColumn("epochs", expr("coalesce(INT(try_divide(target, source_size)), 0)"))
        .selectExpr(
            "doc_id",
            "IF(origin.absent, NULL, origin.name) AS source",
            "size",
            "source_size",
            "target",
            "epochs + INT(words_before + size / 2 < target - epochs * source_size) AS n_copies",
            "n_copies * size AS taken",
        )
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each document, with all its columns, ``n_copies`` times (see :func:`plan_mix`)."""
    docs = deduplicate_by_id(docs, "doc_id", "text", "source")
    plan = plan_mix(measure_documents(docs), weights, budget_ratio, max_epochs, seed)
    copy_counts = plan.where("n_copies > 0").select("doc_id", "n_copies")
    sampled = join_by_id(docs.select("doc_id", struct("*").alias("doc")), copy_counts)
    return sampled.withColumn("copy", expr("explode(sequence(1, n_copies))")).select(
        "doc.*"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        return sources.withColumn("weight", _weight_by_source(weights))
    ranked = with_running(
        sources.withColumn("all", lit(0)),
        ["all"],
        ["origin"],
        rank=RunningAggregate("sum", "1L", True),
    )
    weight_array = array(*(lit(float(weight)) for weight in values))
    return ranked.select(
        *sources.columns, weight_array[col("rank") % len(values)].alias("weight")
    )


def _weight_by_source(weights: Mapping[str | None, float]) -> Column:
    weight = when(col("origin.absent"), float(weights.get(None, 0)))
    for name, value in weights.items():
        weight = weight.when(col("origin.name") == name, float(value))
    return weight.otherwise(0.0)


def _solve_words_per_weight(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    The value increases until the uncapped sources cover the remaining budget or none are left.
    """
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= col("source_size") * max_epochs
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 12)"))),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (
            budget_ratio * total_words - max_epochs * capped_words
        ) / float(uncapped_weight)
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
