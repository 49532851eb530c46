"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word gets a probability per language from its own features and, through learned transitions,
from its neighbours. Code-switched text is labelled in spans, and the language of a whole text is
the one with the highest expected word count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    greatest,
    length,
    lit,
    struct,
    substr,
)

from quayside.llm.batches import (
    slice_by_bytes,
    mark_group_starts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from quayside.llm.crf import Posterior
from quayside.llm.inputs import hash_uniform
from quayside.llm.scratch import limit_arrow_batch_size
from quayside.llm.word_features import (
    FEATURE_BITS,
    FeatureMatrix,
    Lexicon,
    TokenizedTexts,
)

UNDETERMINED = "und"

_LABEL_TYPE = "lang_pred string, score double, spans array<struct<lang string, first_word int, n_words int>>"
_SLICE_BYTES_TIMES_LANGUAGES = 2 << 20
_WORDS_PER_SPAN = 12
_SPANS_PER_SEQUENCE = 4
_STEP_SIZE = 0.3
_WEIGHT_DECAY = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF with per-language feature weights and language transition scores."""

    languages: tuple[str, ...]
    lexicon: Lexicon | None = None
    weights: np.ndarray | None = None
    transitions: np.ndarray | None = None

    def label(self, text: Column | str) -> Column:
        """Predict a struct of ``lang_pred``, ``score`` and ``spans`` from each full text.

        ``score`` is the expected fraction of words in ``lang_pred``; ties are broken by language
        name. ``spans`` are runs of words in the same language, counting only words that contain a
        letter. Null texts and texts without letters get ``und``, a score of 0 and no spans, as do
        all texts if the model has no languages.
        """

        @arrow_udf(_LABEL_TYPE)
        def label_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            target_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)
            for texts in batches:
                predictions = [
                    self.label_batch(texts[rows])
                    for rows in slice_by_bytes(texts, target_bytes)
                ]
                yield pa.concat_arrays(predictions)
            release_memory()

        return label_texts(concat(text).cast("string"))

    def label_batch(self, texts: pa.Array) -> pa.StructArray:
        """Return the same predictions as :meth:`label` for an in-memory Arrow array."""
        words = TokenizedTexts.of(
            texts if self.languages else pa.nulls(len(texts), pa.string())
        )
        n_words = np.diff(words.bounds)
        row_ids = np.repeat(np.arange(len(texts)), n_words)
        marginals = np.zeros((1, 0))
        if len(row_ids):
            scores = _word_scores(
                FeatureMatrix(words, self.lexicon), self.weights, words.codes
            )
            marginals = Posterior.of(
                scores, self.transitions, mark_group_starts(row_ids)
            ).marginals()
        expected_counts = np.array(
            [np.bincount(row_ids, probs, len(texts)) for probs in marginals]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        predicted_labels = np.where(
            n_words > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        word_fractions = np.minimum(
            expected_counts.max(axis=0) / np.maximum(n_words, 1), 1.0
        )
        spans = _build_spans(names, marginals.argmax(axis=0), row_ids, words.bounds)
        return pa.StructArray.from_arrays(
            [names.take(predicted_labels), pa.array(word_fractions), spans],
            ["lang_pred", "score", "spans"],
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 1200,
    excerpt_chars: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a stratified sample of rows with ``doc_id``, ``text`` and ``lang``.

    The sample has at most ``max_documents`` rows, roughly balanced across languages. Each row
    contributes up to ``excerpt_chars`` characters from a pseudorandom offset. Rows with a null
    text or language are ignored. The id is only used for sampling.
    """
    docs = labelled_docs.selectExpr(
        "doc_id", "STRING(text) AS text", "STRING(lang) AS lang"
    )
    docs = docs.where("lang IS NOT NULL")
    counts = (
        docs.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_documents)
    )
    counts = counts.toArrow()
    docs_per_language = max_documents / max(len(counts), 1)
    counts = docs.sparkSession.createDataFrame(counts)
    start = hash_uniform("text", lit(seed)) * greatest(
        length("text") - excerpt_chars, lit(0)
    )
    sample = (
        docs.join(broadcast(counts), "lang")
        .withColumn("rank", hash_uniform("doc_id", lit(seed)) * col("count"))
        .where((col("rank") < 2 * docs_per_language) & col("text").rlike(r"\p{L}"))
        .select(
            "rank", "lang", substr("text", start.cast("int") + 1, lit(excerpt_chars))
        )
        .toDF("rank", "lang", "text")
        .orderBy("rank", "lang", "text")
        .take(max_documents)
    )
    return fit_on_texts(
        [row.text for row in sample], [row.lang for row in sample], seed=seed
    )


def fit_on_texts(
    texts: Sequence[str], languages: Sequence[str], n_steps: int = 25, seed: int = 0
) -> LanguageModel:
    """Fit a model on synthetic code-switched sequences built from ``texts``.

    Maximizes the conditional likelihood with AdaGrad.
    """
    words = TokenizedTexts.of(pa.array(texts, pa.string()))
    if not len(words.codes):
        return LanguageModel(())
    names, text_labels = np.unique(np.array(languages, object), return_inverse=True)
    lexicon = Lexicon.of(words, text_labels)
    features = FeatureMatrix(words, lexicon)
    codes, labels, is_start = _make_code_switched_sequences(
        words, text_labels, np.random.default_rng(seed)
    )
    targets = labels == np.arange(len(names))[:, None]
    observed_transitions = (targets[:, :-1] & ~is_start[1:]).astype(float) @ targets[
        :, 1:
    ].T

    weights = np.zeros((len(names), 1 << FEATURE_BITS))
    transitions = np.eye(len(names))
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]
    for _ in range(n_steps):
        posterior = Posterior.of(
            _word_scores(features, weights, codes), transitions, is_start
        )
        errors = [
            np.bincount(codes, error) for error in targets - posterior.marginals()
        ]
        gradients = (
            np.array(list(map(features.gradient, errors))) - _WEIGHT_DECAY * weights,
            observed_transitions - posterior.expected_transitions(),
        )
        for params, gradient, accumulator in zip(
            (weights, transitions), gradients, accumulators
        ):
            accumulator += gradient**2
            params += _STEP_SIZE * gradient / np.sqrt(accumulator)
    return LanguageModel(tuple(names), lexicon, weights.astype(np.float32), transitions)


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`LanguageModel.label` for every row."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", model.label("text").alias("label")).select(
        "doc_id", "label.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the original rows whose predicted language scores at least ``min_score``.

    ``languages`` is an optional allowlist. Null texts and texts without letters are always dropped.
    """
    limit_arrow_batch_size(docs.sparkSession)
    allowed = model.languages if languages is None else languages
    labelled_docs = docs.select(
        struct("*").alias("doc"), model.label("text").alias("label")
    )
    is_accepted = col("label.lang_pred").isin(list(allowed)) & (
        col("label.score") >= min_score
    )
    return labelled_docs.where(is_accepted & (col("label.score") > 0)).select("doc.*")


def _word_scores(
    features: FeatureMatrix, weights: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    return np.array([features.scores(row).take(codes) for row in weights])


def _make_code_switched_sequences(
    words: TokenizedTexts, text_labels: np.ndarray, rng: np.random.Generator
):
    """Split texts into short spans, shuffle them and group them into training sequences."""
    row_ids = np.repeat(np.arange(len(text_labels)), np.diff(words.bounds))
    starts = np.flatnonzero(
        mark_group_starts(row_ids) | (rng.random(len(row_ids)) < 1 / _WORDS_PER_SPAN)
    )
    span_order = rng.permutation(len(starts))
    lengths = np.diff(starts, append=len(row_ids))[span_order]
    word_order = concat_ranges(starts[span_order], lengths)
    is_start = np.zeros(len(row_ids), bool)
    is_start[lengths_to_offsets(lengths)[:-1:_SPANS_PER_SEQUENCE]] = True
    return words.codes[word_order], text_labels[row_ids[word_order]], is_start


def _build_spans(
    names: pa.Array, labels: np.ndarray, row_ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    starts = np.flatnonzero(mark_group_starts(row_ids, labels))
    fields = {
        "lang": names.take(labels[starts]),
        "first_word": pa.array(starts - offsets[row_ids[starts]], pa.int32()),
        "n_words": pa.array(np.diff(starts, append=len(row_ids)), pa.int32()),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(spans, np.searchsorted(starts, offsets))
