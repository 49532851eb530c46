"""Hashed word features: prefixes, suffixes, character n-grams and lexicon membership."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

FEATURE_BITS = 17

_SPACE = 0x20
_PREFIX, _SUFFIX, _LEXICON = mix64(np.arange(1, 4, dtype=np.uint64))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, split on whitespace, lowercased and stripped of non-letters.

    Text ``i`` consists of the words ``codes[bounds[i]:bounds[i + 1]]``, and code ``c`` decodes to
    ``letters[spelling_bounds[c]:spelling_bounds[c + 1]]``.
    """

    codes: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray
    spelling_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        vocab_text = (
            np.insert(data, offsets[1:], _SPACE)
            .tobytes()
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")
        is_letter = np.char.isalpha(code_points.view("<U1"))
        lengths = np.diff(
            lengths_to_offsets(is_letter)[1:][code_points == _SPACE], prepend=0
        )
        codes = encoded.indices.to_numpy()
        is_word = (lengths > 0)[codes]
        return cls(
            lengths_to_offsets(lengths > 0)[codes[is_word]],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
            code_points[is_letter].astype(np.uint64),
            lengths_to_offsets(lengths[lengths > 0]),
        )

    def spelling_hashes(self) -> np.ndarray:
        lengths = np.diff(self.spelling_bounds)
        positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
        return np.add.reduceat(
            mix64(self.letters + (positions << np.uint64(32))),
            self.spelling_bounds[:-1],
        )


@dataclass(frozen=True)
class Lexicon:
    """Lookup table from the hash of a common word to a fingerprint of its set of languages."""

    hashes: np.ndarray
    memberships: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, text_labels: np.ndarray, min_doc_freq: int = 3
    ) -> Lexicon:
        """Build each language's lexicon from words in at least ``min_doc_freq`` of its texts."""
        hashes, code_to_word_id = np.unique(
            words.spelling_hashes(), return_inverse=True
        )
        n_texts = len(text_labels)
        n_labels = text_labels.max() + 1
        token_text_ids = np.repeat(np.arange(n_texts), np.diff(words.bounds))
        word_ids, text_ids = np.divmod(
            np.unique(code_to_word_id[words.codes] * n_texts + token_text_ids), n_texts
        )
        entries, doc_freqs = np.unique(
            word_ids * n_labels + text_labels[text_ids], return_counts=True
        )
        common_word_ids, languages = np.divmod(
            entries[doc_freqs >= min_doc_freq], n_labels
        )
        memberships = np.zeros(len(hashes), np.uint64)
        np.add.at(
            memberships,
            common_word_ids,
            mix64(languages.astype(np.uint64) + GOLDEN_RATIO_64),
        )
        keep_mask = memberships > 0
        keep_mask[0] = True
        return cls(hashes[keep_mask], memberships[keep_mask])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        return self.memberships[positions] * (self.hashes[positions] == hashes)


class FeatureMatrix:
    """Sparse matrix of distinct words by hashed features, supporting matrix-vector products.

    A word's features are its character 1- to 3-grams (scaled by the inverse square root of its
    length), its prefixes and suffixes of 1 to 3 letters, and the set of lexicons that contain it.
    """

    def __init__(self, words: TokenizedTexts, lexicon: Lexicon):
        self._starts = words.spelling_bounds[:-1]
        ends = words.spelling_bounds[1:]
        self._lengths = ends - self._starts
        remaining = np.repeat(ends, self._lengths) - np.arange(len(words.letters))
        self._per_letter = []
        self._per_word = [
            _feature_buckets(lexicon.look_up(words.spelling_hashes()) + _LEXICON)
        ]
        ngrams = np.zeros_like(words.letters)
        for offset in range(3):
            ngrams = ngrams << np.uint64(21) | np.roll(words.letters, -offset) * (
                remaining > offset
            )
            suffix_starts = np.maximum(ends - 1 - offset, self._starts)
            self._per_letter.append(_feature_buckets(ngrams))
            self._per_word += [
                _feature_buckets(ngrams[self._starts] + _PREFIX),
                _feature_buckets(ngrams[suffix_starts] + _SUFFIX),
            ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's score given the weights for one label."""
        ngram_scores = np.add.reduceat(
            sum(map(weights.take, self._per_letter)), self._starts
        )
        return ngram_scores / np.sqrt(self._lengths) + sum(
            map(weights.take, self._per_word)
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Accumulate per-word errors into feature gradients (the transpose of :meth:`scores`)."""
        ngram_errors = np.repeat(errors / np.sqrt(self._lengths), self._lengths)
        n_features = 1 << FEATURE_BITS
        return sum(
            np.bincount(buckets, ngram_errors, n_features)
            for buckets in self._per_letter
        ) + sum(np.bincount(buckets, errors, n_features) for buckets in self._per_word)


def _feature_buckets(features: np.ndarray) -> np.ndarray:
    return (features * GOLDEN_RATIO_64 >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
