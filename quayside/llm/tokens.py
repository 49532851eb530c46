"""Tokenize batches of texts using a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.batches import (
    binary_array,
    slice_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

_VOCABULARY_BYTES = 40 << 20
_SLICE_BYTES = 1 << 20
_WORDS_PER_CALL = 128

EncodedBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class Encoder:
    """Produces the same ids as the underlying tokenizer, without adding special tokens.

    Special token strings in the input are encoded as plain text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> EncodedBatches:
        """Yield flattened token ids and per-text offsets for consecutive slices of ``texts``."""
        if self._token_bytes is None:
            for rows in slice_by_bytes(texts, _SLICE_BYTES):
                yield self._each(texts[rows].fill_null(""))
        else:
            for rows in slice_by_bytes(texts, _VOCABULARY_BYTES):
                yield from self._by_distinct_words(texts[rows])

    def _each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
            list(map(len, ids))
        )

    def _by_distinct_words(self, texts: pa.Array) -> EncodedBatches:
        word_chunks, offset_chunks = [], []
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            data, offsets = flatten_bytes(texts[rows])
            splits = _mark_safe_splits(data)
            splits[offsets] = True
            splits = np.append(np.flatnonzero(splits), len(data))
            word_chunks.append(binary_array(data, splits))
            offset_chunks.append(np.searchsorted(splits, offsets))
        encoded_chunks = pa.chunked_array(word_chunks).dictionary_encode().chunks
        ids, token_offsets = self._of_words(encoded_chunks[-1].dictionary)
        token_counts = np.diff(token_offsets)
        for chunk, word_offsets in zip(encoded_chunks, offset_chunks, strict=True):
            codes = chunk.indices.to_numpy()
            lengths = token_counts[codes]
            yield ids[concat_ranges(token_offsets[codes], lengths)], lengths_to_offsets(
                lengths
            )[word_offsets]

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words and return their token ids with per-word offsets.

        Adjacent words are encoded in one call wherever no token can span their boundary.
        """
        data, offsets = flatten_bytes(words)
        is_batch_boundary = ~_mark_safe_splits(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._each(
            binary_array(data, offsets[is_batch_boundary]).cast(pa.string())
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _mark_safe_splits(data: np.ndarray) -> np.ndarray:
    """Mark offsets where the byte-level pre-tokenizer always splits, regardless of context.

    It splits after an ASCII letter followed by an ASCII non-letter, and before a space or line
    feed that follows a known non-whitespace character: visible ASCII, U+00C0 to U+07FF, or U+3001
    to U+FFFF.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_non_space = data - np.uint8(0x21) < 0x7F - 0x21
    is_non_space[1:] |= data[:-1] - np.uint8(0xC3) < 0xE0 - 0xC3
    is_non_space[2:] |= (data[:-2] - np.uint8(0xE3) < 0xF0 - 0xE3) & (
        data[1:-1] | data[2:] != 0x80
    )
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    splits[1:-1] |= is_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return splits


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths
