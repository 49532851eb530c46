"""Match text to license templates by cosine similarity of unigram and bigram TF-IDF vectors.

The vocabulary and IDF weights come only from the templates, so copyright holders and years have no
weight and each text is scored independently. Text surrounding a notice is also ignored: each
template is compared with its best-matching span of words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache, partial
from itertools import chain, pairwise, repeat

import numpy as np

from quayside.llm.license_templates import RIGHTS_RESERVED

_WORD = re.compile(r"[^\W_]+")
_LICENSE_PATTERN = re.compile("licen[cs]|(released|distributed) under")
_GRANT_PATTERN = re.compile(
    "(licen[cs]ed|released|distributed|available) under|terms of"
)
_CONTEXT_WORDS = 3
_NAME_BIGRAMS = 8
_QUOTE_BIGRAMS = 3
_DIGITS = 9


class TemplateMatcher:
    """Detects the license of a text. ``templates`` holds ``(license id, template text)`` pairs."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_cosine: float):
        self._min_cosine = min_cosine
        self._least_share = max(min_cosine - 10**-_DIGITS, 0) ** 2
        self._licenses = [name for name, _ in templates]
        self._wordings = [_tokenize(text) for _, text in templates]
        terms = dict.fromkeys(chain(*self._wordings, *map(pairwise, self._wordings)))
        # Term id 0 is reserved for out-of-vocabulary terms.
        self._numbers = {term: term_id for term_id, term in enumerate(terms, 1)}
        self._is_pair = np.array([False, *(isinstance(term, tuple) for term in terms)])
        counts = np.array(
            [self._counts(*self._terms(words)) for words in self._wordings]
        )
        self._holds = counts > 0
        self._idf = np.append(
            0, 1 + np.log(len(templates) / self._holds.sum(axis=0)[1:])
        )
        self._vectors = np.array([self._vector(row) for row in counts])
        self._shares = self._vectors**2
        self._marks = self._telling_terms()

    def match(self, text: str) -> tuple[str, float] | None:
        """Return the best-matching license and its cosine similarity, or None if nothing matches.

        License grants take precedence over "all rights reserved", then higher similarity wins.
        """
        words = _tokenize(text)
        unigrams, bigrams = self._terms(words)
        term_ids = np.flatnonzero(self._counts(unigrams, bigrams))
        # The squared cosine is at most the sum of the template's squared weights for these terms.
        is_candidate = self._shares[:, term_ids].sum(axis=1) >= self._least_share
        is_candidate &= self._marks[:, term_ids].any(axis=1)
        notices = {}
        score_span = cache(partial(self._cosines, words, unigrams, bigrams))
        for template in np.flatnonzero(is_candidate):
            scored_spans = [
                (-score_span(*span)[template], span)
                for span in self._stretches(template, unigrams, bigrams)
                if template in score_span(*span)
            ]
            if scored_spans:
                _, best_span = min(scored_spans)
                notices[best_span] = score_span(*best_span)
        # One license's text can contain another's, so ignore spans nested in a longer notice.
        matches = [
            (self._licenses[template], cosine)
            for (start, end), cosines in notices.items()
            if not any(
                a <= start and end <= b and b - a > end - start for a, b in notices
            )
            for template, cosine in cosines.items()
        ]
        return min(
            matches, key=lambda m: (m[0] == RIGHTS_RESERVED, -m[1], m[0]), default=None
        )

    def _telling_terms(self) -> np.ndarray:
        """Return a per-template mask of its license's distinctive terms.

        These are the terms shared by the fewest licenses. Version-only terms such as "1.0" or
        "License v." are used only if there are no others. If some distinctive terms recur across
        the license's templates, they are treated as its name and only those are used.
        """
        _, license_indices = np.unique(self._licenses, return_inverse=True)
        membership = np.arange(license_indices.max() + 1)[:, None] == license_indices
        is_version = np.array([True, *map(_is_version, self._numbers)])
        n_licenses = np.where(
            is_version, len(membership) + 1, (membership @ self._holds).sum(axis=0)
        )
        n_licenses = np.where(self._holds, n_licenses, np.inf)
        is_rarest = self._holds & (n_licenses == n_licenses.min(axis=1, keepdims=True))
        is_name = is_rarest & (
            (membership.astype(int) @ self._holds)[license_indices] > 1
        )
        return (
            membership
            @ np.where(is_name.any(axis=1, keepdims=True), is_name, is_rarest)
        )[license_indices]

    def _terms(self, words: list[str]) -> tuple[np.ndarray, ...]:
        return tuple(
            np.fromiter(map(self._numbers.get, terms, repeat(0)), np.intp)
            for terms in (words, pairwise(words))
        )

    def _counts(self, unigrams: np.ndarray, bigrams: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.concatenate([unigrams, bigrams]), minlength=len(self._numbers) + 1
        )

    def _vector(self, counts: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(counts))
        term_ids = np.flatnonzero(counts)
        weights[term_ids] = (1 + np.log(counts[term_ids])) * self._idf[term_ids]
        return weights / (np.linalg.norm(weights) or 1)

    def _stretches(
        self, template: int, unigrams: np.ndarray, bigrams: np.ndarray
    ) -> set[tuple]:
        """Return candidate spans of up to 1x and 2x the template's length from each match start."""
        in_template = self._holds[template]
        squared_weights = self._shares[template]
        is_distinctive = self._marks[template]
        bigrams = np.append(0, bigrams)
        length = len(self._wordings[template])
        hits = np.flatnonzero(in_template[unigrams])
        starts = hits[~in_template[bigrams[hits]]]
        weight_cumsum = np.append(
            0, np.cumsum(squared_weights[unigrams] + squared_weights[bigrams])
        )
        distinctive_cumsum = np.append(
            0, np.cumsum(is_distinctive[unigrams] | is_distinctive[bigrams])
        )
        spans = set()
        for n_words in (length, 2 * length):
            ends = hits[np.searchsorted(hits, starts + n_words) - 1] + 1
            is_candidate = (
                weight_cumsum[ends] - weight_cumsum[starts] >= self._least_share
            )
            is_candidate &= distinctive_cumsum[ends] > distinctive_cumsum[starts]
            spans.update(
                zip(starts[is_candidate].tolist(), ends[is_candidate].tolist())
            )
        return spans

    def _cosines(
        self,
        words: list[str],
        unigrams: np.ndarray,
        bigrams: np.ndarray,
        start: int,
        end: int,
    ) -> dict[int, float]:
        """Return the cosine similarity of each template for which the span is a valid notice.

        A notice must contain a distinctive term of its license. To exclude false positives such as
        "at the MIT", it must also mention licensing, quote the template or include a multi-part
        identifier. A license name with no version or grant phrase is treated as a citation only.
        """
        counts = self._counts(unigrams[start:end], bigrams[start : end - 1])
        term_ids = np.flatnonzero(counts)
        cosines = (self._vectors[:, term_ids] @ self._vector(counts)[term_ids]).round(
            _DIGITS
        )
        is_similar = (cosines >= self._min_cosine) & self._marks[:, term_ids].any(
            axis=1
        )
        context = " ".join(words[max(start - _CONTEXT_WORDS, 0) : end + _CONTEXT_WORDS])
        mentions_licensing = _LICENSE_PATTERN.search(context)
        bigram_ids = term_ids[self._is_pair[term_ids]]

        def is_quoted(template: int) -> bool:
            identifier = _tokenize(self._licenses[template])
            return (
                self._holds[template, bigram_ids].sum() >= _QUOTE_BIGRAMS
                or set(self._wordings[template]) <= set(words[start:end])
                or (
                    len(identifier) > 1
                    and f" {' '.join(identifier)} " in f" {context} "
                )
            )

        def is_only_cited(template: int) -> bool:
            version = next(
                filter(str.isdigit, _tokenize(self._licenses[template])), None
            )
            return (
                version not in (None, *words[start:end])
                and self._holds[template, bigram_ids].sum() <= _NAME_BIGRAMS
                and not _GRANT_PATTERN.search(context)
            )

        return {
            template: float(cosines[template])
            for template in np.flatnonzero(is_similar)
            if (mentions_licensing or is_quoted(template))
            and not is_only_cited(template)
        }


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _is_version(term: str | tuple[str, str]) -> bool:
    words = [term] if isinstance(term, str) else term
    return all(
        word.isdigit() or word in ("v", "version", "license", "licence")
        for word in words
    )
