"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations, groupby


def tokenize(text):
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def shingle_set(text, width=5):
    words = tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_degrees_and_components(ids, edges):
    """Return each node's degree and the minimum id in its connected component."""
    components = {n: {n} for n in ids}
    degrees = Counter()
    for a, b in edges:
        degrees.update((a, b))
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {n: (degrees[n], min(components[n])) for n in ids}


def jaccard_join(texts: dict, percent=80, width=5):
    shingles = {n: shingle_set(text, width) for n, text in texts.items()}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * len(left | right)
    ]
    nodes = find_degrees_and_components(shingles, edges)
    return [
        (n, len(shingles[n]), component, degree)
        for n, (degree, component) in nodes.items()
    ]


def remove_repeated_substrings(texts: dict, length):
    """Return the original byte count, removed spans and remaining bytes for each id."""
    encoded = {n: (text or "").encode() for n, text in texts.items()}
    hash_counts = Counter(
        hash(d[i : i + length])
        for d in encoded.values()
        for i in range(len(d) - length + 1)
    )
    result = {}
    for n, data in encoded.items():
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if hash_counts[hash(data[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        result[n] = (
            len(data),
            spans,
            bytes(b for b, removed in zip(data, mask) if not removed),
        )
    return result


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def top_inner_products(vectors: dict, query_ids, k):
    quantized = {
        n: [math.floor(256 * x) for x in v] for n, v in vectors.items() if is_finite(v)
    }
    rows = []
    for query_id in set(query_ids) & set(quantized):
        scores = (
            (-sum(x * y for x, y in zip(quantized[query_id], vector)), n)
            for n, vector in quantized.items()
            if n != query_id
        )
        rows += [
            (query_id, i, n, -score)
            for i, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def source_targets(sizes: dict, weight_cycle=(3, 1, 2), ratio=1.5, max_epochs=2):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    capped = {}
    while True:
        budget = ratio * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: budget * weight / sum(uncapped.values())
            for s, weight in uncapped.items()
        }
        over_cap = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_gapless(segments, capacity):
    """Assert that each sequence is packed from 0 without gaps or overlaps, within capacity."""
    sorted_segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    for _, sequence in groupby(sorted_segments, lambda segment: segment.sequence_id):
        end = 0
        for segment in sequence:
            assert segment.offset == end
            end += segment.length
        assert end <= capacity
