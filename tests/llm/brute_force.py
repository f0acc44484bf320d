"""Brute-force reference implementations of the corpus operators in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(text)
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def jaccard_edges(
    sets: list[set], threshold: Fraction = Fraction(4, 5)
) -> dict[tuple[int, int], float]:
    inverted_index = defaultdict(list)
    for set_id, members in enumerate(sets):
        for member in members:
            inverted_index[member].append(set_id)
    candidates = {
        pair
        for set_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(set_ids, 2)
    }
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in candidates}
    similarity = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: float(value) for pair, value in similarity.items() if value >= threshold
    }


def connected_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def near_duplicate_groups(
    rows: list[tuple], width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingle_set(text, width) for _, text in rows]
    return list(
        zip(
            ids,
            map(len, sets),
            connected_component_ids(ids, jaccard_edges(sets, threshold)),
        )
    )


def vector_links(rows: list[tuple], threshold: float = 0.9) -> list[tuple]:
    normed = {
        i: np.array(vector) / math.hypot(*vector)
        for i, (_, vector) in enumerate(rows)
        if vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    }
    edges = [
        (a, b)
        for a, b in combinations(normed, 2)
        if len(normed[a]) == len(normed[b]) and normed[a] @ normed[b] >= threshold
    ]
    ids = [vec_id for vec_id, _ in rows]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (ids[i], degrees[i], root, ids[i] == root)
        for i, root in enumerate(connected_component_ids(ids, edges))
    ]


def remove_repeated_spans(
    texts: list[str | None], length: int = 400
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def source_targets(
    sizes: dict, weights: dict, scale: float = 1.5, max_copies: int = 2
) -> dict:
    targets, budget = {}, scale * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in pending
        )
        capped = {
            s: max_copies * sizes[s]
            for s in pending
            if per_weight * weights[s] > max_copies * sizes[s]
        }
        targets |= capped or {
            source: per_weight * weights[source] for source in pending
        }
    return targets


def rolling_hashes(codes: list[int], k: int, base: int, modulus: int) -> list[int]:
    """Return the Karp-Rabin rolling hash of each window of `k` codes."""
    value, hashes = 0, []
    for i, code in enumerate(codes):
        value = (
            value * base + code - (codes[i - k] * base**k if i >= k else 0)
        ) % modulus
        hashes.append(value)
    return hashes[k - 1 :]


def window_minima(hashes: list[int], window: int) -> list[tuple[int, int]]:
    windows = [
        range(i, min(i + window, len(hashes)))
        for i in range(max(len(hashes) - window + 1, 1))
    ]
    min_positions = [
        min(positions, key=lambda i: (hashes[i], -i))
        for positions in windows
        if positions
    ]
    return [(i, hashes[i]) for i, _ in groupby(min_positions)]
