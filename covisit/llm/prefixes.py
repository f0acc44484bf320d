"""Prefix-filter signatures: any two sets above a Jaccard threshold share at least one.

Similar sets can differ in only a bounded number of tokens, so with tokens sorted by ascending
frequency, they must overlap within a short prefix. A frequent token alone would produce many
false-positive candidates. Frequent tokens are therefore hash-partitioned into groups, and their
signatures combine `k` tokens from the same group. Two sets can share `k - 1` tokens per group
without sharing a signature, so those do not count towards the prefix, which is extended accordingly.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np

from covisit.llm.numeric import offsets_in_runs, concat_ranges, mix64

# Frequency levels (log2 of document frequency) above which tokens are combined into pairs and triples.
CLASS_LEVELS = (5, 9)

BITMAP_WORDS = 4


def signatures(
    tokens: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a sorted token set and an overlap upper bound (`room`) for each.

    The bound is the maximum overlap with another set whose first match is that signature. Level-0
    tokens are unique to this set; they count towards the prefix but produce no signatures.
    """
    size = len(tokens)
    n_shared = np.count_nonzero(levels)
    min_overlap = ceil(threshold * size)
    if not 0 < min_overlap <= n_shared:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    frequency_order = np.argsort(levels, kind="stable")[size - n_shared :]
    tokens = tokens[frequency_order]
    levels = levels[frequency_order]
    scale_results = []
    # The group count grows with set size in powers of two, and a pair is matched at the scale of its larger
    # set. Candidates at a larger scale require more overlap, so their prefix is shorter.
    for scale in range(size.bit_length() - 1, int(size / threshold).bit_length()):
        overlap = (
            ceil(threshold * (size + 2**scale) / (1 + threshold))
            if 2**scale > size
            else min_overlap
        )
        scale_results.append(
            _signatures_at_scale(tokens, levels, overlap, scale, threshold)
        )
    hashes, overlap_bounds = map(np.concatenate, zip(*scale_results))
    return hashes.view(np.int64), overlap_bounds.astype(np.int32)


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap, packed into bigints, in which each token flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * BITMAP_WORDS
    return np.packbits(
        np.bincount((tokens % n_bits).astype(np.int64), minlength=n_bits) % 2
    ).view(np.int64)


def _signatures_at_scale(
    tokens: np.ndarray,
    levels: np.ndarray,
    min_overlap: int,
    scale: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    # Cap the group count so that tokens shared without a signature are at most half the required overlap.
    n_groups = int(threshold * 2**scale) // (2 * sum(range(len(CLASS_LEVELS) + 1)))
    n_extra = np.searchsorted(CLASS_LEVELS, levels) * (n_groups > 0)
    groups = n_extra * n_groups + (tokens % max(n_groups, 1)).astype(np.int64)
    group_order = np.argsort(groups, kind="stable")
    tokens = tokens[group_order]
    n_extra = n_extra[group_order]
    rank_in_group = offsets_in_runs(groups[group_order])

    is_counted = np.empty(len(tokens), bool)
    is_counted[group_order] = rank_in_group >= n_extra
    overlap_bounds = (len(tokens) + 1 - np.cumsum(is_counted))[group_order]

    # Each combination ends at a prefix token and is completed with earlier tokens from the same group.
    last = np.flatnonzero((rank_in_group >= n_extra) & (overlap_bounds >= min_overlap))
    first = last
    hashes = mix64(tokens[last] + scale)
    completed = []
    for n_added in range(len(CLASS_LEVELS) + 1):
        is_complete = n_extra[last] == n_added
        completed.append((hashes[is_complete], overlap_bounds[last[is_complete]]))
        n_choices = np.where(is_complete, 0, rank_in_group[first])
        first = concat_ranges(first - n_choices, n_choices)
        last = np.repeat(last, n_choices)
        hashes = mix64(np.repeat(hashes, n_choices) + tokens[first])
    return tuple(map(np.concatenate, zip(*completed)))
