"""Sparse suffix sorting within a task, using merge sort with hash-based comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. The result is
verified against the raw bytes; on a hash collision, the sort is retried with a different base.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from covisit.llm.numeric import offsets_in_runs, concat_ranges

# A prime whose square fits in 63 bits.
MODULUS = 2**31 - 1


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings `data[start:start + length]` within each run of equal `buckets`.

    Returns the sort order and the LCP array: each string's common prefix length with its predecessor
    in that order, or -1 for the first string in a bucket.
    """
    bucket_offsets = offsets_in_runs(buckets)
    for attempt in count():
        suffixes = Suffixes(
            data,
            starts,
            lengths,
            base=int(np.random.default_rng(attempt).integers(2, MODULUS)),
        )
        order = suffixes.mergesorted(bucket_offsets)
        non_first_indices = np.flatnonzero(bucket_offsets)
        a = order[non_first_indices - 1]
        b = order[non_first_indices]
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = suffixes.common_extension(a, b)
        if suffixes.confirm(a, b, lcp[non_first_indices]):
            return order, lcp


class Suffixes:
    """Indexed substrings of `data`. Methods are vectorised over arrays of substring indices."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        self._powers = np.ones(1, np.int64)
        while (n_powers := len(self._powers)) <= len(data):
            next_powers = (
                self._powers[: len(data) + 1 - n_powers]
                * pow(base, n_powers, MODULUS)
                % MODULUS
            )
            self._powers = np.append(self._powers, next_powers)
        self._hashes = np.append(
            0, np.cumsum(data * self._powers[:-1] % MODULUS) % MODULUS
        )

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair. Hash collisions can cause overestimates."""
        i = self._starts[a]
        j = self._starts[b]
        limit = np.minimum(self._lengths[a], self._lengths[b])
        hash_i = self._hashes[i]
        hash_j = self._hashes[j]
        power_i = self._powers[i]
        power_j = self._powers[j]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            hash_diff = (self._hashes[i + candidate] - hash_i) * power_j - (
                self._hashes[j + candidate] - hash_j
            ) * power_i
            lcp = np.where(hash_diff % MODULUS == 0, candidate, lcp)
        return lcp

    def mergesorted(self, bucket_offsets: np.ndarray) -> np.ndarray:
        """Merge sort all buckets at once, bottom-up. `bucket_offsets` gives each suffix's position in its bucket."""
        order, width = np.arange(len(bucket_offsets)), 1
        while width <= bucket_offsets.max(initial=0):
            in_right_run = bucket_offsets // width % 2 == 1
            right_indices = np.flatnonzero(in_right_run)
            # Binary search the left run for the insertion point of each suffix in the right run.
            low = right_indices - bucket_offsets[right_indices] % (2 * width)
            high = low + width
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                a, b = order[middle], order[right_indices[active]]
                lcp = self.common_extension(a, b)
                is_after = self._byte_at(a, lcp) <= self._byte_at(b, lcp)
                low[active[is_after]], high[active[~is_after]] = (
                    middle[is_after] + 1,
                    middle[~is_after],
                )
            merged = np.full(len(order), -1)
            # The running maximum is normally a no-op, but keeps the result a permutation after a hash collision.
            merged[
                np.maximum.accumulate(low) + bucket_offsets[right_indices] % width
            ] = order[right_indices]
            merged[merged < 0] = order[~in_right_run]
            order, width = merged, 2 * width
        return order

    def confirm(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that each pair's LCP length is exactly `lcp` and `a` does not sort after `b`."""
        prefixes_a, prefixes_b = (
            self._data[concat_ranges(self._starts[indices], lcp)] for indices in (a, b)
        )
        next_a = self._byte_at(a, lcp)
        next_b = self._byte_at(b, lcp)
        return np.array_equal(prefixes_a, prefixes_b) and bool(
            ((next_a < next_b) | (next_a < 0)).all()
        )

    def _byte_at(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset of each suffix, or -1 if the offset is past its end."""
        byte_values = self._data[self._starts[indices] + offsets].astype(np.int16)
        return np.where(offsets < self._lengths[indices], byte_values, -1)
