"""Minimizer-based text segmentation that puts identical windows in the same bucket, regardless of position.

A window's anchor is the position of its minimizer (the n-gram with the smallest hash), which depends
only on the window's bytes. Consecutive windows usually share an anchor. Each such run of windows
forms a "stretch", which overlaps its neighbours and is bucketed by its minimizer.
"""

from __future__ import annotations

import numpy as np

from covisit.llm.numeric import GOLDEN_GAMMA, run_starts
from covisit.llm.suffix_sort import sort_suffixes

# Long texts are processed in blocks of this many windows.
WINDOWS_PER_SLAB = 1 << 16


class StretchExtractor:
    """Extracts stretches using sliding windows of `length` bytes, each with `spacing` candidate n-grams."""

    def __init__(self, length: int, spacing: int):
        self._length, self._spacing = length, spacing
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._powers, self._inverses = (
            np.full(WINDOWS_PER_SLAB + length, x).cumprod()
            for x in (GOLDEN_GAMMA, inverse)
        )

    def cut(self, text: bytes) -> tuple[list[tuple], list[tuple]]:
        """Return the text's stretches as `(gram, begin, anchor, end)` and known duplicate spans as `(begin, end)`.

        Highly repetitive text produces a stretch at almost every byte. Stretches are therefore
        deduplicated within each block, and all occurrences of a duplicate are reported as spans.
        """
        stretches, spans = [], []
        for offset in range(0, len(text) - self._length + 1, WINDOWS_PER_SLAB):
            first_seen: dict[bytes, tuple] = {}
            duplicate_spans = []
            for stretch in self._stretches(
                text[offset : offset + WINDOWS_PER_SLAB + self._length - 1], offset
            ):
                _, begin, _, end = stretch
                if (
                    first := first_seen.setdefault(text[begin:end], stretch)
                ) is not stretch:
                    duplicate_spans += (first[1], first[3]), (begin, end)
            stretches += first_seen.values()
            spans += merge_spans(duplicate_spans)
        return stretches, spans

    def _stretches(self, block: bytes, offset: int) -> zip:
        data = np.frombuffer(block, np.uint8)
        gram_length = self._length - self._spacing + 1
        prefix_hashes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[1 : len(data) + 1], out=prefix_hashes[1:])
        gram_hashes = prefix_hashes[gram_length:] - prefix_hashes[:-gram_length]
        gram_hashes *= self._inverses[: len(gram_hashes)]
        # Pack the position into the low 32 bits so the sliding-window minimum also gives the argmin.
        minimizers = gram_hashes >> 32 << 32 | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self._spacing - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        begins = run_starts(minimizers)
        anchors = (minimizers[begins] & 0xFFFFFFFF).astype(np.int64)
        ends = np.append(begins[1:], len(minimizers)) + self._length - 1
        return zip(
            gram_hashes[anchors].view(np.int64).tolist(),
            *((pos + offset).tolist() for pos in (begins, anchors, ends)),
        )


def find_repeated_ranges(
    data: np.ndarray,
    sizes: np.ndarray,
    anchor_offsets: np.ndarray,
    gram_hashes: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `begin` and `end` offsets of the duplicated range within each stretch.

    `data` holds the concatenated stretches, sorted by n-gram hash. A window starting `offset` bytes
    before its anchor is a duplicate if another anchor matches for `offset` bytes backwards and for
    the rest of the window forwards. Matching anchors share an interval in both the suffix array and
    the suffix array of the reversed text. All windows in a stretch overlap, so its duplicate windows
    form a single span. `end` is 0 if there are none.
    """
    anchors = np.cumsum(sizes) - sizes + anchor_offsets
    forward_order, forward_lcp = sort_suffixes(
        data, anchors, sizes - anchor_offsets, gram_hashes
    )
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, anchor_offsets, gram_hashes
    )
    backward_rank = np.argsort(backward_order)[forward_order]

    begins, ends = sizes.copy(), np.zeros_like(sizes)
    for offset in range(anchor_offsets.max() + 1):
        interval_keys = (
            np.cumsum(forward_lcp < length - offset) << 32
            | np.cumsum(backward_lcp < offset)[backward_rank]
        )
        order = np.argsort(interval_keys, kind="stable")
        match_indices = np.flatnonzero(np.diff(interval_keys[order]) == 0)
        duplicates = forward_order[order[np.append(match_indices, match_indices + 1)]]
        begins[duplicates] = anchor_offsets[duplicates] - offset
        ends[duplicates] = np.maximum(ends[duplicates], begins[duplicates] + length)
    return begins, ends


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((begin, end))
    return merged
