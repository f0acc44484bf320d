"""Tests that passage deduplication removes exactly the repeated bytes, even for skewed or repetitive input."""

from __future__ import annotations

from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from covisit.llm import suffix_sort
from covisit.llm.passage_dedup import drop_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    tally,
)


def assert_equals_brute_force(spark, rows, min_length):
    actual = drop_repeated_passages(documents(spark, rows), min_length).collect()
    expected = brute_force.remove_repeated_spans([text for _, text in rows], min_length)
    assert tally(
        (r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    ) == tally(
        (doc_id, tuple(spans), remaining_bytes)
        for (doc_id, _), (spans, remaining_bytes) in zip(rows, expected)
    )


def test_heavily_repeated_passages_match_brute_force(spark, any_limits):
    rng = Random(0)
    passage = generate_text(rng, 30, "de")
    short_passage = generate_text(rng, 30)[:39]
    texts = [
        generate_text(rng, 3, "ru")
        + apply_random_edits(rng, passage, n % 2)
        + generate_text(rng, 3, "ru")
        for n in range(40)
    ]
    texts += [f"{n}{short_passage}{n}" for n in range(30)]
    texts += ["".join(rng.choices("ab", [9, 1], k=200)) for _ in range(5)] + [
        "xyz" * 200
    ]
    assert_equals_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 40)


def test_boundary_cases_at_400_byte_min_length(spark):
    rng = Random(1)
    a, b, c, d, e = (generate_text(rng, 200)[:400] for _ in range(5))
    texts = [
        *(f"1{a}2", f"3{a}4", f"1{b[:399]}2", f"3{b[:399]}4"),
        f"{c}-{c}",
        *(d[:200], d[200:], d),
        *(f"ä{e}ä", f"Ĥ{e}ö"),
        *(a + c, "y" * 400, "z" * 401),
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), 400)


@pytest.mark.parametrize("length", [1, 2, 7])
def test_small_min_lengths_match_brute_force(spark, length):
    assert_equals_brute_force(spark, EDGE_CASE_ROWS, length)


@pytest.mark.parametrize("modulus", [suffix_sort.MODULUS, 1009])
def test_suffixes_are_sorted_even_when_hashes_collide(monkeypatch, modulus):
    confirm_results = []
    confirm = suffix_sort.Suffixes.confirm

    def confirm_spy(*args):
        confirm_results.append(confirm(*args))
        return confirm_results[-1]

    monkeypatch.setattr(suffix_sort, "MODULUS", modulus)
    monkeypatch.setattr(suffix_sort.Suffixes, "confirm", confirm_spy)
    rng = np.random.default_rng(0)
    for size in range(1, 90):
        data = rng.choice(np.array([0, 1, 255], np.uint8), size, p=[0.7, 0.2, 0.1])
        starts, buckets = rng.permutation(size), np.sort(rng.integers(0, 3, size))
        lengths = rng.integers(0, size - starts + 1)
        keys = [
            (bucket, data[start : start + n].tobytes())
            for bucket, start, n in zip(buckets, starts, lengths)
        ]
        order, lcp = suffix_sort.sort_suffixes(data, starts, lengths, buckets)
        assert [keys[i] for i in order] == (keys := sorted(keys))
        adjacent = zip([(None, b""), *keys], keys)
        assert lcp.tolist() == [
            len(commonprefix([x, y])) if x_bucket == y_bucket else -1
            for (x_bucket, x), (y_bucket, y) in adjacent
        ]
    assert all(confirm_results) == (modulus > 1009)
