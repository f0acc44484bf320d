"""Tests that the Jaccard similarity join is exact and avoids all-pairs comparison within a group."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from covisit.llm import jaccard_join, shingles
from covisit.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from covisit.llm.prefixes import bitmap, signatures
from covisit.llm.rows import text_digest
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    tally,
)
from tests.support import create_df


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate texts by chaining random edits, so that many pairs fall on either side of the threshold."""
    rng, texts = Random(seed), []
    footer = generate_text(rng, 30)
    for n_words, n_variants in [(3, 4), (9, 8), (25, 25), (60, 50), (150, 20)]:
        variants = [generate_text(rng, n_words)]
        while len(variants) < n_variants:
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        texts += variants
    texts += [f"{generate_text(rng, rng.randint(1, 9))} {footer}" for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def groups(spark, rows, **options):
    return tally(
        near_duplicate_groups(documents(spark, rows), **options).drop("digest")
    )


def test_groups_match_brute_force(spark, any_limits):
    rows = generate_near_duplicates(0) + EDGE_CASE_ROWS
    assert groups(spark, rows) == tally(brute_force.near_duplicate_groups(rows))


def test_multi_stage_aggregation_counts_shingles_across_chunks(spark, tiny_limits):
    def compute_levels(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        texts = shingles.deduplicate_texts(chunk)["text"].combine_chunks()
        levels_by_text = shingles.frequency_levels(
            shingles.compute_shingle_sets(texts, 5), replies
        )
        return pa.table(
            {
                "text": texts,
                "levels": [sorted(map(int, levels)) for levels in levels_by_text],
            }
        )

    chunks = shingles.assign_chunks(
        documents(spark, generate_near_duplicates(0)).select(
            text_digest("text").alias("digest"), "text"
        ),
        20,
    )
    replies = shingles.frequency_replies(chunks, 20, 5)
    cogrouped = chunks.groupBy("node").cogroup(replies.groupBy("node"))
    actual = cogrouped.applyInArrow(compute_levels, "text string, levels array<long>")
    sets = {
        text: brute_force.shingle_set(text) for _, text in generate_near_duplicates(0)
    }
    doc_freq = Counter(shingle for members in sets.values() for shingle in members)
    assert dict(actual.collect()) == {
        text: sorted((doc_freq[s] - 1).bit_length() for s in sets[text])
        for text in sets
    }


def test_custom_shingle_width_and_threshold(spark):
    rows = generate_near_duplicates(1)
    assert groups(spark, rows, width=2, threshold=0.55) == tally(
        brute_force.near_duplicate_groups(rows, 2, Fraction(55, 100))
    )


def test_pairs_match_brute_force_including_at_threshold(spark):
    texts = sorted({text for _, text in generate_near_duplicates(2)}) + [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g",
    ]
    edges = brute_force.jaccard_edges([brute_force.shingle_set(text) for text in texts])
    assert edges[len(texts) - 3, len(texts) - 2] == 0.8
    assert tally(similar_pairs(documents(spark, enumerate(texts)))) == tally(
        (*k, v) for k, v in edges.items()
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_similar_sets_share_signature_with_valid_overlap_bound(threshold):
    rng = np.random.default_rng(0)
    for _ in range(1500):
        size = rng.integers(1, 150)
        tokens = np.sort(rng.integers(0, 2**64, size, np.uint64))
        levels = rng.choice(rng.choice([1, 3, 7, 12], 2), size)
        # Worst case: the sets differ in their rarest tokens, by as much as the threshold allows.
        differing = np.argsort(levels, kind="stable")[: int(size * (1 - threshold))]
        missing_from_a = rng.random(len(differing)) < rng.random()
        sides = (
            np.delete(np.arange(size), differing[missing])
            for missing in (missing_from_a, ~missing_from_a)
        )
        a, b = (
            dict(zip(*signatures(tokens[side], levels[side], threshold)))
            for side in sides
        )
        assert max(
            min(a[signature], b[signature]) for signature in a.keys() & b.keys()
        ) >= size - len(differing)


def test_bitmap_distance_is_lower_bound_on_set_difference():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, 3000)
    bounds = [
        np.bitwise_count((bitmap(tokens) ^ bitmap(tokens[n:])).view(np.uint64)).sum()
        for n in range(300)
    ]
    assert all(bound <= n for n, bound in enumerate(bounds)) and bounds[20] >= 16


def test_large_group_generates_few_candidates_per_document(spark, monkeypatch):
    rng = Random(3)
    row_counts = Counter()
    materialize = jaccard_join.materialize

    def materialize_and_count(df, purpose):
        materialized = materialize(df, purpose)
        row_counts[purpose] += materialized.count()
        return materialized

    monkeypatch.setattr(jaccard_join, "materialize", materialize_and_count)
    original = generate_text(rng, 150)
    rows = list(
        enumerate(
            [original] * 500
            + [apply_random_edits(rng, original, 2) for _ in range(1500)]
        )
    )
    assert {component for _, _, component in groups(spark, rows)} == {0}
    assert row_counts["candidates"] < 10 * len(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(Random(4), 80)
    expected = [
        (2, text + " more", "x"),
        (5, "other", None),
        (6, None, "x"),
        (7, "", "x"),
        (None, "no id", "x"),
    ]
    duplicates = [
        (3, text, "y"),
        (4, text.upper(), "y"),
        (None, text, "y"),
        (5, "other", None),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, source string", duplicates + expected
    )
    assert tally(drop_near_duplicates(docs)) == tally(expected)
