"""Tests that data mixing meets each source's target size and samples documents without bias."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from covisit.llm import mixing
from covisit.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, tally
from tests.support import create_df

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"": 5, "B": 2, "a": 1, "hot": 5, "\N{FULLWIDTH TILDE}": 2, "🙂": 1, None: 5}

random = Random(1)
ROWS = [
    (
        n,
        generate_text(random, random.randint(1, 60)),
        random.choice([*WEIGHTS, "hot", "hot", "hot"]),
    )
    for n in range(600)
]
ROWS += [(*row, None) for row in EDGE_CASE_ROWS]


def build_mix_plan(spark, rows, **options):
    docs = create_df(spark, SCHEMA, rows)
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), **options)


def test_sampled_sizes_are_within_half_a_document_of_targets(spark):
    plan = build_mix_plan(spark, ROWS).collect()
    assert tally((r.doc_id, r.size) for r in plan) == tally(
        (n, len(brute_force.words(text))) for n, text, _ in ROWS
    )
    sizes = {
        source: sum(r.size for r in plan if r.source == source) for source in WEIGHTS
    }
    targets = brute_force.source_targets(sizes, WEIGHTS)
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    for source, target in targets.items():
        assert abs(sum(r.taken for r in plan if r.source == source) - target) <= 30


def test_plan_depends_on_seed_but_not_row_order_or_limits(spark, request):
    baseline = tally(build_mix_plan(spark, ROWS))
    assert tally(build_mix_plan(spark, ROWS, seed=1)) != baseline
    request.getfixturevalue("tiny_limits")
    assert tally(build_mix_plan(spark, ROWS[::-1])) == baseline


def test_rounding_preserves_total_word_count_and_is_unbiased():
    rng = np.random.default_rng(0)
    word_counts = np.array([1.0, 2, 3, 10, 40, 0])
    allocations = []
    for _ in range(3000):
        random_keys = rng.integers(-(2**63), 2**63, len(word_counts))
        rounded = mixing._round_subtree(
            pa.table(
                {
                    "ticket": random_keys,
                    "words": word_counts,
                    "held": 0.3 * word_counts,
                    "open": word_counts > -1,
                }
            )
        )
        rows = rounded.sort_by("words").to_pylist()
        assert sum(row["open"] for row in rows) == 1
        assert all(
            row["open"] or min(row["held"], row["words"] - row["held"]) < 1e-9
            for row in rows
        )
        allocations.append([row["held"] for row in rows])
    assert np.sum(allocations, axis=1) == pytest.approx(0.3 * word_counts.sum())
    assert np.mean(allocations, axis=0) == pytest.approx(
        0.3 * np.sort(word_counts), rel=0.1
    )


def test_mix_contains_planned_copies_of_each_row(spark, any_limits):
    plan = build_mix_plan(spark, ROWS)
    mixed = apply_mix(create_df(spark, SCHEMA, ROWS), plan).collect()
    assert set(map(tuple, mixed)) <= set(ROWS)
    expected = ((r.doc_id, r.size) for r in plan.collect() for _ in range(r.copies))
    assert tally((r.doc_id, len(brute_force.words(r.text))) for r in mixed) == tally(
        expected
    )


def test_excludes_sources_with_zero_or_missing_weight_even_when_others_are_exhausted(
    spark,
):
    docs = create_df(
        spark,
        SCHEMA,
        [(1, "a b", "x"), (2, "a b c d e f", "y"), (3, "a", "z"), (4, None, "w")],
    )
    weights = create_df(
        spark,
        "source string, weight double",
        [("x", 1.0), ("y", 0.0), ("w", 3.0), ("gone", 9.0)],
    )
    plan = plan_mix(docs, weights).select("doc_id", "target", "copies")
    assert tally(plan) == tally([(1, 4.0, 2), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)])
