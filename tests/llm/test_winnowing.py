"""Test that winnowing selects each window's rightmost minimum rolling hash and meets its match guarantees."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from covisit.llm.winnowing import (
    HASH_BASE,
    MODULUS,
    gram_hashes,
    fingerprint_similarity,
    matching_positions,
    window_minima,
    winnow,
    with_fingerprints,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, uses_python_udf
from tests.support import create_df


def test_gram_hashes_match_reference_rolling_hash(spark):
    rng = Random(0)
    codes = [rng.randrange(MODULUS) for _ in range(50)] + [MODULUS - 1] * 8
    actual = (
        create_df(spark, "codes array<bigint>", [(codes,)])
        .select(gram_hashes(col("codes"), 5))
        .first()[0]
    )
    assert actual == brute_force.rolling_hashes(codes, 5, HASH_BASE, MODULUS)


@pytest.mark.parametrize("window", [1, 4, 7])
def test_selects_rightmost_minimum_per_window(spark, window):
    rng = Random(window)
    rows = [([rng.randrange(3) for _ in range(size)],) for size in range(30)]
    minima_df = create_df(spark, "hashes array<bigint>", rows).select(
        "hashes", window_minima(col("hashes"), window)
    )
    for hashes, minima in minima_df.collect():
        assert list(map(tuple, minima)) == brute_force.window_minima(hashes, window)


@pytest.mark.parametrize(("n_shared", "is_found"), [(8, True), (4, False)])
def test_detects_long_matches_at_correct_offset_and_ignores_short_matches(
    spark, n_shared, is_found
):
    def build_text(case_id: int, side: str, n_before: int) -> str:
        padding = [f"{side}{case_id}x{i}" for i in range(n_before + 9)]
        return " ".join(
            [
                *padding[:n_before],
                *(f"s{case_id}x{i}" for i in range(n_shared)),
                *padding[n_before:],
            ]
        )

    pairs_df = create_df(
        spark,
        "a string, b string",
        [
            (build_text(n, "a", n % 7), build_text(n, "b", n % 7 + 3))
            for n in range(200)
        ],
    )
    for a, b in pairs_df.select(winnow(col("a")), winnow(col("b"))).collect():
        offsets = {y.position - x.position for x in a for y in b if x.hash == y.hash}
        assert offsets == ({3} if is_found else set())


def test_matching_positions_returns_first_occurrence_of_each_shared_hash(spark):
    rng = Random(0)
    rows = [
        tuple(" ".join(rng.choices("xy", k=rng.randrange(60))) for _ in "ab")
        for _ in range(100)
    ]
    pairs_df = create_df(spark, "a string, b string", [*rows, (None, "x"), ("", None)])
    fingerprints_df = pairs_df.select(*(winnow(col(side)).alias(side) for side in "ab"))
    for a, b, actual in fingerprints_df.select(
        "a", "b", matching_positions(col("a"), col("b"))
    ).collect():
        positions_a, positions_b = (
            {fp.hash: fp.position for fp in reversed(fingerprints)}
            for fingerprints in (a, b)
        )
        assert list(map(tuple, actual)) == sorted(
            (positions_a[h], positions_b[h])
            for h in positions_a.keys() & positions_b.keys()
        )


def test_similarity_ignores_case_and_punctuation_and_supports_cjk_text(spark):
    cjk_text = "".join(chr(0x4E00 + 7 * i) for i in range(400))
    rows = [
        ("One, two; THREE four five six", "one two three\nfour  five six!"),
        (None, "?!"),
        (None, "word"),
        (cjk_text, cjk_text[:300]),
    ]
    similarity_df = create_df(spark, "a string, b string", rows).select(
        fingerprint_similarity(winnow(col("a")), winnow(col("b")))
    )
    assert [value for (value,) in similarity_df.collect()] == [
        1,
        1,
        0,
        pytest.approx(0.75, abs=0.1),
    ]


def test_fingerprints_edge_case_rows_without_python_udf(spark):
    result_df = with_fingerprints(documents(spark, EDGE_CASE_ROWS))
    assert not uses_python_udf(result_df)
    rows = {row.text: row for row in result_df.collect()}
    assert rows[None].marks == rows[""].marks == [] and len(rows["One"].marks) == 1
    assert (
        rows[None].fingerprint
        == rows[""].fingerprint
        != rows["One"].fingerprint
        == rows["oNE\n"].fingerprint
    )
