"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ea", "sh", "ly", "ow"],
    "de": ["sch", "ung", "keit", "pf", "ä", "ü", "tz", "ei"],
    "ru": ["по", "ст", "ов", "ка", "ни", "же", "ля", "ры"],
}

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, None),
    (9003, ""),
    (9004, " \t\r\n\x0b\x0c"),
    (9005, "12 !? ½ _"),
    (9006, "One"),
    (9007, "oNE\n"),
    (9008, "École\N{NO-BREAK SPACE}İstanbul 東京都 \x00 🙂"),
    (9009, "a row that comes twice with the same id and the very same text"),
    (9009, "a row that comes twice with the same id and the very same text"),
    (9009, "the same id again but with another text"),
    (None, "the same id again but with another text"),
    (None, "a text without any id"),
    (None, None),
    (-(2**63), "the lowest id"),
    (2**63 - 1, "the highest id"),
]


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = generate_text(rng, 1).split()[
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def tally(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset for order-independent comparison. Unlike sorting, this handles nulls."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
