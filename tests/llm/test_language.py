"""Tests for language identification using hyperdimensional trigram profiles."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from covisit.llm import language
from covisit.llm.language import (
    bundle_trigrams,
    identify_languages,
    keep_known_languages,
    learn_prototypes,
    trigrams,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import create_df

random = Random(0)
TRAINING_ROWS = [
    (lang, generate_text(random, 80, lang)) for lang in SYLLABLES for _ in range(10)
]
TRAINING_ROWS += [(None, "unlabelled"), ("xx", None), ("yy", "1 2 3")]


def train_prototypes(spark, training_rows=TRAINING_ROWS):
    return learn_prototypes(create_df(spark, "lang string, text string", training_rows))


def test_identifies_language_of_held_out_texts(spark):
    rows = [
        (lang, generate_text(Random(n), 2 + n, lang).upper())
        for lang in SYLLABLES
        for n in range(30)
    ]
    predictions = identify_languages(
        create_df(spark, "truth string, text string", rows), train_prototypes(spark)
    ).collect()
    assert all(
        row.lang_pred == row.truth and 0.1 < row.score <= 1 for row in predictions
    )


def test_prototypes_do_not_depend_on_row_order_or_limits(spark, request):
    baseline = train_prototypes(spark)
    request.getfixturevalue("tiny_limits")
    assert baseline.languages == ["de", "en", "ru"]
    assert np.array_equal(
        train_prototypes(spark, TRAINING_ROWS[::-1]).vectors, baseline.vectors
    )


def test_only_texts_without_letters_are_undetermined(spark):
    for row in identify_languages(
        documents(spark, EDGE_CASE_ROWS), train_prototypes(spark)
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES and 0 <= row.score <= 1
            if has_letter
            else row[2:] == ("und", 0)
        )


def test_filters_out_unknown_languages(spark):
    rows = [
        (1, generate_text(Random(1), 5)),
        (2, "αυτό είναι ένα ελληνικό κείμενο"),
        (3, "qxq zqz jvj xjq"),
        (4, None),
    ]
    assert (
        keep_known_languages(documents(spark, rows), train_prototypes(spark)).collect()
        == rows[:1]
    )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    assert train_prototypes(spark, [("b", "same"), ("a", "same")]).nearest("same") == (
        "a",
        pytest.approx(1),
    )
    assert train_prototypes(spark, []).nearest("same") == ("und", 0)


def test_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_prototypes(spark)


def test_binding_is_order_sensitive_and_bundling_is_additive():
    grams = np.array([trigrams("abc")[1], trigrams("cba")[1]])
    abc, cba = (bundle_trigrams(grams[[i]], np.array([1]), 2048) for i in (0, 1))
    assert set(abc) == {-1, 1} and abs(abc @ cba) / 2048 < 0.1
    assert np.array_equal(
        bundle_trigrams(grams, np.array([4, 9]), 2048), 2 * abc + 3 * cba
    )
    assert np.array_equal(trigrams("Ab,  12 c!"), trigrams("ab c"))
