"""Test exact CRF marginals and toxicity detection learned from labels. All insults are made up."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from covisit.llm import toxicity
from covisit.llm.crf import forward_backward
from covisit.llm.toxicity import fit_tagger, learn_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import create_df

INSULTS = ["gnarfle", "blörk", "zubzub"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_document_text(doc_id: int) -> str:
    rng = Random(doc_id)
    words = generate_text(rng, 60).split() + rng.choices(
        INSULTS, k=3 * (doc_id % 6 == 0)
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(0)
    duplicated_text = (
        f"{generate_document_text(0)} bystander {generate_text(rng, 5)} onlooker"
    )
    rows = [(n, generate_document_text(n)) for n in range(240)] + [
        (6 * n, apply_random_edits(rng, duplicated_text, 1)) for n in range(100, 120)
    ]
    labels = [(n, int(n % 6 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (6, 1),
        (9001, 1),
        (9009, 0),
        (777, 1),
    ]
    return learn_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), create_df(spark, LABEL_SCHEMA, labels)
    )


@pytest.mark.parametrize(
    "owners", [[], [0], [0, 0], [0, 1, 1], [0] * 7, [0, 0, 0, 2, 2, 2, 2, 2, 3, 3]]
)
def test_marginals_match_brute_force_enumeration(owners):
    owners, scores = np.array(owners), np.random.default_rng(0).normal(
        0, 2, len(owners)
    )
    tag_sequences = np.array(list(product([0, 1], repeat=len(owners))))
    adjacent_positives = (
        tag_sequences[:, 1:] * tag_sequences[:, :-1] * (owners[1:] == owners[:-1])
    )
    potentials = np.exp(tag_sequences @ scores + 1.7 * adjacent_positives.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(scores, owners, 1.7)
    assert unary_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert pairwise_marginals == pytest.approx(
        potentials @ adjacent_positives / potentials.sum()
    )


def test_classifies_held_out_documents_and_returns_span_offsets(
    spark, tagger, any_limits
):
    rows = [(n, f"🙂 {generate_document_text(n).title()}!") for n in range(300, 400)]
    for row in score_toxicity(documents(spark, rows), tagger).collect():
        assert (row.score >= 0.7) == (row.doc_id % 6 == 0)
        flagged_words = (
            " ".join(row.text[span.begin : span.end] for span in row.spans)
            .lower()
            .split()
        )
        assert flagged_words == [
            word
            for word in generate_document_text(row.doc_id).split()
            if word in INSULTS
        ]


def test_non_toxic_edge_case_and_long_texts_score_low(spark, tagger):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "bystander onlooker " * 3),
        (2, generate_text(Random(1), 200_000)),
    ]
    for row in score_toxicity(documents(spark, rows), tagger).collect():
        assert row.spans == [] and (
            0 <= row.score < 0.1 if row.text else row.score == 0
        )


def test_learns_context_dependent_tags_from_token_labels(spark):
    training_rows = [
        (["a", "gnarfle", "head", "b"], [False, True, True, False]),
        (["a", "head", "b"], [False] * 3),
    ]
    tagger = fit_tagger(
        create_df(spark, "words array<string>, tags array<boolean>", training_rows * 30)
    )
    scored_row = score_toxicity(
        documents(spark, [(1, "my head, you gnarfle head")]), tagger
    ).first()
    assert [(span.begin, span.end) for span in scored_row.spans] == [(13, 25)]


def test_learns_rare_insult_from_toxic_documents_without_common_insults(spark):
    rare_insult_rows = [
        (n, f"{generate_document_text(n)} quaxol") for n in (241, 242, 243, 244)
    ]
    mislabelled_rows = [
        (n, f"{generate_document_text(n)} bystander") for n in (245, 247)
    ]
    rows = (
        [(n, generate_document_text(n)) for n in range(240)]
        + rare_insult_rows
        + mislabelled_rows
    )
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 6 == 0 or n > 240)) for n, _ in rows]
    )
    held_out_df = documents(
        spark, [(0, "you quaxol and quaxol"), (1, "you bystander and bystander")]
    )
    scored_rows = (
        score_toxicity(held_out_df, learn_toxicity(documents(spark, rows), labels_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.7 for row in scored_rows] == [True, False]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_detects_no_toxicity_when_a_label_class_is_missing(spark, labels):
    docs = documents(spark, [(0, generate_document_text(0))])
    assert (
        score_toxicity(
            docs, learn_toxicity(docs, create_df(spark, LABEL_SCHEMA, labels))
        )
        .first()
        .score
        < 0.01
    )


def test_sample_respects_document_count_and_text_size_limits(spark):
    docs = documents(spark, [(n, generate_document_text(n)) for n in range(240)])
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 6 == 0)) for n in range(240)]
    )
    assert toxicity._sample_labelled_documents(docs, labels_df, 20, 10**6).count() == 20
    assert (
        4_000
        < sum(
            len(row.text)
            for row in toxicity._sample_labelled_documents(
                docs, labels_df, 200, 6_000
            ).collect()
        )
        <= 6_000
    )
