"""Edge-case tests for all corpus operators: empty tables, very long texts and column name collisions."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import create_map, lit

from covisit.llm.embedding_dedup import link_embeddings
from covisit.llm.jaccard_join import drop_near_duplicates
from covisit.llm.language import identify_languages, learn_prototypes
from covisit.llm.line_dedup import drop_repeated_lines
from covisit.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from covisit.llm.passage_dedup import drop_repeated_passages
from covisit.llm.queries import load_piece_model
from covisit.llm.sentence_pieces import decode, encode
from covisit.llm.sharding import assign_shards
from covisit.llm.toxicity import learn_toxicity, score_toxicity
from covisit.llm.winnowing import with_fingerprints
from tests.llm.corpus import generate_text
from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, toxic int, vec_id bigint, embedding array<float>"

# Maps each name to its operator and the columns that the operator adds.
OPERATORS = {
    "mixing": (
        lambda docs: apply_mix(
            docs, plan_mix(docs, assign_cyclic_weights(docs, [1]), 1, 1)
        ),
        "",
    ),
    "winnowing": (with_fingerprints, "marks fingerprint"),
    "pieces": (
        lambda docs: decode(encode(docs, load_piece_model()), load_piece_model()),
        "token_ids n_tokens round_trip",
    ),
    "jaccard": (drop_near_duplicates, ""),
    "sharding": (assign_shards, "n_bytes shard depth"),
    "embeddings": (link_embeddings, "n_links component_id kept"),
    "language": (
        lambda docs: identify_languages(docs, learn_prototypes(docs)),
        "lang_pred score",
    ),
    "passages": (drop_repeated_passages, "spans kept"),
    "lines": (drop_repeated_lines, "n_lines n_dropped"),
    "toxicity": (
        lambda docs: score_toxicity(docs, learn_toxicity(docs, docs)),
        "score spans",
    ),
}
CONFLICTING_COLUMNS = (
    "carried_0 carried_1 col count lane digest document size copies origin first row hash bucket slot id vector "
    "positions Score spans KEPT marks shard n_lines token_ids a.b"
).split()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    (operator, added_columns), docs = OPERATORS[name], create_df(spark, SCHEMA, [])
    result = operator(docs)
    assert (
        result.columns == docs.columns + added_columns.split()
        and result.collect() == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_long_texts_and_passthrough_columns(spark, name):
    operator, added_columns = OPERATORS[name]
    texts = [
        generate_text(Random(0), 100_000).replace("ly ", "ly\n"),
        "x" * 300_000,
        "so " * 100_000,
        "short",
    ]
    rows = [
        (n, text, "en", None, n % 2, n, [float(n), 1.0]) for n, text in enumerate(texts)
    ]
    extra_columns = (
        create_map(lit(column), "doc_id").alias(column)
        for column in CONFLICTING_COLUMNS
    )
    result = operator(create_df(spark, SCHEMA, rows).select("*", *extra_columns))
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    actual = sorted(
        map(lambda row: row.asDict(), result.collect()), key=lambda row: row["doc_id"]
    )
    assert [row["text"] for row in actual] == texts
    for column in (
        column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in added_columns.split()
    ):
        assert [row[column] for row in actual] == [
            {column: n} for n in range(len(texts))
        ]
