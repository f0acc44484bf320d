"""Validate the corpus queries on generated tables against SQL, brute-force results and held-out labels."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from covisit.llm import queries
from covisit.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.corpus import tally


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def column(folder: str, table: str, key_col: str, value_col: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=[key_col, value_col])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return column(folder, "documents", "doc_id", "text")


def collect_query_rows(query, spark, folder, schema_prefix: str) -> list:
    result_df = query(spark, folder)
    assert ", ".join(" ".join(field) for field in result_df.dtypes).startswith(
        schema_prefix
    )
    return result_df.collect()


def test_source_mix(spark, folder, texts):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = collect_query_rows(queries.source_mix, spark, folder, schema)
    assert tally(row[:2] for row in rows) == tally(
        (n, len(brute_force.words(text))) for n, text in texts.items()
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.01
    )
    assert all(row.taken <= 2 * row.size for row in rows)


def test_document_fingerprints(spark, folder, texts):
    rows = collect_query_rows(
        queries.document_fingerprints,
        spark,
        folder,
        "doc_id bigint, fingerprint string, marks array",
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert len({(texts[row.doc_id], row.fingerprint) for row in rows}) == len(
        set(texts.values())
    )


def test_piece_encoding(spark, folder, texts):
    processor = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE))
    )
    rows = collect_query_rows(
        queries.piece_encoding,
        spark,
        folder,
        "doc_id bigint, n_tokens bigint, token_ids array<int>",
    )
    assert {row.doc_id: row.token_ids for row in rows} == dict(
        zip(texts, processor.encode(list(texts.values())))
    )
    assert all(row.round_trip for row in rows)


def test_near_duplicate_documents(spark, folder, texts):
    schema = "doc_id bigint, n_shingles bigint, component_id bigint"
    rows = collect_query_rows(queries.near_duplicate_documents, spark, folder, schema)
    assert tally(rows) == tally(brute_force.near_duplicate_groups(list(texts.items())))


def test_document_shards(spark, folder, texts):
    rows = collect_query_rows(
        queries.document_shards,
        spark,
        folder,
        "doc_id bigint, shard string, depth int, n_bytes bigint",
    )
    assert tally((r.doc_id, r.n_bytes) for r in rows) == tally(
        (n, len(text.encode())) for n, text in texts.items()
    )


def test_near_duplicate_embeddings(spark, folder):
    schema = "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    expected = brute_force.vector_links(
        list(column(folder, "embeddings", "vec_id", "embedding").items())
    )
    assert tally(
        collect_query_rows(queries.near_duplicate_embeddings, spark, folder, schema)
    ) == tally(expected)


def test_document_languages(spark, folder):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = collect_query_rows(queries.document_languages, spark, folder, schema)
    labels = column(folder, "documents", "doc_id", "lang")
    assert tally(row[:2] for row in rows) == tally(
        (n, crc32(str(n).encode()) % 4 == 2) for n in labels
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_repeated_passages(spark, generated_tables):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    texts = column(generated_tables, "documents", "doc_id", "text")
    expected = (
        (
            n,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (n, text), (spans, deduped) in zip(
            texts.items(), brute_force.remove_repeated_spans(list(texts.values()))
        )
    )
    assert tally(
        collect_query_rows(queries.repeated_passages, spark, generated_tables, schema)
    ) == tally(expected)


def test_repeated_lines(spark, folder):
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    schema = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    rows = collect_query_rows(queries.repeated_lines, spark, folder, schema)
    assert tally(rows) == tally(conn.sql(queries.REPEATED_LINES_SQL).fetchall())
    assert any(row.n_dropped for row in rows)


def test_toxicity_scores(spark, folder, texts):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    rows = collect_query_rows(queries.toxicity_scores, spark, folder, schema)
    labels = column(folder, "labels", "doc_id", "toxic")
    assert tally(row[:2] for row in rows) == tally(
        (n, crc32(str(n).encode()) % 3 == 1) for n in texts
    )
    confusion_matrix = tally(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_cli_writes_query_result_as_parquet(spark, folder, texts, tmp_path):
    main(["repeated_lines", "--tables", folder, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(texts)
