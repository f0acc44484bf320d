"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query takes `(spark, sf_dir)` and returns a result for every row of `documents` or `embeddings`.
Queries expressible in plain SQL have a DuckDB equivalent in a `<QUERY>_SQL` constant.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from covisit.llm.embedding_dedup import link_embeddings
from covisit.llm.jaccard_join import near_duplicate_groups
from covisit.llm.language import identify_languages, learn_prototypes
from covisit.llm.line_dedup import drop_repeated_lines
from covisit.llm.mixing import assign_cyclic_weights, plan_mix
from covisit.llm.passage_dedup import drop_repeated_passages
from covisit.llm.piece_model import PieceModel
from covisit.llm.rows import large_text_settings
from covisit.llm.sentence_pieces import encode
from covisit.llm.sharding import write_shards
from covisit.llm.toxicity import learn_toxicity, score_toxicity
from covisit.llm.winnowing import with_fingerprints
from covisit.scratch import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXIC_FROM = 0.7


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read `<folder>/<name>.parquet` with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_piece_model(folder: str | None = None) -> PieceModel:
    """Load the production SentencePiece model from `folder`, falling back to `$TOKENIZER_DIR`."""
    return PieceModel.load(
        Path(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in the given holdout fold. It is false for a null `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, cycling source weights 5, 2, 1."""
    docs = read_table(spark, sf_dir)
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's fingerprint and winnowing hashes, which detect any shared eight-token sequence."""
    return with_fingerprints(read_table(spark, sf_dir)).select(
        "doc_id", "fingerprint", "marks"
    )


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    return encode(docs, load_piece_model()).select(
        "doc_id", "n_tokens", "token_ids", "round_trip"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(read_table(spark, sf_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to shards of at most 32 MiB of text and return the shard assignments."""
    sharded_df = write_shards(
        read_table(spark, sf_dir), new_scratch_path(spark, "shards")
    )
    return sharded_df.select("doc_id", "shard", "depth", "n_bytes")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count, component and `kept` flag at a cosine similarity threshold of 0.9."""
    return link_embeddings(read_table(spark, sf_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on the three quarters that are not `held_out`."""
    docs = read_table(spark, sf_dir).select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    predictions_df = identify_languages(
        docs.drop("lang"), learn_prototypes(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 400-byte passage that occurs more than once."""
    report_df = drop_repeated_passages(
        read_table(spark, sf_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.begin) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    with large_text_settings(spark):
        return materialize(report_df, "passage-report")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document line deduplication statistics.

    A line of at least 40 characters found in five or more documents is kept only in the one with the highest id.
    """
    deduped_df = drop_repeated_lines(read_table(spark, sf_dir).select("doc_id", "text"))
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), shared AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM (SELECT DISTINCT line_key, doc_id FROM keyed WHERE length(line_key) >= 40)
    GROUP BY line_key HAVING count(*) >= 5
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on the labels that are not `held_out`."""
    held_out = in_fold(1, 3)
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    scored_df = score_toxicity(
        docs,
        learn_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out)),
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )
