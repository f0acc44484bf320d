"""Pipeline that turns crawled documents into a tokenized training mix.

    python corpus_pipeline.py --tables /data/tables --output /data/training-ids [--stages /data/stages]

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Texts
are never truncated, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from covisit.llm.jaccard_join import drop_near_duplicates
from covisit.llm.language import keep_known_languages, learn_prototypes
from covisit.llm.line_dedup import drop_repeated_lines
from covisit.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from covisit.llm.queries import SOURCE_WEIGHTS, load_piece_model, read_table
from covisit.llm.rows import restore_columns, stash_columns
from covisit.llm.sentence_pieces import encode
from covisit.scratch import materialize_and_clean_up, scratch_scope
from covisit.session import build_session
from covisit.sources import filesystem


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the `lang` column.

    Null texts are dropped. Rows with a null `lang` are classified but not used for training; if no
    row is labeled, the result is empty. Duplicate rows are either all kept or all dropped.
    """
    return keep_known_languages(docs, learn_prototypes(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in many documents and recompute `n_chars`.

    No rows are dropped, even if the text is null or becomes empty. Rows that share an id count as one document.
    """
    cleaned = drop_repeated_lines(
        stash_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    return restore_columns(cleaned, docs, "text", n_chars=length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates.

    The smallest id is kept, with nulls last. Identical rows are deduplicated; texts with no words are not clustered.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    Null counts as a source. Texts with no words are dropped, and duplicate rows are sampled equally often.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verified by a round-trip decode.

    A null or empty text gets no ids. Existing `token_ids`, `n_tokens` and `round_trip` columns are overwritten.
    """
    return encode(docs, load_piece_model()).drop("text")


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Each output belongs to the next stage's scratch scope, so it is deleted as soon as that stage finishes.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir)
        name, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            spark, name, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but checkpoint each stage under `folder` so an interrupted run resumes after its last completed stage.

    Incomplete writes are ignored. If any file in `documents` has changed, all stages rerun.
    Use a new folder after changing the stages or the vocabulary.
    """
    docs = read_table(spark, sf_dir)
    checkpoint_root = f"{folder}/input-{_files_digest(docs)}"
    for name, stage in STAGES:
        success_glob = f"{checkpoint_root}/{name}/attempt-*/_SUCCESS"
        if not filesystem.count_glob_matches(spark, success_glob):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{checkpoint_root}/{name}/attempt-{uuid4().hex}"
                )
        docs = spark.read.parquet(
            filesystem.glob_paths(spark, success_glob)[0].removesuffix("/_SUCCESS")
        )
    return docs


def _files_digest(df: DataFrame) -> str:
    """Hash the path, size and modification time of every file that contributes rows to `df`."""
    files = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))").first()[0]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--stages",
        help="a folder that keeps each stage's result, for a stopped run to go on from",
    )
    arguments = parser.parse_args()
    session = build_session("corpus pipeline")
    result = (
        run_with_checkpoints(session, arguments.tables, arguments.stages)
        if arguments.stages
        else run(session, arguments.tables)
    )
    result.write.parquet(arguments.output)
