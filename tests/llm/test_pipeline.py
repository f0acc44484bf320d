"""End-to-end tests for the corpus pipeline: each stage's output feeds the next stage."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from covisit.llm.queries import load_piece_model
from covisit.llm.sentence_pieces import decode
from covisit.sources import filesystem
from tests.llm.corpus import EDGE_CASE_ROWS, apply_random_edits, generate_text, tally
from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, n_lines string"


def table(spark, rows):
    return create_df(
        spark,
        SCHEMA,
        [
            (n, text, "en", f"src{(n or 0) % 3}", len(text or ""), "a", None)
            for n, text in rows
        ],
    )


def test_stages_filter_deduplicate_mix_and_tokenize(spark, tmp_path):
    rng = Random(0)
    footer = generate_text(rng, 15)
    clean = {n: generate_text(rng, 80) for n in range(30)}
    non_english = {40: None, 41: "1234", 42: "αυτό είναι"}
    duplicates = {50: clean[1], 51: apply_random_edits(rng, clean[2], 1)}
    rows = [
        (n, f"{text}\n{footer}" if n < 10 else text)
        for n, text in (clean | non_english | duplicates).items()
    ]
    docs = table(spark, rows + rows[:1])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    clean[9] += f"\n{footer}"

    results, current_df = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current_df = stage(spark, current_df, str(tmp_path))
        assert current_df.dtypes == docs.dtypes
        results[name] = current_df.collect()
        current_df = create_df(spark, SCHEMA, results[name])
    assert {row.doc_id for row in results["language_id"]} == {*clean, *duplicates}
    assert set(results["line_dedup"]) == set(
        table(spark, (clean | duplicates).items()).collect()
    )
    assert tally(results["near_dedup"]) == tally(table(spark, clean.items()))
    assert tally((row.source,) for row in results["mix_sources"]) == {
        ("src0",): 20,
        ("src1",): 17,
        ("src2",): 8,
    }

    decoded_df = decode(corpus_pipeline.run(spark, str(tmp_path)), load_piece_model())
    assert tally(decoded_df.select(*docs.columns)) == tally(results["mix_sources"])


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    for name, rows, n_texts in [("odd", EDGE_CASE_ROWS, 7), ("none", [], 0)]:
        table(spark, rows).write.parquet(str(tmp_path / name / "documents.parquet"))
        result = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        assert len({tuple(row.token_ids) for row in result}) == n_texts and all(
            row.round_trip for row in result
        )


def test_intermediate_output_is_deleted_after_next_stage_completes(
    spark, tmp_path, monkeypatch
):
    input_files = []

    def stage(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        assert {file for file in input_files if filesystem.exists(spark, file)} == {
            input_files[0],
            input_files[-1],
        }
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stage) for name in "abcd"])
    table(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert tally(corpus_pipeline.run(spark, str(tmp_path))) == tally(
        table(spark, EDGE_CASE_ROWS)
    )
    assert [filesystem.exists(spark, file) for file in input_files] == [
        True,
        False,
        False,
        False,
    ]


def test_resumes_from_checkpoint_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_append_stage(name):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["a", "b"]:
                raise OSError("stopped")
            return docs.selectExpr(f"concat(text, '{name}') AS text")

        return name, stage

    def run_pipeline():
        return sorted(
            row.text
            for row in corpus_pipeline.run_with_checkpoints(
                spark, str(tmp_path), f"{tmp_path}/stages"
            ).collect()
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "ab")))
    table(spark, [(1, "x")]).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(OSError, match="stopped"):
        run_pipeline()
    # Simulate a partially written file left by the failed attempt.
    (attempt_dir := next(tmp_path.glob("stages/*")) / "b" / "attempt-0").mkdir(
        parents=True
    )
    (attempt_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert run_pipeline() == run_pipeline() == ["xab"] and "".join(calls) == "abb"

    table(spark, [(2, "y")]).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run_pipeline() == ["xab", "yab"] and "".join(calls) == "abbab"
