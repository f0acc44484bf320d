"""Exact substring deduplication of long passages across a corpus, using sparse suffix arrays.

Texts are split into segments called stretches (see `stretches`). Only their grams are counted corpus-wide;
a stretch's bytes are shuffled only if its gram occurs more than once. Each task then sorts the suffixes of
a few thousand stretches (see `suffix_sort`) and finds duplicates from their longest common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    inline,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from covisit.functions.once import bind_once
from covisit.llm.rows import (
    passthrough_column,
    large_text_settings,
    map_column_in_arrow,
    restore_columns,
    stash_columns,
    text_digest,
    text_or_empty,
)
from covisit.llm.stretches import StretchExtractor, merge_spans, find_repeated_ranges
from covisit.operators.skew import salted_join
from covisit.scratch import materialize, materialize_measured, materialize_and_clean_up

# Approximate number of stretches per sort batch. A gram with more is a hot key and is split up first.
STRETCHES_PER_SORT = 4096

# Maximum number of distinct digests a task caches for deduplication before clearing the cache.
REMEMBERED_DIGESTS = 1 << 18

# Factor by which the windows per stretch are reduced when a hot gram's stretches are split again.
_REFINEMENT = 16

_SPANS = "array<struct<begin: int, end: int>>"
_STRETCHES = "array<struct<gram: bigint, begin: int, anchor: int, end: int>>"


def drop_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Add `spans`, the UTF-8 byte ranges to remove from each text, and `kept`, the remaining bytes.

    A byte is removed if it is part of a `length`-byte substring that also occurs at another position,
    in the same document or another; all occurrences are removed. Spans are maximal, sorted, and have a
    `begin` and an exclusive `end`. `kept` is binary because a span may end mid-character.

    Null text is treated as empty. Each row is a separate document regardless of id, so duplicate rows
    lose their entire text unless it is shorter than `length`. Long texts are searched in full.
    Other columns pass through unless they collide with an output column; empty input returns no rows.

    The search runs eagerly; only the final join with `docs` is lazy. Run the action that triggers it
    inside `large_text_settings` to minimise memory use.
    """
    if length < 1:
        raise ValueError("length must be at least 1")

    def find_spans() -> DataFrame:
        texts = docs.select(text_or_empty().cast("binary").alias("data"))
        # Grams one third of a window long are unlikely to repeat by chance, and still allow long stretches.
        return _find_repeated_spans(texts, length, spacing=length - length // 3)

    with large_text_settings(docs.sparkSession):
        repeated_spans = materialize_and_clean_up(
            docs.sparkSession, "repeated-passages", find_spans
        )
        rows = salted_join(
            stash_columns(docs, digest=text_digest(text_or_empty())),
            repeated_spans,
            ["digest"],
            "left",
        )
    data = coalesce(passthrough_column(docs, "text"), lit("")).cast("binary")
    spans = coalesce("spans", array().cast(_SPANS))
    return restore_columns(
        rows,
        docs,
        spans=spans,
        kept=bind_once(data, lambda data: _remove_spans(data, spans)),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. Parts are joined as strings, which Spark does not validate or modify."""
    begins = array_prepend(spans["end"], 0)
    ends = array_append(spans["begin"], F.length(data))
    parts = zip_with(
        begins,
        ends,
        lambda begin, end: substring(data, begin + 1, end - begin).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def _find_repeated_spans(texts: DataFrame, length: int, spacing: int) -> DataFrame:
    """Return the repeated `spans` in binary `data` per `digest`. A `spacing` of 0 finds only exact duplicates."""
    keyed = texts.filter(F.length("data") >= length).select(
        text_digest("data").alias("digest"), "data"
    )

    def extract_stretches(data: pa.Array) -> Iterator[tuple]:
        extractor = StretchExtractor(length, spacing)
        return zip(
            *(extractor.cut(text) if spacing else ([], []) for text in data.to_pylist())
        )

    text_metadata = materialize(
        map_column_in_arrow(
            keyed.withColumn("size", F.length("data")),
            "data",
            extract_stretches,
            f"stretches {_STRETCHES}, echoes {_SPANS}",
        )
        .groupBy("digest", "size")
        .agg(
            count("*").alias("copies"),
            first("stretches").alias("stretches"),
            first("echoes").alias("echoes"),
        ),
        "outlines",
    )
    spans = text_metadata.selectExpr(
        "digest",
        "inline(if(copies > 1, array(struct(0 AS begin, size AS end)), echoes))",
    )

    locations = text_metadata.selectExpr("digest", "inline(stretches)")
    repeated_grams = locations.groupBy("gram").count().filter("count > 1")
    repeated_grams, n_to_sort, n_hot_grams = materialize_measured(
        repeated_grams.withColumn("is_crowd", col("count") > STRETCHES_PER_SORT),
        "recurring-grams",
        expr("sum(if(is_crowd, 0, count))"),
        count_if("is_crowd"),
    )
    if n_to_sort or n_hot_grams:
        stretches = _with_stretch_bytes(
            salted_join(locations, repeated_grams.drop("count"), ["gram"]), keyed
        )
        spans = spans.union(
            _find_repeats_by_sorting(
                stretches.filter("NOT is_crowd"), n_to_sort, length
            )
        )
        if n_hot_grams:
            spans = spans.union(
                _find_hot_gram_repeats(stretches.filter("is_crowd"), length, spacing)
            )

    def merge_span_lists(span_lists: pa.Array) -> list[list]:
        return [
            [
                merge_spans([(span["begin"], span["end"]) for span in spans])
                for spans in span_lists.to_pylist()
            ]
        ]

    spans_by_digest = spans.groupBy("digest").agg(
        collect_list(struct("begin", "end")).alias("parts")
    )
    return map_column_in_arrow(
        spans_by_digest, "parts", merge_span_lists, f"spans {_SPANS}"
    )


def _with_stretch_bytes(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the stretches at `locations` with their `data` and `lead`, the number of bytes before the anchor."""
    fields = ["gram", "begin", "anchor", "end", "is_crowd"]
    locations_by_digest = materialize(
        locations.groupBy("digest").agg(collect_list(struct(*fields)).alias("wanted")),
        "wanted",
    )

    def attach_bytes(data: Column) -> Column:
        return transform(
            "wanted",
            lambda s: s.withField(
                "data", substring(data, s.begin + 1, s.end - s.begin)
            ),
        )

    # Deduplicate before the shuffle, and again afterwards to catch duplicates from different partitions.
    matched_texts = (
        _deduplicate_within_partitions(texts)
        .join(locations_by_digest, "digest")
        .repartition("digest")
    )
    stretches = (
        _deduplicate_within_partitions(matched_texts)
        .select("digest", inline(bind_once(col("data"), attach_bytes)))
        .selectExpr(
            "digest", "gram", "begin", "anchor - begin AS lead", "is_crowd", "data"
        )
    )
    return materialize(stretches, "stretches")


def _deduplicate_within_partitions(texts: DataFrame) -> DataFrame:
    """Deduplicate by `digest` within each partition; `dropDuplicates` would buffer and sort all the texts.

    A missed duplicate adds work but does not affect the result, since duplicated texts are removed in full anyway.
    """
    max_digests = REMEMBERED_DIGESTS

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()

        def is_new(digest: bytes) -> bool:
            if digest in seen:
                return False
            if len(seen) == max_digests:
                seen.clear()
            seen.add(digest)
            return True

        for batch in batches:
            yield batch.filter(
                pa.array(map(is_new, batch["digest"].to_pylist()), pa.bool_())
            )

    return texts.mapInArrow(deduplicate_batches, texts.schema)


def _find_repeats_by_sorting(
    stretches: DataFrame, n_stretches: int, length: int
) -> DataFrame:
    """Return the repeated range `(digest, begin, end)` of each stretch that has one."""

    def find_batch_repeats(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("gram")
        data = np.frombuffer(b"".join(batch["data"].to_pylist()), np.uint8)
        anchor_offsets, grams, offsets = (
            batch[name].to_numpy() for name in ("lead", "gram", "begin")
        )
        begins, ends = find_repeated_ranges(
            data,
            pc.binary_length(batch["data"]).to_numpy(),
            anchor_offsets,
            grams,
            length,
        )
        return pa.table(
            {
                "digest": batch["digest"],
                "begin": offsets + begins,
                "end": offsets + ends,
            }
        ).filter(ends > 0)

    batched = stretches.withColumn(
        "batch", pmod(xxhash64("gram"), lit(n_stretches // STRETCHES_PER_SORT + 1))
    )
    return batched.groupBy("batch").applyInArrow(
        find_batch_repeats, "digest binary, begin int, end int"
    )


def _find_hot_gram_repeats(
    hot_stretches: DataFrame, length: int, spacing: int
) -> DataFrame:
    """Like `_find_repeats_by_sorting`, but for hot grams: recurse on their stretches as a separate corpus.

    Identical stretches collapse into one text, and the rest get longer grams. Eventually a gram
    covers a whole window, so any remaining hot gram contains only exact duplicates.
    """
    finer_spacing = max(spacing // _REFINEMENT, 1) if spacing > 1 else 0
    inner_spans = materialize(
        _find_repeated_spans(hot_stretches.select("data"), length, finer_spacing),
        "crowd-spans",
    ).toDF("inner_digest", "spans")
    source_offsets = hot_stretches.select(
        "digest", "begin", text_digest("data").alias("inner_digest")
    )
    return (
        salted_join(source_offsets, inner_spans, ["inner_digest"])
        .selectExpr("digest", "begin AS offset", "inline(spans)")
        .selectExpr("digest", "offset + begin AS begin", "offset + end AS end")
    )
