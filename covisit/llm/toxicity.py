"""Toxic span detection and document scoring with a conditional random field (see `crf`).

The CRF is trained on token labels. When only document labels are available, weak token labels are
derived from the words and prefixes that distinguish toxic documents from clean ones.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    inline,
    left,
    lit,
    lower,
    make_valid_utf8,
    size,
    transform,
    when,
    xxhash64,
)

from covisit.functions.once import bind_once
from covisit.llm.crf import STEM_LENGTHS, TokenSequences, Tagger
from covisit.llm.rows import (
    map_column_in_arrow,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from covisit.scratch import materialize, scratch_scope
from covisit.session import create_small_df

WORD_PATTERN = re.compile(r"\w+")

# (min_precision, min_documents) for each cue selection pass. A cue labels tokens as toxic if it meets both thresholds
# and its likelihood ratio against the sample's base toxicity rate is at least exp(MIN_EVIDENCE). The second pass
# excludes documents covered by the first, to surface cues for less common languages or types of abuse.
CUE_SEARCHES = ((0.75, 1), (0.5, 3))
MIN_EVIDENCE = 9.0

# Fraction of the sample budget allocated to clean (0) and toxic (1) documents.
_SAMPLE_SHARES = {0: 0.75, 1: 0.25}


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_characters: int = 10_000_000,
) -> Tagger:
    """Train a tagger on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

    Uses a hash-based sample of at most `max_documents` untruncated texts and `max_characters` in
    total. Null ids and labels are ignored, identical texts are deduplicated, and conflicting labels
    resolve to toxic. A tagger trained without toxic examples detects nothing.
    """
    with scratch_scope(docs.sparkSession):
        sample = _sample_labelled_documents(docs, labels, max_documents, max_characters)
        tokenized = map_column_in_arrow(
            sample,
            "text",
            lambda texts: [_words(texts.to_pylist())],
            "words array<string>",
        )
        return fit_tagger(_with_word_tags(tokenized).orderBy("draw"))


def fit_tagger(tagged: DataFrame) -> Tagger:
    """Fit a tagger on `words` and their boolean `tags`. Collects the sample to the driver."""
    words, tags = (
        column.combine_chunks() for column in tagged.select("words", "tags").toArrow()
    )
    return Tagger.fit(
        TokenSequences.of(words), tags.flatten().to_numpy(zero_copy_only=False)
    )


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the toxic `spans`, based only on each row's full text.

    A span is a sequence of consecutive words with probability above 0.5. It has `begin` and exclusive
    `end` offsets in code points, and the maximum word `probability`. The score is 1 - exp(-n), where n
    is the sum of squared word probabilities; squaring keeps low probabilities from accumulating in
    long texts. One word with probability 1 scores 0.63, and two score 0.86.

    Null texts and texts without words score 0. Ids and duplicate rows do not affect the result.
    Other columns are preserved unless they share a name with an output column. Empty input returns no rows.
    """

    def score_batch(column: pa.Array) -> tuple:
        texts = column.to_pylist()
        sequences = TokenSequences.of(_words(texts))
        marginals = tagger.marginals(sequences)
        marginals_by_text = np.split(
            marginals, np.searchsorted(sequences.owners, np.arange(1, len(texts)))
        )
        return -np.expm1(
            -np.bincount(sequences.owners, marginals**2, len(texts))
        ), list(map(_extract_toxic_spans, texts, marginals_by_text))

    stashed = stash_columns(docs, text=make_valid_utf8(text_or_empty()))
    scored = map_column_in_arrow(
        stashed,
        "text",
        score_batch,
        "score double, spans array<struct<begin: int, end: int, probability: double>>",
    )
    return restore_columns(scored, docs, "score", "spans")


def _words(texts: list[str]) -> pa.Array:
    return pa.array(
        [WORD_PATTERN.findall(text) for text in texts], pa.list_(pa.string())
    )


def _extract_toxic_spans(
    text: str, marginals: np.ndarray
) -> list[tuple[int, int, float]]:
    is_toxic = marginals > 0.5
    if not is_toxic.any():
        return []
    word_offsets = [match.span() for match in WORD_PATTERN.finditer(text)]
    token_ranges = np.flatnonzero(
        np.diff(is_toxic, prepend=False, append=False)
    ).reshape(-1, 2)
    return [
        (word_offsets[start][0], word_offsets[end - 1][1], marginals[start:end].max())
        for start, end in token_ranges
    ]


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_characters: int
) -> DataFrame:
    """Sample `(draw, toxic, text)` rows. Selection uses hashes and lengths, so only sampled texts are shuffled."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.filter("doc_id IS NOT NULL AND text != ''").select(
        "doc_id", "text", xxhash64("text").alias("draw")
    )
    labelled = materialize(
        texts.select("doc_id", "draw", F.length("text").alias("size"))
        .distinct()
        .join(valid_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.max("toxic").alias("toxic")),
        "labelled",
    )
    selected = []
    for toxic, fraction in _SAMPLE_SHARES.items():
        remaining_chars = int(fraction * max_characters)
        candidates = labelled.filter(
            (col("toxic") == toxic) & (col("size") <= remaining_chars)
        )
        for row in candidates.orderBy("draw").take(int(fraction * max_documents)):
            if row.size <= remaining_chars:
                selected.append((row.draw, toxic))
                remaining_chars -= row.size
    sample = texts.join(
        broadcast(
            create_small_df(docs.sparkSession, selected, "draw bigint, toxic int")
        ),
        "draw",
    )
    return sample.select(
        "draw", "toxic", make_valid_utf8("text").alias("text")
    ).dropDuplicates(["draw"])


def _with_word_tags(sample: DataFrame) -> DataFrame:
    """Add boolean `tags` for `words`: true for words in toxic documents that match a toxicity cue."""
    sample = materialize(sample.withColumn("n_words", size("words")), "sample")
    candidates, cues = materialize(_find_candidate_cues(sample), "suspect-cues"), []
    for min_precision, min_documents in CUE_SEARCHES:
        covered_docs = candidates.filter(col("cue").isin(cues)).select("draw")
        remaining = (
            df.join(covered_docs, "draw", "left_anti") for df in (sample, candidates)
        )
        cues += _select_toxic_cues(*remaining, min_precision, min_documents)
    has_cue = transform(
        "words", lambda word: exists(_word_cues(word), lambda cue: cue.isin(cues))
    )
    clean_tags = array_repeat(lit(False), col("n_words"))
    return sample.withColumn(
        "tags", when(col("toxic") == 1, has_cue).otherwise(clean_tags)
    )


def _find_candidate_cues(sample: DataFrame) -> DataFrame:
    """Return each mostly toxic `cue` with its `weight` per toxic document and its total `clean` weight.

    A word with the same left and right neighbours counts towards only one document. Otherwise,
    near-duplicates of a toxic text would make all its rare words look toxic. A document's weight
    grows only logarithmically with the cue's number of contexts, to allow for word burstiness.
    Weights are stored as integer tenths so that their sums are independent of row order.
    """
    context_expr = "(word, at) -> struct(word, xxhash64(get(words, at - 1), get(words, at + 1)) AS context)"
    return (
        sample.selectExpr("draw", "toxic", f"inline(transform(words, {context_expr}))")
        .groupBy("word", "context", "toxic")
        .agg(F.min("draw").alias("draw"))
        .groupBy("word", "draw", "toxic")
        .count()
        .withColumn("cue", explode(array_distinct(_word_cues(col("word")))))
        .groupBy("cue", "draw", "toxic")
        .agg(expr("bigint(round(10 + 10 * ln(sum(count)))) AS weight"))
        .groupBy("cue")
        .agg(
            expr("sum(weight * (1 - toxic)) AS clean"),
            expr("sum(weight * toxic) / sum(weight) AS share"),
            expr("collect_list(if(toxic = 1, struct(draw, weight), NULL)) AS holders"),
        )
        .filter(col("share") >= min(precision for precision, _ in CUE_SEARCHES))
        .select("cue", "clean", inline("holders"))
    )


def _select_toxic_cues(
    sample: DataFrame, candidates: DataFrame, min_precision: float, min_documents: int
) -> list[str]:
    """Return the cues that are significantly overrepresented in the sample's toxic documents."""
    base_rate = sample.selectExpr(
        "try_divide(sum(n_words * toxic), sum(n_words))"
    ).first()[0]
    if not base_rate or base_rate == 1:
        return []
    log_likelihood_ratio = f"n * (share * ln(share / {base_rate}) + if(share < 1, (1 - share) * ln((1 - share) / {1 - base_rate}), 0))"
    selected = (
        candidates.groupBy("cue", "clean")
        .agg(F.sum("weight").alias("toxic"), count("*").alias("n_documents"))
        .filter(col("n_documents") >= min_documents)
        .selectExpr(
            "cue", "(toxic + clean) / 10 AS n", "toxic / (toxic + clean) AS share"
        )
        .filter(
            f"share >= {max(min_precision, base_rate)} AND {log_likelihood_ratio} >= {MIN_EVIDENCE}"
        )
    )
    return [row.cue for row in selected.collect()]


def _word_cues(word: Column) -> Column:
    """Return the word and its prefixes in the tagger's feature format."""
    terminated = concat(lower(word), lit(" "))
    return bind_once(
        terminated,
        lambda terminated: array(
            terminated, *(left(terminated, lit(length)) for length in STEM_LENGTHS)
        ),
    )
