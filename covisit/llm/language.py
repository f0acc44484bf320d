"""Language identification with hyperdimensional computing.

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating each letter vector
by its position and multiplying them (binding). Text profiles and language prototypes are sums of
trigram vectors (bundling), and are compared by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_valid_utf8

from covisit.llm.numeric import mix64
from covisit.llm.rows import (
    map_column_in_arrow,
    restore_columns,
    stash_columns,
    split_batches,
    text_or_empty,
)

UNDETERMINED = "und"
DIMENSIONS = 2048

# Limits the size of the prototypes, which are copied to every task.
MAX_LANGUAGES = 2_000

_GRAM_LENGTH = 3
_LETTER_BITS = 21
_GRAMS_PER_PRODUCT = 64


@dataclass(frozen=True)
class Prototypes:
    """The known `languages` in ascending order, each with an L2-normalised row in `vectors`."""

    languages: list[str]
    vectors: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the language whose prototype is closest to the text's profile, and the cosine similarity."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = bundle_trigrams(
            *np.unique(grams, return_counts=True), self.vectors.shape[1]
        )
        similarities = self.vectors @ profile / max(np.linalg.norm(profile), 1)
        best = similarities.argmax()
        return self.languages[best], min(max(float(similarities[best]), 0.0), 1.0)


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Train one prototype per `lang` from all its texts, ignoring rows with no language or no letters."""
    if dimensions < 64 * _GRAM_LENGTH or dimensions % 64:
        raise ValueError(
            f"dimensions must be a multiple of 64, and at least {64 * _GRAM_LENGTH}"
        )

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _split_by_language(batches):
            values = bundle_trigrams(
                rows["gram"].to_numpy(), rows["n"].to_numpy(), dimensions
            )
            yield pa.record_batch(
                {
                    "lang": [lang] * dimensions,
                    "at": np.arange(dimensions),
                    "value": values,
                }
            )

    prototype_rows = (
        docs.filter("lang IS NOT NULL")
        .select("lang", make_valid_utf8(text_or_empty()).alias("text"))
        .mapInArrow(_count_trigrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(bundle_batches, "lang string, at bigint, value double")
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(at, value))).value AS vector"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in prototype_rows]).reshape(-1, dimensions)
    return Prototypes(
        [row.lang for row in prototype_rows],
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1),
    )


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add `lang_pred` and its cosine similarity `score` (0 to 1), based only on each row's full text.

    Returns `und` with score 0 if the text is null or has no letters, or if there are no prototypes.
    Ties go to the first language by name. Ids and duplicate rows do not affect predictions.
    Other columns pass through unless they collide with an output column; empty input returns no rows.
    """
    return restore_columns(
        _predict_languages(docs, prototypes), docs, "lang_pred", "score"
    )


def keep_known_languages(
    docs: DataFrame, prototypes: Prototypes, min_score: float = 0.07
) -> DataFrame:
    """Return the rows that score at least `min_score` for a known language, unchanged.

    Unrelated vectors have a chance similarity of about 1 / sqrt(dimensions); the default is three times that.
    """
    predictions = _predict_languages(docs, prototypes)
    return restore_columns(
        predictions.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        ),
        docs,
    )


def trigrams(text: str) -> np.ndarray:
    """Return integer-encoded trigrams after lowercasing and collapsing each run of non-letters to a space."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(characters)
    keep_mask = is_letter.copy()
    keep_mask[0] = True
    keep_mask[1:] |= is_letter[:-1]
    code_points = np.where(is_letter, characters.view(np.uint32), ord(" "))[
        keep_mask
    ].astype(np.int64)
    return (
        code_points[:-2] << 2 * _LETTER_BITS
        | code_points[1:-1] << _LETTER_BITS
        | code_points[2:]
    )


def gram_vectors(grams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one bit-packed vector per trigram. A set bit represents -1, so XOR acts as multiplication."""
    n_words = dimensions // 64
    code_points = (
        grams >> _LETTER_BITS * np.arange(_GRAM_LENGTH)[:, None] & 2**_LETTER_BITS - 1
    )
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    vectors = mix64(alphabet[:, None] * n_words + np.arange(n_words))
    product = np.zeros((len(grams), n_words), np.uint64)
    for position, indices in enumerate(letter_indices.reshape(code_points.shape)):
        product ^= np.roll(vectors, position, axis=1)[indices]
    return product.view(np.uint8)


def bundle_trigrams(
    grams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the vectors of distinct trigrams.

    Each weight is the rounded square root of the count, so that a few frequent words do not dominate.
    """
    vectors = gram_vectors(grams, dimensions)
    weights = np.sqrt(counts).round()
    # float32 is faster, and exact for the small integers that a single text produces.
    weights = weights.astype(
        np.float32 if weights.max() * _GRAMS_PER_PRODUCT < 2**24 else np.float64
    )
    negative_sums = np.zeros(dimensions)
    for start in range(0, len(grams), _GRAMS_PER_PRODUCT):
        block = slice(start, start + _GRAMS_PER_PRODUCT)
        negative_sums += weights[block] @ np.unpackbits(vectors[block], axis=1).astype(
            weights.dtype
        )
    return weights.sum(dtype=np.float64) - 2 * negative_sums


def _predict_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    def predict_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(*map(prototypes.nearest, texts.to_pylist()))

    rows = stash_columns(docs, text=make_valid_utf8(text_or_empty()))
    return map_column_in_arrow(
        rows, "text", predict_batch, "lang_pred string, score double"
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _split_by_language(split_batches(batches)):
        grams = np.concatenate([trigrams(text) for text in rows["text"].to_pylist()])
        grams, counts = np.unique(grams, return_counts=True)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
        )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for lang_index, lang in enumerate(languages.dictionary.to_pylist()):
            yield lang, batch.filter(languages.indices.to_numpy() == lang_index)
