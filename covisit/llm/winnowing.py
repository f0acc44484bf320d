"""Document fingerprints by winnowing, in SQL functions alone and without a shuffle.

Every run of `k` tokens is hashed, and of each `window` consecutive hashes the smallest is kept as a
mark. Two texts that share `k + window - 1` tokens in a row therefore share a mark, whose positions
show where; texts that share no `k` tokens in a row share none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    bitwise_not,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from covisit.functions.once import bind_once
from covisit.llm.rows import restore_columns, stash_columns

# Letters and digits; punctuation and spacing do not count. Scripts that are written without spaces
# (Thai and Lao; kana and Chinese characters) give a token for each character.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"

# Base and prime modulus of the rolling hash; their product leaves room in a bigint.
HASH_BASE = 32_749
MODULUS = 2**47 - 115


def with_fingerprints(docs: DataFrame, k: int = 5, window: int = 4) -> DataFrame:
    """Add each row's `marks` and their digest, the `fingerprint`.

    Rows are treated one by one, so ids and repeats play no part. A null text or one without
    tokens has no marks, one too short for a whole window has exactly one, and a long one has marks
    to its end.
    Other columns pass through unless they are named like a result; an empty table gives no rows.
    """
    marked = stash_columns(docs, marks=winnow(col("text"), k, window))
    return restore_columns(marked, docs, "marks", fingerprint=fingerprint(col("marks")))


def winnow(text: Column, k: int = 5, window: int = 4) -> Column:
    """The marks of a text in order: each the `position` of its first token, from 0, and its `hash`."""
    if k < 1 or not 1 <= window <= HASH_BASE:
        raise ValueError(f"k must be at least 1, and window from 1 to {HASH_BASE}")
    tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)
    codes = transform(tokens, lambda token: pmod(xxhash64(token), lit(MODULUS)))
    return bind_once(
        gram_hashes(codes, k), lambda hashes: window_minima(hashes, window)
    )


def gram_hashes(codes: Column, k: int) -> Column:
    """The Karp-Rabin rolling hash of every `k` codes in a row; fewer than `k` are hashed as one.

    SQL has no running scan over an array, so the polynomial is evaluated at each position by
    Horner's rule. That gives the very values which rolling it forward would.
    """

    def hashes(padded: Column) -> Column:
        def gram(first: Column, at: Column) -> Column:
            return reduce(
                lambda value, step: (value * HASH_BASE + padded[at + step]) % MODULUS,
                range(1, k),
                first,
            )

        return transform(
            F.slice(padded, 1, _count_windows(F.size(padded) - (k - 1), k)), gram
        )

    return bind_once(concat(codes, array_repeat(lit(0).cast("bigint"), k - 1)), hashes)


def window_minima(hashes: Column, window: int) -> Column:
    """The smallest hash of every window, the rightmost among equals, each position once."""

    def chosen(_: Column, at: Column) -> Column:
        # Each hash carries its distance from the window's end, which breaks ties and gives the position back.
        last = window - 1
        ranks = [
            get(hashes, at + step) * window + (last - step) for step in range(window)
        ]
        return at + last - (least(*ranks) % window).cast("int") if last else at

    positions = array_distinct(
        transform(F.slice(hashes, 1, _count_windows(F.size(hashes), window)), chosen)
    )
    return transform(
        positions, lambda at: struct(at.alias("position"), hashes[at].alias("hash"))
    )


def fingerprint(marks: Column) -> Column:
    """A digest of the marks' hashes, as 64 hexadecimal digits."""
    return sha2(array_join(marks["hash"].cast("array<string>"), " "), 256)


def fingerprint_similarity(marks: Column, other: Column) -> Column:
    """The Jaccard similarity of two texts' hashes, from 0 to 1; two texts without marks are alike."""

    def ratio(sets: Column) -> Column:
        total = F.size(sets[0]) + F.size(sets[1])
        return bind_once(
            F.size(array_intersect(sets[0], sets[1])),
            lambda both: try_divide(both, total - both),
        )

    sets = array(array_distinct(marks["hash"]), array_distinct(other["hash"]))
    return coalesce(bind_once(sets, ratio), lit(1.0))


def matching_positions(marks: Column, other: Column) -> Column:
    """Where two texts agree: the first `position` and `other_position` of each hash that they share, in order."""

    def meetings(ordered: Column) -> Column:
        def meeting(mark: Column, at: Column) -> Column:
            following = get(ordered, at + 1)
            positions = struct(
                bitwise_not(mark.place).alias("position"),
                following.place.alias("other_position"),
            )
            return when(
                (mark.hash == following.hash)
                & (mark.place < 0)
                & (following.place >= 0),
                positions,
            )

        return sort_array(array_compact(transform(ordered, meeting)))

    # With its positions inverted, a text's first mark of a hash sorts right before the other text's first.
    ours = transform(
        marks, lambda mark: struct(mark.hash, bitwise_not(mark.position).alias("place"))
    )
    theirs = transform(
        other, lambda mark: struct(mark.hash, mark.position.alias("place"))
    )
    return bind_once(sort_array(concat(ours, theirs)), meetings)


def _count_windows(size: Column, length: int) -> Column:
    """How many runs of `length` an array has; a shorter array is one run unless it is empty."""
    return greatest(size - (length - 1), least(size, lit(1)))
