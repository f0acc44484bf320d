"""Word shingling and corpus-wide document frequencies of shingles.

Shingles are too numerous to explode into rows. Instead, texts are hash-partitioned into chunks of a
few megabytes. Each chunk sends its distinct shingles, batched in arrays, to the buckets that count
them and receives one byte per shingle. When there are so many buckets that the arrays would be
short, requests are routed over multiple hops with partial aggregation at each node. This bounds
skew: even a shingle found in a third of the corpus reaches any node at most `FAN_OUT` times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from covisit.llm.numeric import GOLDEN_GAMMA, concat_ranges, run_starts, mix64
from covisit.llm.rows import split_batches
from covisit.session import get_shuffle_partitions

CHUNK_BYTES = 6 << 20
FAN_OUT = 4096
_MAX_TASKS = 200_000

# Per-chunk counts are capped to fit in 16 bits; any shingle above the cap is simply treated as very frequent.
_MOST_SENT = 2**15 - 1

_REPLY = "node bigint, sender bigint, levels array<tinyint>"


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with at least one but fewer than
    `width` words produces a single shingle.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(words.flatten(), "")
    encoded = words.flatten().filter(is_word).dictionary_encode()
    n_words = np.bincount(
        words.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = np.cumsum(n_words + width) - n_words - width
    padded = np.zeros(n_words.sum() + width * len(texts), np.uint64)
    vocab_hashes = pd.util.hash_array(
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        categorize=False,
    )
    padded[concat_ranges(starts, n_words)] = vocab_hashes[encoded.indices.to_numpy()]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    hashes = mix64(hashes)
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    sorted_shingles = (np.sort(hashes[start:end]) for start, end in zip(starts, ends))
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def assign_chunks(texts_df: DataFrame, n_chunks: int) -> DataFrame:
    """Partition `(digest, text)` rows by digest into one chunk per `node`, deduplicating per task before the shuffle."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in split_batches(batches):
            index_by_digest = {
                digest: i
                for i, digest in enumerate(batch["digest"].to_pylist())
                if digest not in seen
            }
            seen.update(index_by_digest)
            yield batch.take(np.fromiter(index_by_digest.values(), int))

    return (
        texts_df.mapInArrow(deduplicate_partition, texts_df.schema)
        .withColumn("node", pmod(xxhash64("digest"), lit(n_chunks)))
        .repartition(_n_tasks(texts_df, n_chunks), "node")
    )


def deduplicate_texts(chunk: pa.Table) -> pa.Table:
    """Deduplicate a chunk's texts and sort them by digest so the order is deterministic across task retries."""
    index_by_digest = {
        digest: i for i, digest in enumerate(chunk["digest"].to_pylist())
    }
    return chunk.take([index_by_digest[digest] for digest in sorted(index_by_digest)])


def frequency_replies(chunks_df: DataFrame, n_chunks: int, width: int) -> DataFrame:
    """Compute shingle frequencies as `(node, sender, levels)` rows for `frequency_levels` to map onto each chunk."""
    n_hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_chunks)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**n_hops >= n_chunks)

    def count_shingles(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingle_sets = compute_shingle_sets(
            deduplicate_texts(chunk)["text"].combine_chunks(), width
        )
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        # Each key packs a bucket id, derived from the hash's high 32 bits, with its low 32 bits. Rare collisions
        # inflate a shingle's frequency equally for all its texts, which adds work but loses no matches.
        return (
            (shingles >> 32) * fan_out**n_hops >> 32 << 32 | shingles & 0xFFFFFFFF
        ).view(np.int64), counts

    return _exchange_counts(
        chunks_df, count_shingles, fan_out, n_hops, _n_tasks(chunks_df, n_chunks)
    )


def frequency_levels(
    shingle_sets: list[np.ndarray], replies: pa.Table
) -> list[np.ndarray]:
    """Return ceil(log2(document frequency)) for each shingle in a chunk's `shingle_sets`."""
    _, inverse = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    return np.split(
        _flatten_reply_levels(replies)[inverse],
        np.cumsum([len(shingles) for shingles in shingle_sets[:-1]], dtype=int),
    )


def _exchange_counts(
    nodes_df: DataFrame,
    count_keys: Callable[[pa.Table], tuple],
    fan_out: int,
    n_hops: int,
    n_tasks: int,
) -> DataFrame:
    """Aggregate key counts across nodes and return the frequency replies for each `node`.

    `count_keys` extracts keys and counts from a node's rows, ordered by bucket. Node and bucket ids
    are numbers in base `fan_out`; each hop sets one more digit of the node id to match the bucket id.
    """
    stride = fan_out ** (n_hops - 1)
    is_last_hop = n_hops == 1

    def build_requests(rows: pa.Table) -> pa.Table:
        node, (keys, counts, *_) = rows["node"][0].as_py(), count_keys(rows)
        digits = (keys >> 32) // stride % fan_out
        starts = run_starts(digits)
        offsets = np.append(starts, len(keys))
        return pa.table(
            {
                "node": node + (digits[starts] - node // stride % fan_out) * stride,
                "sender": np.full(len(starts), node),
                "keys": pa.ListArray.from_arrays(
                    offsets, keys.astype(np.int32) if is_last_hop else keys
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, np.minimum(counts, _MOST_SENT).astype(np.int16)
                ),
            }
        )

    def answer_requests(requests: pa.Table) -> pa.Table:
        _, totals, inverse = _sum_counts_by_key(requests)
        return _build_replies(
            requests, np.ceil(np.log2(totals)).astype(np.int8)[inverse]
        )

    def relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            requests, _flatten_reply_levels(replies)[_sum_counts_by_key(requests)[2]]
        )

    request_schema = f"node bigint, sender bigint, keys array<{'int' if is_last_hop else 'bigint'}>, counts array<smallint>"
    requests_df = (
        nodes_df.groupBy("node")
        .applyInArrow(build_requests, request_schema)
        .repartition(n_tasks, "node")
    )
    if is_last_hop:
        replies_df = requests_df.groupBy("node").applyInArrow(answer_requests, _REPLY)
    else:
        next_replies_df = _exchange_counts(
            requests_df, _sum_counts_by_key, fan_out, n_hops - 1, n_tasks
        )
        replies_df = (
            requests_df.groupBy("node")
            .cogroup(next_replies_df.groupBy("node"))
            .applyInArrow(relay_replies, _REPLY)
        )
    return replies_df.repartition(n_tasks, "node")


def _sum_counts_by_key(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys in a node's requests, their total counts, and each requested key's index among them."""
    keys, counts = (
        asked[name].combine_chunks().flatten().to_numpy() for name in ("keys", "counts")
    )
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts), inverse


def _build_replies(asked: pa.Table, levels: np.ndarray) -> pa.Table:
    """Split `levels` into one reply per request, addressed to the request's sender."""
    levels_per_request = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(pc.list_value_length(asked["keys"]))], levels
    )
    return pa.table(
        {"node": asked["sender"], "sender": asked["node"], "levels": levels_per_request}
    )


def _flatten_reply_levels(replies: pa.Table) -> np.ndarray:
    return replies.sort_by("sender")["levels"].combine_chunks().flatten().to_numpy()


def _n_tasks(df: DataFrame, n_chunks: int) -> int:
    """Choose a partition count large enough that each task sorts only a few chunks."""
    return min(
        max(get_shuffle_partitions(df.sparkSession), n_chunks // 2),
        2 * n_chunks,
        _MAX_TASKS,
    )
