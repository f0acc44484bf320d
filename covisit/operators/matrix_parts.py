"""Record formats of a `VisitMatrix` and the task-local operations on them.

* A *shard* holds the matrix rows of a subset of users in compressed sparse row (CSR) format:
  `lengths` gives each user's entry count, and `columns` indexes into the shard's `items`. Both are
  stored as bytes, since an array would be deserialized into one Python object per visit.
* A *block* holds one vector of dimension `width` for each of its `items`.
* A *message* carries vectors between a block and a shard. It omits item ids because both sides use
  the same ordering: by the id of the other side (`peers`), then by item. A block's `routes` are
  the indices of its items in that order.

Shards and blocks are built as table rows, which `deserialize_part` converts to *parts* holding numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from covisit.operators.arrays import to_single_list_array, to_matrix

SHARD_SCHEMA = "users array<string>, lengths binary, columns binary, items array<bigint>, peers array<bigint>"
BLOCK_SCHEMA = "id bigint, items array<bigint>, peers array<bigint>, routes array<int>, width int, row_sums binary"
INIT_MESSAGE_SCHEMA = (
    "sender bigint, recipient bigint, vectors binary, items array<bigint>"
)
PACKED_VECTORS_SCHEMA = "id bigint, items array<bigint>, vectors binary"

Part = SimpleNamespace
# (sender id, recipient id, vectors)
Message = tuple[int, int, np.ndarray]

# Maximum number of user vectors a task holds at a time, regardless of shard size.
USER_BATCH_SIZE = 8192

_ARRAY_TYPES = {
    "lengths": np.int32,
    "columns": np.int32,
    "routes": np.int32,
    "items": np.int64,
    "peers": np.int64,
}

# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class BlockLayout(NamedTuple):
    """Item-to-block partitioning: `cuts` split the sorted items into ranges of `blocks_per_range` blocks each."""

    cuts: np.ndarray
    blocks_per_range: int

    @property
    def n_blocks(self) -> int:
        """The maximum number of blocks."""
        return (len(self.cuts) + 1) * self.blocks_per_range

    def blocks_of(self, items: np.ndarray) -> np.ndarray:
        """Return each item's block id, hash partitioning within each range."""
        hashes = ((items.astype(np.uint64) * _HASH_FACTOR) >> np.uint64(32)).astype(
            np.int64
        )
        return (
            np.searchsorted(self.cuts, items) * self.blocks_per_range
            + hashes % self.blocks_per_range
        )


def build_shard(baskets: pa.Table, layout: BlockLayout) -> pa.Table:
    """Pack `(user_id, members)` rows into a single shard row."""
    members = baskets["members"].combine_chunks()
    items, columns = np.unique(members.flatten().to_numpy(), return_inverse=True)
    block_ids = layout.blocks_of(items)
    order = np.argsort(block_ids, kind="stable")
    fields = {
        "users": to_single_list_array(baskets["user_id"].combine_chunks()),
        "lengths": [members.value_lengths().to_numpy().astype(np.int32).tobytes()],
        "columns": [np.argsort(order).astype(np.int32)[columns].tobytes()],
        "items": to_single_list_array(items[order]),
        "peers": to_single_list_array(block_ids[order]),
    }
    return pa.table(fields)


def build_init_messages(shard: Part) -> Iterator[tuple]:
    """Yield a shard's initial messages, which include item ids and their partial row sums of A'A."""
    _, starts = np.unique(shard.peers, return_index=True)
    messages = messages_to_blocks(shard, [shard.lengths[:, None]])
    for (sender, recipient, sums), items in zip(
        messages, np.split(shard.items, starts[1:])
    ):
        yield sender, recipient, sums.tobytes(), items.tolist()


def build_block(messages: pa.Table, width: int) -> pa.Table:
    """Build a block from `build_init_messages` output, with the fields `with_random_vectors` needs."""
    messages = messages.sort_by("sender")
    item_lists = messages["items"].combine_chunks()
    items, routes = np.unique(item_lists.flatten().to_numpy(), return_inverse=True)
    peers = np.repeat(messages["sender"].to_numpy(), item_lists.value_lengths())
    arrays = {"items": items, "peers": peers, "routes": routes.astype(np.int32)}
    block = pa.table(
        {"id": messages["recipient"][:1]}
        | {name: to_single_list_array(values) for name, values in arrays.items()}
    )
    row_sums = np.bincount(
        routes, np.frombuffer(b"".join(messages["vectors"].to_pylist()))
    )
    return block.append_column("width", pa.array([width], pa.int32())).append_column(
        "row_sums", [[row_sums.tobytes()]]
    )


def deserialize_part(row: Mapping[str, Any]) -> Part:
    """Convert a shard or block row to a `Part` holding numpy arrays."""
    arrays = {
        name: _deserialize_array(row[name], dtype)
        for name, dtype in _ARRAY_TYPES.items()
        if name in row
    }
    return Part(**{**row, **arrays})


def _deserialize_array(data: list | bytes, dtype: type) -> np.ndarray:
    return (
        np.array(data, dtype) if isinstance(data, list) else np.frombuffer(data, dtype)
    )


def with_random_vectors(block: Part) -> Part:
    """Return the block initialized with reproducible random vectors.

    Highly connected items dominate the leading factors, so their vectors get larger norms. The
    columns are orthonormalized because a dominant item would otherwise make them nearly parallel,
    causing rounding errors that later passes cannot correct.
    """
    samples = np.random.default_rng(block.id).uniform(
        -1, 1, (len(block.items), block.width)
    )
    u, _, vt = np.linalg.svd(
        samples * np.frombuffer(block.row_sums)[:, None], full_matrices=False
    )
    return with_vectors(block, u @ vt)


def pack_vectors_by_block(rows: pa.Table, layout: BlockLayout) -> pa.Table:
    """Pack `(item, factors)` rows into one row per block."""
    rows = rows.append_column(
        "id", [layout.blocks_of(rows["item"].to_numpy())]
    ).sort_by("id")
    block_ids, starts = np.unique(rows["id"].to_numpy(), return_index=True)
    vectors = [
        chunk.tobytes() for chunk in np.split(to_matrix(rows["factors"]), starts[1:])
    ]
    return pa.table(
        {
            "id": block_ids,
            "items": np.split(rows["item"].to_numpy(), starts[1:]),
            "vectors": vectors,
        }
    )


def with_packed_vectors(block: Part, packed_chunks: Iterable[Part], width: int) -> Part:
    """Return the block with its vectors from `pack_vectors_by_block`, using zeros for missing items."""
    vectors = np.zeros((len(block.items), width))
    for chunk in packed_chunks:
        indices = np.minimum(
            np.searchsorted(block.items, chunk.items), len(block.items) - 1
        )
        in_block = block.items[indices] == chunk.items
        vectors[indices[in_block]] = np.frombuffer(chunk.vectors).reshape(-1, width)[
            in_block
        ]
    return with_vectors(block, vectors)


def with_vectors(block: Part, vectors: np.ndarray) -> Part:
    """Return a new block with the given `vectors`, one row per item."""
    return Part(
        id=block.id,
        items=block.items,
        peers=block.peers,
        routes=block.routes,
        vectors=vectors,
    )


def messages_to_shards(block: Part, vectors: np.ndarray) -> Iterator[Message]:
    """Build the messages that send each item's vector to the shards that reference it."""
    return (
        (sender, recipient, vectors[routes])
        for sender, recipient, routes in _build_messages(block, block.routes)
    )


def user_sums(shard: Part, received: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the sum of each user's item vectors, in batches of users.

    Clears `received` to avoid holding two copies of the vectors while user responses are computed.
    """
    vectors_by_dim = np.empty((received[0].shape[1], len(shard.peers)))
    np.concatenate(received, out=vectors_by_dim.T)
    received.clear()
    visit_offset = 0
    for user_offset in range(0, len(shard.lengths), USER_BATCH_SIZE):
        lengths = shard.lengths[user_offset : user_offset + USER_BATCH_SIZE]
        columns = shard.columns[visit_offset : visit_offset + lengths.sum()].astype(
            np.intp
        )
        starts = np.cumsum(lengths) - lengths
        yield np.array([np.add.reduceat(x[columns], starts) for x in vectors_by_dim]).T
        visit_offset += len(columns)


def messages_to_blocks(
    shard: Part, responses: Iterable[np.ndarray]
) -> Iterator[Message]:
    """Sum batches of user `responses` per item and build the messages that send the sums to the blocks."""
    sums, user_offset, visit_offset = None, 0, 0
    for batch in responses:
        lengths = shard.lengths[user_offset : user_offset + len(batch)]
        columns = shard.columns[visit_offset : visit_offset + lengths.sum()].astype(
            np.intp
        )
        if sums is None:
            sums = np.zeros((batch.shape[1], len(shard.peers)))
        for total, y in zip(sums, batch.T):
            total += np.bincount(columns, np.repeat(y, lengths), len(total))
        user_offset = user_offset + len(batch)
        visit_offset = visit_offset + len(columns)
    return _build_messages(shard, sums.T)


def item_sums(block: Part, received: list[np.ndarray]) -> np.ndarray:
    """Sum the vectors received from the shards for each item in the block."""
    sums = np.zeros((len(block.items), received[0].shape[1]))
    offset = 0
    for vectors in received:
        sums[block.routes[offset : offset + len(vectors)]] += vectors
        offset += len(vectors)
    return sums


def _build_messages(sender: Part, rows: np.ndarray) -> Iterator[Message]:
    recipients, starts = np.unique(sender.peers, return_index=True)
    for recipient, payload in zip(recipients.tolist(), np.split(rows, starts[1:])):
        yield sender.id, recipient, np.ascontiguousarray(payload)
