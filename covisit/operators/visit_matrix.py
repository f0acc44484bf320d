"""The binary user-item matrix A, partitioned for repeated multiplication with item vectors.

Factor models repeatedly run the same *sweep*: sum the item vectors for each user, transform each
sum into a user vector, and sum the user vectors for each item. Neither the matrix shards nor the
item blocks are repartitioned during a sweep, and neither users nor items need to fit on a single
machine:

* Users are grouped into size-bounded shards, clustered by city, and items are range-partitioned into
  blocks, so each shard references few blocks. An item's vector is sent once to each shard that needs
  it, and one partial sum is returned. Even a hot project with a third of all visits therefore costs
  only one vector per shard.
* Each block is co-located with the shard that uses most of its items, and only cross-partition
  messages are shuffled. Sweeps use RDDs because they preserve partitioning across checkpoints.
* A user with too many items for one shard is split across several. Their partial sums are combined
  in an extra step that involves only those shards.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    desc,
    expr,
    monotonically_increasing_id,
)

from covisit.functions.ids import unpack_item_key, item_key
from covisit.operators.arrays import rebatch, iter_single_rows
from covisit.operators.baskets import baskets
from covisit.operators.matrix_parts import (
    BLOCK_SCHEMA,
    PACKED_VECTORS_SCHEMA,
    INIT_MESSAGE_SCHEMA,
    SHARD_SCHEMA,
    BlockLayout,
    Message,
    Part,
    pack_vectors_by_block,
    build_init_messages,
    item_sums,
    deserialize_part,
    build_block,
    build_shard,
    messages_to_blocks,
    messages_to_shards,
    user_sums,
    with_packed_vectors,
    with_random_vectors,
    with_vectors,
)
from covisit.operators.skew import find_rare_oversized_groups, top_per_group
from covisit.scratch import IterationState, materialize, materialize_measured

VISITS_PER_SHARD = 500_000
VISITS_PER_BLOCK = 125_000
# Tasks hold one vector per item, so these limits determine the sizes when items have few visits.
ITEMS_PER_SHARD = 24_000
ITEMS_PER_BLOCK = 6_000
ITEMS_PER_USER_PIECE = 100_000
SWEEPS_PER_CHECKPOINT = 4
MAX_COLLECTED_SUMS = 128
MAX_ITEM_RANGES = 50_000
_SAMPLES_PER_RANGE = 16
_VISITS_WORTH_A_TASK = 50_000
# The ID offset between consecutive partitions in `monotonically_increasing_id`.
_IDS_PER_PARTITION = 2**33

# Transforms each row of a matrix independently, preserving the row count.
RowMap = Callable[[np.ndarray], np.ndarray]
# Reduces a matrix to a few metrics, each a sum over its rows.
Measure = Callable[[np.ndarray], np.ndarray]


def identity_response(rows: np.ndarray) -> np.ndarray:
    """Return `rows` unchanged, which reduces a sweep to multiplication by A'A."""
    return rows


class _Placement(NamedTuple):
    """Assigns shards and blocks to partitions; `homes` holds the base partition of each item range."""

    n_partitions: int
    blocks_per_range: int
    homes: np.ndarray

    def of_shard(self, shard: int) -> int:
        """Return the shard's partition, assigned round-robin starting at the partition that built it."""
        return sum(divmod(abs(shard), _IDS_PER_PARTITION)) % self.n_partitions

    def of_block(self, block_id: int) -> int:
        """Return the block's partition, assigned round-robin starting at its range's base partition."""
        item_range, offset = divmod(block_id, self.blocks_per_range)
        return (int(self.homes[item_range]) + offset) % self.n_partitions


class VisitMatrix:
    """A distributed user-item matrix built from distinct visits. Use it as a context manager.

    Its methods operate on *item vectors*: an RDD of blocks (see `matrix_parts`) partitioned by `placed`.
    """

    def __init__(self, visits: DataFrame):
        oversized_users = find_rare_oversized_groups(
            visits, ["user_id"], ITEMS_PER_USER_PIECE
        )
        users = baskets(
            visits, ["user_id"], item_key(), oversized_users, ITEMS_PER_USER_PIECE
        )
        users, self.n_visits = materialize_measured(
            users, "baskets", expr("coalesce(sum(size(members)), 0)")
        )
        cores = visits.sparkSession.sparkContext.defaultParallelism
        min_partitions = min(cores, 1 + self.n_visits // _VISITS_WORTH_A_TASK)
        n_items = (
            users.selectExpr("explode(members) AS item")
            .agg(approx_count_distinct("item"))
            .first()[0]
        )
        n_partitions = math.ceil(
            max(
                min_partitions,
                self.n_visits / VISITS_PER_SHARD,
                n_items / ITEMS_PER_SHARD,
            )
        )
        n_blocks = math.ceil(
            max(
                min_partitions,
                self.n_visits / VISITS_PER_BLOCK,
                n_items / ITEMS_PER_BLOCK,
            )
        )
        self._layout = _build_block_layout(users, self.n_visits, n_blocks)
        self._has_split_users = oversized_users is not None
        self._shards = materialize(self._packed(users, n_partitions), "visit-matrix")
        self._spark = visits.sparkSession
        self._placement = _Placement(
            n_partitions, self._layout.blocks_per_range, self._homes(n_partitions)
        )
        # Keep only the shard data that sweeps need. Lost partitions are recomputed from the materialized table.
        pruned_shards = self._shards.selectExpr(
            "id", "lengths", "columns", "peers", "if(id < 0, users, NULL) AS users"
        )
        self._resident = self._dealt(pruned_shards, self._placement.of_shard)
        self._state = IterationState("item-vectors")
        self._n_sweeps = 0

    def __enter__(self) -> Self:
        self._resident.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._resident.unpersist()
        self._state.release()

    def _packed(self, users: DataFrame, n_partitions: int) -> DataFrame:
        """Pack users into shards. Each chunk of a split user gets its own shard with a negative `id`."""
        layout = self._layout

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch(
                batches,
                2 * VISITS_PER_SHARD,
                lambda batch: len(batch["members"].flatten()),
            ):
                yield from build_shard(chunk, layout).to_batches()

        shards = (
            users.filter("n_tiles = 1")
            .select("user_id", "members")
            .repartitionByRange(
                n_partitions, expr("members[size(members) div 2]"), "user_id"
            )
            .mapInArrow(build_shards, SHARD_SCHEMA)
            .withColumn("id", monotonically_increasing_id())
        )
        if not self._has_split_users:
            return shards
        partial_shards = _map_rows(
            users.filter("n_tiles > 1"),
            lambda chunk: build_shard(chunk, layout),
            SHARD_SCHEMA,
        )
        return shards.unionByName(
            partial_shards.withColumn("id", -1 - monotonically_increasing_id())
        )

    def _homes(self, n_partitions: int) -> np.ndarray:
        """Assign each item range to the partition that uses it most, up to twice that partition's even share."""
        n_ranges = len(self._layout.cuts) + 1
        base_partitions = np.arange(n_ranges) * n_partitions // n_ranges
        if n_partitions > 1:
            preferred_partitions = (
                self._shards.filter("id >= 0")
                .selectExpr(
                    f"id div {_IDS_PER_PARTITION} AS home", "explode(peers) AS block"
                )
                .groupBy(
                    "home",
                    expr(f"block div {self._layout.blocks_per_range} AS item_range"),
                )
                .count()
                .groupBy("item_range")
                .agg(
                    expr("max(struct(count, home)).home AS home"),
                    F.max("count").alias("count"),
                )
            )
            assignments = top_per_group(
                preferred_partitions,
                ["home"],
                [desc("count"), "item_range"],
                2 * n_ranges // n_partitions,
            )
            for row in assignments.collect():
                base_partitions[row.item_range] = row.home
        return base_partitions

    def _dealt(self, rows: DataFrame, partition_func: Callable[[int], int]) -> RDD:
        """Convert shard or block rows to an RDD of parts, partitioned by `partition_func`.

        A Python task buffers everything it shuffles, and scan partitions grow with the table size,
        so the rows are repartitioned first to limit memory use.
        """
        n_partitions = self._placement.n_partitions
        repartitioned = (
            rows.repartition(n_partitions, "id") if n_partitions > 1 else rows
        )
        return _sent_off(
            _to_parts_rdd(repartitioned).keyBy(lambda part: partition_func(part.id)),
            n_partitions,
        )

    def random_vectors(self, width: int) -> DataFrame:
        """Build the initial blocks for an iteration. Their random vectors are generated later, in `placed`."""
        messages = _to_parts_rdd(self._shards.drop("users")).flatMap(
            build_init_messages
        )
        grouped = self._spark.createDataFrame(
            messages, INIT_MESSAGE_SCHEMA, verifySchema=False
        ).groupBy("recipient")
        return grouped.applyInArrow(
            lambda received: build_block(received, width), BLOCK_SCHEMA
        )

    def placed(self, blocks: DataFrame) -> RDD:
        """Partition a DataFrame of blocks into item vectors. This is the only time blocks are shuffled."""
        return self._dealt(blocks, self._placement.of_block).map(
            with_random_vectors, preservesPartitioning=True
        )

    def sweep(
        self,
        vectors: RDD,
        send: RowMap,
        respond: RowMap,
        update: Callable[[np.ndarray, np.ndarray], np.ndarray],
        measure: Measure,
    ) -> tuple[RDD, np.ndarray]:
        """Return the item vectors `update(X, A' respond(A send(X)))` and the sum of `measure` over them.

        The result replaces that of the previous sweep. It is cached but only checkpointed periodically,
        so call `settled` on any vectors that are needed after the `with` block exits.
        """

        def process_shard(shard: Part, received: list[np.ndarray]) -> Iterator[Message]:
            return messages_to_blocks(shard, map(respond, user_sums(shard, received)))

        def update_block(block: Part, received: list[np.ndarray]) -> list[Part]:
            return [
                with_vectors(block, update(block.vectors, item_sums(block, received)))
            ]

        shard_messages = self._sent(vectors, send)
        block_messages = _deliver(
            shard_messages, self._resident, process_shard, _has_whole_users
        )
        if self._has_split_users:
            responses = self._split_responses(shard_messages, self._resident, respond)
            response_messages = responses.flatMap(
                lambda user: ((shard_id, shard_id, user[1]) for shard_id in user[2])
            )
            keyed_messages = response_messages.keyBy(
                lambda message, partition_func=self._placement.of_shard: partition_func(
                    message[1]
                )
            )
            shuffled = _sent_off(keyed_messages, self._placement.n_partitions)
            block_messages = block_messages.union(
                _deliver(
                    shuffled, self._resident, messages_to_blocks, _is_partial_shard
                )
            )
        block_messages.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            updated = _deliver(
                self._routed(block_messages, self._placement.of_block),
                vectors,
                update_block,
            )
            self._n_sweeps += 1
            if self._n_sweeps % SWEEPS_PER_CHECKPOINT:
                return updated, self._state.cache(
                    updated, lambda: self.total(updated, measure)
                )
            return updated, self._state.checkpoint(
                self._spark, updated, lambda: self.total(updated, measure)
            )
        finally:
            block_messages.unpersist()

    def settled(self, vectors: RDD, finalize: RowMap) -> RDD:
        """Checkpoint and return the item vectors `finalize(X)`, replacing the last sweep's result."""
        final_vectors = vectors.map(
            lambda block: with_vectors(block, finalize(block.vectors)),
            preservesPartitioning=True,
        )
        self._state.checkpoint(self._spark, final_vectors, final_vectors.count)
        return final_vectors

    def total(self, vectors: RDD, measure: Measure) -> np.ndarray:
        """Sum `measure` over all blocks in a deterministic order and return the flattened result."""
        sums = vectors.map(lambda block: (block.id, measure(block.vectors).ravel()))
        n_groups = MAX_COLLECTED_SUMS
        if self._layout.n_blocks > n_groups:
            n_tasks = min(n_groups, self._spark.sparkContext.defaultParallelism)
            sums = sums.groupBy(
                lambda numbered: numbered[0] % n_groups, n_tasks
            ).mapValues(_ordered_sum)
        return _ordered_sum(sums.collect())

    def item_factors(self, vectors: RDD) -> DataFrame:
        """Convert item vectors to a `(city, project, factors)` DataFrame."""
        rows = vectors.flatMap(
            lambda block: zip(
                block.items.tolist(), map(np.ndarray.tolist, block.vectors)
            )
        )
        df = self._spark.createDataFrame(
            rows, "item bigint, factors array<double>", verifySchema=False
        )
        return df.select(*unpack_item_key(), "factors")

    def user_factors(self, vectors: RDD, send: RowMap, respond: RowMap) -> DataFrame:
        """Compute `respond(A send(X))` as a `(user_id, factors)` DataFrame."""

        def compute_user_factors(
            shard: Part, received: list[np.ndarray]
        ) -> Iterator[tuple]:
            factors = chain.from_iterable(map(respond, user_sums(shard, received)))
            return zip(shard.users, map(np.ndarray.tolist, factors))

        shard_messages = self._sent(vectors, send)
        shards = self._dealt(self._shards.drop("items"), self._placement.of_shard)
        users = _deliver(shard_messages, shards, compute_user_factors, _has_whole_users)
        if self._has_split_users:
            responses = self._split_responses(shard_messages, shards, respond)
            users = users.union(
                responses.map(lambda user: (user[0], user[1][0].tolist()))
            )
        return self._spark.createDataFrame(
            users, "user_id string, factors array<double>", verifySchema=False
        )

    def times(self, blocks: RDD, factors: DataFrame, width: int) -> DataFrame:
        """Multiply A by `(city, project, factors)` and return `(user_id, factors)`; missing items count as zeros.

        `blocks` can be any item vectors: it only supplies the layout, as `factors` replaces its values.
        """
        layout = self._layout

        def pack_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch(batches, ITEMS_PER_SHARD):
                yield from pack_vectors_by_block(chunk, layout).to_batches()

        packed_factors = self._dealt(
            factors.select(item_key(), "factors").mapInArrow(
                pack_factors, PACKED_VECTORS_SCHEMA
            ),
            self._placement.of_block,
        )
        messages = packed_factors.map(
            lambda part: (0, part.id, part), preservesPartitioning=True
        )
        vectors = _deliver(
            messages,
            blocks,
            lambda block, received: [with_packed_vectors(block, received, width)],
        )
        IterationState("given-vectors").checkpoint(self._spark, vectors, vectors.count)
        return self.user_factors(vectors, identity_response, identity_response)

    def _sent(self, vectors: RDD, send: RowMap) -> RDD:
        messages = vectors.flatMap(
            lambda block: messages_to_shards(block, send(block.vectors)),
            preservesPartitioning=True,
        )
        return self._routed(messages, self._placement.of_shard)

    def _routed(self, messages: RDD, partition_func: Callable[[int], int]) -> RDD:
        """Route messages to their recipients' partitions, shuffling only those that change partition."""
        if self._placement.n_partitions == 1:
            return messages

        def filter_local_messages(
            index: int, partition: Iterable[Message]
        ) -> Iterator[Message]:
            return (
                message for message in partition if partition_func(message[1]) == index
            )

        def key_remote_messages(
            index: int, partition: Iterable[Message]
        ) -> Iterator[tuple[int, Message]]:
            return (
                (target, message)
                for message in partition
                if (target := partition_func(message[1])) != index
            )

        shuffled = _sent_off(
            messages.mapPartitionsWithIndex(key_remote_messages),
            self._placement.n_partitions,
        )
        return messages.mapPartitionsWithIndex(
            filter_local_messages, preservesPartitioning=True
        ).union(shuffled)

    def _split_responses(
        self, shard_messages: RDD, shards: RDD, respond: RowMap
    ) -> RDD:
        """Return `(user_id, response, shard_ids)` for each user that is split across shards."""

        def compute_partial_sum(shard: Part, received: list[np.ndarray]) -> list[tuple]:
            return [(shard.users[0], (shard.id, next(user_sums(shard, received))))]

        def merge_partial_sums(
            user_group: tuple[str, Iterable[tuple[int, np.ndarray]]],
        ) -> tuple:
            user_id, sums = user_group
            return (
                user_id,
                respond(_ordered_sum(sums)),
                [shard_id for shard_id, _ in sums],
            )

        n_tasks = math.isqrt(self._placement.n_partitions)
        return (
            _deliver(shard_messages, shards, compute_partial_sum, _is_partial_shard)
            .groupByKey(n_tasks)
            .map(merge_partial_sums)
        )


def _build_block_layout(users: DataFrame, n_visits: int, n_blocks: int) -> BlockLayout:
    """Split items into ranges with similar visit counts, using a deterministic hash-based sample."""
    n_ranges = min(n_blocks, MAX_ITEM_RANGES)
    if n_ranges == 1:
        return BlockLayout(np.zeros(0, np.int64), n_blocks)
    sample_modulus = math.ceil(n_visits / (n_ranges * _SAMPLES_PER_RANGE))
    sampled_visits = users.selectExpr("user_id", "explode(members) AS item").filter(
        f"xxhash64(user_id, item) % {sample_modulus} = 0"
    )
    sample = np.sort(sampled_visits.select("item").toArrow()["item"].to_numpy())
    boundaries = (
        sample[np.arange(1, n_ranges) * len(sample) // n_ranges]
        if len(sample)
        else sample
    )
    return BlockLayout(np.unique(boundaries), math.ceil(n_blocks / n_ranges))


def _map_rows(
    rows: DataFrame, transform: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_single_rows(batches):
            yield from transform(row).to_batches()

    return rows.mapInArrow(map_batches, schema)


def _to_parts_rdd(rows: DataFrame) -> RDD:
    return rows.rdd.map(lambda row: deserialize_part(row.asDict()))


def _has_whole_users(shard: Part) -> bool:
    return shard.id >= 0


def _is_partial_shard(shard: Part) -> bool:
    return shard.id < 0


def _sent_off(addressed: RDD, n_partitions: int) -> RDD:
    """Shuffle `(partition, value)` pairs to their target partitions and drop the keys."""
    return addressed.partitionBy(n_partitions, int).map(
        lambda pair: pair[1], preservesPartitioning=True
    )


def _deliver(
    messages: RDD,
    recipients: RDD,
    handler: Callable[[Part, list[np.ndarray]], Iterable],
    predicate: Callable[[Part], bool] = lambda part: True,
) -> RDD:
    """Call `handler` with each shard or block matching `predicate` and its incoming vectors, sorted by sender.

    A union of co-partitioned RDDs concatenates matching partitions, so each task reads its messages first.
    """

    def process_partition(records: Iterable[Message | Part]) -> Iterator:
        messages_by_recipient = defaultdict(list)
        for record in records:
            if not isinstance(record, Part):
                sender, recipient, vectors = record
                messages_by_recipient[recipient].append((sender, vectors))
            elif predicate(record):
                yield from handler(
                    record, _sort_by_index(messages_by_recipient.pop(record.id, ()))
                )

    return messages.union(recipients).mapPartitions(
        process_partition, preservesPartitioning=True
    )


def _sort_by_index(numbered: Iterable[tuple[int, np.ndarray]]) -> list[np.ndarray]:
    return [values for _, values in sorted(numbered, key=lambda pair: pair[0])]


def _ordered_sum(numbered: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(_sort_by_index(numbered))
