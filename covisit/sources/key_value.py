"""Key/value store backends: a table, and a server that executors write to.

A *change set* has rows `(store_key, store_value)` with unique keys; a null value deletes its key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from covisit.sources.versioned import UpsertTable

STORE_SCHEMA = "store_key string, store_value string"


class Store(Protocol):
    """A store that accepts change sets, implemented by `ServerStore` and `StoreTable`."""

    def read(self) -> DataFrame:
        """Return all `(store_key, store_value)` rows."""

    def merge(self, changes: DataFrame, label: str) -> None:
        """Apply a change set."""

    def ends_with(self, label: str) -> bool:
        """Return whether the last fully applied change set has this label."""


class StoreClient(Protocol):
    """The client interface required by `send_to_server`; common key/value clients implement it."""

    def mset(self, pairs: Mapping[str, str]) -> object:
        """Set several keys in one request."""

    def delete(self, *keys: str) -> object:
        """Delete several keys in one request."""

    def close(self) -> None:
        """Release the connection."""


class StoreTable(UpsertTable):
    """A store backed by a table at `root`. It also tracks each list's `run_date`, if provided."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, f"{STORE_SCHEMA}, run_date date", ["store_key"])

    def read(self, near: DataFrame | None = None) -> DataFrame:
        return super().read(near).drop("run_date")

    def publish(self, updates: DataFrame, label: str = "") -> None:
        """Upsert `(store_key, store_value, run_date)` rows, skipping keys already set by a later run."""
        if self.current() and self._has_later_run(updates):
            stored_dates = self._contents().selectExpr(
                "store_key", "run_date AS stored_date"
            )
            updates = updates.join(stored_dates, "store_key", "left").filter(
                "(stored_date > run_date) IS NOT TRUE"
            )
        self.merge(updates, label)

    def _has_later_run(self, updates: DataFrame) -> bool:
        """Return whether any stored list is newer than any update. If not, `publish` can skip the shuffle."""
        max_run_date = self.scan(self.current()).agg(F.max("run_date")).first()[0]
        return (
            max_run_date is not None
            and not updates.filter(col("run_date") < max_run_date).isEmpty()
        )

    def _contents(self, near: DataFrame | None = None) -> DataFrame:
        return super()._contents(near).filter("store_value IS NOT NULL")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(
            df if "run_date" in df.columns else df.withColumn("run_date", lit(None))
        )


@dataclass(frozen=True)
class ServerStore:
    """A server-backed store that copies writes to a `mirror` table, so reads never scan the server."""

    connect: Callable[[], StoreClient]
    mirror: StoreTable

    def read(self) -> DataFrame:
        return self.mirror.read()

    def merge(self, changes: DataFrame, label: str) -> None:
        send_to_server(changes, self.connect)
        self.mirror.merge(changes, label)

    def ends_with(self, label: str) -> bool:
        return self.mirror.ends_with(label)


def redis_connector(url: str) -> Callable[[], StoreClient]:
    """Return a Redis client factory for `url`. Requires the optional `redis` package on the driver and executors."""
    try:
        import redis
    except ImportError as exc:
        raise ImportError(
            "sending to Redis needs the redis package: install covisit[redis]"
        ) from exc
    return partial(redis.from_url, url)


def send_to_server(
    changes: DataFrame, connect: Callable[[], StoreClient], keys_per_request: int = 1000
) -> None:
    """Apply a change set using one connection per partition. Task retries are idempotent."""

    def send_partition(rows: Iterator[Row]) -> None:
        with closing(connect()) as client:
            while batch := dict(islice(rows, keys_per_request)):
                if upserts := {
                    key: value for key, value in batch.items() if value is not None
                }:
                    client.mset(upserts)
                if keys_to_delete := batch.keys() - upserts.keys():
                    client.delete(*keys_to_delete)

    changes.select("store_key", "store_value").foreachPartition(send_partition)
