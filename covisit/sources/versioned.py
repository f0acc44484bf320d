"""Versioned output tables. Writes add folders and never rewrite or delete existing ones.

Every write goes to a new numbered folder and is committed once Spark writes its `_SUCCESS` marker.
Writes are therefore atomic, a job can read the table it is replacing, and an interrupted job needs
no cleanup. A label, such as a date or batch ID, lets a retried step detect that it has already
committed. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct
from pyspark.sql.types import StructType

from covisit.sources import filesystem

# Compact a table into a full snapshot after this many change sets to keep reads cheap.
MAX_CHANGE_SETS = 16

# Default bucket count for job tables. More buckets let small batches scan less data.
N_BUCKETS = 16

_FOLDER = re.compile(
    r".*/version=(?P<number>\d+)-(?P<kind>whole|changes)-(?P<label>[\w.-]*)"
)


class Version(NamedTuple):
    """A committed write: either a full snapshot (`whole`) or a change set."""

    path: str
    whole: bool
    label: str


class BucketSpec(NamedTuple):
    """Hash-partitions each write into subfolders by the SQL expressions `keys`, so lookups can prune buckets.

    If `rebalanced` is true, rows are shuffled to reduce the file count. Disable it for rows that come
    straight from a shuffle and are already in a few balanced partitions; these are only sorted, to reduce file size.
    """

    keys: str
    count: int
    rebalanced: bool = True

    @property
    def column(self) -> str:
        """The partition column name. It includes the bucket count, so versions with another count are not pruned."""
        return f"bucket_of_{self.count}"

    def number(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return expr(f"int(pmod(xxhash64({self.keys}), {self.count})) AS {self.column}")

    def untouched_by(self, df: DataFrame) -> set[str]:
        """Return the subfolder names of the buckets that no row in `df` hashes to."""
        used_buckets = {
            bucket_id for (bucket_id,) in df.select(self.number()).distinct().collect()
        }
        return {
            f"{self.column}={bucket_id}"
            for bucket_id in range(self.count)
            if bucket_id not in used_buckets
        }


class VersionedTable:
    """A versioned table that supports full replacement and appends."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self._buckets = buckets

    def history(self) -> Iterator[Version]:
        """Yield committed versions, newest first. Folders are checked lazily."""
        for match in self._folders():
            if filesystem.exists(self.spark, f"{match[0]}/_SUCCESS"):
                yield Version(match[0], match["kind"] == "whole", match["label"])

    def current(self) -> list[Version]:
        """Return the versions that make up the current table, oldest first. Retention rules may delete older ones."""
        versions = []
        for version in self.history():
            versions.insert(0, version)
            if version.whole:
                break
        return versions

    def ends_with(self, label: str) -> bool:
        """Return whether the latest committed version has this label."""
        return next((version.label == label for version in self.history()), False)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets that `near` hashes to. Empty if never written."""
        return self._contents(near)

    def scan(
        self, versions: Iterable[Version], near: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows of the given versions without merging them."""
        paths = [version.path for version in versions]
        if near is not None and paths:
            pruned_buckets = self._buckets.untouched_by(near)
            subpaths = (
                subpath
                for path in paths
                for subpath in filesystem.glob_paths(self.spark, f"{path}/[!_.]*")
            )
            paths = [
                subpath
                for subpath in subpaths
                if subpath.rpartition("/")[2] not in pruned_buckets
            ]
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with `df` and return the written snapshot."""
        path = self._next_folder("whole", label)
        self._writer(df).save(path)
        return self.scan([Version(path, True, label)])

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` to the table as a change set."""
        self._writer(df).save(self._next_folder("changes", label))

    def merge(self, changes: DataFrame, label: str = "") -> None:
        """Append `changes`, compacting beyond `MAX_CHANGE_SETS` versions. Use for frequently read tables."""
        self.append(changes, label)
        if len(self.current()) > MAX_CHANGE_SETS:
            self.replace(self._contents(), label)

    def _contents(self, near: DataFrame | None = None) -> DataFrame:
        return self.scan(self.current(), near)

    def _folders(self) -> Iterator[re.Match]:
        return map(
            _FOLDER.match,
            filesystem.iter_glob_reversed(self.spark, f"{self.root}/version=*"),
        )

    def _next_folder(self, kind: str, label: str) -> str:
        next_version = next((int(match["number"]) for match in self._folders()), 0) + 1
        path = f"{self.root}/version={next_version:09d}-{kind}-{label}"
        if not _FOLDER.fullmatch(path):
            raise ValueError(
                f"a label has only letters, digits, dots and dashes, unlike {label!r}"
            )
        return path

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        typed = df.selectExpr(
            *(
                f"cast({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )
        writer = typed.write
        if self._buckets:
            bucket_column = self._buckets.column
            bucketed = typed.select("*", self._buckets.number())
            if self._buckets.rebalanced:
                # Rebalancing keeps the file count per bucket low, but still splits buckets too large for one task.
                bucketed = bucketed.hint("rebalance", bucket_column)
            else:
                bucketed = bucketed.sortWithinPartitions(
                    bucket_column, *self.schema.names
                )
            writer = bucketed.write.partitionBy(bucket_column)
        return writer.format("parquet").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )


class _MergeOnReadTable(VersionedTable):
    """A table that merges its change sets on read. `keys` must be unique and non-null within each change set."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        buckets: BucketSpec | None = None,
    ):
        super().__init__(spark, root, schema, buckets)
        self.keys = list(keys)
        self._values = [name for name in self.schema.names if name not in keys]


class UpsertTable(_MergeOnReadTable):
    """A table in which a merged row replaces any existing row with the same key."""

    def _contents(self, near: DataFrame | None = None) -> DataFrame:
        versions = self.current()
        base = self.scan(versions[:1], near)
        changes = self.scan(versions[1:], near)
        if len(versions) < 2:
            return base
        unchanged = base.join(changes.select(*self.keys), self.keys, "left_anti")
        if len(versions) > 2:
            latest = max_by(struct(*self._values), "_metadata.file_path").alias(
                "latest"
            )
            changes = (
                changes.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")
            )
        return unchanged.unionByName(changes).select(*self.schema.names)


class CountTable(_MergeOnReadTable):
    """A table of counts per key, updated by merging deltas. Keys whose count sums to 0 are dropped."""

    def _contents(self, near: DataFrame | None = None) -> DataFrame:
        versions = self.current()
        if len(versions) < 2:
            return self.scan(versions, near)
        (count_column,) = self._values
        totals = (
            self.scan(versions, near)
            .groupBy(*self.keys)
            .agg(F.sum(count_column).alias(count_column))
        )
        return totals.filter(col(count_column) != 0)


class DailyTable(VersionedTable):
    """A table partitioned by `log_date`, whose partitions can be replaced independently."""

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> None:
        """Replace only the partitions for `days` with rows from `df`. Those with no matching rows become empty."""
        path = self._next_folder("changes", "")
        for day in days:
            filesystem.make_folder(self.spark, f"{path}/log_date={day}")
        filtered = df.filter(col("log_date").isin(list(days)))
        self._writer(filtered).mode("append").partitionBy("log_date").save(path)

    def _contents(self, near: DataFrame | None = None) -> DataFrame:
        committed_paths = {version.path for version in self.history()}
        partition_paths = filesystem.glob_paths(
            self.spark, f"{self.root}/version=*/log_date=*"
        )
        split_paths = (path.rpartition("/") for path in partition_paths)
        latest_by_day = {
            day: f"{version}/{day}"
            for version, _, day in split_paths
            if version in committed_paths
        }
        reader = self.spark.read.schema(self.schema)
        if latest_by_day:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*latest_by_day.values()).select(*self.schema.names)
