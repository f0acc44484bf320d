"""Shared helpers for document keys, passthrough columns and Arrow batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covisit.session import override_session_settings

# Approximate size limit for a batch passed to Python. A single row may exceed it.
SLICE_BYTES = 4 << 20

# Spark's default Parquet batch size of 4,096 rows suits short rows but is too large for whole documents.
TEXTS_PER_READ = 128


def large_text_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager with session settings that limit task memory use on large texts.

    Parquet scans and Python workers use small batches. Joins use a shuffled hash join instead of a
    sort-merge join, provided that no build-side partition exceeds the advisory partition size.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {
        "spark.sql.parquet.columnarReaderBatchSize": str(TEXTS_PER_READ),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
    }
    return override_session_settings(spark, settings)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 digest truncated to 128 bits, enough to make collisions negligible."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key() -> Column:
    """Return a non-null join key that distinguishes rows with the same `doc_id` but different `text`."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def passthrough_names(docs: DataFrame) -> list[str]:
    """Return the aliases that `stash_columns` assigns to the columns of `docs`."""
    return [f"carried_{i}" for i in range(len(docs.columns))]


def passthrough_column(docs: DataFrame, name: str) -> Column:
    """Reference a column of `docs` by its `stash_columns` alias, to avoid shuffling a second copy."""
    return col(
        passthrough_names(docs)[[column.lower() for column in docs.columns].index(name)]
    )


def stash_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Add `working_cols` and alias the original columns of `docs` to avoid name collisions."""
    return docs.select("*", *working_cols.values()).toDF(
        *passthrough_names(docs), *working_cols
    )


def restore_columns(
    df: DataFrame, docs: DataFrame, *names: str, **computed_cols: Column
) -> DataFrame:
    """Restore the columns of `docs` stashed in `df` and add the result columns, replacing any of the same name."""
    results = {name: col(name) for name in names} | computed_cols
    pending, columns = dict(results), []
    for stashed_name, name in zip(passthrough_names(docs), docs.columns):
        if name.lower() in pending:
            columns.append(pending.pop(name.lower()).alias(name.lower()))
        elif name.lower() not in results:
            columns.append(col(stashed_name).alias(name))
    return df.select(
        *columns, *(result.alias(name) for name, result in pending.items())
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in `SLICE_BYTES` or contains a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def map_column_in_arrow(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to `column` in Arrow batches, replacing it with the output columns defined by `schema`."""
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            result = batch.drop_columns([column])
            for field, values in zip(arrow_schema, func(batch[column]), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return df.mapInArrow(
        map_batches, StructType([*df.drop(column).schema, *result_schema])
    )
