"""Removal of lines that many documents share, such as menus and footers, in SQL functions alone."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from covisit.functions.once import bind_once
from covisit.llm.rows import (
    passthrough_column,
    document_key,
    restore_columns,
    stash_columns,
    text_digest,
    text_or_empty,
)
from covisit.operators.skew import salted_join
from covisit.scratch import materialize, materialize_and_clean_up


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove shared lines from each `text`, and add `n_lines` (before) and `n_dropped`.

    A line's key is the line without ASCII white space at its ends and with A-Z lower-cased. A key
    of at least `min_length` code points that is found in `min_documents` documents loses its lines
    everywhere but in the largest `doc_id` that holds it.

    Every row is returned. A null or empty text is one empty line, and stays as it is. Rows that
    share a `doc_id` count as one document; so do all with a null id, which is the smallest. Lines
    and texts may be of any length.
    Other columns pass through unless they are named like a result; an empty table gives no rows.
    """
    dropped = materialize_and_clean_up(
        docs.sparkSession,
        "dropped-lines",
        lambda: _find_lines_to_drop(docs, min_documents, min_length),
    )
    rows = stash_columns(docs, document=document_key())
    text = passthrough_column(docs, "text")
    lines = split(coalesce(text, lit("")), "\n")

    def reassembled(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), "positions")
        return array_join(transform(kept, lambda at: lines[at]), "\n")

    return restore_columns(
        salted_join(rows, dropped, ["document"], "left"),
        docs,
        text=when(col("positions").isNull(), text).otherwise(
            bind_once(lines, reassembled)
        ),
        n_lines=size(lines).cast("bigint"),
        n_dropped=coalesce(array_size("positions"), lit(0)).cast("bigint"),
    )


def _find_lines_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Each `document` that loses lines, with their `positions`. Only hashes are shuffled."""
    lines = materialize(
        docs.select(
            document_key().alias("document"),
            posexplode(split(text_or_empty(), "\n")).alias("at", "line"),
        )
        .withColumn("line", btrim("line", lit(whitespace)))
        .filter(length("line") >= min_length)
        .select(
            "document",
            "at",
            text_digest(translate("line", ascii_uppercase, ascii_lowercase)).alias(
                "key"
            ),
        ),
        "line-keys",
    )
    shared = materialize(
        lines.select("key", "document.doc_id")
        .distinct()
        .groupBy("key")
        .agg(count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .filter(col("n_documents") >= min_documents),
        "shared-lines",
    )
    return (
        salted_join(lines, shared, ["key"])
        .filter("NOT document.doc_id <=> keeper")
        .groupBy("document")
        .agg(collect_set("at").alias("positions"))
    )
