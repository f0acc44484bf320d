"""Resample sources to target mixture weights with pivotal sampling (dependent rounding).

At a sampling rate of 1.4, each document is included once, and a second time with probability 0.4.
Independent sampling would deviate randomly from the target. Instead, documents are paired and their
fractional word allocations are randomly redistributed so that one has either zero or a full copy; the
other moves up a reduction tree. Each step preserves both expected values and the total word count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    when,
)

from covisit.llm.numeric import mix64
from covisit.llm.rows import document_key, restore_columns, stash_columns, text_or_empty
from covisit.operators.numbering import numbered
from covisit.operators.skew import salted_join
from covisit.scratch import materialize, materialize_measured, materialize_and_clean_up

WORD = r"[^\x20\x09-\x0D]+"

# Tree levels reduced per task, covering about 2 ** LEVELS_PER_TASK documents.
LEVELS_PER_TASK = 11


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = docs.selectExpr("source", "source IS NULL AS unnamed").distinct()
    ranked, _ = numbered(sources, ["unnamed", "source"], "rank")
    return ranked.select(
        "source",
        lit([float(w) for w in cycle])[col("rank") % len(cycle)].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute a copy count for each row so that the mix has `scale` times the word count of `docs`.

    The word budget is split by `weights` (`source`, `weight`). Each source is capped at `max_copies`
    times its own word count, and the excess is redistributed. Each row gets its `document` key,
    `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `copies` and `taken`
    (words sampled). The plan depends on the rows and the seed, not on row order or partitioning.

    The last fractional copy in each source is rounded to the nearest integer, so a source misses its
    target by at most half a document. Null is treated as a regular source, and sources without a
    positive weight are not sampled. A text that is null or has no words has size 0 and is not sampled.
    Rows with the same id, source and text all count, and are sampled together as one long document.
    Texts are never split or truncated. Other columns are ignored, and empty input returns an
    empty plan.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "scale must not be negative, and max_copies must be at least 1"
        )

    def build_plan() -> DataFrame:
        doc_sizes = docs.select(
            struct("source").alias("origin"),
            document_key().alias("document"),
            regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("size"),
        )
        doc_sizes = materialize(doc_sizes, "sizes")
        sampling_units = doc_sizes.groupBy(*doc_sizes.columns).agg(
            count("*").alias("repeats")
        )
        sources, height = _compute_source_targets(
            sampling_units, weights, scale, max_copies
        )
        allocations = salted_join(sampling_units, sources, ["origin"]).selectExpr(
            "*",
            f"xxhash64({seed}, origin, document) AS ticket",
            "double(size * repeats) AS words",
            "(rate - floor(rate)) * size * repeats AS held",
            "true AS open",
        )
        copies_expr = (
            "if(size = 0, 0, int(floor(rate)) + int(2 * held >= words)) AS copies"
        )
        copy_counts = _round_copy_counts(allocations, height).selectExpr(
            "origin", "document", "source_size", "target", copies_expr
        )
        return (
            salted_join(doc_sizes, copy_counts, ["origin", "document"])
            .withColumn("taken", col("size") * col("copies"))
            .select(
                "document",
                "document.doc_id",
                "origin.source",
                "size",
                "source_size",
                "target",
                "copies",
                "taken",
            )
        )

    return materialize_and_clean_up(docs.sparkSession, "mix-plan", build_plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count in `plan`, with all columns unchanged."""
    join_keys = {"origin": struct("source"), "document": document_key()}
    copy_counts = plan.filter("copies > 0").select(
        join_keys["origin"].alias("origin"), "document", "copies"
    )
    sampled = salted_join(
        stash_columns(docs, **join_keys),
        copy_counts.distinct(),
        list(join_keys),
        like=copy_counts,
    )
    return restore_columns(
        sampled.selectExpr("*", "explode(sequence(1, copies))"), docs
    )


def _compute_source_targets(
    sampling_units: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> tuple[DataFrame, int]:
    """Return each source's `target`, sampling `rate` and tree `height`, along with the maximum height."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(struct("source").alias("origin"))
        .agg(expr("max(weight) AS w"))
    )
    source_sizes = sampling_units.groupBy("origin").agg(
        expr("sum(size * repeats) AS source_size"), count("*").alias("n_units")
    )
    sources, total_words, max_height = materialize_measured(
        source_sizes.join(source_weights, "origin", "left").selectExpr(
            "origin",
            "source_size",
            "coalesce(double(w), 0D) AS weight",
            f"double({max_copies} * source_size) AS most",
            "int(ceil(log2(n_units))) AS height",
        ),
        "sources",
        F.sum("source_size"),
        F.max("height"),
    )
    target = least(
        "most", col("weight") * _words_per_weight(sources, scale * (total_words or 0))
    )
    source_rates = sources.withColumn("target", target).selectExpr(
        "*", "target / greatest(source_size, 1) AS rate"
    )
    return source_rates.drop("weight", "most"), max_height or 0


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit of weight by water-filling, until no further source reaches its cap (`most`)."""
    level = 0.0
    while True:
        is_capped = col("most") <= col("weight") * level
        sums = F.sum(when(is_capped, col("most"))), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*sums).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_words or 0)) / uncapped_weight) <= level
        ):
            return level
        level = next_level


def _round_copy_counts(pending: DataFrame, height: int) -> DataFrame:
    """Reduce each source's tree bottom-up, several levels per pass; only `open` rows enter the next pass."""
    resolved = []
    for level in range(
        LEVELS_PER_TASK, max(height, 1) + LEVELS_PER_TASK, LEVELS_PER_TASK
    ):
        subtree = expr(
            f"if(height > {level}, shiftrightunsigned(ticket, 64 - height + {level}), 0)"
        )
        grouped = pending.withColumn("subtree", subtree)
        rounded = materialize(
            grouped.groupBy("origin", "subtree").applyInArrow(
                _round_subtree, grouped.schema
            ),
            "played",
        )
        resolved.append(rounded.filter("NOT open"))
        pending = rounded.filter("open")
    return reduce(DataFrame.unionByName, resolved, pending)


def _round_subtree(subtree: pa.Table) -> pa.Table:
    """Round rows pairwise along the binary trie of their `ticket` hashes, until only one remains `open`."""
    order = np.argsort(subtree["ticket"].to_numpy().view(np.uint64))
    subtree = subtree.take(order)
    hashes = subtree["ticket"].to_numpy().view(np.uint64)
    word_counts = subtree["words"].to_numpy()
    allocations = subtree["held"].to_numpy().copy()
    active = np.arange(len(subtree))
    while len(active) > 1:
        # Adjacent rows are trie siblings if they share a longer prefix than either does with its other neighbour.
        distances = hashes[active[1:]] ^ hashes[active[:-1]]
        pairs = np.flatnonzero(
            np.r_[True, distances[1:] < distances[:-1]]
            & np.r_[distances[:-1] <= distances[1:], True]
        )
        a, b = active[pairs], active[pairs + 1]
        pair_total = allocations[a] + allocations[b]
        lower = np.maximum(pair_total - word_counts[b], 0)
        upper = np.minimum(pair_total, word_counts[a])
        uniform_sample = mix64(mix64(hashes[a]) + hashes[b]) / 2.0**64
        a_increases = uniform_sample * (upper - lower) < allocations[a] - lower
        allocations[a] = np.where(a_increases, upper, lower)
        allocations[b] = pair_total - allocations[a]
        a_is_resolved = np.where(
            a_increases, pair_total >= word_counts[a], pair_total <= word_counts[b]
        )
        active = np.delete(active, np.where(a_is_resolved, pairs, pairs + 1))
    results = {"held": allocations, "open": np.arange(len(subtree)) == active[0]}
    return pa.table(
        {name: results.get(name, subtree[name]) for name in subtree.column_names}
    )
