"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering of its matches.

Exact duplicates are collapsed into one text. Texts that share a signature (see `prefixes`) become candidate
pairs, which are pruned by a bitmap filter and then verified against their shingle sets. Clustering skips
pairs already known to be in the same component, so a thousand near duplicates need a few thousand
comparisons rather than half a million.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    max_by,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from covisit.functions.once import evaluate_once
from covisit.llm import shingles
from covisit.llm.numeric import to_ragged_array
from covisit.llm.prefixes import BITMAP_WORDS, bitmap, signatures
from covisit.llm.rows import (
    passthrough_names,
    restore_columns,
    stash_columns,
    text_digest,
    text_or_empty,
)
from covisit.operators.components import connected_components
from covisit.operators.skew import salted_join
from covisit.scratch import materialize, materialize_measured, materialize_and_clean_up

# Signatures per text used in the first pass, and the growth factor for the number of pivots per signature
# in each later pass. Neither affects the results.
FIRST_SIGNATURES = 4
PIVOT_GROWTH = 64

_TEXT_COLUMNS = {
    "digest": "binary",
    "text_no": "bigint",
    "size": "bigint",
    "n_shared": "int",
    "tokens": "array<bigint>",
    "bitmap": "array<bigint>",
    "signatures": "array<bigint>",
    "rooms": "array<int>",
}
_MEMBER = ["text_no", "size", "n_shared", "bitmap", "leader"]


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, text `digest`, `n_shingles` and `component_id` per row.

    Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`. `component_id` is the smallest id in the connected component. Shingles cover the
    full text, without truncation, and are compared by 64-bit hashes.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows each get
    an output row, and rows that share only an id are separate documents. Rows with a null id are
    matched normally; `component_id` is null if every id in the component is null. Other columns are
    ignored, and empty input returns no rows.
    """

    def build_groups() -> DataFrame:
        return _SignatureIndex.build(docs, width, threshold).groups().drop("first")

    return materialize_and_clean_up(docs.sparkSession, "near-duplicates", build_groups)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept, with nulls last; ties are broken by content.
    Texts with no words match nothing, so they are all kept, though duplicate rows are kept only once.
    """

    def select_representatives() -> DataFrame:
        return (
            _SignatureIndex.build(docs, width, threshold)
            .groups()
            .select("first")
            .distinct()
        )

    representatives = materialize_and_clean_up(
        docs.sparkSession, "kept-documents", select_representatives
    )
    row = struct(*passthrough_names(docs))
    # Duplicates are combined before the shuffle. A content hash breaks ties when other columns differ.
    candidates = (
        stash_columns(
            docs, first=_document_sort_key(col("doc_id"), text_digest(text_or_empty()))
        )
        .groupBy("first")
        .agg(min_by(row, xxhash64(row.cast("string"))).alias("row"))
    )
    return restore_columns(
        candidates.join(representatives, "first", "left_semi").select("row.*"), docs
    )


def similar_pairs(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return every matching pair of distinct texts as `doc_id`, `other_id` and `jaccard`.

    Each text is identified by the smallest id among its exact duplicates. The output is inherently
    quadratic in the size of a near-duplicate group, unlike that of `near_duplicate_groups`.
    """

    def find_pairs() -> DataFrame:
        index = _SignatureIndex.build(docs, width, threshold)
        members = _explode_signatures(index.signed)
        pairs = materialize(index.verified(members, members), "links")
        id_lookup = (
            index.documents.groupBy("digest")
            .agg(F.min("doc_id").alias("id"))
            .join(index.texts, "digest")
        )
        id_lookup = materialize(id_lookup.select("text_no", "id"), "names")
        for side in "ab":
            pairs = salted_join(pairs, id_lookup.toDF(side, f"id_{side}"), [side])
        ids = sort_array(array("id_a", "id_b"))
        return pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")

    return materialize_and_clean_up(docs.sparkSession, "similar-pairs", find_pairs)


def _document_sort_key(doc_id: Column, digest: Column) -> Column:
    """Build a key that identifies a document and sorts by id (nulls last), then by text digest."""
    return struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), digest.alias("digest")
    )


def _compute_signatures(
    chunk: pa.Table, frequencies: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Compute `_TEXT_COLUMNS` for a chunk. Only shared tokens are stored, and only for texts with signatures."""
    shingle_sets = shingles.compute_shingle_sets(chunk["text"].combine_chunks(), width)
    features = []
    for tokens, levels in zip(
        shingle_sets, shingles.frequency_levels(shingle_sets, frequencies)
    ):
        hashes, overlap_bounds = signatures(tokens, levels, threshold)
        shared = bits = np.empty(0, np.int64)
        if len(hashes):
            shared = tokens[levels > 0].view(np.int64)
            bits = bitmap(shared)
        features.append((shared, bits, hashes, overlap_bounds))
    shared_tokens, *other_columns = map(to_ragged_array, zip(*features))
    text_ids = (chunk["node"].to_numpy() << 32) + np.arange(len(chunk))
    columns = [
        chunk["digest"],
        text_ids,
        list(map(len, shingle_sets)),
        shared_tokens.value_lengths(),
        shared_tokens,
        *other_columns,
    ]
    return pa.table(columns, list(_TEXT_COLUMNS))


@dataclass(frozen=True)
class _SignatureIndex:
    """Index of `documents` as `(doc_id, digest)` and their distinct `texts` with tokens and signatures."""

    documents: DataFrame
    texts: DataFrame
    threshold: Fraction

    @classmethod
    def build(cls, docs: DataFrame, width: int, threshold: float) -> _SignatureIndex:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        keyed = docs.select(
            "doc_id",
            text_digest(text_or_empty()).alias("digest"),
            text_or_empty().alias("text"),
        )
        documents, n_bytes = materialize_measured(
            keyed.select("doc_id", "digest", octet_length("text").alias("n_bytes")),
            "documents",
            F.sum("n_bytes"),
        )

        def compute_chunk_signatures(
            chunk: pa.Table, frequencies: pa.Table
        ) -> pa.Table:
            return _compute_signatures(
                shingles.deduplicate_texts(chunk), frequencies, width, exact_threshold
            )

        n_chunks = (n_bytes or 0) // shingles.CHUNK_BYTES + 1
        chunks = shingles.assign_chunks(keyed.select("digest", "text"), n_chunks)
        frequencies = shingles.frequency_replies(chunks, n_chunks, width)
        schema = ", ".join(map(" ".join, _TEXT_COLUMNS.items()))
        texts = (
            chunks.groupBy("node")
            .cogroup(frequencies.groupBy("node"))
            .applyInArrow(compute_chunk_signatures, schema)
        )
        return cls(
            documents.drop("n_bytes"),
            materialize(texts, "signed-texts"),
            exact_threshold,
        )

    @property
    def signed(self) -> DataFrame:
        """Texts with at least one signature, each initialised as its own component `leader`."""
        return (
            self.texts.filter("size(signatures) > 0")
            .drop("digest", "tokens")
            .withColumn("leader", col("text_no"))
        )

    def groups(self) -> DataFrame:
        """Return each document with its `component_id` and the sort key of the component's `first` document."""
        labelled = self.texts.select("digest", "text_no", "size").join(
            self._leaders(), "text_no", "left"
        )
        texts = materialize(
            labelled.selectExpr(
                "digest", "size", "coalesce(leader, text_no) AS leader"
            ),
            "led-texts",
        )
        ranked = self.documents.withColumn(
            "rank", _document_sort_key(col("doc_id"), col("digest"))
        )
        documents = materialize(salted_join(ranked, texts, ["digest"]), "led-documents")
        representatives = documents.groupBy("leader").agg(F.min("rank").alias("first"))
        return (
            salted_join(documents, materialize(representatives, "firsts"), ["leader"])
            .withColumn("first", expr("if(size = 0, rank, first)"))
            .selectExpr(
                "doc_id",
                "digest",
                "size AS n_shingles",
                "first.doc_id AS component_id",
                "first",
            )
        )

    def verified(self, members: DataFrame, pivots: DataFrame) -> DataFrame:
        """Return matches `(a, b, jaccard)` between pivots and members that share a signature but not a leader."""
        pivot_structs = pivots.select(
            "signature", struct(*_MEMBER, "room").alias("pivot")
        )
        hamming_distance = " + ".join(
            f"bit_count(bitmap[{i}] ^ pivot.bitmap[{i}])" for i in range(BITMAP_WORDS)
        )
        candidates = materialize(
            salted_join(members, pivot_structs, ["signature"], salt=xxhash64("text_no"))
            .filter("leader != pivot.leader")
            .filter(self._suffices("least(room, pivot.room)", "size + pivot.size"))
            .filter(
                self._suffices(
                    f"(n_shared + pivot.n_shared - ({hamming_distance})) DIV 2",
                    "size + pivot.size",
                )
            )
            .selectExpr(
                "least(text_no, pivot.text_no) AS a",
                "greatest(text_no, pivot.text_no) AS b",
            )
            .distinct(),
            "candidates",
        )
        pairs = candidates
        token_sets = self.texts.filter("size(tokens) > 0").select(
            "text_no", "size", "tokens"
        )
        for side in "ab":
            side_tokens = token_sets.toDF(side, f"size_{side}", f"tokens_{side}")
            pairs = salted_join(
                pairs, side_tokens, [side], like=candidates, salt=xxhash64("a", "b")
            )
        overlap = evaluate_once(size(array_intersect("tokens_a", "tokens_b")))
        return (
            pairs.select(
                "a", "b", expr("size_a + size_b AS sizes"), overlap.alias("overlap")
            )
            .filter(self._suffices("overlap", "sizes"))
            .selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")
        )

    def _suffices(self, overlap: str, size_sum: str) -> str:
        """Build an integer-only SQL predicate for whether `overlap` and `size_sum` meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            f"{numerator + denominator}L * ({overlap}) >= {numerator}L * ({size_sum})"
        )

    def _leaders(self) -> DataFrame:
        """Return the component `leader` of each matched `text_no`.

        After `_likely_links`, every missing edge has an endpoint outside the largest component of
        some signature. Those texts are used as pivots in growing batches until none are pending.
        """
        leaders = connected_components(self._likely_links())
        pending_signatures = None
        for n_pivots in (PIVOT_GROWTH**step for step in count(1)):
            labelled = self.signed.drop("leader").join(
                leaders.toDF("text_no", "leader"), "text_no", "left"
            )
            members = _explode_signatures(
                materialize(
                    labelled.withColumn("leader", coalesce("leader", "text_no")),
                    "led-signatures",
                )
            )
            pivot_candidates, n_candidates, n_pending = materialize_measured(
                self._outsiders(members, pending_signatures, n_pivots),
                "outsiders",
                F.count("*"),
                count_if("is_waiting"),
            )
            if n_candidates:
                edges = self.verified(
                    members, pivot_candidates.filter("NOT is_waiting")
                )
                leaders = connected_components(edges.select("a", "b").union(leaders))
            if not n_pending:
                return leaders.toDF("text_no", "leader")
            pending_signatures = (
                pivot_candidates.filter("is_waiting").select("signature").distinct()
            )

    def _likely_links(self) -> DataFrame:
        """Find initial edges that recover most components with only a few comparisons per text.

        Near duplicates share most of their signatures, so they tend to share their lowest few. For each
        of those, texts are compared with the most typical one, which has the fewest rarer tokens.
        """
        lowest_signatures = _explode_signatures(self.signed, FIRST_SIGNATURES)
        centres = (
            lowest_signatures.groupBy("signature")
            .agg(
                F.min(struct(expr("size - room"), *_MEMBER)).alias("centre"),
                F.count("*").alias("n"),
            )
            .filter("n > 1")
            .selectExpr(
                "signature",
                *(f"centre.{name}" for name in _MEMBER),
                "centre.size AS room",
            )
        )
        # These may not be a pair's first common signature, so only the set sizes bound the overlap.
        return self.verified(
            lowest_signatures.withColumn("room", col("size")),
            materialize(centres, "centres"),
        )

    def _outsiders(
        self, members: DataFrame, pending_signatures: DataFrame | None, n_pivots: int
    ) -> DataFrame:
        """Return members outside their signature's largest component that could match its smallest set.

        Restricted to `pending_signatures`, if given. About `n_pivots` per signature are sampled and the rest are
        marked `is_waiting`. Sampling is by text, so that a text is processed for all its signatures at once.
        """
        split_signatures = (
            members.groupBy("signature", "leader")
            .agg(F.count("*").alias("n"), F.min("size").alias("smallest"))
            .groupBy("signature")
            .agg(max_by("leader", "n"), expr("sum(n) - max(n)"), F.min("smallest"))
            .toDF("signature", "largest", "n_outside", "smallest")
            .filter("n_outside > 0")
        )
        if pending_signatures is not None:
            split_signatures = split_signatures.join(
                pending_signatures, "signature", "left_semi"
            )
        is_pending = expr(
            f"pmod(xxhash64(text_no, {n_pivots}), {2**32}) / {2**32} * n_outside >= {n_pivots}"
        )
        return (
            salted_join(
                members, materialize(split_signatures, "divided"), ["signature"]
            )
            .filter(
                f"leader != largest AND {self._suffices('room', 'size + smallest')}"
            )
            .select(*members.columns, is_pending.alias("is_waiting"))
        )


def _explode_signatures(texts: DataFrame, n_lowest: int | None = None) -> DataFrame:
    """Explode each text into one row per signature, optionally limited to its `n_lowest` signatures."""
    pairs = arrays_zip("signatures", "rooms")
    selected = pairs if n_lowest is None else F.slice(sort_array(pairs), 1, n_lowest)
    return texts.select(inline(selected).alias("signature", "room"), *_MEMBER)
