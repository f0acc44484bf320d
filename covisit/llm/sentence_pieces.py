"""SentencePiece encoding and decoding for DataFrames. Neither requires a shuffle."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from covisit.llm.numeric import to_ragged_array
from covisit.llm.piece_model import PieceModel
from covisit.llm.rows import (
    map_column_in_arrow,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from covisit.llm.transducer import Transducer

# Matches the surrogates that `surrogateescape` produces for invalid UTF-8 bytes.
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    Rows are encoded independently, so document ids and duplicates have no effect. Null or empty
    text produces no tokens. Text round-trips unless the normaliser changes it, it contains the
    whitespace marker U+2581, or it has unknown characters and the model lacks byte fallback.
    Ties between merges are broken left to right, and text is never truncated.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    # Python workers reuse broadcast values across tasks, so this caches the transducer and its memoised paths.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_batch(texts: pa.Array) -> tuple:
        if "machine" not in worker_cache.value:
            worker_cache.value["machine"] = Transducer(model)
        ids = to_ragged_array(
            [worker_cache.value["machine"].encode(text) for text in texts.to_pylist()]
        )
        return (
            ids,
            ids.value_lengths(),
            pc.equal(pa.array(decode_ids(ids, model), texts.type), texts),
        )

    input_df = stash_columns(docs, text=make_valid_utf8(text_or_empty()))
    encoded_df = map_column_in_arrow(
        input_df,
        "text",
        encode_batch,
        "token_ids array<int>, n_tokens bigint, round_trip boolean",
    )
    return restore_columns(encoded_df, docs, "token_ids", "n_tokens", "round_trip")


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `token_ids` into a `text` column.

    A null array decodes to null. Null, control and out-of-range ids produce no text, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, len(model.surfaces) - 1)
    )
    decoded_df = map_column_in_arrow(
        stash_columns(df, ids=valid_ids),
        "ids",
        lambda ids: [decode_ids(ids, model)],
        "text string",
    )
    return restore_columns(decoded_df, df, "text")


def decode_ids(ids: pa.Array, model: PieceModel) -> list[str | None]:
    """Decode lists of token ids by concatenating their surface forms and stripping the dummy prefix."""
    surfaces = pa.array(model.surfaces).take(ids.flatten())
    flat_ids = ids.flatten().to_numpy()
    row_offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))]
    # Control ids have no surface form, but bytes on either side of one must not combine into a character.
    run_offsets = np.union1d(row_offsets, np.flatnonzero(pc.equal(surfaces, b"")))
    runs = list(
        map(
            _decode_utf8,
            pc.binary_join(
                pa.ListArray.from_arrays(run_offsets, surfaces), b""
            ).to_pylist(),
        )
    )
    piece_ids, texts = set(model.ids.values()), []
    for (start, end), is_null in zip(
        pairwise(np.searchsorted(run_offsets, row_offsets)), ids.is_null().to_pylist()
    ):
        n_spaces = _count_leading_spaces(
            flat_ids[run_offsets[start] : run_offsets[end]], piece_ids, model
        )
        texts.append(None if is_null else "".join(runs[start:end])[n_spaces:])
    return texts


def _count_leading_spaces(
    ids: np.ndarray, piece_ids: set[int], model: PieceModel
) -> int:
    """Count the leading spaces to strip from decoded text.

    Only the first piece's leading space counts, unless the model collapses whitespace, in which
    case each piece's does until the text begins.
    """
    n_spaces = 0
    if model.dummy_prefix or model.squeezes_spaces:
        for token_id in filter(model.surfaces.__getitem__, ids):
            if token_id not in piece_ids:
                break
            n_spaces += model.surfaces[token_id].startswith(b" ")
            if not model.squeezes_spaces or model.surfaces[token_id] != b" ":
                break
    return n_spaces


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )
