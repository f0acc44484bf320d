"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

Weights use the tropical semiring: they are summed along a path, and the lowest-cost path is chosen.
In a unigram model, a piece's cost is its negated score. In a BPE model, scores are only merge ranks,
so summing them would not reproduce BPE output. However, a piece sequence is a valid BPE encoding if
and only if every adjacent pair is. For BPE, the state therefore tracks the previous piece, and arcs
to pieces that cannot follow it have infinite cost.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Hashable
from itertools import pairwise
from math import inf

import numpy as np

from covisit.llm.normaliser import Normaliser
from covisit.llm.piece_model import SPACE_MARK, PieceModel
from covisit.operators.components import local_component_roots

# Maximum number of paths and arc weights cached per Python worker.
PATH_CACHE_SIZE = 600_000
WEIGHT_CACHE_SIZE = 300_000

# Extra cost of an out-of-vocabulary character over the rarest piece in a unigram model.
_FALLBACK_PENALTY = 10.0

# Label of the epsilon arc that emits a piece and returns to the start state.
_EMIT_KEY = ""


class Transducer:
    """Applies the normaliser (see `normaliser`), then a single transducer for pieces and byte fallback."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normalised = Normaliser(model)
        self._start = _compile_transducer(model)
        self._segments = _segment_pattern(model)
        self._fallback_score = min(model.scores.values(), default=0) - _FALLBACK_PENALTY
        weight_fn = self._merge_weight if model.is_bpe else self._unigram_weight
        self._weights = _BoundedCache(
            lambda pieces: weight_fn(*pieces), WEIGHT_CACHE_SIZE
        )
        self._outputs = _BoundedCache(self._packed_ids, PATH_CACHE_SIZE)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as piece ids. Without byte fallback, consecutive unknown characters collapse to one id."""
        segments = self._segments.findall(self._normalised(text))
        ids = np.frombuffer(
            b"".join(map(self._outputs.__getitem__, segments)), np.int32
        )
        is_unknown = ids == self._model.unknown_id
        return (
            np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))
            if is_unknown.any()
            else ids
        )

    def shortest_path(self, segment: str) -> list[str]:
        """Compose the transducer with a segment and return the labels of the lowest-cost path.

        The composition is an acyclic lattice whose arcs are relaxed on the fly. One state per
        input position is enough: unigram weights ignore the previous piece, and under BPE only one
        finite-weight path reaches each position.
        """
        size = len(segment)
        start_state = self._start
        weights = self._weights
        costs = [0.0] + [inf] * size
        labels = [""] * (size + 1)
        for begin in range(size):
            cost, previous = costs[begin], labels[begin]
            state = start_state.get(segment[begin]) or {_EMIT_KEY: segment[begin]}
            end = begin + 1
            while state:
                # Weights are non-negative, so skip the weight lookup if the arc cannot lower costs[end].
                piece = cost < costs[end] and state.get(_EMIT_KEY)
                if piece and (total := cost + weights[previous, piece]) < costs[end]:
                    costs[end], labels[end] = total, piece
                state = end < size and state.get(segment[end])
                end = end + 1
        path = []
        while size:
            path.append(labels[size])
            size -= len(labels[size])
        return path[::-1]

    def _packed_ids(self, segment: str) -> bytes:
        ids = self._model.ids
        byte_ids = self._model.byte_ids
        output = array("i")
        for label in self.shortest_path(segment):
            output.extend(
                [ids[label]]
                if label in ids
                else [byte_ids[byte] for byte in label.encode()]
            )
        return output.tobytes()

    def _unigram_weight(self, _: str, piece: str) -> float:
        return -self._model.scores.get(piece, self._fallback_score)

    def _merge_weight(self, previous: str, piece: str) -> float:
        """Return 0 if BPE merging (highest score first, leftmost on ties) reproduces both pieces, else infinity."""
        scores = self._model.scores
        symbols = list(previous + piece)
        while len(symbols) > 1:
            merge_scores = [
                scores.get(left + right, -inf) for left, right in pairwise(symbols)
            ]
            best_idx = merge_scores.index(max(merge_scores))
            if merge_scores[best_idx] == -inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return 0.0 if symbols == ([previous, piece] if previous else [piece]) else inf


class _BoundedCache(dict):
    """Memoization cache that is cleared when full, which is faster than tracking usage for eviction."""

    def __init__(self, function: Callable, capacity: int):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._capacity:
            self.clear()
        self[key] = result = self._function(key)
        return result


def _compile_transducer(model: PieceModel) -> dict:
    """Build the transducer as a trie and return its start state. Each state maps characters to next states."""
    start_state: dict = {}
    # Also emit first characters that are not pieces themselves; these are later encoded as bytes.
    for piece in [SPACE_MARK, *(piece[0] for piece in model.ids), *model.ids]:
        state = start_state
        for character in piece:
            next_state = state.setdefault(character, {})
            if character == SPACE_MARK:
                # To compose with the normaliser, each SPACE_MARK arc gets a parallel arc for a literal space.
                state[" "] = next_state
            state = next_state
        state[_EMIT_KEY] = piece
    return start_state


def _segment_pattern(model: PieceModel) -> re.Pattern:
    """Build a regex that splits input into segments that can be encoded independently.

    Splits occur where every path is in the start state. No piece spans two alphabets, where an
    alphabet is a connected component of the characters that are adjacent within pieces.
    """
    stripped_pieces = [piece.lstrip(SPACE_MARK) for piece in model.ids]
    if any(SPACE_MARK in piece for piece in stripped_pieces):
        return re.compile(".+", re.DOTALL)
    edges = np.array(
        [(ord(a), ord(b)) for piece in stripped_pieces for a, b in pairwise(piece)], int
    ).reshape(-1, 2)
    code_points, endpoints = np.unique(edges, return_inverse=True)
    roots = local_component_roots(*endpoints.reshape(-1, 2).T, len(code_points))
    alphabets = (
        "".join(map(chr, code_points[roots == root])) for root in np.unique(roots)
    )
    return re.compile(
        f"[ {SPACE_MARK}]*(?:{''.join(f'[{re.escape(alphabet)}]+|' for alphabet in alphabets)}.)",
        re.DOTALL,
    )
