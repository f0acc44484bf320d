"""SentencePiece text normalisation, implemented as two unweighted deterministic finite-state transducers.

The first replaces the longest match in the model's character map (e.g. Unicode NFKC) and copies unmatched
input. The second collapses consecutive spaces, using two states to track whether it has just seen one.
Each has exactly one path per input, so composing them with an input reduces to following that path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from covisit.llm.piece_model import SPACE_MARK, PieceModel

# Maximum number of normalised words cached per Python worker.
WORD_CACHE_SIZE = 100_000

# Each state maps input bytes to next states. Accepting states also store their output under this key.
_OUTPUT_KEY = -1


class Normaliser:
    """Normalises text to the form used by the model's pieces, with plain spaces instead of space markers."""

    def __init__(self, model: PieceModel):
        self._dummy_prefix = model.dummy_prefix
        self._squeezes = model.squeezes_spaces
        self._start, matches_span_words = _compile_character_map(model.character_map)
        self._words = re.compile(".+" if matches_span_words else ".[^ ]*", re.DOTALL)
        self._rewritten = lru_cache(WORD_CACHE_SIZE)(
            lambda word: self._joined(self._outputs(word))
        )

    def __call__(self, text: str) -> str:
        prefix = " " if text and self._dummy_prefix else ""
        if self._start or self._squeezes:
            text = self._joined(
                map(self._rewritten, self._words.findall(text))
            ).decode()
        return (
            (prefix + text.lstrip(" ")).rstrip(" " + SPACE_MARK)
            if self._squeezes
            else prefix + text
        )

    def _outputs(self, word: str) -> Iterator[bytes]:
        data, begin = word.encode(), 0
        while begin < len(data):
            state = self._start
            pos = begin
            end = begin + 1
            output = data[begin : begin + 1]
            while pos < len(data) and (state := state.get(data[pos])):
                pos += 1
                if _OUTPUT_KEY in state:
                    end, output = pos, state[_OUTPUT_KEY]
            yield output
            begin = end

    def _joined(self, outputs: Iterable[bytes]) -> bytes:
        if not self._squeezes:
            return b"".join(outputs)
        buffer = bytearray()
        for output in outputs:
            buffer += output.lstrip(b" ") if buffer.endswith(b" ") else output
        return bytes(buffer)


def _compile_character_map(character_map: bytes) -> tuple[dict, bool]:
    """Compile a character map, returning its start state and whether any match has a space after its first byte.

    The serialised map contains the byte length of a double-array trie, the trie itself, and the
    null-terminated outputs. Each 32-bit trie unit is a transition or, if its top bit is set, an
    output offset. A transition is stored at the index given by its state id XOR its label.
    """
    if not character_map:
        return {}, False
    trie_size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", trie_size // 4, 4).tolist()
    outputs = character_map[4 + trie_size :]

    def get_target_id(index: int) -> int:
        return index ^ (units[index] >> 10 << (8 if units[index] & 0x200 else 0))

    states: dict[int, dict] = {get_target_id(0): {}}
    for index, unit in enumerate(units):
        if index and unit < 2**31:
            label, is_accepting = unit & 0xFF, unit & 0x100
            states.setdefault(index ^ label, {})[label] = next_state = (
                states.setdefault(get_target_id(index), {})
            )
            if is_accepting:
                begin = units[get_target_id(index)] - 2**31
                next_state[_OUTPUT_KEY] = outputs[begin : outputs.index(0, begin)]
    return states[get_target_id(0)], any(
        ord(" ") in next_state
        for state in states.values()
        for label, next_state in state.items()
        if label != _OUTPUT_KEY
    )
