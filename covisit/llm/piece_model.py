"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its normalisation settings.

    `ids` and `scores` are keyed by piece, `byte_ids` is indexed by byte value, and `surfaces` holds
    the decoded bytes for each id. Without byte fallback, every byte maps to `unknown_id`. The last
    three fields configure the normaliser.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    is_bpe: bool
    character_map: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a `.model` file from local disk. Executors do not need access to the file."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialised BPE or unigram model.

        Raises `ValueError` if the model uses an unsupported feature that affects encoding or decoding.
        """
        fields = list(_parse_protobuf_fields(content))
        trainer, normaliser, denormaliser = (
            dict(
                _parse_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        pieces = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        unsupported = {
            "a type other than BPE or unigram": trainer.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "no piece for unknown text": _UNKNOWN not in kinds,
            "pieces for only some bytes": kinds.count(_BYTE) not in (0, 256),
            "user-defined or unused pieces": not set(kinds)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "a character map for decoding": denormaliser.get(_CHARACTER_MAP),
            "spaces that do not open a piece": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"cannot use a model with {' and '.join(reasons)}")

        unknown_id = kinds.index(_UNKNOWN)
        ids = {}
        scores = {}
        byte_ids = [unknown_id] * 256
        surfaces = [b""] * len(pieces)
        for piece_id, (piece, kind) in enumerate(zip(pieces, kinds)):
            text = piece[_TEXT].decode()
            if kind == _NORMAL:
                ids[text], scores[text] = (
                    piece_id,
                    struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
                )
                surfaces[piece_id] = text.replace(SPACE_MARK, " ").encode()
            elif kind == _BYTE:
                byte = int(text.strip("<>"), 16)
                byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
            elif kind == _UNKNOWN:
                surfaces[piece_id] = trainer.get(
                    _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
                )
        return cls(
            ids,
            scores,
            byte_ids,
            unknown_id,
            surfaces,
            is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
