"""Parser for SentencePiece BPE model files."""

import struct
from collections.abc import Iterator
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

SPACE_MARK = "▁"

# Field numbers and values from the published SentencePiece protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_MODEL_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_TYPE = 3
_TRAINER_SPACE_AS_SUFFIX = 24
_TRAINER_BYTE_FALLBACK = 35
_TRAINER_UNKNOWN_SURFACE = 44
_NORMALIZER_RULES = 2
_NORMALIZER_ADDS_SPACE = 3
_NORMALIZER_TRIMS_SPACES = 4
_NORMALIZER_MARKS_SPACES = 5
_BPE_MODEL_TYPE = 2
_VARINT = 0
_FIXED_64 = 1
_LENGTH_PREFIXED = 2
_FIXED_32 = 5


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its text uses plain spaces, and merges with a higher score take priority."""

    text: str
    score: float
    kind: PieceType


class PieceModel(NamedTuple):
    """A parsed model: pieces in id order, whether to prepend a space, and the unknown token's surface form."""

    pieces: list[Piece]
    adds_space: bool
    unknown_surface: bytes


def parse_model(data: bytes) -> PieceModel:
    """Parse a serialized model, raising ``ValueError`` for settings the encoder cannot reproduce exactly."""
    fields = list(_fields(data))
    sections = (
        dict(fields).get(number, b"")
        for number in (_MODEL_TRAINER, _MODEL_NORMALIZER, _MODEL_DENORMALIZER)
    )
    trainer, normalizer, denormalizer = (dict(_fields(section)) for section in sections)
    pieces = [
        _parse_piece(dict(_fields(value)))
        for number, value in fields
        if number == _MODEL_PIECE
    ]
    checks = {
        "is not of the merge type": trainer.get(_TRAINER_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_TRAINER_BYTE_FALLBACK),
        "puts spaces behind words": trainer.get(_TRAINER_SPACE_AS_SUFFIX),
        "rewrites characters": normalizer.get(_NORMALIZER_RULES)
        or denormalizer.get(_NORMALIZER_RULES),
        "trims spaces": normalizer.get(_NORMALIZER_TRIMS_SPACES, True),
        "does not mark spaces": not normalizer.get(_NORMALIZER_MARKS_SPACES, True),
        "has user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"This model is not supported: it {', '.join(errors)}.")
    unknown_surface = trainer.get(_TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode())
    return PieceModel(
        pieces, bool(normalizer.get(_NORMALIZER_ADDS_SPACE, True)), unknown_surface
    )


def _parse_piece(fields: dict) -> Piece:
    [score] = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    text = fields[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
    return Piece(text, score, PieceType(fields.get(_PIECE_KIND, PieceType.NORMAL)))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield number, _read_varint(stream)
        elif wire_type == _LENGTH_PREFIXED:
            yield number, stream.read(_read_varint(stream))
        elif wire_type in (_FIXED_32, _FIXED_64):
            yield number, stream.read(4 if wire_type == _FIXED_32 else 8)
        else:
            raise ValueError("This is not a SentencePiece model.")


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise ValueError("The model file is cut off.")
