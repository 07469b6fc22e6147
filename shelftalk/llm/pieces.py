"""SentencePiece encoding and decoding, with the same results as the sentencepiece library."""

import re
import struct
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelftalk.llm.backtracking import BacktrackingEncoder
from shelftalk.llm.piece_model import SPACE_MARK, PieceType, Piece, parse_model
from shelftalk.llm.workers import (
    WorkerSingleton,
    WordCache,
    expand_column,
    sanitize_utf8,
)

_WORD_CACHE_SIZE = 2**18
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePiece:
    """A tokenizer for the BPE model at ``model_path``. The driver reads the file and ships it to the executors.

    Encoding and decoding are row-wise with no shuffle, so duplicate rows and empty DataFrames need no special
    handling. All other columns are preserved unless their names collide with an output column.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        model = Path(model_path).read_bytes()
        self.n_pieces = len(parse_model(model).pieces)
        self._encoder = WorkerSingleton(spark, Encoder, model)
        self._decoder = WorkerSingleton(spark, Decoder, model)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with all its token ``ids``, without BOS or EOS. Null or empty text gives an empty array."""
        encoder = self._encoder
        sanitized = docs.withColumn("text", sanitize_utf8("text"))
        return expand_column(
            sanitized,
            "text",
            lambda batch: [encoder.get().encode(batch)],
            "ids array<int>",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace ``ids`` with the ``decoded`` text, preserving nulls. Out-of-vocabulary ids raise an error."""
        decoder = self._decoder
        return expand_column(
            encoded,
            "ids",
            lambda batch: [decoder.get().decode_all(batch)],
            "decoded string",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        encoder = self._encoder
        decoder = self._decoder
        sanitized = docs.withColumn("text", sanitize_utf8("text"))

        def encode_and_decode(batch: pa.Array) -> list[pa.Array]:
            ids = encoder.get().encode(batch)
            return [ids, decoder.get().decode_all(ids)]

        return expand_column(
            sanitized, "text", encode_and_decode, "ids array<int>, decoded string"
        )


class Encoder:
    """Encodes text into token ids, caching the results per word."""

    def __init__(self, model_bytes: bytes):
        model = parse_model(model_bytes)
        vocab = list(enumerate(model.pieces))
        self._prefix = " " if model.adds_space else ""
        self._ids = {
            piece.text: struct.pack("<i", i)
            for i, piece in vocab
            if piece.kind == PieceType.NORMAL
        }
        self._byte_ids = {
            _byte_value(piece): struct.pack("<i", i)
            for i, piece in vocab
            if piece.kind == PieceType.BYTE
        }
        self._splitter = BacktrackingEncoder(
            {
                text: score
                for text, score, kind in model.pieces
                if kind == PieceType.NORMAL
            }
        )
        self._may_cut = _build_split_table(self._ids)
        self._known = WordCache(
            lambda words: map(self._encode_word, words), _WORD_CACHE_SIZE
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Out-of-vocabulary characters fall back to their UTF-8 bytes."""
        normalized = [
            text and self._prefix + text.replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        packed = self._known.encode(_split_words(normalized, self._may_cut)).to_pylist()
        ids = np.frombuffer(b"".join(packed), "<i4")
        return pa.ListArray.from_arrays(
            (np.cumsum([0, *map(len, packed)]) // ids.itemsize).astype(np.int32), ids
        )

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            [
                self._ids.get(piece) or self._spell(piece)
                for piece in self._splitter.split(word)
            ]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


class Decoder:
    """Decodes token ids into text."""

    def __init__(self, model_bytes: bytes):
        model = parse_model(model_bytes)
        self._surfaces = np.array(
            [_surface_bytes(piece, model.unknown_surface) for piece in model.pieces],
            object,
        )
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        self._has_added_space = [
            model.adds_space and piece.text.startswith(" ") for piece in model.pieces
        ]

    def decode_all(self, rows: pa.ListArray) -> pa.Array:
        """Decode each row of token ids, preserving nulls."""
        return pa.array(
            [
                self.decode(row.values.to_numpy()) if row.is_valid else None
                for row in rows
            ],
            pa.string(),
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids``, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError(f"Ids must lie between 0 and {len(self._surfaces) - 1}.")
        is_control = self._is_control[ids]
        if is_control.all():
            return ""
        segments = np.split(self._surfaces[ids], np.flatnonzero(is_control))
        text = "".join(_decode_utf8(b"".join(segment.tolist())) for segment in segments)
        return text[1:] if self._has_added_space[ids[is_control.argmin()]] else text


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Flag byte pairs that never occur inside a piece or character. No merge crosses them, so splitting is safe."""
    can_split = np.ones((256, 256), bool)
    can_split[:, _CONTINUATION_BYTES] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split


def _split_words(texts: list[str], can_split: np.ndarray) -> pa.ListArray:
    """Pre-tokenize each text into segments that can be encoded independently, mostly words with leading spaces."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_starts = np.cumsum([0, *map(len, encoded)])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = can_split[data[:-1], data[1:]]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, text_starts).astype(np.int32), words
    )


def _byte_value(piece: Piece) -> int:
    """Parse the value of a byte piece such as ``<0x0A>``."""
    return int(piece.text[1:-1], 16)


def _surface_bytes(piece: Piece, unknown_surface: bytes) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([_byte_value(piece)])
    return {PieceType.CONTROL: b"", PieceType.UNKNOWN: unknown_surface}.get(
        piece.kind, piece.text.encode()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
