"""Token file format: compressed blocks of token IDs, with an index for random access by token or document.

    blocks    the concatenated token IDs of all documents, as patched frame-of-reference (PFOR) blocks
    index     the byte offset of each block, plus the end offset of the last block
              the token offset of each document, plus the end offset of the last document
              the document IDs, followed by a null mask with one byte per document (1 if the ID is null)
    footer    the block count, the document count, and the eight magic bytes "TOKPFOR1"

Offsets, IDs and counts in the index and footer are little-endian int64 values.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np

from shelftalk.llm import pfor

ID_BYTES = 4
_MAGIC = b"TOKPFOR1"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_BUFFER_BYTES = 2**11 * pfor.BLOCK_SIZE * ID_BYTES


class TokenFileWriter:
    """Appends documents to a stream, keeping only the index and a 1 MB buffer of token IDs in memory."""

    def __init__(self, stream: BinaryIO, percentile: float = pfor.PERCENTILE):
        self._stream = stream
        self._percentile = percentile
        self._pending = bytearray()
        self._block_sizes = [np.zeros(1, np.int64)]
        self._doc_starts = array("q", [0])
        self._doc_ids = array("q")
        self._lacks_id = bytearray()

    @property
    def n_tokens(self) -> int:
        """The number of tokens added so far."""
        return self._doc_starts[-1]

    @property
    def n_docs(self) -> int:
        """The number of documents added so far."""
        return len(self._doc_ids)

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        """Append a document whose token IDs are packed as little-endian uint32 values."""
        self._doc_ids.append(doc_id or 0)
        self._lacks_id.append(doc_id is None)
        self._doc_starts.append(self.n_tokens + len(token_ids) // ID_BYTES)
        self._pending += token_ids
        while len(self._pending) >= _BUFFER_BYTES:
            self._write_blocks()

    def finish(self) -> None:
        """Flush the remaining blocks, then write the index and footer."""
        self._write_blocks()
        block_starts = np.cumsum(np.concatenate(self._block_sizes))
        for section in (block_starts, self._doc_starts, self._doc_ids):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        self._stream.write(
            bytes(self._lacks_id)
            + struct.pack(_FOOTER_FORMAT, len(block_starts) - 1, self.n_docs, _MAGIC)
        )

    def _write_blocks(self) -> None:
        data, block_sizes = pfor.encode(
            np.frombuffer(self._pending[:_BUFFER_BYTES], "<u4"), self._percentile
        )
        del self._pending[:_BUFFER_BYTES]
        self._stream.write(data.tobytes())
        self._block_sizes.append(block_sizes)


class TokenFileReader:
    """Random-access token file reader. Document ``i`` spans the token range ``[doc_starts[i], doc_starts[i + 1])``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(0, 2)
        footer_start = file.tell() - _FOOTER_BYTES
        if footer_start < 0 or not (
            footer := self._read(footer_start, _FOOTER_BYTES)
        ).endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        n_blocks, n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        n_entries = (n_blocks + 1) + (n_docs + 1) + n_docs
        index_bytes = 8 * n_entries + n_docs
        index = self._read(footer_start - index_bytes, index_bytes)
        entries = np.frombuffer(index, "<i8", n_entries)
        self._block_starts, self.doc_starts, doc_ids = np.split(
            entries, [n_blocks + 1, n_entries - n_docs]
        )
        self.doc_ids = np.ma.array(
            doc_ids, mask=np.frombuffer(index[8 * n_entries :], bool)
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at offsets ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.doc_starts[-1]:
            raise IndexError(
                f"The file has the tokens 0 to {self.doc_starts[-1]}, not {start} to {stop}."
            )
        first_block, offset = divmod(start, pfor.BLOCK_SIZE)
        block_starts = self._block_starts[first_block : -(-stop // pfor.BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._read(block_starts[0], block_starts[-1] - block_starts[0]), np.uint8
        )
        return pfor.decode(data, block_starts[:-1] - block_starts[0])[
            offset : offset + stop - start
        ]

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(length))
