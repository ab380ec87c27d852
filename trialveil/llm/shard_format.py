"""Token shard file format: grammar-compressed token ids with random access.

A shard is a sequence of blocks, each with its own grammar, followed by an index::

    block   left, right and expansion length of each rule; the symbols; the token offset of
            every 64th symbol
    index   per document: id, id validity flag and end token offset; per block: end byte offset,
            end token offset and number of terminals
    trailer the byte offset of the index as 8 little-endian bytes, then ``MAGIC``

Every array is prefixed with its length (8 bytes) and bit width (1 byte), and is stored without
further padding. Blocks are split by token count, so a document may span multiple blocks.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from trialveil.llm.arrays import lengths_to_offsets
from trialveil.llm.grammar import Grammar, compress
from trialveil.llm.texts import RaggedArray

MAGIC = b"REPAIR01"
BLOCK_TOKENS = 1 << 20
SYMBOLS_PER_INDEX_ENTRY = 64

ARRAY_HEADER = "<QB"
TRAILER = "<Q8s"


class ShardWriter:
    """Writes documents to a stream, buffering at most one block of token ids between calls."""

    def __init__(self, stream: BinaryIO, block_tokens: int = BLOCK_TOKENS):
        self.n_documents = self.n_tokens = self.n_rules = self.n_symbols = 0
        self._stream = stream
        self._block_tokens = block_tokens
        self._waiting = np.zeros(0, np.int32)
        self._doc_ids = [pa.array([], pa.int64())]
        self._doc_ends = [np.zeros(0, np.int64)]
        self._blocks: list[tuple[int, int, int]] = []

    def add(self, doc_ids: pa.Array, token_ids: RaggedArray) -> None:
        self._doc_ids.append(doc_ids)
        self._doc_ends.append(self.n_tokens + token_ids.offsets[1:])
        self.n_documents += len(token_ids)
        self.n_tokens += len(token_ids.values)
        self._waiting = np.concatenate([self._waiting, token_ids.values])
        while len(self._waiting) >= self._block_tokens:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        index_position = self._stream.tell()
        doc_ids = pa.concat_arrays(self._doc_ids)
        _write_arrays(
            self._stream,
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            np.concatenate(self._doc_ends),
            *np.array(self._blocks, np.int64).reshape(-1, 3).T,
        )
        self._stream.write(struct.pack(TRAILER, index_position, MAGIC))

    def _write_block(self) -> None:
        token_ids, self._waiting = np.split(self._waiting, [self._block_tokens])
        grammar, symbols = compress(token_ids)
        offsets = lengths_to_offsets(grammar.lengths_of(symbols))[
            :-1:SYMBOLS_PER_INDEX_ENTRY
        ]
        _write_arrays(
            self._stream, grammar.left, grammar.right, grammar.lengths, symbols, offsets
        )
        n_written = self.n_tokens - len(self._waiting)
        self._blocks.append((self._stream.tell(), n_written, grammar.n_terminals))
        self.n_rules += len(grammar.left)
        self.n_symbols += len(symbols)


class ShardReader:
    """Reads token ranges from a seekable file. Raises ``ValueError`` if not a complete shard."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(max(file.seek(0, io.SEEK_END) - struct.calcsize(TRAILER), 0))
        trailer = file.read()
        if len(trailer) != struct.calcsize(TRAILER) or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        file.seek(struct.unpack(TRAILER, trailer)[0])
        doc_ids, has_id, *end_offsets, self._n_terminals = _read_arrays(file, 6)
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.doc_offsets, self._block_positions, self._block_offsets = (
            np.append(0, offsets) for offsets in end_offsets
        )

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.read(*self.doc_offsets[index : index + 2].tolist())

    def documents(self) -> Iterator[np.ndarray]:
        """Yield the token ids of each document in order, decompressing each block only once."""
        block_ranges = zip(
            self._block_offsets.tolist(), self._block_offsets[1:].tolist()
        )
        buffer = np.zeros(0, np.uint32)
        for length in np.diff(self.doc_offsets).tolist():
            while len(buffer) < length:
                buffer = np.concatenate([buffer, self.read(*next(block_ranges))])
            yield buffer[:length]
            buffer = buffer[length:]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)`` from the start of the shard."""
        if not 0 <= start <= stop <= self._block_offsets[-1]:
            raise IndexError(f"ids {start} to {stop} are not in this shard")
        chunks = [np.zeros(0, np.uint32)]
        while start < stop:
            block = int(np.searchsorted(self._block_offsets, start, "right")) - 1
            base, block_end = self._block_offsets[block : block + 2].tolist()
            chunks.append(
                self._read_block(block, start - base, min(stop, block_end) - base)
            )
            start = block_end
        return np.concatenate(chunks)

    def _read_block(self, block: int, start: int, stop: int) -> np.ndarray:
        self._file.seek(int(self._block_positions[block]))
        left, right, lengths, symbols, offsets = _read_arrays(self._file, 5)
        grammar = Grammar(int(self._n_terminals[block]), left, right, lengths)
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        symbol_slice = symbols[
            first * SYMBOLS_PER_INDEX_ENTRY : end * SYMBOLS_PER_INDEX_ENTRY
        ]
        return grammar.expand(
            symbol_slice, start - offsets[first], stop - offsets[first]
        )


def _write_arrays(stream: BinaryIO, *arrays: np.ndarray) -> None:
    """Write each array bit-packed: one plane per whole byte, then one plane per remaining bit."""
    for array in arrays:
        values = array.astype("<u8")
        n_bits = int(values.max(initial=0)).bit_length()
        planes = values.view(np.uint8).reshape(-1, 8).T[: (n_bits + 7) // 8].copy()
        stream.write(struct.pack(ARRAY_HEADER, len(values), n_bits))
        stream.write(planes[: n_bits // 8].tobytes())
        for bit in range(n_bits % 8):
            stream.write(np.packbits(planes[-1] & (1 << bit)).tobytes())


def _read_arrays(stream: BinaryIO, n_arrays: int) -> Iterator[np.ndarray]:
    for _ in range(n_arrays):
        length, n_bits = struct.unpack(
            ARRAY_HEADER, stream.read(struct.calcsize(ARRAY_HEADER))
        )
        value_bytes = np.zeros((length, 8), np.uint8)
        for plane in range(n_bits // 8):
            value_bytes[:, plane] = np.frombuffer(stream.read(length), np.uint8)
        for bit in range(n_bits % 8):
            packed = np.frombuffer(stream.read((length + 7) // 8), np.uint8)
            value_bytes[:, n_bits // 8] |= np.unpackbits(packed, count=length) << bit
        yield value_bytes.view("<i8").ravel()
