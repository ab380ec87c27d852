"""Vectorized word tokenization and n-gram hashing for use inside Arrow tasks.

Texts stay in a single UTF-8 buffer and words are represented as 64-bit hashes, which avoids
allocating a Python object per word. Batches are processed in slices, so task memory is bounded by
the size of a slice or of the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trialveil.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)

SLICE_BYTES = 1 << 20

# Small enough that a slice's hashes stay in the CPU cache across multiple passes.
CACHED_SLICE_BYTES = 1 << 18

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64

SPACE = ord(" ")


def build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_SPLIT_TABLE = build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences, one per text. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return owners(self.lengths)

    @classmethod
    def of_one(cls, values: np.ndarray) -> RaggedArray:
        return cls(values, np.array([0, len(values)]))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> RaggedArray:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def to_matrix(self) -> np.ndarray:
        """Convert to a 2D array. Requires at least one row and equal row lengths."""
        return self.values.reshape(len(self), -1)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_column(self, packed: bool) -> pa.Array:
        """Convert to a Spark-compatible array column, or to a binary column if ``packed``."""
        return self.to_binary().cast(pa.binary()) if packed else self.to_lists()

    def to_binary(self) -> pa.Array:
        """Return a zero-copy binary array holding the bytes of each sequence."""
        item_size = self.values.itemsize
        byte_offsets = self.offsets if item_size == 1 else self.offsets * item_size
        buffers = map(pa.py_buffer, (byte_offsets, self.values.view(np.uint8)))
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def slice(self, row_slice: slice) -> RaggedArray:
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def with_end(self, terminator: int) -> RaggedArray:
        """Return a copy with ``terminator`` appended to each sequence."""
        values = np.insert(self.values, self.offsets[1:], terminator)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def take(self, indices: np.ndarray) -> RaggedArray:
        return ragged_from_strings(self.to_binary().take(indices)).view(
            self.values.dtype
        )

    def view(self, dtype: np.dtype | str) -> RaggedArray:
        """Reinterpret byte sequences as sequences of ``dtype``."""
        return RaggedArray(
            self.values.view(dtype), self.offsets // np.dtype(dtype).itemsize
        )


def concat_ragged(arrays: Sequence[RaggedArray], dtype: type) -> RaggedArray:
    """Concatenate the rows of zero or more ragged arrays."""
    values = np.concatenate(
        [np.zeros(0, dtype), *(array.values for array in arrays)], dtype=dtype
    )
    lengths = np.concatenate(
        [np.zeros(0, np.int64), *(array.lengths for array in arrays)]
    )
    return RaggedArray(values, lengths_to_offsets(lengths))


def ragged_from_strings(texts: pa.Array) -> RaggedArray:
    """Convert a string or binary column to a ragged byte array, treating nulls as empty."""
    binary = texts.cast(pa.large_binary())
    if binary.null_count:
        binary = binary.fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def ragged_from_lists(lists: pa.Array) -> RaggedArray:
    """Convert a numeric list column to a ragged array, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return RaggedArray(
        lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    A row that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], max_bytes)
        )


def translate_bytes(raw: RaggedArray, table: bytes) -> RaggedArray:
    """Map each byte through a translation table."""
    return RaggedArray(
        np.frombuffer(raw.values.tobytes().translate(table), np.uint8), raw.offsets
    )


def spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of true values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return starts, np.flatnonzero(mask > continues_run[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (u64_view[positions] << excess_bits)
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            starts[span_idx] + offsets, lengths[span_idx] - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
    return hashes


def word_hashes(texts: pa.Array, table: bytes = WHITESPACE_SPLIT_TABLE) -> RaggedArray:
    """Hash every word in each text. ``table`` comes from :func:`build_translation_table`."""
    normalized = translate_bytes(ragged_from_strings(texts), table)
    starts, lengths = spans(normalized.values != SPACE, normalized.offsets)
    hashes = hash_spans(normalized.values, starts, lengths)
    return RaggedArray(hashes, np.searchsorted(starts, normalized.offsets))


def window_starts(sequences: RaggedArray, width: int) -> RaggedArray:
    """Return the start index in ``sequences.values`` of each sliding window of size ``width``.

    Windows do not cross sequence boundaries.
    """
    counts = np.maximum(sequences.lengths - width + 1, 0)
    return RaggedArray(
        concat_ranges(sequences.offsets[:-1], counts), lengths_to_offsets(counts)
    )


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, ignoring text boundaries."""
    n_windows = max(len(words) - width + 1, 0)
    hashes = words[:n_windows].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += words[shift : shift + n_windows]
    return mix64(hashes)


def ngram_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every n-gram of ``width`` words within each text."""
    starts = window_starts(words, width)
    return RaggedArray(
        rolling_hashes(words.values, width)[starts.values], starts.offsets
    )


def pad_sequences(
    words: RaggedArray, before: int, after: np.ndarray | int, filler: int
) -> RaggedArray:
    """Pad each sequence with ``before`` leading and ``after`` trailing copies of ``filler``."""
    offsets = lengths_to_offsets(words.lengths + before + after)
    values = np.full(offsets[-1], filler, words.values.dtype)
    values[concat_ranges(offsets[:-1] + before, words.lengths)] = words.values
    return RaggedArray(values, offsets)
