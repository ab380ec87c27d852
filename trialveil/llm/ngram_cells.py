"""Count the n-grams of a corpus into bounded-size partitions called *cells*.

N-grams are pre-aggregated per block of text and partitioned by their second-to-last word, so a
context and its parents are usually co-located. Hot words are spread over several cells to limit skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum, auto

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from trialveil.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIER_1,
    lengths_to_offsets,
    run_offsets,
)
from trialveil.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageGroups,
    compress_arrays,
    shuffle_messages,
    build_messages,
    unpack_messages,
)
from trialveil.llm.restaurants import NgramPartition, gram_keys
from trialveil.llm.staging import staged
from trialveil.llm.texts import (
    CACHED_SLICE_BYTES,
    RaggedArray,
    split_batches,
    word_hashes,
)

# Sentinel hashes for start-of-text padding and the end-of-text token.
START, END = GOLDEN_RATIO_64, MIX_MULTIPLIER_1

MIN_CELLS = 8
CELLS_PER_SHARD = 2
CELLS_PER_TASK = 7

# Layout planning: approximate sample size per cell, and maximum stride between sampled tokens.
SAMPLES_PER_CELL = 1 << 12
MAX_STRIDE = 16

# A context gets an extra cell for each multiple of this fraction of a cell's tokens that it holds.
HOT_WORD_FRACTION = 1 / 8
MAX_HOT_WORDS = 1 << 20

COUNTING_BLOCK_BYTES = 6 << 20

HALF_BITS = np.uint64(32)


class MessageKind(IntEnum):
    """Message payload types, in the order that handlers receive them."""

    GRAMS = auto()
    FIXED_CELL = auto()
    FIXED_TOTALS = auto()
    FREE_CELL = auto()
    SEATING = auto()
    FREE_TOTALS = auto()
    REPORTS = auto()
    SHARD_TOTALS = auto()
    SLOTS = auto()
    ROOT = auto()
    QUESTIONS = auto()
    DOCUMENTS = auto()
    SUMS = auto()


@dataclass(frozen=True)
class CellLayout:
    """N-gram partitioning scheme. ``spread`` maps a context word's low bits to its number of cells."""

    n_cells: int
    n_tasks: int
    spread: Broadcast

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_cells / CELLS_PER_SHARD)

    def cells(self, ngrams: np.ndarray) -> np.ndarray:
        spread_table = self.spread.value
        spread = spread_table.take(
            ngrams[:, -2].view(np.int64) & (len(spread_table) - 1)
        )
        cells = _scale_to_range(
            ngrams[:, -2], np.uint64(self.n_cells)
        ) + _scale_to_range(ngrams[:, -1], spread)
        return cells - (cells >= self.n_cells) * self.n_cells

    def shards(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard that aggregates each key's totals. The mapping preserves key order."""
        return _scale_to_range(keys, np.uint64(self.n_shards))


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of word hashes for the n-gram ending at each token, and each text's token count."""
    tokens = word_hashes(texts).with_end(END)
    columns = np.empty((order, len(tokens.values)), np.uint64)
    columns[-1] = tokens.values
    for column in reversed(range(order - 1)):
        columns[column, 1:] = columns[column + 1, :-1]
        columns[column, tokens.offsets[:-1]] = START
    return columns.T, tokens.lengths


def plan_layout(texts: DataFrame, cell_tokens: int) -> CellLayout:
    """Plan the cell layout from a sample of tokens. Sampling only affects how n-grams are partitioned."""
    tokens_per_sample = max(cell_tokens // SAMPLES_PER_CELL, 1)
    stride = min(tokens_per_sample, MAX_STRIDE)

    def sample_context_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            context_words = (
                word_hashes(batch["text"]).with_end(START).values.view(np.int64)
            )
            yield pa.record_batch({"word": context_words[::stride]})

    sampled = texts.select("text").sample(stride / tokens_per_sample, seed=0)
    counts = (
        sampled.mapInArrow(sample_context_words, "word long").rollup("word").count()
    )
    samples_per_cell = cell_tokens / tokens_per_sample
    total_and_hot_words = counts.filter(
        col("word").isNull() | (col("count") > samples_per_cell * HOT_WORD_FRACTION)
    )
    top_counts = (
        total_and_hot_words.orderBy(desc("count"), "word")
        .limit(MAX_HOT_WORDS + 1)
        .toArrow()
    )
    total, hot_word_counts = np.split(top_counts["count"].to_numpy(), [1])
    n_cells = max(math.ceil(total.sum() / samples_per_cell), MIN_CELLS)

    spread = np.ones(4 << len(hot_word_counts).bit_length(), np.uint32)
    cells_per_word = np.minimum(
        np.ceil(hot_word_counts / samples_per_cell / HOT_WORD_FRACTION), n_cells
    ).astype(np.uint32)
    np.maximum.at(
        spread, top_counts["word"][1:].to_numpy() & (len(spread) - 1), cells_per_word
    )
    sc = texts.sparkSession.sparkContext
    n_tasks = max(n_cells // CELLS_PER_TASK, min(n_cells, sc.defaultParallelism))
    return CellLayout(n_cells, n_tasks, sc.broadcast(spread))


def count_ngrams_by_cell(
    documents: DataFrame, layout: CellLayout, order: int
) -> DataFrame:
    """Count n-grams and return two messages per cell.

    In Chinese restaurant process terms, one holds the dishes with fixed seating and the other
    those whose seating is free to vary.

    ``documents`` must have ``text`` and ``is_training``. Held-out n-grams are included with a count
    of 0. Each message's ``figures`` holds a single value: the token count of its whole cell.
    """
    ngram_count_dtype = np.dtype([("words", "u8", order), ("count", "i4")])

    def extract_keyed_ngrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ngrams, lengths = extract_ngrams(chunk["text"], order)
        is_training = np.repeat(
            chunk["is_training"].to_numpy(zero_copy_only=False), lengths
        )
        return ngrams.T, layout.cells(ngrams), gram_keys(ngrams), is_training

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, COUNTING_BLOCK_BYTES):
            columns = zip(
                *map(extract_keyed_ngrams, split_batches([block], CACHED_SLICE_BYTES))
            )
            ngrams, cells, keys, is_training = (
                np.concatenate(chunks, axis=-1) for chunks in columns
            )
            sort_order = _approximate_argsort(cells, keys)
            group_offsets = run_offsets(keys.take(sort_order))
            first_idx = sort_order.take(group_offsets[:-1])

            ngram_counts = np.empty(len(first_idx), ngram_count_dtype)
            ngram_counts["words"] = ngrams.take(first_idx, axis=1).T
            ngram_counts["count"] = np.diff(
                lengths_to_offsets(is_training.take(sort_order)).take(group_offsets)
            )
            counts_by_cell = RaggedArray(
                ngram_counts, run_offsets(cells.take(first_idx))
            )
            targets = cells[first_idx[counts_by_cell.offsets[:-1]]]
            n_tokens = np.diff(group_offsets[counts_by_cell.offsets])
            yield build_messages(
                counts_by_cell,
                target=targets,
                kind=MessageKind.GRAMS,
                figures=n_tokens[:, None],
            )

    def build_cell(cell_id: int, messages: MessageGroups) -> Iterator[pa.RecordBatch]:
        batches = list(next(messages)[1])
        n_tokens = np.array(
            [[sum(batch["figures"].flatten().sum().as_py() for batch in batches)]]
        )
        ngram_counts = unpack_messages(batches, ngram_count_dtype)[0].values
        batches.clear()
        fixed_and_free = NgramPartition.of_grams(
            ngram_counts["words"], ngram_counts["count"]
        ).split()
        for kind, cell in zip(
            (MessageKind.FIXED_CELL, MessageKind.FREE_CELL), fixed_and_free
        ):
            yield build_messages(
                compress_arrays(cell.to_arrays()),
                target=cell_id,
                kind=kind,
                figures=n_tokens,
            )

    partial_counts = documents.select("text", "is_training").mapInArrow(
        count_per_block, MESSAGE_SCHEMA
    )
    return staged(shuffle_messages(partial_counts, layout.n_tasks, build_cell))


def _scale_to_range(hashes: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Map hashes uniformly to ``[0, limit)``, preserving their order."""
    return ((hashes >> HALF_BITS) * limit >> HALF_BITS).view(np.int64)


def _approximate_argsort(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Argsort by cell, then by as many key bits as fit in one integer with the cell and row index.

    Equal keys are almost always adjacent. Any that are not are merged later within their cell.
    """
    n_cell_bits = int(cells.max()).bit_length() + 1
    n_position_bits = len(keys).bit_length()
    packed = (keys >> np.uint64(n_cell_bits + n_position_bits)).view(
        np.int64
    ) << n_position_bits
    packed |= cells << (64 - n_cell_bits)
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << n_position_bits) - 1)
