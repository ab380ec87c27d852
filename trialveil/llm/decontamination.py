"""Detect benchmark contamination in training documents by winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window.
Two texts that share a window select the same k-gram in it, so joining on fingerprint and extending
each match word by word finds every shared window. See Schleimer, Wilkerson and Aiken, "Winnowing:
local algorithms for document fingerprinting" (2003).

The corpus is scanned once and its text is never shuffled. Each task prefilters fingerprints with a
fixed-size broadcast bitmap, so only those that may occur in the benchmark reach the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from trialveil.errors import ConfigurationError
from trialveil.llm.arrays import run_offsets
from trialveil.llm.staging import DIGEST_COLUMNS, digest, staged
from trialveil.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    RaggedArray,
    rolling_hashes,
    split_batches,
    window_starts,
    word_hashes,
)

# The benchmark fingerprint bitmap has 2**26 bits (8 MB), regardless of benchmark size.
FILTER_BITS = 26

# Padding for positions outside a text. The values differ so that padding never matches.
BEYOND_DOCUMENT, BEYOND_ITEM = 0, 1

SEED_SCHEMA = "fingerprint long, width int, position int, context array<long>"


@dataclass(frozen=True)
class Winnower:
    """Selects ``gram``-word fingerprints so that every run of ``window`` words contains one."""

    window: int
    gram: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its fingerprint."""
        return self.window - self.gram

    def fingerprints(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of each window's minimum k-gram hash, rightmost on ties."""
        hashes = rolling_hashes(words.values, self.gram)
        n_windows = max(len(hashes) - self.reach, 0)
        min_hashes = hashes[:n_windows].copy()
        min_offsets = np.zeros(n_windows, np.int32)
        for shift in range(1, self.reach + 1):
            candidates = hashes[shift : shift + n_windows]
            np.maximum(
                min_offsets,
                (candidates <= min_hashes) * np.int32(shift),
                out=min_offsets,
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        starts = window_starts(words, self.window).values
        min_positions = starts + min_offsets[starts]
        positions = min_positions[run_offsets(min_positions)[:-1]]
        return positions, hashes[positions]

    def seeds(
        self,
        words: RaggedArray,
        candidates: Sequence[tuple[np.ndarray, np.ndarray, int]],
        pad_value: int,
    ) -> pa.Array:
        """Build each text's seeds from (positions, hashes, window width), adding context words."""
        positions = np.concatenate([positions for positions, _, _ in candidates])
        order = np.argsort(positions, kind="stable")
        positions = positions[order]
        hashes = np.concatenate([hashes for _, hashes, _ in candidates])[order]
        widths = np.concatenate(
            [np.full(len(starts), width, np.int32) for starts, _, width in candidates]
        )

        text_idx = np.searchsorted(words.offsets, positions, "right") - 1
        text_starts = words.offsets[text_idx, None]
        text_ends = words.offsets[text_idx + 1, None]
        context_idx = positions[:, None] + np.arange(-self.reach, self.window)
        in_bounds = (context_idx >= text_starts) & (context_idx < text_ends)
        context = np.where(
            in_bounds,
            words.values.view(np.int64).take(context_idx, mode="clip"),
            pad_value,
        )
        fields = {
            "fingerprint": hashes.view(np.int64),
            "width": widths[order],
            "position": (positions - text_starts[:, 0]).astype(np.int32),
            "context": RaggedArray.of_matrix(context).to_lists(),
        }
        seeds = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, words.offsets), seeds
        )


def find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find overlaps of documents (``doc_id``, ``text``) with benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window`` consecutive words of an item, or all words of a shorter item. Returns per row:

    - ``doc_id`` and ``n_words``;
    - ``n_hit``: the number of words covered by any matching window;
    - ``spans``: those words as disjoint, zero-based ``[start, stop)`` ranges;
    - ``item_ids``: the items with a matching window, in ascending order.

    Null and empty texts have no words, and long texts are never truncated. Duplicate documents and
    those with a null id each get their own row. Items that share an id count once, and an item with
    a null id contributes matches but is not listed. Other columns are ignored, and an empty
    benchmark produces no matches.
    """
    return _compute_overlaps(documents_df, benchmark_df, window, gram).drop(
        *DIGEST_COLUMNS
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop documents in which :func:`find_overlaps` finds a match, preserving all columns."""
    overlaps_df = _compute_overlaps(documents_df, benchmark_df, window, gram)
    contaminated_df = staged(
        overlaps_df.filter(col("n_hit") > 0)
        .select("doc_id", *DIGEST_COLUMNS)
        .distinct()
    )
    same_text = [
        expr == contaminated_df[name]
        for expr, name in zip(digest(documents_df["text"]), DIGEST_COLUMNS)
    ]
    same_id = documents_df["doc_id"].eqNullSafe(contaminated_df["doc_id"])
    return documents_df.join(contaminated_df, [same_id, *same_text], "left_anti")


def _compute_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int, gram: int
) -> DataFrame:
    if not 1 <= gram <= window:
        raise ConfigurationError(
            "a fingerprint must have between one word and a whole window"
        )
    winnower = Winnower(window, gram)
    item_seeds_df = staged(_item_seeds(benchmark_df, winnower))
    doc_seeds_df = staged(_document_seeds(documents_df, item_seeds_df, winnower))

    seed_matches_df = doc_seeds_df.select("row", inline("seeds")).join(
        item_seeds_df, ["fingerprint", "width"]
    )
    item_spans_df = _extend_matches(seed_matches_df, winnower).distinct()
    overlaps_df = item_spans_df.groupBy("row").agg(
        _merge_spans(collect_set(struct("start", "stop"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    spans, item_ids = (
        coalesce(name, array().cast(overlaps_df.schema[name].dataType)).alias(name)
        for name in ("spans", "item_ids")
    )
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return doc_seeds_df.join(overlaps_df, "row", "left").select(
        "doc_id", *DIGEST_COLUMNS, "n_words", n_hit.alias("n_hit"), spans, item_ids
    )


def _item_seeds(benchmark_df: DataFrame, winnower: Winnower) -> DataFrame:
    """Fingerprint the benchmark items. An item shorter than a window is hashed in full."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = word_hashes(batch["text"], PUNCTUATION_SPLIT_TABLE)
            candidates = [(*winnower.fingerprints(words), winnower.window)]
            for width in range(1, winnower.window):
                starts = words.offsets[:-1][words.lengths == width]
                candidates.append(
                    (starts, rolling_hashes(words.values, width)[starts], width)
                )
            seeds = winnower.seeds(words, candidates, BEYOND_ITEM)
            yield pa.record_batch({"item_id": batch["item_id"], "seeds": seeds})

    schema = f"{benchmark_df.select('item_id').schema.toDDL()}, seeds array<struct<{SEED_SCHEMA}>>"
    fingerprinted_df = benchmark_df.select("item_id", "text").mapInArrow(
        extract_seeds, schema
    )
    seeds_df = fingerprinted_df.select("item_id", inline("seeds")).drop("position")
    return seeds_df.withColumnRenamed("context", "item_context").distinct()


def _document_seeds(
    documents_df: DataFrame, item_seeds_df: DataFrame, winnower: Winnower
) -> DataFrame:
    """Return each document's word count and the fingerprints that pass the bitmap filter."""
    short_widths_df = (
        item_seeds_df.select("width").filter(col("width") < winnower.window).distinct()
    )
    short_widths = [width for (width,) in short_widths_df.collect()]
    bitmap = documents_df.sparkSession.sparkContext.broadcast(
        _build_bitmap(item_seeds_df)
    )

    def probe_bitmap(hashes: np.ndarray) -> np.ndarray:
        cells = bitmap.value[(hashes >> np.uint64(64 - FILTER_BITS + 6)).view(np.int64)]
        return np.flatnonzero((cells >> (hashes & np.uint64(63))) & np.uint64(1))

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = word_hashes(batch["text"], PUNCTUATION_SPLIT_TABLE)
            positions, hashes = winnower.fingerprints(words)
            hit_idx = probe_bitmap(hashes)
            candidates = [(positions[hit_idx], hashes[hit_idx], winnower.window)]
            for width in short_widths:
                hashes = rolling_hashes(words.values, width)
                hit_idx = probe_bitmap(hashes)
                candidates.append((hit_idx, hashes[hit_idx], width))
            output_batch = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.lengths)
            )
            yield output_batch.append_column(
                "seeds", winnower.seeds(words, candidates, BEYOND_DOCUMENT)
            )

    keyed_df = documents_df.select("doc_id", *digest(col("text")), "text")
    schema = f"{keyed_df.drop('text').schema.toDDL()}, n_words long, seeds array<struct<{SEED_SCHEMA}>>"
    return keyed_df.mapInArrow(extract_seeds, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _build_bitmap(item_seeds_df: DataFrame) -> np.ndarray:
    """Build the fingerprint bitmap. High bits select a 64-bit cell, and low bits a bit within it."""
    cell = shiftrightunsigned("fingerprint", 64 - FILTER_BITS + 6).alias("cell")
    bits = bit_or(F.expr("shiftleft(1L, cast(fingerprint & 63 AS int))")).alias("bits")
    nonzero_cells = item_seeds_df.groupBy(cell).agg(bits).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _extend_matches(seed_matches_df: DataFrame, winnower: Winnower) -> DataFrame:
    """Extend seed matches in both directions while words match, keeping those that span a window."""

    def match_length(indices: range) -> Column:
        mismatches = [
            col("context")[index] != col("item_context")[index] for index in indices
        ]
        counts = [
            when(is_mismatch, count) for count, is_mismatch in enumerate(mismatches)
        ]
        return coalesce(*counts, lit(len(counts)))

    reach = winnower.reach
    is_whole_item = col("width") < winnower.window
    backward_length = when(is_whole_item, 0).otherwise(
        match_length(range(reach - 1, -1, -1))
    )
    forward_length = match_length(range(reach, reach + winnower.window))
    position = col("position")
    spans_df = seed_matches_df.withColumns(
        {"start": position - backward_length, "stop": position + forward_length}
    )
    covers_window = col("stop") - col("start") >= col("width")
    return spans_df.filter(covers_window).select("row", "item_id", "start", "stop")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    Starts and stops are sorted independently; a gap occurs where a start exceeds the previous stop.
    """

    def merge_bounds(bounds: Column) -> Column:
        starts, stops = bounds.starts, bounds.stops
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: stop < coalesce(get(starts, i + 1), stop + 1)
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda a, b: struct(a.alias("start"), b.alias("stop")),
        )

    bounds = struct(
        *(sort_array(spans[field]).alias(f"{field}s") for field in ("start", "stop"))
    )
    return transform(array(bounds), merge_bounds)[0]
