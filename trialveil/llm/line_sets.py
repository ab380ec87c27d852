"""Numpy word sets for lines, with the filtering and verification steps of their similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trialveil.llm.arrays import (
    distinct,
    mix64,
    factorize,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)
from trialveil.llm.texts import (
    SPACE,
    RaggedArray,
    ragged_from_strings,
    translate_bytes,
    hash_spans,
    slice_by_weight,
    spans,
    build_translation_table,
)

NON_WHITESPACE_TABLE = build_translation_table(b" \t\r\n")
PAIRS_PER_SLICE = 1 << 16

# Before the all-pairs pass, each entry is compared with this many nearest neighbours by set size.
N_NEIGHBORS = 2

# A prefix entry holds one of a line's rarest words. ``before`` is the preceding token, and
# ``rest`` is the number of words remaining in the set, including this one.
ENTRY_DTYPE = np.dtype(
    [
        *((name, "u4") for name in ("token", "before")),
        *((name, "i4") for name in ("line", "size", "rest")),
        ("bits", "u8", (2,)),
    ]
)

# A line's position in the corpus. Fields are listed in sort-key order.
POSITION_DTYPE = np.dtype(
    [("has_no_id", "?"), ("doc_id", "i8"), ("doc_hash", "i8"), ("number", "i4")]
)


def split_lines(
    texts: pa.Array,
) -> tuple[np.ndarray, RaggedArray, np.ndarray, np.ndarray]:
    """Return distinct word hashes and each non-blank line's word set, text index and line number."""
    raw = ragged_from_strings(_to_lowercase(texts))
    normalised = translate_bytes(raw, NON_WHITESPACE_TABLE).values
    starts, lengths = spans(normalised != SPACE, raw.offsets)
    vocabulary, word_ids = factorize(hash_spans(normalised, starts, lengths))

    newlines = np.flatnonzero(raw.values == ord("\n"))
    line_offsets = distinct(np.searchsorted(starts, np.append(newlines, raw.offsets)))
    line_starts = starts[line_offsets[:-1]]
    text_idx = np.searchsorted(raw.offsets, line_starts, "right") - 1
    line_numbers = np.searchsorted(newlines, line_starts) - np.searchsorted(
        newlines, raw.offsets[text_idx]
    )
    return (
        vocabulary,
        sorted_sets(RaggedArray(word_ids, line_offsets)),
        text_idx,
        line_numbers,
    )


def sorted_sets(lists: RaggedArray) -> RaggedArray:
    """Deduplicate each list of non-negative 32-bit integers and sort it in ascending order."""
    keys = distinct(lists.owners << 32 | lists.values)
    return RaggedArray(
        keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(lists) + 1) << 32)
    )


def hash_sets(vocabulary: np.ndarray, sets: RaggedArray) -> np.ndarray:
    """Return a row of two 64-bit hashes per set. Sets must be non-empty."""
    halves = (
        hashes.take(sets.values) for hashes in (mix64(vocabulary), mix64(~vocabulary))
    )
    return np.column_stack(
        [np.add.reduceat(half, sets.offsets[:-1]) for half in halves]
    )


def flag_duplicates(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the sets that also occur at an earlier position."""
    order = argsort_by_position(positions, *hashes.T)
    is_duplicate = np.zeros(len(positions), bool)
    is_duplicate[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]).all(axis=1)
    return is_duplicate


def argsort_by_position(positions: np.ndarray, *group_keys: np.ndarray) -> np.ndarray:
    return np.lexsort(
        [*(positions[name] for name in reversed(POSITION_DTYPE.names)), *group_keys]
    )


@dataclass(frozen=True)
class JaccardMatcher:
    """Match sets with a Jaccard similarity of at least ``p / q``, using exact integer arithmetic."""

    p: int
    q: int

    def entries(
        self, vocabulary: np.ndarray, frequency_levels: np.ndarray, sets: RaggedArray
    ) -> np.ndarray:
        """Build the prefix entries of all sets, ordering words by ascending ``frequency_levels``."""
        frequency_order = np.argsort(
            frequency_levels.astype(np.uint64) << 56 | vocabulary >> 8
        )
        rank = np.empty(len(vocabulary), np.int64)
        rank[frequency_order] = np.arange(len(vocabulary))
        ranked_sets = sorted_sets(RaggedArray(rank.take(sets.values), sets.offsets))
        word_bits = np.uint64(1) << (vocabulary & np.uint64(63))
        bit_masks = (
            (word_bits * ((vocabulary & 64) == half)).take(sets.values)
            for half in (0, 64)
        )
        bitmaps = np.column_stack(
            [np.bitwise_xor.reduceat(masks, sets.offsets[:-1]) for masks in bit_masks]
        )

        prefix_lengths = sets.lengths * (self.q - self.p) // self.q + 1
        entries = np.empty(prefix_lengths.sum(), ENTRY_DTYPE)
        entries["token"] = vocabulary[
            frequency_order[
                ranked_sets.values[concat_ranges(sets.offsets[:-1], prefix_lengths)]
            ]
        ]
        entries["before"] = np.roll(entries["token"], 1)
        entries["line"] = np.repeat(np.arange(len(sets)), prefix_lengths)
        entries["size"] = np.repeat(sets.lengths, prefix_lengths)
        entries["rest"] = entries["size"] - concat_ranges(0, prefix_lengths)
        entries["bits"] = np.repeat(bitmaps, prefix_lengths, axis=0)
        return entries

    def suspects(self, entries: np.ndarray) -> np.ndarray:
        """Flag candidates: entries in any pair that passes the length, positional and bitmap filters.

        The longer line probes with its full prefix, while only the start of the shorter line's
        prefix is indexed. Entries that are already candidates are not compared with each other again.
        """
        keys = entries["token"].astype(np.int64) << 31 | entries["size"]
        order = np.argsort(keys)
        keys, entries = keys.take(order), entries.take(order)
        size, n_remaining = (
            entries[name].astype(np.int64) for name in ("size", "rest")
        )
        min_size = -(-size * self.p // self.q)
        max_size = np.clip(n_remaining * (self.p + self.q) // self.p - size, 0, size)
        starts = np.searchsorted(keys, keys - size + min_size)
        stops = np.searchsorted(keys, keys - size + max_size, "right")
        stops = np.maximum(np.minimum(stops, np.arange(len(keys))), starts)
        is_indexed = self._is_enough(n_remaining, 2 * size)
        is_candidate = np.zeros(len(keys), bool)
        bitmaps = entries["bits"].T.copy()

        def flag_candidates(
            probes: np.ndarray, index_mask: np.ndarray, max_neighbors: int = len(keys)
        ) -> None:
            indexed_rows = np.flatnonzero(index_mask)
            n_before = lengths_to_offsets(index_mask)
            ends = n_before[stops[probes]]
            for a, b in _iter_pair_batches(
                probes, np.maximum(n_before[starts[probes]], ends - max_neighbors), ends
            ):
                a, b = self._passing_bitmaps(bitmaps, size, a, indexed_rows.take(b))
                is_candidate[a] = is_candidate[b] = True

        flag_candidates(np.arange(len(keys)), is_indexed, N_NEIGHBORS)
        initial_candidates = np.flatnonzero(is_candidate)
        unmatched = np.flatnonzero(~is_candidate)
        flag_candidates(unmatched, is_indexed)
        flag_candidates(initial_candidates, is_indexed & ~is_candidate)
        result = np.zeros(len(keys), bool)
        result[order[is_candidate]] = _is_first_shared_token(entries[is_candidate])
        return result

    def later_matches(
        self, entries: np.ndarray, positions: np.ndarray, words: RaggedArray
    ) -> np.ndarray:
        """Flag entries whose word set matches that of an earlier entry with the same token.

        Earlier entries are checked in batches of doubling size, stopping at the first match.
        """
        order = argsort_by_position(positions, entries["token"])
        group_offsets = run_offsets(entries["token"].take(order))
        group_starts = np.repeat(group_offsets[:-1], np.diff(group_offsets))
        sets = RaggedArray(factorize(words.values)[1], words.offsets)
        bitmaps = entries["bits"].T.copy()
        size = words.lengths
        is_match = np.zeros(len(entries), bool)

        pending, n_checked = np.arange(len(entries)), 0
        while len(pending):
            starts = group_starts[pending] + n_checked
            n_checked = 2 * n_checked + 1
            for a, b in _iter_pair_batches(
                pending, starts, np.minimum(group_starts[pending] + n_checked, pending)
            ):
                a, b = self._passing_bitmaps(
                    bitmaps, size, order.take(a), order.take(b)
                )
                for chunk in slice_by_weight(size[a] + size[b], 16 * PAIRS_PER_SLICE):
                    overlap = _intersection_sizes(
                        sets.take(a[chunk]), sets.take(b[chunk])
                    )
                    is_match[
                        a[chunk][
                            self._is_enough(overlap, size[a[chunk]] + size[b[chunk]])
                        ]
                    ] = True
            pending = pending[
                ~is_match[order[pending]]
                & (group_starts[pending] + n_checked < pending)
            ]
        return is_match

    def _is_enough(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return overlap * (self.p + self.q) >= total_size * self.p

    def _passing_bitmaps(
        self, bitmaps: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        total_size = size.take(a) + size.take(b)
        hamming_distance = sum(
            np.bitwise_count(half.take(a) ^ half.take(b)) for half in bitmaps
        )
        passing = np.flatnonzero(
            self._is_enough((total_size - hamming_distance) >> 1, total_size)
        )
        return a[passing], b[passing]


def _to_lowercase(texts: pa.Array) -> pa.Array:
    """Lowercase with Python's case mapping, which matches Spark's even for context-sensitive letters."""
    return pa.array(
        [text and text.lower() for text in texts.to_pylist()], pa.large_string()
    )


def _is_first_shared_token(entries: np.ndarray) -> np.ndarray:
    """Return False for a token's entries if they all share the same preceding token.

    Those entries are already compared under the preceding token.
    """
    group_offsets = run_offsets(entries["token"])
    group_ids = owners(np.diff(group_offsets))
    previous_differs = entries["before"] != entries["before"][group_offsets[group_ids]]
    return (
        np.bincount(group_ids, previous_differs | (entries["rest"] == entries["size"]))[
            group_ids
        ]
        > 0
    )


def _iter_pair_batches(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    """Pair each row with every index in its range, yielding batches of bounded size."""
    sizes = stops - starts
    for chunk in slice_by_weight(sizes, PAIRS_PER_SLICE):
        yield np.repeat(rows[chunk], sizes[chunk]), concat_ranges(
            starts[chunk], sizes[chunk]
        )


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    keys = np.sort(
        np.concatenate([side.owners << 32 | side.values for side in (left, right)])
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(left))
