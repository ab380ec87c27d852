"""Re-Pair compression of token id sequences, with random-access decoding.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols until no frequent pair
remains. See Larsson and Moffat, "Off-line dictionary-based compression" (2000). Instead of replacing
one pair at a time, each pass replaces every occurrence that is more frequent than the two pairs it
overlaps. The sequential algorithm would also replace these occurrences first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trialveil.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets
from trialveil.llm.texts import RaggedArray

# A rule stores two symbols and a length, so it only saves space when used at least four times.
MIN_PAIR_COUNT = 4

CONSUMED = -1


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar in which symbols below ``n_terminals`` are token ids.

    Symbol ``n_terminals + i`` is rule ``i``. It expands to ``left[i]`` followed by ``right[i]``,
    for a total of ``lengths[i]`` token ids.
    """

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray

    def lengths_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the expanded length of each symbol, in tokens."""
        return np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths]).take(
            symbols
        )

    def expand(
        self, symbols: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the token ids at positions ``[start, stop)`` of the expanded sequence.

        Rule lengths are used to locate the symbols covering the range, and each distinct symbol is
        expanded only once.
        """
        offsets = lengths_to_offsets(self.lengths_of(symbols))
        stop = offsets[-1] if stop is None else stop
        first_idx = np.searchsorted(offsets, start, "right") - 1
        range_symbols = symbols[first_idx : np.searchsorted(offsets, stop)]
        is_used = np.bincount(range_symbols) > 0
        ids = (
            self._spell(np.flatnonzero(is_used))
            .take((np.cumsum(is_used) - 1)[range_symbols])
            .values
        )
        return ids[start - offsets[first_idx] : stop - offsets[first_idx]]

    def _spell(self, symbols: np.ndarray) -> RaggedArray:
        """Expand each symbol to token ids, offsetting each right child by the left child's length."""
        offsets = lengths_to_offsets(self.lengths_of(symbols))
        ids = np.empty(offsets[-1], np.uint32)
        positions = offsets[:-1]
        while len(symbols):
            is_rule = symbols >= self.n_terminals
            ids[positions[~is_rule]] = symbols[~is_rule]
            rule_ids = symbols[is_rule] - self.n_terminals
            positions = positions[is_rule]
            symbols = np.concatenate([self.left[rule_ids], self.right[rule_ids]])
            positions = np.concatenate(
                [positions, positions + self.lengths_of(self.left[rule_ids])]
            )
        return RaggedArray(ids, offsets)


def compress(
    ids: np.ndarray, min_count: int = MIN_PAIR_COUNT
) -> tuple[Grammar, np.ndarray]:
    """Compress ``ids`` into a grammar and a sequence in which no pair occurs ``min_count`` times."""
    # Use dense symbol ids during compression so that a pair usually fits in 32 bits.
    is_present = np.bincount(ids, minlength=1) > 0
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    symbol_lengths = np.ones(is_present.sum(), np.int64)
    rules = [np.zeros((2, 0), np.int64)]

    # Any pair formed across an infrequent pair is also infrequent. Only active (previously
    # frequent) pairs are therefore recounted, and a symbol between two inactive pairs is finalized.
    positions = np.arange(len(ids), dtype=np.int32)
    output = np.full(len(ids), CONSUMED, np.int32)
    was_active = np.ones(len(ids), bool)[1:]
    while len(symbols):
        n_symbols = len(symbol_lengths)
        pairs, ranks, is_active = _rank_pairs(symbols, n_symbols, was_active, min_count)
        replace_idx, rule_ids, rule_pairs = _select_replacements(
            pairs, ranks, min_count
        )
        symbols[replace_idx], symbols[1:][replace_idx] = n_symbols + rule_ids, CONSUMED
        rules.append(np.array(np.divmod(rule_pairs.astype(np.int64) - 1, n_symbols)))
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[rules[-1]].sum(axis=0)]
        )

        is_pending = is_active[:-1] | is_active[1:]
        final_idx = np.flatnonzero(~is_pending)
        pending_idx = np.flatnonzero(is_pending & (symbols != CONSUMED))
        output[positions.take(final_idx)] = symbols.take(final_idx)
        symbols = symbols.take(pending_idx)
        positions = positions.take(pending_idx)
        was_active = is_active.take(pending_idx[1:])

    children = np.concatenate(rules, axis=1)
    symbol_ids = np.append(
        np.flatnonzero(is_present), len(is_present) + np.arange(children.shape[1])
    )
    grammar = Grammar(
        len(is_present), *symbol_ids[children], symbol_lengths[is_present.sum() :]
    )
    return grammar, symbol_ids.take(output.take(np.flatnonzero(output != CONSUMED)))


def _rank_pairs(
    symbols: np.ndarray, n_symbols: int, was_active: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank the frequent active pairs by ascending count.

    Returns the pairs, encoded as ``left * n_symbols + right + 1``, and two arrays with one entry
    per symbol boundary, including both ends: the 1-based rank of the replaceable pair there, and
    whether a frequent pair spans it. Ties are broken by hash, so that a long repeated passage is
    compressed at many positions in each pass.
    """
    unsigned = (
        symbols.view(np.uint32) if n_symbols < 1 << 16 else symbols.astype(np.uint64)
    )
    keys = (unsigned[:-1] * n_symbols + unsigned[1:] + 1) * was_active

    # Pairs overlap in a run of identical symbols, so only every other one can be replaced.
    repeat_idx = np.flatnonzero((unsigned[:-1] == unsigned[1:]) & was_active)
    overlap_idx = repeat_idx[
        concat_ranges(0, np.diff(run_offsets(repeat_idx - np.arange(len(repeat_idx)))))
        % 2
        == 1
    ]
    keys[overlap_idx] = 0

    sorted_keys = np.sort(keys)[len(keys) - np.count_nonzero(keys) :]
    offsets = run_offsets(sorted_keys)
    frequent_idx = np.flatnonzero(np.diff(offsets) >= min_count)
    pairs = sorted_keys[offsets[frequent_idx]]
    counts = offsets[frequent_idx + 1] - offsets[frequent_idx]
    pairs = pairs[
        np.argsort(counts << 32 | mix64(pairs.astype(np.uint64)).astype(np.uint32))
    ]

    ranks = np.zeros(len(symbols) + 1, np.int32)
    ranks[1:-1] = _lookup_pair_ranks(pairs, keys)
    is_active = ranks > 0
    is_active[overlap_idx + 1] = is_active[overlap_idx]
    return pairs, ranks, is_active


def _lookup_pair_ranks(
    pairs: np.ndarray, keys: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return each key's 1-based index in ``pairs``, or 0 if absent.

    Hash collisions are resolved by rehashing the evicted pairs into another table.
    """
    n_bits = len(pairs).bit_length() + 3
    multiplier = mix64(np.array([seed + 1], np.uint64)).astype(keys.dtype) | 1

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * multiplier >> (8 * keys.itemsize - n_bits)

    pair_ranks = np.arange(len(pairs) + 1, dtype=np.min_scalar_type(len(pairs)))
    hash_table = np.zeros(1 << n_bits, pair_ranks.dtype)
    hash_table[hash_to_slots(pairs)] = pair_ranks[1:]
    key_ranks = hash_table.take(hash_to_slots(keys))
    collision_idx = np.flatnonzero(
        (np.insert(pairs, 0, 0).take(key_ranks) != keys) & (key_ranks > 0)
    )
    if len(collision_idx):
        evicted_idx = np.flatnonzero(hash_table[hash_to_slots(pairs)] != pair_ranks[1:])
        key_ranks[collision_idx] = np.append(0, evicted_idx + 1)[
            _lookup_pair_ranks(pairs[evicted_idx], keys[collision_idx], seed + 1)
        ]
    return key_ranks


def _select_replacements(
    pairs: np.ndarray, ranks: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions to replace, the new rule index for each, and the new rules' pairs."""
    local_maxima = np.flatnonzero(
        (ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] > ranks[2:])
    )
    pair_idx = ranks[1:].take(local_maxima).astype(np.int64) - 1
    meets_min_count = np.bincount(pair_idx, minlength=len(pairs)) >= min_count
    is_selected = meets_min_count.take(pair_idx)
    return (
        local_maxima[is_selected],
        (np.cumsum(meets_min_count) - 1).take(pair_idx[is_selected]),
        pairs[meets_min_count],
    )
