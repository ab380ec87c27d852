"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

from __future__ import annotations

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Minimum array length at which hashing is faster than a full sort.
MIN_HASHED_VALUES = 4096


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def build_hash_table(
    keys: np.ndarray, multiplier: int = int(GOLDEN_RATIO_64)
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's slot index and the hash table of keys, which may have unused slots.

    Keys are inserted in one vectorized write. Those displaced by collisions go to an overflow table.
    """
    n_bits = max(len(keys).bit_length() - 1, 12)
    slots = (
        keys.view(np.uint64) * np.uint64(multiplier) >> np.uint64(64 - n_bits)
    ).view(np.int64)
    table = np.zeros(1 << n_bits, keys.dtype)
    table[slots] = keys
    collisions = np.flatnonzero(table.take(slots) != keys)
    if not len(collisions):
        return slots, table
    overflow_slots, overflow_table = build_hash_table(
        keys.take(collisions), multiplier * int(GOLDEN_RATIO_64) % 2**64
    )
    slots[collisions] = len(table) + overflow_slots
    return slots, np.concatenate([table, overflow_table])


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of a 64-bit array and the inverse indices."""
    if len(values) < MIN_HASHED_VALUES:
        return np.unique(values, return_inverse=True)
    slots, table = build_hash_table(np.ascontiguousarray(values))
    is_used = np.zeros(len(table), bool)
    is_used[slots] = True
    used_slots = np.flatnonzero(is_used)
    used_slots = used_slots.take(np.argsort(table.take(used_slots)))
    slot_to_code = np.empty(len(table), np.int64)
    slot_to_code[used_slots] = np.arange(len(used_slots))
    return table.take(used_slots), slot_to_code.take(slots)
