"""Document-level statistics for text quality filtering in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from trialveil.llm.arrays import run_offsets
from trialveil.llm.texts import (
    WHITESPACE_SPLIT_TABLE,
    SPACE,
    RaggedArray,
    ragged_from_strings,
    translate_bytes,
    hash_spans,
    ngram_hashes,
    spans,
    text_slices,
)

SENTENCE_ENDS = b".!?"

# Byte categories whose fractions are measured. Each byte belongs to the first matching category.
BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "line_break": b"\n",
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "exclamation": b"!?",
    "comma": b",;:",
    "quote_or_dash": b"\"'()-",
    "symbol": string.punctuation.encode(),
    "non_ascii": bytes(range(128, 256)),
    "control": bytes(range(128)),
}

REPEATED_NGRAM_WIDTHS = (1, 2, 5)

STATISTICS = (
    "n_bytes",
    *(f"{kind}_share" for kind in BYTE_KINDS),
    "n_words",
    "mean_word_bytes",
    "longest_word_bytes",
    "stutter_share",
    *(
        f"{metric}_{n}gram_share"
        for n in REPEATED_NGRAM_WIDTHS
        for metric in ("distinct", "top")
    ),
    "n_lines",
    "mean_line_bytes",
    "distinct_line_share",
    "finished_line_share",
)

_BYTE_KIND_TABLE = bytes(
    next(kind for kind, members in enumerate(BYTE_KINDS.values()) if byte in members)
    for byte in range(256)
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` values per text. Null and empty texts get all zeros."""
    features = np.zeros((len(texts), len(STATISTICS)), np.float32)
    for rows in text_slices(texts):
        raw = ragged_from_strings(texts[rows])
        stats = _byte_statistics(raw) | _word_statistics(raw) | _line_statistics(raw)
        features[rows] = np.column_stack([stats[name] for name in STATISTICS])
    return features


def _byte_statistics(raw: RaggedArray) -> dict[str, np.ndarray]:
    n_kinds = len(BYTE_KINDS)
    flat_indices = np.repeat(np.arange(len(raw)) * n_kinds, raw.lengths)
    flat_indices += translate_bytes(raw, _BYTE_KIND_TABLE).values
    counts = np.bincount(flat_indices, minlength=len(raw) * n_kinds).reshape(
        -1, n_kinds
    )
    ratios = {
        f"{kind}_share": _safe_ratio(n, raw.lengths)
        for kind, n in zip(BYTE_KINDS, counts.T)
    }
    return {"n_bytes": raw.lengths} | ratios


def _word_statistics(raw: RaggedArray) -> dict[str, np.ndarray]:
    normalized = translate_bytes(raw, WHITESPACE_SPLIT_TABLE).values
    starts, lengths = spans(normalized != SPACE, raw.offsets)
    words = RaggedArray(
        hash_spans(normalized, starts, lengths), np.searchsorted(starts, raw.offsets)
    )
    text_ids = words.owners
    is_repeat = (words.values[1:] == words.values[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    stats = {
        "n_words": words.lengths,
        "mean_word_bytes": _safe_ratio(
            np.bincount(text_ids, lengths, len(raw)), words.lengths
        ),
        "longest_word_bytes": _max_per_text(text_ids, lengths, len(raw)),
        "stutter_share": _safe_ratio(
            np.bincount(text_ids[1:][is_repeat], minlength=len(raw)), words.lengths
        ),
    }
    for width in REPEATED_NGRAM_WIDTHS:
        distinct_ratio, top_ratio = _repetition_ratios(ngram_hashes(words, width))
        stats |= {
            f"distinct_{width}gram_share": distinct_ratio,
            f"top_{width}gram_share": top_ratio,
        }
    return stats


def _line_statistics(raw: RaggedArray) -> dict[str, np.ndarray]:
    starts, lengths = spans(raw.values != ord("\n"), raw.offsets)
    lines = RaggedArray(
        hash_spans(raw.values, starts, lengths), np.searchsorted(starts, raw.offsets)
    )
    ends_sentence = np.isin(raw.values[starts + lengths - 1], list(SENTENCE_ENDS))
    return {
        "n_lines": lines.lengths,
        "mean_line_bytes": _safe_ratio(raw.lengths, lines.lengths),
        "distinct_line_share": _repetition_ratios(lines)[0],
        "finished_line_share": _safe_ratio(
            np.bincount(lines.owners, ends_sentence, len(raw)), lines.lengths
        ),
    }


def _repetition_ratios(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash ratio and the relative frequency of its most common hash."""
    text_bits = np.uint64(len(hashes).bit_length())
    hash_bits = np.uint64(64) - text_bits
    keys = np.sort(
        hashes.owners.view(np.uint64) << hash_bits | hashes.values >> text_bits
    )
    offsets = run_offsets(keys)
    text_ids = (keys[offsets[:-1]] >> hash_bits).view(np.int64)
    n_distinct = np.bincount(text_ids, minlength=len(hashes))
    max_counts = _max_per_text(text_ids, np.diff(offsets), len(hashes))
    return _safe_ratio(n_distinct, hashes.lengths), _safe_ratio(
        max_counts, hashes.lengths
    )


def _max_per_text(text_ids: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    max_values = np.zeros(n_texts, np.int64)
    np.maximum.at(max_values, text_ids, values)
    return max_values


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
