"""Split text into the pieces (pre-tokens) that a byte-level BPE tokenizer encodes independently.

The splits match the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but are computed by vectorized comparison of adjacent character classes. Pieces repeat frequently,
so their token IDs are cached.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from trialveil.errors import ConfigurationError
from trialveil.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIER_1,
    MIX_MULTIPLIER_2,
    distinct,
    concat_ranges,
)
from trialveil.llm.texts import SPACE, RaggedArray, ragged_from_strings, text_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each encoder caches up to 2**21 pieces, each at most MAX_CACHED_PIECE_BYTES long.
REMEMBERED_BITS = 21
MAX_CACHED_PIECE_BYTES = 23

# Lookup batch size, chosen so that the keys fit in the CPU cache.
PIECES_PER_LOOKUP = 1 << 13

LETTER, NUMBER, OTHER, WHITESPACE, UNKNOWN = range(5)

# English contraction suffixes that form one piece with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def byte_symbols() -> list[str]:
    """Return the byte-to-Unicode mapping. Printable non-space characters map to themselves."""
    fallback_code_points = iter(range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else chr(next(fallback_code_points))
        for c in characters
    ]


def default_tokenizer_path() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ConfigurationError(
            f"name a tokenizer file, or its folder in {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)


@dataclass(frozen=True)
class TokenizerFile:
    """A plain byte-level BPE tokenizer definition in the ``tokenizers`` library's JSON format."""

    content: str

    @classmethod
    def read(cls, path: str | None = None) -> TokenizerFile:
        """Load a tokenizer file, raising ``ConfigurationError`` unless it is plain byte-level BPE."""
        path = path or default_tokenizer_path()
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        token_options = ("single_word", "lstrip", "rstrip")
        is_supported = (
            (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
            and pre_tokenizer.get("use_regex", True)
            and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
            and not any(map(model.get, (*model_options, "ignore_merges")))
            and not any(
                any(map(token.get, token_options)) for token in config["added_tokens"]
            )
            and all(symbol in model["vocab"] for symbol in byte_symbols())
        )
        if not is_supported:
            raise ConfigurationError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(content)


class PreTokenizer:
    """Splits text into pieces. Each added token, such as an EOS token, forms its own piece."""

    def __init__(self, added_tokens: Sequence[bytes] = ()):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            b"|".join(map(regex.escape, longest_first)) or b"(?!)"
        )
        self._probe = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._kind_of_byte = (
            self._kinds_of(np.arange(128)).tobytes() + bytes([LETTER]) * 128
        )

    def pieces(self, raw: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the bytes of all pieces and each text's offset into the list of pieces."""
        data = raw.values
        added_spans = [match.span() for match in self._added_tokens(raw)]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[raw.offsets] = True
        is_boundary[[offset for span in added_spans for offset in span]] = True

        kind = self._byte_kinds(data)
        is_split = is_boundary.copy()
        is_split[1:-1] |= kind[1:] != kind[:-1]
        _split_last_whitespace(data, kind, is_boundary, is_split)
        _join_contractions(data, is_boundary, is_split)
        for start, stop in added_spans:
            is_split[start + 1 : stop] = False
        split_offsets = np.flatnonzero(is_split)
        return RaggedArray(data, split_offsets), np.searchsorted(
            split_offsets, raw.offsets
        )

    def _added_tokens(self, raw: RaggedArray) -> list[regex.Match]:
        data = raw.values.tobytes()
        if not self._added.search(data):
            return []
        bounds = zip(raw.offsets.tolist(), raw.offsets[1:].tolist())
        return [
            match
            for start, end in bounds
            for match in self._added.finditer(data, start, end)
        ]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Label each byte with the class of the character it belongs to."""
        kind = np.frombuffer(bytearray(data).translate(self._kind_of_byte), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        if len(non_ascii):
            code_points = np.frombuffer(
                data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
            )
            kind[non_ascii] = self._kinds_of(code_points)[
                np.cumsum(data[non_ascii] >= 0xC0) - 1
            ]
        return kind

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` for any that are not yet cached.

        The library is queried because Unicode versions differ on which characters are letters.
        """
        for code_point in distinct(
            code_points[self._kinds[code_points] == UNKNOWN]
        ).tolist():
            matches = [
                len(self._probe.pre_tokenize_str(c + chr(code_point))) == 1
                for c in "a1!"
            ]
            self._kinds[code_point] = [*matches, True].index(True)
        return self._kinds[code_points]


class PieceEncoder:
    """Encodes texts using a function that maps piece bytes to 32-bit token IDs.

    Short pieces are kept in a fixed-size, direct-mapped cache. Each slot holds a piece's bytes and
    length as three integers, plus its index into the stored IDs. Collisions evict the old entry.
    """

    def __init__(
        self,
        added_tokens: Sequence[bytes],
        encode_pieces: Callable[[RaggedArray], RaggedArray],
    ):
        self._splitter = PreTokenizer(added_tokens)
        self._encode_pieces = encode_pieces
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        """Encode texts in chunks, yielding each row slice and its per-text token IDs."""
        for row_slice in text_slices(texts):
            pieces, text_offsets = self._splitter.pieces(
                ragged_from_strings(texts[row_slice])
            )
            indices = self._number(pieces)
            ids = self._ids.take(indices)
            yield row_slice, RaggedArray(ids.values, ids.offsets[text_offsets]).view(
                np.int32
            )

    def _number(self, pieces: RaggedArray) -> np.ndarray:
        """Return each piece's index into the stored token IDs, encoding cache misses first."""
        if self._ids.values.nbytes > self._table.nbytes:
            self._forget()
        indices = np.empty(len(pieces), np.int64)
        is_miss = pieces.lengths > MAX_CACHED_PIECE_BYTES
        for start in range(0, len(pieces), PIECES_PER_LOOKUP):
            batch_slice = slice(start, start + PIECES_PER_LOOKUP)
            keys = _build_cache_keys(pieces.slice(batch_slice))
            keys ^= self._table.take(_cache_slots(keys), axis=0)
            is_miss[batch_slice] |= (keys[:, 0] | keys[:, 1] | keys[:, 2]) != 0
            indices[batch_slice] = keys[:, 3]
        miss_indices = np.flatnonzero(is_miss)
        if len(miss_indices):
            uncached_pieces = pieces.take(miss_indices)
            dict_array = uncached_pieces.to_binary().dictionary_encode()
            indices[miss_indices] = len(self._ids) + dict_array.indices.to_numpy()
            self._store(
                ragged_from_strings(
                    self._encode_pieces(
                        ragged_from_strings(dict_array.dictionary)
                    ).to_binary()
                )
            )
            entries = _build_cache_keys(uncached_pieces)
            entries[:, 3] = indices[miss_indices]
            self._table[_cache_slots(entries)] = entries
        return indices

    def _store(self, new: RaggedArray) -> None:
        """Append packed token IDs to the storage buffers, doubling their capacity when full."""
        n_pieces = len(self._ids) + len(new)
        n_bytes = len(self._ids.values) + len(new.values)
        if n_bytes >= len(self._values):
            self._values = np.resize(self._values, 2 * n_bytes)
        if n_pieces >= len(self._offsets):
            self._offsets = np.resize(self._offsets, 2 * n_pieces)
        self._offsets[len(self._ids) : n_pieces + 1] = (
            len(self._ids.values) + new.offsets
        )
        self._values[len(self._ids.values) : n_bytes] = new.values
        self._ids = RaggedArray(self._values[:n_bytes], self._offsets[: n_pieces + 1])

    def _forget(self) -> None:
        self._table = np.zeros((1 << REMEMBERED_BITS, 4), np.uint64)
        self._values, self._offsets = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self._ids = RaggedArray(self._values, self._offsets)


def _cache_slots(keys: np.ndarray) -> np.ndarray:
    hashes = (
        (keys[:, 0] * GOLDEN_RATIO_64 + keys[:, 1]) * MIX_MULTIPLIER_1 + keys[:, 2]
    ) * MIX_MULTIPLIER_2
    return (hashes >> np.uint64(64 - REMEMBERED_BITS)).view(np.int64)


def _build_cache_keys(pieces: RaggedArray) -> np.ndarray:
    """Pack each piece into four uint64s: a 23-byte prefix, a length byte and a zero word."""
    lengths = np.minimum(pieces.lengths, MAX_CACHED_PIECE_BYTES + 1)
    padded = np.concatenate([pieces.values, np.zeros(32, np.uint8)])
    sliding_windows = np.ndarray(len(pieces.values) + 1, "V32", padded, strides=1)
    keys = sliding_windows[pieces.offsets[:-1]].view(np.uint8).reshape(-1, 32)
    keys &= (np.tri(32, k=-1, dtype=np.uint8) * 0xFF).take(lengths, axis=0)
    keys[:, MAX_CACHED_PIECE_BYTES] = lengths
    return keys.view(np.uint64)


def _split_last_whitespace(
    data: np.ndarray, kind: np.ndarray, is_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    """Split off the last whitespace character before a word; if a space, attach it to the word."""
    is_whitespace = kind == WHITESPACE
    last_pos = np.flatnonzero(
        (is_whitespace[:-1] > is_whitespace[1:]) > is_boundary[1:-1]
    )
    is_split[last_pos[data[last_pos] == SPACE] + 1] = False
    while (is_continuation := (data[last_pos] & 0xC0) == 0x80).any():
        last_pos -= is_continuation
    is_split[last_pos] = True


def _join_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    """Join a piece's leading apostrophe to a contraction suffix, and split after the suffix."""
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_split[apostrophes]]
    for suffix in CONTRACTIONS:
        starts = apostrophes[apostrophes + len(suffix) < len(data)] + 1
        suffix_indices = concat_ranges(
            starts, np.full(len(starts), len(suffix))
        ).reshape(-1, len(suffix))
        is_match = (
            (data[suffix_indices] == list(suffix)) > is_boundary[suffix_indices]
        ).all(axis=1)
        is_split[starts[is_match]] = False
        is_split[starts[is_match] + len(suffix)] = True
