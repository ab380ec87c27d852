"""Byte-level BPE vocabulary with exact application of its merge rules."""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trialveil.llm.arrays import lengths_to_offsets, run_offsets
from trialveil.llm.byte_level import TokenizerFile, byte_symbols
from trialveil.llm.texts import (
    RaggedArray,
    ragged_from_strings,
    concat_ragged,
    slice_by_weight,
)

# Pieces up to this length are merged in vectorised batches, longer ones individually with a heap.
MAX_SHORT_PIECE_BYTES = 64
MERGE_BATCH_BYTES = 1 << 16

NO_MERGE = (1 << 31) - 1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and their ranked merge rules.

    Merge ``rank`` replaces the two ids packed into ``pairs[rank]`` with ``merged[rank]``. ``tokens``
    holds the bytes of each id, and ``added`` maps added tokens, which are never split, to their ids.
    """

    tokens: RaggedArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    added: Mapping[bytes, int]

    @classmethod
    def of(cls, file: TokenizerFile) -> Vocabulary:
        config = json.loads(file.content)
        token_to_id = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        symbol_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(byte_symbols())
        }
        id_to_bytes = {id_: text for text, id_ in added.items()}
        for token, id_ in token_to_id.items():
            if id_ not in id_to_bytes:
                id_to_bytes[id_] = token.translate(symbol_to_byte).encode("latin-1")
        tokens = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        return cls(
            tokens=ragged_from_strings(tokens),
            byte_ids=np.array([token_to_id[symbol] for symbol in byte_symbols()]),
            pairs=pd.Index(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                dtype="int64",
            ),
            merged=np.array(
                [token_to_id[left + right] for left, right in merges], np.int64
            ),
            added=added,
        )

    def encode_pieces(self, pieces: RaggedArray) -> RaggedArray:
        """Encode non-empty pieces as token ids, merging by rank and left to right within a rank."""
        added_tokens = pa.array(self.added, pa.large_binary())
        is_added = pc.is_in(pieces.to_binary(), added_tokens).to_numpy(
            zero_copy_only=False
        )
        is_unbatched = is_added | (pieces.lengths > MAX_SHORT_PIECE_BYTES)
        batched_idx = np.flatnonzero(~is_unbatched)
        unbatched_idx = np.flatnonzero(is_unbatched)

        batches = slice_by_weight(pieces.lengths[batched_idx], MERGE_BATCH_BYTES)
        encoded = [
            self._merge_together(pieces.take(batched_idx[batch])) for batch in batches
        ]
        encoded += [self._encode_one(pieces[index]) for index in unbatched_idx]
        return concat_ragged(encoded, np.int32).take(
            np.argsort(np.concatenate([batched_idx, unbatched_idx]))
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each sequence to text, skipping out-of-vocabulary ids."""
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self.tokens))
        token_bytes = self.tokens.take(ids.values[in_vocabulary].astype(np.int64))
        texts = RaggedArray(
            token_bytes.values,
            token_bytes.offsets[lengths_to_offsets(in_vocabulary)[ids.offsets]],
        )
        return [text.decode(errors="replace") for text in texts.to_binary().to_pylist()]

    def _merge_together(self, pieces: RaggedArray) -> RaggedArray:
        """Merge a batch. Each pass applies every piece's lowest-rank merge and collects finished pieces."""
        ids = self.byte_ids[pieces.values]
        piece_idx = pieces.owners
        rank = np.append(self._ranks(ids[:-1], ids[1:]), NO_MERGE)
        rank[pieces.offsets[1:] - 1] = NO_MERGE
        finished_ids, finished_pieces = [], []
        while len(ids):
            offsets = run_offsets(piece_idx)
            best_merge = np.minimum.reduceat(
                rank << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_merge >> 32 != NO_MERGE
            is_active = np.repeat(has_merge, np.diff(offsets))
            finished_ids.append(ids[~is_active])
            finished_pieces.append(piece_idx[~is_active])

            left = best_merge[has_merge] & 0xFFFFFFFF
            ids[left] = self.merged[rank[left]]
            rank[left], is_active[left + 1] = NO_MERGE, False
            with_next = left[left + 2 < offsets[1:][has_merge]]
            with_prev = left[left > offsets[:-1][has_merge]]
            rank[with_next] = self._ranks(ids[with_next], ids[with_next + 2])
            rank[with_prev - 1] = self._ranks(ids[with_prev - 1], ids[with_prev])
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            piece_idx = piece_idx[active_idx]
            rank = rank[active_idx]

        piece_idx = np.concatenate(finished_pieces)
        ids = np.concatenate(finished_ids)[np.argsort(piece_idx, kind="stable")]
        return RaggedArray(
            ids, lengths_to_offsets(np.bincount(piece_idx, minlength=len(pieces)))
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left << 32 | right) & NO_MERGE

    def _encode_one(self, piece: np.ndarray) -> RaggedArray:
        text = piece.tobytes()
        ids = [self.added[text]] if text in self.added else self._merge_with_heap(piece)
        return RaggedArray(np.array(ids), np.array([0, len(ids)]))

    def _merge_with_heap(self, piece: np.ndarray) -> list[int]:
        """Merge an n-byte piece in O(n log n). Ids form a linked list, and -1 marks removed nodes."""
        ids = [-1, *self.byte_ids[piece].tolist(), -1]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int]] = []

        def get_pair(position: int) -> int:
            return ids[position] << 32 | ids[next_pos[position]]

        def push_candidate(position: int) -> None:
            pair = get_pair(position)
            if pair in self.pairs:
                heapq.heappush(heap, (self.pairs.get_loc(pair), position, pair))

        for position in range(1, len(piece)):
            push_candidate(position)
        while heap:
            rank, position, pair = heapq.heappop(heap)
            if get_pair(position) == pair:
                right = next_pos[position]
                ids[position], ids[right] = int(self.merged[rank]), -1
                next_pos[position], prev_pos[next_pos[right]] = (
                    next_pos[right],
                    position,
                )
                push_candidate(prev_pos[position])
                push_candidate(position)
        return [id_ for id_ in ids if id_ >= 0]
