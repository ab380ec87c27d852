"""A lexicon mapping words to token ids, stored as a minimal acyclic transducer in one flat file.

Each arc consumes a byte and emits ids. Ids common to all words that share an arc are emitted as
early as possible, and equivalent states are deduplicated, so words share both prefixes and suffixes.
See Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers" (2001).

The file contains ``MAGIC`` followed by little-endian 64-bit integers: the start state, arc count and
id count; the arc keys (state and label, ascending); the arc targets; the arc output offsets; and the
ids. The file is memory-mapped, so workers on the same machine share its pages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np

from trialveil.llm.arrays import lengths_to_offsets
from trialveil.llm.texts import RaggedArray

MAGIC = b"LEXICON1"

# Sentinel label appended to every word, so that no word is a prefix of another.
END_OF_WORD = 256
LABEL_BITS = 9


@dataclass
class _Arc:
    label: int
    output: tuple[int, ...] = ()
    target: int = -1


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly the given words to their ids.

    Words are inserted in ascending order. A state is frozen once no later word can pass through it,
    and is then replaced by an equivalent state if one exists.
    """
    states: dict[tuple, int] = {}
    path: list[list[_Arc]] = [[]]

    def register_state(arcs: list[_Arc]) -> int:
        signature = tuple((arc.label, arc.output, arc.target) for arc in arcs)
        return states.setdefault(signature, len(states))

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            target = register_state(path.pop())
            path[-1][-1].target = target

    prev_labels: tuple[int, ...] = ()
    for labels, ids in sorted(
        ((*word, END_OF_WORD), tuple(ids)) for word, ids in entries.items()
    ):
        prefix_len = len(commonprefix([prev_labels, labels]))
        freeze_suffix(prefix_len)
        for depth in range(prefix_len):
            ids = _factor_common_prefix(path[depth][-1], path[depth + 1], ids)
        for label in labels[prefix_len:]:
            path[-1].append(_Arc(label))
            path.append([])
        path[prefix_len][-1].output = ids
        prev_labels = labels
    freeze_suffix(0)
    return _serialise(register_state(path[0]), states)


def _factor_common_prefix(
    arc: _Arc, next_arcs: list[_Arc], ids: tuple[int, ...]
) -> tuple[int, ...]:
    """Trim the arc's output to its common prefix with ``ids``, pushing the rest onto ``next_arcs``.

    Returns the ids that remain to be emitted.
    """
    prefix_len = len(commonprefix([arc.output, ids])) if arc.output else 0
    if prefix_len < len(arc.output):
        for next_arc in next_arcs:
            next_arc.output = arc.output[prefix_len:] + next_arc.output
        arc.output = arc.output[:prefix_len]
    return ids[prefix_len:]


def _serialise(start_state: int, states: Mapping[tuple, int]) -> bytes:
    arcs = [(state, *arc) for signature, state in states.items() for arc in signature]
    ids = [id_ for _, _, output, _ in arcs for id_ in output]
    sections = [
        [start_state, len(arcs), len(ids)],
        [state << LABEL_BITS | label for state, label, _, _ in arcs],
        [target for _, _, _, target in arcs],
        lengths_to_offsets(
            np.array([len(output) for _, _, output, _ in arcs], np.int64)
        ),
        ids,
    ]
    return MAGIC + b"".join(
        np.asarray(section, "<i8").tobytes() for section in sections
    )


class Lexicon:
    """A compiled lexicon, memory-mapped from a local file."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i8", mode="r"))
        if data[:1].tobytes() != MAGIC:
            raise ValueError(f"{path} is not a lexicon")
        self._start, self.n_arcs, n_ids = data[1:4].tolist()
        sizes = [self.n_arcs, self.n_arcs, self.n_arcs + 1, n_ids]
        self._keys, self._targets, offsets, ids, _ = np.split(
            data[4:], np.cumsum(sizes)
        )
        self._outputs = RaggedArray(ids, offsets)

    @property
    def n_states(self) -> int:
        return self._start + 1

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return the indices and token ids of the words found in the lexicon.

        The traversal is vectorized, advancing all words by one byte per iteration.
        """
        labels = RaggedArray(words.values.astype(np.int16), words.offsets).with_end(
            END_OF_WORD
        )
        traversed_arcs = np.zeros(len(labels.values), np.int32)
        is_matched = np.zeros(len(words), bool)

        word_idx = np.arange(len(words) if self.n_arcs else 0)
        position = labels.offsets[word_idx]
        state = np.full(len(word_idx), self._start)
        while len(word_idx):
            label = labels.values[position]
            keys = state << LABEL_BITS | label
            arc = np.minimum(np.searchsorted(self._keys, keys), self.n_arcs - 1)
            traversed_arcs[position] = arc
            has_arc = self._keys[arc] == keys
            is_last = label == END_OF_WORD
            is_matched[word_idx[has_arc & is_last]] = True
            active = np.flatnonzero(has_arc > is_last)
            word_idx = word_idx[active]
            position = position[active] + 1
            state = self._targets[arc[active]]

        matched_idx = np.flatnonzero(is_matched)
        paths = RaggedArray(traversed_arcs, labels.offsets).take(matched_idx)
        outputs = self._outputs.take(paths.values)
        return matched_idx, RaggedArray(outputs.values, outputs.offsets[paths.offsets])
