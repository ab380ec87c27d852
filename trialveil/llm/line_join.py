"""The join of ``line_dedup`` with numpy in the tasks.

The corpus is tokenised once, into stored *blocks* of lines. Shuffles then bring together equal
sets, the prefix entries with one token, and the words of the entries that pass the filters. Each
answers the blocks with the numbers of their lines. A crowded target is cut into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum, auto

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, pmod, shiftright

from trialveil.llm.arrays import offsets_of
from trialveil.llm.line_sets import (
    ENTRY,
    PLACE,
    Threshold,
    are_later_copies,
    set_hashes,
    split_lines,
)
from trialveil.llm.parcels import (
    FEW_LARGE_ROWS,
    PARCEL_SCHEMA,
    Mail,
    by_target,
    compressed,
    decompressed,
    deliver,
    parcels,
    records_of,
)
from trialveil.llm.similarity_graph import tiled
from trialveil.llm.staging import DIGEST, staged
from trialveil.llm.texts import Ragged, sliced
from trialveil.operators.frames import union_all
from trialveil.session import discard, settings

BLOCK_BYTES = 2 << 20
WORDS_PER_SHARD = 2_000_000
SHARDS_PER_TASK = 4
TILE_BYTES = 48 << 20

# Words are counted in this many slots, which are summed in so many parts.
RARITY_SLOTS = 1 << 18
COUNT_PARTS = 16

SET = np.dtype([("hashes", "u8", (2,)), ("place", PLACE), ("line", "i4")])
MEMBER = np.dtype([("entry", ENTRY), ("place", PLACE)])


class Kind(IntEnum):
    """What a parcel holds, in the order of delivery."""

    COUNTS = auto()
    SETS = auto()
    PLACES = auto()
    WORDS = auto()
    REMOVED = auto()
    ENTRIES = auto()
    MEMBERS = auto()
    MEMBER_WORDS = auto()


def kept_lines(texts: DataFrame, threshold: Threshold, n_waves: int) -> DataFrame:
    """Per digest of a row of ``doc_id`` and ``text``, the numbers of its ``kept`` lines."""
    context = texts.sparkSession.sparkContext
    with settings(texts.sparkSession, FEW_LARGE_ROWS):
        stored = staged(texts.mapInArrow(_tokenise, PARCEL_SCHEMA))
        kinds = (Kind.COUNTS, Kind.PLACES, Kind.WORDS)
        counts, places, words = (
            stored.filter(col("kind") == int(kind)) for kind in kinds
        )
        sums = deliver(counts, 2, _add_counts).toArrow().sort_by("target").to_batches()
        per_slot = np.resize(records_of(sums, np.int64)[0].values, RARITY_SLOTS)
        n_shards = max(
            math.ceil(per_slot.sum() / WORDS_PER_SHARD), context.defaultParallelism
        )
        n_tasks = max(n_shards // SHARDS_PER_TASK, context.defaultParallelism)
        levels = context.broadcast((3 * np.log2(per_slot + 1)).astype(np.uint8))
        join = _Join(threshold, n_shards, levels)

        copies = staged(
            deliver(deliver(places, n_tasks, join.send_sets), n_tasks, _find_copies)
        )
        waves = _in_waves(words.union(copies), n_waves)
        entries = [staged(deliver(wave, n_tasks, join.send_entries)) for wave in waves]
        waves = map(_in_tiles, _in_waves(union_all(entries), n_waves))
        suspects = union_all(
            staged(deliver(wave, n_tasks, join.find_suspects)) for wave in waves
        )
        for table in entries:
            discard(table)
        members = staged(
            deliver(places.union(words).union(suspects), n_tasks, join.send_members)
        )
        matches = staged(deliver(_in_tiles(members), n_tasks, join.verify))

        schema = f"{DIGEST[0]} long, {DIGEST[1]} long, kept array<int>"
        remaining = deliver(
            places.union(copies).union(matches), n_tasks, _remaining, schema
        )
        numbers = flatten(collect_list("kept")).alias("kept")
        kept = staged(remaining.groupBy(DIGEST).agg(numbers))
    discard(stored)
    discard(members)
    return kept


def _in_waves(mail: DataFrame, n_waves: int) -> list[DataFrame]:
    return [
        mail.filter(pmod(F.hash("target"), n_waves) == wave) for wave in range(n_waves)
    ]


def _in_tiles(mail: DataFrame) -> DataFrame:
    """The parcels, with a lane for each pair of blocks into which a crowded target is cut."""
    members = mail.withColumns({"bucket": col("target"), "node": col("origin")})
    tiles = tiled(members, col("figures")[0], TILE_BYTES)
    return tiles.withColumn("lane", shiftright("tile", 8)).select(mail.columns)


def _sized(
    records: Ragged, targets: np.ndarray, kind: Kind, origin: int
) -> pa.RecordBatch:
    n_bytes = records.lengths[:, None] * records.values.itemsize
    return parcels(records, target=targets, kind=kind, origin=origin, figures=n_bytes)


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, the words and places of its different sets; and the task's counts of words."""
    counts = np.zeros(RARITY_SLOTS, np.int64)
    for position, batch in enumerate(sliced(batches, BLOCK_BYTES)):
        block = TaskContext.get().partitionId() << 32 | position
        vocabulary, sets, text, number = split_lines(batch["text"])
        ids = batch["doc_id"]
        columns = [ids.is_null(), ids.fill_null(0), *(batch[name] for name in DIGEST)]
        of_texts = [column.cast(pa.int64()).to_numpy() for column in columns]
        hashes = set_hashes(vocabulary, sets)
        first = np.flatnonzero(
            ~are_later_copies(hashes, _places([*of_texts, text, number]))
        )
        sets = sets.take(first)
        np.add.at(
            counts,
            _slots(vocabulary),
            np.bincount(sets.values, minlength=len(vocabulary)),
        )

        of_lines = [
            text[first],
            number[first],
            *hashes[first].T.astype(np.int64, order="C"),
        ]
        yield parcels(
            compressed([*of_texts, *of_lines]), target=block, kind=Kind.PLACES
        )
        spelled = compressed([vocabulary.view(np.int64), sets.values, sets.lengths])
        yield parcels(spelled, target=block, kind=Kind.WORDS)
    parts = Ragged.of_matrix(counts.reshape(COUNT_PARTS, -1))
    yield parcels(parts, target=np.arange(COUNT_PARTS), kind=Kind.COUNTS)


def _slots(vocabulary: np.ndarray) -> np.ndarray:
    return vocabulary.view(np.int64) & (RARITY_SLOTS - 1)


def _places(arrays: list[np.ndarray]) -> np.ndarray:
    has_no_id, doc_id, doc_hash, _, text, number = arrays[:6]
    return np.rec.fromarrays(
        [has_no_id[text], doc_id[text], doc_hash[text], number], dtype=PLACE
    )


def _words(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, Ragged]:
    vocabulary, numbers, sizes = next(decompressed(batches))
    return vocabulary.view(np.uint64), Ragged(numbers, offsets_of(sizes))


def _last_records(mail: Mail, dtype: np.dtype) -> np.ndarray:
    """The records of the last kind that a target expects, of which it may have got none."""
    return records_of(next(mail, (None, ()))[1], dtype)[0].values


def _answer(
    values: Ragged, chosen: np.ndarray, origins: np.ndarray, kind: Kind
) -> pa.RecordBatch:
    """The chosen values, each back to where it came from."""
    records, targets = by_target(values.values[chosen], origins[values.owners[chosen]])
    return parcels(records, target=targets, kind=kind)


def _add_counts(part: int, mail: Mail) -> Iterator[pa.RecordBatch]:
    sums = sum(
        records_of([batch], np.int64)[0].to_matrix().sum(axis=0)
        for batch in next(mail)[1]
    )
    yield parcels(Ragged.of_one(sums), target=part, kind=Kind.COUNTS)


def _find_copies(_shard: int, mail: Mail) -> Iterator[pa.RecordBatch]:
    sets, blocks = records_of(next(mail)[1], SET)
    is_copy = are_later_copies(sets.values["hashes"], sets.values["place"])
    yield _answer(
        Ragged(sets.values["line"], sets.offsets), is_copy, blocks, Kind.REMOVED
    )


def _remaining(_block: int, mail: Mail) -> Iterator[pa.RecordBatch]:
    _, _, high, low, text, number, _, _ = next(decompressed(next(mail)[1]))
    kept = np.delete(np.arange(len(text)), _last_records(mail, np.int32))
    numbers, texts = by_target(number[kept].astype(np.int32), text[kept])
    yield pa.record_batch(
        [high[texts], low[texts], numbers.to_lists()], [*DIGEST, "kept"]
    )


@dataclass(frozen=True)
class _Join:
    """The steps that depend on the threshold, or on the size and word counts of the corpus."""

    threshold: Threshold
    n_shards: int
    levels: Broadcast

    def send_sets(self, block: int, mail: Mail) -> Iterator[pa.RecordBatch]:
        arrays = next(decompressed(next(mail)[1]))
        sets = np.empty(len(arrays[-1]), SET)
        sets["hashes"], sets["place"] = np.column_stack(arrays[-2:]), _places(arrays)
        sets["line"] = np.arange(len(sets))
        records, shards = by_target(sets, arrays[-1] % self.n_shards)
        yield parcels(records, target=shards, kind=Kind.SETS, origin=block)

    def send_entries(self, block: int, mail: Mail) -> Iterator[pa.RecordBatch]:
        vocabulary, sets = _words(next(mail)[1])
        entries = self.threshold.entries(
            vocabulary, self.levels.value[_slots(vocabulary)], sets
        )
        entries = entries[~np.isin(entries["line"], _last_records(mail, np.int32))]
        yield _sized(
            *by_target(entries, entries["token"] % self.n_shards), Kind.ENTRIES, block
        )

    def find_suspects(self, _shard: int, mail: Mail) -> Iterator[pa.RecordBatch]:
        entries, blocks = records_of(next(mail)[1], ENTRY)
        yield _answer(
            entries, self.threshold.suspects(entries.values), blocks, Kind.ENTRIES
        )

    def send_members(self, block: int, mail: Mail) -> Iterator[pa.RecordBatch]:
        places = _places(next(decompressed(next(mail)[1])))
        vocabulary, sets = _words(next(mail)[1])
        entries = _last_records(mail, ENTRY)
        keys = entries["line"].astype(np.int64) << 32 | entries["token"]
        entries = entries[np.unique(keys, return_index=True)[1]]
        members = np.empty(len(entries), MEMBER)
        members["entry"], members["place"] = entries, places[entries["line"]]
        members, shards = by_target(members, entries["token"] % self.n_shards)
        yield _sized(members, shards, Kind.MEMBERS, block)
        spelled = sets.take(members.values["entry"]["line"].copy())
        words = Ragged(
            vocabulary.take(spelled.values), spelled.offsets[members.offsets]
        )
        yield _sized(words, shards, Kind.MEMBER_WORDS, block)

    def verify(self, _shard: int, mail: Mail) -> Iterator[pa.RecordBatch]:
        members, blocks = records_of(next(mail)[1], MEMBER)
        entries = members.values["entry"]
        words = Ragged(_last_records(mail, np.uint64), offsets_of(entries["size"]))
        is_match = self.threshold.later_matches(entries, members.values["place"], words)
        yield _answer(
            Ragged(entries["line"], members.offsets), is_match, blocks, Kind.REMOVED
        )
