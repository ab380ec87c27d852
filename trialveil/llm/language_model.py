"""Score documents with a hierarchical Pitman-Yor n-gram model that is learnt from the corpus.

The model keeps every word and n-gram, and is never gathered in one place: ``ngram_cells`` counts it
into cells, and ``gibbs`` samples their seating. For scoring, each block of text asks the cells for
its n-grams and gets back one sum per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    sequence,
)

from trialveil.errors import ConfigurationError
from trialveil.llm.arrays import owners, run_offsets
from trialveil.llm.gibbs import Sampling, of_kind, sample_seatings
from trialveil.llm.ngram_cells import (
    Kind,
    Layout,
    count_into_cells,
    grams_of,
    plan_layout,
)
from trialveil.llm.parcels import (
    FEW_LARGE_ROWS,
    PARCEL_SCHEMA,
    Mail,
    by_target,
    decompressed,
    deliver,
    parcels,
    records_of,
)
from trialveil.llm.restaurants import TOTALS, Cell, Root, gram_keys
from trialveil.llm.staging import DIGEST, digest, staged
from trialveil.llm.texts import (
    CACHED_SLICE_BYTES,
    ROW_BYTES,
    Ragged,
    sliced,
    text_slices,
)
from trialveil.operators.frames import union_all
from trialveil.session import settings

# At most this many cells are shared by several tasks.
MAX_CROWDED_CELLS = 1000

# A block that is scored has at most 2**16 documents.
SCORING_BLOCK_BYTES = ROW_BYTES << 16

SAMPLED_FIELDS = ("customers", "tables", "weight")
SCORES = ("score", "base_score", "n_known")

QUESTION = np.dtype([("gram", "u8"), ("document", "u2")])
SUM = np.dtype(
    [("document", "u2"), ("score", "f8"), ("base_score", "f8"), ("n_known", "i4")]
)
DOCUMENT = np.dtype([(name, "i8") for name in (*DIGEST, "n_tokens")])


def score_documents(
    documents: DataFrame, is_training: Column, sampling: Sampling = Sampling()
) -> DataFrame:
    """Learn from the rows where ``is_training`` holds, and score the whole ``text`` of all rows.

    Tokens are the words between ASCII white space, with A-Z lower-cased, and one end per text.
    Returns per row ``doc_id``, ``held_out`` and

    - ``n_tokens``, and ``n_known``: those of them that occur in training;
    - ``train_tokens``: the number of all training tokens;
    - ``base_score``: the log10 probability under word counts with one added to each;
    - ``score``: that under the model, each token's probability averaged over the samples;
    - ``perplexity``: ``10 ** (-score / n_tokens)``.

    A null or empty text is just its end. Where ``is_training`` is null, the row is held out.
    Repeated rows count as often as they occur, and equal texts get equal scores whatever their ids,
    null included. Without training rows, every token is the one unknown word and scores 0. Other
    columns are ignored, and an empty table gives an empty result.
    """
    if sampling.order < 2 or sampling.n_samples < 1:
        raise ConfigurationError("a model needs a word of context and a sample")
    if not (0 < sampling.prior.discount < 1 and sampling.prior.strength > 0):
        raise ConfigurationError(
            "the discount must lie between 0 and 1, and the strength above 0"
        )
    key = digest(col("doc_id"), col("text"))
    learns = is_training.eqNullSafe(True).alias("is_training")
    rows = documents.select("doc_id", *key, "text", learns)
    with settings(documents.sparkSession, FEW_LARGE_ROWS):
        layout = plan_layout(rows, sampling.cell_tokens)
        cells = count_into_cells(rows, layout, sampling.order)
        model, roots = sample_seatings(cells, layout, sampling)
        lanes = _lanes_of_crowded_cells(cells, sampling)
        waves = [
            _Wave(wave, layout, sampling, roots, lanes)
            for wave in range(sampling.n_waves)
        ]
        parts = [_score_wave(rows, model, wave) for wave in waves]

    sums = [F.sum(name).alias(name) for name in SCORES]
    scores = union_all(parts).groupBy(*DIGEST, "n_tokens").agg(*sums)
    return rows.join(scores, DIGEST).select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        col("n_known").cast("long"),
        lit(roots[0].n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _lanes_of_crowded_cells(cells: DataFrame, sampling: Sampling) -> dict[int, int]:
    """A cell with a very frequent n-gram is small, but asked so often that tasks must share it."""
    needed = floor(col("figures")[0] / sampling.cell_tokens).alias("n_lanes")
    crowded = (
        cells.where(of_kind(Kind.FREE_CELL))
        .select("target", needed)
        .where("n_lanes > 1")
    )
    return dict(crowded.orderBy(desc("n_lanes")).take(MAX_CROWDED_CELLS))


def _score_wave(rows: DataFrame, model: DataFrame, wave: _Wave) -> DataFrame:
    """Per different text, the sums over those of its tokens that lie in one wave of the cells."""
    n_partitions = wave.layout.n_tasks
    slots = of_kind(Kind.SLOTS) & wave.holds(col("origin"))
    of_shards = model.where(of_kind(Kind.SHARD_TOTALS) | slots)
    of_cells = model.where(
        of_kind(Kind.FIXED_CELL, Kind.FREE_CELL, Kind.SEATING, Kind.FREE_TOTALS)
    )
    due = of_cells.where(wave.holds(col("target")))
    due = due.union(deliver(of_shards, n_partitions, wave.look_up_fixed_totals))
    if wave.lanes:
        lanes = map_from_arrays(lit(list(wave.lanes)), lit(list(wave.lanes.values())))
        last_lane = coalesce(lanes[col("target")], lit(1)).cast("long") - 1
        due = due.withColumn("lane", explode(sequence(lit(0), last_lane)))

    # In a fixed order, a repeated task forms the same blocks.
    texts = rows.select(*DIGEST, "text").sortWithinPartitions(DIGEST)
    sums = deliver(
        due.union(texts.mapInArrow(wave.ask, PARCEL_SCHEMA)), n_partitions, wave.answer
    )
    schema = ", ".join(
        [*(f"{c} long" for c in DOCUMENT.names), *(f"{c} double" for c in SCORES)]
    )
    scored = deliver(sums, n_partitions, _add_up, schema)
    return staged(
        scored.groupBy(*DOCUMENT.names).agg(*(F.min(c).alias(c) for c in SCORES))
    )


@dataclass(frozen=True)
class _Wave:
    """What the tasks do that score one part of the cells."""

    number: int
    layout: Layout
    sampling: Sampling
    roots: Sequence[Root]
    lanes: Mapping[int, int]

    @property
    def all_totals(self) -> np.dtype:
        """A key's totals in all samples, in no more precision than probabilities need."""
        return np.dtype(
            [("count", "i8"), *((f, "f4", (len(self.roots),)) for f in SAMPLED_FIELDS)]
        )

    def holds(self, cells: np.ndarray | Column) -> np.ndarray | Column:
        size = math.ceil(self.layout.n_cells / self.sampling.n_waves)
        return (cells >= self.number * size) & (cells < (self.number + 1) * size)

    def look_up_fixed_totals(self, shard: int, mail: Mail) -> Iterator[pa.RecordBatch]:
        samples = records_of(next(mail)[1], TOTALS)[0].to_matrix()
        totals = np.empty(samples.shape[1], self.all_totals)
        totals["count"] = samples["count"][0]
        for name in SAMPLED_FIELDS:
            totals[name] = samples[name].T
        for _, batches in mail:
            slots, cells = records_of(batches, np.int32)
            answers = Ragged(totals.take(slots.values), slots.offsets)
            yield parcels(answers, target=cells, kind=Kind.FIXED_TOTALS, origin=shard)

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes = pd.Series(self.lanes, dtype="int64")
        for position, block in enumerate(sliced(batches, SCORING_BLOCK_BYTES)):
            number = TaskContext.get().partitionId() << 32 | position
            asked, cells, lengths = self._questions(block["text"])
            questions, targets = by_target(asked, cells)
            lane = (
                hash((number, position))
                % lanes.reindex(targets, fill_value=1).to_numpy()
            )
            yield parcels(
                questions, target=targets, lane=lane, kind=Kind.QUESTIONS, origin=number
            )
            listed = np.rec.fromarrays(
                [*(block[name] for name in DIGEST), lengths], dtype=DOCUMENT
            )
            yield parcels(Ragged.of_one(listed), target=number, kind=Kind.DOCUMENTS)

    def _questions(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The question and cell of each token in this wave, and each text's number of tokens."""
        parts = []
        for rows in text_slices(texts, CACHED_SLICE_BYTES):
            grams, lengths = grams_of(texts[rows], self.sampling.order)
            cells = self.layout.cells(grams)
            due = np.flatnonzero(self.holds(cells))
            asked = np.empty(len(due), QUESTION)
            asked["gram"] = gram_keys(grams.T.take(due, axis=1).T)
            asked["document"] = rows.start + owners(lengths).take(due)
            parts.append((asked, cells.take(due), lengths))
        return map(np.concatenate, zip(*parts))

    def answer(self, cell: int, mail: Mail) -> Iterator[pa.RecordBatch]:
        """The cell's model arrives first and is held. Its questions are streamed."""
        model = {Kind.FIXED_TOTALS: [], Kind.FREE_TOTALS: []}
        for kind, batches in mail:
            if kind == Kind.QUESTIONS:
                grams, scores = self._scores_of_grams(model)
                yield from (
                    _sums_per_document(batch, grams, scores, cell) for batch in batches
                )
            elif kind == Kind.DOCUMENTS:
                yield from batches
            else:
                model[kind] = list(batches)

    def _scores_of_grams(self, model: dict) -> tuple[pd.Index, np.ndarray]:
        """The keys of a cell's n-grams, and a row with what a token of each adds to the scores."""
        arrays = decompressed(model.pop(Kind.FIXED_CELL) + model.pop(Kind.FREE_CELL))
        fixed, free = map(Cell.from_arrays, arrays)
        n_samples = len(self.roots)
        packed = records_of(model.pop(Kind.FIXED_TOTALS), self.all_totals)[0].values
        fixed_totals = (
            {"count": packed["count"]}
            | {f: packed[f][:, i].astype(float) for f in SAMPLED_FIELDS}
            for i in range(n_samples)
        )
        free_totals = np.split(
            records_of(model[Kind.FREE_TOTALS], TOTALS)[0].values, n_samples
        )
        only_seating = fixed.first_seating(self.sampling.prior)
        scores = [
            self._scores(fixed, [only_seating] * n_samples, fixed_totals),
            self._scores(free, decompressed(model[Kind.SEATING]), free_totals),
        ]
        return pd.Index(np.append(fixed.gram_keys(), free.gram_keys())), np.concatenate(
            scores
        )

    def _scores(
        self, cell: Cell, seatings: Iterable, totals_by_sample: Iterable
    ) -> np.ndarray:
        chances = 0
        for tables, totals, root in zip(
            seatings, totals_by_sample, self.roots, strict=True
        ):
            chances += cell.chances(
                tables, totals, root, self.sampling.prior, len(tables)
            )
        counts, words = totals["count"], cell.words()
        base_scores = np.log10((counts + 1) / (root.n_tokens + root.n_words + 1))
        scores = np.log10(chances / len(self.roots))
        return np.column_stack(
            [scores, base_scores.take(words), (counts > 0).take(words)]
        )


def _sums_per_document(
    batch: pa.RecordBatch, grams: pd.Index, scores: np.ndarray, cell: int
) -> pa.RecordBatch:
    questions, blocks = records_of([batch], QUESTION)
    documents = questions.values["document"]
    of_tokens = scores.take(grams.get_indexer(questions.values["gram"].copy()), axis=0)
    starts = run_offsets(questions.owners << 16 | documents)[:-1]
    columns = (np.add.reduceat(column, starts) for column in of_tokens.T)
    sums = np.rec.fromarrays([documents[starts], *columns], dtype=SUM)
    per_block = Ragged(sums, np.searchsorted(starts, questions.offsets))
    return parcels(per_block, target=blocks, kind=Kind.SUMS, origin=cell)


def _add_up(_block: int, mail: Mail) -> Iterator[pa.RecordBatch]:
    listed = records_of(next(mail)[1], DOCUMENT)[0].values
    columns = {name: np.zeros(len(listed)) for name in SCORES}
    for batch in (batch for _, batches in mail for batch in batches):
        sums = records_of([batch], SUM)[0].values
        for name in SCORES:
            columns[name] += np.bincount(sums["document"], sums[name], len(listed))
    yield pa.record_batch(
        {name: listed[name].copy() for name in DOCUMENT.names} | columns
    )
