"""Distributed Gibbs sampling for a Pitman-Yor n-gram model partitioned into cells.

In each iteration, every cell resamples its Chinese restaurant process table counts (its *seating*).
A shuffle by word then aggregates the counts into vocabulary *shards*, which resample the root.
Between shuffles, each cell uses the last synchronized totals from the other cells, as in Newman et
al., "Distributed algorithms for topic models" (2009).

Most n-grams (*dishes*) occur only once, so their seating is fixed. Their counts are reported once,
and each shard adds them to the counts of the free n-grams, which are resampled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trialveil.llm.ngram_cells import MessageKind, CellLayout
from trialveil.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageGroups,
    group_by_target,
    compress_arrays,
    decompress_arrays,
    shuffle_messages,
    build_messages,
    unpack_messages,
)
from trialveil.llm.restaurants import (
    COUNTS_DTYPE,
    TOTALS_DTYPE,
    NgramPartition,
    PitmanYorPrior,
    RootStats,
    sample_root_tables,
    sum_counts_by_key,
)
from trialveil.llm.staging import staged
from trialveil.llm.texts import RaggedArray
from trialveil.operators.frames import union_all
from trialveil.session import discard

# Sentinel origin for a shard's aggregated fixed counts. It sorts before the per-cell reports.
ALL_FIXED = -1

# The sample index is encoded in the high bits of the origin.
SAMPLE_STEP = 1 << 40


@dataclass(frozen=True)
class SamplingParams:
    """Gibbs sampling parameters for an ``order``-gram model.

    The model is averaged over ``n_samples`` samples taken after ``burn_in`` iterations. Each
    iteration runs ``sweeps`` Gibbs sweeps per cell, and a cell covers about ``cell_tokens`` tokens.
    Scoring processes the cells in ``n_waves`` batches, reducing disk usage by that factor.
    """

    order: int = 2
    prior: PitmanYorPrior = PitmanYorPrior()
    burn_in: int = 1
    n_samples: int = 3
    sweeps: int = 3
    cell_tokens: int = 1_500_000
    n_waves: int = 3
    seed: int = 0


def is_kind(*kinds: MessageKind) -> Column:
    return col("kind").isin(list(map(int, kinds)))


def sample_seatings(
    cells_df: DataFrame, layout: CellLayout, params: SamplingParams
) -> tuple[DataFrame, Sequence[RootStats]]:
    """Run the sampler and return the model's messages and the root statistics for each sample."""
    fixed_df = _report_fixed_dishes(
        cells_df.filter(is_kind(MessageKind.FIXED_CELL)), layout
    )
    free_df = cells_df.filter(is_kind(MessageKind.FREE_CELL))
    fixed_reports_df = fixed_df.filter(is_kind(MessageKind.REPORTS))
    state_df, root = _run_iteration(free_df, fixed_reports_df, None, layout, params, 0)

    sample_dfs, roots = [], []
    for iteration in range(1, params.burn_in + params.n_samples + 1):
        previous_df = state_df
        input_df = free_df.union(
            previous_df.filter(is_kind(MessageKind.SEATING, MessageKind.FREE_TOTALS))
        )
        state_df, root = _run_iteration(
            input_df, fixed_reports_df, root, layout, params, iteration
        )
        if not sample_dfs:
            discard(previous_df)
        if iteration > params.burn_in:
            sample_dfs.append(
                state_df.withColumn(
                    "origin", col("origin") + len(sample_dfs) * SAMPLE_STEP
                )
            )
            roots.append(root)
    return union_all([cells_df, fixed_df, *sample_dfs]), roots


def _report_fixed_dishes(cells_df: DataFrame, layout: CellLayout) -> DataFrame:
    """Aggregate fixed counts into one report per shard, and map each cell's keys to slots in it."""

    def emit_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell_id, arrays in zip(
                batch["target"].to_pylist(), decompress_arrays([batch])
            ):
                cell = NgramPartition.from_arrays(arrays)
                yield _build_reports(
                    cell, cell.first_seating(PitmanYorPrior()), cell_id, layout
                )

    def aggregate_reports(
        shard_id: int, messages: MessageGroups
    ) -> Iterator[pa.RecordBatch]:
        reports, origins = unpack_messages(next(messages)[1], COUNTS_DTYPE)
        sums, slots = sum_counts_by_key(reports.values)
        yield build_messages(
            RaggedArray.of_one(sums),
            target=shard_id,
            kind=MessageKind.REPORTS,
            origin=ALL_FIXED,
        )
        slots_by_cell = RaggedArray(slots.astype(np.int32), reports.offsets)
        yield build_messages(
            slots_by_cell, target=shard_id, kind=MessageKind.SLOTS, origin=origins
        )

    return staged(
        shuffle_messages(
            cells_df.mapInArrow(emit_reports, MESSAGE_SCHEMA),
            layout.n_tasks,
            aggregate_reports,
        )
    )


def _build_reports(
    cell: NgramPartition,
    table_counts: list[np.ndarray],
    cell_id: int,
    layout: CellLayout,
) -> pa.RecordBatch:
    reports, shards = group_by_target(
        cell.report(table_counts), layout.shards(cell.keys)
    )
    return build_messages(
        reports, target=shards, kind=MessageKind.REPORTS, origin=cell_id
    )


def _run_iteration(
    cells_df: DataFrame,
    fixed_reports_df: DataFrame,
    root: RootStats | None,
    layout: CellLayout,
    params: SamplingParams,
    iteration: int,
) -> tuple[DataFrame, RootStats]:
    """Resample the cells and then the root, or initialize both if ``root`` is None.

    Random generators are seeded by cell and iteration, so task retries are deterministic.
    """
    prior = params.prior
    seed = (params.seed, iteration)
    root_rate = None
    if root is not None:
        root_rate = prior.draw_rate(root.tables, np.random.default_rng(seed)) / (
            root.n_words + 1
        )

    def resample_cell(
        cell_id: int, messages: MessageGroups
    ) -> Iterator[pa.RecordBatch]:
        (arrays,) = decompress_arrays(next(messages)[1])
        cell = NgramPartition.from_arrays(arrays)
        if root is None:
            table_counts = cell.first_seating(prior)
        else:
            (table_counts,) = decompress_arrays(next(messages)[1])
            totals = unpack_messages(next(messages, (None, ()))[1], TOTALS_DTYPE)[
                0
            ].values.copy()
            rng = np.random.default_rng([*seed, MessageKind.FREE_CELL, cell_id])
            for _ in range(params.sweeps):
                cell.sweep(table_counts, totals, root, prior, rng)
        yield build_messages(
            compress_arrays(table_counts), target=cell_id, kind=MessageKind.SEATING
        )
        yield _build_reports(cell, table_counts, cell_id, layout)

    def resample_root(
        shard_id: int, messages: MessageGroups
    ) -> Iterator[pa.RecordBatch]:
        for kind, batches in messages:
            if kind == MessageKind.SEATING:
                yield from batches
                continue
            reports, origins = unpack_messages(batches, COUNTS_DTYPE)
            rng = np.random.default_rng([*seed, MessageKind.ROOT, shard_id])
            totals, shard_stats = sample_root_tables(
                reports.values, root_rate, prior, rng
            )
            is_fixed = origins == ALL_FIXED
            responses = build_messages(
                RaggedArray(totals, reports.offsets),
                target=np.where(is_fixed, shard_id, origins),
                kind=np.where(
                    is_fixed, MessageKind.SHARD_TOTALS, MessageKind.FREE_TOTALS
                ),
                origin=shard_id,
            )
            yield (
                responses if iteration > params.burn_in else responses.filter(~is_fixed)
            )
            stats_array = np.array([astuple(shard_stats)])
            yield build_messages(
                compress_arrays([]),
                target=shard_id,
                kind=MessageKind.ROOT,
                figures=stats_array,
            )

    reports_df = shuffle_messages(cells_df, layout.n_tasks, resample_cell).union(
        fixed_reports_df
    )
    state_df = staged(shuffle_messages(reports_df, layout.n_tasks, resample_root))
    sum_exprs = [
        F.sum(col("figures")[index]) for index in range(len(fields(RootStats)))
    ]
    return state_df, RootStats(
        *(
            n or 0
            for n in state_df.filter(is_kind(MessageKind.ROOT)).agg(*sum_exprs).first()
        )
    )
