"""Score each row against its series' exponentially weighted mean and standard deviation.

The recurrence is sequential, but a long series is still distributed across tasks using a parallel prefix scan. Each
block is first reduced to a summary. Scanning the summaries in order gives every block's exact initial state, and
all blocks are then scored in parallel.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.recurrence import BlockSummary, EwmaRecurrence, EwmaState
from pulselake.functions.times import to_micros
from pulselake.operators.blocks import (
    Blocks,
    Bucket,
    to_row_tuples,
    build_output_schema,
    append_arrow_columns,
)
from pulselake.operators.keyed import union_all

DEFAULT_SPAN = 20
NEGLIGIBLE_TOLERANCE = 1e-9
STATE_DDL = "last_micros bigint, last_value double, residual double, variance double, rows_seen bigint"

_PASS_DDL = "span int, tick bigint"
_BLOCK_SUMMARY_DDL = (
    "rows bigint, first_micros bigint, first_value double, residual_sum double"
)
_BLOCK_CONTEXT_DDL = "rows_before bigint, rows_after bigint"
_SCORE_DDL = "rows_seen bigint, ewma_mean double, ewma_std double, z double, residual double, variance double"
_MAX_BATCH_CELLS = 50_000


def compute_ewma_scores(
    series: Blocks,
    spans: Sequence[int] = (DEFAULT_SPAN,),
    *,
    min_rows: int = 1,
    tail: int | None = None,
    min_z: float | None = None,
    idle: timedelta | None = None,
    resume: DataFrame | None = None,
) -> DataFrame:
    """Score the `value` of each row in `series` once per `span`, adding `ewma_mean`, `ewma_std`, `z` and `rows_seen`.

    `ewma_std` and `z` are null as long as every value equals the first. Rows with a `first_tick` and a `last_tick`
    are scored once per `tick` in that range, against the rows visible at that tick.

    `min_rows` drops shorter series, `tail` keeps only each series' last rows, and `min_z` drops rows with a smaller
    `|z|`. A gap longer than `idle` resets the series' state.

    When `idle` is set, the series are treated as ongoing: the last row of each is always returned, and `residual`
    and `variance` are populated only on that row. To continue in a later call, pass the result through
    `get_latest_states` and supply it as `resume`.
    """
    scan = _Scan(
        series.order[0],
        tuple(spans),
        to_micros(idle) if idle else math.inf,
        min_rows,
        tail,
        min_z,
    )
    schema = build_output_schema(
        series.rows, series.columns, f"{_PASS_DDL}, {_SCORE_DDL}"
    )
    return series.apply(
        scan.score, schema, _compute_block_initial_states(series, scan, resume)
    )


def get_latest_states(scores: DataFrame) -> DataFrame:
    """Return the state of each series after its last scored event."""
    last_rows = scores.where("residual IS NOT NULL")
    return last_rows.withColumns(
        {"last_micros": F.unix_micros("event_ts"), "last_value": F.col("value")}
    )


def _compute_block_initial_states(
    series: Blocks, scan: "_Scan", resume: DataFrame | None
) -> DataFrame | None:
    """Compute the initial state and the preceding and following row counts for blocks of split or resumed series."""
    if resume is not None:
        zeros = dict.fromkeys(
            ("tick", "rows_before", "rows_after"), F.lit(0).cast("bigint")
        )
        resume = resume.select(*series.keys, "span", *EwmaState._fields).withColumns(
            zeros
        )
    if not series.is_cut:
        return resume
    # Summarizing all rows reuses the scoring shuffle, which is cheaper when most rows need a summary anyway.
    to_summarize = series if series.mostly_cut else series.cut_groups()
    schema = build_output_schema(
        series.rows,
        [*series.block_key, "block_count"],
        f"{_PASS_DDL}, {_BLOCK_SUMMARY_DDL}, {STATE_DDL}",
    )
    summaries = (
        to_summarize.apply(scan.digest, schema)
        .where("block_count > 1")
        .drop("block_count")
    )
    if resume is not None:
        summaries = union_all([summaries, resume.withColumn("block", F.lit(-1))])
    estimated_rows = series.cut_count if resume is None else series.row_count
    summary_groups = Blocks(
        summaries, (*series.keys, "span", "tick"), ("block",), estimated_rows
    )
    return summary_groups.apply(
        scan.chain,
        build_output_schema(
            summaries,
            series.block_key,
            f"{_PASS_DDL}, {_BLOCK_CONTEXT_DDL}, {STATE_DDL}",
        ),
    )


class _PassBatch(NamedTuple):
    """A batch of concatenated passes. A pass covers the rows of one block that are visible at one tick.

    `picks` holds the row indices of all passes. The other arrays hold each pass's block, tick and offset in `picks`.
    """

    blocks: np.ndarray
    ticks: np.ndarray
    heads: np.ndarray
    picks: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.heads, append=len(self.picks))


@dataclass(frozen=True)
class _Scan:
    """The three executor-side steps of the prefix scan: `digest`, `chain` and `score`."""

    time_column: str
    spans: tuple[int, ...]
    idle_micros: float
    min_rows: int
    tail: int | None
    min_z: float | None

    def digest(self, bucket: Bucket) -> pa.Table:
        """Return one row per block with its summary and its final state when processed in isolation."""
        tables = []
        for recurrence, passes, values, times in self._passes(bucket):
            starts = passes.heads
            ends = passes.heads + passes.lengths - 1
            residual, variance, rows_seen = recurrence.run(values, times, starts)
            summary = BlockSummary(
                passes.lengths,
                times[starts],
                values[starts],
                np.add.reduceat(residual, starts),
            )
            local_state = EwmaState(
                times[ends],
                values[ends],
                residual[ends],
                variance[ends],
                rows_seen[ends],
            )
            first_rows = bucket.rows.take(passes.picks[starts])
            span = np.full(len(starts), recurrence.span)
            tables.append(
                append_arrow_columns(
                    first_rows,
                    span=span,
                    tick=passes.ticks,
                    **summary._asdict(),
                    **local_state._asdict(),
                )
            )
        return pa.concat_tables(tables)

    def chain(self, summaries: Bucket) -> pa.Table:
        """Return one row per block with its initial state."""
        blocks = summaries.rows.to_pylist()
        return pa.Table.from_pylist(
            [
                context
                for series in summaries.slices()
                for context in self._entries(blocks[series])
            ]
        )

    def score(self, bucket: Bucket, block_contexts: pa.Table | None = None) -> pa.Table:
        """Return the selected rows with their scores. A block missing from `block_contexts` is a complete series."""
        keys, context_by_key = bucket.keys(), {}
        if block_contexts is not None:
            context_by_key = dict(
                zip(
                    to_row_tuples(
                        block_contexts.select([*bucket.key_names, "span", "tick"])
                    ),
                    block_contexts.to_pylist(),
                )
            )
        tables = []
        for recurrence, passes, values, times in self._passes(bucket):
            pass_ids = zip(passes.blocks.tolist(), passes.ticks.tolist())
            pass_contexts = [
                context_by_key.get((*keys[block], recurrence.span, tick), {})
                for block, tick in pass_ids
            ]
            residual, variance, rows_seen = recurrence.run(
                values, times, passes.heads, list(map(_state_from_row, pass_contexts))
            )
            std = np.sqrt(np.where(variance > 0, variance, np.nan))
            z = residual / std
            z[np.abs(z) < NEGLIGIBLE_TOLERANCE] = 0.0
            selected, resumable = self._select(z, passes.lengths, pass_contexts)
            output_indices = np.flatnonzero(selected | resumable)
            columns = {
                "span": np.full(len(z), recurrence.span),
                "tick": np.repeat(passes.ticks, passes.lengths),
                "rows_seen": rows_seen,
                "ewma_mean": values - residual,
                "ewma_std": std,
                "z": z,
                "residual": np.where(resumable, residual, np.nan),
                "variance": np.where(resumable, variance, np.nan),
            }
            nan_as_null = {
                name: pa.array(column[output_indices], from_pandas=True)
                for name, column in columns.items()
            }
            tables.append(
                append_arrow_columns(
                    bucket.rows.take(passes.picks[output_indices]), **nan_as_null
                )
            )
        return pa.concat_tables(tables)

    def _entries(self, blocks: list[dict]) -> Iterator[dict]:
        """Yield each block's initial state from one series' summaries. A resume state comes first, as block -1."""
        resume_row = blocks.pop(0) if blocks[0]["block"] < 0 else {}
        if not blocks:
            yield {**resume_row, "block": 0}
        state = _state_from_row(resume_row)
        rows_before = 0
        rows_after = sum(block["rows"] for block in blocks)
        for block in blocks:
            rows_after -= block["rows"]
            initial_state = (
                state._asdict() if state else dict.fromkeys(EwmaState._fields)
            )
            yield {
                **block,
                **initial_state,
                "rows_before": rows_before,
                "rows_after": rows_after,
            }
            summary = BlockSummary(*(block[name] for name in BlockSummary._fields))
            state = EwmaRecurrence(block["span"], self.idle_micros).advance(
                state, summary, _state_from_row(block)
            )
            rows_before += block["rows"]

    def _select(
        self, z: np.ndarray, lengths: np.ndarray, pass_contexts: list[dict]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the rows that match the filters and the rows that hold a resumable state."""
        rows_before, rows_after = (
            np.array([context.get(name, 0) for context in pass_contexts])
            for name in ("rows_before", "rows_after")
        )
        rows_remaining = np.repeat(
            np.cumsum(lengths) + rows_after - 1, lengths
        ) - np.arange(len(z))
        selected = np.repeat(
            rows_before + lengths + rows_after >= self.min_rows, lengths
        )
        if self.tail is not None:
            selected &= rows_remaining < self.tail
        if self.min_z is not None:
            selected &= np.abs(z) >= self.min_z
        return selected, (rows_remaining == 0) & math.isfinite(self.idle_micros)

    def _passes(
        self, bucket: Bucket
    ) -> Iterator[tuple[EwmaRecurrence, _PassBatch, np.ndarray, np.ndarray]]:
        """Yield the recurrence, passes, values and timestamps for each combination of pass batch and span."""
        values = bucket.rows["value"].to_numpy()
        times = bucket.rows[self.time_column].cast(pa.int64()).to_numpy()
        for passes in _build_pass_batches(bucket):
            for span in self.spans:
                yield EwmaRecurrence(span, self.idle_micros), passes, values[
                    passes.picks
                ], times[passes.picks]


def _build_pass_batches(bucket: Bucket) -> Iterator[_PassBatch]:
    rows = bucket.rows
    blocks = np.arange(len(bucket.heads))
    if "first_tick" not in rows.column_names:
        yield _PassBatch(
            blocks, np.zeros_like(blocks), bucket.heads, np.arange(rows.num_rows)
        )
        return
    block_by_row = np.repeat(blocks, bucket.lengths)
    for ticks, row_indices in iter_tick_row_batches(
        rows["first_tick"].to_numpy(), rows["last_tick"].to_numpy()
    ):
        starts = np.flatnonzero(
            np.diff(
                (ticks - ticks[0]) * len(blocks) + block_by_row[row_indices], prepend=-1
            )
        )
        yield _PassBatch(
            block_by_row[row_indices[starts]], ticks[starts], starts, row_indices
        )


def iter_tick_row_batches(
    first_ticks: np.ndarray, last_ticks: np.ndarray, batch_size: int = _MAX_BATCH_CELLS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every (tick, row) pair with `first_ticks[row] <= tick <= last_ticks[row]`, sorted by tick, then row.

    Each batch has about `batch_size` pairs and never splits a tick. The sweep line tracks only rows with an active
    span, so the cost scales with the number of pairs rather than the length of the time range.
    """
    valid_rows = np.flatnonzero(first_ticks <= last_ticks)
    if not len(valid_rows):
        return
    rows_by_start = valid_rows[np.argsort(first_ticks[valid_rows], kind="stable")]
    span_starts = first_ticks[rows_by_start]
    span_stops = np.sort(last_ticks[rows_by_start]) + 1
    all_ticks = np.arange(span_starts[0], span_stops[-1])
    active_counts = np.searchsorted(span_starts, all_ticks, "right") - np.searchsorted(
        span_stops, all_ticks, "right"
    )
    batch_starts = all_ticks[
        np.flatnonzero(np.diff(np.cumsum(active_counts) // batch_size, prepend=-1))
    ]

    active_rows = rows_by_start[:0]
    for start, stop in pairwise([*batch_starts, span_stops[-1]]):
        new_rows = rows_by_start[slice(*np.searchsorted(span_starts, [start, stop]))]
        active_rows = np.sort(
            np.concatenate([active_rows[last_ticks[active_rows] >= start], new_rows])
        )
        clipped_starts = np.maximum(first_ticks[active_rows], start)
        tick_counts = np.minimum(last_ticks[active_rows] + 1, stop) - clipped_starts
        ticks = np.arange(tick_counts.sum()) + np.repeat(
            clipped_starts + tick_counts - np.cumsum(tick_counts), tick_counts
        )
        order = np.argsort(ticks, kind="stable")
        yield ticks[order], np.repeat(active_rows, tick_counts)[order]


def _state_from_row(row: dict) -> EwmaState | None:
    return (
        EwmaState(*(row[name] for name in EwmaState._fields))
        if row.get("rows_seen")
        else None
    )
