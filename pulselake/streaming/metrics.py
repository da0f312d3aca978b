"""Sample the platform's volume metrics by streaming from its own tables.

Each batch is merged into a counts table for every sample time its rows contribute to, even if that sample is not due
yet. The sampling range is applied only when samples are written, so it can advance, or change after a restart.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import EPOCH, HOUR, ceil_datetime, to_micros, utc_now
from pulselake.operators.keyed import get_time_range
from pulselake.operators.ticks import Ticks
from pulselake.operators.volumes import (
    VolumeMetric,
    assign_sample_spans,
    count_per_sample,
    build_samples_from_counts,
    sum_counts,
)
from pulselake.session import cached
from pulselake.sources.schemas import METRICS
from pulselake.sources.store import Store
from pulselake.streaming.runner import start

STREAMED_METRICS = replace(
    METRICS, name="streamed_metric_samples", period=HOUR, revisable=True
)
_METRIC_COUNTS = replace(
    STREAMED_METRICS,
    name="streamed_metric_counts",
    ddl="metric_ts timestamp, metric_name string, metric_value bigint",
)


def start_health_metrics(
    streams: Mapping[VolumeMetric, DataFrame],
    store: Store,
    samples: Ticks,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Maintain each stream's volume at each sample time in `STREAMED_METRICS`.

    Sample times are aligned to multiples of the step. If `samples` has no end, each batch writes samples up to the
    current `clock` time. Unlike the periodic job, this reads each row once and updates a sample when late rows arrive.
    """
    schedule = Ticks(samples.step)
    sampler = _MetricSampler(store, tuple(streams), samples, clock, samples.start)

    def write_batch(spans_df: DataFrame, label: str) -> None:
        with cached(count_per_sample(spans_df, schedule)) as counts_df:
            affected_range = get_time_range(counts_df, "metric_ts")
            store[_METRIC_COUNTS].merge(counts_df, sum_counts, label)
        sampler.catch_up(label, affected_range and affected_range.earliest)

    if not store[_METRIC_COUNTS].is_new():
        sampler.catch_up()
    return start(
        assign_sample_spans(streams, schedule),
        store,
        "health_metrics",
        write_batch,
        every,
    )


@dataclass
class _MetricSampler:
    store: Store
    volumes: tuple[VolumeMetric, ...]
    samples: Ticks
    clock: Callable[[], datetime]
    written_to: datetime

    def catch_up(
        self, label: str | None = None, updated_since: datetime | None = None
    ) -> None:
        """Upsert the samples that are newly due, along with those whose counts have changed."""
        start_ts = max(
            min(self.written_to, updated_since or self.written_to), self.samples.start
        )
        pending = Ticks(
            self.samples.step,
            ceil_datetime(start_ts, self.samples.step),
            self.samples.end or self.clock(),
        )
        if pending.start <= pending.end:
            samples_df = build_samples_from_counts(
                self.store[_METRIC_COUNTS].read(pending.start), self.volumes, pending
            )
            write_label = (
                f"{label or 'launch'}-{to_micros(pending.start - EPOCH)}-{pending.last}"
            )
            self.store[STREAMED_METRICS].upsert(
                samples_df, write_label, since=pending.start
            )
            self.written_to = pending.end
