"""Aggregate over sliding windows and replayed runs without duplicating each event into every window.

A tick is the index of a window or run. A span is the inclusive range of ticks that an event contributes to. Spans
are aggregated with a running sum of deltas at their endpoints, so the work scales with events plus ticks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import EPOCH, to_micros
from pulselake.operators.keyed import join_on_equal_or_null

SPAN_COLUMNS = ("first_tick", "last_tick")

_PAGE_BITS = 5


@dataclass(frozen=True)
class Ticks:
    """Timestamps every `step` from `start` to `end` inclusive. Unbounded in both directions if `end` is None."""

    step: timedelta
    start: datetime = EPOCH
    end: datetime | None = None

    @property
    def last(self) -> int:
        return (self.end - self.start) // self.step

    def at_or_before(self, ts: Column | str, offset: timedelta = timedelta()) -> Column:
        """Return the latest tick at or before `ts + offset`."""
        elapsed = F.unix_micros(ts) + to_micros(offset - (self.start - EPOCH))
        step = F.lit(to_micros(self.step))
        return F.call_function("div", elapsed - F.pmod(elapsed, step), step)

    def at_or_after(self, ts: Column | str) -> Column:
        return self.at_or_before(ts, self.step - timedelta(microseconds=1))

    def time(self) -> Column:
        """Convert the `tick` column to a timestamp."""
        return F.timestamp_micros(
            F.col("tick") * to_micros(self.step) + to_micros(self.start - EPOCH)
        )

    def spans(self, df: DataFrame, first_tick: Column, last_tick: Column) -> DataFrame:
        """Add span columns clamped to the schedule's bounds, dropping rows whose span is empty."""
        if self.end is not None:
            first_tick = F.greatest(first_tick, F.lit(0))
            last_tick = F.least(last_tick, F.lit(self.last))
        bounds = {
            "first_tick": first_tick.cast("bigint"),
            "last_tick": last_tick.cast("bigint"),
        }
        return df.withColumns(bounds).filter("first_tick <= last_tick")

    def throughout(self, df: DataFrame) -> DataFrame:
        return self.spans(df, F.lit(0), F.lit(self.last))

    def windows(self, df: DataFrame, length: timedelta) -> DataFrame:
        """Assign each row the span of sliding windows `[tick, tick + length)` that contain its `event_ts`."""
        return self.spans(
            df,
            self.at_or_before("event_ts", -length) + 1,
            self.at_or_before("event_ts"),
        )

    def lookbacks(self, df: DataFrame, lookback: timedelta) -> DataFrame:
        """Assign each row the span of runs at which it is already ingested and `event_ts` is at most `lookback` old."""
        return self.spans(
            df, self.at_or_after("ingest_ts"), self.at_or_before("event_ts", lookback)
        )


def to_disjoint_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Split each group's overlapping spans into disjoint spans, summing `measures` over each.

    The output `spans` column is the number of overlapping input spans. Deltas are pre-aggregated, so each window
    partition has at most one row per tick regardless of group size.
    """
    measure_exprs = {
        "spans": F.lit(1),
        **{name: F.coalesce(F.col(name), F.lit(0)) for name in measures},
    }
    sign = F.col("sign")
    endpoints_df = spans.withColumn("sign", F.explode(F.lit([1, -1])))
    tick = (
        F.when(sign > 0, F.col("first_tick"))
        .otherwise(F.col("last_tick") + 1)
        .alias("tick")
    )
    deltas_df = endpoints_df.groupBy(*keys, tick).agg(
        *(F.sum(sign * expr).alias(name) for name, expr in measure_exprs.items())
    )
    tick_window = Window.partitionBy(*keys).orderBy("tick")
    running_totals_df = deltas_df.select(
        *keys,
        F.col("tick").alias("first_tick"),
        (F.lead("tick").over(tick_window) - 1).alias("last_tick"),
        *(F.sum(name).over(tick_window).alias(name) for name in measure_exprs),
    )
    return running_totals_df.filter("spans > 0")


def explode_ticks(spans: DataFrame) -> DataFrame:
    return spans.withColumn("tick", F.explode(F.sequence(*SPAN_COLUMNS)))


def join_ticks(spans: DataFrame, ticked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each span to the rows of `ticked` that have matching `keys` and a `tick` within the span.

    Bucketing ticks into pages turns the range join into an equi-join that compares each span only with nearby ticks.
    """
    first_page, last_page, page = (
        F.shiftright(name, _PAGE_BITS) for name in (*SPAN_COLUMNS, "tick")
    )
    paged_df = spans.withColumn("page", F.explode(F.sequence(first_page, last_page)))
    joined_df = join_on_equal_or_null(
        paged_df, ticked.withColumn("page", page), [*keys, "page"]
    )
    return joined_df.filter("tick BETWEEN first_tick AND last_tick").drop("page")


def sum_per_tick(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` for each group and tick covered by at least one span. Null measures are treated as 0."""
    return explode_ticks(to_disjoint_spans(spans, keys, measures)).select(
        *keys, "tick", *measures
    )
