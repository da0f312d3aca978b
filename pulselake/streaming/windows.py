"""Sliding-window quality and accuracy metrics, updated whenever an event or alert arrives, however late.

No watermark could bound this state, so it is stored in a fact table instead of executor memory. Each batch appends
its facts, recomputes only the affected windows, and upserts their results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulselake.feeds import filter_known_sources
from pulselake.functions.times import HOUR, MINUTE, SECOND, floor_timestamp, to_micros
from pulselake.operators import evaluation, quality
from pulselake.operators.keyed import broadcast_if_small, union_all
from pulselake.operators.ticks import Ticks
from pulselake.session import cached
from pulselake.sources.schemas import Schema
from pulselake.sources.store import Store
from pulselake.streaming.runner import start

QUALITY_WINDOWS = Schema(
    "dq_windows",
    """window_start timestamp, source string, check_name string, status string,
    total_rows bigint, failed_rows bigint, measure double""",
    time_column="window_start",
    key=("window_start", "source", "check_name"),
    period=HOUR,
    revisable=True,
)
EVALUATION_WINDOWS = Schema(
    "evaluation_windows",
    """window_start timestamp, source string, method string, throughput_events bigint, eps double,
    tp bigint, fp bigint, fn bigint, precision double, recall double, f1 double""",
    time_column="window_start",
    key=("window_start", "source", "method"),
    period=HOUR,
    revisable=True,
)
_QUALITY_FACTS = Schema(
    "dq_window_facts",
    "event_id string, source string, key string, event_ts timestamp, value double, ingest_ts timestamp",
    time_column="event_ts",
    period=30 * MINUTE,
    sliced=True,
)
_EVALUATION_FACTS = Schema(
    "evaluation_window_facts",
    """source string, event_ts timestamp, event_id string,
    events bigint, ewma_alerts bigint, forest_alerts bigint, all_alerts bigint""",
    time_column="event_ts",
    period=30 * MINUTE,
    sliced=True,
)
_SLOT_KEYS = ["source", "tick"]


def start_quality_windows(
    events: DataFrame,
    store: Store,
    every: timedelta | None = None,
    length: timedelta = quality.CHECK_WINDOW,
    slide: timedelta = 15 * SECOND,
) -> StreamingQuery:
    """Maintain each quality check's result per source and sliding window in `QUALITY_WINDOWS`."""

    def compute_results(spans_df: DataFrame) -> DataFrame:
        return quality.grade(quality.count_violations_per_tick(spans_df))

    windows = _RevisableWindows(
        store, _QUALITY_FACTS, QUALITY_WINDOWS, length, slide, compute_results
    )
    return start(
        filter_known_sources(events).select(*_QUALITY_FACTS.columns),
        store,
        "dq_windows",
        windows.add,
        every,
    )


def start_evaluation_windows(
    events: DataFrame,
    alerts: DataFrame,
    store: Store,
    every: timedelta | None = None,
    length: timedelta = evaluation.EVALUATION_WINDOW,
    slide: timedelta = 30 * SECOND,
) -> StreamingQuery:
    """Maintain each detection method's accuracy per source and sliding window in `EVALUATION_WINDOWS`.

    An alert may arrive before its event or long after it. Once both have arrived, the false positive or false negative
    becomes a true positive.
    """

    def compute_results(spans_df: DataFrame) -> DataFrame:
        return evaluation.with_throughput(
            evaluation.compute_accuracy_per_tick(spans_df), length
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        windows.add(
            evaluation.aggregate_observations(batch_df, ["source", "event_ts"]), label
        )

    windows = _RevisableWindows(
        store, _EVALUATION_FACTS, EVALUATION_WINDOWS, length, slide, compute_results
    )
    slot_cols = ["source", floor_timestamp("event_ts", slide).alias("event_ts")]
    observations_df = union_all(
        [
            evaluation.build_event_observations(events, slot_cols),
            evaluation.build_alert_observations(alerts, slot_cols),
        ]
    )
    return start(
        filter_known_sources(observations_df),
        store,
        "evaluation_windows",
        write_batch,
        every,
    )


@dataclass(frozen=True)
class _RevisableWindows:
    store: Store
    facts: Schema
    results: Schema
    length: timedelta
    slide: timedelta
    compute: Callable[[DataFrame], DataFrame]

    def __post_init__(self):
        if self.length % self.slide or self.facts.period % self.slide:
            raise ValueError(
                f"The slide must divide both the window length and {self.facts.period}."
            )

    def add(self, facts_df: DataFrame, label: str) -> None:
        fact_table = self.store[self.facts]
        is_first_batch = fact_table.is_new()
        appended_df = fact_table.append(facts_df, label)
        if is_first_batch:
            self._keep(self._results_of(appended_df), label)
            return
        overlap = self.length // self.slide - 1
        affected_slots_df = self._in_slots(appended_df).select(*_SLOT_KEYS).distinct()
        with cached(
            self._facts_in(
                broadcast_if_small(_expand_slots(affected_slots_df, overlap, overlap))
            )
        ) as window_facts_df:
            self._keep(
                self._results_of(window_facts_df).join(
                    _expand_slots(affected_slots_df, overlap, 0),
                    _SLOT_KEYS,
                    "left_semi",
                ),
                label,
            )

    @property
    def _starts(self) -> Ticks:
        return Ticks(self.slide)

    def _in_slots(self, facts_df: DataFrame) -> DataFrame:
        return facts_df.withColumn("tick", self._starts.at_or_before("event_ts"))

    def _facts_in(self, slots_df: DataFrame) -> DataFrame:
        """Read the stored facts for `slots_df`, pruning partitions and pushing the time range down to the scan."""
        slot_times_df = slots_df.withColumn("event_ts", self._starts.time())
        period = floor_timestamp("event_ts", self.facts.period)
        tick_ranges = (
            slot_times_df.groupBy(F.unix_seconds(period))
            .agg(F.min("tick"), F.max("tick") + 1)
            .collect()
        )
        periods, start_ticks, end_ticks = (
            zip(*tick_ranges) if tick_ranges else ((), [0], [0])
        )
        start_ts, end_ts = (
            F.timestamp_micros(F.lit(tick * to_micros(self.slide)))
            for tick in (min(start_ticks), max(end_ticks))
        )
        stored_df = (
            self.store[self.facts]
            .read(periods=periods)
            .filter(F.col("event_ts").between(start_ts, end_ts))
        )
        return (
            self._in_slots(stored_df)
            .join(slots_df, _SLOT_KEYS, "left_semi")
            .drop("tick")
        )

    def _results_of(self, facts_df: DataFrame) -> DataFrame:
        return self.compute(self._starts.windows(facts_df, self.length))

    def _keep(self, results_df: DataFrame, label: str) -> None:
        self.store[self.results].upsert(
            results_df.withColumn("window_start", self._starts.time()), label
        )


def _expand_slots(slots_df: DataFrame, before: int, after: int) -> DataFrame:
    tick = F.col("tick")
    return slots_df.select(
        "source", F.explode(F.sequence(tick - before, tick + after)).alias("tick")
    ).distinct()
