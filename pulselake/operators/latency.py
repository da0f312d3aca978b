"""Event throughput and ingestion latency metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    arrived_within,
    arrival_delay_seconds,
    floor_timestamp,
)
from pulselake.operators.aggregates import BATCH_LOOKBACK, GOLD_LOOKBACK
from pulselake.operators.percentiles import compute_exact_percentiles

ON_TIME_THRESHOLD = 30 * SECOND
LATENCY_PERCENTILES = {"latency_p50_seconds": 0.5, "latency_p95_seconds": 0.95}


def compute_latency_percentiles(
    events: DataFrame, keys: Sequence[str], per_tick: bool = False
) -> DataFrame:
    return compute_exact_percentiles(
        events, keys, arrival_delay_seconds(), LATENCY_PERCENTILES, per_tick
    )


def compute_throughput_and_latency(
    events: DataFrame, window: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute events per second and exact latency percentiles per source and tumbling event-time window."""
    keys = ["window_start", "source"]
    return compute_latency_percentiles(
        events.withColumn("window_start", floor_timestamp("event_ts", window)), keys
    ).select(
        *keys,
        F.col("value_count").alias("throughput_events"),
        (F.col("value_count") / window.total_seconds()).alias("eps"),
        *LATENCY_PERCENTILES,
    )


def estimate_latency_percentiles(
    events: DataFrame, window: timedelta = HOUR, rank_error: float = 0.001
) -> DataFrame:
    """Estimate latency percentiles per source and ingest hour with a single-pass, fixed-memory mergeable sketch."""
    approx_percentiles = F.percentile_approx(
        arrival_delay_seconds(), list(LATENCY_PERCENTILES.values()), int(1 / rank_error)
    )
    grouped = events.groupBy(
        floor_timestamp("ingest_ts", window).alias("hour_start"), "source"
    )
    return grouped.agg(
        F.count("*").alias("events"),
        *(
            approx_percentiles[index].alias(name)
            for index, name in enumerate(LATENCY_PERCENTILES)
        ),
    )


def count_by_lateness_tier(events: DataFrame) -> DataFrame:
    """Count events per series by lateness: on time, within the gold lookback, within the batch lookback, or later."""
    on_time, in_gold, in_batch = (
        arrived_within(limit)
        for limit in (ON_TIME_THRESHOLD, GOLD_LOOKBACK, BATCH_LOOKBACK)
    )
    return events.groupBy("source", "key").agg(
        F.count("*").alias("events"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(in_gold & ~on_time).alias("late_in_gold"),
        F.count_if(in_batch & ~in_gold).alias("batch_only"),
        F.count_if(~in_batch).alias("beyond_batch"),
    )
