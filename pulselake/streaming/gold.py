"""Incrementally update the gold table from a stream of events.

Each batch's statistics are merged into the stored per-minute aggregates, so the table itself is the state. Lateness
is determined per event, from its event time and ingest time. With a watermark, a single future-dated event could mark
all other events as late.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import arrived_within
from pulselake.operators.aggregates import (
    GOLD_LOOKBACK,
    combine_statistics,
    compute_minute_statistics,
)
from pulselake.sources.schemas import GOLD
from pulselake.sources.store import Store
from pulselake.sources.topics import Topic
from pulselake.streaming.ingest import start_silver
from pulselake.streaming.runner import start


def start_gold(
    events: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Aggregate streaming silver events into gold. Use this or the periodic `refresh_gold` on a store, not both."""
    projected_df = events.select("source", "key", "event_ts", "value", "ingest_ts")
    return start(projected_df, store, "gold", partial(_merge_into_gold, store), every)


def start_topic_to_gold(
    topic: Topic,
    store: Store,
    every: timedelta | None = None,
    dead_letter_topic: Topic | None = None,
) -> StreamingQuery:
    """Validate, deduplicate and aggregate in one stream, so that a message reaches gold in the same micro-batch."""
    return start_silver(
        topic,
        store,
        every,
        dead_letter_topic,
        on_inserted=partial(_merge_into_gold, store),
    )


def _merge_into_gold(store: Store, events: DataFrame, label: str) -> None:
    minute_stats_df = compute_minute_statistics(
        events.filter(arrived_within(GOLD_LOOKBACK))
    )
    store[GOLD].merge(
        minute_stats_df.withColumn("last_updated_ts", F.current_timestamp()),
        combine_statistics,
        label,
    )
