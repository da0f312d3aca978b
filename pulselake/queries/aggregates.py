"""Queries for per-minute aggregates, throughput and latency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import latency
from pulselake.plans.aggregates import rebuild_gold, recompute_batch, refresh_gold
from pulselake.queries.inputs import (
    AS_OF,
    read_table_stream,
    open_raw_topic,
    read,
    create_scratch_store,
)
from pulselake.sources.schemas import BATCH, GOLD, SILVER
from pulselake.streaming.gold import start_gold, start_topic_to_gold
from pulselake.streaming.runner import finish


def gold_minute_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the gold table after refreshing the last two hours."""
    store = create_scratch_store(spark, data_dir, SILVER, GOLD)
    refresh_gold(store, as_of)
    return store[GOLD].read()


def batch_recompute_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the batch table after recomputing the last six hours."""
    store = create_scratch_store(spark, data_dir, SILVER, BATCH)
    recompute_batch(store, as_of)
    return store[BATCH].read()


def minute_aggregates_rebuild(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild the gold table from the full silver history."""
    store = create_scratch_store(spark, data_dir, SILVER)
    rebuild_gold(store, as_of)
    return store[GOLD].read().drop("last_updated_ts")


def stream_gold_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new gold table from the silver stream, including all events that arrived at most two hours late."""
    store = create_scratch_store(spark, data_dir)
    finish(start_gold(read_table_stream(spark, data_dir, SILVER), store))
    return store[GOLD].read().drop("last_updated_ts")


def stream_topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new gold table directly from the raw topic, validating and deduplicating the events."""
    store = create_scratch_store(spark, data_dir)
    finish(start_topic_to_gold(open_raw_topic(spark, data_dir), store))
    return store[GOLD].read().drop("last_updated_ts")


def throughput_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute events per second and exact p50 and p95 latency per source and ten-minute window."""
    return latency.compute_throughput_and_latency(read(spark, data_dir, SILVER))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50 and p95 latency per source and ingestion hour."""
    return latency.estimate_latency_percentiles(read(spark, data_dir, SILVER))


def late_event_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per series and lateness tier."""
    return latency.count_by_lateness_tier(read(spark, data_dir, SILVER))
