"""Data-quality checks and views over their history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.times import SECOND
from pulselake.operators import health, quality
from pulselake.operators.ticks import Ticks
from pulselake.operators.validation import parse_unvalidated_events
from pulselake.plans.monitoring import backfill_quality, check_quality
from pulselake.queries.inputs import (
    AS_OF,
    HISTORY_DURATION,
    read_table_stream,
    read,
    create_scratch_store,
)
from pulselake.session import repartition_small_scan
from pulselake.sources.schemas import BRONZE, QUALITY, SILVER
from pulselake.streaming.runner import finish
from pulselake.streaming.windows import QUALITY_WINDOWS, start_quality_windows


def dq_run(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Run the checks once and return the results appended to the quality history."""
    results_df = check_quality(
        create_scratch_store(spark, data_dir, SILVER, QUALITY), as_of
    )
    return quality.with_measure(results_df).select(*quality.RESULT_COLUMNS)


def dq_replay_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    history: timedelta = HISTORY_DURATION,
) -> DataFrame:
    """Backfill the quality history from silver, with one run every 15 seconds."""
    schedule = Ticks(15 * SECOND, as_of - history + quality.CHECK_WINDOW, as_of)
    results_df = backfill_quality(
        create_scratch_store(spark, data_dir, SILVER), schedule
    )
    return quality.with_measure(results_df).select(
        F.col("created_ts").alias("run_ts"), *quality.RESULT_COLUMNS
    )


def dq_bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks on five-minute tumbling windows of the bronze table, which still contains invalid records."""
    results_df = quality.run_checks_per_window(
        parse_unvalidated_events(repartition_small_scan(read(spark, data_dir, BRONZE)))
    )
    return results_df.select("window_start", *quality.RESULT_COLUMNS)


def stream_dq_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks incrementally on the silver stream, over five-minute windows that slide every 15 seconds."""
    store = create_scratch_store(spark, data_dir)
    finish(start_quality_windows(read_table_stream(spark, data_dir, SILVER), store))
    return store[QUALITY_WINDOWS].read()


def dq_lateness_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-event rate, check status and p95 ingestion delay for each series."""
    return quality.check_lateness_by_series(read(spark, data_dir, SILVER))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys per source and five-minute window."""
    return quality.estimate_key_counts(read(spark, data_dir, SILVER))


def dq_latest_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result and its score for each check and source."""
    return health.score_latest_results(read(spark, data_dir, QUALITY))


def dq_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a health score from 0 to 100 for each source."""
    return health.compute_source_health(read(spark, data_dir, QUALITY))


def dq_health_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health score per source and minute."""
    return health.compute_health_timeline(read(spark, data_dir, QUALITY))


def dq_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of the lateness and duplicate checks for each source."""
    return health.pivot_latest_statuses(read(spark, data_dir, QUALITY))


def dq_open_issues(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the checks whose latest status is WARN or FAIL."""
    return health.get_open_issues(read(spark, data_dir, QUALITY), limit)


def dq_recent_history(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the most recent check results."""
    return health.get_recent_results(read(spark, data_dir, QUALITY), limit)
