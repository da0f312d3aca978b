"""Monitoring jobs that record data quality, detector accuracy and volume metrics.

Runs are keyed by timestamp, so rerunning a completed or backfilled run returns the stored rows and inserts nothing.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import EPOCH, to_micros
from pulselake.operators import evaluation, quality
from pulselake.operators.ticks import Ticks
from pulselake.operators.volumes import HEALTH_METRICS, VolumeMetric, sample_volumes
from pulselake.sources.schemas import (
    ALERTS,
    EVALUATIONS,
    METRICS,
    QUALITY,
    SILVER,
    Schema,
)
from pulselake.sources.store import Store


def check_quality(
    store: Store, as_of: datetime, window: timedelta = quality.CHECK_WINDOW
) -> DataFrame:
    """Run data quality checks on each source's recent events, or record that the source has none."""
    results = quality.run_checks(store[SILVER].read(since=as_of - window))
    return _write_run(
        store, QUALITY, quality.to_stored_results(results, F.lit(as_of), window), as_of
    )


def backfill_quality(
    store: Store, runs: Ticks, window: timedelta = quality.CHECK_WINDOW
) -> DataFrame:
    """Backfill missing `check_quality` results for each run time in `runs`."""
    results = quality.replay_checks(
        store[SILVER].read(since=runs.start - window), runs, window
    )
    return _write_history(
        store,
        QUALITY,
        quality.to_stored_results(results, F.col("run_ts"), window),
        runs,
    )


def evaluate_detectors(
    store: Store, as_of: datetime, window: timedelta = evaluation.EVALUATION_WINDOW
) -> DataFrame:
    """Measure throughput, latency and each detector's accuracy over the window that ends at `as_of`."""
    events, alerts = (
        store[table].read(since=as_of - window) for table in (SILVER, ALERTS)
    )
    results = evaluation.evaluate(events, alerts, as_of, window)
    return _write_run(
        store,
        EVALUATIONS,
        evaluation.with_run_metadata(results, F.lit(as_of), window),
        as_of,
    )


def backfill_evaluations(
    store: Store, runs: Ticks, window: timedelta = evaluation.EVALUATION_WINDOW
) -> DataFrame:
    """Backfill missing `evaluate_detectors` results for each run time in `runs`."""
    events, alerts = (
        store[table].read(since=runs.start - window) for table in (SILVER, ALERTS)
    )
    results = evaluation.evaluate_history(events, alerts, runs, window)
    return _write_history(
        store,
        EVALUATIONS,
        evaluation.with_run_metadata(results, F.col("run_ts"), window),
        runs,
    )


def sample_health(store: Store, as_of: datetime) -> DataFrame:
    """Record the counts of recent bronze events, silver events, dead letters and alerts."""
    samples = sample_volumes(read_recent_rows(store, HEALTH_METRICS, as_of), as_of)
    return store[METRICS].append(
        store[METRICS].numbered(samples), label=f"run-{to_micros(as_of - EPOCH)}"
    )


def read_recent_rows(
    store: Store, metrics: tuple[VolumeMetric, ...], as_of: datetime
) -> dict[VolumeMetric, DataFrame]:
    """Read the rows in each volume metric's lookback window."""
    return {
        metric: store[metric.table].read(as_of - metric.window, by=metric.time_column)
        for metric in metrics
    }


def _write_run(
    store: Store, schema: Schema, results: DataFrame, as_of: datetime
) -> DataFrame:
    table = store[schema]
    table.insert_absent(table.numbered(results), since=as_of)
    # Exclude imported rows with the same timestamp: their serial ids are far below those assigned by `numbered`.
    return table.read(as_of).filter(
        (F.col(schema.time_column) == as_of) & (F.col("id") >= to_micros(as_of - EPOCH))
    )


def _write_history(
    store: Store, schema: Schema, results: DataFrame, runs: Ticks
) -> DataFrame:
    table = store[schema]
    return table.insert_absent(table.numbered(results), since=runs.start)
