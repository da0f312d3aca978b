"""Queries that evaluate detector accuracy against labelled anomalies."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.feeds import EVENT_COLUMNS
from pulselake.functions.times import HOUR, SECOND
from pulselake.operators import backtests, evaluation, labels
from pulselake.operators.detectors import TUNED_EWMA_DETECTOR
from pulselake.operators.ticks import Ticks
from pulselake.plans.monitoring import backfill_evaluations, evaluate_detectors
from pulselake.queries.inputs import (
    AS_OF,
    HISTORY_DURATION,
    read_table_stream,
    read,
    create_scratch_store,
)
from pulselake.sources.schemas import ALERTS, EVALUATIONS, SILVER
from pulselake.streaming.runner import finish
from pulselake.streaming.windows import EVALUATION_WINDOWS, start_evaluation_windows


def evaluation_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the last ten minutes and return the six rows added to the evaluation history."""
    store = create_scratch_store(spark, data_dir, SILVER, ALERTS, EVALUATIONS)
    return evaluate_detectors(store, as_of).select(*evaluation.RESULT_COLUMNS)


def evaluation_replay_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    history: timedelta = HISTORY_DURATION,
) -> DataFrame:
    """Rebuild the evaluation history from silver events and alerts, with one run every 30 seconds."""
    runs = Ticks(30 * SECOND, as_of - history + evaluation.EVALUATION_WINDOW, as_of)
    backfilled = backfill_evaluations(
        create_scratch_store(spark, data_dir, SILVER, ALERTS), runs
    )
    return backfilled.select(
        F.col("created_ts").alias("run_ts"), *evaluation.RESULT_COLUMNS
    )


def stream_evaluation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy from the event and alert streams over ten-minute windows that slide every 30 seconds."""
    store = create_scratch_store(spark, data_dir)
    finish(
        start_evaluation_windows(
            read_table_stream(spark, data_dir, SILVER),
            read_table_stream(spark, data_dir, ALERTS),
            store,
        )
    )
    return store[EVALUATION_WINDOWS].read()


def ground_truth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that producers labelled as injected anomalies."""
    return labels.get_labelled_events(read(spark, data_dir, SILVER))


def detection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every true positive, false positive and false negative for the stored alerts."""
    return evaluation.classify_outcomes(
        read(spark, data_dir, SILVER), read(spark, data_dir, ALERTS)
    )


def evaluation_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the stored alerts per series and method."""
    return evaluation.evaluate_series(
        read(spark, data_dir, SILVER), read(spark, data_dir, ALERTS)
    )


def ewma_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    spans: Sequence[int] = (10, 20, 40, 60),
    thresholds: Sequence[float] = (2.0, 2.5, 3.0, 3.5),
) -> DataFrame:
    """Compute the EWMA detector's accuracy for every combination of span and threshold."""
    return backtests.sweep_ewma(read(spark, data_dir, SILVER), spans, thresholds)


def ewma_threshold_tuning(
    spark: SparkSession, data_dir: str, test_from: datetime = AS_OF - HOUR
) -> DataFrame:
    """Tune each source's EWMA threshold on events before `test_from` and evaluate it on the held-out events."""
    return backtests.tune_ewma(read(spark, data_dir, SILVER), test_from)


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both detectors on the full history, individually and combined."""
    comparison = backtests.compare_detectors(
        read(spark, data_dir, SILVER), TUNED_EWMA_DETECTOR
    )
    return comparison.select(
        "source", "method", "events", "labelled", *evaluation.ACCURACY_COLUMNS
    )


def inject_anomalies(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return all events with a `new_value` column, injecting labelled spikes and drops into a small random sample."""
    injected_events = labels.inject_synthetic_anomalies(
        read(spark, data_dir, SILVER), seed
    )
    return injected_events.select(
        *EVENT_COLUMNS, "new_value", "injected", "injected_type"
    )


def injection_backtest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Backtest the EWMA detector against synthetic anomalies injected into the unlabelled history."""
    return backtests.backtest_with_injected_anomalies(
        read(spark, data_dir, SILVER), TUNED_EWMA_DETECTOR, seed
    )
