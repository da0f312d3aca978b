"""Anomaly detection jobs. Each returns the alerts it inserted; an event gets at most one alert per method."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import SECOND
from pulselake.operators.cooldown import COOLDOWN
from pulselake.operators.detectors import (
    TUNED_EWMA_DETECTOR,
    EwmaDetector,
    ForestDetector,
)
from pulselake.operators.ticks import Ticks
from pulselake.sources.schemas import ALERTS, SILVER
from pulselake.sources.store import Store


def detect_with_ewma(
    store: Store, as_of: datetime, detector: EwmaDetector = TUNED_EWMA_DETECTOR
) -> DataFrame:
    """Alert on recent events that deviate significantly from their series' EWMA."""
    return _run_detector(store, as_of, detector)


def detect_with_forest(
    store: Store, as_of: datetime, detector: ForestDetector = ForestDetector()
) -> DataFrame:
    """Alert on the most anomalous recent event in each series, with an explanation and a severity."""
    return _run_detector(store, as_of, detector)


def backfill_ewma(
    store: Store, detector: EwmaDetector = TUNED_EWMA_DETECTOR
) -> DataFrame:
    """Backfill alerts for every spike and drop in the full silver history."""
    return store[ALERTS].insert_absent(detector.backfill(store[SILVER].read()))


def catch_up_ewma(
    store: Store,
    stopped_at: datetime,
    as_of: datetime,
    pace: timedelta = 10 * SECOND,
    detector: EwmaDetector = TUNED_EWMA_DETECTOR,
) -> DataFrame:
    """Replay the `detect_with_ewma` runs missed since `stopped_at` in a single job.

    The replay ignores alerts created after `stopped_at`, so repeating or extending a catch-up yields the same alerts.
    """
    runs = Ticks(pace, stopped_at + pace, as_of)
    events, alerts = _inputs(store, runs.start - detector.lookback)
    replayed_alerts = detector.replay(
        events, alerts.filter(F.col("created_ts") <= stopped_at), runs
    )
    return store[ALERTS].insert_absent(
        replayed_alerts, since=runs.start - detector.lookback
    )


def _run_detector(
    store: Store, as_of: datetime, detector: EwmaDetector | ForestDetector
) -> DataFrame:
    since = as_of - detector.lookback
    return store[ALERTS].insert_absent(
        detector.run(*_inputs(store, since), as_of), since=since
    )


def _inputs(store: Store, since: datetime) -> tuple[DataFrame, DataFrame]:
    return store[SILVER].read(since), store[ALERTS].read(since - COOLDOWN)
