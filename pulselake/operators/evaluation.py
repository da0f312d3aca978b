"""Evaluate alerts against ground-truth labels.

Events and alerts are unioned as observations of an event id and aggregated, rather than joined. Unlabelled events
only need to be counted, so their id is set to null and partial aggregation collapses them before the shuffle. Only
labelled events and alerts are shuffled individually.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.feeds import create_sources_df, filter_known_sources, pad_missing_sources
from pulselake.functions.json_fields import build_json_object, deterministic_id
from pulselake.functions.times import MINUTE
from pulselake.operators.detectors import EWMA_METHOD, FOREST_METHOD
from pulselake.operators.keyed import union_all
from pulselake.operators.labels import is_labelled
from pulselake.operators.latency import LATENCY_PERCENTILES, compute_latency_percentiles
from pulselake.operators.ticks import (
    SPAN_COLUMNS,
    Ticks,
    to_disjoint_spans,
    sum_per_tick,
)

EVALUATION_WINDOW = 10 * MINUTE
ANY_METHOD = "ALL"
ACCURACY_COLUMNS = ("tp", "fp", "fn", "precision", "recall", "f1")
RESULT_COLUMNS = (
    "source",
    "method",
    "throughput_events",
    "eps",
    *LATENCY_PERCENTILES,
    *ACCURACY_COLUMNS,
)

# Maps each evaluated method to the observation column that counts its alerts.
ALERT_COUNTERS = {
    EWMA_METHOD: "ewma_alerts",
    FOREST_METHOD: "forest_alerts",
    ANY_METHOD: "all_alerts",
}
OBSERVATION_COUNTERS = ("events", *ALERT_COUNTERS.values())


def build_event_observations(
    events: DataFrame, keys: Sequence[str | Column], labelled: Column | None = None
) -> DataFrame:
    labelled = is_labelled() if labelled is None else labelled
    return events.select(
        *keys,
        F.when(labelled, F.col("event_id")).alias("event_id"),
        F.lit(1).alias("events"),
    )


def build_alert_observations(
    alerts: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    counts = (
        (F.lit(method == ANY_METHOD) | F.col("method").eqNullSafe(method))
        .cast("int")
        .alias(counter)
        for method, counter in ALERT_COUNTERS.items()
    )
    return alerts.select(*keys, "event_id", *counts)


def aggregate_observations(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (
        F.coalesce(F.sum(counter), F.lit(0)).alias(counter)
        for counter in OBSERVATION_COUNTERS
    )
    return observations.groupBy(*keys, "event_id").agg(*sums)


def compute_accuracy(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `events` count and the `ACCURACY_COLUMNS` per group and method."""
    counts = (F.sum(flag).alias(name) for name, flag in _build_outcome_flags().items())
    totals = (
        aggregate_observations(observations, keys)
        .groupBy(*keys)
        .agg(F.sum("events").alias("events"), *counts)
    )
    return _unpivot_by_method(totals, keys)


def compute_accuracy_per_tick(observations: DataFrame) -> DataFrame:
    """Compute the `compute_accuracy` metrics per source and tick, for observations that have a tick span."""
    flags = _build_outcome_flags()
    outcomes = to_disjoint_spans(
        observations, ["event_id", "source"], OBSERVATION_COUNTERS
    ).withColumns(flags)
    return _unpivot_by_method(
        sum_per_tick(outcomes, ["source"], ["events", *flags]), ["source", "tick"]
    )


def with_precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1. A ratio is null if its denominator is zero; F1 is null without true positives."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns(
        {
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
            "f1": F.when(tp > 0, F.try_divide(2 * tp, 2 * tp + fp + fn)),
        }
    )


def with_throughput(results: DataFrame, window: timedelta) -> DataFrame:
    return results.withColumns(
        {
            "throughput_events": F.col("events"),
            "eps": F.col("events") / window.total_seconds(),
        }
    )


def evaluate(
    events: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    window: timedelta = EVALUATION_WINDOW,
) -> DataFrame:
    """Compute throughput, latency and accuracy per source and method over the window ending at `as_of`."""
    in_window = (F.col("event_ts") >= as_of - window) & (F.col("event_ts") < as_of)
    events, alerts = (
        filter_known_sources(df).filter(in_window) for df in (events, alerts)
    )
    results = compute_accuracy(
        pad_missing_sources(_build_observations(events, alerts, ["source"])), ["source"]
    )
    return with_throughput(results, window).join(
        compute_latency_percentiles(events, ["source"]), "source", "left"
    )


def evaluate_history(
    events: DataFrame,
    alerts: DataFrame,
    schedule: Ticks,
    window: timedelta = EVALUATION_WINDOW,
) -> DataFrame:
    """Compute point-in-time `evaluate` results for each `run_ts`, using only the events and alerts stored by then."""

    def with_visibility_span(df: DataFrame, stored_ts: str) -> DataFrame:
        first_tick = F.greatest(
            schedule.at_or_after(stored_ts), schedule.at_or_before("event_ts") + 1
        )
        return schedule.spans(
            filter_known_sources(df),
            first_tick,
            schedule.at_or_before("event_ts", window),
        )

    events = with_visibility_span(events, "ingest_ts")
    alerts = with_visibility_span(alerts, "created_ts")
    source_padding = schedule.throughout(create_sources_df(events.sparkSession))
    results = compute_accuracy_per_tick(
        union_all(
            [
                _build_observations(events, alerts, ["source", *SPAN_COLUMNS]),
                source_padding,
            ]
        )
    )
    latency = compute_latency_percentiles(events, ["source"], per_tick=True)
    return (
        with_throughput(results, window)
        .join(latency, ["source", "tick"], "left")
        .withColumn("run_ts", schedule.time())
    )


def evaluate_series(events: DataFrame, alerts: DataFrame) -> DataFrame:
    return compute_accuracy(
        _build_observations(events, alerts, ["source", "key"]), ["source", "key"]
    )


def classify_outcomes(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return every true positive (TP), false positive (FP) and false negative (FN) per source and method."""
    labels = build_event_observations(
        filter_known_sources(events).filter(is_labelled()),
        ["source"],
        labelled=F.lit(True),
    )
    predictions = build_alert_observations(
        filter_known_sources(alerts).filter(F.col("event_id").isNotNull()), ["source"]
    )

    def build_outcome_struct(method: str) -> Column:
        outcome = F.coalesce(
            *(
                F.when(condition, name.upper())
                for name, condition in _build_outcome_conditions(method).items()
            )
        )
        return F.struct(F.lit(method).alias("method"), outcome.alias("outcome"))

    counts_per_event = aggregate_observations(
        union_all([labels, predictions]), ["source"]
    )
    classified = counts_per_event.select(
        "source",
        "event_id",
        F.inline(F.array(*map(build_outcome_struct, ALERT_COUNTERS))),
    )
    return classified.filter(F.col("outcome").isNotNull()).select(
        "source", "method", "event_id", "outcome"
    )


def with_run_metadata(
    results: DataFrame, run_ts: Column, window: timedelta = EVALUATION_WINDOW
) -> DataFrame:
    """Add the evaluation table's run metadata: run id, window bounds, creation time and totals as JSON."""
    details = build_json_object(
        window_minutes=window // MINUTE,
        match_method="event_id",
        gt_injected_count=F.col("tp") + F.col("fn"),
        pred_alert_count=F.col("tp") + F.col("fp"),
        method=F.col("method"),
    )
    return results.withColumns(
        {
            "run_id": deterministic_id(
                F.lit("evaluation"), F.col("source"), F.col("method"), run_ts
            ),
            "window_start": run_ts - window,
            "window_end": run_ts,
            "created_ts": run_ts,
            "details_json": details,
        }
    )


def _build_observations(
    events: DataFrame, alerts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return union_all(
        [build_event_observations(events, keys), build_alert_observations(alerts, keys)]
    )


def _build_outcome_conditions(method: str) -> dict[str, Column]:
    has_id = F.col("event_id").isNotNull()
    labelled = has_id & (F.col("events") > 0)
    predicted = has_id & (F.col(ALERT_COUNTERS[method]) > 0)
    return {
        "tp": labelled & predicted,
        "fp": predicted & ~labelled,
        "fn": labelled & ~predicted,
    }


def _build_outcome_flags() -> dict[str, Column]:
    return {
        f"{name}_{method}": condition.cast("int")
        for method in ALERT_COUNTERS
        for name, condition in _build_outcome_conditions(method).items()
    }


def _unpivot_by_method(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    def build_method_struct(method: str) -> Column:
        counts = (F.col(f"{name}_{method}").alias(name) for name in ("tp", "fp", "fn"))
        return F.struct(F.lit(method).alias("method"), "events", *counts)

    return with_precision_recall_f1(
        totals.select(
            *keys, F.inline(F.array(*map(build_method_struct, ALERT_COUNTERS)))
        )
    )
