"""Backtests over the full event history for selecting detectors and tuning their parameters."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.feeds import create_sources_df, filter_known_sources, pad_missing_sources
from pulselake.operators.blocks import split_series
from pulselake.operators.detectors import EWMA_METHOD, FOREST_METHOD, EwmaDetector
from pulselake.operators.evaluation import (
    ALERT_COUNTERS,
    ANY_METHOD,
    compute_accuracy,
    build_alert_observations,
    with_precision_recall_f1,
)
from pulselake.operators.ewma import compute_ewma_scores
from pulselake.operators.forest import ForestModel
from pulselake.operators.keyed import last_per_key, union_all
from pulselake.operators.labels import is_labelled, inject_synthetic_anomalies


def sweep_ewma(
    events: DataFrame,
    spans: Sequence[int],
    thresholds: Sequence[float],
    min_rows: int = 30,
) -> DataFrame:
    """Compute accuracy metrics per source, span and threshold. The events are shuffled once for the whole grid."""
    events = filter_known_sources(events).withColumn("labelled", is_labelled())
    flagged = compute_ewma_scores(
        split_series(events, "labelled"),
        spans,
        min_rows=min_rows,
        min_z=min(thresholds),
    )
    labels = pad_missing_sources(
        events.filter("labelled").select("source", F.lit(True).alias("is_label"))
    )
    grid_df = union_all(
        [
            flagged.select("source", "span", "labelled", "z"),
            labels.withColumn("span", F.explode(F.lit(list(spans)))),
        ]
    ).withColumn(
        "threshold", F.explode(F.lit([float(threshold) for threshold in thresholds]))
    )
    predicted = F.abs("z") >= F.col("threshold")
    labelled = F.col("labelled")
    tp = F.count_if(predicted & labelled)
    return with_precision_recall_f1(
        grid_df.groupBy("source", "span", "threshold").agg(
            tp.alias("tp"),
            F.count_if(predicted & ~labelled).alias("fp"),
            (F.count("is_label") - tp).alias("fn"),
        )
    )


def tune_ewma(
    events: DataFrame,
    test_from: datetime,
    threshold_hundredths: range = range(100, 351),
    detector: EwmaDetector = EwmaDetector(),
) -> DataFrame:
    """Select each source's threshold by best F1 on the events before `test_from`, and evaluate it on the rest.

    Thresholds are searched in steps of 0.01 and ties go to the lowest. Each event is counted once, under the highest
    threshold it meets; cumulative sums then give the totals for every threshold.
    """
    series = split_series(filter_known_sources(events), is_labelled().alias("labelled"))
    scores = compute_ewma_scores(series, [detector.span], min_rows=detector.min_rows)
    rounded_level = F.floor(F.abs("z") * 100 + 0.5)
    highest_level = F.coalesce(
        rounded_level - (rounded_level / 100 > F.abs("z")).cast("int"), F.lit(-1)
    )
    is_train = F.col("event_ts") < test_from
    labelled = F.col("labelled")
    conditions = {
        "train_labels": is_train & labelled,
        "train_others": is_train & ~labelled,
    }
    conditions |= {
        "test_labels": ~is_train & labelled,
        "test_others": ~is_train & ~labelled,
    }
    grid = F.explode(
        F.sequence(F.lit(threshold_hundredths[0]), F.lit(threshold_hundredths[-1]))
    )
    level_counts = (
        union_all(
            [
                scores.select(
                    "source",
                    F.least(highest_level, F.lit(threshold_hundredths[-1])).alias(
                        "level"
                    ),
                    "event_ts",
                    "labelled",
                ),
                create_sources_df(events.sparkSession).withColumn("level", grid),
            ]
        )
        .groupBy("source", "level")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )

    def compute_confusion_counts(split: str) -> tuple[Column, Column, Column]:
        source_window = Window.partitionBy("source")
        cumulative_window = source_window.orderBy(F.desc("level"))
        true_positives = F.sum(f"{split}_labels").over(cumulative_window)
        return (
            true_positives,
            F.sum(f"{split}_others").over(cumulative_window),
            F.sum(f"{split}_labels").over(source_window) - true_positives,
        )

    tp, fp, fn = compute_confusion_counts("train")
    trials = level_counts.select(
        "source",
        (F.col("level") / 100).alias("threshold"),
        F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)).alias(
            "train_f1"
        ),
        *(
            count.alias(name)
            for name, count in zip(("tp", "fp", "fn"), compute_confusion_counts("test"))
        ),
        (-F.col("level")).alias("lowness"),
    ).filter(F.col("lowness") <= -threshold_hundredths[0])
    return with_precision_recall_f1(
        last_per_key(trials, ["source"], ["train_f1", "lowness"]).drop("lowness")
    )


def compare_detectors(
    events: DataFrame, ewma: EwmaDetector, forest: ForestModel = ForestModel()
) -> DataFrame:
    """Compute accuracy metrics for each detector and for both combined, on the series long enough for both."""
    min_rows = max(ewma.min_rows, forest.min_rows)
    series = split_series(filter_known_sources(events), is_labelled().alias("labelled"))
    ewma_alerts = replace(ewma, min_rows=min_rows).flag(
        series.with_rows(series.rows.drop("labelled"))
    )
    # Derive both the event rows and the alert rows from the forest's scores, so the model is fitted only once.
    flagged = F.col("score") > 0
    as_alert = F.col("as_alert")
    alert_flags = F.explode(
        F.when(flagged, F.lit([False, True])).otherwise(F.lit([False]))
    )
    forest_observations = (
        replace(forest, min_rows=min_rows)
        .scores(series)
        .withColumn("as_alert", alert_flags)
        .select(
            "source",
            F.when(as_alert | F.col("labelled"), F.col("event_id")).alias("event_id"),
            (~as_alert).cast("int").alias("events"),
            *(
                as_alert.cast("int").alias(ALERT_COUNTERS[method])
                for method in (FOREST_METHOD, ANY_METHOD)
            ),
        )
    )
    observations = union_all(
        [
            forest_observations,
            build_alert_observations(
                ewma_alerts.withColumn("method", F.lit(EWMA_METHOD)), ["source"]
            ),
        ]
    )
    return compute_accuracy(pad_missing_sources(observations), ["source"]).withColumn(
        "labelled", F.col("tp") + F.col("fn")
    )


def backtest_with_injected_anomalies(
    events: DataFrame, detector: EwmaDetector, seed: int = 42
) -> DataFrame:
    """Evaluate the detector per source on synthetic anomalies injected into the unlabelled events."""
    injected_df = inject_synthetic_anomalies(
        filter_known_sources(events).filter(~is_labelled()), seed
    ).withColumn("value", F.col("new_value"))
    scores = compute_ewma_scores(
        split_series(injected_df, "injected"),
        [detector.span],
        min_rows=detector.min_rows,
    )
    injected = F.col("injected")
    flagged = F.coalesce(F.abs("z") >= detector.threshold, F.lit(False))
    counts = (
        pad_missing_sources(scores.select("source", "injected", "z"))
        .groupBy("source")
        .agg(
            F.count(injected).alias("events"),
            F.count_if(injected).alias("injected"),
            F.count_if(injected & flagged).alias("tp"),
            F.count_if(flagged & ~injected).alias("fp"),
            F.count_if(injected & ~flagged).alias("fn"),
        )
    )
    return with_precision_recall_f1(counts)
