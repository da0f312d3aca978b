"""EWMA and Isolation Forest anomaly detectors that turn events into alert table rows."""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.feeds import SERIES_KEYS, filter_known_sources, map_by_source
from pulselake.functions.json_fields import build_json_object, deterministic_id
from pulselake.functions.times import MINUTE
from pulselake.operators import ticks
from pulselake.operators.blocks import Blocks, split_groups, split_series
from pulselake.operators.cooldown import outside_cooldown, outside_running_cooldown
from pulselake.operators.ewma import DEFAULT_SPAN, compute_ewma_scores
from pulselake.operators.features import explain
from pulselake.operators.forest import ForestModel
from pulselake.operators.refits import AlertingRefits

EWMA_METHOD = "EWMA_Z"
FOREST_METHOD = "IFOR"
ALERT_WINDOW = 5 * MINUTE


@dataclass(frozen=True)
class EwmaDetector:
    """Flags values at least `threshold` standard deviations from their series' exponentially weighted mean.

    Each value contributes to the standard deviation it is scored against, so `|z|` never exceeds
    `sqrt((span + 1) / 2)`. The conventional threshold of 3.5 is therefore unreachable at span 20;
    `TUNED_EWMA_DETECTOR` uses a reachable one.
    """

    threshold: float = 3.5
    span: int = DEFAULT_SPAN
    min_rows: int = 30
    tail: int = 20
    lookback: timedelta = 30 * MINUTE

    def run(self, events: DataFrame, alerts: DataFrame, as_of: datetime) -> DataFrame:
        """Return new alerts for each series' latest rows. An alert from any method puts its series on cooldown."""
        recent = filter_known_sources(events).filter(
            F.col("event_ts") >= as_of - self.lookback
        )
        return outside_cooldown(
            self.as_alerts(self.flag(split_series(recent), self.tail), F.lit(as_of)),
            alerts,
        )

    def replay(
        self, events: DataFrame, alerts: DataFrame, schedule: ticks.Ticks
    ) -> DataFrame:
        """Return the alerts `run` would have raised at each tick of `schedule`, using only events ingested by then."""
        series = split_series(
            schedule.lookbacks(filter_known_sources(events), self.lookback),
            *ticks.SPAN_COLUMNS,
        )
        candidates = self.as_alerts(self.flag(series, self.tail), schedule.time())
        return outside_running_cooldown(
            candidates, alerts.withColumn("tick", F.lit(-1))
        )

    def backfill(self, events: DataFrame) -> DataFrame:
        """Return an alert for every flagged event in the full history, dated at ingest time. No cooldown applies."""
        return self.as_alerts(
            self.flag(split_series(filter_known_sources(events), "ingest_ts")),
            F.col("ingest_ts"),
        )

    def flag_minutes(self, gold: DataFrame) -> DataFrame:
        """Apply `flag` to per-minute averages instead of individual events. All minutes are weighted equally."""
        averages = gold.select(
            "window_start", *SERIES_KEYS, F.col("avg_value").alias("value")
        )
        return self.flag(split_groups(averages, SERIES_KEYS, ["window_start"]))

    def flag(self, series: Blocks, tail: int | None = None) -> DataFrame:
        """Return the outliers in series with at least `min_rows` rows, optionally only among the last `tail` rows."""
        scores = compute_ewma_scores(
            series, [self.span], min_rows=self.min_rows, tail=tail, min_z=self.threshold
        )
        return self.flag_scores(scores)

    def flag_scores(self, scores: DataFrame) -> DataFrame:
        """Keep the rows that reach the threshold and add actual value, expected value, score and anomaly type."""
        max_z = math.sqrt((self.span + 1) / 2)
        if self.threshold > max_z:
            warnings.warn(
                f"No event can reach {self.threshold}: |z| is at most {max_z:.2f} at this span.",
                stacklevel=2,
            )
        return scores.filter(F.abs("z") >= self.threshold).withColumns(
            {
                "actual_value": F.col("value"),
                "expected_value": F.col("ewma_mean"),
                "score": F.abs("z"),
                "anomaly_type": F.when(F.col("z") > 0, "spike").otherwise("drop"),
            }
        )

    def as_alerts(self, flagged: DataFrame, created_ts: Column) -> DataFrame:
        details = build_json_object(
            method=EWMA_METHOD,
            z_threshold=self.threshold,
            span=self.span,
            std=F.col("ewma_std"),
        )
        with_null_severity = flagged.withColumn(
            "severity_score", F.lit(None).cast("double")
        )
        return _build_alerts(with_null_severity, EWMA_METHOD, "v1", details, created_ts)


TUNED_EWMA_DETECTOR = EwmaDetector(threshold=2.5)


@dataclass(frozen=True)
class ForestDetector:
    """Flags the most anomalous of each series' latest rows, using an Isolation Forest fitted on the preceding rows.

    The threshold is a percentile of the latest rows' own scores, so every series yields a candidate on every run.
    The severity score indicates whether the candidate is significant.
    """

    model: ForestModel = ForestModel()
    tail: int = 20
    percentile: int = 98
    lookback: timedelta = 45 * MINUTE

    def score_newest(self, events: DataFrame, as_of: datetime) -> DataFrame:
        recent = filter_known_sources(events).filter(
            F.col("event_ts") >= as_of - self.lookback
        )
        return self.model.scores(split_series(recent), holdout=self.tail)

    def run(self, events: DataFrame, alerts: DataFrame, as_of: datetime) -> DataFrame:
        """Return new alerts with an explanation and severity. Only Isolation Forest alerts put a series on cooldown."""
        candidates = self.as_alerts(
            self.score_newest(events, as_of), SERIES_KEYS, F.lit(as_of)
        )
        return outside_cooldown(
            candidates, alerts.filter(F.col("method") == FOREST_METHOD)
        )

    def replay(
        self,
        events: DataFrame,
        alerts: DataFrame,
        schedule: ticks.Ticks,
        due_ticks: DataFrame,
    ) -> DataFrame:
        """Return the alerts `run` would have raised over `schedule`, for the series and ticks in `due_ticks`."""
        spans = schedule.lookbacks(filter_known_sources(events), self.lookback)
        previous_tick = F.greatest(schedule.at_or_after("created_ts") - 1, F.lit(-1))
        existing_alerts = alerts.filter(F.col("method") == FOREST_METHOD).withColumn(
            "tick", previous_tick
        )
        scored = AlertingRefits(self.model, self.tail, self.percentile / 100).scores(
            spans, due_ticks, existing_alerts
        )
        return outside_running_cooldown(
            self.as_alerts(scored, [*SERIES_KEYS, "tick"], schedule.time()),
            existing_alerts,
        )

    def as_alerts(
        self, scored: DataFrame, keys: Sequence[str], created_ts: Column
    ) -> DataFrame:
        """Build alerts for the rows at or above the score percentile in each group of `tail` scored rows."""
        score = F.col("score")
        threshold = F.percentile(score, self.percentile / 100).over(
            Window.partitionBy(*keys)
        )
        flagged = explain(
            scored.withColumn("bar", threshold).filter(score >= F.col("bar"))
        ).withColumns(
            {
                "actual_value": F.col("value"),
                "severity_score": F.least(
                    F.greatest(2 * score, F.lit(0.0)), F.lit(1.0)
                ),
            }
        )
        details = build_json_object(
            method="IsolationForest",
            contamination=self.model.outlier_share(),
            threshold_percentile=self.percentile,
            threshold_value=F.col("bar"),
            feature_preview=F.struct("delta", "roll_std_10", "z_approx"),
            explanation=F.col("explanation"),
            severity_score=F.col("severity_score"),
        )
        return _build_alerts(flagged, FOREST_METHOD, "v2", details, created_ts)


def _build_alerts(
    flagged: DataFrame, method: str, version: str, details: Column, created_ts: Column
) -> DataFrame:
    return flagged.withColumns(
        {
            "alert_id": deterministic_id(F.lit(method), F.col("event_id")),
            "metric_name": map_by_source(lambda feed: feed.value_field),
            "window_start": F.col("event_ts") - ALERT_WINDOW,
            "window_end": F.col("event_ts"),
            "method": F.lit(method),
            "model_version": F.lit(version),
            "details_json": details,
            "created_ts": created_ts,
        }
    )
