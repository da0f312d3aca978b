"""Volume metrics for monitoring pipeline health: recent row counts per table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.json_fields import build_json_object
from pulselake.functions.times import MINUTE
from pulselake.operators.keyed import union_all
from pulselake.operators.ticks import SPAN_COLUMNS, Ticks, sum_per_tick
from pulselake.sources.schemas import ALERTS, BRONZE, DEAD_LETTERS, GOLD, SILVER, Schema


@dataclass(frozen=True)
class VolumeMetric:
    """A count of the rows in `table` whose `time_column` is at most `window` old."""

    name: str
    table: Schema
    time_column: str
    window: timedelta


HEALTH_METRICS = (
    VolumeMetric("events_bronze_5m", BRONZE, "ingest_ts", 5 * MINUTE),
    VolumeMetric("events_silver_5m", SILVER, "ingest_ts", 5 * MINUTE),
    VolumeMetric("dlq_events_5m", DEAD_LETTERS, "created_ts", 5 * MINUTE),
    VolumeMetric("alerts_60m", ALERTS, "created_ts", 60 * MINUTE),
)
HEADLINE_METRICS = (
    VolumeMetric("bronze_5m", BRONZE, "ingest_ts", 5 * MINUTE),
    VolumeMetric("silver_5m", SILVER, "ingest_ts", 5 * MINUTE),
    VolumeMetric("gold_60m", GOLD, "window_start", 60 * MINUTE),
)


def count_recent_volumes(
    tables: Mapping[VolumeMetric, DataFrame], as_of: datetime
) -> DataFrame:
    """Return a single row with one count column per metric. All tables are counted in one job."""
    recent_df = union_all(
        df.filter(F.col(metric.time_column) >= as_of - metric.window).select(
            F.lit(metric.name).alias("volume")
        )
        for metric, df in tables.items()
    )
    return recent_df.agg(
        *(
            F.count_if(F.col("volume") == metric.name).alias(metric.name)
            for metric in tables
        )
    )


def sample_volumes(
    tables: Mapping[VolumeMetric, DataFrame], as_of: datetime
) -> DataFrame:
    """Unpivot the output of `count_recent_volumes` into metric table rows."""
    samples_df = count_recent_volumes(tables, as_of).unpivot(
        [], None, "metric_name", "metric_value"
    )
    return samples_df.withColumns(
        {"metric_ts": F.lit(as_of), "labels_json": _labels(tables)}
    )


def assign_sample_spans(
    tables: Mapping[VolumeMetric, DataFrame], schedule: Ticks
) -> DataFrame:
    """Map each row to its `metric_name` and the span of samples that include it. Supports streaming DataFrames."""

    def build_metric_spans(metric: VolumeMetric, df: DataFrame) -> DataFrame:
        first_tick = schedule.at_or_after(metric.time_column)
        last_tick = schedule.at_or_before(metric.time_column, metric.window)
        return schedule.spans(df, first_tick, last_tick).select(
            F.lit(metric.name).alias("metric_name"), *SPAN_COLUMNS
        )

    return union_all(build_metric_spans(metric, df) for metric, df in tables.items())


def count_per_sample(spans_df: DataFrame, schedule: Ticks) -> DataFrame:
    """Compute `metric_value` for each metric and sample time covered by at least one span."""
    totals_df = sum_per_tick(
        spans_df.withColumn("metric_value", F.lit(1)), ["metric_name"], ["metric_value"]
    )
    return totals_df.select(
        schedule.time().alias("metric_ts"), "metric_name", "metric_value"
    )


def sum_counts(*counts: DataFrame) -> DataFrame:
    return (
        union_all(counts)
        .groupBy("metric_ts", "metric_name")
        .agg(F.sum("metric_value").alias("metric_value"))
    )


def build_samples_from_counts(
    counts: DataFrame, metrics: tuple[VolumeMetric, ...], schedule: Ticks
) -> DataFrame:
    """Build a metric table row for every sample time and metric, filling gaps with zero."""
    metric_names = F.lit([metric.name for metric in metrics])
    zeros_df = (
        counts.sparkSession.range(schedule.last + 1)
        .toDF("tick")
        .select(
            schedule.time().alias("metric_ts"),
            F.explode(metric_names).alias("metric_name"),
            F.lit(0).alias("metric_value"),
        )
    )
    totals_df = sum_counts(
        zeros_df,
        counts.filter(F.col("metric_ts").between(schedule.start, schedule.end)),
    )
    sample_id = F.unix_micros("metric_ts") + F.array_position(
        metric_names, F.col("metric_name")
    )
    return totals_df.withColumns({"id": sample_id, "labels_json": _labels(metrics)})


def with_window_label(samples_df: DataFrame) -> DataFrame:
    label = F.get_json_object("labels_json", "$.window").alias("window_label")
    return samples_df.select("metric_ts", "metric_name", "metric_value", label)


def _labels(metrics: Iterable[VolumeMetric]) -> Column:
    window_labels = (
        F.when(F.col("metric_name") == metric.name, f"{metric.window // MINUTE}m")
        for metric in metrics
    )
    return build_json_object(window=F.coalesce(*window_labels))
