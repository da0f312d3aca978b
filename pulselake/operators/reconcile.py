"""Reconcile streaming and batch per-minute statistics and tag discrepancies with likely root causes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.json_fields import build_json_object
from pulselake.functions.times import MINUTE, arrived_within, floor_timestamp
from pulselake.operators.aggregates import BATCH_LOOKBACK, GOLD_LOOKBACK
from pulselake.operators.health import pivot_latest_statuses
from pulselake.operators.keyed import broadcast_if_small
from pulselake.sources.schemas import COMPARISON, MINUTE_KEY

WARN_PCT = 1.0
FAIL_PCT = 5.0
SETTLING_PERIOD = 2 * MINUTE

_STATISTIC_COLUMNS = {
    "count": "count",
    "avg": "avg_value",
    "min": "min_value",
    "max": "max_value",
}
_STATUS_STATISTICS = ("count", "avg")


def compute_differences(gold_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Full outer join stream and batch statistics by minute and series, adding their differences and a status."""

    def prefix_statistics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *MINUTE_KEY,
            *(
                F.col(column).alias(f"{prefix}_{stat}")
                for stat, column in _STATISTIC_COLUMNS.items()
            ),
        )

    columns = []
    for statistic in _STATISTIC_COLUMNS:
        columns += [
            f"stream_{statistic}",
            f"batch_{statistic}",
            _diff_column(statistic).alias(f"{statistic}_diff"),
        ]
        if statistic in _STATUS_STATISTICS:
            columns.append(_diff_pct_column(statistic).alias(f"{statistic}_diff_pct"))
    joined_df = prefix_statistics(gold_df, "stream").join(
        prefix_statistics(batch_df, "batch"), list(MINUTE_KEY), "full"
    )
    return joined_df.select(*MINUTE_KEY, *columns, _status_column())


def reconcile(
    gold_df: DataFrame,
    batch_df: DataFrame,
    quality_results_df: DataFrame,
    as_of: datetime,
    lookback: timedelta = BATCH_LOOKBACK,
) -> DataFrame:
    """Build comparison table rows from `compute_differences` over the lookback, tagged with likely root causes."""
    # Spark cannot push a predicate through a full outer join, so filter each input first.
    in_lookback = F.col("window_start") >= as_of - lookback
    differences_df = compute_differences(
        gold_df.filter(in_lookback), batch_df.filter(in_lookback)
    )
    details = build_json_object(
        thresholds=F.struct(
            F.lit(WARN_PCT).alias("warn_pct"), F.lit(FAIL_PCT).alias("fail_pct")
        ),
        **{
            name: F.col(name)
            for name in ("dq_late_status", "dq_dup_status", "dq_last_ts")
        },
    )
    enriched_df = differences_df.join(
        broadcast_if_small(pivot_latest_statuses(quality_results_df)), "source", "left"
    )
    metadata_cols = {
        "root_cause_tags": _root_cause_tags(as_of),
        "compared_ts": F.lit(as_of),
        "details_json": details,
    }
    return enriched_df.withColumns(metadata_cols).select(*COMPARISON.columns)


def compute_late_event_impact(events_df: DataFrame) -> DataFrame:
    """Return the minutes with events too late for streaming but not batch, with a `compute_differences` status."""
    in_stream_lookback = arrived_within(GOLD_LOOKBACK)
    windowed_df = events_df.filter(arrived_within(BATCH_LOOKBACK)).withColumn(
        "window_start", floor_timestamp("event_ts", MINUTE)
    )
    statistics_df = windowed_df.groupBy(*MINUTE_KEY).agg(
        F.count_if(in_stream_lookback).alias("stream_count"),
        F.count("*").alias("batch_count"),
        F.avg(F.when(in_stream_lookback, F.col("value"))).alias("stream_avg"),
        F.avg("value").alias("batch_avg"),
    )
    return statistics_df.filter("stream_count != batch_count").select(
        "*", _status_column()
    )


def _diff_column(statistic: str) -> Column:
    return F.coalesce(f"stream_{statistic}", F.lit(0)) - F.coalesce(
        f"batch_{statistic}", F.lit(0)
    )


def _diff_pct_column(statistic: str) -> Column:
    return F.try_divide(_diff_column(statistic), f"batch_{statistic}") * 100


def _status_column() -> Column:
    max_diff_pct = F.greatest(
        *(F.abs(_diff_pct_column(statistic)) for statistic in _STATUS_STATISTICS)
    )
    return (
        F.when(max_diff_pct > FAIL_PCT, "FAIL")
        .when(max_diff_pct > WARN_PCT, "WARN")
        .otherwise("MATCH")
        .alias("status")
    )


def _root_cause_tags(as_of: datetime) -> Column:
    stream_count = F.col("stream_count")
    batch_count = F.col("batch_count")
    count_mismatch, avg_mismatch = (
        F.coalesce(F.abs(f"{statistic}_diff_pct") > WARN_PCT, F.lit(False))
        for statistic in _STATUS_STATISTICS
    )
    tag_conditions = {
        "stream_missing_or_lag": stream_count.isNull(),
        "batch_missing_or_not_run": batch_count.isNull(),
        "batch_zero_possible_filtering": (batch_count == 0) & (stream_count > 0),
        "late_arrivals_high": count_mismatch
        & F.col("dq_late_status").isin("WARN", "FAIL"),
        "dedupe_mismatch_suspected": count_mismatch
        & F.col("dq_dup_status").isin("WARN", "FAIL"),
        "value_distribution_shift": avg_mismatch & ~count_mismatch,
        "near_real_time_window": F.col("window_start") >= as_of - SETTLING_PERIOD,
    }
    return F.array_compact(
        F.array(*(F.when(condition, tag) for tag, condition in tag_conditions.items()))
    )
