"""Dashboard queries for alert feeds and rates, recent per-minute statistics, evaluations and comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.json_fields import (
    JsonField,
    parse_json_fields,
    drop_parsed_json,
)
from pulselake.functions.times import HOUR, MINUTE, floor_timestamp
from pulselake.operators.detectors import EWMA_METHOD, FOREST_METHOD
from pulselake.operators.evaluation import ACCURACY_COLUMNS, ANY_METHOD
from pulselake.operators.health import WRITE_ORDER
from pulselake.operators.keyed import join_group_summaries, last_per_key, top_n_rows
from pulselake.operators.latency import LATENCY_PERCENTILES
from pulselake.operators.percentiles import compute_exact_percentiles


def get_latest_rows(df: DataFrame, time_column: str, limit: int) -> DataFrame:
    """Return the latest `limit` rows by `time_column`, with ties broken by `id` and the rank in `row_no`."""
    return top_n_rows(df, [F.desc(time_column), F.desc("id")], limit)


def get_latest_minutes(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows of a table keyed by minute and series, with the rank in `row_no`."""
    return top_n_rows(df, [F.desc("window_start"), "source", "key"], limit)


def filter_alerts(
    alerts_df: DataFrame,
    min_score: float,
    source: str | None = None,
    method: str | None = None,
) -> DataFrame:
    return _where_equal(
        alerts_df.filter(F.col("score") >= min_score), source=source, method=method
    )


def get_alert_feed(alerts_df: DataFrame, limit: int) -> DataFrame:
    return top_n_rows(alerts_df, [F.desc("created_ts"), "alert_id"], limit)


def explode_alert_reasons(alerts_df: DataFrame) -> DataFrame:
    """Explode alerts into one row per reason, numbered from 1. An alert without reasons yields one row numbered 0."""
    reasons = F.posexplode_outer(JsonField("explanation").if_list()).alias(
        "index", "reason"
    )
    exploded_df = parse_json_fields(alerts_df, "details_json", ["explanation"]).select(
        "*", reasons
    )
    return exploded_df.selectExpr(
        "alert_id", "source", "key", "coalesce(index + 1, 0) AS reason_no", "reason"
    )


def extract_alert_severities(alerts_df: DataFrame) -> DataFrame:
    """Extract `severity_score` from `details_json`, dropping alerts where it is missing or non-numeric."""
    return _with_number_from_details(alerts_df, "severity_score").dropna(
        subset="severity_score"
    )


def filter_top_percentile_alerts(
    alerts_df: DataFrame, fraction: float = 0.98
) -> DataFrame:
    """Keep alerts that score at or above the given percentile for their series and method, added as `threshold`."""
    group_cols = ["source", "key", "method"]
    thresholds_df = compute_exact_percentiles(
        alerts_df, group_cols, F.col("score"), {"threshold": fraction}
    )
    return (
        join_group_summaries(alerts_df, thresholds_df, group_cols, "value_count")
        .filter("score >= threshold")
        .drop("value_count")
    )


def compute_alert_rate(alerts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count alerts per minute of `created_ts`, optionally grouped by the `by` columns."""
    return alerts_df.groupBy(_creation_minute(), *by).agg(
        F.count("*").alias("alert_count")
    )


def pivot_alert_rate(
    alerts_df: DataFrame, by: str, values_by_column: Mapping[str, str]
) -> DataFrame:
    """Pivot per-minute alert counts for charting: a column per given value of `by`, one for all others, and a total."""
    count_exprs = {
        name: F.count_if(F.col(by) == value) for name, value in values_by_column.items()
    }
    return alerts_df.groupBy(_creation_minute()).agg(
        *(count.alias(name) for name, count in count_exprs.items()),
        (F.count("*") - sum(count_exprs.values())).alias(f"other_{by}"),
        F.count("*").alias("alert_count"),
    )


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("cnt"))


def get_series_minutes(
    gold_df: DataFrame, source: str, key: str, tail: int = 20
) -> DataFrame:
    """Number one series' rows in time order and flag the latest `tail` as `in_tail`. There is at most one per minute."""
    series_df = _where_equal(gold_df, source=source, key=key)
    series_window = Window.partitionBy("source", "key").orderBy("window_start")
    row_no = F.row_number().over(series_window)
    total_rows = F.count("*").over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return series_df.withColumns(
        {"row_no": row_no, "in_tail": row_no > total_rows - tail}
    )


def get_latest_evaluations(runs_df: DataFrame) -> DataFrame:
    """Return the latest evaluation run for each source and method."""
    group_cols = ["source", "method"]
    metrics_df = runs_df.select(
        *group_cols,
        "eps",
        *LATENCY_PERCENTILES,
        *ACCURACY_COLUMNS,
        *WRITE_ORDER,
        "details_json",
    )
    return last_per_key(metrics_df, group_cols, WRITE_ORDER).drop("id")


def pivot_evaluations_by_method(evaluations_df: DataFrame) -> DataFrame:
    """Pivot the output of `get_latest_evaluations` to one row per source and metric, with a column per method."""
    metrics = ["f1", "precision", "recall", "pred_alert_count", *LATENCY_PERCENTILES]
    methods_by_column = {
        "ewma_z": EWMA_METHOD,
        "ifor": FOREST_METHOD,
        "all_methods": ANY_METHOD,
    }
    metrics_df = _with_number_from_details(evaluations_df, "pred_alert_count")
    pivot_exprs = (
        F.max(F.when(F.col("method") == method, F.col("figure"))).alias(name)
        for name, method in methods_by_column.items()
    )
    return (
        metrics_df.unpivot(["source", "method"], metrics, "metric", "figure")
        .groupBy("source", "metric")
        .agg(*pivot_exprs)
    )


def filter_comparisons(
    comparisons_df: DataFrame,
    source: str | None = None,
    status: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    comparisons_df = _where_equal(comparisons_df, source=source, status=status)
    return (
        comparisons_df
        if tag is None
        else comparisons_df.filter(F.array_contains("root_cause_tags", tag))
    )


def get_distinct_root_causes(comparisons_df: DataFrame) -> DataFrame:
    """Return the distinct root cause tags, numbered alphabetically. There are only seven, so collecting them is safe."""
    tags_df = comparisons_df.selectExpr("explode(root_cause_tags) AS tag").selectExpr(
        "sort_array(collect_set(tag)) AS tags"
    )
    return tags_df.select(F.posexplode("tags")).selectExpr(
        "pos + 1 AS row_no", "col AS tag"
    )


def count_statuses_by_hour(comparisons_df: DataFrame) -> DataFrame:
    """Count comparisons per hour, source, status and tag. `status_cnt` counts each row once, regardless of its tags."""
    group_cols = [
        floor_timestamp("window_start", HOUR).alias("hour_start"),
        "source",
        "status",
    ]
    tags = F.when(
        F.size("root_cause_tags") > 0, F.array_distinct("root_cause_tags")
    ).otherwise(F.lit(["untagged"]))
    exploded_df = comparisons_df.select(
        *group_cols, "key", "compared_ts", F.posexplode(tags).alias("tag_no", "tag")
    )
    counts_df = exploded_df.groupBy("hour_start", "source", "status", "tag").agg(
        F.count("*").alias("cnt"),
        F.count_distinct("key").alias("series"),
        F.count_if(F.col("tag_no") == 0).alias("status_cnt"),
        F.max("compared_ts").alias("last_compared_ts"),
    )
    status_window = Window.partitionBy("hour_start", "source", "status")
    return counts_df.withColumn("status_cnt", F.sum("status_cnt").over(status_window))


def _where_equal(df: DataFrame, **filters: str | None) -> DataFrame:
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def _with_number_from_details(df: DataFrame, field_name: str) -> DataFrame:
    return drop_parsed_json(
        parse_json_fields(df, "details_json", [field_name]).withColumn(
            field_name, JsonField(field_name).if_number()
        )
    )


def _creation_minute() -> Column:
    return floor_timestamp("created_ts", MINUTE).alias("minute_bucket")
