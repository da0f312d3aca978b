"""Queries for the KPIs, tables and charts of an operations dashboard."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.feeds import SOCIAL, SOURCES, STOCK
from pulselake.functions.times import HOUR, MINUTE
from pulselake.operators import reports
from pulselake.operators.aggregates import STATISTIC_COLUMNS
from pulselake.operators.detectors import EWMA_METHOD, FOREST_METHOD
from pulselake.operators.volumes import HEADLINE_METRICS, count_recent_volumes
from pulselake.plans.monitoring import read_recent_rows
from pulselake.queries.inputs import AS_OF, read, create_scratch_store
from pulselake.sources.csv_files import read_csv, write_csv
from pulselake.sources.schemas import ALERTS, DEAD_LETTERS, EVALUATIONS, GOLD, METRICS
from pulselake.sources.store import Store

# Both sides are aggregated to one row per key before the join.
ACTIVITY_PER_KEY = """
SELECT key, events, avg_value, coalesce(alerts, 0) AS alerts
FROM (
    SELECT key, count(*) AS events, avg(value) AS avg_value
    FROM silver_clean_events WHERE source = :source AND event_ts >= :since GROUP BY key
) LEFT JOIN (
    SELECT key, count(*) AS alerts
    FROM alerts_anomalies WHERE source = :source AND event_ts >= :since GROUP BY key
) USING (key)
"""

# Default series to chart, and the default row limit for the evaluation history export.
SYMBOL = "QZVXRN"
TOPIC = "glimvorth"
HISTORY_ROWS = 300

_ALERT_COLUMNS = ("alert_id", "created_ts", "source", "key", "method")
_ANOMALY_COLUMNS = (
    "anomaly_type",
    "score",
    "actual_value",
    "expected_value",
    "event_ts",
)


def overview_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a single row with the counts of recent bronze events, silver events and gold rows."""
    return count_recent_volumes(
        read_recent_rows(Store.open(spark, data_dir), HEADLINE_METRICS, as_of), as_of
    )


def gold_latest_minutes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = 15 * MINUTE,
    limit: int = 200,
) -> DataFrame:
    """Return the latest gold rows."""
    return reports.get_latest_minutes(
        read(spark, data_dir, GOLD, as_of - lookback).drop("last_updated_ts"), limit
    )


def stock_series_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, symbol: str = SYMBOL
) -> DataFrame:
    """Return the last hour of per-minute aggregates for a stock symbol."""
    return _read_series_last_hour(spark, data_dir, as_of, STOCK.source, symbol)


def social_series_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, topic: str = TOPIC
) -> DataFrame:
    """Return the last hour of per-minute aggregates for a social topic."""
    return _read_series_last_hour(
        spark, data_dir, as_of, SOCIAL.source, topic
    ).withColumnRenamed("avg_value", "avg_mentions")


def alerts_filtered(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0.0,
    source: str | None = SOCIAL.source,
    method: str | None = FOREST_METHOD,
) -> DataFrame:
    """Filter alerts by minimum score, source and method. Pass None to disable the source or method filter."""
    return reports.filter_alerts(
        read(spark, data_dir, ALERTS), min_score, source, method
    ).select(*_ALERT_COLUMNS, *_ANOMALY_COLUMNS)


def alert_feed(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 3.5,
    limit: int = 100,
    source: str | None = None,
    method: str | None = None,
) -> DataFrame:
    """Return the latest alerts with a score of at least `min_score`."""
    alerts = reports.filter_alerts(
        read(spark, data_dir, ALERTS), min_score, source, method
    )
    return reports.get_alert_feed(
        alerts.select(
            *_ALERT_COLUMNS,
            "model_version",
            "metric_name",
            *_ANOMALY_COLUMNS,
            "details_json"
        ),
        limit,
    )


def alert_severities(
    spark: SparkSession, data_dir: str, min_score: float = 0.0, limit: int = 500
) -> DataFrame:
    """Return the severity scores of the latest alerts, dropping alerts that have none."""
    severities = reports.extract_alert_severities(
        alert_feed(spark, data_dir, min_score, limit)
    )
    return severities.select("row_no", "alert_id", "score", "severity_score")


def alert_explanations(
    spark: SparkSession, data_dir: str, alert_id: str | None = None
) -> DataFrame:
    """Return the stored explanations for all alerts, or only for `alert_id` if given."""
    alerts = read(spark, data_dir, ALERTS)
    return reports.explode_alert_reasons(
        alerts if alert_id is None else alerts.filter(F.col("alert_id") == alert_id)
    )


def alert_rate_total(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Count recent alerts per minute."""
    return reports.compute_alert_rate(
        _read_recent_alerts(spark, data_dir, as_of - lookback)
    )


def alert_rate_by_method(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Count recent alerts per minute and method."""
    return reports.compute_alert_rate(
        _read_recent_alerts(spark, data_dir, as_of - lookback), ["method"]
    )


def alert_rate_by_source(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Count recent alerts per minute and source."""
    return reports.compute_alert_rate(
        _read_recent_alerts(spark, data_dir, as_of - lookback), ["source"]
    )


def alert_rate_pivot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Count recent alerts per minute, pivoted by method."""
    pivot_columns = {method.lower(): method for method in (EWMA_METHOD, FOREST_METHOD)}
    return reports.pivot_alert_rate(
        _read_recent_alerts(spark, data_dir, as_of - lookback), "method", pivot_columns
    )


def alert_rate_source_pivot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Count recent alerts per minute, pivoted by source."""
    pivot_columns = {source: source for source in SOURCES}
    return reports.pivot_alert_rate(
        _read_recent_alerts(spark, data_dir, as_of - lookback), "source", pivot_columns
    )


def alert_counts_by_type(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Count recent alerts per source and anomaly type."""
    return reports.count_by(
        _read_recent_alerts(spark, data_dir, as_of - lookback), "source", "anomaly_type"
    )


def metrics_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = 30 * MINUTE,
    limit: int = 200,
) -> DataFrame:
    """Return the latest health metric samples."""
    return reports.get_latest_rows(
        read(spark, data_dir, METRICS, as_of - lookback), "metric_ts", limit
    )


def dead_letters_recent(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the latest dead-letter records, without their payloads."""
    dead_letters = read(spark, data_dir, DEAD_LETTERS).select(
        "id",
        "created_ts",
        "error_type",
        "error_message",
        "source",
        "kafka_topic",
        "kafka_partition",
        "kafka_offset",
    )
    return reports.get_latest_rows(dead_letters, "created_ts", limit)


def evaluation_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest evaluation for each source and method."""
    return reports.get_latest_evaluations(read(spark, data_dir, EVALUATIONS))


def evaluation_method_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest evaluations, pivoted by method."""
    return reports.pivot_evaluations_by_method(evaluation_latest(spark, data_dir))


def evaluation_history_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = 2 * HOUR,
    limit: int = HISTORY_ROWS,
) -> DataFrame:
    """Export the latest evaluation runs to a single CSV file and read it back."""
    runs = read(spark, data_dir, EVALUATIONS, as_of - lookback)
    export_folder = create_scratch_store(spark, data_dir).exports / "evaluation_history"
    write_csv(
        reports.get_latest_rows(runs, "created_ts", limit).drop("row_no"), export_folder
    )
    return read_csv(export_folder, runs.schema)


def sql_with_named_parameters(
    spark: SparkSession,
    data_dir: str,
    text: str = ACTIVITY_PER_KEY,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run parameterized SQL on the store. By default, count each topic's events and alerts in the last six hours."""
    if parameters is None:
        parameters = {"source": SOCIAL.source, "since": AS_OF - 6 * HOUR}
    return Store.open(spark, data_dir).sql(text, parameters)


def _read_series_last_hour(
    spark: SparkSession, data_dir: str, as_of: datetime, source: str, key: str
) -> DataFrame:
    minute_aggregates = reports.get_series_minutes(
        read(spark, data_dir, GOLD, as_of - HOUR), source, key
    )
    return minute_aggregates.select(
        "row_no", "window_start", *STATISTIC_COLUMNS, "in_tail"
    )


def _read_recent_alerts(
    spark: SparkSession, data_dir: str, since: datetime
) -> DataFrame:
    return Store.open(spark, data_dir)[ALERTS].read(since, by="created_ts")
