"""Reference SQL for the dashboard queries."""

from pulselake.queries.inputs_sql import (
    NOW,
    NUMBER_TYPES,
    time_bucket_sql,
    top_n_rows_sql,
    json_field_sql,
)


def _recent_rows_sql(table: str, time_column: str, minutes: int) -> str:
    return f"{table} WHERE {time_column} >= {NOW} - INTERVAL {minutes} MINUTE"


def _series_last_hour_sql(source: str, key: str, avg_alias: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY window_start))::INT AS row_no, window_start, count, avg_value AS {avg_alias},
        min_value, max_value, row_number() OVER (ORDER BY window_start DESC) <= 20 AS in_tail
    FROM {_recent_rows_sql("gold_minute_aggregates", "window_start", 60)} AND source = '{source}' AND key = '{key}'"""


_RECENT_ALERTS = _recent_rows_sql("alerts_anomalies", "created_ts", 60)
_MINUTE_BUCKET = f"{time_bucket_sql('created_ts', 60)} AS minute_bucket"
_ANOMALY_COLUMNS = "anomaly_type, score, actual_value, expected_value, event_ts"

HEADLINE_COUNTS = f"""
SELECT (SELECT count(*) FROM {_recent_rows_sql("bronze_raw_events", "ingest_ts", 5)}) AS bronze_5m,
    (SELECT count(*) FROM {_recent_rows_sql("silver_clean_events", "ingest_ts", 5)}) AS silver_5m,
    (SELECT count(*) FROM {_recent_rows_sql("gold_minute_aggregates", "window_start", 60)}) AS gold_60m"""

LATEST_MINUTES = top_n_rows_sql(
    _recent_rows_sql("gold_minute_aggregates", "window_start", 15),
    "* EXCLUDE (last_updated_ts)",
    "window_start DESC, source, key",
    200,
)

SYMBOL_LAST_HOUR = _series_last_hour_sql("stock", "QZVXRN", "avg_value")
TOPIC_LAST_HOUR = _series_last_hour_sql("social", "glimvorth", "avg_mentions")

SOCIAL_FOREST_ALERTS = f"""
SELECT alert_id, created_ts, source, key, method, {_ANOMALY_COLUMNS}
FROM alerts_anomalies WHERE score >= 0 AND source = 'social' AND method = 'IFOR'"""

LATEST_HIGH_SCORE_ALERTS = top_n_rows_sql(
    "alerts_anomalies WHERE score >= 3.5",
    f"alert_id, created_ts, source, key, method, model_version, metric_name, {_ANOMALY_COLUMNS}, details_json",
    "created_ts DESC, alert_id",
    100,
)

_SEVERITY_COLUMNS = f"alert_id, score, {json_field_sql('details_json', 'severity_score', NUMBER_TYPES)}::DOUBLE AS severity_score"
LATEST_SEVERITIES = f"""
SELECT * FROM ({top_n_rows_sql("alerts_anomalies WHERE score >= 0", _SEVERITY_COLUMNS, "created_ts DESC, alert_id", 500)})
WHERE severity_score IS NOT NULL"""

ALERT_REASONS = f"""
WITH listed AS (
    SELECT *,
        coalesce(json_extract_string({json_field_sql("details_json", "explanation", "('ARRAY')")}, '$[*]'), []) AS reasons
    FROM alerts_anomalies
)
SELECT alert_id, source, key, generate_subscripts(reasons, 1)::INT AS reason_no, unnest(reasons) AS reason FROM listed
UNION ALL
SELECT alert_id, source, key, 0, NULL FROM listed WHERE len(reasons) = 0"""

ALERTS_PER_MINUTE = f"SELECT {_MINUTE_BUCKET}, count(*) AS alert_count FROM {_RECENT_ALERTS} GROUP BY ALL"
ALERTS_PER_METHOD = f"SELECT {_MINUTE_BUCKET}, method, count(*) AS alert_count FROM {_RECENT_ALERTS} GROUP BY ALL"
ALERTS_PER_SOURCE = f"SELECT {_MINUTE_BUCKET}, source, count(*) AS alert_count FROM {_RECENT_ALERTS} GROUP BY ALL"
ALERTS_PER_TYPE = (
    f"SELECT source, anomaly_type, count(*) AS cnt FROM {_RECENT_ALERTS} GROUP BY ALL"
)

ALERT_METHOD_PIVOT = f"""
SELECT {_MINUTE_BUCKET}, count(*) FILTER (method = 'EWMA_Z') AS ewma_z, count(*) FILTER (method = 'IFOR') AS ifor,
    count(*) FILTER (method IS NULL OR method NOT IN ('EWMA_Z', 'IFOR')) AS other_method, count(*) AS alert_count
FROM {_RECENT_ALERTS} GROUP BY ALL"""

ALERT_SOURCE_PIVOT = f"""
SELECT {_MINUTE_BUCKET}, count(*) FILTER (source = 'stock') AS stock, count(*) FILTER (source = 'social') AS social,
    count(*) FILTER (source NOT IN ('stock', 'social')) AS other_source, count(*) AS alert_count
FROM {_RECENT_ALERTS} GROUP BY ALL"""

LATEST_SAMPLES = top_n_rows_sql(
    _recent_rows_sql("metric_samples", "metric_ts", 30),
    "*",
    "metric_ts DESC, id DESC",
    200,
)

LATEST_DEAD_LETTERS = top_n_rows_sql(
    "dlq_events",
    "id, created_ts, error_type, error_message, source, kafka_topic, kafka_partition, kafka_offset",
    "created_ts DESC, id DESC",
    50,
)

LATEST_EVALUATIONS = """
SELECT source, method, eps, latency_p50_seconds, latency_p95_seconds, tp, fp, fn, "precision", recall, f1,
    created_ts, details_json
FROM evaluation_runs QUALIFY row_number() OVER (PARTITION BY source, method ORDER BY created_ts DESC, id DESC) = 1"""

EVALUATION_METHOD_PIVOT = f"""
SELECT source, metric, max(figure) FILTER (method = 'EWMA_Z') AS ewma_z, max(figure) FILTER (method = 'IFOR') AS ifor,
    max(figure) FILTER (method = 'ALL') AS all_methods
FROM (
    SELECT source, method,
        unnest(['f1', 'precision', 'recall', 'latency_p50_seconds', 'latency_p95_seconds', 'pred_alert_count'])
            AS metric,
        unnest([f1, "precision", recall, latency_p50_seconds, latency_p95_seconds,
            {json_field_sql("details_json", "pred_alert_count", NUMBER_TYPES)}::DOUBLE]) AS figure
    FROM ({LATEST_EVALUATIONS})
) GROUP BY source, metric"""

RECENT_EVALUATIONS = f"""
SELECT * FROM {_recent_rows_sql("evaluation_runs", "created_ts", 120)} ORDER BY created_ts DESC, id DESC LIMIT 300"""

TOPIC_ACTIVITY = f"""
SELECT key, count(*) AS events, avg(value) AS avg_value, (
    SELECT count(*) FROM {_recent_rows_sql("alerts_anomalies AS raised", "raised.event_ts", 360)}
        AND raised.source = 'social' AND raised.key = silver_clean_events.key
) AS alerts
FROM {_recent_rows_sql("silver_clean_events", "event_ts", 360)} AND source = 'social' GROUP BY key"""
