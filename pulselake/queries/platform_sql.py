"""The health-metric and export queries in plain SQL."""

from pulselake.queries.inputs_sql import NOW
from pulselake.queries.reconciliation_sql import COMPARISON

_METRICS = """(
    VALUES ('events_bronze_5m', 5), ('events_silver_5m', 5), ('dlq_events_5m', 5), ('alerts_60m', 60)
) AS metrics(metric_name, minutes)"""
_COUNTED_ROWS = """(
    SELECT 'events_bronze_5m' AS counted_by, ingest_ts AS ts FROM bronze_raw_events
    UNION ALL SELECT 'events_silver_5m', ingest_ts FROM silver_clean_events
    UNION ALL SELECT 'dlq_events_5m', created_ts FROM dlq_events
    UNION ALL SELECT 'alerts_60m', created_ts FROM alerts_anomalies
)"""


def _samples_sql(start_ts: str, window_condition: str) -> str:
    return f"""
    SELECT metric_ts, metric_name, count(ts)::DOUBLE AS metric_value, minutes || 'm' AS window_label
    FROM (
        SELECT *, metric_ts - to_minutes(minutes) AS since
        FROM generate_series({start_ts}, {NOW}, INTERVAL 15 SECOND) AS times(metric_ts), {_METRICS}
    ) LEFT JOIN {_COUNTED_ROWS} ON counted_by = metric_name AND {window_condition}
    GROUP BY ALL"""


CURRENT_VOLUMES = _samples_sql(NOW, "ts >= since")
SAMPLED_VOLUMES = _samples_sql(
    f"{NOW} - INTERVAL 8 HOUR", "ts BETWEEN since AND metric_ts"
)

EXPORTED_RECORDS = f"""
SELECT 'alerts' AS export_name, source, alert_id AS record_key, created_ts AS record_ts, details_json AS detail
FROM alerts_anomalies
UNION ALL SELECT 'dq', source, id::VARCHAR, created_ts, details_json FROM dq_results
UNION ALL SELECT 'evaluation', source, id::VARCHAR, created_ts, details_json FROM evaluation_runs
UNION ALL SELECT 'stream_batch', source, key, window_start, nullif(array_to_string(root_cause_tags, ','), '')
FROM ({COMPARISON})"""
