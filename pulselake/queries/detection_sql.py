"""Reference SQL for the EWMA, feature and cooldown queries. A recursive CTE computes the EWMA row by row."""

from pulselake.queries.inputs_sql import NOW


def ewma_scores_sql(
    input_sql: str = "FROM silver_clean_events",
    partition_by: str = "source, key",
    span: str = "20",
) -> str:
    """Build SQL that adds EWMA scores, row number (`rows_seen`) and partition size (`series_rows`) to `input_sql`."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {partition_by}) AS series_no, 2 / ({span} + 1) AS a,
            row_number() OVER (PARTITION BY {partition_by} ORDER BY event_ts, event_id) AS rows_seen,
            count(*) OVER (PARTITION BY {partition_by}) AS series_rows
        FROM ({input_sql})
    ), walk AS (
        SELECT series_no, rows_seen, value AS mean, 0::DOUBLE AS variance FROM numbered WHERE rows_seen = 1
        UNION ALL
        SELECT walk.series_no, numbered.rows_seen, mean + a * (value - mean),
            (1 - a) * variance + a * pow(value - (mean + a * (value - mean)), 2)
        FROM walk JOIN numbered ON numbered.series_no = walk.series_no AND numbered.rows_seen = walk.rows_seen + 1
    )
    SELECT numbered.*, mean AS ewma_mean, sqrt(nullif(variance, 0)) AS ewma_std,
        if(abs((value - mean) / ewma_std) < 1e-9, 0, (value - mean) / ewma_std) AS z
    FROM numbered JOIN walk USING (series_no, rows_seen)"""


def _sequential_cooldown_sql(candidates_sql: str, latest_alert_ts_sql: str) -> str:
    """Build SQL that selects the candidates that pass the cooldown, applied sequentially per series in `turn` order."""
    return f"""
    WITH RECURSIVE candidates AS MATERIALIZED (
        SELECT *, dense_rank() OVER (PARTITION BY source, key ORDER BY turn) AS turn_no FROM ({candidates_sql})
    ), turns AS MATERIALIZED (
        SELECT source, key, turn_no, max(event_ts) AS newest FROM candidates GROUP BY ALL
    ), bars AS (
        SELECT source, key, turn_no, {latest_alert_ts_sql} AS alerted FROM turns WHERE turn_no = 1
        UNION ALL
        SELECT source, key, turn_no + 1, if(alerted >= newest - INTERVAL 2 MINUTE, alerted, newest)
        FROM bars JOIN turns USING (source, key, turn_no)
    )
    SELECT candidates.* FROM candidates JOIN bars USING (source, key, turn_no)
    WHERE alerted IS NULL OR alerted < event_ts - INTERVAL 2 MINUTE"""


_EVENT_COLUMNS = "event_id, source, key, event_ts"
_METRIC_NAME = "if(source = 'stock', 'price', 'mentions')"
_ANOMALY_COLUMNS = """
    value AS actual_value, ewma_mean AS expected_value, abs(z) AS score, if(z > 0, 'spike', 'drop') AS anomaly_type"""
_ANOMALY_PREDICATE = (
    "source IN ('stock', 'social') AND series_rows >= 30 AND abs(z) >= 2.5"
)

EWMA_SCORES = (
    f"SELECT {_EVENT_COLUMNS}, value, ewma_mean, ewma_std, z FROM ({ewma_scores_sql()})"
)

ROLLING_FEATURES = f"""
SELECT {_EVENT_COLUMNS}, value, delta, abs(delta) AS abs_delta,
    if(ready, mean, 0) AS roll_mean_10, if(ready AND low < high, deviation, 0) AS roll_std_10,
    if(ready, low, 0) AS roll_min_10, if(ready, high, 0) AS roll_max_10,
    if(roll_std_10 > 0 AND abs(value - mean) / deviation >= 1e-9, (value - mean) / deviation, 0) AS z_approx
FROM (
    SELECT *, coalesce(value - lag(value) OVER recent, 0) AS delta, count(*) OVER recent >= 5 AS ready,
        avg(value) OVER recent AS mean, stddev_samp(value) OVER recent AS deviation,
        min(value) OVER recent AS low, max(value) OVER recent AS high
    FROM silver_clean_events
    WINDOW recent AS (PARTITION BY source, key ORDER BY event_ts, event_id ROWS 9 PRECEDING)
)"""

EXPLAINED_EVENTS = f"""
SELECT {_EVENT_COLUMNS}, value, roll_mean_10 AS expected_value, if(delta > 0, 'spike', 'drop') AS anomaly_type,
    if(abs_delta - 3 * roll_std_10 >= 1e-9, ['Sudden value change detected'], [])
    || if(abs(z_approx) - 3 >= 1e-9, ['Value deviates strongly from rolling mean'], [])
    || if(roll_std_10 - 0.05 * abs(value) >= 1e-9, ['Volatility spike detected'], []) AS explanation
FROM ({ROLLING_FEATURES})"""

NEW_EWMA_ALERTS = f"""
SELECT md5(json_object('part0', 'EWMA_Z', 'part1', event_id)::VARCHAR) AS alert_id, {_EVENT_COLUMNS},
    event_ts - INTERVAL 5 MINUTE AS window_start, event_ts AS window_end, {_METRIC_NAME} AS metric_name, {_ANOMALY_COLUMNS},
    'EWMA_Z' AS method, 'v1' AS model_version, {NOW} AS created_ts
FROM ({ewma_scores_sql(f"FROM silver_clean_events WHERE event_ts >= {NOW} - INTERVAL 30 MINUTE")}) AS scored
WHERE {_ANOMALY_PREDICATE} AND rows_seen > series_rows - 20 AND NOT EXISTS (
    FROM alerts_anomalies AS stored
    WHERE stored.source = scored.source AND stored.key = scored.key AND stored.metric_name = {_METRIC_NAME}
        AND stored.event_ts >= scored.event_ts - INTERVAL 2 MINUTE
)"""

ALL_EWMA_ALERTS = f"SELECT {_EVENT_COLUMNS}, {_METRIC_NAME} AS metric_name, {_ANOMALY_COLUMNS} FROM ({ewma_scores_sql()}) WHERE {_ANOMALY_PREDICATE}"

_EVENTS_PER_RUN = f"""
FROM silver_clean_events JOIN generate_series({NOW} - INTERVAL 590 SECOND, {NOW}, INTERVAL 10 SECOND) AS runs(turn)
    ON ingest_ts <= turn AND event_ts >= turn - INTERVAL 30 MINUTE"""
_MISSED_CANDIDATES = f"""
FROM ({ewma_scores_sql(_EVENTS_PER_RUN, "source, key, turn")}) WHERE {_ANOMALY_PREDICATE} AND rows_seen > series_rows - 20"""
_LATEST_ALERT_BEFORE_OUTAGE = f"""(
    SELECT max(event_ts) FROM alerts_anomalies AS stored
    WHERE stored.source = turns.source AND stored.key = turns.key AND metric_name = {_METRIC_NAME}
        AND created_ts <= {NOW} - INTERVAL 10 MINUTE
)"""
BACKFILLED_ALERTS = f"""
SELECT {_EVENT_COLUMNS}, {_ANOMALY_COLUMNS}, turn AS created_ts
FROM ({_sequential_cooldown_sql(_MISSED_CANDIDATES, _LATEST_ALERT_BEFORE_OUTAGE)})"""

_MINUTE_AVERAGES = "SELECT *, window_start AS event_ts, '' AS event_id, avg_value AS value FROM gold_minute_aggregates"
ANOMALOUS_MINUTES = f"""
SELECT window_start, source, key, {_ANOMALY_COLUMNS}
FROM ({ewma_scores_sql(_MINUTE_AVERAGES)}) WHERE series_rows >= 30 AND abs(z) >= 2.5"""

_SESSIONIZED_EVENTS = """
SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY source, key ORDER BY event_ts, event_id) AS spell
FROM (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY source, key ORDER BY event_ts, event_id)
        > 1800000000 AS after_pause
    FROM silver_clean_events
)"""
STREAMED_SCORES = f"""
SELECT {_EVENT_COLUMNS}, value, rows_seen, ewma_mean, ewma_std, z
FROM ({ewma_scores_sql(_SESSIONIZED_EVENTS, "source, key, spell")})"""

_STREAMED_CANDIDATES = f"""
SELECT *, epoch_us(event_ts) // 10000000 AS turn FROM ({STREAMED_SCORES}) WHERE rows_seen >= 30 AND abs(z) >= 2.5"""
STREAMED_ALERTS = f"""
SELECT {_EVENT_COLUMNS}, {_ANOMALY_COLUMNS} FROM ({_sequential_cooldown_sql(_STREAMED_CANDIDATES, "NULL::TIMESTAMPTZ")})"""

COOLDOWN_DECISIONS = """
SELECT candidate.alert_id, candidate.source, candidate.key, candidate.method, candidate.event_ts,
    count(stored.alert_id) > 0 AS blocked_any_method,
    count(*) FILTER (stored.method = candidate.method) > 0 AS blocked_same_method
FROM alerts_anomalies AS candidate LEFT JOIN alerts_anomalies AS stored
    ON stored.source = candidate.source AND stored.key = candidate.key AND stored.metric_name = candidate.metric_name
    AND stored.created_ts < candidate.created_ts AND stored.event_ts >= candidate.event_ts - INTERVAL 2 MINUTE
GROUP BY ALL"""

# Filter by rank: a score is >= the interpolated percentile if and only if it is >= the score at that rank, rounded up.
TOP_PERCENTILE_ALERTS = """
SELECT alert_id, source, key, method, score, quantile_cont(score, 0.98) OVER peers AS threshold
FROM alerts_anomalies
WINDOW peers AS (PARTITION BY source, key, method)
QUALIFY count(*) OVER (peers ORDER BY score) - 1 >= 0.98 * (count(*) OVER peers - 1)"""
