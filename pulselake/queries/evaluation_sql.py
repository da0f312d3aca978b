"""The evaluation queries in plain SQL."""

from pulselake.queries.detection_sql import ewma_scores_sql
from pulselake.queries.inputs_sql import (
    DELAY_SECONDS,
    NOW,
    SOURCES,
    time_bucket_sql,
    is_labelled_sql,
    json_field_sql,
)

_METHODS = "(VALUES ('EWMA_Z'), ('IFOR'), ('ALL')) AS methods(method)"
_ACCURACY_METRICS = """
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1"""
_EVENTS = f"(SELECT *, {is_labelled_sql()} AS labelled, {DELAY_SECONDS} AS delay FROM silver_clean_events)"


def _outcomes_sql(events: str, alerts: str, keys: str) -> str:
    return f"""
    SELECT {keys}, method, event_id,
        CASE WHEN labelled AND predicted THEN 'TP' WHEN predicted THEN 'FP' ELSE 'FN' END AS outcome
    FROM (SELECT {keys}, method, event_id, labelled FROM {events}, {_METHODS} WHERE labelled)
    FULL JOIN (
        SELECT DISTINCT {keys}, methods.method, event_id, true AS predicted
        FROM {alerts} AS raised JOIN {_METHODS} ON methods.method IN (raised.method, 'ALL')
        WHERE event_id IS NOT NULL
    ) USING ({keys}, method, event_id)"""


def _accuracy_sql(
    events: str, alerts: str, keys: str, groups: str | None = None
) -> str:
    """Build SQL for the evaluation metrics per method and group. `groups` defaults to those with an event or alert."""
    groups = (
        groups or f"SELECT {keys} FROM seen_events UNION SELECT {keys} FROM seen_alerts"
    )
    return f"""
    WITH seen_events AS ({events}), seen_alerts AS ({alerts}), counted AS (
        SELECT {keys}, method, count(*) FILTER (outcome = 'TP') AS tp,
            count(*) FILTER (outcome = 'FP') AS fp, count(*) FILTER (outcome = 'FN') AS fn
        FROM (FROM ({groups}), {_METHODS})
        LEFT JOIN ({_outcomes_sql("seen_events", "seen_alerts", keys)}) USING ({keys}, method) GROUP BY ALL
    )
    SELECT {keys}, method, coalesce(n, 0) AS throughput_events, coalesce(n, 0) / 600 AS eps,
        latency[1] AS latency_p50_seconds, latency[2] AS latency_p95_seconds, tp, fp, fn, {_ACCURACY_METRICS}
    FROM counted LEFT JOIN (
        SELECT {keys}, count(*) AS n, quantile_cont(delay, [0.5, 0.95]) AS latency FROM seen_events GROUP BY ALL
    ) USING ({keys})"""


def _last_ten_minutes_sql(relation: str) -> str:
    return f"FROM {relation} WHERE event_ts >= {NOW} - INTERVAL 10 MINUTE AND event_ts < {NOW}"


def _per_run_sql(relation: str, arrival_ts_col: str) -> str:
    return f"""
    FROM {relation} JOIN {_RUNS}
        ON event_ts >= run_ts - INTERVAL 10 MINUTE AND event_ts < run_ts AND {arrival_ts_col} <= run_ts"""


def _per_window_sql(relation: str) -> str:
    return f"SELECT *, {time_bucket_sql('event_ts', 30)} - to_seconds(30 * unnest(range(20))) AS opening FROM {relation}"


_RUNS = f"generate_series({NOW} - INTERVAL 470 MINUTE, {NOW}, INTERVAL 30 SECOND) AS runs(run_ts)"

CURRENT_EVALUATION = _accuracy_sql(
    _last_ten_minutes_sql(_EVENTS),
    _last_ten_minutes_sql("alerts_anomalies"),
    "source",
    f"FROM {SOURCES}",
)

REPLAYED_EVALUATIONS = _accuracy_sql(
    _per_run_sql(_EVENTS, "ingest_ts"),
    _per_run_sql("alerts_anomalies", "created_ts"),
    "run_ts, source",
    f"FROM {_RUNS}, {SOURCES}",
)

SLIDING_ACCURACY = f"""
SELECT opening AS window_start, * EXCLUDE (opening, latency_p50_seconds, latency_p95_seconds)
FROM ({_accuracy_sql(_per_window_sql(_EVENTS), _per_window_sql("alerts_anomalies"), "opening, source")})
WHERE source IN ('stock', 'social')"""

ACCURACY_BY_SERIES = f"""
SELECT source, key, method, throughput_events AS events, tp, fp, fn, "precision", recall, f1
FROM ({_accuracy_sql(f"FROM {_EVENTS}", "FROM alerts_anomalies", "source, key")})"""

LABELLED_EVENTS = f"""
SELECT event_id, source, key, event_ts, value,
    {json_field_sql("attributes_json", "injected_anomaly_type", "('VARCHAR')")} AS injected_anomaly_type
FROM {_EVENTS} WHERE labelled"""

ALERT_OUTCOMES = f"""
SELECT * FROM ({_outcomes_sql(_EVENTS, "alerts_anomalies", "source")}) WHERE source IN ('stock', 'social')"""

_EWMA_SPANS = "(VALUES (10), (20), (40), (60)) AS spans(span)"
ACCURACY_PER_SETTING = f"""
SELECT *, {_ACCURACY_METRICS} FROM (
    SELECT source, span, threshold, count(*) FILTER (predicted AND labelled) AS tp,
        count(*) FILTER (predicted AND NOT labelled) AS fp, count(*) FILTER (labelled AND NOT predicted) AS fn
    FROM (
        SELECT *, coalesce(series_rows >= 30 AND abs(z) >= threshold, false) AS predicted
        FROM (SELECT *, unnest([2.0, 2.5, 3.0, 3.5]::DOUBLE[]) AS threshold FROM {SOURCES}, {_EWMA_SPANS})
        LEFT JOIN ({ewma_scores_sql(f"FROM {_EVENTS}, {_EWMA_SPANS}", "source, key, span", "span")}) USING (source, span)
    ) GROUP BY ALL
)"""

BEST_THRESHOLDS = f"""
WITH trials AS (
    SELECT source, threshold, labelled, event_ts < {NOW} - INTERVAL 1 HOUR AS train,
        coalesce(abs(z) >= threshold, false) AS predicted
    FROM (SELECT source, unnest(range(100, 351)) / 100 AS threshold FROM {SOURCES})
    LEFT JOIN (FROM ({ewma_scores_sql(f"FROM {_EVENTS}")}) WHERE series_rows >= 30) USING (source)
), counted AS (
    SELECT source, threshold,
        coalesce(2 * count(*) FILTER (train AND predicted AND labelled)
            / nullif(count(*) FILTER (train AND predicted) + count(*) FILTER (train AND labelled), 0), 0) AS train_f1,
        count(*) FILTER (NOT train AND predicted AND labelled) AS tp,
        count(*) FILTER (NOT train AND predicted AND NOT labelled) AS fp,
        count(*) FILTER (NOT train AND labelled AND NOT predicted) AS fn
    FROM trials GROUP BY source, threshold
)
SELECT *, {_ACCURACY_METRICS} FROM counted
QUALIFY row_number() OVER (PARTITION BY source ORDER BY train_f1 DESC, threshold) = 1"""
