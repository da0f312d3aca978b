"""The data-quality queries in plain SQL. Sliding windows are built by exploding each event into one row per window."""

from pulselake.queries.ingest_sql import series_fields_sql
from pulselake.queries.inputs_sql import (
    DELAY_SECONDS,
    NOW,
    SOURCES,
    time_bucket_sql,
    top_n_rows_sql,
)


def _checks_sql(
    events: str, expected_groups: str = "SELECT moment, source FROM counts"
) -> str:
    """Build SQL that checks `events` per `moment` and source, with a warning for each expected group with no events."""
    return f"""
    WITH counts AS (
        SELECT moment, source, count(*) AS total_rows, count(DISTINCT key) AS keys,
            count(*) FILTER (event_id IS NULL OR key IS NULL OR value IS NULL OR isnan(value)) AS incomplete,
            count(*) - count(DISTINCT event_id) AS repeated,
            count(*) FILTER ({DELAY_SECONDS} > 30) AS late,
            count(*) FILTER (NOT isnan(value) AND CASE source
                WHEN 'stock' THEN value <= 0 OR value > 5000 ELSE value < 0 OR value > 100000 END) AS outside
        FROM ({events}) WHERE source IN ('stock', 'social') GROUP BY ALL
    ), rates AS (
        SELECT moment, source, total_rows, unnest([
            {{check_name: 'required_fields_not_null', failed_rows: incomplete, warn: 0.01, fail: 0.05}},
            {{check_name: 'duplicate_event_id_rate', failed_rows: repeated, warn: 0.005, fail: 0.02}},
            {{check_name: 'late_events_over_30s_rate', failed_rows: late, warn: 0.02, fail: 0.10}},
            {{check_name: if(source = 'stock', 'stock_price_range', 'social_mentions_range'),
              failed_rows: outside, warn: 0.001, fail: 0.01}}
        ], recursive := true) FROM counts
    ), five AS (
        SELECT moment, source, check_name,
            CASE WHEN failed_rows >= fail * total_rows THEN 'FAIL'
                 WHEN failed_rows >= warn * total_rows THEN 'WARN' ELSE 'PASS' END AS status,
            total_rows, failed_rows, failed_rows / total_rows AS measure
        FROM rates
        UNION ALL
        SELECT moment, source, 'unique_key_count_sanity', if(keys > 200, 'WARN', 'PASS'), total_rows, 0, keys
        FROM counts
    )
    SELECT * FROM five
    UNION ALL
    SELECT moment, source, 'dq_overall_summary', arg_min(status, {_STATUS_SCORE}), total_rows, 0, avg({_STATUS_SCORE})
    FROM five GROUP BY moment, source, total_rows
    UNION ALL
    SELECT moment, source, 'data_presence_last_5m', 'WARN', 0, 0, NULL
    FROM ({expected_groups}) ANTI JOIN counts USING (moment, source)"""


def status_pivot_sql(results: str) -> str:
    return f"""
    SELECT source,
        max(status) FILTER (check_name = 'late_events_over_30s_rate') AS dq_late_status,
        max(status) FILTER (check_name = 'duplicate_event_id_rate') AS dq_dup_status,
        max(created_ts) AS dq_last_ts
    FROM (SELECT * FROM {results} {_QUALIFY_LATEST})
    WHERE check_name IN ('late_events_over_30s_rate', 'duplicate_event_id_rate') GROUP BY source"""


_STATUS_SCORE = "CASE status WHEN 'PASS' THEN 100 WHEN 'WARN' THEN 50 ELSE 0 END"
_QUALIFY_LATEST = "QUALIFY row_number() OVER (PARTITION BY source, check_name ORDER BY created_ts DESC, id DESC) = 1"
_LATEST_RESULTS = f"(SELECT * FROM dq_results {_QUALIFY_LATEST})"
_OUTCOME_COLUMNS = "source, check_name, status, total_rows, failed_rows"
_HEALTH_COLUMNS = f"""
    floor(avg({_STATUS_SCORE}) + 0.5)::INT AS health_score_0_100,
    (count(*) FILTER (status = 'PASS'))::INT AS pass_checks,
    (count(*) FILTER (status = 'WARN'))::INT AS warn_checks,
    (count(*) FILTER (status = 'FAIL'))::INT AS fail_checks"""
_RUNS = f"generate_series({NOW} - INTERVAL 475 MINUTE, {NOW}, INTERVAL 15 SECOND) AS runs(moment)"

_RECENT_EVENTS = f"SELECT *, {NOW} AS moment FROM silver_clean_events WHERE event_ts >= {NOW} - INTERVAL 5 MINUTE"
CURRENT_CHECKS = f"""
SELECT * EXCLUDE (moment) FROM ({_checks_sql(_RECENT_EVENTS, f"SELECT {NOW} AS moment, source FROM {SOURCES}")})"""

_EVENTS_PER_RUN = f"""
SELECT * FROM silver_clean_events JOIN {_RUNS} ON ingest_ts <= moment AND event_ts >= moment - INTERVAL 5 MINUTE"""
REPLAYED_CHECKS = f"SELECT * RENAME (moment AS run_ts) FROM ({_checks_sql(_EVENTS_PER_RUN, f'FROM {_RUNS}, {SOURCES}')})"

_ARCHIVED_EVENTS = series_fields_sql(
    f"SELECT *, {time_bucket_sql('event_ts', 300)} AS moment, payload_json AS doc FROM bronze_raw_events"
)
ARCHIVE_CHECKS = (
    f"SELECT * RENAME (moment AS window_start) FROM ({_checks_sql(_ARCHIVED_EVENTS)})"
)

_EVENTS_PER_WINDOW = f"""
SELECT *, {time_bucket_sql("event_ts", 15)} - to_seconds(15 * unnest(range(20))) AS moment FROM silver_clean_events"""
SLIDING_CHECKS = (
    f"SELECT * RENAME (moment AS window_start) FROM ({_checks_sql(_EVENTS_PER_WINDOW)})"
)

LATENESS_BY_SERIES = f"""
SELECT source, key, count(*) AS total_rows, count(*) FILTER ({DELAY_SECONDS} > 30) AS late_rows,
    late_rows / total_rows AS late_rate,
    CASE WHEN late_rows >= 0.10 * total_rows THEN 'FAIL'
         WHEN late_rows >= 0.02 * total_rows THEN 'WARN' ELSE 'PASS' END AS status,
    quantile_cont({DELAY_SECONDS}, 0.95) AS lateness_p95_seconds
FROM silver_clean_events GROUP BY source, key"""

LATEST_SCORED = f"SELECT {_OUTCOME_COLUMNS}, details_json, created_ts, {_STATUS_SCORE} / 100 AS score FROM {_LATEST_RESULTS}"

SOURCE_HEALTH = f"SELECT source, {_HEALTH_COLUMNS}, max(created_ts) AS last_run_ts FROM {_LATEST_RESULTS} GROUP BY source"

HEALTH_TIMELINE = f"""
SELECT source, minute_bucket, {_HEALTH_COLUMNS}
FROM (
    SELECT source, minute_bucket, status
    FROM (SELECT DISTINCT source, {time_bucket_sql("created_ts", 60)} AS minute_bucket FROM dq_results)
    JOIN dq_results USING (source) WHERE created_ts < minute_bucket + INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (PARTITION BY source, minute_bucket, check_name ORDER BY created_ts DESC, id DESC) = 1
) GROUP BY source, minute_bucket"""

STATUS_PIVOT = status_pivot_sql("dq_results")

OPEN_ISSUES = top_n_rows_sql(
    f"{_LATEST_RESULTS} WHERE status IN ('WARN', 'FAIL')",
    f"{_OUTCOME_COLUMNS}, created_ts",
    "created_ts DESC, source, check_name",
    50,
)

RECENT_RESULTS = top_n_rows_sql(
    "dq_results", f"id, {_OUTCOME_COLUMNS}, created_ts", "created_ts DESC, id DESC", 100
)
