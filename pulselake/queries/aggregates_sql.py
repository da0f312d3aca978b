"""Reference SQL for the per-minute aggregate and latency queries."""

from pulselake.queries.ingest_sql import FIRST_VALID_MESSAGES
from pulselake.queries.inputs_sql import DELAY_SECONDS, NOW, time_bucket_sql


def _minute_aggregates_sql(
    events: str = "silver_clean_events", where: str = "true"
) -> str:
    return f"""
    SELECT {time_bucket_sql("event_ts", 60)} AS window_start, source, key,
        count(*) AS count, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
    FROM {events} WHERE {where} GROUP BY ALL"""


def _refreshed_aggregates_sql(table: str, updated_ts_column: str, lookback: str) -> str:
    return f"""
    WITH fresh AS ({_minute_aggregates_sql(where=f"event_ts >= {NOW} - INTERVAL {lookback}")})
    SELECT *, {NOW} AS {updated_ts_column} FROM fresh
    UNION ALL
    SELECT * FROM {table} ANTI JOIN fresh USING (window_start, source, key)"""


REFRESHED_GOLD = _refreshed_aggregates_sql(
    "gold_minute_aggregates", "last_updated_ts", "120 MINUTE"
)
RECOMPUTED_BATCH = _refreshed_aggregates_sql(
    "batch_minute_aggregates", "computed_ts", "6 HOUR"
)
ALL_MINUTE_AGGREGATES = _minute_aggregates_sql()
MINUTE_AGGREGATES_WITHIN_LOOKBACK = _minute_aggregates_sql(
    where=f"{DELAY_SECONDS} <= 7200"
)
MINUTE_AGGREGATES_FROM_TOPIC = _minute_aggregates_sql(
    f"({FIRST_VALID_MESSAGES})", f"{DELAY_SECONDS} <= 7200"
)

THROUGHPUT_AND_LATENCY = f"""
SELECT {time_bucket_sql("event_ts", 600)} AS window_start, source, count(*) AS throughput_events, count(*) / 600 AS eps,
    quantile_cont({DELAY_SECONDS}, 0.5) AS latency_p50_seconds, quantile_cont({DELAY_SECONDS}, 0.95) AS latency_p95_seconds
FROM silver_clean_events GROUP BY ALL"""

LATENESS_TIERS = f"""
SELECT source, key, count(*) AS events,
    count(*) FILTER (delay <= 30) AS on_time,
    count(*) FILTER (delay > 30 AND delay <= 7200) AS late_in_gold,
    count(*) FILTER (delay > 7200 AND delay <= 21600) AS batch_only,
    count(*) FILTER (delay > 21600) AS beyond_batch
FROM (SELECT *, {DELAY_SECONDS} AS delay FROM silver_clean_events) GROUP BY ALL"""
