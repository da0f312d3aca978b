"""The reconciliation queries in plain SQL."""

from pulselake.queries.aggregates_sql import RECOMPUTED_BATCH, REFRESHED_GOLD
from pulselake.queries.inputs_sql import DELAY_SECONDS, NOW, time_bucket_sql
from pulselake.queries.quality_sql import CURRENT_CHECKS, status_pivot_sql

_STATUS = """
    CASE WHEN abs(count_diff_pct) > 5 OR abs(avg_diff_pct) > 5 THEN 'FAIL'
         WHEN abs(count_diff_pct) > 1 OR abs(avg_diff_pct) > 1 THEN 'WARN' ELSE 'MATCH' END AS status"""


def _differences_sql(gold_table: str, batch_table: str) -> str:
    return f"""
    SELECT window_start, source, key,
        s.count AS stream_count, b.count AS batch_count, coalesce(s.count, 0) - coalesce(b.count, 0) AS count_diff,
        count_diff / nullif(b.count, 0) * 100 AS count_diff_pct,
        s.avg_value AS stream_avg, b.avg_value AS batch_avg,
        coalesce(s.avg_value, 0) - coalesce(b.avg_value, 0) AS avg_diff,
        avg_diff / nullif(b.avg_value, 0) * 100 AS avg_diff_pct,
        s.min_value AS stream_min, b.min_value AS batch_min,
        coalesce(s.min_value, 0) - coalesce(b.min_value, 0) AS min_diff,
        s.max_value AS stream_max, b.max_value AS batch_max,
        coalesce(s.max_value, 0) - coalesce(b.max_value, 0) AS max_diff, {_STATUS}
    FROM {gold_table} AS s FULL JOIN {batch_table} AS b USING (window_start, source, key)"""


def _comparison_sql(
    gold_table: str, batch_table: str, dq_table: str, as_of: str = NOW
) -> str:
    count_mismatch = "coalesce(abs(count_diff_pct) > 1, false)"
    return f"""
    SELECT compared.*,
        if(stream_count IS NULL, ['stream_missing_or_lag'], [])
        || if(batch_count IS NULL, ['batch_missing_or_not_run'], [])
        || if(batch_count = 0 AND stream_count > 0, ['batch_zero_possible_filtering'], [])
        || if({count_mismatch} AND dq_late_status IN ('WARN', 'FAIL'), ['late_arrivals_high'], [])
        || if({count_mismatch} AND dq_dup_status IN ('WARN', 'FAIL'), ['dedupe_mismatch_suspected'], [])
        || if(abs(avg_diff_pct) > 1 AND NOT {count_mismatch}, ['value_distribution_shift'], [])
        || if(window_start >= {as_of} - INTERVAL 2 MINUTE, ['near_real_time_window'], []) AS root_cause_tags,
        dq_late_status, dq_dup_status, {as_of} AS compared_ts
    FROM ({_differences_sql(gold_table, batch_table)}) AS compared LEFT JOIN ({status_pivot_sql(dq_table)}) USING (source)
    WHERE window_start >= {as_of} - INTERVAL 6 HOUR"""


DIFFERENCES = _differences_sql("gold_minute_aggregates", "batch_minute_aggregates")
COMPARISON = _comparison_sql(
    "gold_minute_aggregates", "batch_minute_aggregates", "dq_results"
)

_EARLIER_RUN_TS = f"({NOW} - INTERVAL 1 HOUR)"
_EARLIER_COMPARISON = _comparison_sql(
    f"(FROM gold_minute_aggregates WHERE window_start < {_EARLIER_RUN_TS})",
    f"(FROM batch_minute_aggregates WHERE window_start < {_EARLIER_RUN_TS})",
    f"(FROM dq_results WHERE created_ts < {_EARLIER_RUN_TS})",
    _EARLIER_RUN_TS,
)
COMPARISON_AFTER_TWO_RUNS = f"""
SELECT window_start, source, key, count_diff, status, root_cause_tags, compared_ts
FROM ({_EARLIER_COMPARISON} UNION ALL {COMPARISON})
QUALIFY row_number() OVER (PARTITION BY window_start, source, key ORDER BY compared_ts DESC) = 1"""

STATUS_COUNTS_BY_HOUR = f"""
SELECT hour_start, source, status, tag, count(*) AS cnt, count(DISTINCT key) AS series, status_cnt,
    max(compared_ts) AS last_compared_ts
FROM (
    SELECT *, unnest(if(len(root_cause_tags) = 0, ['untagged'], root_cause_tags)) AS tag
    FROM (
        SELECT *, {time_bucket_sql("window_start", 3600)} AS hour_start,
            count(*) OVER (PARTITION BY hour_start, source, status) AS status_cnt
        FROM ({COMPARISON_AFTER_TWO_RUNS}) WHERE window_start >= {NOW} - INTERVAL 24 HOUR
    )
) GROUP BY hour_start, source, status, tag, status_cnt"""

_REFRESHED_QUALITY_RESULTS = f"""(
    FROM dq_results UNION ALL BY NAME
    SELECT *, {NOW} AS created_ts, (SELECT max(id) + 1 FROM dq_results) AS id FROM ({CURRENT_CHECKS})
)"""
COMPARISON_AFTER_REFRESH = f"""
SELECT window_start, source, key, stream_count, batch_count, stream_avg, batch_avg, status, root_cause_tags
FROM ({_comparison_sql(f"({REFRESHED_GOLD})", f"({RECOMPUTED_BATCH})", _REFRESHED_QUALITY_RESULTS)})"""

LATE_EVENT_IMPACT = f"""
SELECT * EXCLUDE (count_diff_pct, avg_diff_pct), {_STATUS}
FROM (
    SELECT {time_bucket_sql("event_ts", 60)} AS window_start, source, key,
        count(*) FILTER ({DELAY_SECONDS} <= 7200) AS stream_count, count(*) AS batch_count,
        avg(value) FILTER ({DELAY_SECONDS} <= 7200) AS stream_avg, avg(value) AS batch_avg,
        (stream_count - batch_count) / batch_count * 100 AS count_diff_pct,
        (coalesce(stream_avg, 0) - batch_avg) / nullif(batch_avg, 0) * 100 AS avg_diff_pct
    FROM silver_clean_events WHERE {DELAY_SECONDS} <= 21600 GROUP BY window_start, source, key
) WHERE stream_count <> batch_count"""

_COMPARISON_DETAILS = f"""
SELECT window_start, source, key, status, stream_count, batch_count, count_diff, count_diff_pct,
    stream_avg, batch_avg, avg_diff, avg_diff_pct, root_cause_tags
FROM ({COMPARISON})"""

LATE_SOCIAL_FAILURES = f"""
{_COMPARISON_DETAILS} WHERE source = 'social' AND status = 'FAIL' AND list_contains(root_cause_tags, 'late_arrivals_high')"""

STATUS_COUNTS = f"SELECT status, count(*) AS cnt FROM ({COMPARISON}) GROUP BY status"

LATEST_COMPARISONS = (
    f"{_COMPARISON_DETAILS} ORDER BY window_start DESC, source, key LIMIT 500"
)

LATEST_ROOT_CAUSES = f"""
SELECT (row_number() OVER (ORDER BY tag))::INT AS row_no, tag
FROM (SELECT DISTINCT unnest(root_cause_tags) AS tag FROM ({LATEST_COMPARISONS}))"""
