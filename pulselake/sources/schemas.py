"""Explicit schemas for all tables. Schema inference is never used."""

from dataclasses import dataclass
from datetime import timedelta

from pulselake.functions.times import HOUR, MINUTE

RECORD_SCHEMA = (
    "kafka_offset bigint, kafka_partition int, kafka_topic string, kafka_ts timestamp, "
    "kafka_key binary, kafka_value binary"
)
ARRIVAL_ORDER = ("kafka_ts", "kafka_topic", "kafka_partition", "kafka_offset")
MINUTE_KEY = ("window_start", "source", "key")


@dataclass(frozen=True)
class Schema:
    """A table's columns, optional key and time partitioning.

    If `arrival_column` is set, lookback filters on that column also prune older partitions. Writes to a `sliced` or
    `revisable` table are split by period, so each partition can be read or overwritten independently. Writes to a
    `clustered` table are not split, but each file is sorted by time so that lookback filters can skip older rows.
    """

    name: str
    ddl: str
    time_column: str | None
    key: tuple[str, ...] = ()
    period: timedelta = 5 * MINUTE
    arrival_column: str | None = None
    sliced: bool = False
    revisable: bool = False
    clustered: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


_MINUTE_STATISTICS_DDL = """window_start timestamp, source string, key string,
    count bigint, avg_value double, min_value double, max_value double"""

BRONZE = Schema(
    "bronze_raw_events",
    "id bigint, event_id string, source string, event_ts timestamp, ingest_ts timestamp, payload_json string",
    time_column="ingest_ts",
)
SILVER = Schema(
    "silver_clean_events",
    """event_id string, source string, event_ts timestamp, key string, value double,
    attributes_json string, ingest_ts timestamp""",
    time_column="event_ts",
    key=("event_id",),
    arrival_column="ingest_ts",
    clustered=True,
)
GOLD = Schema(
    "gold_minute_aggregates",
    f"{_MINUTE_STATISTICS_DDL}, last_updated_ts timestamp",
    time_column="window_start",
    key=MINUTE_KEY,
    period=HOUR,
    revisable=True,
)
BATCH = Schema(
    "batch_minute_aggregates",
    f"{_MINUTE_STATISTICS_DDL}, computed_ts timestamp",
    time_column="window_start",
    key=MINUTE_KEY,
    period=HOUR,
    revisable=True,
)
COMPARISON = Schema(
    "stream_batch_comparison",
    """window_start timestamp, source string, key string,
    stream_count bigint, batch_count bigint, count_diff bigint, count_diff_pct double,
    stream_avg double, batch_avg double, avg_diff double, avg_diff_pct double,
    stream_min double, batch_min double, min_diff double, stream_max double, batch_max double, max_diff double,
    status string, root_cause_tags array<string>, dq_late_status string, dq_dup_status string,
    compared_ts timestamp, details_json string""",
    time_column="window_start",
    key=MINUTE_KEY,
    period=HOUR,
    revisable=True,
)
QUALITY = Schema(
    "dq_results",
    """id bigint, run_id string, window_start timestamp, window_end timestamp, source string, check_name string,
    status string, total_rows bigint, failed_rows bigint, details_json string, created_ts timestamp""",
    time_column="created_ts",
    # All rows of a run are written atomically.
    key=("run_id",),
)
ALERTS = Schema(
    "alerts_anomalies",
    """alert_id string, source string, key string, event_id string, event_ts timestamp,
    window_start timestamp, window_end timestamp, metric_name string, actual_value double, expected_value double,
    score double, anomaly_type string, details_json string, created_ts timestamp,
    method string, model_version string, severity_score double""",
    time_column="event_ts",
    key=("alert_id",),
    arrival_column="created_ts",
)
EVALUATIONS = Schema(
    "evaluation_runs",
    """id bigint, run_id string, window_start timestamp, window_end timestamp, source string,
    throughput_events bigint, eps double, latency_p50_seconds double, latency_p95_seconds double,
    tp bigint, fp bigint, fn bigint, precision double, recall double, f1 double,
    created_ts timestamp, details_json string, method string""",
    time_column="created_ts",
    key=("run_id",),
)
DEAD_LETTERS = Schema(
    "dlq_events",
    """id bigint, event_id string, source string, event_ts timestamp,
    kafka_topic string, kafka_partition int, kafka_offset bigint,
    error_type string, error_message string, payload_json string, created_ts timestamp""",
    time_column="created_ts",
    key=("kafka_topic", "id", "created_ts"),
)
METRICS = Schema(
    "metric_samples",
    "id bigint, metric_ts timestamp, metric_name string, metric_value double, labels_json string",
    time_column="metric_ts",
    key=("metric_ts", "metric_name"),
)

PLATFORM_TABLES = (
    BRONZE,
    SILVER,
    GOLD,
    BATCH,
    COMPARISON,
    QUALITY,
    ALERTS,
    EVALUATIONS,
    DEAD_LETTERS,
    METRICS,
)
