"""Platform-wide queries: health metrics, exports and end-to-end runs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.times import MINUTE, SECOND
from pulselake.operators.keyed import union_all
from pulselake.operators.ticks import Ticks
from pulselake.operators.volumes import HEALTH_METRICS, with_window_label
from pulselake.plans.exports import export_results, read_export
from pulselake.plans.monitoring import sample_health
from pulselake.plans.platform import run_everything, count_rows_by_stage
from pulselake.plans.reconciliation import reconcile_tables
from pulselake.queries.inputs import (
    AS_OF,
    HISTORY_DURATION,
    read_table_stream,
    open_raw_topic,
    create_scratch_store,
)
from pulselake.queries.panels import refresh_panels
from pulselake.session import materialize, new_scratch_path
from pulselake.sources.schemas import (
    ALERTS,
    BATCH,
    BRONZE,
    DEAD_LETTERS,
    EVALUATIONS,
    GOLD,
    METRICS,
    QUALITY,
    SILVER,
)
from pulselake.sources.store import Store
from pulselake.streaming.metrics import STREAMED_METRICS, start_health_metrics
from pulselake.streaming.replay import replay_live
from pulselake.streaming.runner import finish

# Panel columns that hold counts or scores.
_COUNT_COLUMNS = {
    "bronze_5m",
    "silver_5m",
    "gold_60m",
    "count",
    "alert_count",
    "cnt",
    "failed_rows",
    "tp",
    "stream_count",
    "health_score_0_100",
}


def health_metrics_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sample the four health metrics once and return the rows appended to the metrics table."""
    store = create_scratch_store(
        spark, data_dir, BRONZE, SILVER, DEAD_LETTERS, ALERTS, METRICS
    )
    return with_window_label(sample_health(store, as_of))


def stream_health_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    history: timedelta = HISTORY_DURATION,
) -> DataFrame:
    """Compute the four health metrics at 15-second intervals by streaming their source tables."""
    store = create_scratch_store(spark, data_dir)
    streams = {
        metric: read_table_stream(spark, data_dir, metric.table)
        for metric in HEALTH_METRICS
    }
    finish(
        start_health_metrics(streams, store, Ticks(15 * SECOND, as_of - history, as_of))
    )
    return with_window_label(store[STREAMED_METRICS].read())


def export_results_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the four result tables to CSV, then read the files back and return one row per record."""
    store = create_scratch_store(
        spark, data_dir, ALERTS, QUALITY, EVALUATIONS, GOLD, BATCH
    )
    reconcile_tables(store, as_of)
    export_results(store)
    common_cols = (F.col("created_ts"), F.col("details_json"))
    tags = F.nullif(F.array_join("root_cause_tags", ","), F.lit(""))
    cols_by_export = {
        "alerts": (F.col("alert_id"), *common_cols),
        "dq": (F.col("id").cast("string"), *common_cols),
        "evaluation": (F.col("id").cast("string"), *common_cols),
        "stream_batch": (F.col("key"), F.col("window_start"), tags),
    }
    output_names = ("export_name", "source", "record_key", "record_ts", "detail")
    return union_all(
        read_export(store.exports, name)
        .select(F.lit(name), "source", *cols)
        .toDF(*output_names)
        for name, cols in cols_by_export.items()
    )


def platform_end_to_end(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run every service once on the raw topic, writing to a new store, and return the row counts per stage."""
    return count_rows_by_stage(
        run_everything(open_raw_topic(spark, data_dir), new_scratch_path(spark), as_of)
    )


def platform_continuous_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    deliveries: int = 2,
    step: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Replay the raw topic into a new store with all services running concurrently and return the row counts per stage.

    The topic is replayed in batches, set by `deliveries`, and the clock advances by `step` between them until it
    reaches `as_of`. The two detectors race as they would in production, so alert counts are nondeterministic.
    """
    store = Store.create(spark, new_scratch_path(spark))
    replay_live(
        open_raw_topic(spark, data_dir).read(),
        store,
        [as_of - n * step for n in range(deliveries, -1, -1)],
    )
    return count_rows_by_stage(store)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    delays: Sequence[timedelta] = (150 * SECOND, 20 * MINUTE),
) -> DataFrame:
    """Reconcile at `as_of`, then refresh the dashboard after each of `delays` and summarize every panel.

    Each summary holds the panel's row count, the sum of its count and score columns, and its earliest timestamp.
    """
    store = create_scratch_store(
        spark,
        data_dir,
        BRONZE,
        SILVER,
        GOLD,
        BATCH,
        ALERTS,
        QUALITY,
        EVALUATIONS,
        DEAD_LETTERS,
        METRICS,
    )
    reconcile_tables(store, as_of)

    def refresh_and_summarize(refresh_ts: datetime) -> DataFrame:
        row_stats_df = union_all(
            _panel_summary_rows(name, df)
            for name, df in refresh_panels(store, refresh_ts).items()
        )
        summary_df = row_stats_df.groupBy("panel").agg(
            F.sum("rows").alias("row_count"),
            F.sum("total").alias("total"),
            F.min("oldest_ts").alias("oldest_ts"),
        )
        # Materialize now because the next refresh overwrites the underlying files.
        return materialize(summary_df.select(F.lit(refresh_ts).alias("as_of"), "*"))

    return union_all(refresh_and_summarize(as_of + delay) for delay in delays)


def _panel_summary_rows(name: str, panel_df: DataFrame) -> DataFrame:
    """Return each row's contribution to the panel summary, plus a zero row so that empty panels still appear."""
    total = sum(
        (
            F.zeroifnull(column)
            for column in panel_df.columns
            if column in _COUNT_COLUMNS
        ),
        F.lit(0),
    )
    timestamps = F.array(
        *(column for column, dtype in panel_df.dtypes if dtype == "timestamp")
    ).cast("array<timestamp>")
    row_stats_df = panel_df.select(
        F.lit(1).alias("rows"),
        total.alias("total"),
        F.array_min(timestamps).alias("oldest_ts"),
    )
    return union_all(
        [row_stats_df, panel_df.sparkSession.sql("SELECT 0 AS rows, 0 AS total")]
    ).withColumn("panel", F.lit(name))
