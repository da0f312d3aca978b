"""Reconciliation queries: differences between stream and batch aggregates, and their root causes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.times import DAY, HOUR
from pulselake.operators import reconcile, reports
from pulselake.operators.aggregates import BATCH_LOOKBACK
from pulselake.plans.reconciliation import (
    compare_stream_to_batch,
    consistency_cycle,
    reconcile_tables,
    report_history,
)
from pulselake.queries.inputs import AS_OF, read, create_scratch_store
from pulselake.sources.csv_files import read_csv, write_csv
from pulselake.sources.schemas import (
    BATCH,
    COMPARISON,
    GOLD,
    MINUTE_KEY,
    QUALITY,
    SILVER,
)
from pulselake.sources.store import Store

MAX_DETAIL_ROWS = 500

_COUNT_COLUMNS = ("stream_count", "batch_count", "count_diff", "count_diff_pct")
_AVERAGE_COLUMNS = ("stream_avg", "batch_avg", "avg_diff", "avg_diff_pct")
_DETAIL_COLUMNS = (
    *MINUTE_KEY,
    "status",
    *_COUNT_COLUMNS,
    *_AVERAGE_COLUMNS,
    "root_cause_tags",
)


def aggregate_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all stored gold and batch per-minute aggregates and classify their differences."""
    return reconcile.compute_differences(
        read(spark, data_dir, GOLD), read(spark, data_dir, BATCH)
    )


def reconcile_stream_batch(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a new comparison table for the last six hours, with a status and likely root causes for each minute."""
    store = create_scratch_store(spark, data_dir, GOLD, BATCH, QUALITY)
    reconcile_tables(store, as_of)
    return store[COMPARISON].read().drop("details_json")


def reconcile_rerun_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, gap: timedelta = HOUR
) -> DataFrame:
    """Run the reconciliation twice, `gap` apart, and return the upserted comparison table."""
    comparison_df = _run_reconciliation_twice(spark, data_dir, as_of, gap)[
        COMPARISON
    ].read()
    return comparison_df.select(
        *MINUTE_KEY, "count_diff", "status", "root_cause_tags", "compared_ts"
    )


def comparison_history_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = DAY,
    source: str | None = None,
    status: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Summarize the stored results of two runs an hour apart by hour, source, status and root cause."""
    return report_history(
        _run_reconciliation_twice(spark, data_dir, as_of, HOUR),
        as_of,
        lookback,
        source,
        status,
        tag,
    )


def refresh_and_reconcile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the gold, batch and quality tables, then reconcile and return the comparison."""
    store = create_scratch_store(spark, data_dir, SILVER, GOLD, BATCH, QUALITY)
    consistency_cycle(store, as_of)
    return (
        store[COMPARISON]
        .read()
        .select(
            *MINUTE_KEY,
            *_COUNT_COLUMNS[:2],
            *_AVERAGE_COLUMNS[:2],
            "status",
            "root_cause_tags"
        )
    )


def late_data_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes affected by events that arrived too late for the stream, with the size of the error."""
    return reconcile.compute_late_event_impact(read(spark, data_dir, SILVER))


def comparison_filtered(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = BATCH_LOOKBACK,
    source: str | None = "social",
    status: str | None = "FAIL",
    tag: str | None = "late_arrivals_high",
    as_stored: bool = False,
) -> DataFrame:
    """Return comparison rows filtered by source, status and root-cause tag. Pass None to disable a filter.

    The comparison is recomputed by default. With `as_stored`, previous results are read from the comparison table.
    """
    store = Store.open(spark, data_dir)
    comparison_df = (
        store[COMPARISON].read(as_of - lookback)
        if as_stored
        else compare_stream_to_batch(store, as_of, lookback)
    )
    return reports.filter_comparisons(comparison_df, source, status, tag).select(
        *_DETAIL_COLUMNS
    )


def comparison_status_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = BATCH_LOOKBACK,
    source: str | None = None,
    status: str | None = None,
    tag: str | None = None,
    as_stored: bool = False,
) -> DataFrame:
    """Count comparison rows by status."""
    comparison_df = comparison_filtered(
        spark, data_dir, as_of, lookback, source, status, tag, as_stored
    )
    return reports.count_by(comparison_df, "status")


def comparison_details_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = BATCH_LOOKBACK,
    source: str | None = None,
    status: str | None = None,
    tag: str | None = None,
    limit: int = MAX_DETAIL_ROWS,
    as_stored: bool = False,
) -> DataFrame:
    """Write the latest comparison rows to a single CSV file and read them back."""
    comparison_df = comparison_filtered(
        spark, data_dir, as_of, lookback, source, status, tag, as_stored
    )
    export_folder = create_scratch_store(spark, data_dir).exports / "comparison_details"
    write_csv(
        reports.get_latest_minutes(comparison_df, limit).drop("row_no"), export_folder
    )
    return read_csv(export_folder, comparison_df.schema)


def comparison_root_causes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    limit: int = MAX_DETAIL_ROWS,
    as_stored: bool = False,
) -> DataFrame:
    """Return the distinct root-cause tags in the latest comparison rows."""
    comparison_df = comparison_filtered(
        spark, data_dir, as_of, source=None, status=None, tag=None, as_stored=as_stored
    )
    return reports.get_distinct_root_causes(
        reports.get_latest_minutes(comparison_df, limit)
    )


def _run_reconciliation_twice(
    spark: SparkSession, data_dir: str, as_of: datetime, gap: timedelta
) -> Store:
    store = create_scratch_store(spark, data_dir, GOLD, BATCH, QUALITY)
    reconcile_tables(store, as_of - gap, as_it_was=True)
    reconcile_tables(store, as_of)
    return store
