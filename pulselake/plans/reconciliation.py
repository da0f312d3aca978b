"""Jobs that reconcile the gold and batch tables and maintain the comparison table."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import DAY, HOUR
from pulselake.operators.aggregates import BATCH_LOOKBACK
from pulselake.operators.health import pivot_latest_statuses
from pulselake.operators.reconcile import reconcile
from pulselake.operators.reports import filter_comparisons, count_statuses_by_hour
from pulselake.plans.aggregates import recompute_batch, refresh_gold
from pulselake.plans.monitoring import check_quality
from pulselake.session import run_concurrently
from pulselake.sources.schemas import BATCH, COMPARISON, GOLD, QUALITY, Schema
from pulselake.sources.store import Store


def compare_stream_to_batch(
    store: Store,
    as_of: datetime,
    lookback: timedelta = BATCH_LOOKBACK,
    as_it_was: bool = False,
) -> DataFrame:
    """Compare recent gold and batch aggregates without writing. `as_it_was` excludes rows dated `as_of` or later."""

    def read_table(table: Schema, since: datetime | None) -> DataFrame:
        df = store[table].read(since)
        return df.filter(F.col(table.time_column) < as_of) if as_it_was else df

    gold, batch, quality_results = (
        read_table(GOLD, as_of - lookback),
        read_table(BATCH, as_of - lookback),
        read_table(QUALITY, as_of - HOUR),
    )
    # Scan the full quality history only if a source was not checked in the last hour.
    checked_sources = [
        row.source for row in pivot_latest_statuses(quality_results).dropna().collect()
    ]
    if (
        not gold.select("source")
        .union(batch.select("source"))
        .filter(~F.col("source").isin(checked_sources))
        .isEmpty()
    ):
        quality_results = read_table(QUALITY, None)
    return reconcile(gold, batch, quality_results, as_of, lookback)


def reconcile_tables(
    store: Store,
    as_of: datetime,
    lookback: timedelta = BATCH_LOOKBACK,
    as_it_was: bool = False,
) -> None:
    """Compare recent gold and batch aggregates and upsert the results. Older windows keep their last result."""
    store[COMPARISON].upsert(
        compare_stream_to_batch(store, as_of, lookback, as_it_was),
        since=as_of - lookback,
    )


def consistency_cycle(store: Store, as_of: datetime) -> None:
    """Refresh both aggregate tables and the quality results, then reconcile."""
    run_concurrently(
        store.spark,
        (
            partial(job, store, as_of)
            for job in (refresh_gold, recompute_batch, check_quality)
        ),
    )
    reconcile_tables(store, as_of)


def report_history(
    store: Store,
    as_of: datetime,
    lookback: timedelta = DAY,
    source: str | None = None,
    status: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Count the stored reconciliation statuses and their root causes per hour, without recomputing them."""
    return count_statuses_by_hour(
        filter_comparisons(
            store[COMPARISON].read(as_of - lookback), source, status, tag
        )
    )
