"""Jobs that maintain the per-minute statistics in the gold and batch tables."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pulselake.functions.times import MINUTE, floor_datetime
from pulselake.operators.aggregates import (
    BATCH_LOOKBACK,
    GOLD_LOOKBACK,
    compute_minute_statistics,
)
from pulselake.sources.schemas import BATCH, GOLD, SILVER, Schema
from pulselake.sources.store import Store


def refresh_gold(
    store: Store, as_of: datetime, lookback: timedelta = GOLD_LOOKBACK
) -> None:
    """Recompute recent per-minute statistics and upsert them into the gold table, which dashboards read."""
    _recompute_aggregates(store, GOLD, "last_updated_ts", as_of, lookback)


def recompute_batch(
    store: Store, as_of: datetime, lookback: timedelta = BATCH_LOOKBACK
) -> None:
    """Recompute the batch table, whose longer lookback includes events that arrived too late for gold."""
    _recompute_aggregates(store, BATCH, "computed_ts", as_of, lookback)


def rebuild_gold(store: Store, as_of: datetime) -> None:
    """Overwrite the gold table with statistics computed from the full silver history."""
    store[GOLD].replace(
        compute_minute_statistics(store[SILVER].read()).withColumn(
            "last_updated_ts", F.lit(as_of)
        )
    )


def _recompute_aggregates(
    store: Store,
    table: Schema,
    updated_ts_col: str,
    as_of: datetime,
    lookback: timedelta,
) -> None:
    # Align to a minute boundary so the upsert does not overwrite the first minute with a partial aggregate.
    since = floor_datetime(as_of - lookback, MINUTE)
    store[table].upsert(
        compute_minute_statistics(store[SILVER].read(since)).withColumn(
            updated_ts_col, F.lit(as_of)
        ),
        since=since,
    )
