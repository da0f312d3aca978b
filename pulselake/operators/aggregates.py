"""Per-minute, per-series aggregates for the gold and batch tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import HOUR, MINUTE, floor_timestamp
from pulselake.sources.schemas import MINUTE_KEY

# Lookback window for updating each table, which is also its allowed lateness for events.
GOLD_LOOKBACK = 120 * MINUTE
BATCH_LOOKBACK = 6 * HOUR

STATISTIC_COLUMNS = ("count", "avg_value", "min_value", "max_value")


def compute_minute_statistics(
    events: DataFrame, grain: timedelta = MINUTE
) -> DataFrame:
    """Compute the count, mean, min and max value for each series and minute that has events."""
    return events.groupBy(
        floor_timestamp("event_ts", grain).alias("window_start"), "source", "key"
    ).agg(
        F.count("*").alias("count"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def combine_statistics(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge gold aggregates computed from disjoint sets of events. Rows present in only one input are unchanged."""
    weighted_mean = F.try_divide(
        F.sum(F.col("avg_value") * F.col("count")), F.sum("count")
    )
    return (
        stored.unionByName(new)
        .groupBy(*MINUTE_KEY)
        .agg(
            F.sum("count").alias("count"),
            F.when(F.count("*") == 1, F.max("avg_value"))
            .otherwise(weighted_mean)
            .alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.max("last_updated_ts").alias("last_updated_ts"),
        )
    )
