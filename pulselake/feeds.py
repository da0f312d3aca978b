"""Event source configuration. All jobs read their per-source rules from this module."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# `key` comes first because Spark compares a prefix of the first sort column before doing a full comparison.
SERIES_KEYS = ("key", "source")
EVENT_ORDER = ("event_ts", "event_id")
EVENT_COLUMNS = ("event_id", "source", "key", "event_ts", "value")


@dataclass(frozen=True)
class Feed:
    """Configuration for one event source: key and value fields, valid range, and expected anomaly rate."""

    source: str
    key_field: str
    value_field: str
    lowest: int
    lowest_is_valid: bool
    highest: int
    attributes: Mapping[str, str]
    contamination: float
    injection_rate: float
    injection_factors: Mapping[str, float]
    injection_decimals: int | None = None

    def in_range(self, value: Column) -> Column:
        meets_lower_bound = (
            value >= self.lowest if self.lowest_is_valid else value > self.lowest
        )
        return meets_lower_bound & (value <= self.highest)


STOCK = Feed(
    source="stock",
    key_field="symbol",
    value_field="price",
    lowest=0,
    lowest_is_valid=False,
    highest=5000,
    attributes={"volume": "bigint"},
    contamination=0.01,
    injection_rate=0.005,
    injection_factors={"spike": 1.6, "drop": 0.6},
    injection_decimals=2,
)
SOCIAL = Feed(
    source="social",
    key_field="topic",
    value_field="mentions",
    lowest=0,
    lowest_is_valid=True,
    highest=100000,
    attributes={"sentiment": "double", "engagement": "bigint"},
    contamination=0.02,
    injection_rate=0.01,
    injection_factors={"spike": 15.0},
)
FEEDS = (STOCK, SOCIAL)
SOURCES = tuple(feed.source for feed in FEEDS)


def map_by_source(get_value: Callable[[Feed], object]) -> Column:
    """Build a CASE expression that maps each row's `source` to `get_value(feed)`, or to null for unknown sources."""
    first_feed, *other_feeds = FEEDS
    source = F.col("source")
    case_expr = F.when(source == first_feed.source, get_value(first_feed))
    for feed in other_feeds:
        case_expr = case_expr.when(source == feed.source, get_value(feed))
    return case_expr


def filter_known_sources(df: DataFrame) -> DataFrame:
    return df.filter(F.col("source").isin(*SOURCES))


def create_sources_df(spark: SparkSession) -> DataFrame:
    """Return one row per source, for reports that must include sources with no events."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(SOURCES))).alias("source")
    )


def pad_missing_sources(df: DataFrame) -> DataFrame:
    """Append one null-padded row per source, so that grouping by source yields a group for every source."""
    return df.unionByName(create_sources_df(df.sparkSession), allowMissingColumns=True)
