"""Default time settings and input helpers shared by the queries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulselake.sources.schemas import Schema
from pulselake.sources.store import Store
from pulselake.sources.topics import FolderTopic

# Default timestamp that queries treat as the current time.
AS_OF = datetime(2025, 3, 5, 1, 0, tzinfo=UTC)
# How far before the as-of timestamp a backfill starts.
HISTORY_DURATION = timedelta(hours=8)


def read(
    spark: SparkSession, data_dir: str, table: Schema, since: datetime | None = None
) -> DataFrame:
    return Store.open(spark, data_dir)[table].read(since)


def read_table_stream(spark: SparkSession, data_dir: str, table: Schema) -> DataFrame:
    return Store.open(spark, data_dir)[table].stream()


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Schema) -> Store:
    """Create a writable scratch store seeded with a copy of `tables`."""
    return Store.open(spark, data_dir).fork(*tables)


def open_raw_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(Store.open(spark, data_dir).root / "raw_messages.parquet")
