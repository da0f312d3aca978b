"""JDBC reader for relational tables, such as those in the PostgreSQL database of an earlier deployment.

The JDBC driver must be on the classpath.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators.keyed import TimeRange, get_time_range


def read_jdbc(
    spark: SparkSession,
    jdbc_options: Mapping[str, str],
    table: str,
    time_column: str,
    connections: int = 16,
) -> DataFrame:
    """Read `table` over parallel connections, range-partitioned on `time_column`.

    `jdbc_options` holds Spark's JDBC options and must include `url`.
    """

    def load(**options: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{"fetchsize": "10000", **jdbc_options, **options})
            .load()
        )

    bounds_df = load(
        query=f"SELECT min({time_column}) AS ts FROM {table} UNION ALL SELECT max({time_column}) FROM {table}"
    )
    return load(
        dbtable=table,
        **build_partition_options(
            time_column, get_time_range(bounds_df, "ts"), connections
        ),
    )


def build_partition_options(
    time_column: str, time_range: TimeRange | None, connections: int
) -> dict[str, str]:
    """Build JDBC partitioning options. The bounds only set the stride; out-of-range and null rows are still read."""
    if time_range is None:
        return {}
    return {
        "partitionColumn": time_column,
        "lowerBound": time_range.earliest.isoformat(),
        "upperBound": time_range.latest.isoformat(),
        "numPartitions": str(connections),
    }
