"""Serial ID generation for tables that store one row per message delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.sources.tables import AppendTable

_MAX_TASKS = 1 << 20


class SerialIdAppender:
    """Appends batches with a unique serial ID for each delivered record. A replayed batch keeps its stored IDs.

    The full table is scanned for the maximum ID only once; later calls scan just the previous batch.
    """

    def __init__(self, table: AppendTable):
        self._table, self._highest = table, 0
        self._unsearched = None if table.is_new() else table.read()

    def __call__(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        if self._unsearched is not None:
            self._highest = max(
                self._highest, self._unsearched.agg(F.max("id")).first()[0] or 0
            )
        # monotonically_increasing_id() jumps by 2^33 per partition and would exhaust the ID range, so interleave IDs.
        row_index = F.monotonically_increasing_id() % (1 << 33)
        serial_id = self._highest + 1 + row_index * _MAX_TASKS + F.spark_partition_id()
        self._unsearched = self._table.append(rows.withColumn("id", serial_id), label)
        return self._unsearched
