"""Helpers for starting and stopping streaming queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import to_micros
from pulselake.session import cached
from pulselake.sources.store import Store

BatchWriter = Callable[[DataFrame, str], object]


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: BatchWriter,
    every: timedelta | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch`.

    The query triggers at intervals of `every`; without it, the query processes the available input and stops.
    `write_batch` also receives a label, an idempotency key that stays the same when Spark replays the batch. Tables
    accept each label only once, which gives the stream exactly-once writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark_context = store.spark.sparkContext
        # Under fair scheduling, a pool per stream prevents a slow stream from blocking the others.
        spark_context.setLocalProperty("spark.scheduler.pool", name)
        # Batch ids reset if the checkpoint is lost. The query id changes too, which keeps labels unique.
        query_id = spark_context.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, f"{name}-{query_id}-{batch_id}")

    trigger = (
        {"processingTime": f"{to_micros(every) // 1000} milliseconds"}
        if every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.queryName(f"{name} into {store.root.path}")
        .outputMode(mode)
        .trigger(**trigger)
    )
    return (
        writer.option("checkpointLocation", store.checkpoint_of(name))
        .foreachBatch(process_batch)
        .start()
    )


def start_running_aggregate(
    aggregate_df: DataFrame,
    store: Store,
    name: str,
    write_batch: BatchWriter,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a complete-mode query for an aggregate of bounded size. `write_batch` gets all rows after every batch."""

    def materialize_and_write(totals_df: DataFrame, label: str) -> None:
        # Spark commits aggregation state only when the batch is computed, which a write skipped on replay would not do.
        with cached(totals_df):
            totals_df.count()
            write_batch(totals_df, label)

    return start(
        aggregate_df, store, name, materialize_and_write, every, mode="complete"
    )


def start_periodic_job(
    store: Store, name: str, job: Callable[[], object], every: timedelta
) -> StreamingQuery:
    """Run `job` on a processing-time trigger, whether or not any data arrives."""
    timer_df = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(
        timer_df, store, f"{name}_timer", lambda _batch_df, _label: job(), every
    )


def finish(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
