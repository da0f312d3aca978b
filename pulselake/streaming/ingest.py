"""Streams that consume the raw topic. Each tracks its own offsets, so one can stop without blocking the others."""

import logging
from collections import Counter
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulselake.operators.keyed import first_per_key
from pulselake.operators.publishing import to_rejected_records
from pulselake.operators.validation import (
    filter_accepted,
    to_bronze_rows,
    dead_letters,
    prepare_for_storage,
    validate_records,
)
from pulselake.session import cached, enable_timestamp_statistics, run_concurrently
from pulselake.sources.schemas import (
    ARRIVAL_ORDER,
    BRONZE,
    DEAD_LETTERS,
    SILVER,
    Schema,
)
from pulselake.sources.serials import SerialIdAppender
from pulselake.sources.store import Store
from pulselake.sources.topics import Topic
from pulselake.streaming.runner import BatchWriter, start, start_running_aggregate

log = logging.getLogger(__name__)

DEAD_LETTER_TOPIC = "dead_letters"
INGEST_PROGRESS = Schema(
    "ingest_progress",
    "kafka_topic string, kafka_partition int, messages bigint, accepted bigint, rejected bigint, last_offset bigint",
    time_column=None,
    key=("kafka_topic", "kafka_partition"),
    revisable=True,
)


def start_bronze(
    topic: Topic, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Append every delivered message to the bronze table, including malformed ones."""
    bronze_df = to_bronze_rows(topic.stream()).select(
        *(name for name in BRONZE.columns if name != "id")
    )
    append_bronze = SerialIdAppender(store[BRONZE])

    def write_batch(batch_df: DataFrame, label: str) -> None:
        enable_timestamp_statistics(batch_df)
        append_bronze(batch_df, label)

    return start(bronze_df, store, "bronze", write_batch, every)


def start_silver(
    topic: Topic,
    store: Store,
    every: timedelta | None = None,
    dead_letter_topic: Topic | None = None,
    on_inserted: BatchWriter | None = None,
) -> StreamingQuery:
    """Write the first valid message for each event id to silver, and dead-letter the invalid messages.

    Rejected messages go to the dead-letter table and to `dead_letter_topic`, which defaults to a folder in the store.
    `on_inserted` is called with each batch's newly inserted events.
    """
    dead_letter_topic = dead_letter_topic or store.topic(DEAD_LETTER_TOPIC)
    totals = Counter()
    append_dead_letters = SerialIdAppender(store[DEAD_LETTERS])

    def insert_events(validated_df: DataFrame, label: str) -> None:
        events_df = filter_accepted(validated_df).select(
            *SILVER.columns, *ARRIVAL_ORDER
        )
        inserted_df = store[SILVER].insert_absent(
            first_per_key(events_df, SILVER.key, ARRIVAL_ORDER, SILVER.columns), label
        )
        if on_inserted:
            on_inserted(inserted_df, label)

    def write_dead_letters(validated_df: DataFrame, label: str) -> None:
        append_dead_letters(dead_letters(validated_df), label)
        dead_letter_topic.publish(to_rejected_records(validated_df), label)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        enable_timestamp_statistics(batch_df)
        with cached(batch_df):
            counts = batch_df.agg(*_validation_counts()).first().asDict()
            writers = {"accepted": insert_events, "rejected": write_dead_letters}
            run_concurrently(
                store.spark,
                [
                    partial(writers[status], batch_df, label)
                    for status in writers
                    if counts[status]
                ],
            )
        totals.update(counts)
        log.info(
            "silver: %d messages accepted and %d rejected since start",
            totals["accepted"],
            totals["rejected"],
        )

    return start(
        prepare_for_storage(validate_records(topic.stream())),
        store,
        "silver",
        write_batch,
        every,
    )


def start_dead_letter_relay(
    topic: Topic,
    store: Store,
    every: timedelta | None = None,
    dead_letter_topic: Topic | None = None,
) -> StreamingQuery:
    """Forward the raw payload of rejected messages to the dead-letter topic, without storing anything else."""
    target_topic = dead_letter_topic or store.topic(DEAD_LETTER_TOPIC)
    return start(
        to_rejected_records(validate_records(topic.stream())),
        store,
        "dead_letter_relay",
        target_topic.publish,
        every,
    )


def start_progress(
    topic: Topic, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain running counts and the latest offset for each topic partition in the `INGEST_PROGRESS` table."""
    progress_df = (
        validate_records(topic.stream())
        .groupBy(*INGEST_PROGRESS.key)
        .agg(
            F.count("*").alias("messages"),
            *_validation_counts(),
            F.max("kafka_offset").alias("last_offset")
        )
    )
    # Expose the totals as observed metrics in every query progress report, for listeners and monitoring.
    observed_df = progress_df.observe(
        "ingest",
        *(F.sum(name).alias(name) for name in ("messages", "accepted", "rejected"))
    )
    return start_running_aggregate(
        observed_df, store, "ingest_progress", store[INGEST_PROGRESS].replace, every
    )


def _validation_counts() -> tuple[Column, Column]:
    return F.count_if(F.col("error").isNull()).alias("accepted"), F.count(
        "error"
    ).alias("rejected")
