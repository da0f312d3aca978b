"""Ingestion queries: bronze archiving, validation, deduplication and dead-letter handling."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import publishing, validation
from pulselake.plans.ingest import merge_archive, publish_history
from pulselake.queries.inputs import (
    read_table_stream,
    open_raw_topic,
    create_scratch_store,
)
from pulselake.sources.schemas import BRONZE, DEAD_LETTERS, SILVER
from pulselake.sources.serials import SerialIdAppender
from pulselake.streaming import ingest
from pulselake.streaming.dedup import FIRST_ARRIVALS, DEDUP_STATE_TTL, start_dedup
from pulselake.streaming.runner import finish


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw message with its parsed event or its first validation error."""
    return validation.select_validation_results(
        _read_validated_records(spark, data_dir)
    )


def normalize_event_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the valid messages from both sources into a single typed schema."""
    return validation.to_typed_events(_read_validated_records(spark, data_dir))


def dead_letter_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages to a new dead-letter table and return them with their offset, error and payload."""
    dead_letters_df = validation.dead_letters(_read_validated_records(spark, data_dir))
    return SerialIdAppender(create_scratch_store(spark, data_dir)[DEAD_LETTERS])(
        dead_letters_df
    ).drop("id")


def dead_letter_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rejected messages to a new dead-letter topic and return its records."""
    store = create_scratch_store(spark, data_dir)
    finish(ingest.start_dead_letter_relay(open_raw_topic(spark, data_dir), store))
    return publishing.decode_key_and_value(
        store.topic(ingest.DEAD_LETTER_TOPIC).read()
    ).select("message_key", "message_value")


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into a new bronze table and return its rows."""
    store = create_scratch_store(spark, data_dir)
    finish(ingest.start_bronze(open_raw_topic(spark, data_dir), store))
    return store[BRONZE].read().drop("id")


def silver_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into the silver table and return the newly inserted events."""
    store = create_scratch_store(spark, data_dir, SILVER)
    finish(ingest.start_silver(open_raw_topic(spark, data_dir), store))
    return store[SILVER].added()


def stream_ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted and rejected message counts and the last offset for each topic partition."""
    store = create_scratch_store(spark, data_dir)
    finish(ingest.start_progress(open_raw_topic(spark, data_dir), store))
    return store[ingest.INGEST_PROGRESS].read()


def silver_merge_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing events from bronze into silver and return the silver table."""
    store = create_scratch_store(spark, data_dir, BRONZE, SILVER)
    merge_archive(store)
    return store[SILVER].read().drop("attributes_json")


def publish_events_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every silver event to a topic, then read it back and decode it as a consumer would."""
    store = create_scratch_store(spark, data_dir, SILVER)
    topic = store.topic("replay")
    publish_history(store, topic)
    decoded_df = publishing.decode_key_and_value(
        validation.validate_records(topic.read())
    )
    return decoded_df.select(
        "event_id", "message_key", "message_value", "source", "event_ts", "value"
    )


def stream_dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze stream by event ID, keeping the first arrival."""
    return _run_stream_dedup(spark, data_dir, memory=None)


def stream_dedup_bounded_state(
    spark: SparkSession, data_dir: str, memory: timedelta = DEDUP_STATE_TTL
) -> DataFrame:
    """Deduplicate the bronze stream by event ID, using `memory` as the state TTL."""
    return _run_stream_dedup(spark, data_dir, memory).drop("payload_json")


def _read_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_records(open_raw_topic(spark, data_dir).read())


def _run_stream_dedup(
    spark: SparkSession, data_dir: str, memory: timedelta | None
) -> DataFrame:
    store = create_scratch_store(spark, data_dir)
    finish(
        start_dedup(read_table_stream(spark, data_dir, BRONZE), store, memory=memory)
    )
    return store[FIRST_ARRIVALS].read()
