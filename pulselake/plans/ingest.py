"""Batch ingestion jobs: backfill silver from the bronze archive, republish silver events and import legacy tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.keyed import first_per_key
from pulselake.operators.publishing import to_event_records
from pulselake.operators.validation import (
    filter_accepted,
    dead_letters,
    prepare_for_storage,
    validate_payloads,
)
from pulselake.session import cached, repartition_small_scan
from pulselake.sources.schemas import BRONZE, DEAD_LETTERS, SILVER, Schema
from pulselake.sources.store import Store
from pulselake.sources.topics import Topic


def merge_archive(store: Store) -> None:
    """Validate the bronze archive and insert events missing from silver, keeping the earliest valid record per id.

    Rejected records go to the dead-letter table, with the bronze table name as the topic and the bronze id as the
    offset. They get negative ids to avoid colliding with the ids assigned by the silver stream.
    """
    archive = repartition_small_scan(store[BRONZE].read()).withColumns(
        {
            "kafka_topic": F.lit(BRONZE.name),
            "kafka_partition": F.lit(None).cast("int"),
            "kafka_offset": F.col("id"),
        }
    )
    with cached(prepare_for_storage(validate_payloads(archive))) as validated:
        store[DEAD_LETTERS].insert_absent(
            dead_letters(validated).withColumn("id", -1 - F.col("kafka_offset"))
        )
        events = filter_accepted(validated).select("id", *SILVER.columns)
        store[SILVER].insert_absent(
            first_per_key(events, SILVER.key, ["ingest_ts", "id"])
        )


def publish_history(store: Store, topic: Topic) -> None:
    """Publish every silver event to `topic` in a format that can be re-ingested."""
    topic.publish(to_event_records(repartition_small_scan(store[SILVER].read())))


def import_rows(store: Store, table: Schema, rows: DataFrame) -> None:
    """Idempotently import a table's rows from a previous deployment, filling missing columns with nulls."""
    missing_columns = {
        name: F.lit(None) for name in table.columns if name not in rows.columns
    }
    write = store[table].upsert if table.revisable else store[table].append
    write(rows.withColumns(missing_columns), label="import")
