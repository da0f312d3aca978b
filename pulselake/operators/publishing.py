"""Serialize table rows as Kafka records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.feeds import Feed, map_by_source
from pulselake.functions.json_fields import (
    is_json_object,
    build_json_object,
    parse_json_fields,
)
from pulselake.operators.validation import filter_rejected


def to_event_records(silver_df: DataFrame) -> DataFrame:
    """Serialize each event as a JSON message in the producer's schema, keyed by series, so history can be replayed.

    Attributes are concatenated as raw text to preserve their stored values exactly. They come first so that the
    event's core fields take precedence on a name collision. Malformed attributes are omitted.
    """

    def build_event_json(feed: Feed) -> Column:
        envelope = {name: F.col(name) for name in ("event_id", "source", "event_ts")}
        return build_json_object(
            **envelope,
            **{feed.key_field: F.col("key"), feed.value_field: F.col("value")}
        )

    attributes = F.btrim("attributes_json", F.lit(" \t\r\n"))
    has_attributes = attributes.contains(":") & is_json_object()
    json_prefix = F.when(
        has_attributes,
        F.concat(F.left(attributes, F.length(attributes) - 1), F.lit(",")),
    ).otherwise("{")
    message = F.concat(json_prefix, F.substr(map_by_source(build_event_json), F.lit(2)))
    return _to_kafka_records(
        parse_json_fields(silver_df, "attributes_json", []),
        key=F.col("key"),
        value=message,
    )


def to_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return a null-keyed record with each rejected message's original payload, or an empty value if undecodable."""
    return _to_kafka_records(
        filter_rejected(validated_df),
        key=F.lit(None),
        value=F.coalesce("payload_json", F.lit("")),
    )


def decode_key_and_value(records_df: DataFrame) -> DataFrame:
    return records_df.withColumns(
        {
            "message_key": F.col("kafka_key").cast("string"),
            "message_value": F.col("kafka_value").cast("string"),
        }
    )


def _to_kafka_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    return df.select(
        key.cast("binary").alias("kafka_key"),
        value.cast("binary").alias("kafka_value"),
        F.col("ingest_ts").alias("kafka_ts"),
    )
