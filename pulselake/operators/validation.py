"""Parse raw messages into bronze rows, events and dead letters. All transformations are narrow (no shuffle)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.feeds import FEEDS, SOURCES, Feed, filter_known_sources, map_by_source
from pulselake.functions.json_fields import (
    JsonField,
    with_columns_evaluated_once,
    is_json_object,
    build_json_object_from_raw,
    parse_json_fields,
    drop_parsed_json,
)
from pulselake.functions.times import parse_iso

LABEL = "injected_anomaly"
LABEL_TYPE = "injected_anomaly_type"
DECODE_ERRORS = ("invalid_utf8", "invalid_json")
UNREADABLE_PAYLOAD = '{"raw": null}'

_ENVELOPE_FIELDS = ("event_id", "source", "event_ts")
_SERIES_FIELDS = tuple(
    name for feed in FEEDS for name in (feed.key_field, feed.value_field)
)
_ATTRIBUTE_FIELDS = (
    *(name for feed in FEEDS for name in feed.attributes),
    LABEL,
    LABEL_TYPE,
)
_TYPED_READERS = {"bigint": JsonField.if_integer, "double": JsonField.if_number}
_EVENT_FIELDS = (*_ENVELOPE_FIELDS, "key", "value")


def decode_records(records_df: DataFrame) -> DataFrame:
    """Add `ingest_ts` and `payload_json` to Kafka records. The payload is null unless it is valid UTF-8."""
    return records_df.selectExpr(
        "*",
        "kafka_ts AS ingest_ts",
        "try_validate_utf8(string(kafka_value)) AS payload_json",
    )


def to_bronze_rows(records_df: DataFrame) -> DataFrame:
    """Convert each record to a bronze row with best-effort envelope parsing. No records are rejected."""
    return _with_envelope(
        parse_json_fields(decode_records(records_df), "payload_json", _ENVELOPE_FIELDS)
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Decode and validate Kafka records. See `validate_payloads` for the added columns."""
    error = F.expr(
        "if(payload_json IS NULL AND kafka_value IS NOT NULL, 'invalid_utf8', error)"
    )
    return validate_payloads(decode_records(records_df)).withColumn("error", error)


def validate_payloads(messages_df: DataFrame) -> DataFrame:
    """Validate `payload_json` and set `error` to the first failed rule, or null if the message is valid.

    Also adds the parsed JSON fields and, where parseable, `event_id`, `source`, `event_ts`, `key` and `value`.
    """
    parsed_df = parse_json_fields(
        messages_df.drop(*_EVENT_FIELDS),
        "payload_json",
        _ENVELOPE_FIELDS + _SERIES_FIELDS + _ATTRIBUTE_FIELDS,
    )
    error = (
        F.when(~is_json_object(), "invalid_json")
        .when(JsonField("event_id").is_blank(), "missing_event_id")
        .when(JsonField("source").is_blank(), "missing_source")
        .when(JsonField("event_ts").is_blank(), "missing_event_ts")
        .when(F.isnull("event_ts"), "invalid_event_ts")
        .when(~F.col("source").isin(*SOURCES), "unknown_source")
        .otherwise(map_by_source(_series_error))
    )
    return with_columns_evaluated_once(
        _with_envelope(parsed_df).withColumns(_key_and_value_columns()), error=error
    )


def select_validation_results(validated_df: DataFrame) -> DataFrame:
    """Select each record's topic, partition and offset with either its error or its event fields."""
    event_exprs = (
        f"CASE WHEN error IS NULL THEN {name} END AS {name}" for name in _EVENT_FIELDS
    )
    return validated_df.selectExpr(
        "kafka_topic", "kafka_partition", "kafka_offset", "error", *event_exprs
    )


def prepare_for_storage(validated_df: DataFrame) -> DataFrame:
    """Keep only persisted data: unvalidated `attributes_json` for accepted messages, the payload for rejected ones."""

    def build_attributes_json(feed: Feed) -> Column:
        defaults = {
            **dict.fromkeys(feed.attributes, "null"),
            LABEL: "false",
            LABEL_TYPE: "null",
        }
        return build_json_object_from_raw(
            {
                name: JsonField(name).json(if_absent=default)
                for name, default in defaults.items()
            }
        )

    is_valid = F.isnull("error")
    storage_cols = {
        "attributes_json": F.when(is_valid, map_by_source(build_attributes_json)),
        "payload_json": F.when(~is_valid, F.col("payload_json")),
    }
    return drop_parsed_json(validated_df.withColumns(storage_cols)).drop(
        "kafka_key", "kafka_value"
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("error IS NULL")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("error IS NOT NULL")


def to_typed_events(validated_df: DataFrame) -> DataFrame:
    """Return accepted events with typed attribute columns, null on a type mismatch or for another source's attribute."""
    attribute_cols = (
        F.when(
            F.col("source") == feed.source, _TYPED_READERS[data_type](JsonField(name))
        ).alias(name)
        for feed in FEEDS
        for name, data_type in feed.attributes.items()
    )
    label_cols = JsonField(LABEL).is_true().alias(LABEL), JsonField(
        LABEL_TYPE
    ).if_string().alias(LABEL_TYPE)
    return filter_accepted(validated_df).select(
        *_EVENT_FIELDS, *attribute_cols, *label_cols
    )


def dead_letters(validated_df: DataFrame) -> DataFrame:
    """Convert rejected messages to the dead-letter table schema, excluding `id`."""
    error = F.col("error")
    payload = F.col("payload_json")
    return filter_rejected(validated_df).select(
        *_ENVELOPE_FIELDS,
        "kafka_topic",
        "kafka_partition",
        "kafka_offset",
        F.when(error.isin(*DECODE_ERRORS), "decode")
        .otherwise("validation")
        .alias("error_type"),
        error.alias("error_message"),
        F.when(payload != "", payload)
        .otherwise(UNREADABLE_PAYLOAD)
        .alias("payload_json"),
        F.col("ingest_ts").alias("created_ts"),
    )


def parse_unvalidated_events(bronze_df: DataFrame) -> DataFrame:
    """Parse bronze rows from known sources into the event schema, keeping invalid rows for the data quality checks."""
    parsed_df = parse_json_fields(
        filter_known_sources(bronze_df), "payload_json", _SERIES_FIELDS
    )
    return with_columns_evaluated_once(parsed_df, **_key_and_value_columns()).select(
        *_EVENT_FIELDS, "ingest_ts"
    )


def _with_envelope(parsed_df: DataFrame) -> DataFrame:
    envelope_cols = {
        "event_id": JsonField("event_id").text(),
        "source": JsonField("source").text(),
        "event_ts": JsonField("event_ts").if_string(),
    }
    return parsed_df.withColumns(envelope_cols).withColumn(
        "event_ts", parse_iso("event_ts")
    )


def _key_and_value_columns() -> dict[str, Column]:
    return {
        "key": map_by_source(lambda feed: JsonField(feed.key_field).text()),
        "value": map_by_source(lambda feed: JsonField(feed.value_field).number()),
    }


def _series_error(feed: Feed) -> Column:
    value = F.col("value")
    return (
        F.when(JsonField(feed.key_field).is_blank(), f"missing_{feed.key_field}")
        .when(JsonField(feed.value_field).is_null(), f"missing_{feed.value_field}")
        .when(value.isNull(), "invalid_number")
        .when(~feed.in_range(value), f"{feed.value_field}_out_of_range")
    )
