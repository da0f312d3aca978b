"""The ingestion queries in plain SQL."""

from pulselake.queries.inputs_sql import NUMBER_TYPES, is_labelled_sql, json_field_sql


def _is_blank_sql(field: str) -> str:
    return f"""
    coalesce(json_extract(doc, {field})::VARCHAR IN ('null', '""', '0', '0.0', 'false', '[]', '{{}}'), true)"""


def series_fields_sql(subquery: str) -> str:
    """Build SQL that adds `key` and `value` columns to a subquery with `source` and JSON `doc` columns."""
    return rf"""
    SELECT *,
        CASE source WHEN 'stock' THEN 'symbol' ELSE 'topic' END AS key_field,
        CASE source WHEN 'stock' THEN 'price' ELSE 'mentions' END AS value_field,
        json_extract_string(doc, key_field) AS key,
        json_extract_string(doc, value_field) AS value_text,
        CASE WHEN json_type(doc, value_field) = 'BOOLEAN' THEN (value_text = 'true')::DOUBLE
             WHEN regexp_full_match(value_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
             THEN try_cast(value_text AS DOUBLE) END AS value
    FROM ({subquery})"""


def _validation_sql(messages: str) -> str:
    envelope_sql = rf"""
    SELECT *,
        regexp_replace(payload_json, '"([^"\\]|\\.)*"', '""', 'g') AS outside_strings,
        CASE WHEN json_valid(payload_json) AND regexp_matches(payload_json, '^\s*\{{')
              AND NOT regexp_matches(outside_strings, '(?i)nan|inf|,\s*[\]}}]') THEN payload_json END AS doc,
        json_extract_string(doc, 'event_id') AS event_id,
        json_extract_string(doc, 'source') AS source,
        json_extract_string(doc, 'event_ts') AS time_text,
        CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
             THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
             WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
             THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_ts
    FROM ({messages})"""
    return f"""
    SELECT *, CASE
        WHEN undecodable THEN 'invalid_utf8'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN {_is_blank_sql("'event_id'")} THEN 'missing_event_id'
        WHEN {_is_blank_sql("'source'")} THEN 'missing_source'
        WHEN {_is_blank_sql("'event_ts'")} THEN 'missing_event_ts'
        WHEN event_ts IS NULL THEN 'invalid_event_ts'
        WHEN source NOT IN ('stock', 'social') THEN 'unknown_source'
        WHEN {_is_blank_sql("key_field")} THEN 'missing_' || key_field
        WHEN value_text IS NULL THEN 'missing_' || value_field
        WHEN value IS NULL THEN 'invalid_number'
        WHEN source = 'stock' AND NOT (value > 0 AND value <= 5000) THEN 'price_out_of_range'
        WHEN source = 'social' AND value NOT BETWEEN 0 AND 100000 THEN 'mentions_out_of_range'
    END AS error
    FROM ({series_fields_sql(envelope_sql)})"""


_VALIDATED_MESSAGES = _validation_sql("""
    SELECT *, try(decode(kafka_value)) AS payload_json, kafka_ts AS ingest_ts,
        kafka_value IS NOT NULL AND payload_json IS NULL AS undecodable
    FROM raw_messages""")
_VALIDATED_BRONZE = _validation_sql(
    "SELECT id, ingest_ts, payload_json, false AS undecodable FROM bronze_raw_events"
)

VALIDATION_RESULTS = f"""
WITH validated AS ({_VALIDATED_MESSAGES})
SELECT kafka_topic, kafka_partition, kafka_offset, error, event_id, source, event_ts, key, value
FROM validated WHERE error IS NULL
UNION ALL BY NAME
SELECT kafka_topic, kafka_partition, kafka_offset, error FROM validated WHERE error IS NOT NULL"""

TYPED_EVENTS = f"""
SELECT event_id, source, event_ts, key, value,
    CASE WHEN source = 'stock'
         THEN try_cast({json_field_sql("doc", "volume", "('BIGINT', 'UBIGINT')")} AS BIGINT) END AS volume,
    CASE WHEN source = 'social' THEN {json_field_sql("doc", "sentiment", NUMBER_TYPES)}::DOUBLE END AS sentiment,
    CASE WHEN source = 'social'
         THEN try_cast({json_field_sql("doc", "engagement", "('BIGINT', 'UBIGINT')")} AS BIGINT) END AS engagement,
    {is_labelled_sql("doc")} AS injected_anomaly,
    {json_field_sql("doc", "injected_anomaly_type", "('VARCHAR')")} AS injected_anomaly_type
FROM ({_VALIDATED_MESSAGES}) WHERE error IS NULL"""

DEAD_LETTERS = f"""
SELECT event_id, source, event_ts, kafka_topic, kafka_partition, kafka_offset,
    CASE WHEN error IN ('invalid_utf8', 'invalid_json') THEN 'decode' ELSE 'validation' END AS error_type,
    error AS error_message, coalesce(nullif(payload_json, ''), '{{"raw": null}}') AS payload_json,
    kafka_ts AS created_ts
FROM ({_VALIDATED_MESSAGES}) WHERE error IS NOT NULL"""

REJECTED_PAYLOADS = f"""
SELECT NULL::VARCHAR AS message_key, coalesce(payload_json, '') AS message_value
FROM ({_VALIDATED_MESSAGES}) WHERE error IS NOT NULL"""

ARCHIVED_MESSAGES = f"SELECT event_id, source, event_ts, ingest_ts, payload_json FROM ({_VALIDATED_MESSAGES})"

FIRST_VALID_MESSAGES = f"""
SELECT event_id, source, event_ts, key, value,
    CASE source
        WHEN 'stock' THEN '{{"volume": ' || coalesce(json_extract(doc, 'volume'), 'null')
        ELSE '{{"sentiment": ' || coalesce(json_extract(doc, 'sentiment'), 'null')
            || ', "engagement": ' || coalesce(json_extract(doc, 'engagement'), 'null')
    END
    || ', "injected_anomaly": ' || coalesce(json_extract(doc, 'injected_anomaly'), 'false')
    || ', "injected_anomaly_type": ' || coalesce(json_extract(doc, 'injected_anomaly_type'), 'null')
    || '}}' AS attributes_json,
    ingest_ts
FROM ({_VALIDATED_MESSAGES}) WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_ts, kafka_topic, kafka_partition, kafka_offset) = 1"""

NEW_SILVER_EVENTS = f"SELECT * FROM ({FIRST_VALID_MESSAGES}) ANTI JOIN silver_clean_events USING (event_id)"

PARTITION_COUNTERS = f"""
SELECT kafka_topic, kafka_partition, count(*) AS messages, count(*) - count(error) AS accepted,
    count(error) AS rejected, max(kafka_offset) AS last_offset
FROM ({_VALIDATED_MESSAGES}) GROUP BY ALL"""

SILVER_WITH_ARCHIVE = f"""
SELECT event_id, source, event_ts, key, value, ingest_ts FROM silver_clean_events
UNION ALL
SELECT event_id, source, event_ts, key, value, ingest_ts
FROM ({_VALIDATED_BRONZE}) ANTI JOIN silver_clean_events USING (event_id) WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, id) = 1"""

FIRST_ARRIVALS = """
SELECT * FROM bronze_raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, id) = 1"""
