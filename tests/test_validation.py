import json
import random
from datetime import UTC, datetime

from pulselake.operators import publishing, validation
from pulselake.queries import ingest
from pulselake.sources.schemas import SILVER
from tests import plain_python
from tests.support import (
    BASE_TS,
    assert_rows_equal,
    ts_at,
    column,
    make_event,
    make_df,
    make_message,
    make_records_df,
    collect_rows,
    run_sql,
)


def make_social_message(**fields) -> bytes:
    return make_message(
        **{"source": "social", "topic": "tides", "mentions": 7, **fields}
    )


# Synthetic (payload, expected error) pairs. The invalid payloads are intentional.
ERROR_CASES = [
    (None, "invalid_json"),
    (b"", "invalid_json"),
    (b"\xff\xfe{}", "invalid_utf8"),
    (make_message()[:-1] + b', "note": "\xed\xa0\x80"}', "invalid_utf8"),
    (make_message()[:-1], "invalid_json"),
    (make_message() + b" and more", "invalid_json"),
    (make_message() + b"," + make_message(), "invalid_json"),
    (make_message() + b',{"seal":true}]}', "invalid_json"),
    (b"[" + make_message() + b"]", "invalid_json"),
    (b"null", "invalid_json"),
    (b'""', "invalid_json"),
    (make_message().replace(b'"', b"'"), "invalid_json"),
    (make_message(price=float("nan")), "invalid_json"),
    (make_message(volume=[float("inf")]), "invalid_json"),
    (b"{}", "missing_event_id"),
    (make_message(without=["event_id", "source"]), "missing_event_id"),
    *(
        (make_message(event_id=falsy_id), "missing_event_id")
        for falsy_id in (None, "", 0, 0.0, False, [], {})
    ),
    *(
        (make_message(event_id=truthy_id), None)
        for truthy_id in ("0", "false", "[]", " ", 1, True)
    ),
    (make_message(without=["source"], relay={"source": "stock"}), "missing_source"),
    (make_message(event_ts={}), "missing_event_ts"),
    *(
        (make_message(event_ts=invalid_ts, source="weather"), "invalid_event_ts")
        for invalid_ts in (
            1717243200,
            "2024-02-30T10:00:00Z",
            "2024-6-1",
            "20240601T120000Z",
            "now",
            "2024-06-01T25:00Z",
        )
    ),
    *(
        (make_message(source=source), "unknown_source")
        for source in ("STOCK", "stock ", 7, ["stock"])
    ),
    (make_message(symbol="", without=["price"]), "missing_symbol"),
    (make_message(price=None), "missing_price"),
    *(
        (make_message(price=price), "invalid_number")
        for price in ("", "NaN", "Infinity", "12,50", "1d", "true", [], {"amount": 1})
    ),
    *(
        (make_message(price=price), "price_out_of_range")
        for price in (0, False, -1, 5000.01, "9e9")
    ),
    (
        make_message(price=1).replace(b'"price": 1', b'"price": 1e999'),
        "price_out_of_range",
    ),
    *((make_message(price=price), None) for price in (0.01, 5000, "12.5", True)),
    (make_social_message(topic=[]), "missing_topic"),
    (make_social_message(mentions=None), "missing_mentions"),
    *(
        (make_social_message(mentions=mentions), "mentions_out_of_range")
        for mentions in (-1, 100001)
    ),
    *(
        (make_social_message(mentions=mentions), None)
        for mentions in (0, False, 100000)
    ),
    (make_message(price=-1)[:-1] + b', "price": 3}', None),
    (make_message()[:-1] + b', "price": null}', "missing_price"),
    (make_message()[:-1] + b', "volume": {"a": 1, "a": 2}}', None),
    (b"\n " + make_message() + b"\r\n", None),
]


def validate_payloads(spark, payloads):
    return validation.validate_records(make_records_df(spark, payloads))


def test_reports_first_failed_rule(spark):
    payloads = [payload for payload, _ in ERROR_CASES]
    errors = column(
        validation.select_validation_results(validate_payloads(spark, payloads)),
        "error",
        "kafka_offset",
    )
    assert list(zip(payloads, errors)) == ERROR_CASES


def test_fuzzed_message_results_match_python_reference(spark):
    # Fuzz valid synthetic messages with random byte mutations.
    rng = random.Random(7)
    valid_payloads = [
        make_message(volume=12, note='say "hi" \\', relay={"price": [1, "2"]}),
        make_social_message(
            topic='q" uote\\',
            event_id=17,
            sentiment=-0.5,
            engagement={"a": [None, True]},
        ),
    ]
    tokens = [
        b'"',
        b"\\",
        b",",
        b"{",
        b"}",
        b"[",
        b"]",
        b":",
        b" ",
        b"0",
        b"\n",
        b"\\u0022",
        b"null",
        b"\xc3",
        b"-",
        b"",
    ]
    payloads = []
    for _ in range(6000):
        mutated = rng.choice(valid_payloads)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(tokens)
                + mutated[pos + rng.choice([0, 0, 1, 2]) :]
            )
        payloads.append(mutated)

    for row in collect_rows(
        validation.select_validation_results(validate_payloads(spark, payloads))
    ):
        payload = payloads[row["kafka_offset"]]
        actual = row["error"] or {
            name: row[name]
            for name in ("event_id", "source", "event_ts", "key", "value")
        }
        assert actual == plain_python.validate(payload), payload


def test_float_event_id_preserves_original_literal(spark):
    ids = ["12345678.5", "0.10000000000000000001", "0.1", "-1.50", "1e3"]
    decoy_prefix = (
        b'{"note": "1.0 \\" 2.0", "relay": {"event_id": 9.9}, "event_id": 7.7, '
    )
    payloads = [
        decoy_prefix + make_message()[1:].replace(b'"e1"', literal.encode())
        for literal in ids
    ]
    assert (
        column(
            validation.select_validation_results(validate_payloads(spark, payloads)),
            "event_id",
            "kafka_offset",
        )
        == ids
    )


def test_parses_iso_timestamps_defaulting_to_utc(spark):
    expected_by_input = {
        "2024-06-01T12:00:00": BASE_TS,
        "2024-06-01T12:00:00.250Z": ts_at(0.25),
        "2024-06-01T04:00:00,5-08:00": ts_at(0.5),
        "2024-06-01T14:00+02": BASE_TS,
        "2024-06-01T12:00:00.0000019Z": ts_at(0.000001),
        "2024-W22-6T13:00:00+01:00": BASE_TS,
        "2024-153T12Z": BASE_TS,
        "2020-W53-7": datetime(2021, 1, 3, tzinfo=UTC),
        "2025-W01-1": datetime(2024, 12, 30, tzinfo=UTC),
        "2024-366": datetime(2024, 12, 31, tzinfo=UTC),
        **dict.fromkeys(
            [
                "2024-W53-1",
                "2024-W00-1",
                "2024-W22-8",
                "2023-366",
                "2024-000",
                "2024-153Z",
            ]
        ),
        "2024-06-01": datetime(2024, 6, 1, tzinfo=UTC),
    }
    results_df = validation.select_validation_results(
        validate_payloads(
            spark, [make_message(event_ts=text) for text in expected_by_input]
        )
    )
    assert column(results_df, "event_ts", "kafka_offset") == list(
        expected_by_input.values()
    )


def test_event_ids_preserve_their_text(spark):
    ids = [
        " padded ",
        'a" b"c',
        "back\\slash",
        "line\r\nbreak",
        "é🙂",
        12,
        12.0,
        True,
        ["x", 1],
    ]
    results_df = validation.select_validation_results(
        validate_payloads(spark, [make_message(event_id=event_id) for event_id in ids])
    )
    assert column(results_df, "event_id", "kafka_offset") == [
        *ids[:5],
        "12",
        "12.0",
        "true",
        '["x",1]',
    ]


def test_attributes_are_stored_without_type_coercion(spark):
    volumes = [5, 5.0, "5", None, '["odd" ]', {"a": ["b"]}, 10**30]
    payloads = [
        make_message(volume=volume, injected_anomaly=None, extra=1)
        for volume in volumes
    ] + [make_social_message()]
    stored = column(
        validation.prepare_for_storage(validate_payloads(spark, payloads)),
        "attributes_json",
        "kafka_offset",
    )
    expected = [
        {"volume": volume, "injected_anomaly": None, "injected_anomaly_type": None}
        for volume in volumes
    ]
    expected.append(
        {
            "sentiment": None,
            "engagement": None,
            "injected_anomaly": False,
            "injected_anomaly_type": None,
        }
    )
    assert [repr(json.loads(text)) for text in stored] == list(map(repr, expected))


def test_typed_attributes_are_null_on_type_mismatch(spark):
    payloads = [
        make_message(
            event_id="a",
            volume=2**63 - 1,
            injected_anomaly=1,
            injected_anomaly_type="drop",
            sentiment=1,
        ),
        make_message(
            event_id="b", volume=2**63, injected_anomaly="true", injected_anomaly_type=3
        ),
        make_message(event_id="c", volume=5.0, injected_anomaly=1.0),
        make_social_message(
            event_id="d", sentiment=1, engagement="4", volume=9, injected_anomaly=2
        ),
    ]
    typed_df = validation.to_typed_events(validate_payloads(spark, payloads)).orderBy(
        "event_id"
    )
    assert [tuple(row)[5:] for row in typed_df.collect()] == [
        (2**63 - 1, None, None, True, "drop"),
        (None, None, None, False, None),
        (None, None, None, True, None),
        (None, 1.0, None, False, None),
    ]


def test_dead_letters_retain_decodable_payloads_and_fields(spark):
    payloads = [
        None,
        b"",
        b"\xff",
        b'{"event_id": "cut',
        make_message(event_id="", source=False),
        make_message(),
    ]
    dead_letters = sorted(
        collect_rows(validation.dead_letters(validate_payloads(spark, payloads))),
        key=lambda row: row["kafka_offset"],
    )
    assert [row["payload_json"] for row in dead_letters] == [
        *['{"raw": null}'] * 3,
        '{"event_id": "cut',
        payloads[4].decode(),
    ]
    assert [row["error_type"] for row in dead_letters] == [
        *["decode"] * 4,
        "validation",
    ]
    assert [
        (row["event_id"], row["source"], row["event_ts"]) for row in dead_letters[3:]
    ] == [(None,) * 3, ("", "false", BASE_TS)]


def test_published_events_round_trip_through_validation(spark):
    attributes = [
        '{"volume": 5.0, "extra": [null]}',
        " {} ",
        "broken{",
        "[1]",
        '{"price": -1, "source": "x"}',
    ]
    keys = ['q"uote', "back\\slash\\", "line\r\nbreak", " é🙂 ", "0"]
    events = [
        {
            **make_event(n, n + 0.000001, 1e-7 + n / 3, key),
            "attributes_json": attributes_json,
        }
        for n, (key, attributes_json) in enumerate(zip(keys, attributes), start=1)
    ]
    published = collect_rows(
        publishing.to_event_records(make_df(spark, SILVER, events))
    )
    decoded = [plain_python.validate(row["kafka_value"]) for row in published]
    assert_rows_equal(
        decoded, [{name: row[name] for name in decoded[0]} for row in events]
    )
    assert sorted(row["kafka_key"].decode() for row in published) == sorted(keys)


def test_publishing_full_table_is_lossless(spark, tiny):
    events_by_id = {
        row["event_id"]: row
        for row in collect_rows(run_sql(tiny, "FROM silver_clean_events"))
    }
    published = collect_rows(ingest.publish_events_as_json(spark, tiny))
    assert sorted(row["event_id"] for row in published) == sorted(events_by_id)
    for row in published:
        original = events_by_id[row["event_id"]]
        key_field, value_field = plain_python.FIELDS_BY_SOURCE[original["source"]]
        assert [
            row[name] for name in ("message_key", "source", "event_ts", "value")
        ] == [original[name] for name in ("key", "source", "event_ts", "value")]
        assert json.loads(row["message_value"]) == {
            **json.loads(original["attributes_json"]),
            "event_id": original["event_id"],
            "source": original["source"],
            "event_ts": original["event_ts"].isoformat(timespec="microseconds"),
            key_field: original["key"],
            value_field: original["value"],
        }
