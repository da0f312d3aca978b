"""Unoptimized, row-by-row Python reference implementations used to verify the Spark jobs."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from itertools import groupby

FIELDS_BY_SOURCE = {"stock": ("symbol", "price"), "social": ("topic", "mentions")}


def parse_strict_json(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def validate(payload: bytes | None) -> str | dict:
    """Return the parsed event for a valid payload, or the first validation error code."""
    try:
        message = parse_strict_json((payload or b"").decode())
    except UnicodeDecodeError:
        return "invalid_utf8"
    if message is None:
        return "invalid_json"
    for name in ("event_id", "source", "event_ts"):
        if not message.get(name):
            return f"missing_{name}"
    if (event_ts := _parse_timestamp(message["event_ts"])) is None:
        return "invalid_event_ts"
    if message["source"] not in ("stock", "social"):
        return "unknown_source"
    key, metric = FIELDS_BY_SOURCE[message["source"]]
    if not message.get(key):
        return f"missing_{key}"
    if (raw_value := message.get(metric)) is None:
        return f"missing_{metric}"
    is_numeric_string = isinstance(raw_value, str) and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", raw_value, re.ASCII
    )
    if not (is_numeric_string or isinstance(raw_value, int | float)):
        return "invalid_number"
    value = float(raw_value)
    if not (0 < value <= 5000 if metric == "price" else 0 <= value <= 100000):
        return f"{metric}_out_of_range"
    string_fields = {"event_id": _text(message["event_id"]), "key": _text(message[key])}
    return {
        **string_fields,
        "source": message["source"],
        "event_ts": event_ts,
        "value": value,
    }


def group_by_series(events: list[dict]) -> list[list[dict]]:
    sorted_events = sorted(
        events,
        key=lambda row: (row["source"], row["key"], row["event_ts"], row["event_id"]),
    )
    return [
        list(rows)
        for _, rows in groupby(sorted_events, lambda row: (row["source"], row["key"]))
    ]


def ewma(
    events: list[dict], span: int = 20, idle: timedelta = timedelta.max
) -> list[dict]:
    alpha, scored_rows = 2 / (span + 1), []
    for rows in group_by_series(events):
        for previous, row in zip([None, *rows], rows):
            if previous is None or row["event_ts"] - previous["event_ts"] > idle:
                mean, variance, rows_seen = row["value"], 0.0, 0
            mean += alpha * (row["value"] - mean)
            variance += alpha * ((row["value"] - mean) ** 2 - variance)
            rows_seen += 1
            std = math.sqrt(variance) or None
            z = (row["value"] - mean) / std if std else None
            scored_rows.append(
                {
                    "event_id": row["event_id"],
                    "rows_seen": rows_seen,
                    "ewma_mean": mean,
                    "ewma_std": std,
                    "z": z,
                }
            )
    return scored_rows


def roc_auc(positives: list[float], negatives: list[float]) -> float:
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def _text(value) -> str:
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def _parse_timestamp(value) -> datetime | None:
    iso_pattern = r"\d{4}-(\d\d-\d\d|W\d\d-\d|\d{3})(T\d\d(:\d\d(:\d\d([.,]\d+)?)?)?(Z|[+-](0\d|1[0-7])(:[0-5]\d)?)?)?"
    if not (isinstance(value, str) and re.fullmatch(iso_pattern, value, re.ASCII)):
        return None
    try:
        if value[5:8].isdigit():
            day = datetime.strptime(value[:8], "%Y-%j")
            value = (
                f"{day:%Y-%m-%d}{value[8:]}"
                if day.year == int(value[:4])
                else "no such day"
            )
        parsed = datetime.fromisoformat(value)
    except ValueError:
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
