"""Helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.sources.schemas import RECORD_SCHEMA, Schema

BASE_TS = datetime(2024, 6, 1, 12, 0, tzinfo=UTC)


def ts_at(seconds: float) -> datetime:
    return BASE_TS + timedelta(seconds=seconds)


def make_arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))


def make_df(spark, schema: Schema | str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with nulls."""
    return spark.createDataFrame(
        make_arrow_table(schema if isinstance(schema, str) else schema.ddl, rows)
    )


def make_event(
    event_id, seconds, value, key="ACME", source="stock", delay=1.0, label=False
) -> dict:
    return {
        "event_id": str(event_id),
        "source": source,
        "key": key,
        "event_ts": ts_at(seconds),
        "value": float(value),
        "attributes_json": json.dumps({"injected_anomaly": label}),
        "ingest_ts": ts_at(seconds + delay),
    }


def make_series(values, key="ACME", source="stock", step=1.0, start=0.0) -> list[dict]:
    return [
        make_event(f"{key}-{start}-{n:06d}", start + n * step, value, key, source)
        for n, value in enumerate(values)
    ]


def make_alert(
    alert_id,
    seconds,
    method="EWMA_Z",
    key="ACME",
    event_id=None,
    created=None,
    **overrides,
) -> dict:
    return {
        "alert_id": str(alert_id),
        "source": "stock",
        "key": key,
        "event_id": event_id,
        "event_ts": ts_at(seconds),
        "metric_name": "price",
        "method": method,
        "score": 3.0,
        "details_json": "{}",
        "created_ts": ts_at(seconds if created is None else created),
        **overrides,
    }


def make_message(without=(), **overrides) -> bytes:
    """Build a JSON stock message from valid defaults, applying `overrides` and omitting the fields in `without`."""
    defaults = {
        "event_id": "e1",
        "source": "stock",
        "event_ts": "2024-06-01T12:00:00+00:00",
        "symbol": "ACME",
        "price": 10.5,
    }
    return json.dumps(
        {
            name: value
            for name, value in {**defaults, **overrides}.items()
            if name not in without
        }
    ).encode()


def make_records_df(
    spark, payloads: list[bytes | None], first_offset: int = 0
) -> DataFrame:
    rows = [
        {
            "kafka_offset": offset,
            "kafka_partition": 0,
            "kafka_topic": "raw",
            "kafka_ts": ts_at(offset),
            "kafka_value": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return make_df(spark, RECORD_SCHEMA, rows)


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dictionaries, with timestamp columns cast to UTC."""
    if isinstance(result, list):
        return result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_fields = [
        f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def column(result, name: str, order_by: str) -> list:
    return [
        row[name] for row in sorted(collect_rows(result), key=lambda row: row[order_by])
    ]


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`, with `tables` overriding them by name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in tables:
                connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match in any order, tolerating floating-point error caused by summation order."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row.keys() == expected_row.keys()
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} differs from {expected_row}"


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        "" if isinstance(value, float) or value is None else str(value)
        for value in values
    ]
    return non_float_key, [
        f"{value:.6g}" if isinstance(value, float) else str(value is None)
        for value in values
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
