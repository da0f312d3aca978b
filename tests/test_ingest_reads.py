"""Tests that ingestion and lookback queries avoid unnecessary reads and still handle edge-case rows correctly."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulselake.operators.keyed import first_per_key
from pulselake.session import TIMESTAMP_TYPE_SETTING
from pulselake.sources.folders import Folder
from pulselake.sources.schemas import BRONZE, DEAD_LETTERS, GOLD, SILVER
from pulselake.sources.tables import AppendTable
from pulselake.streaming.gold import start_topic_to_gold
from pulselake.streaming.ingest import start_bronze, start_silver
from pulselake.streaming.runner import finish
from tests.support import (
    assert_rows_equal,
    ts_at,
    column,
    make_event,
    make_df,
    make_message,
    make_records_df,
    settings,
)


def count_scanned_rows(df) -> int:
    """Execute the query and return its file scan's output row count. Assumes a single scan and no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_lookback_skips_most_rows_of_single_batch_backlog(spark, store):
    topic, count = store.topic("raw"), 12_000
    ids = [str(n)[::-1] for n in range(count)]
    topic.publish(
        make_records_df(
            spark,
            [
                make_message(event_id=ids[n], event_ts=ts_at(n).isoformat())
                for n in range(count)
            ],
        )
    )
    with settings(
        spark, {TIMESTAMP_TYPE_SETTING: "INT96", "spark.sql.shuffle.partitions": "1"}
    ):
        finish(start_bronze(topic, store), start_silver(topic, store))
        assert spark.conf.get(TIMESTAMP_TYPE_SETTING) == "INT96"
    for time_column in ("event_ts", "ingest_ts"):
        assert (
            count_scanned_rows(store[SILVER].read(ts_at(count - 400), by=time_column))
            < count / 4
        )
        assert (
            column(
                store[SILVER].read(ts_at(count - 400), by=time_column),
                "event_id",
                time_column,
            )
            == ids[-400:]
        )
    bronze_metadata = pq.read_metadata(
        next(Path(store[BRONZE].folder.path).rglob("*.parquet"))
    )
    assert (
        bronze_metadata.row_group(0)
        .column(BRONZE.columns.index("ingest_ts"))
        .statistics.has_min_max
    )


def test_sorted_write_preserves_null_duplicate_late_and_future_rows(spark, store):
    on_time = make_event("a", 0, 1)
    late = make_event("late", -9000, 1, delay=9000)
    future = make_event("ahead", 9000, 1, delay=-18_000)
    null_id, null_event_ts, null_ingest_ts = (
        {**on_time, name: None} for name in ("event_id", "event_ts", "ingest_ts")
    )
    rows = [
        on_time,
        on_time,
        late,
        future,
        null_id,
        null_event_ts,
        null_ingest_ts,
        dict.fromkeys(on_time),
    ]
    assert_rows_equal(store[SILVER].append(make_df(spark, SILVER, rows)), rows)
    assert store[SILVER].append(make_df(spark, SILVER, [])).isEmpty()
    assert_rows_equal(
        store[SILVER].read(ts_at(0)),
        [on_time, on_time, future, null_id, null_ingest_ts],
    )
    assert_rows_equal(
        store[SILVER].read(ts_at(0), by="ingest_ts"),
        [on_time, on_time, late, null_id, null_event_ts],
    )


@pytest.mark.parametrize("table", [SILVER, DEAD_LETTERS], ids=lambda table: table.name)
def test_append_runs_single_job_without_rereading_rows(spark, store, table):
    df = make_df(spark, table, [{table.time_column: ts_at(0)}])
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        store[table].append(df)
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)) == 1


@pytest.mark.parametrize(
    ("rows", "periods"),
    [
        ([], []),
        ([{"event_id": None}], [0]),
        (
            [
                make_event("a", -900, 1),
                make_event("a", 0, 1, delay=310),
                {"event_id": "undated"},
            ],
            [ts_at(300).timestamp()],
        ),
        ([make_event("ahead", 9000, 1, delay=-9000)], [ts_at(9000).timestamp()]),
        (
            [make_event("a", 0, 1), make_event("ahead", 9000, 1, delay=-9000)],
            [ts_at(0).timestamp(), ts_at(9000).timestamp()],
        ),
    ],
)
def test_initial_and_retried_writes_use_same_partitions(
    spark, store, monkeypatch, rows, periods
):
    def publish_and_fail(*args) -> None:
        original_publish(*args)
        raise OSError("simulated crash")

    original_publish = Folder.publish
    events_df = make_df(spark, SILVER, rows)
    retry_store = store.fork()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(Folder, "publish", publish_and_fail)
        retry_store[SILVER].append(events_df, "batch")
    for table in (store[SILVER], retry_store[SILVER]):
        assert_rows_equal(table.append(events_df, "batch"), events_df)
        assert [
            int(period.removeprefix("period=")) for period, _ in table.writes()
        ] == periods


def test_deduplication_shuffles_kafka_offset_only_once(spark, store, monkeypatch):
    def insert_absent_spy(table, df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_insert_absent(table, df, label)

    topic = store.topic("raw")
    plans = []
    original_insert_absent = AppendTable.insert_absent
    monkeypatch.setattr(AppendTable, "insert_absent", insert_absent_spy)
    id_price_pairs = [("a", -1), ("a", 4), ("a", 3), (None, 5), ("A", 6)]
    topic.publish(
        make_records_df(
            spark,
            [
                *(
                    make_message(event_id=event_id, price=price)
                    for event_id, price in id_price_pairs
                ),
                None,
                b"",
            ],
        )
    )
    finish(start_topic_to_gold(topic, store))
    assert (
        next(line for line in plans[0].splitlines() if "min_by" in line).count(
            "kafka_offset#"
        )
        == 1
    )
    assert_rows_equal(
        store[GOLD].read().select("count", "avg_value"),
        [{"count": 2, "avg_value": 5.0}],
    )
    assert store[DEAD_LETTERS].read().count() == 4


def test_first_per_key_selects_same_rows_with_column_subset(spark):
    rows = [
        ("a", 2, 1),
        ("a", 1, 2),
        ("a", 1, 2),
        ("b", 1, 3),
        ("b", None, None),
        (None, 2, 4),
        (None, 1, 5),
    ]
    df = make_df(
        spark,
        "id string, n int, value int",
        [dict(zip(("id", "n", "value"), row)) for row in rows],
    )
    expected = [
        {"id": "a", "value": 2},
        {"id": "b", "value": None},
        {"id": None, "value": 5},
    ]
    assert_rows_equal(first_per_key(df, ["id"], ["n"]).drop("n"), expected)
    assert_rows_equal(first_per_key(df, ["id"], ["n"], ["id", "value"]), expected)
    assert first_per_key(df.limit(0), ["id"], ["n"], ["id", "value"]).isEmpty()
