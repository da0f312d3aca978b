"""Test that streaming output matches reference SQL over the full input, regardless of batching, restarts or crashes."""

import os
import uuid
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulselake.functions.times import HOUR, MINUTE, SECOND
from pulselake.operators.publishing import decode_key_and_value
from pulselake.operators.ticks import Ticks
from pulselake.operators.volumes import HEALTH_METRICS, with_window_label
from pulselake.queries import (
    aggregates_sql,
    evaluation_sql,
    ingest_sql,
    platform_sql,
    quality_sql,
)
from pulselake.queries.ingest import stream_dedup_bounded_state
from pulselake.queries.inputs import AS_OF
from pulselake.sources.folders import Folder
from pulselake.sources.schemas import (
    ALERTS,
    ARRIVAL_ORDER,
    BRONZE,
    DEAD_LETTERS,
    GOLD,
    SILVER,
)
from pulselake.streaming import ingest
from pulselake.streaming.dedup import FIRST_ARRIVALS, start_dedup
from pulselake.streaming.gold import start_gold, start_topic_to_gold
from pulselake.streaming.metrics import STREAMED_METRICS, start_health_metrics
from pulselake.streaming.runner import finish
from pulselake.streaming.windows import (
    EVALUATION_WINDOWS,
    QUALITY_WINDOWS,
    start_evaluation_windows,
    start_quality_windows,
)
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    ts_at,
    column,
    make_event,
    make_df,
    make_message,
    make_records_df,
    run_sql,
)


def split_into_batches(data_dir: str, table: str, order_by: str) -> list[pa.Table]:
    rows = run_sql(data_dir, f"FROM {table} ORDER BY {order_by}")
    boundaries = [int(fraction * rows.num_rows) for fraction in (0, 0.55, 0.8, 1)]
    return [rows.slice(start, end - start) for start, end in pairwise(boundaries)]


def assert_matches_sql(actual_df, data_dir: str, sql: str, **tables) -> None:
    expected = run_sql(data_dir, sql, **tables)
    assert expected.num_rows
    assert_rows_equal(actual_df.select(*expected.column_names), expected)


def assert_unique_delivery_ids(df) -> None:
    """Assert that duplicate deliveries exist and that every delivery has a unique id."""
    assert (
        df.drop("id").distinct().count()
        < df.count()
        == df.select("id").distinct().count()
    )


@pytest.fixture
def play(monkeypatch):
    """Feed batches one at a time, restarting the stream for each. Inject a crash after every write of the second batch."""

    def run_batches(start_query, inputs: dict[Folder, list[pa.Table]]) -> None:
        for batch_index, batches in enumerate(zip(*inputs.values())):
            for folder, batch in zip(inputs, batches):
                target_dir = Path(
                    folder.path, f"period={2**40}", f"write={uuid.uuid4().hex}"
                )
                target_dir.mkdir(parents=True)
                pq.write_table(batch[::-1], target_dir / "part.parquet")
            while batch_index == 1 and run_with_injected_crash(start_query):
                pass
            finish(start_query())

    def run_with_injected_crash(start_query) -> bool:
        original_publish = Folder.publish

        def publish_and_fail(*args):
            original_publish(*args)
            raise OSError("simulated crash")

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "publish", publish_and_fail)
            try:
                finish(start_query())
            except (StreamingQueryException, OSError) as error:
                assert "simulated crash" in str(error)
                return True
        return False

    return run_batches


@pytest.fixture
def topic(store):
    return store.topic("raw")


@pytest.fixture
def messages(topic, small):
    return {
        topic.folder: split_into_batches(
            small, "raw_messages", ", ".join(ARRIVAL_ORDER)
        )
    }


def test_bronze_stream_matches_sql(play, store, topic, messages, small):
    play(lambda: ingest.start_bronze(topic, store), messages)
    assert_matches_sql(store[BRONZE].read(), small, ingest_sql.ARCHIVED_MESSAGES)
    assert_unique_delivery_ids(store[BRONZE].read())


def test_file_with_old_modification_time_is_ingested(spark, store, topic):
    for label in ("recent", "old"):
        topic.publish(make_records_df(spark, [make_message()] * 3), label)
        for path in Path(topic.folder.path).glob("records-old/*"):
            os.utime(path, (1, 1))
        finish(ingest.start_bronze(topic, store))
    assert store[BRONZE].read().count() == 6


def test_topic_to_silver_dead_letters_and_gold(play, store, topic, messages, small):
    play(lambda: start_topic_to_gold(topic, store), messages)
    assert_matches_sql(store[SILVER].read(), small, ingest_sql.FIRST_VALID_MESSAGES)
    assert_matches_sql(store[DEAD_LETTERS].read(), small, ingest_sql.DEAD_LETTERS)
    assert_unique_delivery_ids(store[DEAD_LETTERS].read())
    assert_matches_sql(
        decode_key_and_value(store.topic(ingest.DEAD_LETTER_TOPIC).read()),
        small,
        ingest_sql.REJECTED_PAYLOADS,
    )
    assert_matches_sql(
        store[GOLD].read(), small, aggregates_sql.MINUTE_AGGREGATES_FROM_TOPIC
    )


def test_dead_letter_relay(play, store, topic, messages, small):
    target_topic = store.topic("elsewhere")
    play(
        lambda: ingest.start_dead_letter_relay(
            topic, store, dead_letter_topic=target_topic
        ),
        messages,
    )
    assert_matches_sql(
        decode_key_and_value(target_topic.read()), small, ingest_sql.REJECTED_PAYLOADS
    )


def test_ingest_progress_matches_sql(play, store, topic, messages, small):
    play(lambda: ingest.start_progress(topic, store), messages)
    assert_matches_sql(
        store[ingest.INGEST_PROGRESS].read(), small, ingest_sql.PARTITION_COUNTERS
    )


def test_ingest_counts_are_observed_and_logged(spark, store, topic, caplog):
    topic.publish(
        make_records_df(spark, [make_message(), make_message(), b"not a message"])
    )
    progress_query = ingest.start_progress(topic, store)
    with caplog.at_level("INFO", "pulselake"):
        finish(progress_query, ingest.start_silver(topic, store))
    assert tuple(progress_query.lastProgress["observedMetrics"]["ingest"]) == (3, 2, 1)
    assert "2 messages accepted and 1 rejected" in caplog.text


def test_unbounded_dedup_keeps_first_arrivals(play, store, small):
    play(
        lambda: start_dedup(store[BRONZE].stream(), store),
        {store[BRONZE].folder: split_into_batches(small, BRONZE.name, "ingest_ts, id")},
    )
    assert_matches_sql(store[FIRST_ARRIVALS].read(), small, ingest_sql.FIRST_ARRIVALS)


def test_bounded_dedup_expires_ids_only_after_ttl(play, store):
    arrivals = [
        [(1, "a", 0), (2, "a", 0), (3, "", 5)],
        [(4, "a", 7199), (5, "A", 7199)],
        [(6, "a", 7201), (7, "", 7202)],
    ]
    batches = [
        make_arrow_table(
            BRONZE.ddl,
            [
                {"id": row_id, "event_id": event_id, "ingest_ts": ts_at(seconds)}
                for row_id, event_id, seconds in batch
            ],
        )
        for batch in arrivals
    ]
    play(
        lambda: start_dedup(store[BRONZE].stream(), store, memory=2 * HOUR),
        {store[BRONZE].folder: batches},
    )
    assert column(store[FIRST_ARRIVALS].read(), "id", "id") == [1, 3, 5, 6]


def test_bounded_dedup_keeps_every_first_arrival(spark, small):
    first_arrivals_sql = (
        f"SELECT * EXCLUDE (payload_json) FROM ({ingest_sql.FIRST_ARRIVALS})"
    )
    assert_matches_sql(
        stream_dedup_bounded_state(spark, small), small, first_arrivals_sql
    )


def test_gold_stream_matches_sql(play, store, small):
    play(
        lambda: start_gold(store[SILVER].stream(), store),
        {store[SILVER].folder: split_into_batches(small, SILVER.name, "ingest_ts")},
    )
    assert_matches_sql(
        store[GOLD].read(), small, aggregates_sql.MINUTE_AGGREGATES_WITHIN_LOOKBACK
    )


def test_file_limit_splits_backlog_into_micro_batches(spark, store, tiny):
    for batch in split_into_batches(tiny, SILVER.name, "ingest_ts"):
        store[SILVER].append(spark.createDataFrame(batch).coalesce(1))
    query = start_gold(store[SILVER].stream(files_per_batch=2), store)
    finish(query)
    assert query.lastProgress["batchId"] > 0
    assert_matches_sql(
        store[GOLD].read(), tiny, aggregates_sql.MINUTE_AGGREGATES_WITHIN_LOOKBACK
    )


def test_quality_windows_count_duplicate_ids_across_batches(play, store, tiny):
    batches = split_into_batches(tiny, SILVER.name, "ingest_ts")
    batches[2] = pa.concat_tables([batches[2], batches[0].slice(0, 20)])
    play(
        lambda: start_quality_windows(store[SILVER].stream(), store),
        {store[SILVER].folder: batches},
    )
    assert_matches_sql(
        store[QUALITY_WINDOWS].read(),
        tiny,
        quality_sql.SLIDING_CHECKS,
        silver_clean_events=pa.concat_tables(batches),
    )


def test_evaluation_windows_are_independent_of_arrival_order(play, store, small):
    inputs = {
        store[SILVER].folder: split_into_batches(small, SILVER.name, "ingest_ts"),
        store[ALERTS].folder: split_into_batches(small, ALERTS.name, "created_ts DESC"),
    }
    play(
        lambda: start_evaluation_windows(
            store[SILVER].stream(), store[ALERTS].stream(), store
        ),
        inputs,
    )
    assert_matches_sql(
        store[EVALUATION_WINDOWS].read(), small, evaluation_sql.SLIDING_ACCURACY
    )


def test_health_metrics_match_sql(play, store, tiny):
    inputs = {
        store[metric.table].folder: split_into_batches(
            tiny, metric.table.name, metric.time_column
        )
        for metric in HEALTH_METRICS
    }
    streams = {metric: store[metric.table].stream() for metric in HEALTH_METRICS}
    play(
        lambda: start_health_metrics(
            streams, store, Ticks(15 * SECOND, AS_OF - 8 * HOUR, AS_OF)
        ),
        inputs,
    )
    assert_matches_sql(
        with_window_label(store[STREAMED_METRICS].read()),
        tiny,
        platform_sql.SAMPLED_VOLUMES,
    )


def test_health_metrics_keep_updating_and_resume_after_restart(spark, store):
    def append_event(seconds: float) -> None:
        store[SILVER].append(
            make_df(spark, SILVER, [make_event(seconds, seconds, 1, delay=0)])
        )

    def read_silver_counts() -> list[float]:
        return column(
            store[STREAMED_METRICS].read().filter("metric_name = 'events_silver_5m'"),
            "metric_value",
            "id",
        )

    streams, now = {
        metric: store[metric.table].stream() for metric in HEALTH_METRICS
    }, ts_at(60)
    append_event(30)
    query = start_health_metrics(
        streams, store, Ticks(MINUTE, ts_at(0)), every=SECOND, clock=lambda: now
    )
    try:
        query.processAllAvailable()
        assert read_silver_counts() == [0, 1]
        now = ts_at(180)
        append_event(170)
        query.processAllAvailable()
        assert read_silver_counts() == [0, 1, 1, 2]
    finally:
        query.stop()
    finish(start_health_metrics(streams, store, Ticks(MINUTE, ts_at(0), ts_at(480))))
    assert read_silver_counts() == [0, 1, 1, 2, 2, 2, 1, 1, 0]
