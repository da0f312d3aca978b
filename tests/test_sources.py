import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pulselake.operators.aggregates import combine_statistics
from pulselake.operators.keyed import TimeRange
from pulselake.plans.ingest import import_rows
from pulselake.sources.csv_files import read_csv, write_csv
from pulselake.sources.folders import Folder
from pulselake.sources.jdbc import build_partition_options
from pulselake.sources.schemas import GOLD, METRICS, RECORD_SCHEMA, SILVER
from pulselake.sources.store import Store
from pulselake.sources.topics import KafkaTopic, from_kafka_columns, to_kafka_columns
from tests.support import (
    BASE_TS,
    assert_rows_equal,
    ts_at,
    column,
    make_event,
    make_df,
    make_records_df,
    collect_rows,
)


def make_minute_aggregate(hour: float, count: int, key: str = "ACME") -> dict:
    stats = {"count": count, "avg_value": 1.0, "min_value": 1.0, "max_value": 1.0}
    return {
        "window_start": ts_at(3600 * hour),
        "source": "stock",
        "key": key,
        **stats,
        "last_updated_ts": BASE_TS,
    }


def list_files(folder) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def test_new_store_has_ten_empty_tables(store):
    assert len(store.root.children()) == 10
    assert store[SILVER].read().columns == SILVER.columns
    assert store[GOLD].read().isEmpty()


def test_opening_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path / "typo"))


def test_append_is_idempotent_per_label(spark, store):
    events_df = make_df(spark, SILVER, [make_event("a", 0, 1)])
    for _ in range(2):
        assert store[SILVER].append(events_df, "batch-1").count() == 1
    store[SILVER].append(events_df, "batch-2")
    assert store[SILVER].read().count() == 2


def test_insert_absent_skips_existing_keys(spark, store):
    store[SILVER].append(make_df(spark, SILVER, [make_event("a", 0, 1)]))
    inserted_df = store[SILVER].insert_absent(
        make_df(spark, SILVER, [make_event("a", 10**6, 2), make_event("A", 0, 3)])
    )
    assert column(inserted_df, "value", "event_id") == [3]
    assert column(store[SILVER].read(), "value", "event_id") == [3, 1]


def test_generated_ids_are_unique_and_exceed_existing_ids(spark, store):
    table = store[METRICS]
    table.append(make_df(spark, METRICS, [{"id": 41, "metric_ts": BASE_TS}]))
    ids = column(
        table.append(
            table.numbered(make_df(spark, METRICS, [{"metric_ts": BASE_TS}] * 3))
        ),
        "id",
        "id",
    )
    assert min(ids) > 41 and len(set(ids)) == 3


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark, store):
    store[GOLD].upsert(
        make_df(
            spark,
            GOLD,
            [
                make_minute_aggregate(0, 1),
                make_minute_aggregate(0, 2, "other"),
                make_minute_aggregate(-6, 3),
            ],
        )
    )
    files_before = list_files(store.root.path)
    for _ in range(2):
        store[GOLD].upsert(
            make_df(
                spark,
                GOLD,
                [make_minute_aggregate(0, 10), make_minute_aggregate(30, 4)],
            )
        )
    assert_rows_equal(
        store[GOLD].read(),
        [
            make_minute_aggregate(0, 10),
            make_minute_aggregate(0, 2, "other"),
            make_minute_aggregate(-6, 3),
            make_minute_aggregate(30, 4),
        ],
    )
    assert files_before < list_files(store.root.path)
    assert (
        len(
            list(
                Path(store[GOLD].folder.path).glob(
                    f"period={int(ts_at(-6 * 3600).timestamp())}/*"
                )
            )
        )
        == 1
    )


def test_upserts_clean_up_old_versions_except_those_from_other_runs(spark, store):
    partition_dir = Path(store[GOLD].folder.path, f"period={int(BASE_TS.timestamp())}")
    make_df(spark, GOLD, [make_minute_aggregate(0, 1, "other")]).write.parquet(
        str(partition_dir / "write=0000000000")
    )
    for count in range(10):
        store[GOLD].upsert(
            make_df(spark, GOLD, [make_minute_aggregate(0, count)]), since=BASE_TS
        )
    assert sorted(
        int(version_dir.name.removeprefix("write="))
        for version_dir in partition_dir.iterdir()
    ) == [0, *range(5, 11)]
    assert not list(Path(store[GOLD].folder.path, "_staged").iterdir())
    assert_rows_equal(
        store[GOLD].read(),
        [make_minute_aggregate(0, 1, "other"), make_minute_aggregate(0, 9)],
    )


def test_retry_completes_write_that_failed_between_partitions(
    spark, store, monkeypatch
):
    def move_and_fail(source: Folder, target: Folder) -> None:
        original_move(source, target)
        raise OSError("simulated crash")

    original_move = Folder.move_to
    aggregates_df = make_df(
        spark, GOLD, [make_minute_aggregate(0, 1), make_minute_aggregate(5, 2)]
    )
    events_df = make_df(
        spark,
        SILVER,
        [make_event("now", 0, 1), make_event("ahead", 10**6, 1, delay=-(10**6))],
    )
    store[GOLD].upsert(aggregates_df)
    write_fns = lambda: store[GOLD].merge(
        aggregates_df, combine_statistics, "b"
    ), lambda: store[SILVER].append(events_df, "b")
    for write_fn in write_fns:
        for _ in range(2):
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="simulated"
            ):
                patch.setattr(Folder, "move_to", move_and_fail)
                write_fn()
        written_df = write_fn()
    assert column(store[GOLD].read(), "count", "window_start") == [2, 4]
    assert_rows_equal(written_df, events_df)
    assert_rows_equal(store[SILVER].read(), events_df)


def test_upsert_rejects_rows_older_than_since_bound(spark, store):
    store[GOLD].upsert(make_df(spark, GOLD, [make_minute_aggregate(-6, 1)]))
    with pytest.raises(PySparkException, match="older than"):
        store[GOLD].upsert(
            make_df(spark, GOLD, [make_minute_aggregate(-6, 2, "other")]), since=BASE_TS
        )
    assert_rows_equal(store[GOLD].read(), [make_minute_aggregate(-6, 1)])


def test_failed_write_leaves_table_unchanged(spark, store):
    store[GOLD].upsert(make_df(spark, GOLD, [make_minute_aggregate(0, 1)]))
    fail_on_last_event = F.when(
        F.col("event_id") == "99", F.raise_error("disk full")
    ).otherwise(F.col("value"))
    events_df = (
        make_df(spark, SILVER, [make_event(n, n, 1) for n in range(100)])
        .repartition(8)
        .withColumn("value", fail_on_last_event)
    )
    with pytest.raises(PySparkException):
        store[SILVER].append(events_df, "batch-1")
    with pytest.raises(PySparkException):
        store[GOLD].replace(
            store[GOLD].read().withColumn("count", F.raise_error("disk full"))
        )
    assert store[SILVER].read().isEmpty()
    assert_rows_equal(store[GOLD].read(), [make_minute_aggregate(0, 1)])
    assert (
        store[SILVER]
        .append(events_df.withColumn("value", F.lit(1.0)), "batch-1")
        .count()
        == 100
    )


def test_read_snapshot_is_isolated_from_later_writes(spark, store):
    store[GOLD].upsert(
        make_df(spark, GOLD, [make_minute_aggregate(0, 1), make_minute_aggregate(1, 2)])
    )
    snapshot_df = store[GOLD].read()
    store[GOLD].replace(make_df(spark, GOLD, [make_minute_aggregate(0, 7)]))
    assert_rows_equal(
        snapshot_df, [make_minute_aggregate(0, 1), make_minute_aggregate(1, 2)]
    )
    assert_rows_equal(store[GOLD].read(), [make_minute_aggregate(0, 7)])


def test_superseded_lists_exactly_the_unreferenced_folders(spark, store):
    for rows in (
        [make_minute_aggregate(0, 1)],
        [make_minute_aggregate(0, 2), make_minute_aggregate(2, 2)],
        [make_minute_aggregate(2, 3)],
    ):
        store[GOLD].upsert(make_df(spark, GOLD, rows))
    store[SILVER].append(make_df(spark, SILVER, [make_event("a", 0, 1)]))
    superseded_files = {
        path.name
        for folder in store.superseded()
        for path in Path(folder).rglob("*.parquet")
    }
    active_files = {
        Path(file_uri).name
        for table in (GOLD, SILVER)
        for file_uri in store[table].read().inputFiles()
    }
    assert len(store.superseded()) == 2
    assert superseded_files | active_files == {
        path.name for path in Path(store.root.path).rglob("*.parquet")
    }
    assert not any(
        folder in file_uri
        for folder in store.superseded()
        for file_uri in store[GOLD].read().inputFiles()
    )


def test_fork_inherits_parent_data_without_modifying_it(spark, store):
    store[GOLD].upsert(
        make_df(
            spark,
            GOLD,
            [
                make_minute_aggregate(0, 1),
                make_minute_aggregate(0.5, 2),
                make_minute_aggregate(2, 3),
            ],
        )
    )
    files_before = list_files(store.root.path)
    fork = store.fork(GOLD)
    fork[GOLD].upsert(make_df(spark, GOLD, [make_minute_aggregate(0, 9)]))
    assert_rows_equal(
        fork[GOLD].read(),
        [
            make_minute_aggregate(0, 9),
            make_minute_aggregate(0.5, 2),
            make_minute_aggregate(2, 3),
        ],
    )
    assert list_files(store.root.path) == files_before
    assert spark.conf.get("spark.checkpoint.dir", "") in fork.root.path


def test_lookback_filter_is_pushed_down_to_scan(spark, store):
    store[SILVER].append(
        make_df(
            spark,
            SILVER,
            [
                make_event("old", -(10**6), 1),
                make_event("edge", 0, 1),
                make_event("future", 10**6, 1),
            ],
        )
    )
    recent_df = store[SILVER].read(since=BASE_TS)
    assert column(recent_df, "event_id", "event_ts") == ["edge", "future"]
    plan = recent_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "PartitionFilters: [isnotnull(period" in plan
        and "GreaterThanOrEqual(event_ts" in plan
    )


def test_lookback_by_event_or_ingest_time_prunes_older_files(spark, store):
    for day in range(3):
        day_start = 86_400 * day
        rows = [
            make_event(f"on time {day}", day_start, 1),
            make_event(f"late {day}", day_start - 10**6, 1, delay=10**6),
        ]
        store[SILVER].append(
            make_df(
                spark,
                SILVER,
                [
                    *rows,
                    make_event(f"ahead {day}", day_start + 90_000, 1, delay=-90_000),
                ],
            )
        )
    by_event_time_df, by_ingest_time_df = (
        store[SILVER].read(ts_at(2 * 86_400), by=time_column)
        for time_column in (None, "ingest_ts")
    )
    assert column(by_event_time_df, "event_id", "event_id") == [
        "ahead 1",
        "ahead 2",
        "on time 2",
    ]
    assert column(by_ingest_time_df, "event_id", "event_id") == [
        "ahead 2",
        "late 2",
        "on time 2",
    ]
    for recent_df in (by_event_time_df, by_ingest_time_df):
        scanned_df = spark.read.parquet(*recent_df.inputFiles())
        assert column(scanned_df, "event_id", "event_id") == [
            "ahead 1",
            "ahead 2",
            "late 2",
            "on time 2",
        ]


def test_sql_resolves_dynamic_table_names_against_own_store(spark, store):
    other_store = store.fork()
    store[SILVER].append(make_df(spark, SILVER, [make_event("a", 0, 1)]))
    sql = "SELECT count(*) FROM IDENTIFIER(:t)"
    parameters = {"t": SILVER.name}
    assert [
        target_store.sql(sql, parameters).first()[0]
        for target_store in (store, other_store, store)
    ] == [1, 0, 1]


def test_sql_parameters_are_bound_as_literals(spark, store):
    # Synthetic SQL injection payload.
    injection_payload = "x' OR '1'='1"
    store[SILVER].append(
        make_df(
            spark,
            SILVER,
            [
                make_event("a", 0, 1, key=injection_payload),
                make_event("b", 0, 2),
                make_event("c", -1, 3, injection_payload),
            ],
        )
    )
    sql = "SELECT event_id FROM silver_clean_events WHERE key = :key AND event_ts >= :since"
    assert collect_rows(
        store.sql(sql, {"key": injection_payload, "since": BASE_TS})
    ) == [{"event_id": "a"}]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    ddl = "n int, text string, number double, ts timestamp, tags array<string>"
    texts = [
        None,
        "",
        " ",
        " outer ",
        "a,b",
        '"',
        '""',
        'q"\\",',
        "\\",
        "\\N",
        "#x",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "é🙂",
        "\t",
    ]
    texts += ["null", "a,\0b", "x" * 70_000]
    tags = [None, [], ["a,b", 'c"']]
    rows = [
        {
            "n": n,
            "text": text,
            "number": None if n == 1 else 0.1**n / 3,
            "ts": ts_at(n + 1e-6),
            "tags": tags[n % 3],
        }
        for n, text in enumerate(texts)
    ]
    df = make_df(spark, ddl, rows)
    export_dir = Folder(spark, str(tmp_path / "new" / "export"))
    output_dir = write_csv(df.repartition(3), export_dir)
    assert (
        sorted(collect_rows(read_csv(export_dir, df.schema)), key=lambda row: row["n"])
        == rows
    )

    stdlib_parsed_texts = {}
    for path in Path(output_dir.path).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            stdlib_parsed_texts |= {
                int(record["n"]): record["text"] for record in csv.DictReader(csv_file)
            }
    assert stdlib_parsed_texts == {row["n"]: row["text"] or "" for row in rows}


def test_export_splits_large_partition_for_parallel_reads(spark, tmp_path):
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "id", "concat('line\\n', id) AS text"
    )
    export_dir = write_csv(df, Folder(spark, str(tmp_path / "export")))
    file_contents = [path.read_text() for path in (tmp_path / "export").glob("*.csv")]
    assert sorted(text.count('"line\n') for text in file_contents) == [
        20_000,
        50_000,
        50_000,
    ]
    assert all(text.startswith("id,text\n") for text in file_contents)
    reloaded_df = read_csv(export_dir, df.schema)
    assert reloaded_df.rdd.getNumPartitions() > 1
    assert reloaded_df.toArrow().sort_by("id").to_pydict() == df.toArrow().to_pydict()


def test_export_overwrites_previous_export(spark, tmp_path):
    export_dir = Folder(spark, str(tmp_path / "export"))
    numbers_df = spark.range(5)
    write_csv(numbers_df, export_dir)
    write_csv(numbers_df.filter("id < 2"), export_dir, discard_own=True)
    assert column(read_csv(export_dir, numbers_df.schema), "id", "id") == [0, 1]
    assert sorted(
        line
        for path in tmp_path.rglob("*.csv")
        for line in path.read_text().split()[1:]
    ) == ["0", "1"]
    write_csv(numbers_df.limit(0), export_dir)
    assert read_csv(export_dir, numbers_df.schema).isEmpty()


def test_export_archives_output_of_other_runs_and_rejects_non_export_folder(
    spark, store, tmp_path
):
    export_dir = store.exports / "numbers"
    numbers_df = spark.range(5)
    numbers_df.write.csv(export_dir.path)
    write_csv(numbers_df.filter("id < 2"), export_dir)
    assert (
        spark.read.csv(export_dir.path, header=True, recursiveFileLookup=True).count()
        == 2
    )
    assert spark.read.csv(store.superseded()).count() == 5
    with pytest.raises(FileExistsError):
        write_csv(numbers_df, store.root)


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, store):
    topic = store.topic("copies")
    batch_df = make_records_df(spark, [b"same"] * 3)
    for label in ("one", "two", "two"):
        topic.publish(batch_df, label)
    assert (
        topic.read().count()
        == topic.read().select("kafka_partition", "kafka_offset").distinct().count()
        == 6
    )


def test_kafka_records_map_to_folder_topic_schema(spark):
    connector_ddl = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    record = {
        "key": b"k",
        "value": b"v",
        "topic": "raw",
        "partition": 1,
        "offset": 2,
        "timestamp": BASE_TS,
    }
    renamed_df = from_kafka_columns(make_df(spark, connector_ddl, [record]))
    assert renamed_df.dtypes == make_df(spark, RECORD_SCHEMA, []).dtypes
    assert collect_rows(to_kafka_columns(renamed_df)) == [{"key": b"k", "value": b"v"}]
    assert (
        KafkaTopic(spark, "localhost:9092", "raw").reader_options()["startingOffsets"]
        == "earliest"
    )


def test_jdbc_read_is_partitioned_by_time_range():
    options = build_partition_options(
        "event_ts", TimeRange(BASE_TS, ts_at(60)), connections=4
    )
    assert (options["lowerBound"], options["numPartitions"]) == (
        "2024-06-01T12:00:00+00:00",
        "4",
    )
    assert build_partition_options("event_ts", None, connections=4) == {}


def test_import_is_idempotent_and_fills_missing_columns(spark, store):
    events_df = (
        make_df(spark, SILVER, [make_event("a", 0, 1)])
        .drop("attributes_json")
        .withColumn("id", F.lit(1))
    )
    for _ in range(2):
        import_rows(store, SILVER, events_df)
        import_rows(store, GOLD, make_df(spark, GOLD, [make_minute_aggregate(0, 1)]))
    assert_rows_equal(
        store[SILVER].read(), [{**make_event("a", 0, 1), "attributes_json": None}]
    )
    assert_rows_equal(store[GOLD].read(), [make_minute_aggregate(0, 1)])
