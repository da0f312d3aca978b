import re
import time
from collections import defaultdict
from functools import partial

import pytest

from pulselake import cli
from pulselake.functions.times import HOUR, SECOND
from pulselake.plans import platform as plans
from pulselake.plans.exports import EXPORTS, read_export
from pulselake.queries import (
    aggregates_sql,
    detection_sql,
    ingest_sql,
    platform,
    quality_sql,
    reconciliation_sql,
)
from pulselake.queries.inputs import AS_OF, open_raw_topic
from pulselake.queries.inputs_sql import NOW
from pulselake.queries.panels import PanelSettings
from pulselake.sources.schemas import BRONZE, GOLD, QUALITY, SILVER
from pulselake.sources.store import Store
from pulselake.streaming.replay import replay_live
from pulselake.streaming.services import Services
from tests.support import (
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


@pytest.fixture(scope="module")
def expected_counts(small):
    """Compute expected row counts by running each stage's reference SQL on the output of upstream stages."""
    empty_table_names = (
        "gold_minute_aggregates",
        "batch_minute_aggregates",
        "alerts_anomalies",
        "dq_results",
    )
    tables = {
        name: run_sql(small, f"FROM {name} LIMIT 0") for name in empty_table_names
    }
    tables["silver_clean_events"] = run_sql(small, ingest_sql.FIRST_VALID_MESSAGES)
    tables["gold_minute_aggregates"] = run_sql(
        small, aggregates_sql.REFRESHED_GOLD, **tables
    )
    tables["batch_minute_aggregates"] = run_sql(
        small, aggregates_sql.RECOMPUTED_BATCH, **tables
    )
    eligible_series_sql = f"""
        SELECT source, key FROM silver_clean_events WHERE event_ts >= {NOW} - INTERVAL 45 MINUTE
        GROUP BY ALL HAVING count(*) >= 80"""
    stages = {
        "bronze": ("'all'", "FROM raw_messages"),
        "silver": ("source", "FROM silver_clean_events"),
        "dead_letters": ("error_message", ingest_sql.DEAD_LETTERS),
        "gold": ("source", "FROM gold_minute_aggregates"),
        "batch": ("source", "FROM batch_minute_aggregates"),
        "dq": ("status", quality_sql.CURRENT_CHECKS),
        "ewma_alerts": ("source", detection_sql.NEW_EWMA_ALERTS),
        "forest_series": ("source", eligible_series_sql),
        "evaluation": (
            "source",
            "SELECT unnest(['stock', 'social']) AS source FROM range(3)",
        ),
        "comparison": ("status", reconciliation_sql.COMPARISON),
        "metrics": (
            "name",
            "SELECT unnest(['events_bronze_5m', 'events_silver_5m', 'dlq_events_5m', 'alerts_60m']) AS name",
        ),
    }
    stage_counts = (
        run_sql(
            small,
            f"SELECT '{stage}' AS stage, {label_expr} AS label, count(*) AS row_count FROM ({stage_sql}) GROUP BY ALL",
            **tables,
        )
        for stage, (label_expr, stage_sql) in stages.items()
    )
    return [row for table in stage_counts for row in collect_rows(table)]


def wait_until(condition, timeout_seconds: float = 90) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_pipeline_resumes_after_interruption_between_stages(
    spark, small, tmp_path, monkeypatch, expected_counts
):
    def interrupt(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setitem(plans.PERIODIC_JOBS, "metrics", interrupt)
        plans.run_everything(open_raw_topic(spark, small), str(tmp_path), AS_OF)
    store = plans.run_everything(open_raw_topic(spark, small), str(tmp_path), AS_OF)

    assert_rows_equal(plans.count_rows_by_stage(store), expected_counts)
    for name, table in EXPORTS.items():
        assert_rows_equal(read_export(store.exports, name), store[table].read())


def test_end_to_end_query_matches_expected_counts(spark, small, expected_counts):
    assert_rows_equal(platform.platform_end_to_end(spark, small), expected_counts)


def test_concurrent_services_match_expected_counts(
    spark, store, small, expected_counts
):
    with Services(open_raw_topic(spark, small), store, clock=lambda: AS_OF) as services:
        services.start_all()
        services.restart("silver")
    assert_rows_equal(plans.count_rows_by_stage(store), expected_counts)
    assert not spark.streams.active


def test_continuous_run_processes_incremental_input_as_clock_advances(
    spark, small, expected_counts
):
    continuous_counts, single_run_counts = (
        {(row["stage"], row["label"]): row["row_count"] for row in collect_rows(counts)}
        for counts in (platform.platform_continuous_run(spark, small), expected_counts)
    )
    for (stage, label), count in single_run_counts.items():
        if stage in ("bronze", "silver", "dead_letters"):
            assert continuous_counts[stage, label] == count
        elif stage in ("evaluation", "metrics"):
            assert continuous_counts[stage, label] == 3 * count
        elif stage in ("gold", "batch"):
            # The second-to-last run's lookback window started ten minutes earlier.
            assert count < continuous_counts[stage, label] < 1.3 * count
        elif stage == "forest_series":
            assert count <= continuous_counts[stage, label]
    comparison_count = sum(
        count
        for (stage, _), count in continuous_counts.items()
        if stage == "comparison"
    )
    assert (
        comparison_count
        >= single_run_counts["batch", "stock"] + single_run_counts["batch", "social"]
    )
    assert not spark.streams.active


def test_replay_reruns_job_only_on_new_timestamp_or_input(spark, store, monkeypatch):
    def record_run(name, _store, as_of):
        runs[name].append(as_of)

    runs = defaultdict(list)
    timestamps = [ts_at(0), ts_at(60)]
    for name in plans.PERIODIC_JOBS:
        monkeypatch.setitem(plans.PERIODIC_JOBS, name, partial(record_run, name))
    replay_live(
        make_records_df(spark, [make_message()]),
        store,
        timestamps,
        slowest_pace=SECOND / 2,
    )
    assert runs == dict.fromkeys(plans.PERIODIC_JOBS, timestamps)
    assert store[BRONZE].read().count() == store[SILVER].read().count() == 1


def test_stream_started_on_empty_topic_does_not_repartition(store, capsys):
    store.topic("raw").stream().explain(extended=True)
    assert "Repartition" not in capsys.readouterr().out


def test_job_processes_new_input_with_frozen_clock(spark, store):
    topic = store.topic("raw")
    trigger_intervals = {"gold": SECOND / 2}
    with Services(
        topic, store, clock=lambda: ts_at(60), pace=trigger_intervals, skip_repeats=True
    ) as services:
        services.start("gold")
        for count in (1, 2):
            store[SILVER].append(make_df(spark, SILVER, [make_event(count, count, 10)]))
            services.catch_up("gold")
            assert column(store[GOLD].read(), "count", "key") == [count]
        writes_before = store[GOLD].writes()
        services.catch_up("gold")
        assert store[GOLD].writes() == writes_before


def test_stopped_or_failed_service_does_not_affect_others(spark, store, monkeypatch):
    topic = store.topic("raw")
    trigger_intervals = dict.fromkeys(["bronze", "silver", "gold"], SECOND)
    topic.publish(make_records_df(spark, [make_message(event_id="a")]))
    with Services(
        topic, store, clock=lambda: ts_at(60), pace=trigger_intervals
    ) as services:
        services.start_all(only=trigger_intervals)
        services.stop("silver")
        topic.publish(
            make_records_df(
                spark,
                [make_message(event_id="a"), make_message(event_id="b")],
                first_offset=1,
            )
        )
        wait_until(lambda: store[BRONZE].read().count() == 3)
        assert store[SILVER].read().count() == 1

        with monkeypatch.context() as patch:
            patch.setitem(plans.PERIODIC_JOBS, "gold", lambda *_args: 1 / 0)
            wait_until(lambda: not services.running["gold"].isActive)
        assert services.revive() == ["gold"]
        services.start("silver")
        wait_until(lambda: column(store[GOLD].read(), "count", "key") == [2])


def test_cli_runs_jobs_and_queries_against_same_store(spark, tiny, tmp_path, capsys):
    store_path = str(tmp_path / "store")
    as_of = AS_OF.isoformat()

    def run_cli(command: str, *options: str) -> str:
        cli.main([command, "--store", store_path, *options])
        return capsys.readouterr().out

    run_cli("silver", "--topic", f"{tiny}/raw_messages.parquet")
    run_cli("gold", "--as-of", as_of)
    run_cli("gold", "--as-of", as_of)
    run_cli("backfill-quality", "--since", (AS_OF - HOUR).isoformat(), "--as-of", as_of)
    recent_gold_count = (
        Store.open(spark, store_path)[GOLD].read(since=AS_OF - HOUR).count()
    )

    assert recent_gold_count > 0
    assert f"|{recent_gold_count} " in run_cli(
        "query", "overview_kpis", f"as_of:timestamp={as_of}"
    )
    assert "|241 " in run_cli(
        "sql",
        "SELECT count(DISTINCT run_id) AS total FROM dq_results WHERE source = :s",
        "s=stock",
    )
    assert len(run_cli("export").split()) == 4
    superseded = run_cli("superseded").split()
    assert superseded and all(
        f"/{GOLD.name}/" in path and path.endswith("=0000000000") for path in superseded
    )

    assert f"|{recent_gold_count} " in run_cli(
        "query", "overview_kpis", "--as-of", as_of
    )
    assert re.search(r"\|0 +\|0 +\|0 +\|", run_cli("query", "overview_kpis"))
    run_cli("quality", "--as-of", (AS_OF + SECOND).isoformat(), "--window", "61")
    assert (
        collect_rows(Store.open(spark, store_path)[QUALITY].read(AS_OF + SECOND))[0][
            "window_start"
        ]
        == AS_OF - 60 * SECOND
    )
    run_cli("reconciliation", "--as-of", as_of)
    assert "|batch_missing_or_not_run" in run_cli(
        "comparison-history", "--as-of", as_of, "--source", "stock"
    )


def test_cli_passes_settings_to_jobs(spark, tmp_path, monkeypatch):
    def fake_job(_store, _as_of, **settings) -> None:
        """Record the settings passed to the job."""
        captured_settings.append(settings)

    captured_settings = []
    monkeypatch.setattr(
        cli, "PERIODIC_JOBS", dict.fromkeys(["ewma", "forest", "gold"], fake_job)
    )
    monkeypatch.setattr(cli, "refresh_panels", fake_job)
    for command in (
        "ewma --threshold 3",
        "forest --contamination 0.1",
        "gold",
        "dashboard symbol=X row_limit:int=5",
    ):
        cli.main([*command.split(), "--store", str(tmp_path)])
    assert (
        captured_settings[0]["detector"].threshold == 3
        and captured_settings[1]["detector"].model.contamination == 0.1
    )
    assert captured_settings[2:] == [
        {},
        {"settings": PanelSettings(symbol="X", row_limit=5)},
    ]


@pytest.mark.parametrize(
    "command",
    [
        "silver --topic t",
        "serve --topic t",
        "stream-dedup",
        "stream-scores",
        "stream-ewma",
        "stream-forest",
    ],
)
def test_order_dependent_streams_reject_batch_limit(command, tmp_path):
    with pytest.raises(SystemExit):
        cli.main([*command.split(), "--store", str(tmp_path), "--batch-limit", "4"])
