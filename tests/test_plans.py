"""Tests that physical plans keep the optimizations needed to scale to large inputs."""

import re

from pulselake.operators.blocks import split_series
from pulselake.operators.ewma import compute_ewma_scores
from pulselake.operators.keyed import (
    anti_join_stored,
    broadcast_if_small,
    bloom_prefilter,
)
from pulselake.operators.volumes import HEALTH_METRICS, sample_volumes
from pulselake.plans.monitoring import read_recent_rows
from pulselake.queries import dashboard, ingest, reconciliation
from pulselake.queries.inputs import read
from pulselake.sources.schemas import ALERTS, BRONZE, SILVER
from pulselake.streaming import windows
from pulselake.streaming.runner import finish
from tests.support import make_alert, ts_at, column, make_event, make_df, settings


def get_final_plan(df) -> str:
    """Execute the query and return its final physical plan, after adaptive query execution (AQE)."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_split_series_are_scanned_and_shuffled_once_for_both_ewma_passes(
    spark, tiny, as_if_huge
):
    plan = get_final_plan(compute_ewma_scores(split_series(read(spark, tiny, SILVER))))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_validation_avoids_python_udfs_and_parses_json_once(spark, tiny):
    plan = get_final_plan(ingest.normalize_event_attributes(spark, tiny))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("from_json(StructField(items") == 1


def test_lookback_filter_is_pushed_down_to_both_sides_of_full_join(spark, tiny):
    plan = get_final_plan(reconciliation.comparison_status_summary(spark, tiny))
    assert (
        len(
            re.findall(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(window_start", plan)
        )
        == 2
    )


def test_alert_feed_uses_top_k_instead_of_global_sort(spark, tiny):
    plan = get_final_plan(dashboard.alert_feed(spark, tiny))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_anti_join_with_small_batch_does_not_shuffle_stored_ids(spark, tiny):
    stored_df = read(spark, tiny, SILVER).select("event_id")
    new_df = spark.range(5).selectExpr("string(id) AS event_id")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_final_plan(anti_join_stored(new_df, stored_df, ["event_id"]))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_anti_join_with_large_batch_prefilters_stored_ids_before_shuffle(
    spark, as_if_huge
):
    stored_df, new_df = (
        spark.range(*bounds).selectExpr("string(id) AS event_id")
        for bounds in ([200_000], [199_000, 201_000])
    )
    unmatched_df = anti_join_stored(new_df, stored_df, ["event_id"])
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*BroadcastHashJoin .*LeftSemi",
        get_final_plan(unmatched_df),
    )
    assert sorted(int(row.event_id) for row in unmatched_df.collect()) == list(
        range(200_000, 201_000)
    )
    assert (
        1000
        <= bloom_prefilter(stored_df, stored_df.event_id, new_df, 2000).count()
        < 1300
    )


def test_dashboard_and_health_counts_prune_old_partitions(spark, store):
    for day in range(3):
        now = 86_400 * day
        store[SILVER].append(make_df(spark, SILVER, [make_event(day, now, 1)]))
        store[ALERTS].append(
            make_df(spark, ALERTS, [make_alert(day, now - 7200, created=now)])
        )
        store[BRONZE].append(make_df(spark, BRONZE, [{"ingest_ts": ts_at(now)}]))
    reports = (
        dashboard.overview_kpis,
        dashboard.alert_rate_by_method,
        dashboard.alert_counts_by_type,
    )
    report_dfs = [report(spark, store.root.path, ts_at(now)) for report in reports]
    for df in (
        *report_dfs,
        sample_volumes(read_recent_rows(store, HEALTH_METRICS, ts_at(now)), ts_at(now)),
    ):
        plan = get_final_plan(df)
        assert (
            plan.count("FileScan")
            == plan.count("PartitionFilters: [isnotnull(period")
            > 0
        )
        assert all(
            f"period={int(ts_at(now).timestamp())}" in path for path in df.inputFiles()
        )


def test_late_event_rereads_only_files_near_its_event_time(spark, store, monkeypatch):
    def process_batch(events: list[dict]) -> None:
        store[SILVER].append(make_df(spark, SILVER, events))
        finish(windows.start_quality_windows(store[SILVER].stream(), store))

    process_batch([make_event(hour, 3600 * hour + 600, 1) for hour in range(6)])
    reread_files, original_cached = [], windows.cached
    monkeypatch.setattr(
        windows,
        "cached",
        lambda df: reread_files.append(df.inputFiles()) or original_cached(df),
    )
    process_batch([make_event("late", 3600 + 610, 1, delay=20_000)])
    assert column(spark.read.parquet(*reread_files[0]), "event_id", "event_id") == [
        "1",
        "late",
    ]


def test_join_side_over_size_limit_is_not_broadcast(spark, as_if_huge):
    assert "Broadcast" not in get_final_plan(
        spark.range(100).join(broadcast_if_small(spark.range(10)), "id")
    )
