import json

import pytest

from pulselake.functions.times import MINUTE, SECOND
from pulselake.operators import health, quality
from pulselake.operators.ticks import Ticks
from pulselake.plans.monitoring import backfill_quality, check_quality
from pulselake.queries import quality as queries
from pulselake.queries.inputs_sql import time_bucket_sql
from pulselake.sources.schemas import QUALITY, SILVER
from tests.support import (
    BASE_TS,
    assert_rows_equal,
    ts_at,
    column,
    make_event,
    make_df,
    collect_rows,
    run_sql,
    make_series,
)


def results_by_case(
    spark, cases: dict[str, list[dict]], check_name: str
) -> dict[str, dict]:
    rows = [{**row, "case": case} for case, events in cases.items() for row in events]
    results_df = quality.grade(
        quality.count_violations(
            make_df(spark, f"{SILVER.ddl}, case string", rows), ["case", "source"]
        )
    )
    return {
        row["case"]: row
        for row in collect_rows(results_df)
        if row["check_name"] == check_name
    }


def test_rate_thresholds_are_inclusive(spark):
    cases = {
        str(late_count): [
            make_event(n, n, 1, delay=30.000001 if n < late_count else 30)
            for n in range(100)
        ]
        for late_count in (1, 2, 9, 10)
    }
    results = results_by_case(spark, cases, "late_events_over_30s_rate")
    assert {case: row["status"] for case, row in results.items()} == {
        "1": "PASS",
        "2": "WARN",
        "9": "WARN",
        "10": "FAIL",
    }


def test_repeated_null_ids_count_as_duplicates(spark):
    events = [
        {**make_event(0, 0, 1), "event_id": event_id}
        for event_id in ("a", "a", None, None, "b")
    ]
    assert (
        results_by_case(spark, {"": events}, "duplicate_event_id_rate")[""][
            "failed_rows"
        ]
        == 2
    )


def test_missing_value_fails_null_check_but_not_range_check(spark):
    events = [
        {**make_event(n, 0, 1), "value": value}
        for n, value in enumerate([None, float("nan"), 0.0, 5000.0, 5000.5])
    ]
    assert (
        results_by_case(spark, {"": events}, "required_fields_not_null")[""][
            "failed_rows"
        ]
        == 2
    )
    assert (
        results_by_case(spark, {"": events}, "stock_price_range")[""]["failed_rows"]
        == 2
    )


def test_high_key_cardinality_warns_and_lowers_summary_score(spark):
    cases = {
        str(key_count): [make_event(n, 0, 1, key=str(n)) for n in range(key_count)]
        for key_count in (200, 201)
    }
    summaries = results_by_case(spark, cases, "dq_overall_summary")
    assert [
        (summaries[case]["status"], summaries[case]["measure"]) for case in cases
    ] == [("PASS", 100), ("WARN", 90)]


def test_quality_run_is_idempotent_and_warns_once_for_empty_source(spark, store):
    store[SILVER].append(
        make_df(
            spark,
            SILVER,
            [
                make_event(n, 0, 1, delay=delay)
                for n, delay in enumerate([0, 1, 30, 30.5])
            ],
        )
    )
    for _ in range(2):
        check_quality(store, ts_at(60))
    results = {
        (row["source"], row["check_name"]): row
        for row in collect_rows(store[QUALITY].read())
    }
    assert store[QUALITY].read().count() == len(results) == 7
    assert results["social", "data_presence_last_5m"]["status"] == "WARN"
    assert len({row["run_id"] for row in results.values()}) == 2
    lateness = results["stock", "late_events_over_30s_rate"]
    assert (
        lateness["window_start"],
        lateness["window_end"],
        lateness["created_ts"],
    ) == (ts_at(-240), ts_at(60), ts_at(60))
    assert json.loads(lateness["details_json"]) == pytest.approx(
        {"late_rate": 0.25, "threshold_seconds": 30, "lateness_p95_seconds": 30.425}
    )


def test_stale_presence_warning_still_lowers_health_score(spark, store):
    check_quality(store, BASE_TS)
    store[SILVER].append(make_df(spark, SILVER, make_series([1, 2, 3])))
    check_quality(store, ts_at(60))
    results_df = store[QUALITY].read().filter("source = 'stock'")
    assert column(
        health.compute_health_timeline(results_df),
        "health_score_0_100",
        "minute_bucket",
    ) == [50, 93]
    assert column(
        health.compute_source_health(results_df), "health_score_0_100", "source"
    ) == [93]


def test_backfill_matches_individual_runs_with_duplicate_ids(spark, store):
    events = [
        make_event("twice", 0, 1),
        make_event("twice", 200, 1, key="other"),
        make_event("future", 5000, -1, delay=-4900),
        make_event("late", -100, 1, delay=150),
        make_event("too late", -400, 1, delay=500),
    ]
    store[SILVER].append(make_df(spark, SILVER, events))
    schedule = Ticks(130 * SECOND, BASE_TS, BASE_TS + 7 * MINUTE)
    backfill_df = quality.with_measure(backfill_quality(store, schedule))
    for run_ts in (ts_at(0), ts_at(130), ts_at(260), ts_at(390)):
        visible_events = [
            row
            for row in events
            if row["ingest_ts"] <= run_ts and row["event_ts"] >= run_ts - 5 * MINUTE
        ]
        single_run_df = quality.run_checks(make_df(spark, SILVER, visible_events))
        assert_rows_equal(
            backfill_df.filter(backfill_df.created_ts == run_ts).select(
                *quality.RESULT_COLUMNS
            ),
            single_run_df.select(*quality.RESULT_COLUMNS),
        )
    assert backfill_quality(store, schedule).isEmpty()


def test_approx_key_cardinality_is_within_tolerance(spark, small):
    exact_sql = f"""
        SELECT {time_bucket_sql("event_ts", 300)} AS window_start, source, count(*) AS total_rows,
            count(DISTINCT key) AS approx_keys, if(approx_keys > 200, 'WARN', 'PASS') AS status
        FROM silver_clean_events GROUP BY window_start, source"""
    assert_rows_equal(
        queries.approx_key_cardinality(spark, small), run_sql(small, exact_sql)
    )

    high_cardinality_df = spark.range(600_000).selectExpr(
        "'stock' AS source",
        "string(id % 200000) AS key",
        "timestamp_seconds(0) AS event_ts",
    )
    estimates = {
        collect_rows(quality.estimate_key_counts(df))[0]["approx_keys"]
        for df in (high_cardinality_df, high_cardinality_df.distinct().coalesce(1))
    }
    assert list(estimates) == [pytest.approx(200_000, rel=0.03)]
