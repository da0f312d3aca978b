import math

from pulselake.functions.times import MINUTE
from pulselake.operators import latency, reconcile
from pulselake.plans.aggregates import rebuild_gold, refresh_gold
from pulselake.queries import aggregates as queries
from pulselake.queries.inputs import read
from pulselake.queries.inputs_sql import DELAY_SECONDS, time_bucket_sql
from pulselake.sources.schemas import GOLD, QUALITY, SILVER
from tests.support import (
    BASE_TS,
    ts_at,
    column,
    make_event,
    make_df,
    collect_rows,
    run_sql,
)


def make_minute_aggregate(key: str, count: int, average: float = 10.0) -> dict:
    metrics = {
        "count": count,
        "avg_value": average,
        "min_value": average,
        "max_value": average,
    }
    return {"window_start": BASE_TS, "source": "stock", "key": key, **metrics}


def test_refresh_fully_aggregates_oldest_minute_of_lookback(spark, store):
    store[SILVER].append(
        make_df(
            spark,
            SILVER,
            [
                make_event("a", 0, 10),
                make_event("b", 59.999999, 20),
                make_event("c", 60, 30),
            ],
        )
    )
    refresh_gold(store, ts_at(30) + 120 * MINUTE)
    gold_df = (
        store[GOLD]
        .read()
        .orderBy("window_start")
        .select("count", "avg_value", "min_value", "max_value")
    )
    assert list(map(tuple, gold_df.collect())) == [(2, 15, 10, 20), (1, 30, 30, 30)]


def test_rebuild_drops_windows_missing_from_silver(spark, store):
    store[GOLD].upsert(make_df(spark, GOLD, [make_minute_aggregate("stale", 1)]))
    store[SILVER].append(make_df(spark, SILVER, [make_event("a", 10**5, 1)]))
    rebuild_gold(store, BASE_TS)
    assert column(store[GOLD].read(), "key", "key") == ["ACME"]


def test_lateness_tier_upper_bounds_are_inclusive(spark):
    delays = [-5, 30, 30.000001, 7200, 7200.000001, 21600, 21600.000001]
    tiers_df = latency.count_by_lateness_tier(
        make_df(
            spark, SILVER, [make_event(delay, 0, 1, delay=delay) for delay in delays]
        )
    )
    assert tuple(tiers_df.first())[2:] == (7, 2, 2, 2, 1)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, small):
    sorted_delays_sql = f"""
        SELECT {time_bucket_sql("ingest_ts", 3600)}, source, list({DELAY_SECONDS} ORDER BY {DELAY_SECONDS})
        FROM silver_clean_events GROUP BY ALL"""
    delays_by_group = {
        (hour, source): delays
        for hour, source, delays in map(
            dict.values, collect_rows(run_sql(small, sorted_delays_sql))
        )
    }
    estimates = collect_rows(queries.approx_latency_percentiles(spark, small))
    assert len(estimates) == len(delays_by_group)
    for row in estimates:
        delays = delays_by_group[row["hour_start"], row["source"]]
        assert row["events"] == len(delays)
        for name, fraction in latency.LATENCY_PERCENTILES.items():
            low = math.floor((fraction - 0.005) * len(delays))
            high = math.ceil((fraction + 0.005) * len(delays))
            assert (
                delays[max(low - 1, 0)]
                <= row[name]
                <= delays[min(high, len(delays) - 1)]
            )


def test_approx_percentiles_include_negative_and_very_large_delays(spark):
    delays = [-259200.5, -1, -1, -0.000001, 10**6]
    events = [
        make_event(n, -delay, 1, delay=delay) for n, delay in enumerate(delays)
    ] + [make_event("alone", 3600, 1, delay=0.25)]
    estimates_df = latency.estimate_latency_percentiles(
        make_df(spark, SILVER, events)
    ).orderBy("hour_start")
    assert [tuple(row)[2:] for row in estimates_df.collect()] == [
        (5, -1, 10**6),
        (1, 0.25, 0.25),
    ]


def test_reconciliation_thresholds_are_exclusive(spark):
    counts = (101, 102, 105, 106)
    stream_df = make_df(
        spark, GOLD, [make_minute_aggregate(str(count), count) for count in counts]
    )
    batch_df = make_df(
        spark, GOLD, [make_minute_aggregate(str(count), 100) for count in counts]
    )
    assert column(
        reconcile.compute_differences(stream_df, batch_df), "status", "key"
    ) == ["MATCH", "WARN", "WARN", "FAIL"]


def test_identical_tables_reconcile_as_match(spark, tiny):
    gold_df = read(spark, tiny, GOLD)
    assert set(
        column(reconcile.compute_differences(gold_df, gold_df), "status", "key")
    ) == {"MATCH"}


def test_reconciliation_tags_each_root_cause(spark):
    stream_rows = [
        make_minute_aggregate("no batch", 5),
        make_minute_aggregate("blanked", 1),
        make_minute_aggregate("short", 90, 20),
        make_minute_aggregate("shifted", 100, 10.2),
    ]
    batch_rows = [
        make_minute_aggregate("no stream", 5),
        make_minute_aggregate("blanked", 0, 0),
        make_minute_aggregate("short", 100),
        make_minute_aggregate("shifted", 100),
    ]
    checks = [
        (1, "late_events_over_30s_rate", "PASS"),
        (2, "late_events_over_30s_rate", "WARN"),
        (3, "duplicate_event_id_rate", "FAIL"),
    ]
    quality_rows = [
        {
            "id": n,
            "source": "stock",
            "check_name": name,
            "status": status,
            "created_ts": BASE_TS,
        }
        for n, name, status in checks
    ]
    input_dfs = (
        make_df(spark, GOLD, stream_rows),
        make_df(spark, GOLD, batch_rows),
        make_df(spark, QUALITY, quality_rows),
    )

    assert {
        row["key"]: (row["status"], row["root_cause_tags"])
        for row in collect_rows(reconcile.reconcile(*input_dfs, ts_at(121)))
    } == {
        "no stream": (
            "FAIL",
            [
                "stream_missing_or_lag",
                "late_arrivals_high",
                "dedupe_mismatch_suspected",
            ],
        ),
        "no batch": ("MATCH", ["batch_missing_or_not_run"]),
        "blanked": ("MATCH", ["batch_zero_possible_filtering"]),
        "short": ("FAIL", ["late_arrivals_high", "dedupe_mismatch_suspected"]),
        "shifted": ("WARN", ["value_distribution_shift"]),
    }
    assert all(
        row["root_cause_tags"][-1] == "near_real_time_window"
        for row in collect_rows(reconcile.reconcile(*input_dfs, ts_at(120)))
    )
