"""End-to-end query tests on small inputs with hand-computed expected results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulselake.functions.times import MINUTE, SECOND
from pulselake.operators.ticks import Ticks
from pulselake.plans import monitoring
from pulselake.plans.reconciliation import compare_stream_to_batch, report_history
from pulselake.queries import dashboard, evaluation, platform, quality, reconciliation
from pulselake.queries.inputs import AS_OF
from pulselake.queries.inputs_sql import NOW
from pulselake.queries.panels import PanelSettings, refresh_panels
from pulselake.sources.schemas import (
    ALERTS,
    BATCH,
    BRONZE,
    COMPARISON,
    EVALUATIONS,
    GOLD,
    QUALITY,
    SILVER,
    Schema,
)
from pulselake.sources.store import Store
from tests.stated_in_sql import SQL_BY_FUNCTION
from tests.support import (
    BASE_TS,
    make_alert,
    make_arrow_table,
    assert_rows_equal,
    ts_at,
    make_event,
    make_df,
    make_message,
    collect_rows,
    run_sql,
)

LATENESS = "late_events_over_30s_rate"
DUPLICATES = "duplicate_event_id_rate"


@pytest.fixture
def folder_of(tmp_path):
    def write_tables(tables: dict[Schema, list[dict]]) -> str:
        for schema, rows in tables.items():
            pq.write_table(
                make_arrow_table(schema.ddl, rows), tmp_path / f"{schema.name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def collect_sorted_tuples(result, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)), key=repr
    )


def make_minute_aggregate(
    seconds: float, count: int, key: str = "ACME", value: float = 1.0
) -> dict:
    metrics = {
        "count": count,
        "avg_value": value,
        "min_value": value,
        "max_value": value,
    }
    return {"window_start": ts_at(seconds), "source": "stock", "key": key, **metrics}


def make_check_result(seconds: float, check_name: str, status: str) -> dict:
    return {
        "id": 1,
        "source": "stock",
        "check_name": check_name,
        "status": status,
        "created_ts": ts_at(seconds),
    }


def test_bronze_audit_reports_checks_per_window(spark, folder_of):
    def make_bronze_row(
        event_id: str, seconds: float, delay: float = 1, source: str = "stock", **fields
    ) -> dict:
        timestamps = {"event_ts": ts_at(seconds), "ingest_ts": ts_at(seconds + delay)}
        return {
            "event_id": event_id,
            "source": source,
            **timestamps,
            "payload_json": make_message(**fields).decode(),
        }

    rows = [
        make_bronze_row("a", 0, price="12.5"),
        make_bronze_row("a", 1, delay=31, symbol=""),
        make_bronze_row("b", 2, price="twelve"),
        make_bronze_row("c", 299, price=False),
        make_bronze_row("a", 300),
        make_bronze_row("d", 3, source="Stock"),
    ]
    audit_df = quality.dq_bronze_audit(spark, folder_of({BRONZE: rows}))
    assert collect_sorted_tuples(
        audit_df.filter("total_rows = 4"),
        "check_name",
        "status",
        "failed_rows",
        "measure",
    ) == [
        ("dq_overall_summary", "FAIL", 0, 20.0),
        (DUPLICATES, "FAIL", 1, 0.25),
        (LATENESS, "FAIL", 1, 0.25),
        ("required_fields_not_null", "FAIL", 1, 0.25),
        ("stock_price_range", "FAIL", 1, 0.25),
        ("unique_key_count_sanity", "PASS", 0, 2.0),
    ]
    assert (
        collect_sorted_tuples(
            audit_df.filter("total_rows != 4"), "window_start", "status"
        )
        == [(ts_at(300), "PASS")] * 6
    )


def test_late_data_reconciliation_reports_stream_batch_mismatches(spark, folder_of):
    events = [
        make_event(1, 0, 10, "half", delay=7200),
        make_event(2, 1, 20, "half", delay=7201),
        make_event(3, 0, 5, "all", delay=21_600),
        make_event(4, 0, 5, "lost to both", delay=21_601),
        make_event(5, 0, 5, "early", delay=-(10**6)),
        *(
            make_event(10 + n, 0, 5, "slight", delay=8000 if n == 0 else 1)
            for n in range(20)
        ),
    ]
    mismatches_df = reconciliation.late_data_reconciliation(
        spark, folder_of({SILVER: events})
    )
    assert collect_sorted_tuples(
        mismatches_df,
        "key",
        "stream_count",
        "batch_count",
        "stream_avg",
        "batch_avg",
        "status",
    ) == [
        ("all", 0, 1, None, 5.0, "FAIL"),
        ("half", 1, 2, 10.0, 15.0, "FAIL"),
        ("slight", 19, 20, 5.0, 5.0, "WARN"),
    ]


def test_reconciliation_rerun_upserts_only_windows_within_lookback(spark, folder_of):
    offsets_by_key = {
        "never": -25_260,
        "first": -23_400,
        "both": -7200,
        "second": -3600,
    }
    data_dir = folder_of(
        {
            GOLD: [
                make_minute_aggregate(offset, 8, key)
                for key, offset in offsets_by_key.items()
            ],
            BATCH: [
                make_minute_aggregate(offset, 10, key)
                for key, offset in offsets_by_key.items()
            ],
            QUALITY: [
                make_check_result(-90_000, LATENESS, "WARN"),
                make_check_result(-3600, LATENESS, "PASS"),
            ],
        }
    )
    upserted_df = reconciliation.reconcile_rerun_upsert(spark, data_dir, BASE_TS)
    assert collect_sorted_tuples(
        upserted_df, "key", "count_diff", "status", "root_cause_tags", "compared_ts"
    ) == [
        ("both", -2, "FAIL", [], BASE_TS),
        ("first", -2, "FAIL", ["late_arrivals_high"], ts_at(-3600)),
        ("second", -2, "FAIL", [], BASE_TS),
    ]


def test_old_quality_results_are_scanned_only_when_recent_ones_are_missing(
    spark, store
):
    store[GOLD].upsert(make_df(spark, GOLD, [make_minute_aggregate(-600, 1)]))
    store[QUALITY].append(
        make_df(spark, QUALITY, [make_check_result(-90_000, DUPLICATES, "FAIL")]), "old"
    )
    store[QUALITY].append(
        make_df(spark, QUALITY, [make_check_result(-10, LATENESS, "WARN")])
    )
    assert collect_sorted_tuples(
        compare_stream_to_batch(store, BASE_TS), "dq_late_status", "dq_dup_status"
    ) == [("WARN", "FAIL")]
    store[QUALITY].append(
        make_df(spark, QUALITY, [make_check_result(-10, DUPLICATES, "PASS")])
    )
    assert collect_sorted_tuples(
        compare_stream_to_batch(store, BASE_TS), "dq_late_status", "dq_dup_status"
    ) == [("WARN", "PASS")]
    assert not any(
        "write=old" in path
        for path in compare_stream_to_batch(store, BASE_TS).inputFiles()
    )


def test_refresh_and_reconcile_corrects_windows_within_gold_lookback(spark, folder_of):
    events = [
        make_event(1, -600, 4, delay=60),
        make_event(2, -590, 6),
        make_event(3, -10_800, 3),
        make_event(4, -10_790, 3),
    ]
    stale_rows = [
        make_minute_aggregate(-600, 1, value=4),
        make_minute_aggregate(-10_800, 1, value=3),
    ]
    data_dir = folder_of(
        {
            SILVER: [*events, make_event(5, -60, 9, delay=40)],
            GOLD: stale_rows,
            BATCH: stale_rows,
        }
    )
    comparison_df = reconciliation.refresh_and_reconcile(spark, data_dir, BASE_TS)
    assert collect_sorted_tuples(
        comparison_df,
        "stream_avg",
        "batch_avg",
        "stream_count",
        "batch_count",
        "status",
        "root_cause_tags",
    ) == [
        (3.0, 3.0, 1, 2, "FAIL", ["late_arrivals_high"]),
        (5.0, 5.0, 2, 2, "MATCH", []),
        (9.0, 9.0, 1, 1, "MATCH", ["near_real_time_window"]),
    ]


def test_history_report_counts_each_window_per_tag_but_once_per_status(
    spark, folder_of
):
    def make_comparison_row(seconds: float, key: str, *tags: str) -> dict:
        return {
            **make_minute_aggregate(seconds, 0, key),
            "status": "FAIL",
            "root_cause_tags": tags,
            "compared_ts": ts_at(seconds + 1),
        }

    rows = [
        make_comparison_row(0, "a", "x", "y"),
        make_comparison_row(60, "a", "x"),
        make_comparison_row(120, "A"),
        make_comparison_row(-86_460, "a", "x"),
    ]
    report_df = report_history(
        Store.open(spark, folder_of({COMPARISON: rows})), BASE_TS
    )
    assert collect_sorted_tuples(
        report_df,
        "tag",
        "hour_start",
        "cnt",
        "series",
        "status_cnt",
        "last_compared_ts",
    ) == [
        ("untagged", BASE_TS, 1, 1, 3, ts_at(121)),
        ("x", BASE_TS, 2, 1, 3, ts_at(61)),
        ("y", BASE_TS, 1, 1, 3, ts_at(1)),
    ]


def test_detection_outcomes_and_metrics_per_series(spark, folder_of):
    events = [
        make_event("hit", 0, 1, label=True),
        make_event("miss", 1, 1, label=1),
        make_event("calm", 2, 1, label="true"),
    ]
    alerts = [
        make_alert(1, 0, event_id="hit"),
        make_alert(2, 0, event_id="hit"),
        make_alert(3, 2, "IFOR", event_id="calm"),
        make_alert(4, 2, None, key="OTHER", event_id="unknown"),
        make_alert(5, 2, "IFOR"),
    ]
    data_dir = folder_of({SILVER: events, ALERTS: alerts})
    assert collect_sorted_tuples(
        evaluation.detection_outcomes(spark, data_dir), "method", "event_id", "outcome"
    ) == [
        *[
            ("ALL", "calm", "FP"),
            ("ALL", "hit", "TP"),
            ("ALL", "miss", "FN"),
            ("ALL", "unknown", "FP"),
        ],
        *[("EWMA_Z", "hit", "TP"), ("EWMA_Z", "miss", "FN")],
        *[("IFOR", "calm", "FP"), ("IFOR", "hit", "FN"), ("IFOR", "miss", "FN")],
    ]
    metrics_df = evaluation.evaluation_by_series(spark, data_dir)
    assert collect_sorted_tuples(
        metrics_df,
        "key",
        "method",
        "events",
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        "f1",
    ) == [
        ("ACME", "ALL", 3, 1, 1, 1, 0.5, 0.5, 0.5),
        ("ACME", "EWMA_Z", 3, 1, 0, 1, 1.0, 0.5, pytest.approx(2 / 3)),
        ("ACME", "IFOR", 3, 0, 1, 2, 0.0, 0.0, None),
        ("OTHER", "ALL", 0, 0, 1, 0, 0.0, None, None),
        ("OTHER", "EWMA_Z", 0, 0, 0, 0, None, None, None),
        ("OTHER", "IFOR", 0, 0, 0, 0, None, None, None),
    ]


def test_alert_rates(spark, folder_of):
    alerts = [
        make_alert(1, 0, created=-3601),
        make_alert(2, -90_000, created=-3600),
        make_alert(3, 0, "IFOR", created=-3541, source="social"),
        make_alert(4, 0, None, created=600),
        make_alert(5, 0, "ifor", created=659),
    ]
    query_args = (spark, folder_of({ALERTS: alerts}), BASE_TS)
    first_minute = ts_at(-3600)
    last_minute = ts_at(600)

    def run_query(query) -> set[tuple]:
        return {tuple(row.values()) for row in collect_rows(query(*query_args))}

    assert run_query(dashboard.alert_rate_total) == {
        (first_minute, 2),
        (last_minute, 2),
    }
    assert run_query(dashboard.alert_rate_by_source) == {
        (first_minute, "stock", 1),
        (first_minute, "social", 1),
        (last_minute, "stock", 2),
    }
    assert run_query(dashboard.alert_rate_by_method) == {
        (first_minute, "EWMA_Z", 1),
        (first_minute, "IFOR", 1),
        (last_minute, None, 1),
        (last_minute, "ifor", 1),
    }
    assert run_query(dashboard.alert_rate_pivot) == {
        (first_minute, 1, 1, 0, 2),
        (last_minute, 0, 0, 2, 2),
    }
    assert run_query(dashboard.alert_rate_source_pivot) == {
        (first_minute, 1, 1, 0, 2),
        (last_minute, 2, 0, 0, 2),
    }


@pytest.mark.parametrize(
    "run, backfill, table",
    [
        (monitoring.check_quality, monitoring.backfill_quality, QUALITY),
        (monitoring.evaluate_detectors, monitoring.backfill_evaluations, EVALUATIONS),
    ],
)
def test_run_and_backfill_write_no_duplicates_in_either_order(
    spark, store, run, backfill, table
):
    store[SILVER].append(make_df(spark, SILVER, [make_event("a", -60, 1)]))
    first_run_rows = collect_rows(run(store, BASE_TS))
    backfill(store, Ticks(30 * SECOND, BASE_TS, ts_at(30)))
    expected = first_run_rows + collect_rows(run(store, ts_at(30)))
    assert (
        len({row["id"] for row in expected})
        == len(expected)
        == 2 * len(first_run_rows)
        > 0
    )
    assert_rows_equal(store[table].read(), expected)


def test_refresh_overwrites_every_panel_even_with_empty_results(spark, folder_of):
    comparison_row = {
        **make_minute_aggregate(-60, 0),
        "status": "AS JUDGED",
        "root_cause_tags": ["x"],
    }
    store = Store.open(
        spark,
        folder_of(
            {GOLD: [make_minute_aggregate(-60, 7)], COMPARISON: [comparison_row]}
        ),
    )
    panels = refresh_panels(store, BASE_TS, PanelSettings(symbol="ACME"))
    assert collect_sorted_tuples(panels["stock_series_hour"], "count") == [(7,)]
    assert collect_sorted_tuples(
        panels["comparison_details_csv"], "status", "root_cause_tags"
    ) == [("AS JUDGED", ["x"])]

    panels = refresh_panels(store, ts_at(86_400))
    assert (
        panels["stock_series_hour"].isEmpty()
        and panels["comparison_details_csv"].isEmpty()
    )
    assert sorted(path.name for path in Path(store.dashboard.path).iterdir()) == sorted(
        panels
    )
    assert len(store.root.children()) == 3


def test_refreshed_panels_match_reference_sql(spark, small):
    summaries = {
        (row.pop("as_of"), row.pop("panel")): row
        for row in collect_rows(platform.dashboard_refresh(spark, small))
    }
    assert len(summaries) == 2 * 23
    refresh_ts = AS_OF + 20 * MINUTE
    metric_columns = {
        "count",
        "alert_count",
        "cnt",
        "failed_rows",
        "tp",
        "health_score_0_100",
    }
    for query, sql in SQL_BY_FUNCTION.items():
        if (refresh_ts, query.__name__) in summaries and not query.__name__.startswith(
            ("comparison", "overview")
        ):
            rows = collect_rows(
                run_sql(small, sql.replace(NOW, f"({NOW} + INTERVAL 20 MINUTE)"))
            )
            timestamps = [
                value
                for row in rows
                for value in row.values()
                if isinstance(value, type(refresh_ts))
            ]
            assert summaries[refresh_ts, query.__name__] == {
                "row_count": len(rows),
                "total": sum(
                    row[name] or 0
                    for row in rows
                    for name in metric_columns & row.keys()
                ),
                "oldest_ts": min(timestamps, default=None),
            }
