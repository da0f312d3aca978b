import csv
from pathlib import Path
from urllib.parse import urlparse

from pulselake.operators import reports
from pulselake.queries import (
    dashboard,
    dashboard_sql,
    reconciliation,
    reconciliation_sql,
)
from pulselake.sources.schemas import ALERTS, EVALUATIONS
from tests.support import (
    BASE_TS,
    make_alert,
    ts_at,
    column,
    make_df,
    collect_rows,
    run_sql,
)


def read_single_csv(df) -> list[dict]:
    (file_uri,) = df.inputFiles()
    with Path(urlparse(file_uri).path).open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_explode_reasons_keeps_alerts_without_reasons(spark):
    details_without_reasons = [
        "{}",
        '{"explanation": []}',
        '{"explanation": null}',
        '{"explanation": "[text"}',
        '{"explanation": ["cut"',
    ]
    alerts = [
        make_alert(n, 0, details_json=details)
        for n, details in enumerate(details_without_reasons)
    ]
    alerts.append(
        make_alert("listed", 0, details_json=r'{"explanation": ["a \"b\"", "c", "c"]}')
    )
    reasons_df = reports.explode_alert_reasons(make_df(spark, ALERTS, alerts))
    assert column(reasons_df, "reason", "reason_no") == [
        *[None] * len(details_without_reasons),
        'a "b"',
        "c",
        "c",
    ]


def test_non_numeric_severities_are_ignored(spark):
    severities = ["0", "0.5", '"0.5"', "true", "null", "[1]"]
    alerts = [
        make_alert(
            n, -n, details_json=f'{{"severity_score": {severity}}}', severity_score=1.0
        )
        for n, severity in enumerate(severities)
    ]
    severities_df = reports.extract_alert_severities(
        reports.get_alert_feed(make_df(spark, ALERTS, alerts), limit=10)
    )
    assert column(severities_df, "severity_score", "row_no") == [0, 0.5]


def test_null_metric_is_not_filled_from_older_run(spark):
    runs = [
        {
            "id": 1,
            "source": "stock",
            "method": "IFOR",
            "f1": 0.9,
            "created_ts": ts_at(-1),
        },
        {
            "id": 2,
            "source": "stock",
            "method": "IFOR",
            "f1": 0.8,
            "created_ts": BASE_TS,
        },
        {
            "id": 3,
            "source": "stock",
            "method": "IFOR",
            "created_ts": BASE_TS,
            "details_json": '{"pred_alert_count": 4}',
        },
        {"id": 4, "source": "social", "method": None, "f1": 1.0, "created_ts": BASE_TS},
    ]
    pivoted_rows = collect_rows(
        reports.pivot_evaluations_by_method(
            reports.get_latest_evaluations(make_df(spark, EVALUATIONS, runs))
        )
    )
    assert len(pivoted_rows) == 12
    assert {
        row["metric"]: row["ifor"] for row in pivoted_rows if row["ifor"] is not None
    } == {"pred_alert_count": 4}


def test_csv_downloads_are_single_sorted_files(spark, small):
    csv.field_size_limit(1 << 24)
    evaluation_rows = read_single_csv(dashboard.evaluation_history_csv(spark, small))
    assert [int(row["id"]) for row in evaluation_rows] == run_sql(
        small, dashboard_sql.RECENT_EVALUATIONS
    )["id"].to_pylist()
    comparison_rows = read_single_csv(
        reconciliation.comparison_details_csv(spark, small)
    )
    assert [row["key"] for row in comparison_rows] == run_sql(
        small, reconciliation_sql.LATEST_COMPARISONS
    )["key"].to_pylist()
