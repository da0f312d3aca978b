import json
import math
from collections import Counter

from pulselake.operators import backtests, evaluation, labels
from pulselake.operators.detectors import TUNED_EWMA_DETECTOR
from pulselake.plans.monitoring import evaluate_detectors
from pulselake.queries import evaluation as queries
from pulselake.queries import evaluation_sql
from pulselake.sources.schemas import ALERTS, SILVER
from tests import plain_python
from tests.support import (
    make_alert,
    assert_rows_equal,
    ts_at,
    column,
    make_event,
    make_df,
    collect_rows,
    run_sql,
    make_series,
)


def test_only_json_true_and_numeric_one_count_as_labels(spark):
    labelled_json = [
        '{"injected_anomaly": true}',
        '{"injected_anomaly"\n:1}',
        '{"injected_anomaly": 1.0}',
        r'{"\u0069njected_anomaly": true}',
    ]
    unlabelled_json = [
        *(
            json.dumps({"injected_anomaly": flag})
            for flag in ("true", "1", 2, 0, None, [True])
        ),
        '{"nested": {"injected_anomaly": true}}',
        '{"injected_anomaly": true, "injected_anomaly": false}',
        '{"injected_anomaly": true',
        '[{"injected_anomaly": true}]',
        "",
    ]
    events = [
        {**make_event(text, n, 1), "attributes_json": text}
        for n, text in enumerate(labelled_json + unlabelled_json)
    ]
    assert (
        column(
            labels.get_labelled_events(make_df(spark, SILVER, events)),
            "event_id",
            "event_ts",
        )
        == labelled_json
    )


def test_evaluation_matches_alerts_to_labels_by_event_id_per_method(spark, store):
    events = [
        make_event("a", 0, 1, label=True),
        make_event("b", 1, 1, label=True),
        make_event("c", 2, 1),
        make_event("at the end", 600, 1, label=True),
    ]
    alerts = [
        make_alert(1, 0, event_id="a"),
        make_alert(2, 0, event_id="a"),
        make_alert(3, 2, event_id="c"),
        make_alert(4, 0, event_id="a", method="IFOR"),
        make_alert(5, 5, event_id="unknown", method=None),
        make_alert(6, 5, event_id=None),
    ]
    store[SILVER].append(make_df(spark, SILVER, events))
    store[ALERTS].append(make_df(spark, ALERTS, alerts))
    results = {
        (row["source"], row["method"]): row
        for row in collect_rows(evaluate_detectors(store, ts_at(600)))
    }

    metrics = {
        key: tuple(row[col_name] for col_name in evaluation.ACCURACY_COLUMNS)
        for key, row in results.items()
    }
    assert metrics == {
        ("stock", "EWMA_Z"): (1, 1, 1, 0.5, 0.5, 0.5),
        ("stock", "IFOR"): (1, 0, 1, 1.0, 0.5, 2 / 3),
        ("stock", "ALL"): (1, 2, 1, 1 / 3, 0.5, 0.4),
        **{
            ("social", method): (0, 0, 0, None, None, None)
            for method in ("EWMA_Z", "IFOR", "ALL")
        },
    }
    assert (
        results["stock", "ALL"]["eps"],
        results["social", "ALL"]["latency_p50_seconds"],
    ) == (3 / 600, None)
    details = json.loads(results["stock", "ALL"]["details_json"])
    assert (
        details["window_minutes"],
        details["gt_injected_count"],
        details["pred_alert_count"],
    ) == (10, 2, 3)


def test_f1_is_null_without_true_positives(spark):
    metrics = collect_rows(
        evaluation.with_precision_recall_f1(
            make_df(
                spark, "tp bigint, fp bigint, fn bigint", [{"tp": 0, "fp": 1, "fn": 1}]
            )
        )
    )[0]
    assert (metrics["precision"], metrics["recall"], metrics["f1"]) == (0, 0, None)


def test_injected_anomalies_have_expected_magnitudes_and_rates(spark, small):
    events = collect_rows(queries.inject_anomalies(spark, small))
    source_counts = Counter(row["source"] for row in events)
    type_counts = Counter((row["source"], row["injected_type"]) for row in events)
    anomaly_specs = {
        ("stock", "spike"): (0.0025, 1.6),
        ("stock", "drop"): (0.0025, 0.6),
        ("social", "spike"): (0.01, 15),
    }
    assert len(events) == run_sql(small, "FROM silver_clean_events").num_rows
    for (source, anomaly_type), (rate, _) in anomaly_specs.items():
        assert abs(
            type_counts[source, anomaly_type] - rate * source_counts[source]
        ) <= 4 * math.sqrt(rate * source_counts[source])
    for row in events:
        assert row["injected"] == (row["injected_type"] is not None)
        scaled = (
            row["value"] * anomaly_specs[row["source"], row["injected_type"]][1]
            if row["injected"]
            else row["value"]
        )
        assert row["new_value"] == (
            round(scaled, 2) if row["injected"] and row["source"] == "stock" else scaled
        )


def test_injection_sampling_depends_only_on_seed_and_event_id(spark):
    def get_injected_ids(events, seed):
        return {
            row["event_id"]
            for row in collect_rows(
                labels.inject_synthetic_anomalies(
                    make_df(spark, SILVER, events), seed
                ).filter("injected")
            )
        }

    baseline_ids = get_injected_ids([make_event(n, n, 1) for n in range(4000)], seed=42)
    assert baseline_ids == get_injected_ids(
        [make_event(n, 0, 9, key="other", label=True) for n in reversed(range(4000))],
        seed=42,
    )
    assert baseline_ids != get_injected_ids(
        [make_event(n, n, 1) for n in range(4000)], seed=43
    )


def test_backtest_counts_match_python_reference(spark, small):
    labelled_ids = set(
        run_sql(small, evaluation_sql.LABELLED_EVENTS)["event_id"].to_pylist()
    )
    events = [
        {**row, "value": row["new_value"]}
        for row in collect_rows(queries.inject_anomalies(spark, small))
    ]
    unlabelled_series = plain_python.group_by_series(
        [row for row in events if row["event_id"] not in labelled_ids]
    )
    eligible_events = [
        row for rows in unlabelled_series if len(rows) >= 30 for row in rows
    ]
    flagged_ids = {
        row["event_id"]
        for row in plain_python.ewma(eligible_events)
        if abs(row["z"] or 0) >= 2.5
    }
    confusion_counts = Counter(
        (row["source"], row["injected"], row["event_id"] in flagged_ids)
        for row in eligible_events
    )

    result_df = queries.injection_backtest(spark, small)
    assert_rows_equal(
        result_df.select("source", "events", "tp", "fp", "fn"),
        [
            {
                "source": source,
                "events": event_count,
                "tp": confusion_counts[source, 1, 1],
                "fp": confusion_counts[source, 0, 1],
                "fn": confusion_counts[source, 1, 0],
            }
            for source, event_count in Counter(
                row["source"] for row in eligible_events
            ).items()
        ],
    )
    assert all(
        row["recall"] >= 0.6 and row["fp"] < 0.05 * row["events"]
        for row in collect_rows(result_df)
    )


def make_edge_case_history() -> list[dict]:
    baseline_values = [100 + n % 3 for n in range(600)]
    return [
        *make_series(baseline_values, 'é, "quoted"\n'),
        make_event("found", 300.5, 160, 'é, "quoted"\n', label=True),
        *make_series([0.1] * 80, "constant"),
        *make_series(baseline_values[:28], "short"),
        make_event("in a short series", 50, 160, "short", label=True),
    ]


def test_comparison_excludes_short_series_and_includes_empty_sources(
    spark, either_plan
):
    results = collect_rows(
        backtests.compare_detectors(
            make_df(spark, SILVER, make_edge_case_history()), TUNED_EWMA_DETECTOR
        )
    )
    assert Counter(
        (row["source"], row["events"], row["tp"], row["fn"]) for row in results
    ) == {
        ("stock", 681, 1, 0): 3,
        ("social", 0, 0, 0): 3,
    }


def test_sweep_counts_labels_in_short_series_as_false_negatives(spark):
    sweep_df = backtests.sweep_ewma(
        make_df(spark, SILVER, make_edge_case_history()),
        spans=[20],
        thresholds=[3.0, 3.5],
    )
    assert {
        (row["source"], row["threshold"]): (row["tp"], row["fn"])
        for row in collect_rows(sweep_df)
    } == {
        ("stock", 3.0): (1, 1),
        ("stock", 3.5): (0, 2),
        ("social", 3.0): (0, 0),
        ("social", 3.5): (0, 0),
    }


def test_holdout_labels_do_not_affect_tuned_threshold(spark):
    tuned_df = backtests.tune_ewma(
        make_df(spark, SILVER, make_edge_case_history()), test_from=ts_at(300)
    )
    assert [
        (row["threshold"], row["train_f1"], row["tp"])
        for row in collect_rows(tuned_df.orderBy("source"))
    ] == [
        (1.0, 0.0, 0),
        (1.0, 0.0, 1),
    ]


def test_backtest_excludes_labelled_events_and_short_series(spark):
    backtest_df = backtests.backtest_with_injected_anomalies(
        make_df(spark, SILVER, make_edge_case_history()), TUNED_EWMA_DETECTOR
    )
    assert column(backtest_df, "events", "source") == [0, 680]
    assert all(
        row["tp"] + row["fn"] == row["injected"] for row in collect_rows(backtest_df)
    )
