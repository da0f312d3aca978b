import json
import math
import random
from collections import Counter

import numpy as np
import pytest
from pulselake.operators.ticks import Ticks
from pulselake.plans.detection import detect_with_forest
from pulselake.queries import evaluation_sql
from pulselake.sources.schemas import ALERTS, SILVER
from tests import plain_python
from tests.support import (
    make_alert,
    ts_at,
    make_df,
    collect_rows,
    run_sql,
    make_series,
    settings,
)


def make_gaussian_values(count: int, seed: int = 0) -> list[float]:
    rng = random.Random(seed)
    return [rng.gauss(100, 1) for _ in range(count)]


def auc_against_labels(scored_rows: list[dict], data_dir: str) -> float:
    labelled_ids = {
        row["event_id"]
        for row in collect_rows(run_sql(data_dir, evaluation_sql.LABELLED_EVENTS))
    }
    positive_scores = [
        row["score"] for row in scored_rows if row["event_id"] in labelled_ids
    ]
    assert len(positive_scores) >= 5
    return plain_python.roc_auc(
        positive_scores,
        [row["score"] for row in scored_rows if row["event_id"] not in labelled_ids],
    )


def reference_isolation_forest_scores(
    points: np.ndarray, num_trees: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute anomaly scores with the published Isolation Forest algorithm, building each tree recursively."""

    def average_path_length(size: int) -> float:
        return (
            2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
            if size > 2
            else size - 1
        )

    def grow_tree(indices: np.ndarray, depth: int) -> None:
        low = points[indices].min(axis=0)
        high = points[indices].max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == math.ceil(math.log2(len(points))) or len(splittable_features) == 0:
            path_lengths[indices] += depth + average_path_length(len(indices))
            return
        feature = rng.choice(splittable_features)
        left_mask = points[indices, feature] <= rng.uniform(low[feature], high[feature])
        grow_tree(indices[left_mask], depth + 1)
        grow_tree(indices[~left_mask], depth + 1)

    path_lengths = np.zeros(len(points))
    for _ in range(num_trees):
        grow_tree(np.arange(len(points)), 0)
    return 2 ** -(path_lengths / num_trees / average_path_length(len(points)))


def test_detection_emits_alerts_with_explanations_and_is_idempotent(spark, store):
    events = [
        *make_series([*make_gaussian_values(1000), 160], "spiking", step=0.15),
        *make_series([5.0] * 80, "constant"),
        *make_series([*make_gaussian_values(150), 160], "cooling down"),
    ]
    existing_alerts = [
        make_alert("a", 100, method="IFOR", key="cooling down"),
        make_alert("b", 100, method="EWMA_Z", key="spiking"),
    ]
    store[SILVER].append(make_df(spark, SILVER, events))
    store[ALERTS].append(make_df(spark, ALERTS, existing_alerts))

    new_alerts = collect_rows(detect_with_forest(store, ts_at(200)))
    assert Counter(row["key"] for row in new_alerts) == {"spiking": 1, "constant": 20}
    spike = next(row for row in new_alerts if row["key"] == "spiking")
    details = json.loads(spike["details_json"])
    assert (spike["actual_value"], spike["anomaly_type"]) == (160, "spike")
    assert spike["severity_score"] == details["severity_score"] == 2 * spike["score"]
    assert details["explanation"] == [
        "Sudden value change detected",
        "Volatility spike detected",
    ]
    assert details["feature_preview"].keys() == {"delta", "roll_std_10", "z_approx"}
    assert (
        details["contamination"] == 0.01 and details["threshold_value"] < spike["score"]
    )
    assert detect_with_forest(store, ts_at(200)).isEmpty()
