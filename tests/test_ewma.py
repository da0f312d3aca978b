import json
import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from pulselake.functions.recurrence import BlockSummary, EwmaRecurrence, EwmaState
from pulselake.functions.times import MINUTE, SECOND
from pulselake.operators.blocks import MAX_BLOCK_ROWS_CONF_KEY, split_series
from pulselake.operators.detectors import EwmaDetector
from pulselake.operators.ewma import compute_ewma_scores, iter_tick_row_batches
from pulselake.plans.detection import backfill_ewma, catch_up_ewma, detect_with_ewma
from pulselake.queries import detection_sql
from pulselake.queries.inputs import AS_OF, create_scratch_store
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
    settings,
)

SCORE_COLUMNS = ("event_id", "rows_seen", "ewma_mean", "ewma_std", "z")


def compute_scores(spark, events, **options):
    return compute_ewma_scores(
        split_series(make_df(spark, SILVER, events)), **options
    ).select(*SCORE_COLUMNS)


def make_edge_case_series() -> list[dict]:
    rng = random.Random(1)
    ids = [f"{rng.choice('aZé🙂～')}{n}" for n in range(400)]
    return [
        *(
            make_event(
                event_id,
                rng.choice([0, 1, 2, 2000, 4000 + n]),
                rng.gauss(100, 5),
                "ties",
            )
            for n, event_id in enumerate(ids)
        ),
        *make_series([0.1] * 200, "constant"),
        *make_series([0.1] * 100 + [0.3] * 100, "one step"),
        *make_series([7], "single"),
        *make_series([rng.random() for _ in range(150)], "sparse", step=1800),
        *make_series(
            [rng.random() for _ in range(60)],
            "sparse",
            source="social",
            step=1800.000001,
            start=1,
        ),
    ]


def test_scores_match_known_values(spark):
    scores_df = compute_scores(spark, make_series([10, 10, 20, 10]))
    assert column(scores_df, "ewma_mean", "rows_seen") == pytest.approx(
        [10, 10, 10.952381, 10.861678]
    )
    assert column(scores_df, "z", "rows_seen") == pytest.approx(
        [None, None, 3.240370, -0.322829], abs=1e-6
    )


def test_scores_match_python_reference(spark, either_plan):
    assert_rows_equal(
        compute_scores(spark, make_edge_case_series(), spans=[60]),
        plain_python.ewma(make_edge_case_series(), span=60),
    )


def test_state_resets_after_gap_exceeds_idle_timeout(spark, either_plan):
    assert_rows_equal(
        compute_scores(spark, make_edge_case_series(), idle=30 * MINUTE),
        plain_python.ewma(make_edge_case_series(), idle=30 * MINUTE),
    )


@pytest.mark.parametrize("block_rows", ["1000000", "2000"])
def test_long_constant_run_gives_zero_z_score_instead_of_null(spark, block_rows):
    with settings(spark, {MAX_BLOCK_ROWS_CONF_KEY: block_rows}):
        last_row = collect_rows(
            compute_scores(spark, make_series([5.0] + [0.1] * 12_000), tail=1)
        )[0]
    assert (last_row["rows_seen"], last_row["ewma_mean"], last_row["z"]) == (
        12_001,
        0.1,
        0.0,
    )
    assert 0 < last_row["ewma_std"] < 1e-100


@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0.0, 1.0, 2.5, 1e5]), st.integers(0, 12)),
        min_size=2,
        max_size=40,
    ),
    st.integers(1, 39),
    st.sampled_from([2, 20, 60]),
)
def test_advancing_by_block_summary_matches_sequential_run(rows, split_index, span):
    values = np.array([value for value, _ in rows])
    times = np.cumsum([gap for _, gap in rows])
    recurrence = EwmaRecurrence(span, idle_micros=10)
    split_index = min(split_index, len(rows) - 1)

    def run_block(block: slice) -> tuple[EwmaState, float]:
        residual, variance, rows_seen = recurrence.run(
            values[block], times[block], np.array([0])
        )
        return (
            EwmaState(
                times[block][-1],
                values[block][-1],
                residual[-1],
                variance[-1],
                rows_seen[-1],
            ),
            residual.sum(),
        )

    local_state, residual_sum = run_block(slice(split_index, None))
    summary = BlockSummary(
        len(rows) - split_index, times[split_index], values[split_index], residual_sum
    )
    merged_state = recurrence.advance(
        run_block(slice(split_index))[0], summary, local_state
    )
    assert tuple(merged_state) == pytest.approx(
        tuple(run_block(slice(None))[0]), rel=1e-9, abs=1e-9
    )


def test_default_threshold_is_unreachable_and_warns(spark):
    events_df = make_df(spark, SILVER, make_series([1, 2] * 20 + [4000]))
    with pytest.warns(UserWarning, match="at most 3.24"):
        assert EwmaDetector().backfill(events_df).isEmpty()
    assert column(EwmaDetector(threshold=3.2).backfill(events_df), "score", "event_ts")[
        -1
    ] <= math.sqrt(10.5)


def test_detection_checks_only_tail_of_series_with_minimum_length(
    spark, store, either_plan
):
    baseline_values = [10, 11] * 10
    events = [
        *make_series([*baseline_values, *baseline_values[:8], 90], "29 rows"),
        *make_series([*baseline_values, *baseline_values[:9], 90], "30 rows"),
        *make_series(
            [*baseline_values * 4, 1, *baseline_values[:19]], "20th from the end"
        ),
        *make_series([*baseline_values * 4, 90, *baseline_values], "21st from the end"),
        *make_series([*baseline_values * 2, 90], "cooling down"),
    ]
    store[SILVER].append(make_df(spark, SILVER, events))
    store[ALERTS].append(
        make_df(
            spark, ALERTS, [make_alert("stored", 0, method="IFOR", key="cooling down")]
        )
    )

    new_alerts = collect_rows(detect_with_ewma(store, ts_at(200)))
    assert {row["key"]: row["anomaly_type"] for row in new_alerts} == {
        "30 rows": "spike",
        "20th from the end": "drop",
    }
    assert json.loads(new_alerts[0]["details_json"]).keys() == {
        "method",
        "z_threshold",
        "span",
        "std",
    }
    assert new_alerts[0]["severity_score"] is None
    assert detect_with_ewma(store, ts_at(200)).isEmpty()


def test_backfill_is_idempotent(spark, tiny):
    store = create_scratch_store(spark, tiny, SILVER)
    assert not backfill_ewma(store).isEmpty()
    assert backfill_ewma(store).isEmpty()


def test_interrupted_catch_up_resumes_with_same_result(spark, small):
    store = create_scratch_store(spark, small, SILVER, ALERTS)
    stopped_at = AS_OF - 10 * MINUTE
    assert not catch_up_ewma(store, stopped_at, stopped_at + 250 * SECOND).isEmpty()
    catch_up_ewma(store, stopped_at, AS_OF)
    expected = run_sql(small, detection_sql.BACKFILLED_ALERTS)
    assert_rows_equal(store[ALERTS].added().select(*expected.column_names), expected)


@given(
    st.lists(st.tuples(st.integers(-20, 60), st.integers(-2, 9))), st.integers(1, 40)
)
def test_tick_row_batches_are_ordered_and_never_split_a_tick(spans, batch_size):
    first_ticks, extents = np.array(spans, int).reshape(-1, 2).T
    batches = list(
        iter_tick_row_batches(first_ticks, first_ticks + extents, batch_size)
    )
    expected = sorted(
        (start + step, row)
        for row, (start, extent) in enumerate(spans)
        for step in range(extent + 1)
    )
    assert [pair for ticks, rows in batches for pair in zip(ticks, rows)] == expected
    assert all(len(ticks) for ticks, _ in batches)
    assert sum(len(set(ticks)) for ticks, _ in batches) == len(
        {tick for tick, _ in expected}
    )
