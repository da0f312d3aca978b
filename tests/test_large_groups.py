"""Tests for the operators that mitigate data skew by spreading a hot key across tasks."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulselake.functions.times import SECOND
from pulselake.operators.blocks import (
    MAX_BLOCK_ROWS_CONF_KEY,
    split_series,
    with_positions,
)
from pulselake.operators.percentiles import compute_exact_percentiles
from pulselake.operators.ticks import Ticks, sum_per_tick
from tests.support import (
    BASE_TS,
    assert_rows_equal,
    ts_at,
    column,
    make_df,
    collect_rows,
    settings,
)


def make_skewed_events_df(spark, num_rows: int):
    """Build skewed events: a third belong to one hot series, and half of those share a timestamp."""
    return spark.range(num_rows).selectExpr(
        "md5(string(id)) AS event_id",
        "'stock' AS source",
        "if(id % 3 = 0, 'HOT', string(id % 500)) AS key",
        "timestamp_seconds(if(id % 2 = 0, 1000, id)) AS event_ts",
        "double(id % 17) AS value",
    )


def test_hot_series_is_split_into_ordered_blocks_of_bounded_size(spark):
    with settings(spark, {MAX_BLOCK_ROWS_CONF_KEY: "2000"}):
        series = split_series(make_skewed_events_df(spark, 90_000))
    sort_key = F.struct("event_ts", "event_id")
    blocks_df = series.rows.groupBy("key", "block", "block_count").agg(
        F.count("*").alias("size"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    hot_blocks = blocks_df.filter("key = 'HOT'").orderBy("block").collect()
    assert blocks_df.agg(F.sum("size")).first()[0] == 90_000
    assert blocks_df.agg(F.max("size")).first()[0] <= 2000
    assert [row.block for row in hot_blocks] == list(range(hot_blocks[0].block_count))
    assert all(earlier.last < later.first for earlier, later in pairwise(hot_blocks))


def test_blocks_are_unchanged_when_split_points_exceed_broadcast_limit(
    spark, as_if_huge, monkeypatch
):
    broadcast_series = split_series(make_skewed_events_df(spark, 15_000))
    monkeypatch.setattr("pulselake.operators.blocks._MAX_CUTS", 100)
    assert broadcast_series.cut_count > 700
    assert_rows_equal(
        split_series(make_skewed_events_df(spark, 15_000)).rows, broadcast_series.rows
    )


def test_blocks_are_unchanged_when_sample_exceeds_single_task_limit(
    spark, as_if_huge, monkeypatch
):
    single_task_series = split_series(make_skewed_events_df(spark, 15_000))
    monkeypatch.setattr("pulselake.operators.blocks._MAX_RANKED_ROWS", 100)
    assert_rows_equal(
        split_series(make_skewed_events_df(spark, 15_000)).rows, single_task_series.rows
    )


def test_hot_series_is_spread_across_partitions(spark):
    with settings(spark, {MAX_BLOCK_ROWS_CONF_KEY: "2000"}):
        series = split_series(make_skewed_events_df(spark, 90_000)).shuffled()
    max_partition_rows = (
        series.rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert (
        max_partition_rows < 1.6 * 90_000 / spark.sparkContext.defaultParallelism + 2000
    )


def test_blocks_are_independent_of_input_partitioning(spark, as_if_huge):
    events_df = make_skewed_events_df(spark, 3000)
    assert_rows_equal(
        split_series(events_df).rows, split_series(events_df.repartition(5)).rows
    )


def test_positions_are_contiguous_across_blocks(spark, either_plan):
    series = split_series(make_skewed_events_df(spark, 3000))
    hot_rows = collect_rows(
        with_positions(series, series.shuffled().rows)
        .filter("key = 'HOT'")
        .orderBy("event_ts", "event_id")
    )
    assert [(row["position"], row["group_rows"]) for row in hot_rows] == [
        (position, 1000) for position in range(1000)
    ]


def test_short_series_are_not_split(spark):
    assert not split_series(make_skewed_events_df(spark, 3000)).is_cut


def test_percentiles_are_exact_for_any_distribution(spark, either_plan):
    rng = np.random.default_rng(3)
    groups = {
        "one": [4.0],
        "two": [-1.0, 1.0],
        "equal": [0.1] * 300,
        "ties": [0.0] * 200 + [-0.0] * 10 + [7.0] * 11,
        "narrow": 1 + rng.random(500) * 1e-12,
        "heavy": rng.standard_cauchy(500) * 1e6,
        "extremes": [5e-324, -5e-324, 1e300, -1e300, 0.0, 1.0],
        None: rng.normal(size=101),
    }
    rows = [
        {"name": name, "x": float(x)} for name, values in groups.items() for x in values
    ] + [{"name": "one"}]
    fractions = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    results = collect_rows(
        compute_exact_percentiles(
            make_df(spark, "name string, x double", rows),
            ["name"],
            F.col("x"),
            fractions,
        )
    )
    assert {row["name"]: row["value_count"] for row in results} == {
        name: len(values) for name, values in groups.items()
    }
    for row in results:
        expected = np.quantile(groups[row["name"]], list(fractions.values()))
        assert [row[name] for name in fractions] == pytest.approx(
            expected, rel=1e-15, abs=1e-323
        )


def test_per_tick_sums_and_percentiles_match_exploded_rows(spark, either_plan):
    rng = random.Random(5)
    start_ticks = [
        rng.choice([rng.randrange(-5, 20), rng.randrange(60, 70)]) for _ in range(300)
    ]
    rows = [
        {
            "name": rng.choice("ab"),
            "first_tick": n,
            "last_tick": n + rng.randrange(9),
            "x": rng.randrange(40),
        }
        for n in start_ticks
    ]
    spans_df = make_df(
        spark, "name string, first_tick bigint, last_tick bigint, x bigint", rows
    )
    exploded_rows = [
        (row["name"], tick, row["x"])
        for row in rows
        for tick in range(row["first_tick"], row["last_tick"] + 1)
    ]
    values_by_group = {
        group: [x for *key, x in exploded_rows if tuple(key) == group]
        for group in Counter(row[:2] for row in exploded_rows)
    }

    assert_rows_equal(
        sum_per_tick(spans_df, ["name"], ["x"]),
        [
            {"name": name, "tick": tick, "x": sum(xs)}
            for (name, tick), xs in values_by_group.items()
        ],
    )
    assert_rows_equal(
        compute_exact_percentiles(
            spans_df, ["name"], F.col("x"), {"p": 0.95}, per_tick=True
        ).drop("value_count"),
        [
            {"name": name, "tick": tick, "p": float(np.quantile(xs, 0.95))}
            for (name, tick), xs in values_by_group.items()
        ],
    )


def test_at_or_before_and_at_or_after_include_tick_boundary(spark):
    schedule = Ticks(10 * SECOND, BASE_TS)
    timestamps_df = make_df(
        spark,
        "ts timestamp",
        [{"ts": ts_at(seconds)} for seconds in (-10.000001, -1, 0, 0.000001, 10)],
    )
    ticks_df = timestamps_df.withColumns(
        {"before": schedule.at_or_before("ts"), "after": schedule.at_or_after("ts")}
    )
    assert column(ticks_df, "before", "ts") == [-2, -1, 0, 0, 1]
    assert column(ticks_df, "after", "ts") == [-1, 0, 0, 1, 1]
