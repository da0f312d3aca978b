"""Data quality checks. Events are aggregated into six counts per group, which `grade` converts to check results."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.feeds import create_sources_df, filter_known_sources, map_by_source
from pulselake.functions.json_fields import build_json_object, deterministic_id
from pulselake.functions.times import (
    MINUTE,
    arrived_within,
    arrival_delay_seconds,
    floor_timestamp,
)
from pulselake.operators.keyed import (
    broadcast_if_small,
    join_on_equal_or_null,
    union_all,
)
from pulselake.operators.latency import ON_TIME_THRESHOLD
from pulselake.operators.percentiles import compute_exact_percentiles
from pulselake.operators.ticks import (
    SPAN_COLUMNS,
    Ticks,
    to_disjoint_spans,
    sum_per_tick,
)

CHECK_WINDOW = 5 * MINUTE
MAX_KEYS = 200
REQUIRED_COLUMNS = ("event_id", "event_ts", "key", "value")
STATUS_SCORES = {"PASS": 100, "WARN": 50, "FAIL": 0}
RESULT_COLUMNS = (
    "source",
    "check_name",
    "status",
    "total_rows",
    "failed_rows",
    "measure",
)


@dataclass(frozen=True)
class RateCheck:
    """A check on the fraction of rows that violate a rule. The `warn` and `fail` thresholds are inclusive."""

    name: str
    counter: str
    warn: float
    fail: float

    def status(self, rate: Column) -> Column:
        return (
            F.when(rate >= self.fail, "FAIL")
            .when(rate >= self.warn, "WARN")
            .otherwise("PASS")
        )


COMPLETENESS_CHECK = RateCheck(
    "required_fields_not_null", "incomplete_rows", warn=0.01, fail=0.05
)
DUPLICATES_CHECK = RateCheck(
    "duplicate_event_id_rate", "duplicate_rows", warn=0.005, fail=0.02
)
LATENESS_CHECK = RateCheck(
    "late_events_over_30s_rate", "late_rows", warn=0.02, fail=0.10
)
VALUE_RANGE_CHECK = RateCheck(
    "{feed.source}_{feed.value_field}_range", "out_of_range_rows", warn=0.001, fail=0.01
)
RATE_CHECKS = (COMPLETENESS_CHECK, DUPLICATES_CHECK, LATENESS_CHECK, VALUE_RANGE_CHECK)
KEY_COUNT_CHECK_NAME = "unique_key_count_sanity"
SUMMARY_CHECK_NAME = "dq_overall_summary"
PRESENCE_CHECK_NAME = "data_presence_last_5m"

_COUNT_COLUMNS = (
    "total_rows",
    *(check.counter for check in RATE_CHECKS),
    "unique_keys",
)


def count_violations(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows, violations and distinct keys for each non-empty group. `keys` must include `source`."""
    return events_df.groupBy(*keys).agg(
        *_row_count_aggregates(),
        (
            F.count("*")
            - F.count_distinct("event_id")
            - F.max(F.isnull("event_id").cast("int"))
        ).alias("duplicate_rows"),
        F.count_distinct("key").alias("unique_keys"),
    )


def count_violations_per_tick(
    spans_df: DataFrame, also: DataFrame | None = None
) -> DataFrame:
    """Compute the `count_violations` counts per source and tick for events with span columns.

    Ticks covered by the spans in `also` get a row even if they have no events. Distinct counts are exact: a key is
    counted once for each tick it occurs in, and an event ID is a duplicate wherever its spans overlap.
    """
    row_counts_df = spans_df.groupBy("source", *SPAN_COLUMNS).agg(
        *_row_count_aggregates()
    )
    unique_keys_df = to_disjoint_spans(spans_df, ["key", "source"]).select(
        "source", *SPAN_COLUMNS, F.lit(1).alias("unique_keys")
    )
    overlaps_df = to_disjoint_spans(
        _find_duplicate_candidates(spans_df), ["event_id", "source"]
    )
    duplicates_df = overlaps_df.select(
        "source", *SPAN_COLUMNS, (F.col("spans") - 1).alias("duplicate_rows")
    )
    count_dfs = (
        [row_counts_df, unique_keys_df, duplicates_df]
        if also is None
        else [row_counts_df, unique_keys_df, duplicates_df, also]
    )
    return sum_per_tick(union_all(count_dfs), ["source"], _COUNT_COLUMNS)


def grade(counts_df: DataFrame) -> DataFrame:
    """Expand each row of counts into five check results and a summary, or a single warning if it has no events."""
    statuses = {
        f"{check.counter}_status": check.status(_rate(check)) for check in RATE_CHECKS
    }
    statuses["unique_keys_status"] = key_count_status(F.col("unique_keys"))
    status_counts = {
        f"{status.lower()}_checks": sum(
            (F.col(name) == status).cast("int") for name in statuses
        )
        for status in STATUS_SCORES
    }
    overall_status = (
        F.when(F.col("fail_checks") > 0, "FAIL")
        .when(F.col("warn_checks") > 0, "WARN")
        .otherwise("PASS")
    )

    def build_rate_result(check: RateCheck) -> Column:
        name = map_by_source(lambda feed: check.name.format(feed=feed))
        return _result_struct(
            name, F.col(f"{check.counter}_status"), _rate(check), F.col(check.counter)
        )

    results = F.array(
        *map(build_rate_result, RATE_CHECKS),
        _result_struct(
            KEY_COUNT_CHECK_NAME, F.col("unique_keys_status"), F.col("unique_keys")
        ),
        _result_struct(
            SUMMARY_CHECK_NAME, overall_status, mean_check_score(F.lit(len(statuses)))
        ),
    )
    no_data_results = F.array(_result_struct(PRESENCE_CHECK_NAME, "WARN", None))
    statuses_df = counts_df.withColumns(statuses).withColumns(status_counts)
    return statuses_df.select(
        "*",
        F.inline(F.when(F.col("total_rows") > 0, results).otherwise(no_data_results)),
    )


def run_checks(events_df: DataFrame) -> DataFrame:
    """Run all checks on `events_df` for every known source."""
    events_df = filter_known_sources(events_df)
    counts_df = count_violations(events_df, ["source"]).join(
        _compute_lateness_p95(events_df, ["source"]), "source", "left"
    )
    return grade(
        create_sources_df(events_df.sparkSession)
        .join(counts_df, "source", "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )


def replay_checks(
    events_df: DataFrame, schedule: Ticks, window: timedelta = CHECK_WINDOW
) -> DataFrame:
    """Compute point-in-time `run_checks` results for each `run_ts`, using only the events ingested by then."""
    spans_df = schedule.lookbacks(filter_known_sources(events_df), window)
    counts_df = count_violations_per_tick(
        spans_df, also=schedule.throughout(create_sources_df(events_df.sparkSession))
    )
    lateness_df = _compute_lateness_p95(spans_df, ["source"], per_tick=True)
    return grade(
        counts_df.join(lateness_df, ["source", "tick"], "left").withColumn(
            "run_ts", schedule.time()
        )
    )


def run_checks_per_window(
    events_df: DataFrame, window: timedelta = CHECK_WINDOW
) -> DataFrame:
    """Run all checks per source and event-time window, falling back to `ingest_ts` when `event_ts` is null."""
    window_start = floor_timestamp(F.coalesce("event_ts", "ingest_ts"), window)
    windowed_df = filter_known_sources(events_df).withColumn(
        "window_start", window_start
    )
    return grade(count_violations(windowed_df, ["window_start", "source"]))


def to_stored_results(
    results_df: DataFrame, run_ts: Column, window: timedelta = CHECK_WINDOW
) -> DataFrame:
    """Add the results table's metadata columns: run ID, window bounds, creation time and check metrics as JSON."""
    check_name = F.col("check_name")
    measure = F.col("measure")
    details = (
        F.when(
            check_name == COMPLETENESS_CHECK.name,
            build_json_object(
                missing_rate=measure, required_cols=list(REQUIRED_COLUMNS)
            ),
        )
        .when(
            check_name == DUPLICATES_CHECK.name,
            build_json_object(duplicate_rate=measure),
        )
        .when(
            check_name == LATENESS_CHECK.name,
            build_json_object(
                late_rate=measure,
                threshold_seconds=ON_TIME_THRESHOLD.seconds,
                lateness_p95_seconds=F.col("lateness_p95_seconds"),
            ),
        )
        .when(
            check_name == KEY_COUNT_CHECK_NAME,
            build_json_object(unique_keys=F.col("unique_keys"), warn_if_gt=MAX_KEYS),
        )
        .when(
            check_name == SUMMARY_CHECK_NAME,
            build_json_object(
                overall_score_0_1=measure / 100,
                overall_score_0_100=measure.cast("int"),
                **{
                    status.lower(): F.col(f"{status.lower()}_checks")
                    for status in STATUS_SCORES
                },
                note="Mean score of the run's five checks",
            ),
        )
        .when(
            check_name == PRESENCE_CHECK_NAME,
            build_json_object(message="The source sent no events in this window."),
        )
        .otherwise(
            build_json_object(
                min_allowed=map_by_source(lambda feed: feed.lowest),
                max_allowed=map_by_source(lambda feed: feed.highest),
                bad_rate=measure,
            )
        )
    )
    return results_df.withColumns(
        {
            "run_id": deterministic_id(F.lit("quality"), F.col("source"), run_ts),
            "window_start": run_ts - window,
            "window_end": run_ts,
            "created_ts": run_ts,
            "details_json": details,
        }
    )


def with_measure(stored_df: DataFrame) -> DataFrame:
    """Extract each stored result's primary metric from `details_json` as `measure`."""
    metric_names = (
        "missing_rate",
        "duplicate_rate",
        "late_rate",
        "bad_rate",
        "unique_keys",
        "overall_score_0_100",
    )
    parsed_df = stored_df.withColumn(
        "details",
        F.from_json(
            "details_json", ", ".join(f"{name} double" for name in metric_names)
        ),
    )
    return parsed_df.withColumn(
        "measure", F.coalesce(*(f"details.{name}" for name in metric_names))
    ).drop("details")


def check_lateness_by_series(events_df: DataFrame) -> DataFrame:
    """Run the lateness check per series to identify which series caused a warning."""
    series_cols = ["source", "key"]
    counts_df = events_df.groupBy(*series_cols).agg(
        F.count("*").alias("total_rows"),
        F.count_if(~arrived_within(ON_TIME_THRESHOLD)).alias("late_rows"),
    )
    rates_df = counts_df.withColumns(
        {
            "late_rate": _rate(LATENESS_CHECK),
            "status": LATENESS_CHECK.status(_rate(LATENESS_CHECK)),
        }
    )
    return join_on_equal_or_null(
        rates_df, _compute_lateness_p95(events_df, series_cols), series_cols
    )


def estimate_key_counts(
    events_df: DataFrame, window: timedelta = CHECK_WINDOW
) -> DataFrame:
    """Run the key-count check per source and window using an approximate distinct count from a fixed-size sketch.

    The theta sketch keeps the 2^14 smallest key hashes, so it is exact up to that many keys and has about 1% error beyond.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64("key"), 14))
    counts_df = events_df.groupBy(
        floor_timestamp("event_ts", window).alias("window_start"), "source"
    ).agg(F.count("*").alias("total_rows"), estimate.alias("approx_keys"))
    return counts_df.withColumn("status", key_count_status(F.col("approx_keys")))


def key_count_status(keys: Column) -> Column:
    return F.when(keys > MAX_KEYS, "WARN").otherwise("PASS")


def mean_check_score(check_count: Column) -> Column:
    """Return the mean score (0 to 100) of `check_count` results from the `pass_checks` and `warn_checks` columns."""
    return (
        F.col("pass_checks") * STATUS_SCORES["PASS"]
        + F.col("warn_checks") * STATUS_SCORES["WARN"]
    ) / check_count


def _row_count_aggregates() -> list[Column]:
    value = F.col("value")
    is_incomplete = F.greatest(
        F.isnan(value), *(F.isnull(name) for name in REQUIRED_COLUMNS)
    )
    return [
        F.count("*").alias("total_rows"),
        F.count_if(is_incomplete).alias(COMPLETENESS_CHECK.counter),
        F.count_if(~arrived_within(ON_TIME_THRESHOLD)).alias(LATENESS_CHECK.counter),
        F.count_if(
            ~F.isnan(value) & ~map_by_source(lambda feed: feed.in_range(value))
        ).alias(VALUE_RANGE_CHECK.counter),
    ]


def _find_duplicate_candidates(events_df: DataFrame) -> DataFrame:
    """Return events whose ID hash occurs more than once. Duplicates are rare, so this avoids shuffling most rows."""
    hashed_df = events_df.withColumn("id_hash", F.xxhash64("event_id"))
    duplicate_hashes_df = (
        hashed_df.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    return hashed_df.join(
        broadcast_if_small(duplicate_hashes_df), "id_hash", "left_semi"
    )


def _compute_lateness_p95(
    events_df: DataFrame, keys: Sequence[str], per_tick: bool = False
) -> DataFrame:
    percentiles_df = compute_exact_percentiles(
        events_df,
        keys,
        arrival_delay_seconds(),
        {"lateness_p95_seconds": 0.95},
        per_tick,
    )
    return percentiles_df.drop("value_count")


def _rate(check: RateCheck) -> Column:
    return F.try_divide(check.counter, "total_rows")


def _result_struct(
    name: str | Column,
    status: str | Column,
    measure: Column | None,
    failed_rows: Column | int = 0,
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(status).alias("status"),
        F.lit(failed_rows).cast("bigint").alias("failed_rows"),
        F.lit(measure).cast("double").alias("measure"),
    )
