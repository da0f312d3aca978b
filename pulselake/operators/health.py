"""Views over the history of data quality check results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import MINUTE, floor_timestamp
from pulselake.operators.keyed import last_per_key, top_n_rows
from pulselake.operators.quality import (
    DUPLICATES_CHECK,
    LATENESS_CHECK,
    STATUS_SCORES,
    mean_check_score,
)

WRITE_ORDER = ("created_ts", "id")

_CHECK_KEY = ("source", "check_name")
_OUTCOME_COLUMNS = ("status", "total_rows", "failed_rows")
_STATUS_COUNT_COLUMNS = {f"{status.lower()}_checks": status for status in STATUS_SCORES}


def get_latest_results(results: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest result for each source and check."""
    return last_per_key(
        results.select(*_CHECK_KEY, *columns, *WRITE_ORDER), _CHECK_KEY, WRITE_ORDER
    ).drop("id")


def score_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest results with a score of 1 for PASS, 0.5 for WARN and 0 for any other status."""
    status = F.col("status")
    score = F.when(status == "PASS", 1.0).when(status == "WARN", 0.5).otherwise(0.0)
    return get_latest_results(results, *_OUTCOME_COLUMNS, "details_json").withColumn(
        "score", score
    )


def compute_source_health(results: DataFrame) -> DataFrame:
    """Aggregate each source's latest results into a health score from 0 to 100."""
    sums = (
        F.sum(indicator).alias(name)
        for name, indicator in _status_indicators(F.col("status")).items()
    )
    status_counts = (
        get_latest_results(results, "status")
        .groupBy("source")
        .agg(*sums, F.max("created_ts").alias("last_run_ts"))
    )
    return status_counts.select("source", *_health_columns(), "last_run_ts")


def compute_health_timeline(results: DataFrame) -> DataFrame:
    """Compute each source's health score as of the end of every minute in which it was checked.

    Results are first deduplicated to the latest per check and minute, so the window functions scale with the number
    of minutes rather than the number of results.
    """
    bucketed = results.select(
        *_CHECK_KEY,
        floor_timestamp("created_ts", MINUTE).alias("minute_bucket"),
        "status",
        *WRITE_ORDER,
    )
    latest_per_minute = last_per_key(
        bucketed, [*_CHECK_KEY, "minute_bucket"], WRITE_ORDER
    )
    transitions = latest_per_minute.withColumn(
        "previous",
        F.lag("status").over(Window.partitionBy(*_CHECK_KEY).orderBy("minute_bucket")),
    )
    current = _status_indicators(F.col("status"))
    previous = _status_indicators(F.col("previous"))
    deltas = transitions.groupBy("source", "minute_bucket").agg(
        *(F.sum(current[n] - previous[n]).alias(n) for n in current)
    )
    cumulative_window = Window.partitionBy("source").orderBy("minute_bucket")
    status_counts = deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in current}
    )
    return status_counts.select("source", "minute_bucket", *_health_columns())


def pivot_latest_statuses(results: DataFrame) -> DataFrame:
    """Pivot the latest lateness and duplicate check statuses into one row per source."""
    checks = {
        "dq_late_status": LATENESS_CHECK.name,
        "dq_dup_status": DUPLICATES_CHECK.name,
    }
    latest_statuses = (
        F.max_by(
            "status", F.when(F.col("check_name") == check, F.struct(*WRITE_ORDER))
        ).alias(name)
        for name, check in checks.items()
    )
    check_results = results.filter(F.col("check_name").isin(*checks.values()))
    return check_results.groupBy("source").agg(
        *latest_statuses, F.max("created_ts").alias("dq_last_ts")
    )


def get_open_issues(results: DataFrame, limit: int = 50) -> DataFrame:
    """Return the checks whose latest status is WARN or FAIL, most recent first."""
    issues = get_latest_results(results, *_OUTCOME_COLUMNS).filter(
        F.col("status").isin("WARN", "FAIL")
    )
    return top_n_rows(issues, [F.desc("created_ts"), *_CHECK_KEY], limit)


def get_recent_results(results: DataFrame, limit: int = 100) -> DataFrame:
    return top_n_rows(
        results.select("id", *_CHECK_KEY, *_OUTCOME_COLUMNS, "created_ts"),
        [*map(F.desc, WRITE_ORDER)],
        limit,
    )


def _status_indicators(status: Column) -> dict[str, Column]:
    """Return a 0/1 indicator for each count column. A null status means there is no result."""
    conditions = {
        "checks": status.isNotNull(),
        **{
            name: status.eqNullSafe(value)
            for name, value in _STATUS_COUNT_COLUMNS.items()
        },
    }
    return {name: condition.cast("int") for name, condition in conditions.items()}


def _health_columns() -> list[Column]:
    score = (
        F.round(mean_check_score(F.col("checks")))
        .cast("int")
        .alias("health_score_0_100")
    )
    return [score, *(F.col(name).cast("int") for name in _STATUS_COUNT_COLUMNS)]
