"""Refresh the data for every dashboard panel using a single as-of timestamp."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from pulselake.functions.times import HOUR, MINUTE
from pulselake.operators import reports
from pulselake.queries import dashboard, quality, reconciliation
from pulselake.session import run_concurrently
from pulselake.sources.csv_files import read_csv, write_csv
from pulselake.sources.folders import Folder
from pulselake.sources.schemas import EVALUATIONS
from pulselake.sources.store import Store


@dataclass(frozen=True)
class PanelSettings:
    """User-configurable dashboard settings. Set a filter to None to disable it."""

    symbol: str = dashboard.SYMBOL
    topic: str = dashboard.TOPIC
    min_score: float = 3.5
    row_limit: int = 100
    source: str | None = None
    method: str | None = None
    status: str | None = None
    tag: str | None = None
    gold_lookback: timedelta = 15 * MINUTE
    alert_lookback: timedelta = HOUR
    evaluation_lookback: timedelta = 2 * HOUR
    comparison_lookback: timedelta = 6 * HOUR
    metrics_lookback: timedelta = 30 * MINUTE


def refresh_panels(
    store: Store, as_of: datetime, settings: PanelSettings = PanelSettings()
) -> dict[str, DataFrame]:
    """Write each panel to its own folder under `dashboard`, overwriting the previous refresh. No table is modified.

    The two downloadable panels are written as CSV and the rest as Parquet. Returns the written panels, keyed by name.
    """
    panels = _build_panels(store, as_of, settings)
    write_tasks = (
        partial(_write, df, store.dashboard / name) for name, df in panels.items()
    )
    return dict(zip(panels, run_concurrently(store.spark, write_tasks)))


def _build_panels(
    store: Store, as_of: datetime, settings: PanelSettings
) -> dict[str, DataFrame]:
    alert_window_args = as_of, settings.alert_lookback
    args_by_query = {
        dashboard.overview_kpis: (as_of,),
        dashboard.gold_latest_minutes: (as_of, settings.gold_lookback),
        dashboard.stock_series_hour: (as_of, settings.symbol),
        dashboard.social_series_hour: (as_of, settings.topic),
        quality.dq_source_health: (),
        quality.dq_open_issues: (),
        quality.dq_latest_scored: (),
        quality.dq_recent_history: (),
        dashboard.alert_feed: (
            settings.min_score,
            settings.row_limit,
            settings.source,
            settings.method,
        ),
        dashboard.alert_explanations: (),
        dashboard.alert_severities: (),
        dashboard.alert_rate_by_method: alert_window_args,
        dashboard.alert_rate_by_source: alert_window_args,
        dashboard.alert_rate_pivot: alert_window_args,
        dashboard.alert_counts_by_type: alert_window_args,
        dashboard.evaluation_latest: (),
        dashboard.evaluation_method_pivot: (),
        dashboard.metrics_recent: (as_of, settings.metrics_lookback),
        dashboard.dead_letters_recent: (),
    }
    evaluations_df = store[EVALUATIONS].read(as_of - settings.evaluation_lookback)
    comparison_df = reconciliation.comparison_filtered(
        store.spark,
        store,
        as_of,
        settings.comparison_lookback,
        settings.source,
        settings.status,
        settings.tag,
        as_stored=True,
    )
    return {
        **{
            query.__name__: query(store.spark, store, *args)
            for query, args in args_by_query.items()
        },
        "evaluation_history_csv": reports.get_latest_rows(
            evaluations_df, "created_ts", dashboard.HISTORY_ROWS
        ).drop("row_no"),
        "comparison_status_summary": reports.count_by(comparison_df, "status"),
        "comparison_details_csv": reports.get_latest_minutes(
            comparison_df, reconciliation.MAX_DETAIL_ROWS
        ).drop("row_no"),
        "comparison_root_causes": reports.get_distinct_root_causes(
            reports.get_latest_minutes(comparison_df, reconciliation.MAX_DETAIL_ROWS)
        ),
    }


def _write(rows: DataFrame, panel: Folder) -> DataFrame:
    if panel.name.endswith("_csv"):
        return read_csv(write_csv(rows, panel, discard_own=True), rows.schema)
    return panel.spark.read.schema(rows.schema).parquet(
        panel.rewrite(rows.write.parquet, discard_own=True).path
    )
