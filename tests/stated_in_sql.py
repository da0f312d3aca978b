"""Map each query function that can be expressed in plain SQL to its reference SQL."""

from pulselake.queries import (
    aggregates,
    aggregates_sql,
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    platform,
    platform_sql,
    quality,
    quality_sql,
    reconciliation,
    reconciliation_sql,
)

SQL_BY_FUNCTION = {
    ingest.message_validation: ingest_sql.VALIDATION_RESULTS,
    ingest.normalize_event_attributes: ingest_sql.TYPED_EVENTS,
    ingest.dead_letter_capture: ingest_sql.DEAD_LETTERS,
    ingest.dead_letter_republish: ingest_sql.REJECTED_PAYLOADS,
    ingest.bronze_ingest_stream: ingest_sql.ARCHIVED_MESSAGES,
    ingest.silver_ingest_stream: ingest_sql.NEW_SILVER_EVENTS,
    ingest.stream_ingest_progress: ingest_sql.PARTITION_COUNTERS,
    ingest.silver_merge_from_bronze: ingest_sql.SILVER_WITH_ARCHIVE,
    ingest.stream_dedup_first_wins: ingest_sql.FIRST_ARRIVALS,
    aggregates.gold_minute_upsert: aggregates_sql.REFRESHED_GOLD,
    aggregates.batch_recompute_upsert: aggregates_sql.RECOMPUTED_BATCH,
    aggregates.minute_aggregates_rebuild: aggregates_sql.ALL_MINUTE_AGGREGATES,
    aggregates.stream_gold_minutes: aggregates_sql.MINUTE_AGGREGATES_WITHIN_LOOKBACK,
    aggregates.stream_topic_to_gold: aggregates_sql.MINUTE_AGGREGATES_FROM_TOPIC,
    aggregates.throughput_latency_windows: aggregates_sql.THROUGHPUT_AND_LATENCY,
    aggregates.late_event_tiers: aggregates_sql.LATENESS_TIERS,
    quality.dq_run: quality_sql.CURRENT_CHECKS,
    quality.dq_replay_history: quality_sql.REPLAYED_CHECKS,
    quality.dq_bronze_audit: quality_sql.ARCHIVE_CHECKS,
    quality.stream_dq_windows: quality_sql.SLIDING_CHECKS,
    quality.dq_lateness_by_series: quality_sql.LATENESS_BY_SERIES,
    quality.dq_latest_scored: quality_sql.LATEST_SCORED,
    quality.dq_source_health: quality_sql.SOURCE_HEALTH,
    quality.dq_health_timeline: quality_sql.HEALTH_TIMELINE,
    quality.dq_status_pivot: quality_sql.STATUS_PIVOT,
    quality.dq_open_issues: quality_sql.OPEN_ISSUES,
    quality.dq_recent_history: quality_sql.RECENT_RESULTS,
    evaluation.evaluation_run: evaluation_sql.CURRENT_EVALUATION,
    evaluation.evaluation_replay_history: evaluation_sql.REPLAYED_EVALUATIONS,
    evaluation.stream_evaluation_windows: evaluation_sql.SLIDING_ACCURACY,
    evaluation.ground_truth_labels: evaluation_sql.LABELLED_EVENTS,
    evaluation.detection_outcomes: evaluation_sql.ALERT_OUTCOMES,
    evaluation.evaluation_by_series: evaluation_sql.ACCURACY_BY_SERIES,
    evaluation.ewma_parameter_sweep: evaluation_sql.ACCURACY_PER_SETTING,
    evaluation.ewma_threshold_tuning: evaluation_sql.BEST_THRESHOLDS,
    reconciliation.aggregate_differences: reconciliation_sql.DIFFERENCES,
    reconciliation.reconcile_stream_batch: reconciliation_sql.COMPARISON,
    reconciliation.reconcile_rerun_upsert: reconciliation_sql.COMPARISON_AFTER_TWO_RUNS,
    reconciliation.refresh_and_reconcile: reconciliation_sql.COMPARISON_AFTER_REFRESH,
    reconciliation.late_data_reconciliation: reconciliation_sql.LATE_EVENT_IMPACT,
    reconciliation.comparison_filtered: reconciliation_sql.LATE_SOCIAL_FAILURES,
    reconciliation.comparison_status_summary: reconciliation_sql.STATUS_COUNTS,
    reconciliation.comparison_details_csv: reconciliation_sql.LATEST_COMPARISONS,
    reconciliation.comparison_root_causes: reconciliation_sql.LATEST_ROOT_CAUSES,
    reconciliation.comparison_history_report: reconciliation_sql.STATUS_COUNTS_BY_HOUR,
    dashboard.overview_kpis: dashboard_sql.HEADLINE_COUNTS,
    dashboard.gold_latest_minutes: dashboard_sql.LATEST_MINUTES,
    dashboard.stock_series_hour: dashboard_sql.SYMBOL_LAST_HOUR,
    dashboard.social_series_hour: dashboard_sql.TOPIC_LAST_HOUR,
    dashboard.alerts_filtered: dashboard_sql.SOCIAL_FOREST_ALERTS,
    dashboard.alert_feed: dashboard_sql.LATEST_HIGH_SCORE_ALERTS,
    dashboard.alert_severities: dashboard_sql.LATEST_SEVERITIES,
    dashboard.alert_explanations: dashboard_sql.ALERT_REASONS,
    dashboard.alert_rate_total: dashboard_sql.ALERTS_PER_MINUTE,
    dashboard.alert_rate_by_method: dashboard_sql.ALERTS_PER_METHOD,
    dashboard.alert_rate_by_source: dashboard_sql.ALERTS_PER_SOURCE,
    dashboard.alert_rate_pivot: dashboard_sql.ALERT_METHOD_PIVOT,
    dashboard.alert_rate_source_pivot: dashboard_sql.ALERT_SOURCE_PIVOT,
    dashboard.alert_counts_by_type: dashboard_sql.ALERTS_PER_TYPE,
    dashboard.metrics_recent: dashboard_sql.LATEST_SAMPLES,
    dashboard.dead_letters_recent: dashboard_sql.LATEST_DEAD_LETTERS,
    dashboard.evaluation_latest: dashboard_sql.LATEST_EVALUATIONS,
    dashboard.evaluation_method_pivot: dashboard_sql.EVALUATION_METHOD_PIVOT,
    dashboard.evaluation_history_csv: dashboard_sql.RECENT_EVALUATIONS,
    dashboard.sql_with_named_parameters: dashboard_sql.TOPIC_ACTIVITY,
    platform.health_metrics_run: platform_sql.CURRENT_VOLUMES,
    platform.stream_health_metrics: platform_sql.SAMPLED_VOLUMES,
    platform.export_results_csv: platform_sql.EXPORTED_RECORDS,
}
