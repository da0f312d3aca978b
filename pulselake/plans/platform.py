"""End-to-end batch run of the platform, from the raw topic to the exports."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.detectors import EWMA_METHOD, FOREST_METHOD
from pulselake.operators.keyed import union_all
from pulselake.plans.aggregates import recompute_batch, refresh_gold
from pulselake.plans.detection import detect_with_ewma, detect_with_forest
from pulselake.plans.exports import export_results
from pulselake.plans.monitoring import check_quality, evaluate_detectors, sample_health
from pulselake.plans.reconciliation import reconcile_tables
from pulselake.session import run_concurrently
from pulselake.sources import schemas
from pulselake.sources.store import Store
from pulselake.sources.topics import Topic
from pulselake.streaming.ingest import start_bronze, start_silver
from pulselake.streaming.runner import finish

# Each job is called with (store, as_of).
PERIODIC_JOBS = {
    "gold": refresh_gold,
    "batch": recompute_batch,
    "quality": check_quality,
    "ewma": detect_with_ewma,
    "forest": detect_with_forest,
    "evaluation": evaluate_detectors,
    "reconciliation": reconcile_tables,
    "metrics": sample_health,
}
# Upstream tables whose changes can make a rerun at the same `as_of` write new output. Additional alerts can only
# suppress candidates, and the three monitoring jobs keep the first run per timestamp.
JOB_SOURCE_TABLES = {
    **dict.fromkeys(("gold", "batch", "ewma", "forest"), (schemas.SILVER,)),
    **dict.fromkeys(("quality", "evaluation", "metrics"), ()),
    "reconciliation": (schemas.GOLD, schemas.BATCH, schemas.QUALITY),
}
# Jobs in a step depend only on earlier steps. Isolation forest runs after EWMA so it does not suppress EWMA alerts.
JOB_ORDER = (
    ("gold", "batch", "quality", "ewma"),
    ("forest", "reconciliation"),
    ("evaluation", "metrics"),
)


def run_everything(topic: Topic, output_folder: str, as_of: datetime) -> Store:
    """Ingest all available messages from the topic, run every job once and export the results.

    Every stage is idempotent, so an interrupted run can be resumed by calling this again.
    """
    store = Store.create(topic.spark, output_folder)
    finish(start_bronze(topic, store), start_silver(topic, store))
    for job_names in JOB_ORDER:
        run_concurrently(
            store.spark,
            (partial(PERIODIC_JOBS[name], store, as_of) for name in job_names),
        )
    export_results(store)
    return store


def count_rows_by_stage(store: Store) -> DataFrame:
    """Count the stored rows for each pipeline stage, grouped by a stage-specific label such as source or status."""
    alerts = store[schemas.ALERTS].read()
    forest_series = (
        alerts.filter(F.col("method") == FOREST_METHOD)
        .select("source", "key")
        .distinct()
    )
    stages = {
        "bronze": (store[schemas.BRONZE].read(), F.lit("all")),
        "silver": (store[schemas.SILVER].read(), F.col("source")),
        "dead_letters": (store[schemas.DEAD_LETTERS].read(), F.col("error_message")),
        "gold": (store[schemas.GOLD].read(), F.col("source")),
        "batch": (store[schemas.BATCH].read(), F.col("source")),
        "dq": (store[schemas.QUALITY].read(), F.col("status")),
        "ewma_alerts": (alerts.filter(F.col("method") == EWMA_METHOD), F.col("source")),
        "forest_series": (forest_series, F.col("source")),
        "evaluation": (store[schemas.EVALUATIONS].read(), F.col("source")),
        "comparison": (store[schemas.COMPARISON].read(), F.col("status")),
        "metrics": (store[schemas.METRICS].read(), F.col("metric_name")),
    }
    labelled_dfs = (
        df.select(F.lit(stage).alias("stage"), label.alias("label"))
        for stage, (df, label) in stages.items()
    )
    return (
        union_all(labelled_dfs)
        .groupBy("stage", "label")
        .agg(F.count("*").alias("row_count"))
    )
