"""Replay a recorded topic through the live platform to reproduce an incident or test a configuration change."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import SECOND
from pulselake.plans.platform import PERIODIC_JOBS
from pulselake.sources.schemas import SILVER
from pulselake.sources.store import Store
from pulselake.streaming.services import TRIGGER_INTERVALS, Services


def replay_live(
    records_df: DataFrame,
    store: Store,
    timestamps: Sequence[datetime],
    slowest_pace: timedelta = 4 * SECOND,
) -> None:
    """Run all ten services on an empty topic, publishing records as a simulated clock steps through `timestamps`.

    For each timestamp after the first, the records up to it are published, and the clock advances once they are
    ingested. The last timestamp publishes all remaining records. Silver is restarted after each publish, while the
    other services keep running. A job runs only when the clock or its input has changed, so the number of runs does
    not grow with how long they take.
    """

    def clock() -> datetime | None:
        # Once silver contains the new records, a run as of the previous timestamp would see future data.
        return now if store[SILVER].writes() == silver_writes else None

    topic, now, silver_writes = (
        store.topic("replayed"),
        timestamps[0],
        store[SILVER].writes(),
    )
    intervals = {
        name: min(default_interval, slowest_pace)
        for name, default_interval in TRIGGER_INTERVALS.items()
    }
    with Services(
        topic, store, clock=clock, pace=intervals, skip_repeats=True
    ) as services:
        services.start(*TRIGGER_INTERVALS)
        for step, timestamp in enumerate(timestamps[1:]):
            is_due = (
                F.lit(True)
                if timestamp == timestamps[-1]
                else F.col("kafka_ts") <= timestamp
            )
            topic.folder.publish(
                f"records-{step}", records_df.filter(is_due).write.parquet
            )
            records_df = records_df.filter(~is_due)
            services.restart("silver")
            services.catch_up("bronze", "silver")
            now, silver_writes = timestamp, store[SILVER].writes()
            services.catch_up(*PERIODIC_JOBS)
        services.catch_up("reconciliation")
