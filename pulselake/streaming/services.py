"""Run the live platform as ten concurrent services in one Spark session."""

import logging
import time
from collections.abc import Callable, Collection, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import SECOND, utc_now
from pulselake.plans.platform import JOB_ORDER, PERIODIC_JOBS, JOB_SOURCE_TABLES
from pulselake.sources.store import Store
from pulselake.sources.topics import Topic
from pulselake.streaming.ingest import start_bronze, start_silver
from pulselake.streaming.runner import start_periodic_job

log = logging.getLogger(__name__)

# How often each service runs.
TRIGGER_INTERVALS = {
    "bronze": 2 * SECOND,
    "silver": 2 * SECOND,
    "gold": 10 * SECOND,
    "batch": 60 * SECOND,
    "quality": 15 * SECOND,
    "ewma": 10 * SECOND,
    "forest": 15 * SECOND,
    "evaluation": 30 * SECOND,
    "reconciliation": 30 * SECOND,
    "metrics": 15 * SECOND,
}
_POLL_SECONDS = 0.05


class Services:
    """Manage one streaming query per service. Services share only the store, so each can restart independently.

    For a `clock` that can pause, `skip_repeats` skips a run whose as-of time and input match the job's previous run.
    Such a run would rewrite the same rows and take cores from services that have work to do. The clock may return
    None while it is about to advance, which defers the run to the job's next trigger.
    """

    def __init__(
        self,
        topic: Topic,
        store: Store,
        clock: Callable[[], datetime | None] = utc_now,
        pace: Mapping[str, timedelta] | None = None,
        dead_letter_topic: Topic | None = None,
        skip_repeats: bool = False,
    ):
        self._topic = topic
        self._store = store
        self._clock = clock
        self._dead_letter_topic = dead_letter_topic
        self._pace = {**TRIGGER_INTERVALS, **(pace or {})}
        self._skip_repeats = skip_repeats
        self._wanted: set[str] = set()
        # As-of time and source table writes at the start of each periodic job's last completed run.
        self._served_with: dict[str, tuple] = {}
        # Start time of each periodic job's last completed run.
        self._served_at: dict[str, float] = {}
        self.running: dict[str, StreamingQuery] = {}

    def __enter__(self) -> "Services":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.stop(*self.running)

    def start_all(self, only: Collection[str] | None = None) -> None:
        """Start services in dependency order, so that no first run reads tables that are not yet populated."""
        for names in (("bronze", "silver"), *JOB_ORDER):
            self.start(*(name for name in names if only is None or name in only))

    def start(self, *names: str) -> None:
        """Start the named services and block until each has completed its first run."""
        self._wanted.update(names)
        for name in names:
            self.running[name] = self._launch(name)
        for query in (self.running[name] for name in names):
            while query.isActive and not (
                query.lastProgress or query.status["message"].startswith("Waiting")
            ):
                query.awaitTermination(_POLL_SECONDS)
        self.raise_if_failed()

    def stop(self, *names: str, grace_period: timedelta = 30 * SECOND) -> None:
        """Stop services between runs. A run that exceeds `grace_period` is interrupted, and the next run catches up."""
        queries = [self.running.pop(name) for name in names]
        self._wanted.difference_update(names)
        deadline = time.monotonic() + grace_period.total_seconds()
        for query in queries:
            while (
                query.isActive
                and query.status["isTriggerActive"]
                and time.monotonic() < deadline
            ):
                time.sleep(_POLL_SECONDS)
            query.stop()

    def restart(self, name: str) -> None:
        self.stop(name)
        self.start(name)

    def catch_up(self, *names: str) -> None:
        """Block until the named running services have processed all currently available input."""
        requested_at = time.monotonic()
        for name in names:
            if name not in PERIODIC_JOBS:
                self.running[name].processAllAvailable()
                continue
            while self._served_at.get(name, 0) < requested_at and not self.running[
                name
            ].awaitTermination(_POLL_SECONDS):
                pass

    def raise_if_failed(self) -> None:
        for query in self.running.values():
            if error := query.exception():
                raise error

    def supervise(self, poll_interval: timedelta = 5 * SECOND) -> None:
        """Keep the services running until interrupted, restarting any that fail."""
        while self.running:
            self.revive()
            time.sleep(poll_interval.total_seconds())

    def revive(self) -> list[str]:
        """Restart failed services from their checkpoints and return their names."""
        failed = [name for name, query in self.running.items() if not query.isActive]
        for name in failed:
            log.error(
                "%s failed and is starting again: %s",
                name,
                self.running[name].exception(),
            )
            self.running[name] = self._launch(name)
        return failed

    def _launch(self, name: str) -> StreamingQuery:
        interval = self._pace[name]
        if name == "bronze":
            return start_bronze(self._topic, self._store, interval)
        if name == "silver":
            return start_silver(
                self._topic, self._store, interval, self._dead_letter_topic
            )
        return start_periodic_job(
            self._store, name, partial(self._run_job, name), interval
        )

    def _run_job(self, name: str) -> None:
        # A job that overruns its trigger interval runs back to back, and would otherwise never be idle for `stop`.
        if name in self._wanted:
            started_at = time.monotonic()
            source_writes = [
                self._store[table].writes()
                for table in JOB_SOURCE_TABLES[name]
                if self._skip_repeats
            ]
            if (as_of := self._clock()) is None:
                return
            if not self._skip_repeats or (
                as_of,
                source_writes,
            ) != self._served_with.get(name):
                PERIODIC_JOBS[name](self._store, as_of)
            self._served_at[name], self._served_with[name] = started_at, (
                as_of,
                source_writes,
            )
