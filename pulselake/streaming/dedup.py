"""Deduplicate a stream of bronze rows by event id.

Spark's `dropDuplicates` keeps an arbitrary duplicate within a batch. These streams keep the earliest row by ingest
time, and use their own output table as the deduplication state.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import MINUTE
from pulselake.operators.keyed import first_per_key, get_time_range
from pulselake.sources.schemas import BRONZE
from pulselake.sources.store import Store
from pulselake.streaming.runner import start

FIRST_ARRIVALS = replace(BRONZE, name="first_arrivals", key=("event_id",))
DEDUP_STATE_TTL = 120 * MINUTE


def start_dedup(
    arrivals: DataFrame,
    store: Store,
    every: timedelta | None = None,
    memory: timedelta | None = None,
) -> StreamingQuery:
    """Append the first row for each event id to `FIRST_ARRIVALS`.

    `memory` is the state TTL; without it, ids never expire. With it, a batch is checked only against rows ingested up
    to that long before it, so its cost does not grow with history, but a later duplicate may be inserted again.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        ingest_range = get_time_range(batch_df, "ingest_ts") if memory else None
        deduped_df = first_per_key(batch_df, FIRST_ARRIVALS.key, ["ingest_ts", "id"])
        store[FIRST_ARRIVALS].insert_absent(
            deduped_df,
            label,
            since=ingest_range.earliest - memory if ingest_range else None,
        )

    return start(arrivals, store, "dedup", write_batch, every)
