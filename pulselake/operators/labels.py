"""Read producer-supplied anomaly labels and inject synthetic anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.feeds import EVENT_COLUMNS, Feed, map_by_source
from pulselake.functions.json_fields import JsonField, has_true_field, parse_json_fields
from pulselake.operators.validation import LABEL, LABEL_TYPE


def is_labelled() -> Column:
    """Return whether an event's attributes mark it as an injected anomaly."""
    return has_true_field("attributes_json", LABEL)


def get_labelled_events(silver: DataFrame) -> DataFrame:
    labelled = parse_json_fields(
        silver.filter(is_labelled()), "attributes_json", [LABEL_TYPE]
    )
    return labelled.select(
        *EVENT_COLUMNS, JsonField(LABEL_TYPE).if_string().alias(LABEL_TYPE)
    )


def inject_synthetic_anomalies(events: DataFrame, seed: int = 42) -> DataFrame:
    """Add `new_value`, `injected` and `injected_type`, scaling values at each source's configured injection rate.

    Sampling hashes the seed and the event id, so it is deterministic across row order, partitioning and retries.
    """
    uniform_sample = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "event_id"), 11
    ) / float(1 << 53)
    value = F.col("value")
    injected_type = F.col("injected_type")

    def sample_anomaly_type(feed: Feed) -> Column:
        rate_per_type = feed.injection_rate / len(feed.injection_factors)
        return F.coalesce(
            *(
                F.when(uniform_sample < rate_per_type * n, name)
                for n, name in enumerate(feed.injection_factors, start=1)
            )
        )

    def scale_value(feed: Feed) -> Column:
        scaled = F.coalesce(
            *(
                F.when(injected_type == name, value * factor)
                for name, factor in feed.injection_factors.items()
            )
        )
        return (
            scaled
            if feed.injection_decimals is None
            else F.bround(scaled, feed.injection_decimals)
        )

    with_type = events.withColumn("injected_type", map_by_source(sample_anomaly_type))
    return with_type.withColumns(
        {
            "new_value": F.coalesce(map_by_source(scale_value), value),
            "injected": injected_type.isNotNull(),
        }
    )
