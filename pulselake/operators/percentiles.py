"""Exact percentiles that scale to arbitrarily large groups.

Spark's `percentile` collects every distinct value of a group in one task. This module first builds a distributed
histogram to locate the bins that contain the target ranks. Oversized bins are refined iteratively, and only the
values in the final bins are sorted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.operators.blocks import get_max_block_rows
from pulselake.operators.keyed import fits_broadcast, join_on_equal_or_null
from pulselake.operators.ticks import SPAN_COLUMNS, join_ticks, sum_per_tick
from pulselake.session import materialize

# Bin codes are monotonic in the value, with this many bits per power of two. Each refinement level drops fewer bits,
# so no level splits a bin into more than 70,000 sub-bins and the finest bin holds under a million distinct doubles.
_BIN_CODE_BITS = 34
_REFINEMENT_SHIFTS = (30, 16, 0)


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    fractions: Mapping[str, float | Column],
    per_tick: bool = False,
) -> DataFrame:
    """Compute the non-null `value_count` and one percentile column per entry of `fractions` for each group.

    Groups with no non-null `value` are omitted. Percentiles are interpolated linearly at position
    `fraction * (value_count - 1)`. A fraction may be an expression over `keys`. With `per_tick`, the input must
    have span columns and is grouped by `keys` and `tick`.
    """
    group_cols = ["tick", *keys] if per_tick else list(keys)
    positions = {
        name: (F.col("value_count") - 1) * fraction
        for name, fraction in fractions.items()
    }
    values_df = df.select(
        *keys,
        *(SPAN_COLUMNS if per_tick else ()),
        value.cast("double").alias("x"),
        F.lit(1).alias("n")
    )
    values_df = values_df.filter("x IS NOT NULL")

    candidates_df = None
    for shift in _REFINEMENT_SHIFTS:
        bin_id = F.shiftright(_monotonic_bin_code(F.col("x")), shift)
        if candidates_df is None:
            histogram_df = _build_histogram(
                values_df.withColumn("part", bin_id), keys, per_tick
            )
            histogram_df = histogram_df.withColumns(
                {
                    "value_count": F.sum("n").over(Window.partitionBy(*group_cols)),
                    "start": F.lit(0),
                }
            )
        else:
            histogram_df = _split_bins(candidates_df, group_cols, bin_id)
        bins_df = materialize(
            _select_target_bins(histogram_df, group_cols, positions).withColumnRenamed(
                "part", "bin"
            )
        )
        bin_count, max_bin_size = bins_df.selectExpr(
            "count(*)", "coalesce(max(n), 0)"
        ).first()
        candidates_df = _filter_values_in_bins(
            values_df.withColumn("bin", bin_id),
            bins_df.drop("n"),
            bin_count,
            keys,
            per_tick,
        )
        if max_bin_size <= get_max_block_rows(df.sparkSession):
            break

    ranked_df = _select_target_bins(
        _split_bins(candidates_df, group_cols, F.col("x")), group_cols, positions
    )
    return ranked_df.groupBy(*group_cols, "value_count").agg(
        *(_interpolate(pos).alias(name) for name, pos in positions.items())
    )


def _monotonic_bin_code(x: Column) -> Column:
    """Map `x` to a monotonically non-decreasing integer. Doubles lie between 2^-1075 and 2^1024 in magnitude."""
    magnitude = F.floor(
        (F.least(F.log2(F.abs(x)), F.lit(1024.0)) + 1075) * (1 << _BIN_CODE_BITS)
    )
    return F.when(x > 0, magnitude).when(x < 0, -magnitude).otherwise(0)


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], per_tick: bool
) -> DataFrame:
    if per_tick:
        return sum_per_tick(values_df, ["part", *keys], ["n"])
    return values_df.groupBy("part", *keys).agg(F.sum("n").alias("n"))


def _filter_values_in_bins(
    values_df: DataFrame,
    bins_df: DataFrame,
    bin_count: int,
    keys: Sequence[str],
    per_tick: bool,
) -> DataFrame:
    """Return the values that fall in a bin of `bins_df`, with that bin's group, `value_count` and starting rank."""
    if fits_broadcast(bins_df, bin_count):
        bins_df = F.broadcast(bins_df)
    else:
        # Pre-aggregate equal values so that a very frequent value does not skew the join.
        values_df = values_df.groupBy(*values_df.drop("n").columns).agg(
            F.sum("n").alias("n")
        )
    return (join_ticks if per_tick else join_on_equal_or_null)(
        values_df, bins_df, [*keys, "bin"]
    )


def _split_bins(
    candidates_df: DataFrame, group_cols: Sequence[str], sub_bin: Column
) -> DataFrame:
    return candidates_df.groupBy(
        *group_cols, "value_count", "start", sub_bin.alias("part")
    ).agg(F.sum("n").alias("n"))


def _select_target_bins(
    histogram_df: DataFrame, group_cols: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Set `start` to each sub-bin's starting rank and keep those containing a target position's floor or ceiling."""
    start, n = F.col("start"), F.col("n")
    cumulative_window = (
        Window.partitionBy(*group_cols, "start")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    contains_target = reduce(
        or_,
        (
            (F.ceil(pos) >= start) & (F.floor(pos) < start + n)
            for pos in positions.values()
        ),
    )
    return histogram_df.withColumn(
        "start", start + F.sum(n).over(cumulative_window) - n
    ).filter(contains_target)


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(F.col("start") <= F.floor(position), F.col("part")))
    upper = F.min(F.when(F.col("start") + F.col("n") > F.ceil(position), F.col("part")))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position - F.floor(position))
    )
