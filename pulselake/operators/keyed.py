"""Skew-resistant helpers for deduplicating and joining rows by key."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import EPOCH
from pulselake.session import estimate_size_bytes, materialize

BROADCAST_ROWS_SETTING = "spark.pulselake.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000
# Converts the row limit to an input size limit: 8 MB by default, below Spark's 10 MB auto-broadcast threshold.
_BYTES_PER_ROW = 16
# Maximum Bloom filter size in 64-bit words. Each key sets a few bits in a single word.
_MAX_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 5
# Number of largest groups to broadcast. Any group outside the top N holds less than 1/N of the rows.
_LARGEST_GROUPS = 10_000


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key by `order`, optionally only its `columns`, using map-side partial aggregation.

    Spark cannot prune columns from the selected row, so a column dropped afterwards is still shuffled and sorted.
    """
    return _select_row_per_key(df, keys, order, F.min_by, columns or df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    return _select_row_per_key(df, keys, order, F.max_by, df.columns)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable,
    columns: Sequence[str],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in columns)
    )


def overlay(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `new` into `old` by `keys`, replacing the entire row when a key is in both."""
    non_key_columns = ", ".join(f"`{name}`" for name in old.columns if name not in keys)
    old, new = old.selectExpr(
        *keys, f"struct({non_key_columns}) AS old"
    ), new.selectExpr(*keys, f"struct({non_key_columns}) AS new")
    return (
        old.join(new, list(keys), "full")
        .selectExpr(*keys, "coalesce(new, old) AS kept")
        .select(*keys, "kept.*")
    )


def top_n_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order` with a 1-based `row_no`. Only those rows move to a single partition."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*")
    )


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    return row_count <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast row limit; otherwise joins with it will shuffle.

    Unless its estimated input size is already small enough, `df` is materialized and counted first.
    """
    if is_small_input(df):
        return F.broadcast(df)
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df, df.count()) else df


def is_small_input(df: DataFrame) -> bool:
    """Return whether the estimated input size of `df` is small enough that any join strategy is cheap."""
    return fits_broadcast(df, math.ceil(estimate_size_bytes(df) / _BYTES_PER_ROW))


def anti_join_stored(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in the large `existing` table. Cache `df`; it is read more than once.

    A plain anti-join would shuffle all of `existing`. Instead, its scan is prefiltered by broadcasting the keys of
    `df`, or a Bloom filter of them if `df` is large, so only candidate matches are shuffled.
    """
    keys, row_count = list(keys), df.count()
    if fits_broadcast(df, row_count):
        existing = F.broadcast(
            existing.join(F.broadcast(df.select(*keys)), keys, "left_semi").distinct()
        )
    else:
        existing = bloom_prefilter(
            existing,
            F.struct(*keys),
            df.select(F.struct(*keys).alias("key")),
            row_count,
        )
    return df.join(existing, keys, "left_anti")


def bloom_prefilter(
    df: DataFrame,
    key: Column,
    lookup_keys: DataFrame,
    key_count: int,
    invert: bool = False,
) -> DataFrame:
    """Keep the rows whose `key` is in the single-column `lookup_keys`, plus false positives, without shuffling `df`.

    Broadcasts a Bloom filter of bounded size. The false positive rate is below 0.1% for up to 8 million keys and
    about 10% at 50 million. `invert` returns the remaining rows instead.
    """
    word_count = min(key_count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)

    def hash_to_word_index(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 32) % word_count

    def hash_to_bitmask(value: Column) -> Column:
        # shiftleft uses only the low six bits of the shift amount.
        one = F.lit(1).cast("long")
        bit_positions = (
            F.shiftright(F.hash(value), 6 * n) for n in range(_BITS_PER_KEY)
        )
        return reduce(
            lambda mask, bit: mask.bitwiseOR(bit),
            (F.call_function("shiftleft", one, pos) for pos in bit_positions),
        )

    word_col = f"word_{uuid.uuid4().hex}"
    bits_col = f"bits_{uuid.uuid4().hex}"
    lookup_key = lookup_keys[0]
    bloom_filter = lookup_keys.groupBy(
        hash_to_word_index(lookup_key).alias(word_col)
    ).agg(F.bit_or(hash_to_bitmask(lookup_key)).alias(bits_col))
    might_contain = (hash_to_word_index(key) == F.col(word_col)) & (
        hash_to_bitmask(key).bitwiseAND(F.bitwise_not(bits_col)) == 0
    )
    return df.join(
        F.broadcast(bloom_filter), might_contain, "left_anti" if invert else "left_semi"
    )


def join_on_equal_or_null(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null keys match as they do in `groupBy`."""
    right_aliases = {name: f"_right_{name}" for name in keys}
    join_condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_group_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Join `df` to `summaries`, which has one row per group with the group's row count in `size_col`.

    If `summaries` is too large to broadcast, the summaries of the largest groups are still broadcast. This avoids
    skew, since a group is shuffled only if it holds a small fraction of the rows.
    """
    if not is_small_input(summaries):
        summaries = materialize(summaries)
        if not fits_broadcast(summaries, summaries.count()):
            largest_groups = F.broadcast(
                summaries.orderBy(F.desc(size_col), *keys).limit(_LARGEST_GROUPS)
            )
            remaining_rows = join_on_equal_or_null(
                df, largest_groups, keys, "left_anti"
            )
            return join_on_equal_or_null(df, largest_groups, keys).union(
                join_on_equal_or_null(remaining_rows, summaries, keys)
            )
    return join_on_equal_or_null(df, F.broadcast(summaries), keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class TimeRange(NamedTuple):
    earliest: datetime
    latest: datetime


def get_time_range(df: DataFrame, ts: Column | str) -> TimeRange | None:
    """Return the earliest and latest `ts` in UTC, or None if there is none. Use for system-generated timestamps."""
    bounds = get_time_range_micros(df, ts)
    return bounds and TimeRange(
        *(EPOCH + timedelta(microseconds=bound) for bound in bounds)
    )


def get_time_range_micros(df: DataFrame, ts: Column | str) -> tuple[int, int] | None:
    """Like `get_time_range`, in epoch microseconds. Use for producer-supplied timestamps, which can be in any year."""
    earliest, latest = df.agg(
        F.unix_micros(F.min(ts)), F.unix_micros(F.max(ts))
    ).first()
    return None if earliest is None else (earliest, latest)
