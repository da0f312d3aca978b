"""DataFrame and Column helpers shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.operators.keyed import bloom_prefilter
from pulselake.session import materialize_as_parquet

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of Unicode letters and digits. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0)


def row_join_key(id_column: str = "doc_id") -> Column:
    """Build a non-null join key from the id and a hash of `text`, distinguishing texts that share an id."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"))


def enrich_from_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` on `key` and set the columns `derive_columns` builds from the match (null if unmatched).

    The lookup row is joined as a single, uniquely named struct to avoid column name collisions with `df`.
    """
    lookup_col = f"note_{uuid.uuid4().hex}"
    joined_df = df.join(
        lookup_df.select(F.struct("*").alias(lookup_col)),
        key == F.col(lookup_col)["key"],
        "left",
    )
    return joined_df.withColumns(derive_columns(F.col(lookup_col))).drop(lookup_col)


def bloom_anti_join(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti join `df` against the `key` column of `excluded_df`, shuffling only the rows that match a Bloom filter."""
    excluded_df = materialize_as_parquet(excluded_df.select("key"))
    key_count = excluded_df.count()
    candidates_df, unmatched_df = (
        bloom_prefilter(df, key, excluded_df, key_count, invert)
        for invert in (False, True)
    )
    return unmatched_df.union(
        candidates_df.join(excluded_df, key == excluded_df["key"], "left_anti")
    )


def compute_num_partitions(spark: SparkSession, row_count: int, max_rows: int) -> int:
    """Return enough partitions to hold at most `max_rows` each, and to use all cores if each gets 1,000 rows."""
    return max(
        1,
        math.ceil(row_count / max_rows),
        min(spark.sparkContext.defaultParallelism, row_count // 1000),
    )
