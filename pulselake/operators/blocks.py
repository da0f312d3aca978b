"""Ordered processing of skewed groups of any size.

A window or grouped map partitioned by series would put a whole series in one task, and one series can hold a third of
all rows. `split_groups` instead splits large groups into consecutive blocks of bounded size. Operators then process
each block separately, passing the state it needs from preceding blocks as one small row.

Block boundaries are quantiles of each group's sort key, computed from a deterministic hash-based sample. Bursts and
tied timestamps are therefore split evenly, and a recomputed partition gets the same blocks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.feeds import EVENT_COLUMNS, EVENT_ORDER, SERIES_KEYS
from pulselake.session import materialize, get_shuffle_partitions

MAX_BLOCK_ROWS_CONF_KEY = "spark.pulselake.maxBlockRows"
_DEFAULT_MAX_BLOCK_ROWS = 1_000_000
_MIN_ROWS_TO_SPLIT = 40_000
_SAMPLES_PER_BLOCK = 32
# Maximum number of sampled rows per group to sort in a single task.
_MAX_RANKED_ROWS = 1_000_000
# Maximum number of block boundaries to broadcast.
_MAX_CUTS = 500_000
# Small groups are batched into buckets of about this size, because each call into Python costs milliseconds.
_BUCKET_ROWS = 25_000


@dataclass(frozen=True)
class Bucket:
    """An Arrow table of complete blocks, each contiguous and sorted. `heads` holds each block's start offset."""

    rows: pa.Table
    heads: np.ndarray
    key_names: Sequence[str]

    @classmethod
    def sort(
        cls, rows: pa.Table, key_names: Sequence[str], order_by: Sequence[str]
    ) -> "Bucket":
        rows = rows.combine_chunks()
        block_ids = np.zeros(rows.num_rows, np.int64)
        for name in key_names:
            encoded = (
                rows[name].combine_chunks().dictionary_encode(null_encoding="encode")
            )
            block_ids = block_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        sort_keys = append_arrow_columns(rows.select(order_by), _block=block_ids)
        indices = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in ("_block", *order_by)]
        ).to_numpy()
        return cls(
            rows.take(indices),
            np.flatnonzero(np.diff(block_ids[indices], prepend=-1)),
            key_names,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.heads, append=self.rows.num_rows)

    def slices(self) -> list[slice]:
        return [
            slice(start, start + length)
            for start, length in zip(self.heads.tolist(), self.lengths.tolist())
        ]

    def keys(self) -> list[tuple]:
        return to_row_tuples(self.rows.select(self.key_names).take(self.heads))


@dataclass(frozen=True)
class Blocks:
    """Rows grouped by `keys` and divided into blocks that each fit in a single task.

    If any group was split (`is_cut`), every row has a zero-based `block` and its group's `block_count`. Otherwise each
    group is one block. `row_count` sizes the shuffle and may be an estimate. If per-row processing is expensive
    (`is_costly`), each bucket runs in its own task to avoid stragglers.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    row_count: int
    cut_count: int = 0
    mostly_cut: bool = False
    is_costly: bool = False

    @property
    def is_cut(self) -> bool:
        return self.cut_count > 0

    @property
    def block_key(self) -> list[str]:
        return [*self.keys, "block"] if self.is_cut else list(self.keys)

    @property
    def columns(self) -> list[str]:
        """The data columns, excluding block and bucket metadata."""
        return [
            name
            for name in self.rows.columns
            if name not in ("block", "block_count", "bucket")
        ]

    def with_rows(self, rows: DataFrame) -> "Blocks":
        return replace(self, rows=rows)

    def whole_groups(self) -> "Blocks":
        if not self.is_cut:
            return self
        return replace(
            self,
            rows=self.rows.where("block_count = 1").select(*self.columns),
            cut_count=0,
        )

    def cut_groups(self) -> "Blocks":
        return self.with_rows(self.rows.where("block_count > 1"))

    def small(self, per_block_df: DataFrame) -> DataFrame:
        """Broadcast a DataFrame with at most one row per block of the split groups, unless there are too many."""
        return (
            F.broadcast(per_block_df) if self.cut_count <= _MAX_CUTS else per_block_df
        )

    def shuffled(self) -> "Blocks":
        """Co-locate each block's rows. `window` and `apply` share this shuffle and need no other."""
        return (
            self
            if "bucket" in self.rows.columns
            else self.with_rows(self._spread(self.rows))
        )

    def window(self) -> WindowSpec:
        """Return an ordered window over each block of the `shuffled` rows."""
        return Window.partitionBy("bucket", *self.block_key).orderBy(*self.order)

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType,
        context: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each `Bucket`. If `context` is given, also pass its rows for that bucket's blocks."""
        key_names = self.block_key
        order_by = self.order
        arrow_schema = to_arrow_schema(schema)

        def process_bucket(rows: pa.Table, *context_tables: pa.Table) -> pa.Table:
            if rows.num_rows == 0:
                return arrow_schema.empty_table()
            return (
                func(Bucket.sort(rows, key_names, order_by), *context_tables)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        buckets = self.shuffled().rows.groupBy("bucket")
        if context is None:
            return buckets.applyInArrow(lambda rows: process_bucket(rows), schema)
        return buckets.cogroup(self._spread(context).groupBy("bucket")).applyInArrow(
            lambda left, right: process_bucket(left, right), schema
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition to use every core, distributing each group's blocks round-robin across partitions."""
        spark = rows.sparkSession
        partitions_by_size = min(
            get_shuffle_partitions(spark),
            math.ceil(self.row_count / _DEFAULT_MAX_BLOCK_ROWS),
        )
        num_partitions = max(spark.sparkContext.defaultParallelism, partitions_by_size)
        num_buckets = num_partitions * (
            self.row_count // (num_partitions * _BUCKET_ROWS) + 1
        )
        block_hash = F.shiftrightunsigned(F.xxhash64(*self.keys), 2) + (
            F.col("block") if self.is_cut else 0
        )
        num_tasks = num_buckets if self.is_costly else num_partitions
        return rows.withColumn(
            "bucket", (block_hash % num_buckets).cast("int")
        ).repartitionById(num_tasks, "bucket")


def get_max_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may hold."""
    return int(spark.conf.get(MAX_BLOCK_ROWS_CONF_KEY, str(_DEFAULT_MAX_BLOCK_ROWS)))


def split_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Blocks:
    """Split groups that are too large for one task. `order_by` should be unique within a group, or nearly so.

    Group sizes are counted eagerly. If no group is too large, nothing is added to the query plan.
    """
    spark = rows.sparkSession
    total_rows, max_group_rows = (
        n or 0
        for n in rows.groupBy(*keys)
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    rows_per_core = max(
        _MIN_ROWS_TO_SPLIT, total_rows // spark.sparkContext.defaultParallelism
    )
    split_threshold = min(get_max_block_rows(spark), rows_per_core)
    unsplit = Blocks(rows, tuple(keys), tuple(order_by), total_rows)
    if max_group_rows <= split_threshold:
        return unsplit

    block_rows = split_threshold // 2
    boundaries = materialize(
        _compute_block_boundaries(unsplit, block_rows, max_group_rows)
    )
    boundary_count, max_boundaries = (
        n or 0
        for n in boundaries.selectExpr("sum(size(cuts))", "max(size(cuts))").first()
    )
    if boundary_count == 0:
        return unsplit
    blocks = replace(
        unsplit,
        cut_count=boundary_count,
        mostly_cut=(boundary_count + 1) * block_rows > total_rows / 2,
    )
    boundaries = boundaries.withColumn("block_count", F.size("cuts") + 1)
    if boundary_count <= _MAX_CUTS:
        assigned = _assign_blocks(
            rows.join(F.broadcast(boundaries), list(keys), "left"),
            order_by,
            max_boundaries,
        )
    else:
        assigned = _assign_blocks_by_section(
            unsplit, boundaries, math.ceil(boundary_count / _MAX_CUTS), max_boundaries
        )
    return blocks.with_rows(
        assigned.select(
            *rows.columns, "block", F.expr("coalesce(block_count, 1) AS block_count")
        )
    )


def split_series(events: DataFrame, *extra_columns: str | Column) -> Blocks:
    """Split events into time-ordered blocks per series, keeping only the scoring columns and any `extra_columns`."""
    return split_groups(
        events.select(*EVENT_COLUMNS, *extra_columns), SERIES_KEYS, EVENT_ORDER
    )


def with_positions(blocks: Blocks, shuffled_df: DataFrame) -> DataFrame:
    """Add the zero-based `position` in the group and the group size `group_rows` to the shuffled rows of `blocks`."""
    block_window = blocks.window()
    rows = shuffled_df.withColumns(
        {
            "position": F.row_number().over(block_window).cast("bigint") - 1,
            "group_rows": F.count("*").over(
                block_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    if not blocks.is_cut:
        return rows
    block_offsets = (
        blocks.cut_groups()
        .rows.groupBy(*blocks.block_key)
        .count()
        .select(
            *blocks.block_key,
            F.sum("count")
            .over(preceding_blocks_window(blocks.keys))
            .alias("rows_before"),
            F.sum("count").over(Window.partitionBy(*blocks.keys)).alias("rows_in_all"),
        )
    )
    group_level_cols = {
        "position": F.col("position") + F.coalesce("rows_before", F.lit(0)),
        "group_rows": F.coalesce("rows_in_all", "group_rows"),
    }
    joined = rows.join(
        blocks.small(materialize(block_offsets)), blocks.block_key, "left"
    )
    return joined.withColumns(group_level_cols).drop("rows_before", "rows_in_all")


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over per-block summaries that covers all blocks before the current one."""
    return (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def build_output_schema(
    rows: DataFrame, columns: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a block function's output schema: `columns` of `rows`, then the `extra_ddl` fields, all nullable."""
    return StructType(
        [*(rows.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    ).toNullable()


def append_arrow_columns(rows: pa.Table, /, **columns) -> pa.Table:
    """Append arrays to an Arrow table as columns."""
    return pa.table(
        [*rows.columns, *columns.values()], names=[*rows.column_names, *columns]
    )


def to_row_tuples(rows: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in rows.columns)))


def _compute_block_boundaries(
    groups: Blocks, block_rows: int, max_group_rows: int
) -> DataFrame:
    """Return the sorted block start boundaries (`cuts`) for each group that needs splitting."""
    keys = groups.keys
    order_by = groups.order
    stride = max(1, block_rows // _SAMPLES_PER_BLOCK)
    sample = groups.rows.select(*keys, *order_by).where(
        F.pmod(F.xxhash64(*order_by), F.lit(stride)) == 0
    )
    if max_group_rows // stride <= _MAX_RANKED_ROWS:
        ranked = sample.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = _with_distributed_rank(sample, keys, order_by)
    boundary_rows = ranked.where(F.col("rank") % max(1, block_rows // stride) == 0)
    return boundary_rows.groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.struct(*order_by))).alias("cuts")
    )


def _with_distributed_rank(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a one-based `rank` per group by ranking each range partition and adding the row count of preceding ones."""
    block_key = [*keys, "block"]
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Spark resamples range bounds on every execution, so materialize to give both consumers the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )
    rows_before = F.coalesce(
        F.sum("count").over(preceding_blocks_window(keys)), F.lit(0)
    ).alias("rows_before")
    offsets = partitioned.groupBy(*block_key).count().select(*block_key, rows_before)
    rank = F.col("rows_before") + F.row_number().over(
        Window.partitionBy(*block_key).orderBy(*order_by)
    )
    return partitioned.join(offsets, block_key).withColumn("rank", rank)


def _assign_blocks(
    rows: DataFrame, order_by: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Set `block` to the number of boundaries at or before each row. The binary search is unrolled for codegen."""
    rows = rows.withColumn("block", F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        condition = f"get(cuts, block + {step - 1}) <= struct({', '.join(order_by)})"
        rows = rows.withColumn(
            "block", F.expr(f"if({condition}, block + {step}, block)")
        )
    return rows.drop("cuts")


def _assign_blocks_by_section(
    groups: Blocks, boundaries: DataFrame, stride: int, max_boundaries: int
) -> DataFrame:
    """Broadcast only every `stride`-th boundary to find each row's section, then join that section's boundaries."""
    keys = list(groups.keys)
    coarse_boundaries = boundaries.select(
        *keys,
        F.filter("cuts", lambda _, index: (index + 1) % stride == 0).alias("cuts"),
    )
    joined = groups.rows.join(
        F.broadcast(coarse_boundaries.where("size(cuts) > 0")), keys, "left"
    )
    sectioned = _assign_blocks(
        joined, groups.order, max_boundaries // stride
    ).withColumnRenamed("block", "section")
    sections = boundaries.withColumn(
        "section", F.explode(F.expr(f"sequence(0, int(size(cuts) DIV {stride}))"))
    )
    fine_boundaries = sections.withColumn(
        "cuts", F.slice("cuts", F.col("section") * stride + 1, stride)
    )
    assigned = _assign_blocks(
        sectioned.join(fine_boundaries, [*keys, "section"], "left"),
        groups.order,
        stride,
    )
    return assigned.withColumn("block", F.col("section") * stride + F.col("block"))
