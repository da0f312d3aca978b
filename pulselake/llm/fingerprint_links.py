"""Exact distributed similarity join that connects all fingerprints within a given Hamming distance.

Fingerprints are deduplicated first. The top levels of a vantage-point tree, fitted to a sample, partition them into
shards that overlap at their boundaries. An oversized shard, e.g. around a large cluster of near duplicates, is split
into tiles. Each tile is searched with its own tree and emits one edge per fingerprint instead of all matching pairs.

Tree search cost is superlinear, so an input that exceeds one task's row limit is first bucketed by bit band, and the
steps above run within each bucket (zone). Two fingerprints that differ in at most k bits match on at least one of any
k + 1 disjoint bands, so they share a zone.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.llm import vantage
from pulselake.llm.batches import chunk_by_size, map_partition_batches
from pulselake.llm.components import EDGE_SCHEMA, build_spanning_forest
from pulselake.llm.frames import compute_num_partitions
from pulselake.session import get_shuffle_partitions, materialize_as_parquet

# Sample size per shard for fitting the shard tree, and the shard limit. Past that limit, tiling bounds rows per task.
_SAMPLE_PER_SHARD, _MAX_SHARDS = 64, 1 << 12
# Size zones at about 1/16 of the per-task row limit, provided enough bits are available.
_EXTRA_ZONE_BITS, _MAX_ZONE_BITS = 4, 16
_SHARDING_BATCH_SIZE = 1 << 21
_TILE_KEYS = ("shard", "part", "block")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    task_rows: int,
    zone_bits: int | None = None,
) -> DataFrame:
    """Return edges (node, root) that connect two `fingerprint` values iff a chain of near duplicates joins them.

    `zone_bits` is derived from the row count by default. Neither it nor `task_rows` affects connectivity.
    """
    spark = fingerprints.sparkSession
    distinct_df = materialize_as_parquet(fingerprints.select("fingerprint").distinct())
    row_count = distinct_df.count()
    if zone_bits is None:
        zone_bits = (
            int(math.log2(row_count / task_rows)) + _EXTRA_ZONE_BITS
            if row_count > task_rows
            else 0
        )
    zone_bits = min(zone_bits, 64 // (max_distance + 1), _MAX_ZONE_BITS)
    shard_count = (
        math.ceil((row_count >> zone_bits) / task_rows)
        if zone_bits
        else compute_num_partitions(spark, row_count, task_rows)
    )
    splits = _fit_shard_tree(distinct_df, row_count, min(shard_count, _MAX_SHARDS))

    def assign_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        for arrays in chunk_by_size(
            (batch["fingerprint"].to_numpy() for batch in batches),
            len,
            _SHARDING_BATCH_SIZE,
        ):
            for zone, values in _split_into_bands(
                np.concatenate(arrays).view(np.uint64), zone_bits, max_distance
            ):
                for leaf in vantage.route_to_leaves(
                    values,
                    values[:0],
                    max_distance,
                    lambda branch: splits.get(branch.node),
                ):
                    yield f"{zone}/{leaf.node}", leaf.home, leaf.visitors

    def count_shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (shard, len(owned), len(queries))
            for shard, owned, queries in assign_shards(batches)
        )

    shard_sizes_df = (
        map_partition_batches(
            distinct_df, count_shard_rows, "shard string, home long, visitors long"
        )
        .groupBy("shard")
        .sum()
    )
    oversized_shards = (
        shard_sizes_df.toDF("shard", "home", "visitors")
        .filter(f"greatest(home, visitors) > {task_rows}")
        .collect()
    )
    tile_grids = {
        shard: _compute_tile_grid(owned_count, query_count, task_rows)
        for shard, owned_count, query_count in oversized_shards
    }

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard, owned, queries in assign_shards(batches):
            yield from (
                (shard, *tile_row)
                for tile_row in _split_into_tiles(
                    owned, queries, *tile_grids.get(shard, (1, 1))
                )
            )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile_rows = list(
            zip(tile["is_home"].to_pylist(), tile["fingerprints"].to_pylist())
        )
        owned, queries = (
            np.frombuffer(
                b"".join(values for is_home, values in tile_rows if is_home == side),
                np.uint64,
            )
            for side in (True, False)
        )
        return build_spanning_forest(
            np.union1d(owned, queries),
            vantage.find_near_pairs(owned, queries, max_distance),
        )

    tiles_df = map_partition_batches(
        distinct_df,
        assign_tiles,
        "shard string, part int, block int, is_home boolean, fingerprints binary",
    )
    num_partitions = max(
        get_shuffle_partitions(spark), row_count * (max_distance + 1) // task_rows
    )
    return (
        tiles_df.repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(find_tile_edges, EDGE_SCHEMA)
    )


def _fit_shard_tree(
    distinct_df: DataFrame, row_count: int, shard_count: int
) -> dict[int, vantage.Split]:
    """Fit the shard tree to a sample. Sampling affects only the shard boundaries, not connectivity."""
    if shard_count <= 1:
        return {}
    sample = distinct_df.sample(
        fraction=min(shard_count * _SAMPLE_PER_SHARD / row_count, 0.5), seed=0
    ).toArrow()
    return vantage.fit_splits(
        sample["fingerprint"].to_numpy().view(np.uint64), _SAMPLE_PER_SHARD
    )


def _split_into_bands(
    fingerprints: np.ndarray, band_bits: int, max_distance: int
) -> Iterator[tuple[str, np.ndarray]]:
    for band in range(max_distance + 1 if band_bits else 1):
        keys = (fingerprints >> band * band_bits & (1 << band_bits) - 1).astype(
            np.uint16
        )
        order = np.argsort(keys, kind="stable")
        unique_keys, starts = np.unique(keys[order], return_index=True)
        yield from zip(
            (f"{band}/{key}" for key in unique_keys),
            np.split(fingerprints[order], starts[1:]),
        )


def _compute_tile_grid(
    owned_count: int, query_count: int, task_rows: int
) -> tuple[int, int]:
    """Return the number of parts for a shard's own fingerprints and the number of blocks for its queries."""
    num_parts = max(math.ceil(owned_count / task_rows), 1)
    return num_parts, math.ceil(
        (query_count + owned_count * (num_parts > 1)) / task_rows
    )


def _split_into_tiles(
    owned: np.ndarray, queries: np.ndarray, num_parts: int, num_blocks: int
) -> Iterator[tuple]:
    """Yield a shard's fingerprints by tile. If `owned` is split, it is also queried to find pairs across parts."""
    query_blocks = _partition_by_hash(
        queries if num_parts == 1 else np.concatenate([queries, owned]), num_blocks
    )
    for part, owned_bytes in enumerate(_partition_by_hash(owned, num_parts)):
        for block, query_bytes in enumerate(query_blocks):
            yield from (
                (part, block, *side)
                for side in ((True, owned_bytes), (False, query_bytes))
                if side[1]
            )


def _partition_by_hash(fingerprints: np.ndarray, num_buckets: int) -> list[bytes]:
    # Multiplying by an odd constant mixes the bits, so even similar fingerprints are distributed evenly.
    bucket_ids = (fingerprints * 0x9E3779B97F4A7C15 >> 32) * num_buckets >> 32
    return [
        fingerprints[bucket_ids == bucket].tobytes() for bucket in range(num_buckets)
    ]
