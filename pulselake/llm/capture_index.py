"""A two-level index from URLs to archive records.

The first level is one line per capture, `key {json}`, sorted by SURT (reversed-host) key and gzipped in blocks. The
second is a sparse directory with the first key and the byte range of each block. A lookup binary-searches the
directory, range-reads only the blocks that can contain its key, and binary-searches those.

The key space is range-partitioned into shards, each with its own directory, which are built and searched by separate
tasks. The captures of a very frequent URL can span several shards. Only the shards' key ranges and directory
locations are collected to the driver.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import urls
from pulselake.llm.batches import map_partition_rows
from pulselake.llm.frames import null_to_empty, compute_num_partitions
from pulselake.llm.member_files import (
    LOCATION_SCHEMA,
    MemberReader,
    MemberLocation,
    write_members,
)
from pulselake.session import get_shuffle_partitions

_CAPTURE_COLUMNS = (
    "page_id",
    "url",
    "record_type",
    "payload_digest",
    "place",
    "original",
)
_CAPTURE_SCHEMA = f"page_id long, url string, record_type string, payload_digest string, place {LOCATION_SCHEMA}, original {LOCATION_SCHEMA}"
_SHARD_SCHEMA = f"first_key string, last_key string, directory {LOCATION_SCHEMA}"
_MAX_UNICODE_CHAR = chr(0x10FFFF)


@dataclass(frozen=True)
class CaptureIndex:
    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        folder: str,
        *,
        block_lines: int = 1000,
        shard_lines: int = 2_000_000,
    ) -> "CaptureIndex":
        """Build an index in a new `folder` from the `captures` returned by `write_archives`.

        Every capture gets a line, including duplicates. Null and malformed URLs share the key of the empty URL.
        Lookups on an empty index return no rows.
        """
        spark = captures.sparkSession
        lines = captures.select(
            urls.surt_key("url").alias("key"),
            F.to_json(F.struct(*_CAPTURE_COLUMNS)).alias("json"),
        )
        shards = lines.repartitionByRange(
            compute_num_partitions(spark, captures.count(), shard_lines), "key", "json"
        )
        sorted_shards = shards.sortWithinPartitions("key", "json")
        manifest = map_partition_rows(
            sorted_shards,
            lambda rows: _write_shard(rows, folder, block_lines),
            _SHARD_SCHEMA,
        )
        manifest.write.parquet(f"{folder}/shards")
        return cls(spark, folder)

    def find_urls(self, queries: DataFrame) -> DataFrame:
        """Return the captures whose SURT key matches a `url` in `queries`. Each capture is returned once."""
        return self._find(queries, urls.surt_key("url"), urls.surt_key("url"))

    def find_domains(self, queries: DataFrame) -> DataFrame:
        """Return the captures for each distinct `domain` in `queries`, including subdomains."""
        host = urls.reverse_host(null_to_empty("domain"))
        return self._find(
            queries,
            F.concat(host, F.lit(")")),
            F.concat(host, F.lit(f",{_MAX_UNICODE_CHAR}")),
        )

    def _find(self, queries: DataFrame, low: Column, high: Column) -> DataFrame:
        folder = self.folder
        manifest = (
            self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
        )
        shards = self.spark.sparkContext.broadcast(
            sorted((first, last, tuple(location)) for first, last, location in manifest)
        )

        def route_to_shards(ranges: Iterator[tuple]) -> Iterator[tuple]:
            for first, last in ranges:
                start = bisect_left(shards.value, first, key=itemgetter(1))
                for _, _, directory in shards.value[
                    start : bisect_right(shards.value, last, key=itemgetter(0))
                ]:
                    yield directory, first, last

        def search_shards(requests: Iterator[tuple]) -> Iterator[tuple]:
            with MemberReader(folder) as reader:
                for directory, ranges in groupby(requests, itemgetter(0)):
                    shard = _ShardReader(reader, MemberLocation(**directory))
                    for _, first, last in ranges:
                        yield from shard.lines_between(first, last)

        key_ranges = queries.select(low.alias("low"), high.alias("high")).distinct()
        shard_requests = (
            map_partition_rows(
                key_ranges,
                route_to_shards,
                f"directory {LOCATION_SCHEMA}, low string, high string",
            )
            .repartition(get_shuffle_partitions(self.spark), "directory")
            .sortWithinPartitions("directory", "low")
        )
        matches = map_partition_rows(
            shard_requests, search_shards, "url_key string, json string"
        )
        return matches.select(
            "url_key", F.from_json("json", _CAPTURE_SCHEMA).alias("capture")
        ).select("url_key", "capture.*")


class _ShardReader:
    """Searches one shard. The most recent block is cached, so lookups in ascending key order read each block once."""

    def __init__(self, reader: MemberReader, directory: MemberLocation):
        self._reader = reader
        self._directory = _decode_index_lines(reader.read(directory))
        self._block_number, self._block = None, []

    def lines_between(self, low: str, high: str) -> Iterator[list[str]]:
        key = itemgetter(0)
        # Start one block early, because the preceding block may end with `low`.
        first_block = max(bisect_left(self._directory, low, key=key) - 1, 0)
        for block_number in range(
            first_block, bisect_right(self._directory, high, key=key)
        ):
            if block_number != self._block_number:
                location = MemberLocation(*json.loads(self._directory[block_number][1]))
                self._block_number, self._block = block_number, _decode_index_lines(
                    self._reader.read(location)
                )
            yield from self._block[
                bisect_left(self._block, low, key=key) : bisect_right(
                    self._block, high, key=key
                )
            ]


def _write_shard(
    lines: Iterator[tuple], folder: str, block_lines: int
) -> Iterator[tuple]:
    blocks = (
        ((block[0][0], block[-1][0]), _encode_index_lines(block))
        for block in batched(lines, block_lines)
    )
    if written_blocks := list(write_members(folder, ".cdxj.gz", blocks)):
        key_range = written_blocks[0][0][0], written_blocks[-1][0][1]
        directory = _encode_index_lines(
            [
                (first_key, json.dumps(location))
                for (first_key, _), location in written_blocks
            ]
        )
        for keys, location in write_members(
            folder, ".idx.gz", [(key_range, directory)]
        ):
            yield *keys, location


def _encode_index_lines(lines) -> bytes:
    return "".join(f"{key} {value}\n" for key, value in lines).encode()


def _decode_index_lines(block: bytes) -> list[list[str]]:
    return [line.split(" ", 1) for line in block.decode().split("\n")[:-1]]
