"""Pack tokenised documents into training sequences using best-fit decreasing with a lower-bound optimality check.

Pieces are hash partitioned into groups of bounded size, and each partition is packed by its own task. A partition
whose sequence count equals its lower bound is provably optimal and final. The others are paired, and each pair's
pieces are repacked together. Packing uses only row ids and lengths; the tokens are joined back at the end.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import slices
from pulselake.llm.bins import best_fit_decreasing, lower_bound, renumber_bins, repack
from pulselake.llm.frames import encode_utf8
from pulselake.operators.keyed import union_all
from pulselake.session import materialize_as_parquet

_TOKEN_ID_BYTES = 4
_MAX_BATCH_TEXT_BYTES = 4 << 20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# One row per partition, with parallel arrays holding one entry per piece.
_PACKED_SCHEMA = (
    "partition long, sequences long, lower_bound long, padding long, "
    "row array<long>, length array<long>, sequence_id array<long>, offset array<long>"
)


class PackingResult(NamedTuple):
    # The input pieces, each with its assigned sequence_id and its offset within that sequence.
    pieces: DataFrame
    # Per-partition statistics: sequences, lower_bound and padding. Full-length pieces skip packing and are excluded.
    certificates: DataFrame


def tokenize_and_split(
    docs: DataFrame, encoder: Broadcast, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenise `docs` (doc_id, text), append `eos_token_id` to each, and split those longer than `capacity`.

    Returns doc_id, piece, start, length and ids (unsigned 32-bit, little-endian). Only a document's first piece can
    be shorter than `capacity`. Null or empty text yields just the EOS token. Rows are split independently, even if
    their ids are null or duplicated. Other columns are ignored, and empty input yields empty output.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch["text"], _MAX_BATCH_TEXT_BYTES):
                token_ids, doc_offsets = encoder.value.encode(
                    batch["text"][batch_slice]
                )
                yield _build_piece_batch(
                    batch["doc_id"][batch_slice],
                    np.insert(token_ids, doc_offsets[1:], eos_token_id),
                    np.diff(doc_offsets) + 1,
                    capacity,
                )

    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        encode_utf8(F.make_valid_utf8("text")).alias("text"),
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    *,
    partition_pieces: int = 100_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Pack pieces, each with a `length` from 1 to `capacity`, into as few sequences as the heuristic can find.

    Each partition holds about `partition_pieces` pieces. Repacking stops when at most one partition exceeds its lower
    bound, when a round saves no sequences, or after `max_exchanges` rounds; every piece is assigned regardless.
    Duplicate rows are packed separately, and ties in length are broken by input order. All columns are preserved,
    except that sequence_id and offset are overwritten.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    in_range = F.col("length").between(1, capacity)
    length = F.when(in_range, F.col("length").cast("long")).otherwise(
        F.raise_error("A length is out of range.")
    )
    indexed_df = materialize_as_parquet(
        input_df.select(
            F.monotonically_increasing_id().alias("row"),
            length.alias("length"),
            F.struct("*").alias("all"),
        )
    )
    short_df = indexed_df.filter(F.col("length") < capacity)
    packed_df = _pack_partitions(
        short_df.select("row", "length"), capacity, partition_pieces
    )
    packed_df = _repack_partition_pairs(packed_df, capacity, max_exchanges)

    assignments_df = packed_df.select(
        F.inline(F.arrays_zip("row", "sequence_id", "offset"))
    )
    full_length_df = indexed_df.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("row"), "offset": F.lit(0)}
    )
    assigned_df = union_all(
        [short_df.join(assignments_df.hint("merge"), "row"), full_length_df]
    ).select("all.*", "sequence_id", "offset")
    return PackingResult(
        assigned_df,
        packed_df.select("partition", "sequences", "lower_bound", "padding"),
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ids, plus each piece's doc_id and offset for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return assigned_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    byte_offsets = _TOKEN_ID_BYTES * np.cumsum(
        np.append(0, end - start), dtype=np.int32
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )


def _pack_partitions(
    pieces_df: DataFrame, capacity: int, partition_pieces: int
) -> DataFrame:
    def pack_partition(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("row")
        row_ids = pieces["row"].to_numpy()
        lengths = pieces["length"].to_numpy()
        return _build_packed_row(
            pieces["partition"][0].as_py(),
            row_ids,
            lengths,
            best_fit_decreasing(lengths, capacity),
            capacity,
        )

    partition_count = max(math.ceil(pieces_df.count() / partition_pieces), 1)
    partitioned_df = pieces_df.withColumn(
        "partition", F.pmod(F.xxhash64("row"), F.lit(partition_count))
    )
    return materialize_as_parquet(
        partitioned_df.groupBy("partition").applyInArrow(pack_partition, _PACKED_SCHEMA)
    )


def _repack_partition_pairs(
    packed_df: DataFrame, capacity: int, max_exchanges: int
) -> DataFrame:
    """Pair the partitions that exceed their lower bound, most padding with least, and repack each pair together."""

    def repack_pair(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("partition")
        row_ids, lengths, bins = (
            pair[name].combine_chunks().flatten().to_numpy()
            for name in ("row", "length", "sequence_id")
        )
        bins = repack(lengths, renumber_bins(bins), capacity)
        partition_masks = [
            (partition, bins % len(pair) == index)
            for index, partition in enumerate(pair["partition"].to_pylist())
        ]
        return pa.concat_tables(
            _build_packed_row(
                partition,
                row_ids[mask],
                lengths[mask],
                renumber_bins(bins[mask]),
                capacity,
            )
            for partition, mask in partition_masks
            if mask.any()
        )

    exceeds_bound = F.col("sequences") > F.col("lower_bound")
    optimal_dfs = []
    for _ in range(max_exchanges):
        candidates = sorted(
            packed_df.filter(exceeds_bound)
            .select("padding", "partition", "sequences")
            .collect()
        )
        if len(candidates) < 2:
            break
        ranks = np.arange(len(candidates))
        pairs = pa.table(
            {
                "partition": [row.partition for row in candidates],
                "pair": np.minimum(ranks, ranks[::-1]),
            }
        )
        optimal_dfs.append(packed_df.filter(~exceeds_bound))
        paired_df = packed_df.join(
            packed_df.sparkSession.createDataFrame(pairs), "partition"
        )
        packed_df = materialize_as_parquet(
            paired_df.groupBy("pair").applyInArrow(repack_pair, _PACKED_SCHEMA)
        )
        if packed_df.agg(F.sum("sequences")).first()[0] == sum(
            row.sequences for row in candidates
        ):
            break
    return union_all([*optimal_dfs, packed_df])


def _build_packed_row(
    partition: int,
    row_ids: np.ndarray,
    lengths: np.ndarray,
    bins: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Build a partition's output row. Each sequence_id is the row id of its first piece, so it is globally unique."""
    order = np.lexsort((row_ids, -lengths, bins))
    row_ids = row_ids[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = np.searchsorted(bins, bins)
    prefix_sums = np.cumsum(lengths) - lengths
    sequence_count = int(bins[-1]) + 1
    values = {
        "partition": partition,
        "sequences": sequence_count,
        "lower_bound": lower_bound(lengths, capacity),
        "padding": sequence_count * capacity - int(lengths.sum()),
        "row": row_ids,
        "length": lengths,
        "sequence_id": row_ids[bin_starts],
        "offset": prefix_sums - prefix_sums[bin_starts],
    }
    return pa.table({name: [value] for name, value in values.items()})
