"""Document fingerprinting by content-defined chunking, using FastCDC's normalised gear hash (Xia et al., 2016).

A chunk ends where a rolling hash of the last 16 bytes has enough leading zero bits. Boundaries depend on local
content, so an insertion changes only the chunks that it touches. A fingerprint is the set of a text's chunks.
Each chunk is encoded in 64 bits: a 56-bit digest, plus the chunk length in the low byte, which serves as its weight.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import slices
from pulselake.llm.frames import encode_utf8

_LENGTH_MASK = 0xFF
_HASH_BITS = 16
# A fixed pseudorandom number for each byte value.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) >> _HASH_BITS for value in range(256)],
    np.uint16,
)
# Small enough for the rolling hash computation to fit in the CPU cache.
_MAX_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. Boundaries are four times rarer below `normal` than above, reducing size variance."""

    shortest: int = 8
    normal: int = 32
    longest: int = 128

    def __post_init__(self):
        if not 2 <= self.shortest <= self.normal <= self.longest <= _LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must ascend, from at least 2 to at most {_LENGTH_MASK}."
            )


def chunk_set(text: Column | str, config: ChunkingConfig = ChunkingConfig()) -> Column:
    """Return the sorted, distinct chunk hashes of the full text. Null or empty text yields an empty array."""

    @F.arrow_udf("array<long>")
    def chunk_sets(texts: pa.Array) -> pa.Array:
        batches = (
            texts[batch_slice].to_pylist()
            for batch_slice in slices(texts, _MAX_BATCH_BYTES)
        )
        return pa.array(
            [
                chunks
                for batch in batches
                for chunks in _compute_chunk_sets(batch, config)
            ],
            pa.list_(pa.int64()),
        )

    return chunk_sets(encode_utf8(text))


def fingerprint_documents(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add or overwrite the columns `chunks` (the `chunk_set` of `text`) and `fingerprint` (its digest).

    Rows are processed independently with no shuffle, and identical texts get identical values regardless of id.
    Long texts are not truncated, null text is treated as empty, and empty input yields empty output.
    """
    return docs.withColumn("chunks", chunk_set("text", config)).withColumn(
        "fingerprint", digest("chunks")
    )


def containment(chunks: Column | str, other_chunks: Column | str) -> Column:
    """Return the fraction of the bytes in `chunks` that also occur in `other_chunks`, from 0 to 1.

    If `chunks` is empty, the result is 1 when `other_chunks` is also empty, and 0 otherwise.
    """
    ratio = F.try_divide(
        _total_chunk_bytes(F.array_intersect(chunks, other_chunks)),
        _total_chunk_bytes(chunks),
    )
    return F.coalesce(ratio, (F.size(other_chunks) == 0).cast("double"))


def digest(chunks: Column | str) -> Column:
    """Return a deterministic 32-character hex digest of a chunk set."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), chunks)), 16, "0") for seed in range(2)
    )
    return F.lower(F.concat(*halves))


def _total_chunk_bytes(chunks: Column | str) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
    )


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at every byte. Each vectorised pass doubles the window size."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    window_size = 1
    while window_size < _HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << np.uint16(window_size)
        window_size *= 2
    return hashes


def _compute_chunk_sets(texts: list[bytes], config: ChunkingConfig) -> list[np.ndarray]:
    # Prefix every text with the same padding so that its first boundary does not depend on the previous text.
    padding = bytes(_HASH_BITS)
    data = padding + padding.join(texts)
    hashes = compute_gear_hashes(data)
    threshold = (1 << _HASH_BITS) // config.normal
    find_strict = (hashes < threshold // 2).tobytes().find
    find_loose = (hashes < threshold * 2).tobytes().find
    min_size = config.shortest
    normal_size = config.normal
    max_size = config.longest
    hash_chunk = xxhash.xxh3_64_intdigest

    chunk_sets, text_end = [], 0
    for text in texts:
        start, chunks = text_end + len(padding), set()
        text_end = start + len(text)
        while start < text_end:
            end = (
                find_strict(1, start + min_size - 1, start + normal_size) + 1
                or find_loose(1, start + normal_size, start + max_size) + 1
                or start + max_size
            )
            if end > text_end:
                end = text_end
            chunks.add(hash_chunk(data[start:end]) & ~_LENGTH_MASK | end - start)
            start = end
        chunk_sets.append(
            np.sort(np.fromiter(chunks, np.uint64, len(chunks)).view(np.int64))
        )
    return chunk_sets
