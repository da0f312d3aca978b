"""Helpers for streaming rows through a Python task while materializing only a few megabytes of objects at a time."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_SLICE_BYTES = 2 << 20
_MAX_SLICE_ROWS = 512
# Estimated Python object overhead per row, excluding string and binary contents.
_ROW_OVERHEAD_BYTES = 256


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Apply `func` to each partition's rows in order, producing rows with schema `ddl`. Data is transferred via Arrow."""
    return map_partition_batches(df, lambda batches: func(_iter_rows(batches)), ddl)


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Like `map_partition_rows`, but `func` receives Arrow record batches instead of rows."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            func(batches), _estimate_row_bytes, _MAX_SLICE_BYTES
        ):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*chunk), schema)
                ],
                schema,
            )

    return df.mapInArrow(process_partition, ddl)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code, so executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def chunk_by_size[T](
    items: Iterable[T], get_size: Callable[[T], int], target_size: float
) -> Iterator[list[T]]:
    """Group consecutive `items` into chunks, yielding each chunk once its size reaches or exceeds `target_size`."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += get_size(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def slices(texts: pa.Array, max_bytes: int = _MAX_SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `max_bytes` each, never splitting a text. `texts` must not contain nulls."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start_indices = np.flatnonzero(
        np.diff(end_offsets // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, start_indices, [*start_indices[1:], len(texts)])


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    for row_slice in slices(texts):
        yield from texts[row_slice].to_pylist()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_SLICE_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _MAX_SLICE_ROWS).columns
                )
            )


def _estimate_row_bytes(row: Sequence) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        len(value) for value in row if isinstance(value, (str, bytes))
    )
