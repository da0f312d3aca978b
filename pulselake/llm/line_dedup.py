"""Deduplicate lines across documents using an LSM-style index of sorted runs of line hashes.

Documents are processed in batches of ascending doc_id. A batch's distinct line hashes are anti joined (sort-merge)
against the runs of all earlier batches, and the remainder is written as a new run. Every `fan_in` runs at one level
are compacted into one run at the next, so a batch joins only a logarithmic number of runs. Runs are Parquet tables
bucketed and sorted by hash, so the joins shuffle only the incoming batch.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm.batches import iter_texts
from pulselake.llm.frames import (
    enrich_from_lookup,
    bind_once,
    null_to_empty,
    row_join_key,
    encode_utf8,
)
from pulselake.operators.keyed import union_all
from pulselake.session import (
    new_scratch_path,
    get_shuffle_partitions,
    materialize_as_parquet,
)
from pulselake.sources.folders import Folder

_INDEX_ENTRY_SCHEMA = "line_hash binary, doc_id bigint"


@dataclass(frozen=True)
class LineRuns:
    """Index that maps each line hash seen so far to the document that retains the line.

    Each run is a folder `run-A-B` covering the batches in [A, B). Runs are written atomically and are immutable.
    `buckets` must not change for the lifetime of the folder.
    """

    folder: Folder
    buckets: int
    fan_in: int = 3

    @classmethod
    def temporary(cls, spark: SparkSession) -> "LineRuns":
        return cls(
            Folder(spark, new_scratch_path(spark)), get_shuffle_partitions(spark)
        )

    def batch_count(self) -> int:
        return max((span.stop for span in self._spans()), default=0)

    def live_spans(self, batch_count: int) -> list[range]:
        """Return the batch ranges of the runs covering the first `batch_count` batches after compaction."""
        spans, size, stop = [], 1, batch_count
        while stop:
            if stop % (size * self.fan_in):
                spans.append(range(stop - size, stop))
                stop -= size
            else:
                size *= self.fan_in
        return spans[::-1]

    def admit(self, batch_id: int, lines_df: DataFrame) -> DataFrame:
        """Index `lines_df` (line_hash, doc_id) as batch `batch_id` and return the new hashes with their first doc_id.

        Idempotent: an existing batch is not written again, so a partially failed job can be retried.
        """
        batch_span = range(batch_id, batch_id + 1)
        if batch_span not in self._spans():
            new_hashes_df = (
                lines_df.groupBy("line_hash")
                .agg(F.min("doc_id").alias("doc_id"))
                .repartition(self.buckets, "line_hash")
            )
            for span in self.live_spans(batch_id):
                self._compact(span)
                new_hashes_df = new_hashes_df.join(
                    self._bucketed(span).select("line_hash").hint("merge"),
                    "line_hash",
                    "left_anti",
                )
            self._write(batch_span, new_hashes_df)
        return self._read(batch_span)

    def _compact(self, span: range) -> None:
        """Merge the runs one level below into the run for `span`, unless it already exists."""
        if span in self._spans():
            return
        if len(span) == 1:
            raise ValueError(
                f"Batch {span.start} has not been added to {self.folder.path}."
            )
        size = len(span) // self.fan_in
        child_spans = [range(start, start + size) for start in span[::size]]
        for child_span in child_spans:
            self._compact(child_span)
        self._write(
            span, self._read(*child_spans).repartition(self.buckets, "line_hash")
        )

    def _run(self, span: range) -> Folder:
        return self.folder / f"run-{span.start}-{span.stop}"

    def _spans(self) -> list[range]:
        return [
            range(*map(int, run.name.split("-")[1:]))
            for run in self.folder.children("run-")
        ]

    def _write(self, span: range, entries_df: DataFrame) -> None:
        writer = (
            entries_df.write.format("parquet")
            .bucketBy(self.buckets, "line_hash")
            .sortBy("line_hash")
        )
        with self._table_name() as table:
            self.folder.publish(
                self._run(span).name, lambda path: writer.saveAsTable(table, path=path)
            )

    def _read(self, *spans: range) -> DataFrame:
        return self.folder.spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
            *(self._run(span).path for span in spans)
        )

    def _bucketed(self, span: range) -> DataFrame:
        with self._table_name() as table:
            self.folder.spark.sql(
                f"CREATE TABLE {table} ({_INDEX_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION {{path}}",
                path=self._run(span).path,
            )
            return self.folder.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.folder.spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_length: int = 10,
    batches: int = 4,
    runs: LineRuns | None = None,
    first_batch: int = 0,
) -> DataFrame:
    """Remove lines from `text` that occur in an earlier document, and add n_lines and n_dropped.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. Lines whose key has at least `min_length` code points are kept only in the smallest doc_id with that
    key. The result does not depend on the number of `batches`. To deduplicate incrementally against earlier loads,
    pass the same `runs` and set `first_batch` to its `batch_count()` from before the new load.

    All rows are preserved, and empty input yields empty output. Null or empty text counts as one empty line and is
    left unchanged. Runtime is linear in text length. Rows that share an id are treated as one document, and rows with
    a null id as one document that sorts last. Existing n_lines and n_dropped columns are overwritten.
    """
    runs = runs or LineRuns.temporary(docs.sparkSession)
    hashes = F.posexplode(_hash_lines(encode_utf8("text"), min_length)).alias(
        "position", "line_hash"
    )
    lines_df = materialize_as_parquet(
        docs.select(row_join_key().alias("key"), "text")
        .select("key", hashes)
        .filter("line_hash IS NOT NULL")
    )
    lines_df = lines_df.withColumn("doc_id", F.col("key.id").cast("long"))

    batch_col = _assign_batch(lines_df, batches)
    first_seen_df = union_all(
        [
            runs.admit(first_batch + index, lines_df.filter(batch_col == index))
            for index in range(batches)
        ]
    )
    first_seen_df = first_seen_df.toDF("kept_hash", "keeper")
    # Including doc_id in the join key avoids skew: even a line found in a third of all documents is spread evenly.
    join_condition = (F.col("line_hash") == F.col("kept_hash")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("keeper"))
    duplicates_df = (
        lines_df.join(first_seen_df, join_condition, "left_anti")
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )
    # Avoid a broadcast join: positions compress so well that file size is a poor estimate of in-memory size.
    return enrich_from_lookup(
        docs,
        row_join_key(),
        materialize_as_parquet(duplicates_df).hint("merge"),
        _build_deduplicated_columns,
    )


def deduplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """Apply `drop_repeated_lines` without adding the count columns, so that only `text` changes."""
    passthrough_cols = F.struct("*").dropFields("text").alias("row")
    deduplicated_df = drop_repeated_lines(
        docs.select("doc_id", "text", passthrough_cols), **options
    )
    return deduplicated_df.select("row.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


def _hash_lines(text: Column, min_length: int) -> Column:
    """Return a 128-bit hash of each line's key, or null for keys shorter than `min_length`."""

    def hash_key(key: bytes) -> bytes | None:
        # A code point takes at most four bytes, so long keys do not need decoding.
        meets_min_length = (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        )
        return xxhash.xxh3_128_digest(key) if meets_min_length else None

    @F.arrow_udf("array<binary>")
    def line_hashes(texts: pa.Array) -> pa.Array:
        hashes = [
            [hash_key(line.strip()) for line in text.lower().split(b"\n")]
            for text in iter_texts(texts)
        ]
        return pa.array(hashes, pa.list_(pa.binary()))

    return line_hashes(text)


def _assign_batch(lines_df: DataFrame, batches: int) -> Column:
    """Return a batch index below `batches`, range partitioning by doc_id into roughly equal line counts."""
    boundaries = (
        lines_df.agg(
            F.approx_percentile("doc_id", [n / batches for n in range(batches)], 1000)
        ).first()[0]
        or []
    )
    batch_index = sum(
        ((F.col("doc_id") > boundary).cast("int") for boundary in boundaries[1:]),
        F.lit(0),
    )
    return F.coalesce(batch_index, F.lit(batches - 1))


def _build_deduplicated_columns(note: Column) -> dict[str, Column]:
    duplicate_positions = note["positions"]
    lines = F.split(null_to_empty("text"), "\n")

    def concat_retained_lines(all_lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), duplicate_positions
        )
        return F.concat_ws(
            "\n", F.transform(retained_positions, lambda position: all_lines[position])
        )

    return {
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(duplicate_positions), F.lit(0)).cast(
            "long"
        ),
        "text": F.when(duplicate_positions.isNull(), F.col("text")).otherwise(
            bind_once(lines, concat_retained_lines)
        ),
    }
