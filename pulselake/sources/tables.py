"""Time-partitioned Parquet tables with three write modes: append, insert-if-absent and upsert.

Files are stored in `<table>/period=<epoch seconds>/write=<name>/`, and reads prune unneeded partitions. Each write is
fully staged and then committed by moving it into its partitions. The write's label is an idempotency key: retrying a
failed commit with the same label completes the remaining moves, so a labelled write is applied exactly once.
"""

import uuid
from abc import ABC, abstractmethod
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pulselake.functions.times import EPOCH, SECOND, floor_datetime, floor_timestamp
from pulselake.operators.keyed import anti_join_stored, is_small_input, overlay
from pulselake.session import cached
from pulselake.sources.folders import Folder
from pulselake.sources.schemas import Schema
from pulselake.sources.topics import stream_parquet

_PERIOD = "period="
_WRITE = "write="
_PART = "part="
# Retain a superseded partition version for this many more writes, since running queries may still be reading it.
_RETENTION_WRITES = 5
_superseded_versions: dict[str, deque[list[Folder]]] = defaultdict(deque)
# A page is the smallest unit that a Parquet reader can skip. The default row limit is ten times larger.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class Table(ABC):
    """Base class with the read and write logic shared by append and upsert tables.

    A table's base data comes from `parent` or, if there is none, from a sibling Parquet snapshot (file or folder)
    named `<name>.parquet`. The base data is never copied or modified.
    """

    def __init__(self, root: Folder, schema: Schema, parent: "Table | None" = None):
        self.spark = root.spark
        self.schema = schema
        self.folder = root / schema.name
        self._staging = self.folder / "_staged"
        self._snapshot = root / f"{schema.name}.parquet"
        self._parent = parent

    def read(
        self,
        since: datetime | None = None,
        periods: Collection[int] | None = None,
        by: str | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to rows at or after `since`, or to `periods` of a sliced table.

        `since` applies to the time column by default. Pass the arrival column as `by` to filter on that instead.
        """
        df = self._read(since, periods, by)
        return self._load([]) if df is None else df

    def is_new(self) -> bool:
        """Return whether the table has no files yet."""
        has_no_base_data = (
            not self._snapshot.exists()
            if self._parent is None
            else self._parent.is_new()
        )
        return has_no_base_data and not self._periods()

    def writes(self) -> list[list[str]]:
        """List the partition and name of each committed write. The list changes whenever the table's data does."""
        return self.folder.descendants(_PERIOD, _WRITE)

    def periods_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partition values of `rows`. The result grows with the time range, not the row count."""
        return {row[0] for row in rows.select(self._period()).distinct().collect()}

    @abstractmethod
    def _current(self, periods: dict[int, Folder]) -> dict[int, Folder]:
        """Return the folder that holds each partition's current data."""

    @abstractmethod
    def _place(self, parts: list[tuple[int, Folder]], label: str) -> list[Folder]:
        """Commit staged parts by moving them into their partitions, and return the destination folders."""

    def _read(
        self, since: datetime | None, periods: Collection[int] | None, by: str | None
    ) -> DataFrame | None:
        min_period = (
            None
            if since is None
            else (floor_datetime(since, self.schema.period) - EPOCH) // SECOND
        )
        folders = self._current(self._periods(min_period, periods))
        df = None if self._parent is None else self._parent._read(since, periods, by)
        if self._parent is None and self._snapshot.exists():
            df = self.spark.read.schema(self.schema.ddl).parquet(self._snapshot.path)
            df = (
                df if periods is None else df.filter(self._period().isin(list(periods)))
            )
        if folders:
            if df is not None and self.schema.revisable:
                df = df.filter(~self._period().isin(*folders))
            written_df = self._load(list(folders.values()), min_period)
            df = written_df if df is None else df.unionByName(written_df)
        return (
            df
            if df is None or since is None
            else df.filter(F.col(by or self.schema.time_column) >= since)
        )

    def _periods(
        self, min_period: int | None = None, among: Collection[int] | None = None
    ) -> dict[int, Folder]:
        all_periods = (
            int(name.removeprefix(_PERIOD))
            for (name,) in self.folder.descendants(_PERIOD)
        )
        selected = (
            p
            for p in all_periods
            if (min_period is None or p >= min_period) and (among is None or p in among)
        )
        return {period: self._folder_of(period) for period in selected}

    def _folder_of(self, period: int) -> Folder:
        return self.folder / f"{_PERIOD}{period}"

    def _period(self) -> Column:
        ts_cols = [
            name
            for name in (self.schema.time_column, self.schema.arrival_column)
            if name
        ]
        max_ts = (
            F.greatest(*ts_cols)
            if len(ts_cols) > 1
            else F.col(*ts_cols) if ts_cols else F.lit(None).cast("timestamp")
        )
        return F.coalesce(
            F.unix_seconds(floor_timestamp(max_ts, self.schema.period)), F.lit(0)
        )

    def _load(
        self, folders: Sequence[Folder], min_period: int | None = None
    ) -> DataFrame:
        if not folders:
            columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self.schema.types.items()
            )
            return self.spark.sql(f"SELECT {columns} LIMIT 0")
        reader = self.spark.read.schema(
            f"{self.schema.ddl}, period bigint, write string"
        )
        df = reader.option("basePath", self.folder.path).parquet(
            *(folder.path for folder in folders)
        )
        return (
            df if min_period is None else df.filter(f"period >= {min_period}")
        ).drop("period", "write")

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in self.schema.types.items())
        )

    def _write(
        self,
        label: str | None,
        stage_fn: Callable[[str], None],
        find_parts: Callable[[Folder], list[tuple[int, Folder]]] | None = None,
    ) -> list[Folder]:
        """Stage a write with `stage_fn`, unless `label` is already staged, then commit any uncommitted parts.

        `find_parts` returns (period, part) pairs, for parts whose folder names do not encode the period.
        """
        staging_dir = self._staging / (label or uuid.uuid4().hex)
        if is_first_attempt := not staging_dir.exists():
            self._staging.publish(staging_dir.name, stage_fn)
        committed = self._place(
            (find_parts or self._parts)(staging_dir), staging_dir.name
        )
        if is_first_attempt and self.schema.revisable:
            for version_dir in committed:
                version_dir.claim()
        # A labelled write keeps its staging directory as an idempotency marker.
        if label is None:
            staging_dir.claim().remove_if_own()
        return committed

    def _parts(self, staging_dir: Folder) -> list[tuple[int, Folder]]:
        return [
            (int(part.name.removeprefix(_PART)), part)
            for part in staging_dir.children(_PART)
        ]

    def _stage_slices(self, rows: DataFrame, path: str) -> None:
        partitioned_df = (
            self._conform(rows)
            .withColumn("part", self._period())
            .hint("rebalance", "part")
        )
        partitioned_df.write.partitionBy("part").parquet(path)


class AppendTable(Table):
    """An append-only table. Its rows are immutable, so it can be used as a streaming source.

    Unless the table is sliced, an entire write goes to the partition of its latest timestamp. This is sufficient for
    lookback queries and keeps the file count low. Only rows dated well after their arrival are written separately;
    otherwise every lookback would scan the whole write until that future time had passed.
    """

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append `rows` and return them as stored. If `label` was already used, return that write's rows instead."""
        is_retry = label is not None and (self._staging / label).exists()
        if self.schema.sliced:
            folders = self._write(label, partial(self._stage_slices, rows))
        else:
            observation = Observation()
            find_parts = partial(self._whole_parts, None if is_retry else observation)
            folders = self._write(
                label, partial(self._stage_whole, rows, observation), find_parts
            )
        if is_retry:
            folders = [
                self.folder / "/".join(names)
                for names in self.folder.descendants(_PERIOD, f"{_WRITE}{label}~")
            ]
        return self._load(folders)

    def insert_absent(
        self, rows: DataFrame, label: str | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Insert and return the rows whose key is not already in the table. Does not deduplicate within `rows`.

        If the key determines the row's timestamp and no row is older than `since`, pass it to prune older partitions.
        """
        existing_df = self._read(since, None, None)
        if existing_df is None:
            return self.append(rows, label)
        key_cols = list(self.schema.key)
        if is_small_input(existing_keys_df := existing_df.select(*key_cols)):
            return self.append(
                rows.join(existing_keys_df, key_cols, "left_anti"), label
            )
        with cached(self._conform(rows)) as incoming_df:
            return self.append(
                anti_join_stored(incoming_df, existing_keys_df, key_cols), label
            )

    def added(self) -> DataFrame:
        """Return the rows written to this table, excluding base data from its parent or snapshot."""
        return self._load(list(self._periods().values()))

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Assign IDs that increase with each run's timestamp, without reading the table.

        IDs are unique as long as each run has at most 1,000 rows and runs are at least one millisecond apart.
        """
        time_col = self.schema.time_column
        sorted_df = rows.repartition(time_col).sortWithinPartitions(time_col)
        return sorted_df.withColumn(
            "id", F.unix_micros(time_col) + F.monotonically_increasing_id() % 1000
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all existing and future rows. Set `files_per_batch` only if order is irrelevant: it can split writes."""
        stream_df = stream_parquet(self.folder, self.schema.ddl, files_per_batch)
        if self._parent is not None:
            return self._parent.stream(files_per_batch).unionByName(stream_df)
        if self._snapshot.exists():
            return stream_parquet(
                self._snapshot, self.schema.ddl, files_per_batch
            ).unionByName(stream_df)
        return stream_df

    def _current(self, periods: dict[int, Folder]) -> dict[int, Folder]:
        return periods

    def _part(self) -> Column:
        time_col = self.schema.time_column
        arrival_col = self.schema.arrival_column
        return (
            F.when(
                F.col(time_col) > F.col(arrival_col) + self.schema.period, 1
            ).otherwise(0)
            if arrival_col
            else F.lit(0)
        )

    def _latest_periods(self) -> list[Column]:
        """Return aggregates for each part's maximum period, aliased to its folder name. Empty parts yield null."""
        return [
            F.max(F.when(self._part() == part, self._period())).alias(f"{_PART}{part}")
            for part in (0, 1)
        ]

    def _stage_whole(
        self, rows: DataFrame, observation: Observation, path: str
    ) -> None:
        # Add `part` after observe() so that, when it is a literal, the writer sees a constant and skips its sort.
        observed_df = self._conform(rows).observe(observation, *self._latest_periods())
        output_df = observed_df.withColumn("part", self._part())
        options = {}
        if self.schema.clustered:
            # This replaces the writer's implicit sort on the partition column.
            period = floor_timestamp(self.schema.time_column, self.schema.period)
            output_df = output_df.sortWithinPartitions("part", period, *self.schema.key)
            options = _SMALL_PAGE_OPTIONS
        output_df.write.options(**options).partitionBy("part").parquet(path)

    def _whole_parts(
        self, observation: Observation | None, staging_dir: Folder
    ) -> list[tuple[int, Folder]]:
        """Pair each staged part with its period from `observation`. Only a retry has to scan the staged files."""
        if not (parts := staging_dir.children(_PART)):
            return []
        if observation is None:
            max_periods = (
                self.spark.read.schema(self.schema.ddl)
                .parquet(staging_dir.path)
                .agg(*self._latest_periods())
                .first()
            )
        else:
            max_periods = observation.get
        return [(max_periods[part.name], part) for part in parts]

    def _place(self, parts: list[tuple[int, Folder]], label: str) -> list[Folder]:
        return [
            part.move_to(
                self._folder_of(period)
                / f"{_WRITE}{label}~{part.name.removeprefix(_PART)}"
            )
            for period, part in parts
        ]


class UpsertTable(Table):
    """A copy-on-write table, split by period, with one row per key. Supports only one writer at a time.

    A write atomically replaces each affected partition with a new version. A writer deletes only the superseded
    versions that it created. Versions from earlier runs are retained, and `list_superseded_folders` lists them.
    """

    def upsert(
        self, rows: DataFrame, label: str | None = None, since: datetime | None = None
    ) -> None:
        """Upsert `rows` by key: replace matching rows, insert new ones and leave the rest unchanged."""
        self.merge(rows, partial(overlay, keys=self.schema.key), label, since)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
        since: datetime | None = None,
    ) -> None:
        """Overwrite the partitions affected by `rows` with `merge_fn(existing, rows)`. Idempotent per label.

        If `rows` are known to cover the range starting at `since`, pass it to avoid an extra scan of `rows`.
        """

        def stage(path: str) -> None:
            updates_df = self._conform(rows)
            if since is not None:
                # An older row would create a new version of a partition that was not read, losing its existing rows.
                range_check = F.assert_true(
                    F.col(self.schema.time_column) >= since,
                    f"A row is older than {since}",
                )
                existing_df = self.read(floor_datetime(since, self.schema.period))
                self._stage_slices(
                    merge_fn(existing_df, updates_df.filter(range_check.isNull())), path
                )
            elif self.is_new():
                self._stage_slices(updates_df, path)
            else:
                with cached(updates_df):
                    self._stage_slices(
                        merge_fn(
                            self.read(periods=self.periods_of(updates_df)), updates_df
                        ),
                        path,
                    )

        self._write(label, stage)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with `rows`. Idempotent per label."""

        def stage(path: str) -> None:
            self._stage_slices(rows, path)
            for period in (
                self.periods_of(self.read()) if self.schema.time_column else [0]
            ):
                (Folder(self.spark, path) / f"{_PART}{period}").create()

        self._write(label, stage)

    def _current(self, periods: dict[int, Folder]) -> dict[int, Folder]:
        return {
            period: versions[-1]
            for period, folder in periods.items()
            if (versions := folder.children(_WRITE))
        }

    def _place(self, parts: list[tuple[int, Folder]], label: str) -> list[Folder]:
        current = self._current(self._periods(among=dict(parts)))
        committed = []
        for period, part in parts:
            next_version = (
                int(current[period].name.removeprefix(_WRITE)) + 1
                if period in current
                else 0
            )
            committed.append(
                part.move_to(self._folder_of(period) / f"{_WRITE}{next_version:010d}")
            )
        superseded = _superseded_versions[self.folder.path]
        superseded.append(list(current.values()))
        for version_dir in (
            superseded.popleft() if len(superseded) > _RETENTION_WRITES else ()
        ):
            version_dir.remove_if_own()
        return committed


def list_superseded_folders(table_dir: Folder) -> list[Folder]:
    """List a table's superseded partition versions. Append-only tables have none."""
    versions_by_partition = (
        [
            write_dir
            for write_dir in partition_dir.children(_WRITE)
            if write_dir.name.removeprefix(_WRITE).isdigit()
        ]
        for partition_dir in table_dir.children(_PERIOD)
    )
    return [
        version_dir
        for versions in versions_by_partition
        for version_dir in versions[:-1]
    ]
