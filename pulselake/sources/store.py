"""A store is the root directory for the platform's tables, streaming checkpoints and exports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pulselake.session import new_scratch_path
from pulselake.sources.folders import SUPERSEDED_DIR, Folder
from pulselake.sources.schemas import PLATFORM_TABLES, Schema
from pulselake.sources.tables import (
    AppendTable,
    UpsertTable,
    Table,
    list_superseded_folders,
)
from pulselake.sources.topics import FolderTopic


@dataclass(frozen=True)
class Store:
    root: Folder
    inherited: Mapping[Schema, Table] = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "Store":
        """Open the store at `path`, creating any missing platform tables."""
        store = cls(Folder(spark, path))
        for schema in PLATFORM_TABLES:
            store[schema].folder.create()
        return store

    @classmethod
    def open(cls, spark: SparkSession, path: "str | Store") -> "Store":
        """Open an existing store, or a folder of `<table>.parquet` snapshots, without writing to it."""
        if isinstance(path, Store):
            return path
        root = Folder(spark, path)
        if not root.exists():
            raise FileNotFoundError(f"There is no store at {path}")
        return cls(root)

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def exports(self) -> Folder:
        return self.root / "exports"

    @property
    def dashboard(self) -> Folder:
        return self.root / "dashboard"

    def __getitem__(self, schema: Schema) -> AppendTable | UpsertTable:
        table_cls = UpsertTable if schema.revisable else AppendTable
        return table_cls(self.root, schema, self.inherited.get(schema))

    def fork(self, *tables: Schema) -> "Store":
        """Return a scratch store that contains only shallow clones of `tables`.

        The clones share this store's files, so no data is copied. Writes to the fork never affect this store.
        """
        return Store(
            Folder(self.spark, new_scratch_path(self.spark)),
            {schema: self[schema] for schema in tables},
        )

    def topic(self, name: str) -> FolderTopic:
        """Return a file-backed substitute for a Kafka topic, creating its folder if needed."""
        folder = self.root / "topics" / name
        folder.create()
        return FolderTopic(folder)

    def checkpoint_of(self, stream_name: str) -> str:
        return (self.root / "checkpoints" / stream_name).path

    def superseded(self) -> list[str]:
        """List the superseded partition versions, exports and dashboard panels left by earlier runs.

        A job deletes only its own output. A retention policy may delete these paths once no query can be reading them.
        """
        folder_lists = (
            list_superseded_folders(folder) + (folder / SUPERSEDED_DIR).children()
            for folder in self.root.children()
        )
        return [folder.path for folders in folder_lists for folder in folders]

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run SQL over the platform tables. `:name` parameters are bound as typed values, never interpolated."""
        for schema in PLATFORM_TABLES:
            self[schema].read().createOrReplaceTempView(schema.name)
        return self.spark.sql(query, args=dict(parameters or {}))
