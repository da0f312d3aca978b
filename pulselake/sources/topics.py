"""Topics backed by Kafka or by a folder of Parquet files. Both implementations produce the same schema."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.session import repartition_small_scan
from pulselake.sources.folders import Folder
from pulselake.sources.schemas import RECORD_SCHEMA

# By default, Spark's file source ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


def stream_parquet(
    location: Folder, ddl: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or every Parquet file under a folder, as a stream."""
    reader = location.spark.readStream.schema(ddl).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark needs a glob pattern to stream a single file or to wait for a folder that does not exist yet.
    parent, separator, name = location.path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class FolderTopic:
    folder: Folder
    files_per_batch: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""
        return repartition_small_scan(
            stream_parquet(self.folder, RECORD_SCHEMA, self.files_per_batch),
            sized_by=self._files(),
        )

    def read(self) -> DataFrame:
        return repartition_small_scan(self._files())

    def publish(self, records: DataFrame, label: str | None = None) -> None:
        """Append records (`kafka_key`, `kafka_value`, `kafka_ts`) as a new topic partition. Idempotent per label."""
        name = f"records-{label or uuid.uuid4().hex}"
        existing_names = [child.name for child in self.folder.children("records-")]
        if name in existing_names:
            return
        output_df = records.select(
            F.monotonically_increasing_id().alias("kafka_offset"),
            F.lit(len(existing_names)).alias("kafka_partition"),
            F.lit(self.folder.name).alias("kafka_topic"),
            "kafka_ts",
            "kafka_key",
            "kafka_value",
        )
        self.folder.publish(name, output_df.write.parquet)

    def _files(self) -> DataFrame:
        return (
            self.spark.read.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    records_per_batch: int | None = None

    def reader_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Messages are keyed by series, so Kafka partitions can be skewed; this splits large ones across tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def stream(self) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )

    def publish(self, records: DataFrame, label: str | None = None) -> None:
        """Publish records with at-least-once delivery. `label` is ignored, so a retry may produce duplicates."""
        writer = to_kafka_columns(records).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()


Topic = FolderTopic | KafkaTopic


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "offset AS kafka_offset",
        "partition AS kafka_partition",
        "topic AS kafka_topic",
        "timestamp AS kafka_ts",
        "key AS kafka_key",
        "value AS kafka_value",
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    return records.selectExpr("kafka_key AS key", "kafka_value AS value")
