"""SparkSession setup and helpers for checkpointing, caching, repartitioning and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no min/max statistics, so timestamp filters could not skip row groups.
    TIMESTAMP_TYPE_SETTING: "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Services that share a session rerun the same plans every few seconds, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lookback queries list many small partitions; scheduling a task for each would cost more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.scheduler.mode": "FAIR",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The jobs also work with a user-provided session."""
    builder = SparkSession.builder.appName("pulselake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_timestamp_statistics(batch_df: DataFrame) -> None:
    """Configure the micro-batch's session to write Parquet timestamps with the statistics needed for data skipping.

    This also covers user-provided sessions. A streaming query runs in a cloned session, so other work is unaffected.
    """
    batch_df.sparkSession.conf.set(
        TIMESTAMP_TYPE_SETTING, SETTINGS[TIMESTAMP_TYPE_SETTING]
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The session's folder under `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and f"{urlparse(configured_dir).path.rstrip('/')}/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulselake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but use Parquet for compression, column pruning and accurate planner size estimates.

    The output directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on file sizes. Does not trigger a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(
    rows: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores if at least half of them would otherwise be idle during expensive parsing.

    Large inputs are returned unchanged. A streaming DataFrame has no partition count, so pass a batch read of its
    files as `sized_by`. If there are no files yet, the micro-batch size is unknown and the stream is left unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if sized_by is None else sized_by).rdd.getNumPartitions()
    return rows.repartition(num_cores) if 0 < 2 * num_partitions <= num_cores else rows


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently, so straggler tasks in one job do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
