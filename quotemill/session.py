"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.storage import Storage

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Inputs below this on-disk size can be broadcast and fit in a single task regardless of key skew.
SMALL_INPUT_SETTING = "spark.quotemill.smallInputBytes"
SMALL_INPUT_BYTES = 16 * 1024 * 1024

# Writes a DataFrame to the shared folder and returns a scan of the result.
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("quotemill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            Storage(spark, configured_dir).absolute(configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named subfolder of the shared folder that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    Storage(spark, folder).make_temporary_folder(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that later steps can reuse it even after executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back.

    Unlike `checkpoint`, this provides compression, column pruning and size statistics for the planner.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "stored"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `Materializer` that writes a job's intermediate tables to one temporary folder, deleted on context exit."""
    checkpoint_dir = shared_folder(spark)
    with Storage(spark, checkpoint_dir).borrowed_folder(checkpoint_dir) as folder:
        yield lambda df: _write_and_reload(df, folder)


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def is_small(df: DataFrame) -> bool:
    """Return whether the files and checkpoints read by ``df`` total less than the small-input threshold.

    Uses size metadata only and does not trigger a Spark job.
    """
    spark = df.sparkSession

    def get_size_bytes(leaf: JavaObject) -> int:
        if leaf.nodeName() == "LogicalRDD" and leaf.rdd().isCheckpointed():
            folder = leaf.rdd().getCheckpointFile().get()
            return Storage(spark, folder).size(folder)
        return int(str(leaf.stats().sizeInBytes()))

    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(get_size_bytes(leaves.apply(i)) for i in range(leaves.size()))
    return total_bytes < int(
        spark.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )
