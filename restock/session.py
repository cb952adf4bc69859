"""Session settings and lineage cutting."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "restock") -> SparkSession:
    """A local session for development and tests: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="restock-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one job's output in the shared folder; nothing exists there yet."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def has_data(spark: SparkSession, folder: str) -> bool:
    """Whether a job has written to ``folder`` before."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str, default: str) -> Iterator[None]:
    before = spark.conf.get(name, default)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Lets each write within it remove its shuffle files once it's done.

    Otherwise they stay on the executors' disks until the driver happens to
    collect garbage, so the steps of a long job pile up.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", "false")


def partitioning_kept(spark: SparkSession) -> AbstractContextManager[None]:
    """Lets joins within it use tables as they are dealt, if by some of the join's keys.

    Otherwise Spark shuffles both sides again by all keys.
    """
    return _setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false", "true")


def written(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back; nothing else of its computation stays on disk."""
    with shuffles_freed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a stage reused by many later stages as a Parquet table in the checkpoint folder.

    The table survives the loss of executors and keeps later plans small.
    Unlike a checkpointed frame it has a known size and separate columns, so
    small stages are broadcast and later stages read only what they use.
    """
    with partitioning_kept(df.sparkSession):
        return written(df, new_folder(df.sparkSession, "stage"))
