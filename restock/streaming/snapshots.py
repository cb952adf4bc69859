"""Batch-numbered Parquet snapshots and the inbox file stream."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INBOX_SCHEMA = "msg_id bigint, kind string, sent_at timestamp_ntz, user_name string, body string"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def snapshot_path(base: str, batch_id: int) -> str:
    """A new folder for one attempt at the snapshot of ``batch_id``.

    A batch that runs again after a failure writes a new attempt beside the
    old one instead of replacing it; readers take one complete attempt of
    each batch, and all complete attempts of one batch hold the same rows.
    """
    return f"{base.rstrip('/')}/batch={batch_id:012d}.{uuid.uuid4().hex}"


def batch_of(path: str) -> int:
    """The batch id of a snapshot folder written by ``write_snapshot``."""
    return int(path.rstrip("/").rsplit("/", 1)[1].split("=", 1)[1].split(".", 1)[0])


def _snapshots(spark: SparkSession, base: str) -> dict[int, str]:
    """A complete snapshot of each batch under ``base``."""
    fs, p = _fs(spark, base)
    found: dict[int, str] = {}
    if not fs.exists(p):
        return found
    for st in fs.listStatus(p):
        path = st.getPath().toString()
        if not (st.isDirectory() and st.getPath().getName().startswith("batch=")):
            continue
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found[batch_of(path)] = max(path, found.get(batch_of(path), ""))
    return found


def all_snapshots(spark: SparkSession, base: str, empty_schema: str) -> DataFrame:
    """The rows of all batches under ``base``, each batch once, or an empty frame of ``empty_schema``."""
    paths = list(_snapshots(spark, base).values())
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], empty_schema)


def write_snapshot(df: DataFrame, base: str, batch_id: int) -> str:
    """Write the snapshot of ``batch_id`` into a new folder and return its path."""
    path = snapshot_path(base, batch_id)
    df.write.mode("errorifexists").parquet(path)
    return path


def inbox_stream(spark: SparkSession, source: str, kinds: tuple[str, ...]) -> DataFrame:
    """Inbox messages of the given kinds as a stream.

    ``source`` is a folder that receives inbox Parquet files, or one such file.
    """
    reader = spark.readStream.schema(INBOX_SCHEMA)
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        stream = reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    else:
        stream = reader.parquet(source)
    return stream.where(F.col("kind").isin(*kinds))


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
