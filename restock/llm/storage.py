"""Intermediate results of corpus jobs, kept where every executor can read them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from restock.session import work_dir, written

# The folders that `stored` wrote within each open `passing_steps`.
_passing: list[list[str]] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one result of this run in the shared folder; nothing exists there yet."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute it nor depend on an executor's memory.

    A ``lasting`` result outlives the :func:`passing_steps` that it's made in.
    """
    folder = new_folder(df.sparkSession, name)
    if _passing and not lasting:
        _passing[-1].append(folder)
    return written(df, folder)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Removes at its end what :func:`stored` wrote within it, but for lasting results.

    Only for jobs that have used up or stored all that they computed by then.
    """
    _passing.append([])
    try:
        yield
    finally:
        for folder in _passing.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
