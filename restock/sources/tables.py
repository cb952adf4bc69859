"""Input tables of the ordering system, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "skus",
    "parties",
    "substitutes",
    "maker_priorities",
    "campaigns",
    "branches",
    "demand_runs",
    "demand",
    "offers",
    "lots",
    "matrices",
    "inbox",
    "snapshots",
    "placed_lines",
    "order_requests",
)


class Tables:
    """Lazily opened input tables of one folder (``<folder>/<name>.parquet``).

    Reading is lazy: Catalyst prunes columns and pushes filters into each scan
    once the operators have named what they use.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    def state(self) -> tuple:
        """Name, size and modification time of every file of the tables; it differs once any table changes."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listFiles(path, True)
        found = []
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        return tuple(sorted(found))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
