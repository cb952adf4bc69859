"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new load is
reduced to its distinct digests first, so copies never gather in one task;
the sorted digests are then merged against the index without moving the
index, and those it lacks are appended.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.storage import documents, new_folder, stored


class DigestIndex:
    """Digests of every text admitted so far, with the document that holds each.

    ``folder`` keeps the index between runs, with the number of buckets that it
    was made with: ``buckets``, or else the session's number of shuffle
    partitions at that time.  Admitting the same rows again changes nothing, so
    a load that was interrupted can simply be repeated.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark, folder = spark, folder.rstrip("/")
        self.buckets = self._layout(folder, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.table = f"digests_{sha256(folder.encode()).hexdigest()[:32]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{self.table}` (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{folder}/digests'"
        )
        spark.catalog.refreshTable(self.table)

    def _layout(self, folder: str, buckets: int) -> int:
        """The number of buckets stored with the index; a new index stores the given one."""
        path, number = f"{folder}/layout", self.spark.range(1).select(F.lit(buckets).alias("buckets"))
        number.write.mode("ignore").parquet(path)
        layout = self.spark.read.schema("buckets int").parquet(path)
        if layout.isEmpty():  # The first write was interrupted.
            number.write.mode("append").parquet(path)
            layout = self.spark.read.schema("buckets int").parquet(path)
        return layout.first()[0]

    def admit(self, docs: DataFrame) -> DataFrame:
        """``doc_id, digest, keep_id, group_size, kept`` for every row of ``docs`` (``doc_id, text``), after adding its new texts.

        A text that the index holds keeps its earlier document.  Of equal new
        texts the largest doc_id stays.  ``group_size`` counts the equal rows of
        this load.  A null text equals an empty one; rows that repeat a doc_id
        and its text are marked alike.  Other columns are ignored.
        """
        digests = docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
        digests = stored(digests, "digests")
        groups = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size")), "groups")
        index = self.spark.table(self.table)
        fresh = groups.hint("merge").join(index.hint("merge"), "digest", "left_anti")
        fresh.select("digest", F.col("newest").alias("keep_id")).repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        owners = groups.hint("merge").join(self.spark.table(self.table), "digest").select("digest", "keep_id", "group_size")
        return (
            digests.join(stored(owners, "owners"), "digest")
            .select("doc_id", "digest", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"))
        )


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents whose text is new to ``index``, one row for each text, with all their columns."""
    kept = index.admit(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi").dropDuplicates(["doc_id"])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, from a first load into an empty index."""
    marked = DigestIndex(spark, new_folder(spark, "index")).admit(documents(spark, folder))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
