"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in shuffled order, and again in further
epochs.  A copy's virtual finish time is the number of words its source has
sent by its end, divided by the source's weight.  Sorting all copies by that
time interleaves the sources in proportion to their weights, and cutting the
order where the budget is spent gives each source its share: a source that has
sent all its epochs leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.llm.storage import documents, stored

# Words (and documents) of one source that are summed in one task.
SLICE_WORDS = 2_000_000


def lane(source: str = "source") -> Column:
    """A source's name as a join key: names order by code point, null last."""
    return F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source)))


def rotating_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``lane, weight`` with the given weights in turn for the sources in order; one row for each source."""
    place = F.row_number().over(Window.orderBy("lane")) - 1
    return docs.select(lane().alias("lane")).distinct().select(
        "lane", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).alias("weight")
    )


def identity(docs: DataFrame) -> Column:
    """Tells rows apart that repeat a doc_id; rows alike in all columns are interchangeable."""
    return F.xxhash64(*[docs[c] for c in docs.columns])


def targets(sources: DataFrame, epochs: int) -> DataFrame:
    """Add ``target`` and the virtual time ``cut`` at which the budget is spent to ``lane, weight, source_size``.

    The budget is the size of all sources.  Sources whose epochs end first, in
    order of epochs * size / weight, are filled; the cut is where the others
    share what they leave.
    """
    cap = F.col("source_size") * epochs
    by_end = Window.orderBy("ends", "lane")
    filled = F.coalesce(F.sum(cap).over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    levels = sources.withColumn("ends", cap / F.col("weight")).withColumn(
        "level", (F.sum("source_size").over(whole) - filled) / open_weight
    )
    cut = F.max(F.when(F.col("level") <= F.col("ends"), F.col("level"))).over(whole)
    return levels.withColumn("cut", cut).select(
        "lane", "weight", "source_size", "cut", F.least(cap.cast("double"), F.col("weight") * F.col("cut")).alias("target")
    )


def queued(docs: DataFrame, weights: DataFrame, epochs: int = 3, seed: int = 1) -> DataFrame:
    """Every copy of every document: ``doc_id, row, size, source_size, target, epoch, finish, taken``.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored, and
    rows that repeat a document are documents of their own.  A size is a number
    of words; null, empty and blank texts have none.  ``finish`` is the virtual
    finish time.  ``taken`` marks copies before the cut; a document under way
    at the cut is taken if at least half of it was sent.  The order depends
    only on doc_id and ``seed``.  An empty table gives an empty result.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) / F.lit(float(2**53))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = stored(docs.select("doc_id", lane().alias("lane"), words.alias("size"), draw.alias("draw"), identity(docs).alias("row")), "sizes")
    sources = sizes.groupBy("lane").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sum(F.col("size") + 1) / SLICE_WORDS).alias("slices")
    )
    sources = stored(targets(sources.join(weights, "lane"), epochs).join(sources.select("lane", "slices"), "lane"), "sources")
    # A source's running total: totals of the slices before, then a running total inside each slice.
    sliced = sizes.join(sources.select("lane", "slices"), "lane").withColumn("slice", F.floor(F.col("draw") * F.col("slices")))
    before = Window.partitionBy("lane").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("lane", "slice").agg(F.sum("size").alias("sum")).select(
        "lane", "slice", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sent")
    )
    inside = Window.partitionBy("lane", "slice").orderBy("draw", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    running = sliced.withColumn("inside", F.sum("size").over(inside)).join(starts, ["lane", "slice"])
    copies = running.join(sources.drop("slices"), "lane").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    sent = F.col("epoch") * F.col("source_size") + F.col("sent") + F.col("inside")
    return copies.select(
        "doc_id", "row", "size", "source_size", "target", "epoch", (sent / F.col("weight")).alias("finish"),
        ((sent - F.col("size") / 2) <= F.col("cut") * F.col("weight")).alias("taken"),
    )


def mixed(docs: DataFrame, weights: DataFrame, epochs: int = 3) -> DataFrame:
    """The mix itself: documents with their own columns, repeated as often as taken, in order of virtual finish time."""
    picks = queued(docs, weights, epochs).where("taken").select("doc_id", "row", "finish")
    # Equal rows are queued one by one, so each of their picks needs just one of them.
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["doc_id"], identity(docs).alias("row"))
    return whole.dropDuplicates(["doc_id", "row"]).join(picks, ["doc_id", "row"]).orderBy("finish", "doc_id", "row").select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 1, 2, 3 in turn and is as large as the corpus."""
    docs = documents(spark, folder)
    copies = queued(docs, rotating_weights(docs))
    return copies.groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")
    )
