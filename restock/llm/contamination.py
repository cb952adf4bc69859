"""Benchmark passages in a corpus: an exact join of word windows by their rarest shingle.

A benchmark item is cut into windows of consecutive words (an item of fewer
words is one window).  A window stands in a document only if all its shingles
do, so it is enough to look for one of them, and the rarest in the corpus
brings the fewest candidates.  Each candidate says where the window would have
to start; it counts if the document is long enough there and the words are the
same.

Words are runs of letters, digits and bytes outside ASCII; A-Z equals a-z.
Documents are read as byte arrays in Arrow batches, whole however long.  A null
text has no words.  Repeated documents are judged each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.llm.storage import documents, stored
from restock.llm.text import Pass, Words, mixed, passes, words

WINDOW = 10
SHINGLE = 3
# Size of the table of shingle marks that every task gets: 2**23 bits are 1 MB however large the benchmark is.  A fuller
# table lets more candidates through, which the join then drops.
MARK_BITS = 23

# What each byte counts as: its small letter, or a space between words.
_KEPT = np.full(256, 32, np.uint8)
_KEPT[128:] = np.arange(128, 256)
_KEPT[48:58] = np.arange(48, 58)
_KEPT[65:91] = _KEPT[97:123] = np.arange(97, 123)

_STEP = np.uint64(0x9E3779B97F4A7C15)


def split(texts: pa.Array) -> Iterator[tuple[Pass, Words]]:
    """Words of a column of texts, some documents at a time, with the bytes they stand in."""
    for part in passes(texts):
        plain = Pass(part.first, part.last, _KEPT[part.data], part.offsets)
        yield plain, words(plain)


def shingle_hashes(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every ``length`` consecutive words of one document: the first word's number and a hash of them."""
    first = np.arange(max(len(found.hashes) - length + 1, 0))
    document = np.searchsorted(found.offsets, first, "right")
    first = first[first + length <= found.offsets[np.minimum(document, len(found.offsets) - 1)]]
    total = np.zeros(len(first), np.uint64)
    for i in range(length):
        total = (total ^ found.hashes[first + i]) * _STEP + np.uint64(i + 1)
    return first, mixed(total ^ np.uint64(length))


@dataclass(frozen=True)
class Marks:
    """A bit for each wanted shingle, and the shingle lengths there are."""

    bits: np.ndarray
    lengths: tuple[int, ...]

    def wanted(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64((1 << MARK_BITS) - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def marks(shingles: DataFrame) -> Marks:
    """The marks of ``shingles`` (``shingle, length``): at most 2**17 numbers reach the driver."""
    place = F.col("shingle").bitwiseAND((1 << MARK_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    rows = shingles.groupBy(F.shiftright(place, 6).alias("slot")).agg(
        F.bit_or(bit).alias("bits"), F.collect_set("length").alias("lengths")
    ).collect()
    bits = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    for r in rows:
        bits[r.slot] = r.bits % (1 << 64)
    return Marks(bits, tuple(sorted({n for r in rows for n in r.lengths})))


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every window of every item with a text: ``item_id, window_id, words, shingles`` (each with its hash, length and place)."""
    schema = "item_id string, words array<string>, shingles array<struct<shingle:bigint,length:int,place:int>>"
    shape = pa.list_(pa.struct([("shingle", pa.int64()), ("length", pa.int32()), ("place", pa.int32())]))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in split(batch["text"]):
                lists = {n: shingle_hashes(found, n) for n in range(1, SHINGLE + 1)}
                text = part.data.tobytes()
                for doc in range(part.documents):
                    first, last = found.offsets[doc : doc + 2]
                    spelled = [text[a:b].decode() for a, b in zip(found.starts[first:last], found.ends[first:last])]
                    length = min(SHINGLE, len(spelled))
                    if not spelled:
                        continue
                    starts, hashes = lists[length]
                    own = hashes[np.searchsorted(starts, first) : np.searchsorted(starts, last)].view(np.int64)
                    cuts = [spelled[i : i + size] for i in range(max(len(spelled) - size + 1, 1))]
                    held = [
                        [{"shingle": int(own[i + j]), "length": length, "place": j} for j in range(len(cut) - length + 1)]
                        for i, cut in enumerate(cuts)
                    ]
                    name = pa.array([batch["item_id"][part.first + doc].as_py()] * len(cuts), pa.string())
                    yield pa.record_batch({"item_id": name, "words": cuts, "shingles": pa.array(held, shape)})

    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(windows, schema)
    return stored(rows.withColumn("window_id", F.monotonically_increasing_id()), "windows")


def shingle_counts(docs: DataFrame, wanted: Marks) -> DataFrame:
    """How often each wanted shingle stands in the corpus (``shingle, found``), added up in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in split(batch["text"]):
                for length in wanted.lengths:
                    hashes = shingle_hashes(found, length)[1]
                    values, times = np.unique(hashes[wanted.wanted(hashes)], return_counts=True)
                    yield pa.record_batch({"shingle": values.view(np.int64), "found": times.astype(np.int64)})

    rows = docs.select("text").mapInArrow(count, "shingle bigint, found bigint")
    return rows.groupBy("shingle").agg(F.sum("found").alias("found"))


def candidates(docs: DataFrame, wanted: Marks, size: int) -> DataFrame:
    """``doc_id, n_words, near`` for every document: where wanted shingles stand, each with the words around it.

    ``around`` holds the words from ``before`` words ahead of the shingle to the
    end of the last window that could hold it.
    """
    schema = "doc_id bigint, n_words bigint, near array<struct<shingle:bigint,word:bigint,before:int,around:string>>"

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in split(batch["text"]):
                hits = [shingle_hashes(found, length) for length in wanted.lengths]
                hits = [(first[keep], hashes[keep]) for first, hashes in hits for keep in [wanted.wanted(hashes)]]
                first = np.concatenate([f for f, _ in hits]) if hits else np.zeros(0, np.int64)
                hashes = np.concatenate([h for _, h in hits]) if hits else np.zeros(0, np.uint64)
                order = np.argsort(first, kind="stable")
                first, hashes = first[order], hashes[order]
                document = np.searchsorted(found.offsets, first, "right") - 1
                start = np.maximum(first - size + 1, found.offsets[document])
                end = np.minimum(first + size, found.offsets[document + 1])
                text = part.data.tobytes()
                around = [text[a:b].decode() for a, b in zip(found.starts[start], found.ends[end - 1])]
                near = pa.StructArray.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(first - found.offsets[document]),
                     pa.array((first - start).astype(np.int32)), pa.array(around, pa.string())],
                    ["shingle", "word", "before", "around"],
                )
                ends = np.searchsorted(document, np.arange(part.documents + 1)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(part.first, part.documents),
                    "n_words": np.diff(found.offsets).astype(np.int64), "near": pa.ListArray.from_arrays(ends, near),
                })

    return docs.select("doc_id", "text").mapInArrow(look, schema)


def occurrences(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Every document (``row, doc_id, n_words``), and where windows of items stand in them (``row, item_id, first, last``).

    ``row`` tells repeated documents apart; ``last`` is exclusive.
    """
    windows = item_windows(items, size)
    shingles = windows.select("window_id", F.explode("shingles").alias("s")).select("window_id", "s.*")
    counts = shingle_counts(docs, marks(shingles.select("shingle", "length").distinct()))
    # A shingle that no document holds is the rarest of all: its window stands nowhere.
    rarest = shingles.join(counts, "shingle", "left").groupBy("window_id").agg(
        F.min(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "shingle", "place", "length")).alias("r")
    )
    rarest = stored(rarest.where("r.found > 0").select("window_id", "r.shingle", "r.place", "r.length"), "rarest")
    rows = candidates(docs, marks(rarest), size).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "candidates")
    near = rows.select("row", "n_words", F.explode("near").alias("n")).select("row", "n_words", "n.*")
    keyed = rarest.join(windows.select("window_id", "item_id", "words"), "window_id").drop("length")
    first = F.col("word") - F.col("place")
    held = F.slice(F.filter(F.split("around", " +"), lambda w: w != ""), F.col("before") - F.col("place") + 1, F.size("words"))
    fits = (first >= 0) & (first + F.size("words") <= F.col("n_words")) & (F.col("before") >= F.col("place"))
    found = near.join(keyed, "shingle").where(fits).where(held == F.col("words"))
    found = found.select("row", "item_id", first.alias("first"), (first + F.size("words")).alias("last")).distinct()
    return rows.select("row", "doc_id", "n_words"), found


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every document: words inside any window that an item shares with it, and those items.

    ``items`` are ids as text, in order; repeated items count once.
    """
    rows, found = occurrences(docs, items, size)
    spans = found.groupBy("row", "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("row").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("first", F.coalesce(F.max("last").over(earlier), F.lit(0)))
    hit = spans.withColumn("own", F.greatest(F.col("last") - begin, F.lit(0))).groupBy("row").agg(F.sum("own").alias("n_hit"))
    named = found.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    none = F.array().cast("array<string>")
    return rows.join(hit.join(named, "row"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, ten words at a time."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = contamination(documents(spark, folder), items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
