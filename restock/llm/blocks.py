"""Corpus-wide questions asked block by block.

Documents are dealt into blocks of bounded size that are stored once.  A pass
over the blocks sums up each block's keys (hashes of words or passages) with
two values for each; the keys of all blocks are then combined, and every block
gets the combined values of its own keys back.  A key that is in every
document costs one entry for each block, and neither texts nor keys are ever
gathered in one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm import text as tx
from restock.llm.storage import new_folder, stored

BLOCK_BYTES = 8 << 20
# Bytes of text that one numpy pass works on: small enough for a processor's cache.
PASS_BYTES = 1 << 18
ENTRIES = "share int, block long, topic int, keys binary, first binary, second binary"
TOTALS = -1
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def packed(values: np.ndarray) -> bytes:
    """64-bit values by byte place, compressed: the places that are alike in most values take hardly any room."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, each as its distance from the one before."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


class Answers:
    """Combined values for a block's keys, by topic."""

    def __init__(self, table: pa.Table):
        topics = np.array(table.column("topic").to_pylist(), np.int64)
        columns = [table.column(c).to_pylist() for c in ("keys", "first", "second")]
        self.found: dict[int, Entries] = {}
        for topic in np.unique(topics):
            lists = [(unpacked_keys(columns[0][i]), unpacked(columns[1][i], np.int64), unpacked(columns[2][i], np.int64)) for i in np.flatnonzero(topics == topic)]
            # Each list holds the keys of one range.
            lists.sort(key=lambda entries: entries[0][0])
            self.found[int(topic)] = tuple(map(np.concatenate, zip(*lists)))

    def complete(self, topic: int, keys: np.ndarray) -> None:
        """Put back the keys of an answer that came without: all that the block asked for, in any order and number."""
        if topic in self.found:
            self.found[topic] = np.unique(keys), *self.found[topic][1:]

    def look_up(self, topic: int, keys: np.ndarray) -> Entries:
        """Whether each key has an answer, and its two values (0 without one)."""
        known, first, second = self.found.get(topic, (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)))
        if not len(known):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        there = known[place] == keys
        return there, np.where(there, first[place], 0), np.where(there, second[place], 0)


def grouped(keys: np.ndarray, first: np.ndarray, second: np.ndarray, combine: tuple[np.ufunc, np.ufunc]) -> Entries:
    """One entry for each distinct key, sorted, with its values combined."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    if not len(keys):
        return keys, first, second
    return keys[begins], combine[0].reduceat(first[order], begins), combine[1].reduceat(second[order], begins)


SUMS = np.add, np.add
RANGE = np.minimum, np.maximum


class Blocks:
    """Documents (``doc_id, text``) stored by block, so that each pass finds a block's documents together without moving them."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = docs.sparkSession
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.count = max(1, -(-size // block_bytes))
        dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).alias("block"))
        name = f"blocks_{uuid.uuid4().hex}"
        buckets = min(self.count, 10_000)
        writer = dealt.repartition(buckets, "block").write.bucketBy(buckets, "block").sortBy("block")
        writer.option("path", new_folder(spark, "blocks")).saveAsTable(name)
        self.table = spark.table(name)

    def each(self, run: Callable[[pa.Table, Answers], pa.Table], schema: str, answers: DataFrame | None = None) -> DataFrame:
        """Run a function on every block's documents and the answers it got."""
        if answers is None:
            answers = self.table.sparkSession.createDataFrame([], ENTRIES).drop("share")

        def both(docs: pa.Table, replies: pa.Table) -> pa.Table:
            return run(docs, Answers(replies))

        return self.table.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(both, schema)

    def asked(
        self,
        ask: Callable[[tx.Pass, np.ndarray, Answers], Iterable[tuple[int, Entries]]],
        combine: tuple[np.ufunc, np.ufunc],
        only_differing: bool,
        answers: DataFrame | None = None,
        with_keys: bool = True,
    ) -> DataFrame:
        """Combine what ``ask`` finds in all documents: ``block, topic, keys, first, second`` with each block's own keys.

        ``ask`` gets some whole documents of a block, their ids and the block's
        earlier answers; it gives topics with keys and two values for each.
        ``only_differing`` leaves out keys whose combined values are equal.
        Without ``with_keys``, only the first key of each list is stored, and
        whoever reads the answers finds the others in the block's texts again
        (``Answers.complete``).
        Rows with block -1 are for ``totals``.
        """
        shares = self.count

        def summed(docs: pa.Table, replies: Answers) -> pa.Table:
            found: dict[int, list[Entries]] = {}
            for part, ids in block_passes(docs):
                for topic, entries in ask(part, ids, replies):
                    found.setdefault(topic, []).append(grouped(*entries, combine))
            block = docs.column("block")[0].as_py() if len(docs) else 0
            rows = []
            for topic, lists in found.items():
                keys, first, second = grouped(*map(np.concatenate, zip(*lists)), combine)
                share = ((keys >> np.uint64(32)) * np.uint64(shares)) >> np.uint64(32)
                cuts = np.searchsorted(share, np.arange(shares + 1))
                for s in np.flatnonzero(np.diff(cuts)):
                    own = slice(cuts[s], cuts[s + 1])
                    rows.append((int(s), block, topic, packed_keys(keys[own]), packed(first[own]), packed(second[own])))
            return entry_table(rows)

        def merged(entries: pa.Table) -> pa.Table:
            rows = []
            for topic in sorted(set(entries.column("topic").to_pylist())):
                some = entries.filter(pa.compute.equal(entries.column("topic"), topic)).to_pylist()
                parts = [[unpacked_keys(r["keys"]) for r in some], *([unpacked(r[c], np.int64) for r in some] for c in ("first", "second"))]
                keys, first, second = grouped(*map(np.concatenate, parts), combine)
                sums = np.array([np.count_nonzero(first > 0)]), np.array([first.sum()])
                rows.append((0, TOTALS, topic, b"", sums[0].tobytes(), sums[1].tobytes()))
                if only_differing:
                    keep = first != second
                    keys, first, second = keys[keep], first[keep], second[keep]
                for row, own in zip(some, parts[0]):
                    place = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                    place = place[keys[place] == own] if len(keys) else place[:0]
                    if len(place):
                        listed = keys[place if with_keys else place[:1]]
                        rows.append((row["share"], row["block"], topic, packed_keys(listed), packed(first[place]), packed(second[place])))
            return entry_table(rows)

        asks = self.each(summed, ENTRIES, answers)
        return stored(asks.groupBy("share").applyInArrow(merged, ENTRIES), "answers").drop("share")


def totals(answers: DataFrame, topic: int) -> tuple[int, int]:
    """Of all distinct keys of a topic: how many have a first value above 0, and the sum of first values."""
    counts = 0, 0
    for row in answers.where((F.col("block") == TOTALS) & (F.col("topic") == topic)).select("first", "second").toLocalIterator():
        counts = tuple(c + int(np.frombuffer(v, np.int64)[0]) for c, v in zip(counts, row))
    return counts


def entry_table(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["share", "block", "topic", "keys", "first", "second"])


def block_passes(docs: pa.Table) -> Iterable[tuple[tx.Pass, np.ndarray]]:
    """Passes over a block's texts with the ids of their documents."""
    for batch in docs.to_batches():
        ids = np.asarray(batch.column("doc_id"))
        for part in tx.passes(batch.column("text"), PASS_BYTES):
            yield part, ids[part.first : part.last]
