"""What conversations share from their start: the tree of all their prefixes.

Conversations are sorted by their turns, so the members of a prefix stand
together, and a prefix of depth d reaches as far as neighbours share at least d
turns.  With a sparse table of the minima of those shared lengths, every prefix
searches its left and right end by halving steps, independently of all others;
sums over its members and over the prefixes below it are differences of running
sums.

Sorted conversations are cut into blocks of at most 2048, and only prefixes
that cross a block's edge are put together afterwards.  Equal conversations
count as one with their number, so copies never gather anywhere; only their ids
pass through one task, in order, as they go into one digest.

A turn is known by 128 bits of its SHA-256 over role and text, so a conversation
takes 24 bytes a turn.  Turns go by ``turn``, null first, then by role and text;
repeated turns stay.  A null role or text is empty.  No conversations: no tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.storage import stored

BLOCK = 2048
MARK = 16

NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_marks(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, mark, size`` for every turn: its place from 1, its mark and its text's UTF-8 bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    whole = F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    return turns.select(
        "conv_id", F.row_number().over(order).alias("place"),
        F.substring(F.unhex(F.sha2(whole, 256)), 1, MARK).alias("mark"), F.octet_length("text").cast("bigint").alias("size"),
    )


def _distinct(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns: ``key`` (its marks), ``sizes``, and how many conversations, the smallest and all as a digest."""
    turn = F.struct("place", F.hex("mark").alias("mark"), "size")
    held = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    rows = conversations.select("conv_id").distinct().join(held, "conv_id", "left").select(
        "conv_id", F.unhex(F.coalesce(F.array_join("t.mark", ""), F.lit(""))).alias("key"),
        F.coalesce("t.size", F.array().cast("array<bigint>")).alias("sizes"),
    )
    rows = stored(rows, "conversations")

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, count, smallest, digest = None, 0, None, None
        for batch in batches:
            done = []
            for name, conv in zip(batch["digest"].to_pylist(), batch["conv_id"].to_pylist()):
                if name != now:
                    if count:
                        done.append((smallest, count, digest.hexdigest()))
                    now, count, smallest, digest = name, 0, conv, hashlib.sha256()
                digest.update(f",{conv}".encode() if count else str(conv).encode())
                count += 1
            yield _class_batch(done)
        if count:
            yield _class_batch([(smallest, count, digest.hexdigest())])

    ids = rows.select(F.sha2("key", 256).alias("digest"), "conv_id")
    ids = ids.repartition("digest").sortWithinPartitions("digest", "conv_id")
    found = ids.mapInArrow(classes, "conv_id bigint, convs bigint, ends string")
    return rows.join(found, "conv_id")


def _class_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    types = pa.int64(), pa.int64(), pa.string()
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "convs", "ends"])


def _blocks(distinct: DataFrame) -> DataFrame:
    """Sorted conversations in blocks; each block also gets its neighbours' nearest keys (``side`` -1 and 1)."""
    ordered = distinct.repartitionByRange("key").sortWithinPartitions("key").withColumn("written", F.monotonically_increasing_id())
    ordered = stored(ordered, "ordered").withColumn("part", F.shiftright("written", 33))
    # One row for each task that sorted.
    parts = ordered.groupBy("part").agg(
        F.min("written").alias("first"), F.max("written").alias("last"), F.min("key").alias("low"), F.max("key").alias("high")
    )
    by_part = Window.orderBy("part")
    parts = stored(parts.select(
        "part", "first", "last", F.lag("high").over(by_part).alias("before"), F.lead("low").over(by_part).alias("after")
    ), "parts")
    rows = ordered.join(parts.select("part", "first", "last"), "part").withColumn("number", F.col("written") - F.col("first"))
    own = F.floor(F.col("number") / BLOCK)
    goes = F.array_compact(F.array(
        F.struct(own.alias("block"), F.lit(0).alias("side")),
        F.when((F.col("number") % BLOCK == 0) & (F.col("number") > 0), F.struct((own - 1).alias("block"), F.lit(1).alias("side"))),
        F.when((F.col("number") % BLOCK == BLOCK - 1) & (F.col("written") < F.col("last")),
               F.struct((own + 1).alias("block"), F.lit(-1).alias("side"))),
    ))
    rows = rows.withColumn("g", F.explode(goes)).select(
        "part", "g.block", "g.side", "number", "key",
        *[F.when(F.col("g.side") == 0, F.col(c)).alias(c) for c in ("sizes", "conv_id", "convs", "ends")],
    )
    last = F.floor((F.col("last") - F.col("first")) / BLOCK)
    empty = [F.lit(None).cast(distinct.schema[c].dataType).alias(c) for c in ("sizes", "conv_id", "convs", "ends")]
    edges = [
        parts.where(F.col(key).isNotNull()).select("part", block.alias("block"), F.lit(side).alias("side"), F.lit(0).alias("number"), F.col(key).alias("key"), *empty)
        for key, block, side in (("before", F.lit(0).cast("bigint"), -1), ("after", last, 1))
    ]
    return rows.unionByName(edges[0]).unionByName(edges[1])


def shared(a: bytes, b: bytes) -> int:
    """How many turns two conversations share from their start."""
    n = min(len(a), len(b)) // MARK
    same = np.frombuffer(a, "<u8", 2 * n) == np.frombuffer(b, "<u8", 2 * n)
    return n if same.all() else int(same.argmin()) // 2


class Minima:
    """A sparse table: the least value of every stretch whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            half = 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        power = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for k, row in enumerate(self.rows):
            own = power == k
            out[own] = np.minimum(row[first[own]], row[last[own] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
        """How far from ``start`` neighbours share ``depth`` or more; value i is what i-1 and i share.  ``step`` is 1 or -1."""
        at = start.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            row, far = self.rows[k], 1 << k
            first = at + 1 if step > 0 else at - far + 1
            there = (first >= 1) & (first < len(row))
            there[there] = row[first[there]] >= depth[there]
            at[there] += step * far
        return at


NODE = (
    "part bigint, block bigint, node binary, parent binary, parent_conv_id bigint, conv_id bigint, depth bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
)


def _prefix_ids(key: bytes, depth: int) -> list[bytes]:
    """A name for each prefix of up to ``depth`` turns, the same in every block."""
    digest, out = hashlib.sha256(), []
    for d in range(depth + 1):
        out.append(digest.digest())
        digest.update(key[d * MARK : (d + 1) * MARK])
    return out


def block_nodes(table: pa.Table) -> pa.Table:
    """Every prefix of a block's conversations, with sums over its members in the block.

    ``node`` names a prefix that goes on beyond the block, and ``parent`` a
    parent that does; the sums of equal names add up.
    """
    table = table.sort_by([("side", "ascending"), ("number", "ascending")])
    side = table["side"].to_numpy()
    rows = table.filter(pa.array(side == 0))
    keys = table["key"].to_pylist()
    n = rows.num_rows
    first = int((side < 0).sum())
    own = keys[first : first + n]
    # What each conversation shares with the one before, and the last with the one after; -1 if there is none.
    before = np.array([shared(a, b) for a, b in zip([keys[0] if first else own[0], *own], own)], np.int64)
    before[0] = before[0] if first else -1
    after = shared(own[-1], keys[-1]) if first + n < len(keys) else -1
    length = np.array([len(k) // MARK for k in own], np.int64)
    sizes = rows["sizes"].combine_chunks()
    sizes = sizes.values.to_numpy()[sizes.offsets[0].as_py() : sizes.offsets[-1].as_py()] if length.sum() else np.zeros(0, np.int64)
    flat = np.concatenate([[0], np.cumsum(sizes)])
    base = np.concatenate([[0], np.cumsum(length)])[:-1]
    total = flat[base + length] - flat[base]
    convs = rows["convs"].to_numpy()

    def upto(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    def bytes_before(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return flat[base[row] + np.maximum(depth, 0)] - flat[base[row]]

    everyone = np.arange(n)
    members, member_bytes = upto(convs), upto(convs * total)
    new_bytes = upto(total - bytes_before(everyone, before))
    tips = upto(np.append(before[1:], after) < length)
    # Prefixes first seen at each row; the first row also has those that come from the block before.
    lowest = before + 1
    lowest[0] = 0
    many = length - lowest + 1
    start = upto(many)
    row = np.repeat(everyone, many)
    depth = np.arange(len(row)) - start[row] + lowest[row]
    minima = Minima(before)
    last = minima.reach(row, depth, 1)
    came = (row == 0) & (depth <= before[0])
    goes = (last == n - 1) & (depth <= after)
    count = members[last + 1] - members[row]
    above = bytes_before(row, depth - 1)
    own_bytes = np.where(came, new_bytes[last + 1], total[row] - above + new_bytes[last + 1] - new_bytes[row + 1])
    smallest = Minima(rows["conv_id"].to_numpy()).least(row, last)
    up = np.flatnonzero(depth > 0)
    left = minima.reach(row[up], depth[up] - 1, -1)
    parent = start[left] + depth[up] - 1 - lowest[left]
    children = np.bincount(parent[~came[up]], minlength=len(row))
    open_ = came | goes
    heads, tails = _prefix_ids(own[0], int(before[0])), _prefix_ids(own[-1], int(after))
    names = [None if not o else heads[d] if c else tails[d] for o, c, d in zip(open_.tolist(), came.tolist(), depth.tolist())]
    over = np.full(len(row), -1)
    over[up] = parent
    ends = rows["ends"].to_pylist()
    stops = (depth == length[row]) & ~came
    where = {c: pa.array(np.full(len(row), rows[c][0].as_py()), pa.int64()) for c in ("part", "block")}
    return pa.table({
        **where, "node": pa.array(names, pa.binary()),
        "parent": pa.array([names[p] if p >= 0 else None for p in over.tolist()], pa.binary()),
        "parent_conv_id": pa.array(smallest[over], pa.int64(), mask=over < 0), "conv_id": smallest, "depth": depth,
        "n_convs": count, "n_children": children, "n_leaves": tips[last + 1] - tips[row],
        "saved_tokens": member_bytes[last + 1] - member_bytes[row] - count * above - own_bytes,
        "ends": pa.array([ends[r] if s else None for r, s in zip(row.tolist(), stops.tolist())], pa.string()),
    })


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each distinct prefix of the ``conversations`` (``conv_id``), whose ``turns`` are as ``turn_marks`` gives them.

    A prefix is named by its depth and its smallest member: ``conv_id, depth,
    parent_conv_id`` (null for the root).  ``n_convs`` counts the conversations
    that start with it, ``n_children`` and ``n_leaves`` the prefixes one turn
    longer and the childless ones from here down.  ``saved_tokens`` is what
    storing or computing every shared turn once saves from here down, in bytes
    of text.  ``ends_sha256`` is a digest of the ids that end here, ascending
    and joined by commas.  A conversation without turns ends at the root.
    """
    parts = stored(_blocks(_distinct(turns, conversations)).groupBy("part", "block").applyInArrow(block_nodes, NODE), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    crossing = parts.where(F.col("node").isNotNull())
    joined = stored(crossing.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends").alias("ends")
    ), "crossing")
    smallest = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # By block, so that a parent of very many prefixes doesn't bring them all to one task.
    in_block = crossing.select("part", "block", F.col("node").alias("parent")).join(smallest, "parent")
    inner = parts.where(F.col("node").isNull())
    whole = inner.where(F.col("parent").isNull()).unionByName(
        inner.where(F.col("parent").isNotNull()).drop("parent_conv_id").join(in_block, ["part", "block", "parent"])
    ).drop("part", "block").unionByName(joined.join(smallest, "parent", "left"))
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"),
    )
