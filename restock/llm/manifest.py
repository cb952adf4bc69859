"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

Each group's rows are the leaves of a tree in row order: every eight
consecutive nodes have the digest of their digests above them (the last run
may be shorter), until one node is left.  The groups' tops are the leaves of
the last tree, whose top is the dataset's root.

Builders work on aligned blocks of 4096 leaves and append each node to the
block's log as soon as its children are complete, so a log is in postorder.  A
node's place in it follows from its level and number alone, which is how a
proof finds siblings without any index.  The blocks' tops are the leaves of
the next tier, so no task holds more than a block.

Digests are SHA-256 over text: lower-case hex digests in a row, or a leaf's
fields.  Rows that repeat are leaves of their own.  An empty table has no root
and no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.storage import stored

ARITY = 8
# Levels that one builder completes, and the leaves of a full block.
LEVELS = 4
BLOCK = ARITY**LEVELS

PATH = "array<struct<left:string,right:string>>"


def leaf_digest(columns: Sequence[str]) -> Column:
    """Digest of a row's fields: for each ``-`` if null, else its length in UTF-8 bytes, a colon and its value."""
    texts = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its proof; it differs from the dataset's root if the row was changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof in one text, from the leaf's run up to the root's, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def depth_of(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    depth = 0
    while leaves > 1:
        leaves, depth = -(-leaves // ARITY), depth + 1
    return depth


def place(level: int, number: int, leaves: int) -> int:
    """Where node ``number`` of ``level`` stands in the log of a block: after its last leaf and the levels between.

    Before leaf ``n`` stand ``n`` leaves and ``n // 8 + n // 64 + ...`` completed nodes.
    """
    last = min((number + 1) * ARITY**level, leaves) - 1
    before = last
    while last:
        last //= ARITY
        before += last
    return before + level


def append_log(leaves: Sequence[str], depth: int) -> list[str]:
    """Digests of a block's nodes in the order in which they are completed; the last is the block's top."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(depth)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < ARITY and number < len(leaves):
                break
            node = hashlib.sha256("".join(run).encode()).hexdigest()
            run.clear()
            log.append(node)
    return log


def leaf_paths(log: Sequence[str], leaves: int, depth: int, above: list[dict]) -> list[list[dict]]:
    """Each leaf's proof: the siblings of every level of the block, then the path ``above`` the block's top."""
    paths = [above]
    for level in range(depth - 1, -1, -1):
        count = -(-leaves // ARITY**level)
        nodes = [log[place(level, n, leaves)] for n in range(count)]
        below = []
        for n in range(count):
            first = n - n % ARITY
            step = {"left": "".join(nodes[first:n]), "right": "".join(nodes[n + 1 : first + ARITY])}
            below.append([step, *paths[n // ARITY]])
        paths = below
    return paths


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree, row_id, leaf, ...``) with each one's number in its tree, by ``row_id``, and the tree's size.

    Rows are sorted across tasks; a task's rows are counted before they are
    numbered, so no task sees a whole tree.
    """
    ordered = leaves.repartitionByRange("tree", "row_id", "leaf").sortWithinPartitions("tree", "row_id", "leaf")
    ordered = stored(ordered.withColumn("written", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("written", 33)
    counts = ordered.groupBy("tree", part.alias("part")).agg(F.count("*").alias("held"), F.min("written").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.sum("held").over(whole.orderBy("part")) - F.col("held")
    counts = counts.select("tree", "part", "first", before.alias("before"), F.sum("held").over(whole).alias("size"))
    return ordered.withColumn("part", part).join(counts, ["tree", "part"]).select(
        *leaves.columns, (F.col("before") + F.col("written") - F.col("first")).alias("number"), "size"
    )


def _log(leaves: DataFrame, tier: int, kept: Sequence[str]) -> DataFrame:
    """One row for each aligned block of numbered leaves: its log, its top and the ``kept`` columns in leaf order."""
    fields = {f.name: f.dataType.simpleString() for f in leaves.schema}
    schema = "tree string, block bigint, size bigint, levels int, log array<string>, " + ", ".join(
        f"{c} array<{fields[c]}>" for c in ("leaf", *kept)
    )

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        size = table["size"][0].as_py()
        levels = min(LEVELS, max(depth_of(size) - LEVELS * tier, 0))
        own = {c: [table[c].to_pylist()] for c in ("leaf", *kept)}
        log = append_log(own["leaf"][0], levels)
        return pa.table({
            "tree": [table["tree"][0].as_py()], "block": [table["block"][0].as_py()], "size": [size],
            "levels": pa.array([levels], pa.int32()), "log": [log],
            **{c: pa.array(v, pa.list_(table.schema.field(c).type)) for c, v in own.items()},
        })

    blocks = leaves.withColumn("block", F.floor(F.col("number") / BLOCK))
    return stored(blocks.groupBy("tree", "block").applyInArrow(build, schema), "log")


def _down(blocks: DataFrame, tops: DataFrame, kept: Sequence[str]) -> DataFrame:
    """A row for each leaf of ``blocks``, with its path to the root; ``tops`` holds the path of each block's top."""
    types = {f.name: f.dataType for f in blocks.schema}
    schema = "tree string, number bigint, leaf string, " + "".join(
        f"{c} {types[c].elementType.simpleString()}, " for c in kept
    ) + f"path {PATH}"
    path_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("tree", "block", "levels", "log", "path")}
                leaves = batch["leaf"][i].values
                found = leaf_paths(row["log"], len(leaves), row["levels"], row["path"])
                # Paths are a few kilobytes each, so a block leaves in several batches.
                for first in range(0, len(leaves), 512):
                    own = slice(first, min(first + 512, len(leaves)))
                    numbers = range(row["block"] * BLOCK + own.start, row["block"] * BLOCK + own.stop)
                    yield pa.record_batch({
                        "tree": pa.array([row["tree"]] * len(numbers), pa.string()), "number": pa.array(numbers, pa.int64()),
                        "leaf": leaves[own], **{c: batch[c][i].values[own] for c in kept}, "path": pa.array(found[own], path_type),
                    })

    return blocks.join(tops, ["tree", "block"]).mapInArrow(paths, schema)


def _tiers(leaves: DataFrame, kept: Sequence[str]) -> list[DataFrame]:
    """The logs of numbered leaves, then those over their blocks' tops, until each tree has one top."""
    tiers = [_log(leaves, 0, kept)]
    largest = tiers[0].agg(F.max("size")).first()[0] or 0
    while BLOCK ** len(tiers) < largest:
        # A tree that ended in an earlier tier has one node left, which stays as it is.
        tops = tiers[-1].select("tree", F.col("block").alias("number"), F.element_at("log", -1).alias("leaf"), "size")
        tiers.append(_log(tops, len(tiers), []))
    return tiers


def _proved(tiers: list[DataFrame], above: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Every leaf with its path to the root; ``above`` (``tree, path``) leads there from each tree's top."""
    paths = above.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(tiers[1:]):
        paths = _down(blocks, paths, []).select("tree", F.col("number").alias("block"), "path")
    return _down(tiers[0], paths, kept)


def proofs(rows: DataFrame, group: str, row_id: str, columns: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """``row_id, leaf, subroot, root, path`` and the small columns ``kept`` for every row of ``rows``.

    A tree's rows ascend by ``row_id`` (null first, equal ones by digest); trees
    ascend by ``group``, null first, then by UTF-8 bytes.  ``columns`` are the
    fields that a leaf covers.  A proof leads from the leaf through its tree's
    top to the root; see ``folded``.
    """
    # The prefix keeps a null group apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(row_id).alias("row_id"), leaf_digest(columns).alias("leaf"), *kept)
    tiers = _tiers(_numbered(leaves), ["row_id", *kept])
    # The groups' tops, one row each, are the leaves of the last tree.
    tops = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("row_id"), F.element_at("log", -1).alias("leaf"))
    last = _tiers(_numbered(tops), ["row_id"])
    end = last[-1].select("tree", F.array().cast(PATH).alias("path"))
    groups = stored(_proved(last, end, ["row_id"]).select(
        F.col("row_id").alias("tree"), F.col("leaf").alias("subroot"), folded(F.col("leaf"), F.col("path")).alias("root"), "path"
    ), "tops")
    found = _proved(tiers, groups.select("tree", "path"), ["row_id", *kept])
    return found.join(groups.drop("path"), "tree").select(F.col("row_id").alias(row_id), "leaf", "subroot", "root", "path", *kept)
