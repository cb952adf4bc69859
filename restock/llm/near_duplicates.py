"""Similarity join of documents on word n-grams, with partitioned-domain signatures.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  Sets of similar size that link differ in a bounded
number of elements.  So the domain of elements is cut into parts, and subsets
of the parts are enumerated such that any two linked sets agree on at least
one subset: the hash of a set's elements in such a subset is a signature, and
only sets that share a signature are compared.

A group of sets that share a signature may be very large.  Its members are
therefore not paired with each other but compared with one pivot, the set most
central to the group.  That joins nearly all sets that belong together.  What
is left to find are links between components: two sets that link agree on most
elements in which they differ from their pivot, so only sets of different
components that share a rare one of these are compared.  No link between
different components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.llm import text as tx
from restock.llm.components import connected_components
from restock.llm.storage import documents, stored

# Sets whose sizes lie within this ratio use the same cut of the domain.
BAND_RATIO = 1.5
# With at most FEW differing elements, pairs of parts are enumerated; also with up to SOME, if single parts would hold
# under SELECTIVE elements.  Beyond SOME, a third of all parts are free of differences, and parts without elements are
# left out: that all free parts of a linked pair are empty is less likely than one in a million.
FEW, SOME, SELECTIVE = 3, 20, 5
# Sets compared with one pivot whose differences are looked through in one task.
GROUP_SETS = 5_000
# Rounds in which pairs are compared.  Whole sets move in each, and only one round's sets are on disk at a time.
ROUNDS = 4


def differing(percent: int, total: int) -> int:
    """Most elements in which two linked sets with ``total`` elements together can differ."""
    return (100 - percent) * total // (100 + percent)


class Bands:
    """Size bands and, for each, how many parts its domain is cut into."""

    def __init__(self, percent: int, largest: int):
        self.low, self.parts, self.enumerated, self.sparse = [1], [], [], []
        while self.low[-1] <= 2 * largest + 2:
            high = max(self.low[-1], int(self.low[-1] * BAND_RATIO))
            k = differing(percent, 2 * high)
            pairs = k <= FEW or (k <= SOME and self.low[-1] < SELECTIVE * (k + 1))
            self.enumerated.append(pairs)
            self.sparse.append(k > SOME)
            self.parts.append(k + 2 if pairs else k + 1)
            self.low.append(high + 1)
        self.low, self.parts, self.enumerated, self.sparse = map(np.array, (self.low, self.parts, self.enumerated, self.sparse))


def signatures(elements: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sorted element sets, and the number of the set that each belongs to.

    A set also takes the next band's cut if a linked set can lie in that band.
    """
    sizes = np.diff(offsets)
    bands = Bands(percent, int(sizes.max(initial=0)))
    own = np.searchsorted(bands.low, sizes, "right") - 1
    found, owners = [], []
    for step in (0, 1):
        band = own + step
        takes = (sizes > 0) & ((step == 0) | (100 * sizes >= percent * bands.low[band]))
        which = np.flatnonzero(takes)
        if not len(which):
            continue
        parts = bands.parts[band[which]].astype(np.int64)
        first = np.cumsum(parts) - parts
        counts = sizes[which]
        place = np.arange(counts.sum()) + np.repeat(offsets[:-1][which] - (np.cumsum(counts) - counts), counts)
        values = elements[place]
        part = ((values >> np.uint64(32)) * np.repeat(parts, counts).astype(np.uint64)) >> np.uint64(32)
        part = part.astype(np.int64) + np.repeat(first, counts)
        begins = np.flatnonzero(np.diff(part, prepend=-1))
        sums = np.zeros(parts.sum(), np.uint64)
        sums[part[begins]] = np.add.reduceat(tx.mixed(values), begins)
        number = np.arange(len(sums)) - np.repeat(first, parts)
        salt = tx.mixed(np.repeat(band[which], parts).astype(np.uint64) * np.uint64(1 << 32) + number.astype(np.uint64))
        sums = tx.mixed(sums ^ salt)
        few = bands.enumerated[band[which]]
        held = np.zeros(len(sums), bool)
        held[part[begins]] = True
        single = np.repeat(~few, parts) & (held | ~np.repeat(bands.sparse[band[which]], parts))
        found.append(sums[single])
        owners.append(np.repeat(which, parts)[single])
        for n in np.unique(parts[few]):
            rows = np.flatnonzero(few & (parts == n))
            for i, j in combinations(range(n), 2):
                found.append(tx.mixed(sums[first[rows] + i] * np.uint64(3) + sums[first[rows] + j]))
                owners.append(which[rows])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order], owners[order]


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _content(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    total = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(tx.mixed(elements ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    return tx.mixed(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


def _sorted_out(marks: np.ndarray, contents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which signatures have to look for a partner elsewhere, and which have one among these.

    Of a signature that different sets here share, two sets go on, so that sets
    elsewhere find a partner.  A very large group thus sends few rows from each
    task.  Equal sets count once.
    """
    order = np.lexsort((contents, marks))
    m, c = marks[order], contents[order]
    run = np.ones(len(m), bool)
    run[1:] = m[1:] != m[:-1]
    first = run.copy()
    first[1:] |= c[1:] != c[:-1]
    number, begins = np.cumsum(first), np.flatnonzero(run)
    place = number - np.repeat(number[begins], np.diff(np.append(begins, len(m))))
    held = np.repeat(np.add.reduceat(first.astype(np.int64), begins) > 1, np.diff(np.append(begins, len(m)))) if len(m) else first
    out = np.zeros((2, len(m)), bool)
    out[0, order], out[1, order] = first & (place < 2), first & held
    return out[0], out[1]


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, content`` (a hash of the whole set) and ``known`` of every document.

    ``known`` are the signatures that a different set near by shares.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.passes(batch.column("text")):
                elements, offsets = tx.shingles(tx.words(part), words)
                marks, owner = signatures(elements, offsets, percent)
                content = _content(elements, offsets)
                known = _sorted_out(marks, content[owner])[1]
                lists = _lists(marks[known], np.searchsorted(owner[known], np.arange(part.documents + 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.first : part.last], pa.array(np.diff(offsets)), pa.array(content.view(np.int64)), lists],
                    ["doc_id", "n_shingles", "content", "known"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, content bigint, known array<bigint>")


def searching_signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``mark, content``: the signatures that have to look for a partner elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.passes(batch.column("text")):
                elements, offsets = tx.shingles(tx.words(part), words)
                marks, owner = signatures(elements, offsets, percent)
                contents = _content(elements, offsets)[owner]
                sent = _sorted_out(marks, contents)[0]
                rows = pa.array(marks[sent].view(np.int64)), pa.array(contents[sent].view(np.int64))
                yield pa.RecordBatch.from_arrays([*rows], ["mark", "content"])

    return docs.select("text").mapInArrow(run, "mark bigint, content bigint")


def shared_signatures(found: DataFrame, searching: DataFrame) -> DataFrame:
    """``mark, content`` wherever different sets share a signature.

    Most signatures have no partner and there are very many, so they are never
    stored and move only once: sorted by set, a signature has a partner if
    another set stands next to it.
    """
    order = Window.partitionBy("mark").orderBy("content")
    once = searching.withColumn("before", F.lag("content").over(order)).where("before is null or before != content")
    beside = F.coalesce(F.lag("content").over(order), F.lead("content").over(order))
    shared = once.withColumn("beside", beside).where("beside is not null").select("mark", "content")
    return shared.union(found.select(F.explode("known").alias("mark"), "content")).distinct()


def element_sets(docs: DataFrame, words: int) -> DataFrame:
    """``content, elements``: the whole set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.passes(batch.column("text")):
                elements, offsets = tx.shingles(tx.words(part), words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_content(elements, offsets).view(np.int64)), _lists(elements, offsets)],
                    ["content", "elements"],
                )

    return docs.select("text").mapInArrow(run, "content bigint, elements array<bigint>")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int, kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``kept`` makes of the compared pairs, stored.

    These have, for each ``pivot, node``: whether they link, in how many elements they differ, and the first of these.

    Two sets that link with each other but not with the pivot share one of the
    first k + 1 such elements, where k (``bound``) is the most in which two
    linked sets of the node's size can differ.  Elements of the node alone come
    first, as few other sets have them.
    """
    # Stored, the pairs have a known size, and few pairs are sent to the sets instead of moving these.
    pairs = stored(pairs, "pairs")
    pivots = stored(pairs.select(F.col("pivot.content").alias("content")).distinct(), "pivots")
    sides = {"node": sets, "pivot": sets.join(pivots, "content", "left_semi")}
    rounds = [_compared_round(pairs, sides, percent, number) for number in range(ROUNDS)]
    return reduce(DataFrame.union, [stored(kept(found), "compared") for found in rounds])


def _compared_round(pairs: DataFrame, sides: dict[str, DataFrame], percent: int, number: int) -> DataFrame:
    """The pairs of one round, dealt by node; ``sides`` has the sets of nodes and of pivots."""

    def dealt(content: str) -> Column:
        return F.pmod(F.xxhash64(content), F.lit(ROUNDS)) == number

    pairs, sides = pairs.where(dealt("node.content")), sides | {"node": sides["node"].where(dealt("content"))}
    for role, sets in sides.items():
        side = sets.select(F.col("content").alias(f"{role}_content"), F.col("elements").alias(f"{role}_set"))
        pairs = pairs.join(side, F.col(f"{role}.content") == F.col(f"{role}_content")).drop(f"{role}_content")
    size, common = F.size("node_set").cast("bigint"), F.size(F.array_intersect("node_set", "pivot_set"))
    bound = F.floor((100 - percent) * (size + F.floor(size * 100 / percent)) / (100 + percent)).cast("int")
    gained, lost = F.array_except("node_set", "pivot_set"), F.array_except("pivot_set", "node_set")
    return pairs.select(
        "pivot",
        "node",
        (100 * common >= percent * (size + F.size("pivot_set") - common)).alias("linked"),
        (size + F.size("pivot_set") - 2 * common).alias("distance"),
        bound.alias("bound"),
        F.slice(F.concat(F.sort_array(gained), F.sort_array(lost)), F.lit(1), bound + 1).alias("apart"),
    )


def _links(compared: DataFrame) -> DataFrame:
    return compared.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b"))


def _differences(placed: DataFrame) -> DataFrame:
    """``pivot, element, content, root, distance, bound`` wherever sets of different components share a difference from their pivot.

    ``placed`` has compared sets with their components.  A pivot's sets meet in
    one task as whole lists of elements, which are taken apart only there; the
    lists of a large group are dealt out by element instead.
    """
    groups = placed.groupBy("pivot").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("sets"))
    mixed = stored(groups.where("low != high").select("pivot", "sets"), "mixed")
    whole, single = F.array("apart"), F.transform("apart", lambda e: F.array(e))
    lists = placed.join(mixed, "pivot").withColumn("elements", F.explode(F.when(F.col("sets") <= GROUP_SETS, whole).otherwise(single)))
    part = F.when(F.col("sets") > GROUP_SETS, F.element_at("elements", 1)).otherwise(0)
    dealt = lists.select("pivot", part.alias("part"), "elements", "content", "root", "distance", "bound").repartition("pivot", "part")
    same = Window.partitionBy("pivot", "part", "element")
    apart = dealt.withColumn("element", F.explode("elements")).drop("elements")
    return apart.withColumn("low", F.min("root").over(same)).withColumn("high", F.max("root").over(same)).where("low != high").drop("part", "low", "high")


def linked_sets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``content, root``: components of the sets that link, given groups (``mark, node``) in which every link has a common one."""
    pivots = members.groupBy("mark").agg(F.min("node").alias("pivot"))
    pairs = members.join(pivots, "mark").where("node != pivot").select("pivot", "node").distinct()
    compared = _compared(pairs, sets, percent, lambda found: found)
    roots = connected_components(_links(compared)).select(F.col("node.content").alias("content"), F.col("root.content").alias("root"))
    roots = stored(roots, "roots")
    found = compared.select(F.col("pivot.content").alias("pivot"), F.col("node.content").alias("content"), "distance", "bound", "apart")
    placed = found.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    apart = stored(_differences(placed), "apart")
    near = F.abs(F.col("x.distance") - F.col("y.distance")) <= F.least("x.bound", "y.bound")
    same = (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.element") == F.col("y.element"))
    pairs = apart.alias("x").join(apart.alias("y"), same & (F.col("x.root") < F.col("y.root")) & near)
    pairs = pairs.select(F.struct(F.col("x.content")).alias("pivot"), F.struct(F.col("y.content")).alias("node")).distinct()
    more = _compared(pairs, sets, percent, _links).select(F.col("a.content").alias("a"), F.col("b.content").alias("b"))
    if more.isEmpty():
        return roots
    return connected_components(more.union(roots)).select(F.col("node").alias("content"), "root")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``; other columns are ignored).

    Documents link when 100 * intersection >= ``percent`` * union over their
    distinct ``words``-word shingles; ``component_id`` is the smallest doc_id
    reachable by links.  A text with fewer words is one shingle.  Null, empty
    and blank texts have no shingle and link with nothing.  Repeated rows link
    like copies.  An empty table gives an empty result.
    """
    found = stored(sketches(docs, words, percent), "sketches")
    members = stored(shared_signatures(found, searching_signatures(docs, words, percent)), "members")
    # The set that shares most signatures is nearest to the centre of its group, so it makes the best pivot.
    sizes = members.groupBy("mark").agg(F.count("*").alias("n"))
    nodes = members.join(sizes, "mark").groupBy("content").agg((-F.sum("n")).alias("rank"))
    nodes = stored(nodes.select("content", F.struct("rank", "content").alias("node")), "nodes")
    holders = found.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    # Stored, the list of documents has a known size, and a short one is sent to the texts instead of moving them.
    wanted = stored(holders.join(nodes, "content", "left_semi").select("doc_id"), "wanted")
    sets = stored(element_sets(docs.join(wanted, "doc_id", "left_semi"), words), "sets")
    roots = linked_sets(members.join(nodes, "content").select("mark", "node"), sets, percent)
    rooted = holders.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = stored(rooted.join(smallest, "root").select("content", "component_id"), "classes")
    return found.join(classes, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(documents(spark, folder), words=3, percent=90)
