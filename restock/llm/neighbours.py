"""Approximate nearest neighbours with learned partitions.

On a sample of vectors, the graph of nearest neighbours is cut into parts of
equal size with few edges between them.  A small classifier learns which part
a vector belongs to.  Every vector is stored in its most probable part; a query
is compared with all vectors of the several parts that are most probable for
it: as many as it takes to cover nearly all neighbours within the sample, which
is few for clustered vectors and most for vectors without structure.  Parts are
stored in blocks of bounded size, so one part, or one vector that occurs very
often, never fills a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.llm.storage import stored

# Vectors that the partition is learned from.
SAMPLE = 10_000
PART_OF_SAMPLE = 250
GRAPH_NEIGHBOURS = 10
# Share of the sample's own neighbours that must lie in the parts a query is compared with.
COVERED = 0.96
BLOCK_VECTORS = 20_000


@dataclass
class Partition:
    """A linear classifier over scaled vectors; row 0 of ``weights`` is the constant.  ``probes``: parts to search for a query."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    probes: int = 1

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) / self.scale @ self.weights[1:] + self.weights[0]


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """For each vector the places of its nearest others, found by comparing with all, some rows at a time."""
    squares = (vectors**2).sum(1)
    found = []
    for i in range(0, len(vectors), 250):
        apart = squares - 2 * vectors[i : i + 250] @ vectors.T
        apart[np.arange(len(apart)), np.arange(i, i + len(apart))] = np.inf
        # A copy, as a slice would keep the places of all vectors in memory.
        found.append(np.argpartition(apart, count - 1, 1)[:, :count].copy())
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few edges between them.

    Starts from equal halves along the widest direction, halved again and
    again; then vertices move to the part that most of their neighbours are
    in, as long as it has room.
    """
    label = np.zeros(len(vectors), np.int64)
    pieces = [np.arange(len(vectors))]
    while len(pieces) < parts:
        own = pieces.pop(int(np.argmax([len(p) for p in pieces])))
        centred = vectors[own] - vectors[own].mean(0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = own[np.argsort(centred @ direction, kind="stable")]
        pieces += [order[: len(order) // 2], order[len(order) // 2 :]]
    for number, own in enumerate(pieces):
        label[own] = number
    room = int(1.1 * len(vectors) / parts) + 1
    sizes = np.bincount(label, minlength=parts)
    both = np.concatenate([graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])])
    ends = np.concatenate([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    for _ in range(rounds):
        pull = np.zeros((len(vectors), parts))
        np.add.at(pull, (ends, label[both]), 1)
        best = pull.argmax(1)
        gain = pull.max(1) - pull[np.arange(len(label)), label]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[best[i]] < room:
                sizes[label[i]] -= 1
                sizes[best[i]] += 1
                label[i] = best[i]
                moved += 1
        if not moved:
            break
    return label


def learned(vectors: np.ndarray, parts: int, steps: int = 300) -> Partition:
    """Cut the sample's neighbour graph and fit the classifier to the parts."""
    centre, scale = vectors.mean(0), float(vectors.std()) or 1.0
    weights = np.zeros((vectors.shape[1] + 1, parts))
    if parts > 1:
        x = np.hstack([np.ones((len(vectors), 1)), (vectors - centre) / scale])
        graph = neighbour_graph(vectors, min(GRAPH_NEIGHBOURS, len(vectors) - 1))
        truth = np.eye(parts)[balanced_parts(vectors, graph, parts)]
        # A query's neighbours may lie across a border: part of each vector's label is where its neighbours are.
        truth = (truth + truth[graph].mean(1)) / 2
        speed, energy = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            logits = x @ weights
            chance = np.exp(logits - logits.max(1, keepdims=True))
            slope = x.T @ (chance / chance.sum(1, keepdims=True) - truth) / len(x) + 1e-5 * weights
            speed += 0.1 * (slope - speed)
            energy += 0.01 * (slope**2 - energy)
            weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(energy / (1 - 0.99**step)) + 1e-9)
    found = Partition(centre, scale, weights)
    if parts > 1:
        logits = found.logits(vectors)
        place = np.argsort(np.argsort(-logits, 1), 1)
        ranks = np.take_along_axis(place, logits.argmax(1)[graph], 1)
        found.probes = int(np.quantile(ranks, COVERED)) + 1
    return found


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.asarray(column.flatten(), np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors that can be compared: of the usual length, all components finite, not all 0."""
    fine = vectors.select("vec_id", "embedding").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    usual = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("embedding") == (usual.n if usual else 0))


def nearest(rows: pa.Table, queries: pa.Table, count: int) -> list[tuple[int, int, float]]:
    """``query_id, vec_id, distance`` of the nearest rows to each query, ties to smaller ids, never the query's own row."""
    ids, vectors = np.asarray(rows.column("vec_id")), matrix(rows.column("embedding"))
    wanted, points = np.asarray(queries.column("vec_id")), matrix(queries.column("embedding"))
    squares, found = (vectors**2).sum(1), []
    for query, point in zip(wanted, points):
        rough = squares - 2 * (vectors @ point) + point @ point
        rough[ids == query] = np.inf
        few = min(count, len(rough)) - 1
        # Rounding may reorder near ties, so all rows within its reach are measured exactly.
        near = np.flatnonzero(rough <= np.partition(rough, few)[few] + 1e-10 * (squares.max() + point @ point))
        near = near[ids[near] != query]
        apart = np.sqrt(((vectors[near] - point) ** 2).sum(1))
        found += [(int(query), int(ids[near[i]]), float(apart[i])) for i in np.lexsort((ids[near], apart))[:count]]
    return found


def neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``count`` nearest vectors found, by Euclidean distance.

    Both tables have ``vec_id, embedding``; other columns are ignored.  Vectors
    that are null, all 0, of an unusual length or hold a null or non-finite
    component take no part.  A vector is no neighbour of its own id.  Tables of
    up to twice ``PART_OF_SAMPLE`` vectors have one part, so the search is exact.
    """
    everything = usable(vectors)
    sample = matrix(everything.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow().column(0))
    partition = learned(sample, max(1, len(sample) // PART_OF_SAMPLE)) if len(sample) else Partition(np.zeros(0), 1.0, np.zeros((1, 1)))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = partition.logits(matrix(batch.column("embedding"))).argmax(1) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], ["vec_id", "embedding", "part"])

    with_part = everything.withColumn("part", F.lit(0))
    index = stored(everything.mapInArrow(assigned, with_part.schema), "vectors")
    sizes = {r.part: r["count"] for r in index.groupBy("part").count().collect()}
    held = np.array([sizes.get(p, 0) for p in range(partition.weights.shape[1])])
    blocks = -(-held // BLOCK_VECTORS)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            order = np.argsort(-partition.logits(matrix(batch.column("embedding"))), 1, kind="stable")
            rows, parts, numbers = [], [], []
            for row, likely in enumerate(order):
                # Small parts are passed over until enough vectors for a full answer are in reach.
                reach = max(partition.probes, int(np.searchsorted(np.cumsum(held[likely]), count + 1)) + 1)
                for part in likely[:reach]:
                    rows += [row] * int(blocks[part])
                    parts += [part] * int(blocks[part])
                    numbers += range(int(blocks[part]))
            chosen = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(parts, pa.int32()), pa.array(numbers, pa.int64())], ["vec_id", "embedding", "part", "number"])

    asked = everything.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    asked = asked.mapInArrow(routed, with_part.withColumn("number", F.lit(0).cast("long")).schema)
    count_of = F.element_at(F.array(*[F.lit(max(1, int(b))) for b in blocks]), F.col("part") + 1)
    placed = index.withColumn("number", F.pmod(F.xxhash64("vec_id"), count_of))

    def compared(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = nearest(rows, wanted, count) if len(rows) and len(wanted) else []
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = placed.groupBy("part", "number").cogroup(asked.groupBy("part", "number")).applyInArrow(compared, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return neighbours(vectors, vectors.where("vec_id % 100 = 0"))
