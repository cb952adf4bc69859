"""A quality classifier: a small convolutional network over the bytes of a text.

Learned filters slide over every byte of a document.  The text is covered by
chunks that overlap by a filter's width less one; each filter keeps its
strongest response in each chunk, and the mean over all chunks goes through
one logistic unit.  A filter's weight for a byte is a table entry, so applying
the filters means adding table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import text as tx
from restock.llm.labelled import fold, labelled_texts, read_labels, sigmoid
from restock.llm.storage import documents

TRAINING_DOCUMENTS = 1500
FILTERS, WIDTH, CHUNK = 16, 4, 256
# Chunks that one numpy step of training covers.
TRAINING_CHUNKS = 512
# Byte positions that one numpy step covers.
BLOCK = 1 << 15


@dataclass
class QualityModel:
    """``tables``: width x 256 x filters; ``bias`` and ``out``: by filter; ``shift``: the last unit's constant."""

    tables: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shift: float

    def responses(self, data: np.ndarray, positions: int) -> np.ndarray:
        total = self.tables[0].take(data[:positions], 0)
        for k in range(1, WIDTH):
            total += self.tables[k].take(data[k : k + positions], 0)
        return total

    def probabilities(self, part: tx.Pass) -> np.ndarray:
        """The score of each document of a pass; an empty text is one chunk of zero bytes."""
        lengths = np.diff(part.offsets)
        spans = np.maximum(lengths, 1) + WIDTH - 1
        first = np.cumsum(spans) - spans
        padded = np.zeros(spans.sum() + WIDTH, np.uint8)
        padded[np.arange(len(part.data)) + np.repeat(first - part.offsets[:-1], lengths)] = part.data
        chunks = -(-np.maximum(lengths, 1) // CHUNK)
        owner = np.repeat(np.arange(len(lengths)), chunks)
        begins = (np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * CHUNK + first[owner]
        ends = np.minimum(begins + CHUNK, (first + np.maximum(lengths, 1))[owner])
        best = np.empty((len(owner), FILTERS), np.float32)
        a = 0
        while a < len(owner):
            b = max(a + 1, int(np.searchsorted(ends, begins[a] + BLOCK, "right")))
            responses = self.responses(padded[begins[a] :], ends[b - 1] - begins[a])
            # Between two documents lie bytes that belong to neither: every second segment is dropped.
            edges = np.column_stack([begins[a:b], ends[a:b]]).ravel() - begins[a]
            best[a:b] = np.maximum.reduceat(responses, edges[:-1], 0)[::2]
            a = b
        means = np.add.reduceat(np.maximum(best + self.bias, 0), np.cumsum(chunks) - chunks, 0) / chunks[:, None]
        return sigmoid(means @ self.out + self.shift)


def _training_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All chunks of each text, the number of valid positions in each, and each chunk's text."""
    rows, valid, owner = [], [], []
    for i, text in enumerate(texts):
        for j in range(-(-max(len(text), 1) // CHUNK)):
            piece = text[j * CHUNK : (j + 1) * CHUNK + WIDTH - 1]
            rows.append(np.frombuffer(piece.ljust(CHUNK + WIDTH - 1, b"\0"), np.uint8))
            valid.append(max(1, min(CHUNK, len(text) - j * CHUNK)))
            owner.append(i)
    return np.array(rows), np.array(valid), np.array(owner)


def _strongest(tables: np.ndarray, data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in each chunk: where it is, and how strong."""
    found = []
    for a in range(0, len(data), TRAINING_CHUNKS):
        some = data[a : a + TRAINING_CHUNKS]
        response = sum(tables[k][some[:, k : k + CHUNK]] for k in range(WIDTH))
        response[np.arange(CHUNK) >= valid[a : a + TRAINING_CHUNKS][:, None]] = -1e9
        place = response.argmax(1)
        found.append((place, np.take_along_axis(response, place[:, None], 1)[:, 0]))
    return tuple(map(np.concatenate, zip(*found)))


def train(texts: list[bytes], truth: np.ndarray, rounds: int = 8, batch: int = 64, rate: float = 0.02) -> QualityModel:
    """Fit the network with Adam; classes weigh the same.  Without both classes every text gets a constant score: 1 if there are no texts at all, as nothing is known to be bad."""
    rng = np.random.default_rng(5)
    model = QualityModel(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0,
    )
    if len(set(truth.tolist())) < 2:
        share = (truth.sum() + 1) / (len(truth) + 2)
        model.out[:], model.shift = 0, float(np.log(share / (1 - share))) if len(truth) else 30.0
        return model
    weight = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    rows, valid, owner = _training_chunks(texts)
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    values = [model.tables, model.bias, model.out, np.zeros(1, np.float32)]
    speed, energy, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for some in (order[i : i + batch] for i in range(0, len(order), batch)):
            which = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in some])
            counts = starts[some + 1] - starts[some]
            doc = np.repeat(np.arange(len(some)), counts)
            data = rows[which]
            place, top = _strongest(model.tables, data, valid[which])
            top = top + model.bias
            means = np.zeros((len(some), FILTERS))
            np.add.at(means, doc, np.maximum(top, 0) / counts[doc][:, None])
            error = (sigmoid(means @ model.out + values[3][0]) - truth[some]) * weight[some] / len(some)
            back = error[doc][:, None] * model.out / counts[doc][:, None] * (top > 0)
            slopes = [np.zeros_like(model.tables), back.sum(0), error @ means, np.array([error.sum()])]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (np.take_along_axis(data, place + k, 1), np.arange(FILTERS)), back)
            step += 1
            for value, slope, v, e in zip(values, slopes, speed, energy):
                v += 0.1 * (slope - v)
                e += 0.001 * (slope**2 - e)
                value -= (rate * (v / (1 - 0.9**step)) / (np.sqrt(e / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    model.shift = float(values[3][0])
    return model


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``): the probability that the whole text is of good quality.

    Null and empty texts are scored as a text of one zero byte.  Repeated rows
    are scored alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.passes(batch.column("text"), 1 << 19):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.first : part.last], pa.array(model.probabilities(part).astype(np.float64))], ["doc_id", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


# Least score of a document that is kept.
GOOD = 0.7


def accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that score at least ``GOOD``, with all their columns; texts don't leave their partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.probabilities(part) for part in tx.passes(batch.column("text"), 1 << 19)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= GOOD))

    return docs.mapInArrow(run, docs.schema)


def trained(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """A model fitted on three quarters of the labelled documents."""
    return train(*labelled_texts(docs, read_labels(spark, folder).where(fold(4) != 2), "quality", TRAINING_DOCUMENTS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    docs = documents(spark, folder)
    return scored(docs, trained(spark, docs, folder)).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
