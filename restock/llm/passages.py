"""Passages that an earlier document has too, found by hashes of anchors.

Any window of 50 bytes holds one 20-byte string that ranks lowest among those
in it, its anchor.  Windows around an anchor that no other document has can't
repeat.  Three passes compare hashes, and each looks only at what the one
before left open: first the anchor, then all text that the anchor's windows
cover, and last each single window, where the surrounding texts differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from restock.llm import text as tx
from restock.llm.blocks import RANGE, Answers, Blocks, block_passes
from restock.llm.storage import documents

LENGTH, ANCHOR = 50, 20
SPREAD = LENGTH - ANCHOR + 1
ANCHORS, STRETCHES, VARIANTS, WINDOWS = range(4)


@dataclass
class Stretches:
    """Runs of windows with the same anchor: their first and last window, the anchor's hash, the document's place, and running sums for hashes."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    doc: np.ndarray
    sums: np.ndarray

    def content(self, some: np.ndarray) -> np.ndarray:
        return tx.window_hashes(self.sums, self.first[some], self.last[some] + LENGTH)

    def windows(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every window of some stretches, and its document's place."""
        counts = self.last[some] - self.first[some] + 1
        ends = np.cumsum(counts)
        return np.arange(counts.sum()) + np.repeat(self.first[some] - (ends - counts), counts), np.repeat(self.doc[some], counts)


def stretches(part: tx.Pass) -> Stretches:
    n, sums = len(part.data), tx.byte_sums(part.data)
    if n < LENGTH:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none.view(np.uint64), none, sums)
    grams = tx.every_window(sums, ANCHOR)
    low = np.uint64((1 << 40) - 1)
    ranks = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= SPREAD:
        ranks = np.minimum(ranks[:-width], ranks[width:])
        width *= 2
    ranks = np.minimum(ranks[: n - LENGTH + 1], ranks[SPREAD - width :][: n - LENGTH + 1])
    # A rank names its place, so a stretch ends where the rank changes, and also where windows begin to leave their document.
    new = np.ones(len(ranks), bool)
    np.not_equal(ranks[1:], ranks[:-1], out=new[1:])
    edges = np.concatenate([part.offsets, part.offsets[1:] - LENGTH + 1])
    new[edges[(edges >= 0) & (edges < len(new))]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ranks)) - 1
    doc = np.searchsorted(part.offsets, first, "right") - 1
    inside = first + LENGTH <= part.offsets[doc + 1]
    first, last, doc = first[inside], last[inside], doc[inside]
    return Stretches(first, last, grams[(ranks[first] & low).astype(np.int64)], doc, sums)


def _undecided(found: Stretches, ids: np.ndarray, answers: Answers) -> tuple[np.ndarray, np.ndarray]:
    """Stretches that an earlier document has whole; and those it may have in part, looked up window by window."""
    everything = np.arange(len(found.first))
    shared, _, _ = answers.look_up(VARIANTS, found.anchor)
    known, lowest, _ = answers.look_up(STRETCHES, found.content(everything))
    whole = known & (lowest < ids[found.doc])
    return np.flatnonzero(whole), np.flatnonzero(shared & ~whole)


def _ask_anchors(part: tx.Pass, ids: np.ndarray, answers: Answers) -> Iterator:
    found = stretches(part)
    yield ANCHORS, (found.anchor, ids[found.doc], ids[found.doc])


def _ask_stretches(part: tx.Pass, ids: np.ndarray, answers: Answers) -> Iterator:
    found = stretches(part)
    some = np.flatnonzero(answers.look_up(ANCHORS, found.anchor)[0])
    content = found.content(some)
    yield STRETCHES, (content, ids[found.doc[some]], ids[found.doc[some]])
    yield VARIANTS, (found.anchor[some], content.view(np.int64), content.view(np.int64))


def _ask_windows(part: tx.Pass, ids: np.ndarray, answers: Answers) -> Iterator:
    found = stretches(part)
    start, doc = found.windows(_undecided(found, ids, answers)[1])
    yield WINDOWS, (tx.window_hashes(found.sums, start, start + LENGTH), ids[doc], ids[doc])


def removed_bytes(part: tx.Pass, ids: np.ndarray, answers: Answers) -> np.ndarray:
    """Marks each byte that a repeated window covers."""
    found = stretches(part)
    whole, some = _undecided(found, ids, answers)
    start, doc = found.windows(some)
    known, lowest, _ = answers.look_up(WINDOWS, tx.window_hashes(found.sums, start, start + LENGTH))
    start = np.concatenate([start[known & (lowest < ids[doc])], found.windows(whole)[0]])
    depth = np.zeros(len(part.data) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + LENGTH, -1)
    return np.cumsum(depth)[:-1] > 0


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` is the text's UTF-8 bytes less each byte covered by a 50-byte
    string that also starts in a document with a smaller doc_id.  Null and
    short texts lose nothing; rows that repeat a doc_id don't remove each
    other's text.  Other columns are ignored.
    """
    blocks = Blocks(docs)
    anchors = blocks.asked(_ask_anchors, RANGE, True)
    shared = blocks.asked(_ask_stretches, RANGE, True, anchors)
    windows = blocks.asked(_ask_windows, RANGE, True, shared)

    def cut(table: pa.Table, answers: Answers) -> pa.Table:
        rows = []
        for part, ids in block_passes(table):
            gone = removed_bytes(part, ids, answers)
            for i in range(part.documents):
                own = slice(part.offsets[i], part.offsets[i + 1])
                marks = gone[own]
                spans = int(np.count_nonzero(marks[1:] & ~marks[:-1])) + int(len(marks) > 0 and marks[0])
                rows.append((ids[i], len(marks), int(marks.sum()), spans, part.data[own][~marks].tobytes()))
        kinds = (pa.int64(),) * 4 + (pa.binary(),)
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return blocks.each(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", shared.union(windows))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones have already, with a checksum of what is left."""
    return without_repeats(documents(spark, folder)).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
