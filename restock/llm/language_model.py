"""Scoring texts with a weighted backoff automaton.

The automaton's root holds the smoothed frequency of every word.  Each word is
a state with an arc to every word that follows it in a training document; all
other words take the state's failure arc back to the root, whose weight makes
the state's probabilities add up to one.  Reading a text from left to right
carries the state along and adds up log-probabilities.

Counts are taken over all training documents.  Each block of documents gets
the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from restock.llm import text as tx
from restock.llm.blocks import SUMS, Answers, Blocks, block_passes, totals
from restock.llm.storage import documents

WORDS, PAIRS = range(2)
# The token that ends every text; it also stands for the state before the first word.
END = np.uint64(1)
# Observations that the root's frequencies count for in each state.
PRIOR = 1000.0
FOLDS, HELD_OUT = 5, 1


def held_out(ids: np.ndarray) -> np.ndarray:
    """Documents that the model doesn't learn from, by the checksum of their id."""
    return np.array([zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT for i in ids.tolist()], bool)


def tokens(part: tx.Pass) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, the token before each, and where each document's tokens begin (one more entry than documents)."""
    found = tx.words(part)
    hashes = np.insert(found.hashes, found.offsets[1:], END)
    return hashes, np.append(END, hashes[:-1]) if len(hashes) else hashes, found.offsets + np.arange(len(found.offsets))


def pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return tx.mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _ask(part: tx.Pass, ids: np.ndarray, answers: Answers) -> Iterator:
    """How often training documents hold each word and each pair of adjacent words."""
    words, before, offsets = tokens(part)
    learned = np.repeat(~held_out(ids), np.diff(offsets)).astype(np.int64)
    for topic, keys in ((WORDS, words), (PAIRS, pairs(before, words))):
        yield topic, (keys, learned, np.zeros_like(learned))


@dataclass(frozen=True)
class Automaton:
    """The root's totals: training tokens and distinct words."""

    tokens: int
    distinct: int

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with the given counts, where one more word stands for all unknown ones."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))

    def weights(self, words: np.ndarray, before: np.ndarray, answers: Answers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's count, its log10 probability at the root, and along the automaton."""
        counts, history = answers.look_up(WORDS, words)[1], answers.look_up(WORDS, before)[1]
        root = self.root(counts)
        # Without a pair count this is the failure arc: the root's probability times PRIOR / (history + PRIOR).
        arc = (answers.look_up(PAIRS, pairs(before, words))[1] + PRIOR * root) / (history + PRIOR)
        return counts, np.log10(root), np.log10(arc)


def scored(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs`` (``doc_id, text``).

    ``base_score`` is the text's log10 probability by word frequencies alone
    and ``score`` by the whole automaton, both with the token that ends a text.
    Null, empty and blank texts have that token only.  Repeated rows count as
    often as they occur; other columns are ignored.
    """
    blocks = Blocks(docs)
    found = blocks.asked(_ask, SUMS, False, with_keys=False)
    distinct, count = totals(found, WORDS)
    automaton = Automaton(count, distinct)

    def read(table: pa.Table, answers: Answers) -> pa.Table:
        rows: list[list] = [[] for _ in range(7)]
        parts = [(ids, *tokens(part)) for part, ids in block_passes(table)]
        if parts:
            answers.complete(WORDS, np.concatenate([words for _, words, _, _ in parts]))
            answers.complete(PAIRS, np.concatenate([pairs(before, words) for _, words, before, _ in parts]))
        for ids, words, before, offsets in parts:
            counts, base, score = automaton.weights(words, before, answers)
            sums = [np.add.reduceat(x, offsets[:-1]) for x in (np.ones(len(words), np.int64), (counts > 0).astype(np.int64), base, score)]
            for column, values in zip(rows, (ids, held_out(ids), sums[0], sums[1], np.full(len(ids), count), sums[2], sums[3])):
                column.extend(values.tolist())
        kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([pa.array(c, k) for c, k in zip(rows, kinds)], names)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.each(read, schema, found)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of the corpus."""
    return scored(documents(spark, folder))
