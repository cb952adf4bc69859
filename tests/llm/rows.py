"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source) tuples."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def sentence(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, copies, a repeated row, other alphabets and a very long text."""
    rng = random.Random(7)
    long_text = sentence(rng, 60_000)
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, "one two three four five six"),
        (7, "one two three four five six"), (7, "one two three four five six"), (8, "é́ ü ß 漢字 \U0001f600 x"),
        (9, long_text), (10, long_text + " end"), (11, "x" * 100_000), (12, None, None), (13, "a\x00b c"),
    ]


def clashing(df: DataFrame) -> DataFrame:
    """The same documents with extra columns named like the ones that operators compute."""
    names = ("size", "target", "score", "digest", "mark", "node", "root", "content", "length", "start", "piece", "lane", "bin")
    return df.selectExpr("*", *[f"'other' as {n}" for n in names])
