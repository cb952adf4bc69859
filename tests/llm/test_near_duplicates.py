"""The similarity join against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from restock.llm.components import connected_components
from restock.llm.near_duplicates import similar_documents
from tests.llm.rows import clashing, frame, odd_rows, sentence


def expected(rows: list[tuple], words: int, percent: int) -> list[tuple]:
    sets = []
    for row in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(rows)))
    for _ in rows:
        before = list(root)
        for a, b in combinations(range(len(rows)), 2):
            if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        if root == before:
            break
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return sorted((row[0], len(s), smallest[r]) for row, s, r in zip(rows, sets, root))


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, words, percent):
    rng = random.Random(words)
    rows = odd_rows()
    for size in (4, 12, 40, 150):
        base = sentence(rng, size)
        rows += [(100 * size + i, edited(rng, base, i % 5)) for i in range(30)]
    got = similar_documents(clashing(frame(spark, rows)), words, percent).collect()
    assert sorted(map(tuple, got)) == expected(rows, words, percent)


def test_no_documents(spark):
    assert similar_documents(frame(spark, []), 3, 90).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
