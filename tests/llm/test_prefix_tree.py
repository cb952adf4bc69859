"""Prefix trees against plain Python, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from restock.llm import prefix_tree

TURNS = "conv_id bigint, turn bigint, role string, text string"


def expected(rows: list[tuple], ids: set[int]) -> list[tuple]:
    convs = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node] if node in children else 0, leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in own if len(convs[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items()
    )


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv in range(400):
        for turn in range(rng.choice([1, 2, 3, 8])):
            text = rng.choice(["yes", "no", "é?", "", None, "go on"]) if rng.random() < 0.9 else f"turn {rng.random()}"
            rows.append((conv, rng.choice([turn, turn, turn, None]), rng.choice(["user", None, "user"]), text))
    # Many copies of one conversation, one that goes on after it, and a very long one.
    rows += [(1000 + c, t, "user", f"same {t}") for c in range(60) for t in range(4)]
    rows += [(2000, t, "user", f"same {t}") for t in range(300)]
    return rows


@pytest.mark.parametrize("block", [2, 7, 2048])
def test_tree_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    rows = made_up(block)
    ids = {r[0] for r in rows} | {5000, 5001}
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "'other' as key", "1 as node")
    convs = spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    got = prefix_tree.prefix_tree(prefix_tree.turn_marks(table), convs).collect()
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r) for r in got), key=key) == sorted(expected(rows, ids), key=key)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_tree.prefix_tree(prefix_tree.turn_marks(empty), empty).count() == 0
