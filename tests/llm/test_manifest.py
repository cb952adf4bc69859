"""Merkle proofs against a tree built level by level."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from restock.llm import manifest
from tests.llm.rows import SCHEMA, clashing, odd_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 8])) for i in range(0, len(below), 8)])
    paths = []
    for i in range(len(leaves)):
        path = []
        for level in levels[:-1]:
            first = i - i % 8
            path.append(("".join(level[first:i]), "".join(level[i + 1 : first + 8])))
            i //= 8
        paths.append(path)
    return levels[-1][0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    grown = {}
    for g in order:
        own = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in groups[g])
        grown[g] = [o[1] if o[0] else None for o in own], [o[2] for o in own], *tree([o[2] for o in own])
    root, over = tree([grown[g][2] for g in order])
    return [
        (doc, own, top, root, tuple(path + above))
        for g, above in zip(order, over)
        for ids, leaves, top, paths in [grown[g]]
        for doc, own, path in zip(ids, leaves, paths)
    ]


def test_proofs_equal_a_plain_tree_and_show_changes(spark):
    # One language fills more than a block; others have one row, none has a name, and one name is empty.
    rows = [(i, f"Text {i}", "en", "a", i) for i in range(5000)]
    rows += [(r[0], r[1], ("de", None, "", "fr")[r[0] % 4], None, None) for r in odd_rows()]
    rows += [(i, "one", f"x{i}", "a", 3) for i in range(20)] + [(None, None, None, None, None)]
    docs = clashing(spark.createDataFrame(rows, SCHEMA))
    found = manifest.proofs(docs.withColumn("copy", F.lit("kept")), "lang", "doc_id", FIELDS, kept=["copy"])
    found = found.withColumn("back", manifest.folded(F.col("leaf"), F.col("path"))).withColumn(
        "forged", manifest.folded(F.sha2("leaf", 256), F.col("path"))
    )
    got = found.collect()
    order = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    result = [(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.path)) for r in got]
    assert sorted(result, key=order) == sorted(expected(rows), key=order)
    assert all(r.back == r.root != r.forged and r["copy"] == "kept" for r in got)


def test_empty_table(spark):
    assert manifest.proofs(spark.createDataFrame([], SCHEMA), "lang", "doc_id", FIELDS).count() == 0
