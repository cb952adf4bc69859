"""Benchmark windows in documents, against plain Python on texts made up for the test."""

from __future__ import annotations

import random
import re

from restock.llm.contamination import contamination
from tests.llm.rows import clashing, frame, odd_rows, sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def word_list(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], items: list[tuple], size: int = 10) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        found = word_list(text)
        for i in range(max(len(found) - size + 1, 1) if found else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc, text, *_ in docs:
        found, hit, named = word_list(text), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if own := windows.get(tuple(found[i : i + n])):
                    hit |= set(range(i, i + n))
                    named |= own
        out.append((doc, len(found), len(hit), tuple(sorted(named))))
    return sorted(out)


def test_contamination_equals_a_plain_search(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.randrange(1, 40), 30)) for i in range(30)]
    items += [(30, None), (31, " !? "), (32, "Word"), (33, "ß 漢字"), (34, items[3][1]), (34, items[4][1]), (35, "the " * 30)]
    docs = [(i, sentence(rng, rng.randrange(0, 300), 30)) for i in range(40)] + odd_rows()
    for i in range(100, 220):
        found = word_list(items[i % 30][1])
        part = found[: rng.randrange(len(found) + 1)]
        docs.append((i, sentence(rng, 5) + "... " + "-".join(part).upper() + "! " + sentence(rng, 5)))
    docs += [(300, "a word, b"), (301, "The " * 500), (302, "漢字 ß 漢字")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = contamination(clashing(frame(spark, docs)), table).collect()
    result = expected(docs, items)
    assert sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == result
    assert sum(r[2] > 0 for r in result) > 40


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two")], "item_id bigint, text string")
    assert contamination(frame(spark, []), items).count() == 0
    (row,) = contamination(frame(spark, [(1, "one two")]), items.limit(0)).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
