"""Corpus operators against plain Python on small made-up documents, odd rows and clashing column names included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from restock.llm import exact_duplicates, language_model, mixing, neighbours, packing, passages, personal_data, quality, toxicity
from restock.llm import text as tx
from restock.llm.storage import new_folder
from tests.llm.rows import clashing, frame, odd_rows, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return clashing(frame(spark, odd_rows())).cache()


def test_exact_duplicates(spark, docs):
    got = exact_duplicates.DigestIndex(spark, new_folder(spark, "index")).admit(docs).collect()
    groups = defaultdict(list)
    for i, text, *_ in odd_rows():
        groups[text or ""].append(i)
    expected = [(i, max(groups[t or ""]), len(groups[t or ""])) for i, t, *_ in odd_rows()]
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == sorted(expected)


def test_later_load_keeps_earlier_documents(spark):
    index = exact_duplicates.DigestIndex(spark, new_folder(spark, "index"))
    first, second = frame(spark, [(1, "a"), (2, "b")]), frame(spark, [(3, "a"), (4, "c"), (5, "c")])
    for _ in range(2):
        assert sorted(r.doc_id for r in exact_duplicates.without_copies(first, index).collect()) == [1, 2]
        assert sorted(r.doc_id for r in exact_duplicates.without_copies(second, index).collect()) == [5]


def test_index_keeps_its_layout_between_sessions(spark):
    folder, rows = new_folder(spark, "index"), [(i, f"text {i}") for i in range(200)]
    other = spark.newSession()
    other.conf.set("spark.sql.shuffle.partitions", "5")
    assert exact_duplicates.without_copies(frame(spark, rows), exact_duplicates.DigestIndex(spark, folder)).count() == 200
    spark.sql(f"DROP TABLE {exact_duplicates.DigestIndex(spark, folder).table}")
    later = exact_duplicates.DigestIndex(other, folder)
    assert exact_duplicates.without_copies(frame(other, [(i + 1000, t) for i, t in rows]), later).count() == 0


def test_mix_follows_weights(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, rng.randrange(1, 40)), ("a", "b", "c", None)[min(i % 8, 3)]) for i in range(2000)]
    copies = mixing.queued(frame(spark, rows), mixing.rotating_weights(frame(spark, rows))).toPandas()
    sizes = copies.drop_duplicates("doc_id").set_index("doc_id")["size"]
    taken = copies[copies.taken].groupby("doc_id")["size"].sum().reindex(sizes.index, fill_value=0)
    sources = {i: s for i, _, s in rows}
    assert abs(copies.groupby("source_size")["target"].first().sum() - sizes.sum()) < 1e-6
    for _, own in copies.groupby(copies.doc_id.map(lambda i: str(sources[i]))):
        assert abs(taken[own.doc_id.unique()].sum() - own.target.iloc[0]) <= 40
    assert (taken <= 3 * sizes).all()


def test_packing_is_a_round_trip(spark, docs):
    model = Tokenizer.from_file(packing.tokenizer_file())
    expected = Counter(tuple(model.encode(t or "", add_special_tokens=False).ids) + (packing.END_ID,) for _, t, *_ in odd_rows())
    found = packing.packed(packing.pieces(docs, packing.tokenizer_file(), 256), 256).collect()
    places, texts = defaultdict(list), defaultdict(dict)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].setdefault(r.start, []).append(tuple(np.frombuffer(r.ids, "<u4").tolist()))
    for own in places.values():
        ends = [0, *(o + n for o, n in sorted(own))]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 256
    whole = Counter()
    for parts in texts.values():
        for copy in range(len(parts[0])):
            whole[tuple(i for s in sorted(parts) for i in parts[s][copy])] += 1
    assert whole == expected


def test_packing_remembers_frequent_words_only(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 40)
    monkeypatch.setattr(packing, "KEPT_WORDS", 10)
    words, rng = packing.WordIds(packing.tokenizer_file()), random.Random(5)
    for _ in range(12):
        rare = ["".join(rng.choices("abcßéñøœǆŉİΣж", k=6)) for _ in range(15)]
        texts = [f"The {' '.join(rare)} déjà, été*** of", None, "it's THE end"]
        for part in tx.passes(pa.array(texts)):
            ids, first = words.encode(part)
        expected = [words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected
        assert b"the" in words.places and len(words.places) < 40 + 25
    words.forget(10)
    assert b"the" in words.places and len(words.places) == 10


def test_repeated_passages(spark, docs):
    rng = random.Random(3)
    shared = sentence(rng, 12)
    rows = [r for r in odd_rows() if len(r[1] or "") < 1000] + [(100 + i, f"{sentence(rng, 9)} {shared[i:]} {sentence(rng, 9)}") for i in range(12)]
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in passages.without_repeats(frame(spark, rows)).collect()}
    first: dict[bytes, int] = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            gone[k : k + 50] |= first.setdefault(data[k : k + 50], i) < i
        assert got[i] == (gone.sum(), np.frombuffer(data, np.uint8)[~gone].tobytes())


def test_text_scores(spark, docs):
    got = language_model.scored(docs).collect()
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]) for i, t, *_ in odd_rows()]
    counts = Counter(w for i, words in split if not language_model.held_out(np.array([i]))[0] for w in words)
    total = sum(counts.values())
    expected = sorted((i, len(w), sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in w)) for i, w in split)
    for row, (i, n, score) in zip(sorted(got, key=lambda r: (r.doc_id, r.n_tokens)), expected):
        assert (row.doc_id, row.n_tokens) == (i, n) and row.base_score == pytest.approx(score) and row.score < 0


def test_text_scores_follow_every_pair_of_words(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{min(int(rng.paretovariate(0.6)), 20_000)}" for _ in range(400))) for i in range(100)]
    texts = {i: [None, *t.split(), None] for i, t in rows}
    learned = [words for i, words in texts.items() if not language_model.held_out(np.array([i]))[0]]
    counts = Counter(w for words in learned for w in words[1:])
    follows = Counter(p for words in learned for p in zip(words, words[1:]))
    total, prior = sum(counts.values()), language_model.PRIOR

    def chance(before, word):
        root = (counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))
        return (follows[before, word] + prior * root) / (counts[before] + prior)

    got = {r.doc_id: r.score for r in language_model.scored(frame(spark, rows)).collect()}
    assert got == {i: pytest.approx(sum(math.log10(chance(*p)) for p in zip(words, words[1:]))) for i, words in texts.items()}


def test_personal_data(spark):
    text = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1; 4111 1111-1111 1111; 4111111111111112; +1 (555) 123-4567 +12-3"  # made up for the test
    rows = [(1, text), (2, None), (3, "9" * 50_000), (4, "1 2 3 " * 10_000)]
    got = {r.doc_id: [(s.order, text[s.start : s.end]) for s in r.base] for r in personal_data.personal_spans(clashing(frame(spark, rows))).collect()}
    assert got == {1: [(0, "a@b.c"), (0, "_d@e.f"), (1, "1.2.3.4"), (1, "5.6.7.8"), (2, "4111 1111-1111 1111"), (3, "+1 (555) 123-4567")], 2: [], 3: [], 4: []}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8))
    points = centres[rng.integers(0, 20, 3000)] + rng.normal(0, 0.2, (3000, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in neighbours.neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect():
        got[r.query_id].add(r.vec_id)
    hits = 0
    for i in range(0, 3000, 100):
        apart = ((points - points[i]) ** 2).sum(1)
        apart[i] = np.inf
        hits += len(got[i] & set(np.argsort(apart)[:10].tolist()))
    assert len(got) == 30 and hits >= 0.9 * 300


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_tell_held_out_texts_apart(spark, docs, module):
    rng = random.Random(4)
    marked = [" ".join([sentence(rng, 30), "nasty$$ vile$$", sentence(rng, 30), "nasty$$"]) for _ in range(150)]
    plain = [sentence(rng, 60) for _ in range(150)]
    model = module.train([t.encode() for t in marked[:100] + plain[:100]], np.array([1.0] * 100 + [0.0] * 100))
    rows = list(enumerate(marked[100:] + plain[100:]))
    got = {r.doc_id: r.score for r in module.scored(frame(spark, rows), model).collect()}
    assert np.mean([(got[i] >= 0.5) == (i < 50) for i in got]) >= 0.95
    assert all(0 <= r.score <= 1 for r in module.scored(docs, model).collect())


def test_classifiers_without_labelled_texts(spark, docs):
    nothing = np.zeros(0)
    assert {round(r.score, 6) for r in toxicity.scored(docs, toxicity.train([], nothing)).collect()} == {0}
    assert {round(r.score, 6) for r in quality.scored(docs, quality.train([], nothing)).collect()} == {1}


def test_toxic_words_count_with_symbols_around_them(spark):
    rng = random.Random(6)
    marked = [f"{sentence(rng, 30)} nasty vile {sentence(rng, 30)} nasty" for _ in range(100)]
    plain = [sentence(rng, 60) for _ in range(110)]
    model = toxicity.train([t.encode() for t in marked + plain[:100]], np.array([1.0] * 100 + [0.0] * 100))
    # Symbols are put around words for the test.
    hidden = [f"{sentence(rng, 30)} nasty### **vile$$ {sentence(rng, 30)} (nasty)~" for _ in range(10)]
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.scored(frame(spark, list(enumerate(hidden + plain[100:]))), model).collect()}
    assert got == {i: i < 10 for i in range(20)}
    assert toxicity.windows(b"F***! $$$ a.") == [b"f***", b"$$$", b"a"]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert mixing.queued(none, mixing.rotating_weights(none)).count() == 0
    assert packing.packed(packing.pieces(none, packing.tokenizer_file())).count() == 0
    assert passages.without_repeats(none).count() == language_model.scored(none).count() == personal_data.personal_spans(none).count() == 0
    assert exact_duplicates.DigestIndex(spark, new_folder(spark, "index")).admit(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.neighbours(vectors, vectors).count() == 0
