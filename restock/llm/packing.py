"""Packing tokenized documents into fixed windows, best fit decreasing.

Texts are tokenized once.  Documents longer than a window are cut into full
windows and a rest.  The pieces are dealt into groups of bounded size, and each
group is packed on its own: the longest piece first, into the open window with
the least room that still holds it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from restock.llm import text as tx
from restock.llm.storage import documents, stored

WINDOW = 4096
END_ID = 2
# Pieces that one task packs together; enough that the last, part-filled windows hardly count.
GROUP_PIECES = 50_000
# Distinct words whose ids a worker remembers, and how many of them stay when there are more.
CACHED_WORDS = 300_000
KEPT_WORDS = 100_000
# Text that is split at once: less than elsewhere, as the tokenizer and its words already take much of a worker's memory.
PASS_BYTES = 1 << 19
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# The tokenizer parts a full stop or comma from a small letter or digit before it.
_CLOSES = np.isin(np.arange(256), list(b".,"))
_PLAIN = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789"))
# The letter that stands for each byte in the tokenizer's model: itself if it's visible, else one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


def lower_letters(word: bytes) -> bool:
    """Whether a word has only small Latin letters, accented ones included, which the tokenizer neither alters nor parts."""
    if word.isascii():
        return word.isalpha() and word.islower()
    text = word.decode()
    return text.isalpha() and max(text) < "\u0250" and text.lower() == text


class WordIds:
    """Token ids by white-space separated word.

    The tokenizer drops white space and never joins what stands on either side
    of it, so a text's ids are its words' ids in order, and each distinct word
    is tokenized once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.places: dict[bytes, int] = {}
        self.ids, self.first, self.uses = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def forget(self, kept: int) -> None:
        """Drop all but the ``kept`` words that the most passes used: most others never come again."""
        stay = np.sort(np.argsort(-self.uses, kind="stable")[:kept])
        words = list(self.places)
        self.places = {words[i]: place for place, i in enumerate(stay.tolist())}
        lengths = np.diff(self.first)
        self.ids = self.ids[np.repeat(np.isin(np.arange(len(lengths)), stay), lengths)]
        self.first = np.concatenate([[0], np.cumsum(lengths[stay])])
        self.uses = self.uses[stay]

    def learn(self, new: list[bytes]) -> None:
        """Find the ids of new words.

        Most are lower-case letters only, which the tokenizer hands to its
        model byte by byte as they are, so the model is asked directly.  All
        others go through the whole tokenizer.
        """
        plain, odd = [], []
        for word in new:
            (plain if lower_letters(word) else odd).append(word)
        ids, lengths, model = array("I"), [], self.model
        for word in plain:
            letters = word.decode() if word.isascii() else word.decode("latin-1").translate(_BYTE_LETTERS)
            found = [t.id for t in model.tokenize(letters)]
            ids.extend(found)
            lengths.append(len(found))
        for i in range(0, len(odd), 5000):
            for line in self.tokenizer.encode_batch_fast([w.decode() for w in odd[i : i + 5000]], add_special_tokens=False):
                ids.extend(line.ids)
                lengths.append(len(line.ids))
        self.places.update(zip(chain(plain, odd), range(len(self.places), len(self.places) + len(new))))
        self.ids = np.concatenate([self.ids, np.frombuffer(ids, np.uint32)]) if ids else self.ids
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths, dtype=np.int64)])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])

    def encode(self, part: tx.Pass) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a pass in a row, and where each text's ids begin (one more entry than texts)."""
        if len(self.places) > CACHED_WORDS:
            self.forget(KEPT_WORDS)
        data = folded(part)
        inside = ~tx.SPACE[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        # A closing full stop or comma stands alone, so that fewer distinct words are left.
        starts[1:-1] |= _CLOSES[data[1:-1]] & _PLAIN[data[:-2]] & ~inside[2:]
        edges = part.offsets[1:-1]
        edges = edges[edges < len(data)]
        starts[edges] = inside[edges]
        begins = np.flatnonzero(starts)
        bounds = np.append(np.cumsum(inside)[begins] - 1, inside.sum()).astype(np.int64)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])]
        found = pa.Array.from_buffers(pa.large_binary(), len(begins), buffers).dictionary_encode()
        spelled = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        distinct = np.fromiter(map(self.places.get, spelled, repeat(-1)), np.int64, len(spelled))
        unknown = np.flatnonzero(distinct < 0)
        if len(unknown):
            new = [spelled[i] for i in unknown.tolist()]
            self.learn(new)
            distinct[unknown] = np.fromiter(map(self.places.__getitem__, new), np.int64, len(new))
        self.uses[distinct] += 1
        places = distinct[found.indices.to_numpy()]
        lengths = self.first[places + 1] - self.first[places]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(self.first[places] - (ends - lengths), lengths)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(begins, part.offsets)]


def folded(part: tx.Pass) -> np.ndarray:
    """The bytes with A-Z in lower case where that can't change the ids: not beside combining marks, nor in the names of special tokens."""
    data = _LOWER[part.data]
    kept = (part.data == 0xCC) | (part.data == 0xCD)
    kept[:-1] |= (part.data[:-1] == ord("<")) & (part.data[1:] == ord("|"))
    for doc in np.unique(np.searchsorted(part.offsets, np.flatnonzero(kept), "right")) - 1:
        own = slice(part.offsets[doc], part.offsets[doc + 1])
        data[own] = part.data[own]
    return data


_loaded: dict[str, WordIds] = {}


def pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: each document's token ids, cut into pieces of at most ``window``.

    A document is its text's ids and then an end id, so null and empty texts
    have one id.  ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer`` is the path of its JSON file on every machine.  Repeated rows
    are documents of their own; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _loaded:
            # Other tasks use the other cores; threads of the tokenizer's own would mostly hold memory.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _loaded[tokenizer] = WordIds(tokenizer)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for part in tx.passes(batch.column("text"), PASS_BYTES):
                ids, first = _loaded[tokenizer].encode(part)
                rows: list[tuple[int, int, int, int, bytes]] = []
                for k in range(part.documents):
                    own = np.append(ids[first[k] : first[k + 1]], np.uint32(END_ID)).astype("<u4")
                    rows += [
                        (part.first + k, s, min(window, len(own) - s), len(own), own[s : s + window].tobytes())
                        for s in range(0, len(own), window)
                    ]
                place, start, length, total, data = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(place)), *(pa.array(x, pa.int64()) for x in (start, length, total)), pa.array(data, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")


class OpenWindows:
    """Open windows by the room left in them: a segment tree that finds the least room that is enough."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, step: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += step
            node >>= 1

    def put(self, room: int, number: int) -> None:
        self.windows[room].append(number)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The room and number of the tightest window that holds ``length`` more tokens, no longer open; None if there is none."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """For lengths in falling order, the number of the window that each goes to and its offset there."""
    open_windows, numbers, offsets, used = OpenWindows(window), [], [], 0
    for length in lengths:
        room, number = open_windows.take(length) or (window, used)
        used += number == used
        numbers.append(number)
        offsets.append(window - room)
        if room > length:
            open_windows.put(room - length, number)
    return numbers, offsets


def packed(found: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``doc_id, start, length`` and any others); no piece is changed or lost."""
    found = stored(found.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-found.count() // GROUP_PIECES))
    dealt = found.select("piece", "doc_id", "start", "length", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("bin"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "piece"], ascending=[False, True, True, True])
        numbers, offsets = best_fit_decreasing(group["length"].tolist(), window)
        first = group["bin"].to_numpy() << 32
        return pd.DataFrame({"piece": group["piece"].to_numpy(), "sequence_id": first + numbers, "offset": offsets})

    places = dealt.groupBy("bin").applyInPandas(pack, "piece long, sequence_id long, offset long")
    return found.join(places, "piece").drop("piece")


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes when the corpus is packed into windows of 4096 tokens."""
    found = pieces(documents(spark, folder), tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(found)
