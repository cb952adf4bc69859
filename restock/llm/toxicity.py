"""Toxic documents, found by how well their words compress with two dictionaries.

One zstandard dictionary is trained on toxic text, one on ordinary text.  Text
that is usual in toxic documents and unusual elsewhere compresses better with
the first.  A window is one word, written several times because zstandard
stores inputs of a few bytes as they are.  The gain of each window is compared
with thresholds, and a logistic layer fitted on the training documents turns
the number of windows beyond each threshold into a probability.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.labelled import fold, labelled_texts, logistic_fit, read_labels, sigmoid
from restock.llm.storage import documents

# Documents of each class that the dictionaries and thresholds are trained on.
TRAINING_DOCUMENTS = 4000
# Least evidence (twice the log-likelihood ratio) that a word marks toxic text.
EVIDENCE = 20.0
TOXIC_BYTES = 16_384
ORDINARY_WORDS = 8_000
GAINS = (2, 3, 4)
# Packed size of a window that the toxic dictionary holds whole.
WHOLE = 15
CACHED_WINDOWS = 1_000_000
SYMBOLS = string.punctuation.encode()
_caches: dict[int, dict[bytes, int]] = {}


def windows(text: bytes) -> list[bytes]:
    """The words of a text in lower case, without the symbols around them.

    Where one or two letters would be left, only punctuation goes: the symbols
    may stand for the rest of a word.
    """
    found = []
    for word in text.lower().split():
        bare = word.strip(SYMBOLS)
        found.append(bare if len(bare) > 2 else word.strip(b".,!?"))
    return found


@dataclass
class ToxicityModel:
    """Two dictionaries, kept as bytes, and the weights of the logistic layer."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.key = hash((self.toxic, self.ordinary))
        self.packers = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "packers": None}

    def _packer(self, content: bytes) -> zstandard.ZstdCompressor:
        small = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False, write_checksum=False,
            window_log=17, hash_log=17, chain_log=17, search_log=6, min_match=5, target_length=64, strategy=zstandard.STRATEGY_BTLAZY2,
        )
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=small)

    def gain(self, window: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one; 0 unless it holds the window whole."""
        if self.packers is None:
            self.packers = self._packer(self.toxic), self._packer(self.ordinary)
        written = (b"\n" + window) * 4 + b"\n"
        toxic, ordinary = (len(p.compress(written)) for p in self.packers)
        return max(0, ordinary - toxic) if toxic <= WHOLE else 0

    def features(self, text: bytes) -> np.ndarray:
        """For each threshold, the number and the share of windows with such a gain."""
        cache = _caches.setdefault(self.key, {})
        if len(cache) > CACHED_WINDOWS:
            cache.clear()
        counts = [0] * (max(GAINS) + 1)
        found = windows(text)
        for w in found:
            gain = cache.get(w)
            if gain is None:
                gain = cache[w] = min(self.gain(w), max(GAINS))
            counts[gain] += 1
        beyond = np.array([sum(counts[g:]) for g in GAINS], float)
        return np.concatenate([np.log1p(beyond), np.log1p(1000 * beyond / (len(found) + 20))])

    def score(self, text: bytes) -> float:
        return float(sigmoid(self.features(text) @ self.weights[:-1] + self.weights[-1]))


def _evidence(toxic: int, ordinary: int, share: float) -> float:
    """Twice the log-likelihood ratio for a word in so many documents of each class; 0 if it is no commoner in toxic ones."""
    both = toxic + ordinary
    if toxic <= both * share:
        return 0.0
    rest = ordinary * math.log(ordinary / (both * (1 - share))) if ordinary else 0.0
    return 2 * (toxic * math.log(toxic / (both * share)) + rest)


def train(texts: list[bytes], truth: np.ndarray) -> ToxicityModel:
    """Train dictionaries and thresholds on texts with label 1 (toxic) or 0.

    The ordinary dictionary is trained in rounds: words of ordinary documents
    that still compress better with the toxic one are added to it.  Without
    texts nothing is known to be toxic, and every score is next to 0.
    """
    seen = Counter(), Counter()
    for text, label in zip(texts, truth):
        seen[int(label)].update(set(windows(text)))
    share = truth.mean() if len(truth) else 0.5
    evidence = {w: _evidence(n, seen[0][w], share) for w, n in seen[1].items()}
    telling = sorted((w for w, e in evidence.items() if e >= EVIDENCE), key=lambda w: (evidence[w], w))
    toxic = b"\n" + b"\n".join(telling)[-TOXIC_BYTES:] + b"\n"
    known = set(telling)
    usual = [w for w, n in sorted(seen[0].items(), key=lambda x: (-x[1], x[0])) if w not in known and n > 1][: 5 * ORDINARY_WORDS]
    common = usual[: ORDINARY_WORDS // 3]
    for _ in range(4):
        base = b"\n".join(reversed(common))
        model = ToxicityModel(base + toxic, base + b"\n" * len(toxic), np.zeros(2 * len(GAINS) + 1))
        missed = [w for w in usual if model.gain(w) >= min(GAINS)]
        if not missed:
            break
        common = list(dict.fromkeys(missed[: ORDINARY_WORDS // 3] + common))[:ORDINARY_WORDS]
    if texts:
        model.weights = logistic_fit(np.array([model.features(t) for t in texts]), truth, 0.1)
    else:
        model.weights[-1] = -30
    return model


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``): the probability that the whole text is toxic.

    Null and empty texts have no windows and get the score of such a text.
    Repeated rows are scored alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            scores = [model.score((texts[i].as_py() or "").encode()) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on four fifths of the labelled ones."""
    docs = documents(spark, folder)
    model = train(*labelled_texts(docs, read_labels(spark, folder).where(fold(5) != 0), "toxic", TRAINING_DOCUMENTS))
    return scored(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
