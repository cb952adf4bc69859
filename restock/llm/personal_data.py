"""Personal data in texts, labelled by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers; these spans always stay.  Looser patterns propose further spans.  Four
labelers vote on every span: the strict pattern, a gazetteer of known endings
and prefixes, the words before it, and its layout.  None is always right, so
expectation-maximisation estimates from all votes how reliable each is.  The
resulting probabilities train a classifier on votes and length, which decides
on the looser spans.

Spans are found and judged by Spark's own functions.  The driver receives only
counts of vote patterns, of which there are a few hundred at most.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.storage import documents, stored

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found and judged; possessive patterns keep long runs of characters cheap."""

    name: str
    strict: str
    loose: str | None
    known: str
    context: str
    layout: str


KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk|us)$", r"mail|contact|write|reach|schreib|écri|correo", r"^[A-Za-z0-9].*[A-Za-z]$",
    ),
    Kind(
        "ip",
        r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
        r"^(?:[1-9]|1?[0-9][0-9]|2[01][0-9]|22[0-3])\.|^[23]", r"\bip\b|address|host|server|login|adresse|dirección", r"^[0-9]{1,3}\.|^[0-9A-Fa-f]{4}:",
    ),
    Kind(
        # Whole runs of digits with 12 to 19 of them; shorter and longer runs can't be cards.
        "card", r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", None,
        r"^(?:4|5[1-5]|2[2-7]|3[47]|6)", r"card|visa|credit|payment|karte|carte|tarjeta", r"^[0-9]{13,19}$|^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"(?=[0-9(])(?<![0-9+(])(?<![0-9+][ (.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        r"^\+(?:1|33|34|39|44|49)|^\(?[2-9]", r"phone|call|tel|mobile|fax|ruf|appel|llam", r"\([0-9]{3}\) |^\+[0-9]+[ -]",
    ),
)
# Characters without which a pattern can't match; looking for them first spares most texts the pattern.
NEEDED = {("email", True): ("@",), ("email", False): ("at)", "at]"), ("ip", False): (":",), ("phone", True): ("+",)}
SPAN = "array<struct<start:int,order:int,end:int,strict:boolean,pattern:string>>"
_FOUND = "array<struct<start:int,text:string,before:string>>"


def _placed(matches: Column, between: Column) -> Column:
    """Where each match starts, in code points, from the texts between matches; with up to 30 characters before it."""
    step = F.arrays_zip(between.alias("gap"), matches.alias("text"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("spans"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        span = F.struct(start.alias("start"), x["text"].alias("text"), F.lower(F.substring(x["gap"], -30, 30)).alias("before"))
        return F.struct((start + F.length(x["text"])).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.slice(step, 1, F.size(matches)), none, add, lambda state: state["spans"])


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: Kind, text: Column) -> Column:
    """Rules that a strict match must meet besides its pattern."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind.name == "ip":
        return text.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind.name == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind.name == "phone" else F.lit(True)


def _judged(spans: Column, order: int, strict: bool) -> Column:
    """Spans with their votes and length as a pattern such as ``2:1011:4``."""
    kind = KINDS[order]

    def judge(x: Column) -> Column:
        firm = _valid(kind, x["text"]) if strict else F.lit(False)
        votes = (firm, x["text"].rlike(kind.known), x["before"].rlike(kind.context), x["text"].rlike(kind.layout))
        size = F.least(F.floor(F.length(x["text"]) / 4), F.lit(8)).cast("string")
        return F.struct(
            x["start"].alias("start"), F.lit(order).alias("order"), (x["start"] + F.length(x["text"])).alias("end"), firm.alias("strict"),
            F.concat(F.lit(f"{order}:"), *[v.cast("int").cast("string") for v in votes], F.lit(":"), size).alias("pattern"),
        )

    return F.transform(spans, judge)


def _matches(kind: Kind, strict: bool, pattern: str) -> Column:
    """All matches of a pattern in ``text``."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    signs = [F.col("text").contains(sign) for sign in NEEDED.get((kind.name, strict), ("",))]
    return F.when(reduce(Column.__or__, signs), found).otherwise(F.array().cast("array<string>"))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: every strict match and every looser one that overlaps none of them."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"))
    sources = [(i, strict, p) for i, k in enumerate(KINDS) for strict, p in ((True, k.strict), (False, k.loose)) if p]
    found = found.select("*", *[_matches(KINDS[i], strict, p).alias(f"m{i}{strict}") for i, strict, p in sources])
    spans = []
    for i, strict, pattern in sources:
        matches = F.col(f"m{i}{strict}")
        placed = _judged(_placed(matches, F.split("text", pattern, -1)), i, strict)
        spans.append((strict, F.when(F.size(matches) > 0, placed).otherwise(F.array().cast(SPAN))))
    # A number that only fails its checksum may still be a card with a wrong digit: it is left to the vote if long enough.
    firm = F.concat(*[s for strict, s in spans if strict])
    firm = F.filter(firm, lambda x: x["strict"] | ((x["order"] == 2) & (x["end"] - x["start"] >= 13) & (x["end"] - x["start"] <= 23)))
    found = found.select("doc_id", firm.alias("firm"), F.concat(*[s for strict, s in spans if not strict]).alias("loose"))
    found = found.withColumn("base", F.filter("firm", lambda x: x["strict"]))

    def free(x: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))

    others = F.filter(F.concat(F.filter("firm", lambda x: ~x["strict"]), "loose"), free)
    return found.select("doc_id", F.concat("base", others).alias("spans"))


def reliabilities(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """For each vote pattern, the probability that such a span is personal data.

    Expectation-maximisation for each kind: given how often each labeler votes
    for true and for false spans, how likely is each pattern true; given that,
    how often does each labeler vote for true and for false spans.
    """
    chances: dict[str, float] = {}
    for order in {p.split(":")[0] for p in counts}:
        own = {p: (tuple(map(int, p.split(":")[1])), n) for p, n in counts.items() if p.split(":")[0] == order}
        share, hit, miss = 0.5, [0.9, 0.7, 0.5, 0.7], [0.05, 0.3, 0.1, 0.3]
        for _ in range(rounds):
            for p, (votes, _) in own.items():
                true, false = share, 1 - share
                for v, h, m in zip(votes, hit, miss):
                    true, false = true * (h if v else 1 - h), false * (m if v else 1 - m)
                chances[p] = true / (true + false)
            good = sum(chances[p] * n for p, (_, n) in own.items())
            bad = sum((1 - chances[p]) * n for p, (_, n) in own.items())
            share = (good + 1) / (good + bad + 2)
            for i in range(4):
                hit[i] = (sum(chances[p] * n for p, (v, n) in own.items() if v[i]) + 1) / (good + 2)
                miss[i] = (sum((1 - chances[p]) * n for p, (v, n) in own.items() if v[i]) + 1) / (bad + 2)
    return chances


def span_classifier(counts: dict[str, int]) -> dict[str, float]:
    """Naive Bayes on votes and length, trained on the estimated labels: each pattern's probability."""
    chances = reliabilities(counts)
    sums: dict[tuple, list[float]] = defaultdict(lambda: [1.0, 1.0])

    def features(pattern: str) -> list[tuple]:
        order, votes, size = pattern.split(":")
        return [(order, i, v) for i, v in enumerate(votes)] + [(order, "size", size)]

    for p, n in counts.items():
        for key in (*features(p), p.split(":")[0]):
            sums[key][0] += n * chances[p]
            sums[key][1] += n * (1 - chances[p])
    scores = {}
    for p in counts:
        true, false = sums[p.split(":")[0]]
        odds = math.log(true / false) + sum(math.log(sums[f][0] / true) - math.log(sums[f][1] / false) for f in features(p))
        scores[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return scores


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs`` (``doc_id, text``): strict spans, and those with the accepted looser ones.

    Both are arrays of ``start, order, end, strict, pattern`` sorted by start
    and kind; positions count code points and ``order`` is the kind's place in
    ``KINDS``.  Null and empty texts have no spans.  Repeated rows are judged
    alike; other columns are ignored.
    """
    found = stored(candidates(docs), "spans")
    counted = found.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count().collect()
    accepted = [p for p, chance in span_classifier({r.pattern: r["count"] for r in counted}).items() if chance > 0.5]
    allowed = F.array(*[F.lit(p) for p in sorted(accepted)]).cast("array<string>")
    return found.select(
        "doc_id",
        F.array_sort(F.filter("spans", lambda x: x["strict"])).alias("base"),
        F.array_sort(F.filter("spans", lambda x: x["strict"] | F.array_contains(allowed, x["pattern"]))).alias("spans"),
    )


def _written(spans: str) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["order"] + 1), x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of personal data in every document, and where all of it stands."""

    def count(order: int) -> Column:
        return F.size(F.filter("base", lambda x: x["order"] == order)).cast("long").alias(f"n_{KINDS[order].name}")

    counts = [count(i) for i in range(len(KINDS))]
    return personal_spans(documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans")
    )
