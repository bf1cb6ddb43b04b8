"""Personal data in texts by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these spans always count.  Looser patterns propose further ones.
Labelers (format checks, a gazetteer, words before the span, its edges) vote
on every proposal or abstain.  The vote patterns of the whole corpus are
counted in Spark; from those few counts expectation-maximisation estimates how
reliable each labeler is, and a logistic classifier trained on the resulting
probabilities decides which proposals are personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.words import map_batches
from tagtally.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
BASE = KINDS[:4]
LABELERS = ("format", "gazetteer", "context", "edges")
YES, NO, ABSTAIN = 1, 0, 2

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+] )(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
SECRET = re.compile(r"""(?i:token|secret|passw(?:or)?d|api[_-]?key)["']?\s{0,3}[:=]\s{0,3}["']?([^\s"']{12,})""")

# Words that announce each kind, and beginnings or ends that its real values often have.
CUES = {
    "email": {"email", "e-mail", "mail", "contact", "write"},
    "ip": {"ip", "address", "host", "server", "login"},
    "card": {"card", "visa", "mastercard", "payment", "credit"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax"},
    "secret": {"token", "secret", "password", "passwd", "key"},
}
MAIL_ENDS = (".com", ".org", ".net", ".edu", ".de", ".fr", ".es", ".uk")
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; each @ is extended to both sides, never back over the last address."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.fullmatch(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def proposals(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(kind, start, end, strict) of every proposed span, by kind."""
    for start, end in emails(text):
        yield "email", start, end, True
    for m in IP.finditer(text):
        yield "ip", *m.span(), all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))
    for m in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0]) if len(m[0]) < 40 else ""
        if 13 <= len(digits) <= 19:
            yield "card", *m.span(), luhn(digits)
    strict = []
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                strict.append(m.span())
                yield "phone", *m.span(), True
    for m in LOCAL_PHONE.finditer(text):
        if not any(a < m.end() and m.start() < b for a, b in strict):
            yield "phone", *m.span(), False
    if "=" in text or ":" in text:
        for m in SECRET.finditer(text):
            yield "secret", *m.span(1), False


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> tuple[int, ...]:
    """What each of the LABELERS says about a proposed span."""
    value, before = text[start:end], text[max(0, start - 40):start].lower()
    if kind == "email":
        known = YES if value.lower().endswith(MAIL_ENDS) else ABSTAIN
    elif kind == "ip":
        known = NO if value.startswith(("0.", "127.", "255.")) else ABSTAIN
    elif kind == "card":
        known = YES if value.startswith(CARD_STARTS) else NO
    elif kind == "phone":
        known = YES if strict else ABSTAIN
    else:
        known = YES if re.fullmatch(r"[A-Za-z0-9+/_=-]+", value) and re.search(r"[0-9]", value) and re.search(r"[A-Za-z]", value) else NO
    cue = YES if CUES[kind] & set(re.findall(r"[a-z-]+", before)) else ABSTAIN
    joined = (text[start - 1:start] or " ").isalnum() or (text[end:end + 1] or " ").isalnum()
    return (YES if strict or kind == "secret" else NO), known, cue, (NO if joined else YES)


@dataclass
class SpanClassifier:
    """Logistic weights over a proposal's kind and votes, and each labeler's reliability."""

    weights: np.ndarray
    reliability: dict[str, dict[str, float]] = field(default_factory=dict)

    def probability(self, kind: str, vote: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-features(kind, vote) @ self.weights)))


def features(kind: str, vote: tuple[int, ...]) -> np.ndarray:
    x = np.zeros(len(KINDS) + 2 * len(LABELERS))
    x[KINDS.index(kind)] = 1
    for i, v in enumerate(vote):
        if v != ABSTAIN:
            x[len(KINDS) + 2 * i + v] = 1
    return x


def learn(counts: dict[tuple[str, tuple[int, ...]], int], rounds: int = 50) -> SpanClassifier:
    """Estimate reliabilities from vote pattern counts and train the classifier.

    Each kind has its own expectation-maximisation, started from the majority
    of its votes; smoothing keeps labelers that never vote neutral."""
    patterns, targets, sizes, reliability = [], [], [], {}
    for kind in KINDS:
        rows = [(v, n) for (k, v), n in sorted(counts.items()) if k == kind]
        if not rows:
            continue
        vote, n = np.array([v for v, _ in rows]), np.array([n for _, n in rows], float)
        cast = vote != ABSTAIN
        yes = ((vote == YES).sum(1) + 0.5) / (cast.sum(1) + 1)
        for _ in range(rounds):
            prior = (n @ yes + 1) / (n.sum() + 2)
            right = ((n * yes) @ (vote == YES) + 4) / ((n * yes) @ cast + 5)           # yes where it is personal data
            wrong = ((n * (1 - yes)) @ (vote == YES) + 1) / ((n * (1 - yes)) @ cast + 5)  # yes where it is not
            odds = np.log(prior / (1 - prior)) + np.where(
                cast, np.where(vote == YES, np.log(right / wrong), np.log((1 - right) / (1 - wrong))), 0).sum(1)
            yes = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        reliability[kind] = dict(zip(LABELERS, right.round(3).tolist()))
        patterns += [features(kind, v) for v, _ in rows]
        targets += yes.tolist()
        sizes += n.tolist()
    weights = np.zeros(len(KINDS) + 2 * len(LABELERS))
    if patterns:
        x, y, n = np.array(patterns), np.array(targets), np.array(sizes) / sum(sizes)
        for _ in range(2000):
            weights += 2.0 * (x.T @ (n * (y - 1 / (1 + np.exp(-x @ weights)))) - 1e-4 * weights)
    return SpanClassifier(weights, reliability)


def fit(docs: DataFrame) -> SpanClassifier:
    """Count the vote patterns of all texts in Spark and learn from them.

    There are at most ``5 * 3**4`` patterns, whatever the size of the corpus."""

    def count(batches):
        for batch in batches:
            seen: dict[tuple, int] = {}
            for text in batch.column(0).to_pylist():
                for kind, start, end, strict in proposals(text or ""):
                    key = (kind, *votes(text, kind, start, end, strict))
                    seen[key] = seen.get(key, 0) + 1
            yield pa.record_batch(
                [pa.array([k[0] for k in seen], pa.string()), pa.array([list(k[1:]) for k in seen], pa.list_(pa.int32())),
                 pa.array(list(seen.values()), pa.int64())], ["kind", "votes", "n"])

    rows = map_batches(docs.select("text"), count, "kind string, votes array<int>, n long").groupBy("kind", "votes").agg(
        F.sum("n").alias("n"))
    return learn({(r.kind, tuple(r.votes)): r.n for r in rows.collect()})


def private_spans(text: str, classifier: SpanClassifier, memory: dict) -> list[tuple[str, int, int, bool]]:
    """The strict spans of a text and the proposals that the classifier accepts."""
    found = []
    for kind, start, end, strict in proposals(text):
        if not strict:
            key = (kind, votes(text, kind, start, end, strict))
            if key not in memory:
                memory[key] = classifier.probability(*key) >= 0.5
            if not memory[key]:
                continue
        found.append((kind, start, end, strict))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_private_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """(doc_id, spans) with spans of (kind, start, end, strict) in code points, end exclusive.

    A null or empty text has no spans; every row of ``docs`` gives a row."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])

    def find(batches):
        memory: dict = {}
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "strict"), s)) for s in private_spans(t or "", classifier, memory)]
                     for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), find, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>")


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with every private span of ``text`` replaced by its kind, as in ``[EMAIL]``.

    Where spans overlap, the one that starts first (the longer on ties) is
    replaced.  Null texts stay null; other columns are untouched."""

    def clean(text: str | None, memory: dict) -> str | None:
        if not text:
            return text
        parts, done = [], 0
        for kind, start, end, _ in sorted(private_spans(text, classifier, memory), key=lambda s: (s[1], -s[2])):
            if start >= done:
                parts += [text[done:start], f"[{kind.upper()}]"]
                done = end
        return "".join([*parts, text[done:]])

    def apply(batches):
        memory: dict = {}
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(t, memory) for t in batch.column(at).to_pylist()], pa.string())
            yield pa.record_batch([texts if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return map_batches(docs, apply, docs.schema)


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, folder, "documents")
    places = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    strict = F.filter("spans", lambda s: s["strict"])
    number = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    return find_private_data(docs, fit(docs)).select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(places(strict), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
    )
