"""Personal data in texts, found by fixed rules and by weakly supervised candidates.

Strict patterns give the base spans. Wider patterns give candidates, on which labelers vote:
patterns, gazetteers and the words around. Expectation-maximisation over the counts of all
vote patterns estimates how reliable each labeler is, without any labelled text; the
probabilities that follow train a logistic classifier on features of the span itself, which
decides."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmesh.llm.common import bounded, texts_of

#: (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone")

# A match can only begin where the search does or where its first run of characters does;
# saying so keeps the search linear in long runs.
_EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def base_spans(text: str) -> list[Span]:
    """The strict matches by kind and then start; kinds may overlap each other."""
    found = [("email", *m.span()) for m in _EMAIL.finditer(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


#: Wider patterns: written-out addresses, national numbers, card-like numbers, credentials.
CANDIDATES = {
    "email": re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,5}"),
    "card": re.compile(r"(?<![\w.+-])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,5}(?![\w-])"),
    "secret": re.compile(r"""\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|pwd|token|secret|api_?key)\b) ?[=:] ?"?[^\s"]{8,}"""),
}
#: Top-level domains, first digits of card issuers, dialling prefixes and names of credentials.
GAZETTEER = {
    "email": re.compile(r"(?i)(?:com|org|net|edu|gov|info|de|fr|es|uk|eu|io)$"),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    "phone": re.compile(r"^\(?(?:0|[2-9][0-9]{2})"),
    "secret": re.compile(r"(?i)^(?:AKIA|pass|pwd|token|secret|api)"),
}
#: Words that speak for or against a candidate when they stand close to it.
CONTEXT = re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|call|phone|tel|telefon|mobile|fax|card|visa|karte|carte|tarjeta|pay|login|user|key|credential)s?\b")
AGAINST = re.compile(r"(?i)\b(?:version|license|isbn|page|figure|table|chapter|example|order|total|sum)s?\b")
NEAR = 40
LABELERS = 4


def candidates(text: str, base: list[Span]) -> list[tuple[Span, tuple[int, ...], tuple[int, ...]]]:
    """(span, votes, features) of the wider matches that touch no base span. A vote is 1 for,
    -1 against, 0 for none. Features are small whole numbers."""
    if not (_DIGIT.search(text) or "at" in text and re.search(r"[\[(]at[\])]", text) or "=" in text or ":" in text):
        return []
    found = []
    for k, (kind, pattern) in enumerate(CANDIDATES.items()):
        for m in pattern.finditer(text):
            start, end = m.span()
            if any(start < b and a < end for _, a, b in base):
                continue
            digits, around = _digits(m[0]), text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
            checked = {"card": 1 if _is_card(m[0]) else -1, "phone": 1 if 9 <= len(digits) <= 13 else -1}
            votes = (checked.get(kind, 1 if re.search(r"[0-9]", m[0]) else 0), 1 if GAZETTEER[kind].search(m[0]) else -1,
                     int(bool(CONTEXT.search(around))), -int(bool(AGAINST.search(around))))
            features = (k, min(len(m[0]) // 8, 7), 4 * len(digits) // len(m[0]), int(" " in m[0]),
                        int(bool(re.search(r"[A-Z]", m[0]))))
            found.append(((kind, start, end), votes, features))
    return found


FEATURE_SIZES = (len(CANDIDATES), 8, 5, 2, 2)


@dataclass(frozen=True)
class SpanModel:
    """One weight for each value of each feature, and a bias."""

    weights: tuple[tuple[float, ...], ...]
    bias: float

    def accepts(self, features: tuple[int, ...]) -> bool:
        return self.bias + sum(w[f] for w, f in zip(self.weights, features)) > 0


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each vote pattern marks personal data, by expectation-maximisation
    over a mixture in which labelers vote independently given the truth."""
    p = 1 / (1 + np.exp(-votes.sum(axis=1)))  # at first every labeler counts alike
    for _ in range(rounds):
        logs = []
        for share in (p * counts, (1 - p) * counts):
            log = np.full(len(votes), np.log((share.sum() + 1) / (counts.sum() + 2)))
            for k in range(votes.shape[1]):
                table = np.bincount(votes[:, k] + 1, share, 3) + 1
                log += np.log(table / table.sum())[votes[:, k] + 1]
            logs.append(log)
        p = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return p


def fit(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learns from the candidates of all texts. Only counts of distinct vote and feature
    patterns reach the driver, and there are few of these at any corpus size."""
    width = LABELERS + len(FEATURE_SIZES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [[*votes, *features] for text in texts_of(batch)
                    for _, votes, features in candidates(text, base_spans(text))]
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.list_(pa.int32()))], ["pattern"])

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike(r"[0-9=:@]|[\[(]at[\])]"))
    rows = texts.mapInArrow(run, "pattern array<int>").groupBy("pattern").count().orderBy("pattern").collect()
    if not rows:
        return SpanModel(tuple((0.0,) * n for n in FEATURE_SIZES), -1.0)
    patterns, counts = np.array([r["pattern"] for r in rows]).reshape(-1, width), np.array([r["count"] for r in rows], float)
    truth = reliabilities(patterns[:, :LABELERS], counts)
    starts = np.cumsum([0, *FEATURE_SIZES[:-1]])
    x = np.zeros((len(rows), sum(FEATURE_SIZES) + 1))
    x[np.arange(len(rows))[:, None], patterns[:, LABELERS:] + starts] = 1
    x[:, -1] = 1
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(2000):
        p = 1 / (1 + np.exp(-x @ w))
        w -= 1.0 * (x.T @ (share * (p - truth)) + 1e-4 * w)
    return SpanModel(tuple(tuple(w[a:a + n].tolist()) for a, n in zip(starts, FEATURE_SIZES)), float(w[-1]))


def spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """(base spans, spans that the model adds)."""
    base = base_spans(text)
    return base, [span for span, _, features in candidates(text, base) if model.accepts(features)]


def _joined(found: list[Span]) -> str:
    order = {kind: i for i, kind in enumerate((*KINDS, "secret"))}
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(found, key=lambda s: (order[s[0]], *s[1:])))


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_email, n_ip, n_card, n_phone, base, spans) of every row.

    The counts and ``base`` cover the strict matches, ``spans`` these and the added ones, as
    kind:start:end by kind, then start, joined by commas. Null and empty texts have none;
    repeated rows get equal results; other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = [spans(text, model) for text in texts_of(batch)]
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            texts = [pa.array([_joined(base) for base, _ in found]), pa.array([_joined(base + more) for base, more in found])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *counts, *texts], ["id", *(f"n_{kind}" for kind in KINDS), "base", "spans"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return given.mapInArrow(run, f"id {kind}, {counts}, base string, spans string").withColumnRenamed("id", id_col)


def mask_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with every column, each span in the texts replaced by its kind in brackets.
    Null texts stay null."""

    def masked(text: str) -> str:
        base, more = spans(text, model)
        parts, at = [], 0
        for kind, start, end in sorted(base + more, key=lambda s: (s[1], -s[2])):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(masked, na_action="ignore")

    return docs.withColumn(text_col, mask(F.col(text_col)))
