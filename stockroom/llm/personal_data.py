"""Personal data: exact patterns, and further spans that a classifier trained by weak supervision adds.

Spans that a base pattern accepts are always reported. Looser candidates (numbers without a country
code, numbers with other separators) are judged: four labelers vote on every span, one by layout,
one by gazetteers, one by the words before it, one by what touches it. Expectation-maximisation
over the counts of all vote patterns estimates how reliable each labeler is; the resulting labels
train a logistic regression, which decides on the candidates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import utf8

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Stretches that hold every number-like span whole; the patterns below only look there.
NUMERIC = re.compile(r"[0-9+][0-9 ().+-]*")
# Possessive repeats and the look behind keep long runs of digits linear; they match as the plain patterns do.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}")

# Votes of a labeler.
ABSTAINS, PERSONAL, OTHER = 0, 1, 2
LABELERS = 4
NATIONAL_PHONE = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}[ -][0-9 -]{5,10}[0-9]")
DATE = re.compile(r"(?:19|20)[0-9]{2}[-. ][0-9]{1,2}[-. ][0-9]{1,2}|[0-9]{1,2}[-. ][0-9]{1,2}[-. ](?:19|20)[0-9]{2}")
MAIL_ENDINGS = frozenset("com org net edu gov info io de fr es uk eu ch at".split())
PERSONAL_CUES = re.compile(r"mail|phone|tel|call|fax|mobile|contact|card|carte|karte|tarjeta|visa|address|adresse|dirección|\bip\b", re.I)
OTHER_CUES = re.compile(r"version|licen[sc]e|isbn|page|chapter|order|invoice|serial|model|key|password|secret|hash", re.I)
CUE_WINDOW = 30
# A candidate is reported from this probability on.
ACCEPTED = 0.9


def luhn(digits: str) -> bool:
    """Whether a number passes the check digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards: only characters next to an @ are looked at one by one."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def spans_of(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (kind, start, end) that the base patterns accept, and looser candidates that touch none of them."""
    base = [(0, *span) for span in _emails(text)]
    candidates = []
    for stretch in NUMERIC.finditer(text):
        start, end = stretch.span()
        if end - start < 7:
            continue
        found = [(1, *m.span()) for m in IP.finditer(text, start, end) if all(map(_is_octet, m.group().split(".")))]
        for m in CARD.finditer(text, start, end):
            digits = _digits(m.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in PHONE.finditer(text, start, end) if 8 <= len(_digits(m.group())) <= 15]
        base += found
        candidates += [(2 if len(_digits(m.group())) >= 13 else 3, *m.span()) for m in LOOSE_NUMBER.finditer(text, start, end)]
    return sorted(base), _untouched(candidates, sorted(span for _, *span in base))


def _untouched(candidates: list[tuple[int, int, int]], taken: list[list[int]]) -> list[tuple[int, int, int]]:
    """The candidates that overlap none of the ``taken`` spans; both are in text order and read once."""
    free, ahead, reach = [], 0, 0
    for kind, start, end in candidates:
        while ahead < len(taken) and taken[ahead][0] < end:
            reach = max(reach, taken[ahead][1])
            ahead += 1
        if reach <= start:
            free.append((kind, start, end))
    return free


def votes(text: str, kind: int, start: int, end: int, accepted: bool) -> tuple[int, ...]:
    """Kind, number of digits (up to 19) and the labelers' votes on a span."""
    span = text[start:end]
    digits = _digits(span)[:19]
    layout = PERSONAL if accepted or NATIONAL_PHONE.fullmatch(span) else OTHER if DATE.fullmatch(span) else ABSTAINS
    if kind == 0:
        known = PERSONAL if span.rsplit(".", 1)[1].lower() in MAIL_ENDINGS else ABSTAINS
    elif kind == 1:
        known = OTHER if span.split(".", 1)[0].lstrip("0") in ("", "127", "255") else PERSONAL
    elif kind == 2:
        known = PERSONAL if digits[0] in "3456" and luhn(digits) else OTHER
    else:
        known = PERSONAL if span[0] == "+" and digits[0] != "0" else ABSTAINS if digits[0] in "023456789" else OTHER
    before = text[max(0, start - CUE_WINDOW):start]
    context = OTHER if OTHER_CUES.search(before) else PERSONAL if PERSONAL_CUES.search(before) else ABSTAINS
    touching = text[start - 1:start] + text[end:end + 1]
    glued = OTHER if any(c.isalnum() or c in "=\"'_/#" for c in touching) else ABSTAINS
    return kind, 0 if kind < 2 else len(digits), layout, known, context, glued


def _vote_counts(docs: DataFrame, text: str) -> Counter:
    """How often each combination of kind, digits and votes occurs in all texts; their number is bounded."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for document in batch.column(0).to_pylist():
                document = document.decode(errors="replace")
                for spans, accepted in zip(spans_of(document), (True, False)):
                    found.update(votes(document, *span, accepted) for span in spans)
        yield pa.RecordBatch.from_arrays([pa.array([list(k) for k in found], pa.list_(pa.int32())),
                                          pa.array(list(found.values()), pa.int64())], ["votes", "n"])

    counted = docs.select(utf8(text)).mapInArrow(count, "votes array<int>, n long")
    return Counter({tuple(r.votes): r.n for r in counted.groupBy("votes").agg(F.sum("n").alias("n")).collect()})


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with each vote pattern are personal, by expectation-maximisation.

    Starts from the majority of the votes; each labeler has its own rates of votes for personal and for other
    spans, smoothed towards labelers that are right more often than not.
    """
    personal = (1 + (patterns == PERSONAL).sum(1)) / (2 + (patterns != ABSTAINS).sum(1))
    prior_rates = np.array([[4.0, 1.0, 4.0], [4.0, 4.0, 1.0]])  # other, personal: abstains, for, against
    for _ in range(rounds):
        weight = np.stack([counts * (1 - personal), counts * personal])
        log_odds = np.log((weight[1].sum() + 1) / (weight[0].sum() + 1)) * np.ones(len(patterns))
        for labeler in range(patterns.shape[1]):
            cast = np.stack([np.bincount(patterns[:, labeler], w, 3) for w in weight]) + prior_rates
            rates = cast / cast.sum(1, keepdims=True)
            log_odds += np.log(rates[1] / rates[0])[patterns[:, labeler]]
        personal = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return personal


def _features(keys: np.ndarray) -> np.ndarray:
    """One-hot kind, votes and group of digit numbers, with a constant."""
    columns = [keys[:, 0] == k for k in range(len(KINDS))]
    columns += [keys[:, 2 + i] == v for i, v in product(range(LABELERS), (PERSONAL, OTHER))]
    columns += [(keys[:, 1] >= low) & (keys[:, 1] < high) for low, high in ((7, 9), (9, 12), (12, 16), (16, 20))]
    return np.stack([*columns, np.ones(len(keys))], axis=1).astype(float)


def learn_candidates(docs: DataFrame, text: str = "text") -> frozenset[tuple[int, ...]]:
    """Vote patterns whose looser candidates are personal data, learnt without labels from all ``docs``."""
    counted = _vote_counts(docs, text)
    if not counted:
        return frozenset()
    keys, counts = np.array(sorted(counted)), np.array([counted[k] for k in sorted(counted)], float)
    labels = estimate_labels(keys[:, 2:], counts)
    x, fitted = _features(keys), np.zeros(_features(keys).shape[1])
    for _ in range(30):  # Newton steps of a penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        hessian = (x.T * (counts * p * (1 - p))) @ x + np.eye(x.shape[1])
        fitted += np.linalg.solve(hessian, x.T @ (counts * (labels - p)) - fitted).clip(-4, 4)
    accepted = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30))) >= ACCEPTED
    return frozenset(tuple(k) for k in keys[accepted].tolist())


def with_personal_data(docs: DataFrame, learnt: frozenset[tuple[int, ...]], text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: spans (kind, start, end, base) in code points, by kind and start.

    ``base`` tells the exact patterns' spans from the classifier's. Null and empty texts have none;
    a column of this name is replaced.
    """
    @F.arrow_udf("array<struct<kind: string, start: int, end: int, base: boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for document in texts.to_pylist():
            document = document.decode(errors="replace")
            base, loose = spans_of(document)
            added = [span for span in loose if votes(document, *span, False) in learnt]
            spans = sorted([(*s, True) for s in base] + [(*s, False) for s in added])
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "base": known} for k, a, b, known in spans])
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        return pa.array(rows, pa.list_(span))

    return docs.withColumn("personal_data", found.asNondeterministic()(utf8(text)))


def mask(text: str, spans: list[dict]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    parts, upto = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= upto:
            parts += [text[upto:start], f"[{kind.upper()}]"]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


def masked(text: str = "text", spans: str = "personal_data"):
    """Column with the masked text; texts without spans, null ones too, stay as they are."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask(t.decode(errors="replace"), s)
                         for t, s in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    return F.coalesce(replaced(F.when(F.size(spans) > 0, utf8(text)), F.col(spans)), F.col(text))
