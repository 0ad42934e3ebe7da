"""Toxic passages: segments of a text whose words are much likelier in toxic documents.

A token is a whole word; where a script does not part words by spaces, it is a few neighbouring
characters, and such tokens overlap so that they cover the text. Tokens and stems of words are hashed
into a fixed number of buckets. Each gets the log-odds of occurring in toxic against clean documents,
with a Dirichlet prior from all documents, so rare words stay near zero. A token counts half as itself
and half as its stem, so inflected forms share what is known. Less a constant, single tokens of
clean text score below zero on average, and one pass finds every maximal-scoring segment. The best
scores of clean texts follow an extreme-value law in the text's length; it tells which segments
are significant, and their sum is calibrated to a probability on all labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize, unused_name, utf8
from .contamination import words_of

BUCKETS = 1 << 20
STEM_CHARACTERS = 4
# Scripts whose words are not parted by spaces, or, as in Korean, run on into particles. Of syllables and
# ideographs (with pictographs) two characters in a row make a token, of letters and their marks three.
IDEOGRAPHS = ("\u1100-\u11ff\u2190-\u2bff\u2e80-\u2fff\u3005-\u3007\u3021-\u3029\u3031-\u3035\u3038-\u303c\u3040-\u9fff"
              "\ua000-\ua4cf\ua960-\ua97f\uac00-\ud7ff\uf900-\ufaff\uff66-\uffdc\U00016fe0-\U00018dff"
              "\U0001aff0-\U0001b2ff\U0001f000-\U0001faff\U00020000-\U0003ffff")
UNSPACED_LETTERS = ("\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\ua980-\ua9ff\uaa60-\uaadf")
# Punctuation and spaces of Latin-1 and of the general and East Asian blocks.
PUNCTUATION = ("\x80-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7\u2000-\u206f\u3000-\u3004\u3008-\u3020\u302a-\u3030"
               "\u3036\u3037\u303d-\u303f\ufe00-\ufe0f\ufe30-\ufe6f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65")
NOT_SPACED_WORDS = re.compile(f"([{IDEOGRAPHS}]+)|([{UNSPACED_LETTERS}]+)|[{PUNCTUATION}]+")
PRIOR_DOCUMENTS = 20.0
SCORE_LIMIT = 6.0
# What every token's log-odds are reduced by; keeps segments short and clean text negative.
STEP_COST = 0.7
# A segment is significant if clean text of the same length reaches its score this rarely.
SIGNIFICANCE = 0.05
BINS_PER_UNIT = 4
MOST_EVIDENCE = 60


def _spaced(found: re.Match) -> str:
    """A run without spaces as its n-grams, parted by spaces; punctuation as a space."""
    if not found.lastindex:
        return " "
    run, size = found.group(), found.lastindex + 1
    return f" {' '.join(run[i:i + size] for i in range(max(1, len(run) - size + 1)))} "


def split_tokens(text: bytes) -> list[bytes]:
    """Tokens of a text in order, in lower case: words, and the overlapping n-grams of runs without spaces."""
    if not text.isascii():
        text = NOT_SPACED_WORDS.sub(_spaced, text.decode(errors="replace").lower()).encode()
    return words_of(text)


def _stem(token: bytes) -> bytes:
    return token[:STEM_CHARACTERS] if token.isascii() else token.decode()[:STEM_CHARACTERS].encode()


def tokens_of(text: bytes) -> np.ndarray:
    """Buckets of a text's tokens, in order: a row for the tokens and one for their stems."""
    tokens = split_tokens(text)
    whole = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
    stems = np.fromiter(map(crc32, map(_stem, tokens)), np.uint32, len(tokens))
    return np.stack([whole, stems]) & np.uint32(BUCKETS - 1)


def _packed(tokens: np.ndarray) -> bytes:
    """The different buckets of a text in few bytes: gaps between them, compressed byte by byte of a gap."""
    gaps = np.diff(np.unique(tokens), prepend=np.uint32(0)).astype("<u4")
    return compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal-scoring segment (start, end, score), in order, in linear time.

    Runs of positive scores are joined to an earlier segment while that beats both on their own.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.concatenate([[False], scores > 0, [False]])
    starts, ends = np.flatnonzero(positive[1:] & ~positive[:-1]), np.flatnonzero(~positive[1:] & positive[:-1])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, nearest earlier one that begins lower
    for start, end in zip(starts.tolist(), ends.tolist()):
        before, after = sums[start], sums[end]
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                break
            start, before = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((start, end, before, after, lower))
    return [(start, end, float(after - before)) for start, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    scores: np.ndarray
    rate: float = 1.0  # decay of the extreme-value law
    density: float = 1.0  # its number of independent starts per token
    slope: float = 0.0
    intercept: float = 0.0

    def token_scores(self, tokens: np.ndarray) -> np.ndarray:
        """Score of each token: the mean of its own and its stem's."""
        return self.scores[tokens].mean(axis=0)

    def passages(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of tokens, and the significant segments (start, end, evidence) in tokens."""
        tokens = tokens_of(text)
        chance = np.log(max(self.density * tokens.shape[1], 1.0))
        least = -np.log(-np.log1p(-SIGNIFICANCE))
        found = [(a, b, self.rate * s - chance) for a, b, s in maximal_segments(self.token_scores(tokens))]
        return tokens.shape[1], [segment for segment in found if segment[2] >= least]

    def evidence(self, text: bytes) -> float:
        return min(sum(e for _, _, e in self.passages(text)[1]), MOST_EVIDENCE)

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -50, 50))))


def _token_counts(labelled: DataFrame) -> np.ndarray:
    """Documents with each bucket, clean and toxic; the last row has the numbers of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for tokens, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[toxic, _unpacked(tokens)] += 1
                total[toxic, BUCKETS] += 1
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])],
                                         ["bucket", "clean", "toxic"])

    found = np.zeros((2, BUCKETS + 1))
    counted = labelled.select("tokens", "toxic").mapInArrow(count, "bucket long, clean long, toxic long")
    bucket, *sums = counted.groupBy("bucket").agg(F.sum("clean"), F.sum("toxic")).toArrow().columns
    found[:, bucket.to_numpy()] = [n.to_numpy() for n in sums]
    return found


def _token_scores(counts: np.ndarray) -> np.ndarray:
    (clean, toxic), (n_clean, n_toxic) = counts[:, :-1], counts[:, -1]
    prior = PRIOR_DOCUMENTS * (clean + toxic + 0.01) / (n_clean + n_toxic + 1)
    odds = lambda n, of: np.log((n + prior) / (of + PRIOR_DOCUMENTS - n + prior))
    raw = odds(toxic, n_toxic) - odds(clean, n_clean)
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    # Only what stands out from its own uncertainty counts in full.
    return np.clip(raw - np.sign(raw) * np.minimum(np.abs(raw), error), -SCORE_LIMIT, SCORE_LIMIT) - STEP_COST


def _decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) over clean tokens is one."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.average(np.exp(middle * scores), weights=weights) < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly penalised logistic regression on counted values."""
    design, fitted = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(fitted @ design, -30, 30)))
        gradient = design @ (weight * (label - p)) - 1e-2 * fitted
        fitted += np.linalg.solve((design * (weight * p * (1 - p) + 1e-9)) @ design.T + 1e-2 * np.eye(2), gradient).clip(-5, 5)
    return float(fitted[0]), float(fitted[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> ToxicityModel:
    """Fit a model on all ``docs`` (``key``, text) that ``labels`` (``key``, toxic 0 or 1) covers.

    Without toxic or without clean documents every score is 0. Repeated labels count as often.
    """
    known = labels.where("toxic IN (0, 1)").select(key, F.col("toxic").cast("int").alias("toxic"))

    @F.arrow_udf("binary")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([_packed(tokens_of(t)) for t in texts.to_pylist()], pa.binary())

    counts = _token_counts(docs.select(key, buckets(utf8("text")).alias("tokens")).join(known, key))
    if not counts[:, -1].all():
        return ToxicityModel(np.full(BUCKETS, -STEP_COST), intercept=-50.0)
    model = ToxicityModel(_token_scores(counts))
    model.rate = _decay(model.scores, counts[0, :-1])

    @F.arrow_udf("struct<n: long, best: double, total: array<double>>")
    def segments(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            tokens = tokens_of(text)
            scores = sorted((s for _, _, s in maximal_segments(model.token_scores(tokens))), reverse=True)
            found.append({"n": tokens.shape[1], "best": scores[0] if scores else 0.0, "total": scores})
        return pa.array(found, pa.struct([("n", pa.int64()), ("best", pa.float64()), ("total", pa.list_(pa.float64()))]))

    scored = materialize(docs.select(key, segments(utf8("text")).alias("s")).join(known, key).select("toxic", "s.*"), "segments")
    # The density under which the best segments of clean texts are likeliest.
    n, mass = scored.where("toxic = 0 AND n > 0").agg(F.count("*"), F.sum(F.expr(f"n * exp(-{model.rate} * best)"))).first()
    model.density = n / mass if mass else 1.0
    chance = f"ln(greatest({model.density} * n, 1))"
    least = -np.log(-np.log1p(-SIGNIFICANCE))
    evidence = F.expr(f"""least({MOST_EVIDENCE}, aggregate(filter(transform(total, s -> {model.rate} * s - {chance}),
                          e -> e >= {least}), 0D, (a, e) -> a + e))""")
    bins = scored.groupBy("toxic", F.round(evidence * BINS_PER_UNIT).alias("bin")).agg(F.count("*").alias("n")).collect()
    toxic, at, weight = np.array([(r.toxic, r.bin / BINS_PER_UNIT, r.n) for r in bins], float).T
    model.slope, model.intercept = _logistic(at, toxic, weight)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``, an array of (start, end, evidence).

    ``start`` and ``end`` count tokens as ``split_tokens`` gives them. Columns of these names are replaced. Null and
    empty texts have no passages and the lowest score.
    """
    @F.arrow_udf("struct<score: double, passages: array<struct<start: int, end: int, evidence: double>>>")
    def scored(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            passages = model.passages(text)[1]
            score = model.probability(min(sum(e for _, _, e in passages), MOST_EVIDENCE))
            found.append({"score": score, "passages": [{"start": a, "end": b, "evidence": e} for a, b, e in passages]})
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])
        return pa.array(found, pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

    found = unused_name(docs, "found")
    return (docs.withColumn(found, scored.asNondeterministic()(utf8(text)))
            .withColumns({"toxicity": F.col(found)["score"], "toxic_passages": F.col(found)["passages"]}).drop(found))
