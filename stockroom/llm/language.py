"""Language identification: a sparse multinomial regression on TF-IDF character n-grams.

N-grams of 1 to 3 characters are hashed into a fixed number of features. Document frequencies
cover all rows to learn from; the weights are fitted on a bounded sample of them by
follow-the-regularised-leader with elastic-net penalties, and a temperature fitted on rows kept
back turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import unused_name, utf8

FEATURES = 1 << 14
CHARACTERS_AT_ONCE = 1 << 20
# Bound of the fitting sample, per language.
SAMPLED_ROWS = 800
UNDETERMINED = "und"
MIXERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text (ascending) and how often each occurs; the whole text counts, case does not."""
    total = np.zeros(FEATURES, np.int64)
    for at in range(0, len(text), CHARACTERS_AT_ONCE):
        codes = np.frombuffer(text[max(0, at - 2):at + CHARACTERS_AT_ONCE].lower().encode("utf-32-le", "replace"), np.uint32)
        mixed = np.zeros(len(codes), np.uint32)
        for size, mixer in enumerate(MIXERS, 1):
            mixed = (mixed[:-1] if size > 1 else mixed) * np.uint32(31) + codes[size - 1:] * mixer
            new = mixed[max(0, min(at, 2) - size + 1):]  # n-grams within the last stretch were counted there
            total += np.bincount((new * MIXERS[0]) >> np.uint32(18), minlength=FEATURES)
            if len(codes) <= size:
                break
    features = np.flatnonzero(total)
    return features, total[features]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[features]
        return values / max(np.sqrt((values * values).sum()), 1e-12)

    def probabilities(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax((self.vector(features, counts) @ self.weights[features] + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined, with score 0, without any letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found = self.probabilities(*ngram_counts(text))
        return self.languages[int(found.argmax())], float(found.max())


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max())
    return raised / raised.sum()


def _fit(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 4, rate: float = 0.5,
         l1: float = 1e-3, l2: float = 1e-3) -> None:
    """Follow the regularised leader over the rows (language, features, counts), one at a time."""
    sums, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    bias_squares = np.ones_like(model.bias)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            language, features, counts = rows[i]
            x = model.vector(features, counts)
            z, n = sums[features], squares[features]
            w = np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1.0 + np.sqrt(n)) / rate + l2))
            error = _softmax(x @ w + model.bias)
            error[language] -= 1
            gradient = x[:, None] * error
            grown = n + gradient * gradient
            sums[features] += gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[features] = grown
            bias_squares += error * error
            model.bias -= 0.1 * error / np.sqrt(bias_squares)
    model.weights[:] = np.where(np.abs(sums) <= l1, 0.0,
                                -(sums - np.sign(sums) * l1) / ((1.0 + np.sqrt(squares)) / rate + l2))


def _calibrate(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    """Choose the temperature under which the kept-back rows are likeliest."""
    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(max(model.probabilities(f, c)[language], 1e-12)) for language, f, c in rows)

    model.temperature = float(min(np.geomspace(0.05, 5, 25), key=loss)) if rows else 1.0


def _document_frequencies(rows: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total[ngram_counts(text.decode(errors="replace"))[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(total)], ["feature", "n"])

    found = np.zeros(FEATURES)
    for row in rows.select(utf8("text")).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        found[row[0]] = row[1]
    return found


def learn_languages(rows: DataFrame) -> LanguageModel:
    """Fit a model on rows (text, lang); those without text or language are left out. No rows give a model without languages."""
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r.lang: r for r in rows.groupBy("lang").agg(
        F.count("*").alias("n"), F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    languages = sorted(sizes)
    model = LanguageModel(languages, np.ones(FEATURES), np.zeros((FEATURES, len(languages))), np.zeros(len(languages)))
    if not languages:
        return model
    model.idf = np.log((1 + sum(r.n for r in sizes.values())) / (1 + _document_frequencies(rows))) + 1

    @F.arrow_udf("struct<features: binary, counts: binary>")
    def counted(texts: pa.Array) -> pa.Array:
        found = [ngram_counts(t.decode(errors="replace")) for t in texts.to_pylist()]
        return pa.array([{"features": f.astype(np.int32).tobytes(), "counts": c.astype(np.int32).tobytes()} for f, c in found],
                        pa.struct([("features", pa.binary()), ("counts", pa.binary())]))

    # A hash of the text draws about SAMPLED_ROWS different texts of each language, and orders them: copies count
    # once however many there are, and the same rows always give the same model.
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, SAMPLED_ROWS / max(1, sizes[lang].texts))])[F.col("lang")]
    drawn = rows.withColumn("hash", F.xxhash64("text")).where(F.pmod("hash", F.lit(1 << 40)) < share * (1 << 40)).distinct()
    found = drawn.select("lang", "hash", counted(utf8("text")).alias("f")).limit(4 * SAMPLED_ROWS * len(languages)).collect()
    sample = [(languages.index(r.lang), np.frombuffer(r.f.features, np.int32), np.frombuffer(r.f.counts, np.int32))
              for r in sorted(found, key=lambda r: (r.hash, r.lang))]
    _fit(model, [row for i, row in enumerate(sample) if i % 5])
    _calibrate(model, sample[::5])
    return model


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1); columns of these names are replaced.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.decode(errors="replace")) for t in texts.to_pylist()]
        return pa.array([{"lang": lang, "score": score} for lang, score in found],
                        pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    found = unused_name(docs, "found")
    return (docs.withColumn(found, predicted.asNondeterministic()(utf8(text)))
            .withColumns({"lang_pred": F.col(found)["lang"], "lang_score": F.col(found)["score"]}).drop(found))


def has_letters(text: str):
    """Whether a text holds a letter of any script; false for null."""
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t.decode(errors="ignore"))) for t in texts.to_pylist()], pa.bool_())

    return found(utf8(text))


def in_fold(key: str, folds: int, fold: int):
    """Whether a row belongs to one of several folds drawn by its key; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
