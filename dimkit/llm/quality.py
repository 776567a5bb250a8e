"""A quality classifier trained without labels.

Simple heuristics (repetition, shouting, symbols, missing sentences and so on)
each vote on whether a document is good text, or abstain. They overlap and are
wrong at unknown rates. Expectation-maximisation over the counts of all vote
patterns estimates each heuristic's accuracy and so the probability that a
document with a given pattern is good. A linear model over hashed word shapes
then learns these probabilities; it sees signs that no heuristic counts, and
it decides.

Votes are counted over all documents; the number of patterns is fixed by the
number of heuristics. The linear model is fitted on about ``SAMPLE_DOCUMENTS``
documents.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import CACHED_LENGTH, hash_sample, stored, text_rows

SAMPLE_DOCUMENTS = 10_000
SHAPES = 512
SHORT_WORDS = 20
KEEP_FROM = 0.3  # in doubt a document stays
CACHED_WORDS = 300_000
BAD, GOOD, NONE = 0, 1, 2

PLAIN_ENDS = frozenset(".,;:!?'\")")


class _Shapes(dict):
    """Per word its hashed shape, plus one bit each for: in capitals, without letters, odd end, end of a sentence."""

    def __missing__(self, word: str) -> int:
        shape = last = ""
        for char in word:
            kind = ("A" if char.isupper() else "a") if char.isalpha() else "0" if char.isdigit() else char
            if kind != last or not kind.isalnum():
                shape += kind
            last = kind
        odd = word[-1] not in PLAIN_ENDS and not word[-1].isalnum() or word[-2:] == "!!"
        signs = (len(word) > 1 and word.isupper(), not any(map(str.isalpha, word)), odd, word[-1] in ".!?")
        value = zlib.crc32(shape.encode("utf-8", "replace")) % (SHAPES - 1)
        value += sum(SHAPES << i for i, sign in enumerate(signs) if sign)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


def describe(text: str | None, shapes: _Shapes | None = None) -> tuple[list[int], np.ndarray]:
    """The votes on a text and the frequencies of its word shapes; the last shape stands for repeated words.

    A caller with many texts passes the same ``shapes``, so that each word is looked at once.

    The frequencies of a short text, which say little, add up to less than 1; :func:`filled` makes up for it.
    """
    words = (text or "").split()
    if not words:
        return [BAD] * 7, np.zeros(SHAPES, dtype=np.float32)
    n, distinct = len(words), len(set(words))
    codes = np.array(list(map((_Shapes() if shapes is None else shapes).__getitem__, words)))
    repeats = sum(map(operator.eq, words, words[1:])) / n
    features = np.bincount(codes % SHAPES, minlength=SHAPES).astype(np.float32)
    features[-1] = repeats * n
    capitals, wordless, odd, ends = (float(np.count_nonzero(codes & (SHAPES << i))) / n for i in range(4))

    def vote(value: float, good: float, bad: float) -> int:
        return GOOD if value <= good else BAD if value >= bad else NONE

    return [
        vote(repeats, 0.05, 0.2),
        vote(n**0.6 / distinct, 1, 1.5) if n >= 30 else NONE,
        vote(capitals, 0.1, 0.5),
        vote(wordless, 0.05, 0.2),
        vote(odd, 0.05, 0.3),
        vote(-ends, -0.02, 0) if n >= 60 else NONE,
        vote(len(text) / n, 12, 25),
    ], features / np.float32(n + SHORT_WORDS)


def filled(features: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Shape frequencies (documents x shapes), with what is missing to 1 taken from the usual frequencies."""
    return features + (1 - features[:, :-1].sum(axis=1, keepdims=True)) * usual


def good_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of good text for each vote pattern, with the heuristics' accuracies estimated by EM."""
    votes = np.stack([patterns == BAD, patterns == GOOD, patterns == NONE], axis=2).astype(float)
    cast = np.maximum(votes[:, :, :2].sum(axis=(1, 2)), 1)
    good = np.clip(votes[:, :, 1].sum(axis=1) / cast - 0.5 * votes[:, :, 0].sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        rates = np.einsum("cp,pvk->cvk", weight, votes) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        logs = np.log(prior)[:, None] + np.einsum("pvk,cvk->cp", votes, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return good


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression with probabilities as targets, by Newton steps; ``penalty`` holds the weights small."""
    x = np.column_stack([features, np.ones(len(target))]).astype(np.float64)
    hold = np.append(np.full(features.shape[1], penalty), 1e-3)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + hold * weights
        step = np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-4)) @ x + np.diag(hold), slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return weights[:-1], float(weights[-1])


SCALE = 10.0  # brings shape frequencies to the size that the penalty expects


def described(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Votes and shape frequencies of each document, stored, so that texts are read once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()  # of this task alone, as workers live on and serve other operators
        for batch in text_rows(batches):
            votes, features = zip(*(describe(text, shapes) for text in batch.column("text").to_pylist()), strict=True)
            columns = [pa.array("".join(map(str, v)) for v in votes), pa.array(f.tobytes() for f in features)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "votes", "features"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return stored(rows.mapInArrow(run, f"doc_id {kind}, votes string, features binary"), "votes")


def _matrix(features: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(features), dtype=np.float32).reshape(-1, SHAPES)


def fit_quality(seen: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, float, np.ndarray]:
    """The linear model: weights, intercept and the usual shape frequencies of good text.

    The votes of every document in ``seen`` (see :func:`described`) count;
    about ``sample`` documents fit the model.
    """
    patterns = seen.groupBy("votes").count().orderBy("votes").collect()
    if not patterns:
        return np.zeros(SHAPES), 0.0, np.zeros(SHAPES)
    votes = np.array([[int(v) for v in r["votes"]] for r in patterns])
    good = dict(zip((r["votes"] for r in patterns), good_probabilities(votes, np.array([r["count"] for r in patterns])), strict=True))
    drawn = hash_sample(seen, "doc_id", sample).select("votes", "features").toPandas()
    features, target = _matrix(drawn["features"]), np.array([good[v] for v in drawn["votes"]])
    usual = target @ features / max(1e-9, float(target @ features[:, :-1].sum(axis=1)))
    weights, bias = fit_linear(filled(features, usual) * SCALE, target)
    return weights * SCALE, bias, usual


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``score`` (0 to 1) and ``keep`` (``KEEP_FROM`` or more).

    The model is trained on ``docs`` itself. Texts without words, also NULL,
    score 0.
    """
    seen = described(docs, id_column, text_column)
    shipped = docs.sparkSession.sparkContext.broadcast(fit_quality(seen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, usual = shipped.value
        for batch in text_rows(batches):
            features = _matrix(batch.column("features").to_pylist())
            score = 1 / (1 + np.exp(-np.clip(filled(features, usual) @ weights + bias, -30, 30)))
            score = np.where(features.any(axis=1), score, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(score >= KEEP_FROM)], ["doc_id", "score", "keep"])

    kind = seen.schema["doc_id"].dataType.simpleString()
    return seen.select("doc_id", "features").mapInArrow(run, f"doc_id {kind}, score double, keep boolean")


def drop_low_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that the model keeps. Rows that repeat an id count as one document."""
    scored = score_quality(docs, id_column, text_column)
    drop = stored(scored.filter("NOT keep").select(F.col("doc_id").alias("__drop")).distinct(), "low-quality")
    return docs.join(drop, docs[id_column].eqNullSafe(drop["__drop"]), "left_anti")
