"""A toxicity classifier trained by weak supervision.

Voters are lexicon entries (words and word beginnings that labelled toxic
documents have far more often than others) and patterns such as shouting. A
label model estimates for each voter how often it fires on toxic and on other
documents, and how far voters repeat each other within a class; the given
label is one more voter, which may be wrong at times. The probabilities that
come out train a linear classifier over the same signs, which scores whole
texts.

Candidates, votes and the classifier come from about ``SAMPLE_DOCUMENTS``
labelled documents, each group of near copies counting once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import CACHED_LENGTH, hash_sample, stored, text_rows
from dimkit.llm.quality import fit_linear

SAMPLE_DOCUMENTS = 20_000
LEXICON = 1000
BEGINNINGS = (4, 5, 6, 7)
LEAST_EVIDENCE = 20.0  # likelihood ratio statistic of a lexicon entry
LEAST_DOCUMENTS = 4
LABEL_TRUST = 0.98
CACHED_WORDS = 300_000
PATTERNS = ("shouting", "exclaiming")


def entries(word: str) -> list[str]:
    """What a lexicon may hold of a word: the word itself, marked, and its beginnings."""
    word = "".join(filter(str.isalnum, word.lower()))
    return [f"={word}", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if word else []


def patterns(text: str) -> list[int]:
    """The numbers of the pattern voters that fire on a text."""
    letters = sum(map(str.isalpha, text))
    capitals = sum(map(str.isupper, text))
    return [i for i, fires in enumerate((letters and capitals > letters / 2, text.count("!") * 50 > len(text))) if fires]


class _Lexicon(dict):
    """Per word the numbers of the lexicon entries that it matches."""

    def __init__(self, lexicon: tuple[str, ...]):
        super().__init__()
        self.numbers = {entry: i for i, entry in enumerate(lexicon, len(PATTERNS))}

    def __missing__(self, word: str) -> tuple[int, ...]:
        value = tuple(self.numbers[e] for e in entries(word) if e in self.numbers)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


@functools.lru_cache(maxsize=1)
def _lexicon(lexicon: tuple[str, ...]) -> _Lexicon:
    return _Lexicon(lexicon)


def voters(text: str | None, lexicon: _Lexicon) -> list[int]:
    """The numbers of all voters that fire on a text."""
    found = set(patterns(text or ""))
    for numbers in filter(None, map(lexicon.__getitem__, set((text or "").split()))):
        found.update(numbers)
    return sorted(found)


def _sketch(text: str) -> int:
    """The smallest hash of a text's five-word shingles: near copies mostly share it."""
    words = text.lower().split()
    return min((xxhash.xxh64_intdigest(" ".join(words[i : i + 5]).encode("utf-8", "replace")) >> 1 for i in range(max(1, len(words) - 4))), default=0)


def toxic_probabilities(fires: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each document is toxic, from its voters (documents x voters) and its given label.

    Given labels are right at the rate ``LABEL_TRUST``. A voter's log-likelihood ratio is divided by its summed correlations with
    the other voters within the classes, so that beginnings of one word do not
    count as many witnesses.
    """
    votes = fires.astype(np.float64)
    toxic = np.where(labels > 0, LABEL_TRUST, 1 - LABEL_TRUST)
    given = np.log(toxic / (1 - toxic))
    for _ in range(rounds):
        weight = np.stack([1 - toxic, toxic])
        size = weight.sum(axis=1) + 1e-9
        rates = np.clip((weight @ votes + 0.1) / (size[:, None] + 1), 1e-4, 1 - 1e-4)
        centred = votes - weight.T @ rates
        cover = np.abs(centred.T @ centred) / len(votes)
        spread = np.sqrt(np.diag(cover)) + 1e-9
        related = cover / spread[:, None] / spread
        share = 1 / np.where(related > 0.2, related, 0).sum(axis=1).clip(min=1)
        on, off = np.log(rates[1] / rates[0]) * share, np.log((1 - rates[1]) / (1 - rates[0])) * share
        logit = given + votes @ on + (1 - votes) @ off
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return toxic


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample: int = SAMPLE_DOCUMENTS
) -> tuple[tuple[str, ...], np.ndarray, float]:
    """Lexicon, weights and intercept, learned from the documents that have a label of 0 or 1 in ``labels``."""
    marks = labels.select(F.col(id_column).alias("__id"), F.col(label_column).alias("__toxic")).dropna()
    marks = stored(hash_sample(marks.groupBy("__id").agg(F.max("__toxic").alias("__toxic")), "__id", sample), "labels")
    texts = docs.join(marks, docs[id_column] == marks["__id"]).select(F.col("__toxic").cast("long").alias("toxic"), F.col(text_column).alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            sketch = pa.array([_sketch(t or "") for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([sketch, *batch.columns], ["sketch", "toxic", "text"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            found = [sorted({e for w in set((t or "").split()) for e in entries(w)}) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "entries"])

    drawn = stored(texts.mapInArrow(sketched, "sketch long, toxic long, text string").dropDuplicates(["sketch"]), "labelled-texts")
    total, bad = drawn.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return (), np.zeros(len(PATTERNS)), -30.0 if not bad else 30.0
    seen = drawn.mapInArrow(listed, "toxic long, entries array<string>").select("toxic", F.explode("entries").alias("entry"))
    counts = seen.groupBy("entry").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad"))
    part = lambda k, n, p: F.when(k > 0, k * F.log(k / (n * p))).otherwise(0.0)
    evidence = 2 * (part(F.col("bad"), F.col("n"), bad / total) + part(F.col("n") - F.col("bad"), F.col("n"), 1 - bad / total))
    likely = (F.col("bad") >= LEAST_DOCUMENTS) & (F.col("bad") * total > 2 * F.col("n") * bad) & (F.col("evidence") >= LEAST_EVIDENCE)
    best = counts.withColumn("evidence", evidence).filter(likely).orderBy(F.desc("evidence"), "entry").limit(LEXICON)
    lexicon = tuple(r["entry"] for r in best.select("entry").collect())

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            found = [voters(t, _lexicon(lexicon)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "voters"])

    rows = drawn.mapInArrow(voted, "toxic long, voters array<int>").toPandas()
    fires = np.zeros((len(rows), len(PATTERNS) + len(lexicon)), dtype=np.float32)
    for i, found in enumerate(rows["voters"]):
        fires[i, found] = 1
    target = toxic_probabilities(fires, rows["toxic"].to_numpy())
    weights, bias = fit_linear(fires, target, penalty=0.1)
    return lexicon, weights, bias


def score_toxicity(docs: DataFrame, model: tuple[tuple[str, ...], np.ndarray, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``score``, the probability that the text is toxic (NULL counts as empty)."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, bias = shipped.value
        lexicon = _lexicon(known)
        for batch in text_rows(batches):
            logits = np.array([weights[voters(t, lexicon)].sum() + bias for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema[id_column].dataType.simpleString()}, score double")
