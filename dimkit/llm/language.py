"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled running text knows every
string that occurs in it. A text is read as a row of phrases, each the longest
match with that language's text, across words. A language that resembles the
text needs few phrases; counted in bits (a phrase points to a place in the
language's text), the cheapest language wins.

Only letters count, in lower case, with one space for all between them. Texts
are read as stretches of ``STRETCH`` bytes, thousands side by side, for all
languages at once; a phrase ends where its stretch does.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimkit.llm.common import stored, text_rows

SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 60_000  # of each language
ALL_SAMPLES_BYTES = 1_200_000  # of all languages, which share it; bounds the memory of the automata
PASSAGE = 500  # characters drawn together from a labelled text
STRETCH = 1024
STRETCHES = 8192  # read side by side
UNKNOWN = "und"
NOT_LETTERS = r"[^\p{L}\p{M}]+"


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``, from state 0."""
    steps, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            after = steps[at][byte]
            if length[after] == length[at] + 1:
                link[new] = after
            else:
                copy = len(steps)
                steps.append(dict(steps[after]))
                length.append(length[at] + 1)
                link.append(link[after])
                link[after] = link[new] = copy
                while at >= 0 and steps[at].get(byte) == after:
                    steps[at][byte] = copy
                    at = link[at]
        last = new
    return steps


class CrossParser:
    """The automata of all languages as one table of transitions: a row per state, a column per byte that the language uses."""

    def __init__(self, samples: list[bytes]):
        self.columns = np.zeros((len(samples), 256), dtype=np.int32)  # column 0: bytes that the language lacks
        self.roots = np.zeros((len(samples), 1), dtype=np.int32)
        tables, size = [], 0
        for i, sample in enumerate(samples):
            used = sorted(set(sample))
            self.columns[i, used] = np.arange(1, len(used) + 1)
            self.roots[i] = size
            steps = suffix_automaton(sample)
            table = np.full((len(steps), len(used) + 1), -1, dtype=np.int32)
            state = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
            byte = np.fromiter((b for s in steps for b in s), np.int64, len(state))
            after = np.fromiter((a for s in steps for a in s.values()), np.int64, len(state))
            table[state, self.columns[i, byte]] = size + after * table.shape[1]
            tables.append(table.ravel())
            size += table.size
        self.after = np.concatenate(tables)

    def phrases(self, stretches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Language x stretch: the number of longest matches; an unknown byte is a phrase of its own.

        ``stretches`` holds one stretch a column, longest first.
        """
        counts = np.zeros((len(self.roots), len(sizes)), dtype=np.int64)
        state = np.repeat(self.roots, len(sizes), axis=1)
        going = np.searchsorted(-sizes, -np.arange(len(stretches)))
        for row, n in zip(stretches, going.tolist(), strict=True):
            column = self.columns[:, row[:n]]
            before = state[:, :n]
            after = self.after[before + column]
            ends = after < 0
            counts[:, :n] += ends | (before == self.roots)
            again = self.after[self.roots + column]
            state[:, :n] = np.where(ends, np.where(again < 0, self.roots, again), after)
        return counts

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Text x language: the number of phrases of each whole text."""
        parts = np.array([-(-len(t) // STRETCH) for t in texts], dtype=np.int64)
        sizes = np.full(parts.sum(), STRETCH, dtype=np.int64)
        some = parts > 0
        sizes[np.cumsum(parts)[some] - 1] = [(len(t) - 1) % STRETCH + 1 for t in texts if t]
        owner = np.repeat(np.arange(len(texts)), parts)
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        starts = np.cumsum(sizes) - sizes
        found = np.zeros((len(texts), len(self.roots)), dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, len(order), STRETCHES):
            some = order[at : at + STRETCHES]
            places = starts[some] + np.arange(sizes[some[0]])[:, None]
            np.add.at(found, owner[some], self.phrases(data[np.minimum(places, len(data) - 1)], sizes[some]).T)
        return found


@functools.lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser([text.encode("utf-8", "replace") for _, text in samples])


def language_samples(
    labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", documents: int = SAMPLE_DOCUMENTS, size: int = SAMPLE_BYTES
) -> tuple[tuple[str, str], ...]:
    """For each language about ``size`` bytes of running text: passages drawn by a hash from about ``documents`` texts.

    With more than twenty languages each gets less, ``ALL_SAMPLES_BYTES`` in all.
    Rows without language or letters teach nothing.
    """
    letters = F.trim(F.regexp_replace(F.lower(F.col(text_column)), NOT_LETTERS, " "))
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    sizes = stored(rows.groupBy("lang").count(), "languages")
    size = min(size, ALL_SAMPLES_BYTES // max(1, sizes.count()))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(documents * (1 << 30)) / F.col("count")
    drawn = rows.join(sizes, "lang").filter(draw).select("lang", letters.alias("text")).filter("text != ''").distinct()
    start = F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(PASSAGE)))
    passages = drawn.select("lang", "text", start.alias("start")).select("lang", F.col("text").substr(F.col("start"), F.lit(PASSAGE)).alias("text"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    ranked = passages.withColumn("rank", F.row_number().over(by_hash)).filter(F.col("rank") <= size)
    before = F.sum(F.octet_length("text") + 1).over(by_hash.rowsBetween(Window.unboundedPreceding, -1))
    known: dict[str, list[str]] = {}
    for row in ranked.withColumn("before", F.coalesce(before, F.lit(0))).filter(F.col("before") < size).orderBy("lang", "rank").collect():
        known.setdefault(row["lang"], []).append(row["text"].strip())
    return tuple((lang, f" {' '.join(texts)} ") for lang, texts in sorted(known.items()))


def identify_languages(
    docs: DataFrame, samples: tuple[tuple[str, str], ...], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred`` and ``score`` between 0 and 1.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text when there are no labelled samples. Of equally cheap languages the
    first in alphabetical order wins.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        names = np.array([lang for lang, _ in known] or [UNKNOWN], dtype=object)
        phrase_bits = np.log2([len(text.encode("utf-8", "replace")) + 1 for _, text in known])
        for batch in text_rows(batches, 2048):
            texts = pc.fill_null(batch.column("text"), "")
            langs, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            lettered = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False))
            if known and len(lettered):
                plain = pc.replace_substring_regex(pc.utf8_lower(texts.take(pa.array(lettered))), NOT_LETTERS, " ")
                bits = _parser(known)([f" {t.strip()} ".encode() for t in plain.to_pylist()]) * phrase_bits
                langs[lettered] = names[bits.argmin(axis=1)]
                scores[lettered] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema[id_column].dataType.simpleString()}, lang_pred string, score double")
