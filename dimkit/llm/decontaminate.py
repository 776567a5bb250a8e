"""Find passages of evaluation benchmarks in a corpus.

The benchmark items, questions and answers alike, are normalised to lower-case
words and cut into windows of consecutive words. One Aho-Corasick automaton
holds all windows and reads every document once, so the cost does not depend
on how many items there are. Matches are mapped back to character offsets of
the original text.

The automaton is shipped to the executors. Its size is checked: benchmarks
with more than ``max_bytes`` of text are divided into blocks by item id, each
block has its own automaton, and a document's matches are put together
afterwards. The documents are never shuffled for a single block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import stored, text_rows

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 8_000_000

# Per UTF-8 byte: A-Z become a-z; digits, a-z and all bytes of non-ASCII characters stay; the rest separates words.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

SPANS = pa.list_(pa.struct([(c, pa.int64()) for c in ("first_word", "end_word", "start", "end")]))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


@functools.lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> tuple[ahocorasick.Automaton | None, int]:
    """An automaton over the items' windows; a match's value holds the window's word count and its items."""
    found: dict[bytes, set[str]] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(b" ".join(words[i : i + window]), set()).add(item)
    automaton = ahocorasick.Automaton()
    for passage, ids in found.items():
        automaton.add_word(f" {passage.decode('latin-1')} ", (passage.count(b" ") + 1, tuple(ids)))
    if found:
        automaton.make_automaton()
    return automaton, len(found)


def _spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words (first word, word after the last) with their character offsets in ``text``."""
    raw = text.encode("utf-8", "replace")
    word = np.concatenate([[False], np.frombuffer(raw.translate(_TO_WORDS), dtype=np.uint8) != 32, [False]])
    starts, ends = np.flatnonzero(word[1:-1] & ~word[:-2]), np.flatnonzero(word[1:-1] & ~word[2:]) + 1
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)])
    return [{"first_word": a, "end_word": b, "start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in runs]


def _merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def scan(text: str | None, automaton: ahocorasick.Automaton, patterns: int) -> tuple[int, list[str], list[dict[str, int]]]:
    """Of one text: its number of words, the items with occurring windows, and the spans that these cover."""
    words = words_of(text)
    runs, items = [], set()
    if words and patterns:
        flat = f" {b' '.join(words).decode('latin-1')} "
        at = seen = 0
        for end, (length, ids) in automaton.iter(flat):
            seen += flat.count(" ", at, end)  # words up to the end of the match
            at = end
            runs.append((seen - length, seen))
            items.update(ids)
    return len(words), sorted(items), _spans(text, _merge(runs)) if runs else []


def _union(spans: list) -> list[tuple[int, int, int, int]]:
    """Spans of several automata as one list without overlaps."""
    merged: list[tuple[int, int, int, int]] = []
    for first, last, start, end in sorted(tuple(s) for s in spans):
        if merged and first <= merged[-1][1]:
            old = merged.pop()
            first, last, start, end = old[0], max(old[1], last), old[2], max(old[3], end)
        merged.append((first, last, start, end))
    return merged


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_hit``, ``items`` and the ``spans`` of benchmark text.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. NULL and empty texts have no words and no matches, as
    have items without words or id. A span gives its words and its character
    offsets, ends exclusive; overlapping and adjacent matches are one span.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    items = items.filter("item IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // max_bytes))
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    span = "struct<first_word: long, end_word: long, start: long, end: long>"
    schema = f"row long, doc_id {kind}, n_words long, items array<string>, spans array<{span}>"
    passes = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        patterns = docs.sparkSession.sparkContext.broadcast(tuple(sorted(tuple(r) for r in part.collect())))

        def match(batches: Iterator[pa.RecordBatch], patterns=patterns) -> Iterator[pa.RecordBatch]:
            automaton, known = _automaton(patterns.value, window)
            for batch in text_rows(batches):
                n_words, found, spans = zip(*(scan(t, automaton, known) for t in batch.column("text").to_pylist()), strict=True)
                columns = [pa.array(n_words, pa.int64()), pa.array(found, pa.list_(pa.string())), pa.array(spans, SPANS)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns], ["row", "doc_id", "n_words", "items", "spans"])

        passes.append(source.mapInArrow(match, schema))
    found = passes[0]
    if blocks > 1:
        rows = functools.reduce(DataFrame.unionByName, [stored(p, "benchmark-block") for p in passes])
        found = rows.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.udf(lambda spans: _union(spans), f"array<{span}>")(F.flatten(F.collect_list("spans"))).alias("spans"),
        )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "items", "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no window of a benchmark item.

    Rows that repeat an id count as one document.
    """
    found = benchmark_matches(docs, benchmark, id_column, text_column)
    drop = stored(found.filter("n_hit > 0").select(F.col("doc_id").alias("__drop")).distinct(), "contaminated")
    return docs.join(drop, docs[id_column].eqNullSafe(drop["__drop"]), "left_anti")
