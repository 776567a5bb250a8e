"""Remove lines that nearly repeat an earlier line anywhere in the corpus.

Two lines match when the Jaccard similarity of their sets of words is at least
``SIMILARITY``. The join is exact; these filters lose no such pair:

* prefix: with words in order of rarity, two matching lines share a word among
  the first few of each;
* length: their numbers of words differ by a fifth at most;
* position: where the shared word stands, enough words must still follow;
* parity: each of 64 bits says whether an odd number of a line's words falls on
  it, so two lines differ in no more bits than words.

The bits of a long line would say nothing, so it is dealt by a hash of its words
into parts of ``PART_WORDS`` words at most. If two lines match, so does at least one
of their parts: were each part less similar, the whole would be too. Parts go through the
filters like short lines. A line near the size where the number of parts
changes is dealt both ways, to meet lines on either side.

Lines with equal sets count once. Texts stay where they are: only positions and
prefixes move, and words are fetched for lines with candidates alone. Words that
occur once in the corpus come first in their line and match nothing, so they
never move; a bitmap of fixed size knows the others, and may take a word for one
of these, but not the reverse. A line is removed as soon as one earlier match is
known, so each first meets its nearest earlier candidates for each of its rare
words, and only lines that these do not settle meet the others. A thousand
variants of one line thus cost some thousand comparisons for each word, not a
million.

The lines of a very common word are dealt into blocks. Lines first meet their
own block; those that it does not settle meet each other block in a group of
its own, so no task has to hold all lines of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.llm.common import shuffle_partitions, stored, text_rows

SIMILARITY = 0.8
FREQUENT_WORDS = 50_000
COUNTED_WORDS = 4_000_000  # counted together in a task
NOT_WORDS = r"[^\p{L}\p{N}\n ]+"
SEGMENT = 1 << 20  # bytes of text looked at together
REPEATED_BITS = 1 << 27  # of the bitmap of words that occur more than once
PART_WORDS = 64  # as many as the parity bits tell apart
NEAREST = 8  # earlier candidates that a line first meets for each of its rare words
ODD = 0x9E3779B97F4A7C15
LINE_KEYS = 0x3C6EF372  # sets the words of lines dealt in different ways apart
LETTERS = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
POWERS = np.cumprod(np.full(SEGMENT, ODD, dtype=np.uint64))
SORTED_ROWS = 100_000
# Words with more lines than this are compared in blocks.
WORD_LINES = 50_000
SET_COLUMNS = "parts array<struct<size: int, parity: bigint, skipped: int, prefix: array<int>>>"


def _segments(data: bytes) -> Iterator[bytes]:
    """The text cut between words, into at most ``SEGMENT`` bytes where no word is longer."""
    start = 0
    while len(data) - start > SEGMENT:
        end = start + SEGMENT
        cut = max(data.rfind(b" ", start, end), data.rfind(b"\n", start, end)) + 1
        if not cut:
            cut = min((at for at in (data.find(b" ", end), data.find(b"\n", end)) if at >= 0), default=len(data))
        yield data[start:cut]
        start = cut
    yield data[start:]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word (lower-case run of letters and digits), and its line, counted on through all texts."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_WORDS, " ")
    hashes, lines, before = [np.array([], dtype=np.uint64)], [np.array([], dtype=np.int64)], 0
    for segment in _segments("\n".join(plain.to_pylist()).encode()):
        data = np.frombuffer(segment, dtype=np.uint8)
        ends = np.flatnonzero(data == 10)
        inside = (data != 10) & (data != 32)
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if len(data) > SEGMENT:  # a single word
            hashes.append(np.array([xxhash.xxh64_intdigest(segment)], dtype=np.uint64))
        elif len(starts):
            letters = data[inside]
            sizes = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1 - starts
            first = np.cumsum(sizes) - sizes
            hashed = np.add.reduceat(LETTERS[letters] * POWERS[np.arange(len(letters)) - np.repeat(first, sizes)], first)
            hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(ODD)
            hashes.append(hashed ^ hashed >> np.uint64(29))
        lines.append(np.searchsorted(ends, starts) + before)
        before += len(ends)
    return (np.concatenate(hashes) >> np.uint64(2)).astype(np.int64), np.concatenate(lines)


class Rarity:
    """The order of words: those that occur once, then the rare ones, each by their hash, then the frequent ones."""

    def __init__(self, frequent: list[int], repeated: np.ndarray):
        self.frequent = np.sort(np.array([*frequent, 1 << 62], dtype=np.int64))
        self.ranks = np.empty(len(self.frequent), dtype=np.int64)
        self.ranks[np.searchsorted(self.frequent, frequent)] = (1 << 62) + len(frequent) - np.arange(len(frequent))
        self.repeated = repeated

    def line_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lines with words, their numbers of distinct words, and these words line by line, rarest first.

        A word is a number that identifies it and grows with its frequency; it is negative if the word occurs once.
        """
        words, lines = hashed_words(texts)
        at = np.searchsorted(self.frequent, words)
        bit = words % REPEATED_BITS
        once = (self.repeated[bit >> 3] >> (bit & 7).astype(np.uint8) & 1) == 0
        words = np.where(self.frequent[at] == words, self.ranks[at], np.where(once, words - (1 << 62), words))
        order = np.argsort(words)
        # Numbers of 16 bits sort much faster.
        order = order[np.argsort(lines[order].astype(np.uint16 if lines.max(initial=0) < 1 << 16 else np.int64), kind="stable")]
        words, lines = words[order], lines[order]
        new = np.append(True, (words[1:] != words[:-1]) | (lines[1:] != lines[:-1]))[: len(words)]
        found, sizes = np.unique(lines[new], return_counts=True)
        return found, sizes, words[new]


def prefix_sizes(n: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """How many of its ``n`` words a line must show; none where one word more or less is too much."""
    return np.where(n < similarity * (n + 1) - 1e-9, 0, n - np.ceil(similarity * n - 1e-9).astype(np.int64) + 1)


def line_parts(sizes: np.ndarray, words: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deals long lines into parts: the line of each part, how often it was halved, its size, and the words part by part."""
    halvings = lambda n: np.ceil(np.log2(np.maximum(n / PART_WORDS, 1))).astype(np.int64)
    least, most = halvings(sizes), halvings(np.floor(sizes / similarity + 1e-9))
    line, lines, times, dealt = np.repeat(np.arange(len(sizes)), sizes), [], [], []
    for more in range(int((most - least).max(initial=0)) + 1):
        chosen = (least + more <= most)[line]
        lines.append(line[chosen])
        times.append((least + more)[lines[-1]])
        dealt.append(words[chosen])
    line, halved, words = np.concatenate(lines), np.concatenate(times), np.concatenate(dealt)
    part = (words.view(np.uint64) * np.uint64(ODD) >> np.uint64(1) >> (63 - halved).astype(np.uint64)).astype(np.int64)
    group = line << 37 | halved << 32 | part
    order = np.argsort(group, kind="stable")  # the words of a part stay in their order
    group = group[order]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    return group[starts] >> 37, group[starts] >> 32 & 31, np.diff(np.append(starts, len(group))), words[order]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, size = [], 0
    for batch in _then_none(batches):
        for texts in text_rows([batch] if batch else [], 1024):
            words.append(hashed_words(texts.column("text"))[0])
            size += len(words[-1])
        if words and (batch is None or size > COUNTED_WORDS):
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(words), return_counts=True))], ["word", "n"])
            words, size = [], 0


def _rarity(texts: DataFrame) -> Rarity:
    """Counts the words of all texts."""
    counts = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    repeated = stored(counts.filter("n > 1"), "repeated-words")
    frequent = [r["word"] for r in repeated.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()]
    bit = F.pmod("word", F.lit(REPEATED_BITS)) + 1
    pieces = repeated.groupBy(F.bitmap_bucket_number(bit).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((REPEATED_BITS // 32768, 4096), dtype=np.uint8)
    for row in pieces.toLocalIterator():
        bitmap[row["piece"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return Rarity(frequent, bitmap.ravel())


def _line_sets(rarity: Broadcast, similarity: float):
    """Per line with words: where it is, a digest of its set of words, and what the filters need."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches, 1024):
            texts = batch.column("text")
            lines, sizes, words = rarity.value.line_sets(texts)
            if not len(lines):
                continue
            n_lines = pc.add(pc.count_substring(pc.fill_null(texts, ""), "\n"), 1).to_numpy(zero_copy_only=False).astype(np.int64)
            first = np.cumsum(n_lines) - n_lines
            of = np.searchsorted(first, lines, side="right") - 1
            starts = np.cumsum(sizes) - sizes
            data = words.tobytes()
            digests = [xxhash.xxh3_128_digest(data[8 * a : 8 * (a + n)]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
            part_of, halved, sizes, words = line_parts(sizes, words, similarity)
            starts = np.cumsum(sizes) - sizes
            parity = np.bitwise_xor.reduceat(np.left_shift(np.int64(1), words & 63), starts)
            shown = np.where(halved > 0, np.maximum(prefix_sizes(sizes, similarity), 1), prefix_sizes(sizes, similarity))
            once = np.minimum(np.add.reduceat(words < 0, starts, dtype=np.int64), shown)
            place = np.arange(len(words)) - np.repeat(starts, sizes)
            inside = (place >= np.repeat(once, sizes)) & (place < np.repeat(shown, sizes))
            # Only parts of lines dealt alike meet.
            keys = (words + np.repeat(halved, sizes) * LINE_KEYS)[inside].astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(shown - once)), pa.int32()), pa.array(keys))
            parts = pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(parity), pa.array(once, pa.int32()), prefix], ["size", "parity", "skipped", "prefix"])
            parts = pa.ListArray.from_arrays(pa.array(np.searchsorted(part_of, np.arange(len(lines) + 1)), pa.int32()), parts)
            where = [batch.column(c).take(pa.array(of)) for c in ("doc_id", "row")]
            yield pa.RecordBatch.from_arrays([*where, pa.array(lines - first[of]), pa.array(digests, pa.binary()), parts], ["doc_id", "row", "line", "digest", "parts"])

    return run


def _candidates(similarity: float, all_earlier: bool):
    """Pairs of a set and an earlier one that share a prefix word and pass the other filters.

    Either all of them, or per set and word the ``NEAREST``, with ``more`` where others may follow.
    """

    def pairs(word: np.ndarray, side: np.ndarray, ids: np.ndarray, open_: np.ndarray, size: np.ndarray, place: np.ndarray, parity: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Compares each row with the one before it, then with the one before that, up to the first row of its word."""
        first = np.searchsorted(word, word)
        at = np.flatnonzero(open_)
        met = np.zeros(len(word), dtype=np.int64)
        back = 1
        while len(at := at[at - back >= first[at]]):
            other = at - back
            n, m = size[at], size[other]
            need = np.ceil(similarity / (1 + similarity) * (n + m) - 1e-9)
            fits = np.bitwise_count((parity[at] ^ parity[other]).view(np.uint64)) <= n + m - 2 * need
            fits &= np.minimum(n - place[at], m - place[other]) >= need
            # Words are known by 32 bits here, so one set may come twice under one number.
            fits &= (np.minimum(n, m) >= similarity * np.maximum(n, m) - 1e-9) & (ids[at] != ids[other])
            # Where two blocks meet, lines of the same block have met before.
            fits &= (side[at] == 0) | (side[at] != side[other])
            met[at[fits]] += 1
            enough = (met[at] >= NEAREST) & (not all_earlier)
            yield ids[at[fits]], ids[other[fits]], (enough & (other > first[at]))[fits]
            at = at[~enough]
            back += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come sorted by word; the last word of a batch may go on in the next."""
        names = ("word", "side", "id", "open", "size", "place", "parity")
        parts = []
        for batch in _then_none(batches):
            if batch is not None:
                if not batch.num_rows:
                    continue
                parts.append([batch.column(c).to_numpy(zero_copy_only=False) for c in names])
                if sum(len(p[0]) for p in parts) < SORTED_ROWS or parts[0][0][0] == parts[-1][0][-1]:
                    continue
            if not parts:
                continue
            rows = [np.concatenate(column) for column in zip(*parts, strict=True)]
            whole = len(rows[0]) if batch is None else np.searchsorted(rows[0], rows[0][-1])
            parts = [[r[whole:] for r in rows]]
            order = np.lexsort((rows[2][:whole], rows[0][:whole]))
            found = [np.concatenate(column) for column in zip(*pairs(*(r[:whole][order] for r in rows)), strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["later", "earlier", "more"])

    return run


def _in_blocks(rows: DataFrame, word_lines: int, all_blocks: bool) -> tuple[DataFrame, DataFrame]:
    """The rows with their ``word`` numbered by blocks and their ``side`` where two blocks meet, and the ids in blocks."""
    large = stored(rows.groupBy("word").count().filter(F.col("count") > word_lines), "large-words")
    blocks = F.coalesce(F.ceil(F.col("count") / word_lines), F.lit(1))
    own = rows.join(large, "word", "left").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1) if all_blocks else F.array("own")
    met = own.withColumn("other", F.explode(others))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    group = F.shiftleft(F.col("word").cast("long"), 32).bitwiseOR(F.shiftleft(low, 16)).bitwiseOR(high)
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return met.withColumn("side", side).withColumn("word", group).drop("count", "blocks", "own", "other"), rows.join(large, "word").select("id")


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _wanted_words(rarity: Broadcast):
    """The words of the ``wanted`` lines of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches, 1024):
            ids, wanted = [], []
            for text, some in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
                lines = text.as_py().split("\n")
                ids += [w["id"] for w in some]
                wanted += [lines[w["line"]] for w in some]
            # Every wanted line has words, so their sets come in the same order.
            _, sizes, words = rarity.value.line_sets(pa.array(wanted, pa.string()))
            sets = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(words))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), sets], ["id", "words"])

    return run


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_rows(batches, 64):
        counts, texts = [], []
        for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed_lines").to_pylist(), strict=True):
            lines = [] if text is None else text.split("\n")
            gone = set(removed)
            counts.append(len(lines))
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text)
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), batch.column("removed_lines"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "removed_lines", "text"])


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, word_lines: int = WORD_LINES) -> DataFrame:
    """One row per row of ``docs``: id, ``n_lines``, the numbers of ``removed_lines`` and the ``text`` without them.

    Lines end at line feeds and count from 0; earlier means a smaller document
    id, then a smaller line number. Lines without words stay. A NULL text has
    no lines and stays NULL; rows that repeat an id are taken in input order.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = T.StructType([T.StructField("doc_id", source.schema["doc_id"].dataType)])
    schema = lambda ddl: T.StructType([*id_type, *T.StructType.fromDDL(ddl)])
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(source.select("text")))

    lines = stored(source.mapInArrow(_line_sets(rarity, similarity), schema(f"row long, line long, digest binary, {SET_COLUMNS}")), "lines")
    # Sets are numbered by their first occurrence, so a smaller number is an earlier line.
    firsts = lines.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "line", "parts")).alias("first"))
    ordered = firsts.select("first.*").repartitionByRange(shuffle_partitions(docs), "doc_id", "row", "line").sortWithinPartitions("doc_id", "row", "line")
    sets = stored(ordered.select(F.monotonically_increasing_id().alias("id"), "row", "line", "parts"), "line-sets")
    prefixes = sets.select("id", F.inline("parts")).select("id", "size", "parity", "skipped", F.posexplode("prefix").alias("place", "word"))
    prefixes = prefixes.withColumn("place", F.col("place") + F.col("skipped")).drop("skipped")

    def similar(rows: DataFrame, all_earlier: bool) -> tuple[DataFrame, DataFrame]:
        """Sets with an earlier match among their candidates, and the sets that may have further candidates."""
        rows, in_blocks = _in_blocks(rows, word_lines, all_earlier)
        by_word = rows.repartition(shuffle_partitions(docs), "word").sortWithinPartitions("word")
        found = by_word.mapInArrow(_candidates(similarity, all_earlier), "later long, earlier long, more boolean")
        pairs = stored(found.groupBy("later", "earlier").agg(F.max("more").alias("more")), "line-pairs")
        needed = pairs.select(F.explode(F.array("later", "earlier")).alias("id")).distinct()
        wanted = stored(sets.select("id", "row", "line").join(needed, "id").groupBy("row").agg(F.collect_list(F.struct("line", "id")).alias("wanted")), "wanted-lines")
        # With the same columns as before, shuffled input keeps its order, and so its row numbers.
        words = stored(source.join(wanted, "row").select("doc_id", "text", "wanted").mapInArrow(_wanted_words(rarity), "id long, words array<long>"), "line-words")
        both = pairs.join(words.toDF("later", "a"), "later").join(words.toDF("earlier", "b"), "earlier")
        shared = F.size(F.array_intersect("a", "b"))
        matches = both.filter(shared >= similarity * (F.size("a") + F.size("b") - shared) - 1e-9)
        return stored(matches.select(F.col("later").alias("id")).distinct(), "repeated-lines"), pairs.filter("more").select(F.col("later").alias("id")).unionByName(in_blocks)

    repeated, others = similar(prefixes.withColumn("open", F.lit(True)), False)
    unsettled = stored(others.distinct().join(repeated, "id", "left_anti"), "unsettled-lines")
    their_words = stored(prefixes.join(unsettled, "id", "left_semi").select("word").distinct(), "unsettled-words")
    again = prefixes.join(their_words, "word", "left_semi").join(unsettled.withColumn("open", F.lit(True)), "id", "left").fillna(False, "open")
    repeated = repeated.unionByName(similar(again, True)[0])

    # What stays of the lines with words is the first occurrence of each set without an earlier match.
    kept = sets.join(repeated, "id", "left_anti").select("row", "line", F.lit(True).alias("stays"))
    places = lines.select("row", "line", F.lit(False).alias("stays")).unionByName(kept)
    of = lambda stays: F.collect_list(F.when(F.col("stays") == stays, F.col("line")))
    removed = places.groupBy("row").agg(F.sort_array(F.array_except(of(False), of(True))).alias("removed_lines")).filter(F.size("removed_lines") > 0)
    marked = source.join(stored(removed, "removed-lines"), "row", "left").withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<long>")))
    return marked.select("doc_id", "text", "removed_lines").mapInArrow(_without_lines, schema("n_lines long, removed_lines array<long>, text string"))
