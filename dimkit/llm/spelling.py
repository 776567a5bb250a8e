"""Group spelling variants: words one edit apart, each led to its most frequent form.

Two words one edit apart have nearly the same letters: counted by letter group,
one may have a letter more in one group and a letter less in another, and no
other difference. So words are arranged in a trie by their successive counts. A
search goes down it with a budget of one surplus and one deficit and so meets
few words, which are then compared letter by letter.

The trie is spread over Spark tasks. Its top, down to where at most
``LEAF_WORDS`` words are left below a node, is small and known to every task: it
tells which subtrees a word's search can reach. Each task then builds one subtree
at a time and answers the searches that were sent to it. Words that agree in all
counts are divided into several leaves when there are too many of them.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import stored, text_rows

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST = 6
LEAST_COUNT = 5
FORM_RATIO = 5  # a form is at least this many times as frequent as the word it replaces
# Frequent letters have a group each and come first, as their counts tell words apart soonest. The others share groups.
FREQUENT_LETTERS = "etaoinsrhldcumfpgwyb"
GROUPS = len(FREQUENT_LETTERS)
LEAF_WORDS = 4000
COMPARED = 3  # so few words are compared directly, without branching on
SLICE = 1 << 20  # characters searched for words at a time
HELD_CHARACTERS = 20_000_000  # counted in a task before its counts are sent on


def letter_counts(word: str) -> bytes:
    """The word's letters counted by group; counts above 255 become 255."""
    counts = [0] * GROUPS
    for letter in word:
        group = FREQUENT_LETTERS.find(letter)
        counts[ord(letter) % GROUPS if group < 0 else group] += 1
    return bytes(min(c, 255) for c in counts)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character makes one word of the other."""
    if len(a) > len(b):
        a, b = b, a
    half = len(a) // 2
    same = a[:half] == b[:half]
    if len(b) - len(a) > 1 or a == b or not same and a[half - len(a) :] != b[half - len(a) :]:
        return False  # one edit leaves the first or the second half as it is
    at = half if same else 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


class Trie:
    """Items under the letter counts of their words; a node is a dict by next count or, at its end, a list of items.

    The counts may differ in length if none is the beginning of another.
    """

    def __init__(self, items: list[tuple[bytes, object]], small: int = 0):
        self.root = self._node(items, 0, small)

    def _node(self, items: list[tuple[bytes, object]], depth: int, small: int) -> dict | list:
        if len(items) <= small or depth == len(items[0][0]):
            return [item for _, item in items]
        below: dict[int, list] = {}
        for counts, item in items:
            below.setdefault(counts[depth], []).append((counts, item))
        return {count: self._node(rest, depth + 1, small) for count, rest in below.items()}

    def search(self, counts: bytes) -> list:
        """Every item whose counts may have one letter more in one group and one less in another."""
        found, stack = [], [(self.root, 0, 1, 1)]
        while stack:
            node, depth, surplus, deficit = stack.pop()
            if isinstance(node, list):
                found += node
                continue
            count, depth = counts[depth], depth + 1
            if count in node:
                stack.append((node[count], depth, surplus, deficit))
            if surplus and count + 1 in node:
                stack.append((node[count + 1], depth, 0, deficit))
            if deficit and count - 1 in node:
                stack.append((node[count - 1], depth, surplus, 0))
        return found

    def exact(self, counts: bytes) -> list:
        """The items at the end of the path that the counts spell out."""
        node, depth = self.root, 0
        while isinstance(node, dict):
            node, depth = node[counts[depth]], depth + 1
        return node


def slices(text: str) -> Iterator[str]:
    """The text in parts of about ``SLICE`` characters that cut no word."""
    if len(text) <= SLICE:
        return iter([text])
    return (m[0] for m in re.finditer(rf"(?s).{{1,{SLICE}}}{LETTERS}*", text))


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text_column: str = "text", least: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for all words of ``SHORTEST`` or more letters that occur ``least`` times or more; NULL texts have none.

    A word is an unbroken run of letters; A-Z become lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(f"{LETTERS}{{{SHORTEST},}}")
        held: Counter[str] = Counter()
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                for part in text_rows([batch]):
                    for text in part.column(0).to_pylist():
                        for piece in slices(text or ""):
                            held.update(word.findall(lower_ascii(piece)))
            if batch is None or sum(map(len, held)) > HELD_CHARACTERS:
                yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
                held.clear()

    counted = docs.select(text_column).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _with_counts(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(map(letter_counts, batch.column("word").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], ["word", "n", "counts"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, counts binary")


def subtrees(counted: DataFrame, leaf_words: int) -> list[tuple[bytes, int]]:
    """The beginnings of letter counts that at most ``leaf_words`` words share, each as short as possible.

    Where more words than that agree in all counts, their counts are listed once
    for each leaf they need. The list has some entries per ``leaf_words`` words
    of the vocabulary, and is numbered.
    """
    depth = F.explode(F.sequence(F.lit(0), F.lit(GROUPS))).alias("depth")
    begin = F.expr("substring(counts, 1, depth)")
    nodes = counted.select("counts", depth).groupBy("depth", begin.alias("begin")).agg(F.count(F.lit(1)).alias("words"))
    nodes = stored(nodes, "letter-counts")
    large = nodes.filter(F.col("words") > leaf_words).select((F.col("depth") + 1).alias("depth"), F.col("begin").alias("above"))
    ends = nodes.filter((F.col("words") <= leaf_words) | (F.col("depth") == GROUPS))
    ends = ends.withColumn("above", F.expr("substring(begin, 1, depth - 1)"))
    rows = ends.filter("depth = 0").unionByName(ends.join(large, ["depth", "above"], "left_semi").select(ends.columns)).orderBy("begin").collect()
    needed = [bytes(r["begin"]) for r in rows for _ in range(-(-r["words"] // leaf_words))]
    return [(begin, number) for number, begin in enumerate(needed)]


def near_words(words: DataFrame, leaf_words: int = LEAF_WORDS) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with any word one edit away: how many, and the most frequent one.

    Columns word, n_near, near (of equally frequent ones the first in
    code-point order) and near_n.
    """
    counted = stored(_with_counts(words), "words")
    top = counted.sparkSession.sparkContext.broadcast(subtrees(counted, leaf_words))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(top.value)
        for batch in text_rows(batches, 2000):
            rows = []
            for word, n, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = trie.exact(counts)
                rows.append((own[zlib.crc32(word.encode()) % len(own)], False, word, n, counts))
                rows += [(leaf, True, word, n, counts) for leaf in trie.search(counts)]
            types = [pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["leaf", "search", "word", "n", "counts"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, items, trie = None, [], None
        for batch in text_rows(batches, 2000):
            rows = []
            for at, search, word, n, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != leaf:
                    leaf, items, trie = at, [], None
                if not search:  # the words of a leaf come before its searches
                    items.append((counts, (word, n)))
                    continue
                trie = trie or Trie(items, COMPARED)
                # One edit leaves one half as it is, which is quickly seen.
                half = (len(word) - 1) // 2
                head, tail = word[:half], word[len(word) - half :]
                alike = [item for item in trie.search(counts) if item[0].startswith(head) or item[0].endswith(tail)]
                near = [(-m, other) for other, m in alike if one_edit(word, other)]
                if near:
                    rows.append((word, len(near), *min(near)))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.string(), pa.int64(), pa.int64(), pa.string()])]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "minus_n", "near"])

    sent = counted.mapInArrow(send, "leaf long, search boolean, word string, n long, counts binary")
    sent = sent.repartition("leaf").sortWithinPartitions("leaf", "search")
    found = sent.mapInArrow(answer, "word string, n_near long, minus_n long, near string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))
    return best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n"))


def followed(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each form replaced by its own form, until none has one."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.select("word", "root").join(further, "root", "left")
        links = stored(longer.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if links.filter("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per frequent word of ``docs``: its count, its near words, and the form it is a variant of.

    ``form`` is the most frequent word one edit away if that is at least
    ``FORM_RATIO`` times as frequent, else NULL. ``root`` is where the forms end,
    the word itself if it has none. Each step multiplies the frequency, so
    forms never lead in a circle. Columns word, form, root, n, n_near, form_n.
    """
    words = stored(count_words(docs, text_column), "word-counts")
    known = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    known = stored(
        known.select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = followed(known.filter("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
