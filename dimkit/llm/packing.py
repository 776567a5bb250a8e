"""Pack tokenised documents into training sequences of equal cost.

The time of a training step follows the attention cost of its sequences: a
part linear in a document's tokens and a part quadratic in them. Documents are
taken longest first, and each goes to the sequence with the lowest cost so far
among those with enough room. A document that fits nowhere is cut and its rest
placed the same way, so a group of sequences leaves less than one sequence of
padding in all.

Each task tokenises and packs its own documents in groups of a bounded number
of tokens: nothing is shuffled, and a lost task repeats alone with the same
result.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import CACHED_LENGTH, text_rows

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 4_000_000
END_ID = 1
# Cost of a document of n tokens: n + n * n * QUADRATIC. At 4,096 tokens both parts weigh the same.
QUADRATIC = 1 / 4096
CACHED_WORDS = 400_000

# How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = (
    "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file, read once in each Python worker; its ids are in merge order.

    Where a text holds the string of a special token, it has that token's id.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class _Words(dict):
    """Token ids, as little-endian bytes, of words after one space; filled when a word is first seen."""

    def __init__(self, encode, before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if self.before and not word or word[:1].isspace() or word[-1:].isspace():
            raise KeyError(word)  # white space in a row is split as a whole, so the text can't be cut here
        ids = self.encode(self.before + word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Token ids of whole texts, each repeated word being tokenised once."""

    def __init__(self, path: str):
        bpe = byte_bpe(path)
        self.whole = lambda text: np.array(bpe.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        self.first, self.next = _Words(self.whole, ""), _Words(self.whole, " ")

    def __call__(self, text: str | None) -> bytes:
        first, *rest = (text or "").split(" ")
        try:
            return self.first[first] + b"".join(map(self.next.__getitem__, rest))
        except KeyError:
            return self.whole(text)


def pack(tokens: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of the documents once."""
    pieces, rests, full = [], [], 0
    for doc, n in enumerate(tokens):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, full, 0))
            full += 1
        if n % capacity:
            rests.append((n % capacity, doc, n - n % capacity))
    rests.sort(key=lambda r: (-r[0], r[1]))
    sequences = -(-sum(r[0] for r in rests) // capacity)
    room, cost = np.full(sequences, capacity), np.zeros(sequences)
    for length, doc, start in rests:
        while length:
            fits = room >= length
            if not fits.any():
                fits = room > 0
            best = int(np.where(fits, cost, np.inf).argmin())
            part = min(length, int(room[best]))
            pieces.append((doc, start, part, full + best, capacity - int(room[best])))
            room[best] -= part
            cost[best] += part + part * part * QUADRATIC
            start, length = start + part, length - part
    return pieces


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """The pieces of all documents: where each lies in its document and in its sequence, with its token ids.

    Every document ends with the id 1; a NULL or empty text is this id alone.
    Rows that repeat an id are packed as documents of their own.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def write(ids: list, texts: list[bytes], group: int, kind: pa.DataType) -> tuple[pa.RecordBatch, int]:
        pieces = pack([len(t) // 4 for t in texts], capacity)
        part = [texts[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
        doc, start, length, sequence, offset = zip(*pieces, strict=True)
        columns = [
            pa.array([ids[d] for d in doc], kind),
            pa.array(start, pa.int64()),
            pa.array(length, pa.int64()),
            pa.array([zlib.crc32(p) for p in part], pa.int64()),
            pa.array([len(texts[d]) // 4 for d in doc], pa.int64()),
            pa.array([group + s for s in sequence], pa.int64()),
            pa.array(offset, pa.int64()),
            pa.array(part, pa.binary()),
        ]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays(columns, names), group + max(sequence) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The encoder remembers words. It ends with the task, as workers live on and serve other operators.
        encode, end = TextEncoder(tokenizer_path), END_ID.to_bytes(4, "little")
        next_id, ids, texts, size = TaskContext.get().partitionId() << 40, [], [], 0
        kind = None
        for batch in text_rows(batches):
            kind = batch.column("doc_id").type
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids.append(doc)
                texts.append(encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= group_tokens:
                    out, next_id = write(ids, texts, next_id, kind)
                    yield out
                    ids, texts, size = [], [], 0
        if ids:
            yield write(ids, texts, next_id, kind)[0]

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA.format(kind))
