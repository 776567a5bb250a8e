r"""Turn conversations into token sequences for training a chat model.

A turn becomes ``<|im_start|>role\ntext<|im_end|>\n``. The two control strings
are single ids after the tokenizer's own, put between segments that are encoded
separately, so no text can ever produce them. Where a text holds a control
string, a backslash goes after its ``<`` (after ``<`` and any backslashes that
stand there already), which makes the decoded sequence readable without doubt
and can be undone.

The loss mask covers what the model should learn to write: the texts of the
trained roles. It is the running sum of +1 at the start and -1 at the end of
each such text.

Whole conversations meet in one task, in the order of their turns. Very long
ones are divided over tasks by turn instead.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import shuffle_partitions, stored, text_rows
from dimkit.llm.packing import TextEncoder, byte_bpe

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLES = ("assistant",)
LONG_CONVERSATION = 50_000_000  # characters; from here on a conversation is divided over tasks
PIECE_TOKENS = 1 << 18  # a longer conversation continues in a further row
SLICE = 1 << 20  # characters encoded at a time


class ChatFormat:
    """The chat template over one vocabulary file."""

    def __init__(self, path: str):
        self.bpe, self.encode = byte_bpe(path), TextEncoder(path)
        self.start, self.end = self.bpe.n_vocab, self.bpe.n_vocab + 1
        names = "|".join(re.escape(s[1:]) for s in (START, END, *sorted(self.bpe.special_tokens_set)))
        self.plain, self.marked = re.compile(rf"<(\\*)({names})"), re.compile(rf"<\\(\\*)({names})")
        self.line = self.ids("\n")

    def ids(self, text: str) -> np.ndarray:
        parts = [self.encode(text[at : at + SLICE]) for at in range(0, len(text), SLICE)]
        return np.frombuffer(b"".join(parts), dtype="<u4").astype(np.int32)

    def escape(self, text: str) -> str:
        return self.plain.sub(r"<\\\1\2", text)

    def unescape(self, text: str) -> str:
        return self.marked.sub(r"<\1\2", text)

    def turn(self, role: str, text: str) -> tuple[list[np.ndarray], int, int]:
        """The segments of a turn, and where in it the text begins and ends."""
        name = role.replace("\\", "\\\\").replace("\n", "\\n")  # the role ends at the line's end
        head, body = self.ids(self.escape(name) + "\n"), self.ids(self.escape(text))
        begin = 1 + len(head)
        return [np.array([self.start], np.int32), head, body, np.array([self.end], np.int32), self.line], begin, begin + len(body)

    def decode(self, ids: np.ndarray) -> str:
        return self.bpe.decode_bytes(ids.tolist()).decode()

    def read(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[tuple[str, str, str, int]]:
        """Role, text, text under the loss mask and length in characters of each turn of a token sequence."""
        for start, end in zip(np.flatnonzero(ids == self.start), np.flatnonzero(ids == self.end), strict=True):
            inside = self.decode(ids[start + 1 : end])
            name, text = inside.split("\n", 1)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(name))
            learned = ids[start:end][mask[start:end]]
            yield role, self.unescape(text), self.unescape(self.decode(learned)), len(START + inside + END + "\n")


@functools.lru_cache(maxsize=2)
def chat_format(path: str) -> ChatFormat:
    """The format of a vocabulary file, made once in each Python worker."""
    return ChatFormat(path)


def _assembled(turns: DataFrame, path: str, roles: tuple[str, ...], divided: bool) -> DataFrame:
    """Token rows from turns that lie in order within their partitions."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = chat_format(path)
        # Partitions of a divided conversation are in the order of its turns.
        first = TaskContext.get().partitionId() << 32 if divided else 0
        conversation, piece, segments, edges, length = None, first, [], [], 0

        def row(kind: pa.DataType) -> pa.RecordBatch:
            change = np.zeros(length + 1, dtype=np.int8)
            np.add.at(change, [begin for begin, _ in edges], 1)
            np.add.at(change, [end for _, end in edges], -1)
            mask = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
            columns = [pa.array([conversation], kind), pa.array([piece]), pa.array([np.concatenate(segments)]), pa.array([mask])]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "piece", "ids", "loss_mask"])

        for batch in batches:
            for part in text_rows([batch]):
                for key, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                    if segments and (key != conversation or length >= PIECE_TOKENS):
                        yield row(batch.schema.field("conv_id").type)
                        piece = piece + 1 if key == conversation else first
                        segments, edges, length = [], [], 0
                    conversation = key
                    added, begin, end = layout.turn(role or "", text or "")
                    if role in roles:
                        edges.append((length + begin, length + end))
                    segments += added
                    length += sum(map(len, added))
        if segments:
            yield row(batch.schema.field("conv_id").type)

    return turns.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, piece long, ids array<int>, loss_mask array<boolean>")


def formatted_parts(
    conversations: DataFrame, tokenizer: str, roles: tuple[str, ...] = TRAINED_ROLES, long: int = LONG_CONVERSATION
) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`format_conversations`: of usual conversations, each within one partition, and of very long ones."""
    turns = conversations.filter("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)))
    longest = stored(turns.groupBy("conv_id").agg(size.alias("size")).filter(F.col("size") >= long).select("conv_id"), "long-conversations")
    order: list[str | Column] = ["conv_id", "turn", "role", "text"]
    usual = turns.join(longest, "conv_id", "left_anti").repartition("conv_id").sortWithinPartitions(*order)
    rest = turns.join(longest, "conv_id", "left_semi")
    rest = rest.repartitionByRange(shuffle_partitions(turns), *order[:3]).sortWithinPartitions(*order)
    return _assembled(usual, tokenizer, roles, False), _assembled(rest, tokenizer, roles, True)


def format_conversations(conversations: DataFrame, tokenizer: str, roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """Token ids and loss mask of each conversation (columns conv_id, turn, role, text).

    A conversation is one row; from ``PIECE_TOKENS`` on it continues in further
    rows with a larger ``piece``. Turns are taken in the order of ``turn``, NULL
    first, and of equal ones by role and text; repeated rows stay repeated. NULL
    as role or text is empty. Rows without a ``conv_id`` belong to no
    conversation and are left out.
    """
    usual, long = formatted_parts(conversations, tokenizer, roles)
    return usual.unionByName(long)


def conversation_digests(pieces: DataFrame, tokenizer: str) -> DataFrame:
    """What token rows say when read back: one row per conversation.

    ``pieces`` must hold each conversation in one partition, in order. Hashes are
    fed turn by turn, so a long conversation needs no memory.
    """
    kind = pieces.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = chat_format(tokenizer)
        rows, conversation, counts = [], None, None
        for batch in batches:
            for key, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "ids", "loss_mask")), strict=True):
                if counts is None or key != conversation:
                    conversation, counts = key, [0, 0, 0]
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    rows.append((key.as_py(), counts, turns, loss))
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                for role, text, learned, length in layout.read(ids, mask):
                    turns.update(f"{role}\n{text}\n".encode())
                    loss.update(learned.encode())
                    counts[:] = counts[0] + 1, counts[1] + len(learned), counts[2] + length
            done, rows = rows[:-1], rows[-1:]
            yield _digest_rows(done, names, batch.schema.field("conv_id").type)
        if rows:
            yield _digest_rows(rows, names, batch.schema.field("conv_id").type)

    types = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return pieces.select("conv_id", "ids", "loss_mask").mapInArrow(run, types)


def _digest_rows(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    found = [(key, n, turns.hexdigest(), chars, loss.hexdigest(), length) for key, (n, chars, length), turns, loss in rows]
    columns = [[r[i] for r in found] for i in range(len(names))]
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
