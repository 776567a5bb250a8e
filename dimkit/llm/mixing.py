"""Score texts by context mixing: how many bits a compressor would need for them.

A text is read byte by byte and bit by bit. For each bit, predictors that know
the last 1, 2, 3, 4 or 6 bytes, or the word so far, look up how often zeros and
ones followed in the training documents; one more foretells that the text
repeats itself. Their log-odds are mixed with weights that the longest known
context selects. The weights adapt along each text and start from what all
training documents taught.

The counts are a table keyed by context and next byte, which grows with the
corpus. Documents are taken in chunks. Each chunk asks once for every distinct
key in it, and the answers travel back to its texts. Keys and answers are
packed, thousands to a row.

All documents are scored with the same counts, so the probabilities of the next
byte add up to 1. Only while the weights are learned is one occurrence taken off,
as otherwise each training document would foretell itself.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import freed_shuffles, shuffle_partitions, stored, text_rows

ORDERS = (1, 2, 3, 4, 6)
INPUTS = len(ORDERS) + 2  # and the word so far, and the text's own repetition
CHUNK_BYTES = 16_000_000
PART_BYTES = 2_000_000  # of a chunk, looked at together
STEP = 32  # bytes between two changes of the weights
RATE = 0.002
LONG = (3, 4)  # the predictors, by number, whose contexts select the weights when known
SCALE = 12  # log-odds are kept as whole twelfths
END = 255  # follows each text; no UTF-8 text holds this byte
SPACES = np.isin(np.arange(256), [*b" \t\n\r\x0b\x0c", END])
LOWER = np.array([*range(65), *range(97, 123), *range(91, 256)])
ODD = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)[LOWER]
# Per difference of a foretold byte and the real one: 1 for bits foretold right, -1 for the first wrong one, then 0.
AGREES = np.array([[0 if d >> (8 - i) else -1 if d >> (7 - i) else 1 for i in range(8)] for d in range(256)], dtype=np.int8)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(29)) * np.uint64(0xFF51AFD7ED558CCD)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(n, x, dtype=np.uint64)) for x in (ODD, pow(ODD, -1, 1 << 64)))


class Part:
    """Some texts as one row of bytes, each with its end and filled up to whole steps."""

    def __init__(self, texts: list[bytes]):
        self.sizes = np.array([len(t) + 1 for t in texts])
        self.steps = (self.sizes + max(ORDERS) + STEP - 1) // STEP
        self.first = np.cumsum(self.steps) - self.steps
        filled = (t.ljust(n * STEP, b"\xff") for t, n in zip(texts, self.steps.tolist(), strict=True))
        self.bytes = np.frombuffer(b"".join(filled), dtype=np.uint8)
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.at = np.arange(len(self.owner)) + np.repeat(self.first * STEP - (np.cumsum(self.sizes) - self.sizes), self.sizes)
        n = len(self.bytes)
        up, down = _powers(1 << n.bit_length())
        sums = np.append(np.uint64(0), np.cumsum(LETTERS[self.bytes] * up[:n]))
        space = SPACES[self.bytes]
        start = np.maximum.accumulate(np.where(np.append(True, space[:-1]), np.arange(n), 0))
        self.word = _mixed((sums[:-1] - sums[start]) * down[start])  # of the letters before each byte
        # Where a word ends, and, as a token of its own, where the text does.
        worded = space[self.at] & (start[self.at] < self.at)
        self.token_owner = np.append(self.owner[worded], np.arange(len(texts)))
        self.tokens = np.append(self.word[self.at[worded]], np.full(len(texts), ODD, dtype=np.uint64))

    def keys(self) -> Iterator[np.ndarray]:
        """Per predictor the key of each byte: 56 bits for the context, 8 for the byte itself."""
        byte = self.bytes[self.at].astype(np.uint64)
        padded = np.append(np.full(max(ORDERS), END, dtype=np.uint8), self.bytes).astype(np.uint64)
        history = np.zeros(len(self.at), dtype=np.uint64)
        for back in range(1, max(ORDERS) + 1):
            history |= padded[self.at + (max(ORDERS) - back)] << np.uint64(8 * (back - 1))
            if back in ORDERS:
                yield _mixed(history + np.uint64(back << 56)) & np.uint64(~255 & (1 << 64) - 1) | byte
        yield self.word[self.at] & np.uint64(~255 & (1 << 64) - 1) | byte

    def repetition(self, six: np.ndarray) -> np.ndarray:
        """Log-odds of the bits of each byte by what followed the same six bytes (by their keys) earlier in the text."""
        n = np.arange(len(six), dtype=np.uint64)
        six = _mixed((six >> np.uint64(8)) + self.owner.astype(np.uint64) * np.uint64(ODD))
        order = np.sort(six >> np.uint64(32) << np.uint64(32) | n)
        same = order[1:] >> np.uint64(32) == order[:-1] >> np.uint64(32)
        place, before = ((order[x] & np.uint64(0xFFFFFFFF)).astype(np.int64)[same] for x in (slice(1, None), slice(None, -1)))
        byte = self.bytes[self.at]
        right = np.zeros(len(six), dtype=bool)
        right[place] = byte[place] == byte[before]
        wrong = np.maximum.accumulate(np.where(right, -1, np.arange(len(six))))
        run = place - 1 - np.append(-1, wrong)[place]
        out = np.zeros((len(six), 8), dtype=np.int8)
        strength = np.minimum(SCALE * (1 + np.log2(1 + np.maximum(run, 0))), 100).astype(np.int8)
        out[place] = AGREES[byte[place] ^ byte[before]] * strength[:, None]
        return out


def parts(texts: list[bytes]) -> Iterator[tuple[int, Part]]:
    """The texts in parts of about ``PART_BYTES``, with the number of the first text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= PART_BYTES or i == len(texts) - 1:
            yield start, Part(texts[start : i + 1])
            start, size = i + 1, 0


def added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.array([], dtype=np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def log_odds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For sorted keys the log-odds of each of the byte's bits."""
    sums = np.append(0, np.cumsum(counts))
    out = np.empty((len(keys), 8), dtype=np.int8)
    right = counts
    for bit in range(7, -1, -1):
        node = keys >> np.uint64(8 - bit)
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        size = np.diff(np.append(first, len(keys)))
        both = np.repeat(sums[first + size] - sums[first], size)
        out[:, bit] = np.clip(np.rint(SCALE * np.log((right + 0.2) / (both - right + 0.2))), -127, 127)
        right = both
    return out


def without_own(odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The log-odds with one occurrence of each key's own byte left out.

    The counts behind the odds follow from the last bit to the first: exactly
    while they are small, which is where one occurrence matters.
    """
    out = np.empty_like(odds)
    right = counts.astype(np.float64)
    for bit in range(7, -1, -1):
        wrong = np.maximum(np.rint((right + 0.2) * np.exp(-odds[:, bit] / SCALE) - 0.2), 0)
        out[:, bit] = np.clip(np.rint(SCALE * np.log((np.maximum(right - 1, 0) + 0.2) / (wrong + 0.2))), -127, 127)
        right += wrong
    return out


class Answers:
    """A table of distinct keys with an answer each."""

    def __init__(self, keys: np.ndarray, answers: np.ndarray):
        spread = keys * np.uint64(ODD)
        order = np.argsort(spread)
        self.spread, self.answers = np.append(spread[order], np.uint64(0)), answers[order]
        self.shift = np.uint64(63 - len(keys).bit_length())
        slots = np.bincount((self.spread[:-1] >> self.shift).astype(np.int64), minlength=1 << (64 - int(self.shift)))
        self.first = np.cumsum(slots) - slots

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        spread = keys * np.uint64(ODD)
        at = self.first[(spread >> self.shift).view(np.int64)]
        left = np.flatnonzero(self.spread[at] != spread)
        while len(left):
            at[left] += 1
            if at[left].max() >= len(self.answers):
                raise RuntimeError("the documents changed between two reads")
            left = left[self.spread[at[left]] != spread[left]]
        return self.answers[at]


def mixer_inputs(part: Part, answers: Answers) -> np.ndarray:
    """What each predictor says of each bit of the part; nothing of the filling."""
    inputs = np.zeros((len(part.bytes), 8, INPUTS), dtype=np.int8)
    for i, keys in enumerate(part.keys()):
        inputs[part.at, :, i] = answers(keys)
        if i == len(ORDERS) - 1:
            inputs[part.at, :, -1] = part.repetition(keys)
    return inputs


def first_weights() -> np.ndarray:
    return np.full((INPUTS, len(LONG) + 1), 0.3 / SCALE, dtype=np.float32)


def mix(part: Part, inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits that each text needs, and the weights after it. ``inputs``: byte x bit x predictor, in twelfths."""
    gate = np.zeros(len(inputs), dtype=np.int8)
    for i, known in enumerate(LONG, 1):
        gate[inputs[:, 0, known] != 0] = i
    table, gates = inputs.reshape(-1, STEP * 8, INPUTS), gate.reshape(-1, STEP)
    order = np.argsort(-part.steps, kind="stable")
    first, steps = part.first[order], part.steps[order]
    held = np.repeat(weights[None], len(order), axis=0)
    bits = np.zeros(len(order))
    sets = np.eye(weights.shape[1], dtype=np.float32)
    going = np.searchsorted(-steps, -np.arange(steps[0]))  # texts that go on at each step
    for step, n in enumerate(going.tolist()):
        x = table[first[:n] + step].astype(np.float32)
        chosen = np.repeat(sets[gates[first[:n] + step]], 8, axis=1)
        odds = np.exp(-np.clip(np.einsum("tbg,tbg->tb", x @ held[:n], chosen), -14, 14))  # against the real bit
        bits[:n] += np.log(1 + odds).sum(axis=1)
        held[:n] += RATE / SCALE**2 * (x.transpose(0, 2, 1) @ (chosen * (odds / (1 + odds))[..., None]))
    back = np.argsort(order)
    return bits[back] / math.log(2) - (part.steps * STEP - part.sizes) * 8, held[back]  # a bit of the filling counts 1


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, all first bytes before all second ones, which compresses well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), dtype=np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _numbers(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), dtype=np.int64)


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[list[dict]]:
    """The rows of each value of ``column``, by which they come sorted."""
    rows = []
    for batch in text_rows(batches, 64):
        for row in batch.to_pylist():
            if rows and rows[0][column] != row[column]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


PIECE = "bucket int, chunk long, token boolean, n int, keys binary, counts binary"
ANSWER = "chunk long, token boolean, n int, keys binary, counts binary, odds binary, distinct long, total long"


def _asked(buckets: int) -> Callable:
    """The distinct keys and tokens of each chunk with their counts, cut into buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, "chunk"):
            found = {False: [], True: []}
            for learn in (False, True):
                for _, part in parts([r["text"] for r in rows if r["learn"] == learn]):
                    for token, keys in [(True, part.tokens), *((False, k) for k in part.keys())]:
                        keys, counts = np.unique(keys, return_counts=True)
                        found[token].append((keys, counts * learn))
            for token, pairs in found.items():
                keys, counts = added(*(np.concatenate(c) for c in zip(*pairs, strict=True)))
                # Keys of one context differ in the last byte only and share a bucket.
                edges = np.searchsorted(keys >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64) * np.uint64((1 << 32) // buckets + 1))
                out = [
                    (b, rows[0]["chunk"], token, int(hi - lo), _packed(keys[lo:hi]), pa.compress(counts[lo:hi].tobytes(), "zstd", asbytes=True))
                    for b, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True))
                    if hi > lo
                ]
                names = ["bucket", "chunk", "token", "n", "keys", "counts"]
                kinds = [pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return run


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each bucket and answers every chunk that asked."""
    for group in _groups(batches, "bucket"):
        for token in (False, True):
            rows = [r for r in group if r["token"] == token]
            if not rows:
                continue
            asked = [_unpacked(r["keys"], r["n"]) for r in rows]
            keys, n = added(np.concatenate(asked), np.concatenate([_numbers(r["counts"], r["n"]) for r in rows]))
            odds = None if token else log_odds(keys, n)
            sums = (int((n > 0).sum()), int(n.sum())) if token else (0, 0)
            for row, own in zip(rows, asked, strict=True):
                at = np.searchsorted(keys, own)
                answers = [None if x is None else pa.compress(x[at].tobytes(), "zstd", asbytes=True) for x in (n, odds)]
                out = [row["chunk"], token, row["n"], row["keys"], *answers, *sums]
                sums = (0, 0)
                kinds = [pa.int64(), pa.bool_(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
                names = ["chunk", "token", "n", "keys", "counts", "odds", "distinct", "total"]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(out, kinds, strict=True)], names)


def _with_answers(rows: list[dict], learning: bool) -> Iterator[tuple[int, Part, np.ndarray, np.ndarray]]:
    """The parts of a chunk, with the inputs of the mixer and how often each token was learned."""
    found = {}
    for token in (False, True):
        own = [r for r in rows if r["keys"] is not None and r["token"] == token]
        keys = np.concatenate([_unpacked(r["keys"], r["n"]) for r in own])
        answers = np.concatenate([_numbers(r["counts"], r["n"]) for r in own])
        if not token:
            odds = np.concatenate([np.frombuffer(pa.decompress(r["odds"], 8 * r["n"], "zstd", asbytes=True), dtype=np.int8) for r in own]).reshape(-1, 8)
            answers = without_own(odds, answers) if learning else odds
        found[token] = Answers(keys, answers)
    for start, part in parts([r["text"] for r in rows if r["keys"] is None]):
        yield start, part, mixer_inputs(part, found[False]), found[True](part.tokens)


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights after all texts of a task: each part starts from the mean of what the texts before it taught."""
    weights, size = first_weights(), 0
    for rows in _groups(batches, "chunk"):
        for _, part, inputs, _ in _with_answers(rows, learning=True):
            weights = np.average(mix(part, inputs, weights)[1], axis=0, weights=part.sizes).astype(np.float32)
            size += int(part.sizes.sum())
    if size:
        yield pa.RecordBatch.from_arrays([pa.array([size], pa.int64()), pa.array([weights.tobytes()])], ["size", "weights"])


def score_texts(docs: DataFrame, learn: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, token counts, ``base_score``, ``score``, ``bits`` and ``bits_per_byte``.

    The condition ``learn`` picks the rows to learn from. ``bits`` is what the
    mixed model needs for the whole text and its end, ``bits_per_byte`` shares
    them among these bytes, and ``score`` is the same as a log10 probability.
    ``base_score`` is the log10 probability of the tokens (words with A-Z in
    lower case, and one end) under their smoothed frequencies; ``train_tokens``
    is the number of tokens learned from. NULL and empty texts consist of the
    end alone.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    sc = docs.sparkSession.sparkContext
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))).first()
    buckets = max(shuffle_partitions(docs), math.ceil(size / CHUNK_BYTES))
    chunk_rows = max(1, int(rows * CHUNK_BYTES / max(1, size)))
    row = F.monotonically_increasing_id()
    # The rows of a chunk follow each other in one partition.
    place = F.shiftright(row, 33) * F.lit(1 << 28) + F.floor(row.bitwiseAND(F.lit((1 << 33) - 1)) / chunk_rows)
    source = docs.select(place.alias("chunk"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"), F.col(id_column).alias("doc_id"), text.alias("text"))
    pieces = source.select("chunk", "learn", "text").mapInArrow(_asked(buckets), PIECE)
    by_bucket = pieces.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    answers = stored(by_bucket.mapInArrow(_answered, ANSWER), "context-counts")
    distinct, total = answers.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    both = source.unionByName(answers.drop("distinct", "total"), allowMissingColumns=True)
    chunks = lambda rows: rows.repartition(buckets, "chunk").sortWithinPartitions("chunk")
    with freed_shuffles(docs.sparkSession):
        taught = chunks(both.filter("learn IS NOT FALSE")).mapInArrow(_learned, "size long, weights binary").collect()
    weights = first_weights()
    if taught:
        found = [np.frombuffer(r["weights"], dtype=np.float32).reshape(weights.shape) for r in taught]
        weights = np.average(found, axis=0, weights=[r["size"] for r in taught]).astype(np.float32)
    start = sc.broadcast(weights)
    id_type = docs.select(id_column).limit(0).toArrow().schema.field(0).type
    every = math.log10(total + 0.1 * (distinct + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, "chunk"):
            ids = [r["doc_id"] for r in rows if r["keys"] is None]
            for at, part, inputs, n in _with_answers(rows, learning=False):
                texts = len(part.sizes)
                bits = mix(part, inputs, start.value)[0]
                sums = lambda values, part=part, texts=texts: np.bincount(part.token_owner, values, minlength=texts)
                tokens = np.bincount(part.token_owner, minlength=texts)
                columns = [tokens, sums(n > 0).astype(np.int64), np.full(texts, total), sums(np.log10(n + 0.1) - every), -bits * math.log10(2), bits, bits / part.sizes]
                names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits", "bits_per_byte"]
                yield pa.RecordBatch.from_arrays([pa.array(ids[at : at + texts], id_type), *map(pa.array, columns)], names)

    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits double, bits_per_byte double"
    return chunks(both).mapInArrow(scored, schema)
