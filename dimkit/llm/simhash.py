"""Near-duplicate documents: SimHash fingerprints joined by Golay codewords.

Two documents are linked when their 64-bit fingerprints differ in at most
three bits. The join must meet all such pairs without comparing everything:

* Of the four 16-bit quarters of a fingerprint, three errors leave at least
  one quarter intact.
* The other 48 bits are two words of the extended Golay code, and one of them
  has at most one error.
* Every 24-bit word lies within four bits of a codeword: of exactly one, or of
  six at equal distance. Two words that differ in one bit share such a nearest
  codeword.

A key is an intact quarter with a nearby codeword (28 bits), about 25 keys for
a fingerprint. Fingerprints with a common key are compared bit by bit. Within a
key, only the links that hold its groups together are passed on, never all
pairs, so thousands of near copies cost as many links as there are copies.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import shuffle_partitions, stored, text_rows
from dimkit.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Keys with more fingerprints than this are compared in blocks, each pair of blocks in a group of its own.
KEY_ROWS = 4096

# Generator polynomial of the (23, 12) Golay code.
GOLAY_POLYNOMIAL = 0b110001110101


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is the majority of the bits of its shingles' hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    else:
        digest = xxhash.xxh64_intdigest
        hashes = [digest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(shingle_words)), strict=False)]
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        raw = np.array(hashes[start : start + (1 << 16)], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(raw, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


@functools.cache
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message; per syndrome the message parts of its lightest errors and their number."""
    checks = np.zeros(4096, dtype=np.int64)
    for bit in range(12):
        word = 1 << (bit + 11)
        for shift in range(bit, -1, -1):
            if word >> (shift + 11) & 1:
                word ^= GOLAY_POLYNOMIAL << shift
        word = word << 1 | (1 + word.bit_count()) % 2  # with the parity of the whole codeword
        checks[1 << bit : 2 << bit] = checks[: 1 << bit] ^ word
    errors: dict[int, tuple[int, list[int]]] = {0: (0, [0])}
    level = {0}
    for weight in range(1, 5):
        level = {e | 1 << b for e in level for b in range(24) if not e >> b & 1}
        for e in level:
            syndrome = int(checks[e >> 12]) ^ (e & 4095)
            if errors.setdefault(syndrome, (weight, []))[0] == weight:
                errors[syndrome][1].append(e >> 12)
    table = np.zeros((4096, 6), dtype=np.int64)
    count = np.zeros(4096, dtype=np.int64)
    for syndrome, (_, messages) in errors.items():
        table[syndrome, : len(messages)] = messages
        count[syndrome] = len(messages)
    return checks, table, count


def join_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints (unsigned 64-bit), as (position of the fingerprint, key)."""
    checks, table, count = _golay()
    at, keys = [], []
    for quarter in range(4):
        turned = prints >> np.uint64(16 * quarter) | prints << np.uint64((64 - 16 * quarter) % 64) if quarter else prints
        exact = (turned & np.uint64(0xFFFF)).astype(np.int64)
        for half in range(2):
            word = (turned >> np.uint64(16 + 24 * half) & np.uint64(0xFFFFFF)).astype(np.int64)
            syndrome = checks[word >> 12] ^ (word & 4095)
            for k in range(6):
                has = np.flatnonzero(count[syndrome] > k)
                codeword = (word[has] >> 12) ^ table[syndrome[has], k]
                at.append(has)
                keys.append((quarter * 2 + half) << 28 | exact[has] << 12 | codeword)
    return np.concatenate(at), np.concatenate(keys)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, ids = batch.column("print").to_numpy(), batch.column("first_id")
        at, keys = join_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[at]), ids.take(pa.array(at))], ["key", "print", "first_id"])


def spanning_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links (positions) within ``max_bits`` that connect all that such links connect, without closing circles."""
    links, rest = [], np.arange(len(prints))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[one]) <= max_bits
            links += [(one, int(x)) for x in rest[near]]
            reached += rest[near].tolist()
            rest = rest[~near]
    return links


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come sorted by group; the last group of a batch may go on in the next."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            group = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")])
            starts = np.flatnonzero(np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(axis=0)])) if len(table) else np.array([0])
            yield from compared(table.slice(0, starts[-1]), starts)
            held = table.slice(starts[-1]).combine_chunks()
        if held is not None and len(held):
            yield from compared(held, np.array([0, len(held)]))

    def compared(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        prints, ids = table.column("print").to_numpy().view(np.uint64), table.column("first_id")
        sizes = np.diff(starts)
        two = starts[:-1][sizes == 2]
        near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        a, b = near.tolist(), (near + 1).tolist()
        for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            for one, other in spanning_links(prints[start : start + size], max_bits):
                a.append(start + one)
                b.append(start + other)
        take = lambda x: ids.take(pa.array(x, pa.int64())).combine_chunks()
        yield from pa.table({"a": take(a), "b": take(b)}).to_batches()

    return run


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    key_rows: int = KEY_ROWS,
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (64 bits as a signed long) and ``component_id``.

    The component is the smallest id reachable over links of at most
    ``max_bits`` (3 or less) differing bits. Texts without words, also NULL,
    have the fingerprint 0 and are linked like any other. Rows that repeat an
    id count as one document, and rows with a NULL id are linked to nothing.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("the keys find all pairs up to three differing bits only")
    kind = docs.schema[id_column].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            signed = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signed], ["doc_id", "print"])

    text = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = stored(text.mapInArrow(prints, f"doc_id {kind}, print long"), "fingerprints")
    # Copies share a fingerprint, so the join sees each fingerprint once, under its smallest id.
    known = rows.filter("doc_id IS NOT NULL")
    nodes = stored(known.groupBy("print").agg(F.min("doc_id").alias("first_id")), "nodes")
    keyed = stored(nodes.mapInArrow(_with_keys, f"key long, print long, first_id {kind}"), "keys")
    large = stored(keyed.groupBy("key").count().filter(F.col("count") > key_rows), "large-keys")
    blocks = F.coalesce(F.ceil(F.col("count") / key_rows), F.lit(1))
    spread = (
        keyed.join(large, "key", "left")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print", "first_id")
    )
    group = ["key", "low", "high"]
    links = (
        spread.repartition(shuffle_partitions(docs), *group).sortWithinPartitions(*group).mapInArrow(_links(max_bits), f"a {kind}, b {kind}")
    )
    # An id that is repeated with other texts ties their fingerprints together.
    repeated = stored(known.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    tied = known.join(repeated, "doc_id").join(nodes, "print").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(links.unionByName(tied))
    labelled = stored(
        nodes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
            "print", F.coalesce("component", "first_id").alias("component_id")
        ),
        "labelled",
    )
    return rows.join(labelled, "print", "left").select(
        "doc_id", F.col("print").alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id is the smallest of their component."""
    found = near_duplicates(docs, id_column, text_column, **options)
    drop = stored(found.filter("doc_id != component_id").select(F.col("doc_id").alias("__drop")).distinct(), "near-copies")
    return docs.join(drop, docs[id_column] == drop["__drop"], "left_anti")
