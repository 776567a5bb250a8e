"""Divide a table into shards below a byte limit by extendible hashing.

A directory maps prefixes of a hash to shards. It starts with as many prefix
bits as the total size suggests. Only the buckets that are too large are then
split on the next bit that divides them, again and again, until each fits or
holds a single row.
Rows never move between buckets that fit, so a later, larger load keeps most of
the directory.

The hash starts with 40 bits of the key; the 24 bits after them come from the
row's place in the input. Rows that share a key therefore stay together while
they fit a shard, and a key that holds a third of all rows still splits. As its
rows spread evenly, it splits at once on as many bits as its size asks for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import shuffle_partitions, stored

SHARD_BYTES = 16_000_000
KEY_BITS, ROW_BITS = 40, 24
BITS = KEY_BITS + ROW_BITS


# The first ``depth`` bits of the hash, as a whole number.
PREFIX = f"CASE WHEN depth = 0 THEN 0L ELSE shiftrightunsigned(hash, {BITS} - depth) END"


def shards(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``docs``: id, ``row`` number, ``bytes`` of UTF-8 text, ``depth`` and ``prefix`` of its shard, ``shard`` name.

    The texts of a shard have at most ``shard_bytes`` together; a single text
    beyond that has a shard of its own. NULL texts have 0 bytes, and NULL ids
    count as one key. A shard's name is its prefix in binary digits. An empty
    table has no shards. The row number is what ``monotonically_increasing_id()``
    gives the row; it tells rows with equal ids apart.
    """
    key = F.shiftleft(F.xxhash64(F.col(id_column)), ROW_BITS)
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), KEY_BITS)
    rows = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes"),
            key.bitwiseOR(place).alias("hash"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = min(BITS, max(0, math.ceil(math.log2(max(1, total) / shard_bytes))))
    rows = rows.withColumn("depth", F.lit(depth))
    # The first bit in which hashes of a bucket differ, counted from 0: the smallest and the largest differ there.
    differ = BITS - F.length(F.bin(F.col("low").bitwiseXOR(F.col("high"))))
    more = F.when(differ >= KEY_BITS, F.ceil(F.log2(F.col("held") / shard_bytes))).otherwise(1)
    sized = F.when((F.col("held") > shard_bytes) & (F.col("low") != F.col("high")), F.least(F.lit(BITS), differ + more).cast("int"))
    done = None
    while True:
        bucket = rows.withColumn("prefix", F.expr(PREFIX))
        held = bucket.groupBy("depth", "prefix").agg(F.sum("bytes").alias("held"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        sizes = stored(held.select("depth", "prefix", sized.alias("next")), "shard-sizes")
        fits = bucket.join(sizes.filter("next IS NULL").drop("next"), ["depth", "prefix"]).select("doc_id", "row", "bytes", "depth", "prefix")
        done = fits if done is None else done.unionByName(fits)
        large = sizes.filter("next IS NOT NULL")
        if large.isEmpty():
            break
        rows = stored(bucket.join(large, ["depth", "prefix"]).select("doc_id", "row", "bytes", "hash", F.col("next").alias("depth")), "shard-rows")
    digits = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    return done.select("doc_id", "row", "bytes", "depth", "prefix", digits.alias("shard"))


def write_shards(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES) -> str:
    """Write the rows of ``docs`` with all their columns, one Parquet folder per shard, and return the name of the shard column.

    ``path`` must not exist yet. The shard column is ``shard``, with underscores
    added while ``docs`` has a column of that name. Its values start with ``s``,
    so that readers don't take them for numbers.
    """
    name = "shard"
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    places = shards(docs, id_column, text_column, shard_bytes).select("row", F.concat(F.lit("s"), "shard").alias("place"))
    whole = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    placed = whole.join(places, "row").repartition(shuffle_partitions(docs), "place")
    placed.select("doc.*", F.col("place").alias(name)).write.partitionBy(name).parquet(path)
    return name
