"""Exact duplicate documents by naming blocks.

Every text is cut into blocks of a fixed number of characters. Sorting all
blocks gives equal blocks one integer name. Adjacent names are then paired and
the pairs are sorted and named in the same way, until each document is down to
one name. Two documents have the same name exactly when their texts are equal:
names come from comparing the blocks themselves, so hash collisions play no part.

The sort key ends with the row and the position, so the copies of a very
frequent block spread over as many range partitions as they need; a name that
runs on from one partition into the next is recognised by the partitions'
first and last keys. Only those, two rows per partition, meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.llm.common import shuffle_partitions, stored

BLOCK_CHARS = 1024


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal keys in a sorted partition; its first and last key follow as rows without ``row``."""
    part, run, first, last = TaskContext.get().partitionId(), -1, None, None
    names = ["row", "doc_id", "n", "pos", "digest", "part", "run", "edge"]
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key")
        new = np.ones(len(key), dtype=bool)
        new[1:] = pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
        new[0] = first is None or key[0].as_py() != last
        runs = run + np.cumsum(new)
        run, last = int(runs[-1]), key[-1].as_py()
        first = key[0].as_py() if first is None else first
        same = [batch.column(c) for c in names[:5]]
        yield pa.RecordBatch.from_arrays(
            [*same, pa.array(np.full(len(key), part)), pa.array(runs), pa.nulls(len(key), pa.string())], names
        )
    if first is not None:
        empty = [pa.nulls(2, t) for t in (pa.int64(), batch.column("doc_id").type, pa.int64(), pa.int64(), pa.string())]
        yield pa.RecordBatch.from_arrays([*empty, pa.array([part] * 2), pa.array([0, run]), pa.array([first, last])], names)


def _name(items: DataFrame, start: int) -> tuple[DataFrame, int]:
    """Replace ``key`` by an integer ``name`` above ``start``: equal keys share it. Also return the last name."""
    order = ["key", "row", "pos"]
    kind = items.schema["doc_id"].dataType.simpleString()
    runs = stored(
        items.repartitionByRange(shuffle_partitions(items), *order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            _number_runs,
            f"row long, doc_id {kind}, n long, pos long, digest string, part long, run long, edge string",
        ),
        "runs",
    )
    by_part = Window.orderBy("part")
    parts = (
        runs.filter("row IS NULL")
        .groupBy("part")
        .agg(F.max("run").alias("last_run"), F.min_by("edge", "run").alias("first"), F.max_by("edge", "run").alias("last"))
        .withColumn("goes_on", F.coalesce(F.col("first") == F.lag("last").over(by_part), F.lit(False)).cast("long"))
        .withColumn("upto", F.sum(F.col("last_run") + 1 - F.col("goes_on")).over(by_part))
        .select("part", (start + F.col("upto") - F.col("last_run")).alias("base"), "upto")
    )
    parts = stored(parts, "run-offsets")
    last = start + (parts.agg(F.max("upto")).first()[0] or 0)
    # One row per partition: the broadcast side is bounded by the partition count.
    named = runs.filter("row IS NOT NULL").join(F.broadcast(parts), "part")
    return named.select("row", "doc_id", "n", "pos", "digest", (F.col("base") + F.col("run")).alias("name")), last


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree after :func:`normalised`. Of each group the
    row with the smallest id stays; of rows that repeat this id, one stays. A
    NULL id is the smallest. NULL texts and empty texts form one group. An
    empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    text = docs.select(F.col(id_column).alias("doc_id"), normalised(text_column).alias("text"))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    rows = text.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("text", 256).alias("digest"),
        F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks).alias("blocks"),
    )
    items = rows.select("row", "doc_id", "digest", F.size("blocks").cast("long").alias("n"), F.posexplode("blocks").alias("pos", "key"))
    items = items.select(
        "row", "doc_id", "n", F.col("pos").cast("long").alias("pos"), F.when(F.col("pos") == 0, F.col("digest")).alias("digest"), "key"
    )
    done, last = [], 0
    while True:
        named, last = _name(items, last)
        done.append(named.filter("n = 1").select("row", "doc_id", "digest", "name"))
        pairs = named.filter("n > 1")
        if pairs.isEmpty():
            break
        side = F.col("pos") % 2
        items = (
            pairs.groupBy("row", "doc_id", F.ceil(F.col("n") / 2).alias("n"), F.floor(F.col("pos") / 2).alias("pos"))
            .agg(
                F.max("digest").alias("digest"),
                F.max(F.when(side == 0, F.col("name"))).alias("left"),
                F.max(F.when(side == 1, F.col("name"))).alias("right"),
            )
            .select("row", "doc_id", "n", "pos", "digest", F.concat_ws(" ", "left", "right").alias("key"))
        )
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    groups = named.groupBy("name").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("size"))
    groups = stored(groups.filter("size > 1").select("name", "size", "first.*").toDF("name", "size", "keep_id", "keep_row"), "copies")
    alone = F.col("size").isNull()
    return named.join(groups, "name", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`exact_duplicates` keeps."""
    found = stored(exact_duplicates(docs, id_column, text_column), "duplicates")
    ids = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept"))
    aside = stored(ids.filter("rows > 1 OR NOT kept").select(F.col("doc_id").alias("__id"), "rows"), "set-aside")
    single = docs.join(aside, docs[id_column].eqNullSafe(aside["__id"]), "left_anti")
    repeated = aside.filter("rows > 1")
    if repeated.isEmpty():
        return single
    # Rows that share an id are told apart by their texts, and those that agree in both by nothing.
    again = docs.join(repeated, docs[id_column].eqNullSafe(repeated["__id"]), "left_semi")
    again = again.withColumn("__digest", F.sha2(normalised(text_column), 256))
    keep = found.filter("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__text"))
    kept = again.join(keep, again[id_column].eqNullSafe(keep["__id"]) & (again["__digest"] == keep["__text"]), "left_semi")
    return single.unionByName(kept.dropDuplicates([id_column, "__digest"]).drop("__digest"))
