"""Dense, repeatable surrogate keys without a single-task window.

A global ``row_number()`` sorts every row in one task, and
``monotonically_increasing_id()`` leaves gaps. Instead the rows are
range-partitioned and sorted by a total order, frozen with a reliable
checkpoint (so the sampled range bounds cannot change between the two reads
below), numbered inside each partition, and shifted by the row counts of the
partitions before them. Only the per-partition counts, one row per partition,
travel to a single task. The key of a row is its position in the global sort
order, so it depends on the data alone, not on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.session import ensure_checkpoint_dir

_PART = "__key_part"
_POS = "__key_pos"
_OFFSET = "__key_offset"


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order: list[str | Column],
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start + 1, start + 2, ...`` in ``order``.

    ``order`` must be a total order of the rows (a unique business key), or
    rows that tie may swap keys between runs. ``start`` is the largest key
    already in use, so keys continue across loads.
    """
    base = F.lit(start) if isinstance(start, int) else start
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without a number Spark fits the ranges to the size of the data.
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranges.sortWithinPartitions(*order)
    frozen = ordered.checkpoint(eager=True)
    numbered = frozen.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)
    )
    sizes = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    # One row per partition: the broadcast side is bounded by the partition count.
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(key, (base + F.col(_OFFSET) + F.col(_POS) + 1).cast("bigint"))
        .drop(_PART, _POS, _OFFSET)
    )
