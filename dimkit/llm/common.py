"""Helpers shared by the corpus operators."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.session import scratch_path

CACHED_LENGTH = 60  # what workers remember of words is for shorter ones; longer ones hardly ever repeat


@contextlib.contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs run within this free their shuffle files when they end, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, survives lost executors,
    and gives later joins sides that Spark can measure, broadcast or split.
    """
    path = scratch_path(df.sparkSession, purpose)
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fold(id_column: str, folds: int) -> Column:
    """A repeatable fold number of a row: CRC-32 of its id as text, modulo ``folds``.

    A NULL id belongs to fold 0.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))


def hash_sample(df: DataFrame, id_column: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of their id (all, if there are fewer)."""
    share = min(1.0, rows / max(1, df.count()))
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)


def text_rows(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``size`` rows, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)
