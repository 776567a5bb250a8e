"""Table changes and lookups expressed as DataFrame rewrites.

Parquet tables cannot be changed in place, so ``UPDATE`` and ``DELETE`` become
a projection or a filter that yields the new table, which the caller writes to
a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default value in the named columns."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE cond``: rows where ``cond`` is NULL stay as they are."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(
        *[
            F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE ... WHERE cond``: rows where ``cond`` is NULL are kept."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows shaped like ``schema``: listed columns cast, unlisted target columns NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_rows(df: DataFrame, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """``INSERT ... SELECT`` by column name into the Parquet table at ``path``."""
    writer = conform(df, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def insert_values(spark, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """``INSERT ... VALUES``: literal rows as a DataFrame of the given schema."""
    return spark.createDataFrame(list(rows), schema)


def unique_per_key(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """The rows of ``df``, failing the query when a key has two or more rows.

    A plain left join would repeat the probe rows for such a key; a scalar
    lookup must fail instead.
    """
    counted = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.first(c).alias(c) for c in df.columns if c not in keys]
    )
    # A filter predicate, so the optimizer cannot prune the check away.
    guard = F.when(F.col("__rows") > 1, F.raise_error(F.lit(f"{what}: a key matches more than one row"))).otherwise(
        F.lit(True)
    )
    return counted.filter(guard).drop("__rows")


def scalar_lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Correlated scalar lookup: the dimension's ``value`` for each row, NULL without a match.

    The dimension is reduced to one row per key first, and a key with two
    rows fails the query, so no probe row is dropped or repeated.
    """
    side = unique_per_key(dim.select(*on, value), on, f"lookup of {value}")
    if alias:
        side = side.withColumnRenamed(value, alias)
    return df.join(side, list(on), "left")


def update_from_join(
    target: DataFrame, source: DataFrame, on: Sequence[str], assignments: Mapping[str, str]
) -> DataFrame:
    """``UPDATE t SET t.a = s.b FROM t JOIN s``: matched rows change, the row count never does.

    ``assignments`` maps a target column to a source column. The source must
    hold one row per key; two conflicting rows fail the query.
    """
    renamed = {src: f"__src_{src}" for src in assignments.values()}
    side = unique_per_key(source.select(*on, *assignments.values()), on, "update from join")
    side = side.select(*on, *[F.col(s).alias(renamed[s]) for s in assignments.values()]).withColumn("__matched", F.lit(True))
    joined = target.join(side, list(on), "left")
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(
                F.when(F.col("__matched"), F.col(renamed[assignments[c]]))
                .otherwise(F.col(c))
                .cast(target.schema[c].dataType)
                .alias(c)
            )
        else:
            out.append(F.col(c))
    return joined.select(*out)


def filter_by_scalar(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Compare a column with a scalar; a NULL scalar (empty one-row table) keeps no row."""
    if value is None:
        return df.limit(0)
    c = F.col(column)
    lit = F.lit(value)
    cond = {">": c > lit, ">=": c >= lit, "<": c < lit, "<=": c <= lit, "=": c == lit, "!=": c != lit}[op]
    return df.filter(cond)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, optionally numbered 1..k.

    ``orderBy().limit()`` plans as a top-k merge: every partition keeps its
    own best ``k`` rows and only those are merged.
    """
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    # The window runs over the k rows that remain.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def except_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """``(a EXCEPT b) EXCEPT c``: distinct rows of ``a`` found in none of the others, NULL equal to NULL."""
    out = first
    for other in others:
        out = out.subtract(other)
    return out
