"""Data-quality checks that run between the load steps.

Every check is one aggregation over the frame being loaded, with partial
(map-side) aggregation, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)


def count_and_sum(df: DataFrame, cond: Column | None = None, *cols: str) -> DataFrame:
    """One row: the row count and the sum of each named column, over rows meeting ``cond``."""
    rows = df if cond is None else df.filter(cond)
    return rows.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(f"sum_{c}") for c in cols])


def null_profile(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column in one pass: ``(table_name, column_name, null_count, row_count)``.

    An empty or blank string is a value, not NULL.
    """
    cols = list(cols or df.columns)
    counted = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(cols))
    return counted.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(cols)}, {pairs}) AS (column_name, null_count)",
        "__rows AS row_count",
    ).select("table_name", "column_name", F.col("null_count").cast("bigint"), F.col("row_count").cast("bigint"))


def surplus_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Total rows, distinct combinations of ``cols`` (NULL as a value) and the surplus."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.sum("__n").cast("bigint").alias("total_rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    ).select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        "distinct_rows",
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("surplus_rows"),
    )


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_name: str = "line_count") -> DataFrame:
    """``GROUP BY keys HAVING COUNT(*) > 1``: the key values that break a candidate grain."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
        .withColumn(count_name, F.col(count_name).cast("bigint"))
    )


def value_frequencies(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Distribution of values per column: ``(table_name, column_name, value, frequency)``.

    The columns are unpivoted into one (column, value) stream and counted in
    one aggregation; NULL forms its own group and booleans read 'true'/'false'.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("frequency"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "frequency")
    )


def _sketch_input(df: DataFrame, name: str) -> Column:
    """The column in a type the HLL sketch accepts (int, bigint, string, binary)."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, (IntegerType, LongType, StringType, BinaryType)):
        return F.col(name)
    if isinstance(data_type, (ShortType, ByteType)):
        return F.col(name).cast("int")
    return F.col(name).cast("string")


def distinct_count_profile(df: DataFrame, table_name: str, exact_below: int = 100, lg_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL values per column, exact for small counts.

    One pass builds an HLL sketch per column (relative error about
    ``1.04 / sqrt(2 ** lg_k)``, 0.4% for the default) with a map-side merge of
    sketches. Columns whose estimate could be under ``exact_below`` get an
    exact count in a second pass over those columns only; their values are
    few, so that aggregation stays small after the map-side combine.
    """
    cols = df.columns
    est = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k)).alias(c) for c in cols]
    ).first()
    margin = int(exact_below * 1.1) + 1
    small = [c for c in cols if (est[c] or 0) <= margin]
    exact: dict[str, int] = {}
    if small:
        row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    spark = df.sparkSession
    rows = [(table_name, c, int(exact.get(c, est[c] or 0))) for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, approx_distinct bigint")


def check_constraints(
    df: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    max_len: Mapping[str, int] | None = None,
    unique: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Violations per declared rule: ``(table_name, rule, column_name, violations)``.

    not_null counts NULLs, max_len counts texts longer than the limit, and
    unique counts the rows beyond the first per key, skipping keys with a
    NULL part. Rules without violations report 0. All NULL and length rules
    share one pass; each unique rule is one aggregation on its key.
    """
    max_len = dict(max_len or {})
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn{i}") for i, c in enumerate(not_null)]
    aggs += [F.count_if(F.length(F.col(c)) > n).alias(f"ml{i}") for i, (c, n) in enumerate(max_len.items())]
    parts = []
    if aggs:
        entries = [f"'not_null', '{c}', nn{i}" for i, c in enumerate(not_null)]
        entries += [f"'max_len', '{c}', ml{i}" for i, c in enumerate(max_len)]
        parts.append(
            df.agg(*aggs).selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (rule, column_name, violations)")
        )
    for key in unique:
        key = list(key)
        has_key = F.lit(True)
        for c in key:
            has_key = has_key & F.col(c).isNotNull()
        extra = (
            df.filter(has_key)
            .groupBy(*key)
            .agg((F.count(F.lit(1)) - 1).alias("__extra"))
            .agg(F.coalesce(F.sum("__extra"), F.lit(0)).alias("violations"))
            .select(F.lit("unique").alias("rule"), F.lit(",".join(key)).alias("column_name"), "violations")
        )
        parts.append(extra)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(table_name).alias("table_name"), "rule", "column_name", F.col("violations").cast("bigint").alias("violations")
    )


def identical_copies(df: DataFrame, key: str, count_name: str = "copies") -> DataFrame:
    """Keys on more than one row, with the row count and whether all copies agree.

    Copies agree when the key has a single distinct row over all columns,
    NULL equal to NULL.
    """
    others = [c for c in df.columns if c != key]
    rows = df.select(key, F.struct(*others).alias("__row"))
    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        F.min("__row").alias("__lo"),
        F.max("__row").alias("__hi"),
    )
    return per_key.filter(F.col(count_name) > 1).select(
        key, count_name, F.col("__lo").eqNullSafe(F.col("__hi")).cast(BooleanType()).alias("identical")
    )
