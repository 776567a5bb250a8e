"""Exact ranks over columns of any size: extremes, quartiles and values far outside the usual range.

Sorting a column in one task to find its median doesn't scale. Here equal values
are counted first, the distinct ones are range-partitioned in order, and each
task adds up its own part. Where a part begins follows from the totals of the
parts before it, one number per part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType

from dimkit.session import scratch_path
from dimkit.sources.io import full_refresh

PLACES = {"minimum": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "maximum": 1.0}


def _number(df: DataFrame, column: str) -> tuple[Column, int]:
    """A column as double and what to divide it by: decimals count in their last digit, so that they are whole numbers."""
    kind = df.schema[column].dataType
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return F.unix_date(F.to_date(column)).cast("double"), 1
    if isinstance(kind, DecimalType):
        return (F.col(column) * 10**kind.scale).cast("double"), 10**kind.scale
    return F.col(column).cast("double"), 1


def value_counts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> tuple[DataFrame, DataFrame]:
    """How often each finite value occurs in each listed column, and the list of the columns with their units."""
    counts, units = [], []
    for table, (df, columns) in tables.items():
        numbers = [_number(df, c) for c in columns]
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), n.alias("value")) for c, (n, _) in zip(columns, numbers, strict=True)])
        rows = df.select(F.lit(table).alias("table_name"), F.explode(entries).alias("entry")).select("table_name", "entry.*")
        finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
        counts.append(rows.filter(finite).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        units += [(table, c, float(unit)) for c, (_, unit) in zip(columns, numbers, strict=True)]
    together = counts[0]
    for more in counts[1:]:
        together = together.unionByName(more)
    spark = together.sparkSession
    return together, spark.createDataFrame(units, "table_name string, column_name string, unit double")


def extreme_value_profile(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per column: its value count, extremes, quartiles and the number of values far outside them.

    ``tables`` maps a table's name to its rows and the columns to profile. Dates
    and timestamps count as days since 1970-01-01. NULL, NaN and infinite values
    are left out. A quantile q is the value at place q * n, rounded up, in
    ascending order. Far outside are values more than one and a half times the
    distance of the quartiles below the lower or above the upper one. A column
    without values has count 0 and NULL for the rest.
    """
    counts, units = value_counts(tables)
    column = ["table_name", "column_name"]
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = counts.repartitionByRange(parts, *column, "value").sortWithinPartitions(*column, "value")
    ordered = ordered.withColumn("part", F.spark_partition_id())
    path = full_refresh(ordered, scratch_path(counts.sparkSession, "value-counts"))
    ordered = counts.sparkSession.read.schema(ordered.schema).parquet(path)
    totals = ordered.groupBy(*column, "part").agg(F.sum("n").alias("part_n"))
    per_column = Window.partitionBy(*column)
    before = F.sum("part_n").over(per_column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per column and part: small at any size of the data.
    totals = totals.select(*column, "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("part_n").over(per_column).alias("total"))
    running = F.sum("n").over(Window.partitionBy(*column, "part").orderBy("value"))
    ranked = ordered.join(F.broadcast(totals), [*column, "part"]).withColumn("upto", F.col("before") + running)
    # Quarters of the total in whole numbers, rounded up; the minimum has place 1.
    place = {name: F.greatest(F.lit(1), F.floor((F.col("total") * int(4 * q) + 3) / 4)) for name, q in PLACES.items()}
    at = lambda p: (F.col("upto") >= p) & (F.col("upto") - F.col("n") < p)
    found = ranked.groupBy(*column).agg(
        F.max("total").alias("value_count"), *[F.max(F.when(at(p), F.col("value"))).alias(name) for name, p in place.items()]
    )
    # Twice the bounds, so that whole numbers stay whole.
    low, high = 5 * F.col("q1") - 3 * F.col("q3"), 5 * F.col("q3") - 3 * F.col("q1")
    outside = (2 * F.col("value") < low) | (2 * F.col("value") > high)
    outliers = ordered.join(F.broadcast(found), column).filter(outside).groupBy(*column).agg(F.sum("n").alias("outliers"))
    profile = units.join(found, column, "left").join(outliers, column, "left")
    return profile.select(
        *column,
        F.coalesce("value_count", F.lit(0)).cast("bigint").alias("value_count"),
        *[(F.col(name) / F.col("unit")).alias(name) for name in PLACES],
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
    )
