"""Type-2 history of any dimension, driven by full snapshots of its source.

Applying a snapshot with effective date ``E`` classifies every business key in
one full outer join of the dimension's per-key state with the snapshot:

=========  ===================================  ==============================
class      condition                            change
=========  ===================================  ==============================
new        in the snapshot, in no dimension row  insert ``[E, open]``
changed    open row differs in a tracked column  close at ``E - 1``, insert
changed    only closed rows (it returns)         insert ``[E, open]``
unchanged  open row equal (NULL equals NULL)     nothing
deleted    open row, absent from the snapshot    close at ``E - 1``
held       the snapshot's values can't be used   nothing
=========  ===================================  ==============================

Closing touches only the open row. New keys take surrogate keys before
changed ones, continuing after the largest key in use, and keys are never
reused. A key has at most one row for any day, so :func:`valid_on` finds the
version of each row's own day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.operators.keys import assign_surrogate_keys
from dimkit.operators.tables import unique_per_key, update_where
from dimkit.session import OPEN_DATE

Equality = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Dimension:
    """A type-2 dimension: its table, business key, surrogate key and the columns whose changes make versions."""

    table: str
    key: str
    surrogate: str
    tracked: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, self.key, *self.tracked, "valid_from", "valid_to"]


def exact_equal(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _d(value) -> Column:
    return F.lit(str(value)).cast("date")


def key_state(spec: Dimension, dim: DataFrame, open_date: str = OPEN_DATE) -> DataFrame:
    """Per business key: its latest version and whether that version is open."""
    latest = dim.groupBy(spec.key).agg(
        F.max_by(F.struct(spec.surrogate, "valid_from", "valid_to", *spec.tracked), "valid_to").alias("__latest")
    )
    return latest.select(
        spec.key,
        F.lit(True).alias("__known"),
        (F.col("__latest.valid_to") == _d(open_date)).alias("__open"),
        F.col(f"__latest.{spec.surrogate}").alias("__open_id"),
        F.col("__latest.valid_from").alias("__open_from"),
        *[F.col(f"__latest.{c}").alias(f"__cur_{c}") for c in spec.tracked],
    )


def classify(
    spec: Dimension, dim: DataFrame, snap: DataFrame, equal: Equality = exact_equal, open_date: str = OPEN_DATE
) -> DataFrame:
    """Class of every key in the dimension or the snapshot.

    ``snap`` has one row per key with its tracked columns and a ``held`` flag.
    Columns: the key, ``class``, ``reappeared``, ``open_<surrogate>``,
    ``open_from`` and the snapshot's tracked values.
    """
    joined = key_state(spec, dim, open_date).join(snap.withColumn("__in_snap", F.lit(True)), spec.key, "full_outer")
    in_snap = F.coalesce(F.col("__in_snap"), F.lit(False))
    known = F.coalesce(F.col("__known"), F.lit(False))
    is_open = known & F.coalesce(F.col("__open"), F.lit(False))
    held = F.coalesce(F.col("held"), F.lit(False))
    same = F.lit(True)
    for c in spec.tracked:
        same = same & F.coalesce(equal(F.col(c), F.col(f"__cur_{c}")), F.lit(False))
    cls = (
        F.when(in_snap & held, F.lit("held"))
        .when(in_snap & ~known, F.lit("new"))
        .when(in_snap & is_open & same, F.lit("unchanged"))
        .when(in_snap, F.lit("changed"))
        .when(is_open, F.lit("deleted"))
        .otherwise(F.lit("absent"))
    )
    return joined.select(
        spec.key,
        cls.alias("class"),
        (in_snap & ~held & known & ~is_open).alias("reappeared"),
        F.when(is_open, F.col("__open_id")).alias(f"open_{spec.surrogate}"),
        F.when(is_open, F.col("__open_from")).alias("open_from"),
        *spec.tracked,
    )


def apply_snapshot(
    spec: Dimension, dim: DataFrame, classes: DataFrame, effective: dt.date, open_date: str = OPEN_DATE
) -> tuple[DataFrame, DataFrame]:
    """The dimension after a snapshot, and the rows it closed or inserted.

    Returns ``(dimension, changes)``; ``changes`` holds the closed and the
    inserted rows with a ``change`` column ('closed' or 'inserted') and the
    key's ``class``.
    """
    end = F.date_sub(_d(effective), 1)
    closing = classes.filter(
        F.col(f"open_{spec.surrogate}").isNotNull() & F.col("class").isin("changed", "deleted")
    ).select(spec.key, "class", "open_from", F.lit(True).alias("__close"))
    # The flag is fixed before the update, which changes the valid_to it tests.
    marked = dim.join(closing, spec.key, "left").withColumn(
        "__target", F.coalesce(F.col("__close"), F.lit(False)) & (F.col("valid_to") == _d(open_date))
    )
    is_target = F.col("__target")
    guarded = F.when(
        is_target & (F.col("valid_from") > end),
        F.raise_error(F.lit("snapshot is not later than the open version it closes")),
    ).otherwise(end)
    updated = update_where(marked, is_target, {"valid_to": guarded})
    closed = updated.filter(is_target).select(*spec.columns, F.lit("closed").alias("change"), "class")

    start = dim.agg(F.coalesce(F.max(spec.surrogate), F.lit(0)).alias("m")).first()["m"]
    inserts = classes.filter(F.col("class").isin("new", "changed")).select(
        spec.key, "class", *spec.tracked, F.when(F.col("class") == "new", 0).otherwise(1).alias("__rank")
    )
    keyed = assign_surrogate_keys(inserts, spec.surrogate, ["__rank", spec.key], start=int(start))
    inserted = keyed.select(
        spec.surrogate,
        spec.key,
        *spec.tracked,
        _d(effective).alias("valid_from"),
        _d(open_date).alias("valid_to"),
        F.lit("inserted").alias("change"),
        "class",
    )
    new_dim = updated.select(*spec.columns).unionByName(inserted.select(*spec.columns))
    return new_dim, closed.unionByName(inserted)


def open_versions_per_key(spec: Dimension, dim: DataFrame, open_date: str = OPEN_DATE) -> DataFrame:
    """Business keys with more than one open version (must be empty)."""
    return (
        dim.filter(F.col("valid_to") == _d(open_date))
        .groupBy(spec.key)
        .agg(F.count(F.lit(1)).alias("open_rows"))
        .filter(F.col("open_rows") > 1)
    )


def valid_on(df: DataFrame, dim: DataFrame, key: str, day: str, values: Sequence[str]) -> DataFrame:
    """Add the ``values`` of the dimension row that has each row's business key and is valid on its ``day``.

    Both bounds of a validity count. Without such a row the values are NULL;
    two such rows fail the query. Only the distinct keys and days of ``df`` meet
    the dimension, so a hot key is looked up once per day, however many rows it
    has, and no row is dropped or repeated.
    """
    asked = df.select(F.col(key).alias("__key"), F.col(day).alias("__day")).distinct()
    versions = dim.select(F.col(key).alias("__key"), "valid_from", "valid_to", *[F.col(v).alias(f"__{v}") for v in values])
    found = asked.join(versions, "__key").filter("__day BETWEEN valid_from AND valid_to").drop("valid_from", "valid_to")
    found = unique_per_key(found, ["__key", "__day"], f"lookup of {', '.join(values)} by {key} and {day}")
    joined = df.join(found, (df[key] == found["__key"]) & (df[day] == found["__day"]), "left")
    return joined.select(*df.columns, *[F.col(f"__{v}").alias(v) for v in values])
