"""Type-2 history of the product and customer dimensions, driven by full source snapshots.

The rules of the history are in :mod:`dimkit.operators.history`. Here are the
snapshots that feed it, one row per business key, and the replay of all of them
in date order. Every applied snapshot is written as a new dimension version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.operators import history
from dimkit.operators.history import Dimension, Equality, exact_equal
from dimkit.plans.dimensions import CUSTOMER_DIMENSION_LOAD_SQL, PRODUCT_DIMENSION_INIT_SQL, customer_rules, first_broken_rule
from dimkit.plans.extract import customer_rows, enrich_hierarchy
from dimkit.plans.warehouse import PRODUCT_DIM_SCHEMA, Warehouse
from dimkit.session import OPEN_DATE
from dimkit.sources.catalog import Sources

TRACKED = ["product_name", "product_number", "product_subcategory", "product_category"]
MAX_NAME = 50
DIM_COLUMNS = [f.name for f in PRODUCT_DIM_SCHEMA.fields]
PRODUCTS = Dimension("d_product", "product_id", "p_id", tuple(TRACKED))
CUSTOMERS = Dimension("d_customer", "customer_id", "c_id", ("name", "city"))

classify = partial(history.classify, PRODUCTS)
apply_snapshot = partial(history.apply_snapshot, PRODUCTS)
open_versions_per_key = partial(history.open_versions_per_key, PRODUCTS)


def _d(value) -> Column:
    return F.lit(str(value)).cast("date")


def snapshot_keys(src: Sources, snapshot_date: dt.date, max_name: int = MAX_NAME) -> DataFrame:
    """One row per product key of a snapshot: enriched tracked values and a ``held`` flag.

    Rows are made distinct first; a key with two distinct rows, or a name
    longer than ``max_name``, is held and its values are not used.
    """
    # Hashing by key first lets the distinct and the per-key aggregation share one shuffle.
    # Rows without a key are rejected: they can match no dimension row.
    rows = (
        src.product_snapshot.filter((F.col("snapshot_date") == _d(snapshot_date)) & F.col("product_id").isNotNull())
        .repartition("product_id")
        .distinct()
    )
    per_key = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("__versions"),
        F.max(F.length("name")).alias("__longest"),
        F.min(F.struct("name", "product_number", "product_subcategory_id")).alias("__row"),
    )
    flat = per_key.select(
        "product_id",
        ((F.col("__versions") > 1) | (F.col("__longest") > max_name)).alias("held"),
        F.col("__row.name").alias("product_name"),
        F.col("__row.product_number").alias("product_number"),
        F.col("__row.product_subcategory_id").alias("product_subcategory_id"),
    )
    enriched = enrich_hierarchy(flat, src.product_subcategory, src.product_category)
    return enriched.select("product_id", "held", *TRACKED)


def customer_snapshot_keys(src: Sources, snapshot_date: dt.date) -> DataFrame:
    """One row per customer of a dated copy of the customer source: name, city and a ``held`` flag.

    The four tables of the day are extracted like the undated source, and of
    several home addresses the one with the smallest id counts. A customer who
    is left with two names or cities, or who breaks a rule of the dimension, is
    held.
    """
    tables = {name: src.table(f"{name}_snapshot") for name in ("shopper", "person", "entity_address", "postal_address")}
    day = SimpleNamespace(
        **{name: t.filter(F.col("snapshot_date") == _d(snapshot_date)).distinct() for name, t in tables.items()}
    )
    rows = customer_rows(day).filter(F.col("customer_id").isNotNull())
    values = F.struct("name", "city")
    per_address = rows.groupBy("customer_id", "address_id").agg(F.min(values).alias("first"), F.max(values).alias("last"))
    kept = per_address.groupBy("customer_id").agg(F.min_by(F.struct("first", "last"), "address_id").alias("kept"))
    flat = kept.select("customer_id", "kept.first.*", (F.col("kept.first") != F.col("kept.last")).alias("several"))
    broken = first_broken_rule(customer_rules()).isNotNull()
    return flat.select("customer_id", (F.col("several") | broken).alias("held"), "name", "city")


def snapshot_dates(snapshots: DataFrame, after: dt.date, until: dt.date | None = None) -> list[dt.date]:
    """The snapshot dates after ``after`` (and up to ``until``), ascending.

    Only the distinct dates reach the driver: one value per snapshot.
    """
    dates = snapshots.select("snapshot_date").distinct().filter(F.col("snapshot_date") > _d(after))
    if until is not None:
        dates = dates.filter(F.col("snapshot_date") <= _d(until))
    return [r["snapshot_date"] for r in dates.orderBy("snapshot_date").collect()]


class HistoryStep:
    """The outcome of applying one snapshot: its date, classes and changed rows."""

    def __init__(self, snapshot_date: dt.date, classes: DataFrame, changes: DataFrame, dimension: DataFrame):
        self.snapshot_date = snapshot_date
        self.classes = classes
        self.changes = changes
        self.dimension = dimension


def store_snapshot(
    wh: Warehouse, spec: Dimension, dim: DataFrame, snap: DataFrame, snapshot_date: dt.date, equal: Equality = exact_equal
) -> HistoryStep:
    """Apply one snapshot to ``dim`` and store the result as a new version of the dimension."""
    classes = history.classify(spec, dim, snap, equal).checkpoint(eager=True)
    new_dim, changes = history.apply_snapshot(spec, dim, classes, snapshot_date)
    stored = wh.write_dim(spec.table, new_dim, snapshot_date)
    if history.open_versions_per_key(spec, stored).first() is not None:
        raise ValueError(f"snapshot {snapshot_date}: a {spec.key} has two open versions")
    return HistoryStep(snapshot_date, classes, changes, stored)


def apply_and_store(
    wh: Warehouse, src: Sources, dim: DataFrame, snapshot_date: dt.date, equal: Equality = exact_equal
) -> HistoryStep:
    """Apply one product snapshot to ``dim`` and store the result as a new dimension version."""
    return store_snapshot(wh, PRODUCTS, dim, snapshot_keys(src, snapshot_date), snapshot_date, equal)


def replay(
    wh: Warehouse, spec: Dimension, days: list[dt.date], snapshot: Callable[[dt.date], DataFrame]
) -> list[HistoryStep]:
    """Apply the snapshots of ``days`` in date order to the dimension's latest version.

    Each step writes a new version, so no step overwrites the one it reads.
    """
    steps = []
    dim = wh.dim(spec.table)
    for day in sorted(days):
        steps.append(store_snapshot(wh, spec, dim, snapshot(day), day))
        dim = steps[-1].dimension
    return steps


def replay_history(
    wh: Warehouse, src: Sources, after: dt.date, until: dt.date | None = None
) -> list[HistoryStep]:
    """Apply every product snapshot after ``after`` (up to ``until``) in date order."""
    return replay(wh, PRODUCTS, snapshot_dates(src.product_snapshot, after, until), partial(snapshot_keys, src))


def replay_customer_history(
    wh: Warehouse, src: Sources, after: dt.date, until: dt.date | None = None
) -> list[HistoryStep]:
    """Apply every dated copy of the customer source after ``after`` (up to ``until``) in date order."""
    days = snapshot_dates(src.shopper_snapshot, after, until)
    return replay(wh, CUSTOMERS, days, partial(customer_snapshot_keys, src))


def change_summary(steps: list[HistoryStep]) -> DataFrame:
    """Per applied snapshot date: new, deleted, changed, unchanged and held key counts."""
    parts = []
    for step in steps:
        c = F.col("class")
        parts.append(
            step.classes.agg(
                F.count_if(c == "new").alias("new_keys"),
                F.count_if(c == "deleted").alias("deleted_keys"),
                F.count_if(c == "changed").alias("changed_keys"),
                F.count_if(c == "unchanged").alias("unchanged_keys"),
                F.count_if(c == "held").alias("held_keys"),
            ).select(_d(step.snapshot_date).alias("snapshot_date"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("snapshot_date", *[F.col(c).cast("bigint") for c in out.columns if c != "snapshot_date"])


def as_of(dim: DataFrame, day: dt.date) -> DataFrame:
    """The version valid on ``day`` (both bounds inclusive), at most one per product."""
    d = _d(day)
    return dim.filter((F.col("valid_from") <= d) & (F.col("valid_to") >= d))


def current_rows(dim: DataFrame, open_date: str = OPEN_DATE) -> DataFrame:
    return dim.filter(F.col("valid_to") == _d(open_date))


# DuckDB SQL over the source tables (registered as views): the first-load product
# dimension with the 2014-01-01 snapshot applied. The first load has one open
# row per key, so no key returns; new keys are numbered before changed ones.
def _snapshot_apply_sql(initial_sql: str) -> str:
    return f"""
WITH init AS ({initial_sql}),
rows AS (SELECT DISTINCT * FROM product_snapshot WHERE snapshot_date = DATE '2014-01-01' AND product_id IS NOT NULL),
keys AS (
    SELECT product_id, count(*) AS versions, max(length(name)) AS longest, min(name) AS name,
           min(product_number) AS product_number, min(product_subcategory_id) AS sub
    FROM rows GROUP BY product_id),
snap AS (
    SELECT k.product_id, (k.versions > 1 OR k.longest > 50) AS held, k.name AS product_name, k.product_number,
           coalesce(s.name, 'NONE') AS product_subcategory, coalesce(c.name, 'NONE') AS product_category
    FROM keys k
    LEFT JOIN product_subcategory s ON s.product_subcategory_id = k.sub
    LEFT JOIN product_category c ON c.product_category_id = s.product_category_id),
classes AS (
    SELECT coalesce(i.product_id, s.product_id) AS product_id,
           CASE WHEN s.product_id IS NOT NULL AND s.held THEN 'held'
                WHEN s.product_id IS NOT NULL AND i.product_id IS NULL THEN 'new'
                WHEN s.product_id IS NOT NULL AND (i.product_name IS DISTINCT FROM s.product_name
                    OR i.product_number IS DISTINCT FROM s.product_number
                    OR i.product_subcategory IS DISTINCT FROM s.product_subcategory
                    OR i.product_category IS DISTINCT FROM s.product_category) THEN 'changed'
                WHEN s.product_id IS NOT NULL THEN 'unchanged'
                ELSE 'deleted' END AS class
    FROM init i FULL OUTER JOIN snap s ON s.product_id = i.product_id),
top AS (SELECT max(p_id) AS m FROM init),
inserted AS (
    SELECT s.*, c.class,
           row_number() OVER (ORDER BY CASE WHEN c.class = 'new' THEN 0 ELSE 1 END, s.product_id) AS rn
    FROM snap s JOIN classes c ON c.product_id = s.product_id
    WHERE c.class IN ('new', 'changed'))
SELECT i.p_id, i.product_id, i.product_name, i.product_number, i.product_subcategory, i.product_category,
       i.valid_from,
       CASE WHEN c.class IN ('changed', 'deleted') THEN DATE '2013-12-31' ELSE i.valid_to END AS valid_to
FROM init i JOIN classes c ON c.product_id = i.product_id
UNION ALL
SELECT (SELECT m FROM top) + rn, product_id, product_name, product_number, product_subcategory, product_category,
       DATE '2014-01-01', DATE '2099-12-31'
FROM inserted
"""


SCD2_SNAPSHOT_APPLY_SQL = _snapshot_apply_sql(PRODUCT_DIMENSION_INIT_SQL)


# Snapshot dates after the first load, in the order the history applies them.
SNAPSHOT_DATES = ["2012-01-01", "2012-07-01", "2013-01-01", "2013-07-01", "2014-01-01", "2014-04-01"]


def _history_step_sql(prev: str, day: str) -> str:
    """DuckDB SQL of one snapshot applied to the dimension named ``prev``."""
    return f"""(
    WITH rows AS (SELECT DISTINCT * FROM product_snapshot WHERE snapshot_date = DATE '{day}' AND product_id IS NOT NULL),
    keys AS (
        SELECT product_id, count(*) AS versions, max(length(name)) AS longest, min(name) AS name,
               min(product_number) AS product_number, min(product_subcategory_id) AS sub
        FROM rows GROUP BY product_id),
    snap AS (
        SELECT k.product_id, (k.versions > 1 OR k.longest > 50) AS held, k.name AS product_name, k.product_number,
               coalesce(s.name, 'NONE') AS product_subcategory, coalesce(c.name, 'NONE') AS product_category
        FROM keys k
        LEFT JOIN product_subcategory s ON s.product_subcategory_id = k.sub
        LEFT JOIN product_category c ON c.product_category_id = s.product_category_id),
    latest AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_to DESC) AS rn FROM {prev}) r
        WHERE rn = 1),
    classes AS (
        SELECT coalesce(l.product_id, s.product_id) AS product_id,
               CASE WHEN s.product_id IS NOT NULL AND s.held THEN 'held'
                    WHEN s.product_id IS NOT NULL AND l.product_id IS NULL THEN 'new'
                    WHEN s.product_id IS NOT NULL AND l.valid_to = DATE '2099-12-31'
                         AND l.product_name IS NOT DISTINCT FROM s.product_name
                         AND l.product_number IS NOT DISTINCT FROM s.product_number
                         AND l.product_subcategory IS NOT DISTINCT FROM s.product_subcategory
                         AND l.product_category IS NOT DISTINCT FROM s.product_category THEN 'unchanged'
                    WHEN s.product_id IS NOT NULL THEN 'changed'
                    WHEN l.valid_to = DATE '2099-12-31' THEN 'deleted'
                    ELSE 'absent' END AS class
        FROM latest l FULL OUTER JOIN snap s ON s.product_id = l.product_id),
    inserted AS (
        SELECT s.*, row_number() OVER (ORDER BY CASE WHEN c.class = 'new' THEN 0 ELSE 1 END, s.product_id) AS rn
        FROM snap s JOIN classes c ON c.product_id = s.product_id
        WHERE c.class IN ('new', 'changed'))
    SELECT d.p_id, d.product_id, d.product_name, d.product_number, d.product_subcategory, d.product_category,
           d.valid_from,
           CASE WHEN d.valid_to = DATE '2099-12-31' AND c.class IN ('changed', 'deleted')
                THEN DATE '{day}' - INTERVAL 1 DAY ELSE d.valid_to END::DATE AS valid_to
    FROM {prev} d JOIN classes c ON c.product_id = d.product_id
    UNION ALL
    SELECT (SELECT max(p_id) FROM {prev}) + rn, product_id, product_name, product_number, product_subcategory,
           product_category, DATE '{day}', DATE '2099-12-31'
    FROM inserted)"""


def _history_sql(initial_sql: str, days: list[str]) -> str:
    steps = [f"h0 AS ({initial_sql})"]
    for i, day in enumerate(days, start=1):
        steps.append(f"h{i} AS {_history_step_sql(f'h{i - 1}', day)}")
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM h{len(days)}"


SCD2_HISTORY_REPLAY_SQL = _history_sql(PRODUCT_DIMENSION_INIT_SQL, SNAPSHOT_DATES)
CURRENT_PRODUCT_DIMENSION_SQL = (
    f"SELECT * FROM ({SCD2_HISTORY_REPLAY_SQL}) h WHERE valid_to = DATE '2099-12-31'"
)
PRODUCT_DIMENSION_AS_OF_SQL = (
    f"SELECT * FROM ({SCD2_HISTORY_REPLAY_SQL}) h "
    "WHERE valid_from <= DATE '2013-06-15' AND valid_to >= DATE '2013-06-15'"
)


def _classes_sql(prev: str, day: str, fold: bool = False) -> str:
    """DuckDB SQL classifying every key of the dimension ``prev`` and the snapshot of ``day``."""

    def eq(a: str, b: str) -> str:
        if fold:
            a = f"replace(replace(lower(rtrim({a})), 'ß', 'ss'), 'ς', 'σ')"
            b = f"replace(replace(lower(rtrim({b})), 'ß', 'ss'), 'ς', 'σ')"
        return f"{a} IS NOT DISTINCT FROM {b}"

    same = " AND ".join(eq(f"l.{c}", f"s.{c}") for c in TRACKED)
    return f"""(
    WITH rows AS (SELECT DISTINCT * FROM product_snapshot WHERE snapshot_date = DATE '{day}' AND product_id IS NOT NULL),
    keys AS (
        SELECT product_id, count(*) AS versions, max(length(name)) AS longest, min(name) AS name,
               min(product_number) AS product_number, min(product_subcategory_id) AS sub
        FROM rows GROUP BY product_id),
    snap AS (
        SELECT k.product_id, (k.versions > 1 OR k.longest > 50) AS held, k.name AS product_name, k.product_number,
               coalesce(s.name, 'NONE') AS product_subcategory, coalesce(c.name, 'NONE') AS product_category
        FROM keys k
        LEFT JOIN product_subcategory s ON s.product_subcategory_id = k.sub
        LEFT JOIN product_category c ON c.product_category_id = s.product_category_id),
    latest AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_to DESC) AS rn FROM {prev}) r
        WHERE rn = 1)
    SELECT coalesce(l.product_id, s.product_id) AS product_id,
           CASE WHEN s.product_id IS NOT NULL AND s.held THEN 'held'
                WHEN s.product_id IS NOT NULL AND l.product_id IS NULL THEN 'new'
                WHEN s.product_id IS NOT NULL AND l.valid_to = DATE '2099-12-31' AND {same} THEN 'unchanged'
                WHEN s.product_id IS NOT NULL THEN 'changed'
                WHEN l.valid_to = DATE '2099-12-31' THEN 'deleted'
                ELSE 'absent' END AS class,
           (s.product_id IS NOT NULL AND NOT s.held AND l.product_id IS NOT NULL
                AND l.valid_to <> DATE '2099-12-31') AS reappeared,
           CASE WHEN l.valid_to = DATE '2099-12-31' THEN l.p_id END AS open_p_id,
           CASE WHEN l.valid_to = DATE '2099-12-31' THEN l.valid_from END AS open_from,
           s.product_name, s.product_number, s.product_subcategory, s.product_category
    FROM latest l FULL OUTER JOIN snap s ON s.product_id = l.product_id)"""


def _history_with(initial_sql: str, days: list[str], tail: str) -> str:
    steps = [f"h0 AS ({initial_sql})"]
    for i, day in enumerate(days, start=1):
        steps.append(f"h{i} AS {_history_step_sql(f'h{i - 1}', day)}")
    return "WITH " + ",\n".join(steps) + "\n" + tail


_BEFORE = SNAPSHOT_DATES[: SNAPSHOT_DATES.index("2014-01-01")]
_PREV = f"h{len(_BEFORE)}"
_DETECT = "SELECT product_id, product_name, product_number, product_subcategory, product_category"

DETECT_NEW_PRODUCTS_SQL = _history_with(
    PRODUCT_DIMENSION_INIT_SQL, _BEFORE, f"{_DETECT} FROM {_classes_sql(_PREV, '2014-01-01')} c WHERE class = 'new'"
)
DETECT_DELETED_PRODUCTS_SQL = _history_with(
    PRODUCT_DIMENSION_INIT_SQL,
    _BEFORE,
    f"SELECT open_p_id AS p_id, product_id, open_from AS valid_from FROM {_classes_sql(_PREV, '2014-01-01')} c "
    "WHERE class = 'deleted'",
)
DETECT_CHANGED_PRODUCTS_SQL = _history_with(
    PRODUCT_DIMENSION_INIT_SQL,
    _BEFORE,
    f"{_DETECT}, reappeared FROM {_classes_sql(_PREV, '2014-01-01')} c WHERE class = 'changed'",
)
CHANGED_PRODUCTS_IGNORING_CASE_SQL = _history_with(
    PRODUCT_DIMENSION_INIT_SQL,
    _BEFORE,
    f"{_DETECT}, reappeared FROM {_classes_sql(_PREV, '2014-01-01', fold=True)} c WHERE class = 'changed'",
)
_STEP = f"h{len(_BEFORE) + 1}"
_DIM = "p_id, product_id, product_name, product_number, product_subcategory, product_category, valid_from, valid_to"
SCD2_INSERT_NEW_SQL = _history_with(
    PRODUCT_DIMENSION_INIT_SQL,
    _BEFORE + ["2014-01-01"],
    f"SELECT {_DIM} FROM {_STEP} WHERE valid_from = DATE '2014-01-01' "
    f"AND product_id NOT IN (SELECT product_id FROM {_PREV})",
)
SCD2_EXPIRE_DELETED_SQL = _history_with(
    PRODUCT_DIMENSION_INIT_SQL,
    _BEFORE + ["2014-01-01"],
    f"SELECT {_DIM} FROM {_STEP} WHERE valid_to = DATE '2013-12-31' AND product_id IN "
    f"(SELECT product_id FROM {_classes_sql(_PREV, '2014-01-01')} c WHERE class = 'deleted')",
)
SCD2_VERSION_CHANGED_SQL = _history_with(
    PRODUCT_DIMENSION_INIT_SQL,
    _BEFORE + ["2014-01-01"],
    f"SELECT {_DIM} FROM {_STEP} WHERE (valid_to = DATE '2013-12-31' OR valid_from = DATE '2014-01-01') "
    f"AND product_id IN (SELECT product_id FROM {_classes_sql(_PREV, '2014-01-01')} c WHERE class = 'changed')",
)
SNAPSHOT_CHANGE_SUMMARY_SQL = _history_with(
    PRODUCT_DIMENSION_INIT_SQL,
    SNAPSHOT_DATES,
    "\nUNION ALL\n".join(
        f"SELECT DATE '{day}' AS snapshot_date, count(*) FILTER (WHERE class = 'new') AS new_keys, "
        "count(*) FILTER (WHERE class = 'deleted') AS deleted_keys, "
        "count(*) FILTER (WHERE class = 'changed') AS changed_keys, "
        "count(*) FILTER (WHERE class = 'unchanged') AS unchanged_keys, "
        f"count(*) FILTER (WHERE class = 'held') AS held_keys FROM {_classes_sql(f'h{i}', day)} c"
        for i, day in enumerate(SNAPSHOT_DATES)
    ),
)
SURROGATE_KEY_CONTINUATION_SQL = f"""
WITH init AS ({PRODUCT_DIMENSION_INIT_SQL}),
rows AS (SELECT DISTINCT * FROM product_snapshot WHERE snapshot_date = DATE '2012-01-01' AND product_id IS NOT NULL),
keys AS (SELECT product_id FROM rows GROUP BY product_id HAVING count(*) = 1 AND max(length(name)) <= 50),
new AS (SELECT product_id FROM keys WHERE product_id NOT IN (SELECT product_id FROM product))
SELECT product_id, (SELECT max(p_id) FROM init) + row_number() OVER (ORDER BY product_id) AS p_id FROM new
"""


def _runs_sql(first_day: str) -> str:
    """DuckDB SQL of the customer history: each customer's state per day, and from it the runs of equal states."""
    day_rows = """
    SELECT DISTINCT s.snapshot_date AS day, s.customer_id, e.address_id,
           p.first_name || ' ' || coalesce(p.middle_name, '') || ' ' || p.last_name AS name, a.city
    FROM shopper_snapshot s
    JOIN person_snapshot p ON p.business_entity_id = s.person_id AND p.snapshot_date = s.snapshot_date
    JOIN entity_address_snapshot e ON e.business_entity_id = s.person_id AND e.snapshot_date = s.snapshot_date
     AND e.address_type_id = 2
    JOIN postal_address_snapshot a ON a.address_id = e.address_id AND a.snapshot_date = s.snapshot_date
    WHERE s.store_id IS NULL"""
    return f"""
WITH first_load AS ({CUSTOMER_DIMENSION_LOAD_SQL}),
day_rows AS ({day_rows}),
nearest AS (SELECT *, rank() OVER (PARTITION BY day, customer_id ORDER BY address_id) AS place FROM day_rows),
per_key AS (
    SELECT day, customer_id, min(name) AS name, min(city) AS city,
           count(DISTINCT (name, city)) > 1 OR min(length(name)) IS NULL OR max(length(name)) > 100
               OR min(city) IS NULL OR max(length(city)) > 30 AS held
    FROM nearest WHERE place = 1 GROUP BY day, customer_id),
days AS (SELECT DATE '{first_day}' AS day UNION SELECT snapshot_date FROM shopper_snapshot WHERE snapshot_date > DATE '{first_day}'),
grid AS (
    SELECT d.day, k.customer_id
    FROM days d, (SELECT customer_id FROM first_load UNION SELECT customer_id FROM per_key) k),
states AS (
    SELECT g.day, g.customer_id,
           CASE WHEN g.day = DATE '{first_day}' THEN {{'name': f.name, 'city': f.city}}
                WHEN coalesce(k.held, false) THEN NULL
                ELSE {{'name': k.name, 'city': k.city}} END AS state
    FROM grid g
    LEFT JOIN first_load f ON f.customer_id = g.customer_id
    LEFT JOIN per_key k ON k.customer_id = g.customer_id AND k.day = g.day),
kept AS (
    SELECT day, customer_id,
           last_value(state IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY day) AS state
    FROM states),
turns AS (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY day) IS DISTINCT FROM state AS turn FROM kept),
starts AS (
    SELECT customer_id, state, day AS valid_from,
           coalesce(lead(day) OVER (PARTITION BY customer_id ORDER BY day) - 1, DATE '2099-12-31') AS valid_to
    FROM turns WHERE turn)
SELECT customer_id, state.name AS name, state.city AS city, valid_from, CAST(valid_to AS DATE) AS valid_to
FROM starts WHERE state.name IS NOT NULL
"""


# The customer history without its surrogate keys, whose values are free.
CUSTOMER_HISTORY_SQL = _runs_sql("2011-05-31")
