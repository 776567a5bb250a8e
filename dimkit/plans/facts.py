"""Fact loads: key lookup, quarantine, merge to the grain, append, mark, audit.

Plan shape of one load:

1. Eligible order headers take ``c_id`` and ``d_id`` first, at order level,
   before meeting the far larger order lines.
2. Order lines join their headers on ``sales_order_id`` (a broadcast when the
   filtered headers are small, else a sort-merge join that adaptive execution
   splits when one order is hot).
3. Repeated deliveries are removed on ``(sales_order_id,
   sales_order_detail_id)``; ``p_id`` is looked up; lines without price,
   customer, product or day are quarantined with a reason.
4. The rest merge per ``(sales_order_id, product_id)``; the same aggregation
   checks that the declared grain is unique.
5. Rows already in the fact table (a stopped earlier run) are skipped with an
   anti join restricted to the months the run covers, the rest appended.
6. Only then the run's ledger row, holding the new mark, is written.

Both aggregations are keyed by two columns and combine map-side, so neither
a product on a third of all lines nor a very large order gathers its rows in
one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dimkit.functions.expressions import MONEY, line_total
from dimkit.operators.history import valid_on
from dimkit.operators.tables import scalar_lookup
from dimkit.plans.dimensions import (
    CALENDAR_DAYS,
    CUSTOMER_DIMENSION_LOAD_SQL,
    PRODUCT_DIMENSION_INIT_SQL,
    FIRST_LOAD,
    customer_dimension_rows,
    date_dimension,
    product_dimension_rows,
)
from dimkit.plans.extract import (
    ALL_SALE_LINES_SQL,
    EXTRACT_SALES_SQL,
    eligible_orders,
    order_lines,
)
from dimkit.plans.scd2 import CUSTOMER_HISTORY_SQL, SCD2_HISTORY_REPLAY_SQL
from dimkit.plans.warehouse import Warehouse, new_load_id
from dimkit.session import OPEN_DATE
from dimkit.sources.catalog import SOURCE_SCHEMAS, Sources

INITIAL_MARK = dt.date(2013, 12, 31)
Lookup = Callable[[DataFrame, DataFrame, str, str], DataFrame]
SALES_SOURCES = [
    "shopper",
    "person",
    "entity_address",
    "postal_address",
    "product",
    "product_subcategory",
    "product_category",
    "order_header",
    "order_detail",
]


def _d(value) -> F.Column:
    return F.lit(str(value)).cast("date")


def _month(c) -> F.Column:
    return (F.year(c) * 100 + F.month(c)).cast("int")


def current(dim: DataFrame, open_date: str = OPEN_DATE) -> DataFrame:
    """Dimension rows of the current version only."""
    return dim.filter(F.col("valid_to") == _d(open_date))


def lookup_keys(lines: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``c_id``, ``p_id`` and ``d_id`` to staged sale lines, NULL without a match.

    A business key with two rows in a dimension fails the query, so no line is
    dropped or repeated. The date dimension is a fixed-size calendar and is
    broadcast.
    """
    return (
        scalar_lookup(scalar_lookup(lines, customers, ["customer_id"], "c_id"), products, ["product_id"], "p_id")
        .join(F.broadcast(dates.select(F.col("calendar_date").alias("order_date"), "d_id")), "order_date", "left")
    )


def by_key(rows: DataFrame, dim: DataFrame, key: str, surrogate: str) -> DataFrame:
    """Look a surrogate key up in a dimension with one row per business key; two rows fail the query."""
    return scalar_lookup(rows, dim, [key], surrogate)


def by_key_and_day(rows: DataFrame, dim: DataFrame, key: str, surrogate: str) -> DataFrame:
    """Look up the version that is valid on the order's day; two such versions fail the query."""
    return valid_on(rows, dim, key, "order_date", [surrogate])


def classify_sale_lines(
    src: Sources,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    after: dt.date | None = None,
    until: dt.date | None = None,
    lookup: Lookup = by_key,
    **arrival: str | None,
) -> DataFrame:
    """Distinct sale lines with their surrogate keys and a quarantine ``reason``.

    ``lookup`` finds the keys; ``arrival`` bounds the time when the orders
    reached the source, as in :func:`eligible_orders`.
    """
    orders = lookup(eligible_orders(src, after, until, **arrival), customers, "customer_id", "c_id").join(
        F.broadcast(dates.select(F.col("calendar_date").alias("order_date"), "d_id")), "order_date", "left"
    )
    lines = order_lines(src).join(orders, "sales_order_id").dropDuplicates(["sales_order_id", "sales_order_detail_id"])
    lines = lookup(lines, products, "product_id", "p_id")
    reason = (
        F.when(F.col("unit_price").isNull(), F.lit("no_price"))
        .when(F.col("c_id").isNull(), F.lit("no_customer"))
        .when(F.col("p_id").isNull(), F.lit("no_product"))
        .when(F.col("d_id").isNull(), F.lit("no_date"))
    )
    return lines.select(
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "customer_id",
        F.col("order_date").alias("calendar_date"),
        "c_id",
        "p_id",
        "d_id",
        line_total("unit_price", "order_qty").alias("line_total"),
        "order_qty",
        reason.alias("reason"),
    )


def merge_to_grain(lines: DataFrame) -> DataFrame:
    """One fact row per ``(sales_order_id, product_id)``: summed quantity and line total.

    The customer, day and surrogate keys must agree within the grain; a
    disagreement fails the load, so the declared key
    ``(c_id, p_id, d_id, sales_order_id)`` is unique too.
    """
    dependent = ["customer_id", "calendar_date", "c_id", "p_id", "d_id"]
    agg = lines.groupBy("sales_order_id", "product_id").agg(
        *[F.min(c).alias(c) for c in dependent],
        *[F.max(c).alias(f"__max_{c}") for c in dependent],
        F.sum("line_total").alias("__total"),
        F.sum("order_qty").alias("__qty"),
    )
    agree = F.lit(True)
    for c in dependent:
        agree = agree & F.col(c).eqNullSafe(F.col(f"__max_{c}"))
    return agg.select(
        "sales_order_id",
        "product_id",
        "customer_id",
        "calendar_date",
        "c_id",
        "p_id",
        F.when(agree, F.col("d_id")).otherwise(F.raise_error(F.lit("fact grain is not unique"))).alias("d_id"),
        F.col("__total").cast(MONEY).alias("line_total"),
        F.col("__qty").cast("smallint").alias("order_qty"),
    )


@dataclass
class LoadResult:
    """What one fact load did."""

    load_id: str
    batch: str
    warehouse: Warehouse
    rows_loaded: int
    quarantined: int
    mark: dt.date | None

    @property
    def facts(self) -> DataFrame:
        """The rows this load appended; the fact table's files are listed only when asked for."""
        return self.warehouse.facts([self.load_id])


def _in_range(wh: Warehouse, after: dt.date | None, until: dt.date | None) -> DataFrame:
    """Stored fact rows dated in ``(after, until]``; the month bound prunes partitions."""
    rows = wh.facts_table()
    if after is not None:
        rows = rows.filter((F.col("calendar_month") >= _month(_d(after))) & (F.col("calendar_date") > _d(after)))
    if until is not None:
        rows = rows.filter((F.col("calendar_month") <= _month(_d(until))) & (F.col("calendar_date") <= _d(until)))
    return rows


def stage_lines(
    src: Sources,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    after: dt.date | None,
    until: dt.date | None,
    lookup: Lookup = by_key,
    **arrival: str | None,
) -> DataFrame:
    """Classified sale lines of ``(after, until]``, frozen by a reliable checkpoint.

    The quarantine and the fact append both read this one frozen result.
    """
    return classify_sale_lines(src, customers, products, dates, after, until, lookup, **arrival).checkpoint(eager=True)


def _dated(rows: DataFrame, after: dt.date | None, until: dt.date | None) -> DataFrame:
    if after is not None:
        rows = rows.filter(F.col("calendar_date") > _d(after))
    if until is not None:
        rows = rows.filter(F.col("calendar_date") <= _d(until))
    return rows


def append_lines(
    wh: Warehouse,
    staged: DataFrame | StagedDays,
    batch: str,
    after: dt.date | None,
    until: dt.date | None,
    advance_to: dt.date | None = None,
    load_id: str | None = None,
) -> LoadResult:
    """Quarantine, merge and append the staged lines dated in ``(after, until]``.

    Rows already in the fact table (a stopped earlier run) are skipped. The
    new mark is ``advance_to`` when given, else the largest day in the range,
    else the previous mark; the run's audit row stores it after the append.
    Row counts are observed while writing, without extra passes.
    """
    load_id = load_id or new_load_id()
    if isinstance(staged, StagedDays):
        merged, rejected = _dated(staged.merged, after, until), _dated(staged.rejected, after, until)
    else:
        lines = _dated(staged, after, until)
        merged, rejected = merge_to_grain(lines.filter(F.col("reason").isNull())), lines.filter(F.col("reason").isNotNull())
    # Lines are distinct per (sales_order_id, sales_order_detail_id), and copies
    # of a detail id share the order, so quarantined rows are distinct detail ids.
    rejected_seen = Observation("rejected")
    rejected = rejected.observe(rejected_seen, F.count(F.lit(1)).alias("n"))
    # The quarantine and the fact append read the same frozen lines and are
    # independent, so they run as two concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=1) as pool:
        quarantine_done = pool.submit(
            wh.append_quarantine, rejected.select(F.lit(load_id).alias("load_id"), F.lit(batch).alias("batch"), "*")
        )
        rows = _append_new_facts(wh, merged, after, until, load_id, by_day=isinstance(staged, StagedDays))
        quarantine_done.result()
    mark = advance_to
    if mark is None:
        # The range may already hold rows of a stopped run, so the mark is
        # taken over the whole range, not over this run's rows alone.
        mark = _in_range(wh, after, until).agg(F.max("calendar_date")).first()[0] or after
    quarantined = int(rejected_seen.get["n"])
    wh.record_load(batch, rows, quarantined, load_id, mark)
    return LoadResult(load_id, batch, wh, rows, quarantined, mark)


def _append_new_facts(
    wh: Warehouse, merged: DataFrame, after: dt.date | None, until: dt.date | None, load_id: str, by_day: bool
) -> int:
    """Skip grains already stored, append the others; returns the rows appended."""
    keys = ["sales_order_id", "product_id"]
    missing = merged.join(_in_range(wh, after, until).select(*keys), keys, "left_anti")
    appended_seen = Observation("appended")
    rows_out = missing.withColumn("load_id", F.lit(load_id)).withColumn("calendar_month", _month(F.col("calendar_date")))
    if not by_day:
        # Rows of a month meet in one task, or in several of bounded size, so
        # each month partition gets few, large files.
        rows_out = rows_out.hint("rebalance", "calendar_month")
    wh.append_facts(rows_out.observe(appended_seen, F.count(F.lit(1)).alias("n")))
    return int(appended_seen.get["n"])


@dataclass
class StagedDays:
    """Staged lines as the fact rows and the refused lines that they make, each stored by day."""

    merged: DataFrame
    rejected: DataFrame


def store_by_day(staged: DataFrame, path: str) -> StagedDays:
    """Merge staged lines once and store the outcome by day under the new folder ``path``.

    All lines of a fact row share its day, so a run over some days reads just
    the folders of these days and has nothing left to merge.
    """
    parts = {
        "merged": merge_to_grain(staged.filter(F.col("reason").isNull())),
        "rejected": staged.filter(F.col("reason").isNotNull()),
    }
    for name, rows in parts.items():
        rows.hint("rebalance", "calendar_date").write.partitionBy("calendar_date").parquet(f"{path}/{name}")
    return StagedDays(**{name: staged.sparkSession.read.schema(rows.schema).parquet(f"{path}/{name}") for name, rows in parts.items()})


def load_facts(
    wh: Warehouse,
    src: Sources,
    batch: str,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    after: dt.date | None,
    until: dt.date | None,
    advance_to: dt.date | None = None,
    load_id: str | None = None,
    **arrival: str | None,
) -> LoadResult:
    """Stage the sale lines dated in ``(after, until]`` from the source and append them."""
    staged = stage_lines(src, customers, products, dates, after, until, **arrival)
    return append_lines(wh, staged, batch, after, until, advance_to, load_id)


def validate_sources(src: Sources, names: list[str] = SALES_SOURCES) -> None:
    """Check every source the load reads against its declared schema."""
    for name in names:
        if name in SOURCE_SCHEMAS:
            src.table(name)


def first_dimensions(
    wh: Warehouse, src: Sources, load_id: str, valid_from: dt.date, calendar_days: int = CALENDAR_DAYS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the first version of the customer, product and date dimensions; refused rows go to the quarantine."""
    customers, dropped = customer_dimension_rows(src, valid_from)
    wh.append_dim_quarantine(dropped, "d_customer", "customer_id", load_id)
    customers = wh.write_customer_dim(customers, valid_from)
    products, dropped = product_dimension_rows(src, valid_from)
    wh.append_dim_quarantine(dropped, "d_product", "product_id", load_id)
    products = wh.write_product_dim(products, valid_from)
    return customers, products, wh.write_date_dim(date_dimension(wh.spark, days=calendar_days))


def initial_star_load(
    wh: Warehouse,
    src: Sources,
    mark: dt.date = INITIAL_MARK,
    valid_from: dt.date = FIRST_LOAD,
    calendar_days: int = CALENDAR_DAYS,
    dimensions_ready: Callable[[], object] = lambda: None,
) -> LoadResult:
    """Build the star: write the three dimensions, then load facts up to ``mark``.

    ``dimensions_ready`` is called between the two. The facts name the first
    versions, so the history may go on in another thread while they load.
    """
    validate_sources(src)
    load_id = new_load_id()
    customers, products, dates = first_dimensions(wh.create(), src, load_id, valid_from, calendar_days)
    dimensions_ready()
    return load_facts(wh, src, "initial", customers, products, dates, None, mark, advance_to=mark, load_id=load_id)


def incremental_fact_load(
    wh: Warehouse,
    src: Sources,
    until: dt.date | None = None,
    batch: str = "incremental",
    staged: DataFrame | StagedDays | None = None,
    mark: dt.date | None = None,
) -> LoadResult:
    """Append the sale lines after the stored mark, keyed to current dimension versions.

    A missing mark loads everything. With ``until`` the run stops at that day
    and the mark becomes ``until``. ``staged`` may hold lines already
    classified against the same current dimensions (see
    :func:`stage_current_lines` and :func:`store_by_day`), so that a run of many
    short loads extracts the source once; each run still takes only the lines after its mark.
    A caller that holds the stored ``mark``, as the load before returned it, may
    pass it, which saves reading the ledger.
    """
    after = mark or wh.read_mark()
    if staged is None:
        validate_sources(src)
        staged = stage_current_lines(wh, src, after, until)
    return append_lines(wh, staged, batch, after, until, advance_to=until)


def late_sales_backfill(wh: Warehouse, src: Sources, arrived_from: str) -> LoadResult:
    """Append the sales dated on or before the mark that reached the source from ``arrived_from`` on.

    Their keys name the product and customer versions valid on the order's day,
    so both dimensions must hold their history. Lines without such a version are
    quarantined. The mark stays, and a second run adds nothing.
    """
    mark = wh.read_mark()
    if mark is None:
        raise ValueError("the warehouse has no mark, so no sale can be late")
    staged = stage_lines(
        src, wh.customer_dim(), wh.product_dim(), wh.date_dim(), None, mark, by_key_and_day, arrived_from=arrived_from
    )
    return append_lines(wh, staged, "late sales", None, mark, advance_to=mark)


def stage_current_lines(
    wh: Warehouse, src: Sources, after: dt.date | None, until: dt.date | None = None
) -> DataFrame:
    """Sale lines of ``(after, until]`` classified against the current dimension versions."""
    customers = current(wh.customer_dim())
    products = current(wh.product_dim())
    return stage_lines(src, customers, products, wh.date_dim(), after, until)


def full_fact_load(wh: Warehouse, src: Sources, valid_from: dt.date = FIRST_LOAD) -> LoadResult:
    """Replace the fact table by the sale lines of every date, keyed to the first-load dimensions.

    A new warehouse gets these dimensions first. The new fact table is written
    beside the old one; readers switch to it with the run's ledger row, so a
    stopped run leaves the old facts and the old mark in force.
    """
    validate_sources(src)
    load_id = new_load_id()
    if wh.create().loads().isEmpty():
        customers, products, dates = first_dimensions(wh, src, load_id, valid_from)
    else:
        customers, products, dates = wh.customer_dim(version=0), wh.product_dim(version=0), wh.date_dim()
    new = wh.with_new_facts()
    result = load_facts(new, src, "full", customers, products, dates, None, None, load_id=load_id)
    wh.use_facts_of(new)
    return result


# DuckDB SQL over the source tables (registered as views) for key lookup and the first loads.
def _keyed_lines_sql(lines_sql: str, products_sql: str = PRODUCT_DIMENSION_INIT_SQL) -> str:
    return f"""
SELECT l.*, cd.c_id, pd.p_id,
       CASE WHEN l.order_date BETWEEN DATE '2010-01-01' AND DATE '2021-03-19'
            THEN CAST(date_diff('day', DATE '2010-01-01', l.order_date) + 1 AS INTEGER) END AS d_id
FROM ({lines_sql}) l
LEFT JOIN ({CUSTOMER_DIMENSION_LOAD_SQL}) cd ON cd.customer_id = l.customer_id
LEFT JOIN ({products_sql}) pd ON pd.product_id = l.product_id
"""


LOOKUP_FACT_KEYS_SQL = f"""
SELECT sales_order_detail_id, customer_id, product_id, order_date, c_id, p_id, d_id
FROM ({_keyed_lines_sql(EXTRACT_SALES_SQL)}) k
"""

FAILED_LOOKUP_COUNTS_SQL = f"""
WITH k AS ({_keyed_lines_sql(EXTRACT_SALES_SQL)})
SELECT 'c_id' AS key_name, count(*) FILTER (WHERE c_id IS NULL) AS failed FROM k
UNION ALL SELECT 'p_id', count(*) FILTER (WHERE p_id IS NULL) FROM k
UNION ALL SELECT 'd_id', count(*) FILTER (WHERE d_id IS NULL) FROM k
"""


def loaded_facts_sql(lines_sql: str, products_sql: str = PRODUCT_DIMENSION_INIT_SQL) -> str:
    """DuckDB SQL of the fact rows a load makes from the given sale lines and product keys."""
    return f"""
SELECT sales_order_id, product_id, customer_id, order_date AS calendar_date, c_id, p_id, d_id,
       CAST(sum(line_total) AS DECIMAL(19,4)) AS line_total, CAST(sum(order_qty) AS SMALLINT) AS order_qty
FROM (SELECT DISTINCT * FROM ({_keyed_lines_sql(lines_sql, products_sql)}) k) d
WHERE line_total IS NOT NULL AND c_id IS NOT NULL AND p_id IS NOT NULL AND d_id IS NOT NULL
GROUP BY sales_order_id, product_id, customer_id, order_date, c_id, p_id, d_id
"""


INITIAL_STAR_LOAD_SQL = loaded_facts_sql(EXTRACT_SALES_SQL)
FULL_FACT_LOAD_SQL = loaded_facts_sql(ALL_SALE_LINES_SQL)

# The sales that arrived from 2014-01-01 on although they are dated before it. Surrogate keys are left out, as the
# values of c_id are free; the versions they name are given by the day on which these became valid.
LATE_SALES_SQL = f"""
WITH products AS ({SCD2_HISTORY_REPLAY_SQL}), customers AS ({CUSTOMER_HISTORY_SQL}),
lines AS (
    SELECT DISTINCT l.*
    FROM ({EXTRACT_SALES_SQL}) l JOIN order_header h ON h.sales_order_id = l.sales_order_id
    WHERE h.loaded_at >= TIMESTAMP '2014-01-01' AND l.line_total IS NOT NULL)
SELECT l.sales_order_id, l.product_id, l.customer_id, l.order_date AS calendar_date, p.p_id,
       CAST(date_diff('day', DATE '2010-01-01', l.order_date) + 1 AS INTEGER) AS d_id,
       CAST(sum(l.line_total) AS DECIMAL(19,4)) AS line_total, CAST(sum(l.order_qty) AS SMALLINT) AS order_qty,
       p.valid_from AS product_valid_from, c.valid_from AS customer_valid_from
FROM lines l
JOIN products p ON p.product_id = l.product_id AND l.order_date BETWEEN p.valid_from AND p.valid_to
JOIN customers c ON c.customer_id = l.customer_id AND l.order_date BETWEEN c.valid_from AND c.valid_to
GROUP BY ALL
"""
