"""Runnable jobs: one function of ``(spark, source_root)`` per warehouse query.

``source_root`` is the folder holding the source tables as
``<name>.parquet``. Jobs that need a loaded warehouse share one build per
source folder and session: the initial star load followed by the product
history up to the incremental load's snapshot (the *base*), and the base plus
the incremental load and the remaining history (the *star*). Every
warehouse lives in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.expressions import text_equal_ignoring_case
from dimkit.operators import quality
from dimkit.operators.keys import assign_surrogate_keys
from dimkit.operators.ranges import extreme_value_profile as profile_ranges
from dimkit.plans import baskets, export, extract, facts, reports, scd2, survey
from dimkit.plans.dimensions import (
    CUSTOMER_DIMENSION_LOAD_SQL,
    FIRST_LOAD,
    PRODUCT_DIMENSION_INIT_SQL,
    product_dimension_rows,
)
from dimkit.plans.facts import (
    INITIAL_MARK,
    INITIAL_STAR_LOAD_SQL,
    loaded_facts_sql,
    LoadResult,
    current,
    first_dimensions,
    full_fact_load,
    incremental_fact_load,
    initial_star_load,
    late_sales_backfill,
    load_facts,
    lookup_keys,
    stage_current_lines,
    store_by_day,
)
from dimkit.plans.warehouse import Warehouse, clone_warehouse, new_load_id
from dimkit.schemas import schema
from dimkit.session import bounded_tasks, scratch_path
from dimkit.sources import sensor, staff
from dimkit.sources.catalog import CUSTOMER_COPIES, SOURCE_SCHEMAS, Sources
from dimkit.sources.io import full_refresh

INCREMENTAL_SNAPSHOT = dt.date(2014, 1, 1)
PREVIOUS_SNAPSHOT = dt.date(2013, 7, 1)
AS_OF_DAY = dt.date(2013, 6, 15)
LATE_ARRIVAL = "2014-01-01 00:00:00"
DAILY_UNTIL = dt.date(2014, 6, 30)
SURVEY_NEEDLES = ["Bachelors", "Graduate Degree"]
PROFILED_COLUMNS = {
    "product": ["color", "size"],
    "person": ["person_type"],
    "postal_address": ["city"],
    "order_header": ["status", "online_order_flag"],
    "entity_address": ["address_type_id"],
}
RANGED_COLUMNS = {
    "product": ["standard_cost", "list_price", "weight", "sell_start_date", "sell_end_date"],
    "order_header": ["freight", "order_date", "due_date", "ship_date"],
    "order_detail": ["order_qty", "unit_price", "unit_price_discount"],
}
PROFILED_TABLES = [name for name in SOURCE_SCHEMAS if name not in CUSTOMER_COPIES]
KEPT_PRODUCT_COLUMNS = ["color", "size", "weight", "standard_cost", "sell_start_date", "sell_end_date"]
DIM_COLUMNS = scd2.DIM_COLUMNS
DETECT_COLUMNS = ["product_id", *scd2.TRACKED]


def sources(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


# shared warehouse builds ---------------------------------------------------


@dataclass
class Star:
    wh: Warehouse
    initial: LoadResult
    steps: list[scd2.HistoryStep]
    incremental: LoadResult | None = None


_BUILDS: dict[tuple[str, str, str], Star | Warehouse] = {}


def _key(spark: SparkSession, root: str, name: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId, os.path.abspath(root), name)


def base_warehouse(spark: SparkSession, root: str) -> Star:
    """Initial star load, then the product history up to the incremental snapshot."""
    key = _key(spark, root, "base")
    if key not in _BUILDS:
        src = sources(spark, root)
        wh = Warehouse(spark, scratch_path(spark, "base"))
        with bounded_tasks(spark), ThreadPoolExecutor(max_workers=1) as pool:
            history = []
            replay = lambda: history.append(pool.submit(scd2.replay_history, wh, src, FIRST_LOAD, INCREMENTAL_SNAPSHOT))
            initial = initial_star_load(wh, src, dimensions_ready=replay)
            steps = history[0].result()
        _BUILDS[key] = Star(wh, initial, steps)
    return _BUILDS[key]


def star_warehouse(spark: SparkSession, root: str) -> Star:
    """The base warehouse plus the incremental fact load and the later snapshots."""
    key = _key(spark, root, "star")
    if key not in _BUILDS:
        base = base_warehouse(spark, root)
        src = sources(spark, root)
        with bounded_tasks(spark):
            wh = clone_warehouse(base.wh, scratch_path(spark, "star"))
            inc = incremental_fact_load(wh, src)
            later = scd2.replay_history(wh, src, INCREMENTAL_SNAPSHOT)
        _BUILDS[key] = Star(wh, base.initial, base.steps + later, inc)
    return _BUILDS[key]


def _all_facts(star: Star) -> DataFrame:
    return star.wh.facts([star.initial.load_id, star.incremental.load_id])


def _initial_product_dim(star: Star) -> DataFrame:
    return star.wh.product_dim(version=0)


# extraction and dimensions -------------------------------------------------


def extract_customers(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_customers(sources(spark, root))


def customers_without_middle_name(spark: SparkSession, root: str) -> DataFrame:
    return extract.customers_without_middle_name(sources(spark, root))


def customers_with_several_home_addresses(spark: SparkSession, root: str) -> DataFrame:
    return extract.customers_with_several_home_addresses(sources(spark, root))


def extract_products(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_products(sources(spark, root))


def enrich_product_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return extract.enrich_product_hierarchy(sources(spark, root))


def category_default_counts(spark: SparkSession, root: str) -> DataFrame:
    enriched = extract.enrich_product_hierarchy(sources(spark, root))
    counted = enriched.agg(
        F.count_if(F.col("product_subcategory") == extract.NONE).alias("sub"),
        F.count_if(F.col("product_category") == extract.NONE).alias("cat"),
        F.count(F.lit(1)).alias("total"),
    )
    return counted.selectExpr("stack(2, 'subcategory', sub, 'category', cat) AS (level, none_count)", "total").select(
        "level", F.col("none_count").cast("bigint"), F.col("total").cast("bigint")
    )


def customer_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    return base_warehouse(spark, root).wh.customer_dim()


def product_dimension_init(spark: SparkSession, root: str) -> DataFrame:
    return _initial_product_dim(base_warehouse(spark, root))


def date_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    return base_warehouse(spark, root).wh.date_dim()


def surrogate_key_continuation(spark: SparkSession, root: str, snapshot_date: dt.date = dt.date(2012, 1, 1)) -> DataFrame:
    """Keys for the products first seen in a snapshot, continuing after the initial dimension."""
    src = sources(spark, root)
    dim = _initial_product_dim(base_warehouse(spark, root))
    start = dim.agg(F.coalesce(F.max("p_id"), F.lit(0)).alias("m")).first()["m"]
    snap = scd2.snapshot_keys(src, snapshot_date).filter(~F.col("held"))
    new = snap.join(src.product.select("product_id"), "product_id", "left_anti").select("product_id")
    return assign_surrogate_keys(new, "p_id", ["product_id"], start=int(start)).select("product_id", "p_id")


# type-2 history --------------------------------------------------------------


def _previous_and_snapshot(spark: SparkSession, root: str, equal=scd2.exact_equal):
    src = sources(spark, root)
    base = base_warehouse(spark, root)
    dim = base.wh.product_dim_as_of(PREVIOUS_SNAPSHOT)
    classes = scd2.classify(dim, scd2.snapshot_keys(src, INCREMENTAL_SNAPSHOT), equal)
    return dim, classes


def detect_new_products(spark: SparkSession, root: str) -> DataFrame:
    _, classes = _previous_and_snapshot(spark, root)
    return classes.filter(F.col("class") == "new").select(*DETECT_COLUMNS)


def detect_deleted_products(spark: SparkSession, root: str) -> DataFrame:
    _, classes = _previous_and_snapshot(spark, root)
    return classes.filter(F.col("class") == "deleted").select(
        F.col("open_p_id").alias("p_id"), "product_id", F.col("open_from").alias("valid_from")
    )


def detect_changed_products(spark: SparkSession, root: str) -> DataFrame:
    _, classes = _previous_and_snapshot(spark, root)
    return classes.filter(F.col("class") == "changed").select(*DETECT_COLUMNS, "reappeared")


def changed_products_ignoring_case(spark: SparkSession, root: str) -> DataFrame:
    _, classes = _previous_and_snapshot(spark, root, text_equal_ignoring_case)
    return classes.filter(F.col("class") == "changed").select(*DETECT_COLUMNS, "reappeared")


def _changes(spark: SparkSession, root: str) -> DataFrame:
    dim, classes = _previous_and_snapshot(spark, root)
    _, changes = scd2.apply_snapshot(dim, classes.checkpoint(eager=True), INCREMENTAL_SNAPSHOT)
    return changes


def scd2_insert_new(spark: SparkSession, root: str) -> DataFrame:
    changes = _changes(spark, root)
    return changes.filter((F.col("change") == "inserted") & (F.col("class") == "new")).select(*DIM_COLUMNS)


def scd2_expire_deleted(spark: SparkSession, root: str) -> DataFrame:
    changes = _changes(spark, root)
    return changes.filter((F.col("change") == "closed") & (F.col("class") == "deleted")).select(*DIM_COLUMNS)


def scd2_version_changed(spark: SparkSession, root: str) -> DataFrame:
    changes = _changes(spark, root)
    return changes.filter(F.col("class") == "changed").select(*DIM_COLUMNS)


def scd2_snapshot_apply(spark: SparkSession, root: str) -> DataFrame:
    """The initial product dimension with the incremental snapshot applied directly."""
    src = sources(spark, root)
    wh = Warehouse(spark, scratch_path(spark, "scd2-apply")).create()
    dim = wh.write_product_dim(product_dimension_rows(src)[0], FIRST_LOAD)
    return scd2.apply_and_store(wh, src, dim, INCREMENTAL_SNAPSHOT).dimension


def scd2_history_replay(spark: SparkSession, root: str) -> DataFrame:
    return star_warehouse(spark, root).wh.product_dim()


def history_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The whole history of products and customers, and the facts that had arrived when the first load ran."""
    key = _key(spark, root, "history")
    if key not in _BUILDS:
        src = sources(spark, root)
        wh = Warehouse(spark, scratch_path(spark, "history")).create()
        # The facts name the first versions, so they load while both histories go on.
        with bounded_tasks(spark), ThreadPoolExecutor(max_workers=2) as pool:
            customers, products, dates = first_dimensions(wh, src, new_load_id(), FIRST_LOAD)
            histories = [pool.submit(replay, wh, src, FIRST_LOAD) for replay in (scd2.replay_history, scd2.replay_customer_history)]
            load_facts(
                wh, src, "initial", customers, products, dates, None, INITIAL_MARK,
                advance_to=INITIAL_MARK, arrived_before=LATE_ARRIVAL,
            )
            for history in histories:
                history.result()
        _BUILDS[key] = wh
    return _BUILDS[key]


def customer_history_apply(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every customer, from the first load and all later copies of the customer source."""
    return history_warehouse(spark, root).customer_dim()


def late_sales(spark: SparkSession, root: str) -> DataFrame:
    """The facts that arrived after the first load although they are dated before its mark, and when their keys began."""
    wh = history_warehouse(spark, root)
    with bounded_tasks(spark):
        facts_added = late_sales_backfill(wh, sources(spark, root), LATE_ARRIVAL).facts
    products = wh.product_dim().select("p_id", F.col("valid_from").alias("product_valid_from"))
    customers = wh.customer_dim().select("c_id", F.col("valid_from").alias("customer_valid_from"))
    return facts_added.join(products, "p_id").join(customers, "c_id").select(
        *facts_added.columns, "product_valid_from", "customer_valid_from"
    )


def product_dimension_as_of(spark: SparkSession, root: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    return scd2.as_of(star_warehouse(spark, root).wh.product_dim(), day)


def current_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return scd2.current_rows(star_warehouse(spark, root).wh.product_dim())


def snapshot_change_summary(spark: SparkSession, root: str) -> DataFrame:
    return scd2.change_summary(star_warehouse(spark, root).steps)


def snapshot_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    snap = sources(spark, root).product_snapshot
    per_row = snap.groupBy(*snap.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy("snapshot_date", "product_id")
        .agg(F.sum("__n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .filter(F.col("row_count") > 1)
    )


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """List-price changes of each product between consecutive snapshots it appears in.

    The product dimension does not track price, so this reads the snapshots
    directly. Keys with two distinct rows in a snapshot are left out of that
    snapshot, as the history does. One row per change: the product, the
    snapshot date of the new price, the old and new price.
    """
    snap = sources(spark, root).product_snapshot.distinct()
    single = snap.groupBy("snapshot_date", "product_id").agg(
        F.count(F.lit(1)).alias("__n"), F.min("list_price").alias("list_price")
    ).filter(F.col("__n") == 1)
    per_product = Window.partitionBy("product_id").orderBy("snapshot_date")
    with_previous = single.select(
        "product_id",
        "snapshot_date",
        F.lag("list_price").over(per_product).alias("old_price"),
        F.col("list_price").alias("new_price"),
    )
    return with_previous.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))


def product_table_sync(spark: SparkSession, root: str) -> DataFrame:
    """The product table brought to the newest snapshot: updated, extended and without products that are gone.

    A product with two distinct rows in the snapshot is held: it stays as it
    is, or stays missing. The new table goes to a new location.
    """
    src = sources(spark, root)
    newest = src.product_snapshot.agg(F.max("snapshot_date")).first()[0]
    synced = ["name", "product_number", "product_subcategory_id", "list_price"]
    rows = src.product_snapshot.filter(F.col("snapshot_date") == F.lit(newest)).select("product_id", *synced).distinct()
    source = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("versions"), F.first(F.struct(*synced)).alias("new"))
    product = src.product.select("product_id", *synced, *KEPT_PRODUCT_COLUMNS, F.lit(True).alias("present"))
    single = F.col("versions") == 1
    table = source.join(product, "product_id", "left").filter(single | F.col("present")).select(
        "product_id",
        *[F.when(single, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in synced],
        *KEPT_PRODUCT_COLUMNS,
    )
    return spark.read.schema(table.schema).parquet(full_refresh(table, scratch_path(spark, "product")))


# sale lines and facts ----------------------------------------------------------


def extract_sales(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_sales(sources(spark, root), until=INITIAL_MARK)


def incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    mark = base_warehouse(spark, root).wh.read_mark()
    return extract.extract_sales(sources(spark, root), after=mark)


def lookup_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    base = base_warehouse(spark, root)
    lines = extract_sales(spark, root)
    keyed = lookup_keys(lines, base.wh.customer_dim(), _initial_product_dim(base), base.wh.date_dim())
    return keyed.select("sales_order_detail_id", "customer_id", "product_id", "order_date", "c_id", "p_id", "d_id")


def lookup_current_keys(spark: SparkSession, root: str) -> DataFrame:
    base = base_warehouse(spark, root)
    lines = incremental_extract(spark, root)
    products = current(base.wh.product_dim_as_of(INCREMENTAL_SNAPSHOT))
    keyed = lookup_keys(lines, current(base.wh.customer_dim()), products, base.wh.date_dim())
    return keyed.select("sales_order_detail_id", "customer_id", "product_id", "order_date", "c_id", "p_id", "d_id")


def failed_lookup_counts(spark: SparkSession, root: str) -> DataFrame:
    keyed = lookup_fact_keys(spark, root)
    counted = keyed.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in ["c_id", "p_id", "d_id"]])
    return counted.selectExpr("stack(3, 'c_id', c_id, 'p_id', p_id, 'd_id', d_id) AS (key_name, failed)").select(
        "key_name", F.col("failed").cast("bigint")
    )


def fact_grain_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_groups(
        extract_sales(spark, root), ["sales_order_id", "product_id", "customer_id", "order_date"], "line_count"
    )


def surplus_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.surplus_rows(
        extract_sales(spark, root), ["customer_id", "product_id", "order_date", "line_total", "order_qty"]
    )


def late_rows_missed_by_mark(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root)
    late = src.order_header.filter(F.col("loaded_at") >= F.lit(LATE_ARRIVAL).cast("timestamp_ntz")).select(
        "sales_order_id", "loaded_at"
    )
    lines = extract_sales(spark, root).groupBy("sales_order_id", "order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    return lines.join(late, "sales_order_id").select("sales_order_id", "order_date", "loaded_at", "lines")


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Orders per whole days between order date and arrival in the source.

    ``orders_within`` is the running count of orders that arrived at most
    that many days late: the share a date-based incremental load with that
    lookback would still catch. The running sum runs over the aggregated
    lags, one row per distinct lag.
    """
    lag = F.datediff(F.to_date("loaded_at"), F.to_date("order_date"))
    per_lag = sources(spark, root).order_header.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )
    running = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    return per_lag.select("lag_days", "orders", F.sum("orders").over(running).cast("bigint").alias("orders_within"))


def orphan_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root)
    orders = src.order_header.select("sales_order_id", F.lit(True).alias("__order"))
    known = (
        src.product.select("product_id")
        .unionByName(src.product_snapshot.select("product_id"))
        .distinct()
        .withColumn("__product", F.lit(True))
    )
    flagged = (
        src.order_detail.select("sales_order_detail_id", "sales_order_id", "product_id")
        .join(orders, "sales_order_id", "left")
        .join(known, "product_id", "left")
        .select(
            "sales_order_detail_id",
            "sales_order_id",
            "product_id",
            F.col("__order").isNull().alias("missing_order"),
            F.col("__product").isNull().alias("missing_product"),
        )
        .filter(F.col("missing_order") | F.col("missing_product"))
    )
    return flagged.dropDuplicates(["sales_order_detail_id"])


def initial_star_load_job(spark: SparkSession, root: str) -> DataFrame:
    return base_warehouse(spark, root).initial.facts


def incremental_fact_load_job(spark: SparkSession, root: str) -> DataFrame:
    return star_warehouse(spark, root).incremental.facts


def next_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    mark = star_warehouse(spark, root).incremental.mark
    return spark.createDataFrame([(mark,)], "mark date")


def full_fact_load_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "full"))
    with bounded_tasks(spark):
        return full_fact_load(wh, sources(spark, root)).facts


def fact_totals(spark: SparkSession, root: str) -> DataFrame:
    star = star_warehouse(spark, root)
    return reports.fact_totals({"initial": star.initial.facts, "incremental": star.incremental.facts})


def load_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return star_warehouse(spark, root).wh.audit().select("batch", "rows_loaded", "quarantined", "logged_at")


def daily_incremental_replay(spark: SparkSession, root: str, until: dt.date = DAILY_UNTIL) -> DataFrame:
    """One incremental run per day from the day after the mark to ``until``."""
    base = base_warehouse(spark, root)
    src = sources(spark, root)
    wh = clone_warehouse(base.wh, scratch_path(spark, "daily"))
    mark = wh.read_mark()
    with bounded_tasks(spark):
        staged = store_by_day(stage_current_lines(wh, src, mark, until), scratch_path(spark, "days"))
    day = mark + dt.timedelta(days=1)
    load_ids = []
    while day <= until:
        load = incremental_fact_load(wh, src, until=day, batch=f"daily {day}", staged=staged, mark=mark)
        load_ids.append(load.load_id)
        mark = load.mark
        day += dt.timedelta(days=1)
    return wh.facts(load_ids)


def mark_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Sale-line pairs not loaded exactly once by the initial and incremental loads."""
    star = star_warehouse(spark, root)
    src = sources(spark, root)
    keys = ["sales_order_id", "product_id"]
    loaded = _all_facts(star).groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("loads"))
    lines = extract.extract_sales(src).select(*keys).distinct().withColumn("in_source", F.lit(True))
    held = (
        star.wh.quarantine()
        .filter(F.col("load_id").isin(star.initial.load_id, star.incremental.load_id))
        .select(*keys)
        .distinct()
        .withColumn("quarantined", F.lit(True))
    )
    both = lines.join(loaded, keys, "full_outer").join(held, keys, "left")
    return both.select(
        *keys,
        F.coalesce("in_source", F.lit(False)).alias("in_source"),
        F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
        F.coalesce("quarantined", F.lit(False)).alias("quarantined"),
    ).filter(~F.col("in_source") | (F.col("loads") != 1))


# reports -------------------------------------------------------------------------


def cheapest_purchases(spark: SparkSession, root: str) -> DataFrame:
    base = base_warehouse(spark, root)
    return export.cheapest(base.initial.facts, base.wh.customer_dim())


def cheapest_purchases_json(spark: SparkSession, root: str) -> DataFrame:
    base = base_warehouse(spark, root)
    return export.purchases_json(base.initial.facts, base.wh.customer_dim())


def customer_purchases_json(spark: SparkSession, root: str) -> DataFrame:
    """The purchases of the customer named on rank 1 of the cheapest purchases."""
    base = base_warehouse(spark, root)
    first = export.cheapest(base.initial.facts, base.wh.customer_dim()).filter(F.col("rank") == 1).first()
    name = first["name"] if first else ""
    return export.customer_purchases_json(base.initial.facts, base.wh.customer_dim(), name)


def nested_purchases_export(spark: SparkSession, root: str) -> DataFrame:
    base = base_warehouse(spark, root)
    out = scratch_path(spark, "purchases-json")
    export.write_json_lines(export.nested_purchases(base.initial.facts, base.wh.customer_dim()), "json", out)
    lines = export.read_json_lines(spark, out)
    return lines.select(F.get_json_object("json", "$.CustomerID").cast("bigint").alias("customer_id"), "json")


def product_json_export(spark: SparkSession, root: str) -> DataFrame:
    base = base_warehouse(spark, root)
    out = scratch_path(spark, "products-json")
    export.write_json_lines(export.product_export(_initial_product_dim(base)), "json", out)
    lines = export.read_json_lines(spark, out)
    return lines.select(
        F.get_json_object("json", "$.ProductID").cast("bigint").alias("product_id"),
        F.get_json_object("json", "$.P_ID").cast("bigint").alias("p_id"),
        "json",
    )


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    star = star_warehouse(spark, root)
    return reports.revenue_by_category_month(_all_facts(star), star.wh.product_dim())


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    star = star_warehouse(spark, root)
    return reports.revenue_by_city(_all_facts(star), star.wh.customer_dim())


def weekday_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    star = star_warehouse(spark, root)
    return reports.weekday_sales_profile(_all_facts(star), star.wh.date_dim())


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    star = star_warehouse(spark, root)
    return reports.top_customers_by_revenue(_all_facts(star), star.wh.customer_dim())


def loaded_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of the first and the incremental load."""
    return _all_facts(star_warehouse(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(loaded_facts(spark, root))


def extreme_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Range and outliers of every amount and date column of products and orders."""
    src = sources(spark, root)
    return profile_ranges({table: (src.table(table), columns) for table, columns in RANGED_COLUMNS.items()})


def sales_by_product_version(spark: SparkSession, root: str) -> DataFrame:
    star = star_warehouse(spark, root)
    return reports.sales_by_product_version(_all_facts(star), star.wh.product_dim())


# data quality ----------------------------------------------------------------------


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root)
    parts = [quality.null_profile(src.table(name), name) for name in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root)
    parts = [quality.value_frequencies(src.table(t), t, cols) for t, cols in PROFILED_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.identical_copies(sources(spark, root).order_detail, "sales_order_detail_id", "copies")


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root)
    return quality.distinct_count_profile(src.order_header, "order_header").unionByName(
        quality.distinct_count_profile(src.order_detail, "order_detail")
    )


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Declared rules checked on the staged customer, product and fact rows."""
    src = sources(spark, root)
    base = base_warehouse(spark, root)
    customers = extract.extract_customers(src)
    products = extract.enrich_product_hierarchy(src)
    lines = extract.extract_sales(src, until=INITIAL_MARK)
    staged = lookup_keys(lines, base.wh.customer_dim(), _initial_product_dim(base), base.wh.date_dim()).select(
        "sales_order_id", "sales_order_detail_id", "customer_id", "product_id", "order_date", "c_id", "p_id", "d_id",
        "line_total",
    )
    return (
        quality.check_constraints(
            customers, "d_customer", customers.columns, {"name": 100, "city": 30}, [["customer_id"]]
        )
        .unionByName(
            quality.check_constraints(
                products,
                "d_product",
                products.columns,
                {"product_name": 50, "product_number": 25, "product_category": 50, "product_subcategory": 50},
                [["product_id"]],
            )
        )
        .unionByName(
            quality.check_constraints(staged, "f_sales", staged.columns, {}, [["c_id", "p_id", "d_id", "sales_order_id"]])
        )
    )


# files and documents ------------------------------------------------------------------


def sensor_log_import(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings, written with the rejected lines beside them."""
    out = scratch_path(spark, "sensor")
    readings, rejected = sensor.type_sensor_log(sources(spark, root).sensor_lines)
    rejected.write.parquet(f"{out}/rejected")
    readings.write.parquet(f"{out}/readings")
    return spark.read.schema(sensor.READING_SCHEMA).parquet(f"{out}/readings")


def sensor_reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """When each device logged nothing although readings were due every two minutes."""
    return sensor.reading_gaps(sensor.type_sensor_log(sources(spark, root).sensor_lines)[0], interval_seconds=120)


def sensor_conversion_losses(spark: SparkSession, root: str) -> DataFrame:
    return sensor.conversion_losses(sources(spark, root).sensor_lines)


def _staff(spark: SparkSession, root: str):
    return staff.import_staff(sources(spark, root).staff_docs)


def staff_json_import(spark: SparkSession, root: str) -> DataFrame:
    """Typed staff rows, written with the quarantined documents and elements beside them."""
    out = scratch_path(spark, "staff")
    rows, rejects = _staff(spark, root)
    rejects.write.parquet(f"{out}/rejects")
    rows.write.parquet(f"{out}/rows")
    return spark.read.schema(staff.STAFF_SCHEMA).parquet(f"{out}/rows")


def staff_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _staff(spark, root)[1]


def staff_json_export(spark: SparkSession, root: str) -> DataFrame:
    return staff.export_staff(_staff(spark, root)[0])


def survey_attributes(spark: SparkSession, root: str) -> DataFrame:
    return survey.survey_attributes(sources(spark, root).person)


def survey_listing(spark: SparkSession, root: str) -> DataFrame:
    return survey.survey_listing(sources(spark, root).person)


def survey_totals(spark: SparkSession, root: str) -> DataFrame:
    return survey.survey_totals(sources(spark, root).person)


def survey_text_count(spark: SparkSession, root: str) -> DataFrame:
    return survey.xml_text_count(sources(spark, root).person, SURVEY_NEEDLES)



# DuckDB SQL over the source tables (registered as views) for the checks and reports above.
FACT_GRAIN_DUPLICATES_SQL = f"""
SELECT sales_order_id, product_id, customer_id, order_date, count(*) AS line_count
FROM ({extract.EXTRACT_SALES_SQL}) s
GROUP BY sales_order_id, product_id, customer_id, order_date
HAVING count(*) > 1
"""

SURPLUS_FACT_ROWS_SQL = f"""
SELECT count(*) AS total_rows,
       count(DISTINCT (customer_id, product_id, order_date, line_total, order_qty)) AS distinct_rows,
       count(*) - count(DISTINCT (customer_id, product_id, order_date, line_total, order_qty)) AS surplus_rows
FROM ({extract.EXTRACT_SALES_SQL}) s
"""

LATE_ROWS_MISSED_BY_MARK_SQL = f"""
SELECT s.sales_order_id, s.order_date, h.loaded_at, count(*) AS lines
FROM ({extract.EXTRACT_SALES_SQL}) s
JOIN order_header h ON h.sales_order_id = s.sales_order_id
WHERE h.loaded_at >= TIMESTAMP '2014-01-01 00:00:00'
GROUP BY s.sales_order_id, s.order_date, h.loaded_at
"""

ORPHAN_DETAIL_ROWS_SQL = """
SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, missing_order, missing_product
FROM (
    SELECT d.sales_order_detail_id, d.sales_order_id, d.product_id,
           d.sales_order_id NOT IN (SELECT sales_order_id FROM order_header) AS missing_order,
           d.product_id NOT IN (SELECT product_id FROM product UNION SELECT product_id FROM product_snapshot)
               AS missing_product
    FROM order_detail d) o
WHERE missing_order OR missing_product
"""

DUPLICATE_DETAIL_ROWS_SQL = """
SELECT sales_order_detail_id, count(*) AS copies,
       count(DISTINCT (sales_order_id, product_id, order_qty, unit_price, unit_price_discount, modified_at)) = 1
           AS identical
FROM order_detail
GROUP BY sales_order_detail_id
HAVING count(*) > 1
"""

SNAPSHOT_DUPLICATE_KEYS_SQL = """
SELECT snapshot_date, product_id, count(*) AS row_count,
       count(DISTINCT (snapshot_date, product_id, name, product_number, product_subcategory_id, list_price))
           AS versions
FROM product_snapshot
GROUP BY snapshot_date, product_id
HAVING count(*) > 1
"""

VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
    f"count(*) AS frequency FROM {table} GROUP BY {column}"
    for table, columns in PROFILED_COLUMNS.items()
    for column in columns
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
    f"count(*) FILTER (WHERE {field.name} IS NULL) AS null_count, count(*) AS row_count FROM {table}"
    for table in PROFILED_TABLES
    for field in schema(SOURCE_SCHEMAS[table]).fields
)

SURVEY_TEXT_COUNT_SQL = """
SELECT 'Bachelors' AS needle, count(*) FILTER (WHERE contains(demographics, 'Bachelors')) AS persons FROM person
UNION ALL
SELECT 'Graduate Degree', count(*) FILTER (WHERE contains(demographics, 'Graduate Degree')) FROM person
"""

CHEAPEST_PURCHASES_SQL = f"""
WITH f AS ({INITIAL_STAR_LOAD_SQL}),
cd AS ({CUSTOMER_DIMENSION_LOAD_SQL}),
r AS (
    SELECT row_number() OVER (ORDER BY f.line_total, f.customer_id, f.sales_order_id, f.product_id) AS rank,
           cd.name, cd.city, f.customer_id, f.line_total AS purchase
    FROM f JOIN cd ON cd.c_id = f.c_id)
SELECT CAST(rank AS INTEGER) AS rank, name, city, customer_id, purchase FROM r WHERE rank <= 10
"""

ARRIVAL_LAG_PROFILE_SQL = """
SELECT lag_days, orders, CAST(sum(orders) OVER (ORDER BY lag_days) AS BIGINT) AS orders_within
FROM (
    SELECT date_diff('day', CAST(order_date AS DATE), CAST(loaded_at AS DATE)) AS lag_days, count(*) AS orders
    FROM order_header
    GROUP BY 1) l
"""

PRODUCT_TABLE_SYNC_SQL = """
WITH s AS (
    SELECT DISTINCT product_id, name, product_number, product_subcategory_id, list_price FROM product_snapshot
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshot)),
held AS (SELECT product_id FROM s GROUP BY product_id HAVING count(*) > 1)
SELECT s.*, p.color, p.size, p.weight, p.standard_cost, p.sell_start_date, p.sell_end_date
FROM s LEFT JOIN product p USING (product_id) WHERE product_id NOT IN (FROM held)
UNION ALL
SELECT product_id, name, product_number, product_subcategory_id, list_price, color, size, weight, standard_cost,
       sell_start_date, sell_end_date
FROM product WHERE product_id IN (FROM held)
"""

PRODUCT_PRICE_CHANGES_SQL = """
WITH single AS (
    SELECT snapshot_date, product_id, min(list_price) AS list_price
    FROM (SELECT DISTINCT * FROM product_snapshot) d
    GROUP BY snapshot_date, product_id
    HAVING count(*) = 1),
prev AS (
    SELECT product_id, snapshot_date,
           lag(list_price) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS old_price,
           list_price AS new_price
    FROM single)
SELECT product_id, snapshot_date, old_price, new_price FROM prev
WHERE old_price IS NOT NULL AND old_price <> new_price
"""

# The incremental load keys products to the open versions of the history up to
# the incremental snapshot; the reports read the initial and incremental facts.
_HISTORY_TO_INCREMENTAL_SQL = scd2._history_sql(
    PRODUCT_DIMENSION_INIT_SQL, [d for d in scd2.SNAPSHOT_DATES if d <= INCREMENTAL_SNAPSHOT.isoformat()]
)
_OPEN_PRODUCT_KEYS_SQL = (
    f"SELECT product_id, p_id FROM ({_HISTORY_TO_INCREMENTAL_SQL}) h WHERE valid_to = DATE '2099-12-31'"
)
INCREMENTAL_FACT_LOAD_SQL = loaded_facts_sql(extract.INCREMENTAL_EXTRACT_SQL, _OPEN_PRODUCT_KEYS_SQL)
_ALL_FACTS_SQL = f"({INITIAL_STAR_LOAD_SQL}) UNION ALL ({INCREMENTAL_FACT_LOAD_SQL})"

FACT_TOTALS_SQL = f"""
SELECT 'initial' AS load, count(*) AS fact_rows, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,4)) AS line_total_sum,
       CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS order_qty_sum
FROM ({INITIAL_STAR_LOAD_SQL}) i
UNION ALL
SELECT 'incremental', count(*), CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,4)), CAST(coalesce(sum(order_qty), 0) AS BIGINT)
FROM ({INCREMENTAL_FACT_LOAD_SQL}) n
"""

NEXT_HIGH_WATER_MARK_SQL = f"""
SELECT coalesce(max(calendar_date), DATE '2013-12-31') AS mark FROM ({INCREMENTAL_FACT_LOAD_SQL}) n
"""

REVENUE_BY_CITY_SQL = f"""
SELECT cd.city, CAST(sum(f.line_total) AS DECIMAL(38,4)) AS revenue, count(DISTINCT f.customer_id) AS customers,
       count(*) AS fact_rows
FROM ({_ALL_FACTS_SQL}) f JOIN ({CUSTOMER_DIMENSION_LOAD_SQL}) cd ON cd.c_id = f.c_id
GROUP BY cd.city
"""

WEEKDAY_SALES_PROFILE_SQL = f"""
SELECT CAST(dayofweek(f.calendar_date) + 1 AS SMALLINT) AS week_day_number, dayname(f.calendar_date) AS week_day_name,
       CAST(sum(f.line_total) AS DECIMAL(38,4)) AS revenue, count(DISTINCT f.sales_order_id) AS orders,
       count(*) AS fact_rows
FROM ({_ALL_FACTS_SQL}) f
GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH per AS (
    SELECT customer_id, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue, count(DISTINCT sales_order_id) AS orders
    FROM ({_ALL_FACTS_SQL}) f GROUP BY customer_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank FROM per)
SELECT CAST(r.rank AS INTEGER) AS rank, r.customer_id, cd.name, r.revenue, r.orders
FROM ranked r LEFT JOIN ({CUSTOMER_DIMENSION_LOAD_SQL}) cd ON cd.customer_id = r.customer_id
WHERE r.rank <= 10
"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT h.product_category, CAST(year(f.calendar_date) AS INTEGER) AS year, CAST(month(f.calendar_date) AS INTEGER) AS month,
       CAST(sum(f.line_total) AS DECIMAL(38,4)) AS revenue, CAST(sum(f.order_qty) AS BIGINT) AS quantity,
       count(*) AS fact_rows
FROM ({_ALL_FACTS_SQL}) f JOIN ({scd2.SCD2_HISTORY_REPLAY_SQL}) h ON h.p_id = f.p_id
GROUP BY 1, 2, 3
"""

SALES_BY_PRODUCT_VERSION_SQL = f"""
SELECT h.product_id, h.valid_from, h.product_name, count(*) AS fact_rows,
       CAST(sum(f.line_total) AS DECIMAL(38,4)) AS revenue
FROM ({_ALL_FACTS_SQL}) f JOIN ({scd2.SCD2_HISTORY_REPLAY_SQL}) h ON h.p_id = f.p_id
GROUP BY 1, 2, 3
"""

# A day-by-day replay appends exactly the rows of one incremental run, and a
# restarted load ends with the initial plus one incremental run.
DAILY_INCREMENTAL_REPLAY_SQL = INCREMENTAL_FACT_LOAD_SQL
INCREMENTAL_LOAD_RESTART_SQL = (
    f"SELECT * FROM ({INITIAL_STAR_LOAD_SQL}) i UNION ALL SELECT * FROM ({INCREMENTAL_FACT_LOAD_SQL}) n"
)
# The stream loads every sale line of any date against the open versions.
FACT_STREAM_LOAD_SQL = loaded_facts_sql(extract.ALL_SALE_LINES_SQL, _OPEN_PRODUCT_KEYS_SQL)

LOOKUP_CURRENT_KEYS_SQL = f"""
SELECT l.sales_order_detail_id, l.customer_id, l.product_id, l.order_date, cd.c_id, pd.p_id,
       CASE WHEN l.order_date BETWEEN DATE '2010-01-01' AND DATE '2021-03-19'
            THEN CAST(date_diff('day', DATE '2010-01-01', l.order_date) + 1 AS INTEGER) END AS d_id
FROM ({extract.INCREMENTAL_EXTRACT_SQL}) l
LEFT JOIN ({CUSTOMER_DIMENSION_LOAD_SQL}) cd ON cd.customer_id = l.customer_id
LEFT JOIN ({_OPEN_PRODUCT_KEYS_SQL}) pd ON pd.product_id = l.product_id
"""


def _rules_sql(table: str, source: str, not_null: list[str], max_len: dict[str, int], unique: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM ({source}) t"
        for c in not_null
    ]
    parts += [
        f"SELECT '{table}', 'max_len', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM ({source}) t"
        for c, n in max_len.items()
    ]
    keyed = " AND ".join(f"{c} IS NOT NULL" for c in unique)
    parts.append(
        f"SELECT '{table}', 'unique', '{','.join(unique)}', coalesce(sum(n - 1), 0) FROM "
        f"(SELECT count(*) AS n FROM ({source}) t WHERE {keyed} GROUP BY {', '.join(unique)}) g"
    )
    return "\nUNION ALL\n".join(parts)


_STAGED_FACTS_SQL = f"""
SELECT k.sales_order_id, k.sales_order_detail_id, k.customer_id, k.product_id, k.order_date, k.c_id, k.p_id, k.d_id,
       k.line_total
FROM ({facts._keyed_lines_sql(extract.EXTRACT_SALES_SQL)}) k
"""
CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        _rules_sql(
            "d_customer", extract.EXTRACT_CUSTOMERS_SQL, ["customer_id", "name", "city"],
            {"name": 100, "city": 30}, ["customer_id"],
        ),
        _rules_sql(
            "d_product", extract.ENRICH_PRODUCT_HIERARCHY_SQL,
            ["product_id", "product_name", "product_number", "product_subcategory", "product_category"],
            {"product_name": 50, "product_number": 25, "product_category": 50, "product_subcategory": 50},
            ["product_id"],
        ),
        _rules_sql(
            "f_sales", _STAGED_FACTS_SQL,
            ["sales_order_id", "sales_order_detail_id", "customer_id", "product_id", "order_date", "c_id", "p_id",
             "d_id", "line_total"],
            {}, ["c_id", "p_id", "d_id", "sales_order_id"],
        ),
    ]
)

_FAILED = "line_total IS NULL OR c_id IS NULL OR p_id IS NULL OR d_id IS NULL"
MARK_GAP_CHECK_SQL = f"""
WITH q AS (
    SELECT DISTINCT sales_order_id, product_id FROM ({facts._keyed_lines_sql(extract.EXTRACT_SALES_SQL)}) k
    WHERE {_FAILED}
    UNION
    SELECT DISTINCT sales_order_id, product_id
    FROM ({facts._keyed_lines_sql(extract.INCREMENTAL_EXTRACT_SQL, _OPEN_PRODUCT_KEYS_SQL)}) k
    WHERE {_FAILED}),
src AS (SELECT DISTINCT sales_order_id, product_id FROM ({extract.ALL_SALE_LINES_SQL}) l),
loaded AS (SELECT sales_order_id, product_id, count(*) AS loads FROM ({_ALL_FACTS_SQL}) f GROUP BY 1, 2),
both_sides AS (
    SELECT coalesce(s.sales_order_id, l.sales_order_id) AS sales_order_id,
           coalesce(s.product_id, l.product_id) AS product_id,
           s.sales_order_id IS NOT NULL AS in_source, coalesce(l.loads, 0) AS loads
    FROM src s FULL OUTER JOIN loaded l ON l.sales_order_id = s.sales_order_id AND l.product_id = s.product_id)
SELECT b.sales_order_id, b.product_id, b.in_source, b.loads, q.sales_order_id IS NOT NULL AS quarantined
FROM both_sides b LEFT JOIN q ON q.sales_order_id = b.sales_order_id AND q.product_id = b.product_id
WHERE NOT b.in_source OR b.loads <> 1
"""


def _extremes_sql(table: str, column: str) -> str:
    """DuckDB SQL of one column's range, by sorting it."""
    kind = {f.name: f.dataType.typeName() for f in schema(SOURCE_SCHEMAS[table]).fields}[column]
    is_day = kind in ("date", "timestamp_ntz")
    value = f"date_diff('day', DATE '1970-01-01', CAST({column} AS DATE))" if is_day else column
    exact = f"CAST({value} AS DECIMAL(38,6))"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(v) AS value_count, CAST(min(v) AS DOUBLE) AS minimum,
       CAST(min(v) FILTER (WHERE place = (n + 3) // 4) AS DOUBLE) AS q1,
       CAST(min(v) FILTER (WHERE place = (2 * n + 3) // 4) AS DOUBLE) AS median,
       CAST(min(v) FILTER (WHERE place = (3 * n + 3) // 4) AS DOUBLE) AS q3,
       CAST(max(v) AS DOUBLE) AS maximum,
       count(*) FILTER (WHERE 2 * v < 5 * low - 3 * high OR 2 * v > 5 * high - 3 * low) AS outliers
FROM (
    SELECT *, min(v) FILTER (WHERE place = (n + 3) // 4) OVER () AS low, min(v) FILTER (WHERE place = (3 * n + 3) // 4) OVER () AS high
    FROM (
        SELECT {exact} AS v, row_number() OVER (ORDER BY {exact}) AS place, count(*) OVER () AS n
        FROM {table} WHERE {column} IS NOT NULL {'' if kind != 'double' else f'AND isfinite({column})'}) r) s"""


EXTREME_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    _extremes_sql(table, column) for table, columns in RANGED_COLUMNS.items() for column in columns
)
