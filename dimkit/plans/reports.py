"""Reports over the fact table and its dimensions.

Each report aggregates the facts by their surrogate key first (partial,
map-side aggregation), joins the much smaller result to the dimension, and
aggregates again by the report's attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.operators.tables import top_k

SUM_MONEY = "decimal(38,4)"


def fact_totals(loads: dict[str, DataFrame]) -> DataFrame:
    """Row count and exact measure sums per named load."""
    parts = [
        facts.agg(
            F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
            F.coalesce(F.sum("line_total"), F.lit(0)).cast(SUM_MONEY).alias("line_total_sum"),
            F.coalesce(F.sum("order_qty"), F.lit(0)).cast("bigint").alias("order_qty_sum"),
        ).select(F.lit(name).alias("load"), "*")
        for name, facts in loads.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_by_category_month(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, quantity and rows per product category and calendar month."""
    per_product = facts.groupBy("p_id", F.year("calendar_date").alias("year"), F.month("calendar_date").alias("month")).agg(
        F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("quantity"), F.count(F.lit(1)).alias("fact_rows")
    )
    joined = per_product.join(products.select("p_id", "product_category"), "p_id")
    return joined.groupBy("product_category", "year", "month").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("fact_rows").cast("bigint").alias("fact_rows"),
    ).select("product_category", F.col("year").cast("int"), F.col("month").cast("int"), "revenue", "quantity", "fact_rows")


def revenue_by_city(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, distinct buying customers and rows per city as stored."""
    per_customer = facts.groupBy("c_id").agg(F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("fact_rows"))
    joined = per_customer.join(customers.select("c_id", "customer_id", "city"), "c_id")
    return joined.groupBy("city").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("fact_rows").cast("bigint").alias("fact_rows"),
    )


def weekday_sales_profile(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, distinct orders and rows per weekday (Sunday = 1).

    An order has one day, so its distinct orders per day add up per weekday.
    """
    per_day = facts.groupBy("d_id").agg(
        F.sum("line_total").alias("revenue"),
        F.count_distinct("sales_order_id").alias("orders"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    joined = per_day.join(F.broadcast(dates.select("d_id", "week_day_number", "week_day_name")), "d_id")
    return joined.groupBy("week_day_number", "week_day_name").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("fact_rows").cast("bigint").alias("fact_rows"),
    ).select(F.col("week_day_number").cast("smallint"), "week_day_name", "revenue", "orders", "fact_rows")


def top_customers_by_revenue(facts: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest revenue, ties to the smaller id."""
    per_customer = facts.groupBy("customer_id").agg(
        F.sum("line_total").cast(SUM_MONEY).alias("revenue"), F.count_distinct("sales_order_id").cast("bigint").alias("orders")
    )
    best = top_k(per_customer, k, [F.col("revenue").desc(), F.col("customer_id").asc()])
    names = customers.select("customer_id", "name").join(best.select("customer_id"), "customer_id", "left_semi")
    return (
        best.join(names, "customer_id", "left")
        .select(F.col("rank").cast("int"), "customer_id", "name", "revenue", "orders")
        .orderBy("rank")
    )


def sales_by_product_version(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rows and revenue per product dimension version that facts name."""
    per_version = facts.groupBy("p_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"), F.sum("line_total").cast(SUM_MONEY).alias("revenue")
    )
    return per_version.join(products.select("p_id", "product_id", "valid_from", "product_name"), "p_id").select(
        "product_id", "valid_from", "product_name", "fact_rows", "revenue"
    )
