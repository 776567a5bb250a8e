"""What promotions change, and which products are bought together: analyses over the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 500  # an order with more products is compared in blocks of about this size


def _month(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def promotion_uplift(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per promotion the sales of its products while it ran, and in as many days before it.

    ``bridge`` has one row per promotion and product. Sales meet promotions by
    product and month, never all with all; a promotion without sales has zeros.
    """
    promotion = ["promotion_name", "start_date", "end_date"]
    days = F.datediff("end_date", "start_date") + 1
    listed = bridge.select(*promotion, "product_id").distinct().withColumn("earlier", F.date_sub("start_date", days))
    listed = listed.filter(days > 0).withColumn("month", F.explode(F.sequence(_month("earlier"), _month("end_date"))))
    sales = facts.select("sales_order_id", "product_id", "calendar_date", "line_total", _month("calendar_date").alias("month"))
    met = sales.join(listed, ["product_id", "month"]).filter(F.col("calendar_date").between(F.col("earlier"), F.col("end_date")))
    during = F.col("calendar_date") >= F.col("start_date")
    per_order = met.groupBy(*promotion, during.alias("during"), "sales_order_id").agg(F.sum("line_total").alias("revenue"))
    totals = per_order.groupBy(*promotion).agg(
        F.sum(F.when(F.col("during"), F.col("revenue"))).alias("revenue"),
        F.count_if("during").alias("orders"),
        F.sum(F.when(~F.col("during"), F.col("revenue"))).alias("earlier_revenue"),
        F.count_if(~F.col("during")).alias("earlier_orders"),
    )
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(c)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return bridge.select(*promotion).distinct().join(totals, promotion, "left").select(
        *promotion, money("revenue"), count("orders"), money("earlier_revenue"), count("earlier_orders")
    )


def products_bought_together(facts: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that share an order, how often they do, and how much more often than chance.

    The products of an order are dealt to blocks of about ``block``, and each
    pair of blocks meets on its own. So the pairs of a very large order are made
    by many tasks, and counted there before they travel.
    """
    bought = facts.select("sales_order_id", "product_id").distinct()
    sizes = bought.groupBy("sales_order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = bought.join(sizes, "sales_order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first = dealt.select("sales_order_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("product_a"))
    second = dealt.select("sales_order_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    pairs = first.join(second, ["sales_order_id", "i", "j"]).filter("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    everything = facts.agg(F.countDistinct("sales_order_id").alias("all_orders"))
    lift = F.col("orders_together") * F.col("all_orders").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    counted = together.join(of("a"), "product_a").join(of("b"), "product_b").crossJoin(F.broadcast(everything))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# Pairs of products in the facts that the first and the incremental load make, given as the view ``facts``.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT sales_order_id, product_id FROM facts),
orders AS (SELECT product_id, count(*) AS n FROM bought GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(x.n) AS orders_a,
       any_value(y.n) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT sales_order_id) FROM facts) AS DOUBLE) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
JOIN orders x ON x.product_id = a.product_id JOIN orders y ON y.product_id = b.product_id
GROUP BY ALL
"""

# The sales of each promotion in the view ``bridge`` (promotion and product), from the view ``facts``.
PROMOTION_UPLIFT_SQL = """
WITH promotions AS (SELECT DISTINCT promotion_name, start_date, end_date FROM bridge),
met AS (
    SELECT p.*, f.sales_order_id, f.line_total, f.calendar_date >= p.start_date AS during
    FROM promotions p JOIN facts f
      ON f.calendar_date BETWEEN p.start_date - CAST(p.end_date - p.start_date + 1 AS INTEGER) AND p.end_date
     AND f.product_id IN (
         SELECT b.product_id FROM bridge b
         WHERE b.promotion_name = p.promotion_name AND b.start_date = p.start_date AND b.end_date = p.end_date))
SELECT promotion_name, start_date, end_date,
       coalesce(sum(line_total) FILTER (WHERE during), 0) AS revenue,
       count(DISTINCT sales_order_id) FILTER (WHERE during) AS orders,
       coalesce(sum(line_total) FILTER (WHERE NOT during), 0) AS earlier_revenue,
       count(DISTINCT sales_order_id) FILTER (WHERE NOT during) AS earlier_orders
FROM promotions LEFT JOIN met USING (promotion_name, start_date, end_date)
GROUP BY ALL
"""
