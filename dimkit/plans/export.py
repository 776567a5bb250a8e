"""JSON output: flat rows, customers with nested purchases, and short reports as one text.

Large exports are JSON Lines, one object per row, written in parallel. Only
the bounded top-k reports are folded into a single JSON array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.operators.tables import top_k


def export_json(df: DataFrame, keys: dict[str, str]) -> Column:
    """A JSON object per row with ``keys`` (JSON key -> column) in the given order."""
    return F.to_json(F.struct(*[F.col(c).alias(k) for k, c in keys.items()]))


def write_json_lines(df: DataFrame, json_col: str, path: str) -> None:
    """Write one JSON object per line, in parallel files."""
    df.select(F.col(json_col).alias("value")).write.mode("errorifexists").text(path)


def read_json_lines(spark, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "json")


def product_export(dim: DataFrame) -> DataFrame:
    """Flat product objects: P_ID, ProductID, ProductName, ProductNumber, ProductCategory, ProductSubCategory."""
    keys = {
        "P_ID": "p_id",
        "ProductID": "product_id",
        "ProductName": "product_name",
        "ProductNumber": "product_number",
        "ProductCategory": "product_category",
        "ProductSubCategory": "product_subcategory",
    }
    return dim.select("product_id", "p_id", export_json(dim, keys).alias("json"))


def purchases(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows with the buying customer's name and city."""
    return facts.join(customers.select("c_id", "name", "city"), "c_id").select(
        "customer_id", "name", "city", "sales_order_id", "product_id", "line_total"
    )


def nested_purchases(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """One object per customer: Name, City, CustomerID and F, the purchases ascending.

    Purchases are aggregated per customer with a map-side combine; keys with
    NULL values are omitted.
    """
    rows = purchases(facts, customers)
    grouped = rows.groupBy("customer_id", "name", "city").agg(
        F.array_sort(F.collect_list(F.struct("line_total", "sales_order_id", "product_id"))).alias("__f")
    )
    obj = F.struct(
        F.col("name").alias("Name"),
        F.col("city").alias("City"),
        F.col("customer_id").alias("CustomerID"),
        F.transform("__f", lambda x: F.struct(x["line_total"].alias("Purchase"))).alias("F"),
    )
    return grouped.select("customer_id", F.to_json(obj).alias("json"))


def cheapest(facts: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` smallest purchases: ``rank, name, city, customer_id, purchase``.

    Ties are broken by customer, order and product. The top-k runs on the
    fact rows first, so only ``k`` rows meet the customer dimension.
    """
    order = [F.col("line_total"), F.col("customer_id"), F.col("sales_order_id"), F.col("product_id")]
    best = top_k(facts.select("c_id", "customer_id", "sales_order_id", "product_id", "line_total"), k, order)
    named = best.join(customers.select("c_id", "name", "city"), "c_id")
    return named.select(
        F.col("rank").cast("int"), "name", "city", "customer_id", F.col("line_total").cast("decimal(19,4)").alias("purchase")
    ).orderBy("rank")


def nest_adjacent(ranked: DataFrame) -> DataFrame:
    """Fold ranked purchases into one JSON array, merging consecutive rows of one customer.

    Consecutive rows with equal name, city and customer id form one object
    with their purchases in ``F``; a later repeat starts a new object. The
    input is a bounded top-k result, so the fold runs in one task. The result
    is one row whose ``json`` is NULL when there are no rows.
    """
    w = Window.orderBy("rank")
    same = (
        F.lag("name").over(w).eqNullSafe(F.col("name"))
        & F.lag("city").over(w).eqNullSafe(F.col("city"))
        & F.lag("customer_id").over(w).eqNullSafe(F.col("customer_id"))
    )
    starts = ranked.withColumn("__start", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    runs = starts.withColumn("__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    objects = runs.groupBy("__run").agg(
        F.min("rank").alias("__first"),
        F.first("name").alias("Name"),
        F.first("city").alias("City"),
        F.first("customer_id").alias("CustomerID"),
        F.array_sort(F.collect_list(F.struct("rank", "purchase"))).alias("__f"),
    )
    folded = objects.agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "__first",
                    F.struct(
                        "Name",
                        "City",
                        "CustomerID",
                        F.transform("__f", lambda x: F.struct(x["purchase"].alias("Purchase"))).alias("F"),
                    ).alias("obj"),
                )
            )
        ).alias("__objs")
    )
    arr = F.transform("__objs", lambda x: x["obj"])
    return folded.select(F.when(F.size("__objs") > 0, F.to_json(arr)).alias("json"))


def purchases_json(facts: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cheapest customer purchases as one nested JSON text."""
    return nest_adjacent(cheapest(facts, customers, k))


def customer_purchases_json(facts: DataFrame, customers: DataFrame, name: str, k: int = 10) -> DataFrame:
    """The ``k`` cheapest purchases of the customers named exactly ``name``, as one JSON text."""
    named = customers.filter(F.col("name") == F.lit(name))
    mine = facts.join(named.select("c_id"), "c_id", "left_semi")
    return nest_adjacent(cheapest(mine, named, k))
