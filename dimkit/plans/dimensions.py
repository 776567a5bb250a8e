"""First loads of the customer, product and date dimensions.

Each load checks its declared rules, sets violating rows aside, numbers the
rest with dense surrogate keys and writes the dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.expressions import date_parts
from dimkit.operators.keys import assign_surrogate_keys
from dimkit.plans.extract import CUSTOMER_ROWS_SQL, ENRICH_PRODUCT_HIERARCHY_SQL, customer_rows, enrich_product_hierarchy
from dimkit.session import OPEN_DATE
from dimkit.sources.catalog import Sources

FIRST_LOAD = dt.date(2011, 5, 31)
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_DAYS = 4095

# Declared text lengths of the dimension columns.
CUSTOMER_MAX_LEN = {"name": 100, "city": 30}
PRODUCT_MAX_LEN = {"product_name": 50, "product_number": 25, "product_category": 50, "product_subcategory": 50}


def _d(value: dt.date | str):
    return F.lit(str(value)).cast("date")


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule that a row breaks, NULL if it breaks none."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def split_by_rule(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantined)``: rows breaking a rule go aside with the first rule's name as ``reason``."""
    marked = df.withColumn("reason", first_broken_rule(rules))
    return marked.filter(F.col("reason").isNull()).drop("reason"), marked.filter(F.col("reason").isNotNull())


def customer_rules() -> list[tuple[str, Column]]:
    """The declared rules of the customer dimension, as conditions that a row breaks them."""
    return [
        ("name_null", F.col("name").isNull()),
        ("name_too_long", F.length("name") > CUSTOMER_MAX_LEN["name"]),
        ("city_null", F.col("city").isNull()),
        ("city_too_long", F.length("city") > CUSTOMER_MAX_LEN["city"]),
    ]


def customer_dimension_rows(src: Sources, valid_from: dt.date = FIRST_LOAD, open_date: str = OPEN_DATE):
    """Customer dimension rows and the quarantined customers.

    One row per customer: with several home addresses the one with the
    smallest address id is kept. Names over 100 characters and cities that
    are NULL or over 30 characters are quarantined. ``c_id`` numbers the
    remaining customers in ``customer_id`` order.
    """
    rows = customer_rows(src)
    one_per_customer = rows.groupBy("customer_id").agg(
        F.min_by(F.struct("name", "city"), "address_id").alias("__kept")
    )
    flat = one_per_customer.select("customer_id", "__kept.name", "__kept.city")
    kept, quarantined = split_by_rule(flat, customer_rules())
    keyed = assign_surrogate_keys(kept, "c_id", ["customer_id"])
    dim = keyed.select(
        "c_id", "customer_id", "name", "city", _d(valid_from).alias("valid_from"), _d(open_date).alias("valid_to")
    )
    return dim, quarantined


def product_dimension_rows(src: Sources, valid_from: dt.date = FIRST_LOAD, open_date: str = OPEN_DATE):
    """Initial type-2 product dimension rows and the quarantined products.

    Names over 50 or numbers over 25 characters are quarantined; ``p_id``
    numbers the rest in ``product_id`` order.
    """
    enriched = enrich_product_hierarchy(src)
    rules = [
        ("name_null", F.col("product_name").isNull()),
        ("name_too_long", F.length("product_name") > PRODUCT_MAX_LEN["product_name"]),
        ("number_null", F.col("product_number").isNull()),
        ("number_too_long", F.length("product_number") > PRODUCT_MAX_LEN["product_number"]),
    ]
    kept, quarantined = split_by_rule(enriched, rules)
    keyed = assign_surrogate_keys(kept, "p_id", ["product_id"])
    dim = keyed.select(
        "p_id",
        "product_id",
        "product_name",
        "product_number",
        "product_subcategory",
        "product_category",
        _d(valid_from).alias("valid_from"),
        _d(open_date).alias("valid_to"),
    )
    return dim, quarantined


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start`` to ``start + days``, both included.

    ``d_id`` is 1 for ``start``; names are English and Sunday is weekday 1.
    """
    ids = spark.range(days + 1)
    day = F.date_add(_d(start), F.col("id").cast("int"))
    parts = date_parts(day)
    return ids.select(
        (F.col("id") + 1).cast("int").alias("d_id"),
        day.alias("calendar_date"),
        parts["week_day_name"].alias("week_day_name"),
        parts["month_name"].alias("month_name"),
        parts["week_day_number"].alias("week_day_number"),
    )


# DuckDB SQL over the source tables (registered as views) for the first dimension loads;
# surrogate keys follow business-key order.
CUSTOMER_DIMENSION_LOAD_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY address_id) AS rn
    FROM ({CUSTOMER_ROWS_SQL}) c),
kept AS (
    SELECT customer_id, name, city FROM ranked
    WHERE rn = 1 AND length(name) <= 100 AND city IS NOT NULL AND length(city) <= 30)
SELECT row_number() OVER (ORDER BY customer_id) AS c_id, customer_id, name, city,
       DATE '2011-05-31' AS valid_from, DATE '2099-12-31' AS valid_to
FROM kept
"""

PRODUCT_DIMENSION_INIT_SQL = f"""
SELECT row_number() OVER (ORDER BY product_id) AS p_id, product_id, product_name, product_number,
       product_subcategory, product_category, DATE '2011-05-31' AS valid_from, DATE '2099-12-31' AS valid_to
FROM ({ENRICH_PRODUCT_HIERARCHY_SQL}) e
WHERE length(product_name) <= 50 AND length(product_number) <= 25
"""

DATE_DIMENSION_SQL = """
SELECT CAST(i + 1 AS INTEGER) AS d_id, CAST(DATE '2010-01-01' + CAST(i AS INTEGER) AS DATE) AS calendar_date,
       dayname(DATE '2010-01-01' + CAST(i AS INTEGER)) AS week_day_name,
       monthname(DATE '2010-01-01' + CAST(i AS INTEGER)) AS month_name,
       CAST(dayofweek(DATE '2010-01-01' + CAST(i AS INTEGER)) + 1 AS SMALLINT) AS week_day_number
FROM range(4096) t(i)
"""
