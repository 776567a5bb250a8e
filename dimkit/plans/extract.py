"""Extraction from the normalised source: customers, products and sale lines.

The sale-line extract joins order lines to their headers once on
``sales_order_id``; customer eligibility (individual, with a home address) is
decided with semi joins, so a person with two home addresses never doubles
a sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.functions.expressions import full_name, line_total
from dimkit.sources.catalog import Sources

HOME_ADDRESS = 2
NONE = "NONE"


def _date_lit(d: dt.date | str):
    return F.lit(str(d)).cast("date")


def _start_of_next_day(d: dt.date | str):
    """Midnight after ``d`` as a timestamp literal, so date bounds reach the scan."""
    day = d if isinstance(d, dt.date) else dt.date.fromisoformat(d)
    return F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")


def individual_shoppers(src: Sources) -> DataFrame:
    """Customers that are persons, not stores: ``customer_id, person_id``."""
    return src.shopper.filter(F.col("store_id").isNull()).select("customer_id", "person_id")


def home_addresses(src: Sources) -> DataFrame:
    return src.entity_address.filter(F.col("address_type_id") == HOME_ADDRESS).select(
        F.col("business_entity_id").alias("person_id"), "address_id"
    )


def customer_rows(src: Sources) -> DataFrame:
    """Extracted customers with the address id and middle name kept for later steps."""
    persons = src.person.select(
        F.col("business_entity_id").alias("person_id"), "first_name", "middle_name", "last_name"
    )
    cities = src.postal_address.select("address_id", "city")
    return (
        individual_shoppers(src)
        .join(persons, "person_id")
        .join(home_addresses(src), "person_id")
        .join(cities, "address_id")
        .select(
            "customer_id",
            full_name("first_name", "middle_name", "last_name").alias("name"),
            "city",
            "address_id",
            "middle_name",
        )
    )


def extract_customers(src: Sources) -> DataFrame:
    """Individual customers with full name and home city, one row per home address."""
    return customer_rows(src).select("customer_id", "name", "city")


def customers_without_middle_name(src: Sources) -> DataFrame:
    """The extracted customers whose middle name is NULL (empty text is a value)."""
    return customer_rows(src).filter(F.col("middle_name").isNull()).select("customer_id", "name", "city")


def customers_with_several_home_addresses(src: Sources) -> DataFrame:
    """Individual customers whose person exists and has two or more home-address rows."""
    counts = home_addresses(src).groupBy("person_id").agg(F.count(F.lit(1)).alias("home_addresses"))
    persons = src.person.select(F.col("business_entity_id").alias("person_id"))
    return (
        individual_shoppers(src)
        .join(persons, "person_id", "left_semi")
        .join(counts.filter(F.col("home_addresses") > 1), "person_id")
        .select("customer_id", F.col("home_addresses").cast("bigint"))
    )


def extract_products(src: Sources) -> DataFrame:
    """Every source product with id, name and number; category columns start NULL."""
    return src.product.select(
        "product_id",
        F.col("name").alias("product_name"),
        "product_number",
        F.lit(None).cast("string").alias("product_subcategory"),
        F.lit(None).cast("string").alias("product_category"),
    )


def enrich_hierarchy(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame, default: str = NONE
) -> DataFrame:
    """Add subcategory and category names through ``product_subcategory_id``.

    Both levels default to ``default`` when the id is NULL or matches nothing.
    The hierarchy tables are small, so Spark broadcasts them by its size rule.
    """
    subs = subcategories.select(
        "product_subcategory_id", F.col("name").alias("__sub_name"), F.col("product_category_id").alias("__cat_id")
    )
    cats = categories.select(F.col("product_category_id").alias("__cat_id"), F.col("name").alias("__cat_name"))
    return (
        products.join(subs, "product_subcategory_id", "left")
        .join(cats, "__cat_id", "left")
        .withColumn("product_subcategory", F.coalesce("__sub_name", F.lit(default)))
        .withColumn("product_category", F.coalesce("__cat_name", F.lit(default)))
        .drop("__sub_name", "__cat_name", "__cat_id")
    )


def enrich_product_hierarchy(src: Sources) -> DataFrame:
    """One row per source product with subcategory and category names, 'NONE' for gaps."""
    products = src.product.select(
        "product_id", F.col("name").alias("product_name"), "product_number", "product_subcategory_id"
    )
    return enrich_hierarchy(products, src.product_subcategory, src.product_category).select(
        "product_id", "product_name", "product_number", "product_subcategory", "product_category"
    )


def eligible_orders(
    src: Sources,
    after: dt.date | None = None,
    until: dt.date | None = None,
    arrived_from: str | None = None,
    arrived_before: str | None = None,
) -> DataFrame:
    """Online orders of individual customers with a home address, by order day.

    ``after`` and ``until`` bound the order day (exclusive and inclusive), the
    other two the time when the order reached the source (inclusive and
    exclusive). All are compared on raw timestamps so the filters reach the scan.
    """
    header = src.order_header.filter(F.col("online_order_flag"))
    if after is not None:
        header = header.filter(F.col("order_date") >= _start_of_next_day(after))
    if until is not None:
        header = header.filter(F.col("order_date") < _start_of_next_day(until))
    if arrived_from is not None:
        header = header.filter(F.col("loaded_at") >= F.lit(arrived_from).cast("timestamp_ntz"))
    if arrived_before is not None:
        header = header.filter(F.col("loaded_at") < F.lit(arrived_before).cast("timestamp_ntz"))
    persons = src.person.select(F.col("business_entity_id").alias("person_id"))
    with_home = home_addresses(src).select("person_id")
    customers = individual_shoppers(src).join(persons, "person_id", "left_semi").join(with_home, "person_id", "left_semi")
    return header.select("sales_order_id", "customer_id", F.to_date("order_date").alias("order_date")).join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )


def order_lines(src: Sources) -> DataFrame:
    return src.order_detail.select(
        "sales_order_id", "sales_order_detail_id", "product_id", "order_qty", "unit_price"
    )


def extract_sales(src: Sources, after: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Sale lines of eligible orders, one row per delivered order line, repeats kept.

    ``line_total`` is unit price times quantity (NULL without a price).
    """
    return (
        order_lines(src)
        .join(eligible_orders(src, after, until), "sales_order_id")
        .select(
            "sales_order_id",
            "sales_order_detail_id",
            "customer_id",
            "product_id",
            "order_date",
            "order_qty",
            line_total("unit_price", "order_qty").alias("line_total"),
        )
    )


# DuckDB SQL over the source tables (registered as views) stating what the extracts return.
CUSTOMER_ROWS_SQL = """
SELECT s.customer_id,
       p.first_name || ' ' || coalesce(p.middle_name, '') || ' ' || p.last_name AS name,
       a.city, e.address_id, p.middle_name
FROM shopper s
JOIN person p ON p.business_entity_id = s.person_id
JOIN entity_address e ON e.business_entity_id = s.person_id AND e.address_type_id = 2
JOIN postal_address a ON a.address_id = e.address_id
WHERE s.store_id IS NULL
"""

EXTRACT_CUSTOMERS_SQL = f"SELECT customer_id, name, city FROM ({CUSTOMER_ROWS_SQL}) c"

CUSTOMERS_WITHOUT_MIDDLE_NAME_SQL = (
    f"SELECT customer_id, name, city FROM ({CUSTOMER_ROWS_SQL}) c WHERE middle_name IS NULL"
)

CUSTOMERS_WITH_SEVERAL_HOME_ADDRESSES_SQL = """
SELECT s.customer_id, count(*) AS home_addresses
FROM shopper s
JOIN entity_address e ON e.business_entity_id = s.person_id AND e.address_type_id = 2
WHERE s.store_id IS NULL AND s.person_id IN (SELECT business_entity_id FROM person)
GROUP BY s.customer_id
HAVING count(*) > 1
"""

EXTRACT_PRODUCTS_SQL = """
SELECT product_id, name AS product_name, product_number,
       CAST(NULL AS VARCHAR) AS product_subcategory, CAST(NULL AS VARCHAR) AS product_category
FROM product
"""

ENRICH_PRODUCT_HIERARCHY_SQL = """
SELECT p.product_id, p.name AS product_name, p.product_number,
       coalesce(s.name, 'NONE') AS product_subcategory, coalesce(c.name, 'NONE') AS product_category
FROM product p
LEFT JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
LEFT JOIN product_category c ON c.product_category_id = s.product_category_id
"""

CATEGORY_DEFAULT_COUNTS_SQL = f"""
SELECT 'subcategory' AS level, count(*) FILTER (WHERE product_subcategory = 'NONE') AS none_count, count(*) AS total
FROM ({ENRICH_PRODUCT_HIERARCHY_SQL}) e
UNION ALL
SELECT 'category', count(*) FILTER (WHERE product_category = 'NONE'), count(*)
FROM ({ENRICH_PRODUCT_HIERARCHY_SQL}) e
"""


def _sale_lines_sql(date_filter: str) -> str:
    return f"""
SELECT d.sales_order_id, d.sales_order_detail_id, h.customer_id, d.product_id,
       CAST(h.order_date AS DATE) AS order_date, d.order_qty,
       CAST(d.unit_price * d.order_qty AS DECIMAL(19,4)) AS line_total
FROM order_detail d
JOIN order_header h ON h.sales_order_id = d.sales_order_id
WHERE h.online_order_flag AND {date_filter}
  AND h.customer_id IN (
      SELECT s.customer_id FROM shopper s
      WHERE s.store_id IS NULL
        AND s.person_id IN (SELECT business_entity_id FROM person)
        AND s.person_id IN (SELECT business_entity_id FROM entity_address WHERE address_type_id = 2))
"""


EXTRACT_SALES_SQL = _sale_lines_sql("CAST(h.order_date AS DATE) <= DATE '2013-12-31'")
INCREMENTAL_EXTRACT_SQL = _sale_lines_sql("CAST(h.order_date AS DATE) > DATE '2013-12-31'")
ALL_SALE_LINES_SQL = _sale_lines_sql("TRUE")
