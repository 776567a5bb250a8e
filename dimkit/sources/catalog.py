"""Declared schemas of the normalised source and a reader that checks them.

Each source table is one Parquet dataset ``<root>/<name>.parquet``. A load
validates every table it reads against its declaration before using it, so a
renamed or retyped column fails fast instead of producing NULL keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimkit.schemas import schema

# Declared column types of the source tables, in Spark DDL.
SOURCE_SCHEMAS: dict[str, str] = {
    "product_category": "product_category_id int, name string, modified_at timestamp_ntz",
    "product_subcategory": "product_subcategory_id int, product_category_id int, name string, modified_at timestamp_ntz",
    "product": (
        "product_id bigint, name string, product_number string, product_subcategory_id int, color string, "
        "size string, weight double, standard_cost decimal(19,4), list_price decimal(19,4), "
        "sell_start_date date, sell_end_date date, modified_at timestamp_ntz"
    ),
    "product_snapshot": (
        "snapshot_date date, product_id bigint, name string, product_number string, "
        "product_subcategory_id int, list_price decimal(19,4)"
    ),
    "person": (
        "business_entity_id bigint, person_type string, title string, first_name string, middle_name string, "
        "last_name string, suffix string, email_promotion int, demographics string, modified_at timestamp_ntz"
    ),
    "shopper": (
        "customer_id bigint, person_id bigint, store_id bigint, territory_id int, account_number string, "
        "modified_at timestamp_ntz"
    ),
    "entity_address": "business_entity_id bigint, address_id bigint, address_type_id int, modified_at timestamp_ntz",
    "postal_address": (
        "address_id bigint, address_line1 string, address_line2 string, city string, state_province_id int, "
        "postal_code string, modified_at timestamp_ntz"
    ),
    "shopper_snapshot": "snapshot_date date, customer_id bigint, person_id bigint, store_id bigint",
    "person_snapshot": (
        "snapshot_date date, business_entity_id bigint, first_name string, middle_name string, last_name string"
    ),
    "entity_address_snapshot": "snapshot_date date, business_entity_id bigint, address_id bigint, address_type_id int",
    "postal_address_snapshot": "snapshot_date date, address_id bigint, city string",
    "order_header": (
        "sales_order_id bigint, revision_number smallint, order_date timestamp_ntz, due_date timestamp_ntz, "
        "ship_date timestamp_ntz, status smallint, online_order_flag boolean, customer_id bigint, territory_id int, "
        "freight decimal(19,4), comment string, loaded_at timestamp_ntz"
    ),
    "order_detail": (
        "sales_order_id bigint, sales_order_detail_id bigint, product_id bigint, order_qty smallint, "
        "unit_price decimal(19,4), unit_price_discount decimal(19,4), modified_at timestamp_ntz"
    ),
    "sensor_lines": "line_id bigint, file_name string, line_no int, line string",
    "staff_docs": "doc_id bigint, file_name string, received_at timestamp_ntz, body string",
}

# Dated copies of the tables that a customer is extracted from.
CUSTOMER_COPIES = ("shopper_snapshot", "person_snapshot", "entity_address_snapshot", "postal_address_snapshot")


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def declared_schema(name: str) -> StructType:
    return schema(SOURCE_SCHEMAS[name])


def check_schema(df: DataFrame, expected: StructType, name: str) -> DataFrame:
    """Fail unless every declared column is present with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """One source table, checked against its declaration when ``validate`` is set."""
    df = spark.read.parquet(source_path(root, name))
    if validate and name in SOURCE_SCHEMAS:
        check_schema(df, declared_schema(name), name)
    return df


class Sources:
    """Lazy access to the source tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, validate: bool = True):
        self.spark = spark
        self.root = root
        self.validate = validate
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name, self.validate)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
