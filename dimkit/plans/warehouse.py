"""Layout and bookkeeping tables of one warehouse folder.

A warehouse is a folder of Parquet tables::

    d_customer_v00000/ ...      customer dimension, one folder per version
    d_customer_versions/        manifest: version, path, as-of date
    d_product_v00000/ ...       product dimension, likewise
    d_product_versions/
    d_date/                     date dimension
    f_sales/                    facts, partitioned by calendar_month; a full load
                                writes a folder of its own beside it
    quarantine/                 sale lines a load refused, with a reason
    dim_quarantine/             dimension rows a load refused, with a reason
    loads/                      run ledger: one row per load run with its
                                counts, the high-water mark it stored and
                                the fact folder that is valid since

Nothing is overwritten in place: every dimension version goes to a
new folder, and facts, marks and audit rows are appended, so a job never
writes the path it reads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimkit.schemas import schema

from dimkit.functions.expressions import load_time

CUSTOMER_DIM_SCHEMA = schema(
    "c_id bigint, customer_id bigint, name string, city string, valid_from date, valid_to date"
)
PRODUCT_DIM_SCHEMA = schema(
    "p_id bigint, product_id bigint, product_name string, product_number string, "
    "product_subcategory string, product_category string, valid_from date, valid_to date"
)
DATE_DIM_SCHEMA = schema(
    "d_id int, calendar_date date, week_day_name string, month_name string, week_day_number smallint"
)
FACT_COLUMNS = [
    "sales_order_id",
    "product_id",
    "customer_id",
    "calendar_date",
    "c_id",
    "p_id",
    "d_id",
    "line_total",
    "order_qty",
]
FACT_SCHEMA = schema(
    "sales_order_id bigint, product_id bigint, customer_id bigint, calendar_date date, c_id bigint, "
    "p_id bigint, d_id int, line_total decimal(19,4), order_qty smallint, load_id string, calendar_month int"
)
QUARANTINE_SCHEMA = schema(
    "load_id string, batch string, sales_order_detail_id bigint, sales_order_id bigint, product_id bigint, "
    "customer_id bigint, calendar_date date, reason string"
)
LOADS_SCHEMA = schema(
    "batch string, rows_loaded bigint, quarantined bigint, logged_at timestamp_ntz, load_id string, mark date, "
    "fact_folder string"
)
DIM_QUARANTINE_SCHEMA = schema("load_id string, table_name string, business_key bigint, reason string")
# The dimensions with history.
DIM_SCHEMAS = {"d_customer": CUSTOMER_DIM_SCHEMA, "d_product": PRODUCT_DIM_SCHEMA}
VERSIONS_SCHEMA = schema("version int, path string, as_of date, written_at timestamp_ntz")


def new_load_id() -> str:
    return uuid.uuid4().hex


class Warehouse:
    """The tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.date_path = self.path("d_date")
        self._fact_folder: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _append(self, df: DataFrame, name: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        writer = rows.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def _row(self, **values: object) -> DataFrame:
        """One row, made by a single small task."""
        return self.spark.range(0, 1, 1, 1).select(*[F.lit(value).alias(name) for name, value in values.items()])

    def _ensure(self, name: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
        self._append(self.spark.createDataFrame([], schema).coalesce(1), name, schema, partition_by)

    def create(self) -> Warehouse:
        """Create the empty append-only tables (an existing table is left as it is)."""
        self._ensure("quarantine", QUARANTINE_SCHEMA)
        self._ensure("dim_quarantine", DIM_QUARANTINE_SCHEMA)
        self._ensure("loads", LOADS_SCHEMA)
        self._ensure(self.fact_folder, FACT_SCHEMA, ("calendar_month",))
        for name in DIM_SCHEMAS:
            self._ensure(f"{name}_versions", VERSIONS_SCHEMA)
        return self

    # dimensions -----------------------------------------------------------
    def write_dim(self, name: str, dim: DataFrame, as_of: dt.date) -> DataFrame:
        """Write a new version of a dimension and register it in its manifest."""
        schema = DIM_SCHEMAS[name]
        latest = self._versions(name).agg(F.max("version")).first()[0]
        version = 0 if latest is None else latest + 1
        path = self.path(f"{name}_v{version:05d}")
        dim.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("errorifexists").parquet(path)
        entry = self._row(version=version, path=path, as_of=as_of)
        self._append(entry.withColumn("written_at", load_time()), f"{name}_versions", VERSIONS_SCHEMA)
        return self.spark.read.schema(schema).parquet(path)

    def dim(self, name: str, version: int | None = None, as_of: dt.date | None = None) -> DataFrame:
        """A version of a dimension: the latest, or the one numbered ``version``, or the latest not after ``as_of``."""
        versions = self._versions(name)
        if version is not None:
            versions = versions.filter(F.col("version") == version)
        if as_of is not None:
            versions = versions.filter(F.col("as_of") <= F.lit(str(as_of)).cast("date"))
        row = versions.orderBy(F.col("version").desc()).select("path").first()
        if row is None:
            raise ValueError(f"the warehouse has no such version of {name}")
        return self.spark.read.schema(DIM_SCHEMAS[name]).parquet(row["path"])

    def _versions(self, name: str) -> DataFrame:
        return self._read(f"{name}_versions", VERSIONS_SCHEMA)

    def write_customer_dim(self, dim: DataFrame, as_of: dt.date) -> DataFrame:
        return self.write_dim("d_customer", dim, as_of)

    def customer_dim(self, version: int | None = None) -> DataFrame:
        return self.dim("d_customer", version)

    def write_date_dim(self, dim: DataFrame) -> DataFrame:
        dim.select(*[F.col(f.name).cast(f.dataType) for f in DATE_DIM_SCHEMA.fields]).write.mode(
            "errorifexists"
        ).parquet(self.date_path)
        return self.date_dim()

    def date_dim(self) -> DataFrame:
        return self.spark.read.schema(DATE_DIM_SCHEMA).parquet(self.date_path)

    def write_product_dim(self, dim: DataFrame, as_of: dt.date) -> DataFrame:
        return self.write_dim("d_product", dim, as_of)

    def product_dim(self, version: int | None = None) -> DataFrame:
        return self.dim("d_product", version)

    def product_dim_as_of(self, day: dt.date) -> DataFrame:
        """The latest product dimension version written for a snapshot on or before ``day``."""
        return self.dim("d_product", as_of=day)

    # facts and bookkeeping ------------------------------------------------
    @property
    def fact_folder(self) -> str:
        """The folder of the valid fact table, which the latest run recorded; looked up once."""
        if self._fact_folder is None:
            row = self.loads().orderBy(F.col("logged_at").desc()).select("fact_folder").first()
            self._fact_folder = row["fact_folder"] if row else "f_sales"
        return self._fact_folder

    def with_new_facts(self) -> Warehouse:
        """The same warehouse with an empty fact table, which others see once a load into it is recorded."""
        other = Warehouse(self.spark, self.root)
        other._fact_folder = f"f_sales_{new_load_id()}"
        return other.create()

    def use_facts_of(self, other: Warehouse) -> None:
        self._fact_folder = other.fact_folder

    def facts_table(self) -> DataFrame:
        """All stored fact rows with their load id and month partition."""
        return self._read(self.fact_folder, FACT_SCHEMA)

    def facts(self, load_ids: list[str] | None = None) -> DataFrame:
        """Fact rows in the published columns, optionally of some loads only."""
        rows = self.facts_table()
        if load_ids is not None:
            rows = rows.filter(F.col("load_id").isin(load_ids))
        return rows.select(*FACT_COLUMNS)

    def append_facts(self, facts: DataFrame) -> None:
        self._append(facts, self.fact_folder, FACT_SCHEMA, ("calendar_month",))

    def append_quarantine(self, rows: DataFrame) -> None:
        self._append(rows, "quarantine", QUARANTINE_SCHEMA)

    def append_dim_quarantine(self, rows: DataFrame, table_name: str, key: str, load_id: str) -> None:
        """Record dimension rows that broke a declared rule, with the rule as reason."""
        self._append(
            rows.select(
                F.lit(load_id).alias("load_id"),
                F.lit(table_name).alias("table_name"),
                F.col(key).alias("business_key"),
                "reason",
            ),
            "dim_quarantine",
            DIM_QUARANTINE_SCHEMA,
        )

    def dim_quarantine(self) -> DataFrame:
        return self._read("dim_quarantine", DIM_QUARANTINE_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def read_mark(self) -> dt.date | None:
        """The stored high-water mark; None when no run ever stored one (a full load)."""
        row = (
            self.loads()
            .filter(F.col("mark").isNotNull())
            .orderBy(F.col("logged_at").desc(), F.col("mark").desc())
            .select("mark")
            .first()
        )
        return None if row is None else row["mark"]

    def loads(self) -> DataFrame:
        """The run ledger: batch, rows loaded, lines quarantined, time, load id and mark."""
        return self._read("loads", LOADS_SCHEMA)

    def audit(self) -> DataFrame:
        return self.loads().select("batch", "rows_loaded", "quarantined", "logged_at")

    def record_load(self, batch: str, rows_loaded: int, quarantined: int, load_id: str, mark: dt.date | None) -> None:
        """Append the run's audit row, which also stores its high-water mark.

        Written after the run's facts, so a run that stops earlier leaves the
        previous mark in force.
        """
        row = self._row(
            batch=batch, rows_loaded=rows_loaded, quarantined=quarantined, load_id=load_id, mark=mark, fact_folder=self.fact_folder
        )
        self._append(row.withColumn("logged_at", load_time()), "loads", LOADS_SCHEMA)


def clone_warehouse(source: Warehouse, root: str) -> Warehouse:
    """A new warehouse starting from the state of ``source``.

    Facts, quarantine and the run ledger are copied, since later loads
    append to them. Dimension folders are immutable, so the copy refers to
    them instead of copying.
    """
    target = Warehouse(source.spark, root)
    for name, schema, parts in [
        (source.fact_folder, FACT_SCHEMA, ("calendar_month",)),
        ("quarantine", QUARANTINE_SCHEMA, ()),
        ("dim_quarantine", DIM_QUARANTINE_SCHEMA, ()),
        ("loads", LOADS_SCHEMA, ()),
        *((f"{name}_versions", VERSIONS_SCHEMA, ()) for name in DIM_SCHEMAS),
    ]:
        target._append(source._read(name, schema), name, schema, parts)
    target.date_path = source.date_path
    return target
