"""Promotions files: quoted product-id lists and day-first dates into bridge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.sources.io import full_refresh, read_list

PROMOTION_FILE_SCHEMA = "PromotionName string, ProductsInPromotion string, StartDate string, EndDate string"


def read_promotions(spark: SparkSession, path: str) -> DataFrame:
    """The promotions CSV, first line as header, every field as text."""
    return spark.read.schema(PROMOTION_FILE_SCHEMA).option("header", True).option("quote", '"').option("escape", '"').csv(path)


def promotion_bridge(promotions: DataFrame) -> DataFrame:
    """One row per promotion and listed product: ``promotion_name, product_id, start_date, end_date``.

    Dates are written ``dd/MM/yyyy HH:mm``; only the day is kept.
    """
    ids = F.split(F.col("ProductsInPromotion"), ",")
    return promotions.select(
        F.col("PromotionName").alias("promotion_name"),
        F.explode(ids).alias("__id"),
        F.to_date(F.trim("StartDate"), "dd/MM/yyyy HH:mm").alias("start_date"),
        F.to_date(F.trim("EndDate"), "dd/MM/yyyy HH:mm").alias("end_date"),
    ).select(
        "promotion_name",
        F.trim("__id").cast("bigint").alias("product_id"),
        "start_date",
        "end_date",
    )


MAX_NAME = 50


def import_promotion_names(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load a list of promotion names in code page 1252, below a header line, into a one-column table.

    ``target`` is a new folder, which gets the tables ``names`` and, for names
    over ``MAX_NAME`` characters, ``rejects``.
    """
    names = read_list(spark, path, "promotion_name", header=True)
    fits = F.length("promotion_name") <= MAX_NAME
    names.filter(~fits).withColumn("reason", F.lit("name_too_long")).write.parquet(f"{target}/rejects")
    return spark.read.schema(names.schema).parquet(full_refresh(names.filter(fits), f"{target}/names"))


# The names in the list, as made of the products' names.
PROMOTION_NAMES_SQL = r"""
SELECT regexp_replace(regexp_replace(name, '[\r\n]', ' ', 'g'), '[^\x00-\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g') AS promotion_name
FROM product WHERE length(name) <= 50
"""
