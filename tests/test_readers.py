import datetime as dt

from pyspark.sql import functions as F

from dimkit.functions import collated_compare
from dimkit.operators import quality, tables


def test_update_from_join_and_defaults(spark):
    target = spark.createDataFrame([(1, None, None), (2, 5, None), (3, 9, None)], "p int, s int, cat string")
    source = spark.createDataFrame([(5, "Road"), (9, "Mountain")], "s int, name string")
    updated = tables.update_from_join(target, source, ["s"], {"cat": "name"})
    filled = tables.fill_defaults(updated, {"cat": "NONE"})
    assert sorted(tuple(r) for r in filled.collect()) == [(1, None, "NONE"), (2, 5, "Road"), (3, 9, "Mountain")]


def test_except_rows_and_scalar_filter(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "x")], "k int, v string")
    c = spark.createDataFrame([(3, "y")], "k int, v string")
    assert [tuple(r) for r in tables.except_rows(a, b, c).collect()] == [(1, None)]
    assert tables.filter_by_scalar(a, "k", ">", None).count() == 0
    assert tables.filter_by_scalar(a, "k", ">", 1).count() == 2


def test_collated_compare_and_count_and_sum(spark):
    df = spark.createDataFrame([("Road ", "road", 2), ("Café", "cafe", 3)], "a string, b string, n int")
    assert [r[0] for r in df.select(collated_compare("a", "b")).collect()] == [True, False]
    row = quality.count_and_sum(df, F.col("n") > 2, "n").first()
    assert (row["rows"], row["sum_n"]) == (1, 3)
