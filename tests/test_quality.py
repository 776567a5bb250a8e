from pyspark.sql import functions as F

from dimkit.operators import quality, tables


def test_null_profile_counts_nulls_not_blanks(spark):
    df = spark.createDataFrame([(1, None), (None, ""), (3, " ")], "a int, b string")
    got = {r.column_name: (r.null_count, r.row_count) for r in quality.null_profile(df, "t").collect()}
    assert got == {"a": (1, 3), "b": (1, 3)}


def test_constraints_report_every_rule(spark):
    df = spark.createDataFrame([(1, "abcd"), (1, None), (None, "ab"), (2, "ab")], "k int, s string")
    got = {(r.rule, r.column_name): r.violations for r in quality.check_constraints(df, "t", ["k", "s"], {"s": 3}, [["k"]]).collect()}
    assert got == {("not_null", "k"): 1, ("not_null", "s"): 1, ("max_len", "s"): 1, ("unique", "k"): 1}


def test_identical_copies_compare_null_equal(spark):
    df = spark.createDataFrame([(1, None, 2), (1, None, 2), (2, 1, 1), (2, 1, 2), (3, 1, 1)], "k int, a int, b int")
    got = {r.k: (r.copies, r.identical) for r in quality.identical_copies(df, "k").collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_distinct_profile_is_exact_for_small_counts(spark):
    df = spark.range(5000).select((F.col("id") % 37).alias("small"), F.col("id").alias("big"), F.lit(None).cast("int").alias("empty"))
    got = {r.column_name: r.approx_distinct for r in quality.distinct_count_profile(df, "t").collect()}
    assert got["small"] == 37 and got["empty"] == 0
    assert abs(got["big"] - 5000) / 5000 < 0.05


def test_value_frequencies_keep_null_and_case(spark):
    df = spark.createDataFrame([("Oslo", True), ("oslo", None), (None, False), ("Oslo", True)], "city string, flag boolean")
    got = {(r.column_name, r.value): r.frequency for r in quality.value_frequencies(df, "t", ["city", "flag"]).collect()}
    assert got == {("city", "Oslo"): 2, ("city", "oslo"): 1, ("city", None): 1, ("flag", "true"): 2, ("flag", None): 1, ("flag", "false"): 1}


def test_update_and_delete_keep_null_condition_rows(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, v string")
    updated = tables.update_where(df, F.col("k") > 2, {"v": F.lit("z")})
    assert [r.v for r in updated.orderBy("v").collect()] == ["a", "b", "z"]
    kept = tables.delete_where(df, F.col("k") > 2)
    assert sorted(r.v for r in kept.collect()) == ["a", "b"]


def test_scalar_lookup_fails_on_two_matches(spark):
    import pytest

    probe = spark.createDataFrame([(1,), (2,)], "k int")
    dim = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(Exception, match="more than one row"):
        tables.scalar_lookup(probe, dim, ["k"], "v").collect()
    ok = spark.createDataFrame([(1, "x")], "k int, v string")
    assert sorted((r.k, r.v) for r in tables.scalar_lookup(probe, ok, ["k"], "v").collect()) == [(1, "x"), (2, None)]
