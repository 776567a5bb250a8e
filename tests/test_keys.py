from hypothesis import given, settings
from hypothesis import strategies as st

from dimkit.operators.keys import assign_surrogate_keys


def _keys(spark, ids, partitions, start=0):
    df = spark.createDataFrame([(i,) for i in ids], "business_key bigint").repartition(partitions)
    out = assign_surrogate_keys(df, "sk", ["business_key"], start=start, partitions=partitions)
    return {r["business_key"]: r["sk"] for r in out.collect()}


def test_keys_are_dense_and_follow_the_order(spark):
    got = _keys(spark, [50, 7, 19, 3, 88], 3)
    assert got == {3: 1, 7: 2, 19: 3, 50: 4, 88: 5}


def test_keys_continue_after_start(spark):
    got = _keys(spark, [10, 11], 2, start=506)
    assert got == {10: 507, 11: 508}


def test_empty_input_gives_no_keys(spark):
    assert _keys(spark, [], 2) == {}


@settings(max_examples=8, deadline=None)
@given(st.sets(st.integers(min_value=-10**6, max_value=10**6), max_size=60), st.integers(1, 6), st.integers(1, 6))
def test_keys_do_not_depend_on_partitioning(spark, ids, p1, p2):
    a = _keys(spark, sorted(ids), p1)
    b = _keys(spark, sorted(ids, reverse=True), p2)
    assert a == b
    assert sorted(a.values()) == list(range(1, len(ids) + 1))
