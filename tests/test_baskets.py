"""Promotions and baskets against brute force and DuckDB SQL, on facts made up for the tests."""

import datetime as dt
from decimal import Decimal

import duckdb
import numpy as np

from dimkit.plans import baskets

D = dt.date(2013, 1, 10)
FACTS = "sales_order_id long, product_id long, calendar_date date, line_total decimal(19,4)"
BRIDGE = "promotion_name string, product_id long, start_date date, end_date date"


def sql(spark, query, **views):
    con = duckdb.connect()
    for name, df in views.items():
        con.register(name, df.toArrow())
    return sorted(con.execute(query).fetchall(), key=str)


def random_facts(orders=60, products=15, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for order in range(orders):
        day = D + dt.timedelta(days=int(rng.integers(-20, 20)))
        for product in rng.choice(products, rng.integers(1, 6), replace=False):
            rows.append((order, int(product), day, Decimal(int(rng.integers(1, 99)))))
    return rows


def test_uplift_of_promotions_with_and_without_sales(spark):
    day = lambda n: D + dt.timedelta(days=n)
    facts = [(1, 7, day(0), Decimal(5)), (1, 8, day(0), Decimal(2)), (2, 7, day(2), Decimal(3)), (3, 7, day(-3), Decimal(4)), (4, 7, day(-4), Decimal(9)), (5, 7, day(3), Decimal(9))]
    promotions = [("both", 7, D, day(2)), ("both", 8, D, day(2)), ("both", 8, D, day(2)), ("none", 9, D, day(1)), ("one day", 8, D, D)]
    found = baskets.promotion_uplift(spark.createDataFrame(facts, FACTS), spark.createDataFrame(promotions, BRIDGE)).collect()
    assert sorted((r[0], *(int(x) for x in r[3:])) for r in found) == [("both", 10, 2, 4, 1), ("none", 0, 0, 0, 0), ("one day", 2, 1, 0, 0)]


def test_uplift_equals_its_sql(spark):
    facts = spark.createDataFrame(random_facts(), FACTS)
    promotions = [(f"p{i % 6}", i % 15, D + dt.timedelta(days=i % 6), D + dt.timedelta(days=i % 6 * 9)) for i in range(40)]
    bridge = spark.createDataFrame(promotions, BRIDGE)
    found = sorted((tuple(r) for r in baskets.promotion_uplift(facts, bridge).collect()), key=str)
    assert found == sql(spark, baskets.PROMOTION_UPLIFT_SQL, facts=facts, bridge=bridge)


def test_pairs_equal_their_sql_also_with_a_very_large_order(spark):
    rows = random_facts() + [(999, p, D, Decimal(1)) for p in range(2000)]
    facts = spark.createDataFrame(rows + rows[:5], FACTS)
    found = baskets.products_bought_together(facts, block=300)
    assert found.count() == 2000 * 1999 // 2
    shared = found.filter("orders_together > 1 OR product_b < 30")
    expected = f"SELECT * FROM ({baskets.PRODUCTS_BOUGHT_TOGETHER_SQL}) p WHERE orders_together > 1 OR product_b < 30"
    assert sorted((tuple(r) for r in shared.collect()), key=str) == sql(spark, expected, facts=facts)
