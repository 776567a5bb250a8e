"""Reports against a brute-force recomputation in plain Python over the stored star."""

import collections
import json
from decimal import Decimal

import pytest

from dimkit.plans import jobs


@pytest.fixture(scope="module")
def star(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    s = jobs.star_warehouse(spark, root)
    facts = [r.asDict() for r in s.wh.facts([s.initial.load_id, s.incremental.load_id]).collect()]
    customers = {r.c_id: r.asDict() for r in s.wh.customer_dim().collect()}
    products = {r.p_id: r.asDict() for r in s.wh.product_dim().collect()}
    dates = {r.d_id: r.asDict() for r in s.wh.date_dim().collect()}
    return root, facts, customers, products, dates


def test_revenue_by_city(spark, star):
    root, facts, customers, _, _ = star
    want = collections.defaultdict(lambda: [Decimal(0), set(), 0])
    for f in facts:
        city = customers[f["c_id"]]["city"]
        want[city][0] += f["line_total"]
        want[city][1].add(f["customer_id"])
        want[city][2] += 1
    got = {r.city: (r.revenue, r.customers, r.fact_rows) for r in jobs.revenue_by_city(spark, root).collect()}
    assert got == {c: (v[0], len(v[1]), v[2]) for c, v in want.items()}


def test_revenue_by_category_month(spark, star):
    root, facts, _, products, _ = star
    want = collections.defaultdict(lambda: [Decimal(0), 0, 0])
    for f in facts:
        k = (products[f["p_id"]]["product_category"], f["calendar_date"].year, f["calendar_date"].month)
        want[k][0] += f["line_total"]
        want[k][1] += f["order_qty"]
        want[k][2] += 1
    got = {(r.product_category, r.year, r.month): [r.revenue, r.quantity, r.fact_rows]
           for r in jobs.revenue_by_category_month(spark, root).collect()}
    assert got == dict(want)


def test_weekday_profile(spark, star):
    root, facts, _, _, dates = star
    want = collections.defaultdict(lambda: [Decimal(0), set(), 0])
    for f in facts:
        d = dates[f["d_id"]]
        k = (d["week_day_number"], d["week_day_name"])
        want[k][0] += f["line_total"]
        want[k][1].add(f["sales_order_id"])
        want[k][2] += 1
    got = {(r.week_day_number, r.week_day_name): (r.revenue, r.orders, r.fact_rows)
           for r in jobs.weekday_sales_profile(spark, root).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}


def test_top_customers_and_versions(spark, star):
    root, facts, customers, products, _ = star
    per = collections.defaultdict(lambda: [Decimal(0), set()])
    for f in facts:
        per[f["customer_id"]][0] += f["line_total"]
        per[f["customer_id"]][1].add(f["sales_order_id"])
    best = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    names = {c["customer_id"]: c["name"] for c in customers.values()}
    want = [(i + 1, cid, names[cid], v[0], len(v[1])) for i, (cid, v) in enumerate(best)]
    got = [tuple(r) for r in jobs.top_customers_by_revenue(spark, root).collect()]
    assert got == want
    versions = collections.Counter(f["p_id"] for f in facts)
    got_versions = {(r.product_id, r.valid_from): r.fact_rows for r in jobs.sales_by_product_version(spark, root).collect()}
    assert got_versions == {(products[p]["product_id"], products[p]["valid_from"]): n for p, n in versions.items()}
    assert sum(got_versions.values()) == len(facts)


def test_cheapest_json_matches_cheapest_rows(spark, star):
    root = star[0]
    rows = jobs.cheapest_purchases(spark, root).collect()
    objects = json.loads(jobs.cheapest_purchases_json(spark, root).first().json)
    flat = [(o["Name"], o["CustomerID"], Decimal(str(p["Purchase"]))) for o in objects for p in o["F"]]
    assert flat == [(r.name, r.customer_id, r.purchase) for r in rows]
    for a, b in zip(objects, objects[1:]):
        assert (a["Name"], a.get("City"), a["CustomerID"]) != (b["Name"], b.get("City"), b["CustomerID"])


def test_fact_totals_and_audit(spark, star):
    root, facts, _, _, _ = star
    totals = {r.load: (r.fact_rows, r.line_total_sum, r.order_qty_sum) for r in jobs.fact_totals(spark, root).collect()}
    assert sum(v[0] for v in totals.values()) == len(facts)
    assert sum(v[1] for v in totals.values()) == sum(f["line_total"] for f in facts)
    audit = {r.batch: r.rows_loaded for r in jobs.load_audit_log(spark, root).collect()}
    assert audit == {k: v[0] for k, v in totals.items()}
