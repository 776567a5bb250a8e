"""Customer history and lookups of the version valid on a day, with expected rows written by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from dimkit.operators.history import valid_on
from dimkit.plans import facts, jobs, scd2
from dimkit.plans.dimensions import customer_dimension_rows, date_dimension, product_dimension_rows
from dimkit.plans.warehouse import Warehouse
from dimkit.session import OPEN_DATE

D0, E1, E2 = dt.date(2011, 5, 31), dt.date(2012, 1, 1), dt.date(2012, 7, 1)
OPEN = dt.date.fromisoformat(OPEN_DATE)
DAY = dt.timedelta(days=1)
THEN = dt.datetime(2011, 1, 1)


def customer(cid, last, city, **dated):
    """The source rows of one customer, whose person and address have ids that follow from theirs."""
    kind = "_snapshot" if dated else ""
    return {
        f"shopper{kind}": {"customer_id": cid, "person_id": cid + 100, "account_number": "A", "modified_at": THEN, **dated},
        f"person{kind}": {"business_entity_id": cid + 100, "first_name": "Ann", "last_name": last, "modified_at": THEN, **dated},
        f"entity_address{kind}": {
            "business_entity_id": cid + 100, "address_id": cid + 200, "address_type_id": 2, "modified_at": THEN, **dated
        },
        f"postal_address{kind}": {"address_id": cid + 200, "city": city, "modified_at": THEN, **dated},
    }


def tables(*customers, **more):
    out = {name: [row] if isinstance(row, dict) else row for name, row in more.items()}
    for rows in customers:
        for name, row in rows.items():
            out.setdefault(name, []).append(row)
    return out


@pytest.fixture()
def world(make_sources):
    first, second = {"snapshot_date": E1}, {"snapshot_date": E2}
    product = {"product_id": 7, "name": "Frame", "product_number": "F", "list_price": Decimal(1), "standard_cost": Decimal(1)}
    made = tables(
        *[customer(i, "Old", "Rome") for i in (1, 2, 3, 4, 5)],
        customer(1, "Old", "Rome", **first), customer(1, "Old", "Rome", **second),  # stays
        customer(2, "New", "Rome", **first), customer(2, "Old", "Rome", **second),  # changes and changes back
        customer(3, "Old", "Rome", **second),  # leaves and returns
        customer(4, "Old", "Oslo", **first), customer(4, "Old", None, **second),  # moves, then has no city
        customer(5, "Old", "Rome", **first), customer(5, "Old", "Rome", **second),  # has two names for a while
        customer(6, "Late", "Bonn", **first), customer(6, "late", "Bonn", **second),  # opens an account
        product=[product | {"sell_start_date": D0, "modified_at": THEN}],
    )
    made["person_snapshot"].append({"business_entity_id": 105, "first_name": "Bea", "last_name": "Old", **first})
    made["shopper_snapshot"].append(made["shopper_snapshot"][0])
    days = {1: dt.date(2012, 3, 1), 2: dt.date(2012, 3, 1), 3: dt.date(2012, 3, 1), 4: E2 - DAY, 5: E2, 6: E1 - DAY}
    made["order_header"] = [
        {
            "sales_order_id": cid, "order_date": dt.datetime.combine(day, dt.time()), "customer_id": cid,
            "online_order_flag": True, "loaded_at": dt.datetime(2012, 2 if cid == 5 else 9, 1),
        }
        for cid, day in days.items()
    ]
    made["order_detail"] = [
        {"sales_order_id": cid, "sales_order_detail_id": cid, "product_id": 7, "order_qty": 2, "unit_price": Decimal(3)} for cid in days
    ]
    return make_sources(**made)


@pytest.fixture()
def warehouse(spark, workdir, world):
    wh = Warehouse(spark, f"{workdir}/wh").create()
    wh.write_customer_dim(customer_dimension_rows(world)[0], D0)
    wh.write_product_dim(product_dimension_rows(world)[0], D0)
    wh.write_date_dim(date_dimension(spark))
    scd2.replay_customer_history(wh, world, D0)
    return wh


def test_every_kind_of_change(warehouse):
    found = {(r["customer_id"], r["name"], r["city"], r["valid_from"], r["valid_to"]) for r in warehouse.customer_dim().collect()}
    assert found == {
        (1, "Ann  Old", "Rome", D0, OPEN),
        (2, "Ann  Old", "Rome", D0, E1 - DAY), (2, "Ann  New", "Rome", E1, E2 - DAY), (2, "Ann  Old", "Rome", E2, OPEN),
        (3, "Ann  Old", "Rome", D0, E1 - DAY), (3, "Ann  Old", "Rome", E2, OPEN),
        (4, "Ann  Old", "Rome", D0, E1 - DAY), (4, "Ann  Old", "Oslo", E1, OPEN),
        (5, "Ann  Old", "Rome", D0, OPEN),
        (6, "Ann  Late", "Bonn", E1, E2 - DAY), (6, "Ann  late", "Bonn", E2, OPEN),
    }
    keys = [r["c_id"] for r in warehouse.customer_dim().collect()]
    assert len(set(keys)) == len(keys)


def test_a_snapshot_applied_twice_changes_nothing(warehouse, world):
    before = sorted(warehouse.customer_dim().collect())
    again = scd2.replay(warehouse, scd2.CUSTOMERS, [E2], lambda day: scd2.customer_snapshot_keys(world, day))
    assert sorted(again[0].dimension.collect()) == before


def test_history_can_go_on_before_the_first_facts_load(spark, workdir, world):
    wh, seen = Warehouse(spark, f"{workdir}/star"), []
    facts.initial_star_load(wh, world, dimensions_ready=lambda: seen.append((wh.product_dim().count(), wh.loads().count())))
    assert seen == [(1, 0)]


def test_customer_history_loads_no_facts_of_other_jobs(spark, world, warehouse, monkeypatch):
    monkeypatch.setattr(jobs, "star_warehouse", None)
    columns = ("customer_id", "name", "city", "valid_to")
    found = jobs.customer_history_apply(spark, world.root).select(*columns).collect()
    assert sorted(found, key=str) == sorted(warehouse.customer_dim().select(*columns).collect(), key=str)


def test_late_sales_get_the_versions_of_their_day_once(warehouse, world):
    mark = dt.date(2012, 12, 31)
    early = facts.load_facts(
        warehouse, world, "initial", warehouse.customer_dim(version=0), warehouse.product_dim(), warehouse.date_dim(),
        None, mark, advance_to=mark, arrived_before="2012-08-01",
    )
    assert [r["customer_id"] for r in early.facts.collect()] == [5]
    late = facts.late_sales_backfill(warehouse, world, "2012-08-01")
    names = {r["c_id"]: (r["name"], r["city"]) for r in warehouse.customer_dim().collect()}
    assert {r["customer_id"]: names[r["c_id"]] for r in late.facts.collect()} == {
        1: ("Ann  Old", "Rome"), 2: ("Ann  New", "Rome"), 4: ("Ann  Old", "Oslo"),
    }
    # Customer 3 had left; customer 6 has no account in the undated source, so the order isn't theirs to load.
    refused = warehouse.quarantine().filter(f"load_id = '{late.load_id}'").collect()
    assert [(r["customer_id"], r["reason"]) for r in refused] == [(3, "no_customer")]
    again = facts.late_sales_backfill(warehouse, world, "2012-08-01")
    assert (again.rows_loaded, again.facts.count(), warehouse.read_mark()) == (0, 0, mark)


def test_two_versions_valid_on_a_day_fail_the_lookup(spark):
    dim = spark.createDataFrame([(1, 10, D0, E1), (1, 11, E1, OPEN)], "k long, id long, valid_from date, valid_to date")
    asked = lambda *days: spark.createDataFrame([(1, d) for d in days], "k long, day date")
    found = valid_on(asked(D0, D0, E1 - DAY, E2, D0 - DAY), dim, "k", "day", ["id"]).collect()
    assert sorted((r["day"], r["id"]) for r in found if r["id"]) == [(D0, 10), (D0, 10), (E1 - DAY, 10), (E2, 11)]
    assert len(found) == 5
    with pytest.raises(PySparkException, match="more than one row"):
        valid_on(asked(E1), dim, "k", "day", ["id"]).collect()
