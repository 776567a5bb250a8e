import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimkit.plans import scd2
from dimkit.plans.dimensions import product_dimension_rows
from dimkit.plans.warehouse import Warehouse
from dimkit.session import OPEN_DATE

D0 = dt.date(2011, 5, 31)
OPEN = dt.date.fromisoformat(OPEN_DATE)
CATS = [{"product_category_id": 1, "name": "Bikes", "modified_at": dt.datetime(2011, 1, 1)}]
SUBS = [
    {"product_subcategory_id": 10, "product_category_id": 1, "name": "Road", "modified_at": dt.datetime(2011, 1, 1)},
    {"product_subcategory_id": 11, "product_category_id": None, "name": "Loose", "modified_at": dt.datetime(2011, 1, 1)},
]


def product(pid, name, number=None, sub=10):
    return {
        "product_id": pid,
        "name": name,
        "product_number": number or f"PN-{pid}",
        "product_subcategory_id": sub,
        "list_price": Decimal(1),
        "standard_cost": Decimal(1),
        "sell_start_date": D0,
        "modified_at": dt.datetime(2011, 1, 1),
    }


def snap(day, pid, name, number=None, sub=10, price=Decimal(1)):
    return {
        "snapshot_date": day,
        "product_id": pid,
        "name": name,
        "product_number": number or f"PN-{pid}",
        "product_subcategory_id": sub,
        "list_price": price,
    }


def history(spark, make_sources, workdir, products, snapshots):
    src = make_sources(product=products, product_subcategory=SUBS, product_category=CATS, product_snapshot=snapshots)
    wh = Warehouse(spark, f"{workdir}/wh").create()
    wh.write_product_dim(product_dimension_rows(src)[0], D0)
    steps = scd2.replay_history(wh, src, D0)
    return wh, src, steps


def versions(dim, pid):
    rows = dim.filter(F.col("product_id") == pid).orderBy("valid_from").collect()
    return [(r["product_name"], r["valid_from"], r["valid_to"]) for r in rows]


def test_every_change_class(spark, make_sources, workdir):
    e = dt.date(2014, 1, 1)
    products = [product(1, "Keep"), product(2, "Gone"), product(3, "Old"), product(4, "Twice"), product(6, "Sub")]
    snapshots = [
        snap(e, 1, "Keep"),
        snap(e, 3, "New name"),
        snap(e, 4, "Twice a"),
        snap(e, 4, "Twice b"),
        snap(e, 5, "Added"),
        snap(e, 6, "Sub", sub=11),
    ]
    wh, _, steps = history(spark, make_sources, workdir, products, snapshots)
    dim = wh.product_dim()
    end = dt.date(2013, 12, 31)
    assert versions(dim, 1) == [("Keep", D0, OPEN)]
    assert versions(dim, 2) == [("Gone", D0, end)]
    assert versions(dim, 3) == [("Old", D0, end), ("New name", e, OPEN)]
    assert versions(dim, 4) == [("Twice", D0, OPEN)]
    assert versions(dim, 5) == [("Added", e, OPEN)]
    sub_rows = dim.filter("product_id = 6").orderBy("valid_from").collect()
    assert [(r.product_subcategory, r.product_category) for r in sub_rows] == [("Road", "Bikes"), ("Loose", "NONE")]
    # New keys are numbered before changed ones, after the largest key in use.
    new_keys = {r.product_id: r.p_id for r in dim.filter(F.col("valid_from") == e).collect()}
    assert new_keys == {5: 6, 3: 7, 6: 8}
    summary = scd2.change_summary(steps).first()
    assert (summary.new_keys, summary.deleted_keys, summary.changed_keys, summary.unchanged_keys, summary.held_keys) == (
        1,
        1,
        2,
        1,
        1,
    )


def test_rename_back_and_return_after_delete(spark, make_sources, workdir):
    d1, d2, d3 = dt.date(2012, 1, 1), dt.date(2012, 7, 1), dt.date(2013, 1, 1)
    snapshots = [
        snap(d1, 1, "B"),
        snap(d1, 2, "X"),
        snap(d2, 1, "A"),
        snap(d3, 1, "A"),
        snap(d3, 2, "X"),
    ]
    wh, _, _ = history(spark, make_sources, workdir, [product(1, "A"), product(2, "X")], snapshots)
    dim = wh.product_dim()
    assert versions(dim, 1) == [
        ("A", D0, dt.date(2011, 12, 31)),
        ("B", d1, dt.date(2012, 6, 30)),
        ("A", d2, OPEN),
    ]
    # Deleted on d2, back on d3: a gap between the two versions.
    assert versions(dim, 2) == [("X", D0, dt.date(2012, 6, 30)), ("X", d3, OPEN)]
    assert dim.select("p_id").distinct().count() == dim.count()
    assert scd2.open_versions_per_key(dim).count() == 0


def test_same_snapshot_twice_changes_nothing(spark, make_sources, workdir):
    d1, d2 = dt.date(2012, 1, 1), dt.date(2012, 2, 1)
    snapshots = [snap(d1, 1, "B"), snap(d1, 3, "C"), snap(d2, 1, "B"), snap(d2, 3, "C")]
    wh, _, steps = history(spark, make_sources, workdir, [product(1, "A"), product(2, "Z")], snapshots)
    before = wh.product_dim(version=1).collect()
    after = wh.product_dim(version=2).collect()
    assert sorted(before) == sorted(after)
    last = steps[-1].classes.groupBy("class").count().collect()
    assert {r["class"]: r["count"] for r in last} == {"unchanged": 2, "absent": 1}


def test_long_name_is_held(spark, make_sources, workdir):
    d1 = dt.date(2012, 1, 1)
    wh, _, _ = history(spark, make_sources, workdir, [product(1, "A")], [snap(d1, 1, "N" * 51)])
    assert versions(wh.product_dim(), 1) == [("A", D0, OPEN)]


def test_snapshot_not_after_open_version_is_rejected(spark, make_sources, workdir):
    src = make_sources(
        product=[product(1, "A")], product_subcategory=SUBS, product_category=CATS, product_snapshot=[snap(D0, 1, "B")]
    )
    wh = Warehouse(spark, f"{workdir}/wh").create()
    dim = wh.write_product_dim(product_dimension_rows(src)[0], D0)
    classes = scd2.classify(dim, scd2.snapshot_keys(src, D0))
    new_dim, _ = scd2.apply_snapshot(dim, classes, D0)
    with pytest.raises(Exception, match="not later"):
        new_dim.collect()


def test_change_list_holds_closed_and_inserted_rows(spark, make_sources, workdir):
    e = dt.date(2014, 1, 1)
    src = make_sources(
        product=[product(1, "A"), product(2, "B"), product(3, "C")],
        product_subcategory=SUBS,
        product_category=CATS,
        product_snapshot=[snap(e, 1, "A"), snap(e, 2, "B2"), snap(e, 4, "D")],
    )
    wh = Warehouse(spark, f"{workdir}/wh").create()
    dim = wh.write_product_dim(product_dimension_rows(src)[0], D0)
    classes = scd2.classify(dim, scd2.snapshot_keys(src, e))
    _, changes = scd2.apply_snapshot(dim, classes, e)
    got = sorted((r.product_id, r.change, r["class"], r.valid_to) for r in changes.collect())
    end = dt.date(2013, 12, 31)
    assert got == [
        (2, "closed", "changed", end),
        (2, "inserted", "changed", OPEN),
        (3, "closed", "deleted", end),
        (4, "inserted", "new", OPEN),
    ]


NAMES = ["A", "B", "a", "A "]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.dictionaries(st.integers(1, 5), st.sampled_from(NAMES), min_size=1, max_size=5),
        min_size=1,
        max_size=3,
    )
)
def test_history_invariants_over_random_snapshots(spark, make_sources, workdir, snaps):
    days = [dt.date(2012, 1, 1) + dt.timedelta(days=40 * i) for i in range(len(snaps))]
    rows = [snap(day, pid, name) for day, s in zip(days, snaps) for pid, name in s.items()]
    root = f"{workdir}/{abs(hash(str(snaps)))}"
    wh, src, _ = history(spark, make_sources, root, [product(1, "A"), product(2, "B")], rows)
    dim = wh.product_dim().collect()
    assert len({r.p_id for r in dim}) == len(dim)
    by_key = {}
    for r in dim:
        assert r.valid_from <= r.valid_to
        by_key.setdefault(r.product_id, []).append(r)
    for versions_of_key in by_key.values():
        spans = sorted((r.valid_from, r.valid_to) for r in versions_of_key)
        assert sum(1 for _, end in spans if end == OPEN) <= 1
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    last = snaps[-1]
    current = {r.product_id: r.product_name for r in dim if r.valid_to == OPEN}
    assert current == last
