import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimkit.plans import facts, scd2
from dimkit.plans.warehouse import Warehouse

T0 = dt.datetime(2011, 1, 1)


def _world():
    # Invented persons, customers and orders for the test.
    persons = [
        {"business_entity_id": i, "person_type": "IN", "first_name": f"F{i}", "middle_name": m, "last_name": f"L{i}",
         "email_promotion": 0, "modified_at": T0}
        for i, m in [(1, None), (2, "K"), (3, None), (4, "Q")]
    ]
    shoppers = [
        {"customer_id": c, "person_id": p, "store_id": s, "account_number": f"AW{c}", "modified_at": T0}
        for c, p, s in [(100, 1, None), (200, 2, None), (300, 3, None), (400, 4, None), (500, None, 9)]
    ]
    addresses = [
        {"business_entity_id": e, "address_id": a, "address_type_id": t, "modified_at": T0}
        for e, a, t in [(1, 11, 2), (2, 12, 2), (3, 13, 3), (4, 15, 2), (4, 14, 2)]
    ]
    postal = [
        {"address_id": a, "address_line1": "x", "city": c, "state_province_id": 1, "postal_code": "0", "modified_at": T0}
        for a, c in [(11, "Oslo"), (12, "Bergen"), (13, "Nowhere"), (14, "Rome"), (15, "Milan")]
    ]
    products = [
        {"product_id": p, "name": n, "product_number": f"P-{p}", "list_price": Decimal(1), "standard_cost": Decimal(1),
         "sell_start_date": dt.date(2011, 1, 1), "modified_at": T0}
        for p, n in [(707, "Helmet"), (708, "L" * 51)]
    ]

    def header(o, c, day, online=True):
        return {"sales_order_id": o, "revision_number": 1, "order_date": dt.datetime.fromisoformat(day),
                "due_date": T0, "status": 5, "online_order_flag": online, "customer_id": c, "territory_id": 1,
                "freight": Decimal(0), "loaded_at": dt.datetime.fromisoformat(day)}

    headers = [
        header(1, 100, "2013-05-01"),
        header(2, 200, "2014-02-01"),
        header(3, 300, "2013-06-01"),
        header(4, 500, "2013-06-01"),
        header(5, 400, "2013-07-01"),
        header(6, 100, "2013-05-02", online=False),
    ]

    def line(o, d, p, q, price):
        return {"sales_order_id": o, "sales_order_detail_id": d, "product_id": p, "order_qty": q,
                "unit_price": None if price is None else Decimal(price), "unit_price_discount": Decimal(0),
                "modified_at": T0}

    details = [
        line(1, 1, 707, 2, "10.00"),
        line(1, 1, 707, 2, "10.00"),
        line(1, 2, 707, 1, "10.00"),
        line(1, 3, 708, 1, "3.00"),
        line(1, 4, 707, 1, None),
        line(2, 5, 707, 1, "5.00"),
        line(2, 6, 999, 1, "5.00"),
        line(3, 7, 707, 1, "1.00"),
        line(4, 8, 707, 1, "1.00"),
        line(5, 9, 707, 1, "7.00"),
        line(6, 10, 707, 1, "1.00"),
    ]
    return dict(person=persons, shopper=shoppers, entity_address=addresses, postal_address=postal, product=products,
                order_header=headers, order_detail=details)


@pytest.fixture()
def world(make_sources):
    return make_sources(**_world())


def _rows(df):
    return sorted((r.sales_order_id, r.product_id, r.order_qty, r.line_total) for r in df.collect())


def test_initial_load_merges_lines_and_quarantines(spark, world, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    result = facts.initial_star_load(wh, world)
    assert _rows(result.facts) == [(1, 707, 3, Decimal("30.0000")), (5, 707, 1, Decimal("7.0000"))]
    assert result.quarantined == 2
    reasons = {r.sales_order_detail_id: r.reason for r in wh.quarantine().collect()}
    assert reasons == {3: "no_product", 4: "no_price"}
    assert wh.read_mark() == dt.date(2013, 12, 31)
    assert [(r.table_name, r.business_key, r.reason) for r in wh.dim_quarantine().collect()] == [
        ("d_product", 708, "name_too_long")
    ]
    customers = {r.customer_id: (r.name, r.city) for r in wh.customer_dim().collect()}
    # Two home addresses: the smaller address id wins.
    assert customers == {100: ("F1  L1", "Oslo"), 200: ("F2 K L2", "Bergen"), 400: ("F4 Q L4", "Rome")}


def test_incremental_load_then_rerun_appends_nothing(spark, world, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    facts.initial_star_load(wh, world)
    scd2.replay_history(wh, world, dt.date(2011, 5, 31))
    inc = facts.incremental_fact_load(wh, world)
    assert _rows(inc.facts) == [(2, 707, 1, Decimal("5.0000"))]
    assert inc.quarantined == 1 and inc.mark == dt.date(2014, 2, 1)
    again = facts.incremental_fact_load(wh, world)
    assert again.rows_loaded == 0 and again.mark == dt.date(2014, 2, 1)
    audit = sorted((r.batch, r.rows_loaded) for r in wh.audit().collect())
    assert audit == [("incremental", 0), ("incremental", 1), ("initial", 2)]


def test_restart_after_partial_append_fills_only_the_gap(spark, world, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    facts.initial_star_load(wh, world, mark=dt.date(2013, 5, 31))
    staged = facts.stage_current_lines(wh, world, dt.date(2013, 5, 31))
    good = facts.merge_to_grain(staged.filter(F.col("reason").isNull()))
    # A run that stopped after writing the July row only.
    wh.append_facts(good.filter("sales_order_id = 5").withColumn("load_id", F.lit("stopped")).withColumn("calendar_month", F.lit(201307)))
    done = facts.incremental_fact_load(wh, world)
    assert _rows(done.facts) == [(2, 707, 1, Decimal("5.0000"))]
    assert done.mark == dt.date(2014, 2, 1)
    assert _rows(wh.facts()) == [(1, 707, 3, Decimal("30.0000")), (2, 707, 1, Decimal("5.0000")), (5, 707, 1, Decimal("7.0000"))]


def test_initial_plus_incremental_equals_full_load(spark, world, workdir):
    wh = Warehouse(spark, f"{workdir}/a")
    first = facts.initial_star_load(wh, world)
    second = facts.incremental_fact_load(wh, world)
    full = facts.full_fact_load(Warehouse(spark, f"{workdir}/b"), world)
    both = first.facts.unionByName(second.facts)
    assert _rows(both) == _rows(full.facts)


def test_full_load_replaces_the_facts_of_a_warehouse_in_use(spark, world, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    facts.initial_star_load(wh, world, mark=dt.date(2013, 5, 31))
    reader = Warehouse(spark, wh.root)
    before = _rows(reader.facts())
    full = facts.full_fact_load(wh, world)
    everything = [(1, 707, 3, Decimal("30.0000")), (2, 707, 1, Decimal("5.0000")), (5, 707, 1, Decimal("7.0000"))]
    assert _rows(full.facts) == _rows(wh.facts()) == _rows(Warehouse(spark, wh.root).facts()) == everything
    assert _rows(reader.facts()) == before != everything  # a reader that began earlier keeps what it had
    assert wh.read_mark() == dt.date(2014, 2, 1)
    assert facts.incremental_fact_load(Warehouse(spark, wh.root), world).rows_loaded == 0


def test_load_validates_declared_schemas(spark, make_sources, workdir):
    src = make_sources(**_world())
    bad = f"{workdir}/bad"
    for name in ["order_header"]:
        spark.read.parquet(f"{src.root}/{name}.parquet").withColumn("customer_id", F.col("customer_id").cast("string")).write.parquet(f"{bad}/{name}.parquet")
    import shutil

    for name in ["person", "shopper", "entity_address", "postal_address", "product", "product_subcategory",
                 "product_category", "order_detail", "product_snapshot", "sensor_lines", "staff_docs"]:
        shutil.copytree(f"{src.root}/{name}.parquet", f"{bad}/{name}.parquet")
    from dimkit.sources.catalog import SchemaMismatch, Sources

    with pytest.raises(SchemaMismatch, match="customer_id"):
        facts.initial_star_load(Warehouse(spark, f"{workdir}/wh"), Sources(spark, bad))


def test_lines_stored_by_day_load_like_staged_lines(spark, world, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    facts.initial_star_load(wh, world, mark=dt.date(2013, 4, 30))
    lines = facts.stage_current_lines(wh, world, dt.date(2013, 4, 30))
    staged, mark, loads = facts.store_by_day(lines, f"{workdir}/days"), dt.date(2013, 4, 30), []
    for day in (dt.date(2013, 5, 1), dt.date(2013, 7, 1), dt.date(2013, 7, 2), dt.date(2014, 2, 1)):
        loads.append(facts.incremental_fact_load(wh, world, until=day, staged=staged, mark=mark))
        mark = loads[-1].mark
        assert wh.read_mark() == mark == day
    assert [(r.rows_loaded, r.quarantined) for r in loads] == [(1, 2), (1, 0), (0, 0), (1, 1)]
    assert _rows(loads[0].facts) == [(1, 707, 3, Decimal("30.0000"))]
    again = facts.incremental_fact_load(wh, world, until=day, staged=staged, mark=dt.date(2013, 4, 30))
    assert again.rows_loaded == 0


def test_growing_tables_are_split_and_not_broadcast(spark):
    from dimkit.session import bounded_tasks

    # About 5 MB on the smaller side, which Spark would send through the driver.
    small, large = spark.range(600_000).withColumnRenamed("id", "k"), spark.range(2_000_000).withColumnRenamed("id", "k")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with bounded_tasks(spark):
        joined = large.join(small, "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert spark.range(100).repartition("id")._jdf.queryExecution().executedPlan().toString().count(", 500)") == 1
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold


def test_bounded_tasks_read_large_files_in_small_pieces(spark, workdir):
    from dimkit.session import bounded_tasks

    spark.range(0, 1_200_000, 1, 1).select(F.rand(1).alias("x")).write.parquet(f"{workdir}/large")
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, "1")  # as if the table were large for the number of cores
    try:
        with bounded_tasks(spark):
            pieces = spark.read.parquet(f"{workdir}/large").rdd.getNumPartitions()
    finally:
        spark.conf.unset(setting)
    assert pieces >= 3  # of 9.6 MB
