"""Plan shape: filters reach the scans, no Python evaluation or cartesian product."""

import contextlib
import io

from dimkit.plans import extract, jobs, reports
from dimkit.sources.catalog import Sources


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_sale_line_filters_reach_the_scan(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    plan = _plan(extract.extract_sales(src, until="2013-12-31"))
    assert "EqualTo(online_order_flag,true)" in plan
    assert "LessThan(order_date,2014-01-01" in plan
    assert "ReadSchema: struct<sales_order_id:bigint,order_date:timestamp_ntz,online_order_flag:boolean,customer_id:bigint>" in plan


def test_heavy_queries_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    star = jobs.star_warehouse(spark, root)
    facts_all = star.wh.facts()
    for df in [
        reports.revenue_by_city(facts_all, star.wh.customer_dim()),
        reports.revenue_by_category_month(facts_all, star.wh.product_dim()),
        jobs.survey_attributes(spark, root),
        jobs.staff_json_import(spark, root),
        jobs.sensor_log_import(spark, root),
    ]:
        plan = _plan(df)
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in plan


READ_ONLY_JOBS = [
    "extract_customers", "customers_with_several_home_addresses", "enrich_product_hierarchy", "extract_sales",
    "lookup_fact_keys", "lookup_current_keys", "fact_grain_duplicates", "surplus_fact_rows", "late_rows_missed_by_mark",
    "orphan_detail_rows", "detect_new_products", "detect_changed_products", "changed_products_ignoring_case",
    "snapshot_duplicate_keys", "snapshot_change_summary", "null_profile", "failed_lookup_counts",
    "duplicate_detail_rows", "value_frequencies", "constraint_violations", "category_default_counts",
    "sensor_conversion_losses", "staff_json_rejects", "staff_json_export", "mark_gap_check", "cheapest_purchases",
    "cheapest_purchases_json", "revenue_by_category_month", "revenue_by_city", "weekday_sales_profile",
    "top_customers_by_revenue", "sales_by_product_version", "survey_listing", "survey_totals", "survey_text_count",
    "arrival_lag_profile", "product_price_changes",
]


def test_no_python_or_cartesian_plans_in_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in READ_ONLY_JOBS:
        plan = _plan(getattr(jobs, name)(spark, root))
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in plan, (name, bad)
