"""Physical plans: no cartesian products, no row-at-a-time Python, top-k before the shuffle."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.star import sums_per_customer
from starmart.plans.warehouse import build_star
from starmart.sources.tables import read_store


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


REPORTS = ["sales_by_region", "sales_by_category", "discount_by_month", "profit_by_subcategory",
           "yearly_summary", "sales_by_region_category_year", "geo_drilldown", "customer_order_summary",
           "top_customers_by_region", "category_share_by_region", "monthly_sales_trend",
           "profit_margin_by_category", "weekday_weekend_sales", "default_aggregates_by_year",
           "fact_order", "orphan_orders", "quality_gate", "check_foreign_key", "extract_file_quality",
           "normalize_order", "dedup_extract", "profile_text_columns"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product_or_python_rows(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in text, f"{name} plans {banned}"


def test_top_customers_limit_each_task_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.top_customers_by_region(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name,unused", [
    ("sales_by_region", "day_name"),
    ("discount_by_month", "customer_name"),
    ("profit_by_subcategory", "day_name"),
    ("yearly_summary", "customer_name"),
])
def test_reports_read_only_the_dimensions_they_group_by(spark, sf001, name, unused):
    assert unused not in plan_text(getattr(jobs, name)(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.sales_by_region(spark, sf001))
    # The order lines are read without the text and date columns the report does not use.
    assert "order_number" not in text and "discount" not in text


@pytest.mark.parametrize("name", ["sales_by_region", "category_share_by_region", "geo_drilldown",
                                  "top_customers_by_region", "default_aggregates_by_year"])
def test_order_lines_are_summed_before_they_move_by_customer(spark, sf001, name):
    lines = plan_text(getattr(jobs, name)(spark, sf001)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "customer_id" in line and "sales" in line)
    above = [line for line in reversed(lines[:scan]) if "hashpartitioning" in line or "Aggregate" in line]
    assert "Aggregate" in above[0] and "partial_" in above[0]


def test_only_lines_alike_but_for_the_date_are_grouped_by_day(spark, sf001):
    text = plan_text(jobs.date_spelling_duplicates(spark, sf001))
    # Once to find lines that share their other columns, once to compare just these; no filter parses dates.
    assert text.count("FileScan") == 2
    assert not any("Filter " in line and "order_date" in line for line in text.splitlines())


@pytest.mark.parametrize("by,keys", [(["region"], ["customer_id"]), (["state", "category"], ["customer_id", "category"])])
def test_lines_are_summed_to_few_groups(spark, sf001, by, keys):
    star = build_star(read_store(spark, sf001))
    product = [a for a in by if a == "category"]
    sums = sums_per_customer(star, product, [F.sum("sales")])
    assert sums.columns[:-1] == keys
    assert sums.count() == star.order_lines.join(star.dim_category, "sub_category_id").select(keys).distinct().count()
