"""Properties of the jobs whose output has no single SQL statement."""

import duckdb

from starmart import jobs
from starmart.plans.sql import expected_sql
from starmart.schema import DATA_COLUMNS
from tests.compare import run_sql


def test_reports_reconcile_with_the_fact(spark, sf001):
    rows = jobs.reconcile_report_totals(spark, sf001).collect()
    assert len(rows) == 7 and all(r.equal for r in rows)


def test_published_reports_match_the_reports(spark, sf001):
    published = {r.report: (r.row_count, r.total) for r in jobs.publish_reports(spark, sf001).collect()}
    for name, col in [("sales_by_region", "total_sales"), ("discount_by_month", "total_discount"),
                      ("yearly_summary", "total_sales")]:
        rows = getattr(jobs, name)(spark, sf001).collect()
        assert published[name][0] == len(rows)
        assert abs(published[name][1] - sum(r[col] for r in rows if r[col] is not None)) < 1e-6


def test_master_sink_reads_back_the_normalized_masters(spark, sf001):
    got = sorted(tuple(r) for r in jobs.master_csv_sink(spark, sf001).collect())
    cats = jobs.normalize_category(spark, sf001).collect()
    subs = jobs.normalize_subcategory(spark, sf001).collect()
    blank = lambda v: None if v == "" else v
    want = sorted([("category", r.category_id, blank(r.category), r.category_id) for r in cats]
                  + [("sub_category", r.sub_category_id, blank(r.sub_category), r.category_id) for r in subs])
    assert got == want


def test_second_warehouse_append_is_refused(spark, sf001):
    rows = {r.table_name: r for r in jobs.load_warehouse(spark, sf001).collect()}
    assert all(r.second_load_refused for r in rows.values())
    assert rows["fact_order"].row_count == jobs.fact_order(spark, sf001).count()


def test_normalize_sources_blocks_on_repeated_ids(spark, sf001):
    out = {r.table_name: r for r in jobs.normalize_sources(spark, sf001).collect()}
    repeated = {}
    for r in jobs.check_primary_key(spark, sf001).collect():
        repeated[r.table_name] = repeated.get(r.table_name, 0) + r.occurrences - 1
    assert out["customer"].violations == repeated.get("customer", 0) > 0
    assert not any(r.written for r in out.values())


def test_build_warehouse_counts_null_dates_as_violations(spark, sf001):
    out = {r.table_name: r for r in jobs.build_warehouse(spark, sf001).collect()}
    _, null_dates = run_sql("SELECT count(*) FROM (" + expected_sql("check_not_null") +
                            ") WHERE table_name = 'fact_order'", sf001)
    assert out["fact_order"].violations == null_dates[0][0] > 0
    assert not any(r.loaded for r in out.values())


def test_upserted_customers_keep_stored_rows_and_number_new_ones(spark, sf001):
    rows = jobs.upsert_customers(spark, sf001).collect()
    stored = duckdb.sql(f"SELECT customer_id, customer_name, city_id FROM '{sf001}/store_customer.parquet'").fetchall()
    assert sorted((r.customer_id, r.customer_name, r.city_id) for r in rows if not r.is_new) == sorted(stored)
    new_ids = sorted(r.customer_id for r in rows if r.is_new)
    top = max(s[0] for s in stored)
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))


NEW_LINES_SQL = f"""
SELECT count(*) FROM (
    SELECT 1 FROM sales_extract GROUP BY {", ".join(DATA_COLUMNS)}
    HAVING NOT bool_or(extract_file IN (SELECT extract_file FROM loaded_file)))
"""


def test_incremental_load_adds_every_distinct_line_not_held(spark, sf001):
    out = {r.table_name: r for r in jobs.incremental_extract_load(spark, sf001).collect()}
    assert out["order"].rows_added == run_sql(NEW_LINES_SQL, sf001)[1][0][0] > 0
    assert all(r.rows_after == r.rows_before + r.rows_added for r in out.values())


def test_merged_fact_holds_old_and_new_rows(spark, sf001):
    out = {r.table_name: r for r in jobs.merge_fact_incremental(spark, sf001).collect()}
    fact = out["fact_order"]
    assert fact.rows_after == fact.rows_before + fact.inserted
    assert fact.updated == 0


def test_star_key_findings_agree_with_the_build_check(spark, sf0001):
    found = {r.table_name: r.n for r in jobs.check_star_keys(spark, sf0001).groupBy("table_name").agg(
        {"violating_rows": "sum"}).toDF("table_name", "n").collect()}
    built = {r.table_name: r.violations for r in jobs.build_warehouse(spark, sf0001).collect()}
    assert set(found) == {t for t, n in built.items() if n} == {"fact_order"}
    assert found["fact_order"] == built["fact_order"]


def test_levels_of_the_category_rollup_add_up(spark, sf0001):
    rows = jobs.rollup_by_category_year(spark, sf0001).collect()
    lines = {level: sum(r.lines for r in rows if r.level == level) for level in ("year", "category", "total")}
    assert lines["year"] == lines["category"] == lines["total"] > 0


def test_late_lines_agree_with_the_feed_quality(spark, sf0001):
    quality = {r.extract_file: (r.lines, r.late_lines) for r in jobs.extract_file_quality(spark, sf0001).collect()}
    late = jobs.late_lines_by_file(spark, sf0001).collect()
    assert {r.extract_file: (r.lines, r.late_lines) for r in late} == quality
    assert all((r.worst_delay_days is None) == (r.late_lines == 0) for r in late)
    assert all(r.worst_delay_days >= 30 for r in late if r.late_lines)


def test_the_chain_accounts_for_all_sales(spark, sf0001):
    rows = {(r.step, r.table_name): r for r in jobs.end_to_end_reports(spark, sf0001).collect()}
    assert all(r.done for r in rows.values())
    aside = rows["quarantine", "bad_dates"].sales + rows["dedup", "repeated_lines"].sales
    for report in ("sales_by_region", "sales_by_category", "yearly_summary"):
        assert abs(rows["landed", "sales_extract"].sales - aside - rows["report", report].sales) < 1e-3
    assert rows["quarantine", "bad_dates"].row_count == jobs.date_parse_failures(spark, sf0001).count()


def test_a_merge_takes_only_lines_the_store_lacks(spark, sf001):
    fact = {r.table_name: r for r in jobs.merge_fact_incremental(spark, sf001).collect()}["fact_order"]
    assert fact.inserted == run_sql(NEW_LINES_SQL, sf001)[1][0][0]
