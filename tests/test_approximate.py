"""Approximate profiles stay within their stated error of the exact answers."""

import duckdb

from starmart import jobs

DATA = ["order_number", "customer_name", "category", "sub_category", "city", "order_date", "region",
        "sales", "discount", "profit", "state"]


def test_distinct_estimates_within_five_percent(spark, sf001):
    got = {r.column_name: (r.distinct_estimate, r.non_null)
           for r in jobs.profile_distinct_approx(spark, sf001).collect()}
    for c in DATA:
        exact, non_null = duckdb.sql(
            f"SELECT count(DISTINCT {c}), count({c}) FROM '{sf001}/sales_extract.parquet'").fetchall()[0]
        est, n = got[c]
        assert n == non_null
        assert abs(est - exact) <= 0.05 * exact, (c, est, exact)


def test_customers_per_region_within_five_percent(spark, sf001):
    got = {r.region: (r.customers, r.lines) for r in jobs.approx_customers_by_region(spark, sf001).collect()}
    want = duckdb.sql(
        f"SELECT region, count(DISTINCT (customer_name, city)) FILTER (WHERE customer_name IS NOT NULL), count(*) "
        f"FROM '{sf001}/sales_extract.parquet' GROUP BY region").fetchall()
    assert len(got) == len(want)
    for region, exact, lines in want:
        est, n = got[region]
        assert n == lines and abs(est - exact) <= 0.05 * exact, (region, est, exact)


def test_approximate_quartiles_within_rank_error(spark, sf001):
    rows = jobs.profile_numeric_approx(spark, sf001).collect()
    for r in rows:
        values = [v[0] for v in duckdb.sql(
            f"SELECT CAST({r.column_name} AS DOUBLE) FROM '{sf001}/sales_extract.parquet' "
            f"WHERE {r.column_name} IS NOT NULL ORDER BY 1").fetchall()]
        n = len(values)
        q = {"p25": 0.25, "p50": 0.5, "p75": 0.75}[r.statistic]
        assert r.non_null == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and any(abs(k - q * n) <= 0.01 * n for k in range(ranks[0], ranks[-1] + 1)), r
