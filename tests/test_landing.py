"""Stored summaries, report totals, versions and merged members: what later runs add or leave alone."""

import bisect

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import landing
from starmart.plans.consolidate import consolidate_members
from starmart.plans.warehouse import build_star
from starmart.schema import DATA_COLUMNS, MEASURES
from starmart.sources.tables import read_extract, read_store


def test_every_landed_amount_is_accounted_for(spark, sf0001):
    rows = jobs.reconcile_extract_to_star(spark, sf0001).collect()
    assert all(r.balanced for r in rows)
    extract = read_extract(spark, sf0001)
    assert len(rows) == 3 * extract.select("region").distinct().count()
    for m in MEASURES:
        total = float(extract.agg(F.sum(m)).first()[0])
        assert sum(r.extract_total for r in rows if r.measure == m) == pytest.approx(total)
    assert any(r.undated_total and r.repeated_total for r in rows)


def test_profiles_stay_within_their_bounds_and_files_are_read_once(spark, sf001, work_dir):
    extract = read_extract(spark, sf001)
    path = f"{work_dir}/summaries"
    early = F.col("loaded_at") < "2017-01-01"
    first = landing.add_summaries(spark, extract.where(early), path).count()
    added = landing.add_summaries(spark, extract, path)
    assert 0 < first < added.count() == len(DATA_COLUMNS) * extract.select("extract_file").distinct().count()
    assert landing.add_summaries(spark, extract, path).count() == added.count()
    found = {(r.landed_month, r.column_name): r for r in landing.profile_periods(added).collect()}
    data = extract.withColumn("month", F.trunc("loaded_at", "month")).toPandas()
    for month in (None, min(data["month"]), max(data["month"])):
        rows = data if month is None else data[data["month"] == month]
        for column in DATA_COLUMNS:
            row, values = found[month, column], rows[column].dropna()
            assert (row.lines, row.nulls) == (len(rows), len(rows) - len(values))
            assert abs(row.distinct_estimate - values.nunique()) <= 0.05 * values.nunique()
            if column in MEASURES:
                ranked = sorted(map(float, values))
                for share, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
                    low, high = bisect.bisect_left(ranked, value) + 1, bisect.bisect_right(ranked, value)
                    assert low <= high and low - 0.01 * len(ranked) - 1 <= share * len(ranked) <= high + 0.01 * len(ranked) + 1
            else:
                assert row.p50 is None


def test_a_second_consolidation_merges_nothing(spark, sf001, work_dir):
    store = read_store(spark, sf001)
    # Customers made up for the test: some stored ones again, in upper case and with spaces.
    again = store["store_customer"].where("customer_id % 9 = 0").select(
        (F.col("customer_id") + 10_000_000).alias("customer_id"), F.concat(F.lit(" "), F.upper("customer_name")).alias("customer_name"),
        "city_id")
    store["store_customer"] = store["store_customer"].unionByName(again)
    first = consolidate_members(spark, store, f"{work_dir}/1")
    merged = {name: spark.read.parquet(f"{work_dir}/1/{name}") for name in
              ("store_region", "store_city", "store_customer", "store_order")}
    assert first.where("customer_id <> kept_customer_id").count() > 0
    assert merged["store_region"].count() < store["store_region"].count()
    assert merged["store_customer"].count() < store["store_customer"].count()
    for table in (store, merged):
        table["sums"] = table["store_order"].agg(F.count("*"), *[F.sum(m) for m in MEASURES]).first()
    assert store["sums"] == merged["sums"]
    second = consolidate_members(spark, merged, f"{work_dir}/2")
    assert second.where("customer_id <> kept_customer_id").count() == 0
    assert second.agg(F.sum("order_lines")).first() == first.agg(F.sum("order_lines")).first()
    orphans = merged["store_order"].join(merged["store_customer"], "customer_id", "left_anti")
    assert orphans.count() == 0
